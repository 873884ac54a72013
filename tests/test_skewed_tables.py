"""Every job with a SQL statement of its result, on tables skewed the way a large feed can be.

The skewed copy is derived from the small scale: over a third of the rows are
moved onto one object id and one location, and a slice of rows is replayed five
times, so single keys and single groups of copies dominate.
"""

from __future__ import annotations

import shutil
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

HOT_OBJECT = 4242
HOT_LOCATION = 777


@pytest.fixture(scope="module")
def skewed_tables(spark, data_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("skewed")
    source = spark.read.parquet(f"{data_dir}/sf0.001/detections.parquet")
    hot = F.abs(F.hash("video_camera_oid", "timestamp_detected")) % 100 < 36
    moved = source.withColumns(
        {
            "detection_oid": F.when(hot, F.lit(HOT_OBJECT).cast("bigint")).otherwise(F.col("detection_oid")),
            "geographical_location_oid": F.when(hot, F.lit(HOT_LOCATION).cast("bigint")).otherwise(
                F.col("geographical_location_oid")
            ),
        }
    )
    replayed = moved.where(F.abs(F.hash("item_name", "timestamp_detected")) % 100 < 5)
    skewed = moved.unionByName(replayed).unionByName(replayed).unionByName(replayed).unionByName(replayed)
    skewed.coalesce(1).write.parquet(str(folder / "detections_parts"))
    part = next(p for p in spark.read.parquet(str(folder / "detections_parts")).inputFiles())
    shutil.copy(urlsplit(part).path, folder / "detections.parquet")
    for table in ("geo_locations", "sensor_events"):
        shutil.copy(Path(data_dir) / "sf0.001" / f"{table}.parquet", folder / f"{table}.parquet")
    return str(folder)


def test_skew_is_real(spark, skewed_tables):
    df = spark.read.parquet(f"{skewed_tables}/detections.parquet")
    total = df.count()
    assert df.where(F.col("detection_oid") == HOT_OBJECT).count() > total / 3
    assert df.groupBy(*df.columns).count().agg(F.max("count")).first()[0] >= 5
