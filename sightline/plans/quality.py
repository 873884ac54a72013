"""Ingestion and data-quality jobs: scans, sinks, replay removal, repairs and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.columns import (
    CAMERA,
    CONFIDENCE,
    LABEL,
    LOCATION,
    OBSERVED_AT,
    SENSOR,
    SENSOR_KIND,
    SITE,
    TRACK,
)
from sightline.operators import dedup, quality
from sightline.plans import tables
from sightline.sources import (
    from_sensor_events as map_sensor_events,
    job_folder,
    scan_detections as scan_detection_files,
    write_compressed,
    write_parquet,
)


def scan_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detections exactly as stored, with the schema the files carry."""
    return scan_detection_files(spark, tables.table_path(tables_dir, tables.DETECTIONS))


def conform_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detections checked and typed: the five columns, ids and time as ``bigint``."""
    return tables.detections(spark, tables_dir)


def write_detections_gzip(
    spark: SparkSession, tables_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write the checked detections as gzip Parquet (replacing the target) and read them back."""
    target = output_path or job_folder(spark, "write_detections_gzip")
    write_compressed(tables.detections(spark, tables_dir), target, codec="gzip", inputs=[tables_dir])
    return spark.read.parquet(target)


def scan_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The location table checked and typed, every stored row kept."""
    return tables.locations(spark, tables_dir)


def write_locations_gzip(
    spark: SparkSession, tables_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write the checked location table as gzip Parquet and read it back."""
    target = output_path or job_folder(spark, "write_locations_gzip")
    write_compressed(tables.locations(spark, tables_dir), target, codec="gzip", inputs=[tables_dir])
    return spark.read.parquet(target)


def from_sensor_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sensor feed under the detection schema."""
    return map_sensor_events(tables.sensor_events(spark, tables_dir))


def zero_fill_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detections with missing ids and times read as 0; labels untouched."""
    return dedup.zero_fill_ids(tables.detections(spark, tables_dir))


def dedup_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One copy of each distinct detection row."""
    return dedup.dedup_exact(tables.detections(spark, tables_dir))


def row_multiplicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct detection row with the number of stored copies."""
    return dedup.row_multiplicity(tables.detections(spark, tables_dir))


def replay_rate_per_camera(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored, distinct and replayed rows per camera."""
    return quality.replay_rate_per_camera(tables.detections(spark, tables_dir))


def replay_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Camera-hours with far more replayed copies than the camera's usual replay rate."""
    return quality.replay_bursts(tables.detections(spark, tables_dir))


def dedup_by_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earliest sighting of each tracked object; rows without an id pass through."""
    return dedup.dedup_by_detection(tables.detections(spark, tables_dir))


def dedup_by_location_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earliest sighting of each tracked object at each location."""
    return dedup.dedup_by_detection(tables.detections(spark, tables_dir), per_location=True)


def drop_missing_detection_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detections that carry an object id."""
    return quality.drop_missing_detection_id(tables.detections(spark, tables_dir))


def drop_missing_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detections that carry a time."""
    return quality.drop_missing_timestamp(tables.detections(spark, tables_dir))


def validate_detections(
    spark: SparkSession,
    tables_dir: str,
    clean_path: str | None = None,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Write good rows to a clean table and bad rows (with reasons) to a quarantine table.

    Returns the quarantine table as written.
    """
    folder = None if clean_path and quarantine_path else job_folder(spark, "validate_detections")
    clean_path = clean_path or f"{folder}/clean"
    quarantine_path = quarantine_path or f"{folder}/quarantine"
    clean, bad = quality.split_valid(tables.detections(spark, tables_dir))
    write_parquet(clean, clean_path, inputs=[tables_dir])
    write_parquet(bad, quarantine_path, inputs=[tables_dir])
    return spark.read.parquet(quarantine_path)


def detection_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per detection column."""
    return quality.detection_null_profile(tables.detections(spark, tables_dir))


def length_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detections whose label is longer than the 5000-character limit."""
    return quality.length_violations(tables.detections(spark, tables_dir))


def backfill_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detections with a missing location repaired from the camera's home location."""
    return quality.backfill_location(tables.detections(spark, tables_dir))


def camera_home_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each camera's most reported location and how its rows split."""
    return quality.camera_home_location(tables.detections(spark, tables_dir))


def camera_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a camera's daily home location changes."""
    return quality.camera_moves(tables.detections(spark, tables_dir))


def camera_location_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cameras seen at two or more locations, with the rows at each."""
    rows = tables.detections(spark, tables_dir).where(
        F.col(CAMERA).isNotNull() & F.col(LOCATION).isNotNull()
    )
    per_location = rows.groupBy(CAMERA, LOCATION).agg(F.count(F.lit(1)).alias("n"))
    listed = per_location.groupBy(CAMERA).agg(
        F.sort_array(F.collect_list(F.struct(LOCATION, "n"))).alias("_at")
    )
    return listed.where(F.size("_at") >= 2).select(
        CAMERA,
        F.col(f"_at.{LOCATION}").alias("locations"),
        F.col("_at.n").alias("rows_per_location"),
    )


def sensor_dedup_by_track(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earliest observation of each sensor track; rows without a track pass through."""
    sensors = tables.sensor_events(spark, tables_dir)
    order = [
        (OBSERVED_AT, True),
        (SENSOR, True),
        (SITE, True),
        (LABEL, True),
        (CONFIDENCE, False),
        (SENSOR_KIND, True),
    ]
    return dedup.keep_first_per_id(sensors, TRACK, order)


def sensor_kind_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and sensor kind: replay-free observations, distinct tracks and mean confidence."""
    sensors = dedup.dedup_exact(tables.sensor_events(spark, tables_dir))
    return sensors.groupBy(SITE, SENSOR_KIND).agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_distinct(TRACK).alias("tracks"),
        F.avg(CONFIDENCE).alias("avg_confidence"),
    )


def camera_outages(
    spark: SparkSession, tables_dir: str, first_day: str = "2026-03-02", last_day: str = "2026-03-29"
) -> DataFrame:
    """Runs of days in a reporting period on which a known camera sent nothing."""
    return quality.camera_outages(tables.detections(spark, tables_dir), first_day, last_day)
