"""Reading the camera detection feed and the non-camera sensor feed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from sightline.columns import (
    CAMERA,
    CONFIDENCE,
    DETECTION,
    ITEM,
    LABEL,
    LOCATION,
    OBSERVED_AT,
    SENSOR,
    SENSOR_KIND,
    SENSOR_TO_DETECTION,
    SITE,
    TIMESTAMP,
    TRACK,
)
from sightline.sources.schema import FRACTION, INTEGER, TEXT, SchemaError, conform

DETECTION_TYPES = {
    LOCATION: INTEGER,
    CAMERA: INTEGER,
    DETECTION: INTEGER,
    ITEM: TEXT,
    TIMESTAMP: INTEGER,
}

SENSOR_TYPES = {
    SITE: INTEGER,
    SENSOR: INTEGER,
    TRACK: INTEGER,
    LABEL: TEXT,
    OBSERVED_AT: INTEGER,
    SENSOR_KIND: TEXT,
    CONFIDENCE: FRACTION,
}


def scan_detections(spark: SparkSession, path: str) -> DataFrame:
    """Detections as stored in a Parquet file or folder, schema inferred from the files.

    Every stored copy of a row comes back once; nothing is trimmed, cast or filled.
    """
    return spark.read.parquet(path)


def conform_detections(df: DataFrame) -> DataFrame:
    """The five detection columns, ids and times widened to ``bigint``, other columns dropped.

    Fails with :class:`SchemaError` when a column is missing or is neither an
    integer (ids, time) nor text (label).
    """
    return conform(df, DETECTION_TYPES, "detections")


def read_detections(spark: SparkSession, path: str) -> DataFrame:
    """Scan and conform in one step: the usual start of a detection job."""
    return conform_detections(scan_detections(spark, path))


def scan_sensor_events(spark: SparkSession, path: str) -> DataFrame:
    """Sensor observations as stored, checked and typed: seven columns."""
    return conform(spark.read.parquet(path), SENSOR_TYPES, "sensor_events")


def from_sensor_events(
    df: DataFrame, columns: Mapping[str, str] = SENSOR_TO_DETECTION
) -> DataFrame:
    """Map another sensor feed onto the detection schema so every detection job runs on it.

    ``columns`` maps the feed's column names to detection column names; by
    default site, sensor, track, label and observation time become location,
    camera, detection id, item name and detection time. Unmapped columns (kind,
    confidence) are dropped. Fails with :class:`SchemaError` if a mapped source
    column is missing or mistyped.
    """
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise SchemaError("sensor feed: missing column(s): " + ", ".join(missing))
    renamed = df.select(list(columns)).withColumnsRenamed(dict(columns))
    return conform_detections(renamed)
