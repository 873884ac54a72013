"""Reading the three input tables from a folder that holds them as Parquet.

A table folder holds ``detections.parquet``, ``geo_locations.parquet`` and
``sensor_events.parquet`` (each a file or a folder of part files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightline.sources import read_detections, scan_locations, scan_sensor_events

DETECTIONS = "detections"
LOCATIONS = "geo_locations"
SENSOR_EVENTS = "sensor_events"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detection feed, schema-checked: five typed columns."""
    return read_detections(spark, table_path(tables_dir, DETECTIONS))


def locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The location reference table, schema-checked: id and description."""
    return scan_locations(spark, table_path(tables_dir, LOCATIONS))


def sensor_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The non-camera sensor feed, schema-checked: seven typed columns."""
    return scan_sensor_events(spark, table_path(tables_dir, SENSOR_EVENTS))
