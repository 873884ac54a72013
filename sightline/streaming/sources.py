"""Reading the live detection feed as a Structured Streaming file source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightline.columns import DETECTION_SCHEMA, SENSOR_SCHEMA


def read_detection_stream(
    spark: SparkSession,
    folder: str,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Detections arriving as Parquet files in ``folder``, read with the five-column schema.

    ``file_pattern`` (a glob on file names, such as ``"detections*.parquet"``)
    limits which files of the folder belong to the feed.
    """
    reader = spark.readStream.schema(DETECTION_SCHEMA)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def read_sensor_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Observations of other sensors arriving as Parquet files in ``folder``."""
    reader = spark.readStream.schema(SENSOR_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
