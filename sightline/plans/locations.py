"""Location reference jobs: cleaning the table and checking it against the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightline.operators import locations as ops
from sightline.plans import tables
from sightline.sources import job_folder, write_parquet


def clean_locations(
    spark: SparkSession, tables_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write the cleaned location table (unique ids, no null names) and read it back."""
    target = output_path or job_folder(spark, "clean_locations")
    write_parquet(ops.clean_locations(tables.locations(spark, tables_dir)), target, inputs=[tables_dir])
    return spark.read.parquet(target)


def duplicate_location_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location ids listed more than once."""
    return ops.duplicate_location_keys(tables.locations(spark, tables_dir))


def drop_missing_location_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location rows that have an id."""
    return ops.drop_missing_location_key(tables.locations(spark, tables_dir))


def fill_location_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location rows with the placeholder where an id has no description."""
    return ops.fill_location_name(tables.locations(spark, tables_dir))


def dedup_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per location id with its smallest description."""
    return ops.dedup_locations(tables.locations(spark, tables_dir))


def location_length_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location rows whose description is longer than 500 characters."""
    return ops.location_length_violations(tables.locations(spark, tables_dir))


def unknown_location_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location ids used by detections but missing from the reference table."""
    return ops.unknown_location_ids(
        tables.detections(spark, tables_dir), tables.locations(spark, tables_dir)
    )


def locations_without_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered locations that never report a detection."""
    clean = ops.clean_locations(tables.locations(spark, tables_dir))
    return ops.locations_without_detections(clean, tables.detections(spark, tables_dir))
