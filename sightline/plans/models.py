"""Model jobs: a learned label classifier and a next-day count forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightline.operators import dedup, models
from sightline.plans import tables


def label_type_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct label with a learned object type and its keyword-rule type."""
    return models.label_type_classifier(tables.detections(spark, tables_dir))


def forecast_location_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-day replay-free rows per location and object type, forecast from hourly history."""
    return models.forecast_next_day(dedup.dedup_exact(tables.detections(spark, tables_dir)))
