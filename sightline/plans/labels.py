"""Label jobs: parsed labels, the label dictionary and reports by object type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightline.operators import dedup
from sightline.operators import labels as ops
from sightline.plans import tables


def _replay_free(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup.dedup_exact(tables.detections(spark, tables_dir))


def normalize_item_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every detection with the leading word of its label in capitals."""
    return ops.normalize_item_name(tables.detections(spark, tables_dir))


def match_item_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every detection with the standard object type its label names."""
    return ops.match_item_vocabulary(tables.detections(spark, tables_dir))


def extract_item_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every detection with the colour and size in millimetres found in its label."""
    return ops.extract_item_features(tables.detections(spark, tables_dir))


def item_label_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct label with its parsed fields and how often it is stored."""
    return ops.item_label_dictionary(tables.detections(spark, tables_dir))


def unmatched_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels outside the vocabulary, with rows, objects and locations after replay removal."""
    return ops.unmatched_labels(_replay_free(spark, tables_dir))


def label_inconsistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracked objects labelled as two or more object types."""
    return ops.label_inconsistency(tables.detections(spark, tables_dir))


def object_type_per_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The majority object type of each tracked object."""
    return ops.object_type_per_detection(_replay_free(spark, tables_dir))


def colour_counts_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Colours reported per location and object type."""
    return ops.colour_counts_per_location(_replay_free(spark, tables_dir))


def item_type_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Network-wide rows and distinct objects per object type."""
    return ops.item_type_totals(_replay_free(spark, tables_dir))


def location_item_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per object type side by side, one row per location."""
    return ops.location_item_pivot(_replay_free(spark, tables_dir))


def label_spelling_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that look like misspellings of a far more common word, as aliases to add."""
    return ops.label_spelling_groups(tables.detections(spark, tables_dir))
