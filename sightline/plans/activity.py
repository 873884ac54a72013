"""Activity jobs: counts per day, hour and sliding window, and camera anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightline.operators import activity as ops
from sightline.operators import dedup
from sightline.plans import tables
from sightline.sources import from_sensor_events as map_sensor_events


def _replay_free(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup.dedup_exact(tables.detections(spark, tables_dir))


def camera_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay-free sightings and distinct objects per camera and UTC day."""
    return ops.camera_daily_counts(_replay_free(spark, tables_dir))


def objects_per_location_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct objects and stored rows per location and UTC day."""
    return ops.objects_per_location_daily(tables.detections(spark, tables_dir))


def approx_objects_per_location_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct objects and stored rows per location and UTC day."""
    return ops.approx_objects_per_location_daily(tables.detections(spark, tables_dir))


def approx_distinct_objects_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct objects and stored rows per location."""
    return ops.approx_distinct_objects_per_location(tables.detections(spark, tables_dir))


def hourly_item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay-free rows per location, object type and hour."""
    return ops.hourly_item_counts(_replay_free(spark, tables_dir))


def sliding_item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay-free rows per location, object type and one-hour window sliding by 15 minutes."""
    return ops.sliding_item_counts(_replay_free(spark, tables_dir))


def daily_top_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leading label or labels per location and UTC day, after zero fill and replay removal."""
    rows = dedup.dedup_exact(dedup.zero_fill_ids(tables.detections(spark, tables_dir)))
    return ops.daily_top_items(rows)


def camera_count_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Camera-days far from the camera's usual daily volume."""
    return ops.camera_count_anomalies(_replay_free(spark, tables_dir))


def weekly_distinct_objects_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct objects per location and week, merged from daily sketches."""
    daily = ops.daily_object_sketches(tables.detections(spark, tables_dir))
    return ops.weekly_distinct_objects(daily)


def object_type_daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracked objects per day and type, each counted once on its first day."""
    return ops.object_type_daily_trend(tables.detections(spark, tables_dir))


def sensor_camera_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location and hour, how far the camera and other-sensor object-type mixes differ."""
    cameras = dedup.dedup_exact(tables.detections(spark, tables_dir))
    sensors = dedup.dedup_exact(map_sensor_events(tables.sensor_events(spark, tables_dir)))
    return ops.type_mix_agreement(cameras, sensors)


def label_drift_per_camera(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each camera's mix of label spellings moves from week to week."""
    return ops.label_drift_per_camera(_replay_free(spark, tables_dir))
