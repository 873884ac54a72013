"""Tracking jobs: sessions, dwell, movement between locations and linked cameras."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.columns import CAMERA, DETECTION, LOCATION
from sightline.operators import dedup, movement, presence, tracking
from sightline.operators.components import link_components
from sightline.operators.fusion import fuse_objects
from sightline.plans import tables
from sightline.sources import from_sensor_events


def _replay_free(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup.dedup_exact(tables.detections(spark, tables_dir))


def detection_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute tracking sessions of each object with span, sightings, cameras and locations."""
    return tracking.detection_sessions(_replay_free(spark, tables_dir))


def recurring_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects that come back after the tracking window."""
    return tracking.recurring_detections(_replay_free(spark, tables_dir))


def dwell_time_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions, mean and longest dwell per location."""
    return tracking.dwell_time_per_location(_replay_free(spark, tables_dir))


def approx_dwell_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions with approximate median and 95th percentile dwell per location."""
    return tracking.approx_dwell_quantiles(_replay_free(spark, tables_dir))


def location_dwell_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dwell per location and object type, to see which items linger where."""
    return tracking.location_dwell_by_type(_replay_free(spark, tables_dir))


def location_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often objects move from one location to another between consecutive sightings."""
    return tracking.location_transitions(_replay_free(spark, tables_dir))


def transit_times_between_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Times objects take between consecutive sightings at different locations, per pair."""
    return tracking.transit_times(tables.detections(spark, tables_dir))


def object_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ordered route of locations of each object."""
    return tracking.object_paths(tables.detections(spark, tables_dir))


def cross_location_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects seen at more than one location."""
    return tracking.cross_location_detections(tables.detections(spark, tables_dir))


def cross_camera_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location, objects seen by one camera versus several."""
    return tracking.cross_camera_detections(tables.detections(spark, tables_dir))


def camera_link_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of cameras connected by shared tracked objects."""
    rows = tables.detections(spark, tables_dir).where(
        F.col(DETECTION).isNotNull() & F.col(CAMERA).isNotNull()
    )
    return link_components(rows, CAMERA, DETECTION)


def location_link_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of locations connected by objects tracked across them."""
    rows = tables.detections(spark, tables_dir).where(
        F.col(DETECTION).isNotNull() & F.col(LOCATION).isNotNull()
    )
    return link_components(rows, LOCATION, DETECTION)


def occupancy_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects in view per location and quarter of an hour, and at its busiest moment."""
    return presence.occupancy_per_location(tables.detections(spark, tables_dir))


def unattended_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Luggage and backpacks that stay at a location with no other type of object in sight."""
    return presence.unattended_items(_replay_free(spark, tables_dir))


def frequent_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes over three or more locations that at least three objects followed."""
    return movement.frequent_routes(tables.detections(spark, tables_dir))


def companion_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of objects seen together at two or more cameras."""
    return movement.companion_objects(tables.detections(spark, tables_dir))


def long_run_location_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where moving objects end up in the long run, as a share per location."""
    return movement.long_run_location_shares(tables.detections(spark, tables_dir))


def fused_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One list of objects per location over cameras and other sensors."""
    others = from_sensor_events(tables.sensor_events(spark, tables_dir))
    return fuse_objects(tables.detections(spark, tables_dir), others)
