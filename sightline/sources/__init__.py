"""Scans, schema checks and sinks."""

from sightline.sources.detections import (
    conform_detections,
    from_sensor_events,
    read_detections,
    scan_detections,
    scan_sensor_events,
)
from sightline.sources.schema import SchemaError
from sightline.sources.workspace import broadcast_if_small, job_folder, materialize, shared_folder

__all__ = [
    "SchemaError",
    "broadcast_if_small",
    "conform_detections",
    "from_sensor_events",
    "job_folder",
    "materialize",
    "read_detections",
    "scan_detections",
    "scan_sensor_events",
    "shared_folder",
]
