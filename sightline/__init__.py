"""Detection-event analytics on Spark.

Operators take and return DataFrames; jobs in :mod:`sightline.plans` read a
folder of Parquet tables; :mod:`sightline.streaming` keeps results current as
events arrive. The most used pieces are importable from here.
"""

from sightline.operators.dedup import dedup_by_detection, dedup_exact, zero_fill_ids
from sightline.operators.ranking import count_items, rank_items, top_items, top_items_cleaned
from sightline.sources import (
    from_sensor_events,
    read_detections,
)

__all__ = [
    "count_items",
    "dedup_by_detection",
    "dedup_exact",
    "from_sensor_events",
    "rank_items",
    "read_detections",
    "top_items",
    "top_items_cleaned",
    "zero_fill_ids",
]
