"""Scalar column expressions: label parsing and time arithmetic."""

from sightline.functions.labels import (
    COLOURS,
    OBJECT_TYPES,
    TYPE_ALIASES,
    cleaned_item,
    code_points,
    colour,
    leading_word,
    object_type,
    size_mm,
    upper_label,
)
from sightline.functions.time import bucket_of, floor_ms, utc_day

__all__ = [
    "COLOURS",
    "OBJECT_TYPES",
    "TYPE_ALIASES",
    "bucket_of",
    "cleaned_item",
    "code_points",
    "colour",
    "floor_ms",
    "leading_word",
    "object_type",
    "size_mm",
    "upper_label",
    "utc_day",
]
