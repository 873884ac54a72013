"""Label parsing, location cleaning and data-quality rules on small hand-built tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sightline.operators import labels
from sightline.sources import (
    SchemaError,
    from_sensor_events,
)
from tests.helpers import detections_df, rows_of, schema_pairs

# Raw label -> (leading word, object type, colour, size in mm).
LABELS = {
    "Luggage, Green, 350mm": ("LUGGAGE", "LUGGAGE", "GREEN", 350),
    "LUGGAGE green 350mm": ("LUGGAGE", "LUGGAGE", "GREEN", 350),
    "  bicycle ": ("BICYCLE", "BICYCLE", None, None),
    "Thrashbin": ("THRASHBIN", "TRASHBIN", None, None),
    "red backpack": ("RED", "BACKPACK", "RED", None),
    "Umbrella": ("UMBRELLA", None, None, None),
    "???": (None, None, None, None),
    "": (None, None, None, None),
    "Trolley 900 mm": ("TROLLEY", "TROLLEY", None, 900),
    "BICYCLES": ("BICYCLES", None, None, None),
    "Trash Bin": ("TRASH", None, None, None),
    "ＴＲＯＬＬＥＹ": (None, None, None, None),
    "grey trolley 12 mm, 40mm": ("GREY", "TROLLEY", "GREY", 12),
    "Luggage 99999999999mm": ("LUGGAGE", "LUGGAGE", None, None),
    "straße luggage": ("STRASSE", "LUGGAGE", None, None),
    "LUGGAGE–BACKPACK": ("LUGGAGE", "LUGGAGE", None, None),
}


@pytest.fixture()
def labelled(spark):
    rows = [(1, 1, i, text, 1000) for i, text in enumerate(LABELS)] + [(1, 1, 99, None, 1000)]
    return detections_df(spark, rows)


def test_label_fields(labelled):
    parsed = labels.extract_item_features(labels.match_item_vocabulary(labels.normalize_item_name(labelled)))
    got = {
        r["item_name"]: (r["item_normalized"], r["object_type"], r["colour"], r["size_mm"])
        for r in parsed.collect()
    }
    for text, expected in LABELS.items():
        assert got[text] == expected, text
    assert got[None] == (None, None, None, None)
    assert schema_pairs(parsed)[-1] == ("size_mm", "int")


def test_case_and_punctuation_do_not_change_the_type(spark):
    variants = ["backpack", "BACKPACK?", "  Backpack, blue", "(backpack)"]
    df = labels.match_item_vocabulary(detections_df(spark, [(1, 1, i, v, 1) for i, v in enumerate(variants)]))
    assert {r["object_type"] for r in df.collect()} == {"BACKPACK"}


def test_label_dictionary_counts_stored_rows(spark):
    df = detections_df(spark, [(1, 1, 1, "red luggage", 1), (1, 1, 1, "red luggage", 1), (2, 2, 2, None, 1)])
    got = rows_of(labels.item_label_dictionary(df))
    assert got == Counter({("red luggage", "RED", "LUGGAGE", "RED", None, 2, 11): 1})


def test_label_inconsistency_and_majority_type(spark):
    df = detections_df(
        spark,
        [
            (1, 1, 7, "luggage", 1),
            (1, 1, 7, "Luggage?", 2),
            (1, 1, 7, "backpack", 3),
            (1, 1, 7, "Umbrella", 4),
            (1, 1, 8, "backpack", 1),
            (1, 1, 8, "trolley", 2),
        ],
    )
    assert rows_of(labels.label_inconsistency(df)) == Counter(
        {(7, ("BACKPACK", "LUGGAGE"), 4): 1, (8, ("BACKPACK", "TROLLEY"), 2): 1}
    )
    assert rows_of(labels.object_type_per_detection(df)) == Counter(
        {(7, "LUGGAGE", 3, 4): 1, (8, "BACKPACK", 2, 2): 1}
    )


# A dirty location table: repeats, two names for one id, null names, a null id.
DIRTY_LOCATIONS = [
    (1, "North Gate"),
    (1, "North Gate"),
    (2, "Pier B"),
    (2, "Pier A"),
    (3, None),
    (4, None),
    (4, "Depot"),
    (None, "Orphan"),
]


def test_sensor_mapping_requires_its_columns(spark):
    sensors = spark.createDataFrame(
        [(1, 2, 3, "Luggage", 4, "radar", 0.5)],
        "site_oid bigint, sensor_oid bigint, track_oid bigint, object_label string, observed_at_ms bigint, sensor_kind string, confidence double",
    )
    assert rows_of(from_sensor_events(sensors)) == Counter({(1, 2, 3, "Luggage", 4): 1})
    with pytest.raises(SchemaError):
        from_sensor_events(sensors.drop("track_oid"))
