"""Routes, companions, long-run shares, outages, spellings and day tables against expected rows.

All sightings are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from sightline.operators import dedup, labels
from tests.helpers import detections_df, rows_of

DAY = 86_400_000
START = 20_514 * DAY  # 2026-03-02


@pytest.fixture(scope="module")
def walks():
    """Objects that wander between a few places, with replays and missing values."""
    rng = random.Random(12)
    rows = []
    for _ in range(900):
        place, thing = rng.choice([1, 2, 3, 4, None]), rng.choice([*range(1, 16), 0, None])
        rows.append((place, rng.choice([10, 11, 12, 13, None]), thing, "bag", START + rng.randrange(400) * 4000))
    rows += [(9, 14, 1, "bag", START), (1, 10, 3, "bag", None), (1, 10, 3, "bag", 0)]
    return rows + rows[:50]


def paths_of(rows):
    seen = defaultdict(set)
    for place, _, thing, _, time in rows:
        if place is not None and thing and time:
            seen[thing].add((time, place))
    paths = {}
    for thing, points in seen.items():
        places = [p for _, p in sorted(points)]
        paths[thing] = [p for i, p in enumerate(places) if not i or places[i - 1] != p]
    return paths


def test_misspelt_words_name_the_common_word(spark):
    texts = ["Trolley"] * 30 + ["TROLEY trolley"] * 2 + ["troley"] + ["Trrolley, red"] + ["Trolleys"] * 4 + ["Volley"] + ["bags bag", None]
    rows = [(1, 1, 1, text, i) for i, text in enumerate(texts)]
    # TROLLEYS is too common to be a slip, VOLLEY two letters away, and short words don't count.
    assert rows_of(labels.label_spelling_groups(detections_df(spark, rows))) == Counter(
        {("TROLEY", 3, "TROLLEY", 32): 1, ("TRROLLEY", 1, "TROLLEY", 32): 1}
    )


def test_copies_of_rows_are_counted(spark):
    rows = [(1, 1, 1, "a", 5)] * 3 + [(1, 1, 1, "A", 5), (None, 1, None, None, None), (None, 1, None, None, None), (0, 1, None, None, None)]
    assert rows_of(dedup.row_multiplicity(detections_df(spark, rows))) == Counter(
        {(1, 1, 1, "a", 5, 3): 1, (1, 1, 1, "A", 5, 1): 1, (None, 1, None, None, None, 2): 1, (0, 1, None, None, None, 1): 1}
    )
