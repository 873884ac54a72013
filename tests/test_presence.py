"""Occupancy, items left alone and label drift, against rows worked out by hand."""

from __future__ import annotations

from collections import Counter
from datetime import date

from sightline.operators import activity
from tests.helpers import detections_df, rows_of

MINUTE = 60_000
WINDOW = 15 * MINUTE


def _stay(location, detection, label, start, end):
    return [(location, 10, detection, label, t) for t in range(start, end + 1, 2 * MINUTE)]


def test_label_drift_compares_a_week_with_the_last_active_one(spark):
    day = 86_400_000
    first, third = 4 * day, 18 * day  # Mondays 1970-01-05 and 1970-01-19
    rows = [
        (1, 10, 1, "LUGGAGE", first),
        (1, 10, 2, "LUGGAGE", first + day),
        (1, 10, 3, "luggage", first + day),
        (1, 10, 4, None, first + day),
        (1, 10, 5, "LUGGAGE", third),
        (1, 10, 6, "LUGAGE", third),
        (1, 10, 7, "LUGGAGE", 0),
        (1, None, 8, "LUGGAGE", third),
    ]
    got = rows_of(activity.label_drift_per_camera(detections_df(spark, rows)))
    # LUGGAGE keeps its half; luggage and no label lose a quarter each; LUGAGE gains a half.
    assert got == Counter(
        {(10, date(1970, 1, 5), 4, 3, 0.25, None): 1, (10, date(1970, 1, 19), 2, 2, 0.5, 0.5): 1}
    )
