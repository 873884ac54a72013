"""Generated inputs (with nulls, replays and ties) checked against plain-Python versions."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sightline.operators import dedup, ranking
from tests.helpers import detections_df, rows_of

ROW = st.tuples(
    st.one_of(st.none(), st.integers(0, 3)),
    st.one_of(st.none(), st.integers(0, 2)),
    st.one_of(st.none(), st.integers(0, 5)),
    st.one_of(st.none(), st.sampled_from(["a", "A", "a ", "b", ""])),
    st.one_of(st.none(), st.integers(0, 3)),
)


def top_by_hand(rows, n):
    zero = {tuple(0 if (v is None and i != 3) else v for i, v in enumerate(r)) for r in rows}
    counts = Counter((r[0], r[3]) for r in zero)
    out = Counter()
    for (loc, item), c in counts.items():
        rank = 1 + sum(1 for (l2, _), c2 in counts.items() if l2 == loc and c2 > c)
        if n < 1 or rank <= n:
            out[(loc, str(rank), item)] += 1
    return out


def earliest_by_hand(rows):
    def key(r):
        return tuple((v is None, v if v is not None else 0) for v in (r[4], r[1], r[0])) + ((r[3] is None, r[3] or ""),)

    best = {}
    for r in rows:
        if r[2] is None:
            continue
        if r[2] not in best or key(r) < key(best[r[2]]):
            best[r[2]] = r
    return Counter(best.values()) + Counter(r for r in rows if r[2] is None)


SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=st.lists(ROW, max_size=30), n=st.integers(-1, 3))
def test_top_items_matches_brute_force(spark, rows, n):
    got = rows_of(ranking.top_items(detections_df(spark, rows), n=n))
    assert got == top_by_hand(rows, n)


@SETTINGS
@given(rows=st.lists(ROW, max_size=30))
def test_earliest_sighting_matches_brute_force(spark, rows):
    got = rows_of(dedup.dedup_by_detection(detections_df(spark, rows)))
    assert got == earliest_by_hand(rows)
