"""Sessions, sequences and components checked against plain-Python brute force."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from sightline.operators.labels import with_object_type
from sightline.operators.components import link_components
from sightline.plans import tables

GAP = 300_000


def _sessions_by_hand(rows, key):
    """Plain-Python sessionizer: sort each key's distinct rows, cut at gaps of GAP or more."""
    groups = defaultdict(list)
    for r in set(rows):
        groups[key(r)].append(r)
    out = Counter()
    for k, members in groups.items():
        members.sort(key=lambda r: r[4])
        current = [members[0]]
        for r in members[1:]:
            if r[4] - current[-1][4] >= GAP:
                out[(k, current[0][4], current[-1][4], len(current))] += 1
                current = [r]
            else:
                current.append(r)
        out[(k, current[0][4], current[-1][4], len(current))] += 1
    return out


def _random_rows(seed=7, n=600):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        det = rng.choice([1, 2, 3, 4, 0])
        ts = rng.choice([0, 299_999, 300_000, 600_000, 899_999, 3_600_000]) + rng.randrange(0, 3) * rng.choice([1, 250_000])
        rows.append((rng.choice([1, 2, 3]), rng.choice([10, 11, 12, None]), det, rng.choice(["a", "b", None]), ts))
    return rows


def test_components_match_union_find(spark):
    rng = random.Random(3)
    memberships = [(rng.randrange(40), rng.randrange(60)) for _ in range(70)] + [(999, 500), (999, 500)]
    df = spark.createDataFrame(memberships, "detection_oid bigint, video_camera_oid bigint")
    got = {r[0]: (r[1], r[2]) for r in link_components(df, "video_camera_oid", "detection_oid").collect()}

    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_group = defaultdict(list)
    for g, node in memberships:
        by_group[g].append(node)
        find(node)
    for members in by_group.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = defaultdict(list)
    for node in parent:
        comps[find(node)].append(node)
    expected = {node: (min(ms), len(ms)) for ms in comps.values() for node in ms}
    assert got == expected


def label_types(spark, rows):
    """Each distinct label's object type, by the library's label rule."""
    labels = sorted({(r[3],) for r in rows if r[3] is not None})
    typed = with_object_type(spark.createDataFrame(labels, "item_name string")).collect()
    return {label: kind for label, kind in typed}
