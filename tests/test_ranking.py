"""Golden and property tests of counting and ranking item labels per location."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from sightline.operators import dedup, ranking
from sightline.plans import ranking as jobs
from sightline.plans.settings import TopItemsSettings
from sightline.sources import SchemaError
from tests.helpers import detections_df, rows_of, schema_pairs

TS = 1760287784696

# A small sample feed: twelve detections, the first two identical.
SAMPLE = [
    (123456, 20001234, 21234001, "Bicycle", TS),
    (123456, 20001234, 21234001, "Bicycle", TS),
    (123456, 20001235, 21234002, "Thrashbin", TS),
    (223456, 20001236, 21234003, "Luggage", TS),
    (223456, 20001237, 21234004, "Thrashbin", TS),
    (333456, 20001238, 21234005, "Thrashbin", TS),
    (123456, 20001234, 21234011, "Bicycle", TS),
    (123456, 20001235, 21234012, "Thrashbin", TS),
    (223456, 20001236, 21234013, "Luggage", TS),
    (223456, 20001237, 21234014, "Thrashbin", TS),
    (333456, 20001238, 21234015, "Thrashbin", TS),
    (333456, 20001239, 21234016, "Bicycle", TS),
]


def _expand(spec):
    """Detections with distinct ids from (location, item, count) lines."""
    rows, next_id = [], 1
    for location, item, count in spec:
        for _ in range(count):
            rows.append((location, 10, next_id, item, 1000))
            next_id += 1
    return rows


TIES = [
    (1, "LUGGAGE", 3),
    (1, "BACKPACK", 3),
    (1, "TROLLEY", 2),
    (1, "BICYCLE", 1),
    (2, "LUGGAGE", 3),
    (2, "BACKPACK", 2),
    (2, "TROLLEY", 2),
    (2, "BICYCLE", 1),
    (3, "LUGGAGE", 1),
]


def test_sample_counts_and_ranks(spark):
    df = detections_df(spark, SAMPLE)
    ranked = ranking.rank_items(ranking.replay_free_counts(df), n=None)
    got = rows_of(ranked.select("geographical_location_oid", "item_name", "item_count", "item_rank"))
    assert got == Counter(
        {
            (123456, "Bicycle", 2, 1): 1,
            (123456, "Thrashbin", 2, 1): 1,
            (223456, "Luggage", 2, 1): 1,
            (223456, "Thrashbin", 2, 1): 1,
            (333456, "Thrashbin", 2, 1): 1,
            (333456, "Bicycle", 1, 2): 1,
        }
    )
    assert ranking.top_items(df, n=1).count() == 5
    assert ranking.top_items(df, n=2).count() == 6
    assert ranking.top_items(df, n=0).count() == 6


@pytest.mark.parametrize("n, rows", [(1, 4), (2, 6), (3, 7), (4, 9), (0, 9), (-1, 9)])
def test_ties_share_rank_and_leave_gaps(spark, n, rows):
    df = detections_df(spark, _expand(TIES))
    assert ranking.top_items(df, n=n).count() == rows


def test_window_and_histogram_ranks_agree(spark):
    counts = ranking.replay_free_counts(detections_df(spark, _expand(TIES)))
    cols = ["geographical_location_oid", "item_name", "item_rank"]
    windowed = rows_of(ranking.rank_items(counts, n=1000).select(cols))
    histogram = rows_of(ranking.rank_items(counts, n=None).select(cols))
    assert windowed == histogram
    assert rows_of(ranking.rank_items(counts, n=None).where("geographical_location_oid = 1").select("item_name", "item_rank")) == Counter(
        {("LUGGAGE", 1): 1, ("BACKPACK", 1): 1, ("TROLLEY", 3): 1, ("BICYCLE", 4): 1}
    )


def test_null_ids_read_as_zero_and_null_item_is_a_group(spark):
    df = detections_df(
        spark,
        [
            (1, 10, 200, "TROLLEY", 1000),
            (None, 10, 201, "TROLLEY", 1000),
            (None, None, 202, "TROLLEY", 1000),
            (0, 30, 203, "TROLLEY", 1000),
            (1, 10, None, "BACKPACK", 1000),
            (1, 10, 0, "BACKPACK", 1000),
            (1, 10, 204, "BACKPACK", None),
            (1, 10, 205, None, 1000),
        ],
    )
    got = rows_of(ranking.rank_items(ranking.replay_free_counts(df), n=None))
    assert got == Counter(
        {(0, "TROLLEY", 3, 1): 1, (1, "BACKPACK", 2, 1): 1, (1, "TROLLEY", 1, 2): 1, (1, None, 1, 2): 1}
    )


# One object replayed, seen again later, by another camera, then at another location.
TRACKED = [
    (1, 10, 100, "LUGGAGE", 1000),
    (1, 10, 100, "LUGGAGE", 1000),
    (1, 10, 100, "LUGGAGE", 2000),
    (1, 11, 100, "LUGGAGE", 3000),
    (2, 20, 100, "LUGGAGE", 900000),
    (1, 10, 101, "BICYCLE", 1000),
    (1, 10, 102, "BICYCLE", 1000),
]


@pytest.mark.parametrize(
    "rule, kept, counts",
    [
        ("exact", 6, {(1, "LUGGAGE"): 3, (1, "BICYCLE"): 2, (2, "LUGGAGE"): 1}),
        ("detection", 3, {(1, "LUGGAGE"): 1, (1, "BICYCLE"): 2}),
        ("location_detection", 4, {(1, "LUGGAGE"): 1, (1, "BICYCLE"): 2, (2, "LUGGAGE"): 1}),
    ],
)
def test_dedup_rules(spark, rule, kept, counts):
    df = detections_df(spark, TRACKED)
    if rule == "exact":
        rows = dedup.dedup_exact(df)
    else:
        rows = dedup.dedup_by_detection(df, per_location=(rule == "location_detection"))
    assert rows.count() == kept
    got = {(r[0], r[1]): r[2] for r in ranking.count_items(rows).collect()}
    assert got == counts


def test_earliest_sighting_ignores_input_order(spark):
    rows = TRACKED + [(None, 5, None, "X", 5), (None, 5, None, "X", 5)]
    forward = rows_of(dedup.dedup_by_detection(detections_df(spark, rows)))
    backward = rows_of(dedup.dedup_by_detection(detections_df(spark, rows[::-1]).repartition(3)))
    assert forward == backward
    # Rows without an id pass through with their repeats.
    assert forward[(None, 5, None, "X", 5)] == 2


def test_replays_and_order_do_not_change_the_ranking(spark, data_dir):
    df = jobs.tables.detections(spark, f"{data_dir}/sf0.001")
    base = rows_of(ranking.top_items(df, n=2))
    replayed = df.unionByName(df.where(F.col("detection_oid") % 3 == 0))
    assert rows_of(ranking.top_items(replayed.repartition(7), n=2)) == base


def test_top_n_is_subset_of_top_n_plus_one(spark, data_dir):
    df = jobs.tables.detections(spark, f"{data_dir}/sf0.001")
    for n in (1, 2, 3):
        smaller = rows_of(ranking.top_items(df, n=n).drop("item_rank"))
        larger = rows_of(ranking.top_items(df, n=n + 1).drop("item_rank"))
        assert not (smaller - larger)


def test_counts_sum_to_distinct_rows(spark, data_dir):
    df = jobs.tables.detections(spark, f"{data_dir}/odd")
    counts = ranking.replay_free_counts(df)
    assert counts.agg(F.sum("item_count")).first()[0] == dedup.dedup_exact(dedup.zero_fill_ids(df)).count()


def test_sorted_listing_order(spark):
    df = detections_df(spark, _expand(TIES) + [(1, None, 99, None, 5)])
    rows = [tuple(r) for r in ranking.sort_counts(ranking.replay_free_counts(df)).collect()]
    assert rows[:5] == [
        (1, "BACKPACK", 3),
        (1, "LUGGAGE", 3),
        (1, "TROLLEY", 2),
        (1, None, 1),
        (1, "BICYCLE", 1),
    ]


def test_ranking_job_writes_three_columns(spark, data_dir, scratch):
    out = f"{scratch}/ranking"
    df = jobs.top_items_per_location(spark, f"{data_dir}/sf0.001", output_path=out)
    assert schema_pairs(df) == [
        ("geographical_location", "bigint"),
        ("item_rank", "string"),
        ("item_name", "string"),
    ]
    assert rows_of(spark.read.parquet(out)) == rows_of(df)


def test_settings_default_cut_is_ten():
    settings = TopItemsSettings.from_mapping({"input_path": "in", "output_path": "out"})
    assert settings.top_n == 10
    assert TopItemsSettings.from_mapping({"input_path": "a", "output_path": "b", "top_n": "-1"}).top_n == -1
    with pytest.raises(ValueError):
        TopItemsSettings.from_mapping({"input_path": "a", "output_path": "b", "top_n": "two"})
    with pytest.raises(ValueError):
        TopItemsSettings.from_mapping({"input_path": "a"})


def test_ranking_job_rejects_bad_schema(spark, scratch):
    missing = f"{scratch}/missing"
    detections_df(spark, SAMPLE).drop("item_name").write.parquet(missing)
    with pytest.raises(SchemaError):
        jobs.run_top_items(spark, TopItemsSettings(missing, f"{scratch}/out1", 2))
    mistyped = f"{scratch}/mistyped"
    detections_df(spark, SAMPLE).withColumn("detection_oid", F.col("detection_oid").cast("string")).write.parquet(
        mistyped
    )
    with pytest.raises(SchemaError):
        jobs.run_top_items(spark, TopItemsSettings(mistyped, f"{scratch}/out2", 2))


def test_narrow_integer_columns_are_widened(spark, scratch):
    narrow = f"{scratch}/narrow"
    detections_df(spark, SAMPLE).withColumn(
        "video_camera_oid", F.col("video_camera_oid").cast("int")
    ).withColumn("extra", F.lit(1)).write.parquet(narrow)
    out = jobs.run_top_items(spark, TopItemsSettings(narrow, f"{scratch}/out", 2))
    assert out.count() == 6
