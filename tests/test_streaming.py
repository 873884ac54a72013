"""Live jobs: arrivals in steps on one checkpoint, late data, and restarts."""

from __future__ import annotations

import os
import shutil
from collections import Counter
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from sightline.operators import ranking
from sightline.plans import tables
from sightline.streaming import jobs
from tests.helpers import detections_df, rows_of

BASE = 1_700_000_000_000


def _arrive(spark, folder, step, rows):
    """Write one arrival as its own Parquet file in the feed folder."""
    detections_df(spark, rows).coalesce(1).write.mode("overwrite").parquet(f"{folder}/_staging{step}")
    staged = spark.read.parquet(f"{folder}/_staging{step}").inputFiles()
    for i, path in enumerate(staged):
        shutil.copy(urlsplit(path).path, f"{folder}/feed/arrival-{step}-{i}.parquet")


@pytest.fixture()
def feed(scratch):
    os.makedirs(f"{scratch}/feed")
    return scratch


def test_one_sighting_per_object_across_arrivals(spark, feed):
    run = dict(output=f"{feed}/out", checkpoint=f"{feed}/chk", file_pattern="*.parquet")
    steps = [
        [(1, 1, 1, "a", BASE), (1, 1, 1, "a", BASE), (1, 1, 2, "a", BASE + 1000)],
        [(1, 1, 1, "a", BASE + 60_000), (1, 1, 3, "a", BASE + 3_600_000)],
        [(1, 1, 4, "a", BASE), (1, 1, 1, "a", BASE + 3_660_000)],
    ]
    emitted = []
    for step, rows in enumerate(steps):
        _arrive(spark, feed, step, rows)
        out = jobs.stream_dedup_by_detection(spark, f"{feed}/feed", **run)
        emitted.append({(r["detection_oid"], r["timestamp_detected"] - BASE) for r in out.collect()})
    assert emitted[0] == {(1, 0), (2, 1000)}
    assert emitted[1] - emitted[0] == {(3, 3_600_000)}
    assert emitted[2] - emitted[1] == {(1, 3_660_000)}


def test_ingest_restart_loses_and_repeats_nothing(spark, feed, data_dir):
    source = tables.detections(spark, f"{data_dir}/odd")
    parts = source.randomSplit([1.0, 1.0, 1.0], seed=5)
    run = dict(output=f"{feed}/out", checkpoint=f"{feed}/chk", file_pattern="*.parquet")
    for step, part in enumerate(parts):
        _arrive(spark, feed, step, [tuple(r) for r in part.collect()])
        landed = jobs.stream_ingest_detections(spark, f"{feed}/feed", **run)
    again = jobs.stream_ingest_detections(spark, f"{feed}/feed", **run)
    assert rows_of(landed) == rows_of(source)
    assert rows_of(again) == rows_of(source)


def test_counts_do_not_depend_on_how_input_is_split(spark, feed, data_dir):
    source = tables.detections(spark, f"{data_dir}/sf0.001")
    # Arrivals in time order, so no row is later than the watermark.
    ordered = source.orderBy(F.col("timestamp_detected").asc_nulls_first())
    rows = [tuple(r) for r in ordered.collect()]
    third = len(rows) // 3
    run = dict(output=f"{feed}/counts", checkpoint=f"{feed}/chk", file_pattern="*.parquet")
    for step, chunk in enumerate([rows[:third], rows[third : 2 * third], rows[2 * third :]]):
        _arrive(spark, feed, step, chunk)
        counts = jobs.stream_item_counts(spark, f"{feed}/feed", **run)
        ranking_now = jobs.stream_top_items(
            spark, f"{feed}/feed", output=f"{feed}/rank", checkpoint=f"{feed}/chk-rank", file_pattern="*.parquet"
        )
    assert rows_of(counts) == rows_of(ranking.replay_free_counts(source))
    assert rows_of(ranking_now) == rows_of(ranking.top_items(source, n=2))


def test_hourly_counts_upsert_changed_windows(spark, feed):
    run = dict(output=f"{feed}/hourly", checkpoint=f"{feed}/chk", file_pattern="*.parquet")
    _arrive(spark, feed, 0, [(1, 1, 1, "luggage", BASE), (1, 1, 2, "Luggage", BASE + 10)])
    first = rows_of(jobs.stream_hourly_item_counts(spark, f"{feed}/feed", **run))
    _arrive(spark, feed, 1, [(1, 1, 3, "LUGGAGE", BASE + 20), (1, 1, 3, "LUGGAGE", BASE + 20)])
    second = rows_of(jobs.stream_hourly_item_counts(spark, f"{feed}/feed", **run))
    hour = BASE - BASE % 3_600_000
    assert first == Counter({(1, "LUGGAGE", hour, 2): 1})
    assert second == Counter({(1, "LUGGAGE", hour, 3): 1})


def test_live_ranking_admits_a_label_that_climbs_later(spark, feed):
    run = dict(output=f"{feed}/rank", checkpoint=f"{feed}/chk", file_pattern="*.parquet")

    def sightings(label, count, start):
        return [(1, 1, start + i, label, BASE + start + i) for i in range(count)]

    _arrive(spark, feed, 0, sightings("A", 3, 0) + sightings("B", 2, 100) + sightings("C", 1, 200))
    first = rows_of(jobs.stream_top_items(spark, f"{feed}/feed", **run))
    _arrive(spark, feed, 1, sightings("C", 3, 300) + sightings("D", 2, 400))
    second = rows_of(jobs.stream_top_items(spark, f"{feed}/feed", **run))
    assert first == Counter({(1, "1", "A"): 1, (1, "2", "B"): 1})
    # C now has 4, A 3, and B and D tie at 2 below the cut.
    assert second == Counter({(1, "1", "C"): 1, (1, "2", "A"): 1})
    _arrive(spark, feed, 2, sightings("D", 1, 500))
    third = rows_of(jobs.stream_top_items(spark, f"{feed}/feed", **run))
    assert third == Counter({(1, "1", "C"): 1, (1, "2", "A"): 1, (1, "2", "D"): 1})


def test_positions_do_not_depend_on_arrival(spark, feed, data_dir):
    source = tables.detections(spark, f"{data_dir}/odd")
    run = dict(output=f"{feed}/out", checkpoint=f"{feed}/chk", file_pattern="*.parquet", max_files_per_trigger=1)
    later_first = source.where("timestamp_detected % 3 = 0"), source.where("timestamp_detected % 3 <> 0"), source.limit(500)
    for step, part in enumerate(later_first):
        _arrive(spark, feed, step, [tuple(r) for r in part.collect()])
        live = jobs.stream_object_positions(spark, f"{feed}/feed", **run)
    assert rows_of(live) == rows_of(jobs.stream_object_positions(spark, f"{data_dir}/odd"))


def test_a_sensor_confirms_a_sighting_of_an_earlier_arrival(spark, feed):
    schema = "site_oid bigint, sensor_oid bigint, track_oid bigint, object_label string, observed_at_ms bigint, sensor_kind string, confidence double"
    observed = [(1, 5, 1, "bicycle", BASE + 10_000, "radar", None), (1, 5, 1, "bicycle", BASE + 60_000, "radar", 0.5)]

    def run(sensors):
        spark.createDataFrame(sensors, schema).coalesce(1).write.mode("append").parquet(f"{feed}/sensors")
        table = jobs.stream_sensor_confirmations(
            spark, f"{feed}/feed", f"{feed}/out", f"{feed}/chk", file_pattern="*.parquet", sensors_path=f"{feed}/sensors"
        )
        return {(r.detection_oid, r.confirmed) for r in table.collect()}

    _arrive(spark, feed, 0, [(1, 1, 1, "Bicycle", BASE), (1, 1, 2, "trolley", BASE), (2, 1, 3, "Bicycle", BASE), (1, 1, 4, "?", BASE)])
    assert run([]) == {(1, False), (2, False), (3, False)}
    _arrive(spark, feed, 1, [(1, None, 5, "red bicycle", BASE + 70_001), (1, 1, 1, "Bicycle", BASE)])
    assert run(observed) == {(1, True), (2, False), (3, False), (5, False)}


def test_neighbours_of_the_live_table_are_ignored(spark, scratch):
    rows = detections_df(spark, [(1, 1, 1, "a", BASE)])
    for name in ("detections.parquet", "detections.parquet.bak"):
        rows.write.parquet(f"{scratch}/{name}")
    assert jobs.stream_ingest_detections(spark, scratch).count() == 1


@pytest.mark.parametrize("name, rows", [
    ("stream_dedup_detections", 3000),
    ("stream_hourly_item_counts", 51),
    ("stream_item_counts", 1),
    ("stream_top_items", 1),
])
def test_a_long_first_batch_leaves_only_its_last_minutes_to_remember(spark, feed, name, rows):
    """Made-up minutes of one camera; a replay of the last one comes in the next batch."""
    job, run = getattr(jobs, name), dict(output=f"{feed}/out", checkpoint=f"{feed}/chk", file_pattern="*.parquet")
    minutes = [(1, 1, i, "Bicycle", BASE + i * 60_000) for i in range(3000)]
    _arrive(spark, feed, 0, minutes + minutes[:100])
    first = job(spark, f"{feed}/feed", **run)
    assert first.count() == rows
    before = rows_of(first)
    _arrive(spark, feed, 1, minutes[-1:])
    assert rows_of(job(spark, f"{feed}/feed", **run)) == before
    assert not os.path.exists(f"{feed}/chk/query/state")
    assert spark.read.parquet(f"{feed}/chk/recent/slot=0").count() == 10


def test_a_sighting_meets_one_stretch_of_sensor_time(spark):
    """Made-up times around one busy moment: confirmed up to exactly ten seconds away, each sighting once."""
    sensed = spark.range(2000).selectExpr("1L geographical_location_oid", "'BICYCLE' kind", f"{BASE} + id timestamp_detected")
    times = [-10_001, -10_000, -1, 0, 1000, 1999, 11_999, 12_000]
    seen = detections_df(spark, [(1, 1, i, "Bicycle", BASE + t) for i, t in enumerate(times)]).withColumn("kind", F.lit("BICYCLE"))
    found = jobs.with_confirmation(seen, sensed).collect()
    assert sorted((r.detection_oid, r.confirmed) for r in found) == [(i, int(-10_000 <= t <= 11_999)) for i, t in enumerate(times)]
