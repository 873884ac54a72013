"""Cases that small, clean tables don't show: long chains, folders of part files, stray dates, large tables.

All rows are made up for the tests.
"""

from __future__ import annotations

import pytest
from tests.helpers import detections_df
from pyspark.sql import functions as F

from sightline.columns import DAY_MS
from sightline.operators import models, ranking
from sightline.operators.components import link_components
from sightline.sources import SchemaError, conform_detections
from sightline.streaming import jobs

DAY0 = 20_514 * DAY_MS  # 2026-03-02


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_long_chain_is_one_component(spark):
    links = [(k, node) for k in range(300) for node in (1000 - k, 999 - k)]
    rows = link_components(spark.createDataFrame(links, "object long, camera long"), "camera", "object").collect()
    assert {(r.component_id, r.component_size) for r in rows} == {(700, 301)}


@pytest.mark.parametrize("conform, rows", [(conform_detections, detections_df)])
def test_decimal_ids_are_refused(spark, conform, rows):
    column = F.col("geographical_location_oid").cast("decimal(18,0)")
    with pytest.raises(SchemaError):
        conform(rows(spark, []).withColumn("geographical_location_oid", column))


def test_stray_dates_do_not_move_the_forecast(spark):
    rows = [(1, 1, i, "Bicycle", DAY0 + day * DAY_MS + i) for day in range(14) for i in range(100)]
    stray = [(1, 1, 1, "Bicycle", 0), (1, 1, 1, "Bicycle", DAY0 + 14 * DAY_MS), (1, 1, 1, "Bicycle", DAY0 + 27_000 * DAY_MS)]
    for some in (rows, rows + stray):
        (row,) = models.forecast_next_day(detections_df(spark, some)).collect()
        assert str(row.forecast_day) == "2026-03-16" and row.history_days == 14
        assert abs(row.forecast_sightings - 100) < 1e-6


def test_cleaned_ranking_by_hand(spark):
    rows = [
        (1, 7, 1, "red backpack", 10),  # object 1: a backpack, counted once
        (1, 7, 1, "red backpack", 10),
        (1, 7, 1, "Backpack", 20),
        (None, 7, 2, "BACKPACK", 30),  # camera 7 stands at location 1
        (1, 7, 3, "Thrashbin", 40),
        (1, 7, None, "Trolley", 50),  # no object id
        (1, 7, 4, "Trolley", None),  # no time
    ]
    found = {(r[0], r[1], r[2]) for r in ranking.top_items_cleaned(detections_df(spark, rows), n=2).collect()}
    assert found == {(1, "1", "BACKPACK"), (1, "2", "TRASHBIN")}


STREAMS = [
    jobs.stream_ingest_detections,
    jobs.stream_dedup_detections,
    jobs.stream_dedup_by_detection,
    jobs.stream_quarantine_detections,
    jobs.stream_item_counts,
    jobs.stream_hourly_item_counts,
    jobs.stream_top_items,
]


@pytest.mark.parametrize("job", STREAMS)
def test_live_jobs_read_folders_and_go_on_where_they_stopped(spark, scratch, job):
    table = f"{scratch}/detections.parquet"
    clean = [(1, 1, i, "Bicycle", DAY0 + i) for i in range(20)]
    detections_df(spark, clean).repartition(3).write.parquet(table)
    first = job(spark, scratch, output=f"{scratch}/out").count()
    assert first == {"stream_quarantine_detections": 0, "stream_item_counts": 1, "stream_hourly_item_counts": 1, "stream_top_items": 1}.get(job.__name__, 20)
    detections_df(spark, [(2, 2, 100 + i, "Trolley", DAY0 + 100 + i) for i in range(5)]).write.mode("append").parquet(table)
    second = job(spark, scratch, output=f"{scratch}/out").count()
    assert second == {"stream_quarantine_detections": 0, "stream_item_counts": 2, "stream_hourly_item_counts": 2, "stream_top_items": 2}.get(job.__name__, 25)


def test_models_of_an_empty_feed_give_no_rows(spark):
    assert models.label_type_classifier(detections_df(spark, [])).count() == 0
    assert models.forecast_next_day(detections_df(spark, [])).count() == 0
    assert models.forecast_next_day(detections_df(spark, []), forecast_day="2026-03-16").count() == 0
    unknown = models.label_type_classifier(detections_df(spark, [(1, 1, 1, "umbrella", 5)]))
    assert [tuple(r) for r in unknown.collect()] == [("umbrella", None, None)]
