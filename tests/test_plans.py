"""The physical plans have the shape wanted at scale."""

from __future__ import annotations

import contextlib
import io

import pytest

from sightline.operators import dedup, ranking
from sightline.plans import labels, locations, ranking as ranking_jobs, tables


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def detections(spark, data_dir):
    return tables.detections(spark, f"{data_dir}/sf0.001")


def test_top_items_trims_groups_before_the_shuffle(detections):
    plan = plan_of(ranking.top_items(detections, n=2))
    assert plan.count("WindowGroupLimit") >= 2
    assert "rangepartitioning" not in plan
    assert "Python" not in plan
    # The scan reads only the five columns, and only once.
    assert sum(1 for line in plan.splitlines() if line.startswith("(") and "Scan parquet" in line) == 1


def test_full_ranking_uses_no_window_over_items(detections):
    plan = plan_of(ranking.top_items(detections, n=0))
    assert "WindowGroupLimit" not in plan
    # The only window runs over the (location, count) histogram.
    assert sum(1 for line in plan.splitlines() if line.startswith("(") and ") Window" in line) == 1


def test_earliest_sighting_is_an_aggregation_not_a_window(detections):
    plan = plan_of(dedup.dedup_by_detection(detections))
    assert "Window" not in plan
    assert "Aggregate" in plan


def test_label_jobs_stay_in_the_jvm(spark, data_dir):
    plan = plan_of(labels.item_label_dictionary(spark, f"{data_dir}/sf0.001"))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_location_names_are_broadcast_after_a_size_check(spark, data_dir):
    plan = plan_of(ranking_jobs.top_items_named(spark, f"{data_dir}/sf0.001"))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    plan = plan_of(locations.unknown_location_ids(spark, f"{data_dir}/sf0.001"))
    assert "CartesianProduct" not in plan


def test_filters_reach_the_scan(detections):
    plan = plan_of(dedup.dedup_by_detection(detections.where("timestamp_detected > 0")))
    assert "PushedFilters: [IsNotNull(timestamp_detected), GreaterThan(timestamp_detected,0)" in plan


def _scans(plan: str) -> int:
    return sum(1 for line in plan.splitlines() if line.startswith("(") and "Scan parquet" in line)


def test_earliest_sighting_reads_the_table_once(detections):
    assert _scans(plan_of(dedup.dedup_by_detection(detections))) == 1
    assert _scans(plan_of(ranking.top_items(detections, n=2, dedup="detection"))) == 1


def test_full_ranking_ranks_a_stored_count_table(detections):
    # The counts are checkpointed once, so the ranking plan itself scans no raw feed.
    assert _scans(plan_of(ranking.top_items(detections, n=0))) == 0
