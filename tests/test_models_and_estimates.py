"""Learned and approximate results, checked by held-out accuracy and error bounds."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sightline.operators import activity, dedup, models
from sightline.plans import tables


@pytest.fixture(scope="module")
def detections(spark, data_dir):
    return tables.detections(spark, f"{data_dir}/sf0.01").cache()


def test_classifier_reproduces_the_keyword_rule(spark, detections):
    labels = models.distinct_labels(detections)
    # Train on part of the labels, score the rest: the model must generalise.
    train, held_out = labels.randomSplit([0.7, 0.3], seed=17)
    model = models.train_label_classifier(train)
    scored = models.classify_labels(model, held_out.where("rule_type is not null"))
    total = scored.count()
    right = scored.where("predicted_type = rule_type").count()
    assert total > 50 and right / total >= 0.95


def test_classifier_types_every_label_the_same_way_twice(spark, detections):
    first = models.label_type_classifier(detections)
    second = models.label_type_classifier(detections)
    assert first.where("predicted_type is null").count() == 0
    assert first.count() == detections.where("item_name is not null").select("item_name").distinct().count()
    joined = first.alias("a").join(second.alias("b"), "item_name")
    assert joined.where("a.predicted_type != b.predicted_type").count() == 0
    assert set(r[0] for r in first.select("predicted_type").distinct().collect()) <= {
        "LUGGAGE", "BACKPACK", "TRASHBIN", "TROLLEY", "BICYCLE"
    }


def test_forecast_beats_yesterday_on_a_held_out_day(spark, detections):
    rows = dedup.dedup_exact(detections)
    held_out = "2026-03-26"
    forecast = models.forecast_next_day(rows, forecast_day=held_out)
    day = F.lit(held_out).cast("date")
    daily = models.daily_type_counts(rows).withColumn("_date", F.date_from_unix_date(F.col("_day").cast("int")))
    actual = daily.where(F.col("_date") == day).select("geographical_location_oid", "object_type", F.col("sightings").alias("actual"))
    yesterday = daily.where(F.col("_date") == F.date_sub(day, 1)).select(
        "geographical_location_oid", "object_type", F.col("sightings").alias("naive")
    )
    keys = ["geographical_location_oid", "object_type"]
    scored = (
        forecast.join(actual, keys, "full_outer")
        .join(yesterday, keys, "full_outer")
        .fillna({"actual": 0, "naive": 0, "forecast_sightings": 0.0})
    )
    errors = scored.agg(
        F.sum(F.abs(F.col("forecast_sightings") - F.col("actual"))).alias("model"),
        F.sum(F.abs(F.col("naive") - F.col("actual"))).alias("naive"),
        F.sum("actual").alias("total"),
        F.sum("forecast_sightings").alias("forecast_total"),
    ).first()
    # Per group the counts are small and noisy; the model must still beat
    # "same as yesterday" group by group and get the network total right.
    assert errors["model"] < errors["naive"]
    assert abs(errors["forecast_total"] - errors["total"]) < 0.05 * errors["total"]
    assert forecast.select("forecast_day").distinct().first()[0] == dt.date(2026, 3, 26)


def test_distinct_estimates_within_five_percent(spark, detections):
    approx = activity.approx_distinct_objects_per_location(detections)
    exact = (
        detections.where("detection_oid is not null")
        .groupBy("geographical_location_oid")
        .agg(F.count_distinct("detection_oid").alias("exact"), F.count(F.lit(1)).alias("rows"))
    )
    joined = approx.join(exact, approx["geographical_location_oid"].eqNullSafe(exact["geographical_location_oid"]))
    assert joined.count() == exact.count()
    assert joined.where(F.abs(F.col("distinct_objects") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0
    assert joined.where(F.col("sightings") != F.col("rows")).count() == 0
    daily = activity.approx_objects_per_location_daily(detections)
    exact_daily = activity.objects_per_location_daily(detections)
    keys = ["geographical_location_oid", "day"]
    both = daily.join(exact_daily, [daily[k].eqNullSafe(exact_daily[k]) for k in keys])
    assert both.count() == exact_daily.count()
    assert both.where(F.abs(F.col("distinct_objects") - F.col("objects")) > 0.05 * F.col("objects")).count() == 0


def test_weekly_rollup_from_daily_sketches(spark, detections):
    daily = activity.daily_object_sketches(detections)
    weekly = activity.weekly_distinct_objects(daily)
    rows = detections.where("detection_oid is not null and timestamp_detected is not null")
    exact = rows.groupBy(
        "geographical_location_oid",
        activity.week_start(F.to_date(F.timestamp_millis("timestamp_detected"))).alias("week_start"),
    ).agg(F.count_distinct("detection_oid").alias("exact"), F.count(F.lit(1)).alias("rows"))
    keys = ["geographical_location_oid", "week_start"]
    both = weekly.join(exact, [weekly[k].eqNullSafe(exact[k]) for k in keys])
    assert both.count() == exact.count() == weekly.count()
    assert both.where(F.abs(F.col("distinct_objects") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0
    assert both.where(F.col("sightings") != F.col("rows")).count() == 0
    mondays = {r[0].weekday() for r in weekly.select("week_start").distinct().collect()}
    assert mondays == {0}
