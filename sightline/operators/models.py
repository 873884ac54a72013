"""Learned and statistical models over detections: a label classifier and a next-day forecast.

Both run as Spark jobs: the classifier is a Spark ML pipeline trained on the
distinct labels (one row per label, however many sightings it has), and the
forecast is a handful of grouped aggregations over hourly counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, NGram, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.columns import DAY_MS, HOUR_MS, ITEM, LOCATION, TIMESTAMP
from sightline.functions import bucket_of, floor_ms, object_type
from sightline.sources import materialize, shared_folder

# Size of the hashed feature space of the label classifier.
FEATURE_BUCKETS = 1 << 14


def _label_tokens(labels: DataFrame) -> DataFrame:
    """Lower-cased words and the characters of the label padded with spaces, as arrays."""
    text = F.lower(F.col(ITEM))
    padded = F.concat(F.lit(" "), text, F.lit(" "))
    return labels.withColumns(
        {
            "_chars": F.split(padded, ""),
            "_words": F.filter(F.split(text, "[^\\p{L}\\p{N}]+"), lambda w: F.length(w) > 0),
        }
    )


def _classifier_pipeline() -> Pipeline:
    trigrams = NGram(n=3, inputCol="_chars", outputCol="_trigrams")
    char_features = HashingTF(
        inputCol="_trigrams", outputCol="_char_tf", numFeatures=FEATURE_BUCKETS, binary=True
    )
    word_features = HashingTF(
        inputCol="_words", outputCol="_word_tf", numFeatures=FEATURE_BUCKETS, binary=True
    )
    features = VectorAssembler(inputCols=["_char_tf", "_word_tf"], outputCol="_features")
    target = StringIndexer(
        inputCol="rule_type", outputCol="_label", stringOrderType="alphabetAsc"
    )
    model = NaiveBayes(
        featuresCol="_features", labelCol="_label", predictionCol="_prediction", smoothing=0.1
    )
    return Pipeline(stages=[trigrams, char_features, word_features, features, target, model])


def distinct_labels(detections: DataFrame) -> DataFrame:
    """One row per distinct non-null label with its keyword-rule type (or null)."""
    labels = detections.where(F.col(ITEM).isNotNull()).select(ITEM).distinct()
    return labels.withColumn("rule_type", object_type(ITEM))


def train_label_classifier(labels: DataFrame) -> PipelineModel:
    """Fit the classifier on labels whose keyword rule gives a type.

    Features come from the label text only: character trigrams of the
    lower-cased label and its words, hashed into a sparse vector.
    """
    training = _label_tokens(labels.where(F.col("rule_type").isNotNull()))
    return _classifier_pipeline().fit(training)


def classify_labels(model: PipelineModel, labels: DataFrame) -> DataFrame:
    """``item_name``, ``predicted_type`` (always one of the learned types) and ``rule_type``."""
    scored = model.transform(_label_tokens(labels))
    indexer = next(s for s in model.stages if hasattr(s, "labels"))
    decode = IndexToString(
        inputCol="_prediction", outputCol="predicted_type", labels=list(indexer.labels)
    )
    return decode.transform(scored).select(ITEM, "predicted_type", "rule_type")


def label_type_classifier(detections: DataFrame) -> DataFrame:
    """Learn label-to-type from the labels the keyword rule resolves; type every distinct label.

    The distinct labels are checkpointed to the session's shared folder once, so
    the several passes of training and scoring read that small table instead of
    scanning the feed again, and a lost executor does not force a rescan. Where the
    rule resolves no label, as in an empty feed, there is nothing to learn and every
    ``predicted_type`` is null.
    """
    shared_folder(detections.sparkSession)
    labels = distinct_labels(detections).checkpoint()
    if labels.where(F.col("rule_type").isNotNull()).isEmpty():
        return labels.select(ITEM, F.lit(None).cast("string").alias("predicted_type"), "rule_type")
    model = train_label_classifier(labels)
    return classify_labels(model, labels)


def daily_type_counts(detections: DataFrame) -> DataFrame:
    """Rows per (location, object type, UTC day index) summed from hourly counts."""
    hourly = (
        detections.where(F.col(TIMESTAMP).isNotNull())
        .groupBy(LOCATION, object_type(ITEM).alias("object_type"), floor_ms(TIMESTAMP, HOUR_MS).alias("_hour"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return hourly.groupBy(LOCATION, "object_type", bucket_of("_hour", DAY_MS).alias("_day")).agg(
        F.sum("_n").alias("sightings")
    )


def forecast_next_day(
    detections: DataFrame, smoothing: float = 0.3, forecast_day: str | None = None
) -> DataFrame:
    """Forecast each (location, object type)'s rows on the day after its history.

    The history is the whole feed from its first to its last full day. A day is
    full when the network has at least a quarter of the rows of a typical day on
    it, so late stragglers or rows with a wrong date don't set its ends.
    ``forecast_day`` (default: the day after the last full one) cuts it earlier.
    The forecast is a level times a weekday factor:

    * level: exponentially weighted mean of daily rows, weight ``(1 - smoothing)``
      per day of age, days without rows counting as 0;
    * weekday factor: mean rows on the forecast day's weekday over the mean rows
      per day (1 when the group has no rows or the history is under a week).

    Days without rows enter through closed-form sums of the weights, so no
    calendar grid per group is built. Only the first and last day of the history
    (two numbers) reach the driver. A feed without times gives no rows.
    """
    daily = materialize(daily_type_counts(detections))
    if forecast_day is not None:
        target = (dt.date.fromisoformat(forecast_day) - dt.date(1970, 1, 1)).days
        daily = daily.where(F.col("_day") < target)
    totals = daily.groupBy("_day").agg(F.sum("sightings").alias("_total"))
    # The typical day is the one on which the median row lies.
    typical = totals.agg(F.percentile("_total", F.lit(0.5), F.col("_total")).alias("_typical"))
    full = totals.join(F.broadcast(typical), 4 * F.col("_total") >= F.col("_typical"))
    first, last = full.agg(F.min("_day"), F.max("_day")).first()
    if first is None:  # no history gives no groups below, whatever the days are
        first = last = target - 1 if forecast_day else 0
    if forecast_day is None:
        target = last + 1
    daily = daily.where(F.col("_day").between(first, target - 1))
    days = target - first
    keep = 1.0 - smoothing
    weight_total = (1.0 - keep**days) / smoothing
    same_weekday_days = days // 7
    age = F.lit(target - 1) - F.col("_day")
    on_weekday = F.pmod(F.col("_day") - F.lit(target), F.lit(7)) == 0
    per_group = daily.groupBy(LOCATION, "object_type").agg(
        (F.sum(F.pow(F.lit(keep), age) * F.col("sightings")) / F.lit(weight_total)).alias("level"),
        (F.sum("sightings") / F.lit(days)).alias("_mean"),
        F.sum(F.when(on_weekday, F.col("sightings")).otherwise(F.lit(0))).alias("_weekday_rows"),
    )
    if same_weekday_days > 0:
        weekday_mean = F.col("_weekday_rows") / F.lit(same_weekday_days)
        factor = F.when(F.col("_mean") > 0, weekday_mean / F.col("_mean")).otherwise(F.lit(1.0))
    else:
        factor = F.lit(1.0)
    return per_group.select(
        LOCATION,
        "object_type",
        F.date_from_unix_date(F.lit(target)).alias("forecast_day"),
        (F.col("level") * factor).alias("forecast_sightings"),
        F.col("level").alias("level_sightings"),
        factor.alias("weekday_factor"),
        F.lit(days).alias("history_days"),
    )
