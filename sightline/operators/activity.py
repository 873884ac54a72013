"""Activity over time: daily, hourly and sliding-window counts, and daily anomalies.

Days and windows come from integer arithmetic on epoch milliseconds (see
:mod:`sightline.functions.time`), so no result depends on the session time zone.
Distinct counts are planned by Spark as two-level aggregations (first per
group and id, then per group), which combine map-side and so tolerate a group
that holds a large share of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.columns import (
    CAMERA,
    COUNT,
    DETECTION,
    HOUR_MS,
    ITEM,
    LOCATION,
    LOCATION_NAME,
    TIMESTAMP,
)
from sightline.functions import floor_ms, object_type, utc_day
from sightline.operators.dedup import dedup_by_detection
from sightline.operators.ranking import rank_items

# Size of the distinct-count sketch: 2^14 slots. The sketch keeps exact lists of
# hashed ids while a group is small and switches to HyperLogLog (about 0.8%
# relative standard error) when it grows, so small groups are not thrown off by
# a single slot collision.
SKETCH_LG_K = 14


def approx_distinct(column: str, lg_k: int = SKETCH_LG_K):
    """Estimated number of distinct values, from a mergeable HyperLogLog sketch."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k)).cast("double")


def _timed(df: DataFrame) -> DataFrame:
    return df.where(F.col(TIMESTAMP).isNotNull())


def camera_daily_counts(df: DataFrame) -> DataFrame:
    """Per camera (null a group) and UTC day: rows and distinct non-null detection ids."""
    return (
        _timed(df)
        .groupBy(CAMERA, utc_day(TIMESTAMP).alias("day"))
        .agg(F.count(F.lit(1)).alias("sightings"), F.count_distinct(DETECTION).alias("objects"))
    )


def _located_objects(df: DataFrame) -> DataFrame:
    return df.where(F.col(DETECTION).isNotNull())


def objects_per_location_daily(df: DataFrame) -> DataFrame:
    """Per location (null a group) and UTC day: exact distinct objects and stored rows."""
    return (
        _timed(_located_objects(df))
        .groupBy(LOCATION, utc_day(TIMESTAMP).alias("day"))
        .agg(F.count_distinct(DETECTION).alias("objects"), F.count(F.lit(1)).alias("sightings"))
    )


def approx_objects_per_location_daily(df: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Like :func:`objects_per_location_daily` with a sketch estimate of distinct objects.

    Each group keeps one small sketch, merged map-side, instead of shuffling
    every (group, id) pair as the exact count does.
    """
    return (
        _timed(_located_objects(df))
        .groupBy(LOCATION, utc_day(TIMESTAMP).alias("day"))
        .agg(
            approx_distinct(DETECTION, lg_k).alias("distinct_objects"),
            F.count(F.lit(1)).alias("sightings"),
        )
    )


def approx_distinct_objects_per_location(df: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct objects per location over the whole feed, with exact row counts."""
    return (
        _located_objects(df)
        .groupBy(LOCATION)
        .agg(
            approx_distinct(DETECTION, lg_k).alias("distinct_objects"),
            F.count(F.lit(1)).alias("sightings"),
        )
    )


def daily_object_sketches(df: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per location and UTC day, a mergeable sketch of the distinct objects and the row count.

    The sketches (binary) can be stored and later merged into any longer period
    without reading the raw rows again.
    """
    return (
        _timed(_located_objects(df))
        .groupBy(LOCATION, utc_day(TIMESTAMP).alias("day"))
        .agg(
            F.hll_sketch_agg(DETECTION, lg_k).alias("objects_sketch"),
            F.count(F.lit(1)).alias("sightings"),
        )
    )


def week_start(day: Column | str) -> Column:
    """The Monday starting the ISO week of a date (1970-01-05 was a Monday)."""
    day = F.col(day) if isinstance(day, str) else day
    return F.date_sub(day, F.pmod(F.datediff(day, F.lit("1970-01-05").cast("date")), F.lit(7)))


def weekly_distinct_objects(daily_sketches: DataFrame) -> DataFrame:
    """Estimated distinct objects per location and week, merged from daily sketches."""
    weekly = daily_sketches.groupBy(LOCATION, week_start("day").alias("week_start")).agg(
        F.hll_union_agg("objects_sketch").alias("_sketch"),
        F.sum("sightings").alias("sightings"),
        F.count(F.lit(1)).alias("active_days"),
    )
    return weekly.select(
        LOCATION,
        "week_start",
        F.hll_sketch_estimate("_sketch").cast("double").alias("distinct_objects"),
        "sightings",
        "active_days",
    )


def object_type_daily_trend(df: DataFrame) -> DataFrame:
    """Tracked objects per UTC day and object type, each object counted once.

    Every object counts on the day of its earliest sighting, under the type of
    that sighting's label (null type a group); rows without id or time are left out.
    """
    rows = df.where(F.col(DETECTION).isNotNull() & F.col(TIMESTAMP).isNotNull())
    firsts = dedup_by_detection(rows)
    return firsts.groupBy(utc_day(TIMESTAMP).alias("day"), object_type(ITEM).alias("object_type")).agg(
        F.count(F.lit(1)).alias("objects")
    )


def type_mix_agreement(cameras: DataFrame, sensors: DataFrame, width_ms: int = HOUR_MS) -> DataFrame:
    """How well two feeds agree on the mix of object types, per location and time window.

    Both inputs are detection-shaped, replay-free rows with a time. Per
    (location, window) seen by both feeds: each feed's rows, and the
    total-variation distance between their object-type shares (half the sum of
    absolute share differences over types, null type included): 0 for the same
    mix, 1 for disjoint ones.
    """
    def mix(rows: DataFrame, side: str) -> DataFrame:
        return rows.where(F.col(TIMESTAMP).isNotNull()).groupBy(
            LOCATION,
            floor_ms(TIMESTAMP, width_ms).alias("hour_start_ms"),
            object_type(ITEM).alias("object_type"),
        ).agg(F.count(F.lit(1)).alias(side))

    keys = [LOCATION, "hour_start_ms"]
    cam, sen = mix(cameras, "_cam"), mix(sensors, "_sen")
    on = [cam[k].eqNullSafe(sen[k]) for k in (*keys, "object_type")]
    joined = cam.join(sen, on, "full_outer").select(
        *[F.coalesce(cam[k], sen[k]).alias(k) for k in keys],
        F.coalesce(cam["_cam"], F.lit(0)).alias("_cam"),
        F.coalesce(sen["_sen"], F.lit(0)).alias("_sen"),
    )
    totals = Window.partitionBy(*keys)
    shares = joined.withColumns(
        {"camera_rows": F.sum("_cam").over(totals), "sensor_rows": F.sum("_sen").over(totals)}
    ).where((F.col("camera_rows") > 0) & (F.col("sensor_rows") > 0))
    gap = F.abs(F.col("_cam") / F.col("camera_rows") - F.col("_sen") / F.col("sensor_rows"))
    return shares.groupBy(*keys, "camera_rows", "sensor_rows").agg((F.sum(gap) / 2).alias("type_distance"))


def hourly_item_counts(df: DataFrame, width_ms: int = HOUR_MS) -> DataFrame:
    """Rows per (location, object type, fixed window start); null location and type are groups."""
    return (
        _timed(df)
        .groupBy(
            LOCATION,
            object_type(ITEM).alias("object_type"),
            floor_ms(TIMESTAMP, width_ms).alias("window_start_ms"),
        )
        .agg(F.count(F.lit(1)).alias("sightings"))
    )


def sliding_item_counts(
    df: DataFrame, width_ms: int = HOUR_MS, slide_ms: int = 15 * 60_000
) -> DataFrame:
    """Rows per (location, object type, window) for windows ``[s, s + width)``, ``s`` every slide.

    Rows are first counted per slide-wide slice, so each slice (not each row) is
    then added to the ``width / slide`` windows that cover it.
    """
    if width_ms % slide_ms:
        raise ValueError("window width must be a multiple of the slide")
    per_slice = hourly_item_counts(df, slide_ms)
    offsets = F.array(*[F.lit(k * slide_ms) for k in range(width_ms // slide_ms)])
    covering = per_slice.withColumn("_offset", F.explode(offsets)).withColumn(
        "window_start_ms", F.col("window_start_ms") - F.col("_offset")
    )
    return covering.groupBy(LOCATION, "object_type", "window_start_ms").agg(
        F.sum("sightings").alias("sightings")
    )


def daily_top_items(df: DataFrame) -> DataFrame:
    """The most detected label or labels per location and UTC day, ties kept, with the count."""
    per_day = df.withColumn("_day", utc_day(TIMESTAMP))
    counts = per_day.groupBy(LOCATION, "_day", ITEM).agg(F.count(F.lit(1)).alias(COUNT))
    keyed = counts.withColumn("_group", F.struct(LOCATION, "_day"))
    leaders = rank_items(keyed, n=1, key="_group")
    return leaders.select(F.col(LOCATION).alias(LOCATION_NAME), F.col("_day").alias("day"), ITEM, COUNT)


def camera_count_anomalies(df: DataFrame, threshold: int = 3) -> DataFrame:
    """Camera-days whose row count is more than ``threshold`` population deviations from the camera's mean.

    The per-camera statistics are computed over the small camera-day table
    (one row per camera and active day), not over the raw rows. The outlier test
    ``|x - mean| > t * sd`` is decided exactly, on integers, in the equivalent
    form ``(n x - S)^2 > t^2 (n Q - S^2)`` with ``n`` days, ``S`` the sum and ``Q``
    the sum of squares of the daily counts, so a day exactly on the boundary is
    never flagged by a rounding error.
    """
    per_day = (
        df.where(F.col(CAMERA).isNotNull() & F.col(TIMESTAMP).isNotNull())
        .groupBy(CAMERA, utc_day(TIMESTAMP).alias("day"))
        .agg(F.count(F.lit(1)).alias("sightings"))
    )
    camera = Window.partitionBy(CAMERA)
    exact = "decimal(38,0)"
    x = F.col("sightings").cast(exact)
    stats = per_day.withColumns(
        {
            "mean_sightings": F.avg("sightings").over(camera),
            "std_sightings": F.stddev_pop("sightings").over(camera),
            "_n": F.count(F.lit(1)).over(camera).cast(exact),
            "_s": F.sum(x).over(camera),
            "_q": F.sum(x * x).over(camera),
        }
    )
    spread = F.col("_n") * F.col("_q") - F.col("_s") * F.col("_s")
    offset = F.col("_n") * x - F.col("_s")
    limit = F.lit(int(threshold) ** 2).cast(exact)
    outlier = (spread > 0) & (offset * offset > limit * spread)
    z = (F.col("sightings") - F.col("mean_sightings")) / F.col("std_sightings")
    return stats.where(outlier).select(
        CAMERA, "day", "sightings", "mean_sightings", "std_sightings", z.alias("z")
    )


def label_drift_per_camera(df: DataFrame) -> DataFrame:
    """How far each camera's mix of raw label spellings moved since its previous active week.

    Expects replay-free rows; those without camera or time (also time 0) are left
    out. ``drift`` is half the sum of the absolute changes of all shares: 0 for the
    same mix, 1 when no spelling is common, null in a camera's first week.
    """
    rows = df.where(F.col(CAMERA).isNotNull() & (F.col(TIMESTAMP) != 0))
    week = week_start(utc_day(TIMESTAMP)).alias("week_start")
    spelled = rows.groupBy(CAMERA, week, ITEM).agg(F.count(F.lit(1)).alias("n"))
    following = F.lead("week_start").over(Window.partitionBy(CAMERA).orderBy("week_start"))
    weeks = spelled.groupBy(CAMERA, "week_start").agg(F.sum("n").alias("total")).withColumn("following", following)

    # Each share counts for its own week, and against the camera's next one.
    share = F.col("n") / F.col("total")
    own = F.struct(F.col("week_start"), F.col("n"), share.alias("change"), F.lit(False).alias("earlier"))
    against = F.struct(
        F.col("following").alias("week_start"), F.lit(0).cast("long").alias("n"), (-share).alias("change"), F.lit(True).alias("earlier")
    )
    changes = (
        spelled.join(weeks, [CAMERA, "week_start"])
        .select(CAMERA, ITEM, F.inline(F.array(own, against)))
        .where(F.col("week_start").isNotNull())
        .groupBy(CAMERA, "week_start", ITEM)
        .agg(F.sum("n").alias("n"), F.sum("change").alias("change"), F.max("earlier").alias("earlier"))
    )
    untyped = F.sum(F.when(object_type(ITEM).isNull(), F.col("n")).otherwise(0))
    return changes.groupBy(CAMERA, "week_start").agg(
        F.sum("n").alias("sightings"),
        F.count(F.when(F.col("n") > 0, 1)).alias("spellings"),
        (untyped / F.sum("n")).alias("untyped_share"),
        F.when(F.max("earlier"), F.sum(F.abs("change")) / 2).alias("drift"),
    )
