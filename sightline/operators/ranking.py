"""Counting items per location and ranking them, ties kept.

``rank = 1 + number of items at the same location with a higher count``: ties
share a rank and leave a gap after them, so a cut at rank ``n`` can return more
than ``n`` rows. The item text never breaks a tie.

Two physical strategies give that rank:

* with a cut (``n >= 1``) a ``rank()`` window followed by the filter, which
  Catalyst turns into a ``WindowGroupLimit`` that already trims each group on the
  map side, so a location with millions of distinct labels sends only its leaders
  through the shuffle;
* without a cut, a count histogram: per location, how many items have each count.
  A running sum over that histogram (at most ``sqrt(2 * rows)`` distinct counts per
  location) gives every count its rank, and a join hands the rank back to the
  items. That small table is broadcast after its size is measured, so the items
  of a busy location stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.columns import COUNT, ITEM, LOCATION, LOCATION_NAME, RANK
from sightline.operators.dedup import dedup_by_detection, dedup_exact, zero_fill_ids
from sightline.operators.quality import clean_detections
from sightline.sources.workspace import broadcast_if_small, materialize

# Which rows count once before counting: exact replays only, one sighting per
# tracked object, or one sighting per tracked object and location.
DEDUP_RULES = ("exact", "detection", "location_detection")


def count_items(df: DataFrame, key: str = LOCATION, item: str = ITEM) -> DataFrame:
    """Rows per (key, item) as ``item_count`` (64-bit); a null item is a group of its own."""
    return df.groupBy(key, item).agg(F.count(F.lit(1)).alias(COUNT))


def _window_rank(counts: DataFrame, key: str, count_col: str, n: int) -> DataFrame:
    by_count = Window.partitionBy(key).orderBy(F.col(count_col).desc())
    return counts.withColumn(RANK, F.rank().over(by_count)).where(F.col(RANK) <= n)


def _histogram_rank(counts: DataFrame, key: str, count_col: str) -> DataFrame:
    # The counts are read twice (histogram and join): pass a materialized table
    # (see sightline.sources.materialize) when they come from a large input.
    same = counts.groupBy(key, count_col).agg(F.count(F.lit(1)).alias("_items"))
    above = (
        Window.partitionBy(key)
        .orderBy(F.col(count_col).desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = same.select(
        F.col(key).alias("_key"),
        F.col(count_col).alias("_count"),
        (F.coalesce(F.sum("_items").over(above), F.lit(0)) + 1).cast("int").alias(RANK),
    )
    on = counts[key].eqNullSafe(ranks["_key"]) & (counts[count_col] == ranks["_count"])
    return counts.join(broadcast_if_small(ranks), on, "inner").drop("_key", "_count")


def rank_items(
    counts: DataFrame, n: int | None = None, key: str = LOCATION, count_col: str = COUNT
) -> DataFrame:
    """Add ``item_rank`` (int) within ``key`` by descending count, keeping ranks ``<= n``.

    ``n`` of None, 0 or below keeps the full ranking.
    """
    if n is not None and n >= 1:
        return _window_rank(counts, key, count_col, n)
    return _histogram_rank(counts, key, count_col)


def format_ranking(ranked: DataFrame, key: str = LOCATION, out_key: str = LOCATION_NAME) -> DataFrame:
    """The three output columns: the key id, the rank as decimal text, the item."""
    return ranked.select(
        F.col(key).alias(out_key),
        F.col(RANK).cast("string").alias(RANK),
        F.col(ITEM),
    )


def sort_counts(counts: DataFrame, key: str = LOCATION) -> DataFrame:
    """Counts ordered by key ascending, count descending, then item (null first)."""
    return counts.orderBy(
        F.col(key).asc_nulls_first(), F.col(COUNT).desc(), F.col(ITEM).asc_nulls_first()
    )


def replay_free_counts(detections: DataFrame, key: str = LOCATION) -> DataFrame:
    """The ranking job's counts: zero-fill ids, drop exact replays, count per (key, item)."""
    return count_items(dedup_exact(zero_fill_ids(detections)), key=key)


def top_items(
    detections: DataFrame, n: int | None = 10, key: str = LOCATION, dedup: str = "exact"
) -> DataFrame:
    """Top ``n`` item labels per location after removing exact replays, ties kept.

    Null ids and times read as 0, labels are compared exactly as stored, and the
    output has the id as ``geographical_location``, the rank as text and the item.
    ``n <= 0`` returns the full ranking (its count table is first checkpointed to
    the shared folder, one job). ``dedup="detection"`` first keeps each
    tracked object's earliest sighting, ``"location_detection"`` its earliest per
    location (both before the zero fill, so missing ids are not merged as id 0).
    """
    if dedup not in DEDUP_RULES:
        raise ValueError(f"dedup must be one of {DEDUP_RULES}, got {dedup!r}")
    if dedup != "exact":
        detections = dedup_by_detection(detections, per_location=(dedup == "location_detection"))
    counts = replay_free_counts(detections, key=key)
    if n is None or n < 1:
        # The full ranking reads the counts twice; keep one stored copy of them.
        counts = materialize(counts)
    return format_ranking(rank_items(counts, n=n, key=key), key=key)


def top_items_cleaned(detections: DataFrame, n: int | None = 10) -> DataFrame:
    """Top ``n`` object types per location over cleaned detections, each object counted once.

    See :func:`sightline.operators.quality.clean_detections`; a location that
    stays unknown after the repair is ranked as a group of its own.
    """
    cleaned = clean_detections(detections)
    return format_ranking(rank_items(count_items(cleaned), n=n))
