"""Removing replays and repeat sightings.

Two notions of "duplicate" exist in a detection feed:

* an exact replay from at-least-once ingestion, equal in every column; and
* a repeat sighting of one tracked object (same detection id) at another time,
  camera or location.

Both are expressed as aggregations rather than windows, so Spark combines rows
map-side before the shuffle. A replay group or a detection id that holds a third
of all rows then still leaves each map task as one row per key, instead of
landing whole in a single reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.columns import CAMERA, DETECTION, ID_COLUMNS, ITEM, LOCATION, TIMESTAMP

# One ordering term: (column, ascending). Nulls always sort last.
OrderTerm = tuple[str, bool]


def zero_fill_ids(df: DataFrame, columns: Sequence[str] = ID_COLUMNS) -> DataFrame:
    """Missing location, camera, detection id and time read as 0; a missing label stays missing.

    A null location therefore merges with a real location 0 in any later grouping.
    """
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast("bigint")) for c in columns})


def dedup_exact(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep one copy of rows equal in all ``columns`` (default: every column); nulls match nulls."""
    return df.dropDuplicates(list(columns) if columns else df.columns)


def row_multiplicity(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct row with ``copies``, the number of stored rows equal to it."""
    cols = list(columns) if columns else df.columns
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[OrderTerm]) -> DataFrame:
    """One row per distinct ``keys``: the first by ``order``, nulls last in every term.

    Implemented as ``min(struct(order terms, other columns))`` grouped by the keys,
    which Spark aggregates partially on the map side. The row is put together again
    from the keys and the struct, so each column is shuffled once. Rows tied on
    every order term are told apart by their other columns, in table order.
    """
    values = {c: F.col(c) for c in keys}
    terms: list[Column] = []
    for i, (name, ascending) in enumerate(t for t in order if t[0] not in values):
        terms += [F.col(name).isNull().alias(f"n{i}"), (F.col(name) if ascending else -F.col(name)).alias(f"v{i}")]
        kept = F.col(f"first.v{i}")
        values[name] = kept if ascending else -kept
    for i, name in enumerate(c for c in df.columns if c not in values):
        terms.append(F.col(name).alias(f"c{i}"))
        values[name] = F.col(f"first.c{i}")
    first = df.groupBy(*keys).agg(F.min(F.struct(*terms)).alias("first"))
    return first.select(*[values[c].alias(c) for c in df.columns])


EARLIEST_SIGHTING: tuple[OrderTerm, ...] = (
    (TIMESTAMP, True),
    (CAMERA, True),
    (LOCATION, True),
    (ITEM, True),
)


def keep_first_per_id(
    df: DataFrame, id_column: str, order: Sequence[OrderTerm], keys: Sequence[str] = ()
) -> DataFrame:
    """:func:`keep_first` per (``keys``, ``id_column``), passing rows with a null id through.

    One pass: each row without an id is its own group, keyed by a generated row
    id, so no second scan and union are needed; repeats of such rows all stay.
    """
    anonymous = F.when(F.col(id_column).isNull(), F.monotonically_increasing_id())
    grouped = df.withColumn("_anonymous", anonymous)
    return keep_first(grouped, [*keys, id_column, "_anonymous"], order).drop("_anonymous")


def dedup_by_detection(df: DataFrame, per_location: bool = False) -> DataFrame:
    """One sighting per tracked object: the earliest of each detection id survives.

    Ties go to the smallest camera, then location, then item (code-point order),
    nulls last in each. With ``per_location`` an object keeps one sighting per
    location it was seen at (a null location counting as one location). Rows
    without a detection id pass through unchanged, repeats included; no value is
    zero-filled. The input is read once (see :func:`keep_first_per_id`).
    """
    keys = [LOCATION] if per_location else []
    order = [t for t in EARLIEST_SIGHTING if not (per_location and t[0] == LOCATION)]
    return keep_first_per_id(df, DETECTION, order, keys=keys)
