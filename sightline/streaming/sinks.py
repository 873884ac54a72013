"""Streaming sinks: append and keyed upserts, both restartable.

Progress lives in a checkpoint folder, so a stopped query resumes where it
left off. Writes made inside ``foreachBatch`` are idempotent per batch id: a
batch replayed after a failure rewrites exactly what it wrote before.

Keyed upserts are kept as a log of changed rows, with dynamic partition overwrite so
that a replayed batch replaces only its own. Batches take ``KEPT_BATCHES`` slots in
turn. Before a slot comes round again, :func:`fold_upserts` has put the rows of its
batch into a table with one row per key, so the log stays short however long the
query runs. :func:`read_upserts` gives the current table: the best row of every
key, by default its newest. A reader may use what it has planned until its slots
are written again, half a round of batches later at the earliest.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sightline.operators.dedup import OrderTerm, keep_first

BATCH_ID = "batch_id"
SLOT = "slot"
# Batches that the log of an upserted table holds at most.
KEPT_BATCHES = 64
NEWEST: tuple[OrderTerm, ...] = ((BATCH_ID, False),)


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def write_batch(rows: DataFrame, batch_id: int, path: str) -> None:
    """Store the rows of one batch in a folder of their own, replacing a previous try."""
    rows.write.mode("overwrite").parquet(f"{path}/{BATCH_ID}={batch_id}")


def start_batches(
    stream: DataFrame,
    each: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``each`` with the rows and the number of every batch; a failed batch comes again with its number."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each)
    return _trigger(writer, available_now, interval).start()


def start_append(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Append every output row to a Parquet folder; the file sink's log makes it exactly-once."""
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", path)
    )
    if query_name:
        writer = writer.queryName(query_name)
    return _trigger(writer, available_now, interval).start()


def _replace_slot(rows: DataFrame, slot: int, path: str) -> None:
    (
        rows.withColumn(SLOT, F.lit(slot))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(SLOT)
        .parquet(path)
    )


def write_upsert_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Store the changed rows of one batch in its slot, replacing a previous try."""
    _replace_slot(batch.withColumn(BATCH_ID, F.lit(batch_id).cast("long")), batch_id % KEPT_BATCHES, path)


def _last_fold(spark: SparkSession, path: str, before: int | None = None) -> tuple[int, int]:
    """Up to which batch the log is folded, and into which of the two slots; (-1, 1) before the first time.

    With ``before`` only folds of earlier batches count.
    """
    try:
        done = spark.read.parquet(f"{path}-folded/done")
    except AnalysisException:  # nothing is folded yet
        return -1, 1
    if before is not None:
        done = done.where(F.col(BATCH_ID) < before)
    last = done.agg(F.max(F.struct(BATCH_ID, SLOT)).alias("last")).first()["last"]
    return tuple(last) if last else (-1, 1)


def fold_upserts(
    spark: SparkSession, path: str, keys: Sequence[str], batch_id: int, order: Sequence[OrderTerm] = NEWEST
) -> None:
    """Put all batches up to ``batch_id`` into one table with a row per key; the current table stays the same.

    Two tables beside the log are written in turn. Which one counts is noted after
    it is complete, so a run that stops half-way leaves the other one in use. A
    batch that comes again is not folded twice: the older table is what its totals
    start from.
    """
    last, slot = _last_fold(spark, path)
    if last == batch_id:
        return
    other = 1 - slot
    current = read_upserts(spark, path, keys, order).withColumn(BATCH_ID, F.lit(batch_id).cast("long"))
    current.write.mode("overwrite").parquet(f"{path}-folded/table-{other}")
    _replace_slot(spark.range(1).select(F.lit(batch_id).cast("long").alias(BATCH_ID)), other, f"{path}-folded/done")


def log_upserts(
    rows: DataFrame, batch_id: int, path: str, keys: Sequence[str], order: Sequence[OrderTerm] = NEWEST
) -> None:
    """Store the changed rows of one batch, and fold the log when half of it is new."""
    write_upsert_batch(rows, batch_id, path)
    if (batch_id + 1) % (KEPT_BATCHES // 2) == 0:
        fold_upserts(rows.sparkSession, path, keys, batch_id, order)


def start_upserts(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    keys: Sequence[str],
    order: Sequence[OrderTerm],
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Log each batch's best row per key by ``order`` for :func:`read_upserts`."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        log_upserts(keep_first(batch, keys, order), batch_id, path, keys, order)

    return start_batches(stream, upsert, checkpoint, available_now, interval)


def logged_rows(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """All rows that make up the keyed table, with their batch; with ``before``, as it was before that batch.

    None if no row was stored yet.
    """
    folded, slot = _last_fold(spark, path, before)
    try:
        rows = spark.read.parquet(path)
    except AnalysisException:
        if before is None:
            raise
        return None
    rows = rows.where(F.col(BATCH_ID) > folded).drop(SLOT)
    if before is not None:
        rows = rows.where(F.col(BATCH_ID) < before)
    if folded >= 0:
        rows = rows.unionByName(spark.read.parquet(f"{path}-folded/table-{slot}"))
    return rows


def read_upserts(
    spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[OrderTerm] = NEWEST
) -> DataFrame:
    """The current keyed table: for every key, its first row by ``order``."""
    return keep_first(logged_rows(spark, path), keys, order).drop(BATCH_ID)


def running_totals(changes: DataFrame, batch_id: int, path: str, keys: Sequence[str], total: str) -> DataFrame:
    """``changes`` with what the table at ``path`` held for their keys before this batch added to ``total``."""
    rows = changes.withColumn("_changed", F.lit(True))
    earlier = logged_rows(changes.sparkSession, path, before=batch_id)
    if earlier is not None:
        stored = keep_first(earlier, keys, NEWEST).drop(BATCH_ID)
        rows = rows.unionByName(stored.withColumn("_changed", F.lit(False)))
    sums = rows.groupBy(*keys).agg(F.sum(total).alias(total), F.max("_changed").alias("_changed"))
    return sums.where("_changed").drop("_changed")
