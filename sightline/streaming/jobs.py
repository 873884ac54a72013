"""Live versions of the detection jobs.

Each ``start_*`` function starts a query on a streaming DataFrame. Each
``stream_*`` function runs one end to end on a folder of arriving Parquet files
(those matching ``file_pattern``): it starts the query with a checkpoint,
processes what is available, stops, and returns the result table read back from
its output. Run again on the same output after more files arrive, it picks up
only the new files. ``max_files_per_trigger`` bounds one batch; use it only where
files arrive in order of time, as rows of later batches that are more than five
minutes older than the latest one are dropped.

Batches are worked on by ordinary joins and aggregations, which spill to disk, and
what later batches need is kept in Parquet tables. So a first batch may hold the
whole history of a feed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sightline.columns import (
    CAMERA,
    COUNT,
    DETECTION,
    DETECTION_COLUMNS,
    DETECTION_SCHEMA,
    HOUR_MS,
    ITEM,
    LOCATION,
    TIMESTAMP,
)
from sightline.functions import bucket_of, floor_ms, object_type
from sightline.operators.dedup import OrderTerm, zero_fill_ids
from sightline.operators.quality import with_reasons
from sightline.operators.ranking import format_ranking, rank_items
from sightline.sources import from_sensor_events, job_folder, shared_folder
from sightline.streaming.replays import Replays
from sightline.streaming.sinks import (
    BATCH_ID,
    log_upserts,
    logged_rows,
    read_upserts,
    running_totals,
    start_append,
    start_batches,
    start_upserts,
    write_batch,
)
from sightline.streaming.sources import read_detection_stream, read_sensor_stream

# The live tables inside a table folder, each one file or a folder of part files. A live
# source takes a single file only through a pattern; these match the one name and no other.
DETECTIONS_FILES = "detections.parque[t]"
SENSOR_FILES = "sensor_events.parque[t]"
# Which sighting tells where an object is: its latest.
LATEST_SIGHTING: tuple[OrderTerm, ...] = (("last_seen", False), (LOCATION, True), (CAMERA, True))
# Once confirmed, a sighting stays so.
CONFIRMED_FIRST: tuple[OrderTerm, ...] = (("confirmed", False),)
# How far apart in time a camera and another sensor may see the same thing.
WITHIN_MS = 10_000


@dataclass(frozen=True)
class StreamPaths:
    """Where a live job reads from, writes to and keeps its progress."""

    source: str
    output: str
    checkpoint: str
    max_files_per_trigger: int | None = None

    @classmethod
    def for_tables(
        cls,
        spark: SparkSession,
        tables_dir: str,
        name: str,
        output: str | None = None,
        checkpoint: str | None = None,
        file_pattern: str | None = DETECTIONS_FILES,
        max_files_per_trigger: int | None = None,
    ) -> StreamPaths:
        """Progress belongs to the output: without ``checkpoint`` it is kept beside it."""
        output = (output or f"{job_folder(spark, name)}/output").rstrip("/")
        return cls(
            source=f"{tables_dir}/{file_pattern}" if file_pattern else tables_dir,
            output=output,
            checkpoint=checkpoint or f"{output}-checkpoint",
            max_files_per_trigger=max_files_per_trigger,
        )


def start_dedup(
    stream: DataFrame,
    output: str,
    checkpoint: str,
    keys: Sequence[str] = DETECTION_COLUMNS,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Append the first row of every ``keys``; read the table back with :func:`read_split`."""
    replays = Replays(f"{checkpoint}/recent", keys)

    def append(batch: DataFrame, batch_id: int) -> None:
        write_batch(replays.fresh(batch, batch_id), batch_id, output)
        replays.remember(batch.sparkSession.read.parquet(f"{output}/{BATCH_ID}={batch_id}"), batch_id)

    return start_batches(stream, append, f"{checkpoint}/query", available_now, interval)


def item_counts(rows: DataFrame) -> DataFrame:
    """Rows per (location, item)."""
    return rows.groupBy(LOCATION, ITEM).agg(F.count(F.lit(1)).alias(COUNT))


def hourly_counts(rows: DataFrame) -> DataFrame:
    """Rows per (location, object type, hour)."""
    hour = floor_ms(TIMESTAMP, HOUR_MS).alias("window_start_ms")
    return rows.groupBy(LOCATION, object_type(ITEM).alias("object_type"), hour).agg(F.count(F.lit(1)).alias("sightings"))


def start_counts(
    stream: DataFrame,
    count: Callable[[DataFrame], DataFrame],
    table: str,
    checkpoint: str,
    then: Callable[[DataFrame, int], None] | None = None,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep running counts of replay-free rows in the upserted ``table``.

    ``count`` counts the rows of one batch; its last column is the count, the others
    are the keys. ``then`` gets the new totals of the keys that a batch changed.
    """
    replays = Replays(f"{checkpoint}/recent")

    def update(batch: DataFrame, batch_id: int) -> None:
        fresh = replays.fresh(batch, batch_id)
        changes = count(fresh)
        *keys, total = changes.columns
        totals = running_totals(changes, batch_id, table, keys, total).persist()
        try:
            log_upserts(totals, batch_id, table, keys)
            if then:
                then(totals, batch_id)
        finally:
            totals.unpersist()
        replays.remember(fresh, batch_id)

    return start_batches(stream, update, f"{checkpoint}/query", available_now, interval)


def positions_stream(stream: DataFrame) -> DataFrame:
    """Sightings that say where an object was and when; the latest of each is its position."""
    known = stream.where(F.col(DETECTION).isNotNull() & F.col(LOCATION).isNotNull() & F.col(TIMESTAMP).isNotNull())
    return known.select(DETECTION, LOCATION, CAMERA, F.col(TIMESTAMP).alias("last_seen"))


def _sighted(df: DataFrame) -> DataFrame:
    """Rows with a location, an object type, added as ``kind``, and a time other than 0."""
    rows = df.where(F.col(LOCATION).isNotNull() & (F.col(TIMESTAMP) != 0)).withColumn("kind", object_type(ITEM))
    return rows.where(F.col("kind").isNotNull())


def with_confirmation(sightings: DataFrame, sensed: DataFrame, within_ms: int = WITHIN_MS) -> DataFrame:
    """Add ``confirmed``: 1 if ``sensed`` has the same kind at the same location at most ``within_ms`` away, else 0.

    Times are cut into slices of ``within_ms``. Anything sensed in a sighting's own
    slice is near enough; of the slice before only the last time matters, of the one
    after only the first. So a sighting meets one row at most, however busy its location.
    """
    slice_ = bucket_of(TIMESTAMP, within_ms)
    spans = sensed.groupBy(LOCATION, "kind", slice_.alias("own")).agg(F.min(TIMESTAMP).alias("first"), F.max(TIMESTAMP).alias("last"))
    none = F.lit(None).cast("long")
    reach = F.array(
        F.struct((F.col("own") - 1).alias("slice"), (F.col("first") - within_ms).alias("since"), none.alias("until")),
        F.struct(F.col("own").alias("slice"), (F.col("own") * within_ms).alias("since"), none.alias("until")),
        F.struct((F.col("own") + 1).alias("slice"), none.alias("since"), (F.col("last") + within_ms).alias("until")),
    )
    near = spans.select(LOCATION, "kind", F.inline(reach)).groupBy(LOCATION, "kind", "slice").agg(F.min("since").alias("since"), F.max("until").alias("until"))
    agrees = (F.col(TIMESTAMP) >= F.col("since")) | (F.col(TIMESTAMP) <= F.col("until"))
    joined = sightings.withColumn("slice", slice_).join(near, [LOCATION, "kind", "slice"], "left")
    return joined.select(*DETECTION_COLUMNS, F.coalesce(agrees, F.lit(False)).cast("int").alias("confirmed"))


def start_confirmations(
    detections: DataFrame,
    sensors: DataFrame,
    output: str,
    checkpoint: str,
    within_ms: int = WITHIN_MS,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert camera sightings, each ``confirmed`` as soon as a sensor at its location agrees.

    A sensor agrees if it reports the same type of object at most ``within_ms``
    earlier or later. What sensors report is kept in a table beside the progress; new
    sightings are held against it, and new reports against the sightings that are not
    confirmed yet. Rows without location, type or time (or with time 0) are left out.
    """
    table, keys, sensed_keys = f"{checkpoint}/sensed", list(DETECTION_COLUMNS), [LOCATION, "kind", TIMESTAMP]
    both = detections.withColumn("sensor", F.lit(False)).unionByName(from_sensor_events(sensors).withColumn("sensor", F.lit(True)))

    def around(rows: DataFrame, of: DataFrame) -> DataFrame:
        first, last = of.agg(F.min(TIMESTAMP), F.max(TIMESTAMP)).first()
        return rows.where(F.col(TIMESTAMP).between(first - within_ms, last + within_ms) if first is not None else F.lit(False))

    def confirm(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        sightings = _sighted(batch.where(~F.col("sensor")))
        reports = _sighted(batch.where("sensor")).select(*sensed_keys).distinct().persist()
        try:
            log_upserts(reports, batch_id, table, sensed_keys)
            known, earlier = (logged_rows(spark, path, before=batch_id) for path in (table, output))
            sensed = reports if known is None else reports.unionByName(around(known, sightings).select(*sensed_keys))
            found = with_confirmation(sightings, sensed, within_ms)
            if earlier is not None:
                waiting = around(earlier.where("confirmed = 0"), reports).withColumn("kind", object_type(ITEM))
                found = found.unionByName(with_confirmation(waiting, reports, within_ms).where("confirmed = 1"))
            log_upserts(found, batch_id, output, keys, CONFIRMED_FIRST)
        finally:
            reports.unpersist()

    return start_batches(both, confirm, f"{checkpoint}/query", available_now, interval)


def _leaders_slot(folder: str, batch_id: int) -> str:
    return f"{folder}/slot={batch_id % 2}"


def _read_slot(spark: SparkSession, folder: str, slot: int) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{folder}/slot={slot}")
    except AnalysisException:
        return None


def _previous_leaders(spark: SparkSession, folder: str, batch_id: int) -> tuple[DataFrame | None, bool]:
    """The leaders of the latest earlier batch, and whether they were read from this batch's slot.

    Batch ids follow each other, so the leaders normally sit in the other slot.
    """
    other = _read_slot(spark, folder, (batch_id - 1) % 2)
    if other is not None and other.agg(F.max(BATCH_ID)).first()[0] == batch_id - 1:
        return other.drop(BATCH_ID), False
    candidates = [d for d in (other, _read_slot(spark, folder, batch_id % 2)) if d is not None]
    if not candidates:
        return None, False
    both = candidates[0] if len(candidates) == 1 else candidates[0].unionByName(candidates[1])
    earlier = both.where(F.col(BATCH_ID) < batch_id)
    latest = earlier.agg(F.max(BATCH_ID)).first()[0]
    if latest is None:
        return None, False
    return earlier.where(F.col(BATCH_ID) == latest).drop(BATCH_ID), True


def update_leaders(batch: DataFrame, batch_id: int, leaders_folder: str, output: str, n: int) -> None:
    """Fold one batch of changed counts into the leaders and rewrite the ranking.

    Counts only grow, so a label outside the previous top ``n`` can enter it only
    if its own count changed in this batch: the new leaders (with exact ranks)
    are the top ``n`` of the previous leaders together with the changed counts.
    Each batch costs its changed counts plus the leaders, not the whole state.
    The leaders are written to the slot of this batch's parity and read from the
    other one, so a replayed batch repeats exactly what it did.
    """
    spark = batch.sparkSession
    changed = batch.select(LOCATION, ITEM, COUNT)
    previous, same_slot = _previous_leaders(spark, leaders_folder, batch_id)
    merged = changed if previous is None else changed.unionByName(previous.select(LOCATION, ITEM, COUNT))
    latest = merged.groupBy(LOCATION, ITEM).agg(F.max(COUNT).alias(COUNT))
    leaders = rank_items(latest, n=n).withColumn(BATCH_ID, F.lit(batch_id).cast("long"))
    if same_slot:
        # The inputs include the slot about to be replaced: materialise first.
        shared_folder(spark)
        leaders = leaders.checkpoint()
    slot = _leaders_slot(leaders_folder, batch_id)
    leaders.write.mode("overwrite").parquet(slot)
    format_ranking(spark.read.parquet(slot)).write.mode("overwrite").parquet(output)


def start_top_items(
    stream: DataFrame,
    output: str,
    checkpoint: str,
    n: int = 2,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Start the live ranking: running replay-free counts, ranking rewritten after each batch.

    The counts are kept under ``<checkpoint>/counts`` and the leaders (top ``n`` with
    counts) under ``<checkpoint>/leaders``.
    """
    if n < 1:
        raise ValueError("the live ranking needs a cut n >= 1")

    def rank(totals: DataFrame, batch_id: int) -> None:
        update_leaders(totals, batch_id, f"{checkpoint}/leaders", output, n)

    return start_counts(zero_fill_ids(stream), item_counts, f"{checkpoint}/counts", checkpoint, rank, available_now, interval)


def _source(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return read_detection_stream(spark, paths.source, max_files_per_trigger=paths.max_files_per_trigger)


def stream_ingest_detections(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    file_pattern: str | None = DETECTIONS_FILES,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Land the feed unchanged in a Parquet table; every stored row exactly once."""
    paths = StreamPaths.for_tables(
        spark, tables_dir, "stream_ingest_detections", output, checkpoint, file_pattern, max_files_per_trigger
    )
    start_append(_source(spark, paths), paths.output, paths.checkpoint).awaitTermination()
    return spark.read.parquet(paths.output)


def stream_dedup_detections(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    file_pattern: str | None = DETECTIONS_FILES,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append the feed with exact replays removed under a five-minute watermark."""
    paths = StreamPaths.for_tables(
        spark, tables_dir, "stream_dedup_detections", output, checkpoint, file_pattern, max_files_per_trigger
    )
    start_dedup(_source(spark, paths), paths.output, paths.checkpoint).awaitTermination()
    return read_split(spark, paths.output)


def stream_dedup_by_detection(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    file_pattern: str | None = DETECTIONS_FILES,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append one sighting per tracked object under a five-minute watermark."""
    paths = StreamPaths.for_tables(
        spark, tables_dir, "stream_dedup_by_detection", output, checkpoint, file_pattern, max_files_per_trigger
    )
    identified = _source(spark, paths).where(F.col(DETECTION).isNotNull())
    start_dedup(identified, paths.output, paths.checkpoint, keys=[DETECTION]).awaitTermination()
    return read_split(spark, paths.output)


def write_quarantine_batch(batch: DataFrame, batch_id: int, clean_path: str, quarantine_path: str) -> None:
    """Split one batch into good rows and bad rows with reasons, writing each as partition ``batch_id``.

    The batch is read once (kept for the two writes); a replayed batch replaces
    exactly its own partitions, so no row is lost or written twice.
    """
    checked = with_reasons(batch).withColumn(BATCH_ID, F.lit(batch_id).cast("long")).persist()
    try:
        bad = F.size("reasons") > 0
        for rows, path in ((checked.where(~bad).drop("reasons"), clean_path), (checked.where(bad), quarantine_path)):
            (
                rows.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(BATCH_ID)
                .parquet(path)
            )
    finally:
        checked.unpersist()


def start_quarantine(
    stream: DataFrame,
    clean_path: str,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Start the live validation: one query, each batch read once and split into two folders.

    Both folders are partitioned by ``batch_id``; read them back with
    :func:`read_split` to get the rows without it.
    """
    writer = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: write_quarantine_batch(batch, batch_id, clean_path, quarantine_path))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def read_split(spark: SparkSession, path: str, reasons: bool = False) -> DataFrame:
    """Rows written by :func:`start_quarantine` to one of its folders, without the batch column.

    The schema is declared, as a folder without any row has no file to tell it;
    ``reasons`` belongs to the quarantine folder.
    """
    schema = T.StructType(list(DETECTION_SCHEMA))
    if reasons:
        schema = schema.add("reasons", T.ArrayType(T.StringType()))
    return spark.read.schema(schema).parquet(path).select(schema.names)


def stream_quarantine_detections(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    file_pattern: str | None = DETECTIONS_FILES,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Pass good rows to a clean folder and bad rows with reasons to a quarantine folder.

    Returns the quarantine table; the clean rows are under ``<output>/clean``.
    """
    paths = StreamPaths.for_tables(
        spark, tables_dir, "stream_quarantine_detections", output, checkpoint, file_pattern, max_files_per_trigger
    )
    quarantine = f"{paths.output}/quarantine"
    start_quarantine(_source(spark, paths), f"{paths.output}/clean", quarantine, paths.checkpoint).awaitTermination()
    return read_split(spark, quarantine, reasons=True)


def stream_item_counts(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    file_pattern: str | None = DETECTIONS_FILES,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Upsert running counts per (location, item); returns the current counts table."""
    paths = StreamPaths.for_tables(
        spark, tables_dir, "stream_item_counts", output, checkpoint, file_pattern, max_files_per_trigger
    )
    start_counts(zero_fill_ids(_source(spark, paths)), item_counts, paths.output, paths.checkpoint).awaitTermination()
    return read_upserts(spark, paths.output, [LOCATION, ITEM])


def stream_hourly_item_counts(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    file_pattern: str | None = DETECTIONS_FILES,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Upsert hourly counts per (location, object type, hour); returns the current table."""
    paths = StreamPaths.for_tables(
        spark, tables_dir, "stream_hourly_item_counts", output, checkpoint, file_pattern, max_files_per_trigger
    )
    start_counts(_source(spark, paths), hourly_counts, paths.output, paths.checkpoint).awaitTermination()
    return read_upserts(spark, paths.output, [LOCATION, "object_type", "window_start_ms"])


def stream_top_items(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    file_pattern: str | None = DETECTIONS_FILES,
    max_files_per_trigger: int | None = None,
    n: int = 2,
) -> DataFrame:
    """Keep the top-items ranking current: rewrite it after every batch of counts."""
    paths = StreamPaths.for_tables(
        spark, tables_dir, "stream_top_items", output, checkpoint, file_pattern, max_files_per_trigger
    )
    start_top_items(_source(spark, paths), paths.output, paths.checkpoint, n=n).awaitTermination()
    return spark.read.parquet(paths.output)


def stream_object_positions(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    file_pattern: str | None = DETECTIONS_FILES,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Where each tracked object was last seen, whatever the order in which sightings arrive.

    Positions need no state in the query and no watermark: each batch adds its latest
    sighting per object, and the latest of all counts.
    """
    paths = StreamPaths.for_tables(
        spark, tables_dir, "stream_object_positions", output, checkpoint, file_pattern, max_files_per_trigger
    )
    positions = positions_stream(_source(spark, paths))
    start_upserts(positions, paths.output, paths.checkpoint, [DETECTION], LATEST_SIGHTING).awaitTermination()
    return read_upserts(spark, paths.output, [DETECTION], LATEST_SIGHTING)


def stream_sensor_confirmations(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    file_pattern: str | None = DETECTIONS_FILES,
    max_files_per_trigger: int | None = None,
    sensors_path: str | None = None,
) -> DataFrame:
    """Which camera sightings another sensor at the same location confirms within seconds.

    ``sensors_path`` names the live sensor feed, by default the one beside the detections.
    """
    paths = StreamPaths.for_tables(
        spark, tables_dir, "stream_sensor_confirmations", output, checkpoint, file_pattern, max_files_per_trigger
    )
    sensors = read_sensor_stream(spark, sensors_path or f"{tables_dir}/{SENSOR_FILES}", max_files_per_trigger)
    start_confirmations(_source(spark, paths), sensors, paths.output, paths.checkpoint).awaitTermination()
    table = logged_rows(spark, paths.output).groupBy(*DETECTION_COLUMNS).agg(F.max("confirmed").alias("confirmed"))
    return table.withColumn("confirmed", F.col("confirmed") == 1)
