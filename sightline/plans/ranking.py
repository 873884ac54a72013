"""Top-items jobs: the ranking of item labels per location, and its variants.

Every function here takes a session and a table folder and returns a DataFrame.
Jobs that publish a ranking write it as Parquet (replacing the target folder)
and return the table read back from that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.columns import CAMERA, COUNT, ITEM, LOCATION, LOCATION_NAME, RANK
from sightline.operators import dedup, ranking
from sightline.operators.labels import with_object_type
from sightline.operators.locations import with_location_names
from sightline.plans import tables
from sightline.plans.settings import TopItemsSettings
from sightline.sources import (
    broadcast_if_small,
    from_sensor_events,
    job_folder,
    materialize,
    read_detections,
    write_ranking,
)


def run_top_items(spark: SparkSession, settings: TopItemsSettings) -> DataFrame:
    """The ranking job: read detections, rank top ``top_n`` per location, write, read back.

    Refuses an output path that overlaps the input, since overwriting it would
    delete the data being read.
    """
    ranked = ranking.top_items(read_detections(spark, settings.input_path), n=settings.top_n)
    write_ranking(ranked, settings.output_path, inputs=[settings.input_path])
    return spark.read.parquet(settings.output_path)


def _publish(spark: SparkSession, tables_dir: str, ranked: DataFrame, name: str, output_path: str | None) -> DataFrame:
    target = output_path or job_folder(spark, name)
    write_ranking(ranked, target, inputs=[tables_dir])
    return spark.read.parquet(target)


def _top_items_job(
    spark: SparkSession, tables_dir: str, n: int | None, name: str, output_path: str | None
) -> DataFrame:
    settings = TopItemsSettings.from_mapping(
        {
            "input_path": tables.table_path(tables_dir, tables.DETECTIONS),
            "output_path": output_path or job_folder(spark, name),
            "top_n": n,
        }
    )
    return run_top_items(spark, settings)


def top_items_per_location(
    spark: SparkSession, tables_dir: str, n: int = 2, output_path: str | None = None
) -> DataFrame:
    """Top 2 item labels per location after removing exact replays, ties kept, written as Parquet."""
    return _top_items_job(spark, tables_dir, n, "top_items_per_location", output_path)


def top_items_default_n(
    spark: SparkSession, tables_dir: str, output_path: str | None = None
) -> DataFrame:
    """The ranking job when the settings give no cut: the default of 10 ranks."""
    return _top_items_job(spark, tables_dir, None, "top_items_default_n", output_path)


def top_items_first_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every item label tied for first place at each location."""
    return ranking.top_items(tables.detections(spark, tables_dir), n=1)


def top_items_full_ranking(
    spark: SparkSession, tables_dir: str, output_path: str | None = None
) -> DataFrame:
    """The ranking job with no cut (n = 0): every item at every location with its rank."""
    return _top_items_job(spark, tables_dir, 0, "top_items_full_ranking", output_path)


def count_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per (location, item) after zero fill and exact-replay removal."""
    return ranking.replay_free_counts(tables.detections(spark, tables_dir))


def sort_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ordered count listing: location ascending, count descending, item ascending."""
    return ranking.sort_counts(count_items(spark, tables_dir))


def rank_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full ranking of item labels within each location, with counts and integer ranks."""
    return ranking.rank_items(materialize(count_items(spark, tables_dir)), n=None)


def location_item_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each item's share of its location's replay-free detections."""
    counts = materialize(count_items(spark, tables_dir))
    per_location = counts.groupBy(LOCATION).agg(F.sum(COUNT).alias("location_count"))
    return counts.join(broadcast_if_small(per_location), LOCATION).select(
        LOCATION,
        ITEM,
        COUNT,
        "location_count",
        (F.col(COUNT) / F.col("location_count")).alias("share"),
    )


def top_items_by_detection(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """Top items counting each tracked object once, at the location of its earliest sighting."""
    return ranking.top_items(tables.detections(spark, tables_dir), n=n, dedup="detection")


def top_items_by_location_detection(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """Top items counting each tracked object once per location where it was seen."""
    return ranking.top_items(tables.detections(spark, tables_dir), n=n, dedup="location_detection")


def top_items_per_camera(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """Top item labels per camera after exact-replay removal, ties kept, with counts."""
    counts = ranking.replay_free_counts(tables.detections(spark, tables_dir), key=CAMERA)
    ranked = ranking.rank_items(counts, n=n, key=CAMERA)
    return ranked.select(CAMERA, F.col(RANK).cast("string").alias(RANK), ITEM, COUNT)


def top_types_per_location(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """Top standard object types per location, labels counted by their mapped type."""
    rows = dedup.dedup_exact(dedup.zero_fill_ids(tables.detections(spark, tables_dir)))
    typed = with_object_type(rows).where(F.col("object_type").isNotNull())
    counts = ranking.count_items(typed, item="object_type").withColumnRenamed("object_type", ITEM)
    ranked = ranking.rank_items(counts, n=n)
    return ranked.select(
        F.col(LOCATION).alias(LOCATION_NAME), F.col(RANK).cast("string").alias(RANK), ITEM, COUNT
    )


def _item_sets(ranked: DataFrame, name: str) -> DataFrame:
    """Per location, the sorted distinct items of a ranking, a null item first when present."""
    # collect_set drops nulls; a null item is a real item of the ranking, so flag it in the same pass.
    sets = ranked.groupBy(LOCATION).agg(
        F.sort_array(F.collect_set(ITEM)).alias("_set"), F.max(F.col(ITEM).isNull()).alias("_null")
    )
    items = F.when(
        F.col("_null"), F.concat(F.array(F.lit(None).cast("string")), F.col("_set"))
    ).otherwise(F.col("_set"))
    return sets.select(LOCATION, items.alias(name))


def dedup_rule_divergence(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """Locations whose top-2 item set differs between exact-replay dedup and one-sighting-per-object dedup."""
    detections = tables.detections(spark, tables_dir)

    def top(rows: DataFrame) -> DataFrame:
        return ranking.rank_items(ranking.replay_free_counts(rows), n=n)

    exact = _item_sets(top(detections), "exact_items")
    objects = _item_sets(top(dedup.dedup_by_detection(detections)), "object_items")
    empty = F.array().cast("array<string>")
    both = exact.join(objects, LOCATION, "full_outer").select(
        F.col(LOCATION).alias(LOCATION_NAME),
        F.coalesce("exact_items", empty).alias("exact_items"),
        F.coalesce("object_items", empty).alias("object_items"),
    )
    return both.where(~F.col("exact_items").eqNullSafe(F.col("object_items")))


def sensor_top_items(
    spark: SparkSession, tables_dir: str, n: int = 2, output_path: str | None = None
) -> DataFrame:
    """The ranking run on the sensor feed mapped onto the detection schema, written as Parquet."""
    mapped = from_sensor_events(tables.sensor_events(spark, tables_dir))
    return _publish(spark, tables_dir, ranking.top_items(mapped, n=n), "sensor_top_items", output_path)


def combined_top_items(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """The ranking over camera detections and mapped sensor observations together."""
    cameras = tables.detections(spark, tables_dir)
    sensors = from_sensor_events(tables.sensor_events(spark, tables_dir))
    return ranking.top_items(cameras.unionByName(sensors), n=n)


def count_items_named(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location-item counts with each location's cleaned description (null when unlisted)."""
    return with_location_names(count_items(spark, tables_dir), tables.locations(spark, tables_dir))


def top_items_named(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """The ranking with each location's cleaned description added by id."""
    ranked = ranking.top_items(tables.detections(spark, tables_dir), n=n)
    return with_location_names(ranked, tables.locations(spark, tables_dir), key=LOCATION_NAME)



def top_items_cleaned(
    spark: SparkSession, tables_dir: str, n: int = 10, output_path: str | None = None
) -> DataFrame:
    """Top 10 object types per location over cleaned detections, written as Parquet.

    A location that stays unknown after the repair is ranked as a group of its own.
    """
    ranked = ranking.top_items_cleaned(tables.detections(spark, tables_dir), n=n)
    return _publish(spark, tables_dir, ranked, "top_items_cleaned", output_path)
