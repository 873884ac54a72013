"""Label-derived columns and reports over free-text item labels.

Parsing a label is a pure function of its text, so reports that need parsed
fields per distinct label first reduce the feed to one row per label (an
aggregation combined map-side) and parse each label once.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.columns import DETECTION, ITEM, LOCATION
from sightline.functions import labels as L
from sightline.functions import code_points, upper_label
from sightline.sources.workspace import materialize


def with_object_type(
    df: DataFrame,
    vocabulary: Iterable[str] = L.OBJECT_TYPES,
    aliases: Mapping[str, str] = L.TYPE_ALIASES,
    label: str = ITEM,
) -> DataFrame:
    """Add ``object_type``: the standard type named by the first vocabulary word of the label."""
    return df.withColumn("object_type", L.object_type(label, vocabulary, aliases))


def normalize_item_name(df: DataFrame) -> DataFrame:
    """Add ``item_normalized``: the label's leading A-Z word in capitals, or null."""
    return df.withColumn("item_normalized", L.leading_word(ITEM))


def match_item_vocabulary(
    df: DataFrame,
    vocabulary: Iterable[str] = L.OBJECT_TYPES,
    aliases: Mapping[str, str] = L.TYPE_ALIASES,
) -> DataFrame:
    """Add ``object_type`` by whole-word keyword match; misspellings map through ``aliases``."""
    return with_object_type(df, vocabulary, aliases)


def extract_item_features(df: DataFrame, colours: Iterable[str] = L.COLOURS) -> DataFrame:
    """Add ``colour`` (first colour word) and ``size_mm`` (digits before ``MM``) from the label."""
    return df.withColumns({"colour": L.colour(ITEM, colours), "size_mm": L.size_mm(ITEM)})


def item_label_dictionary(df: DataFrame) -> DataFrame:
    """One row per distinct non-null label with its parsed fields, stored-row count and length."""
    labels = df.where(F.col(ITEM).isNotNull()).groupBy(ITEM).agg(F.count(F.lit(1)).alias("sightings"))
    return labels.select(
        ITEM,
        L.leading_word(ITEM).alias("item_normalized"),
        L.object_type(ITEM).alias("object_type"),
        L.colour(ITEM).alias("colour"),
        L.size_mm(ITEM).alias("size_mm"),
        "sightings",
        code_points(ITEM).alias("label_length"),
    )


def unmatched_labels(df: DataFrame) -> DataFrame:
    """Labels that map to no object type, with rows, distinct objects and distinct locations.

    The distinct counts are planned as partial aggregations on (label, id), so a
    very common label is combined map-side instead of in one task.
    """
    unmatched = df.where(F.col(ITEM).isNotNull() & L.object_type(ITEM).isNull())
    return unmatched.groupBy(ITEM).agg(
        F.count(F.lit(1)).alias("sightings"),
        F.count_distinct(DETECTION).alias("objects"),
        F.count_distinct(LOCATION).alias("locations"),
    )


def label_inconsistency(df: DataFrame) -> DataFrame:
    """Tracked objects whose sightings carry two or more different object types."""
    typed = with_object_type(df.where(F.col(DETECTION).isNotNull()))
    per_type = typed.groupBy(DETECTION, "object_type").agg(F.count(F.lit(1)).alias("_rows"))
    per_object = per_type.groupBy(DETECTION).agg(
        F.sort_array(F.collect_list("object_type")).alias("object_types"),
        F.sum("_rows").alias("sightings"),
    )
    return per_object.where(F.size("object_types") >= 2)


def object_type_per_detection(df: DataFrame) -> DataFrame:
    """One object type per tracked object: the type on most of its rows, ties alphabetical."""
    typed = with_object_type(df.where(F.col(DETECTION).isNotNull()))
    per_type = typed.groupBy(DETECTION, "object_type").agg(F.count(F.lit(1)).alias("_rows"))
    has_type = F.col("object_type").isNotNull()
    majority = F.min(F.when(has_type, F.struct((-F.col("_rows")).alias("r"), F.col("object_type").alias("t"))))
    return per_type.groupBy(DETECTION).agg(
        majority.alias("_best"),
        F.coalesce(F.sum(F.when(has_type, F.col("_rows"))), F.lit(0)).alias("typed_rows"),
        F.sum("_rows").alias("sightings"),
    ).select(DETECTION, F.col("_best.t").alias("object_type"), "typed_rows", "sightings")


def colour_counts_per_location(df: DataFrame) -> DataFrame:
    """Rows per (location, object type, colour) for labels that name a colour."""
    parsed = df.select(
        LOCATION, L.object_type(ITEM).alias("object_type"), L.colour(ITEM).alias("colour")
    ).where(F.col("colour").isNotNull())
    return parsed.groupBy(LOCATION, "object_type", "colour").agg(
        F.count(F.lit(1)).alias("sightings")
    )


def item_type_totals(df: DataFrame) -> DataFrame:
    """Rows and distinct tracked objects per object type (null type a group)."""
    typed = with_object_type(df)
    return typed.groupBy("object_type").agg(
        F.count(F.lit(1)).alias("sightings"), F.count_distinct(DETECTION).alias("objects")
    )


def location_item_pivot(df: DataFrame) -> DataFrame:
    """One row per location with a column of counts per object type, ``other`` and ``total``."""
    kind = L.object_type(ITEM)
    counts = {
        t.lower(): F.count(F.when(kind == F.lit(t), F.lit(1))).alias(t.lower()) for t in L.OBJECT_TYPES
    }
    return df.groupBy(LOCATION).agg(
        *counts.values(),
        F.count(F.when(kind.isNull(), F.lit(1))).alias("other"),
        F.count(F.lit(1)).alias("total"),
    )


def label_spelling_groups(df: DataFrame, min_letters: int = 5, times: int = 10) -> DataFrame:
    """Words one letter away from a word with at least ``times`` their sightings, with that word.

    Words are runs of ``min_letters`` or more letters A-Z in the upper-cased label.
    A row counts once for each of its words, replays included. Two words that differ
    by one letter agree once that letter is left out, so words are joined on
    themselves and all their versions without one letter, and only such pairs are
    compared.
    """
    labels = df.where(F.col(ITEM).isNotNull()).groupBy(ITEM).agg(F.count("*").alias("n"))
    found = F.regexp_extract_all(upper_label(ITEM), F.lit(f"[A-Z]{{{min_letters},}}"), F.lit(0))
    words = materialize(
        labels.select(F.explode(F.array_distinct(found)).alias("word"), "n").groupBy("word").agg(F.sum("n").alias("sightings"))
    )
    word = F.col("word")
    shorter = F.transform(
        F.sequence(F.lit(0), F.length(word)),
        lambda i: F.xxhash64(F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word)))),
    )
    keyed = words.withColumn("key", F.explode(F.array_distinct(shorter)))
    likely = keyed.select("key", word.alias("likely_word"), F.col("sightings").alias("likely_sightings"))
    near = (F.col("likely_sightings") >= times * F.col("sightings")) & (F.levenshtein(word, F.col("likely_word"), 1) == 1)
    best = F.min(F.struct((-F.col("likely_sightings")).alias("n"), F.col("likely_word").alias("w")))
    return (
        keyed.join(likely, "key")
        .where(near)
        .groupBy("word", "sightings")
        .agg(best.alias("best"))
        .select("word", "sightings", F.col("best.w").alias("likely_word"), (-F.col("best.n")).alias("likely_sightings"))
    )
