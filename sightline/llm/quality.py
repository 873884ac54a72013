"""Quality rules for documents: a few counts, and likeness to trusted text.

Words and pairs of neighbouring words are hashed to ``BUCKETS`` buckets. Counting
them over all documents gives the distribution of the raw corpus, over trusted
documents that of the target. A document's score is the mean, over its words and
pairs, of the logarithm of the target's share against the corpus's share. Text
that the target hardly uses scores far below 0, whatever its length.

Half of the trusted documents build the target; the other half sets the limit, so
that at most ``max_loss`` of trusted text would be dropped. Every document is held
against the same limit, and reruns agree.

Before that, documents of fewer than 20 words fail, and so do those in which more
than 30% of the words stand in passages of eight words that occur more than once.

Cases: a missing text has no words and fails. Without trusted documents the counts
alone decide. Repeated rows get equal results. A repeated id is trusted if any of
its labels is. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.tables import read_table, store

BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED = 30  # percent of words
_WORD = r"[^\x20\x09-\x0D]+"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD), F.lit(0))


def _after(hashes: Column, distance: int) -> Column:
    """Each hash mixed with the one ``distance`` places later, and alone where there is none."""
    return F.zip_with(hashes, F.slice(hashes, distance + 1, F.size(hashes) + 1), lambda a, b: F.xxhash64(a, b))


def _with_hashes(words: Column, use: Callable[[Column, Column], Column]) -> Column:
    """``use`` applied to the hashes of all words, and to those of each word with the next.

    The last of the pairs is the last word alone.
    """
    return _let(F.transform(words, lambda w: F.xxhash64(w)), lambda one: _let(_after(one, 1), lambda two: use(one, two)))


def repeated_words(pairs: Column) -> Column:
    """Words inside runs of eight words that occur more than once, from the hashes of all pairs."""

    def starts(ordered: Column) -> Column:
        def same(x: Column, i: Column) -> Column:
            return (x["h"] == F.get(ordered, i)["h"]).eqNullSafe(True)

        repeated = F.filter(ordered, lambda x, i: same(x, i - 1) | same(x, i + 1))
        return F.array_sort(F.transform(repeated, lambda x: x["at"]))

    def covered(at: Column) -> Column:
        """Each run adds the words before the next one starts."""
        steps = F.zip_with(at, F.slice(at, 2, F.size(at)), lambda a, b: F.least(F.lit(WINDOW), b - a))
        return F.aggregate(steps, F.lit(0), lambda total, n: total + n)

    def counted(runs: Column) -> Column:
        ordered = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(_let(_let(ordered, starts), covered))

    runs = F.slice(_after(_after(pairs, 2), 4), 1, F.greatest(F.size(pairs) - WINDOW + 1, F.lit(0)))
    return _let(runs, counted).cast("long")


def _repeated_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
    return _let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long")


def _trusted(labels: DataFrame, max_trusted: int, id_col: str) -> DataFrame:
    """id and fold (0 builds the target, 1 sets the limit) of at most ``max_trusted`` labelled documents."""
    ids = labels.where("quality = 1 AND coalesce(toxic, 0) = 0").select(F.col(id_col).alias("trusted_id")).distinct()
    drawn = ids.orderBy(F.xxhash64("trusted_id"), "trusted_id").limit(max_trusted)
    return store(drawn.withColumn("fold", F.pmod(F.xxhash64("trusted_id", F.lit(1)), F.lit(2))), "quality-trusted")


def _log_ratios(docs: DataFrame, trusted: DataFrame) -> Column:
    """Per bucket, the logarithm of the target's share against the corpus's share, as a constant.

    Each bucket counts once more than it occurs.
    """
    target = F.broadcast(trusted.where("fold = 0"))  # ``max_trusted`` ids at most
    counts = store(
        docs.join(target, F.col("doc_id") == F.col("trusted_id"), "left")
        .select("fold", F.explode(_with_hashes(_words(F.col("text")), F.concat)).alias("hash"))
        .groupBy(_bucket(F.col("hash")).alias("bucket"))
        .agg(F.count("*").alias("corpus"), F.count("fold").alias("target")),
        "quality-counts",
    )
    corpus, target = (total or 0 for total in counts.agg(F.sum("corpus"), F.sum("target")).first())
    share = F.log((F.coalesce("target", F.lit(0)) + 1) / F.lit(float(target + BUCKETS)))
    usual = F.log((F.coalesce("corpus", F.lit(0)) + 1) / F.lit(float(corpus + BUCKETS)))
    ratio = F.struct(F.col("id").alias("bucket"), (share - usual if target else F.lit(0.0)).alias("ratio"))
    every = docs.sparkSession.range(BUCKETS).join(counts, F.col("id") == F.col("bucket"), "left")
    ordered = F.transform(F.sort_array(F.collect_list(ratio)), lambda r: r["ratio"].cast("string"))
    return F.split(F.lit(every.agg(F.array_join(ordered, " ")).first()[0]), " ").cast("array<double>")


def _bucket(hashed: Column) -> Column:
    return F.shiftrightunsigned(hashed, 64 - BUCKET_BITS).cast("int")


def _score(words: Column, pairs: Column, ratios: Column) -> Column:
    total = F.lit(0.0)
    for hashes in (words, pairs):
        total = F.aggregate(hashes, total, lambda so_far, h: so_far + F.get(ratios, _bucket(h)))
    return F.when(F.size(words) > 0, total / (2 * F.size(words)))


def quality_report(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_trusted: int = 200_000,
    max_loss: float = 0.001,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per document: its counts, whether they fail, its score, and whether it is kept.

    ``labels`` has the ids of some documents with their ``quality`` and ``toxic``
    flags. Trusted are those of quality 1 that aren't toxic, at most
    ``max_trusted`` of them, drawn by a hash of their ids.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    trusted = _trusted(labels, max_trusted, id_col)
    ratios = _log_ratios(docs, trusted)
    held_out = docs.join(F.broadcast(trusted.where("fold = 1")), F.col("doc_id") == F.col("trusted_id"), "left_semi")
    score = _with_hashes(_words(F.col("text")), lambda one, two: F.when(F.size(one) >= MIN_WORDS, _score(one, two, ratios)))
    least = held_out.select(score.alias("score")).agg(F.percentile("score", F.lit(max_loss))).first()[0]

    def measured(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _with_hashes(
                words, lambda one, two: F.struct(repeated_words(two).alias("n_repeat_words"), _score(one, two, ratios).alias("score"))
            ).alias("hashed"),
        )

    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return (
        docs.select(
            "doc_id",
            _let(_words(F.col("text")), measured).alias("found"),
            F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            _repeated_lines(F.col("text")).alias("n_dup_lines"),
        )
        .select("doc_id", "found.n_words", "found.word_chars", "n_symbols", "n_dup_lines", "found.hashed.*")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.lit(True) if least is None else F.col("score") >= least))
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document, with the labelled ones as trusted text."""
    return quality_report(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
