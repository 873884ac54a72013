"""Mixing sources to target weights by entropy balancing.

Of all ways to weight documents so that each source reaches its target number of
words, entropy balancing takes the one closest to equal weights. Its dual is
convex, with one multiplier per source, and gives a document of ``size`` words
the rate ``exp(multiplier * size / mean size)``, at most ``max_copies``. Newton
steps find the multipliers; each step is one aggregation over a histogram of
document sizes, so its cost doesn't depend on the number of documents.

Rates are rounded to whole copies by a hash of each document, so reruns agree.
A few documents per source are then rounded the other way, the large ones first,
to bring the source's words close to its target.

Targets share ``share`` times all words by weight. Sources take the weights in
turn, ordered by name (missing name last). A target stops at ``max_copies``
times the words that its source has; the excess is shared among the others.

Cases: a missing text has no words; documents without words stay once. A source
without words has target 0. Repeated rows are rounded alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.llm.tables import read_table, store

_WORD = r"[^\x20\x09-\x0D]+"


def source_targets(
    sizes: DataFrame, weights: Sequence[float], share: float, max_copies: int
) -> DataFrame:
    """``sizes`` (source, source_size, one row per source) with ``number`` and ``target``.

    The common level ``words per weight`` is found in closed form: sources sorted
    by the level at which they reach their limit, up to the first that doesn't.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*[F.lit(float(w)) for w in weights])
    numbered = sizes.withColumn("number", F.row_number().over(by_name)).withColumn(
        "weight", F.get(turn, (F.col("number") - 1) % len(weights))
    )
    limit = max_copies * F.col("source_size")
    by_limit = Window.orderBy(limit / F.col("weight"), "number")
    after = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rest = share * F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    levels = numbered.withColumn("level", rest / F.sum("weight").over(after))
    open_ = F.when(F.col("level") <= limit / F.col("weight"), F.struct("number", "level"))
    order = F.struct((limit / F.col("weight")).alias("limit"), "number", "level")
    first = F.min(F.when(open_.isNotNull(), order)).over(everything)["level"]
    return levels.withColumn("target", F.least(limit.cast("double"), F.coalesce(first * F.col("weight"), limit.cast("double")))).drop(
        "weight", "level"
    )


def _rate(size: Column, max_copies: int) -> Column:
    """Copies per document; the exponent is cut where the limit holds anyway."""
    return F.least(F.lit(float(max_copies)), F.exp(F.least(F.lit(50.0), F.col("multiplier") * size / F.col("mean"))))


def solve_multipliers(histogram: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """Newton steps on the dual, kept inside a bracket, until every source meets its target."""
    bounds = histogram.groupBy("number").agg(
        (F.sum(F.col("n") * F.col("size")) / F.sum("n")).alias("mean"), F.min("size").alias("least")
    )
    ratio = F.log(F.col("target") / F.col("source_size"))
    full = F.log(F.lit(float(max_copies))) * F.col("mean") / F.col("least")
    state = store(
        targets.join(bounds, "number").select(
            "number",
            "target",
            "mean",
            F.least(ratio * F.col("mean") / F.col("least"), F.lit(0.0)).alias("low"),
            full.alias("high"),
            F.when(F.col("target") >= max_copies * F.col("source_size"), full).otherwise(ratio).alias("multiplier"),
            F.lit(False).alias("solved"),
        ),
        "mixing-start",
    )
    rate, words = _rate(F.col("size"), max_copies), F.col("n") * F.col("size")
    slope = F.when(rate < max_copies, words * rate * F.col("size") / F.col("mean")).otherwise(0.0)
    while state.where("NOT solved").limit(1).count():
        keep = ["number", "target", "mean", "low", "high", "multiplier"]
        sums = histogram.join(state, "number").groupBy(*keep).agg(
            (F.sum(words * rate) - F.col("target")).alias("excess"), F.sum(slope).alias("slope")
        )
        low = F.when(F.col("excess") < 0, F.col("multiplier")).otherwise(F.col("low"))
        high = F.when(F.col("excess") > 0, F.col("multiplier")).otherwise(F.col("high"))
        newton = F.col("multiplier") - F.col("excess") / F.nullif(F.col("slope"), F.lit(0.0))
        middle = (low + high) / 2
        solved = (F.abs("excess") <= F.greatest(F.lit(0.5), 1e-9 * F.col("target"))) | (high - low <= 1e-14 * F.abs(high))
        step = F.when((newton > low) & (newton < high), newton).otherwise(middle)
        state = store(
            sums.select(
                "number",
                "target",
                "mean",
                low.alias("low"),
                high.alias("high"),
                F.when(solved, F.col("multiplier")).otherwise(step).alias("multiplier"),
                solved.alias("solved"),
            ),
            "mixing-step",
        )
    return state.select("number", "mean", "multiplier")


def _corrections(rounded: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """(number, draw, change): documents to take once more or once less.

    Each source offers one document per direction and quarter octave of sizes.
    """
    band = F.floor(4 * F.log2("size"))
    more, less = F.col("copies") < max_copies, F.col("copies") > 0
    offers = (
        rounded.where("size > 0")
        .withColumn("change", F.explode(F.array_compact(F.array(F.when(more, F.lit(1)), F.when(less, F.lit(-1))))))
        .groupBy("number", "change", band.alias("band"))
        .agg(F.min(F.struct("draw", "size")).alias("pick"))
        .groupBy("number")
        .agg(F.sort_array(F.collect_list(F.struct("pick.size", "change", "pick.draw")), asc=False).alias("offers"))
    )
    taken = rounded.groupBy("number").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"))
    start = F.struct((F.col("target") - F.col("taken")).alias("missing"), F.expr("CAST(array() AS array<struct<draw:bigint,change:int>>)").alias("chosen"))

    def choose(state: Column, offer: Column) -> Column:
        useful = (state["missing"] * offer["change"] > offer["size"] / 2) & ~F.exists(
            state["chosen"], lambda c: c["draw"] == offer["draw"]
        )
        return F.when(
            useful,
            F.struct(
                (state["missing"] - offer["change"] * offer["size"]).alias("missing"),
                F.concat(state["chosen"], F.array(F.struct(offer["draw"].alias("draw"), offer["change"].alias("change")))).alias("chosen"),
            ),
        ).otherwise(state)

    chosen = F.aggregate("offers", start, choose)["chosen"]
    return (
        targets.join(taken, "number")
        .join(offers, "number")
        .select("number", F.explode(chosen).alias("c"))
        .select("number", "c.draw", "c.change")
    )


def _sized(docs: DataFrame, id_col: str, text_col: str, source_col: str, *kept: Column) -> DataFrame:
    text = F.col(text_col)
    return docs.select(
        *kept,
        F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.col(id_col), text).alias("draw"),
    )


def _copies(sized: DataFrame, plan: DataFrame, max_copies: int) -> DataFrame:
    """``sized`` with the number and targets of each row's source and its rate rounded to ``copies``."""
    plan = plan.withColumnRenamed("source", "name")
    chance = F.pmod(F.col("draw"), F.lit(1 << 53)) / F.lit(float(1 << 53))
    copies = F.when(F.col("size") == 0, 1).otherwise(F.floor(_rate(F.col("size"), max_copies) + chance))
    return (
        sized.join(plan, F.col("source").eqNullSafe(F.col("name")))
        .withColumn("copies", F.least(F.lit(max_copies), F.coalesce(copies, F.lit(0))).cast("int"))
        .drop("name", "mean", "multiplier")
    )


def _corrected(rounded: DataFrame, changes: DataFrame) -> DataFrame:
    return rounded.join(changes, ["number", "draw"], "left").withColumn(
        "copies", F.col("copies") + F.coalesce("change", F.lit(0))
    )


def _plan(sized: DataFrame, weights: Sequence[float], share: float, max_copies: int) -> tuple[DataFrame, DataFrame]:
    """Targets and multipliers per source, and the corrections of single documents."""
    counts = store(sized.groupBy("source", "size").agg(F.count("*").alias("n")), "mixing-sizes")
    sources = counts.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"))
    targets = store(source_targets(sources, weights, share, max_copies), "mixing-targets")
    histogram = store(
        counts.join(targets, counts["source"].eqNullSafe(targets["source"]))
        .where("size > 0 AND target > 0")
        .select("number", "size", "n"),
        "mixing-histogram",
    )
    multipliers = solve_multipliers(histogram, targets.where("target > 0"), max_copies)
    plan = store(targets.join(multipliers, "number", "left"), "mixing-plan")
    rounded = _copies(sized, plan, max_copies).select("number", "size", "draw", "copies")
    return plan, store(_corrections(rounded, targets, max_copies), "mixing-corrections")


def mix_report(
    docs: DataFrame,
    *,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    max_copies: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Per document: its size and copies, and the size and target of its source."""
    sized = store(_sized(docs, id_col, text_col, source_col, F.col(id_col).alias("doc_id")), "mixing-documents")
    plan, changes = _plan(sized, weights, share, max_copies)
    return _corrected(_copies(sized, plan, max_copies), changes).select(
        "doc_id", "source", "size", "source_size", "target", "copies"
    )


def mixed_documents(
    docs: DataFrame,
    *,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    max_copies: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as the mix takes it."""
    columns = (id_col, text_col, source_col)
    plan, changes = _plan(store(_sized(docs, *columns), "mixing-documents"), weights, share, max_copies)
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document")
    return (
        _corrected(_copies(_sized(docs, *columns, whole), plan, max_copies), changes)
        .withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("copies"))))
        .select("document.*")
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of each document, with the size and target of its source."""
    return mix_report(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).alias("taken"),
        "source",
        "copies",
    )
