"""How far the word use of text sources differs, within each language.

Every language keeps the terms found in at least ``min_docs`` of its documents.
A group, the texts of one source in one language, gives each kept term a share in
whole billionths, smoothed so that no share is zero. Two groups differ by the sum
of the differences of their shares over all kept terms. A group also names the
terms that it uses more than its language as a whole.

The counts form a matrix with a row per group and a column per term, mostly
zeros once there are many sources. It is cut into tiles, and each tile becomes a
quadtree that splits a square into four until it is blank or small. For two tiles
the trees are walked down together: where both are blank, each pair of groups
differs by the same amount in every column, so one product prices the whole
quadrant; only leaves with a count in either are compared cell by cell. Columns
without a count in a whole tile never reach it and are priced the same way.

Terms are runs of letters A to Z and characters outside ASCII; only A to Z are
turned to lower case. All arithmetic is exact.

Cases: a missing text, language or source counts as empty. Groups without terms
take part with their smoothed shares. A language without kept terms differs by 0
between all its sources. Repeated rows count as often as they occur. An empty
table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.llm.tables import read_table, slices, store, text_bytes

BILLION = 1_000_000_000
SMOOTHING = 5
_LEAF = 8  # side of the smallest quadrants
_PAIRS = 4096  # leaves compared at once
_FOLD = bytes(c | 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term, per language and source of a slice of texts."""
    for batch in slices(batches, "text", 16 << 20):
        folded = pa.array([t.translate(_FOLD) for t in text_bytes(batch, "text")], pa.binary()).cast(pa.string())
        words = pc.ascii_split_whitespace(folded)
        flat = words.flatten().dictionary_encode()
        lang, source = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
        if not len(flat):
            continue
        codes = flat.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        owner = np.repeat(np.arange(len(words)), words.value_lengths().to_numpy(zero_copy_only=False))
        terms = len(flat.dictionary)
        seen, n = np.unique(owner * terms + codes, return_counts=True)
        group = lang.indices.to_numpy(zero_copy_only=False).astype(np.int64) * len(source.dictionary)
        group += source.indices.to_numpy(zero_copy_only=False)
        cells, cell = np.unique(group[seen // terms] * terms + seen % terms, return_inverse=True)
        order = np.argsort(cell, kind="stable")
        starts = np.searchsorted(cell[order], np.arange(len(cells)))
        group, term = cells // terms, flat.dictionary.take(cells % terms)
        yield pa.RecordBatch.from_arrays(
            [
                lang.dictionary.take(group // len(source.dictionary)),
                source.dictionary.take(group % len(source.dictionary)),
                term,
                pa.array(np.add.reduceat(n[order], starts)),
                pa.array(np.bincount(cell, minlength=len(cells))),
            ],
            ["lang", "source", "term", "n", "docs"],
        ).filter(pc.not_equal(term, ""))  # white space at the ends of a text leaves an empty word


class Quadtree:
    """A tile of shares: which quadrants hold any, from the largest squares down to the leaves.

    ``blank`` has each row's share where nothing was counted.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, shares: np.ndarray, blank: np.ndarray, width: int):
        side = _LEAF
        while side < len(blank):
            side *= 2
        self.side = side
        self.blank = np.zeros(side, np.int64)
        self.blank[: len(blank)] = blank
        width = -(-width // side) * side
        self.filled = {}  # by side of the squares
        while side >= _LEAF:
            squares = np.zeros((self.side // side, width // side), bool)
            squares[rows // side, columns // side] = True
            self.filled[side] = squares
            side //= 2
        band, place = np.nonzero(self.filled[_LEAF])
        self.number = np.full(self.filled[_LEAF].shape, -1)
        self.number[band, place] = np.arange(len(band))
        self.leaves = np.repeat(self.blank.reshape(-1, _LEAF)[band][:, :, None], _LEAF, 2)
        self.leaves[self.number[rows // _LEAF, columns // _LEAF], rows % _LEAF, columns % _LEAF] = shares

    def leaf(self, band: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Shares in the leaves at these places; blank leaves hold each row's blank share."""
        number = self.number[band, place]
        out = np.repeat(self.blank.reshape(-1, _LEAF)[band][:, :, None], _LEAF, 2)
        out[number >= 0] = self.leaves[number[number >= 0]]
        return out


def distances(one: Quadtree, other: Quadtree) -> np.ndarray:
    """Sum of share differences for each row of one tile with each row of the other.

    Both tiles have the same columns and the same side.
    """
    side, total = one.side, np.zeros((one.side, one.side), np.int64)
    place = np.arange(one.filled[side].shape[1])
    left, right = np.zeros_like(place), np.zeros_like(place)
    blank_columns = np.zeros_like(total)
    while True:
        used = one.filled[side][left, place] | other.filled[side][right, place]
        blank = np.zeros((one.side // side, one.side // side), np.int64)
        np.add.at(blank, (left[~used], right[~used]), side)
        blank_columns += np.repeat(np.repeat(blank, side, 0), side, 1)
        left, right, place = left[used], right[used], place[used]
        if side == _LEAF:
            break
        side //= 2
        left, right, place = (
            np.concatenate([2 * at + half for half in halves])
            for at, halves in (
                (left, (0, 0, 0, 0, 1, 1, 1, 1)),
                (right, (0, 0, 1, 1, 0, 0, 1, 1)),
                (place, (0, 1, 0, 1, 0, 1, 0, 1)),
            )
        )
    total += blank_columns * np.abs(one.blank[:, None] - other.blank)
    bands = total.reshape(one.side // _LEAF, _LEAF, one.side // _LEAF, _LEAF).transpose(0, 2, 1, 3)
    for start in range(0, len(place), _PAIRS):
        i, j, c = (at[start : start + _PAIRS] for at in (left, right, place))
        gaps = np.abs(one.leaf(i, c)[:, :, None, :] - other.leaf(j, c)[:, None, :, :]).sum(3)
        np.add.at(bands, (i, j), gaps)
    return total


_FOUND = "lang string, source string, part string, item string, share long, value long, other_blank long, columns long, kept long"


def _compared(cells: pa.Table, top: int) -> pa.Table:
    """All pairs of groups, one from each of two tiles, over the columns of one block of terms.

    A tile compared with itself also yields the terms that each group uses more
    than its language, the first ``top`` of each. Rows without a term stand for the
    groups themselves, with their blank share and the language's number of terms.
    """
    a, b = cells.column("a")[0].as_py(), cells.column("b")[0].as_py()
    lang = cells.column("lang")[0].as_py()
    marks = cells.filter(pc.is_null(cells.column("term"))).sort_by("source")
    kept = marks.column("usual")[0].as_py()
    counts = cells.filter(pc.is_valid(cells.column("term")))
    terms = pc.unique(counts.column("term"))
    terms = terms.take(pc.sort_indices(terms))
    columns = pc.index_in(counts.column("term"), terms).to_numpy()
    usual = np.argsort(-np.bincount(columns, minlength=len(terms)), kind="stable")
    place = np.empty_like(usual)
    place[usual] = np.arange(len(usual))  # common terms first, so that blank squares grow large
    tiles = []
    for tile in (a, b):
        groups = marks.filter(pc.equal(marks.column("tile"), tile))
        own = pc.equal(counts.column("tile"), tile)
        part, names = counts.filter(own), groups.column("source").combine_chunks()
        rows = pc.index_in(part.column("source"), names).to_numpy()
        tiles.append((names, groups.column("share").to_numpy(), rows, columns[own.to_numpy()], part))
    most = max(len(t[0]) for t in tiles)
    trees = []
    for names, blank, rows, at, part in tiles:
        padded = np.zeros(most, np.int64)
        padded[: len(blank)] = blank
        trees.append(Quadtree(rows, place[at], part.column("share").to_numpy(), padded, len(terms)))
    # Columns that only pad the last squares are blank and must not be priced.
    spare = trees[0].filled[_LEAF].shape[1] * _LEAF - len(terms)
    (left, left_blank, rows, at, part), (right, right_blank, *_) = tiles
    gaps = distances(*trees)[: len(left), : len(right)] - spare * np.abs(left_blank[:, None] - right_blank)
    i, j = np.nonzero(np.ones_like(gaps) if a != b else ~np.eye(len(left), dtype=bool))
    found = [(left.take(i), right.take(j), left_blank[i], gaps[i, j], right_blank[j])]
    if a != b:
        found.append((right.take(j), left.take(i), right_blank[j], gaps[i, j], left_blank[i]))
    out = [
        pa.table(
            {
                "lang": pa.repeat(pa.scalar(lang, pa.string()), len(values)),
                "source": source.cast(pa.string()),
                "part": pa.repeat("pair", len(values)),
                "item": item.cast(pa.string()),
                "share": share,
                "value": values,
                "other_blank": other,
                "columns": np.full(len(values), len(terms)),
                "kept": np.full(len(values), kept),
            }
        )
        for source, item, share, values, other in found
    ]
    if a == b and len(at):
        excess = part.column("share").to_numpy() - part.column("usual").to_numpy()
        order = np.lexsort((at, -excess, rows))
        order = order[excess[order] > 0]
        first = np.searchsorted(rows[order], rows[order])
        order = order[np.arange(len(order)) - first < top]
        blank = np.zeros(len(order), np.int64)
        out.append(
            pa.table(
                {
                    "lang": pa.repeat(pa.scalar(lang, pa.string()), len(order)),
                    "source": part.column("source").take(order),
                    "part": pa.repeat("term", len(order)),
                    "item": part.column("term").take(order),
                    "share": blank,
                    "value": excess[order],
                    "other_blank": blank,
                    "columns": blank,
                    "kept": blank,
                }
            )
        )
    return pa.concat_tables(out)


def source_divergence(
    docs: DataFrame,
    *,
    min_docs: int = 30,
    top_terms: int = 50,
    tile_sources: int = 64,
    block_terms: int = 4096,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
) -> DataFrame:
    """lang, source, part, item, value and rank.

    Part ``pair`` lists every other source of the language by its difference, the
    largest first; part ``term`` the ``top_terms`` terms that the source uses most
    beyond the language's share. Ties go to the smaller item. A task compares about
    ``tile_sources`` sources with as many others over about ``block_terms`` terms.
    """
    blank = [F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((text_col, "text"), (lang_col, "lang"), (source_col, "source"))]
    named = docs.select(*blank)
    counts = store(
        named.mapInArrow(_counted, "lang string, source string, term string, n long, docs long")
        .groupBy("lang", "source", "term")
        .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")),
        "divergence-counts",
    )
    terms = store(
        counts.groupBy("lang", "term")
        .agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
        .where(F.col("docs") >= min_docs)
        .drop("docs"),
        "divergence-terms",
    )
    share = "CAST({} + {} AS DECIMAL(20)) * {} div ({} + {} * kept) + 1".format
    langs = terms.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("lang_n").alias("lang_total"))
    kept = counts.drop("docs").join(terms, ["lang", "term"])
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = named.groupBy("lang", "source").count().select("lang", "source")
    per_lang = sources.groupBy("lang").agg(F.ceil(F.count("*") / tile_sources).alias("tiles")).join(langs, "lang", "left")
    groups = store(
        sources.join(totals, ["lang", "source"], "left")
        .join(per_lang, "lang")
        .na.fill(0, ["total", "kept", "lang_total"])
        .withColumn("tile", F.pmod(F.xxhash64("source"), "tiles"))
        .withColumn("blocks", F.greatest(F.lit(1), F.ceil(F.col("kept") / block_terms)))
        .withColumn("blank", F.expr(f"IF(kept = 0, 0, {share(0, SMOOTHING, BILLION, 'total', SMOOTHING)})")),
        "divergence-groups",
    )
    cells = kept.join(groups, ["lang", "source"]).select(
        "lang",
        "source",
        "tile",
        "tiles",
        "term",
        F.pmod(F.xxhash64("term"), "blocks").alias("block"),
        F.expr(share("n", SMOOTHING, BILLION, "total", SMOOTHING)).alias("share"),
        F.expr(share("lang_n", SMOOTHING, BILLION, "lang_total", SMOOTHING)).alias("usual"),
    )
    marks = groups.select(
        "lang",
        "source",
        "tile",
        "tiles",
        F.lit(None).cast("string").alias("term"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"),
        F.col("blank").alias("share"),
        F.col("kept").alias("usual"),
    )

    def compare(block: pa.Table) -> pa.Table:
        return _compared(block, top_terms)

    found = (
        cells.unionByName(marks)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
        .withColumn("a", F.least("tile", "other"))
        .withColumn("b", F.greatest("tile", "other"))
        .groupBy("lang", "a", "b", "block")
        .applyInArrow(compare, _FOUND)
    )
    unseen = (F.max("kept") - F.sum("columns")) * F.abs(F.max("share") - F.max("other_blank"))
    merged = found.groupBy("lang", "source", "part", "item").agg((F.sum("value") + unseen).alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item")
    return merged.withColumn("rank", F.row_number().over(order)).where(
        (F.col("part") == "pair") | (F.col("rank") <= top_terms)
    )


def document_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differences between the sources of each language, and the terms that mark each source."""
    return source_divergence(read_table(spark, tables_dir, "documents"))
