"""Mining hard negatives for contrastive training from labelled vectors.

A hard negative of an anchor carries another label but scores nearly as high as
one of the anchor's positives, its closest rows of the same label. Scores are
inner products of vectors rounded down to whole 256ths, so they are exact and
reruns agree to the last tie.

Anchors and candidates are dealt to blocks, and every block of anchors meets
every block of candidates in a task of its own. There the scores come from
Strassen's multiplication on 64-bit integers: seven products of half-size tiles
instead of eight, padded with zeros where a side is odd. A task keeps only the
best few rows of each anchor; these short lists merge by the same order. The
first pass finds the positives, the second the best negatives inside each
positive's window of scores.

Cases: rows with a missing label or vector, or a missing or non-finite component,
take no part, nor do vectors of a squared length of 2^56 or more (in 256ths),
whose scores might not fit 64 bits. A shorter vector counts as padded with
zeros. A repeated id counts once, with its smallest label and vector. Ties go to
the smaller id. An anchor without positives, or an empty table, gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.llm.tables import store

SCALE = 256
_NONE = np.iinfo(np.int64).min  # below every score
_TILE_ROWS = 512  # anchors multiplied at once
_LEAF = 16  # tiles with a side of this length or less are multiplied directly


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of two int64 matrices by Strassen's recursion."""
    rows, inner, columns = len(a), len(b), b.shape[1]
    if min(rows, inner, columns) <= _LEAF:
        return a @ b
    if rows % 2 or inner % 2 or columns % 2:
        a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
        b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    r, k, c = len(a) // 2, len(b) // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:r, :k], a[:r, k:], a[r:, :k], a[r:, k:]
    b11, b12, b21, b22 = b[:k, :c], b[:k, c:], b[k:, :c], b[k:, c:]
    out = np.empty((2 * r, 2 * c), np.int64)
    c11, c12, c21, c22 = out[:r, :c], out[:r, c:], out[r:, :c], out[r:, c:]
    m = multiply(a11 + a22, b11 + b22)
    c11[:] = m
    c22[:] = m
    m = multiply(a21 + a22, b11)
    c21[:] = m
    c22 -= m
    m = multiply(a11, b12 - b22)
    c12[:] = m
    c22 += m
    m = multiply(a22, b21 - b11)
    c11 += m
    c21 += m
    m = multiply(a11 + a12, b22)
    c11 -= m
    c12 += m
    c22 += multiply(a21 - a11, b11 + b12)
    c11 += multiply(a12 - a22, b21 + b22)
    return out[:rows, :columns]


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """One row per vector, filled with zeros up to ``width``."""
    lists = vectors.combine_chunks()
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < lists.value_lengths().to_numpy(zero_copy_only=False)[:, None]] = lists.flatten().to_numpy()
    return out


def _best(scores: np.ndarray, ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the best ``size`` columns per row, which it takes out of ``scores``.

    Columns ascend by id, and the first of equal scores is found first.
    """
    rows, found = np.arange(len(scores)), []
    for _ in range(min(size, len(ids))):
        at = scores.argmax(1)
        found.append((scores[rows, at], ids[at]))
        scores[rows, at] = _NONE
    return np.array([f[0] for f in found]).T, np.array([f[1] for f in found]).T


def _scored(anchors: pa.Table, candidates: pa.Table):
    """Tiles of a block: first anchor, their labels and ids, all scores, candidate labels and ids."""
    candidates = candidates.sort_by("id")
    columns = [t.column("vector") for t in (anchors, candidates)]
    width = max((len(v) for c in columns for v in c), default=0) if any(len(c) for c in columns) else 0
    left, right = (_matrix(c, width) for c in columns)
    turned = np.ascontiguousarray(right.T)
    ids, labels = (candidates.column(c).to_numpy() for c in ("id", "label"))
    own_ids, own_labels = (anchors.column(c).to_numpy() for c in ("id", "label"))
    for start in range(0, len(left), _TILE_ROWS):
        tile = slice(start, start + _TILE_ROWS)
        scores = multiply(left[tile], turned)
        yield tile, own_ids[tile], own_labels[tile, None] == labels, scores, ids


def _listed(columns: dict[str, list[np.ndarray]]) -> pa.Table:
    return pa.table({k: np.concatenate(v) if v else np.empty(0, np.int64) for k, v in columns.items()})


def _positives(anchors: pa.Table, candidates: pa.Table, size: int) -> pa.Table:
    out = {"anchor_id": [], "score": [], "id": []}
    if anchors.num_rows and candidates.num_rows:
        for _, own, alike, scores, ids in _scored(anchors, candidates):
            scores[~alike | (own[:, None] == ids)] = _NONE
            values, found = _best(scores, ids, size)
            row, at = np.nonzero(values != _NONE)
            for name, part in zip(out, (own[row], values[row, at], found[row, at])):
                out[name].append(part)
    return _listed(out)


def _negatives(anchors: pa.Table, candidates: pa.Table, size: int, low: int, high: int) -> pa.Table:
    out = {"anchor_id": [], "positive_id": [], "positive_score": [], "score": [], "id": []}
    if anchors.num_rows and candidates.num_rows:
        positives = anchors.column("positives").to_pylist()
        for tile, own, alike, scores, ids in _scored(anchors, candidates):
            scores[alike] = _NONE
            listed = positives[tile]
            for place in range(max(map(len, listed))):
                rows = np.array([i for i, p in enumerate(listed) if place < len(p)])
                positive = np.array([listed[i][place]["id"] for i in rows])
                score = np.array([listed[i][place]["score"] for i in rows])
                least, most = -(-low * score // 100), high * score // 100
                window = scores[rows]
                window[window > most[:, None]] = _NONE
                values, found = _best(window, ids, size)
                row, at = np.nonzero((values >= least[:, None]) & (values != _NONE))
                parts = (own[rows[row]], positive[row], score[row], values[row, at], found[row, at])
                for name, part in zip(out, parts):
                    out[name].append(part)
    return _listed(out)


def _quantised(rows: DataFrame, anchor: Column, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """id, label, whole-number vector and anchor flag, once per id."""
    vector = F.transform(vector_col, lambda x: F.floor(x.cast("double") * SCALE))
    length = F.aggregate(vector_col, F.lit(0.0), lambda s, x: s + F.pow(F.floor(x.cast("double") * SCALE), F.lit(2.0)))
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return (
        rows.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull() & finite & (length < float(1 << 56)))
        .select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), vector.alias("vector"), anchor.alias("anchor"))
        .groupBy("id")
        .agg(F.min(F.struct("label", "vector")).alias("row"), F.max("anchor").alias("anchor"))
        .select("id", "row.*", "anchor")
    )


def _met(anchors: DataFrame, candidates: DataFrame, blocks: tuple[int, int], search: Callable, schema: str) -> DataFrame:
    """``search`` applied to every block of anchors with every block of candidates."""
    own = [F.pmod(F.xxhash64("id"), F.lit(n)).cast("int") for n in blocks]
    every = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in blocks]
    left = anchors.withColumn("a", own[0]).withColumn("c", every[1]).groupBy("a", "c")
    right = candidates.withColumn("c", own[1]).withColumn("a", every[0]).groupBy("a", "c")
    return left.cogroup(right).applyInArrow(search, schema)


def _first(rows: DataFrame, size: int, *keys: str) -> DataFrame:
    """The best ``size`` rows per key with their ``rank``: merges the lists of all blocks."""
    order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), "id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def hard_negatives(
    rows: DataFrame,
    anchor: Column,
    *,
    positives: int = 5,
    negatives: int = 3,
    low: int = 50,
    high: int = 95,
    anchor_rows: int = 16384,
    candidate_rows: int = 8192,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of the same label, hard negatives.

    These are the ``negatives`` best rows of other labels that score ``low`` to
    ``high`` percent of the positive's score. ``anchor`` tells which rows are
    anchors; all rows are candidates. A task holds about ``anchor_rows`` anchors
    and ``candidate_rows`` candidates.
    """
    points = store(_quantised(rows, anchor, id_col, vector_col, label_col), "negatives-vectors")
    sizes = points.agg(F.count_if("anchor"), F.count("*")).first()
    blocks = tuple(max(1, -(-n // most)) for n, most in zip(sizes, (anchor_rows, candidate_rows)))
    anchors, candidates = points.where("anchor").drop("anchor"), points.drop("anchor")
    best = _met(anchors, candidates, blocks, partial(_positives, size=positives), "anchor_id long, score long, id long")
    listed = _first(best, positives, "anchor_id").groupBy("anchor_id").agg(
        F.collect_list(F.struct("id", "score")).alias("positives")
    )
    searching = store(anchors.join(listed, F.col("id") == F.col("anchor_id")).drop("anchor_id"), "negatives-anchors")
    found = _met(
        searching,
        candidates,
        blocks,
        partial(_negatives, size=negatives, low=low, high=high),
        "anchor_id long, positive_id long, positive_score long, score long, id long",
    )
    return _first(found, negatives, "anchor_id", "positive_id").select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
