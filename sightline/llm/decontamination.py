"""Benchmark decontamination: find and remove test passages in training text.

The word windows of the benchmark are hashed into a lookup table that every task
receives by broadcast. A task scans the words of its documents, looks windows up
by hash, and compares the words themselves before a hit counts.

A window is ``window`` consecutive words of an item; an item with fewer words is
one window. Words are runs of ASCII letters (case ignored), digits and non-ASCII
characters.

Cases: a document with missing or empty text has no words and no hits. An item
without words is never found. An item without an id marks words but is not
listed. Repeated items count once per id; repeated documents are judged alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline.llm.tables import read_table, slices, store, text_bytes, total_bytes

#: ASCII letters in lower case, digits and bytes of non-ASCII characters stay; the rest is space.
_WORD_BYTES = bytes(
    c if chr(c).isalnum() or c >= 0x80 else 0x20 for c in bytes(range(256)).lower()
)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def split_words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


class WindowIndex:
    """Windows of benchmark items, by length, sorted by hash, with the items that hold them."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        self.names = [name for name, _ in items]
        self.vocabulary: dict[bytes, int] = {}
        by_length: dict[int, dict[tuple[int, ...], set[int]]] = {}
        for k, (_, text) in enumerate(items):
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in split_words(text)]
            length = min(window, len(ids))
            for i in range(len(ids) - length + 1 if ids else 0):
                by_length.setdefault(length, {}).setdefault(tuple(ids[i : i + length]), set()).add(k)
        self.lengths = {n: self._table(n, windows) for n, windows in by_length.items()}

    @staticmethod
    def _table(length: int, windows: dict) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        words = np.array(list(windows), dtype=np.int32).reshape(-1, length)
        holders = [np.array(sorted(v), dtype=np.int64) for v in windows.values()]
        hashes = window_hashes(words.ravel(), np.arange(len(words)) * length, length)
        order = np.argsort(hashes, kind="stable")
        return hashes[order], words[order], [holders[i] for i in order]

    def find(self, ids: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Start positions in ``ids`` and window numbers of all verified hits of one length."""
        hashes, words, _ = self.lengths[length]
        known = np.concatenate(([0], np.cumsum(ids != 0)))
        starts = np.flatnonzero(known[length:] - known[:-length] == length)
        found = window_hashes(ids, starts, length)
        low = np.searchsorted(hashes, found, "left")
        high = np.searchsorted(hashes, found, "right")
        hits, numbers = [], []
        while (open_ := low < high).any():  # more than one turn only where hashes collide
            starts, low, high = starts[open_], low[open_], high[open_]
            same = (ids[starts[:, None] + np.arange(length)] == words[low]).all(axis=1)
            hits.append(starts[same])
            numbers.append(low[same])
            low = low + 1
        if not hits:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        return np.concatenate(hits), np.concatenate(numbers)


def window_hashes(ids: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    out = np.zeros(len(starts), np.uint64)
    for k in range(length):
        out = (out ^ ids[starts + k].astype(np.uint64)) * _MIX
        out ^= out >> np.uint64(29)
    return out


def _scan(texts: list[bytes], index: WindowIndex) -> tuple[np.ndarray, np.ndarray, list[set[str]]]:
    """Offsets of each text's words, a hit mark per word, and the ids of the items found per text."""
    words = [split_words(t) for t in texts]
    bounds = np.concatenate(([0], np.cumsum([len(w) + 1 for w in words])))  # a gap after each text
    ids = np.fromiter(
        map(index.vocabulary.get, chain.from_iterable(chain(w, (b" ",)) for w in words), repeat(0)),
        np.int32,
        bounds[-1],
    )
    edges = np.zeros(len(ids) + 1, np.int64)
    items: list[set[str]] = [set() for _ in texts]
    for length in index.lengths:
        if len(ids) < length:
            continue
        starts, numbers = index.find(ids, length)
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + length, -1)
        rows = np.searchsorted(bounds, starts, "right") - 1
        holders = index.lengths[length][2]
        for row, number in np.unique(np.stack([rows, numbers], axis=1), axis=0):
            items[row].update(str(index.names[k]) for k in holders[number] if index.names[k] is not None)
    return bounds, np.cumsum(edges)[:-1] > 0, items


def _broadcast_indexes(rows: DataFrame, blocks: range, window: int) -> list:
    return [
        rows.sparkSession.sparkContext.broadcast(
            WindowIndex(
                [(r.id, r.text.encode()) for r in rows.where(F.col("block") == k).select("id", "text").collect()],
                window,
            )
        )
        for k in blocks
    ]


def _searched(
    docs: DataFrame, text_col: str, items: DataFrame, window: int, max_bytes: int, max_total_bytes: int
) -> tuple[DataFrame, str, list]:
    """``docs`` with a column of hits so far, that column's name, and the lookup tables still to search.

    ``items`` (id, text) are dealt into lookup tables of about ``max_bytes`` of text.
    As many as ``max_total_bytes`` allows are searched in one pass. The hits of all
    passes but the last are written, and their tables dropped before the next one.
    """
    blocks = -(-total_bytes(items, "text") // max_bytes) or 1
    items = items.where("text IS NOT NULL").withColumn("block", F.pmod(F.xxhash64("text"), F.lit(blocks)))
    hits = max(docs.columns, key=len) + "_hits"  # longer than any other name, so it is new
    docs = docs.withColumn(hits, F.lit(None).cast("struct<marks:binary,items:array<string>>"))
    at_once = max(1, max_total_bytes // max_bytes)
    passes = [range(k, min(k + at_once, blocks)) for k in range(0, blocks, at_once)]
    for some in passes[:-1]:
        indexes = _broadcast_indexes(items, some, window)
        docs = store(docs.mapInArrow(_add_hits(indexes, text_col, hits), docs.schema), "benchmark-hits")
        for index in indexes:
            index.destroy()
    return docs, hits, _broadcast_indexes(items, passes[-1], window)


def _add_hits(indexes: list, text_col: str, hits: str):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            bounds, hit, items = _scan_all(text_bytes(batch, text_col), indexes, batch.column(hits))
            found = [
                {"marks": np.packbits(hit[a : b - 1]).tobytes(), "items": sorted(names)}
                for a, b, names in zip(bounds, bounds[1:], items)
            ]
            k = batch.schema.get_field_index(hits)
            columns = [pa.array(found, c.type) if i == k else c for i, c in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return search


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    share: float = 0.05,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    max_index_bytes: int = 16 << 20,
    max_total_bytes: int = 128 << 20,
) -> DataFrame:
    """Per document: its words, the words inside benchmark windows, and the items found.

    ``contaminated`` holds where at least ``share`` of the words are hit. A
    benchmark of more than ``max_index_bytes`` of text is looked up in blocks, so
    no broadcast grows beyond that size. Workers hold blocks of ``max_total_bytes``
    at most; a larger benchmark takes several passes over the documents.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    tests = benchmark.select(F.col(item_id_col).cast("string").alias("id"), F.col(item_text_col).alias("text"))
    rows, hits, indexes = _searched(rows, "text", tests, window, max_index_bytes, max_total_bytes)
    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema[id_col].dataType),
            T.StructField("n_words", T.LongType()),
            T.StructField("n_hit", T.LongType()),
            T.StructField("items", T.ArrayType(T.StringType())),
        ]
    )

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            bounds, hit, items = _scan_all(text_bytes(batch, "text"), indexes, batch.column(hits))
            counts = np.concatenate(([0], np.cumsum(hit)))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.diff(bounds) - 1, pa.int64()),
                    pa.array(counts[bounds[1:]] - counts[bounds[:-1]], pa.int64()),
                    pa.array([sorted(x) for x in items], pa.list_(pa.string())),
                ],
                names=["doc_id", "n_words", "n_hit", "items"],
            )

    return rows.mapInArrow(report, schema).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= F.lit(share) * F.col("n_words"))
    )


def _scan_all(
    texts: list[bytes], indexes: list, earlier: pa.StructArray
) -> tuple[np.ndarray, np.ndarray, list[set[str]]]:
    """``_scan`` over every given block of the benchmark, joined with the hits of earlier passes."""
    found = [_scan(texts, index.value) for index in indexes]
    bounds, hit = found[0][0], reduce(np.logical_or, (f[1] for f in found))
    items = [set().union(*x) for x in zip(*(f[2] for f in found))]
    for k, old in enumerate(earlier.to_pylist()):
        if old:
            words = hit[bounds[k] : bounds[k + 1] - 1]
            words |= np.unpackbits(np.frombuffer(old["marks"], np.uint8), count=len(words)).astype(bool)
            items[k].update(old["items"])
    return bounds, hit, items


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    remove: str = "documents",
    window: int = 13,
    share: float = 0.05,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    max_index_bytes: int = 16 << 20,
    max_total_bytes: int = 128 << 20,
) -> DataFrame:
    """``docs`` without contaminated documents, or with only the hit words cut out of them.

    ``remove="documents"`` drops each document with at least ``share`` of its
    words hit; ``remove="spans"`` keeps all documents and deletes the text from
    the first to the last word of each run of hit words. All columns stay.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    tests = benchmark.select(F.col(item_id_col).cast("string").alias("id"), F.col(item_text_col).alias("text"))
    rows, hits, indexes = _searched(docs, text_col, tests, window, max_index_bytes, max_total_bytes)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            texts = text_bytes(batch, text_col)
            bounds, hit, _ = _scan_all(texts, indexes, batch.column(hits))
            batch = batch.select([name for name in batch.schema.names if name != hits])
            marks = [hit[a : b - 1] for a, b in zip(bounds, bounds[1:])]
            if remove == "documents":
                yield batch.filter(pa.array([not m.any() or m.sum() < share * len(m) for m in marks], pa.bool_()))
                continue
            cut = [
                _cut(t, m).decode() if m.any() else old
                for t, m, old in zip(texts, marks, batch.column(text_col).to_pylist())
            ]
            k = batch.schema.get_field_index(text_col)
            columns = [pa.array(cut, c.type) if i == k else c for i, c in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return rows.mapInArrow(clean, docs.schema)


def _cut(text: bytes, hit: np.ndarray) -> bytes:
    """``text`` without its runs of hit words."""
    spans = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(_WORD_BYTES))]
    kept, at = [], 0
    edges = np.flatnonzero(np.diff(np.concatenate(([False], hit, [False])).astype(np.int8)))
    for first, after in zip(edges[::2], edges[1::2]):
        kept.append(text[at : spans[first][0]])
        at = spans[after - 1][1]
    return b"".join([*kept, text[at:]])


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how much of them; items as a digest."""
    report = contamination_report(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
        "items",
    )
