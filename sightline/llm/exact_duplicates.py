"""Exact duplicates, found by an exchange of compressed fingerprints.

Moving whole texts to find equal ones is wasteful, as most have no copy. Each
partition therefore sends only its sorted fingerprints, Golomb-coded, to the
owners of their value ranges. An owner answers each sender with a bitmap of the
fingerprints that another partition sent as well. Only the texts behind marked
fingerprints are then shuffled and compared byte by byte.

Texts are equal when identical after their white space is deleted. The copy with
the longest original text stays, then the smallest id (missing ids last); of
rows that tie in both, exactly one stays.

Cases: a missing text counts as empty, and all empty texts are equal. An empty
table gives an empty result.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.tables import read_table, store

WHITE_SPACE = " \t\n\x0b\f\r"


def golomb_encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Sorted distinct unsigned values as (shift, unary quotients, remainder bits) of their gaps."""
    gaps = np.diff(values, prepend=np.uint64(0))
    mean = int(values[-1]) // len(values) if len(values) else 0
    shift = max(0, mean.bit_length() - 1)
    quotients = (gaps >> np.uint64(shift)).astype(np.int64)
    unary = np.ones(int(quotients.sum()) + len(gaps), np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 0
    bits = (gaps[:, None] >> np.arange(shift, dtype=np.uint64)) & np.uint64(1)
    return shift, np.packbits(unary).tobytes(), np.packbits(bits.astype(np.uint8).ravel()).tobytes()


def golomb_decode(count: int, shift: int, unary: bytes, rest: bytes) -> np.ndarray:
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(unary, np.uint8)) == 0)[:count]
    quotients = np.diff(ends, prepend=-1) - 1
    bits = np.unpackbits(np.frombuffer(rest, np.uint8))[: count * shift].reshape(count, shift)
    low = (bits.astype(np.uint64) << np.arange(shift, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    return np.cumsum((quotients.astype(np.uint64) << np.uint64(shift)) + low, dtype=np.uint64)


def _owned(prints: np.ndarray, owners: int) -> list[tuple[int, int, np.ndarray]]:
    """(owner, first value of its range, its sorted distinct fingerprints) for one sender."""
    width = -(-(1 << 64) // owners)
    values = np.unique(prints.view(np.uint64))
    edges = np.array([k * width for k in range(1, owners)], np.uint64)
    return [(k, k * width, v) for k, v in enumerate(np.split(values, np.searchsorted(values, edges))) if len(v)]


def _marked(prints: DataFrame, owners: int) -> DataFrame:
    """``prints`` with ``suspect``: whether another row has the same fingerprint."""

    def send(table: pa.Table) -> pa.Table:
        sender = table["sender"][0].as_py()
        rows = [
            (sender, owner, len(v), *golomb_encode(v - np.uint64(base)))
            for owner, base, v in _owned(table["print"].to_numpy(), owners)
        ]
        return pa.table(dict(zip(("sender", "owner", "n", "shift", "unary", "rest"), map(list, zip(*rows)))))

    def answer(table: pa.Table) -> pa.Table:
        sent = [golomb_decode(*m) for m in zip(*(table[c].to_pylist() for c in ("n", "shift", "unary", "rest")))]
        values, counts = np.unique(np.concatenate(sent), return_counts=True)
        shared = values[counts > 1]
        bitmaps = [np.packbits(np.isin(v, shared, assume_unique=True)).tobytes() for v in sent]
        return pa.table({"sender": table["sender"], "owner": table["owner"], "bitmap": bitmaps})

    def receive(rows: pa.Table, bitmaps: pa.Table) -> pa.Table:
        found = dict(zip(bitmaps["owner"].to_pylist(), bitmaps["bitmap"].to_pylist()))
        own = rows["print"].to_numpy().view(np.uint64)
        values, counts = np.unique(own, return_counts=True)
        elsewhere = [
            v[np.unpackbits(np.frombuffer(found[k], np.uint8))[: len(v)] == 1]
            for k, _, v in _owned(rows["print"].to_numpy(), owners)
        ]
        suspects = np.concatenate([values[counts > 1], *elsewhere])
        return rows.append_column("suspect", pa.array(np.isin(own, suspects)))

    messages = (
        prints.select("sender", "print")
        .groupBy("sender")
        .applyInArrow(send, "sender long, owner long, n long, shift long, unary binary, rest binary")
    )
    answers = messages.groupBy("owner").applyInArrow(answer, "sender long, owner long, bitmap binary")
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in prints.schema)
    return (
        prints.groupBy("sender")
        .cogroup(answers.groupBy("sender"))
        .applyInArrow(receive, f"{fields}, suspect boolean")
    )


def duplicate_groups(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    rows_per_owner: int = 250_000,
    max_broadcast_rows: int = 1_000_000,
) -> DataFrame:
    """One row per document: which copy of its text stays, and how many there are.

    ``max_broadcast_rows`` bounds the suspect fingerprints (8 bytes each) sent to
    every task when texts are picked for comparison; more are joined by shuffle.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    bare = F.translate(text, WHITE_SPACE, "")
    keyed = docs.select(
        F.col(id_col).alias("doc_id"), bare.alias("bare"), F.sha2(bare, 256).alias("text_sha256"), F.char_length(text).alias("length")
    ).withColumn("print", F.xxhash64("text_sha256"))
    prints = store(
        keyed.drop("bare")
        .withColumn("sender", F.spark_partition_id().cast("long"))
        .withColumn("row", F.monotonically_increasing_id()),
        "fingerprints",
    )
    marked = store(_marked(prints, -(-prints.count() // rows_per_owner) or 1), "marked-fingerprints")
    suspects = marked.where("suspect")

    # Byte comparison: within a group the least and the greatest text are the same.
    wanted = store(suspects.select("print").distinct(), "suspect-fingerprints")
    if wanted.count() <= max_broadcast_rows:
        wanted = F.broadcast(wanted)
    compared = (
        keyed.join(wanted, "print", "left_semi")
        .groupBy("text_sha256")
        .agg((F.min("bare") == F.max("bare")).alias("same"))
    )

    # Copies within a sender are combined first, so that a text with very many
    # copies has one row per sender in the steps that bring a text together.
    best = F.struct((-F.col("length")).alias("l"), F.col("doc_id").isNull().alias("m"), "doc_id", "row")
    local = suspects.groupBy("sender", "text_sha256").agg(F.min(best).alias("best"), F.count("*").alias("n"))
    groups = (
        local.groupBy("text_sha256")
        .agg(F.min("best").alias("best"), F.sum("n").alias("group_size"))
        .join(compared, "text_sha256")
        .select(
            "text_sha256",
            F.when(F.col("same"), F.col("best"))
            .otherwise(F.raise_error(F.lit("different texts have one SHA-256 digest")))
            .alias("best"),
            "group_size",
        )
    )
    kept = local.select("sender", "text_sha256").join(groups, "text_sha256")
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    copies = suspects.join(kept, ["sender", "text_sha256"]).select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("best.row") == F.col("row")).alias("kept"),
        "text_sha256",
    )
    single = marked.where("NOT suspect").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    return single.unionByName(copies).select(columns)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with the same text, white space aside."""
    return duplicate_groups(read_table(spark, tables_dir, "documents"))
