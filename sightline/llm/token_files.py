"""Token ids of documents in ORC files.

Documents are sorted by id across all files, so a stripe holds a narrow range of
ids. ORC stores the token ids run-length encoded; its row indexes and a Bloom
filter on the document ids let a reader skip every stripe and row group that
can't hold a wanted document, and stripes are read in parallel.

Tokenizing is cached per word, number or run of marks, and in texts with characters of
other scripts per piece from one white space to the next. Byte-level tokenizers split
there anyway, so the ids are those of the whole text; with any other kind of tokenizer,
whole texts are encoded.

Cases: a missing text has only the end id. Rows without an id come first.
Repeated ids stay separate documents, ordered by a hash of their text.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from sightline.llm.tables import read_table, slices, store, texts
from sightline.sources.workspace import job_folder

#: Unicode white space; the tokenizer starts a new part where a run of it begins.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PIECE = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
#: Latin letters, and marks other than the apostrophe.
_LETTERS = "A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f"
_MARKS = r"!-&(-/:-@\[-`{-~\xa1-\xa9\xab-\xb1\xb4\xb6-\xb8\xbb\xbf\xd7\xf7\u2010-\u2027"
#: A text of these only is cut as the tokenizer does it: into runs of one kind, each with the
#: blank before it, endings such as 's, and white space.
_PLAIN = re.compile(f"[{_LETTERS}0-9{_MARKS}' \t\n\r]*")
_PARTS = re.compile(rf" ?[{_LETTERS}]+|'(?:[stmd]|re|ve|ll)| ?[{_MARKS}']+| ?[0-9]+|\s+(?!\S)|\s+")


def _byte_letters() -> str:
    """The letter that stands for each byte in the vocabulary of a byte-level tokenizer.

    Printable Latin-1 characters stand for themselves, the other bytes, in order,
    for the characters from 256 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return "".join(chr(b if b in printable else next(others)) for b in range(256))


class _Known(dict):
    """Ids by piece of text; a missing piece is encoded and kept.

    Pieces that were last used before the latest :meth:`age` wait in ``older`` and go at the next.
    """

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode, self.older = encode, {}

    def __missing__(self, piece: str) -> bytes:
        ids = self[piece] = self.older.pop(piece, None) or self.encode(piece)
        return ids

    def age(self) -> None:
        self.older = dict(self)
        self.clear()


class PieceEncoder:
    """Encodes texts through caches of about ``limit`` pieces; those not used for long go first."""

    def __init__(self, path: str, limit: int = 500_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parts = json.loads(self.tokenizer.to_str())
        splitter = parts["pre_tokenizer"] or {}
        # Only a plain byte-level splitter starts a part at every blank.
        self.by_piece = (
            not parts["normalizer"]
            and splitter.get("type") == "ByteLevel"
            and splitter.get("use_regex", True)
            and not splitter.get("add_prefix_space")
        )
        self.model = self.tokenizer.model
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.letters = _byte_letters()
        top = max(self.tokenizer.get_vocab(with_added_tokens=True).values())
        self.raw = [i.to_bytes(4, "little") for i in range(top + 1)]
        self.limit = limit
        self.parts = _Known(self._encode_part)
        self.pieces = _Known(self._encode_piece)

    def _encode_part(self, part: str) -> bytes:
        if part.isascii() and part[1:].isalpha() and part[0] == " ":  # letters stand for themselves
            spelled = self.letters[32] + part[1:]
        else:
            spelled = part.encode().decode("latin-1").translate(self.letters)
        return b"".join([self.raw[t.id] for t in self.model.tokenize(spelled)])

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _encode_piece(self, piece: str) -> bytes:
        return self._encode_plain(piece) if _PLAIN.fullmatch(piece) else self._whole(piece)

    def _encode_plain(self, text: str) -> bytes:
        return b"".join(map(self.parts.__getitem__, _PARTS.findall(text)))

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        if 2 * (len(self.parts) + len(self.pieces)) > self.limit:
            self.parts.age()
            self.pieces.age()
        if not self.by_piece or any(s in text for s in self.special):
            return self._whole(text)
        if _PLAIN.fullmatch(text):
            return self._encode_plain(text)
        return b"".join(map(self.pieces.__getitem__, _PIECE.findall(text)))


_encoders: dict[str, PieceEncoder] = {}


def _encoder(path: str) -> PieceEncoder:
    """One encoder per Python worker, so that its cache serves all tasks of the worker."""
    if path not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    *,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Write (doc_id, part, before, ids) as ORC files below ``path``, sorted by doc_id.

    ``part`` numbers the files in order; ``before`` counts the ids of the
    documents before this one in the same file.
    """
    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema[id_col].dataType),
            T.StructField("part", T.IntegerType()),
            T.StructField("before", T.LongType()),
            T.StructField("ids", T.ArrayType(T.IntegerType(), False)),
        ]
    )
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in slices(batches, "text", 2 << 20):
            ids = [_encoder(tokenizer).encode(t) + end for t in texts(batch, "text")]
            offsets = np.array([0, *accumulate(len(x) // 4 for x in ids)])
            values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("part"),
                    pa.array(before + offsets[:-1], pa.int64()),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values),
                ],
                names=schema.names,
            )
            before += int(offsets[-1])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    ordered = rows.orderBy("doc_id", F.xxhash64("text")).withColumn("part", F.spark_partition_id())
    (
        ordered.mapInArrow(encode, schema)
        .write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.create.index", "true")
        .option("orc.row.index.stride", "1000")
        .option("compression", "zstd")
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str, id_type: str = "long") -> DataFrame:
    """(doc_id, part, before, ids) as written."""
    return spark.read.schema(f"doc_id {id_type}, part int, before long, ids array<int>").orc(path)


def with_starts(tokens: DataFrame) -> DataFrame:
    """Rows about all stored documents with ``start``, the number of ids before each, for ``part`` and ``before``.

    ``tokens`` has ``n_tokens``. Only one row per file is summed up in order.
    """
    lengths = tokens.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = lengths.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("first"))
    kept = [c for c in tokens.columns if c not in ("doc_id", "part", "before")]
    return tokens.join(parts, "part").select("doc_id", (F.col("first") + F.col("before")).alias("start"), *kept)


def id_checksums(tokens: DataFrame) -> DataFrame:
    """``tokens`` with ``n_tokens`` and ``ids_crc32`` in place of ``ids``.

    The checksum is over the ids as little-endian 32-bit integers.
    """
    kept = [c for c in tokens.columns if c != "ids"]
    schema = T.StructType([*[tokens.schema[c] for c in kept], T.StructField("n_tokens", T.LongType()), T.StructField("ids_crc32", T.LongType())])

    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            values = memoryview(ids.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False)).cast("B")
            bounds = ids.offsets.to_pylist()
            sums = [zlib.crc32(values[4 * a : 4 * b]) for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(np.diff(bounds), pa.int64()), pa.array(sums, pa.int64())],
                names=schema.names,
            )

    return tokens.select(*kept, "ids").mapInArrow(checksum, schema)


def tokenized(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write ``docs`` to new token files in the shared folder and summarise what they hold.

    ``tokenizer`` is a file of the tokenizers library; by default
    ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = job_folder(docs.sparkSession, "tokens")
    write_token_files(docs, path, tokenizer)
    written = read_token_files(docs.sparkSession, path, docs.schema["doc_id"].dataType.simpleString())
    return with_starts(store(id_checksums(written), "token-checksums"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, length and checksum of every document's token ids, read from the files."""
    return tokenized(read_table(spark, tables_dir, "documents"))
