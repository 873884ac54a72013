"""Language identification with a small convolutional network over bytes.

A text is cut into windows of ``WINDOW`` bytes. Filters of several widths slide
over the embedded bytes of a window, the maximum of each filter over the window
is kept, and a softmax turns these into language probabilities. A document gets
the language with the highest mean log-probability over all its windows.

The network is trained in numpy on the driver from a bounded sample of labelled
documents. Applying it needs only the few kilobytes of its weights.

Cases: a missing text and a text without any letter get the language ``und`` with
score 0, as does every text if there is no labelled document to learn from.
Repeated rows get equal results. An empty table gives no rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline.llm.tables import read_table, slices, texts
from sightline.sources.workspace import broadcast_if_small

UNDETERMINED = "und"
WINDOW = 256
WIDTHS = (2, 3, 4)
_WORDLIKE = re.compile(r"[^\W\d_]+")


def has_letter(text: str) -> bool:
    """Whether any character is a letter; fractions and numerals such as ``½`` or ``Ⅷ`` are none."""
    return any(any(map(str.isalpha, m.group())) for m in _WORDLIKE.finditer(text))


def windows(text: bytes) -> np.ndarray:
    """All bytes of a text in rows of ``WINDOW``; the last row is padded with zeros."""
    rows = -(-len(text) // WINDOW) or 1
    return np.frombuffer(text.ljust(rows * WINDOW, b"\0"), np.uint8).reshape(rows, WINDOW)


@dataclass
class ByteNetwork:
    """Byte embeddings, filters of all widths side by side, and the output layer.

    Each column of ``filters`` spans the widest filter's bytes; ``mask`` holds the
    rest of a narrower one at zero, so that one product applies all of them.
    """

    languages: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    mask: np.ndarray

    @classmethod
    def fresh(cls, languages: list[str], depth: int, filters: int, random: np.random.Generator) -> ByteNetwork:
        widths = np.repeat(WIDTHS, filters) * depth
        mask = (np.arange(max(WIDTHS) * depth)[:, None] < widths).astype(np.float32)
        draw = lambda *shape: random.standard_normal(shape).astype(np.float32)
        return cls(
            languages,
            draw(256, depth),
            draw(*mask.shape) * mask / np.sqrt(widths).astype(np.float32),
            draw(len(widths), len(languages)) * np.float32(0.02),
            np.zeros(len(languages), np.float32),
            mask,
        )

    def _seen(self, rows: np.ndarray) -> np.ndarray:
        """For each position of each window, the embedded bytes that the widest filter covers."""
        x = self.embedding[rows]
        n, length, depth = x.shape
        shape = (n, length - max(WIDTHS) + 1, max(WIDTHS) * depth)
        return np.ascontiguousarray(np.lib.stride_tricks.as_strided(x, shape, x.strides, writeable=False))

    def log_probabilities(self, rows: np.ndarray) -> np.ndarray:
        best = (self._seen(rows) @ self.filters).max(axis=1)
        return _log_softmax(np.maximum(best, 0) @ self.output + self.bias)

    def gradients(self, rows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross-entropy, in the order of ``parameters``."""
        seen = self._seen(rows)
        responses = seen @ self.filters
        places = responses.argmax(axis=1)
        best = np.take_along_axis(responses, places[:, None], 1)[:, 0]
        active = np.maximum(best, 0)
        error = np.exp(_log_softmax(active @ self.output + self.bias))
        error[np.arange(len(rows)), labels] -= 1
        error /= len(rows)
        back = (error @ self.output.T) * (best > 0)
        at_best = np.take_along_axis(seen, places[:, :, None], 1)
        filters = np.einsum("nf,nfk->kf", back, at_best) * self.mask
        embedding = np.zeros_like(self.embedding)
        covered = np.take_along_axis(rows[:, None], places[:, :, None] + np.arange(max(WIDTHS)), 2)
        np.add.at(embedding, covered.ravel(), (back[:, :, None] * self.filters.T).reshape(-1, embedding.shape[1]))
        return [embedding, filters, active.T @ error, error.sum(axis=0)]

    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, self.filters, self.output, self.bias]


def _log_softmax(scores: np.ndarray) -> np.ndarray:
    scores = scores - scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def fit(
    samples: list[tuple[str, bytes]], *, depth: int = 8, filters: int = 8, passes: int = 3, batch: int = 64, seed: int = 7
) -> ByteNetwork | None:
    """Train on (language, text) pairs with Adam; None without samples."""
    if not samples:
        return None
    languages = sorted({lang for lang, _ in samples})
    parts = [(languages.index(lang), windows(text)) for lang, text in samples]
    rows = np.concatenate([w for _, w in parts])
    labels = np.concatenate([np.full(len(w), k) for k, w in parts])
    random = np.random.default_rng(seed)
    network = ByteNetwork.fresh(languages, depth, filters, random)
    values = network.parameters()
    means, squares = [np.zeros_like(p) for p in values], [np.zeros_like(p) for p in values]
    step = 0
    for _ in range(passes):
        order = random.permutation(len(rows))
        for start in range(0, len(order), batch):
            chosen = order[start : start + batch]
            step += 1
            for p, m, s, g in zip(values, means, squares, network.gradients(rows[chosen], labels[chosen])):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return network


def sample_labelled(
    docs: DataFrame, *, max_docs: int, text_col: str = "text", lang_col: str = "lang", pieces: int = 4
) -> list[tuple[str, bytes]]:
    """(language, text) of up to ``max_docs`` documents, picked by a hash of the text.

    Each language has an equal number of places, so a rare one gives all that it has.
    Equal texts count once.

    Of each text come ``pieces`` parts of one window's length, spread evenly over
    the whole of it, so the sample's size is bounded.
    """
    length = F.char_length(text_col)
    parts = [
        F.substr(F.col(text_col), (F.greatest(length - WINDOW, F.lit(0)) * k / max(1, pieces - 1)).cast("int") + 1, F.lit(WINDOW))
        for k in range(pieces)
    ]
    labelled = (
        docs.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
        .select(F.col(lang_col).alias("lang"), F.array_distinct(F.array(*parts)).alias("parts"), F.xxhash64(text_col).alias("draw"))
    )
    draws = labelled.select("lang", "draw").distinct()
    places = max(1, max_docs // max(1, draws.select("lang").distinct().count()))
    first = draws.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))).where(F.col("place") <= places)
    bounds = broadcast_if_small(first.groupBy("lang").agg(F.max("draw").alias("bound")))
    chosen = labelled.join(bounds, "lang").where(F.col("draw") <= F.col("bound")).dropDuplicates(["lang", "draw"])
    rows = sorted(chosen.collect(), key=lambda r: (r.draw, r.lang))
    return [(r.lang, part.encode()) for r in rows for part in r.parts]


def predict(network: ByteNetwork | None, batch_texts: list[str]) -> tuple[list[str], np.ndarray]:
    """Language and score of each text; windows of many texts pass the network together."""
    known = np.array([network is not None and has_letter(t) for t in batch_texts], bool)
    langs, scores = [UNDETERMINED] * len(batch_texts), np.zeros(len(batch_texts))
    if not known.any():
        return langs, scores
    chosen = np.flatnonzero(known)
    parts = [windows(batch_texts[i].encode()) for i in chosen]
    rows = np.concatenate(parts)
    logs = np.concatenate([network.log_probabilities(rows[i : i + 32]) for i in range(0, len(rows), 32)])
    counts = np.array([len(p) for p in parts])
    means = np.add.reduceat(logs, np.cumsum(counts) - counts, axis=0) / counts[:, None]
    chances = np.exp(_log_softmax(means.astype(np.float64)))
    for i, k, p in zip(chosen, chances.argmax(axis=1), chances.max(axis=1)):
        langs[i], scores[i] = network.languages[k], min(1.0, p)
    return langs, scores


def identify_languages(
    docs: DataFrame, network: ByteNetwork | None, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(``doc_id``, ``lang_pred``, ``score``) for every row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(network)
    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema[id_col].dataType),
            T.StructField("lang_pred", T.StringType()),
            T.StructField("score", T.DoubleType()),
        ]
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            langs, scores = predict(shared.value, texts(batch, "text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(langs, pa.string()), pa.array(scores)], names=schema.names
            )

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(score, schema)


def keep_identified(
    docs: DataFrame, network: ByteNetwork | None, *, min_score: float = 0.5, text_col: str = "text"
) -> DataFrame:
    """``docs`` without texts whose language is undetermined or scored below ``min_score``.

    Without a network no language can be told, and every text with letters stays.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            found = texts(batch, text_col)
            if shared.value is None:
                yield batch.filter(pa.array([has_letter(t) for t in found], pa.bool_()))
                continue
            langs, scores = predict(shared.value, found)
            yield batch.filter(pa.array((np.array(langs) != UNDETERMINED) & (scores >= min_score)))

    return docs.mapInArrow(keep, docs.schema)


def _held_out(id_col: str = "doc_id") -> Column:
    """A quarter of all documents, on which the network is measured and never trained."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train_network(docs: DataFrame, max_docs: int = 4000) -> ByteNetwork | None:
    """Learn from at most ``max_docs`` labelled documents that are not held out."""
    return fit(sample_labelled(docs.where(~_held_out()), max_docs=max_docs))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, with whether it was held out from training."""
    docs = read_table(spark, tables_dir, "documents")
    return identify_languages(docs, train_network(docs)).select(
        "doc_id", _held_out().alias("held_out"), "lang_pred", "score"
    )
