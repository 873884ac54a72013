"""Reading the text tables, and passing intermediate tables between stages of a job."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.sources.workspace import job_folder


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and continue from the written Parquet copy.

    Later readers don't repeat the work behind it, a lost executor costs only a
    re-read, and Spark knows its size when it plans joins.
    """
    path = job_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 4 << 20
) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that ``column`` holds about ``max_bytes`` of text at most.

    A single longer text forms a slice of its own; no text is cut.

    A Python worker serves the tasks of many stages, and Arrow would keep what the
    largest of them needed. So memory that is free before the first slice and after
    the last goes back to the system.
    """
    pa.default_memory_pool().release_unused()
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start = held = 0
        for i, size in enumerate(sizes):
            if held and held + size > max_bytes:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if start < batch.num_rows:
            yield batch.slice(start)
    pa.default_memory_pool().release_unused()


def texts(batch: pa.RecordBatch, column: str) -> list[str]:
    """The texts of a batch; a missing text is empty."""
    return [t or "" for t in batch.column(column).to_pylist()]


def text_bytes(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """The texts of a batch in UTF-8; a missing text is empty."""
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]


def total_bytes(df: DataFrame, column: str) -> int:
    return df.select(F.sum(F.octet_length(column))).first()[0] or 0


def sample_by_hash(rows: DataFrame, max_rows: int, *also: str) -> DataFrame:
    """Rows with the ``max_rows`` smallest values of ``draw``, a hash; equal ones once, per value of ``also``.

    Only hashes are sorted to find the bound, so no more than the sample moves,
    however often one text is repeated.
    """
    bound = rows.select("draw").distinct().orderBy("draw").limit(max_rows).agg(F.max("draw")).first()[0]
    return rows.where(F.col("draw") <= F.lit(bound)).dropDuplicates(["draw", *also])
