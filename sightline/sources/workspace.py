"""Where jobs put the tables they write and the checkpoints they keep.

A cluster names a shared folder in ``spark.checkpoint.dir``; every executor and
the driver can reach it, so jobs write their outputs and cut lineage there. A
local session without that setting gets a fresh temporary folder; a cluster
session without it is refused, because a machine-local folder would not be
visible to the other nodes.
"""

from __future__ import annotations

import tempfile
import uuid
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bytes of values that a table may have to be sent whole to every task.
BROADCAST_BYTES = 32 << 20


def shared_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up first for a local session if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder shared by all nodes in it"
            )
        configured = tempfile.mkdtemp(prefix="sightline-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def job_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared folder for one run of the job ``name``."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and continue from the written copy.

    For a small intermediate (such as a count table) that a plan reads twice:
    both readers use the stored copy instead of recomputing it from the raw
    feed, and a lost executor does not send the work back to the scan.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast if its values take at most ``max_bytes``; this measures it first.

    Each row counts 16 bytes, each text its length and any other value 8 bytes. A
    larger table is returned unmarked, so the join shuffles and adaptive
    execution splits its hot keys.
    """
    sizes = [
        F.coalesce(F.octet_length(f"`{f.name}`"), F.lit(0)) if isinstance(f.dataType, T.StringType) else F.lit(8)
        for f in df.schema
    ]
    total = df.select(F.sum(reduce(add, sizes, F.lit(16)).cast("long"))).first()[0] or 0
    return F.broadcast(df) if total <= max_bytes else df
