"""Removing replays from a live feed.

A replay may come in the same batch as its first copy or up to a few minutes of
event time later. Within a batch, rows are compared by an ordinary aggregation,
which spills to disk, so a first batch may hold the whole history of a feed. From
batch to batch only the keys that can still come again are remembered, as a small
Parquet table: the traffic of two delays before the latest time, whatever the
length of the feed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.columns import DETECTION_COLUMNS, MINUTE_MS, TIMESTAMP
from sightline.operators.dedup import EARLIEST_SIGHTING, dedup_exact, keep_first

# Event-time lateness the live jobs accept.
LATENESS_MS = 5 * MINUTE_MS


def _event_time() -> Column:
    """The time of a row; one at or before the epoch, such as a zero-filled 0, counts as just after it."""
    return F.greatest(F.col(TIMESTAMP), F.lit(1))


@dataclass(frozen=True)
class Replays:
    """The first row of every ``keys`` in a feed, ``delay_ms`` being how late rows may come.

    For each batch call :meth:`fresh`, store what follows from its rows, then call
    :meth:`remember`. Two tables in ``folder`` are written in turn, so a batch that
    comes again after a failure finds what the one before it left.
    """

    folder: str
    keys: Sequence[str] = DETECTION_COLUMNS
    delay_ms: int = LATENESS_MS

    def _remembered(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        if batch_id == 0:
            return None
        try:
            return spark.read.parquet(f"{self.folder}/slot={(batch_id - 1) % 2}")
        except AnalysisException:  # no batch has stored anything yet
            return None

    def fresh(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Rows whose key is new; rows without a time, or later than the delay allows, are dropped."""
        rows = batch.where(F.col(TIMESTAMP).isNotNull())
        known = self._remembered(batch.sparkSession, batch_id)
        latest = known.agg(F.max(_event_time())).first()[0] if known is not None else None
        if latest is not None:
            rows = rows.where(_event_time() > max(latest - self.delay_ms, 0))
        if set(self.keys) == set(rows.columns):
            first = dedup_exact(rows)
        else:
            first = keep_first(rows, self.keys, EARLIEST_SIGHTING)
        if latest is None:
            return first
        known = known.select(*[F.col(k).alias(f"known_{k}") for k in self.keys])
        return first.join(known, reduce(and_, [F.col(k).eqNullSafe(F.col(f"known_{k}")) for k in self.keys]), "left_anti")

    def remember(self, fresh: DataFrame, batch_id: int) -> None:
        """Keep the keys of ``fresh``, and earlier ones, that may come again after this batch."""
        columns = dict.fromkeys([*self.keys, TIMESTAMP])
        rows, known = fresh.select(*columns), self._remembered(fresh.sparkSession, batch_id)
        if known is not None:
            rows = rows.unionByName(known)
        latest = rows.agg(F.max(_event_time())).first()[0] or 0
        rows.where(_event_time() > latest - 2 * self.delay_ms).write.mode("overwrite").parquet(f"{self.folder}/slot={batch_id % 2}")
