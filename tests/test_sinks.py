"""Sinks: idempotent upsert batches and the overlap guard's path logic."""

from __future__ import annotations

from collections import Counter
from sightline.streaming import sinks
from sightline.streaming.sinks import fold_upserts, log_upserts, read_upserts, running_totals, write_upsert_batch
from tests.helpers import rows_of

KEYS = ["geographical_location_oid", "item_name"]
SCHEMA = "geographical_location_oid bigint, item_name string, item_count bigint"


def test_replayed_upsert_batch_replaces_only_itself(spark, scratch):
    log = f"{scratch}/log"
    write_upsert_batch(spark.createDataFrame([(1, "a", 1), (1, None, 2)], SCHEMA), 0, log)
    write_upsert_batch(spark.createDataFrame([(1, "a", 5)], SCHEMA), 1, log)
    # The same batch runs again after a failure, with the same rows.
    write_upsert_batch(spark.createDataFrame([(1, "a", 5)], SCHEMA), 1, log)
    write_upsert_batch(spark.createDataFrame([(2, "b", 1)], SCHEMA), 2, log)
    current = rows_of(read_upserts(spark, log, KEYS))
    assert current == Counter({(1, "a", 5): 1, (1, None, 2): 1, (2, "b", 1): 1})
    assert spark.read.parquet(log).count() == 4


def test_folding_keeps_the_table_and_a_short_log(spark, scratch, monkeypatch):
    monkeypatch.setattr(sinks, "KEPT_BATCHES", 4)
    log, current = f"{scratch}/log", {}
    for batch in range(11):
        rows = [(batch % 3, "a", batch), (7, None, -batch)] if batch != 5 else []
        for _ in range(1 + batch % 2):  # every other batch runs twice, as after a failure
            write_upsert_batch(spark.createDataFrame(rows, SCHEMA), batch, log)
            if batch % 2:
                fold_upserts(spark, log, KEYS, batch)
        current.update({row[:2]: row for row in rows})
        assert rows_of(read_upserts(spark, log, KEYS)) == Counter(current.values())
    assert spark.read.parquet(log).count() <= 8


def test_totals_of_a_repeated_batch_count_once(spark, scratch, monkeypatch):
    monkeypatch.setattr(sinks, "KEPT_BATCHES", 4)
    log = f"{scratch}/totals"
    for batch in (0, 1, 2, 3, 3, 4):  # batch 3, after which the log was folded, comes again
        changes = spark.createDataFrame([(1, None, 2)] if batch else [(1, None, 2), (2, "b", 1)], SCHEMA)
        log_upserts(running_totals(changes, batch, log, KEYS, "item_count"), batch, log, KEYS)
    assert rows_of(read_upserts(spark, log, KEYS)) == Counter({(1, None, 10): 1, (2, "b", 1): 1})
