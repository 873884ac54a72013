"""Comparing Spark results with each other and with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sightline.columns import DETECTION_SCHEMA

TABLES = ("detections", "geo_locations", "sensor_events")


def _norm(value):
    if isinstance(value, float) and math.isnan(value):
        return "nan"
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def rows_of(df: DataFrame) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def duckdb_rows(tables_dir: str, sql: str) -> Counter:
    con = duckdb.connect()
    try:
        for name in TABLES:
            con.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')"
            )
        result = con.execute(sql).fetchall()
    finally:
        con.close()
    return Counter(tuple(_norm(v) for v in row) for row in result)


def _split(row):
    """(exact part, float part) of a normalised row; floats are compared with a tolerance."""
    exact, floats = [], []
    for v in row:
        if isinstance(v, float):
            exact.append("<float>")
            floats.append(v)
        else:
            exact.append(v)
    return tuple(exact), floats


def _floats_match(a, b) -> bool:
    return all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12) for x, y in zip(a, b))


def assert_same_rows(actual: Counter, expected: Counter, limit: int = 10) -> None:
    """Same multiset of rows; float fields may differ in the last digits (summation order)."""
    groups: dict = {}
    for side, rows in (("actual", actual), ("expected", expected)):
        for row, n in rows.items():
            exact, floats = _split(row)
            groups.setdefault(exact, {"actual": [], "expected": []})[side].extend([floats] * n)
    missing, extra = [], []
    for exact, sides in groups.items():
        left = sorted(sides["actual"])
        right = sorted(sides["expected"])
        if len(left) == len(right) and all(_floats_match(a, b) for a, b in zip(left, right)):
            continue
        missing.extend((exact, f) for f in right)
        extra.extend((exact, f) for f in left)
    if missing or extra:
        lines = [f"{len(missing)} expected rows and {len(extra)} actual rows differ"]
        lines += [f"  expected {r}" for r in missing[:limit]]
        lines += [f"  actual   {r}" for r in extra[:limit]]
        raise AssertionError("\n".join(lines))


def detections_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Detections from (location, camera, detection, item, timestamp) tuples."""
    return spark.createDataFrame(list(rows), DETECTION_SCHEMA)


def locations_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    schema = T.StructType(
        [
            T.StructField("geographical_location_oid", T.LongType()),
            T.StructField("geographical_location", T.StringType()),
        ]
    )
    return spark.createDataFrame(list(rows), schema)


def schema_pairs(df: DataFrame) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
