"""Schema checks applied right after a scan.

Parquet schemas are taken from the files rather than imposed, so a missing or
mistyped column is noticed here instead of silently reading as nulls.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class SchemaError(ValueError):
    """A required column is missing or has a type the job cannot use."""


INTEGER = "integer"
TEXT = "text"
FRACTION = "fraction"


def _accepts(kind: str, dtype: T.DataType) -> bool:
    if kind == INTEGER:
        return isinstance(dtype, T.IntegralType)
    if kind == TEXT:
        return isinstance(dtype, (T.StringType, T.VarcharType, T.CharType))
    if kind == FRACTION:
        return isinstance(dtype, T.NumericType)
    raise ValueError(f"unknown column kind {kind!r}")


_TARGET = {INTEGER: "bigint", TEXT: "string", FRACTION: "double"}


def conform(df: DataFrame, required: Mapping[str, str], what: str) -> DataFrame:
    """Keep exactly the required columns, in the given order, cast to their 64-bit types.

    ``required`` maps a column name (matched exactly) to ``"integer"``, ``"text"`` or
    ``"fraction"``. Raises :class:`SchemaError` naming every missing or mistyped column.
    Values are not changed: nulls stay null and text is untouched.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in required if c not in fields]
    wrong = [
        f"{c} ({fields[c].simpleString()}, expected {kind})"
        for c, kind in required.items()
        if c in fields and not _accepts(kind, fields[c])
    ]
    if missing or wrong:
        problems = []
        if missing:
            problems.append("missing column(s): " + ", ".join(missing))
        if wrong:
            problems.append("wrong type: " + ", ".join(wrong))
        raise SchemaError(f"{what}: " + "; ".join(problems))
    return df.select([F.col(c).cast(_TARGET[kind]).alias(c) for c, kind in required.items()])
