"""Nested values as text for flat targets, and tables as JSON change envelopes.

- Arrays at any depth become compact JSON arrays (``[[1,2],[3]]``): strings quoted and
  escaped, null elements as ``null``.
- String arrays for bulk files become ``a,b,c``: unquoted, unescaped.
- Structs and string maps become compact JSON objects with explicit nulls; maps with other
  key types become arrays of ``{"key", "value"}`` pairs, so keys keep their type.
- Envelopes keep decimals exact (JSON numbers with their scale), render wall times as text
  and fail on a null in a required column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.functions.temporal import render_datetime

_JSON = {"ignoreNullFields": "false"}


def struct_json(col: Column) -> Column:
    """Compact JSON object with keys in field order and explicit nulls; a null struct gives null."""
    return F.to_json(col, _JSON)


def array_literal(col: Column) -> Column:
    """Compact JSON array at any depth; a null array gives null."""
    return F.to_json(col, _JSON)


def delimited(col: Column, delimiter: str = ",") -> Column:
    """Elements joined unquoted; a null element keeps its position as empty text."""
    return F.array_join(col, delimiter, "")


def _jsonable(c: Column, dtype: T.DataType) -> Column:
    """A column prepared for ``to_json``: wall times as text, bytes as base64, maps by key type."""
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return render_datetime(c)
    if isinstance(dtype, T.BinaryType):
        return F.base64(c)
    if isinstance(dtype, T.MapType) and not isinstance(dtype.keyType, T.StringType):
        return F.map_entries(c)
    return c


def encode_envelopes(df: DataFrame, db: str, table: str, key: Sequence[str], required: Sequence[str] = (),
                     op: str = "r") -> DataFrame:
    """One JSON change envelope per row: before (null), after (every column), source, op.

    A null in a ``required`` column fails the job.
    """
    after = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in required:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"null in required column {f.name}"))).otherwise(c)
        after.append(_jsonable(c, f.dataType).alias(f.name))
    env = F.struct(
        F.lit(None).cast("string").alias("before"),
        F.struct(*after).alias("after"),
        F.struct(F.lit(db).alias("db"), F.lit(table).alias("table")).alias("source"),
        F.lit(op).alias("op"),
    )
    return df.select(*[F.col(k) for k in key], F.to_json(env, _JSON).alias("envelope"))
