"""Composite row keys for wide-column tables.

A single key column is its own text. Composite keys are joined in key order with a
delimiter; a null part is left out but the delimiter after it stays, so ``(a, null)``
gives ``a:``. Parts are not escaped, so distinct keys whose parts contain the delimiter
can collide; that is the storage format and is kept as is.

``typed_row_key`` joins the keys' own bytes instead of their text: numbers then have a fixed width and
sort by value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions.cellbytes import encode_value


def row_key_text(keys: Sequence[str], delimiter: str = ":") -> Column:
    if not keys:
        raise ValueError("a wide-column table needs at least one key column")
    if len(keys) == 1:
        return F.col(keys[0]).cast("string")
    parts = []
    for i, k in enumerate(keys):
        part = F.coalesce(F.col(k).cast("string"), F.lit(""))
        parts.append(part)
        if i < len(keys) - 1:
            parts.append(F.lit(delimiter))
    return F.concat(*parts)


def row_key_bytes(keys: Sequence[str], delimiter: str = ":") -> Column:
    return F.encode(row_key_text(keys, delimiter), "UTF-8")


def typed_row_key(df: DataFrame, keys: Sequence[str], delimiter: str = ":") -> Column:
    """The cell bytes of the key columns by their types, joined by ``delimiter``; null if a part is null."""
    parts = [encode_value(F.col(k), df.schema[k].dataType) for k in keys]
    joined = [x for part in parts for x in (F.encode(F.lit(delimiter), "UTF-8"), part)][1:]
    return F.concat(*joined)
