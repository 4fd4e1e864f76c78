"""Decoding change envelopes and row kinds into change rows.

A change row is the payload columns of one table plus:

- ``_op``: ``UPSERT`` or ``DELETE``;
- ``_seq``: the commit-order position (``log_seq``), unique per key;
- ``_db``, ``_table``: the source table; ``_src_op``: the envelope op; ``_ts_ms``: source commit time.

Decoding reads image fields by name: missing fields are null and extra fields are ignored.
``r``, ``c`` and ``u`` upsert their after image; ``d`` deletes the key of its before image.
An update whose before key differs from its after key also deletes the before key, so a
key change never leaves the old row behind.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow import DELETE, UPSERT
from changeflow.sources.catalog import ColumnSpec, TableSpec
from changeflow.sources.feed import RECORD, change_records, distinct_records

if TYPE_CHECKING:
    from changeflow.operators.schema_changes import SchemaFold

META = ("_op", "_seq", "_db", "_table", "_src_op", "_ts_ms")
ROW_KINDS = ("+I", "+U", "-U", "-D")

INTEGERS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
FRACTIONAL = (T.DecimalType, T.FloatType, T.DoubleType)
_CHECKED_INTEGERS = {"TINYINT": "tinyint", "SMALLINT": "smallint", "INT": "int", "INTEGER": "int"}


def convert_wire(c: ColumnSpec, value: Column) -> Column:
    """Wire value to the column's target type; integers that do not fit fail the job."""
    t = c.spark_type.upper()
    if c.codec == "plain" and t in _CHECKED_INTEGERS:
        narrow = value.try_cast(_CHECKED_INTEGERS[t])
        return F.when(value.isNotNull() & narrow.isNull(),
                      F.raise_error(F.lit(f"value out of range for {c.name} {t}"))).otherwise(narrow)
    return c.convert(value)


def wire_column(c: ColumnSpec) -> ColumnSpec:
    """The column with the lossless JSON type that its value is parsed as."""
    t = c.spark_type.upper()
    if c.codec == "plain" and t in _CHECKED_INTEGERS:
        return ColumnSpec(c.name, "BIGINT", "plain")
    return c


def wire_spec(spec: TableSpec) -> TableSpec:
    """The spec with the lossless JSON types used to parse its images."""
    return spec.with_columns(wire_column(c) for c in spec.columns)


def image_values(image: Column, spec: TableSpec) -> list[Column]:
    """The columns of ``spec`` read by name from a parsed image (struct of ``wire_spec``)."""
    return [convert_wire(c, image[c.name]).alias(c.name) for c in spec.columns]


def decode_changes(feed: DataFrame, spec: TableSpec, keys: Sequence[str] | None = None,
                   collapse_copies: bool = True, carry: Sequence[str] = ()) -> DataFrame:
    """Typed change rows of the feed records addressed to ``spec``'s columns.

    The caller selects the records (usually with ``sources.feed.for_table``); non-change
    records are skipped here. Copies of a record (same source table and position) count once: the
    first landed. A feed whose positions are known to be unique per change can skip that step
    (``collapse_copies=False``) and save a shuffle; identical copies then also reduce away
    in compaction. ``carry`` names columns of such a feed that the rows keep.
    """
    keys = tuple(spec.keys if keys is None else keys)
    return _decoded(feed, wire_spec(spec).payload_schema(), lambda image, seq: image_values(image, spec),
                    lambda image, seq: [image[k] for k in keys], collapse_copies, carry)


def decode_history(feed: DataFrame, fold: SchemaFold) -> DataFrame:
    """Typed change rows under a table's final columns, each image read with the schema of its position.

    Changes at or before the last TRUNCATE or DROP TABLE are left out.
    """
    fields = ", ".join(f"`{name}` {kind}" for name, kind in fold.wire_types().items())
    keys = [c for c in fold.columns if c.spec.name in fold.spec.keys]
    if fold.reset_seq is not None:
        feed = feed.filter(F.col("log_seq") > fold.reset_seq)
    return _decoded(feed, T.StructType.fromDDL(fields),
                    lambda image, seq: [fold.value(image, c, seq).alias(c.spec.name) for c in fold.columns],
                    lambda image, seq: [fold.value(image, c, seq) for c in keys])


def _decoded(feed: DataFrame, payload: T.StructType, values: Callable, keys: Callable, collapse_copies: bool = True,
             carry: Sequence[str] = ()) -> DataFrame:
    """Change rows of all records; ``values`` and ``keys`` give the columns of an image written at a position."""
    rec = change_records(feed, payload)
    if collapse_copies:
        # Only what is used below goes through the shuffle.
        rec = rec.select(*RECORD, "landed_at", "envelope", F.struct(
            "_env.op", "_env.before", "_env.after", F.struct("_env.source.ts_ms").alias("source")).alias("_env"))
        rec = distinct_records(rec, by=RECORD, keep_text=False)
    op = F.col("_env.op")
    before, after = F.col("_env.before"), F.col("_env.after")
    seq = F.col("log_seq")
    same_key = reduce(lambda a, b: a & b, [x.eqNullSafe(y) for x, y in zip(keys(before, seq), keys(after, seq))], F.lit(True))
    key_changed = (op == "u") & before.isNotNull() & ~same_key
    images = F.array(
        F.when(op.isin("r", "c", "u"), F.struct(F.lit(UPSERT).alias("op"), after.alias("img"))),
        F.when((op == "d") | key_changed, F.struct(F.lit(DELETE).alias("op"), before.alias("img"))),
    )
    exploded = rec.select(
        seq.alias("_seq"),
        F.col("src_db").alias("_db"),
        F.col("src_table").alias("_table"),
        op.alias("_src_op"),
        F.col("_env.source.ts_ms").alias("_ts_ms"),
        *carry,
        F.explode(F.filter(images, lambda x: x.isNotNull() & x["img"].isNotNull())).alias("_c"),
    )
    return exploded.select(
        *values(F.col("_c.img"), F.col("_seq")),
        F.col("_c.op").alias("_op"),
        "_seq", "_db", "_table", "_src_op", "_ts_ms", *carry,
    )


def payload_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in META]


def normalize_row_kinds(df: DataFrame, keys: Sequence[str], kind: str = "op", seq: str = "seq",
                        update_before: str = "delete") -> DataFrame:
    """Row kinds to change ops for a whole-row target.

    ``+I`` and ``+U`` upsert and ``-D`` deletes. ``update_before='delete'`` makes ``-U`` a
    delete at its own position, which is right for whole-row targets and handles key
    changes; ``'drop'`` discards it, for targets where a delete would erase columns the
    update does not carry. A null key or an unknown kind fails the job.
    """
    k = F.col(kind)
    null_key = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in keys]) if keys else F.lit(False)
    checked = F.when(~k.isin(*ROW_KINDS) | k.isNull(), F.raise_error(F.concat(F.lit("unknown row kind: "),
                                                                             F.coalesce(k, F.lit("null")))))
    checked = checked.when(null_key, F.raise_error(F.lit("a change without a key value cannot be applied")))
    op = (checked.when(k.isin("+I", "+U"), F.lit(UPSERT))
          .when(k == "-D", F.lit(DELETE))
          .when(k == "-U", F.lit(DELETE) if update_before == "delete" else F.lit(None)))
    out = df.withColumn("_op", op).withColumn("_seq", F.col(seq))
    if update_before != "delete":
        out = out.filter(F.col("_op").isNotNull())
    return out


def ignore_deletes(changes: DataFrame) -> DataFrame:
    """Drop deletes, so each key keeps its last live values; run before compaction."""
    return changes.filter(F.col("_op") != DELETE)


def fill_defaults(changes: DataFrame, spec: TableSpec, ignore_default_value: bool = False) -> DataFrame:
    """Replace nulls with the column defaults of ``spec``; with the flag set, keep the nulls.

    Defaults are text from the catalogue, cast to the column type; a default that does not
    cast (such as ``CURRENT_TIMESTAMP`` for a time column) leaves the null.
    """
    if ignore_default_value:
        return changes
    out = changes
    for c in spec.columns:
        if c.default is not None and c.name in changes.columns:
            out = out.withColumn(c.name, F.coalesce(F.col(c.name), F.lit(c.default).try_cast(TableSpec.output_type(c))))
    return out


def apply_write_expressions(changes: DataFrame, expressions: dict[str, Column]) -> DataFrame:
    """Wrap chosen columns in an expression on upserts; deletes keep the value as read."""
    return changes.withColumns({
        name: F.when(F.col("_op") == UPSERT, e).otherwise(F.col(name)) for name, e in expressions.items()
    })


def project_physical(df: DataFrame, columns: Sequence[str], types: dict[str, str] | None = None) -> DataFrame:
    """Keep the target's stored columns, in target order, dropping metadata and unknown fields."""
    types = types or {}
    return df.select(*[(F.col(c).cast(types[c]) if c in types else F.col(c)).alias(c) for c in columns])


def conform_types(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast a table to the target types of ``spec``; a value that does not fit fails the job."""
    out = []
    for c in spec.columns:
        if c.name not in df.columns:
            continue
        target = TableSpec.output_type(c)
        v = F.col(c.name)
        narrowed = v.try_cast(target)
        lost = v.isNotNull() & narrowed.isNull()
        if isinstance(df.schema[c.name].dataType, FRACTIONAL) and target.upper() in INTEGERS:
            lost = lost | (v != narrowed)
        out.append(F.when(lost,
                          F.raise_error(F.lit(f"value does not fit {c.name} {target}"))).otherwise(narrowed).alias(c.name))
    rest = [F.col(c) for c in df.columns if c not in spec.names]
    return df.select(*out, *rest)
