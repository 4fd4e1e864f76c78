"""Source table specifications: columns, wire encodings, keys.

A ``TableSpec`` says how one source table's change images are decoded: each column has a
target Spark type and the wire codec its JSON value uses. Specs come either from code
(``TableSpec.of``) or from a source catalogue table read at start-up (``specs_from_catalog``).

The catalogue is metadata of fixed size (one row per source column), so the derived specs
are brought to the driver to shape the decoding plan; row data never is.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.functions import temporal
from changeflow.functions.mysql_types import spark_type, wire_codec

CODECS = ("plain", "epoch_days", "epoch_millis", "iso_utc", "base64")


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    spark_type: str
    codec: str = "plain"
    nullable: bool = True
    default: str | None = None
    comment: str | None = None

    def wire_type(self) -> str:
        """Type used to parse the JSON value without loss."""
        if self.codec == "epoch_days":
            return "INT"
        if self.codec == "epoch_millis":
            return "BIGINT"
        if self.codec in ("iso_utc", "base64"):
            return "STRING"
        if self.spark_type.upper() in ("TIMESTAMP", "TIMESTAMP_NTZ", "DATE", "BINARY"):
            return "STRING"
        return self.spark_type

    def convert(self, c: Column) -> Column:
        """Wire value to the target type."""
        if self.codec == "epoch_days":
            return temporal.epoch_days_to_date(c)
        if self.codec == "epoch_millis":
            return temporal.epoch_millis_to_ntz(c)
        if self.codec == "iso_utc":
            return temporal.iso_utc_to_ntz(c)
        if self.codec == "base64":
            return F.unbase64(c)
        return c


@dataclass(frozen=True)
class TableSpec:
    db: str
    table: str
    columns: tuple[ColumnSpec, ...]
    keys: tuple[str, ...] = ()
    comment: str | None = None
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    @staticmethod
    def of(db: str, table: str, columns: Sequence[tuple], keys: Sequence[str] = ()) -> TableSpec:
        """Build from ``(name, spark_type[, codec])`` tuples."""
        cols = tuple(ColumnSpec(c[0], c[1], c[2] if len(c) > 2 else "plain") for c in columns)
        return TableSpec(db, table, cols, tuple(keys))

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    def payload_schema(self) -> T.StructType:
        """JSON schema of a before or after image."""
        return T.StructType.fromDDL(", ".join(f"`{c.name}` {c.wire_type()}" for c in self.columns))

    def target_schema(self) -> T.StructType:
        return T.StructType.fromDDL(", ".join(f"`{c.name}` {self.output_type(c)}" for c in self.columns))

    @staticmethod
    def output_type(c: ColumnSpec) -> str:
        # Wall-clock decoding keeps TIMESTAMP values as UTC wall time without zone.
        return "TIMESTAMP_NTZ" if c.spark_type.upper() == "TIMESTAMP" else c.spark_type

    def with_columns(self, columns: Iterable[ColumnSpec]) -> TableSpec:
        return replace(self, columns=tuple(columns))

    def renamed(self, db: str, table: str) -> TableSpec:
        return replace(self, db=db, table=table)


def derived_columns(catalog: DataFrame) -> DataFrame:
    """Catalogue rows with the target type and wire codec of each source column."""
    return catalog.select(
        "table_schema", "table_name", "column_name", "ordinal_position",
        spark_type(F.col("column_type")).alias("spark_type"),
        wire_codec(F.col("column_type")).alias("codec"),
        "column_type", "is_nullable", "column_default", "column_comment", "column_key", "table_comment",
    )


def specs_from_catalog(catalog: DataFrame) -> tuple[dict[tuple[str, str], TableSpec], dict[tuple[str, str], list[str]]]:
    """Specs of every compatible table, plus the incompatible tables and their rejected columns.

    Duplicate catalogue rows (same schema, table and column) collapse to one.
    """
    rows = (
        derived_columns(catalog)
        .dropDuplicates(["table_schema", "table_name", "column_name"])
        .orderBy("table_schema", "table_name", "ordinal_position", "column_name")
        .collect()
    )
    grouped: dict[tuple[str, str], list] = {}
    for r in rows:
        grouped.setdefault((r.table_schema, r.table_name), []).append(r)
    specs: dict[tuple[str, str], TableSpec] = {}
    rejected: dict[tuple[str, str], list[str]] = {}
    for (db, table), cols in grouped.items():
        bad = [f"{c.column_name} {c.column_type}" for c in cols if c.spark_type is None]
        if bad:
            rejected[(db, table)] = bad
            continue
        specs[(db, table)] = TableSpec(
            db, table,
            tuple(ColumnSpec(c.column_name, c.spark_type, c.codec, bool(c.is_nullable), c.column_default,
                             c.column_comment) for c in cols),
            tuple(c.column_name for c in cols if (c.column_key or "") == "PRI"),
            cols[0].table_comment,
        )
    return specs, rejected
