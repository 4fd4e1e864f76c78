"""MySQL column types to Spark target types, as column expressions over a catalogue.

The mapping widens unsigned types instead of dropping the sign, keeps decimals exact up to
38 digits and carries wider decimals as text. Types the target cannot hold (geometry and
the like) map to null, which marks their table as incompatible.

``wire_codec`` names how a change envelope encodes a value of that type, so that decoding
can parse the JSON field with a lossless type and convert afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Base type names, by the Spark type they map to (unsigned variants are handled separately).
STRING_TYPES = ("char", "varchar", "tinytext", "text", "mediumtext", "longtext", "enum", "set", "json")
BINARY_TYPES = ("binary", "varbinary", "tinyblob", "blob", "mediumblob", "longblob")
DECIMAL_TYPES = ("decimal", "numeric", "fixed", "dec")


def _base(t: Column) -> Column:
    return F.lower(F.regexp_extract(t, r"^\s*([A-Za-z]+)", 1))


def _args(t: Column) -> Column:
    return F.regexp_extract(t, r"\(([^)]*)\)", 1)


def _unsigned(t: Column) -> Column:
    return F.lower(t).rlike(r"\b(unsigned|zerofill)\b")


def spark_type(column_type: Column | str) -> Column:
    """Spark SQL type name for a MySQL type text, or null when the target cannot hold it."""
    t = F.col(column_type) if isinstance(column_type, str) else column_type
    base, args, unsigned = _base(t), _args(t), _unsigned(t)
    precision = F.when(args == "", F.lit(10)).otherwise(F.split(args, ",")[0].cast("int"))
    scale = F.when(F.size(F.split(args, ",")) > 1, F.trim(F.split(args, ",")[1]).cast("int")).otherwise(F.lit(0))
    decimal = F.when(precision > 38, F.lit("STRING")).otherwise(
        F.format_string("DECIMAL(%d,%d)", precision, scale))
    double_precision = F.lower(t).rlike(r"^\s*double\s+precision")
    return (
        F.when(base.isin("bool", "boolean"), "BOOLEAN")
        .when((base == "bit") & ((args == "") | (F.trim(args) == "1")), "BOOLEAN")
        .when(base == "bit", "BINARY")
        .when((base == "tinyint") & unsigned, "SMALLINT")
        .when(base == "tinyint", "TINYINT")
        .when((base == "smallint") & unsigned, "INT")
        .when(base == "smallint", "SMALLINT")
        .when(base == "mediumint", "INT")
        .when(base.isin("int", "integer") & unsigned, "BIGINT")
        .when(base.isin("int", "integer"), "INT")
        .when((base == "bigint") & unsigned, "DECIMAL(20,0)")
        .when(base == "bigint", "BIGINT")
        .when(base == "serial", "DECIMAL(20,0)")
        .when(base.isin("float", "real"), "FLOAT")
        .when((base == "double") | double_precision, "DOUBLE")
        .when(base.isin(*DECIMAL_TYPES), decimal)
        .when(base.isin(*STRING_TYPES), "STRING")
        .when(base.isin(*BINARY_TYPES), "BINARY")
        .when(base == "date", "DATE")
        .when(base == "time", "STRING")
        .when(base == "datetime", "TIMESTAMP_NTZ")
        .when(base == "timestamp", "TIMESTAMP")
        .when(base == "year", "SMALLINT")
    )


def wire_codec(column_type: Column | str) -> Column:
    """How a change envelope encodes the type: plain, epoch_days, epoch_millis, iso_utc or base64."""
    t = F.col(column_type) if isinstance(column_type, str) else column_type
    base = _base(t)
    return (
        F.when(base == "date", "epoch_days")
        .when(base == "datetime", "epoch_millis")
        .when(base == "timestamp", "iso_utc")
        .when((base == "bit") & ~((_args(t) == "") | (F.trim(_args(t)) == "1")), "base64")
        .when(base.isin(*BINARY_TYPES), "base64")
        .otherwise("plain")
    )
