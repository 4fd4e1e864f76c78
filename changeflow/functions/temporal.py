"""Temporal conversions between wire encodings of change feeds and Spark types.

Change envelopes carry DATE as epoch days, DATETIME as epoch milliseconds and TIMESTAMP as
ISO-8601 text in UTC. Everything here is a built-in column expression, independent of the
session time zone: wall times are kept as ``TIMESTAMP_NTZ``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch_days_to_date(col: Column | str) -> Column:
    """Epoch days (INT) to DATE."""
    return F.date_from_unix_date(_c(col).cast("int"))


def epoch_millis_to_ntz(col: Column | str) -> Column:
    """Epoch milliseconds (BIGINT) to a UTC wall time without zone."""
    seconds = _c(col).cast("bigint").cast("decimal(20,0)") / F.lit(1000)
    return F.expr(EPOCH_NTZ) + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))


def ntz_to_epoch_micros(col: Column | str) -> Column:
    """UTC wall time without zone to epoch microseconds.

    Built from its parts: differences of timestamps go through the session's time zone.
    """
    c = _c(col)
    minutes = F.unix_date(c.cast("date")).cast("bigint") * 1440 + F.hour(c) * 60 + F.minute(c)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("bigint")


def ntz_to_epoch_millis(col: Column | str) -> Column:
    """UTC wall time without zone to epoch milliseconds."""
    return F.floor(ntz_to_epoch_micros(col) / F.lit(1000))


def iso_utc_to_ntz(col: Column | str) -> Column:
    """ISO-8601 text in UTC (``2024-03-02T07:05:28Z``) to its wall time; other text gives null."""
    c = _c(col)
    shaped = c.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]00:?00)?$")
    return F.when(shaped, F.regexp_replace(c, r"(Z|[+-]00:?00)$", "").try_cast("timestamp_ntz"))


def render_date(col: Column | str) -> Column:
    """A date as ``2024-03-02``."""
    return _c(col).cast("date").cast("string")


def render_datetime(col: Column | str) -> Column:
    """A time as ``2024-03-02 07:05:28.000000``; times without zone stay as they are in any session."""
    text = _c(col).cast("string")
    return F.rpad(F.when(F.contains(text, F.lit(".")), text).otherwise(F.concat(text, F.lit("."))), 26, "0")


def shift_ntz(col: Column | str, zone: str) -> Column:
    """Shift a UTC wall time to the wall time of ``zone`` (e.g. ``+08:00`` or ``Asia/Shanghai``)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), _c(col))


def parse_datetime_text(col: Column | str, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Strictly parse text as a wall time without zone; impossible dates give null."""
    c = _c(col)
    return F.when(F.try_to_timestamp(c, F.lit(fmt)).isNotNull(), F.to_timestamp_ntz(c, F.lit(fmt)))


def truncate_to_hour(col: Column | str) -> Column:
    """A wall time without zone, truncated to its hour, whatever the session time zone."""
    ms = ntz_to_epoch_millis(_c(col))
    return epoch_millis_to_ntz(F.floor(ms / F.lit(3_600_000)) * F.lit(3_600_000))


def time_on_epoch_day(col: Column | str) -> Column:
    """The time of day of a wall time, to the second, on 1970-01-01."""
    c = _c(col)
    return F.expr(EPOCH_NTZ) + F.make_dt_interval(hours=F.hour(c), mins=F.minute(c), secs=F.second(c))
