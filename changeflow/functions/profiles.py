"""How each kind of target takes dates, times of day, decimals and arrays.

- ``sync`` (replicated databases): dates and times as text, times with their fraction.
- ``relational``: dates as they are, times as text to the second, arrays as literals.
- ``bulk`` (bulk-load files): dates and times as wall times, decimals as plain text, arrays delimited.

Nulls stay null, and the session's time zone never matters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from changeflow.functions.json_text import array_literal, delimited
from changeflow.functions.temporal import render_date, render_datetime, time_on_epoch_day

PROFILES = ("sync", "relational", "bulk")


def _one(profile: str, sync: Column, relational: Column, bulk: Column) -> Column:
    return dict(zip(PROFILES, (sync, relational, bulk)))[profile]


def date_for(profile: str, at: Column) -> Column:
    """The date of a wall time."""
    return _one(profile, render_date(at), at.cast("date"), at.cast("date").cast("timestamp_ntz"))


def time_for(profile: str, at: Column) -> Column:
    """The time of day of a wall time."""
    text = F.substring(render_datetime(at), 12, 15)
    return _one(profile, F.regexp_replace(text, r"\.?0+$", ""), F.left(text, F.lit(8)), time_on_epoch_day(at))


def decimal_for(profile: str, value: Column) -> Column:
    """A decimal; as text it has all digits of its scale and no exponent."""
    return _one(profile, value, value, value.cast("string"))


def array_for(profile: str, values: Column) -> Column:
    """An array of text."""
    return _one(profile, array_literal(values), array_literal(values), delimited(values))
