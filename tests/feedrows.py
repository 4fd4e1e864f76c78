"""Building small change feeds in tests. All envelopes here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import types as T

FEED_SCHEMA = T.StructType([
    T.StructField("log_seq", T.LongType()), T.StructField("src_db", T.StringType()),
    T.StructField("src_table", T.StringType()), T.StructField("ts_ms", T.LongType()),
    T.StructField("landed_at", T.TimestampNTZType()), T.StructField("envelope", T.StringType()),
])

BASE = dt.datetime(2024, 3, 1)


def envelope(op, before=None, after=None, db="shop", table="t", ts_ms=1709251200000, raw=None):
    if raw is not None:
        return raw
    return json.dumps({"before": before, "after": after,
                       "source": {"ts_ms": 0 if op == "r" else ts_ms, "db": db, "table": table, "snapshot": "false"},
                       "op": op, "ts_ms": ts_ms})


def feed(spark, rows):
    """rows: (log_seq, envelope text or None[, landed minutes, db, table])."""
    out = []
    for r in rows:
        seq, env = r[0], r[1]
        minutes = r[2] if len(r) > 2 else seq
        db = r[3] if len(r) > 3 else "shop"
        table = r[4] if len(r) > 4 else "t"
        out.append((seq, db, table, 1709251200000 + seq, BASE + dt.timedelta(minutes=minutes), env))
    return spark.createDataFrame(out, FEED_SCHEMA)
