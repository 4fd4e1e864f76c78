"""Where replay of a landed change feed starts.

Modes, as a change-data-capture source offers them:

- ``initial``: every snapshot read, then the whole log;
- ``snapshot``: snapshot reads only;
- ``earliest-offset``: the whole log, without snapshot reads;
- ``latest-offset``: only log changes after the head of the log at job start;
- ``specific-offset``: log changes from a stored position, skipping a number of changes;
- ``timestamp``: log changes committed at or after a time;
- ``gtid-set``: log changes of transactions outside the set already applied, gaps in it included.

All modes work on distinct change records (``sources.feed.change_headers`` or a decoded
change table), filtered on position and commit time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.sources.feed import LOG_OPS

MODES = ("initial", "snapshot", "earliest-offset", "latest-offset", "specific-offset", "timestamp", "gtid-set")


def log_head(feed: DataFrame, landed_before) -> int | None:
    """Greatest ``log_seq`` among records landed before a time: the log head at that moment.

    Only one scalar reaches the driver.
    """
    return feed.filter(F.col("landed_at") < F.lit(landed_before)).agg(F.max("log_seq")).first()[0]


def gtid_intervals(gtid_set: str) -> dict[str, list[tuple[int, int]]]:
    """Intervals of transaction numbers per server (lower case), merged and in order.

    The text names servers, each with numbers and ranges: ``server:1-400:500, other:7``. A server may
    appear again, ranges may overlap, and case and white space do not matter.
    """
    found: dict[str, list[tuple[int, int]]] = {}
    for part in filter(None, "".join(gtid_set.lower().split()).split(",")):
        server, *ranges = part.split(":")
        for first, _, last in (r.partition("-") for r in ranges):
            found.setdefault(server, []).append((int(first), int(last or first)))
    merged = {}
    for server, ranges in found.items():
        out: list[tuple[int, int]] = []
        for first, last in sorted(ranges):
            if out and first <= out[-1][1] + 1:
                out[-1] = out[-1][0], max(last, out[-1][1])
            else:
                out.append((first, last))
        merged[server] = out
    return merged


def in_gtid_set(gtid: Column, gtid_set: str) -> Column:
    """Whether a transaction id (``server:number``) is in the set; false for null."""
    server, number = F.lower(F.trim(F.substring_index(gtid, ":", 1))), F.trim(F.substring_index(gtid, ":", -1)).try_cast("bigint")
    held = F.lit(False)
    for name, ranges in gtid_intervals(gtid_set).items():
        spans = F.array(*(F.struct(F.lit(a).cast("bigint").alias("a"), F.lit(b).cast("bigint").alias("b")) for a, b in ranges))
        held = held | ((server == name) & F.exists(spans, lambda s: number.between(s["a"], s["b"])))
    return F.coalesce(held, F.lit(False))


def _without_first(records: DataFrame, skipped: int, order: list[str]) -> DataFrame:
    """Records after the first ``skipped`` in ``order``; only the last skipped one's order reaches the driver."""
    if skipped <= 0:
        return records
    last = records.select(*order).orderBy(*order).limit(skipped).agg(F.max(F.struct(*order)).alias("last")).first().last
    if last is None:
        return records
    return records.filter(F.struct(*order) > F.struct(*(F.lit(v).cast(records.schema[c].dataType).alias(c) for c, v in zip(order, last))))


def read_changes(records: DataFrame, startup: str = "initial", offset: int | None = None, skip_events: int = 0,
                 timestamp_ms: int | None = None, head: int | None = None, gtid_set: str | None = None, skip_rows: int = 0, op: str = "op",
                 seq: str = "log_seq", ts: str = "source_ts_ms") -> DataFrame:
    """Records that replay in the given start-up mode; unknown modes fail.

    ``skip_events`` and ``skip_rows`` leave out the first records that qualify: each is an event of one row.
    """
    is_log = F.col(op).isin(*LOG_OPS)
    if startup == "initial":
        return records
    if startup == "snapshot":
        return records.filter(F.col(op) == "r")
    if startup == "earliest-offset":
        return records.filter(is_log)
    if startup == "timestamp":
        if timestamp_ms is None:
            raise ValueError("timestamp mode needs timestamp_ms")
        return records.filter(is_log & (F.col(ts) >= F.lit(timestamp_ms)))
    if startup == "latest-offset":
        logged = records.filter(is_log)
        return logged if head is None else logged.filter(F.col(seq) > F.lit(head))
    if startup == "specific-offset":
        if offset is None:
            raise ValueError("specific-offset mode needs an offset")
        return _without_first(records.filter(is_log & (F.col(seq) >= F.lit(offset))), skip_events + skip_rows, [seq])
    if startup == "gtid-set":
        if gtid_set is None:
            raise ValueError("gtid-set mode needs a gtid_set")
        left = records.filter(is_log & ~in_gtid_set(F.col("gtid"), gtid_set))
        return _without_first(left, skip_events + skip_rows, [seq, "src_db", "src_table"])
    raise ValueError(f"unknown start-up mode {startup!r}; expected one of {MODES}")
