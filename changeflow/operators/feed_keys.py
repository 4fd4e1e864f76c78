"""Key-level view of a mixed feed: which key each change touches, for every table at once.

Only key fields are parsed from the images, as text exactly as the source wrote them, so
one pass serves all tables whatever their payload schemas. ``pk`` is the key values joined
by ``'|'`` in key order; keyless tables have a null ``pk``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow import DELETE, UPSERT
from changeflow.operators.routing import full_match
from changeflow.sources.feed import change_records, dealt_by_position, distinct_records


@dataclass(frozen=True)
class KeyRule:
    """Tables whose database and name fully match the patterns share a key."""

    db_pattern: str
    table_pattern: str
    keys: tuple[str, ...]


def _key_fields(rules: Sequence[KeyRule]) -> list[str]:
    seen: list[str] = []
    for r in rules:
        for k in r.keys:
            if k not in seen:
                seen.append(k)
    return seen


def _pk(img: Column, rules: Sequence[KeyRule]) -> Column:
    out = F.lit(None).cast("string")
    for r in reversed(rules):
        if r.keys:
            text = F.concat_ws("|", *[img[k] for k in r.keys])
            complete = None
            for k in r.keys:
                complete = img[k].isNotNull() if complete is None else complete & img[k].isNotNull()
            value = F.when(complete, text)
        else:
            value = F.lit(None).cast("string")
        cond = full_match(F.col("src_db"), r.db_pattern) & full_match(F.col("src_table"), r.table_pattern)
        out = F.when(cond, value).otherwise(out)
    return out


def _keyed(rules: Sequence[KeyRule]) -> Column:
    cond = F.lit(False)
    for r in rules:
        if r.keys:
            cond = cond | (full_match(F.col("src_db"), r.db_pattern) & full_match(F.col("src_table"), r.table_pattern))
    return cond


def key_changes(feed: DataFrame, rules: Sequence[KeyRule], by: Sequence[str] = ("log_seq",)) -> DataFrame:
    """One row per change and touched key: log_seq, src_db, src_table, op, _op, pk, keyed, moved, source_ts_ms.

    Copies of a record, equal in ``by``, count once (the first-landed valid copy). ``moved`` marks
    both rows of an update that changes the key.

    ``r``, ``c`` and ``u`` upsert their after key; ``d`` deletes its before key; an update
    that changes the key also deletes the before key at its position.
    """
    img = T.StructType([T.StructField(k, T.StringType()) for k in _key_fields(rules)])
    # Copies are told apart by what is kept of them here, so that no parsed envelope is shuffled or sorted.
    rec = change_records(dealt_by_position(feed), img).select(
        "log_seq", "src_db", "src_table", "landed_at", "envelope", F.col("_env.op").alias("op"),
        F.col("_env.source.ts_ms").alias("source_ts_ms"), F.col("_env.before").isNotNull().alias("had_before"),
        _pk(F.col("_env.before"), rules).alias("before_pk"), _pk(F.col("_env.after"), rules).alias("after_pk"))
    rec = distinct_records(rec, by, keep_text=False).withColumn("keyed", _keyed(rules))
    op = F.col("op")
    key_changed = (op == "u") & F.col("keyed") & F.col("had_before") & ~F.col("before_pk").eqNullSafe(F.col("after_pk"))
    touched = F.array(
        F.when(op.isin("r", "c", "u"), F.struct(F.lit(UPSERT).alias("_op"), F.col("after_pk").alias("pk"))),
        F.when((op == "d") | key_changed, F.struct(F.lit(DELETE).alias("_op"), F.col("before_pk").alias("pk"))),
    )
    return rec.select(
        "log_seq", "src_db", "src_table", "op", "keyed", F.coalesce(key_changed, F.lit(False)).alias("moved"), "source_ts_ms", "landed_at",
        F.inline(F.filter(touched, lambda x: x.isNotNull())),
    )


def compact_keys(changes: DataFrame) -> DataFrame:
    """Last change per (src_db, src_table, pk); keyless changes are kept once each.

    Output: src_db, src_table, pk, last_op, log_seq.

    One aggregation serves both kinds, so the feed is read and parsed once: a keyless change
    groups on its own position (one change per position) and passes through. The kept op is
    carried as a flag, so the aggregation buffer is fixed-width and Spark hashes it, with a
    map-side partial aggregate that folds a hot key before the shuffle.
    """
    keyless = ~F.col("keyed")
    grouped = (
        changes.filter(keyless | F.col("pk").isNotNull())
        .select("src_db", "src_table", "log_seq",
                F.when(keyless, F.lit(None).cast("string")).otherwise(F.col("pk")).alias("pk"),
                F.when(keyless, F.col("log_seq")).alias("_position"),
                (F.col("_op") == DELETE).alias("_deleted"))
        .groupBy("src_db", "src_table", "pk", "_position")
        .agg(F.max_by("_deleted", "log_seq").alias("_deleted"), F.max("log_seq").alias("log_seq"))
    )
    return grouped.select("src_db", "src_table", "pk",
                          F.when(F.col("_deleted"), F.lit(DELETE)).otherwise(F.lit(UPSERT)).alias("last_op"),
                          "log_seq")
