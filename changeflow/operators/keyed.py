"""Keyed writes as set operations: compaction, upserts, deletes and appends.

A database sink sends single-row statements and lets the server match keys. Here the
table after a batch of changes is computed declaratively:

- ``compact_changes`` keeps the last change per key with one aggregation. ``max_by`` is
  partially aggregated on the map side, so a key that carries a large share of all changes
  is reduced inside each input task before the shuffle, and never lands whole in one task.
- The target is joined only against the changed keys. Spark's adaptive execution turns that
  join into a broadcast when the measured key set is small, and keeps a shuffle join when it
  is not; no side is broadcast on a guess.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow import UPSERT
from changeflow.operators.decode import payload_columns


def _nonnull_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    if not keys:
        return df
    return df.filter(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))


def compact_changes(changes: DataFrame, keys: Sequence[str], seq: str = "_seq",
                    partition: Sequence[str] = ()) -> DataFrame:
    """The last change per ``partition + keys`` by ``seq``, as a whole row.

    A final delete survives as a tombstone row (``_op = DELETE``), so later batches can tell
    that the key is gone. Keyless rows are not reduced. Changes with a null key cannot be
    matched and are left out; quarantine them upstream.
    """
    if not keys:
        return changes
    cols = changes.columns
    group = [*partition, *keys]
    last = (
        _nonnull_keys(changes, keys)
        .groupBy(*group)
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols if c not in group]), F.col(seq)).alias("_last"))
    )
    return last.select(*[F.col(c) if c in group else F.col(f"_last.{c}").alias(c) for c in cols])


def live_rows(compacted: DataFrame) -> DataFrame:
    """Upserts among compacted changes, without change metadata."""
    return compacted.filter(F.col("_op") == UPSERT).select(*payload_columns(compacted))


def apply_changelog(target: DataFrame | None, changes: DataFrame, keys: Sequence[str],
                    seq: str = "_seq") -> DataFrame:
    """The table after mixed inserts, updates and deletes.

    Each changed key takes the outcome of its last change: an upsert replaces the target
    row, a delete removes it. Untouched target rows stay. With no target (a feed that starts
    with its own snapshot reads) the result is the live compacted changes. Keyless changes
    are appended.
    """
    if not keys:
        appended = changes.filter(F.col("_op") == UPSERT).select(*payload_columns(changes))
        return appended if target is None else target.unionByName(appended, allowMissingColumns=True)
    last = compact_changes(changes, keys, seq)
    upserts = live_rows(last)
    if target is None:
        return upserts
    survivors = target.join(last.select(*keys), list(keys), "left_anti")
    return survivors.unionByName(upserts, allowMissingColumns=True).select(*target.columns)


def upsert_rows(target: DataFrame, rows: DataFrame, keys: Sequence[str], seq: str = "_seq") -> DataFrame:
    """Insert new keys and overwrite every non-key column of existing ones; nulls overwrite too."""
    upserts = rows.withColumn("_op", F.lit(UPSERT)) if "_op" not in rows.columns else rows
    return apply_changelog(target, upserts, keys, seq)


def upsert_columns(target: DataFrame, rows: DataFrame, keys: Sequence[str], columns: Sequence[str],
                   defaults: dict[str, object] | None = None, seq: str = "_seq") -> DataFrame:
    """Upsert that declares only ``columns``; the target's other columns keep their value on
    update and take their default on insert (null when there is none).

    A full outer join on the key with a matched marker decides per column; ``coalesce`` would
    be wrong, because a declared column may be set to null on purpose.
    """
    defaults = defaults or {}
    declared = [c for c in columns if c not in keys]
    last = compact_changes(rows.select(*keys, *declared, F.col(seq).alias("_seq"),
                                       F.lit(UPSERT).alias("_op")), keys, "_seq")
    t = target.withColumn("_in_target", F.lit(True)).alias("t")
    r = last.withColumn("_in_rows", F.lit(True)).alias("r")
    joined = t.join(r, list(keys), "full_outer")
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in declared:
            out.append(F.when(F.col("r._in_rows"), F.col(f"r.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            default = F.lit(defaults.get(c)).cast(target.schema[c].dataType)
            out.append(F.when(F.col("t._in_target"), F.col(f"t.{c}")).otherwise(default).alias(c))
    return joined.select(*out)


def insert_if_absent(target: DataFrame, rows: DataFrame) -> DataFrame:
    """For a table whose every column is a key: add only the missing rows."""
    new = rows.select(*target.columns).distinct()
    return target.distinct().unionByName(new.join(target, target.columns, "left_anti"))


def delete_by_key(target: DataFrame, deletes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Remove target rows that match a delete on all key columns; other fields are ignored."""
    return target.join(deletes.select(*keys).distinct(), list(keys), "left_anti")


def append_rows(target: DataFrame | None, changes: DataFrame, batch: str = "_seq",
                keep_position: bool = False) -> DataFrame:
    """Keyless append that keeps equal rows; a delete or update fails the job.

    A redelivered record (same position) appends once. With ``keep_position`` the result also
    stores the positions; a target that has them takes no change twice, whichever call brings it.
    """
    keep_position = keep_position or (target is not None and batch in target.columns)
    refused = F.col("_op") != UPSERT
    if "_src_op" in changes.columns:
        refused = refused | ~F.col("_src_op").isin("r", "c")
    # A filter predicate is never pruned, so the check runs whatever columns are kept.
    checked = changes.filter(F.when(refused, F.raise_error(F.lit("a keyless table accepts inserts only")))
                             .otherwise(F.lit(True)))
    rows = checked.dropDuplicates([batch]).select(*payload_columns(changes), *([batch] if keep_position else []))
    if target is not None and batch in target.columns:
        rows = rows.join(target.select(batch), batch, "left_anti")
    return rows if target is None else target.unionByName(rows, allowMissingColumns=True)
