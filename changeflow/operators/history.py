"""Point-in-time views of a keyed table rebuilt from its change log.

A table as of time T is the replay of its snapshot reads and of the log changes committed
at or before T. Comparing two such states needs no join: one aggregation per key keeps the
last change before each time.

Jobs that follow a key through the log share one ordered view of its events, ``with_neighbour``:
each event with the state of its key just before or just after it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow import UPSERT
from changeflow.operators import keyed
from changeflow.functions import temporal
from changeflow.operators.decode import payload_columns
from changeflow.session import ensure_context_checkpoint


def committed_by(changes: DataFrame, as_of_ms: int, ts: str = "_ts_ms", src_op: str = "_src_op") -> DataFrame:
    """Snapshot reads, and changes committed at or before ``as_of_ms``."""
    return changes.filter((F.col(src_op) == "r") | (F.col(ts) <= F.lit(as_of_ms)))


def table_as_of(changes: DataFrame, keys: Sequence[str], as_of_ms: int) -> DataFrame:
    return keyed.apply_changelog(None, committed_by(changes, as_of_ms), keys)


def net_changes_between(changes: DataFrame, keys: Sequence[str], t1_ms: int, t2_ms: int,
                        ts: str = "_ts_ms", src_op: str = "_src_op") -> DataFrame:
    """Keys whose row differs between the states at ``t1_ms`` and ``t2_ms``.

    ``change_type`` is ``inserted`` (only in the later state), ``deleted`` (only in the
    earlier one) or ``updated`` (in both, some column differs; nulls equal nulls).
    """
    values = [c for c in payload_columns(changes) if c not in keys]
    row = F.struct(F.col("_op").alias("_op"), *[F.col(c) for c in values])
    in_state = []
    for t in (t1_ms, t2_ms):
        in_state.append((F.col(src_op) == "r") | (F.col(ts) <= F.lit(t)))
    last = changes.filter(F.col(keys[0]).isNotNull()).groupBy(*keys).agg(
        F.max_by(F.when(in_state[0], row), F.when(in_state[0], F.col("_seq"))).alias("s1"),
        F.max_by(F.when(in_state[1], row), F.when(in_state[1], F.col("_seq"))).alias("s2"),
    )
    live1 = F.col("s1._op") == UPSERT
    live2 = F.col("s2._op") == UPSERT
    live1 = F.coalesce(live1, F.lit(False))
    live2 = F.coalesce(live2, F.lit(False))
    same = F.lit(True)
    for c in values:
        same = same & F.col(f"s1.{c}").eqNullSafe(F.col(f"s2.{c}"))
    change = (F.when(live2 & ~live1, F.lit("inserted"))
              .when(live1 & ~live2, F.lit("deleted"))
              .when(live1 & live2 & ~same, F.lit("updated")))
    return last.select(*keys, change.alias("change_type")).filter(F.col("change_type").isNotNull())


def key_change_chains(edges: DataFrame, src: str = "src", dst: str = "dst", seq: str = "seq") -> DataFrame:
    """Follow key changes from each original key to the key it ends up under.

    ``edges`` are key changes ``src -> dst`` at position ``seq`` (distinct). From each key with
    an outgoing edge, take its latest edge, then repeatedly the latest edge leaving the reached
    key that is later than the one just taken. Each round is one join of the open walks with
    the edges plus a per-walk maximum; walks that close leave the loop, and each round's open
    walks are written with a reliable checkpoint, so the plan never grows with the rounds.
    Positions strictly increase along a walk, so every walk ends. Output: original_id,
    final_id, hops.
    """
    ensure_context_checkpoint(edges.sparkSession)
    e = edges.select(F.col(src).alias("_from"), F.col(dst).alias("_to"), F.col(seq).alias("_seq")).distinct()
    start = e.groupBy("_from").agg(F.max_by(F.struct("_to", "_seq"), "_seq").alias("_s"))
    walks = start.select(F.col("_from").alias("original_id"), F.col("_s._to").alias("cur"),
                         F.col("_s._seq").alias("last_seq"), F.lit(1).alias("hops"))
    walks = walks.checkpoint()
    done = None
    while True:
        nxt = (walks.join(e, walks["cur"] == e["_from"])
               .filter(e["_seq"] > walks["last_seq"])
               .groupBy("original_id", "hops")
               .agg(F.max_by(F.struct("_to", "_seq"), "_seq").alias("_n"))
               .select("original_id", F.col("_n._to").alias("cur"), F.col("_n._seq").alias("last_seq"),
                       (F.col("hops") + 1).alias("hops"))
               .checkpoint())
        # Walks whose current key has no later edge are finished.
        finished = walks.join(nxt.select("original_id"), "original_id", "left_anti").select(
            "original_id", F.col("cur").alias("final_id"), "hops")
        done = finished if done is None else done.unionByName(finished)
        if nxt.isEmpty():
            break
        walks = nxt
    return done.select("original_id", "final_id", F.col("hops").cast("int").alias("hops"))


# ---- the ordered view of a key's events ------------------------------------------------------

def log_ranges(feed: DataFrame, ranges: int = 64, seq: str = "log_seq") -> list[int]:
    """Positions that divide the log into ranges of about equal numbers of records; reads only that column."""
    shares = [i / ranges for i in range(1, ranges)]
    return sorted(set(feed.select(F.percentile_approx(seq, shares, 10_000)).first()[0] or []))


def with_neighbour(events: DataFrame, keys: Sequence[str], bounds: Sequence[int], ahead: bool = False,
                   seq: str = "_seq") -> DataFrame:
    """The columns of each event's ``row`` with ``state``: that of its key's nearest earlier event (or later, if ``ahead``).

    ``events`` has the key columns, the position, and the structs ``row`` and ``state``. An event with a
    null row only sets a state, one with a null state only asks for it. Events at the same position do
    not see each other. Rows with a null key have no state.

    A key may have a third of all events, so the log is cut at ``bounds`` (see ``log_ranges``) and each
    range of a key is ordered by a task of its own. The last state of a range is carried into the key's
    next range that asks for one: at most one row per key and range.
    """
    ensure_context_checkpoint(events.sparkSession)
    sign = -1 if ahead else 1
    cuts = F.array(*(F.lit(b).cast("bigint") for b in bounds)).cast("array<bigint>")
    known = F.lit(True)
    for k in keys:
        known = known & F.col(k).isNotNull()
    # Written once, since both branches below read them and decoding a feed is most of the work.
    placed = events.select(*keys, "row", "state", (F.col(seq) * sign).alias("_order"),
                           (F.size(F.filter(cuts, lambda b: b <= F.col(seq))) * sign).alias("_range")).checkpoint()
    ordered = placed.filter(known)
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = (ordered.groupBy(*keys, "_range")
               .agg(F.max_by("state", F.when(F.col("state").isNotNull(), F.col("_order"))).alias("_last"),
                    F.max(F.col("row").isNotNull()).alias("_asks"))
               .withColumn("state", F.last("_last", ignorenulls=True).over(earlier))
               .filter(F.col("_asks") & F.col("state").isNotNull())
               .select(*keys, F.lit(None).cast(placed.schema["row"].dataType).alias("row"), "state",
                       F.lit(-(1 << 62)).alias("_order"), "_range"))
    before = Window.partitionBy(*keys, "_range").orderBy("_order").rangeBetween(Window.unboundedPreceding, -1)
    found = ordered.unionByName(carried).withColumn("state", F.last("state", ignorenulls=True).over(before))
    alone = placed.filter(~known).withColumn("state", F.lit(None).cast(placed.schema["state"].dataType))
    return found.unionByName(alone).filter(F.col("row").isNotNull()).select("row.*", "state")


def _at(ts_ms: str, src_op: str) -> Column:
    """Commit time as UTC wall time; snapshot reads have none."""
    return F.when(F.col(src_op) != "r", temporal.epoch_millis_to_ntz(F.col(ts_ms)))


def row_versions(changes: DataFrame, keys: Sequence[str], bounds: Sequence[int]) -> DataFrame:
    """Every version that a keyed table's rows have had, with the time in which each was valid.

    Takes decoded changes. An upsert begins a version of its key, and the next change of that key ends
    it: another upsert, a delete, or an update that moves the row to another key. Output: the payload
    columns with ``from_seq``, ``valid_from``, ``valid_to`` and ``is_current``; the current versions are
    the rows of ``keyed.apply_changelog``.
    """
    payload = payload_columns(changes)
    events = changes.select(*keys, "_seq", F.struct(*payload, "_op", "_seq", "_ts_ms", "_src_op").alias("row"),
                            F.struct("_ts_ms", "_src_op").alias("state"))
    return with_neighbour(events, keys, bounds, ahead=True).filter(F.col("_op") == UPSERT).select(
        *payload, F.col("_seq").alias("from_seq"), _at("_ts_ms", "_src_op").alias("valid_from"),
        _at("state._ts_ms", "state._src_op").alias("valid_to"), F.col("state").isNull().alias("is_current"))


def rows_as_they_stood(changes: DataFrame, key: str, of: DataFrame, of_key: str, columns: Sequence[str],
                       bounds: Sequence[int], found: str) -> DataFrame:
    """``changes`` with ``columns`` of the row that ``key`` named in another table at that point of the log.

    ``of`` are the decoded changes of that table, keyed by ``of_key``. ``found`` tells whether there was such a
    row; without one the columns are null. Later changes of the other table never alter the result.
    """
    state = F.struct((F.col("_op") == UPSERT).alias("live"), *columns)
    own = changes.select(F.col(key).alias("_key"), "_seq", F.struct(*changes.columns).alias("row"))
    other = of.select(F.col(of_key).alias("_key"), "_seq", state.alias("state"))
    events = own.unionByName(other, allowMissingColumns=True)
    live = F.coalesce(F.col("state.live"), F.lit(False))
    return with_neighbour(events, ["_key"], bounds).select(
        *changes.columns, live.alias(found), *(F.when(live, F.col(f"state.{c}")).alias(c) for c in columns))


def contradictions(touched: DataFrame, resets: DataFrame, bounds: Sequence[int]) -> DataFrame:
    """Changes that contradict the state before them: signs of records lost from the feed.

    ``touched`` comes from ``feed_keys.key_changes``; ``resets`` has the positions (src_db, src_table, log_seq)
    at which tables were emptied, a few rows. ``problem`` is ``already_there`` when a new key is live, and
    ``missing`` when a changed or deleted one is not. The change counts all the same, so one lost record
    is not reported again. Output: src_db, src_table, log_seq, pk, op, problem.
    """
    keys = ["src_db", "src_table", "pk"]
    events = touched.filter(F.col("keyed") & F.col("pk").isNotNull()).select(
        *keys, F.col("log_seq").alias("_seq"), F.struct(*keys, "log_seq", "op", "_op", "moved").alias("row"),
        F.struct(F.col("log_seq").alias("seq"), (F.col("_op") == UPSERT).alias("live")).alias("state"))
    emptied = resets.groupBy("src_db", "src_table").agg(F.collect_set("log_seq").alias("_resets"))
    rows = with_neighbour(events, keys, bounds).join(emptied, ["src_db", "src_table"], "left")
    between = F.exists("_resets", lambda at: (at > F.col("state.seq")) & (at < F.col("log_seq")))
    live = F.coalesce(F.col("state.live") & ~F.coalesce(between, F.lit(False)), F.lit(False))
    new = (F.col("_op") == UPSERT) & (F.col("op").isin("r", "c") | F.col("moved"))
    problem = F.when(new & live, "already_there").when(~new & ~live, "missing")
    return rows.select(*keys, "log_seq", "op", problem.alias("problem")).filter(F.col("problem").isNotNull())
