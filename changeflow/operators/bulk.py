"""Bulk loads: validation with an error budget, duplicate-key policies, one commit.

Raw load files arrive as text. ``parse_load_lines`` trims every field (empty text is null),
casts to the target types and names the first failing field of each bad line. A load is
committed only if its bad lines stay within ``max_error_rows``; otherwise nothing of it is
published.

Duplicate-key policies, for lines ordered by ``(load_id, line_no)``:

- ``REPLACE``: the last line per key wins and replaces the existing row;
- ``IGNORE``: existing rows stay, and among new lines with one key the first wins;
- ``STOP_ON_DUP``: any key carried by two lines, or by a line and an existing row, stops the
  load before commit; the conflicts are reported.

Per-key choices are aggregations (``max_by``/``min_by`` over the line order), partially
aggregated before the shuffle; the target is joined only with the loaded keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.functions.temporal import parse_datetime_text

DUP_ACTIONS = ("REPLACE", "IGNORE", "STOP_ON_DUP")
LOAD_METHODS = ("full", "inc", "inc_replace")

# Target columns of the shipments table and the checks that make a raw line bad, in order.
SHIPMENT_FIELDS = ("shipment_id", "sku", "warehouse_id", "qty", "weight_kg", "shipped_at", "carrier")
CARRIER_MAX_LENGTH = 32
LINE_ORDER = ("load_id", "line_no")


class LoadRejected(RuntimeError):
    """A load broke its error budget or its duplicate-key policy and was not committed."""


def _clean(c: str):
    t = F.trim(F.col(c))
    return F.when(t != "", t)


def parse_load_lines(raw: DataFrame) -> DataFrame:
    """Typed shipment lines with ``reason`` (first failing field) or null for good lines.

    Exact repeats of a line (same load and line number) count once.
    """
    lines = raw.dropDuplicates(list(LINE_ORDER))
    txt = {c: _clean(c) for c in (*SHIPMENT_FIELDS, "labels")}
    typed = {
        "shipment_id": txt["shipment_id"].try_cast("bigint"),
        "sku": txt["sku"],
        "warehouse_id": txt["warehouse_id"].try_cast("int"),
        "qty": txt["qty"].try_cast("int"),
        "weight_kg": txt["weight_kg"].try_cast("decimal(10,3)"),
        "shipped_at": parse_datetime_text(txt["shipped_at"], "yyyy-MM-dd HH:mm:ss"),
        "carrier": txt["carrier"],
        "labels": F.when(txt["labels"].isNull(), F.array().cast("array<string>")).otherwise(
            F.split(txt["labels"], ",")),
    }
    failing = {
        "shipment_id": typed["shipment_id"].isNull(),
        "sku": typed["sku"].isNull(),
        "warehouse_id": typed["warehouse_id"].isNull(),
        "qty": txt["qty"].isNotNull() & typed["qty"].isNull(),
        "weight_kg": txt["weight_kg"].isNotNull() & typed["weight_kg"].isNull(),
        "shipped_at": txt["shipped_at"].isNotNull() & typed["shipped_at"].isNull(),
        "carrier": F.length(typed["carrier"]) > CARRIER_MAX_LENGTH,
    }
    reason = F.lit(None).cast("string")
    for name in reversed(SHIPMENT_FIELDS):
        reason = F.when(failing[name], F.lit(name)).otherwise(reason)
    return lines.select(*LINE_ORDER, *[typed[c].alias(c) for c in (*SHIPMENT_FIELDS, "labels")],
                        reason.alias("reason"))


def load_verdicts(parsed: DataFrame, max_error_rows: int = 0) -> DataFrame:
    """Per load: lines, bad_lines and whether it commits under the error budget."""
    return parsed.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.col("reason")).alias("bad_lines"),
    ).withColumn("committed", F.col("bad_lines") <= F.lit(max_error_rows))


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull()).select(*LINE_ORDER, "reason")


def good_lines(parsed: DataFrame, max_error_rows: int | None = None) -> DataFrame:
    """Lines that pass validation; with a budget, only those of loads that commit."""
    good = parsed.filter(F.col("reason").isNull()).drop("reason")
    if max_error_rows is None:
        return good
    ok = load_verdicts(parsed, max_error_rows).filter("committed").select("load_id")
    return good.join(ok, "load_id", "left_semi")


def _line_order():
    return F.struct(*[F.col(c) for c in LINE_ORDER])


def _pick(rows: DataFrame, keys: Sequence[str], last: bool) -> DataFrame:
    values = [c for c in rows.columns if c not in keys]
    pick = F.max_by if last else F.min_by
    chosen = rows.groupBy(*keys).agg(pick(F.struct(*values), _line_order()).alias("_row"))
    return chosen.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def load_replace(target: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """REPLACE: the last line per key replaces the target row; other target rows stay."""
    incoming = _pick(rows, keys, last=True).select(*target.columns)
    return target.join(incoming.select(*keys), list(keys), "left_anti").unionByName(incoming)


def first_new_lines(target: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Lines whose key is not in the target, the first line per key."""
    return _pick(rows.join(target.select(*keys), list(keys), "left_anti"), keys, last=False)


def load_ignore(target: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """IGNORE: existing keys keep their row; among new lines with one key the first wins."""
    return target.unionByName(first_new_lines(target, rows, keys).select(*target.columns))


def load_conflicts(target: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that stop a STOP_ON_DUP load: carried by two or more lines, or already in the target."""
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_lines"))
    existing = target.select(*keys).distinct().withColumn("in_target", F.lit(True))
    joined = counts.join(existing, list(keys), "left").withColumn(
        "in_target", F.coalesce(F.col("in_target"), F.lit(False)))
    return joined.filter((F.col("n_lines") > 1) | F.col("in_target")).select(*keys, "n_lines", "in_target")


def check_load_options(method: str, dup_action: str) -> None:
    if method not in LOAD_METHODS:
        raise ValueError(f"unknown load method {method!r}")
    if dup_action not in DUP_ACTIONS:
        raise ValueError(f"unknown dup action {dup_action!r}")
    if method == "inc" and dup_action == "REPLACE":
        raise ValueError("load method 'inc' checks key conflicts and does not allow dup action REPLACE")


def resolve_load(target: DataFrame, rows: DataFrame, keys: Sequence[str], dup_action: str = "REPLACE",
                 method: str = "full") -> DataFrame:
    """The table after a load, by method and duplicate-key policy.

    ``inc_replace`` overwrites without checking, whatever ``dup_action`` says. ``STOP_ON_DUP``
    raises ``LoadRejected`` when a conflict exists; only a count reaches the driver.
    """
    check_load_options(method, dup_action)
    if rows.isStreaming:
        raise ValueError("a bulk load takes bounded input; stream into a keyed sink instead")
    if method == "inc_replace" or dup_action == "REPLACE":
        return load_replace(target, rows, keys)
    if dup_action == "IGNORE":
        return load_ignore(target, rows, keys)
    conflicts = load_conflicts(target, rows, keys)
    if not conflicts.isEmpty():
        raise LoadRejected("duplicate keys stop the load before commit")
    return target.unionByName(rows.select(*target.columns))
