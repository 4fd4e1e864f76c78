"""Whole-database sync: select, route and create targets from the catalogue, then replay.

The job reads the source catalogue once (metadata of fixed size) to derive each target's
schema, keys, nullability, defaults and comments. For every target it then decodes only
that target's records (the feed scan is filtered on the stored database and table
columns), applies schema changes in log order, keeps the last change per key, and publishes
the table as a new version. Re-running on the same input publishes the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow import UPSERT
from changeflow.operators import keyed, routing
from changeflow.operators.decode import decode_changes, decode_history
from changeflow.operators.schema_changes import collect_events, fold_events
from changeflow.plans import shop
from changeflow.session import run_folder
from changeflow.sinks.tables import publish, table_folder, write_quarantine
from changeflow.sources import feed as feeds
from changeflow.sources.catalog import TableSpec, derived_columns, specs_from_catalog


@dataclass(frozen=True)
class SyncSpec:
    """What to replicate and where: the sync job's options."""

    database: str | None = None          # source databases, full match
    include: str | None = None           # source tables, full match
    exclude: str | None = None           # tables to leave out, full match
    target_db: str | None = None         # default: the source database
    prefix: str = ""
    suffix: str = ""
    merge_rules: tuple[tuple[str, str], ...] = ()   # ordered (table pattern, merged target); last match wins
    ignore_incompatible: bool = False
    create_only: bool = False
    extra: dict = field(default_factory=dict, compare=False, hash=False)


# The shop and crm databases into ods; the 32 order shards into one orders table.
SHOP_SYNC = SyncSpec(database="shop|shop_[0-9]+|crm", exclude=".*_tmp", target_db="ods",
                     merge_rules=(("orders_[0-9]+", "orders"),), ignore_incompatible=True)


@dataclass
class Target:
    name: str                       # "db.table"
    spec: TableSpec                 # schema from the first source (in catalogue order)
    sources: list[tuple[str, str]]  # (db, table) of every source


def plan_targets(catalog: DataFrame, sync: SyncSpec) -> tuple[dict[str, Target], dict[str, list[str]]]:
    """Targets with their sources and schema, and the tables skipped as incompatible."""
    specs, rejected = specs_from_catalog(catalog)
    skipped: dict[str, list[str]] = {}
    targets: dict[str, Target] = {}
    for (db, table) in sorted(set(specs) | set(rejected)):
        if not _selected(db, table, sync):
            continue
        if (db, table) in rejected:
            if not sync.ignore_incompatible:
                raise ValueError(f"{db}.{table} has column types the target cannot hold: {rejected[(db, table)]}")
            skipped[f"{db}.{table}"] = rejected[(db, table)]
            continue
        name = f"{sync.target_db or db}.{_target_table(table, sync)}"
        if name not in targets:
            targets[name] = Target(name, specs[(db, table)], [])
        targets[name].sources.append((db, table))
    return targets, skipped


def _selected(db: str, table: str, sync: SyncSpec) -> bool:
    import re
    def full(p, v):
        return p is None or re.fullmatch(p, v) is not None
    return full(sync.database, db) and full(sync.include, table) and not (
        sync.exclude is not None and re.fullmatch(sync.exclude, table) is not None)


def _target_table(table: str, sync: SyncSpec) -> str:
    import re
    out = None
    for pattern, target in sync.merge_rules:
        if re.fullmatch(pattern, table):
            out = target
    return out if out is not None else f"{sync.prefix}{table}{sync.suffix}"


def target_schema_rows(catalog: DataFrame, sync: SyncSpec) -> DataFrame:
    """One row per target column, as create-only mode would create them.

    Computed in Spark from the catalogue: selection and routing are column expressions,
    merged targets take the columns of their first source (the smallest database and table
    name among the sources), and a table with any unmappable type is dropped whole.
    """
    cols = derived_columns(catalog).dropDuplicates(["table_schema", "table_name", "column_name"])
    sel = routing.table_selected(F.col("table_schema"), F.col("table_name"), sync.database, sync.include,
                                 sync.exclude)
    renamed = routing.renamed_table(F.col("table_name"), sync.prefix, sync.suffix)
    target = F.concat_ws(".", F.lit(sync.target_db) if sync.target_db else F.col("table_schema"),
                         routing.merged_table(F.col("table_name"), list(sync.merge_rules), renamed))
    cols = cols.filter(sel).withColumn("target_table", target)
    per_table = cols.groupBy("table_schema", "table_name", "target_table").agg(
        F.count(F.when(F.col("spark_type").isNull(), 1)).alias("_bad"))
    if not sync.ignore_incompatible:
        per_table = per_table.withColumn("_bad", F.when(F.col("_bad") > 0, F.raise_error(
            F.lit("a selected table has column types the target cannot hold"))).otherwise(F.col("_bad")))
    first = (per_table.filter(F.col("_bad") == 0)
             .groupBy("target_table").agg(F.min(F.struct("table_schema", "table_name")).alias("_first"))
             .select("target_table", F.col("_first.table_schema").alias("table_schema"),
                     F.col("_first.table_name").alias("table_name")))
    return cols.join(first, ["target_table", "table_schema", "table_name"]).select(
        "target_table", "column_name", F.col("ordinal_position").alias("position"), "spark_type",
        F.col("is_nullable").alias("nullable"), F.col("column_default").alias("default_value"),
        F.col("column_comment").alias("comment"), (F.col("column_key") == "PRI").alias("is_key"))


def skipped_tables(catalog: DataFrame, sync: SyncSpec) -> DataFrame:
    """Selected source tables dropped as incompatible, with their rejected column types."""
    cols = derived_columns(catalog)
    sel = routing.table_selected(F.col("table_schema"), F.col("table_name"), sync.database, sync.include,
                                 sync.exclude)
    return (cols.filter(sel & F.col("spark_type").isNull())
            .groupBy("table_schema", "table_name")
            .agg(F.sort_array(F.collect_set(F.concat_ws(" ", "column_name", "column_type"))).alias("rejected")))


def _struct_type(spec: TableSpec) -> T.StructType:
    """Target schema with keys, nullability, defaults and comments kept as field metadata."""
    keys = set(spec.keys)
    fields = []
    for c in spec.columns:
        meta = {"is_key": c.name in keys, "nullable": c.nullable}
        if c.default is not None:
            meta["default"] = c.default
        if c.comment:
            meta["comment"] = c.comment
        fields.append(T.StructField(c.name, T._parse_datatype_string(TableSpec.output_type(c)), True, meta))
    return T.StructType(fields)


def replay_target(feed: DataFrame, target: Target, events) -> tuple[DataFrame, TableSpec]:
    """The target table after its sources' changes and schema changes, and its final spec."""
    own = [e for e in events if (e.db, e.table) in set(target.sources)]
    fold = fold_events(target.spec, own)
    cond = reduce(lambda a, b: a | b, [(F.col("src_db") == d) & (F.col("src_table") == t) for d, t in target.sources])
    changes = decode_history(feed.filter(cond), fold)
    final = fold.spec
    if final.keys:
        rows = keyed.live_rows(keyed.compact_changes(changes, final.keys))
    else:
        rows = keyed.append_rows(None, changes.filter(F.col("_op") == UPSERT))
    schema = _struct_type(final)
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name, metadata=f.metadata) for f in schema]), final


def _created(spark: SparkSession, targets: dict[str, Target], job: str) -> DataFrame:
    """Publish every target empty, without reading the feed."""
    for name, target in targets.items():
        publish(spark.createDataFrame([], _struct_type(target.spec)), table_folder(spark, job, *name.split(".", 1)))
    return spark.createDataFrame([(name, 0, len(t.spec.columns)) for name, t in targets.items()],
                                 "target_table string, live_rows bigint, n_columns int")


def sync_database(spark: SparkSession, feed: DataFrame, catalog: DataFrame, sync: SyncSpec,
                  job: str = "sync", parallel_targets: int = 4) -> DataFrame:
    """Replicate the selected tables; one row per created target: target_table, live_rows, n_columns."""
    targets, _ = plan_targets(catalog, sync)
    if sync.create_only:
        return _created(spark, targets, job)
    staged = feeds.stage_by_table(feeds.for_table(feed, db_pattern=sync.database), run_folder(spark, f"{job}/feed"))
    bad = staged.filter(F.col("_status").isin("null_envelope", "bad_json", "unknown_op"))
    write_quarantine(spark, bad.select("log_seq", "src_db", "src_table", "landed_at",
                                       F.col("_status").alias("reason"), "envelope"), job)
    events = collect_events(feeds.schema_events(feeds.staged_with_status(staged, ("schema_change",))))
    changes = feeds.staged_with_status(staged, ("change",))

    def replicate(name: str, target: Target) -> DataFrame:
        db, table = name.split(".", 1)
        rows, final = replay_target(changes, target, events)
        written = publish(rows, table_folder(spark, job, db, table))
        return spark.read.parquet(written).agg(F.count(F.lit(1)).alias("live_rows")).select(
            F.lit(name).alias("target_table"), "live_rows", F.lit(len(final.columns)).alias("n_columns"))

    # Targets are independent Spark jobs; submitting several at once keeps the cluster busy
    # while a small table's job would leave most executors idle.
    with ThreadPoolExecutor(max_workers=max(1, min(parallel_targets, len(targets)))) as pool:
        summaries = list(pool.map(lambda item: replicate(*item), targets.items()))
    return reduce(DataFrame.unionByName, summaries)


def sync_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the shop and crm databases from the landed feed into ods.

    The feed is staged by table as it is read: spreading a small feed first would only
    multiply the small files each task writes per table, and the targets are replayed in
    parallel anyway.
    """
    feed = shop.change_log(spark, data_dir)
    catalog = spark.read.parquet(f"{data_dir}/source_columns.parquet")
    return sync_database(spark, feed, catalog, SHOP_SYNC)


def shop_target_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    return target_schema_rows(spark.read.parquet(f"{data_dir}/source_columns.parquet"), SHOP_SYNC)


# ---- single-table schema-change jobs and multi-table apply ----------------------------

def after_schema_changes(feed: DataFrame, spec: TableSpec) -> DataFrame:
    """A keyed table after its changes and schema changes in log order, under its final schema."""
    fold = fold_events(spec, collect_events(feeds.schema_events(feed)))
    return keyed.live_rows(keyed.compact_changes(decode_history(feed, fold), fold.spec.keys)).select(*fold.spec.names)


def _table_after_schema_changes(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    return after_schema_changes(feeds.for_table(shop.change_log(spark, data_dir), spec.db, spec.table), spec)


def products_after_schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products after its changes and schema changes in log order, under the final schema."""
    return _table_after_schema_changes(spark, data_dir, shop.PRODUCTS)


def audit_after_truncate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit scratch table after its changes and its TRUNCATE, in log order."""
    return _table_after_schema_changes(spark, data_dir, shop.ORDER_AUDIT)


MULTI_TABLE_TARGETS: Sequence[TableSpec] = (shop.PRODUCTS, shop.INVENTORY, shop.CUSTOMERS, shop.VISIT_LOG)


def apply_multi_table(spark: SparkSession, data_dir: str, specs: Sequence[TableSpec] = MULTI_TABLE_TARGETS,
                      job: str = "multi_table") -> DataFrame:
    """One mixed feed applied to several targets, keyed or keyless; one row per target."""
    feed = shop.change_log(spark, data_dir)
    out = []
    for spec in specs:
        changes = decode_changes(feeds.for_table(feed, spec.db, spec.table), spec)
        rows = keyed.apply_changelog(None, changes, spec.keys) if spec.keys else keyed.append_rows(None, changes)
        written = publish(rows, table_folder(spark, job, spec.db, spec.table))
        out.append(spark.read.parquet(written).agg(F.count(F.lit(1)).alias("live_rows"))
                   .select(F.lit(f"{spec.db}.{spec.table}").alias("target"), "live_rows"))
    return reduce(DataFrame.unionByName, out)


def orders_by_partition(spark: SparkSession, data_dir: str, partitions: int = 8, job: str = "orders_partitioned"):
    """Merged orders grouped by the target's hash partition (order_id mod 8) and written per partition."""
    from changeflow.sinks.partitioned import write_partitioned
    rows = shop.merged_orders(spark, data_dir)
    path = write_partitioned(rows, F.pmod(F.col("order_id"), F.lit(partitions)), table_folder(spark, job, "orders"),
                             sort_by=["order_id"])
    written = spark.read.parquet(path)
    return written.groupBy(F.col("partition").cast("int").alias("partition")).agg(F.count(F.lit(1)).alias("rows"))


def shop_incompatible_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected source tables the shop sync skips, with the column types the target rejects."""
    skipped = skipped_tables(spark.read.parquet(f"{data_dir}/source_columns.parquet"), SHOP_SYNC)
    return skipped.select(F.col("table_schema").alias("src_db"), F.col("table_name").alias("src_table"),
                          F.array_join("rejected", ", ").alias("rejected_columns"))
