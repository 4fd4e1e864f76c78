"""Bulk-load jobs for the shipments table from its raw load files.

The target is published as versioned folders (``sinks.tables``): a load is computed in one
Spark job, written to a new version and made current by one pointer swap, so readers keep
the old table until the commit and a failed load leaves no trace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.operators import bulk, keyed
from changeflow.session import ensure_context_checkpoint, run_folder
from changeflow.sinks.tables import publish, read_current, table_folder, write_quarantine

KEYS = ("shipment_id",)
DEFAULT_MAX_ERROR_ROWS = 0


def shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/shipments.parquet")


def parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return bulk.parse_load_lines(spark.read.parquet(f"{data_dir}/shipment_loads.parquet"))


def _as_one_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good lines of every load, taken together as one load ordered by (load_id, line_no)."""
    return bulk.good_lines(parsed_lines(spark, data_dir))


def bulk_load(spark: SparkSession, data_dir: str, max_error_rows: int = 500, dup_action: str = "REPLACE",
              method: str = "full", job: str = "bulk_load") -> DataFrame:
    """Load every raw file into shipments; a load over its error budget is not committed at all.

    Rejected lines are kept aside with their reason. The loads that commit apply in load
    order with the duplicate-key policy, computed in one job and published as one version,
    which equals committing them one after another.
    """
    parsed = parsed_lines(spark, data_dir)
    write_quarantine(spark, bulk.rejected_lines(parsed), job)
    rows = bulk.good_lines(parsed, max_error_rows)
    table = bulk.resolve_load(shipments(spark, data_dir), rows, KEYS, dup_action, method)
    path = table_folder(spark, job, "shipments")
    publish(table.repartitionByRange(*KEYS), path)
    # A load counts as committed only once its rows are in the table.
    publish(bulk.load_verdicts(parsed, max_error_rows), table_folder(spark, job, "_loads"))
    return read_current(spark, path)


def shipments_replaced(spark: SparkSession, data_dir: str) -> DataFrame:
    """REPLACE: the last good line per shipment replaces the existing row."""
    return bulk.resolve_load(shipments(spark, data_dir), _as_one_load(spark, data_dir), KEYS, "REPLACE")


def shipments_ignored(spark: SparkSession, data_dir: str) -> DataFrame:
    """IGNORE: existing shipments stay; among new lines with one id the first wins."""
    return bulk.resolve_load(shipments(spark, data_dir), _as_one_load(spark, data_dir), KEYS, "IGNORE")


def shipment_conflicts(spark: SparkSession, data_dir: str, job: str = "load_stop_on_dup") -> DataFrame:
    """STOP_ON_DUP: the conflicting ids; with any conflict nothing is committed."""
    target = shipments(spark, data_dir)
    rows = _as_one_load(spark, data_dir)
    conflicts = bulk.load_conflicts(target, rows, KEYS)
    report = run_folder(spark, job) + "/conflicts"
    conflicts.write.parquet(report)
    written = spark.read.parquet(report)
    if written.isEmpty():
        publish(target.unionByName(rows.select(*target.columns)), table_folder(spark, job, "shipments"))
    return written


def shipments_incremental(spark: SparkSession, data_dir: str, dup_action: str = "IGNORE",
                          job: str = "load_incremental") -> DataFrame:
    """Incremental load into a target partitioned by warehouse: only touched partitions are rewritten.

    The target is first laid out by ``warehouse_id``. The new content of each touched
    partition (its rows plus the accepted lines) is checkpointed, which cuts its lineage to
    the folder about to be replaced, and then written with dynamic partition overwrite.
    """
    bulk.check_load_options("inc", dup_action)
    ensure_context_checkpoint(spark)
    path = run_folder(spark, job) + "/shipments"
    shipments(spark, data_dir).write.partitionBy("warehouse_id").parquet(path)
    target = spark.read.parquet(path)
    rows = _as_one_load(spark, data_dir)
    accepted = bulk.first_new_lines(target, rows, KEYS).select(*target.columns)
    touched = accepted.select("warehouse_id").distinct()
    rewritten = target.join(touched, "warehouse_id", "left_semi").unionByName(accepted).checkpoint()
    (rewritten.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("warehouse_id").parquet(path))
    return spark.read.parquet(path).select(*shipments(spark, data_dir).columns)


def rejected_shipment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct bad line with the first failing field."""
    return bulk.rejected_lines(parsed_lines(spark, data_dir))


def load_audit(spark: SparkSession, data_dir: str, max_error_rows: int = DEFAULT_MAX_ERROR_ROWS) -> DataFrame:
    return bulk.load_verdicts(parsed_lines(spark, data_dir), max_error_rows).select(
        "load_id", "lines", "bad_lines", "committed")


def stock_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (sku, warehouse_id) slots of shipments, plus the absent pairs named by load lines."""
    target = shipments(spark, data_dir).select("sku", "warehouse_id").distinct()
    raw = spark.read.parquet(f"{data_dir}/shipment_loads.parquet")
    wid = F.trim(F.col("warehouse_id")).try_cast("int")
    pairs = raw.filter(F.col("sku").isNotNull() & (F.col("sku") != "") & wid.isNotNull()).select(
        "sku", wid.alias("warehouse_id"))
    return keyed.insert_if_absent(target, pairs)
