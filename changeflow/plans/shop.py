"""The shop's source tables and the jobs that replay its change feed.

The specs below are the payload schemas of the online shop's source tables, as their change
images carry them: target Spark type and wire encoding per column, and the primary key.
Jobs that also read the source catalogue derive specs from it instead (see ``plans.sync``).

Every job takes the folder holding the stored tables (``change_log.parquet`` and friends)
and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow import DELETE, UPSERT
from changeflow.operators import keyed
from changeflow.operators.decode import decode_changes, ignore_deletes
from changeflow.sources import feed as feeds
from changeflow.sources.catalog import TableSpec

# Payload columns of the shop's source tables: (name, Spark type, wire encoding).
CUSTOMERS = TableSpec.of("shop", "customers", [
    ("id", "BIGINT"), ("first_name", "STRING"), ("last_name", "STRING"), ("email", "STRING"),
    ("tier", "STRING"), ("signup_date", "DATE", "epoch_days"), ("updated_at", "TIMESTAMP_NTZ", "iso_utc"),
    ("phone", "STRING"),
], keys=["id"])
PRODUCTS = TableSpec.of("shop", "products", [
    ("id", "INT"), ("name", "STRING"), ("description", "STRING"), ("weight", "DECIMAL(20,10)"),
    ("price", "DECIMAL(12,2)"), ("legacy_code", "STRING"),
], keys=["id"])
INVENTORY = TableSpec.of("shop", "inventory", [
    ("sku", "STRING"), ("warehouse_id", "INT"), ("qty", "INT"), ("reserved", "INT"), ("version", "BIGINT"),
], keys=["sku", "warehouse_id"])
ORDERS = TableSpec.of("shop", "orders", [
    ("order_id", "BIGINT"), ("customer_id", "BIGINT"), ("status", "STRING"), ("amount", "DECIMAL(12,2)"),
    ("created_at", "TIMESTAMP_NTZ", "epoch_millis"), ("note", "STRING"), ("tags", "STRING"),
], keys=["order_id"])
ORDER_AUDIT = TableSpec.of("shop", "order_audit_tmp", [
    ("audit_id", "BIGINT"), ("order_id", "BIGINT"), ("action", "STRING"), ("at_ms", "BIGINT"),
], keys=["audit_id"])
VISIT_LOG = TableSpec.of("crm", "visit_log", [
    ("visitor_id", "BIGINT"), ("page", "STRING"), ("visited_at", "TIMESTAMP_NTZ", "epoch_millis"),
    ("referrer", "STRING"),
], keys=[])

# Shards of the orders table: databases shop_N, tables orders_NN.
ORDER_SHARD_DB = "shop_[0-9]+"
ORDER_SHARD_TABLE = "orders_[0-9]+"

SHOP_TABLES = (PRODUCTS, INVENTORY, CUSTOMERS, ORDER_AUDIT, VISIT_LOG)


def change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.read_feed(spark, f"{data_dir}/change_log.parquet")


def table_changes(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Decoded change rows of one source table."""
    return decode_changes(feeds.for_table(change_log(spark, data_dir), spec.db, spec.table), spec)


def order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded change rows of every orders shard, as one merged table."""
    shards = feeds.for_table(change_log(spark, data_dir), db_pattern=ORDER_SHARD_DB, table_pattern=ORDER_SHARD_TABLE)
    return decode_changes(shards, ORDERS)


def customers_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer change rows, one per decoded change (copies collapsed): payload, _op, _seq."""
    rows = table_changes(spark, data_dir, CUSTOMERS)
    return rows.select(*CUSTOMERS.names, "_op", "_seq")


def customers_after_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customers table after its snapshot reads and every logged change."""
    return keyed.apply_changelog(None, table_changes(spark, data_dir, CUSTOMERS), CUSTOMERS.keys)


def inventory_after_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inventory table after its snapshot reads and every logged change."""
    return keyed.apply_changelog(None, table_changes(spark, data_dir, INVENTORY), INVENTORY.keys)


def merged_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one orders table that the 32 shards merge into, after all changes.

    Equal order ids from different shards are the same row; the later change wins.
    """
    return keyed.apply_changelog(None, order_changes(spark, data_dir), ORDERS.keys)


def customers_ignoring_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers built with deletes dropped before compaction: each id keeps its last live values."""
    changes = ignore_deletes(table_changes(spark, data_dir, CUSTOMERS))
    return keyed.live_rows(keyed.compact_changes(changes, CUSTOMERS.keys))


def snapshot_rows(changes: DataFrame) -> DataFrame:
    """The snapshot reads among decoded changes, as plain rows."""
    return changes.filter(F.col("_src_op") == "r")


def customers_minus_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customers snapshot with every key deleted in the log removed."""
    changes = table_changes(spark, data_dir, CUSTOMERS)
    target = snapshot_rows(changes).select(*CUSTOMERS.names).dropDuplicates(["id"])
    deletes = changes.filter((F.col("_src_op") == "d") & (F.col("_op") == DELETE))
    return keyed.delete_by_key(target, deletes, CUSTOMERS.keys)


def inventory_upserted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory snapshot, upserted with the after images of its inserts and updates."""
    changes = table_changes(spark, data_dir, INVENTORY)
    target = snapshot_rows(changes).select(*INVENTORY.names).dropDuplicates(list(INVENTORY.keys))
    rows = changes.filter(F.col("_src_op").isin("c", "u") & (F.col("_op") == UPSERT))
    return keyed.upsert_rows(target, rows, INVENTORY.keys)


def inventory_qty_upserted(spark: SparkSession, data_dir: str, defaults: dict | None = None) -> DataFrame:
    """Inventory snapshot, upserted with only (sku, warehouse_id, qty) of inserts and updates.

    Undeclared columns keep their value on update; on insert they take the catalogue's
    column default (read from ``source_columns`` unless ``defaults`` is given).
    """
    if defaults is None:
        from changeflow.sources.catalog import specs_from_catalog
        specs, _ = specs_from_catalog(spark.read.parquet(f"{data_dir}/source_columns.parquet"))
        spec = specs.get((INVENTORY.db, INVENTORY.table))
        defaults = {c.name: c.default for c in spec.columns} if spec else {}
    changes = table_changes(spark, data_dir, INVENTORY)
    target = snapshot_rows(changes).select(*INVENTORY.names).dropDuplicates(list(INVENTORY.keys))
    rows = changes.filter(F.col("_src_op").isin("c", "u") & (F.col("_op") == UPSERT))
    return keyed.upsert_columns(target, rows, INVENTORY.keys, ["sku", "warehouse_id", "qty"], defaults)


def visits_appended(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyless visit log after appending every insert once."""
    return keyed.append_rows(None, table_changes(spark, data_dir, VISIT_LOG))
