"""Per-column conversion jobs on decoded changes: defaults, temporals, types, projections.

These prepare decoded change rows for a particular target, the way a sync job converts
values before writing them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow import UPSERT
from changeflow.functions import temporal
from changeflow.operators.decode import (INTEGERS, apply_write_expressions, conform_types, decode_changes, fill_defaults,
                                         project_physical)
from changeflow.plans import shop
from changeflow.sources import feed as feeds
from changeflow.sources.catalog import ColumnSpec, TableSpec, specs_from_catalog


def catalog_specs(spark: SparkSession, data_dir: str) -> dict:
    specs, _ = specs_from_catalog(spark.read.parquet(f"{data_dir}/source_columns.parquet"))
    return specs


def _upserts_of_records(changes: DataFrame) -> DataFrame:
    """After images of r, c and u records (not the extra delete of a key change)."""
    return changes.filter(F.col("_src_op").isin("r", "c", "u") & (F.col("_op") == UPSERT))


def products_with_defaults(spark: SparkSession, data_dir: str, ignore_default_value: bool = False) -> DataFrame:
    """Product upserts whose nulls take the catalogue's column defaults."""
    spec: TableSpec = catalog_specs(spark, data_dir)[("shop", "products")]
    changes = _upserts_of_records(decode_changes(feeds.for_table(shop.change_log(spark, data_dir), "shop", "products"),
                                                 spec))
    filled = fill_defaults(changes, spec, ignore_default_value)
    return filled.select("_seq", "id", "name", "description", "price")


def _temporals_or_null(feed: DataFrame, spec: TableSpec) -> DataFrame:
    """Decoded changes whose dates and times are null where their form is unknown."""
    times = [c for c in spec.columns if c.codec in ("epoch_days", "epoch_millis", "iso_utc")]
    as_text = spec.with_columns(ColumnSpec(c.name, "STRING") if c in times else c for c in spec.columns)
    return decode_changes(feed, as_text).withColumns(
        {c.name: c.convert(F.col(c.name).try_cast(c.wire_type())) for c in times})


def temporals_rendered(spark: SparkSession, data_dir: str, zone: str = "+08:00") -> DataFrame:
    """Customer and order date/time fields as target text; only TIMESTAMP is shifted to ``zone``.

    A value of unknown form gives null and keeps its row.
    """
    log = shop.change_log(spark, data_dir)
    customers = _temporals_or_null(feeds.for_table(log, "shop", "customers"), shop.CUSTOMERS)
    orders = _temporals_or_null(feeds.for_table(log, db_pattern=shop.ORDER_SHARD_DB, table_pattern=shop.ORDER_SHARD_TABLE),
                                shop.ORDERS)
    rows = _upserts_of_records(customers.unionByName(orders, allowMissingColumns=True))
    return rows.select(
        "_seq", F.col("_table").alias("src_table"),
        temporal.render_date("signup_date").alias("signup_date"),
        temporal.render_datetime("created_at").alias("created_at"),
        temporal.render_datetime(temporal.shift_ntz("updated_at", zone)).alias("updated_at"),
    )


def inventory_conformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory upserts cast to the target types derived from the catalogue (unsigned widened).

    Integers are read as text, so that a value such as 1.5 fails the job and is not rounded.
    """
    spec: TableSpec = catalog_specs(spark, data_dir)[("shop", "inventory")]
    wide = spec.with_columns(ColumnSpec(c.name, "STRING") if c.codec == "plain" and c.spark_type.upper() in INTEGERS
                             else c for c in spec.columns)
    changes = _upserts_of_records(decode_changes(feeds.for_table(shop.change_log(spark, data_dir), "shop", "inventory"),
                                                 wide))
    return conform_types(changes, spec).select("_seq", *spec.names)


def orders_physical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order upserts reduced to the merged target's stored columns, with the catalogue's order and types."""
    spec: TableSpec = catalog_specs(spark, data_dir)[("shop_0", "orders_00")]
    changes = _upserts_of_records(shop.order_changes(spark, data_dir))
    types = {c.name: TableSpec.output_type(c) for c in spec.columns}
    return project_physical(changes, spec.names, types)


def customers_email_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer changes with email lower-cased and trimmed on upserts; deletes keep it as read."""
    changes = shop.table_changes(spark, data_dir, shop.CUSTOMERS)
    out = apply_write_expressions(changes, {"email": F.lower(F.trim(F.col("email")))})
    return out.select("_seq", "_op", "id", "email")
