"""Jobs that follow the shop's rows and schemas through the log.

Each takes the folder with the stored tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.operators import feed_keys, history
from changeflow.operators.schema_changes import parse_ddl, schema_versions
from changeflow.plans import shop
from changeflow.plans.feed_jobs import FEED_KEYS
from changeflow.sources import feed as feeds


def orders_with_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order change with the tier and email that its customer had at that point of the log."""
    orders = shop.order_changes(spark, data_dir).filter(F.col("_src_op").isin("r", "c", "u") & (F.col("_op") != "DELETE"))
    orders = orders.select(F.col("_db").alias("src_db"), F.col("_table").alias("src_table"), "_seq", "order_id", "customer_id",
                           "status", "amount")
    customers = shop.table_changes(spark, data_dir, shop.CUSTOMERS)
    bounds = history.log_ranges(shop.change_log(spark, data_dir))
    return history.rows_as_they_stood(orders, "customer_id", customers, "id", ["tier", "email"], bounds, "customer_found")


def customer_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every customer, with the time span in which it was valid."""
    changes = shop.table_changes(spark, data_dir, shop.CUSTOMERS)
    found = history.row_versions(changes, shop.CUSTOMERS.keys, history.log_ranges(shop.change_log(spark, data_dir)))
    return found.select("id", "from_seq", "valid_from", "valid_to", "is_current", *shop.CUSTOMERS.names[1:])


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes of all keyed tables that contradict the rows before them."""
    feed = shop.change_log(spark, data_dir)
    resets = parse_ddl(feeds.schema_events(feed)).filter(F.col("kind").isin("truncate", "drop_table"))
    found = history.contradictions(feed_keys.key_changes(feed, FEED_KEYS, feeds.RECORD),
                                   resets.select("src_db", "src_table", "log_seq"), history.log_ranges(feed))
    return found.select("src_db", "src_table", "log_seq", "pk", "op", "problem")


def column_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each source table's columns for every stretch of the log between schema changes."""
    catalog = spark.read.parquet(f"{data_dir}/source_columns.parquet")
    return schema_versions(catalog, feeds.schema_events(shop.change_log(spark, data_dir)))
