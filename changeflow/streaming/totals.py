"""A summary table kept current from a change feed, with its state in Spark's state store.

A summary takes back what a row counted before when the row changes, moves or goes. The streaming
aggregation keeps the last change of every row, and each micro-batch sums the live rows anew and
writes the whole summary. Late, repeated and out-of-order records change nothing that a newer record
has decided, and Spark's checkpoint restores the state after a stop.

Each micro-batch reads all of the state, so triggers should be minutes apart for large tables. For more
rows than fit the executors' memory, choose the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow import UPSERT
from changeflow.functions.temporal import ntz_to_epoch_micros
from changeflow.operators.decode import decode_changes
from changeflow.plans import shop
from changeflow.session import run_folder
from changeflow.sources import feed as feeds


def precedence() -> Column:
    """Among copies of a record the first landed counts, then the smaller SHA-256: the greatest value wins."""
    digest = F.translate(F.sha2("envelope", 256), "0123456789abcdef", "fedcba9876543210")
    return F.struct((-ntz_to_epoch_micros("landed_at")).alias("landed"), digest.alias("digest"))


def customer_totals(orders: DataFrame) -> DataFrame:
    """Number of orders, total amount and latest creation time per customer; orders without a customer are left out."""
    amount = F.coalesce(F.col("amount"), F.lit(0).cast("decimal(12,2)"))
    return (orders.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(F.count("*").alias("orders"), F.sum(amount).cast("decimal(22,2)").alias("total_amount"),
                 F.max("created_at").alias("last_created_at")))


def stream_customer_totals(spark: SparkSession, feed_path: str, root: str, trigger: Mapping | None = None,
                           max_files_per_trigger: int | None = None):
    """Keep the summary of the merged order shards current under ``root``; see ``current_totals``.

    Every micro-batch writes its own folder, also when Spark replays it, so nothing counts twice. Older
    folders may be deleted when no reader uses them.
    """
    stream = feeds.for_table(feeds.read_feed_stream(spark, feed_path, max_files_per_trigger),
                             db_pattern=shop.ORDER_SHARD_DB, table_pattern=shop.ORDER_SHARD_TABLE)
    changes = decode_changes(stream.withColumn("_precedence", precedence()), shop.ORDERS, collapse_copies=False,
                             carry=["_precedence"])
    order = F.struct("_seq", "_db", "_table", "_precedence")
    last = (changes.filter(F.col("order_id").isNotNull()).groupBy("order_id")
            .agg(F.max_by(F.struct("_op", "customer_id", "amount", "created_at"), order).alias("last")))

    def on_batch(orders: DataFrame, batch_id: int) -> None:
        live = orders.select("last.*").filter(F.col("_op") == UPSERT)
        customer_totals(live).write.mode("overwrite").parquet(f"{root}/totals/batch={batch_id:012d}")

    query = (last.writeStream.outputMode("complete").foreachBatch(on_batch).option("checkpointLocation", root + "/_checkpoint")
             .queryName("customer_totals").trigger(**dict(trigger or {"availableNow": True})).start())
    if not trigger or trigger.get("availableNow"):
        query.awaitTermination()
    return query


def current_totals(spark: SparkSession, root: str) -> DataFrame:
    """The summary that the latest finished micro-batch wrote."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/totals/batch=*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return spark.read.parquet(max(f.getPath().getParent().toString() for f in found))


def shop_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count and total amount of every customer after the whole feed, read as a stream."""
    root = run_folder(spark, "customer_totals")
    stream_customer_totals(spark, f"{data_dir}/change_log.parquet", root)
    return current_totals(spark, root)
