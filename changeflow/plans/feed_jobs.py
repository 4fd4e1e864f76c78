"""Jobs over the whole landed change feed: start-up modes, routing, compaction and reports.

Each job takes the folder with the stored tables and returns a DataFrame. Jobs that must
leave output behind (quarantine, split streams, latest-offset replay) write it under the
session's warehouse folder (``changeflow.session.warehouse_root``) and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow import DELETE
from changeflow.operators import feed_keys, history, metrics, routing
from changeflow.plans import shop
from changeflow.session import run_folder
from changeflow.functions.temporal import truncate_to_hour
from changeflow.sinks.tables import write_quarantine
from changeflow.sources import feed as feeds
from changeflow.sources import startup

# Primary keys of the shop's source tables, by full-match patterns on (database, table).
FEED_KEYS = (
    feed_keys.KeyRule("shop", "products", ("id",)),
    feed_keys.KeyRule("shop", "inventory", ("sku", "warehouse_id")),
    feed_keys.KeyRule("shop", "customers", ("id",)),
    feed_keys.KeyRule(shop.ORDER_SHARD_DB, shop.ORDER_SHARD_TABLE, ("order_id",)),
    feed_keys.KeyRule("shop", "order_audit_tmp", ("audit_id",)),
    feed_keys.KeyRule("crm", "visit_log", ()),
)

HEADER_COLUMNS = ["log_seq", "src_db", "src_table", "op"]


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return shop.change_log(spark, data_dir)


# ---- start-up modes -------------------------------------------------------------------

def replay(spark: SparkSession, data_dir: str, startup_mode: str, **kw) -> DataFrame:
    """Distinct change records that replay in a start-up mode: log_seq, src_db, src_table, op."""
    headers = feeds.change_headers(_feed(spark, data_dir))
    return startup.read_changes(headers, startup_mode, **kw).select(*HEADER_COLUMNS)


def replay_initial(spark, data_dir):
    return replay(spark, data_dir, "initial")


def replay_snapshot_only(spark, data_dir):
    return replay(spark, data_dir, "snapshot")


def replay_earliest_offset(spark, data_dir):
    return replay(spark, data_dir, "earliest-offset")


def replay_from_offset(spark, data_dir, offset: int = 218850000000000000, skip_events: int = 3):
    return replay(spark, data_dir, "specific-offset", offset=offset, skip_events=skip_events)


def replay_from_timestamp(spark, data_dir, timestamp_ms: int = 1709856000000):
    return replay(spark, data_dir, "timestamp", timestamp_ms=timestamp_ms)


def replay_from_gtid_set(
        spark, data_dir,
        gtid_set: str = ("5d0c7a12-6f3e-11ee-8c2a-0242ac1f1c84:1-400:500-600:650:2000-4000:20000-50000, "
                         "5D0C7A12-6F3E-11EE-8C2A-0242AC1F1C85:1-100000, 5d0c7a12-6f3e-11ee-8c2a-0242ac1f1c84:3500-4500"),
        skip_events: int = 2, skip_rows: int = 1) -> DataFrame:
    """Replay of every transaction that a failed-over target has not applied, wherever its gaps are."""
    headers = feeds.change_headers(_feed(spark, data_dir), feeds.RECORD)
    return startup.read_changes(headers, "gtid-set", gtid_set=gtid_set, skip_events=skip_events, skip_rows=skip_rows).select(
        "src_db", "src_table", "log_seq", "op", "gtid")


def replay_latest_offset(spark, data_dir, job_start: dt.datetime = dt.datetime(2024, 3, 12)) -> DataFrame:
    """Latest-offset replay: the head is fixed at job start, then the landed feed is read as a stream.

    Records after the head are taken whenever they land; the stream runs to the end of the
    stored feed with an available-now trigger and writes to a fresh folder, which is returned.
    """
    head = startup.log_head(_feed(spark, data_dir), job_start)
    out = run_folder(spark, "replay_latest_offset")
    stream = feeds.read_feed_stream(spark, f"{data_dir}/change_log.parquet")
    records = feeds.change_records(stream).select(*HEADER_COLUMNS, "landed_at", "envelope")
    picked = startup.read_changes(records, "latest-offset", head=head)
    query = (picked.writeStream.format("parquet").option("checkpointLocation", out + "/_checkpoint")
             .trigger(availableNow=True).start(out + "/data"))
    query.awaitTermination()
    landed = spark.read.schema(picked.schema).parquet(out + "/data")
    return feeds.distinct_records(landed, keep_text=False).select(*HEADER_COLUMNS)


def snapshot_scan_products(spark, data_dir, chunk_key: str = "id", chunks: int = 4) -> DataFrame:
    """The products snapshot as typed change rows marked ``r``, read in key-range chunks."""
    from changeflow.sources.snapshot import snapshot_from_changes
    changes = shop.table_changes(spark, data_dir, shop.PRODUCTS)
    return snapshot_from_changes(changes, chunk_key, chunks).select(*shop.PRODUCTS.names, "_op", "_seq")


# ---- routing --------------------------------------------------------------------------

def _records_per_table(feed: DataFrame) -> DataFrame:
    return feed.groupBy("src_db", "src_table").agg(F.count_distinct("log_seq").alias("records"))


def selected_tables(spark, data_dir, database: str = "shop(_[0-9]+)?",
                    include: str = "orders_[0-9]+|customers|inventory", exclude: str = "orders_0[0-3]") -> DataFrame:
    return _records_per_table(routing.select_tables(_feed(spark, data_dir), database, include, exclude))


def renamed_tables(spark, data_dir, prefix: str = "ods_", suffix: str = "_v1", database: str | None = None):
    pairs = _feed(spark, data_dir).select("src_db", "src_table").distinct()
    return routing.rename_tables(pairs, database, prefix, suffix).select("src_db", "src_table", "target_db",
                                                                         "target_table")


def merged_shard_targets(spark, data_dir, rules=(("orders_[0-9]+", "orders_all"), ("orders_0[0-3]", "orders_low")),
                         database: str = "ods") -> DataFrame:
    counts = _records_per_table(_feed(spark, data_dir))
    return routing.merge_shards(counts, list(rules), database).select("src_db", "src_table", "target_table",
                                                                      "records")


def split_feed(spark, data_dir, targets=(("shop", "customers"), ("shop", "inventory"), ("shop", "products"))):
    """Route distinct change records by the envelope's own db and table; one folder per target.

    Returns the number of changes of every declared target, also of those without any.
    """
    recs = feeds.distinct_changes(_feed(spark, data_dir), keep_text=True).select(
        "log_seq", "src_db", "src_table", "landed_at", "envelope",
        F.col("_env.source.db").alias("source_db"), F.col("_env.source.table").alias("source_table"))
    routed = routing.split_by_table(recs, list(targets), "source_db", "source_table")
    out = run_folder(spark, "split_by_table")
    routed.write.partitionBy("target").parquet(out)
    written = spark.read.schema(routed.schema).parquet(out)
    counts = written.groupBy("target").agg(F.count_distinct("log_seq").alias("changes"))
    declared = spark.createDataFrame([(f"{db}.{table}",) for db, table in targets], "target STRING")
    return declared.join(counts, "target", "left").select("target", F.coalesce("changes", F.lit(0)).alias("changes"))


# ---- compaction and reports -------------------------------------------------------------

def key_changes(spark, data_dir) -> DataFrame:
    return feed_keys.key_changes(_feed(spark, data_dir), FEED_KEYS)


def compacted_feed(spark, data_dir) -> DataFrame:
    return feed_keys.compact_keys(key_changes(spark, data_dir))


def bad_records(spark, data_dir) -> DataFrame:
    """Every stored record that cannot be applied, with its reason; also written aside."""
    bad = feeds.records_with_status(_feed(spark, data_dir), ("null_envelope", "bad_json", "unknown_op"))
    rejected = bad.select("log_seq", "src_db", "src_table", "landed_at", F.col("_status").alias("reason"),
                          "envelope")
    path = write_quarantine(spark, rejected, "change_log")
    return spark.read.parquet(path).select("log_seq", "src_db", "src_table", "landed_at", "reason")


def redelivery_report(spark, data_dir) -> DataFrame:
    return metrics.redeliveries(_feed(spark, data_dir)).select("log_seq", "src_db", "src_table", "first_landed",
                                                               "copies")


def hourly_change_counts(spark, data_dir) -> DataFrame:
    headers = feeds.change_headers(_feed(spark, data_dir)).filter(F.col("op").isin(*feeds.LOG_OPS))
    return metrics.changes_by_hour(headers).select("src_db", "src_table", "hour", "op", "changes")


def hottest_keys(spark, data_dir, n: int = 10) -> DataFrame:
    return metrics.top_keys(key_changes(spark, data_dir), n)


def distinct_changed_keys(spark, data_dir) -> DataFrame:
    logged = key_changes(spark, data_dir).filter(F.col("op").isin(*feeds.LOG_OPS))
    return metrics.distinct_keys_estimate(logged)


def lag_quantiles(spark, data_dir) -> DataFrame:
    """Replication lag (first landing minus source commit) quantiles per table, within 1%."""
    headers = feeds.change_headers(_feed(spark, data_dir)).filter(F.col("op").isin(*feeds.LOG_OPS))
    lags = headers.withColumn("lag_ms", metrics.lag_millis("landed_at", "source_ts_ms"))
    q = metrics.quantiles_relative(lags, ["src_db", "src_table"], "lag_ms", [0.5, 0.95, 0.99])
    return q.select("src_db", "src_table", F.col("n").cast("bigint"), F.col("p50").cast("double"),
                    F.col("p95").cast("double"), F.col("p99").cast("double"))


def audit_write(spark, data_dir) -> DataFrame:
    """Per source table: distinct change records read, changes left after compaction, live rows."""
    kc = key_changes(spark, data_dir)
    records_in = kc.groupBy("src_db", "src_table").agg(F.count_distinct("log_seq").alias("records_in"))
    compacted = feed_keys.compact_keys(kc)
    out = compacted.groupBy("src_db", "src_table").agg(
        F.count(F.lit(1)).alias("records_out"),
        F.count(F.when(F.col("last_op") != DELETE, F.lit(1))).alias("target_rows"))
    return records_in.join(out, ["src_db", "src_table"], "left").select(
        "src_db", "src_table", "records_in", F.coalesce("records_out", F.lit(0)).alias("records_out"),
        F.coalesce("target_rows", F.lit(0)).alias("target_rows"))


def drift_report(spark, data_dir) -> DataFrame:
    image_map = T.MapType(T.StringType(), T.StringType())
    recs = feeds.distinct_changes(_feed(spark, data_dir), image_map).select(
        "src_db", "src_table", F.col("_env.before").alias("before"), F.col("_env.after").alias("after"))
    catalog = spark.read.parquet(f"{data_dir}/source_columns.parquet")
    return metrics.schema_drift(metrics.feed_fields(recs), catalog)


# ---- customers history ------------------------------------------------------------------

def customers_as_of(spark, data_dir, as_of_ms: int = 1709856000000) -> DataFrame:
    return history.table_as_of(shop.table_changes(spark, data_dir, shop.CUSTOMERS), shop.CUSTOMERS.keys, as_of_ms)


def customers_net_changes(spark, data_dir, t1_ms: int = 1709596800000, t2_ms: int = 1710028800000) -> DataFrame:
    changes = shop.table_changes(spark, data_dir, shop.CUSTOMERS)
    return history.net_changes_between(changes, shop.CUSTOMERS.keys, t1_ms, t2_ms)


def customer_key_chains(spark, data_dir) -> DataFrame:
    """Where each customer id ends up after a chain of primary-key changes."""
    spec = shop.CUSTOMERS
    recs = feeds.distinct_changes(feeds.for_table(_feed(spark, data_dir), spec.db, spec.table),
                                  T.StructType([T.StructField("id", T.LongType())]))
    edges = recs.filter((F.col("op") == "u") & F.col("_env.before").isNotNull()
                        & ~F.col("_env.before.id").eqNullSafe(F.col("_env.after.id"))
                        & F.col("_env.before.id").isNotNull() & F.col("_env.after.id").isNotNull()).select(
        F.col("_env.before.id").alias("src"), F.col("_env.after.id").alias("dst"), F.col("log_seq").alias("seq"))
    return history.key_change_chains(edges)


def lag_by_landing_hour(spark, data_dir) -> DataFrame:
    """Per source table and landing hour: log records, median and 99th percentile lag, largest lag."""
    headers = feeds.change_headers(_feed(spark, data_dir)).filter(F.col("op").isin(*feeds.LOG_OPS))
    lags = headers.withColumns({"lag_ms": metrics.lag_millis("landed_at", "source_ts_ms"),
                                "landed_hour": truncate_to_hour(F.col("landed_at"))})
    q = metrics.quantiles_relative(lags, ["src_db", "src_table", "landed_hour"], "lag_ms", [0.5, 0.99])
    top = lags.groupBy("src_db", "src_table", "landed_hour").agg(F.max("lag_ms").alias("max_lag_ms"))
    return q.join(top, ["src_db", "src_table", "landed_hour"]).select(
        "src_db", "src_table", "landed_hour", "n", F.col("p50").alias("p50_lag_ms"), F.col("p99").alias("p99_lag_ms"),
        "max_lag_ms")
