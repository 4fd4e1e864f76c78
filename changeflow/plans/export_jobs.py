"""Export and hook jobs: envelopes, array text, user change functions and custom writers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow import DELETE, UPSERT
from changeflow.functions import profiles
from changeflow.functions.json_text import array_literal, delimited, encode_envelopes
from changeflow.operators import hooks
from changeflow.plans import feed_jobs
from changeflow.session import run_folder
from changeflow.sinks.batches import ChangeBatches, committed_batches


def shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/shipments.parquet")


def shipment_envelopes(spark: SparkSession, data_dir: str, db: str = "wms", table: str = "shipments") -> DataFrame:
    """Every shipment as a snapshot-read change envelope."""
    return encode_envelopes(shipments(spark, data_dir), db, table, ["shipment_id"],
                            required=["shipment_id", "sku", "warehouse_id"])


def shipment_label_literals(spark: SparkSession, data_dir: str) -> DataFrame:
    return shipments(spark, data_dir).select("shipment_id", array_literal(F.col("labels")).alias("labels_literal"))


def shipment_label_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return shipments(spark, data_dir).select("shipment_id", delimited(F.col("labels")).alias("labels_text"))


def shipments_for_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipments in the forms that a replicated database, a relational table and a bulk-load file take."""
    at, weight, labels = F.col("shipped_at"), F.col("weight_kg"), F.col("labels")
    return shipments(spark, data_dir).select(
        "shipment_id", profiles.date_for("sync", at).alias("sync_date"), profiles.time_for("sync", at).alias("sync_time"),
        profiles.date_for("relational", at).alias("rel_date"), profiles.time_for("relational", at).alias("rel_time"),
        profiles.decimal_for("relational", weight).alias("rel_weight"), profiles.array_for("relational", labels).alias("rel_labels"),
        profiles.date_for("bulk", at).alias("bulk_date"), profiles.time_for("bulk", at).alias("bulk_time"),
        profiles.decimal_for("bulk", weight).alias("bulk_weight"), profiles.array_for("bulk", labels).alias("bulk_labels"))


def device_change_of(row: dict) -> dict | None:
    """Example user function: a device row as a change, or None for update-before or no metric."""
    if row.get("metric") is None or row.get("op") == "-U":
        return None
    op = UPSERT if row.get("op") in ("+I", "+U") else DELETE if row.get("op") == "-D" else None
    if op is None:
        return None
    return {"device_id": row["device_id"], "metric": row["metric"], "_op": op, "_seq": row["seq"]}


def device_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device rows turned into changes by a user function; rows it maps to nothing are dropped."""
    rows = spark.read.parquet(f"{data_dir}/device_metrics.parquet").select("device_id", "metric", "op", "seq")
    return hooks.map_to_changes(rows, device_change_of, "device_id STRING, metric STRING, _op STRING, _seq BIGINT")


def custom_written(spark: SparkSession, data_dir: str, batch_size: int = 1000) -> DataFrame:
    """Compacted feed changes written in per-table batches; one row per batch.

    The batches go through a data source whose files count only once the whole job has committed,
    so a failed job shows nothing and a task that runs again writes nothing twice.
    """
    folder = run_folder(spark, "write_custom")
    spark.dataSource.register(ChangeBatches)
    changes = feed_jobs.compacted_feed(spark, data_dir).select(
        F.concat_ws(".", "src_db", "src_table").alias("table"), "pk", "last_op", "log_seq")
    (changes.repartition("table", F.xxhash64("pk", "log_seq")).sortWithinPartitions("table", "log_seq")
     .write.format("change_batches").mode("append").options(path=folder, table="table", batch_size=str(batch_size)).save())
    written = committed_batches(spark, folder, "table STRING, pk STRING, last_op STRING, log_seq BIGINT")
    return written.groupBy("table", "batch").agg(F.count(F.lit(1)).alias("changes"),
                                                 F.countDistinct("log_seq").alias("positions"))
