"""Structured Streaming jobs: keep tables and cells current from landed feeds.

Every job reads its source as a file stream in landing order, processes micro-batches in
``foreachBatch`` with the same operators as the batch jobs, and checkpoints its progress in
``checkpoint``. Stopping after any micro-batch and starting again from the same checkpoint
resumes where it stopped: Spark replays an unfinished batch, and each batch rewrites only
its own output folder, so nothing is lost or written twice.

``trigger`` defaults to ``availableNow`` (process what has landed, then stop); pass
``{"processingTime": "1 minute"}`` for a job that runs continuously.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.operators import cells
from changeflow.operators.decode import decode_changes
from changeflow.plans import cell_jobs, shop
from changeflow.session import run_folder
from changeflow.sources import feed as feeds
from changeflow.sources.catalog import TableSpec
from changeflow.streaming.store import ChangeStore, MutationStore


def _run(stream: DataFrame, on_batch, checkpoint: str, trigger: Mapping | None, name: str):
    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint).queryName(name)
    trigger = dict(trigger or {"availableNow": True})
    query = writer.trigger(**trigger).start()
    if trigger.get("availableNow") or trigger.get("once"):
        query.awaitTermination()
    return query


def change_schema(spec: TableSpec) -> T.StructType:
    """Columns of a stored change row of ``spec``: payload plus _op and _seq."""
    out = spec.target_schema()
    return T.StructType(out.fields + [T.StructField("_op", T.StringType()), T.StructField("_seq", T.LongType())])


def stream_apply(spark: SparkSession, feed_path: str, spec: TableSpec, root: str, trigger: Mapping | None = None,
                 max_files_per_trigger: int | None = None, compact_every: int = 0):
    """Keep one keyed table current from a landed change feed.

    Each micro-batch decodes the table's records and stores the last change per key with its
    position (tombstones included) under ``root``; ``current_table`` merges them. With
    ``compact_every`` set, every that many batches the store is folded into a new base.
    """
    store = ChangeStore(spark, root + "/table", spec.keys)
    schema = change_schema(spec)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        mine = feeds.for_table(batch, spec.db, spec.table)
        store.append(decode_changes(mine, spec).select(*schema.names), batch_id)
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            store.compact(schema, batch_id)

    stream = feeds.read_feed_stream(spark, feed_path, max_files_per_trigger)
    return _run(stream, on_batch, root + "/_checkpoint", trigger, f"apply_{spec.db}_{spec.table}")


def current_table(spark: SparkSession, root: str, spec: TableSpec) -> DataFrame:
    return ChangeStore(spark, root + "/table", spec.keys).current(change_schema(spec)).select(*spec.names)


def inventory_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The inventory table kept current from the feed read as a stream; its state after the stream."""
    root = root or run_folder(spark, "stream_apply")
    stream_apply(spark, f"{data_dir}/change_log.parquet", shop.INVENTORY, root)
    return current_table(spark, root, shop.INVENTORY)


# ---- newest change per key, in Spark's state store -----------------------------------

LATEST_SCHEMA = T.StructType([T.StructField("rowkey", T.StringType()), T.StructField("last_op", T.StringType()),
                              T.StructField("last_seq", T.LongType())])


def stream_latest(spark: SparkSession, rows_path: str, root: str, key: str = "rowkey", kind: str = "op",
                  seq: str = "seq", trigger: Mapping | None = None, max_files_per_trigger: int | None = None):
    """Newest change per key as the stream advances, kept in checkpointed streaming state.

    The streaming aggregation emits the keys it updated in each micro-batch; they are stored
    per batch, and the newest row per key over all batches is the current view.
    """
    store = ChangeStore(spark, root + "/latest", [key], "last_seq")
    stream = feeds.read_feed_stream(spark, rows_path, max_files_per_trigger)
    latest = (stream.groupBy(key)
              .agg(F.max_by(F.struct(F.col(kind).alias("last_op"), F.col(seq).alias("last_seq")), F.col(seq))
                   .alias("_l"))
              .select(F.col(key).alias("rowkey"), "_l.last_op", "_l.last_seq"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        store.write_batch(batch, batch_id)

    writer = (latest.writeStream.outputMode("update").foreachBatch(on_batch)
              .option("checkpointLocation", root + "/_checkpoint").queryName("latest_per_key"))
    trigger = dict(trigger or {"availableNow": True})
    query = writer.trigger(**trigger).start()
    if trigger.get("availableNow"):
        query.awaitTermination()
    return query


def latest_view(spark: SparkSession, root: str) -> DataFrame:
    rows = ChangeStore(spark, root + "/latest", ["rowkey"], "last_seq").read_batches(LATEST_SCHEMA)
    return (rows.groupBy("rowkey").agg(F.max_by("last_op", "last_seq").alias("last_op"),
                                       F.max("last_seq").alias("last_seq")))


def profile_latest_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Newest change per profile row key after the whole stream."""
    root = root or run_folder(spark, "stream_latest")
    stream_latest(spark, f"{data_dir}/profile_changes.parquet", root)
    return latest_view(spark, root)


# ---- cells -------------------------------------------------------------------------------

MUTATION_SCHEMA = T.StructType([
    T.StructField("row_key", T.BinaryType()), T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.BinaryType()), T.StructField("ts", T.LongType()),
    T.StructField("value", T.BinaryType()), T.StructField("_seq", T.LongType()),
    T.StructField("_kind", T.StringType()),
])


def stream_cells(spark: SparkSession, rows_path: str, root: str, trigger: Mapping | None = None,
                 max_files_per_trigger: int | None = None, compact_every: int = 0, **options):
    """Keep a cell table current from flat device rows read as a stream.

    Each micro-batch stores its mutations; merging them with the stored cells by position
    means a late row writes its own older version and never hides a newer cell. With
    ``compact_every`` set, every that many batches the mutations so far are reduced into a
    new base, which bounds the work of each read.
    """
    store = MutationStore(spark, root + "/mutations")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        store.append(cell_jobs.device_mutations(spark, None, batch, **options), batch_id)
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            store.compact(MUTATION_SCHEMA, batch_id)

    stream = feeds.read_feed_stream(spark, rows_path, max_files_per_trigger)
    return _run(stream, on_batch, root + "/_checkpoint", trigger, "device_cells")


def current_cells(spark: SparkSession, root: str, stored: DataFrame | None) -> DataFrame:
    return MutationStore(spark, root + "/mutations").cells(stored, MUTATION_SCHEMA).select(*cells.CELL_COLUMNS)


def device_cells_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The device cell table after the whole device stream, stored cells included."""
    root = root or run_folder(spark, "stream_cells")
    stream_cells(spark, f"{data_dir}/device_metrics.parquet", root)
    return current_cells(spark, root, cell_jobs.stored_cells(spark, data_dir))
