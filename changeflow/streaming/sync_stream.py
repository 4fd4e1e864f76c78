"""Whole-database sync as a stream: targets kept current from the landed feed.

Each micro-batch is persisted once and split by target. For every target it stores, per
key, the last change of the batch: its position, kind and the raw envelope with the image
side to read. Schema-change records go to an events folder and unusable records to a
quarantine folder, both per batch. A target is materialised by merging its batches (last
change per key over all of them, tombstones included), folding all its schema events in
log order, and only then decoding the winning images with the final schema. Decoding last
means a record that lands before the DDL it depends on is still read correctly, and the
result equals the batch sync for any micro-batch sizes, landing order and restart points.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow import DELETE, UPSERT
from changeflow.operators.schema_changes import SchemaEvent, collect_events, fold_events
from changeflow.plans.sync import SHOP_SYNC, SyncSpec, Target, _struct_type, plan_targets
from changeflow.session import run_folder
from changeflow.sinks.tables import publish
from changeflow.sources import feed as feeds
from changeflow.streaming.store import ChangeStore, _BatchFolders

STORED = T.StructType([
    T.StructField("pk", T.StringType()), T.StructField("_seq", T.LongType()), T.StructField("_op", T.StringType()),
    T.StructField("side", T.StringType()), T.StructField("envelope", T.StringType()),
])
# Schema-change records as landed; copies of a position are collapsed when the events are read.
EVENTS = T.StructType([T.StructField("log_seq", T.LongType()), T.StructField("src_db", T.StringType()),
                       T.StructField("src_table", T.StringType()), T.StructField("landed_at", T.TimestampType()),
                       T.StructField("envelope", T.StringType()), T.StructField("ddl", T.StringType())])


def _slug(name: str) -> str:
    return name.replace(".", "__")


def _key_text(image: Column, keys: Sequence[str]) -> Column:
    """The key columns as one text that no other key has; null if any of them is null."""
    known = reduce(lambda a, b: a & b, [image[k].isNotNull() for k in keys])
    return F.when(known, F.to_json(F.struct(*[image[k].alias(k) for k in keys])))


def _target_changes(batch: DataFrame, target: Target) -> DataFrame:
    cond = reduce(lambda a, b: a | b, [(F.col("src_db") == d) & (F.col("src_table") == t) for d, t in target.sources])
    keys = target.spec.keys
    payload = T.StructType([T.StructField(k, T.StringType()) for k in keys]) if keys else None
    # Copies of a position within the micro-batch count once, the first-landed, as in the batch sync.
    rec = feeds.distinct_records(feeds.change_records(batch.filter(cond), payload), feeds.RECORD)
    op = F.col("_env.op")
    if keys:
        before_pk, after_pk = (_key_text(F.col(image), keys) for image in ("_env.before", "_env.after"))
        changed = (op == "u") & F.col("_env.before").isNotNull() & ~before_pk.eqNullSafe(after_pk)
    else:
        before_pk = after_pk = F.lit(None).cast("string")
        changed = F.lit(False)
    sides = F.array(
        F.when(op.isin("r", "c", "u"), F.struct(after_pk.alias("pk"), F.lit(UPSERT).alias("_op"),
                                                F.lit("after").alias("side"))),
        F.when((op == "d") | changed, F.struct(before_pk.alias("pk"), F.lit(DELETE).alias("_op"),
                                               F.lit("before").alias("side"))),
    )
    rows = rec.select(F.col("log_seq").alias("_seq"), "envelope", F.inline(F.filter(sides, lambda x: x.isNotNull())))
    return rows.select(*STORED.names)


class SyncStream:
    """Folders of one streaming sync under ``root``."""

    def __init__(self, spark: SparkSession, root: str, targets: Mapping[str, Target], parallel_targets: int = 4):
        self.spark, self.root, self.targets = spark, root.rstrip("/"), dict(targets)
        # Targets are written as independent Spark jobs, several at once.
        self.parallel_targets = max(1, min(parallel_targets, len(self.targets)))
        self.events = _BatchFolders(spark, self.root + "/events")
        self.quarantine = _BatchFolders(spark, self.root + "/quarantine")

    def store(self, name: str) -> ChangeStore:
        keys = ["pk"] if self.targets[name].spec.keys else []
        return ChangeStore(self.spark, f"{self.root}/targets/{_slug(name)}", keys)

    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Every target reads the batch, and each finds the copies of a record within one part of it.
        batch = feeds.dealt_by_position(batch).persist()
        bad = feeds.records_with_status(batch, ("null_envelope", "bad_json", "unknown_op")).select(
            "log_seq", "src_db", "src_table", "landed_at", F.col("_status").alias("reason"), "envelope")
        self.quarantine.write_batch(bad, batch_id)
        self.events.write_batch(feeds.schema_event_records(batch).select(*EVENTS.names), batch_id)
        with ThreadPoolExecutor(max_workers=self.parallel_targets) as pool:
            list(pool.map(lambda item: self.store(item[0]).append(_target_changes(batch, item[1]), batch_id),
                          self.targets.items()))
        batch.unpersist()

    def schema_events(self) -> list[SchemaEvent]:
        return collect_events(feeds.distinct_records(self.events.read_batches(EVENTS), feeds.RECORD, keep_text=False))

    def table(self, name: str, events: list[SchemaEvent] | None = None) -> tuple[DataFrame, int]:
        """The target's rows now, and its number of columns."""
        target = self.targets[name]
        events = self.schema_events() if events is None else events
        fold = fold_events(target.spec, [e for e in events if (e.db, e.table) in set(target.sources)])
        changes = self.store(name).changes(STORED)
        if target.spec.keys:
            live = changes.filter(F.col("_op") == UPSERT)
        else:
            live = changes.filter(F.col("_op") == UPSERT).dropDuplicates(["_seq"])
        fields = ", ".join(f"`{column}` {kind}" for column, kind in fold.wire_types().items())
        env = feeds.parse_envelope(F.col("envelope"), T.StructType.fromDDL(fields))
        image = F.when(F.col("side") == "after", env["after"]).otherwise(env["before"])
        if fold.reset_seq is not None:
            live = live.filter(F.col("_seq") > fold.reset_seq)
        rows = live.select(*(fold.value(image, c, F.col("_seq")).alias(c.spec.name) for c in fold.columns))
        schema = _struct_type(fold.spec)
        out = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name, metadata=f.metadata) for f in schema])
        return out, len(fold.spec.columns)

    def publish_all(self) -> DataFrame:
        events = self.schema_events()

        def materialise(name: str) -> DataFrame:
            rows, n_cols = self.table(name, events)
            written = publish(rows, f"{self.root}/tables/{_slug(name)}")
            return self.spark.read.parquet(written).agg(F.count(F.lit(1)).alias("live_rows")).select(
                F.lit(name).alias("target_table"), "live_rows", F.lit(n_cols).alias("n_columns"))

        with ThreadPoolExecutor(max_workers=self.parallel_targets) as pool:
            out = list(pool.map(materialise, self.targets))
        return reduce(DataFrame.unionByName, out)


def stream_sync_database(spark: SparkSession, feed_path: str, catalog: DataFrame, sync: SyncSpec, root: str,
                         trigger: Mapping | None = None, max_files_per_trigger: int | None = None) -> SyncStream:
    targets, _skipped = plan_targets(catalog, sync)
    job = SyncStream(spark, root, targets)
    stream = feeds.read_feed_stream(spark, feed_path, max_files_per_trigger)
    writer = (stream.writeStream.foreachBatch(job.on_batch).option("checkpointLocation", root + "/_checkpoint")
              .queryName("sync_database"))
    trigger = dict(trigger or {"availableNow": True})
    query = writer.trigger(**trigger).start()
    if trigger.get("availableNow"):
        query.awaitTermination()
    return job


def shop_sync_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The ods targets after streaming the whole shop feed: one row per target table."""
    root = root or run_folder(spark, "stream_sync_database")
    catalog = spark.read.parquet(f"{data_dir}/source_columns.parquet")
    job = stream_sync_database(spark, f"{data_dir}/change_log.parquet", catalog, SHOP_SYNC, root)
    return job.publish_all()
