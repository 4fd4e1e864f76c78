"""Streams give the batch result for any micro-batch sizes, also across a stop and restart.

The stored feed is cut into several files in a scratch folder (a copy derived with Spark);
the stream reads one file per micro-batch. Half of the files land, the stream runs and
stops, the rest land, and the stream restarts from its checkpoint.
"""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from changeflow.plans import cell_jobs, shop, sync
from changeflow.sources.catalog import TableSpec
from changeflow.streaming import jobs as streams
from changeflow.streaming import sync_stream, totals
from tests.helpers import rows_of


def _split_into_files(spark, source: str, pieces: int, order: str) -> list[str]:
    """Write ``source`` as ``pieces`` files in landing order; returns their paths in order."""
    folder = tempfile.mkdtemp(prefix="feed-pieces-")
    df = spark.read.parquet(source)
    ranked = df.withColumn("_piece", F.ntile(pieces).over(Window.orderBy(order)))
    paths = []
    for i in range(1, pieces + 1):
        p = os.path.join(folder, f"part-{i:03d}")
        ranked.filter(F.col("_piece") == i).drop("_piece").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _land(paths: list[str], inbox: str) -> None:
    """Copy written pieces into the watched folder, one file each, in landing order."""
    os.makedirs(inbox, exist_ok=True)
    for p in paths:
        for name in sorted(os.listdir(p)):
            if name.endswith(".parquet"):
                shutil.copyfile(os.path.join(p, name), os.path.join(inbox, os.path.basename(p) + ".parquet"))


@pytest.fixture(scope="module")
def feed_pieces(spark, sf):
    return _split_into_files(spark, f"{sf}/change_log.parquet", 6, "landed_at")


def test_stream_apply_restart_equals_batch(spark, sf, feed_pieces):
    root = tempfile.mkdtemp(prefix="stream-apply-")
    inbox = os.path.join(root, "inbox")
    _land(feed_pieces[:3], inbox)
    streams.stream_apply(spark, inbox, shop.INVENTORY, root + "/state", max_files_per_trigger=1, compact_every=2)
    _land(feed_pieces[3:], inbox)
    streams.stream_apply(spark, inbox, shop.INVENTORY, root + "/state", max_files_per_trigger=1, compact_every=2)
    got = streams.current_table(spark, root + "/state", shop.INVENTORY)
    assert rows_of(got) == rows_of(shop.inventory_after_feed(spark, sf))
    # A third run over the same input changes nothing.
    streams.stream_apply(spark, inbox, shop.INVENTORY, root + "/state", max_files_per_trigger=1)
    assert rows_of(streams.current_table(spark, root + "/state", shop.INVENTORY)) == rows_of(got)


def test_stream_sync_restart_equals_batch_sync(spark, sf, feed_pieces):
    root = tempfile.mkdtemp(prefix="stream-sync-")
    inbox = os.path.join(root, "inbox")
    catalog = spark.read.parquet(f"{sf}/source_columns.parquet")
    _land(feed_pieces[:2], inbox)
    sync_stream.stream_sync_database(spark, inbox, catalog, sync.SHOP_SYNC, root + "/state", max_files_per_trigger=1)
    _land(feed_pieces[2:], inbox)
    job = sync_stream.stream_sync_database(spark, inbox, catalog, sync.SHOP_SYNC, root + "/state",
                                           max_files_per_trigger=1)
    assert rows_of(job.publish_all()) == rows_of(sync.sync_shop(spark, sf))
    customers, _ = job.table("ods.customers")
    assert rows_of(customers) == rows_of(shop.customers_after_feed(spark, sf))


def test_stream_cells_restart_equals_batch(spark, sf):
    pieces = _split_into_files(spark, f"{sf}/device_metrics.parquet", 4, "seq")
    root = tempfile.mkdtemp(prefix="stream-cells-")
    inbox = os.path.join(root, "inbox")
    _land(pieces[:1], inbox)
    streams.stream_cells(spark, inbox, root + "/state", max_files_per_trigger=1)
    _land(pieces[1:], inbox)
    streams.stream_cells(spark, inbox, root + "/state", max_files_per_trigger=1)
    got = streams.current_cells(spark, root + "/state", cell_jobs.stored_cells(spark, sf))
    assert rows_of(got) == rows_of(cell_jobs.flat_cells_applied(spark, sf))


def test_compacted_cell_stream_with_late_batches_equals_batch(spark, sf):
    """Pieces land newest first, so every later batch holds older rows; the log is compacted."""
    pieces = _split_into_files(spark, f"{sf}/device_metrics.parquet", 4, "seq")[::-1]
    root = tempfile.mkdtemp(prefix="stream-cells-compacted-")
    inbox = os.path.join(root, "inbox")
    _land(pieces[:2], inbox)
    streams.stream_cells(spark, inbox, root + "/state", max_files_per_trigger=1, compact_every=1)
    _land(pieces[2:], inbox)
    streams.stream_cells(spark, inbox, root + "/state", max_files_per_trigger=1, compact_every=1)
    assert os.path.isdir(os.path.join(root, "state", "mutations", "base"))
    got = streams.current_cells(spark, root + "/state", cell_jobs.stored_cells(spark, sf))
    assert rows_of(got) == rows_of(cell_jobs.flat_cells_applied(spark, sf))


def test_stream_latest_restart(spark, sf):
    pieces = _split_into_files(spark, f"{sf}/profile_changes.parquet", 3, "seq")
    root = tempfile.mkdtemp(prefix="stream-latest-")
    inbox = os.path.join(root, "inbox")
    _land(pieces[:2], inbox)
    streams.stream_latest(spark, inbox, root + "/state", max_files_per_trigger=1)
    _land(pieces[2:], inbox)
    streams.stream_latest(spark, inbox, root + "/state", max_files_per_trigger=1)
    rows = spark.read.parquet(f"{sf}/profile_changes.parquet")
    want = rows.groupBy("rowkey").agg(F.max_by("op", "seq").alias("last_op"), F.max("seq").alias("last_seq"))
    assert rows_of(streams.latest_view(spark, root + "/state")) == rows_of(want)


def test_customer_totals_restart_equals_batch(spark, sf, feed_pieces):
    root = tempfile.mkdtemp(prefix="stream-totals-")
    want = rows_of(totals.customer_totals(shop.merged_orders(spark, sf)))
    inbox = os.path.join(root, "inbox")
    seen = []
    # The latest records land first, so many later batches bring changes older than those already counted.
    for pieces in (feed_pieces[4:], feed_pieces[:2], feed_pieces[2:4]):
        _land(pieces, inbox)
        totals.stream_customer_totals(spark, inbox, root + "/state", max_files_per_trigger=1)
        seen.append(rows_of(totals.current_totals(spark, root + "/state")))
    assert seen[-1] == want and seen[0] != want
    assert len(os.listdir(root + "/state/totals")) == 6


def test_customer_totals_follow_moved_and_deleted_orders(spark):
    from tests.feedrows import envelope, feed
    root = tempfile.mkdtemp(prefix="stream-moved-")
    order = lambda who, amount, at=0: {"order_id": 1, "customer_id": who, "amount": amount, "created_at": at}
    two = {"order_id": 2, "customer_id": 7, "amount": None, "created_at": None}
    steps = [
        ([(5, envelope("u", order(7, 1), order(8, 2.5, 1000))), (6, envelope("c", after=two))], [(7, 1, "0.00"), (8, 1, "2.50")]),
        ([(1, envelope("c", after=order(7, 1))), (5, envelope("u", order(7, 1), order(8, 2.5, 1000)))], [(7, 1, "0.00"), (8, 1, "2.50")]),
        ([(9, envelope("d", order(8, 2.5)))], [(7, 1, "0.00")]),
        ([(11, envelope("u", two, two | {"order_id": 3, "customer_id": 9}))], [(9, 1, "0.00")]),
    ]
    for i, (rows, want) in enumerate(steps):
        part = feed(spark, [(seq, text, seq, "shop_1", "orders_01") for seq, text in rows])
        part.coalesce(1).write.mode("append").parquet(root + "/inbox")
        totals.stream_customer_totals(spark, root + "/inbox", root + "/state")
        got = totals.current_totals(spark, root + "/state").collect()
        assert sorted((r.customer_id, r.orders, str(r.total_amount)) for r in got) == want, i


def test_sync_reads_a_large_batch_in_parts_of_limited_size(spark, tmp_path, monkeypatch):
    from tests.feedrows import envelope, feed
    rows = [(i, envelope("c", after={"id": i % 50, "name": "n"}), i + copy) for i in range(400) for copy in (0, 1)]
    monkeypatch.setattr(sync_stream.feeds, "PART_BYTES", sum(len(r[1]) for r in rows) // 20)
    parts, changes = [], sync_stream._target_changes

    def seen(batch, target):
        parts.extend(batch.rdd.glom().map(len).collect())
        return changes(batch, target)

    monkeypatch.setattr(sync_stream, "_target_changes", seen)
    spec = TableSpec.of("shop", "t", [("id", "BIGINT"), ("name", "STRING")], keys=["id"])
    job = sync_stream.SyncStream(spark, str(tmp_path), {"ods.t": sync.Target("ods.t", spec, [("shop", "t")])})
    job.on_batch(feed(spark, rows).coalesce(1), 0)
    assert sum(parts) == 800 and max(parts) < 160
    assert [tuple(r) for r in job.publish_all().collect()] == [("ods.t", 50, 2)]
