"""GTID start, forms for each kind of target, and typed cells, against plain Python."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from changeflow.functions import profiles
from changeflow.operators import cells
from changeflow.plans import cell_jobs, export_jobs, feed_jobs, shop
from changeflow.sources import feed as feeds
from changeflow.sources import startup

from tests.feedrows import feed
from tests.helpers import rows_of


def test_gtid_sets_merge_their_ranges():
    got = startup.gtid_intervals(" A:1-3:5:4-4, b : 7-9 ,a:10-20:15-30\n,B:8")
    assert got == {"a": [(1, 5), (10, 30)], "b": [(7, 9)]}
    assert startup.gtid_intervals("") == {}


def test_replay_fills_the_gaps_of_a_gtid_set(spark):
    def record(seq, op, gtid, table="t"):
        return seq, json.dumps({"op": op, "after": {}, "before": {}, "source": {"gtid": gtid}}), seq, "shop", table
    rows = [record(1, "r", None), record(2, "c", "aa:1"), record(3, "u", "aa:2"), record(4, "d", "aa:3"), record(5, "c", None),
            record(6, "c", "AA:4"), record(6, "c", "aa:9", "s"), record(7, "c", "bb:1"), record(8, "c", "aa:12"), record(8, "c", "aa:12")]
    headers = feeds.change_headers(feed(spark, rows), feeds.RECORD)
    replay = lambda **skip: [(r.log_seq, r.src_table) for r in startup.read_changes(
        headers, "gtid-set", gtid_set="aa:1:3-4:10-20", **skip).orderBy("log_seq", "src_table").collect()]
    assert replay() == [(3, "t"), (5, "t"), (6, "s"), (7, "t")]
    assert replay(skip_events=2, skip_rows=1) == [(7, "t")]
    assert replay(skip_events=9) == []
    with pytest.raises(ValueError):
        startup.read_changes(headers, "gtid-set")


def test_skipping_leaves_out_the_first_records_of_the_feed(spark, sf):
    whole = feed_jobs.replay_from_gtid_set(spark, sf, skip_events=0, skip_rows=0)
    rest = feed_jobs.replay_from_gtid_set(spark, sf)
    first = sorted((r.log_seq, r.src_db, r.src_table) for r in whole.collect())
    assert sorted((r.log_seq, r.src_db, r.src_table) for r in rest.collect()) == first[3:] != []


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_each_target_has_its_own_forms(spark, zone):
    times = [dt.datetime(2024, 3, 10, 2, 30, 5, 120000), dt.datetime(1969, 12, 31, 23, 0, 10), dt.datetime(2024, 1, 1), None]
    rows = spark.createDataFrame([(t,) for t in times], "at TIMESTAMP_NTZ")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = rows.select(*(f(p, F.col("at")) for p in profiles.PROFILES for f in (profiles.date_for, profiles.time_for))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    def forms(t):
        if t is None:
            return (None,) * 6
        short = t.strftime("%H:%M:%S")
        text = short + (f".{t.microsecond:06d}".rstrip("0") if t.microsecond else "")
        day = dt.datetime(t.year, t.month, t.day)
        return str(t.date()), text, t.date(), short, day, dt.datetime(1970, 1, 1, t.hour, t.minute, t.second)
    assert [tuple(r) for r in got] == [forms(t) for t in times]


def test_shipments_for_targets_keep_every_row(spark, sf):
    rows = export_jobs.shipments_for_targets(spark, sf)
    stored = {r.shipment_id: r for r in export_jobs.shipments(spark, sf).collect()}
    got = rows.collect()
    assert len(got) == len(stored)
    for r in got:
        s = stored[r.shipment_id]
        assert r.bulk_weight == (None if s.weight_kg is None else f"{s.weight_kg:.3f}") and r.rel_weight == s.weight_kg
        assert r.bulk_labels == (None if s.labels is None else ",".join(x or "" for x in s.labels))
        assert (None if r.rel_labels is None else json.loads(r.rel_labels)) == s.labels


def test_number_keys_have_their_own_bytes(spark):
    rows = spark.createDataFrame([("a:b", 7, -1, Decimal("1.50"), None), ("c", -2, 300, None, dt.date(1970, 1, 3))],
                                 "sku STRING, n INT, big BIGINT, price DECIMAL(12,2), day DATE")
    got = {(bytes(r.row_key), r.qualifier): bytes(r.value) for r in cells.rows_to_typed_cells(rows, ["sku", "n"]).collect()}
    one, two = b"a:b:" + (7).to_bytes(4, "big"), b"c:" + (-2).to_bytes(4, "big", signed=True)
    assert got == {(one, "big"): b"\xff" * 8, (one, "price"): b"\0\0\0\2" + b"\0\x96", (two, "big"): (300).to_bytes(8, "big"),
                   (two, "day"): (2).to_bytes(4, "big")}


def test_shop_cells_hold_every_value_of_the_tables(spark, sf):
    got = cell_jobs.shop_cell_tables(spark, sf)
    customers = shop.customers_after_feed(spark, sf)
    filled = sum(customers.filter(F.col(c).isNotNull()).count() for c in shop.CUSTOMERS.names[1:])
    mine = got.filter("source_table = 'customers'")
    assert mine.count() == filled and mine.select("row_key_hex").distinct().count() == customers.count()
    emails = mine.filter("qualifier = 'email'").select(F.conv("row_key_hex", 16, 10).cast("bigint"), F.decode(F.unhex("value_hex"), "UTF-8"))
    assert rows_of(emails) == rows_of(customers.select("id", "email"))
    assert got.filter("qualifier = 'legacy_code'").isEmpty()
