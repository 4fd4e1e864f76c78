"""Jobs over the ordered view of a key's events, against row-by-row replays of made-up feeds."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from changeflow.operators import feed_keys, history, keyed
from changeflow.operators.decode import decode_changes
from changeflow.plans import history_jobs, shop
from changeflow.sources import feed as feeds
from changeflow.sources.catalog import TableSpec

from tests.feedrows import envelope, feed
from tests.helpers import rows_of

PEOPLE = TableSpec.of("shop", "people", [("id", "BIGINT"), ("tier", "STRING")], keys=["id"])
SALES = TableSpec.of("shop", "sales", [("order_id", "BIGINT"), ("customer_id", "BIGINT")], keys=["order_id"])
BOUNDS = ([], [40, 41, 200], list(range(0, 700, 7)))


@pytest.fixture(scope="module")
def log(spark):
    """Records (seq, table, op, before, after) in log order, and the feed that holds them in another."""
    draw, records = random.Random(2), []
    for seq in range(1, 600):
        if draw.random() < 0.5:
            op = draw.choice("rcuuud")
            person = lambda: {"id": draw.choice([1, 1, 1, 2, 3, 4, 5]), "tier": draw.choice(["gold", " Gold", None])}
            before = person() if op in "ud" else None
            after = None if op == "d" else (before | {"tier": "new"} if op == "u" and draw.random() < 0.6 else person())
            records.append((seq, "people", op, before, after))
        else:
            records.append((seq, "sales", "c", None, {"order_id": seq, "customer_id": draw.choice([1, 1, 2, 3, 9, None])}))
    rows = [(seq, envelope(op, before, after, table=table, ts_ms=1709251200000 + seq), draw.randrange(9000), "shop", table)
            for seq, table, op, before, after in records]
    rows += [(*r[:2], 9999, *r[3:]) for r in draw.sample(rows, 60)]  # delivered again
    draw.shuffle(rows)
    return records, feed(spark, rows)


def touches(record):
    """(key, row or None) for each key that a record touches."""
    _, _, op, before, after = record
    if op == "d":
        return [(before["id"], None)]
    return [(after["id"], after)] + ([(before["id"], None)] if op == "u" and before["id"] != after["id"] else [])


@pytest.mark.parametrize("bounds", BOUNDS)
def test_orders_see_the_customer_of_their_time(log, bounds):
    records, rows = log
    people, want = {}, []
    for record in records:
        if record[1] == "people":
            people.update(touches(record))
        else:
            one = people.get(record[4]["customer_id"])
            want.append((record[4]["order_id"], record[4]["customer_id"], one is not None, one and one["tier"]))
    orders = decode_changes(feeds.for_table(rows, "shop", "sales"), SALES).select("order_id", "customer_id", "_seq")
    got = history.rows_as_they_stood(orders, "customer_id", decode_changes(feeds.for_table(rows, "shop", "people"), PEOPLE), "id",
                                     ["tier"], bounds, "found")
    assert rows_of(got.drop("_seq")) == sorted(want, key=repr)


@pytest.mark.parametrize("bounds", BOUNDS)
def test_each_version_ends_when_its_row_is_touched_again(log, bounds):
    records, rows = log
    people, want = {}, []
    at = lambda r: None if r is None or r[2] == "r" else dt.datetime(2024, 3, 1) + dt.timedelta(milliseconds=r[0])
    for record in (r for r in records if r[1] == "people"):
        for key, row in touches(record):
            if people.get(key):
                begun, old = people[key]
                want.append((key, old["tier"], begun[0], at(begun), at(record), False))
            people[key] = row and (record, row)
    want += [(k, v[1]["tier"], v[0][0], at(v[0]), None, True) for k, v in people.items() if v]
    changes = decode_changes(feeds.for_table(rows, "shop", "people"), PEOPLE)
    got = history.row_versions(changes, ["id"], bounds)
    assert rows_of(got) == sorted(want, key=repr)
    assert rows_of(got.filter("is_current").select("id", "tier")) == rows_of(keyed.apply_changelog(None, changes, ["id"]))


@pytest.mark.parametrize("bounds", BOUNDS)
def test_contradictions_show_lost_records(spark, log, bounds):
    records, rows = log
    resets, live, want = [100, 333], {}, []
    for record in (r for r in records if r[1] == "people"):
        seq, _, op, before, after = record
        is_live = lambda k: k in live and not any(live[k] < at < seq for at in resets)
        moved = op == "u" and before["id"] != after["id"]
        if (op in "rc" or moved) and is_live(after["id"]):
            want.append(("shop", "people", str(after["id"]), seq, op, "already_there"))
        if op in "ud" and not is_live(before["id"]):
            want.append(("shop", "people", str(before["id"]), seq, op, "missing"))
        for key, row in touches(record):
            live.pop(key, None)
            if row:
                live[key] = seq
    rules = [feed_keys.KeyRule("shop", "people", ("id",)), feed_keys.KeyRule("shop", "sales", ())]
    emptied = spark.createDataFrame([("shop", "people", at) for at in resets], "src_db STRING, src_table STRING, log_seq BIGINT")
    got = history.contradictions(feed_keys.key_changes(rows, rules, feeds.RECORD), emptied, bounds)
    assert rows_of(got) == sorted(want, key=repr)


def test_current_customers_equal_the_replayed_table(spark, sf):
    current = history_jobs.customer_versions(spark, sf).filter("is_current").select(*shop.CUSTOMERS.names)
    assert rows_of(current) == rows_of(shop.customers_after_feed(spark, sf))


def test_every_order_change_keeps_its_row(spark, sf):
    orders = history_jobs.orders_with_customers(spark, sf)
    assert orders.count() == shop.order_changes(spark, sf).filter("_op = 'UPSERT'").count()
    assert 0 < orders.filter("customer_found").count() < orders.count()
    assert orders.filter("NOT customer_found AND (tier IS NOT NULL OR email IS NOT NULL)").isEmpty()
