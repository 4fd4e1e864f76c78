"""Bulk-load validation and duplicate-key policies on lines the tests build.

The raw lines are made up for the tests, including deliberately broken values.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from changeflow.operators import bulk

RAW = ("load_id STRING, line_no BIGINT, shipment_id STRING, sku STRING, warehouse_id STRING, qty STRING, "
       "weight_kg STRING, shipped_at STRING, carrier STRING, labels STRING")
TARGET = ("shipment_id BIGINT, sku STRING, warehouse_id INT, qty INT, weight_kg DECIMAL(10,3), "
          "shipped_at TIMESTAMP_NTZ, carrier STRING, labels ARRAY<STRING>")


def line(load, no, sid="1", sku="S", wid="1", qty="5", w="1.5", at="2024-03-01 10:00:00", carrier="C", labels="a,b"):
    return (load, no, sid, sku, wid, qty, w, at, carrier, labels)


def test_first_failing_field_is_reported(spark):
    rows = [
        line("l1", 1),
        line("l1", 2, sid="x1"),
        line("l1", 3, sku="  "),
        line("l1", 4, wid=None),
        line("l1", 5, qty="99999999999"),
        line("l1", 6, w="12345678.9"),
        line("l1", 7, at="2024-02-30 10:00:00"),
        line("l1", 8, carrier="C" * 33),
        line("l1", 9, sid="bad", qty="bad"),
        line("l1", 9, sid="bad", qty="bad"),           # exact repeat, counted once
        line("l1", 10, sid=" 7 ", qty=" ", w=None, at=None, labels=None),
    ]
    parsed = bulk.parse_load_lines(spark.createDataFrame(rows, RAW))
    reasons = {r.line_no: r.reason for r in parsed.collect()}
    assert reasons == {1: None, 2: "shipment_id", 3: "sku", 4: "warehouse_id", 5: "qty", 6: "weight_kg",
                       7: "shipped_at", 8: "carrier", 9: "shipment_id", 10: None}
    good = {r.line_no: r for r in parsed.filter("reason IS NULL").collect()}
    assert good[10].shipment_id == 7 and good[10].qty is None and good[10].labels == []
    assert good[1].weight_kg == Decimal("1.500") and good[1].shipped_at == dt.datetime(2024, 3, 1, 10)


def test_error_budget_commits_whole_loads_only(spark):
    rows = [line("a", 1, sid="1"), line("a", 2, sid="x"), line("b", 1, sid="2"), line("b", 2, sid="3")]
    parsed = bulk.parse_load_lines(spark.createDataFrame(rows, RAW))
    verdict = {r.load_id: r.committed for r in bulk.load_verdicts(parsed, 0).collect()}
    assert verdict == {"a": False, "b": True}
    assert sorted(r.shipment_id for r in bulk.good_lines(parsed, 0).collect()) == [2, 3]
    assert sorted(r.shipment_id for r in bulk.good_lines(parsed, 1).collect()) == [1, 2, 3]


def _lines(spark):
    rows = [line("a", 1, sid="1", sku="first"), line("a", 2, sid="1", sku="second"), line("b", 1, sid="2", sku="new"),
            line("b", 2, sid="9", sku="over")]
    return bulk.good_lines(bulk.parse_load_lines(spark.createDataFrame(rows, RAW)))


def _target(spark):
    return spark.createDataFrame([(9, "old", 1, 1, Decimal("1.000"), None, "C", [])], TARGET)


def test_replace_ignore_and_conflicts(spark):
    rep = {r.shipment_id: r.sku for r in bulk.resolve_load(_target(spark), _lines(spark), ["shipment_id"]).collect()}
    assert rep == {1: "second", 2: "new", 9: "over"}
    ign = {r.shipment_id: r.sku for r in bulk.resolve_load(_target(spark), _lines(spark), ["shipment_id"],
                                                          "IGNORE").collect()}
    assert ign == {1: "first", 2: "new", 9: "old"}
    conflicts = {r.shipment_id: (r.n_lines, r.in_target)
                 for r in bulk.load_conflicts(_target(spark), _lines(spark), ["shipment_id"]).collect()}
    assert conflicts == {1: (2, False), 9: (1, True)}
    with pytest.raises(bulk.LoadRejected):
        bulk.resolve_load(_target(spark), _lines(spark), ["shipment_id"], "STOP_ON_DUP")


def test_incremental_refuses_replace():
    with pytest.raises(ValueError):
        bulk.check_load_options("inc", "REPLACE")
