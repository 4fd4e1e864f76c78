"""Envelope classification and decoding rules, on made-up envelopes."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest

from changeflow.operators.decode import decode_changes, normalize_row_kinds
from changeflow.sources import feed as feeds
from changeflow.sources.catalog import TableSpec
from tests.feedrows import envelope, feed

SPEC = TableSpec.of("shop", "t", [
    ("id", "BIGINT"), ("name", "STRING"), ("w", "DECIMAL(20,10)"), ("d", "DATE", "epoch_days"),
    ("at", "TIMESTAMP_NTZ", "iso_utc"), ("made", "TIMESTAMP_NTZ", "epoch_millis"),
], keys=["id"])


def test_status_of_every_record_kind(spark):
    rows = [
        (1, envelope("r", after={"id": 1})),
        (2, None),
        (3, '{"before":null,"after":{"id":2}'),          # cut off
        (4, "[1, 2]"),                                    # valid JSON, not an object
        (5, envelope("m", after={"id": 3})),              # unknown op
        (6, '{"before":null,"after":{"id":4}}'),          # no op at all
        (7, '{"source":{},"databaseName":"shop","ddl":"TRUNCATE TABLE t","ts_ms":1}'),
    ]
    got = dict(feeds.with_envelope(feed(spark, rows)).select("log_seq", "_status").collect())
    assert got == {1: "change", 2: "null_envelope", 3: "bad_json", 4: "bad_json", 5: "unknown_op",
                   6: "unknown_op", 7: "schema_change"}


def test_fields_by_name_and_exact_values(spark):
    # Literal text, so the 20-digit decimal reaches Spark exactly as written.
    text = ('{"before":null,"after":{"id":7,"extra":"ignored","w":1234567890.1234567891,"d":19723,'
            '"at":"2024-01-01T12:34:56Z","made":1709251200123},"source":{"ts_ms":1},"op":"c","ts_ms":1}')
    rows = decode_changes(feed(spark, [(1, text)]), SPEC).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.id == 7 and r.name is None and r._op == "UPSERT" and r._seq == 1
    assert r.w == decimal.Decimal("1234567890.1234567891")
    assert r.d == dt.date(2024, 1, 1)
    assert r.at == dt.datetime(2024, 1, 1, 12, 34, 56)
    assert r.made == dt.datetime(2024, 3, 1, 0, 0, 0, 123000)


def test_deletes_read_before_and_key_changes_delete_the_old_key(spark):
    rows = [
        (1, envelope("d", before={"id": 1, "name": "a"})),
        (2, envelope("u", before={"id": 2, "name": "b"}, after={"id": 3, "name": "b"})),
        (3, envelope("u", before={"id": 4, "name": "x"}, after={"id": 4, "name": "y"})),
    ]
    got = sorted((r.id, r._op, r._seq) for r in decode_changes(feed(spark, rows), SPEC).collect())
    assert got == [(1, "DELETE", 1), (2, "DELETE", 2), (3, "UPSERT", 2), (4, "UPSERT", 3)]


def test_copies_count_once_and_the_first_landed_wins(spark):
    rows = [
        (5, envelope("c", after={"id": 1, "name": "late"}), 90),
        (5, envelope("c", after={"id": 1, "name": "first"}), 10),
        (5, '{"before":null,"after":{"id":1,', 1),       # corrupt copy, landed first: not a change
    ]
    got = decode_changes(feed(spark, rows), SPEC).collect()
    assert [(r.id, r.name) for r in got] == [(1, "first")]


def test_row_kinds_for_a_whole_row_target(spark):
    df = spark.createDataFrame([("a", "+I", 1), ("a", "-U", 2), ("a", "+U", 3), ("b", "-D", 4)], "k string, op string, seq long")
    got = sorted((r.k, r._op, r._seq) for r in normalize_row_kinds(df, ["k"]).collect())
    assert got == [("a", "DELETE", 2), ("a", "UPSERT", 1), ("a", "UPSERT", 3), ("b", "DELETE", 4)]
    dropped = normalize_row_kinds(df, ["k"], update_before="drop").count()
    assert dropped == 3


def test_unknown_row_kind_fails(spark):
    import pytest
    df = spark.createDataFrame([("a", "?X", 1)], "k string, op string, seq long")
    with pytest.raises(Exception):
        normalize_row_kinds(df, ["k"]).collect()


@pytest.mark.parametrize("op", ["u", "d"])
def test_a_change_that_does_not_fit_fails_the_job(spark, op):
    bad = {"id": 1, "d": "not a day"}  # made up for this test
    rows = [(1, envelope("c", after={"id": 1})), (2, envelope(op, before=bad, after=bad if op == "u" else None))]
    with pytest.raises(Exception, match="bad_value"):
        decode_changes(feed(spark, rows), SPEC).collect()
