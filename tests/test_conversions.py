"""Values that must not change with the session, vanish, or be rounded. All input is made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from changeflow.functions import temporal
from changeflow.operators import hooks, keyed
from changeflow.operators.decode import conform_types, decode_changes
from changeflow.operators.schema_changes import collect_events, fold_events
from changeflow.plans.conversions import _temporals_or_null
from changeflow.plans.sync import Target
from changeflow.sources.catalog import TableSpec
from changeflow.streaming.sync_stream import _target_changes
from tests.feedrows import envelope, feed

SKIPPED_HOUR = dt.datetime(2024, 3, 10, 2, 30)  # does not exist on New York's clocks


@pytest.fixture(params=["UTC", "America/New_York"])
def session_zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_wall_times_do_not_depend_on_the_session_zone(spark, session_zone):
    at = F.lit("2024-03-10 02:30:00").cast("timestamp_ntz")
    early = F.lit("1969-12-31 23:59:59.5").cast("timestamp_ntz")
    row = spark.range(1).select(
        temporal.ntz_to_epoch_millis(at), temporal.ntz_to_epoch_millis(early),
        temporal.epoch_millis_to_ntz(F.lit(1710037800000)).cast("string"),
        temporal.epoch_millis_to_ntz(F.lit(-500)).cast("string"),
        temporal.render_datetime(at), temporal.render_datetime(early), temporal.render_date(at),
        temporal.truncate_to_hour(at).cast("string")).first()
    assert tuple(row) == (1710037800000, -500, "2024-03-10 02:30:00", "1969-12-31 23:59:59.5",
                          "2024-03-10 02:30:00.000000", "1969-12-31 23:59:59.500000", "2024-03-10",
                          "2024-03-10 02:00:00")


def test_times_of_unknown_form_give_null_and_keep_the_row(spark):
    spec = TableSpec.of("shop", "t", [("id", "INT"), ("d", "DATE", "epoch_days"), ("made", "TIMESTAMP", "epoch_millis")],
                        keys=["id"])
    rows = feed(spark, [(1, envelope("c", after={"id": 1, "d": "soon", "made": 1710037800000})),
                        (2, envelope("c", after={"id": 2, "d": 19792, "made": "later"}))])
    got = _temporals_or_null(rows, spec).orderBy("id").select("d", "made").collect()
    assert [tuple(r) for r in got] == [(None, SKIPPED_HOUR), (dt.date(2024, 3, 10), None)]


@pytest.mark.parametrize("value, kind", [("abc", "STRING"), ("1.5", "STRING"), ("1.5", "DECIMAL(10,2)")])
def test_values_that_do_not_fit_fail_the_job(spark, value, kind):
    spec = TableSpec.of("shop", "t", [("qty", "INT")])
    fits = spark.range(1).select(F.lit("7").cast(kind).alias("qty"))
    assert conform_types(fits, spec).first().qty == 7
    with pytest.raises(Exception, match="does not fit qty"):
        conform_types(spark.range(1).select(F.lit(value).cast(kind).alias("qty")), spec).collect()


def test_every_clause_of_an_alter_applies_and_keys_change_no_column(spark):
    statements = [
        "ALTER TABLE t ADD COLUMN x INT COMMENT 'one, two', ADD COLUMN y DECIMAL(10,2) NOT NULL;",
        "ALTER TABLE t DROP COLUMN a, DROP COLUMN b",
        "ALTER TABLE t ADD INDEX idx (name)", "ALTER TABLE t ADD PRIMARY KEY (id, name)",
        "ALTER TABLE t ADD UNIQUE KEY u (name), ADD CONSTRAINT c FOREIGN KEY (id) REFERENCES o (id), ADD `key` INT",
        "ALTER TABLE t DROP INDEX idx, DROP PRIMARY KEY, MODIFY y BIGINT, CHANGE x z VARCHAR(20)",
        "ALTER TABLE t ADD COLUMN (p INT, q DECIMAL(4,1) COMMENT 'a (b, c'), ADD INDEX i (p, q)",
    ]
    events = spark.createDataFrame([(i, "shop", "t", s) for i, s in enumerate(statements)],
                                   "log_seq BIGINT, src_db STRING, src_table STRING, ddl STRING")
    spec = TableSpec.of("shop", "t", [(c, "STRING") for c in ("id", "name", "a", "b")], keys=["id"])
    final = fold_events(spec, collect_events(events)).spec
    assert [(c.name, c.spark_type) for c in final.columns] == [
        ("id", "STRING"), ("name", "STRING"), ("z", "STRING"), ("y", "BIGINT"), ("key", "INT"), ("p", "INT"), ("q", "DECIMAL(4,1)")]


def test_replayed_appends_add_nothing(spark):
    spec = TableSpec.of("shop", "t", [("note", "STRING")])
    changes = decode_changes(feed(spark, [(1, envelope("c", after={"note": "a"})), (2, envelope("c", after={"note": "a"}))]),
                             spec)
    once = keyed.append_rows(None, changes, keep_position=True)
    again = keyed.append_rows(once, changes)
    assert sorted(map(tuple, again.select("_seq", "note").collect())) == [(1, "a"), (2, "a")]


def test_keyless_changes_are_written_by_many_tasks_in_repeatable_batches(spark, tmp_path):
    folder = str(tmp_path)

    def writer(table, batch):
        from pyspark import TaskContext
        with open(f"{folder}/{TaskContext.get().partitionId()}-{batch[0]['n']}", "w") as out:
            json.dump([r["n"] for r in batch], out)

    rows = spark.range(400).select(F.lit("visits").alias("table"), F.lit(None).cast("string").alias("pk"),
                                   F.col("id").alias("n")).repartition(16)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    hooks.write_custom(rows, "table", writer, keys=["pk"], batch_size=30)
    first = {p.name: p.read_text() for p in tmp_path.iterdir()}
    hooks.write_custom(rows.repartition(5), "table", writer, keys=["pk"], batch_size=30)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {p.name: p.read_text() for p in tmp_path.iterdir()} == first
    assert sorted(n for text in first.values() for n in json.loads(text)) == list(range(400))
    assert len({name.split("-")[0] for name in first}) > 4


def test_streamed_keys_stay_apart_and_null_keys_are_left_out(spark):
    spec = TableSpec.of("shop", "t", [("a", "STRING"), ("b", "STRING")], keys=["a", "b"])
    rows = feed(spark, [(1, envelope("c", after={"a": "x|y", "b": "z"})), (2, envelope("c", after={"a": "x", "b": "y|z"})),
                        (3, envelope("c", after={"a": None, "b": "z"}))])
    stored = _target_changes(rows, Target("ods.t", spec, [("shop", "t")]))
    assert sorted(r._seq for r in keyed.compact_changes(stored, ["pk"]).collect()) == [1, 2]
