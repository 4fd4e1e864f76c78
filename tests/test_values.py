"""Values that conversions, exports, hooks and writers give. All rows are made up for the tests."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from changeflow.functions import json_text
from changeflow.operators import cells, decode, hooks
from changeflow.plans import feed_jobs
from changeflow.sinks.partitioned import write_partitioned
from changeflow.sources.catalog import ColumnSpec, TableSpec
from changeflow.sources.snapshot import snapshot_from_changes
from tests.feedrows import envelope, feed


def test_nested_values_as_text(spark):
    rows = spark.createDataFrame([([[1, 2], [3], None], ["a", None, 'q"'], (1, None)), (None, None, None)],
                                 "n ARRAY<ARRAY<INT>>, t ARRAY<STRING>, s STRUCT<x: INT, y: STRING>").coalesce(1)
    got = rows.select(json_text.array_literal(F.col("n")), json_text.array_literal(F.col("t")),
                      json_text.delimited(F.col("t")), json_text.struct_json(F.col("s"))).collect()
    assert tuple(got[0]) == ("[[1,2],[3],null]", '["a",null,"q\\""]', 'a,,q"', '{"x":1,"y":null}')
    assert tuple(got[1]) == (None, None, None, None)


def test_envelopes_keep_decimals_and_refuse_nulls_in_required_columns(spark):
    rows = spark.createDataFrame([(1, Decimal("1.50"), None)], "id INT, price DECIMAL(5,2), note STRING")
    text = json_text.encode_envelopes(rows, "shop", "t", ["id"], required=["id"]).first().envelope
    assert '"price":1.50' in text
    assert json.loads(text) == {"before": None, "after": {"id": 1, "price": 1.5, "note": None},
                                "source": {"db": "shop", "table": "t"}, "op": "r"}
    with pytest.raises(Exception, match="null in required column note"):
        json_text.encode_envelopes(rows, "shop", "t", ["id"], required=["note"]).collect()


def test_defaults_expressions_and_projection(spark):
    spec = TableSpec.of("shop", "t", [("id", "INT"), ("n", "INT"), ("s", "STRING")], keys=["id"])
    defaults = {"n": "7", "s": "none"}
    spec = spec.with_columns(ColumnSpec(c.name, c.spark_type, default=defaults.get(c.name)) for c in spec.columns)
    changes = decode.decode_changes(feed(spark, [
        (1, envelope("c", after={"id": 1, "s": " A "})), (2, envelope("d", before={"id": 2, "n": 3, "s": " B "}))]), spec)
    filled = decode.fill_defaults(changes, spec).orderBy("id").select("id", "n", "s").collect()
    assert [tuple(r) for r in filled] == [(1, 7, " A "), (2, 3, " B ")]
    assert decode.fill_defaults(changes, spec, ignore_default_value=True).where("id = 1").first().n is None
    trimmed = decode.apply_write_expressions(changes, {"s": F.lower(F.trim("s"))})
    assert {r.id: r.s for r in trimmed.collect()} == {1: "a", 2: " B "}
    stored = decode.project_physical(changes, ["s", "id"], {"id": "BIGINT"})
    assert stored.dtypes == [("s", "string"), ("id", "bigint")]


def test_snapshot_holds_only_snapshot_reads(spark):
    spec = TableSpec.of("shop", "t", [("id", "INT")], keys=["id"])
    changes = decode.decode_changes(feed(spark, [(i, envelope("r" if i < 9 else "c", after={"id": i})) for i in range(12)]), spec)
    snapshot = snapshot_from_changes(changes, "id", 3)
    assert sorted((r.id, r._op, r._seq) for r in snapshot.collect()) == [(i, "r", i) for i in range(9)]


def test_user_functions_and_keys(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "A"), (3, None), (4, None), (5, "b")], "seq BIGINT, k STRING")
    mapped = hooks.map_to_changes(rows, lambda r: {"k": r["k"] * 2} if r["k"] else None, "k STRING, extra INT")
    assert sorted(map(tuple, mapped.collect())) == [("AA", None), ("aa", None), ("bb", None)]
    assert sorted(r.seq for r in hooks.compact_by(rows, F.lower("k"), "seq").collect()) == [2, 3, 4, 5]


def test_cell_versions_by_map_and_null_puts(spark):
    rows = spark.createDataFrame([("r", 10, None, "x", None, 1)], "k STRING, t1 BIGINT, t2 BIGINT, a STRING, b STRING, seq BIGINT")
    version = cells.versions(rows, ["a", "b"], 99, ts_map={"t1": ["a"], "t2": ["b"]})
    got = {bytes(r.qualifier): (r.ts, bytes(r.value))
           for r in cells.put_mutations(rows, ["k"], ["a", "b"], version, ignore_null=False).collect()}
    assert got == {b"a": (10, b"x"), b"b": (99, b"")}
    assert cells.put_mutations(rows, ["k"], ["a", "b"], version).count() == 1


def test_rows_are_written_by_partition(spark, tmp_path):
    rows = spark.range(10).select(F.when(F.col("id") < 9, F.col("id")).alias("id"))
    path = write_partitioned(rows, F.pmod("id", F.lit(4)), f"{tmp_path}/t", sort_by=["id"])
    got = {r.partition: r.ids for r in spark.read.parquet(path).groupBy("partition")
           .agg(F.sort_array(F.collect_list("id")).alias("ids")).collect()}
    assert got == {-1: [], 0: [0, 4, 8], 1: [1, 5], 2: [2, 6], 3: [3, 7]}


def test_every_declared_target_is_listed(spark, tmp_path):
    feed(spark, [(1, envelope("c", after={"id": 1})), (2, envelope("c", after={"id": 2}, table="other"), 2, "shop", "other")]
         ).write.parquet(f"{tmp_path}/change_log.parquet")
    got = feed_jobs.split_feed(spark, str(tmp_path), targets=(("shop", "t"), ("shop", "silent")))
    assert {r.target: r.changes for r in got.collect()} == {"shop.t": 1, "shop.silent": 0}
