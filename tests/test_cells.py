"""Wide-column cells: fixture cases, byte layouts and merging against a sequential model."""

from __future__ import annotations

import math
import random
import struct
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.functions import cellbytes
from changeflow.functions.rowkey import row_key_text
from changeflow.operators import cells


def test_double_and_int_bytes_match_big_endian_layouts(spark):
    rng = random.Random(7)
    values = [0.0, -0.0, 1.0, -2.5, 3.14, 1e-310, 5e-324, 1.7976931348623157e308, float("inf"), float("-inf"),
              2.0 ** -1022, 123456.789, -1e-5] + [rng.uniform(-1e6, 1e6) for _ in range(200)] + \
             [math.ldexp(rng.random(), rng.randrange(-1070, 1020)) for _ in range(200)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i INT, x DOUBLE")
    got = df.select("i", "x", cellbytes.double_bytes("x").alias("b"), cellbytes.decode_double(cellbytes.double_bytes("x"))
                    .alias("back")).collect()
    for r in got:
        assert bytes(r.b) == struct.pack(">d", values[r.i]), values[r.i]
        assert r.back == values[r.i] or (math.isnan(r.back) and math.isnan(values[r.i]))
    ints = [0, 1, -1, 2 ** 31 - 1, -(2 ** 31), 123456, -98765]
    idf = spark.createDataFrame([(v,) for v in ints], "v INT")
    for r in idf.select("v", cellbytes.int_bytes("v", 4).alias("b"), cellbytes.decode_int(cellbytes.int_bytes("v", 4), 4)
                        .alias("back")).collect():
        assert bytes(r.b) == struct.pack(">i", r.v) and r.back == r.v


def test_nan_and_float_bytes(spark):
    df = spark.createDataFrame([(float("nan"), 1.5)], "x DOUBLE, f FLOAT")
    r = df.select(cellbytes.double_bytes("x").alias("d"), cellbytes.float_bytes("f").alias("f")).first()
    assert bytes(r.d) == bytes.fromhex("7ff8000000000000")
    assert bytes(r.f) == struct.pack(">f", 1.5)


def _java_bigint_bytes(v: int) -> bytes:
    n = (v.bit_length() + 8) // 8 if v >= 0 else ((-v - 1).bit_length() + 8) // 8
    return v.to_bytes(max(n, 1), "big", signed=True)


def test_decimal_bytes_are_scale_then_minimal_twos_complement(spark):
    vals = [Decimal("0.000"), Decimal("1.500"), Decimal("-1.500"), Decimal("9999999.999"), Decimal("-0.001"),
            Decimal("0.127"), Decimal("0.128"), Decimal("-0.128"), Decimal("-0.129")]
    df = spark.createDataFrame([(v,) for v in vals], "w DECIMAL(10,3)")
    for r, v in zip(df.select(cellbytes.decimal_bytes("w", 3).alias("b")).collect(), vals):
        unscaled = int(v.scaleb(3))
        assert bytes(r.b) == struct.pack(">i", 3) + _java_bigint_bytes(unscaled), v


def test_bytes_of_decimals_beyond_a_bigint(spark):
    vals = [Decimal(n).scaleb(-10) * sign for sign in (1, -1) for n in (2 ** 63 - 1, 2 ** 63, 2 ** 64, 2 ** 71, 10 ** 27)]
    df = spark.createDataFrame([(v,) for v in [*vals, None]], "w DECIMAL(38,10)")
    got = [r.b for r in df.select(cellbytes.encode_value("w", T.DecimalType(38, 10)).alias("b")).collect()]
    assert [bytes(b) for b in got[:-1]] == [struct.pack(">i", 10) + _java_bigint_bytes(int(v.scaleb(10))) for v in vals]
    assert got[-1] is None


def test_row_key_keeps_delimiter_of_null_part(spark):
    df = spark.createDataFrame([("d", "m"), ("d", None), (None, "m")], "a STRING, b STRING")
    assert [r.k for r in df.select(row_key_text(["a", "b"]).alias("k")).collect()] == ["d:m", "d:", ":m"]


def test_nested_families_skip_nulls(spark):
    schema = "rowkey STRING, family1 STRUCT<q1: INT>, family2 STRUCT<q2: STRING, q3: INT>, seq BIGINT"
    df = spark.createDataFrame([("1", (1,), ("1", 1), 1), ("2", (None,), ("2", None), 2), ("3", (3,), (None, None), 3),
                                ("4", (4,), ("4", None), 4)], schema)
    got = sorted((r.rowkey, r.family, r.qualifier, r.value)
                 for r in cells.family_cells(df, "rowkey", ["family1", "family2"], as_bytes=False).collect())
    assert got == [("1", "family1", "q1", "1"), ("1", "family2", "q2", "1"), ("1", "family2", "q3", "1"),
                   ("2", "family2", "q2", "2"), ("3", "family1", "q1", "3"), ("4", "family1", "q1", "4"),
                   ("4", "family2", "q2", "4")]


def test_tombstones_only_for_families_with_a_set_field(spark):
    schema = "rowkey STRING, a STRUCT<x: INT, y: INT>, b STRUCT<z: STRING>, seq BIGINT"
    df = spark.createDataFrame([("k", (None, 1), None, 5), ("only_key", None, None, 6)], schema)
    got = sorted((r.rowkey, r.family, r.qualifier) for r in cells.family_tombstones(df, "rowkey", ["a", "b"]).collect())
    assert got == [("k", "a", "x"), ("k", "a", "y")]


def test_flat_rows_ignore_nulls_exclusions_and_timestamps(spark):
    df = spark.createDataFrame([("row1", 1000, 100, "value1", 999, "+I"), ("row2", 2000, None, "value2", 1, "+U")],
                               "rowkey STRING, ts_col BIGINT, col1 INT, col2 STRING, col3 INT, op STRING")
    df = df.withColumn("seq", F.monotonically_increasing_id())
    m = cells.row_mutations(df, ["rowkey"], ["ts_col", "col1", "col2", "col3"], 5, ts_column="ts_col",
                            exclude=["col3"])
    got = sorted((bytes(r.row_key).decode(), bytes(r.qualifier).decode(), r.ts) for r in m.collect())
    assert got == [("row1", "col1", 1000), ("row1", "col2", 1000), ("row2", "col2", 2000)]


def _model(stored, muts):
    """Apply mutations one by one in position order to a dict of versions."""
    table = {(r, q, t): v for r, q, t, v in stored}
    for r, q, t, v, seq, kind in sorted(muts, key=lambda m: m[4]):
        if kind == "P":
            table[(r, q, t)] = v
        elif t is None:
            for key in [k for k in table if k[0] == r and k[1] == q]:
                del table[key]
        else:
            table.pop((r, q, t), None)
    return table


@pytest.mark.parametrize("seed", [11, 12])
def test_merge_cells_equals_sequential_apply(spark, seed):
    rng = random.Random(seed)
    rks, qs = [b"r1", b"r2", b"hot"], [b"a", b"b"]
    stored = {(rng.choice(rks), rng.choice(qs), rng.randrange(5)): bytes([rng.randrange(256)]) for _ in range(10)}
    stored = [(r, q, t, v) for (r, q, t), v in stored.items()]
    muts = []
    for seq in rng.sample(range(1000), 150):
        r, q = rng.choice(rks), rng.choice(qs)
        kind = "D" if rng.random() < 0.3 else "P"
        t = None if kind == "D" and rng.random() < 0.4 else rng.randrange(8)
        muts.append((r, q, t, bytes([rng.randrange(256)]) if kind == "P" else None, seq, kind))
    sdf = spark.createDataFrame([(r, "f", q, t, v) for r, q, t, v in stored], cells_schema())
    mdf = spark.createDataFrame([(r, "f", q, t, v, s, k) for r, q, t, v, s, k in muts], mutation_schema()).repartition(4)
    got = {(bytes(x.row_key), bytes(x.qualifier), x.ts): bytes(x.value) for x in cells.merge_cells(sdf, mdf).collect()}
    assert got == _model(stored, muts)


@pytest.mark.parametrize("seed", [21, 22])
def test_reduced_log_merges_like_the_whole_log(spark, seed):
    """Fold a log in three arrival slices; positions are random, so later slices carry late rows."""
    rng = random.Random(seed)
    rks, qs = [b"r1", b"r2", b"hot"], [b"a", b"b"]
    stored = [(b"r1", b"a", 1, b"s"), (b"hot", b"b", 2, b"t")]
    muts = []
    for seq in rng.sample(range(1000), 180):
        r, q = rng.choice(rks), rng.choice(qs)
        kind = "D" if rng.random() < 0.3 else "P"
        t = None if kind == "D" and rng.random() < 0.4 else rng.randrange(6)
        muts.append((r, q, t, bytes([rng.randrange(256)]) if kind == "P" else None, seq, kind))
    sdf = spark.createDataFrame([(r, "f", q, t, v) for r, q, t, v in stored], cells_schema())

    def frame(part):
        return spark.createDataFrame([(r, "f", q, t, v, s, k) for r, q, t, v, s, k in part], mutation_schema())

    base = cells.reduce_mutations(frame(muts[:60]))
    base = cells.reduce_mutations(base.unionByName(frame(muts[60:120])))
    assert base.count() <= 120
    merged = cells.merge_cells(sdf, base.unionByName(frame(muts[120:])))
    got = {(bytes(x.row_key), bytes(x.qualifier), x.ts): bytes(x.value) for x in merged.collect()}
    assert got == _model(stored, muts)


def cells_schema():
    return T.StructType([T.StructField("row_key", T.BinaryType()), T.StructField("family", T.StringType()),
                         T.StructField("qualifier", T.BinaryType()), T.StructField("ts", T.LongType()),
                         T.StructField("value", T.BinaryType())])


def mutation_schema():
    return T.StructType(cells_schema().fields + [T.StructField("_seq", T.LongType()),
                                                 T.StructField("_kind", T.StringType())])


def test_row_view_decodes_latest_and_ignores_bad_sizes(spark):
    rows = [(b"k", "f", b"reading", 1, struct.pack(">d", 1.5)), (b"k", "f", b"reading", 2, struct.pack(">d", 2.5)),
            (b"k", "f", b"status", 1, b"\x00\x01"), (b"k", "f", b"other", 9, b"x")]
    view = cells.row_view(spark.createDataFrame(rows, cells_schema()),
                          {"reading": T.DoubleType(), "status": T.IntegerType()}).collect()
    assert [(r.row_key, r.reading, r.status) for r in view] == [("k", 2.5, None)]
