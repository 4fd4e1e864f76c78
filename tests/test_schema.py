"""Type mapping, schema-change events and sync planning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from changeflow.functions.mysql_types import spark_type
from changeflow.operators.schema_changes import collect_events, fold_events, parse_ddl, schema_versions
from changeflow.operators import keyed
from changeflow.operators.decode import decode_history
from changeflow.plans import sync
from changeflow.sources.catalog import TableSpec

from tests.feedrows import envelope, feed

TYPES = {
    "bit(1)": "BOOLEAN", "bit": "BOOLEAN", "bool": "BOOLEAN", "boolean": "BOOLEAN", "bit(8)": "BINARY",
    "tinyint": "TINYINT", "tinyint(1)": "TINYINT", "smallint": "SMALLINT", "mediumint": "INT", "int(11)": "INT",
    "integer": "INT", "bigint(20)": "BIGINT", "tinyint unsigned": "SMALLINT", "smallint unsigned": "INT",
    "mediumint unsigned": "INT", "int unsigned": "BIGINT", "int(10) zerofill": "BIGINT",
    "bigint unsigned": "DECIMAL(20,0)", "serial": "DECIMAL(20,0)", "float": "FLOAT", "real": "FLOAT",
    "double": "DOUBLE", "double precision": "DOUBLE", "decimal(12,2)": "DECIMAL(12,2)",
    "decimal(12,2) unsigned": "DECIMAL(12,2)", "decimal(65,4)": "STRING", "numeric(5)": "DECIMAL(5,0)",
    "char(8)": "STRING", "varchar(255)": "STRING", "mediumtext": "STRING", "enum('a','b')": "STRING",
    "set('x','y')": "STRING", "json": "STRING", "binary(16)": "BINARY", "varbinary(8)": "BINARY",
    "longblob": "BINARY", "date": "DATE", "time(3)": "STRING", "datetime(3)": "TIMESTAMP_NTZ",
    "timestamp(0)": "TIMESTAMP", "year": "SMALLINT", "geometry": None, "point": None,
}


def test_mysql_types_map_to_target_types(spark):
    df = spark.createDataFrame([(t,) for t in TYPES], "t STRING")
    got = {r.t: r.s for r in df.select("t", spark_type(F.col("t")).alias("s")).collect()}
    assert got == TYPES


def test_ddl_events_fold_into_final_columns(spark):
    events = spark.createDataFrame([
        (1, "shop", "t", "ALTER TABLE t ADD COLUMN phone VARCHAR(32) NULL"),
        (2, "shop", "t", "ALTER TABLE `t` DROP COLUMN `legacy`"),
        (3, "shop", "t", "TRUNCATE TABLE t"),
        (4, "shop", "t", "ALTER TABLE t RENAME COLUMN name TO title"),
    ], "log_seq BIGINT, src_db STRING, src_table STRING, ddl STRING")
    kinds = [r.kind for r in parse_ddl(events).orderBy("log_seq").collect()]
    assert kinds == ["add_column", "drop_column", "truncate", "rename_column"]
    spec = TableSpec.of("shop", "t", [("id", "INT"), ("name", "STRING"), ("legacy", "STRING")], keys=["id"])
    fold = fold_events(spec, collect_events(events))
    assert fold.spec.names == ["id", "title", "phone"]
    assert fold.reset_seq == 3 and [since for since, _ in fold.columns[2].forms] == [1]


def test_incompatible_tables_fail_unless_ignored(spark, sf):
    catalog = spark.read.parquet(f"{sf}/source_columns.parquet")
    strict = sync.SyncSpec(database="crm")
    with pytest.raises(ValueError):
        sync.plan_targets(catalog, strict)
    targets, skipped = sync.plan_targets(catalog, sync.SHOP_SYNC)
    assert "crm.store_locations" in skipped and "ods.store_locations" not in targets
    assert len(targets["ods.orders"].sources) == 32 and targets["ods.orders"].spec.db == "shop_0"


def test_create_only_creates_empty_targets_with_metadata(spark, sf):
    feed = spark.read.parquet(f"{sf}/change_log.parquet")
    catalog = spark.read.parquet(f"{sf}/source_columns.parquet")
    only = sync.SyncSpec(database="shop", include="customers", create_only=True)
    rows = {r.target_table: (r.live_rows, r.n_columns) for r in sync.sync_database(spark, feed, catalog, only,
                                                                                  "create_only").collect()}
    assert rows == {"shop.customers": (0, 7)}  # the columns that the catalogue names


DDL_SCHEMA = "log_seq BIGINT, src_db STRING, src_table STRING, ddl STRING"


def test_columns_of_every_stretch_of_the_log(spark):
    catalog = spark.createDataFrame(
        [("shop", "t", "id", 1, "int(11)"), ("shop", "t", "Name", 2, "varchar(9)"), ("shop", "t", "Name", 2, "varchar(9)"),
         ("shop", "u", "b", 1, "int"), ("shop", "u", "a", 1, "int")],
        "table_schema STRING, table_name STRING, column_name STRING, ordinal_position INT, column_type STRING")
    events = spark.createDataFrame([(i, "shop", table, ddl) for i, table, ddl in [
        (10, "t", "ALTER TABLE `shop`.`t` ADD COLUMN kind ENUM('A NULL', 'b,C') NOT NULL DEFAULT 'b,C' COMMENT 'x first' FIRST,\n add n Decimal(10,2) UNSIGNED AFTER ID"),
        (20, "t", "alter table t rename column NAME to title, ADD INDEX i (title)"),
        (30, "t", "ALTER TABLE t ADD UNIQUE KEY k (n)"), (35, "t", "TRUNCATE TABLE t"),
        (40, "t", "ALTER TABLE t MODIFY n BIGINT NULL FIRST, CHANGE title Label TEXT AFTER n, DROP COLUMN `Kind`"),
        (50, "t", "DROP TABLE t"),
        (60, "t", "CREATE TABLE t (id INT NOT NULL AUTO_INCREMENT, at DATETIME(3) DEFAULT CURRENT_TIMESTAMP, PRIMARY KEY (id)) ENGINE=InnoDB"),
        (70, "t", "CREATE TABLE IF NOT EXISTS t (other INT)"),
        (10, "new", "CREATE TABLE new (a INT)"),
    ]], DDL_SCHEMA)
    got = {}
    for r in schema_versions(catalog, events).orderBy("src_table", "valid_from", "position").collect():
        got.setdefault((r.src_table, r.valid_from), []).append(f"{r.column_name} {r.column_type}")
    kind = "kind enum('A NULL', 'b,C')"
    assert got == {
        ("t", 0): ["id int(11)", "Name varchar(9)"],
        ("t", 10): [kind, "id int(11)", "n decimal(10,2) unsigned", "Name varchar(9)"],
        ("t", 20): [kind, "id int(11)", "n decimal(10,2) unsigned", "title varchar(9)"],
        ("t", 40): ["n bigint", "Label text", "id int(11)"],
        ("t", 60): ["id int", "at datetime(3)"],
        ("u", 0): ["a int", "b int"], ("new", 10): ["a int"],
    }


def test_values_are_kept_through_renames_and_defaults_fill_older_rows(spark):
    spec = TableSpec.of("shop", "t", [("id", "INT"), ("name", "STRING"), ("note", "STRING")], keys=["id"])
    events = spark.createDataFrame([(i, "shop", "t", ddl) for i, ddl in [
        (10, "ALTER TABLE t RENAME COLUMN name TO title"),
        (20, "ALTER TABLE t ADD COLUMN n INT NOT NULL DEFAULT 7, ADD COLUMN z BIGINT NOT NULL, ADD COLUMN d DATE"),
        (30, "ALTER TABLE t DROP COLUMN note"), (40, "ALTER TABLE t ADD COLUMN note VARCHAR(9) DEFAULT 'it''s'"),
        (50, "ALTER TABLE t CHANGE n amount DECIMAL(6,2), RENAME COLUMN id TO key_id"),
    ]], DDL_SCHEMA)
    rows = feed(spark, [
        (1, envelope("c", after={"id": 1, "name": "a", "note": "old"})),
        (11, envelope("c", after={"id": 2, "title": "b", "note": "old", "name": "gone"})),
        (21, envelope("c", after={"id": 3, "title": None, "note": "old", "n": 5, "z": 1, "d": 3})),
        (41, envelope("c", after={"id": 4, "title": "d", "note": None, "n": None, "z": 1})),
        (51, envelope("u", before={"key_id": 5, "title": "x"}, after={"key_id": 4, "title": "e", "note": "new", "amount": 1.25, "z": 2})),
    ])
    fold = fold_events(spec, collect_events(events))
    got = keyed.live_rows(keyed.compact_changes(decode_history(rows, fold), fold.spec.keys))
    assert got.columns == ["key_id", "title", "amount", "z", "d", "note"]
    assert [tuple(map(str, r)) for r in got.orderBy("key_id").collect()] == [
        ("1", "a", "7.00", "0", "None", "it's"), ("2", "b", "7.00", "0", "None", "it's"),
        ("3", "None", "5.00", "1", "1970-01-04", "it's"), ("4", "e", "1.25", "2", "None", "new")]
