"""Wide-column jobs: device metrics into family ``f`` cells, nested profiles, dynamic attributes.

Device rows are keyed by ``(device_id, metric)``; their data columns are reading (DOUBLE),
unit and firmware (STRING) and status (INT), with event-time columns ts_col, ts_col1 and
ts_col2. Profile rows carry one struct column per family. Attribute rows name their own
qualifier.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.functions.rowkey import row_key_text
from changeflow.operators import cells
from changeflow.operators.decode import normalize_row_kinds
from changeflow.plans import shop, sync
from changeflow.session import run_folder
from changeflow.sinks.tables import publish, read_current, table_folder, write_quarantine
from changeflow.sources import feed as feeds

DEVICE_KEYS = ("device_id", "metric")
DEVICE_COLUMNS = ("reading", "unit", "status", "firmware")
DEVICE_TYPES = {"reading": T.DoubleType(), "unit": T.StringType(), "status": T.IntegerType(),
                "firmware": T.StringType()}
FAMILY = "f"
WRITE_TIME = 1710547200000  # 2024-03-16 00:00:00 UTC: write time for cells without an event time
PROFILE_FAMILIES = ("basic", "prefs", "stats")


def devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/device_metrics.parquet")


def stored_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/cell_store.parquet")


def profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/profile_changes.parquet")


def attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/attr_changes.parquet")


# ---- flat device rows --------------------------------------------------------------------

def device_row_keys(spark, data_dir) -> DataFrame:
    """The composite row key of every device row (null parts dropped, delimiters kept)."""
    return devices(spark, data_dir).select("seq", row_key_text(DEVICE_KEYS).alias("row_key"))


def device_cells(spark, data_dir) -> DataFrame:
    """Puts of device rows: one cell per non-null data column, versions not applied."""
    rows = devices(spark, data_dir).filter(F.col("op").isin(*cells.PUT_KINDS))
    v = {c: F.lit(None).cast("bigint") for c in DEVICE_COLUMNS}
    puts = cells.put_mutations(rows, DEVICE_KEYS, DEVICE_COLUMNS, v, FAMILY)
    return puts.select(F.decode("row_key", "UTF-8").alias("row_key"), F.decode("qualifier", "UTF-8").alias("qualifier"),
                       "value", "_seq")


def _device_versions(spark, data_dir, ts_column, ts_map) -> DataFrame:
    rows = devices(spark, data_dir)
    v = cells.versions(rows, DEVICE_COLUMNS, WRITE_TIME, ts_column, ts_map)
    puts = cells.put_mutations(rows.filter(F.col("op").isin(*cells.PUT_KINDS)), DEVICE_KEYS, DEVICE_COLUMNS, v, FAMILY)
    return puts.select(F.col("_seq").alias("seq"), F.decode("qualifier", "UTF-8").alias("qualifier"),
                       F.col("ts").alias("version"))


def versions_by_column(spark, data_dir) -> DataFrame:
    """Cell versions from ts_col, falling back to the mapped column, then write time."""
    return _device_versions(spark, data_dir, "ts_col", {"ts_col1": ["reading", "unit"],
                                                         "ts_col2": ["status", "firmware"]})


def versions_by_map(spark, data_dir) -> DataFrame:
    """Cell versions from each column's mapped timestamp; firmware is unmapped."""
    return _device_versions(spark, data_dir, None, {"ts_col1": ["reading", "unit"], "ts_col2": ["status"]})


def device_mutations(spark, data_dir, rows: DataFrame | None = None, **options) -> DataFrame:
    """Mutations of device rows with versions from ts_col (or write time)."""
    rows = devices(spark, data_dir) if rows is None else rows
    return cells.row_mutations(rows, DEVICE_KEYS, DEVICE_COLUMNS, WRITE_TIME, FAMILY, ts_column="ts_col", **options)


def _output(c: DataFrame) -> DataFrame:
    return c.select(*cells.CELL_COLUMNS)


def flat_cells_applied(spark, data_dir, job: str = "write_flat_cells") -> DataFrame:
    """The stored cells after applying every device row in seq order; the merged table is published."""
    merged = cells.merge_cells(stored_cells(spark, data_dir), device_mutations(spark, data_dir))
    path = table_folder(spark, job, "device_cells")
    publish(merged.repartitionByRange("row_key", "qualifier"), path)
    return _output(read_current(spark, path))


def cells_excluding_firmware(spark, data_dir) -> DataFrame:
    """As the flat apply, but puts never write firmware; deletes still remove it."""
    m = device_mutations(spark, data_dir, exclude=["firmware"])
    return _output(cells.merge_cells(stored_cells(spark, data_dir), m))


def cells_with_null_puts(spark, data_dir) -> DataFrame:
    """As the flat apply with null skipping off: a null writes an empty cell at its version."""
    m = device_mutations(spark, data_dir, ignore_null=False)
    return _output(cells.merge_cells(stored_cells(spark, data_dir), m))


def cells_after_deletes(spark, data_dir) -> DataFrame:
    """Stored cells after the device delete rows only."""
    rows = devices(spark, data_dir).filter(F.col("op").isin(*cells.DELETE_KINDS))
    return _output(cells.merge_cells(stored_cells(spark, data_dir), device_mutations(spark, data_dir, rows)))


def current_device_rows(spark, data_dir) -> DataFrame:
    """Latest-only row view of the merged device cells, values decoded."""
    merged = cells.merge_cells(stored_cells(spark, data_dir), device_mutations(spark, data_dir))
    return cells.row_view(merged, DEVICE_TYPES, FAMILY)


def cells_as_of(spark, data_dir, as_of: int = 1707955200000) -> DataFrame:
    """Each stored cell's newest version at or before ``as_of``."""
    latest = cells.latest_cells(stored_cells(spark, data_dir), as_of)
    return latest.select(F.decode("row_key", "UTF-8").alias("row_key"), "family",
                         F.decode("qualifier", "UTF-8").alias("qualifier"), "ts", "value")


def partial_updates(spark, data_dir) -> DataFrame:
    """Current value per (row key, qualifier) when nulls leave stored values alone; -D clears all."""
    rows = devices(spark, data_dir)
    v = {c: F.lit(None).cast("bigint") for c in DEVICE_COLUMNS}
    puts = cells.put_mutations(rows.filter(F.col("op").isin(*cells.PUT_KINDS)), DEVICE_KEYS, DEVICE_COLUMNS, v, FAMILY)
    clears = cells.delete_mutations(rows.filter(F.col("op").isin(*cells.DELETE_KINDS)), DEVICE_KEYS,
                                    DEVICE_COLUMNS, None, FAMILY)
    last = cells.last_per_cell(puts.unionByName(clears), ["row_key", "qualifier"])
    return last.select(F.decode("row_key", "UTF-8").alias("row_key"), F.decode("qualifier", "UTF-8").alias("qualifier"),
                       "value")


# ---- nested profile rows -----------------------------------------------------------------

def profile_cells_text(spark, data_dir) -> DataFrame:
    """One text cell per non-null field of each family of the put rows."""
    rows = profiles(spark, data_dir).filter(F.col("op").isin(*cells.PUT_KINDS))
    return cells.family_cells(rows, "rowkey", PROFILE_FAMILIES, as_bytes=False).select(
        "rowkey", "family", "qualifier", "value", "_seq")


def profile_tombstones(spark, data_dir) -> DataFrame:
    """Tombstones of the delete rows: every declared qualifier of each family with a non-null field."""
    rows = profiles(spark, data_dir).filter(F.col("op").isin(*cells.DELETE_KINDS))
    return cells.family_tombstones(rows, "rowkey", PROFILE_FAMILIES).select("rowkey", "family", "qualifier", "_seq")


def profile_cells_current(spark, data_dir) -> DataFrame:
    """Current nested cells per (row key, family, qualifier) after all profile changes in seq order."""
    rows = profiles(spark, data_dir)
    puts = cells.family_cells(rows.filter(F.col("op").isin(*cells.PUT_KINDS)), "rowkey", PROFILE_FAMILIES)
    dels = cells.family_tombstones(rows.filter(F.col("op").isin(*cells.DELETE_KINDS)), "rowkey", PROFILE_FAMILIES)
    events = (puts.withColumn("_kind", F.lit(cells.PUT))
              .unionByName(dels.withColumn("_kind", F.lit(cells.DEL)).withColumn("value", F.lit(None).cast("binary"))))
    last = cells.last_per_cell(events, ["rowkey", "family", "qualifier"])
    return last.select(F.col("rowkey").alias("row_key"), "family", "qualifier", "value")


def profiles_as_json(spark, data_dir) -> DataFrame:
    """Each family struct as compact JSON text with explicit nulls."""
    from changeflow.functions.json_text import struct_json
    rows = profiles(spark, data_dir)
    return rows.select("seq", *[struct_json(F.col(f)).alias(f"{f}_json") for f in PROFILE_FAMILIES])


def profile_row_kinds(spark, data_dir) -> DataFrame:
    """Profile row kinds as changes for a whole-row target; update-before is a delete."""
    rows = normalize_row_kinds(profiles(spark, data_dir), ["rowkey"], kind="op", seq="seq", update_before="delete")
    return rows.select("rowkey", "_op", "_seq")


# ---- dynamic attribute rows --------------------------------------------------------------

def _attribute_events(spark, data_dir, job: str) -> DataFrame:
    rows = attributes(spark, data_dir)
    rejected = rows.filter(F.col("column_key").isNull()).withColumn("reason", F.lit("null_qualifier"))
    write_quarantine(spark, rejected, job)
    ok = rows.filter(F.col("column_key").isNotNull())
    puts = ok.filter(F.col("op").isin(*cells.PUT_KINDS) & F.col("column_value").isNotNull()).select(
        "rowkey", F.col("column_key").alias("qualifier"), F.col("column_value").alias("value"),
        F.col("seq").alias("_seq"), F.lit(cells.PUT).alias("_kind"))
    dels = ok.filter(F.col("op").isin(*cells.DELETE_KINDS)).select(
        "rowkey", F.col("column_key").alias("qualifier"), F.lit(None).cast("string").alias("value"),
        F.col("seq").alias("_seq"), F.lit(cells.DEL).alias("_kind"))
    return puts.unionByName(dels)


def dynamic_cells_current(spark, data_dir, job: str = "write_dynamic_cells") -> DataFrame:
    """Current value of every (row key, qualifier) of the dynamic-column rows."""
    return cells.last_per_cell(_attribute_events(spark, data_dir, job), ["rowkey", "qualifier"])


def dynamic_rows(spark, data_dir) -> DataFrame:
    """Row view of the dynamic cells: one map from qualifier to value per row key."""
    current = dynamic_cells_current(spark, data_dir, "dynamic_to_cells")
    return current.groupBy("rowkey").agg(
        F.map_from_entries(F.collect_list(F.struct("qualifier", "value"))).alias("attrs"))


def attributes_compacted_by(spark, data_dir) -> DataFrame:
    """Attribute changes compacted on the key rowkey + '/' + lower(column_key); null keys pass through."""
    from changeflow.operators.hooks import compact_by
    rows = attributes(spark, data_dir)
    key = F.when(F.col("column_key").isNotNull(), F.concat(F.col("rowkey"), F.lit("/"), F.lower("column_key")))
    return compact_by(rows, key, "seq").select("seq", "rowkey", "column_key", "op")


def shipment_cells_hex(spark, data_dir, job: str = "export_binary_cells") -> DataFrame:
    """Shipments as byte-encoded cells of family f, written sorted by row key."""
    ship = spark.read.parquet(f"{data_dir}/shipments.parquet")
    data_cols = [c for c in ship.columns if c not in ("shipment_id", "labels")]
    v = {c: F.lit(None).cast("bigint") for c in data_cols}
    puts = cells.put_mutations(ship.withColumn("_seq0", F.lit(0)), ["shipment_id"], data_cols, v, FAMILY, seq="_seq0",
                               row_key=cells_row_key_long("shipment_id"))
    out = puts.select("row_key", "qualifier", "value").repartitionByRange("row_key").sortWithinPartitions("row_key")
    path = run_folder(spark, job)
    out.write.parquet(path)
    return spark.read.parquet(path).select(F.hex("row_key").alias("row_key_hex"),
                                           F.decode("qualifier", "UTF-8").alias("qualifier"),
                                           F.hex("value").alias("value_hex"))


def cells_row_key_long(col: str):
    from changeflow.functions.cellbytes import int_bytes
    return int_bytes(F.col(col), 8)


def shop_cell_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products, stock and customers after the feed, each written as a table of typed cells; all cells as hex."""
    folder, out = run_folder(spark, "shop_cells"), []
    for spec in (shop.PRODUCTS, shop.INVENTORY, shop.CUSTOMERS):
        rows = sync.after_schema_changes(feeds.for_table(shop.change_log(spark, data_dir), spec.db, spec.table), spec)
        path = f"{folder}/{spec.table}"
        cells.rows_to_typed_cells(rows, spec.keys).write.parquet(path)
        out.append(spark.read.parquet(path).select(F.lit(spec.table).alias("source_table"), F.hex("row_key").alias("row_key_hex"),
                                                   "qualifier", F.hex("value").alias("value_hex")))
    return reduce(DataFrame.unionByName, out)
