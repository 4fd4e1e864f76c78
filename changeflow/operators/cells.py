"""Wide-column cells: rows to versioned cells, and merging puts and deletes into a cell table.

A cell is ``(row_key, family, qualifier, ts, value)``; ``(row_key, family, qualifier, ts)`` is
its identity and the highest ``ts`` is the current version. Row keys and qualifiers are
bytes (UTF-8 of the text).

Changes become *mutations*: the cell columns plus ``_seq`` (arrival position) and ``_kind``:

- ``P`` puts a value at a version; a later put at the same version overwrites it;
- ``D`` with a ``ts`` removes that version; ``D`` with a null ``ts`` removes every version
  written before it.

``merge_cells`` computes the table after all mutations as set operations: the latest put
per version, kept unless a later delete names that version or all versions. The outcome
depends on positions only, never on arrival order or on how mutations are split into
batches, so a stream that appends mutations and merges on read gives the batch result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.functions import cellbytes
from changeflow.functions.rowkey import row_key_bytes, typed_row_key
from changeflow.functions.temporal import EPOCH_NTZ, ntz_to_epoch_millis

PUT, DEL = "P", "D"
PUT_KINDS = ("+I", "+U")
DELETE_KINDS = ("-D",)
BEFORE_UPDATE = "-U"
STORED_SEQ = -(2 ** 63)  # position of stored cells: before every mutation
CELL_COLUMNS = ["row_key", "family", "qualifier", "ts", "value"]
MUTATION_COLUMNS = CELL_COLUMNS + ["_seq", "_kind"]


def _version_millis(col: Column, dtype: T.DataType, in_millis: bool) -> Column:
    """A version column as epoch milliseconds; seconds are scaled for integer columns only."""
    if isinstance(dtype, T.TimestampNTZType):
        return ntz_to_epoch_millis(col)
    if isinstance(dtype, T.TimestampType):
        return F.unix_millis(col)
    if isinstance(dtype, T.DateType):
        return F.unix_date(col).cast("bigint") * F.lit(86_400_000)
    if isinstance(dtype, T.DayTimeIntervalType):
        return ntz_to_epoch_millis(F.expr(EPOCH_NTZ) + col)
    c = col.cast("bigint")
    return c if in_millis else c * F.lit(1000)


def versions(df: DataFrame, columns: Sequence[str], write_time: int, ts_column: str | None = None,
             ts_map: Mapping[str, Sequence[str]] | None = None, in_millis: bool = True) -> dict[str, Column]:
    """The version expression of each data column.

    The row's ``ts_column`` versions all its cells; where it is null, a column mapped in
    ``ts_map`` (timestamp column -> data columns) takes its own timestamp; otherwise, and for
    null timestamps, the write time. A map that names an unknown column is an error.
    """
    ts_map = ts_map or {}
    schema = {f.name: f.dataType for f in df.schema.fields}
    mapped: dict[str, str] = {}
    for ts_col, cols in ts_map.items():
        if ts_col not in schema:
            raise ValueError(f"timestamp map names unknown column {ts_col!r}")
        for c in cols:
            if c not in schema:
                raise ValueError(f"timestamp map names unknown column {c!r}")
            mapped[c] = ts_col
    out = {}
    for c in columns:
        parts = []
        if ts_column is not None:
            parts.append(_version_millis(F.col(ts_column), schema[ts_column], in_millis))
        if c in mapped:
            parts.append(_version_millis(F.col(mapped[c]), schema[mapped[c]], in_millis))
        parts.append(F.lit(write_time).cast("bigint"))
        out[c] = F.coalesce(*parts)
    return out


def put_mutations(rows: DataFrame, keys: Sequence[str], columns: Sequence[str], version: Mapping[str, Column],
                  family: str = "f", seq: str = "seq", ignore_null: bool = True, delimiter: str = ":",
                  row_key: Column | None = None) -> DataFrame:
    """One put per data column of each row; a null value puts nothing, or an empty value when
    ``ignore_null`` is off (it then hides older versions)."""
    schema = {f.name: f.dataType for f in rows.schema.fields}
    rk = row_key if row_key is not None else row_key_bytes(keys, delimiter)
    cells = []
    for c in columns:
        value = cellbytes.encode_value(F.col(c), schema[c])
        if not ignore_null:
            value = F.coalesce(value, F.lit(b"").cast("binary"))
        cells.append(F.struct(F.encode(F.lit(c), "UTF-8").alias("qualifier"), version[c].alias("ts"),
                              value.alias("value")))
    exploded = rows.select(rk.alias("row_key"), F.col(seq).cast("bigint").alias("_seq"),
                           F.inline(F.array(*cells)))
    if ignore_null:
        exploded = exploded.filter(F.col("value").isNotNull())
    return exploded.select("row_key", F.lit(family).alias("family"), "qualifier", "ts", "value", "_seq",
                           F.lit(PUT).alias("_kind"))


def delete_mutations(rows: DataFrame, keys: Sequence[str], columns: Sequence[str], version: Column | None,
                     family: str = "f", seq: str = "seq", delimiter: str = ":",
                     row_key: Column | None = None) -> DataFrame:
    """One delete per declared column of each row: of version ``version``, or of all versions
    when it is null or absent. Never a whole-row delete."""
    rk = row_key if row_key is not None else row_key_bytes(keys, delimiter)
    ts = version if version is not None else F.lit(None).cast("bigint")
    quals = F.array(*[F.encode(F.lit(c), "UTF-8") for c in columns])
    return rows.select(rk.alias("row_key"), F.lit(family).alias("family"), F.explode(quals).alias("qualifier"),
                       ts.cast("bigint").alias("ts"), F.lit(None).cast("binary").alias("value"),
                       F.col(seq).cast("bigint").alias("_seq"), F.lit(DEL).alias("_kind"))


def row_mutations(rows: DataFrame, keys: Sequence[str], columns: Sequence[str], write_time: int,
                  family: str = "f", kind: str = "op", seq: str = "seq", ts_column: str | None = None,
                  ts_map: Mapping[str, Sequence[str]] | None = None, in_millis: bool = True,
                  ignore_null: bool = True, ignore_delete: bool = False, exclude: Sequence[str] = (),
                  write_pk: bool = False, delimiter: str = ":") -> DataFrame:
    """Mutations of flat rows with row kinds.

    ``+I``/``+U`` put every data column except ``exclude``; ``-U`` is dropped (it would erase
    columns the update does not carry); ``-D`` deletes every declared column, excluded ones
    included, at the row's ``ts_column`` version or, without one, all versions. Timestamp
    columns are never written as cells. With ``write_pk`` the key columns are cells too.
    """
    if not keys:
        raise ValueError("a wide-column table needs a key")
    ts_cols = {ts_column} if ts_column else set()
    for t in (ts_map or {}):
        ts_cols.add(t)
    declared = [c for c in columns if c not in ts_cols]
    if write_pk:
        declared = [*keys, *[c for c in declared if c not in keys]]
    put_cols = [c for c in declared if c not in set(exclude)]
    v = versions(rows, declared, write_time, ts_column, ts_map, in_millis)
    puts = put_mutations(rows.filter(F.col(kind).isin(*PUT_KINDS)), keys, put_cols, v, family, seq, ignore_null,
                         delimiter)
    if ignore_delete:
        return puts
    del_version = None
    if ts_column:
        schema = {f.name: f.dataType for f in rows.schema.fields}
        del_version = _version_millis(F.col(ts_column), schema[ts_column], in_millis)
    deletes = delete_mutations(rows.filter(F.col(kind).isin(*DELETE_KINDS)), keys, declared, del_version, family,
                               seq, delimiter)
    return puts.unionByName(deletes)


def stored_as_mutations(cells: DataFrame) -> DataFrame:
    """Stored cells as puts that precede every mutation."""
    return cells.select(*CELL_COLUMNS, F.lit(str(STORED_SEQ)).cast("bigint").alias("_seq"), F.lit(PUT).alias("_kind"))


def reduce_mutations(mutations: DataFrame) -> DataFrame:
    """The fewest mutations with the same effect on any cell table, now and after later ones.

    ``merge_cells`` only looks at the last put and the last exact delete of each cell
    version (row key, family, qualifier, ts), and at the last delete-all of each cell, each
    by ``_seq``. Keeping just those rows is associative: reducing a log, appending more
    mutations (late ones with smaller positions included) and merging gives the same cells
    as merging the whole log. A stream uses it to fold old micro-batches into one base, so a
    read merges the base and the recent batches instead of every batch ever written.
    """
    ident = ["row_key", "family", "qualifier", "ts"]
    puts = (mutations.filter(F.col("_kind") == PUT).groupBy(*ident)
            .agg(F.max_by("value", "_seq").alias("value"), F.max("_seq").alias("_seq"))
            .withColumn("_kind", F.lit(PUT)))
    dels = mutations.filter(F.col("_kind") == DEL)
    exact = (dels.filter(F.col("ts").isNotNull()).groupBy(*ident).agg(F.max("_seq").alias("_seq"))
             .select(*ident, F.lit(None).cast("binary").alias("value"), "_seq", F.lit(DEL).alias("_kind")))
    every = (dels.filter(F.col("ts").isNull()).groupBy("row_key", "family", "qualifier")
             .agg(F.max("_seq").alias("_seq"))
             .select("row_key", "family", "qualifier", F.lit(None).cast("bigint").alias("ts"),
                     F.lit(None).cast("binary").alias("value"), "_seq", F.lit(DEL).alias("_kind")))
    return puts.select(*MUTATION_COLUMNS).unionByName(exact).unionByName(every)


def merge_cells(stored: DataFrame | None, mutations: DataFrame) -> DataFrame:
    """The cell table after applying mutations (in ``_seq`` order) to the stored cells."""
    allm = mutations if stored is None else stored_as_mutations(stored).unionByName(mutations)
    ident = ["row_key", "family", "qualifier", "ts"]
    puts = (allm.filter(F.col("_kind") == PUT)
            .groupBy(*ident)
            .agg(F.max_by("value", "_seq").alias("value"), F.max("_seq").alias("_put_seq")))
    dels = allm.filter(F.col("_kind") == DEL)
    exact = (dels.filter(F.col("ts").isNotNull()).groupBy(*ident)
             .agg(F.max("_seq").alias("_del_seq")))
    every = (dels.filter(F.col("ts").isNull()).groupBy("row_key", "family", "qualifier")
             .agg(F.max("_seq").alias("_del_all_seq")))
    joined = (puts.join(exact, ident, "left")
              .join(every, ["row_key", "family", "qualifier"], "left"))
    live = ((F.col("_del_seq").isNull() | (F.col("_put_seq") > F.col("_del_seq")))
            & (F.col("_del_all_seq").isNull() | (F.col("_put_seq") > F.col("_del_all_seq"))))
    return joined.filter(live).select(*CELL_COLUMNS)


def latest_cells(cells: DataFrame, as_of: int | None = None) -> DataFrame:
    """The current version of each cell (highest ts), or the newest at or before ``as_of``."""
    c = cells if as_of is None else cells.filter(F.col("ts") <= F.lit(as_of))
    return (c.groupBy("row_key", "family", "qualifier")
            .agg(F.max_by(F.struct("ts", "value"), "ts").alias("_c"))
            .select("row_key", "family", "qualifier", F.col("_c.ts").alias("ts"), F.col("_c.value").alias("value")))


def row_view(cells: DataFrame, columns: Mapping[str, T.DataType], family: str = "f") -> DataFrame:
    """One row per row key with at least one current listed cell; values decoded by type.

    Built with one aggregation per row key: for each listed qualifier, the value at its
    highest version. Qualifiers that are not listed are ignored.
    """
    f = cells.filter(F.col("family") == family)
    names = list(columns)
    f = f.filter(F.decode("qualifier", "UTF-8").isin(*names))
    aggs = []
    for name in names:
        is_q = F.decode(F.col("qualifier"), "UTF-8") == name
        aggs.append(F.max_by(F.when(is_q, F.col("value")), F.when(is_q, F.col("ts"))).alias(name))
    wide = f.groupBy("row_key").agg(*aggs)
    return wide.select(F.decode("row_key", "UTF-8").alias("row_key"),
                       *[decode_value(F.col(n), columns[n]).alias(n) for n in names])


def decode_value(value: Column, dtype: T.DataType) -> Column:
    """Cell bytes back to a value; an empty or wrongly sized value reads as null."""
    if isinstance(dtype, T.DoubleType):
        return cellbytes.decode_double(value)
    if isinstance(dtype, T.FloatType):
        return cellbytes.decode_float(value)
    if isinstance(dtype, T.IntegerType):
        return cellbytes.decode_int(value, 4).cast("int")
    if isinstance(dtype, T.LongType):
        return cellbytes.decode_int(value, 8)
    if isinstance(dtype, T.ShortType):
        return cellbytes.decode_int(value, 2).cast("short")
    if isinstance(dtype, T.BooleanType):
        return cellbytes.decode_bool(value)
    if isinstance(dtype, T.StringType):
        return cellbytes.decode_utf8(value)
    return value


def last_per_cell(events: DataFrame, group: Sequence[str], seq: str = "_seq") -> DataFrame:
    """Among put and delete events per cell, keep cells whose last event is a put, with its value.

    One aggregation with map-side partial reduction: a hot row never lands whole in one task.
    """
    last = events.groupBy(*group).agg(F.max_by(F.struct("_kind", "value"), seq).alias("_last"))
    return last.filter(F.col("_last._kind") == PUT).select(*group, F.col("_last.value").alias("value"))


# ---- nested rows: one struct column per family ------------------------------------------

def family_fields(schema: T.StructType, families: Sequence[str]) -> dict[str, list[T.StructField]]:
    return {f: list(schema[f].dataType.fields) for f in families}


def family_cells(rows: DataFrame, rowkey: str, families: Sequence[str], as_bytes: bool = True,
                 seq: str = "seq") -> DataFrame:
    """A put per non-null field of each struct family; a null struct or field emits nothing.

    Values are cell bytes, or text (``as_bytes=False``: strings as is, numbers in decimal,
    booleans ``true``/``false``).
    """
    fields = family_fields(rows.schema, families)
    cells = []
    for fam, fs in fields.items():
        for fld in fs:
            c = F.col(fam)[fld.name]
            v = cellbytes.encode_value(c, fld.dataType) if as_bytes else c.cast("string")
            cells.append(F.struct(F.lit(fam).alias("family"), F.lit(fld.name).alias("qualifier"), v.alias("value")))
    out = rows.select(F.col(rowkey).alias("rowkey"), F.col(seq).alias("_seq"), F.inline(F.array(*cells)))
    return out.filter(F.col("value").isNotNull())


def family_tombstones(rows: DataFrame, rowkey: str, families: Sequence[str], seq: str = "seq") -> DataFrame:
    """For each family with a non-null field in the delete row: one tombstone per declared qualifier."""
    fields = family_fields(rows.schema, families)
    groups = []
    for fam, fs in fields.items():
        any_set = F.lit(False)
        for fld in fs:
            any_set = any_set | F.col(fam)[fld.name].isNotNull()
        quals = F.array(*[F.struct(F.lit(fam).alias("family"), F.lit(fld.name).alias("qualifier")) for fld in fs])
        groups.append(F.when(F.col(fam).isNotNull() & any_set, quals).otherwise(
            F.array().cast("array<struct<family:string,qualifier:string>>")))
    return rows.select(F.col(rowkey).alias("rowkey"), F.col(seq).alias("_seq"),
                       F.inline(F.flatten(F.array(*groups))))


def rows_to_typed_cells(rows: DataFrame, keys: Sequence[str], delimiter: str = ":") -> DataFrame:
    """One cell per non-null non-key column: row_key and value in the store's binary layouts, and the qualifier."""
    cells = F.array(*(F.struct(F.lit(c).alias("qualifier"), cellbytes.encode_value(F.col(c), rows.schema[c].dataType).alias("value"))
                      for c in rows.columns if c not in keys))
    return rows.select(typed_row_key(rows, keys, delimiter).alias("row_key"),
                       F.inline(F.filter(cells, lambda c: c["value"].isNotNull())))
