"""Schema changes applied in stream order.

Schema-change records carry MySQL DDL text. Column expressions turn it into structured clauses
(kind, column, new name, type, default, place), and an ordered fold over the clauses of a table, a
handful, gives its columns for every stretch of the log. The fold serves two purposes:

- ``schema_versions`` lists the columns of each stretch, for all tables at once;
- ``fold_events`` gives the final columns of a table and, for each of them, what images called it at
  every position. A renamed column so keeps what was written under its old name, a row older than a
  column has its default, and values of a dropped column never come back.

Row data stays in Spark: the fold becomes one filter and one projection.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, replace
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions.mysql_types import spark_type, wire_codec
from changeflow.operators.decode import convert_wire, wire_column
from changeflow.sources.catalog import ColumnSpec, TableSpec

_NAME = r"`?([^\s`(),;.']+)`?"
_TABLE = r"(?:`?[^\s`(),;.']+`?\.)?" + _NAME
# White space outside quotes.
_SPACES = r"\s+(?=(?:[^']*'[^']*')*[^']*$)"
# A column's type: its name, its arguments, and the words that belong to it.
_TYPE = (r"(?i)^[a-z]+(?: precision| varying)?(?: ?\((?:[^()']|'[^']*')*\))?"
         r"(?: (?:unsigned|signed|zerofill|binary|character set \S+|charset \S+|collate \S+))*")
_PLACE = r"(?i) (?:(FIRST)|AFTER " + _NAME + r")$"
# A comma between the clauses of an ALTER: outside quotes and brackets.
_PLAIN = r"[^()']++|'[^']*+'"
_BETWEEN = rf",(?=(?:{_PLAIN}|\((?:{_PLAIN}|\((?:{_PLAIN})*+\))*+\))*+$)"
# Words after ADD that begin an index, a key or a constraint, not a column.
_NO_COLUMN = r"(?!(?:COLUMN|INDEX|KEY|UNIQUE|PRIMARY|FULLTEXT|SPATIAL|CONSTRAINT|FOREIGN|CHECK|PARTITION)\b)"


@dataclass(frozen=True)
class SchemaEvent:
    seq: int
    db: str
    table: str
    kind: str  # add_column, drop_column, rename_column, modify_column, truncate, drop_table, create_table, other
    column: str | None = None
    new_name: str | None = None
    spark_type: str | None = None
    codec: str | None = None
    ddl: str | None = None
    type_text: str | None = None
    default: str | None = None   # what rows have that are older than an added column
    nullable: bool = True
    place: str | None = None     # "" for FIRST, the column before it for AFTER, else null


def parse_ddl(events: DataFrame, ddl: str = "ddl") -> DataFrame:
    """One row per clause of DDL text: clause, kind, column, new_name, type_text, spark_type, codec, default, nullable, place.

    An ``ALTER`` has a row for each of its clauses, numbered from 0; clauses for indexes, keys and
    constraints are ``other``, as they change no column. A ``CREATE TABLE`` has a row for itself and
    one per column that it adds. Other statements have one row.

    Built in steps of named columns: each step refers to the previous one's results, so the
    type rules see one column and not a copy of every pattern above them. Spark keeps the
    steps apart, as merging them would repeat the regular expressions.
    """
    added = ["clause", "kind", "column", "new_name", "type_text", "spark_type", "codec", "default", "nullable", "place"]
    out = [c for c in events.columns if c not in added]
    d = F.col("_d")
    c = F.col("_c")
    alter = r"(?i)^ALTER TABLE " + _TABLE + " "
    step = events.select(*out, F.regexp_replace(F.trim(F.regexp_replace(F.col(ddl), _SPACES, " ")), " ?;$", "").alias("_d"))
    create = r"(?i)^CREATE TABLE (?:IF NOT EXISTS )?" + _TABLE + r" ?\((.*)\)[^)]*$"
    defined = F.transform(F.split(F.regexp_extract(d, create, 2), _BETWEEN), lambda x: F.concat(F.lit("ADD "), F.trim(x)))
    clauses = (F.when(d.rlike(alter), F.split(F.regexp_replace(d, alter, ""), _BETWEEN))
               .when(d.rlike(create), F.concat(F.array(F.lit("")), defined)).otherwise(F.array(F.lit(""))))
    # ADD (a INT, b INT) adds each column in its brackets.
    several = r"(?i)^ADD (?:COLUMN )?\((.*)\)$"
    clauses = F.flatten(F.transform(clauses, lambda x: F.when(
        F.trim(x).rlike(several), F.transform(F.split(F.regexp_extract(F.trim(x), several, 1), _BETWEEN),
                                              lambda column: F.concat(F.lit("ADD "), F.trim(column))))
        .otherwise(F.array(x))))
    step = step.select("*", F.posexplode(clauses).alias("clause", "_text")).withColumn("_c", F.trim("_text"))
    add_column = "(?i)^ADD (?:COLUMN )?(?:IF NOT EXISTS )?" + _NO_COLUMN + _NAME + " (.+)$"
    rename = "(?i)^RENAME COLUMN " + _NAME + " TO " + _NAME
    modify = "(?i)^MODIFY (?:COLUMN )?" + _NAME + " (.+)$"
    change = "(?i)^CHANGE (?:COLUMN )?" + _NAME + " " + _NAME + " (.+)$"
    step = step.withColumns({
        "_add": F.regexp_extract(c, add_column, 1),
        "_add_type": F.regexp_extract(c, add_column, 2),
        "_drop": F.regexp_extract(c, "(?i)^DROP (?:COLUMN )?(?:IF EXISTS )?" + _NAME + "$", 1),
        "_ren_old": F.regexp_extract(c, rename, 1),
        "_ren_new": F.regexp_extract(c, rename, 2),
        "_mod_col": F.regexp_extract(c, modify, 1),
        "_mod_type": F.regexp_extract(c, modify, 2),
        "_chg_old": F.regexp_extract(c, change, 1),
        "_chg_new": F.regexp_extract(c, change, 2),
        "_chg_type": F.regexp_extract(c, change, 3),
        "_u": F.upper(d),
    })
    add, drop, ren_old, mod_col, chg_old = (F.col(c) for c in ("_add", "_drop", "_ren_old", "_mod_col", "_chg_old"))
    u = F.col("_u")
    kind = (F.when(add != "", "add_column").when(drop != "", "drop_column").when(ren_old != "", "rename_column")
            .when(chg_old != "", "modify_column").when(mod_col != "", "modify_column")
            .when(u.startswith("TRUNCATE"), "truncate").when(u.startswith("DROP TABLE"), "drop_table")
            .when(u.startswith("CREATE TABLE") & (F.col("clause") == 0), "create_table").otherwise("other"))
    type_text = (F.when(add != "", F.col("_add_type")).when(chg_old != "", F.col("_chg_type"))
                 .when(mod_col != "", F.col("_mod_type")))
    step = step.withColumns({
        "kind": kind,
        "column": F.when(add != "", add).when(drop != "", drop).when(ren_old != "", ren_old)
        .when(chg_old != "", chg_old).when(mod_col != "", mod_col),
        "new_name": F.when(F.col("_ren_new") != "", F.col("_ren_new")).when(chg_old != "", F.col("_chg_new")),
        "_typed": type_text,
    })
    t = F.regexp_extract("_typed", _TYPE, 0)
    step = step.withColumns({
        # Capitals count in quoted values only: every second part between quotes.
        "type_text": F.when(F.col("_typed").isNotNull(), F.array_join(F.transform(
            F.split(t, "'"), lambda x, i: F.when(i % 2 == 0, F.lower(x)).otherwise(x)), "'")),
        "_rest": F.regexp_replace("_typed", _TYPE, ""),
    })
    given = F.regexp_extract("_rest", r"(?i) DEFAULT ('(?:[^']|'')*'|[^\s,]+)", 1)
    number = F.lower("type_text").rlike(r"^(tinyint|smallint|mediumint|int|bigint|decimal|numeric|float|double|real|year|bit|bool)")
    text = F.lower("type_text").rlike(r"^(char|varchar|tinytext|text|mediumtext|longtext)")
    nullable = ~F.col("_rest").rlike("(?i) NOT NULL")
    place = F.regexp_extract("_rest", _PLACE, 2)
    step = step.withColumns({
        "spark_type": spark_type("type_text"), "codec": wire_codec("type_text"), "nullable": F.coalesce(nullable, F.lit(True)),
        # Without a default, a column that allows no null begins as zero or empty.
        "default": F.when(given.startswith("'"), F.replace(F.regexp_extract(given, "^'(.*)'$", 1), F.lit("''"), F.lit("'")))
        .when((given != "") & (F.upper(given) != "NULL"), given)
        .when((given == "") & ~nullable & number, "0").when((given == "") & ~nullable & text, ""),
        "place": F.when(F.col("_rest").rlike(_PLACE), place),
    })
    return step.select(*out, *added)


def _event(row) -> SchemaEvent:
    return SchemaEvent(row.log_seq, row.src_db, row.src_table, row.kind, row.column, row.new_name, row.spark_type, row.codec,
                       row.ddl, row.type_text, row.default, row.nullable, row.place)


def collect_events(events: DataFrame) -> list[SchemaEvent]:
    """Bring the parsed schema events (few, one per clause of a DDL statement) to the driver, in order."""
    return [_event(r) for r in parse_ddl(events).orderBy("log_seq", "src_db", "src_table", "clause").collect()]


@dataclass(frozen=True)
class TableColumn:
    """A column as it is now, and what images called it since each position (0: from the start)."""

    spec: ColumnSpec
    type_text: str | None = None
    forms: tuple[tuple[int, ColumnSpec], ...] = ()

    @classmethod
    def new(cls, spec: ColumnSpec, type_text: str | None = None, since: int = 0) -> TableColumn:
        return cls(spec, type_text, ((since, spec),))

    def changed(self, seq: int, spec: ColumnSpec, type_text: str | None = None) -> TableColumn:
        return TableColumn(spec, type_text or self.type_text, (*self.forms, (seq, spec)))

    def named(self, name: str | None) -> bool:
        return name is not None and self.spec.name.lower() == name.lower()


def _placed(columns: list[TableColumn], column: TableColumn, place: str | None) -> list[TableColumn]:
    at = len(columns)
    if place is not None:
        at = next((i + 1 for i, x in enumerate(columns) if x.named(place)), 0 if place == "" else at)
    return [*columns[:at], column, *columns[at:]]


def after_event(columns: list[TableColumn], e: SchemaEvent) -> list[TableColumn]:
    """The columns after one clause; names match in any case, and adding a column that exists changes nothing."""
    old = next((x for x in columns if x.named(e.column)), None)
    if e.kind in ("drop_table", "create_table"):
        return []
    if e.kind == "add_column" and old is None:
        spec = ColumnSpec(e.column, e.spark_type, e.codec or "plain", e.nullable, e.default)
        return _placed(columns, TableColumn.new(spec, e.type_text, e.seq), e.place)
    if old is None:
        return columns
    if e.kind == "drop_column":
        return [x for x in columns if x is not old]
    if e.kind == "rename_column":
        new = old.changed(e.seq, replace(old.spec, name=e.new_name))
    elif e.kind == "modify_column":
        spec = replace(old.spec, name=e.new_name or old.spec.name, spark_type=e.spark_type, codec=e.codec or "plain",
                       nullable=e.nullable)
        new = old.changed(e.seq, spec, e.type_text)
    else:
        return columns
    if e.place is None:
        return [new if x is old else x for x in columns]
    return _placed([x for x in columns if x is not old], new, e.place)


def versions(columns: list[TableColumn], events: Iterable[SchemaEvent]) -> list[tuple[int, list[TableColumn]]]:
    """The columns from the start (position 0) and from each statement on that changes them."""
    out = [(0, columns)]
    shape = lambda xs: [(x.spec.name, x.type_text) for x in xs]
    for (seq, _, _), statement in groupby(events, lambda e: (e.seq, e.db, e.table)):
        statement = list(statement)
        if (columns and statement[0].kind == "create_table" and re.match(r"(?i)\s*CREATE\s+TABLE\s+IF\s+NOT\s+EXISTS", statement[0].ddl or "")):
            continue
        before = columns
        for e in statement:
            columns = after_event(columns, e)
        if shape(columns) != shape(before):
            out.append((seq, columns))
    return [*out[:-1], (out[-1][0], columns)]


def schema_versions(catalog: DataFrame, events: DataFrame) -> DataFrame:
    """One row per source table, stretch of the log and column: src_db, src_table, valid_from, column_name, position, column_type.

    ``catalog`` gives each table's first columns; ``events`` are schema-change records (log_seq, src_db,
    src_table, ddl) without copies. Tables are folded apart, so many tables are spread over tasks.
    A stretch without columns, as after DROP TABLE, has no row.
    """
    first = catalog.select(
        F.lit(0).cast("bigint").alias("log_seq"), F.col("table_schema").alias("src_db"), F.col("table_name").alias("src_table"),
        F.lit(None).cast("string").alias("ddl"), F.col("ordinal_position").cast("int").alias("clause"), F.lit("column").alias("kind"),
        F.col("column_name").alias("column"), F.col("column_type").alias("type_text")).dropDuplicates(["src_db", "src_table", "column"])
    clauses = first.unionByName(parse_ddl(events), allowMissingColumns=True)

    def fold(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.astype(object).where(rows.notna(), None).sort_values(["log_seq", "clause", "column"], na_position="first")
        start = [TableColumn.new(ColumnSpec(r.column, "STRING"), r.type_text) for r in rows[rows.kind == "column"].itertuples()]
        found = versions(start, [_event(r) for r in rows[rows.kind != "column"].itertuples()])
        return pd.DataFrame([(rows.src_db.iloc[0], rows.src_table.iloc[0], seq, x.spec.name, i, x.type_text)
                             for seq, columns in found for i, x in enumerate(columns, 1)],
                            columns=["src_db", "src_table", "valid_from", "column_name", "position", "column_type"])

    return clauses.groupBy("src_db", "src_table").applyInPandas(
        fold, "src_db string, src_table string, valid_from bigint, column_name string, position int, column_type string")


@dataclass
class SchemaFold:
    """Final columns of a table, and how to read each from the images of any position."""

    spec: TableSpec
    columns: list[TableColumn]
    reset_seq: int | None      # last TRUNCATE or DROP TABLE

    def wire_types(self) -> dict[str, str]:
        """JSON type of every field that an image may carry; text if it changed in a way that matters."""
        out: dict[str, str] = {}
        for column in self.columns:
            for _, form in column.forms:
                own = wire_column(form).wire_type()
                out[form.name] = own if out.get(form.name, own) == own else "STRING"
        return out

    def value(self, image: Column, column: TableColumn, seq: Column) -> Column:
        """The value of a column in an image that was written at ``seq``."""
        final, wires = TableSpec.output_type(column.spec), self.wire_types()
        out = F.lit(column.forms[0][1].default).try_cast(final)
        for since, form in column.forms:
            raw = image[form.name]
            if wires[form.name] != wire_column(form).wire_type():
                raw = raw.cast(wire_column(form).wire_type())
            read = convert_wire(form, raw).cast(final)
            out = read if since == 0 else F.when(seq > since, read).otherwise(out)
        return out


def fold_events(spec: TableSpec, events: Iterable[SchemaEvent]) -> SchemaFold:
    """Fold the schema events of a table, in log order, into its final columns.

    A column type that no target column can hold fails the job. Events of several source tables that
    merge into one target fold together: the first to add a column adds it.
    """
    events = list(events)
    found = versions([TableColumn.new(c) for c in spec.columns], events)[-1][1]
    for column in found:
        if column.spec.spark_type is None:
            raise ValueError(f"unsupported column type: {column.spec.name} {column.type_text}")
    resets = [e.seq for e in events if e.kind in ("truncate", "drop_table")]
    # Keys follow their columns through renames.
    now = {c.forms[0][1].name: c.spec.name for c in found}
    final = replace(spec.with_columns(c.spec for c in found), keys=tuple(now.get(k, k) for k in spec.keys))
    return SchemaFold(final, found, max(resets, default=None))
