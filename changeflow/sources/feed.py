"""Landed change feeds: one row per broker message, carrying a JSON change envelope.

A feed row has ``log_seq`` (commit-order position in the source), ``src_db``, ``src_table``,
``landed_at`` and ``envelope``. The envelope is either a row change
``{"before", "after", "source", "op", "ts_ms"}`` or a schema change
``{"source", "databaseName", "ddl", "ts_ms"}``.

Every record gets a status:

- ``change``: a JSON object with op ``r`` (snapshot read), ``c``, ``u`` or ``d``;
- ``schema_change``: a JSON object with a ``ddl`` field;
- ``null_envelope``: a broker tombstone;
- ``bad_json``: text that is not a JSON object (for instance cut off);
- ``unknown_op``: no ddl, and op missing or unknown.

The broker may deliver a record more than once. Copies share their source table and ``log_seq``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: What tells records apart: two source tables may use the same position.
RECORD = ("src_db", "src_table", "log_seq")
CHANGE_OPS = ("r", "c", "u", "d")
LOG_OPS = ("c", "u", "d")

SOURCE_SCHEMA = T.StructType([
    T.StructField("version", T.StringType()), T.StructField("connector", T.StringType()),
    T.StructField("name", T.StringType()), T.StructField("ts_ms", T.LongType()),
    T.StructField("snapshot", T.StringType()), T.StructField("db", T.StringType()),
    T.StructField("table", T.StringType()), T.StructField("server_id", T.LongType()),
    T.StructField("gtid", T.StringType()), T.StructField("file", T.StringType()),
    T.StructField("pos", T.LongType()), T.StructField("row", T.IntegerType()),
])

CORRUPT = "_corrupt"
PART_BYTES = 64 << 20


def read_feed(spark: SparkSession, path: str, tasks: int | None = None) -> DataFrame:
    """Read a landed feed stored as Parquet, as it lies.

    Parsing the envelopes is the bulk of the work of every feed job. ``tasks`` deals the records
    round-robin over that many tasks first, which suits a feed stored in a few large row groups
    and costs one shuffle. Filters on the header columns still reach the scan.
    """
    feed = spark.read.parquet(path)
    return feed.repartition(tasks) if tasks else feed


def dealt_by_position(feed: DataFrame) -> DataFrame:
    """The records in parts of about 64 MB of envelope text, with all copies of a record in one part.

    A stored file packs text about seven times smaller, so one split of it can be a gigabyte to parse
    and sort. Only the length of the envelopes is read to count the parts. Grouping by position
    afterwards needs no further shuffle.
    """
    size = feed.agg(F.sum(F.octet_length("envelope"))).first()[0] or 0
    return feed.repartition(max(feed.sparkSession.sparkContext.defaultParallelism, size // PART_BYTES + 1), "log_seq")


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landed feed as a stream of files, in landing order.

    ``path`` may be a folder of Parquet files or a single file; a single file is watched
    through its folder with a name filter, since a file stream lists a folder.
    """
    import os
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(fs_path).isFile():
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def envelope_schema(payload: T.DataType | None = None) -> T.StructType:
    """Schema of a change envelope; ``payload`` types the before and after images."""
    fields = []
    if payload is not None:
        fields += [T.StructField("before", payload), T.StructField("after", payload)]
    fields += [
        T.StructField("op", T.StringType()),
        T.StructField("ddl", T.StringType()),
        T.StructField("databaseName", T.StringType()),
        T.StructField("source", SOURCE_SCHEMA),
        T.StructField("ts_ms", T.LongType()),
        T.StructField(CORRUPT, T.StringType()),
    ]
    return T.StructType(fields)


def parse_envelope(envelope: Column, payload: T.DataType | None = None) -> Column:
    """Typed envelope struct; text that is not a JSON object sets the ``_corrupt`` field."""
    return F.from_json(envelope, envelope_schema(payload),
                       {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})


def record_status(envelope: Column, env: Column, typed: bool = False) -> Column:
    """Status of a record from its parsed envelope.

    With ``typed`` images, a value that does not fit its column's type also sets the corrupt
    field. Such a record is a sound change, so it fails the job instead of being skipped.
    """
    corrupt = env.isNull() | env[CORRUPT].isNotNull()
    bad = F.lit("bad_json")
    if typed:
        header = parse_envelope(envelope)
        bad = (F.when(header.isNull() | header[CORRUPT].isNotNull() | ~F.coalesce(header["op"].isin(*CHANGE_OPS), F.lit(False)), bad)
               .otherwise(F.raise_error(F.concat(F.lit("bad_value: a field does not fit its type in "), F.left(envelope, F.lit(300))))
                          .cast("string")))
    return (
        F.when(envelope.isNull(), F.lit("null_envelope"))
        .when(corrupt, bad)
        .when(env["ddl"].isNotNull(), F.lit("schema_change"))
        .when(env["op"].isin(*CHANGE_OPS), F.lit("change"))
        .otherwise(F.lit("unknown_op"))
    )


def with_envelope(feed: DataFrame, payload: T.DataType | None = None) -> DataFrame:
    """Add ``_env`` (parsed envelope) and ``_status`` to every feed row."""
    env = parse_envelope(F.col("envelope"), payload)
    return feed.withColumn("_env", env).withColumn(
        "_status", record_status(F.col("envelope"), F.col("_env"), payload is not None))


def records_with_status(feed: DataFrame, statuses: tuple[str, ...], payload: T.DataType | None = None) -> DataFrame:
    """Feed rows whose status is one of ``statuses``, with ``_env`` and ``_status``.

    The status depends on the parsed envelope. A plain ``filter`` would be pushed below the
    projection that parses it and parse every envelope once per reference; selecting the
    rows through a generator keeps it to one parse per record.
    """
    x = with_envelope(feed, payload)
    kept = F.when(F.col("_status").isin(*statuses),
                  F.array(F.struct(F.col("_env").alias("_env"), F.col("_status").alias("_status"))))
    return x.select(*feed.columns, F.inline(F.coalesce(kept, F.array())))


def stage_by_table(feed: DataFrame, path: str) -> DataFrame:
    """Write the feed once, split into one folder per source table, with each record's status.

    A job that replays many tables then reads only its tables' folders, instead of scanning
    the whole feed once per table, and the header of every record is parsed once, here.
    The write needs no shuffle (each input task writes the tables it holds), so a table with
    a large share of the feed is spread over as many files as there are input tasks. The
    written copy also cuts the lineage: a lost executor never re-reads the source feed.
    Returns the staged feed, with ``_status`` (see ``record_status``).
    """
    spark = feed.sparkSession
    staged = with_envelope(feed).select(*feed.columns, "_status")
    staged.write.partitionBy("src_db", "src_table").parquet(path)
    # The stored schema keeps the header columns as text, whatever the table names look like.
    return spark.read.schema(staged.schema).parquet(path).select(*staged.columns)


def staged_with_status(staged: DataFrame, statuses: tuple[str, ...]) -> DataFrame:
    """Staged records of the given statuses, without the status column."""
    return staged.filter(F.col("_status").isin(*statuses)).drop("_status")


def change_records(feed: DataFrame, payload: T.DataType | None = None) -> DataFrame:
    """Only the records that are row changes, with ``_env`` and ``op``."""
    return records_with_status(feed, ("change",), payload).withColumn("op", F.col("_env.op"))


def distinct_records(df: DataFrame, by: Sequence[str] = ("log_seq",), keep_text: bool = True) -> DataFrame:
    """One row per record: the copy that landed first counts.

    Copies of a record are equal in ``by``: the position, for feeds whose positions are unique over
    all tables, or ``RECORD``. Among them the first landed wins, ties broken by
    the SHA-256 (hex) of the envelope text, so the choice is the same on every run whatever
    the partitioning. Grouping on the position is a shuffle without skew: a position has few
    copies. The shuffle carries the 64-character digest instead of the envelope text, and
    with ``keep_text=False`` the text is left out of the result as well, which keeps a
    parsed feed's shuffle to its parsed fields.
    """
    order = []
    if "landed_at" in df.columns:
        order.append(F.col("landed_at").alias("landed_at"))
    if "envelope" in df.columns:
        order.append(F.sha2(F.col("envelope"), 256).alias("digest"))
    out = [c for c in df.columns if keep_text or c != "envelope"]
    rest = [c for c in out if c not in by]
    if not order:
        return df.dropDuplicates([*by])
    first = df.groupBy(*by).agg(F.min_by(F.struct(*[F.col(c) for c in rest]), F.struct(*order)).alias("_first"))
    return first.select(*[F.col(c) if c in by else F.col(f"_first.{c}").alias(c) for c in out])


def for_table(feed: DataFrame, db: str | None = None, table: str | None = None,
              db_pattern: str | None = None, table_pattern: str | None = None) -> DataFrame:
    """Records of one source table, or of tables whose names fully match patterns.

    The filter uses the header columns of the stored feed, so it is pushed into the scan.
    """
    cond = F.lit(True)
    if db is not None:
        cond = cond & (F.col("src_db") == db)
    if table is not None:
        cond = cond & (F.col("src_table") == table)
    if db_pattern is not None:
        cond = cond & F.col("src_db").rlike(f"^(?:{db_pattern})$")
    if table_pattern is not None:
        cond = cond & F.col("src_table").rlike(f"^(?:{table_pattern})$")
    return feed.filter(cond)


def change_headers(feed: DataFrame, by: Sequence[str] = ("log_seq",)) -> DataFrame:
    """Distinct change records with their header: log_seq, src_db, src_table, op, source ts, gtid, landed_at."""
    return distinct_changes(feed, by=by).select(
        "log_seq", "src_db", "src_table", "op",
        F.col("_env.source.ts_ms").alias("source_ts_ms"),
        F.col("_env.source.db").alias("source_db"),
        F.col("_env.source.table").alias("source_table"),
        F.col("_env.source.gtid").alias("gtid"),
        "landed_at",
    )


def distinct_changes(feed: DataFrame, payload: T.DataType | None = None, keep_text: bool = False,
                     by: Sequence[str] = ("log_seq",)) -> DataFrame:
    """Change records with copies, equal in ``by``, collapsed: the first-landed valid copy counts.

    The envelope text is dropped unless ``keep_text``; the parsed ``_env`` carries its content.
    """
    return distinct_records(change_records(feed, payload), by, keep_text)


def schema_event_records(feed: DataFrame) -> DataFrame:
    """Schema-change records, copies included: log_seq, src_db, src_table, landed_at, envelope, ddl."""
    return records_with_status(feed, ("schema_change",)).select(
        "log_seq", "src_db", "src_table", "landed_at", "envelope", F.col("_env.ddl").alias("ddl"))


def schema_events(feed: DataFrame) -> DataFrame:
    """Distinct schema-change records: log_seq, src_db, src_table, ddl."""
    return distinct_records(schema_event_records(feed), RECORD, keep_text=False).select("log_seq", "src_db", "src_table", "ddl")
