"""User hooks: turning rows into changes, compacting on a user key, and custom writers.

- ``map_to_changes`` runs a user function over Arrow batches of rows (``mapInArrow``); the
  function returns a change per row or ``None`` to drop it. Built-in column expressions are
  faster and are preferred when they can say the same thing.
- ``compact_by`` keeps the last row per user-supplied key expression; rows whose key is null
  pass through unreduced.
- ``write_custom`` hands compacted changes to user writer code, one table at a time, one
  batch per partition, from every executor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def map_to_changes(df: DataFrame, fn: Callable[[dict], dict | None], schema: T.StructType | str) -> DataFrame:
    """Apply ``fn`` to each row (as a dict); keep the non-null results, typed by ``schema``."""
    import pyarrow as pa

    out_schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    names = out_schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema
        arrow_schema = to_arrow_schema(out_schema)
        for batch in batches:
            rows = [r for r in (fn(x) for x in batch.to_pylist()) if r is not None]
            if rows:
                yield pa.RecordBatch.from_pylist([{n: r.get(n) for n in names} for r in rows], schema=arrow_schema)

    return df.mapInArrow(run, out_schema)


def compact_by(rows: DataFrame, key: Column, seq: str) -> DataFrame:
    """Last row per non-null user key by ``seq``; rows with a null key are all kept."""
    keyed = rows.withColumn("_key", key)
    cols = rows.columns
    last = (keyed.filter(F.col("_key").isNotNull())
            .groupBy("_key")
            .agg(F.max_by(F.struct(*cols), F.col(seq)).alias("_r"))
            .select(*[F.col(f"_r.{c}").alias(c) for c in cols]))
    return last.unionByName(keyed.filter(F.col("_key").isNull()).select(*cols))


def write_custom(changes: DataFrame, table_col: str, writer: Callable[[str, list[dict]], None],
                 keys: Sequence[str] = (), batch_size: int = 1000) -> None:
    """Call ``writer(table, batch)`` with batches of at most ``batch_size`` changes of one table.

    Rows are spread over tasks by table and key, and rows with a null key by their content, so
    one large table is written by many tasks. They are sorted inside each task and streamed: a
    batch never mixes tables, no batch holds more than ``batch_size`` rows, and nothing is
    collected on the driver. A task that Spark runs again makes the same batches again, so a
    writer that names its output by the batch's content writes nothing twice.
    """
    def flush_partition(rows: Iterable) -> None:
        current, batch = None, []
        for r in rows:
            d = r.asDict(recursive=True)
            t = d[table_col]
            if (t != current and batch) or len(batch) >= batch_size:
                writer(current, batch)
                batch = []
            current = t
            batch.append(d)
        if batch:
            writer(current, batch)

    content = F.to_json(F.struct(*changes.columns))
    spread = F.xxhash64(content)
    if keys:
        keyed = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
        spread = F.when(keyed, F.xxhash64(*keys)).otherwise(spread)
    (changes.repartition(F.col(table_col), spread).sortWithinPartitions(F.col(table_col), *keys, content)
     .foreachPartition(flush_partition))
