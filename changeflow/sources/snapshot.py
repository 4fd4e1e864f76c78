"""Initial snapshots of source tables, read in parallel key chunks.

From a database, ``snapshot_from_jdbc`` splits the key range into ``chunks`` and reads them
with one task each, then marks every row as a snapshot read. From a landed feed,
``snapshot_from_changes`` takes the snapshot reads and lays them out in key-range chunks.
Either way the rows are change rows (``_op = 'r'``, ``_seq``), ready to be applied; chunking
changes the layout, never the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def snapshot_from_changes(changes: DataFrame, chunk_key: str | None = None, chunks: int | None = None) -> DataFrame:
    snap = changes.filter(F.col("_src_op") == "r").withColumn("_op", F.lit("r"))
    if chunk_key and chunks:
        snap = snap.repartitionByRange(chunks, chunk_key)
    return snap


def snapshot_from_jdbc(spark: SparkSession, url: str, table: str, chunk_key: str, chunks: int,
                       fetch_size: int = 1024, properties: dict | None = None, seq: int = 0) -> DataFrame:
    """Parallel snapshot of a database table.

    Every snapshot row gets the same position ``seq``, below any log position: a snapshot
    holds one row per key, so the position is still unique per key.
    """
    props = dict(properties or {})
    bounds = (spark.read.format("jdbc").options(url=url, **props)
              .option("query", f"SELECT MIN({chunk_key}) AS lo, MAX({chunk_key}) AS hi FROM {table}")
              .load().first())
    reader = spark.read.format("jdbc").options(url=url, dbtable=table, fetchsize=str(fetch_size), **props)
    if bounds is not None and bounds[0] is not None:
        reader = reader.options(partitionColumn=chunk_key, lowerBound=str(bounds[0]),
                                upperBound=str(bounds[1]), numPartitions=str(chunks))
    return reader.load().withColumns({"_op": F.lit("r"), "_seq": F.lit(seq).cast("bigint")})
