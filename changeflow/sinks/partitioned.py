"""Writing rows grouped by the target's partition.

The partition function belongs to the target, so it is passed in as an expression: ``pmod``
of a key for hash partitions, a ``when`` chain for range or list partitions. Rows whose
partition value is null share bucket -1. The rows are range-partitioned once on the
partition value and the sort columns, so a large partition is spread over many tasks
instead of landing in one, and each task writes sorted files into few partition folders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.sinks.tables import publish


def write_partitioned(df: DataFrame, expr: Column, path: str, sort_by: Sequence[str] = (),
                      column: str = "partition") -> str:
    """Publish ``df`` partitioned by ``expr``; a missing partition column fails at analysis."""
    tagged = df.withColumn(column, F.coalesce(expr.cast("int"), F.lit(-1)))
    laid_out = tagged.repartitionByRange(column, *sort_by).sortWithinPartitions(column, *sort_by)
    return publish(laid_out, path, partition_by=[column])
