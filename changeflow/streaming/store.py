"""Log-structured stores that streams write into, one folder per micro-batch.

Each micro-batch writes its own ``batch_id=<n>`` folder, overwriting only that folder, so a
batch that Spark replays after a failure or a restart rewrites exactly what it wrote before:
output is exactly once even though delivery is at least once. Readers merge the folders:

- ``ChangeStore`` keeps compacted changes per key with their position and tombstones, so a
  late change never overrides a newer one, deletes included. ``compact`` folds everything up
  to a batch into a published base (tombstones kept) to bound the number of folders.
- ``MutationStore`` keeps cell mutations; the cell table is ``cells.merge_cells`` over the
  stored cells and every mutation. ``compact`` folds the mutations up to a batch into a
  base of ``cells.reduce_mutations`` (deletes kept), which merges to the same cells.

Merging depends on positions only, so the result is the same for any micro-batch sizes and
any stop and restart points.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.operators import cells, keyed
from changeflow.sinks.tables import current_version, publish


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


class _BatchFolders:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def batches(self) -> str:
        return f"{self.root}/batches"

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.batches}/batch_id={batch_id}")

    @property
    def base(self) -> str:
        return f"{self.root}/base"

    def _base_upto(self) -> tuple[DataFrame | None, int | None]:
        """The current base and the last batch folded into it, if any."""
        version = current_version(self.spark, self.base) if _exists(self.spark, self.base) else None
        if version is None:
            return None, None
        upto = int(version.split("upto-")[1].split("-")[0])
        return self.spark.read.parquet(f"{self.base}/{version}"), upto

    def _publish_base(self, df: DataFrame, upto_batch: int) -> None:
        # A fresh folder per attempt: a replayed batch never meets a half-written base.
        publish(df, self.base, version=f"v=upto-{upto_batch:012d}-{uuid.uuid4().hex[:8]}")

    def read_batches(self, schema, after: int | None = None, upto: int | None = None) -> DataFrame:
        """Rows of the batch folders (all, or those after / up to a batch id)."""
        if not _exists(self.spark, self.batches):
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.option("basePath", self.batches).parquet(self.batches)
        if after is not None:
            df = df.filter(F.col("batch_id") > F.lit(after))
        if upto is not None:
            df = df.filter(F.col("batch_id") <= F.lit(upto))
        return df.select(*schema.names)


class ChangeStore(_BatchFolders):
    """Per-key last changes written by micro-batches, merged on read."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], seq: str = "_seq"):
        super().__init__(spark, root)
        self.keys = tuple(keys)
        self.seq = seq

    def append(self, changes: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's changes, reduced to the last change per key."""
        self.write_batch(keyed.compact_changes(changes, self.keys, self.seq), batch_id)

    def changes(self, schema) -> DataFrame:
        """Last change per key over the base and every batch after it (tombstones included)."""
        base, upto = self._base_upto()
        batches = self.read_batches(schema, upto)
        allc = batches if base is None else base.select(*schema.names).unionByName(batches)
        return keyed.compact_changes(allc, self.keys, self.seq)

    def current(self, schema) -> DataFrame:
        return keyed.live_rows(self.changes(schema))

    def compact(self, schema, upto_batch: int) -> None:
        """Fold the base and batches up to ``upto_batch`` into a new base version."""
        base, upto = self._base_upto()
        if upto is not None and upto >= upto_batch:
            return
        batches = self.read_batches(schema, upto, upto_batch)
        allc = batches if base is None else base.select(*schema.names).unionByName(batches)
        self._publish_base(keyed.compact_changes(allc, self.keys, self.seq), upto_batch)


class MutationStore(_BatchFolders):
    """Cell mutations written by micro-batches; the cell table is merged on read."""

    def append(self, mutations: DataFrame, batch_id: int) -> None:
        self.write_batch(mutations.select(*cells.MUTATION_COLUMNS), batch_id)

    def mutations(self, schema) -> DataFrame:
        """The base (if any) and every batch after it."""
        base, upto = self._base_upto()
        batches = self.read_batches(schema, upto)
        return batches if base is None else base.select(*schema.names).unionByName(batches)

    def cells(self, stored: DataFrame | None, schema) -> DataFrame:
        return cells.merge_cells(stored, self.mutations(schema))

    def compact(self, schema, upto_batch: int) -> None:
        """Fold the base and the batches up to ``upto_batch`` into a new base version."""
        base, upto = self._base_upto()
        if upto is not None and upto >= upto_batch:
            return
        batches = self.read_batches(schema, upto, upto_batch)
        allm = batches if base is None else base.select(*schema.names).unionByName(batches)
        self._publish_base(cells.reduce_mutations(allm), upto_batch)
