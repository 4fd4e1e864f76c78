"""Where jobs keep durable intermediate output.

Jobs write under the shared folder that the cluster names in ``spark.checkpoint.dir`` (or the
folder set on the SparkContext), unless ``changeflow.warehouse.dir`` names another. Only a session
with a local master, which is one machine, gets a temporary folder when none is named.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session; raises when a cluster names none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.split("[")[0] == "local":
        root = tempfile.mkdtemp(prefix="changeflow-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir (a folder every executor can reach) before running changeflow jobs"
        )
    return root.rstrip("/")


def ensure_context_checkpoint(spark: SparkSession) -> None:
    """Make DataFrame.checkpoint() usable: point the SparkContext at the configured folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark) + "/rdd")


def warehouse_root(spark: SparkSession) -> str:
    """Root folder for published tables, quarantine and stream state."""
    root = spark.conf.get("changeflow.warehouse.dir", None)
    return root.rstrip("/") if root else checkpoint_root(spark) + "/changeflow"


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, so reruns never overwrite what another run reads."""
    return f"{warehouse_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Within the block, Spark deletes the shuffle files of each query as soon as it ends.

    Jobs of many checkpointed steps would otherwise hold the files of every step until the driver
    happens to collect its garbage.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)
