"""What jobs leave on disk while they run."""

from __future__ import annotations

import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from changeflow.session import shuffles_released, warehouse_root


def test_shuffle_files_go_with_their_query(spark, tmp_path):
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def files():
        return {f for f in manager.getAllFiles().mkString("\n").split("\n") if "shuffle_" in f}

    before = files()
    with shuffles_released(spark):
        spark.range(1000).groupBy(F.col("id") % 7).count().write.parquet(str(tmp_path / "out"))
    until = time.time() + 20  # Spark deletes them in the background
    while files() - before and time.time() < until:
        time.sleep(0.1)
    assert files() <= before


def test_the_session_setting_comes_back(spark):
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    with pytest.raises(ValueError), shuffles_released(spark):
        assert spark.conf.get(name) == "true"
        raise ValueError
    assert spark.conf.get(name) == before


def test_a_text_model_keeps_only_its_last_state(spark):
    lm_scoring = pytest.importorskip("changeflow.llm.lm_scoring")
    root = Path(warehouse_root(spark).removeprefix("file:"), "text_model")
    before = set(root.glob("*"))
    docs = spark.createDataFrame([(1, "a b a b"), (2, "b c")], "doc_id bigint, text string")
    assert lm_scoring.score_texts(docs, F.lit(False)).count() == 2
    (run,) = set(root.glob("*")) - before
    assert [f.name for f in run.iterdir() if f.is_dir()] == ["sweep-3"]
