"""Batches written through the data source: whole after a commit, invisible after a failure."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from changeflow.sinks.batches import ChangeBatches, committed_batches

SCHEMA = "table STRING, id BIGINT"


def write(rows, path):
    (rows.repartition(3, "table").sortWithinPartitions("table").write.format("change_batches").mode("append")
     .options(path=path, table="table", batch_size="40").save())


def test_only_committed_jobs_are_visible(spark, tmp_path):
    spark.dataSource.register(ChangeBatches)
    path = f"file://{tmp_path}/out"
    assert committed_batches(spark, path, SCHEMA).count() == 0
    rows = spark.range(300).select(F.concat(F.lit("t"), F.col("id") % 4).alias("table"), "id")
    broken = rows.withColumn("id", F.when(F.col("id") == 299, F.raise_error(F.lit("made to fail")).cast("bigint")).otherwise(F.col("id")))
    with pytest.raises(Exception, match="made to fail"):
        write(broken, path)
    assert committed_batches(spark, path, SCHEMA).count() == 0

    write(rows, path)
    found = committed_batches(spark, path, SCHEMA)
    assert sorted((r.table, r.id) for r in found.collect()) == sorted((r.table, r.id) for r in rows.collect())
    sizes = found.groupBy("batch").agg(F.count("*").alias("n"), F.countDistinct("table").alias("tables")).collect()
    assert max(r.n for r in sizes) <= 40 and {r.tables for r in sizes} == {1}
