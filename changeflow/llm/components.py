"""Connected components of a graph of any size, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the larger neighbours of each node (or the smaller ones and itself) to its least neighbour."""
    if larger:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # A node may have a third of all edges, so its least neighbour is copied to the parts that its edges are dealt to.
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges = edges.withColumn("part", F.pmod(F.xxhash64("b"), F.lit(parts)))
    nearest = edges.groupBy("a", "part").agg(F.min("b").alias("least"))
    least = nearest.groupBy("a").agg(F.min("least").alias("least")).withColumn("least", F.least("a", "least"))
    moved = edges.join(nearest.select("a", "part").join(least, "a"), ["a", "part"])
    if larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return moved.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The least node of the component for each other node: columns ``node`` and ``component``.

    ``edges`` has columns ``a`` and ``b`` of one orderable type with a > b; isolated nodes and
    least nodes get no row. Only a row count and a checksum reach the driver in each round.
    """
    state = None
    while True:
        edges = _stars(_stars(edges, larger=True), larger=False).checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
