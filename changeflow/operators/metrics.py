"""Operational reports over a change feed: volumes, hot keys, lag, drift and redeliveries.

All reports are grouped aggregations with map-side partial aggregation, so a hot table or
key is reduced inside each input task and costs no more than any other group.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeflow.functions.temporal import epoch_millis_to_ntz, ntz_to_epoch_micros


def changes_by_hour(headers: DataFrame) -> DataFrame:
    """Distinct log records per (src_db, src_table, commit hour, op)."""
    return (
        headers.withColumn("hour", epoch_millis_to_ntz(F.floor(F.col("source_ts_ms") / 3_600_000) * 3_600_000))
        .groupBy("src_db", "src_table", "hour", "op")
        .agg(F.count(F.lit(1)).alias("changes"))
    )


def top_keys(key_changes: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` keys with the most distinct changes, ranked; ties by src_db, src_table, pk.

    Each distinct record counts once for its key: the after key for r, c and u, the before
    key for d. The ranking is a top-k, which Spark runs as a per-partition top-k followed by
    one small merge.
    """
    counted = (
        key_changes.filter(F.col("keyed") & F.col("pk").isNotNull()
                           & ((F.col("_op") == "UPSERT") | (F.col("op") == "d")))
        .groupBy("src_db", "src_table", "pk")
        .agg(F.count(F.lit(1)).alias("changes"))
    )
    order = [F.col("changes").desc(), F.col("src_db"), F.col("src_table"), F.col("pk")]
    top = counted.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "src_db", "src_table", "pk",
                      "changes")


def distinct_keys_estimate(key_changes: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct keys per keyed table (default error about 0.5%)."""
    return (
        key_changes.filter(F.col("keyed") & F.col("pk").isNotNull())
        .groupBy("src_db", "src_table")
        .agg(F.approx_count_distinct("pk", rsd).cast("double").alias("distinct_keys"))
    )


def lag_millis(landed_at: str = "first_landed", source_ts: str = "source_ts_ms"):
    """Milliseconds from source commit to landing; landing times are UTC wall times."""
    landed_ms = ntz_to_epoch_micros(landed_at) / F.lit(1000.0)
    return landed_ms - F.col(source_ts).cast("double")


def quantiles_relative(values: DataFrame, group: Sequence[str], value: str, quantiles: Sequence[float],
                       relative_error: float = 0.01) -> DataFrame:
    """Quantiles per group with a bounded relative error, plus the exact count ``n``.

    Values are counted in logarithmic buckets whose bounds grow by ``gamma = (1+a)/(1-a)``;
    every value in a bucket is within ``a`` of the bucket's representative. The q-quantile is
    the representative of the first bucket whose cumulative count reaches ``ceil(q*n)``, so it
    is within ``a`` (relative) of the exact quantile. The bucket table is small (about
    ``log(max/min)/log(gamma)`` rows per group), whatever the number of values.
    """
    a = relative_error
    gamma = (1 + a) / (1 - a)
    lg = math.log(gamma)
    v = F.col(value).cast("double")
    bucket = F.when(v != 0, F.ceil(F.log(F.abs(v)) / F.lit(lg))).otherwise(F.lit(0)).cast("bigint")
    sign = F.when(v > 0, 1).when(v < 0, -1).otherwise(0)
    counts = (values.filter(v.isNotNull())
              .groupBy(*group, sign.alias("_sign"), bucket.alias("_bucket"))
              .agg(F.count(F.lit(1)).alias("_n")))
    rep = F.col("_sign") * F.lit(2.0) * F.pow(F.lit(gamma), F.col("_bucket").cast("double")) / F.lit(gamma + 1)
    # Buckets in value order: negatives by descending magnitude, then zero, then positives.
    order_key = (F.when(F.col("_sign") > 0, F.lit(1e7) + F.col("_bucket"))
                 .when(F.col("_sign") < 0, F.lit(-1e7) - F.col("_bucket"))
                 .otherwise(F.lit(0.0)))
    w = Window.partitionBy(*group).orderBy(order_key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.withColumns({"_rep": rep, "_cum": F.sum("_n").over(w),
                              "_total": F.sum("_n").over(Window.partitionBy(*group))})
    aggs = [F.first("_total").alias("n")]
    for q in quantiles:
        rank = F.ceil(F.col("_total").cast("decimal(38,0)") * F.lit(str(q)).cast("decimal(10,6)"))
        aggs.append(F.min_by("_rep", F.when(F.col("_cum") >= rank, F.col("_cum"))).alias(_qname(q)))
    return cum.groupBy(*group).agg(*aggs)


def _qname(q: float) -> str:
    return "p" + (f"{q * 100:g}".replace(".", "_"))


def feed_fields(feed_images: DataFrame) -> DataFrame:
    """Distinct field names per (src_db, src_table) over non-null before and after images.

    ``feed_images`` has map-typed ``before`` and ``after`` columns.
    """
    names = F.array_union(F.coalesce(F.map_keys("before"), F.array()), F.coalesce(F.map_keys("after"), F.array()))
    return (feed_images.select("src_db", "src_table", F.explode(names).alias("field"))
            .groupBy("src_db", "src_table", "field").agg(F.count(F.lit(1)).alias("_n"))
            .drop("_n"))


def schema_drift(fields: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fields that the feed and the catalogue disagree on, for tables present in both."""
    cat = catalog.select(F.col("table_schema").alias("src_db"), F.col("table_name").alias("src_table"),
                         F.col("column_name").alias("field")).distinct()
    common = fields.select("src_db", "src_table").distinct().join(
        cat.select("src_db", "src_table").distinct(), ["src_db", "src_table"])
    f = fields.join(common, ["src_db", "src_table"]).withColumn("_in_feed", F.lit(True))
    c = cat.join(common, ["src_db", "src_table"]).withColumn("_in_cat", F.lit(True))
    both = f.join(c, ["src_db", "src_table", "field"], "full_outer")
    return both.select(
        "src_db", "src_table", "field",
        F.when(F.col("_in_cat").isNull(), F.lit("not_in_catalogue")).when(F.col("_in_feed").isNull(), F.lit("not_in_feed"))
        .alias("status"),
    ).filter(F.col("status").isNotNull())


def redeliveries(feed: DataFrame) -> DataFrame:
    """One row per position among non-null envelopes: first landing and number of copies.

    The header of the first-landed copy is reported; ties on landing time go to the copy
    whose envelope has the smaller SHA-256, as in ``sources.feed.distinct_records``.
    """
    first = F.struct("landed_at", F.sha2(F.col("envelope"), 256).alias("digest"))
    return (
        feed.filter(F.col("envelope").isNotNull())
        .groupBy("log_seq")
        .agg(F.min_by("src_db", first).alias("src_db"), F.min_by("src_table", first).alias("src_table"),
             F.min("landed_at").alias("first_landed"), F.count(F.lit(1)).cast("int").alias("copies"))
    )
