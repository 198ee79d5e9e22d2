"""Helpers that store steps and keep running sums free of hot partitions."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.session import scratch_dir

# Rows per ordered bucket: one bucket's rows share a window partition in running sums.
ROWS_PER_BUCKET = 100_000


def bucket_count(spark, rows: int) -> int:
    """Ordered buckets for `rows` rows: one per core at least, and one per ROWS_PER_BUCKET."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_BUCKET))


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` as Parquet under the session's shared checkpoint folder and read it back.

    This cuts the lineage, and later steps read only the columns they need.
    """
    path = scratch_dir(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ordered_buckets(df: DataFrame, order_cols: list[str], buckets: int, name: str = "bucket") -> DataFrame:
    """Tag rows with `name`: consecutive, roughly equal ranges of the total order.

    Range partitioning samples the order keys, so one bucket never holds much more than
    its share of rows even when many rows share a date, a customer or an ingredient.
    The sample is not repeatable, so the tagged rows are materialised once; every later
    use, and any recomputation after a lost executor, sees the same buckets.
    """
    return materialize(df.repartitionByRange(buckets, *order_cols).withColumn(name, F.spark_partition_id()))


def exclusive_running_sum(df: DataFrame, keys: list[str], bucket: str, order_cols: list[str],
                          value: str | Column, out: str) -> DataFrame:
    """Add `out`: the sum of `value` over earlier rows of the same `keys` in `order_cols` order.

    Rows are summed per (keys, bucket) first, earlier buckets become an offset, and only
    the rows of one bucket share a window partition. A key holding a third of all rows is
    thus spread over as many tasks as it has buckets.
    """
    v = F.col(value) if isinstance(value, str) else value
    tagged = df.withColumn("_rs_value", v.cast("long"))
    totals = tagged.groupBy(*keys, bucket).agg(F.sum("_rs_value").alias("_rs_total"))
    earlier = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, bucket,
                            F.coalesce(F.sum("_rs_total").over(earlier), F.lit(0)).alias("_rs_offset"))
    within = Window.partitionBy(*keys, bucket).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    return (tagged
            .withColumn("_rs_within", F.coalesce(F.sum("_rs_value").over(within), F.lit(0)))
            .join(offsets, [*keys, bucket], "left")
            .withColumn(out, F.col("_rs_offset") + F.col("_rs_within"))
            .drop("_rs_value", "_rs_within", "_rs_offset"))


def dense_rank_in_order(df: DataFrame, keys: list[str], bucket: str, order_cols: list[str],
                        out: str) -> DataFrame:
    """Add `out`: 1-based position of the row within its `keys` group in `order_cols` order."""
    ranked = exclusive_running_sum(df, keys, bucket, order_cols, F.lit(1), out)
    return ranked.withColumn(out, (F.col(out) + 1).cast("long"))
