"""Per-group medians that stay distributed when one group holds a large share of the rows.

Spark's exact ``median`` keeps every distinct value of a group in one task's memory.
:func:`exact_median` counts equal values first, map-side, then sums these counts over
narrow ranges of values to find the range that holds the middle, and orders only the
distinct values of that range. One path serves all sizes, and nothing runs beforehand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10_000
# Ranges per factor of e in the value: each spans a five-hundredth of its value.
RANGES = 512


def exact_median(df: DataFrame, keys: list[str], value: str, out: str = "median",
                 count_col: str | None = None) -> DataFrame:
    """Exact median of non-null ``value`` per group of ``keys``; even counts average the middle two.

    Returns ``keys`` + ``out`` (+ ``count_col``, the number of non-null values, when given).
    Groups with no non-null value are absent, as are rows with a null key.
    """
    v = df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    counted = v.groupBy(*keys, "_v").agg(F.count("*").alias("_n")).withColumn(
        "_range", F.signum("_v") * F.floor(F.log1p(F.abs("_v")) * RANGES))
    in_order = Window.partitionBy(*keys).orderBy("_range")
    ranges = (counted.groupBy(*keys, "_range").agg(F.sum("_n").alias("_n"))
              .withColumn("_below", F.sum("_n").over(in_order) - F.col("_n"))
              .withColumn("_all", F.sum("_n").over(Window.partitionBy(*keys)))
              .withColumn("_k1", F.expr("(_all + 1) div 2")).withColumn("_k2", F.expr("_all div 2 + 1")))
    middle = (ranges.where((F.col("_below") < F.col("_k2")) & (F.col("_below") + F.col("_n") >= F.col("_k1")))
              .select(*keys, "_range", "_below", "_all", "_k1", "_k2"))
    last = F.col("_below") + F.sum("_n").over(Window.partitionBy(*keys, "_range").orderBy("_v"))
    picked = (counted.join(middle, [*keys, "_range"]).withColumn("_last", last)
              .where((F.col("_last") >= F.col("_k1")) & (F.col("_last") - F.col("_n") < F.col("_k2"))))
    aggs = [((F.min("_v") + F.max("_v")) / F.lit(2.0)).alias(out)]
    if count_col:
        aggs.append(F.first("_all").alias(count_col))
    return picked.groupBy(*keys).agg(*aggs)


def approx_median(df: DataFrame, keys: list[str], value: str, out: str = "median_approx",
                  count_col: str | None = None, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """One-pass approximate median: a value of the group whose rank is within ``n / accuracy``
    positions of the middle rank (a mergeable quantile sketch per group; exact counts)."""
    aggs = [F.percentile_approx(F.col(value).cast("double"), 0.5, accuracy).alias(out)]
    if count_col:
        aggs.append(F.count(value).alias(count_col))
    return df.where(F.col(value).isNotNull()).groupBy(*keys).agg(*aggs)
