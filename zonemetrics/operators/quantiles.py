"""Quantiles over a growing history, from stored summaries that each new load extends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonemetrics.sources import snapshots

#: Values that a summary keeps per level: ranks are then within about a quarter of a percent.
SUMMARY_SIZE = 2000


def extend_summaries(spark: SparkSession, table: str, load: int, rows: DataFrame, key: str, value: str) -> str:
    """Store the summaries of ``table`` after load number ``load``, from those before it and the new ``rows`` alone.

    A summary (count, and a mergeable sketch of the values) covers all rows of a key so far. A
    load that is already stored stays as it is. Returns the folder of the stored summaries.
    """
    name = f"{load:012d}"
    stored = snapshots.committed_snapshots(spark, table)
    if name not in stored:
        fresh = rows.groupBy(key).agg(F.count("*").alias("n"), F.kll_sketch_agg_double(F.col(value).cast("double"), F.lit(SUMMARY_SIZE)).alias("summary"))
        earlier = [s for s in stored if s < name]
        if earlier:
            fresh = (spark.read.parquet(snapshots.snapshot_path(table, earlier[-1])).unionByName(fresh)
                     .groupBy(key).agg(F.sum("n").alias("n"), F.kll_merge_agg_double("summary", F.lit(SUMMARY_SIZE)).alias("summary")))
        # an unfinished one from a run that failed is replaced
        fresh.write.mode("overwrite").parquet(snapshots.snapshot_path(table, name))
    return snapshots.snapshot_path(table, name)


def quantiles_of(summaries: DataFrame, shares: dict[str, float]) -> DataFrame:
    """Replace each summary by the values at the given shares of its ranks: one column per entry of ``shares``."""
    found = F.kll_sketch_get_quantile_double("summary", F.array(*map(F.lit, shares.values())))
    return summaries.withColumn("_q", found).withColumns({name: F.get("_q", F.lit(i)) for i, name in enumerate(shares)}).drop("_q", "summary")
