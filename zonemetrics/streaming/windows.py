"""Event-time windows whose state expires, with lateness judged from batch to batch.

A window stays open until the allowance for late readings has passed since its end. Every
micro-batch adds its readings to the open windows, passes the finished ones on for good and
keeps the rest as the state of the next batch. Readings that come after their window was closed
are only counted. All that batch N writes lies under its own number and follows from what
earlier batches wrote, so a batch that runs again after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonemetrics.functions.expressions import ratio_round_half_up
from zonemetrics.operators.spatial import prepare_index
from zonemetrics.session import store
from zonemetrics.sources import snapshots
from zonemetrics.streaming.feeds import LATENESS, WINDOW, locate_bikes, run_to_end

_KEYS = ["arrondissement", "fenetre_debut", "fenetre_fin"]
_COUNTS = ["nb_stations", "velos_total", "nb_late"]
_STATE = "arrondissement int, fenetre_debut timestamp, fenetre_fin timestamp, nb_stations long, velos_total long, nb_late long, latest timestamp"


def _summed(windows: DataFrame) -> DataFrame:
    return windows.groupBy(*_KEYS).agg(*(F.sum(c).alias(c) for c in _COUNTS), F.max("latest").alias("latest"))


def add_batch(spark: SparkSession, located: DataFrame, number: int, out: str, window: str = WINDOW, lateness: str = LATENESS) -> None:
    """Add located readings (arrondissement, duedate, velos_disponibles) as batch ``number`` of the windows in ``out``.

    A reading is late if its window's end is at or before the latest report time of all earlier
    batches less ``lateness``. Folders below ``out``: ``open`` (state after each batch), ``closed``
    (windows and late readings passed on for good) and ``latest`` (the latest report time so far).
    """
    name = f"{number:012d}"
    before = [s for s in snapshots.committed_snapshots(spark, f"{out}/open") if s < name]
    opened, latest = spark.createDataFrame([], _STATE), None
    if before:
        opened = spark.read.schema(_STATE).parquet(snapshots.snapshot_path(f"{out}/open", before[-1]))
        latest = spark.read.parquet(snapshots.snapshot_path(f"{out}/latest", before[-1])).first()[0]
    allowance = F.expr(f"interval {lateness}")
    late = F.coalesce(F.col("w.end") <= F.lit(latest).cast("timestamp") - allowance, F.lit(False))
    counted = (located.withColumn("w", F.window("duedate", window)).withColumn("late", late)
               .groupBy("arrondissement", F.col("w.start").alias("fenetre_debut"), F.col("w.end").alias("fenetre_fin"))
               .agg(F.count_if(~F.col("late")).alias("nb_stations"),
                    F.sum(F.when(~F.col("late"), F.col("velos_disponibles"))).alias("velos_total"),
                    F.count_if("late").alias("nb_late"), F.max("duedate").alias("latest")))
    merged = store(_summed(opened.unionByName(counted)), "windows")
    newest = merged.agg(F.greatest(F.max("latest"), F.lit(latest).cast("timestamp"))).first()[0]
    done = F.coalesce(F.col("fenetre_fin") <= F.lit(newest).cast("timestamp") - allowance, F.lit(False))
    merged.where(done).write.mode("overwrite").parquet(snapshots.snapshot_path(f"{out}/closed", name))
    (spark.range(1).select(F.lit(newest).cast("timestamp").alias("latest"))
     .write.mode("overwrite").parquet(snapshots.snapshot_path(f"{out}/latest", name)))
    # the state comes last: with it the batch is complete
    merged.where(~done).write.mode("overwrite").parquet(snapshots.snapshot_path(f"{out}/open", name))


def read_windows(spark: SparkSession, out: str) -> DataFrame:
    """Every window so far with its readings, their mean bikes and its late readings."""
    done = snapshots.committed_snapshots(spark, f"{out}/open")
    state = spark.createDataFrame([], _STATE)
    if done:
        closed = [snapshots.snapshot_path(f"{out}/closed", s) for s in done]
        state = spark.read.schema(_STATE).parquet(*closed, snapshots.snapshot_path(f"{out}/open", done[-1]))
    return _summed(state).select(*_KEYS, "nb_stations", ratio_round_half_up(F.col("velos_total"), F.col("nb_stations"), 2)
                                 .alias("velos_moyen"), "nb_late")


def bike_windows(spark: SparkSession, readings: str, zones: DataFrame, out: str, files: int = 1) -> DataFrame:
    """Available bikes per district and window from a folder of delivered readings, ``files`` of them per micro-batch.

    Goes on where an earlier run with the same ``out`` stopped.
    """
    index = prepare_index(zones)
    stream = (spark.readStream.schema(spark.read.parquet(readings).schema).option("maxFilesPerTrigger", files)
              .option("recursiveFileLookup", "true").parquet(readings))

    def write(batch: DataFrame, number: int) -> None:
        add_batch(spark, batch, number, out)

    run_to_end(locate_bikes(stream, index, "duedate").writeStream.foreachBatch(write)
               .option("checkpointLocation", f"{out}/_chk/windows").trigger(availableNow=True).start())
    return read_windows(spark, out)
