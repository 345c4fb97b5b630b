"""Spark session defaults and the shared work folder used for snapshots and checkpoints."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "zonemetrics",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on.

    UTC session time zone (all stored times are UTC), adaptive execution with
    skew-join splitting, and Arrow for the few pandas-backed steps.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (a folder every executor can reach). In local
    mode only, an unset value is replaced by a fresh temporary folder, so that
    tests and single-machine runs work without configuration.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="zonemetrics-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job.

    Each call returns a new path, so reruns never overwrite or delete earlier output.
    """
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet in a fresh shared folder and continue from the written rows, whose size Spark knows."""
    path = new_workspace(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_root(spark: SparkSession, source: str) -> str:
    """Where tables that outlive a run are kept: one place per folder of raw tables.

    ``spark.zonemetrics.tables`` names the folder that holds them; unset, it is the warehouse.
    """
    base = spark.conf.get("spark.zonemetrics.tables", None) or spark.conf.get("spark.sql.warehouse.dir")
    name = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:16]
    return f"{base.rstrip('/')}/zonemetrics/{name}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint folder and continue from the written copy.

    Cuts the lineage at a stage boundary that several later steps reuse, so
    they do not recompute it, and a lost executor costs a re-read, not a rerun.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
