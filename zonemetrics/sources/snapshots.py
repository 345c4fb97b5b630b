"""Versioned snapshots on plain files: writers never touch a path that readers use.

A table is a folder of snapshots ``<root>/snapshot=<id>/``. Spark's file
committer writes ``_SUCCESS`` only after every task has committed, so a
snapshot without that marker is unfinished and is ignored by readers. A group
of tables published together (the marts) gets one extra marker,
``_PUBLISHED``, written after all of its members succeeded.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SUCCESS_MARKER = "_SUCCESS"
PUBLISHED_MARKER = "_PUBLISHED"


def snapshot_id(clock: datetime | None = None) -> str:
    """UTC snapshot id 'YYYYMMDDTHHMMSSffffff' from the given clock (now by default)."""
    now = clock or datetime.now(timezone.utc)
    return now.astimezone(timezone.utc).strftime("%Y%m%dT%H%M%S%f")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = _fs(spark, path)
    return bool(fs.exists(jpath))


def has_files(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and holds at least one data file (not only markers)."""
    fs, jpath, _ = _fs(spark, path)
    if not fs.exists(jpath):
        return False
    if fs.isFile(jpath):
        return True
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if not name.startswith("_") and not name.startswith("."):
            return True
    return False


def touch(spark: SparkSession, path: str) -> None:
    fs, jpath, _ = _fs(spark, path)
    fs.create(jpath, True).close()


def put_in_place(spark: SparkSession, written: str, target: str) -> None:
    """Make the one data file in folder ``written`` the file ``target``, whole and in one step.

    Readers of ``target`` get the earlier file or the new one, never a part. The folder keeps its own copy.
    """
    fs, folder, jvm = _fs(spark, written)
    part = next(s.getPath() for s in fs.listStatus(folder) if not s.getPath().getName().startswith(("_", ".")))
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    place = fs.makeQualified(jvm.org.apache.hadoop.fs.Path(target))
    copy = jvm.org.apache.hadoop.fs.Path(place.getParent(), f".{place.getName()}-{folder.getName()}")
    jvm.org.apache.hadoop.fs.FileUtil.copy(fs, part, fs, copy, False, conf)
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(place.toUri(), conf).rename(copy, place, options)


def snapshot_path(root: str, sid: str) -> str:
    return f"{root.rstrip('/')}/snapshot={sid}"


def write_snapshot(df: DataFrame, root: str, sid: str, fmt: str = "parquet",
                   partition_by: list[str] | None = None) -> str:
    """Write ``df`` as snapshot ``sid`` of table ``root``; fails if that snapshot already exists."""
    path = snapshot_path(root, sid)
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def committed_snapshots(spark: SparkSession, root: str, marker: str = SUCCESS_MARKER) -> list[str]:
    """Snapshot ids under ``root`` that carry ``marker``, in text order."""
    fs, jpath, jvm = _fs(spark, root)
    if not fs.exists(jpath):
        return []
    ids = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("snapshot="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), marker)):
                ids.append(name[len("snapshot="):])
    return sorted(ids)


def read_latest_snapshot(spark: SparkSession, root: str, fmt: str = "parquet",
                         marker: str = SUCCESS_MARKER, schema=None) -> DataFrame | None:
    """Rows of the newest committed snapshot with a ``snapshot`` column; None if there is none."""
    ids = committed_snapshots(spark, root, marker)
    if not ids:
        return None
    latest = ids[-1]
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(snapshot_path(root, latest))
    return df.select(F.lit(latest).alias("snapshot"), *df.columns)


def guarded_replace(df: DataFrame, root: str, sid: str) -> bool:
    """Replace table ``root`` by ``df`` as a new snapshot, unless ``df`` is empty.

    Returns True when a snapshot was written. Readers switch to the new rows in
    one step (the commit marker); an empty input leaves the current rows.
    """
    if df.isEmpty():
        return False
    write_snapshot(df, root, sid)
    return True


def publish_group(spark: SparkSession, frames: dict[str, DataFrame], root: str, sid: str) -> str:
    """Write several tables under one snapshot id and publish them together.

    Every member is written first; the ``_PUBLISHED`` marker is created only
    after all of them succeeded, so readers see all new tables or all old ones.
    """
    base = snapshot_path(root, sid)
    for name, frame in frames.items():
        frame.write.mode("errorifexists").parquet(f"{base}/{name}")
    touch(spark, f"{base}/{PUBLISHED_MARKER}")
    return base


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    ids = committed_snapshots(spark, root, PUBLISHED_MARKER)
    if not ids:
        return None
    return spark.read.parquet(f"{snapshot_path(root, ids[-1])}/{name}")
