"""Parquet table access, with an explicit file-order key where "first row" semantics matter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ORDER_COL = "_ord"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, ordered: bool = False) -> DataFrame:
    """Read table ``name`` under ``root``.

    With ``ordered=True`` a struct column ``_ord`` = (file path, row index in the
    file) is added from Parquet's hidden metadata. It reproduces the table's row
    order exactly and does not depend on how the scan is split into tasks, so a
    retried task yields the same keys (unlike ``monotonically_increasing_id``).
    """
    df = spark.read.parquet(table_path(root, name))
    if ordered:
        df = df.withColumn(ORDER_COL, file_order())
    return df


def file_order() -> Column:
    return F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
