"""Named CSV members read out of many ZIP archives, one task per archive.

ZIP is not a splittable format, so each archive is one ``binaryFile`` row and
one Python task (Arrow batches in, rows out). A missing member fails only its
own archive, which is reported with status 'missing_member'.
"""

from __future__ import annotations

import csv
import io
import itertools
import zipfile

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MEMBER_ROW_SCHEMA = "path string, status string, line long, header array<string>, fields array<string>"
# What can be said of an archive; where several hold, the last one counts.
STATUSES = ("bad_archive", "missing_member", "ok")


# Rows that a task holds at once.
PART_ROWS = 10_000


def _rows_of_member(member: str):
    def records(path, content):
        try:
            with zipfile.ZipFile(io.BytesIO(content)) as archive, archive.open(member) as raw:
                reader = csv.reader(io.TextIOWrapper(raw, "utf-8-sig", errors="replace", newline=""))
                header, n = next(reader, []), 0
                for n, fields in enumerate(filter(None, reader), start=1):  # blank lines are no records
                    yield path, "ok", n, header, fields
                if not n:
                    yield path, "ok", None, header, None
        except KeyError:
            yield path, "missing_member", None, None, None
        except zipfile.BadZipFile:
            yield path, "bad_archive", None, None, None

    def run(batches):
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = records(path, content)
                while part := list(itertools.islice(rows, PART_ROWS)):
                    yield pd.DataFrame(part, columns=["path", "status", "line", "header", "fields"])
    return run


def read_zip_member(spark: SparkSession, archives: str, member: str) -> DataFrame:
    """Rows of CSV ``member`` in every archive matching ``archives``.

    One row per CSV record (quoted separators and line breaks handled), plus one
    row with a null line for an archive whose member is missing or empty.
    """
    return member_rows(spark.read.format("binaryFile").load(archives), member)


def member_rows(archives: DataFrame, member: str) -> DataFrame:
    """The same for archives that are rows of a table: ``path`` names each, ``content`` holds its bytes."""
    return archives.select("path", "content").mapInPandas(_rows_of_member(member), MEMBER_ROW_SCHEMA)


def member_field(name: str) -> F.Column:
    """A named field of a member row, looked up by its header position."""
    return F.get(F.col("fields"), F.array_position(F.col("header"), name).cast("int") - 1)


def archive_outcomes(rows: DataFrame, id_field: str) -> DataFrame:
    """Per archive: status, data rows and distinct values of ``id_field`` (nulls for failures).

    Rows are counted per value first, without their other fields, so no task sorts whole rows.
    """
    states = F.array(*map(F.lit, STATUSES))
    counted = (rows.select("path", F.array_position(states, F.col("status")).alias("state"), "line", member_field(id_field).alias("id"))
               .groupBy("path", "id").agg(F.max("state").alias("state"), F.count("line").alias("n")))
    best = F.max("state")
    return counted.groupBy("path").agg(
        F.get(states, (best - 1).cast("int")).alias("status"),
        F.when(best == len(STATUSES), F.sum("n")).alias("n_rows"),
        F.when(best == len(STATUSES), F.count("id")).alias("n_ids"))
