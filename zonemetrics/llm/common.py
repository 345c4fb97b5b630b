"""Helpers shared by the corpus operators: tables, stored intermediates and column functions."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonemetrics.functions.expressions import let
from zonemetrics.session import new_workspace
from zonemetrics.sources.tables import table_path

PREFIX_BLOCK = 512


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` below ``root``, as stored."""
    return spark.read.parquet(table_path(root, name))


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared work folder and go on from the written rows.

    Cuts the lineage, so a lost executor costs a read and not a rerun.
    """
    path = new_workspace(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_blocks(rows: DataFrame, value: Column, size: int, label: str) -> DataFrame:
    """The values of all rows in stored blocks of about ``size``: (block, rows), with the number of blocks in ``blocks``."""
    blocks = rows.count() // size + 1
    return store(rows.groupBy(F.pmod(F.xxhash64(*rows.columns), F.lit(blocks)).cast("int").alias("block"))
                 .agg(F.collect_list(value).alias("rows")).withColumn("blocks", F.lit(blocks)), label)


def meet_blocks(index: DataFrame, blocks: DataFrame) -> DataFrame:
    """Every row of ``index`` with the ``rows`` of every block from ``in_blocks``.

    Few blocks travel to the index, and not the other way round: they are stored, so Spark knows their size.
    """
    last = (blocks.agg(F.max("blocks")).first()[0] or 1) - 1
    return index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(last)))).join(blocks.select("block", "rows"), "block")


def sums_before(lengths: Column) -> Column:
    """For each element of an array of numbers, the sum of all elements before it.

    Sums of whole blocks come first, so long arrays don't cost the square of their length.
    """
    def add(values: Column) -> Column:
        return F.aggregate(values, F.lit(0).cast("long"), lambda total, x: total + x)

    def spread(values: Column, blocks: Column) -> Column:
        return F.transform(values, lambda _, i: (
            add(F.slice(blocks, F.lit(1), (i / PREFIX_BLOCK).cast("int")))
            + add(F.slice(values, (i - i % PREFIX_BLOCK + 1).cast("int"), i % PREFIX_BLOCK))))

    def blocks_of(values: Column) -> Column:
        starts = F.sequence(F.lit(0), (F.size(values) / PREFIX_BLOCK).cast("int"))
        return F.transform(starts, lambda b: add(F.slice(values, b * PREFIX_BLOCK + 1, F.lit(PREFIX_BLOCK))))

    return let(lengths, lambda values: let(blocks_of(values), lambda blocks: spread(values, blocks)))


def find_spans(text: Column, pattern: str) -> Column:
    """All leftmost non-overlapping matches of a Java ``pattern`` that never matches nothing.

    An array of (start, end, match), in code points, end exclusive. Positions come
    from the lengths of the matches and of the text between them.
    """
    def place(gaps: Column, found: Column) -> Column:
        lengths = F.transform(found, lambda m, i: (F.length(m) + F.length(F.get(gaps, i))).cast("long"))
        return let(sums_before(lengths), lambda before: F.transform(found, lambda m, i: let(
            F.get(before, i) + F.length(F.get(gaps, i)),
            lambda start: F.struct(start.alias("start"), (start + F.length(m)).alias("end"), m.alias("match")))))

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return let(found, lambda m: F.when(F.size(m) > 0, let(F.split(text, pattern, -1), lambda gaps: place(gaps, m)))
               .otherwise(F.array().cast("array<struct<start:bigint,end:bigint,match:string>>")))


def sample_slices(rows: DataFrame, label_col: str, text_col: str, texts: int, chars: int) -> list[tuple[Any, int, list[str]]]:
    """For each label: its number of rows, and slices of at most ``texts`` different texts.

    The choice depends only on the texts, so it is the same on every run. Rows without a
    label or a text don't count. The result is bounded by the number of labels.
    """
    known = (rows.select(F.col(label_col).alias("label"), F.col(text_col).alias("text"))
             .where("label is not null and text is not null").withColumn("hash", F.xxhash64("text")))
    # the least hash of each of so many classes of hashes: map-side aggregation, whatever a label's share
    chosen = (known.groupBy("label", F.pmod("hash", F.lit(texts)).alias("class"))
              .agg(F.min("hash").alias("hash"), F.count("*").alias("rows")).drop("class"))
    start = F.pmod("hash", F.greatest(F.length("text") - chars, F.lit(1))).cast("int") + 1
    taken = (known.join(F.broadcast(chosen), ["label", "hash"])
             .groupBy("label", "hash").agg(F.first("rows").alias("rows"),
                                           F.min(F.substring("text", start, F.lit(chars))).alias("slice")))
    found: dict[Any, list] = {}
    for row in sorted(taken.collect(), key=lambda r: r["hash"]):
        found.setdefault(row["label"], []).append(row)
    return [(label, sum(r["rows"] for r in chosen), [r["slice"] for r in chosen]) for label, chosen in found.items()]
