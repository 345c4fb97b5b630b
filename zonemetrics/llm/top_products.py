"""Exact top-k search by inner product, longest vectors first.

Candidates are sorted by length and cut into blocks. Each block of queries first meets the
block of the longest vectors, which gives every query a score to beat. By the inequality of
Cauchy and Schwarz, a block whose longest vector can't reach that score is never visited.
In the other blocks, vectors are rotated so that the first coordinates carry most of the
length (by singular value decomposition); the sum over these and a bound on the rest rule
out most pairs before their whole product is taken. All scores are products of integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from zonemetrics.llm.common import store

BLOCK_ROWS = 4096
QUERY_ROWS = 1024
ROTATION_ROWS = 2000

_FOUND = "block int, found array<struct<query_id:bigint,vec_id:bigint,score:bigint>>, least binary"


def scaled(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down; null for vectors with a null or non-finite one."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, whole)


def _best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int,
          least: np.ndarray, rotation: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query, the ids and scores of its best ``k`` in a block, among those that reach ``least``."""
    lead = rotation[:, :max(1, rotation.shape[1] // 4)]
    q, v = queries @ lead, vectors @ lead

    def rest(whole: np.ndarray, part: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum((whole ** 2).sum(1) - (part ** 2).sum(1), 0) + 1e-6 * (whole ** 2).sum(1))

    bound = q @ v.T + np.outer(rest(queries, q), rest(vectors, v))
    possible = bound * (1 + 1e-9) + 1e-3 >= least[:, None]
    possible &= query_ids[:, None] != ids
    for i in range(len(queries)):
        at = np.flatnonzero(possible[i])
        scores = vectors[at].astype(np.int64) @ queries[i].astype(np.int64) if len(at) else np.empty(0, np.int64)
        if len(at) > k:
            worst = np.partition(scores, len(scores) - k)[len(scores) - k]
            at, scores = at[scores >= worst], scores[scores >= worst]
        order = np.lexsort((ids[at], -scores))[:k]
        yield i, ids[at][order], scores[order]


def top_products(vectors: DataFrame, is_query: Column, k: int, scale: int = 64,
                 id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest inner products for every row where ``is_query`` holds.

    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller id. A query
    never finds its own id. Rows with a null id, or a vector that ``scaled`` turns into null,
    take no part; shorter vectors count as if they ended in zeros. Raises OverflowError
    for vectors so long that a score may not fit into 64 bits.
    """
    rows = store(vectors.select(F.col(id_col).cast("long").alias("id"), scaled(F.col(vector_col), scale).alias("v"),
                                F.coalesce(is_query, F.lit(False)).alias("is_query"))
                 .where("id is not null and v is not null")
                 .withColumn("length", F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))), "vectors")
    width, queries, longest, asking = rows.agg(
        F.max(F.size("v")), F.count_if("is_query"), F.max("length"), F.max(F.when(F.col("is_query"), F.col("length")))).first()
    if (longest or 0) * (asking or 0) >= 2 ** 63:
        raise OverflowError("vectors are too long for whole scores of 64 bits")
    width = max(width or 0, 1)
    # any rotation gives the same results, so a few rows are enough to choose a good one
    sample = rows.orderBy(F.xxhash64("id")).limit(ROTATION_ROWS).select("v").collect()
    matrix = np.array([r["v"] + [0.0] * (width - len(r["v"])) for r in sample]).reshape(-1, width)
    rotation = np.linalg.svd(matrix.T @ matrix)[0]

    padded = rows.withColumn("v", F.concat("v", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("v"))))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                yield pa.RecordBatch.from_pydict({
                    "longest": pa.array([part.column(0)[0].as_py()]),
                    "ids": pa.array([part.column(1).to_numpy().astype("<i8").tobytes()], pa.binary()),
                    "data": pa.array([part.column(2).flatten().to_numpy().astype("<f8").tobytes()], pa.binary())})

    order = [F.desc("length"), F.asc("id")]
    blocks = store(padded.repartitionByRange(*order).sortWithinPartitions(*order).select("length", "id", "v")
                   .mapInArrow(cut, "longest double, ids binary, data binary")
                   .withColumn("key", F.monotonically_increasing_id()), "vector-blocks")
    # a row per block: few, and without the vectors
    places = store(blocks.select("key", "longest", F.row_number().over(W.orderBy(F.desc("longest"), "key")).alias("place")),
                   "vector-block-places")
    blocks = blocks.drop("longest").join(places, "key")
    asked = (padded.where("is_query")
             .groupBy(F.pmod(F.xxhash64("id"), F.lit(queries // QUERY_ROWS + 1)).cast("int").alias("block"))
             .agg(F.collect_list(F.struct("id", "v")).alias("queries"), F.max("length").alias("reach")))
    asked = store(asked, "query-blocks")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, own, least, ids, data in zip(*batch.columns, strict=True):
                names = own.values.field(0).to_numpy()
                wanted = own.values.field(1).flatten().to_numpy().reshape(-1, width)
                limits = np.frombuffer(least.as_py(), "<f8") if least.is_valid else np.full(len(names), -np.inf)
                found, limits = [], limits.copy()
                for i, best, scores in _best(wanted, names, np.frombuffer(data.as_py(), "<f8").reshape(-1, width),
                                             np.frombuffer(ids.as_py(), "<i8"), k, limits, rotation):
                    found += [{"query_id": int(names[i]), "vec_id": a, "score": b}
                              for a, b in zip(best.tolist(), scores.tolist(), strict=True)]
                    if len(best) == k:
                        limits[i] = max(limits[i], scores[-1])
                kind = pa.list_(pa.struct([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block.as_py()], pa.int32()), pa.array([found], kind),
                     pa.array([limits.astype("<f8").tobytes()], pa.binary())], ["block", "found", "least"])

    def visit(pairs: DataFrame) -> DataFrame:
        return (pairs.join(blocks.select("place", "ids", "data"), "place")
                .select("block", "queries", "least", "ids", "data").mapInArrow(search, _FOUND))

    first = store(visit(asked.withColumn("place", F.explode(F.sequence(F.lit(1), F.lit(1)))).withColumn("least", F.lit(None).cast("binary"))), "first-scores")
    lowest = (first.select("block", F.explode("found").alias("f")).groupBy("block", "f.query_id")
              .agg(F.min("f.score").alias("score"), F.count("*").alias("n"))
              .groupBy("block").agg(F.count("*").alias("known"), F.min(F.when(F.col("n") == k, F.col("score"))
                                                                       .otherwise(float("-inf"))).alias("score")))
    more = (asked.join(lowest, "block", "left")
            .withColumn("score", F.when(F.col("known") == F.size("queries"), F.col("score")).otherwise(float("-inf")))
            .select("block", "reach", "score", F.explode(F.sequence(F.lit(1), F.lit(max(places.count(), 1)))).alias("place"))
            .where("place > 1").join(places, "place")
            .where(F.col("reach") * F.col("longest") * (1 + 1e-9) >= F.col("score")).select("block", "place"))
    others = visit(more.join(asked, "block").join(first.select("block", "least"), "block"))
    found = first.union(others).select(F.explode("found").alias("f")).select("f.*")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))
