"""Approximate nearest neighbours by inner product, with a pruned graph per shard of vectors.

Vectors of similar length share a shard. In each, a graph leads from any vector to its nearest
ones: every new vector searches the graph so far and is linked to what it finds, less the links
that a nearer neighbour makes needless (it is so much closer to the target that the walk can go
through it). A query walks each shard's graph with a beam of the best vectors seen. Vectors are
lengthened by one coordinate to the shard's greatest length, which makes the highest inner
product the nearest neighbour too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from zonemetrics.llm.common import in_blocks, meet_blocks, store

SHARD_ROWS = 10_000
QUERY_ROWS = 1000
#: Links of a vector, and vectors kept in view while it is linked and while a query searches.
LINKS, BUILD_BEAM, SEARCH_BEAM = 32, 64, 128
#: Points chosen by lot where every walk may start, so that crowds far from all others are found.
STARTS = 64
#: A link goes if a kept neighbour is nearer to its end by this factor (squared distances).
RELAXED = 1.2 ** 2
#: Vectors in view that are opened at once.
OPENED = 4

_SHARD = "ids array<array<bigint>>, vectors binary, links binary, starts array<int>"
_FOUND = "query_id bigint, vec_id bigint, score double"


def beam_search(points: np.ndarray, links: np.ndarray, starts: np.ndarray, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query, the ``beam`` best points that a walk from ``starts`` meets, best first, and their products.

    Places left over hold -1.
    """
    everyone = np.arange(len(queries))
    best = np.full((len(queries), beam), -1, np.int64)
    products = np.full((len(queries), beam), -np.inf, np.float32)
    opened = np.ones((len(queries), beam), bool)
    product = queries @ points[starts].T
    order = np.argsort(-product, axis=1, kind="stable")
    best[:, :len(starts)], products[:, :len(starts)] = starts[order], np.take_along_axis(product, order, 1)
    opened[:, :len(starts)] = False
    seen = np.full((len(queries), len(points)), -1, np.int32)
    seen[:, starts] = 0
    while True:
        active = everyone[~opened.all(1)]
        if not len(active):
            return best, products
        first = np.argsort(opened[active], axis=1, kind="stable")[:, :OPENED]
        fresh = ~np.take_along_axis(opened[active], first, 1)
        nodes = np.where(fresh, np.take_along_axis(best[active], first, 1), -1)
        opened[active[:, None], first] = True
        next_ones = np.where(nodes[:, :, None] >= 0, links[nodes], -1).reshape(len(active), -1)
        row, at = np.nonzero(next_ones >= 0)
        who, node = active[row], next_ones[row, at]
        new = seen[who, node] < 0
        row, at, who, node = row[new], at[new], who[new], node[new]
        seen[who, node] = at
        once = seen[who, node] == at  # a point that several of the opened ones lead to counts once
        row, at, who, node = row[once], at[once], who[once], node[once]
        product = np.full(next_ones.shape, -np.inf, np.float32)
        product[row, at] = np.einsum("ij,ij->i", queries[who], points[node])
        merged = np.concatenate([products[active], product], axis=1)
        order = np.argsort(-merged, axis=1, kind="stable")[:, :beam]
        products[active] = np.take_along_axis(merged, order, 1)
        best[active] = np.take_along_axis(np.concatenate([best[active], next_ones], axis=1), order, 1)
        known = np.concatenate([opened[active], np.zeros(next_ones.shape, bool)], axis=1)
        opened[active] = np.take_along_axis(known, order, 1) | np.isneginf(products[active])


def _prune(points: np.ndarray, nodes: np.ndarray, near: np.ndarray, products: np.ndarray) -> np.ndarray:
    """The links to keep of each node, from candidates ``near`` with the nearest first (-1: none)."""
    alive = (near >= 0) & (near != nodes[:, None]) & np.isfinite(products)
    vectors = points[near]
    away = 2 - 2 * products
    between = 2 - 2 * np.matmul(vectors, vectors.transpose(0, 2, 1))
    kept = np.full((len(nodes), LINKS), -1, np.int64)
    count = np.zeros(len(nodes), np.int64)
    for i in range(near.shape[1]):
        chosen = np.flatnonzero(alive[:, i] & (count < LINKS))
        kept[chosen, count[chosen]] = near[chosen, i]
        count[chosen] += 1
        alive[chosen] &= RELAXED * between[chosen, i] > away[chosen]
    return kept


def build_graph(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(links of each point, where walks start) for points of length 1. New points come in growing groups."""
    order = np.random.default_rng(0).permutation(len(points))
    links = np.full((len(points), LINKS), -1, np.int64)
    done = 1
    while done < len(points):
        new = order[done:done + min(max(done // 4, 1), QUERY_ROWS)]
        near, products = beam_search(points, links, order[:min(done, STARTS)], points[new], BUILD_BEAM)
        links[new] = _prune(points, new, near, products)
        # and back again: the nearest newcomers join the links that a point has
        source, place = np.nonzero(links[new] >= 0)
        ends, source = links[new][source, place], new[source]
        product = np.einsum("ij,ij->i", points[ends], points[source])
        by_end = np.lexsort((-product, ends))
        ends, source = ends[by_end], source[by_end]
        reached, first, count = np.unique(ends, return_index=True, return_counts=True)
        rank = np.arange(len(ends)) - np.repeat(first, count)
        room = min(LINKS, int(count.max(initial=1)))
        joined = np.full((len(reached), room), -1, np.int64)
        joined[np.repeat(np.arange(len(reached)), count)[rank < room], rank[rank < room]] = source[rank < room]
        for at in range(0, len(reached), QUERY_ROWS):
            nodes = reached[at:at + QUERY_ROWS]
            near = np.concatenate([links[nodes], joined[at:at + QUERY_ROWS]], axis=1)
            products = np.where(near >= 0, np.einsum("ij,ikj->ik", points[nodes], points[near]), -np.inf)
            nearest = np.argsort(-products, axis=1, kind="stable")
            near, products = np.take_along_axis(near, nearest, 1), np.take_along_axis(products, nearest, 1)
            full = (near >= 0).sum(1) > LINKS
            links[nodes[~full]] = near[~full, :LINKS]
            links[nodes[full]] = _prune(points, nodes[full], near[full], products[full])
        done += len(new)
    return _bridge(points, links, order[:STARTS]), order[:STARTS]


def _reached(links: np.ndarray, front: np.ndarray) -> np.ndarray:
    reached = np.zeros(len(links), bool)
    while len(front):
        reached[front] = True
        ends = np.unique(links[front])
        front = ends[(ends >= 0) & ~reached[ends]]
    return reached


def _bridge(points: np.ndarray, links: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Add links to points that no walk from the starts reaches, such as those of a dense crowd that links only to itself."""
    turn = 0
    while len(lost := np.flatnonzero(~_reached(links, starts))):
        near = np.concatenate([beam_search(points, links, starts, points[lost[at:at + QUERY_ROWS]], BUILD_BEAM)[0]
                               for at in range(0, len(lost), QUERY_ROWS)])
        # one more link per point and turn; later turns try the next nearest ones, so that no point gets very many
        place = np.minimum(turn, (near >= 0).sum(1) - 1)
        ends, first = np.unique(near[np.arange(len(lost)), place], return_index=True)
        more = np.full((len(links), 1), -1, np.int64)
        more[ends, 0] = lost[first]
        links = np.concatenate([links, more], axis=1)
        turn += 1
    return links


def _lengthened(vectors: np.ndarray) -> np.ndarray:
    """Vectors divided by the greatest length, with a coordinate that brings each to length 1."""
    vectors = vectors / np.abs(vectors).max()
    squares = (vectors ** 2).sum(1)
    rest = np.sqrt(np.maximum(squares.max() - squares, 0))
    return (np.column_stack([vectors, rest]) / np.sqrt(squares.max())).astype(np.float32)


def build_shards(vectors: DataFrame, width: int) -> DataFrame:
    """Graphs over all rows (ids, v, length), one row each."""
    def build(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        data = rows.column("v").combine_chunks().flatten().to_numpy().reshape(-1, width)
        links, starts = build_graph(_lengthened(data))
        return pa.table({"ids": pa.array([rows.column("ids").to_pylist()], pa.list_(pa.list_(pa.int64()))), "vectors": [data.tobytes()],
                         "links": [links.astype("<i4").tobytes()], "starts": pa.array([starts.tolist()], pa.list_(pa.int32()))})

    # lengths within a factor of about 1.4 go together, in as many shards as their number asks for
    size = F.round(2 * F.log2("length")).cast("int")
    sizes = vectors.groupBy(size.alias("size")).agg((F.floor(F.count("*") / SHARD_ROWS) + 1).alias("shards"))
    dealt = vectors.withColumn("size", size).join(F.broadcast(sizes), "size")  # a few thousand sizes at most
    return (dealt.select("size", F.pmod(F.xxhash64("v"), "shards").alias("shard"), "ids", "v")
            .groupBy("size", "shard").applyInArrow(build, _SHARD))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): about the ``k`` highest inner products for every row where ``is_query`` holds.

    Scores are those of the vectors as given, in double precision; ties go to the smaller id. A
    query never finds its own id. Rows take no part if their id is null, or their vector is null,
    empty, zero or has a null or non-finite component. Shorter vectors count as if they ended in
    zeros. Equal vectors share a place in the graph, which lists their smallest ``k + 1`` ids: no
    more can be among the best ``k``. Other columns play no part.
    """
    v = F.col(vector_col).cast("array<double>")
    sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = store(vectors.select(F.col(id_col).cast("long").alias("id"), v.alias("v"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
                 .where(F.col("id").isNotNull() & sound), "vectors")
    width = rows.agg(F.max(F.size("v"))).first()[0] or 1
    rows = rows.withColumn("v", F.concat("v", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("v"))))
    place = F.row_number().over(W.partitionBy("v").orderBy("id"))
    different = (rows.select("id", "v").withColumn("place", place).where(F.col("place") <= k + 1)
                 .groupBy("v").agg(F.array_sort(F.collect_list("id")).alias("ids"))
                 .withColumn("length", F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))))
    shards = store(build_shards(store(different, "different-vectors"), width), "vector-graphs")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, data, links, starts, asked in zip(*batch.columns, strict=True):
                own = np.frombuffer(data.as_py()).reshape(-1, width)
                names, wanted = asked.values.field(0).to_numpy(), asked.values.field(1).flatten().to_numpy().reshape(-1, width)
                # a query's own length changes no order, and it has nothing in the added coordinate
                walkers = np.column_stack([wanted / np.abs(wanted).max(1, keepdims=True), np.zeros(len(wanted))]).astype(np.float32)
                best, _ = beam_search(_lengthened(own), np.frombuffer(links.as_py(), "<i4").reshape(len(own), -1), starts.values.to_numpy(),
                                      walkers, max(SEARCH_BEAM, 2 * k))
                offsets, flat = ids.values.offsets.to_numpy() - ids.values.offsets[0].as_py(), ids.values.flatten().to_numpy()
                for i, name in enumerate(names):
                    met = best[i][best[i] >= 0]
                    scores = own[met] @ wanted[i]
                    copies = offsets[met + 1] - offsets[met]
                    found = np.concatenate([flat[offsets[m]:offsets[m + 1]] for m in met])
                    scores = np.repeat(scores, copies)
                    found, scores = found[found != name], scores[found != name]
                    order = np.lexsort((found, -scores))[:k]
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(order), name)), pa.array(found[order]), pa.array(scores[order])],
                                                     ["query_id", "vec_id", "score"])

    queries = in_blocks(rows.where("is_query").select("id", "v"), F.struct("id", "v"), QUERY_ROWS, "query-vectors")
    found = meet_blocks(shards, queries).select("ids", "vectors", "links", "starts", "rows").mapInArrow(search, _FOUND)
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))
