"""Ranked search by words: the documents that score highest for each item's terms, exactly.

The corpus is cut into ranges of documents. Each has a grid of terms by documents whose cells
hold a term's impact on a document's score. The grid is stored as a quadtree (K2-treap): a cell
has a bit for each quarter that isn't empty, and the highest impact below it. A search follows
the paths of all terms of an item down the tree together, one range of documents at a time. The
sum of the highest impacts bounds every score in a range, so the ranges with the highest
bounds are opened first, and those that can't reach the best scores found are never opened.

The index doesn't depend on the searches: it can be stored and asked again.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from zonemetrics.llm.common import in_blocks, meet_blocks, store
from zonemetrics.session import new_workspace

#: Terms, with repeats, of the documents of one grid. A longer document has a grid of its own.
GRID_TERMS = 1_000_000
#: Grids per file. Spark's reader takes many rows of a file at once, and a grid has several megabytes.
FILE_GRIDS = 2
#: Items whose terms travel together.
ITEM_ROWS = 1000
#: Document ranges opened at once.
OPENED = 256

#: UTF-8 bytes: digits, letters (A-Z in lower case) and everything outside ASCII; all else is a space.
_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order, with repeats."""
    return (text or "").encode().translate(_TERM_BYTES).split()


class CorpusSize(NamedTuple):
    """Documents that have a term, and the terms of all documents, with repeats."""
    documents: int
    terms: int


def measure_corpus(docs: DataFrame, text_col: str = "text") -> CorpusSize:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [len(terms_of(text.as_py())) for text in batch.column(0)]
            yield pa.RecordBatch.from_pydict({"documents": [sum(map(bool, sizes))], "terms": [sum(sizes)]})

    total = docs.select(text_col).mapInArrow(count, "documents long, terms long").agg(F.sum("documents"), F.sum("terms")).first()
    return CorpusSize(total[0] or 0, total[1] or 0)


def _spread(x: np.ndarray) -> np.ndarray:
    """The bits of numbers below 2**31, with a free bit above each."""
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | x << shift) & mask
    return x


def build_tree(rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """(quarters, highest impact) of all cells that aren't empty, by level; level 0 has the impacts themselves."""
    code = _spread(rows) << 1 | _spread(columns)
    order = np.argsort(code)
    code, top = code[order], impacts[order]
    levels = [(np.zeros(len(code), np.uint8), top)]
    for _ in range(max(1, int(max(rows.max(), columns.max())).bit_length())):
        parent = code >> 2
        first = np.flatnonzero(np.concatenate([[True], parent[1:] != parent[:-1]]))
        quarters = np.bitwise_or.reduceat(np.left_shift(1, code & 3), first).astype(np.uint8)
        top, code = np.maximum.reduceat(top, first), parent[first]
        levels.append((quarters, top))
    return levels


class _Level(NamedTuple):
    """Cells of one level, and a last one that stands for all empty ones."""
    quarters: np.ndarray
    first: np.ndarray
    top: np.ndarray


def _load(sizes: np.ndarray, quarters: np.ndarray, tops: np.ndarray) -> list[_Level]:
    levels, at = [], 0
    for size in sizes:
        own = np.append(quarters[at:at + size], np.uint8(0))
        follows = np.bitwise_count(own).astype(np.int64)
        levels.append(_Level(own, np.cumsum(follows) - follows, np.append(tops[at:at + size], 0).astype(np.int64)))
        at += size
    return levels


def best_columns(levels: list[_Level], rows: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(columns, scores) of the ``k`` highest sums above 0 of weighted impacts in ``rows``, ties by column."""
    columns, scores, least = np.empty(0, np.int64), np.empty(0, np.int64), 1
    top = len(levels) - 1
    waiting = {top: (np.zeros(1, np.int64), np.zeros((1, len(rows)), np.int64), np.array([levels[top].top[0] * weights.sum()]))}
    while waiting:
        level = max(waiting, key=lambda x: waiting[x][2].max())
        starts, cells, bounds = waiting.pop(level)
        hopeful = np.flatnonzero(bounds >= least)
        if len(hopeful) > OPENED:
            hopeful = hopeful[np.argsort(-bounds[hopeful], kind="stable")]
            later, hopeful = hopeful[OPENED:], hopeful[:OPENED]
            waiting[level] = starts[later], cells[later], bounds[later]
        if not len(hopeful):
            continue
        starts, cells = starts[hopeful], cells[hopeful]
        here, below = levels[level], levels[level - 1]
        quarters, first = here.quarters[cells], here.first[cells]
        opened = []
        for half in (0, 1):
            quarter = ((rows >> (level - 1) & 1) * 2 + half).astype(np.uint8)
            before = np.bitwise_count(quarters & ((1 << quarter) - 1).astype(np.uint8))
            inner = np.where(quarters >> quarter & 1, first + before, len(below.top) - 1)
            opened.append((starts * 2 + half, inner, below.top[inner] @ weights))
        starts, cells, bounds = (np.concatenate(x) for x in zip(*opened, strict=True))
        hopeful = bounds >= least
        if level > 1:
            more = [(starts[hopeful], cells[hopeful], bounds[hopeful]), *([waiting[level - 1]] if level - 1 in waiting else [])]
            if hopeful.any():
                waiting[level - 1] = tuple(np.concatenate(x) for x in zip(*more, strict=True))
            continue
        columns, scores = np.append(columns, starts[hopeful]), np.append(scores, bounds[hopeful])
        best = np.lexsort((columns, -scores))[:k]
        columns, scores = columns[best], scores[best]
        if len(scores) == k:
            least = scores[-1]
    return columns, scores


def build_index(docs: DataFrame, size: CorpusSize, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per range of documents: their keys, their terms, in how many documents each occurs, and the tree."""
    key = docs.schema[id_col].dataType
    schema = StructType([StructField("keys", ArrayType(key)), *(StructField(name, BinaryType()) for name in ("terms", "held")),
                         StructField("sizes", ArrayType(LongType())), *(StructField(name, BinaryType()) for name in ("quarters", "tops"))])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers: defaultdict[bytes, int] = defaultdict()
        numbers.default_factory = numbers.__len__
        keys: list[pa.Array] = []
        parts: list[np.ndarray] = []
        count = 0

        def grid() -> pa.RecordBatch:
            names = pa.concat_arrays(keys)
            by_key = pc.sort_indices(names).to_numpy()
            lengths = np.fromiter(map(len, parts), np.int64, len(parts))
            column = np.empty(len(parts), np.int64)
            column[by_key] = np.arange(len(parts))
            cells, times = np.unique(np.concatenate(parts) * len(parts) + np.repeat(column, lengths), return_counts=True)
            row, column = np.divmod(cells, len(parts))
            # frequent terms side by side, so that the cells of rare ones stay empty
            held = np.bincount(row)
            frequent = np.argsort(-held, kind="stable")
            place = np.empty(len(held), np.int64)
            place[frequent] = np.arange(len(held))
            norm = 75 + 25 * lengths[by_key] * size.documents // size.terms
            levels = build_tree(place[row], column, 1_000_000_000 * times // (1000 * times + 12 * norm[column]))
            terms = list(numbers)
            columns = [pa.array([names.take(pa.array(by_key)).to_pylist()], pa.list_(names.type)),
                       b" ".join([terms[i] for i in frequent]), held[frequent].astype("<i8").tobytes(), [len(top) for _, top in levels],
                       b"".join(quarters.tobytes() for quarters, _ in levels),
                       b"".join(top.astype("<i4").tobytes() for _, top in levels)]
            return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array([c]) for c in columns], schema.names)

        for batch in batches:
            for i, text in enumerate(batch.column(1)):
                terms = terms_of(text.as_py())
                if not terms:
                    continue
                if parts and count + len(terms) > GRID_TERMS:
                    yield grid()
                    numbers.clear()
                    keys, parts, count = [], [], 0
                keys.append(batch.column(0).slice(i, 1))
                parts.append(np.fromiter(map(numbers.__getitem__, terms), np.int64, len(terms)))
                count += len(terms)
        if parts:
            yield grid()

    return docs.select(id_col, text_col).mapInArrow(build, schema)


def _item_terms(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(item, term, times)."""
    schema = StructType([StructField("item", items.schema[id_col].dataType), StructField("term", BinaryType()),
                         StructField("times", LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column(1)):
                found = Counter(terms_of(text.as_py()))
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array([i] * len(found))), pa.array(list(found), pa.binary()),
                         pa.array(list(found.values()), pa.int64())], schema.names)

    counted = items.select(id_col, text_col).distinct().mapInArrow(count, schema)
    return counted.groupBy("item", "term").agg(F.sum("times").alias("times"))


def search(index: DataFrame, size: CorpusSize, items: DataFrame, k: int = 20, item_col: str = "item_id",
           text_col: str = "text") -> DataFrame:
    """(item, rank, key, score): the ``k`` documents of a stored index that score highest for each item.

    A term weighs the more the fewer documents hold it, a document's impact grows with the
    term's repeats and falls with the document's length. Scores are whole numbers above 0; ties go to
    the smaller key. Rows of an item with different texts count as one text, repeated rows
    once. Items without terms have no rows.
    """
    wanted = store(_item_terms(items, item_col, text_col), "item-terms")

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for terms, held, asked in zip(*batch.columns, strict=True):
                rows = dict(zip(terms.as_py().split(b" "), np.frombuffer(held.as_py(), "<i8").tolist(), strict=True))
                known = [(t, rows[t]) for t in asked.as_py() if t in rows]
                yield pa.RecordBatch.from_arrays([pa.array([t for t, _ in known], pa.binary()),
                                                  pa.array([n for _, n in known], pa.int64())], ["term", "held"])

    vocabulary = in_blocks(wanted.select("term").distinct(), F.col("term"), 50 * ITEM_ROWS, "vocabulary")
    held = (meet_blocks(index.select("terms", "held"), vocabulary).select("terms", "held", "rows")
            .mapInArrow(occurrences, "term binary, held long").groupBy("term").agg(F.sum("held").alias("held")))
    weight = F.floor(1000 * F.ln(F.lit(2.0 * size.documents + 2) / (2 * F.col("held") + 1)))
    weighted = (wanted.join(held, "term").select("item", "term", (weight * F.col("times")).alias("weight"))
                .groupBy("item").agg(F.collect_list("term").alias("terms"), F.collect_list("weight").alias("weights")))
    keys = index.schema["keys"].dataType.elementType
    schema = StructType([StructField("item", wanted.schema["item"].dataType), StructField("key", keys), StructField("score", LongType())])

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for names, terms, sizes, quarters, tops, asked in zip(*batch.columns, strict=True):
                levels = _load(sizes.values.to_numpy(), np.frombuffer(quarters.as_py(), np.uint8), np.frombuffer(tops.as_py(), "<i4"))
                rows = {term: i for i, term in enumerate(terms.as_py().split(b" "))}
                asked = asked.values
                for i, (own, weights) in enumerate(zip(asked.field(1), asked.field(2), strict=True)):
                    known = [(rows[t], w) for t, w in zip(own.as_py(), weights.as_py(), strict=True) if w and t in rows]
                    if known:
                        columns, scores = best_columns(levels, *np.array(known, np.int64).T, k)
                        yield pa.RecordBatch.from_arrays([asked.field(0).take(pa.array([i] * len(columns))),
                                                          names.values.take(pa.array(columns)), pa.array(scores)], schema.names)

    blocks = in_blocks(weighted, F.struct("item", "terms", "weights"), ITEM_ROWS, "items")
    found = (meet_blocks(index.drop("held"), blocks).select("keys", "terms", "sizes", "quarters", "tops", "rows").mapInArrow(best, schema))
    rank = F.row_number().over(W.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("key")))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item", "rank", "key", "score")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20, id_col: str = "doc_id", item_col: str = "item_id") -> DataFrame:
    """(item_col, rank, id_col, score): index all of ``docs`` and search it for every item (see ``search``).

    Every row of ``docs`` is a document, also where keys repeat. Null and empty texts are never
    found, and an empty table gives an empty result. Other columns play no part.
    """
    size = measure_corpus(docs)
    path = new_workspace(docs.sparkSession, "lexical-index")
    index = build_index(docs, size, id_col)
    index.write.option("maxRecordsPerFile", FILE_GRIDS).parquet(path)
    return search(docs.sparkSession.read.schema(index.schema).parquet(path), size, items, k, item_col).toDF(item_col, "rank", id_col, "score")
