"""Token ids of a corpus as packed binary blocks, in the order of the documents' keys.

A block holds the ids of consecutive documents in 64-bit words (Simple-8b): the top four
bits of a word select how many ids it packs, in how many bits each, so frequent ids with
small numbers take little room. The selector for a single 60-bit value is the escape for
ids that no other selector can hold. Each block also stores where each of its documents
ends, so a reader unpacks whole blocks with array operations and can start at any block.
Blocks are rows of a Parquet table: Spark's writers commit it as a whole on any storage.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from zonemetrics.llm.tokenizing import encoder

#: Ids per 64-bit word and bits of each, by selector.
PACKS = ((60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20),
         (2, 30), (1, 60))
_COUNTS = np.array([count for count, _ in PACKS] + [0, 0], np.int64)
BLOCK_IDS = 100_000


def pack(ids: np.ndarray) -> np.ndarray:
    """Unsigned ids below 2**60 as 64-bit words."""
    ids = ids.astype(np.uint64)
    n = len(ids)
    widths = np.full(n + 60, 255, np.uint8)  # nothing packs beyond the end
    widths[:n] = np.frexp(ids.astype(np.float64))[1]
    selector = np.full(n, len(PACKS) - 1, np.uint8)
    widest, reach = widths, 1  # the widest of the next ``reach`` ids
    for s in range(len(PACKS) - 2, -1, -1):
        count, bits = PACKS[s]
        while reach < count:
            step = min(reach, count - reach)
            widest = np.maximum(widest[:-step], widest[step:])
            reach += step
        selector[widest[:n] <= bits] = s
    follows, starts, at = _COUNTS[selector].tolist(), [], 0
    while at < n:
        starts.append(at)
        at += follows[at]
    first = np.array(starts, np.int64)
    chosen = selector[first]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s in np.unique(chosen):
        count, bits = PACKS[s]
        rows = np.flatnonzero(chosen == s)
        for k in range(count):
            words[rows] |= ids[first[rows] + k] << np.uint64(k * bits)
    return words


def unpack(words: np.ndarray) -> np.ndarray:
    """The ids that ``pack`` put into these words."""
    chosen = (words >> np.uint64(60)).astype(np.int64)
    counts = _COUNTS[chosen]
    first = np.cumsum(counts) - counts
    ids = np.empty(counts.sum(), np.uint64)
    for s in np.unique(chosen):
        count, bits = PACKS[s]
        rows = np.flatnonzero(chosen == s)
        for k in range(count):
            ids[first[rows] + k] = (words[rows] >> np.uint64(k * bits)) & np.uint64((1 << bits) - 1)
    return ids


def _id_bytes(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int | None = None,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every row's text and write the ids to ``folder``, in ascending order of ``id_col``.

    ``end_id`` is appended to each document. Null and empty texts have no ids besides it.
    Rows with a null key come first; repeated keys all stay, side by side.
    """
    key = docs.schema[id_col].dataType
    blocks = StructType([StructField("start", LongType()), StructField("keys", ArrayType(key)), StructField("ends", ArrayType(LongType())),
                         StructField("words", BinaryType())])
    end = [] if end_id is None else [_id_bytes([end_id])]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys: list = []
        ends: list[int] = []
        ids: list[bytes] = []
        start = size = 0

        def block() -> pa.RecordBatch:
            words = pack(np.frombuffer(b"".join(ids), "<u4")).astype("<u8").tobytes()
            return pa.RecordBatch.from_pydict(
                {"start": pa.array([start]), "keys": pa.array([pa.array(keys, key_type).to_pylist()], pa.list_(key_type)),
                 "ends": pa.array([ends], pa.list_(pa.int64())), "words": pa.array([words], pa.binary())})

        for batch in batches:
            key_type = batch.schema.field(0).type
            names, current = batch.column(0).to_pylist(), 0
            texts = (t.as_py() or "" for t in batch.column(1))
            for i, parts in encoder(tokenizer, _id_bytes).encode(texts):
                while current < i:  # the documents before this one are complete
                    ids += end
                    size += 4 * len(end)
                    keys.append(names[current])
                    ends.append(size // 4)
                    current += 1
                    if size >= 4 * BLOCK_IDS:
                        yield block()
                        start += size // 4
                        keys, ends, ids, size = [], [], [], 0
                ids.append(b"".join(parts))
                size += len(ids[-1])
            if names:
                ids += end
                size += 4 * len(end)
                keys.append(names[current])
                ends.append(size // 4)
        if keys:
            yield block()

    ordered = docs.select(id_col, text_col).repartitionByRange(id_col).sortWithinPartitions(id_col)
    (ordered.mapInArrow(encode, blocks)
     .select(F.spark_partition_id().alias("part"), "*").write.parquet(folder))


def read_token_files(spark: SparkSession, folder: str, id_col: str = "doc_id") -> DataFrame:
    """The documents in ``folder``: key, start (ids of all documents before it), n_tokens, ids (32-bit, little-endian)."""
    blocks = spark.read.parquet(folder)
    key = blocks.schema["keys"].dataType.elementType
    sizes = blocks.groupBy("part").agg(F.sum(F.element_at("ends", -1)).alias("n"))
    before = sizes.select("part", (F.sum("n").over(W.orderBy("part")) - F.col("n")).alias("before"))
    rows = StructType([StructField(id_col, key), StructField("start", LongType()), StructField("n_tokens", LongType()),
                       StructField("ids", BinaryType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder.cache_clear()  # all is encoded: the worker gives back the memory of its known words
        for batch in batches:
            for start, keys, ends, words in zip(*(batch.column(i) for i in range(4)), strict=True):
                ids = unpack(np.frombuffer(words.as_py(), "<u8")).astype("<u4")
                stops = np.array(ends.as_py(), np.int64)
                firsts = np.concatenate([[0], stops[:-1]])
                yield pa.RecordBatch.from_arrays(
                    [keys.values, pa.array(start.as_py() + firsts), pa.array(stops - firsts),
                     pa.array([ids[a:b].tobytes() for a, b in zip(firsts, stops, strict=True)], pa.binary())],
                    names=rows.names)

    # one short row per written file, so it fits in memory however large the files are
    placed = blocks.join(F.broadcast(before), "part").withColumn("start", F.col("start") + F.col("before"))
    return placed.select("start", "keys", "ends", "words").mapInArrow(decode, rows)
