"""Near-duplicate texts by SimHash fingerprints that differ in few bits.

A fingerprint of 64 bits is cut into two halves. When two differ in at most two bits,
either one half is equal, or each half differs in exactly one bit. So every distinct
fingerprint is indexed by its two halves and by its upper half with one bit left out, and
an equality join on these keys finds all candidate pairs, whose distance is then checked.
Keys that very many fingerprints share don't go through the join: there, two bits are left
out of the whole fingerprint, so all that agree in the rest are near, and each needs only
one link to the smallest of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonemetrics.llm.common import store
from zonemetrics.llm.components import connected_components

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_BITS = 2
#: Keys with more fingerprints than this are linked without forming pairs.
CROWD = 500

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_CHUNK = 100_000


def simhash(text: str | None) -> int:
    """The fingerprint of a text's word shingles, as a signed 64-bit number; 0 without words.

    A bit is set if it is set in over half the shingles' hashes. A text of fewer words
    than a shingle has is one shingle.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    size = min(SHINGLE_WORDS, len(words))
    total = len(words) - size + 1
    votes = np.zeros(64, np.int64)
    for at in range(0, total, _CHUNK):
        part = words[at:at + _CHUNK + size - 1]
        shingles = map(b" ".join, zip(*(part[k:] for k in range(size)), strict=False))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64)
        votes += np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > total).tobytes(), "big", signed=True)


def fingerprint(text: Column) -> Column:
    @F.arrow_udf("long")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array((simhash(t.as_py()) for t in batch), pa.int64())

    return fingerprints(text)


def _bit(i: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), i.cast("int"))


def _without(value: Column, bits: Column) -> Column:
    return value.bitwiseAND(F.bitwise_not(bits))


def _index(prints: DataFrame) -> DataFrame:
    """(fp, kind, value, side): kind 0 and 1 hold a half, kind 2 + i the upper half without bit i.

    ``side`` tells that bit, so a join can take only pairs that differ in it.
    """
    upper, lower = F.shiftrightunsigned("fp", 32), F.col("fp").bitwiseAND(F.lit(0xFFFFFFFF))
    halves = [F.struct(F.lit(kind).alias("kind"), half.alias("value"), F.lit(-1).alias("side"))
              for kind, half in enumerate((upper, lower))]
    left_out = F.transform(F.sequence(F.lit(0), F.lit(31)), lambda i: F.struct(
        (i + 2).alias("kind"), _without(upper, _bit(i)).alias("value"),
        F.when(upper.bitwiseAND(_bit(i)) != 0, 1).otherwise(0).alias("side")))
    return prints.select("fp", F.explode(F.concat(F.array(*halves), left_out)).alias("k")).select("fp", "k.*")


def _link_crowds(rows: DataFrame) -> DataFrame:
    """Links within crowded keys: all that agree but in two bits hang on the smallest of them."""
    everything = F.lit(-1).cast("long")
    lower, upper = F.lit(0xFFFFFFFF).cast("long"), F.lit(-1 << 32).cast("long")
    places = F.sequence(F.lit(0), F.lit(31))

    def two_of(offset: int) -> Column:
        return F.flatten(F.transform(places, lambda i: F.transform(
            F.filter(places, lambda j: j > i), lambda j: _bit(i + offset).bitwiseOR(_bit(j + offset)))))

    masks = (F.when(F.col("kind") == 0, two_of(0)).when(F.col("kind") == 1, two_of(32))
             .otherwise(F.transform(places, lambda j: _bit(j).bitwiseOR(_bit(F.col("kind") - 2 + 32)))))
    stars = (rows.select("fp", F.explode(masks).alias("mask"))
             .withColumn("rest", F.col("fp").bitwiseAND(everything.bitwiseXOR(F.col("mask")))))
    least = stars.groupBy("mask", "rest").agg(F.min("fp").alias("b"), F.count("*").alias("n")).where("n > 1")
    return stars.join(least, ["mask", "rest"]).where("fp != b").select(F.col("fp").alias("a"), "b").distinct()


def near_pairs(prints: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``fp`` within two bits of each other."""
    index = _index(prints)
    crowded = store(index.groupBy("kind", "value").count().where(F.col("count") > crowd).select("kind", "value"), "crowds")
    rest = index
    links = []
    if not crowded.isEmpty():
        rest = index.join(crowded, ["kind", "value"], "left_anti")
        links = [_link_crowds(index.join(crowded, ["kind", "value"], "left_semi"))]
    first = rest.where("side <= 0").select("kind", "value", F.col("fp").alias("a"))
    second = rest.where("side != 0").select("kind", "value", F.col("fp").alias("b"))
    pairs = (first.join(second, ["kind", "value"])
             .where(((F.col("kind") >= 2) | (F.col("a") < F.col("b")))
                    & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS))
             .select("a", "b"))
    for more in links:
        pairs = pairs.union(more)
    return pairs


def find_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: key, ``fp`` and ``component_id``, the smallest key of its group.

    Texts belong to a group if a chain of fingerprints, each within two bits of the next,
    leads from one to the other. Texts without words have fingerprint 0 and link like any
    other. Repeated rows and keys all stay; a null key gets the group's smallest key too,
    which is null only if no row of the group has one.
    """
    prints = store(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col)).alias("fp")), "fingerprints")
    # copies meet here: map-side aggregation leaves a row per fingerprint and task
    distinct = store(prints.groupBy("fp").agg(F.min("id").alias("least")), "distinct-fingerprints")
    nodes = connected_components(near_pairs(distinct.select("fp")))
    rooted = (distinct.join(nodes, distinct["fp"] == nodes["node"], "left")
              .select("fp", F.coalesce("root", "fp").alias("root"), "least"))
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    known = store(rooted.join(groups, "root").select("fp", "component_id"), "groups")
    return prints.join(known, "fp").select(F.col("id").alias(id_col), "fp", "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The row with the smallest key of each near-duplicate group, with all its columns.

    Keys may repeat: rows are told apart by key and text together, so every group keeps
    exactly one row. Rows without a key come behind all others. Keys may have any type
    that can be ordered, and ``docs`` any other columns.
    """
    key = F.struct(F.col(id_col).isNull().alias("last"), F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("text"))
    keyed = docs.select(key.alias("key"), F.col(text_col).alias("text"), F.struct("*").alias("row"))
    groups = find_near_duplicates(keyed, "key", "text")
    kept = groups.where("key = component_id").select("key").distinct()
    return keyed.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
