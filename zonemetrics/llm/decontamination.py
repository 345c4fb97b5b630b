"""Benchmark passages in a training corpus, found by binary search in suffix arrays of the corpus.

Each task cuts its documents into shards, sorts the word suffixes of a shard, and looks
up every suffix of every benchmark item there. Neighbouring hits join to the longest
verbatim matches, with their places in the document. Suffixes that begin with a word
unknown to the benchmark, or meet one too early, can't match and are left out of the array.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonemetrics.llm.common import store

WINDOW = 10
SHARD_WORDS = 500_000
#: Benchmark text searched in one pass; a larger benchmark takes several.
PASS_BYTES = 100_000_000

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
_RESULT = "struct<n_words:bigint,matches:array<struct<item:string,start:bigint,end:bigint>>>"


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words: runs of ASCII letters and digits and of all characters beyond ASCII."""
    return (text or "").encode().translate(_LOWER).split()


class Suffixes(NamedTuple):
    """Every benchmark suffix that begins a window: its words as a key, its item and its place there."""
    vocabulary: dict[bytes, int]
    keys: np.ndarray
    sizes: np.ndarray
    items: np.ndarray
    places: np.ndarray
    names: list[str | None]


def _keys(words: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort like them."""
    return np.ascontiguousarray(words.astype(">u4")).view(f"S{4 * WINDOW}").ravel()


def index_items(items: list[tuple[str | None, str | None]]) -> Suffixes:
    """Windows of 10 words of each item; an item with fewer words is one window, one without words none."""
    vocabulary: dict[bytes, int] = {}
    rows, sizes, owners, places = [], [], [], []
    for i, (_, text) in enumerate(items):
        numbers = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in words_of(text)]
        size = min(len(numbers), WINDOW)
        for place in range(len(numbers) - size + 1 if size else 0):
            rows.append(numbers[place:place + size] + [0] * (WINDOW - size))
            sizes.append(size)
            owners.append(i)
            places.append(place)
    keys = _keys(np.array(rows, np.uint32).reshape(-1, WINDOW))
    return Suffixes(vocabulary, keys, np.array(sizes, np.int64), np.array(owners, np.int64), np.array(places, np.int64),
                    [name for name, _ in items])


def _after(keys: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Keys that sort behind everything that begins with the first ``sizes`` words of these."""
    rows = keys.view(">u4").reshape(-1, WINDOW).copy()
    rows[np.arange(WINDOW) >= sizes[:, None]] = 0xFFFFFFFF
    return _keys(rows)


def search(shard: np.ndarray, index: Suffixes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Longest matches in a shard of word numbers (0: not in the benchmark): starts, ends, items."""
    none = np.empty(0, np.int64)
    if not len(index.keys) or not len(shard):
        return none, none, none
    padded = np.concatenate([shard, np.zeros(WINDOW, np.uint32)])
    gaps = np.cumsum(padded == 0)
    least = int(index.sizes.min())
    begins = np.flatnonzero((padded[:len(shard)] > 0) & (gaps[least - 1:len(shard) + least - 1] == gaps[:len(shard)]))
    keys = _keys(np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[begins])
    order = np.argsort(keys, kind="stable")
    suffixes = keys[order]
    left = np.searchsorted(suffixes, index.keys, "left")
    found = np.searchsorted(suffixes, _after(index.keys, index.sizes), "right") - left
    query = np.repeat(np.arange(len(found)), found)
    nth = np.arange(len(query)) - np.repeat(np.cumsum(found) - found, found)
    starts = begins[order[left[query] + nth]]
    # hits one word on, in the document and in the item alike, continue a match
    items, shift = index.items[query], starts - index.places[query]
    by_match = np.lexsort((starts, shift, items))
    starts, items, shift, sizes = starts[by_match], items[by_match], shift[by_match], index.sizes[query][by_match]
    fresh = np.ones(len(starts), bool)
    fresh[1:] = (items[1:] != items[:-1]) | (shift[1:] != shift[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(fresh)
    last = np.append(first[1:], len(starts)) - 1 if len(first) else first
    return starts[first], starts[last] + sizes[last], items[first]


def _search_texts(texts: pa.Array, index: Suffixes) -> pa.Array:
    """One shard after the other: as many documents as fit, or a part of a long one."""
    number = index.vocabulary.get
    counts = np.zeros(len(texts), np.int64)
    hits: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
    parts: list[np.ndarray] = []
    marks: list[tuple[int, int, int]] = []  # where a part begins in the shard: text, offset in the text
    size = 0

    def flush() -> None:
        if parts:
            begins = np.array([m[0] for m in marks])
            starts, ends, items = search(np.concatenate(parts), index)
            for k, start, end, item in zip(np.searchsorted(begins, starts, "right") - 1, starts.tolist(), ends.tolist(),
                                           items.tolist(), strict=True):
                begin, text, offset = marks[k]
                hits[text].append((item, start - begin + offset, end - begin + offset))

    for i, text in enumerate(texts):
        words = words_of(text.as_py())
        counts[i] = len(words)
        for at in range(0, len(words), SHARD_WORDS):
            # a part overlaps the next one by a window less one word, so no match is lost
            part = words[at:at + SHARD_WORDS + WINDOW - 1]
            marks.append((size, i, at))
            parts.append(np.fromiter((number(w, 0) for w in part), np.uint32, len(part)))
            parts.append(np.zeros(1, np.uint32))
            size += len(part) + 1
            if size >= SHARD_WORDS:
                flush()
                parts, marks, size = [], [], 0
    flush()
    matches = [[{"item": index.names[item], "start": start, "end": end} for item, start, end in sorted(set(found))]
               for found in hits]
    kind = pa.list_(pa.struct([("item", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    return pa.StructArray.from_arrays([pa.array(counts), pa.array(matches, kind)], ["n_words", "matches"])


def _look_up(index: Broadcast[Suffixes]):
    @F.arrow_udf(_RESULT)
    def look_up(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield _search_texts(batch, index.value)

    return look_up


def find_matches(docs: DataFrame, benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words`` and ``matches``, the verbatim benchmark passages in each row's text.

    A match has the item's key as text and the places of its words, end exclusive. It is
    at least 10 words long, or as long as its whole item. Rows count for themselves; null
    and empty texts have no words; an item with a null key has matches with a null key.
    ``docs`` may have any other columns but these two and ``_found``.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // PASS_BYTES + 1
    out = docs.withColumn("n_words", F.lit(0).cast("long")).withColumn(
        "matches", F.array().cast("array<struct<item:string,start:bigint,end:bigint>>"))
    for i in range(passes):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == i)
        index = spark.sparkContext.broadcast(index_items([(r["item"], r["text"]) for r in part.toLocalIterator()]))

        out = (out.withColumn("_found", _look_up(index)(F.col(text_col)))
               .withColumn("n_words", F.col("_found.n_words"))
               .withColumn("matches", F.concat("matches", "_found.matches")).drop("_found"))
        if i + 1 < passes:
            out = store(out, "benchmark-matches")
    return out


def words_hit(matches: Column) -> Column:
    """How many words lie inside any match."""
    ordered = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"], m["end"])))
    start = F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).cast("long").alias("done"))
    return F.aggregate(ordered, start, lambda a, m: F.struct(
        (a["hit"] + F.greatest(m["end"] - F.greatest(m["start"], a["done"]), F.lit(0))).alias("hit"),
        F.greatest(a["done"], m["end"]).alias("done")), lambda a: a["hit"])


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, with any columns, whose text holds no benchmark passage."""
    whole = docs.select("text", F.struct("*").alias("row"))
    return find_matches(whole, benchmark).where(F.size("matches") == 0).select("row.*")
