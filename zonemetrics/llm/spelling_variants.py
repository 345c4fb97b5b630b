"""Spelling variants: words of a corpus that differ in one letter, and the common form of each rare one.

Every word has a vector: how often each group of letters occurs in it. The vectors form a trie
with one level per group. An inserted letter raises one count by one, a deleted one lowers one,
a replaced one does both or neither. So a search descends the trie depth first with a budget of
one surplus and one deficit, and compares letters only in the leaves that it reaches. Of two near
words, the one whose vector comes first finds the other: its surplus is on a higher level than its deficit.

The uppermost levels deal the trie out to tasks. Each word goes to the tasks of all upper nodes
within its budget, so no task holds more than one node's words and the words that may be near them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonemetrics.llm.common import store

#: Letters counted together, one group per level; the last level counts all other letters.
GROUPS = ("ea", "nt", "ir", "so", "l", "d", "h", "u", "c", "m", "g", "pb", "w", "fv", "kyz")
LEVELS = len(GROUPS) + 1
#: A count has four bits. Higher ones count as 15, which never takes two words further apart.
MOST = 15
#: Most words of an upper node that one task searches, as long as there are levels to divide it by.
NODE_WORDS = 20_000
#: Words of a node that are compared without descending further.
LEAF_WORDS = 24
#: Different words that a task counts before it passes them on.
COUNTED_WORDS = 400_000
_PAIRS = 2_000_000
#: For each byte of a vector, as many bits in both halves as their counts say, at most four.
_BITS = np.array([(0xF0 << 4 - min(b >> 4, 4) & 0xF0) | (0xF << 4 - min(b & 15, 4) & 0xF) for b in range(256)], np.uint8)

#: Latin-1 bytes: letters in lower case (only A-Z change), all else a space.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 192 else 32 for c in range(256))


def letter_runs(text: str | None) -> list[bytes]:
    """The runs of letters A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case, as Latin-1."""
    return (text or "").encode("latin-1", "replace").translate(_WORD_BYTES).split()


def count_words(docs: DataFrame, text_col: str = "text", least_letters: int = 1) -> DataFrame:
    """(word, n): how often each word of at least so many letters occurs in all texts. Null texts have none."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            words = [w for w in found if len(w) >= least_letters]
            return pa.RecordBatch.from_pydict({"word": pa.array([w.decode("latin-1") for w in words], pa.string()),
                                               "n": pa.array([found[w] for w in words], pa.int64())})

        for batch in batches:
            for text in batch.column(0):
                found.update(letter_runs(text.as_py()))
                if len(found) > COUNTED_WORDS:
                    yield counted()
                    found.clear()
        yield counted()

    return docs.select(text_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _vector(word: Column) -> Column:
    """The counts of all levels in one number, four bits each, the first level on top."""
    counts = [F.length(word) - F.length(F.translate(word, group, "")) for group in GROUPS]
    counts.append(F.length(F.translate(word, "".join(GROUPS), "")))
    vector = F.lit(0).cast("long")
    for count in counts:
        vector = F.call_function("shiftleft", vector, F.lit(4)).bitwiseOR(F.least(count, F.lit(MOST)).cast("long"))
    return vector


def _node(depth: int) -> Column:
    return F.shiftrightunsigned("vector", 4 * (LEVELS - depth))


def _within_budget(depth: int) -> Column:
    """The upper nodes that a word searches: at most one count higher, and then one on a lower level less."""
    ones = [0, *(1 << 4 * level for level in range(depth))]
    steps = sorted({more - less for more in ones for less in ones if more >= less})
    return F.array_distinct(F.array(*[_node(depth) + F.lit(step) for step in steps]))


def _shared(words: tuple[np.ndarray, np.ndarray, np.ndarray], others: tuple[np.ndarray, np.ndarray, np.ndarray],
            a: np.ndarray, b: np.ndarray, backwards: bool) -> np.ndarray:
    """How many letters the words ``a`` and ``b`` share at their start, or at their end."""
    (letters, start, size), (other_letters, other_start, other_size) = words, others
    least = np.minimum(size[a], other_size[b])
    shared = np.zeros(len(a), np.int64)
    alive = np.flatnonzero(least > 0)
    step = 0
    while len(alive):
        i, j = a[alive], b[alive]
        at, other_at = (start[i] + size[i] - 1 - step, other_start[j] + other_size[j] - 1 - step) if backwards else (
            start[i] + step, other_start[j] + step)
        alive = alive[letters[at] == other_letters[other_at]]
        step += 1
        shared[alive] = step
        alive = alive[least[alive] > step]
    return shared


def _ends(words: tuple[np.ndarray, np.ndarray, np.ndarray], count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first and the last ``count`` letters of each word, as numbers."""
    letters, start, size = words
    first, last = np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
    for i in range(count):
        first = first << 8 | letters[start + i]
        last = last << 8 | letters[start + size - 1 - i]
    return first, last


def _words_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters of all words in a row, and each word's first place and length."""
    words = [w.encode("latin-1") for w in table.column("word").to_pylist()]
    size = np.fromiter(map(len, words), np.int64, len(words))
    return np.frombuffer(b"".join(words), np.uint8), np.cumsum(size) - size, size


def _counts_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Counts per word and level, and the same as bits, so that differences can be counted at once."""
    packed = np.frombuffer(table.column("vector").to_numpy().astype(">i8").tobytes(), np.uint8).reshape(-1, 8)
    return np.stack([packed >> 4, packed & 15], axis=2).reshape(-1, LEVELS).astype(np.int8), _BITS[packed].view(np.uint64).ravel()


def near_words(entries: pa.Table, asked: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Places (in ``asked``, in ``entries``) of all words that differ in exactly one letter.

    Both have columns word and vector; ``entries`` must be in the order of the vectors' counts.
    Entries whose vector comes before the asked word's are left out.
    """
    words, others = _words_of(asked), _words_of(entries)
    (counts, bits), (levels, other_bits) = _counts_of(asked), _counts_of(entries)
    # one edit leaves either the first or the second half of a word as it is
    places = [t.column("vector").to_numpy().view(np.uint64) for t in (asked, entries)]
    half = min(3, min(words[2].min(), others[2].min()) // 2)
    heads, tails = zip(_ends(words, half), _ends(others, half), strict=True)
    found: list[tuple[np.ndarray, np.ndarray]] = []

    def compare(low: int, high: int, who: np.ndarray) -> None:
        for at in range(0, len(who), max(1, _PAIRS // (high - low))):
            part = who[at:at + max(1, _PAIRS // (high - low))]
            own, theirs = bits[part][:, None], other_bits[None, low:high]
            i, j = np.nonzero((np.bitwise_count(theirs & ~own) <= 1) & (np.bitwise_count(own & ~theirs) <= 1))
            a, b = part[i], j + low
            longer, difference = np.maximum(words[2][a], others[2][b]), np.abs(words[2][a] - others[2][b])
            fits = (difference <= 1) & (places[0][a] <= places[1][b]) & ((heads[0][a] == heads[1][b]) | (tails[0][a] == tails[1][b]))
            a, b, longer = a[fits], b[fits], longer[fits]
            start = _shared(words, others, a, b, backwards=False)
            end = _shared(words, others, a, b, backwards=True)
            # an equal word shares all its letters at both ends
            near = (start + end >= longer - 1) & (start < longer)
            found.append((a[near], b[near]))

    def descend(level: int, low: int, high: int, who: np.ndarray, surplus: np.ndarray, deficit: np.ndarray) -> None:
        if not len(who):
            return
        if level == LEVELS or high - low <= LEAF_WORDS:
            compare(low, high, who)
            return
        column = levels[low:high, level]
        edges = [low, *(np.flatnonzero(np.diff(column)) + low + 1).tolist(), high]
        own = counts[who, level]
        for first, last in zip(edges, edges[1:], strict=False):
            change = levels[first, level] - own
            more, less = surplus + np.maximum(change, 0), deficit + np.maximum(-change, 0)
            stays = np.flatnonzero((more <= 1) & (less <= more))
            descend(level + 1, first, last, who[stays], more[stays], less[stays])

    spent = np.zeros(len(counts), np.int8)
    descend(0, 0, len(levels), np.arange(len(counts)), spent, spent)
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def _near_pairs(words: DataFrame) -> DataFrame:
    """(word, near, near_n): every word with each word that differs from it in one letter."""
    depth = 3
    while depth < LEVELS and (words.groupBy(_node(depth)).count().agg(F.max("count")).first()[0] or 0) > NODE_WORDS:
        depth += 1

    def search(entries: pa.Table, asked: pa.Table) -> pa.Table:
        # as unsigned numbers, vectors are in the order of their counts
        order = np.argsort(entries.column("vector").to_numpy().view(np.uint64), kind="stable")
        entries = entries.take(pa.array(order))
        a, b = near_words(entries, asked) if len(entries) and len(asked) else (np.empty(0, np.int64),) * 2
        one, other = asked.take(pa.array(a)), entries.take(pa.array(b))
        # words with equal vectors find each other
        apart = pc.not_equal(one.column("vector"), other.column("vector"))
        pairs = [(one, other), (other.filter(apart), one.filter(apart))]
        return pa.concat_tables(pa.table({"word": x.column("word"), "near": y.column("word"), "near_n": y.column("n")})
                                for x, y in pairs)

    held = words.select("word", "n", "vector", _node(depth)).toDF("word", "n", "vector", "node")
    asked = (words.select("word", "n", "vector", F.explode(_within_budget(depth)).alias("node"))
             .join(held.select("node").distinct(), "node", "left_semi").toDF("node", "word", "n", "vector"))
    return held.groupBy("node").cogroup(asked.groupBy("node")).applyInArrow(search, "word string, near string, near_n long")


def _follow(forms: DataFrame) -> DataFrame:
    """(word, root) for rows (word, form): the form of the form, and so on to the last.

    Each round doubles the steps followed. A form is several times as frequent as its word,
    so chains are short and never closed.
    """
    reached = store(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = store(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                    F.col("next").isNotNull().alias("moved")), "roots")
        reached = joined.select("word", "root")
        if joined.where("moved").isEmpty():
            return reached


def group_variants(docs: DataFrame, text_col: str = "text", least_letters: int = 6, least_count: int = 5,
                   ratio: int = 5) -> DataFrame:
    """One row per different word of the texts, with the common word that it may be a variant of.

    Words are runs of letters (see ``letter_runs``) with at least ``least_letters`` letters and
    ``least_count`` occurrences (``n``). Words are near if they differ in exactly one inserted,
    deleted or replaced letter. ``form`` is the most frequent near word (of several the first in
    code-point order) if it is at least ``ratio`` times as frequent as the word, else null;
    ``root`` is where the forms lead in the end, the word itself if it has none. ``n_near`` counts the near words.

    Null and empty texts have no words, repeated rows count each time, and an empty table gives
    an empty result. Other columns play no part.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, or forms could lead back to their words")
    words = store(count_words(docs, text_col, least_letters).where(F.col("n") >= least_count)
                  .withColumn("vector", _vector(F.col("word"))), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = _near_pairs(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    common = -F.col("best.less") >= F.col("n") * ratio
    known = store(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, F.col("best.near")).alias("form"), F.when(common, -F.col("best.less")).alias("form_n")), "forms")
    return (known.join(_follow(known.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
