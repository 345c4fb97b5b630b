"""Text quality from learned vectors of words and character n-grams.

Every word and every n-gram of a word is hashed to one of many vectors. Their mean over a
text, through a softmax layer, gives the probability that the text is good. Vectors and
layer are trained together by stochastic gradient descent on a bounded labelled sample.
A word that repeats the one before it also counts as a feature of its own. Since the score
is linear in the mean, a trained model needs one number per hash value.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonemetrics.llm.common import sample_slices

HASH_BITS = 17
DIMENSIONS = 10
GRAMS = (2, 3, 4)
#: Labelled texts per class used for training, and characters taken from each.
SAMPLE_TEXTS, SAMPLE_CHARS = 2000, 2000
EPOCHS, RATE = 8, 0.5
#: A small sample is gone through more often, until so many steps are made.
LEAST_STEPS = 15_000
CHUNK = 1_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_AGAIN = 0
_SPACES = bytes(32 if c in b"\t\n\r\x0b\x0c" else c for c in range(256))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, CHUNK + 3), _powers(_INVERSE, CHUNK + 3)


def _bucket(hashes: np.ndarray) -> np.ndarray:
    mixed = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed >> np.uint64(64 - HASH_BITS)).astype(np.int64)


def _features_of(part: bytes) -> np.ndarray:
    raw = np.frombuffer(b" " + part + b" ", np.uint8)
    space, text = raw == 32, raw.astype(np.uint64) + np.uint64(1)
    edges = np.diff(space.astype(np.int8))
    starts, ends = np.flatnonzero(edges == -1) + 1, np.flatnonzero(edges == 1) + 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(text * _UP[:len(text)])])
    words = (sums[ends] - sums[starts]) * _DOWN[starts]
    again = np.count_nonzero(words[1:] == words[:-1])
    found = [_bucket(words), np.full(again, _AGAIN, np.int64)]
    for n in GRAMS:
        count = len(text) - n + 1
        if count > 0:
            grams = sum((text[k:k + count] * _UP[k] for k in range(n)), np.full(count, n, np.uint64))
            inside = ~space[:count] | ~space[n - 1:]
            for k in range(1, n - 1):
                inside &= ~space[k:k + count]
            found.append(_bucket(grams[inside]))
    return np.concatenate(found)


def features(text: str | None) -> Iterator[np.ndarray]:
    """Hash values of all words and n-grams, part by part; long texts are cut at spaces."""
    data = (text or "").encode().translate(_SPACES)
    start = 0
    while start < len(data):
        end = len(data)
        if end - start > CHUNK:
            end = data.rfind(b" ", start, start + CHUNK)
            end = start + CHUNK if end <= start else end
        yield _features_of(data[start:end])
        start = end


def train(texts: Sequence[str], good: Sequence[bool], seed: int = 0) -> tuple[np.ndarray, float]:
    """A weight for every hash value, and the bias: a text's log odds are the mean weight and the bias."""
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (1 << HASH_BITS, DIMENSIONS))
    layer, bias = np.zeros((DIMENSIONS, 2)), np.zeros(2)
    rows = []
    for text, label in zip(texts, good, strict=True):
        found = np.concatenate([np.empty(0, np.int64), *features(text)])
        if len(found):
            used, counts = np.unique(found, return_counts=True)
            rows.append((used, counts / len(found), int(label)))
    epochs = max(EPOCHS, LEAST_STEPS // max(len(rows), 1)) if rows else 0
    steps, step = epochs * len(rows), 0
    for _ in range(epochs):
        for i in random.permutation(len(rows)):
            used, shares, label = rows[i]
            rate = RATE * (1 - step / steps)
            mean = shares @ vectors[used]
            odds = np.exp((z := mean @ layer + bias) - z.max())
            slope = odds / odds.sum()
            slope[label] -= 1
            back = layer @ slope
            layer -= rate * np.outer(mean, slope)
            bias -= rate * 0.1 * slope
            # a mean over many features moves each a little: the rate is per text, not per feature
            vectors[used] -= np.outer(rate * len(used) ** 0.5 * shares, back)
            step += 1
    return vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0])


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality") -> tuple[np.ndarray, float]:
    """Train on a bounded sample of the rows of ``labels`` (0 or 1) whose text is in ``docs``.

    The sample is chosen among the labels, so no texts but the chosen ones are moved.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).where(
        "id is not null and label is not null").withColumn("hash", F.xxhash64("id"))
    chosen = known.groupBy("label", F.pmod("hash", F.lit(SAMPLE_TEXTS)).alias("class")).agg(F.min("hash").alias("hash"))
    sample = known.join(F.broadcast(chosen), ["label", "hash"]).select("id", "label")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id")
    rows = sample_slices(texts, "label", "text", SAMPLE_TEXTS, SAMPLE_CHARS)
    pairs = [(text, label == 1) for label, _, slices in sorted(rows, key=lambda r: r[0]) for text in slices]
    return train([t for t, _ in pairs], [g for _, g in pairs])


def score(text: str | None, weights: np.ndarray, bias: float) -> float:
    """Probability that a text is good, over all of it; a text without features has only the bias."""
    total, count = 0.0, 0
    for part in features(text):
        total += float(weights[part].sum())
        count += len(part)
    return float(1 / (1 + np.exp(-np.clip(total / max(count, 1) + bias, -50, 50))))


def quality_score(text: Column, model: Broadcast[tuple[np.ndarray, float]]) -> Column:
    """The score of every text; null counts as empty."""
    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array((score(t.as_py(), *model.value) for t in batch), pa.float64())

    return scores(text)
