"""Word variants, ranked search and vector search against plain calculations on small rows made for the tests."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from zonemetrics.llm.graph_search import nearest_vectors
from zonemetrics.llm.lexical_search import rank_documents, terms_of
from zonemetrics.llm.spelling_variants import group_variants, letter_runs

DOCS = "doc_id long, text string, word string, n long, rank int, score double"


def documents(spark, texts):
    """Rows with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1, 1, 0.5) for i, t in texts], DOCS)


def near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at:] == b[at + 1:] or a[at + 1:] == b[at + 1:]


def expected_variants(texts):
    counts = Counter(w.decode("latin-1") for t in texts for w in letter_runs(t))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    rows, forms = {}, {}
    for word, n in counts.items():
        others = [w for w in counts if near(word, w)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        if best and counts[best] >= 5 * n:
            forms[word] = best
        rows[word] = [forms.get(word), None, n, len(others), counts[best] if word in forms else None]
    for word in rows:
        root = word
        while root in forms:
            root = forms[root]
        rows[word][1] = root
    return {w: tuple(r) for w, r in rows.items()}


def test_variants_lead_to_their_common_form(spark):
    # invented words: a common one, rarer ones a letter away from each other, and an anagram
    words = ["straßen"] * 200 + ["strassen"] * 3 + ["straßn"] * 30 + ["trußen"] * 2 + ["straßm"] * 5 + ["naßerts"] * 9 + ["Éclair"] * 6 + ["éclair"] * 40
    texts = [" ".join(words), None, "", "123 ... 北京 a", "straßen,STRAßEN"]
    got = {r.word: tuple(r)[1:] for r in group_variants(documents(spark, enumerate(texts))).collect()}
    assert got == expected_variants(texts)
    assert got["straßm"][:2] == ("straßn", "straßen")
    assert got["Éclair"][0] == "éclair"


def test_variants_agree_with_comparing_all_words(spark):
    draw = random.Random(5)
    words = {"".join(draw.choices("abeé", weights=[5, 3, 3, 1], k=draw.randint(5, 9))) for _ in range(500)}
    words |= {"e" * 40, "e" * 41, "e" * 40 + "a"}
    texts = [" ".join(w for w in words for _ in range(draw.choice([1, 5, 5, 30, 200]))) for _ in range(3)]
    texts += [texts[0]]
    rows = [(i % 3, t) for i, t in enumerate(texts)]
    got = {r.word: tuple(r)[1:] for r in group_variants(documents(spark, rows)).collect()}
    assert got == expected_variants(texts)


def expected_ranks(texts, items, k):
    counts = {i: Counter(terms_of(t)) for i, t in texts}
    counts = {i: c for i, c in counts.items() if c}
    total = sum(c.total() for c in counts.values())
    held = Counter(t for c in counts.values() for t in c)
    rows = []
    for item, text in items:
        scores = {}
        for doc, own in counts.items():
            norm = 75 + 25 * own.total() * len(counts) // total
            scores[doc] = sum(math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * held[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 12 * norm))
                              for t in terms_of(text) if own[t])
        best = sorted((-s, d) for d, s in scores.items() if s > 0)[:k]
        rows += [(item, i, d, -s) for i, (s, d) in enumerate(best, 1)]
    return rows


def test_ranks_agree_with_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr("zonemetrics.llm.lexical_search.GRID_TERMS", 2000)  # several ranges of documents
    draw = random.Random(3)
    vocabulary = [f"mot{i}" for i in range(300)] + ["Été", "été", "日本"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    texts = [(i, " ".join(draw.choices(vocabulary, weights, k=draw.choice([1, 20, 60])))) for i in range(300)]
    texts += [(300, None), (301, ""), (302, "..."), (303, "mot1 " * 5000), *((i, texts[7][1]) for i in range(310, 340))]
    items = [(i, " ".join(draw.choices(vocabulary, k=12))) for i in range(8)] + [(8, texts[7][1]), (9, None), (10, "nowhere")]
    asked = spark.createDataFrame(items + items[:2], "item_id long, text string")
    got = rank_documents(documents(spark, texts), asked, k=5).collect()
    assert sorted(map(tuple, got)) == sorted(expected_ranks(texts, items, 5))


def test_empty_tables_give_empty_results(spark):
    none = documents(spark, [])
    asked = spark.createDataFrame([(1, "mot")], "item_id long, text string")
    assert group_variants(none).collect() == []
    assert rank_documents(none, asked).collect() == []
    assert rank_documents(documents(spark, [(1, "mot")]), asked.limit(0)).collect() == []
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_vectors(vectors, vectors["vec_id"] % 2 == 0, k=3).collect() == []


@pytest.mark.parametrize("crowd", [0, 400])
def test_graph_finds_nearly_all_nearest_vectors(spark, crowd):
    draw = np.random.default_rng(1)
    rows = draw.normal(size=(1500, 24)) * draw.choice([0.2, 1, 9], size=(1500, 1))
    rows[:crowd] = rows[0] + draw.normal(size=(crowd, 24)) * 0.01  # vectors that are nearly the same
    rows[1400:1430] = rows[1399]  # copies
    table = [(i, r.tolist(), 0, 0.0) for i, r in enumerate(rows)]
    table += [(2000, None, 0, 0.0), (2020, [], 0, 0.0), (2040, [0.0] * 24, 0, 0.0), (2060, [float("nan")] + [1.0] * 23, 0, 0.0), (None, [1.0] * 24, 0, 0.0)]
    frame = spark.createDataFrame(table, "vec_id long, embedding array<double>, rank int, score double")
    got = nearest_vectors(frame, frame["vec_id"] % 20 == 0, k=10).collect()
    found = {(r.query_id, r.vec_id): r.score for r in got}
    wanted = set()
    for q in range(0, 1500, 20):
        scores = np.round(rows @ rows[q], 9)
        wanted |= {(q, int(i)) for i in [i for i in np.lexsort((np.arange(1500), -scores)) if i != q][:10]}
    assert len(found) == len(got) == len(wanted) == 750
    assert len(wanted & set(found)) >= 0.9 * len(wanted)
    assert all(math.isclose(score, float(rows[q] @ rows[v]), abs_tol=1e-9) for (q, v), score in found.items())
