"""Corpus operators against brute force, exact round trips and held-out rows, on rows made here."""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from zonemetrics.llm import (
    boosting,
    decontamination,
    language_id,
    mixing,
    near_duplicates,
    personal_data,
    quality,
    secret_scan,
    tokenizing,
)
from zonemetrics.llm.common import find_spans
from zonemetrics.llm.components import connected_components
from zonemetrics.llm.language_id import identify_language, learn_languages
from zonemetrics.llm.token_counts import count_tokens
from zonemetrics.llm.token_files import pack, read_token_files, unpack, write_token_files
from zonemetrics.llm.top_products import top_products
from zonemetrics.session import new_workspace

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, spans string, findings int, _key int"


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def documents(spark, texts, ids=None):
    """Rows with columns whose names the operators use themselves."""
    ids = list(range(len(texts))) if ids is None else ids
    return spark.createDataFrame([(i, t, "en", "s", 0, "x", 7, 1) for i, t in zip(ids, texts, strict=True)], COLUMNS)


def sentence(seed, words=120):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "ter", "un", "sha"]) for _ in range(rng.randint(1, 4)))
                    for _ in range(words))


def test_find_spans_gives_code_points(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choice("a1 é2😀.") for _ in range(n)) for n in (0, 1, 50, 3000)]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", find_spans(F.col("t"), "[0-9]+[ .]?").alias("s"))
    for row in rows.collect():
        assert [tuple(s) for s in row.s] == [(m.start(), m.end(), m[0]) for m in re.finditer("[0-9]+[ .]?", row.t)]


# Invented personal data: reserved domains and numbers.
PERSONAL = {
    "mail a.b@example.com%c@d.example or @x": ["email:5:18", "email:18:29"],
    "é 10.0.0.1 and 1.2.3.999 and 1.2.3.4.5": ["ip:2:10", "ip:29:36"],
    "4111 1111 1111 1111 but not 4111 1111 1111 1112": ["card:0:19"],
    "+1 (555) 010-9999, +12": ["phone:0:17"],
    "nothing here": [],
}


def test_personal_data_strict_spans_and_redaction(spark):
    docs = documents(spark, [*PERSONAL, None, ""], [*range(len(PERSONAL)), None, 0])
    found = personal_data.find_personal_data(docs)
    assert "text" not in found.columns and found.count() == len(PERSONAL) + 2
    spans = {r.doc_id: [f"{personal_data.KINDS[s.kind]}:{s.start}:{s.end}" for s in r.spans if s.strict]
             for r in found.where("doc_id > 0").collect()}
    assert spans == {i: want for i, want in enumerate(PERSONAL.values()) if i}
    text = "call +1 (555) 010-9999 now"
    row = spark.range(1).select(F.lit(text).alias("t")).withColumn("s", F.expr(
        "array(named_struct('kind', 3, 'start', 5, 'end', 22), named_struct('kind', 2, 'start', 8, 'end', 20))"))
    assert row.select(personal_data.redact(F.col("t"), F.col("s"))).first()[0] == "call [PHONE] now"


def test_personal_data_without_the_strict_form_is_added(spark):
    # invented numbers and addresses, as many without the strict form as with it
    strict = [f"{sentence(i, 5)} +1 (555) 010-{i:04} {sentence(i, 3)}" for i in range(40)]
    strict += [f"{sentence(i, 5)} a{i}@example.com {sentence(i, 3)}" for i in range(40)]
    loose = [f"{sentence(i, 5)} {['', '1 ', '001 '][i % 3]}(555) 010-{i:04} {sentence(i, 3)}" for i in range(40)]
    loose += [f"{sentence(i, 5)} zo\u00eb@example.com {sentence(i, 3)}" for i in range(40)]
    neither = [f"{sentence(i, 5)} {n} {sentence(i, 3)}" for i in range(20) for n in (
        f"2021-03-{i + 1:02}", f"bc{i + 5550109999}fa", f"1.2.3.{i + 300}", "5" * 25, "4111 1111 1111 1112")]
    found = personal_data.find_personal_data(documents(spark, strict + loose + neither)).collect()
    assert {len(r.spans) for r in found if r.doc_id < 160} == {1}
    assert not any(r.spans for r in found if r.doc_id >= 160)


def test_addresses_are_redacted_whole(spark):
    # invented addresses
    texts = [f"{sentence(i, 5)} a{i}@example.com {sentence(i, 3)}" for i in range(40)]
    texts += ["Write to ren\u00e9.dupont@example.com, or (jos\u00e9.gil@example.com).", "An <o'neil@example.com>!", "x *b@example.com* y"]
    docs = documents(spark, texts)
    found = personal_data.find_personal_data(docs).select("doc_id", F.col("spans").alias("found"))
    clean = docs.join(found, "doc_id").where("doc_id >= 40").orderBy("doc_id").select(
        personal_data.redact(F.col("text"), F.col("found"))).collect()
    assert [r[0] for r in clean] == ["Write to [EMAIL], or ([EMAIL]).", "An <[EMAIL]>!", "x *[EMAIL]* y"]


def test_boosted_trees_learn_an_interaction():
    cells = [boosting.Cell((a, b), 100, 95 if a and b > 1 else 2) for a in (0, 1) for b in (0, 1, 2, 3)]
    trees = boosting.fit(cells)
    assert boosting.total_score(trees, (1, 3)) > 1 > -1 > boosting.total_score(trees, (1, 0))
    least = boosting.threshold(cells, trees, 0.9)
    assert boosting.total_score(trees, (1, 2)) >= least > boosting.total_score(trees, (0, 3))
    assert boosting.fit([]) == [] and boosting.threshold([], [], 0.9) == float("inf")


def test_secrets_are_scanned_once_per_text(spark):
    # invented credentials
    texts = ['Password = "abcdefgh1"', "token: short", "AKIA" + "X" * 16, "0123456789abcdef" * 2, None, ""]
    ledger = new_workspace(spark, "ledger")
    docs = documents(spark, texts + texts[:1])
    rows = {r.doc_id: [(f.kind, f.start, f.end) for f in r.findings] for r in secret_scan.scan_versions(docs, ledger).collect()}
    assert rows == {0: [("assign", 0, 21)], 1: [], 2: [("access", 0, 20)], 3: [("hex", 0, 32)], 4: [], 5: [], 6: [("assign", 0, 21)]}
    scanned = spark.read.parquet(ledger).count()
    assert scanned == 5  # copies once, null like an empty text
    secret_scan.scan_versions(documents(spark, texts + ["new text"]), ledger).collect()
    assert spark.read.parquet(ledger).count() == scanned + 1


def brute_matches(text, items):
    words, hit, found = decontamination.words_of(text), set(), set()
    for name, item in items:
        own = decontamination.words_of(item)
        size = min(10, len(own))
        windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(name)
    return len(words), len(hit), found


def test_benchmark_matches_agree_with_brute_force(spark, monkeypatch):
    items = [("1", sentence(1, 30)), ("2", "Short item"), ("3", sentence(1, 12) + " other end"), ("4", None), ("5", "!")]
    long = sentence(5, 3000).split()
    texts = [sentence(2) + " " + sentence(1, 30).upper() + ". " + sentence(3), "a short, item! short item", sentence(4), None,
             "", " ".join(long[:995] + sentence(1, 30).split() + long[995:]), sentence(1, 9)]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for shard in (decontamination.SHARD_WORDS, 1000):  # a shard's end inside a passage
        texts_found = decontamination._search_texts
        monkeypatch.setattr(decontamination, "SHARD_WORDS", shard)
        import pyarrow as pa
        found = texts_found(pa.array(texts), decontamination.index_items(items)).to_pylist()
        for text, row in zip(texts, found, strict=True):
            hit = {w for m in row["matches"] for w in range(m["start"], m["end"])}
            assert (row["n_words"], len(hit), {m["item"] for m in row["matches"]}) == brute_matches(text, items)
    docs = documents(spark, texts)
    rows = decontamination.find_matches(docs, benchmark).withColumn("hit", decontamination.words_hit(F.col("matches"))).collect()
    assert {r.doc_id: r.hit for r in rows} == {i: brute_matches(t, items)[1] for i, t in enumerate(texts)}
    kept = decontamination.remove_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {2, 3, 4, 6}
    assert decontamination.find_matches(docs, benchmark.limit(0)).where("size(matches) > 0").isEmpty()


def awkward_texts():
    return ["Hello, world. It's ÉTÉ!! <|endoftext|> x", None, "", " \n\t ", "İstanbul ΣΑΣ éa ,. .", "a b\x1cc",
            "word" * 3000, sentence(9, 2000), "don't STOP. A.B, 12,5 naïve.\r\n"]


def test_token_counts_and_files_round_trip(spark, tokenizer):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(tokenizer)
    texts = awkward_texts()
    want = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    docs = documents(spark, texts, [5, 3, None, 8, 1, 0, 2, 7, 7])
    counted = docs.select("text", count_tokens(F.col("text"), tokenizer).alias("n")).collect()
    assert [r.n for r in counted] == list(map(len, want))
    folder = new_workspace(spark, "tokens")
    write_token_files(docs.repartition(3), tokenizer, folder, end_id=2)
    rows = read_token_files(spark, folder).orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, 0, 1, 2, 3, 5, 7, 7, 8]
    read = {(r.doc_id, tuple(np.frombuffer(r.ids, "<u4"))) for r in rows}
    assert read == {(i, (*ids, 2)) for i, ids in zip([5, 3, None, 8, 1, 0, 2, 7, 7], want, strict=True)}
    assert [r.start for r in rows] == list(np.cumsum([0] + [r.n_tokens for r in rows[:-1]]))


@pytest.mark.parametrize("high", [2, 300, 50_000, 2**32])
def test_packed_ids_come_back(high):
    for size in (0, 1, 59, 61, 5000):
        ids = np.random.default_rng(size).integers(0, high, size).astype(np.uint64)
        assert (unpack(pack(ids)) == ids).all() and len(unpack(pack(ids))) == size


def linked(prints):
    """Components of fingerprints within two bits, by comparing all pairs."""
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p
    for a in prints:
        for b in prints:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= 2:
                root[max(find(a), find(b))] = min(find(a), find(b))
    return {p: find(p) for p in prints}


@pytest.mark.parametrize("crowd", [1000, 3])
def test_near_pairs_connect_like_all_pairs(spark, crowd):
    rng = random.Random(4)
    prints = {0, -1, 1 << 62, -(1 << 63)}
    for _ in range(12):
        base = rng.getrandbits(64) - 2**63
        prints |= {(base ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64))) for _ in range(8)}
    prints = {p - 2**64 if p >= 2**63 else p + 2**64 if p < -(2**63) else p for p in prints}
    frame = spark.createDataFrame([(p,) for p in prints], "fp long")
    found = {r.node: r.root for r in connected_components(near_duplicates.near_pairs(frame, crowd)).collect()}
    assert {p: found.get(p, p) for p in prints} == linked(prints)


def test_near_duplicate_groups_and_survivors(spark):
    base = sentence(1, 4000)
    texts = [base, base.replace("ka", "KA"), base + " end", sentence(2), None, "", "one two", "One  two\n", sentence(2)]
    docs = documents(spark, texts, [4, 2, 3, 9, 8, 7, 6, 5, None])
    groups = {r.doc_id: r.component_id for r in near_duplicates.find_near_duplicates(docs).collect()}
    assert groups == {4: 2, 2: 2, 3: 2, 9: 9, 8: 7, 7: 7, 6: 5, 5: 5, None: 9}
    kept = near_duplicates.keep_one_per_group(docs.union(docs))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 5, 7, 9]


def test_one_row_of_each_group_stays_where_keys_repeat(spark):
    texts = [sentence(1), sentence(2), sentence(2), sentence(3), sentence(3), sentence(4), sentence(4)]
    docs = documents(spark, texts, [1, 1, 2, 1, 1, None, None])
    kept = near_duplicates.keep_one_per_group(docs).collect()
    assert sorted((r.text, r.doc_id) for r in kept if r.doc_id) == sorted((sentence(i), 1) for i in (1, 2, 3))
    assert [r.text for r in kept if r.doc_id is None] == [sentence(4)]


def test_top_products_agree_with_sorting_all(spark, monkeypatch):
    monkeypatch.setattr("zonemetrics.llm.top_products.BLOCK_ROWS", 50)
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(400, 6)) * rng.exponential(1, (400, 1))).astype("float32").round(1)
    vectors[200:300] = vectors[7]  # ties
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [(1000, None, 0), (1001, [None] * 6, 0), (1002, [float("nan")] * 6, 0), (None, [9.0] * 6, 0)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score int").repartition(3)
    found = top_products(frame, F.col("vec_id") % 20 == 0, k=5).collect()
    whole = np.floor(64 * vectors.astype(float)).astype(int)
    want = set()
    for q in range(0, 400, 20):
        scores = whole @ whole[q]
        best = [j for j in np.lexsort((np.arange(400), -scores)) if j != q][:5]
        want |= {(q, rank, int(j), int(scores[j])) for rank, j in enumerate(best, 1)}
    assert set(map(tuple, found)) == want


def test_languages_of_held_out_texts(spark):
    syllables = {"aa": ["ka", "lo", "mi"], "bb": ["ter", "un", "sha"]}

    def text(lang, seed, words=40):
        rng = random.Random(seed)
        return " ".join("".join(rng.choice(syllables[lang]) for _ in range(3)) for _ in range(words))
    known = [(text(lang, i), lang) for lang in syllables for i in range(40)] + [(None, "aa"), ("x", None)]
    languages = learn_languages(spark.createDataFrame(known, "text string, lang string"))
    texts = [(text(lang, 1000 + i), lang) for lang in syllables for i in range(10)] + [(None, "und"), ("12 !", "und"), ("", "und")]
    found = spark.createDataFrame(texts, "text string, want string").select("want", identify_language(F.col("text"), languages).alias("f"))
    for row in found.collect():
        assert row.f.lang == row.want and 0 <= row.f.score <= 1 and row.f.rejected == (row.want == "und")
    assert learn_languages(spark.createDataFrame([], "text string, lang string")) == []


def test_quality_of_held_out_texts():
    good, bad = [sentence(i) for i in range(80)], [" ".join([w := sentence(i, 1)] * 60) for i in range(80)]
    model = quality.train(good[:60] + bad[:60], [True] * 60 + [False] * 60)
    assert min(quality.score(t, *model) for t in good[60:]) > max(quality.score(t, *model) for t in bad[60:])
    assert 0 <= quality.score(None, *model) <= 1
    long = sentence(3, 300_000)  # more than one part
    assert len(long) > quality.CHUNK and quality.score(long, *model) > 0.5
    assert quality.train([], [])[1] == 0


def test_mixed_sample_meets_targets(spark):
    rng = random.Random(2)
    rows = [(i, sentence(i, 20), rng.choice(["x", "x", "x", None]), rng.choice(["en", "en", "de"]), 0.0) for i in range(3000)]
    docs = spark.createDataFrame([*rows, (None, None, "x", "en", 0.0), (1, "", None, None, 0.0)],
                                 "doc_id long, text string, source string, lang string, probability double")
    targets = spark.createDataFrame([("source", "=x", 0.5), ("source", "", 0.5), ("lang", "=en", 0.5), ("lang", "=de", 0.5),
                                     ("topic", "=general", 1.0)], "margin string, value string, share double")
    drawn = mixing.mix(docs, targets=targets, explain=True).collect()
    assert 800 < len(drawn) < 2000
    assert abs(sum(r.source == "x" for r in drawn) / len(drawn) - 0.5) < 0.05
    assert abs(sum(r.lang == "en" for r in drawn) / len(drawn) - 0.5) < 0.05
    assert mixing.mix(docs).columns == docs.columns


def test_rare_values_are_taken_whole_and_thin_out_no_others(spark):
    rows = [(i, sentence(i, 20), f"s{i % 3}", "en" if i % 4 else "de") for i in range(1500)]
    rare = [(5000, sentence(1, 10), "rare", "en"), (5001, sentence(2, 10), "s1", None)]
    schema = "doc_id long, text string, source string, lang string"
    drawn = {r.doc_id: r.probability for r in mixing.mix(
        spark.createDataFrame(rows + rare, schema), explain=True, share=0.6).collect()}
    assert drawn[5000] == drawn[5001] == 1
    assert abs(len(drawn) / len(rows) - 0.6) < 0.05
    assert mixing.mix(spark.createDataFrame(rows, schema), share=1.0).count() == len(rows)


def test_empty_tables(spark, tokenizer):
    none = documents(spark, [])
    folder = new_workspace(spark, "no-tokens")
    write_token_files(none, tokenizer, folder)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for empty in (personal_data.find_personal_data(none), secret_scan.scan_versions(none, new_workspace(spark, "none")),
                  near_duplicates.find_near_duplicates(none), near_duplicates.keep_one_per_group(none), mixing.mix(none),
                  read_token_files(spark, folder), top_products(vectors, F.lit(True), 5)):
        assert empty.count() == 0




def test_tokens_of_every_letter_and_of_random_texts(tokenizer):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer)
    letters = [c for c in map(chr, range(0x110000)) if c.isalpha()]
    draw = np.random.default_rng(5)
    signs = list("aB,. \n\t1'<|>éİ́ड़中　")
    texts = ["".join(draw.choice(signs, n)) for n in draw.integers(0, 40, 3000)]
    texts += [f"a{c}b, {c}." for c in letters] + ["<|endoftext|> x <|ENDOFTEXT|>, A1.", None, "", "Word, " * 2000]
    got = [[] for _ in texts]
    for i, words in tokenizing.TextEncoder(tokenizer, list).encode(t or "" for t in texts):
        got[i] += sum(words, [])
    assert got == [e.ids for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_letters_before_signs_go_straight_to_the_model(tokenizer, monkeypatch):
    encoder = tokenizing.TextEncoder(tokenizer, list)
    whole, patterns = [], encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda texts: whole.extend(texts) or patterns(texts))
    letters = "abcdefghijé"
    words = [f"{a}{b}{c}{end}" for a in letters for b in letters for c in letters for end in ("", "!!", ").")]
    (_, found), = encoder.encode([" ".join(words)])
    assert list(found) == patterns(words)
    assert len(whole) < 20


def test_survivors_keep_columns_with_clashing_names(spark):
    passage = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([("b", passage, 7, 8, 9), ("a", "clean words", 1, 2, 3), (None, "clean words", 4, 5, 6)],
                                 "doc_id string, text string, n_words int, _found int, _key int")
    benchmark = spark.createDataFrame([("q", passage)], "item_id string, text string")
    clean = decontamination.remove_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert set(map(tuple, clean.collect())) == {(None, "clean words", 4, 5, 6), ("a", "clean words", 1, 2, 3)}
    single = near_duplicates.keep_one_per_group(docs)
    assert single.columns == docs.columns
    assert sorted(map(tuple, single.collect())) == [("a", "clean words", 1, 2, 3), ("b", passage, 7, 8, 9)]


def test_signs_are_no_letters_and_unknown_languages_reject_nothing():
    english = [language_id.Language("en", 1, b"the cat sat on the mat")]
    assert language_id.Identifier(english).identify("½ ² ①") == ("und", 0.0, 0.0)
    assert language_id.Identifier([]).identify("some words")[2] > language_id.NARROW


def test_very_long_vectors_take_part(spark):
    vectors = spark.createDataFrame([(1, [4e7, 0.0]), (2, [1.0, 0.0]), (3, [2.0, 0.0])], "vec_id long, embedding array<double>")
    found = top_products(vectors, F.col("vec_id") == 2, 2).collect()
    assert [(r.vec_id, r.score) for r in found] == [(1, int(4e7) * 64 * 64), (3, 2 * 64 * 64)]
    with pytest.raises(OverflowError):
        top_products(vectors.select("vec_id", F.transform("embedding", lambda x: x * 1e9).alias("embedding")), F.lit(True), 2)
