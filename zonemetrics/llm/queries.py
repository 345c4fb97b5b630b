"""One query per corpus operator: (spark, folder of the tables) -> DataFrame with a digest per row."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonemetrics.llm import (
    decontamination,
    language_id,
    mixing,
    personal_data,
    quality,
    secret_scan,
    token_files,
)
from zonemetrics.llm.common import read_raw
from zonemetrics.llm.graph_search import nearest_vectors
from zonemetrics.llm.lexical_search import rank_documents
from zonemetrics.llm.near_duplicates import find_near_duplicates
from zonemetrics.llm.token_counts import count_tokens
from zonemetrics.llm.top_products import top_products
from zonemetrics.session import new_workspace


def _tokenizer() -> str:
    """The tokenizer of these queries, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _listed(spans: Column, kinds) -> Column:
    """kind:start:end of each span, joined by commas."""
    names = F.array(*map(F.lit, kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def _count(spans: Column, kind: int | str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data per document: counts and a digest of the strict spans, and all spans found."""
    docs = read_raw(spark, root, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs)
    kinds = personal_data.KINDS
    strict = F.filter("spans", lambda s: s["strict"])
    counts = [_count(strict, i).alias(f"n_{kind}") for i, kind in enumerate(kinds)]
    return found.select("doc_id", *counts, F.sha2(_listed(strict, kinds), 256).alias("base_sha256"),
                        _listed(F.col("spans"), kinds).alias("spans"))


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """Secrets per document: counts and a digest of the common kinds, and all spans found."""
    docs = read_raw(spark, root, "documents").select("doc_id", "text")
    found = secret_scan.scan_versions(docs, new_workspace(spark, "secret-ledger"))
    common = ("assign", "access", "hex")
    counts = [_count(F.col("findings"), kind).alias(f"n_{kind}") for kind in common]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    base = F.filter("findings", lambda s: s["kind"].isin(*common))
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("findings")).alias("spans"))


def token_counts_per_document(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 2,048 tokens."""
    tokens = count_tokens(F.col("text"), tokenizer or _tokenizer())
    docs = read_raw(spark, root, "documents")
    return (docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        tokens.alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > 2048))


def write_and_digest(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write documents as packed token ids, each closed by id 2, and read the files back.

    Returns where each document starts, its length and a checksum of its ids.
    """
    folder = new_workspace(docs.sparkSession, "token-files")
    token_files.write_token_files(docs, tokenizer or _tokenizer(), folder, end_id=2)
    return (token_files.read_token_files(docs.sparkSession, folder)
            .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))


def token_file_digests(spark: SparkSession, root: str) -> DataFrame:
    """The whole corpus as packed token files: place, length and checksum of each document."""
    return write_and_digest(read_raw(spark, root, "documents"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that lie in benchmark passages, and the items these come from."""
    found = decontamination.find_matches(read_raw(spark, root, "documents"), read_raw(spark, root, "benchmark"))
    items = F.array_compact(F.array_distinct(F.transform("matches", lambda m: m["item"])))
    hit = decontamination.words_hit(F.col("matches"))
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort(items), ","), 256).alias("items_sha256"),
                        (hit > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of each document and the group of near-duplicates that it belongs to."""
    found = find_near_duplicates(read_raw(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def top_inner_products(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors by inner product for every twentieth vector."""
    vectors = read_raw(spark, root, "embeddings")
    return top_products(vectors, F.col("vec_id") % 20 == 0, k=20)


def _fold(folds: int) -> Column:
    """Which of so many folds a document belongs to."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, by a model that never sees the fold held out for its test."""
    docs = read_raw(spark, root, "documents").select("doc_id", "text")
    labels = read_raw(spark, root, "labels").select("doc_id", "quality")
    model = quality.learn_quality(docs, labels.where(_fold(5) != 0))
    score = quality.quality_score(F.col("text"), spark.sparkContext.broadcast(model))
    return (docs.select("doc_id", (_fold(5) == 0).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, by samples that leave out the fold held out for its test."""
    docs = read_raw(spark, root, "documents")
    languages = language_id.learn_languages(docs.where(_fold(4) != 2))
    return (docs.select("doc_id", (_fold(4) == 2).alias("held_out"),
                        language_id.identify_language(F.col("text"), languages).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents drawn so that sources, languages and topics have tempered shares of all words."""
    drawn = mixing.mix(read_raw(spark, root, "documents"), explain=True, share=0.6)
    return drawn.select("doc_id", "source", "lang", "topic", "probability")


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that score highest for the words of each benchmark item."""
    return rank_documents(read_raw(spark, root, "documents"), read_raw(spark, root, "benchmark"))


def nearest_by_graph(spark: SparkSession, root: str) -> DataFrame:
    """About the 20 nearest vectors by inner product for every twentieth vector, found along a graph."""
    return nearest_vectors(read_raw(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, k=20)
