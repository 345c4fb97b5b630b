"""From raw documents to packed training tokens, in five stages.

Each stage takes all rows that the one before it kept, stored as Parquet. All but the last
return rows of the documents table with its columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonemetrics.llm.common import read_raw, store
from zonemetrics.llm.decontamination import remove_contaminated
from zonemetrics.llm.language_id import identify_language, learn_languages
from zonemetrics.llm.mixing import mix
from zonemetrics.llm.near_duplicates import keep_one_per_group
from zonemetrics.llm.queries import write_and_digest


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts whose language can't be told: those without letters, and those that fit two languages alike."""
    found = identify_language(F.col("text"), learn_languages(docs))
    return docs.where(~found["rejected"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_per_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark table."""
    return remove_contaminated(docs, read_raw(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that sources, languages and topics have their target shares."""
    return mix(docs, share=0.6)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the packed token files; returns each document's place in them and a checksum."""
    return write_and_digest(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table in ``sf_dir``."""
    docs = read_raw(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
