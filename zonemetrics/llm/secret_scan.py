"""Secret scanning with a ledger of text versions that were scanned before.

Every version of a text is addressed by its content (SHA-256). The ledger keeps,
for each address and rule version, what the rules found there. A run scans only
the addresses that the ledger lacks and then joins the findings back to every row
that holds such a text, so copies and unchanged files cost no second scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zonemetrics.llm.common import find_spans

#: Raise it with every change to the rules: all texts are then scanned again.
RULE_VERSION = 1

_ASSIGN = (r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
           r"""([A-Za-z0-9+/_.=-]+)""")

#: Kind: pattern, and the least length of its first group (0: no such test).
RULES = {
    "assign": (_ASSIGN, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0),
    "hex": (r"[0-9a-f]{32,}", 0),
    "github": (r"gh[opsur]_[A-Za-z0-9]{36,}", 0),
    "jwt": (r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0),
    "private_key": (r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----", 0),
}
LEDGER_SCHEMA = "blob binary, rule_version int, findings array<struct<start:bigint,rank:int,kind:string,end:bigint>>"


def content_address(text: Column) -> Column:
    """SHA-256 of the text; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def scan_text(text: Column) -> Column:
    """What the rules find in a text: (start, rank of the rule, kind, end), by start, then rank."""
    def of_kind(rank: int, kind: str, pattern: str, least: int) -> Column:
        spans = find_spans(F.coalesce(text, F.lit("")), pattern)
        if least:
            spans = F.filter(spans, lambda s: F.length(F.regexp_extract(s["match"], pattern, 1)) >= least)
        return F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), s["end"].alias("end")))

    return F.array_sort(F.concat(*(of_kind(i, kind, *rule) for i, (kind, rule) in enumerate(RULES.items()))))


def scan_versions(versions: DataFrame, ledger: str, text_col: str = "text") -> DataFrame:
    """Find secrets in every row's text, scanning only texts that the ledger at ``ledger`` lacks.

    Returns the rows of ``versions`` without the text, plus ``findings``. Each row
    counts for itself, repeated rows and null keys included; a null text is an empty
    one. ``versions`` may have any other columns but ``findings``, ``blob`` and
    ``rule_version``. New findings are appended to the ledger, which may not exist yet.
    """
    spark = versions.sparkSession
    columns = StructType.fromDDL(LEDGER_SCHEMA)
    (spark.range(0).select(*(F.lit(None).cast(c.dataType).alias(c.name) for c in columns))
     .write.mode("append").parquet(ledger))

    def known() -> DataFrame:
        rows = spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
        return rows.where(F.col("rule_version") == RULE_VERSION)

    texts = versions.select(content_address(F.col(text_col)).alias("blob"), F.col(text_col).alias("text"))
    unseen = texts.dropDuplicates(["blob"]).join(known().select("blob"), "blob", "left_anti")
    (unseen.select("blob", F.lit(RULE_VERSION).alias("rule_version"), scan_text(F.col("text")).alias("findings"))
     .write.mode("append").parquet(ledger))

    found = known().where(F.size("findings") > 0).select(F.col("blob").alias("_blob"), "findings")
    rows = versions.withColumn("_blob", content_address(F.col(text_col))).drop(text_col, "findings")
    empty = F.array().cast(found.schema["findings"].dataType)
    return rows.join(found, "_blob", "left").withColumn("findings", F.coalesce("findings", empty)).drop("_blob")
