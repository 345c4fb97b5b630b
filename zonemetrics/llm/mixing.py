"""Sampling a corpus so that its tokens meet target shares by source, language and topic.

Tokens are summed per combination of the three. Iterative proportional fitting then
scales these cells, one margin after the other, until every margin has its target share of
a sample of the wanted size. Values with too few tokens for their target are taken whole.
A cell's inclusion probability is its fitted weight over the tokens it has; each document is
drawn by a hash of its key and text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonemetrics.llm.common import store

MARGINS = ("source", "lang", "topic")
#: Topic: words that tell it; the first that fits counts, else "general".
TOPICS = {
    "legal": r"(?i)\b(?:licen[cs]ed?|copyright|warrant(?:y|ies)|liability)\b",
    "technical": r"(?i)\b(?:api|function|password|server|software|token|version)\b",
    "contact": r"(?i)\b(?:address|call|contact|e-?mail|phone)\b|@",
    "tabular": r"\|[^|\n]*\|[^|\n]*\|",
}


def topic_of(text: Column) -> Column:
    found = F.when(F.lit(False), "")
    for topic, pattern in TOPICS.items():
        found = found.when(text.rlike(pattern), topic)
    return found.otherwise("general")


def _cell(margins: Sequence[str]) -> list[Column]:
    """Keys of a row's cell; a null has a key of its own, unlike that of any text."""
    return [F.coalesce(F.concat(F.lit("="), F.col(m).cast("string")), F.lit("")).alias(f"_{m}") for m in margins]


def count_cells(docs: DataFrame, tokens: Column, margins: Sequence[str] = MARGINS) -> DataFrame:
    """``tokens`` per combination of the margins' values, in columns with a leading underscore."""
    return docs.select(*_cell(margins), tokens.cast("double").alias("tokens")).groupBy(
        *(f"_{m}" for m in margins)).agg(F.sum("tokens").alias("tokens")).where("tokens > 0")


def tempered_targets(cells: DataFrame, power: float, margins: Sequence[str] = MARGINS) -> DataFrame:
    """Target shares (margin, value, share): today's shares to a power below 1, so small values gain."""
    shares = [cells.groupBy(F.col(f"_{m}").alias("value")).agg((F.sum("tokens") ** power).alias("share"))
              .select(F.lit(m).alias("margin"), "value", "share") for m in margins]
    whole = shares[0]
    for more in shares[1:]:
        whole = whole.union(more)
    total = whole.groupBy("margin").agg(F.sum("share").alias("total"))
    return whole.join(total, "margin").select("margin", "value", (F.col("share") / F.col("total")).alias("share"))


def words_to_draw(cells: DataFrame, targets: DataFrame, share: float, margins: Sequence[str] = MARGINS) -> DataFrame:
    """Tokens to draw (margin, value, goal, whole) for a sample of ``share`` of all tokens in ``cells``.

    A value with fewer tokens than its target asks for is taken ``whole``; the other values
    of its margin share the rest of the sample in proportion to their targets.
    """
    have = [cells.groupBy(F.col(f"_{m}").alias("value")).agg(F.sum("tokens").alias("have"))
            .select(F.lit(m).alias("margin"), "value", "have") for m in margins]
    values = have[0]
    for more in have[1:]:
        values = values.union(more)
    values = store(values.join(targets, ["margin", "value"]), "margin-values")
    size = share * (cells.agg(F.sum("tokens")).first()[0] or 0.0)
    scale, before = dict.fromkeys(margins, 0.0), None
    while True:
        wanted = F.lit(0.0)
        for margin in margins:
            wanted = F.when(F.col("margin") == margin, F.col("share") * scale[margin]).otherwise(wanted)
        whole = wanted >= F.col("have")
        sums = values.groupBy("margin").agg(
            F.sum(F.when(whole, F.col("have")).otherwise(0.0)).alias("taken"),
            F.sum(F.when(whole, 0.0).otherwise(F.col("share"))).alias("open"), F.count_if(whole).alias("n")).collect()
        now = {r["margin"]: r["n"] for r in sums}
        if now == before:
            return values.select("margin", "value", F.least(wanted, "have").alias("goal"), whole.alias("whole"))
        before = now
        # never less than before, so a value once taken whole stays so and the loop ends
        scale |= {r["margin"]: max(scale[r["margin"]], (size - r["taken"]) / r["open"]) for r in sums if r["open"] > 0}


def rake(cells: DataFrame, goals: DataFrame, margins: Sequence[str] = MARGINS, rounds: int = 20,
         tolerance: float = 1e-3) -> DataFrame:
    """``cells`` with ``weight``: tokens to draw, never more than there are, that fit the goals of every margin.

    Cells of a value that is taken whole are drawn whole. Stops when no value is off by more
    than ``tolerance`` of its goal. Every round is stored, so the plan doesn't grow.
    """
    cells = cells.withColumn("weight", F.col("tokens")).withColumn("whole", F.lit(False))
    for _ in range(rounds):
        for i, margin in enumerate(margins):
            now = cells.groupBy(f"_{margin}").agg(F.sum("weight").alias("now"))
            goal = goals.where(F.col("margin") == margin).select(
                F.col("value").alias(f"_{margin}"), "goal", F.col("whole").alias("all"))
            factor = now.join(goal, f"_{margin}").select(
                f"_{margin}", (F.col("goal") / F.col("now")).alias("factor"), "all")
            off = F.abs(F.col("factor") - 1)
            cells = (cells.join(factor, f"_{margin}")
                     .withColumn("weight", F.least(F.col("weight") * F.col("factor"), "tokens"))
                     .withColumn("whole", F.col("whole") | F.col("all"))
                     .withColumn("off", F.greatest(F.col("off"), off) if i else off).drop("factor", "all"))
        cells = store(cells, "raked-cells")
        if (cells.agg(F.max("off")).first()[0] or 0) <= tolerance:
            break
    return cells.withColumn("weight", F.when(F.col("whole"), F.col("tokens")).otherwise(F.col("weight"))).drop("off", "whole")


def inclusion(cells: DataFrame, targets: DataFrame, share: float, margins: Sequence[str] = MARGINS) -> DataFrame:
    """``cells`` with ``probability``, at most 1, for a sample of ``share`` of their tokens.

    Cells with a value that has no target are left out. Values too small for their target
    are taken whole, so they don't lower the probabilities of all others.
    """
    for margin in margins:
        wanted = targets.where((F.col("margin") == margin) & (F.col("share") > 0))
        cells = cells.join(wanted.select(F.col("value").alias(f"_{margin}")), f"_{margin}", "left_semi")
    cells = store(cells, "wanted-cells")
    raked = rake(cells, words_to_draw(cells, targets, share, margins), margins)
    return raked.withColumn("probability", F.col("weight") / F.col("tokens"))


def _draw(docs: DataFrame, share: float, power: float, targets: DataFrame | None, seed: int, id_col: str,
          text_col: str) -> DataFrame:
    """The drawn rows, whole in column ``row``, with ``topic`` and ``probability``."""
    labelled = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                           *(F.col(m) for m in MARGINS if m != "topic"),
                           topic_of(F.coalesce(F.col(text_col), F.lit(""))).alias("topic"))
    cells = store(count_cells(labelled, F.regexp_count("text", F.lit(r"\S+"))), "token-cells")
    targets = store(tempered_targets(cells, power), "targets") if targets is None else targets
    chances = store(inclusion(cells, targets, share).select(*(f"_{m}" for m in MARGINS), "probability"), "inclusion")
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id", "text"), 11) / float(1 << 53)
    return (labelled.where(F.col("text").rlike(r"\S")).select("*", *_cell(MARGINS))
            .join(chances, [f"_{m}" for m in MARGINS]).where(place < F.col("probability"))
            .select("row", "topic", "probability"))


def mix(docs: DataFrame, power: float = 0.9, targets: DataFrame | None = None, seed: int = 0,
        id_col: str = "doc_id", text_col: str = "text", explain: bool = False, share: float = 0.5) -> DataFrame:
    """A sample of ``docs`` whose words meet the targets by source, language and topic.

    ``share``: how much of all words with a target to draw. The larger it is, the more values
    have too few words for their target; these are taken whole, and the others fill the sample.
    ``targets`` has margin, value (with a leading ``=``) and share; without it, today's shares
    to the ``power`` are aimed at. Nulls in a margin are a value of their own. Texts without
    words weigh nothing and are left out. Rows that are equal in key and text are drawn
    together. With ``explain``, columns ``topic`` and ``probability`` are added, or replaced.
    """
    drawn = _draw(docs, share, power, targets, seed, id_col, text_col)
    if not explain:
        return drawn.select("row.*")
    return drawn.select(*(F.col("row")[c].alias(c) for c in docs.columns if c not in ("topic", "probability")),
                        "topic", "probability")
