"""Personal data in texts: overlapping candidates, scored by boosted trees on format and context.

Generators propose spans with high recall. Spans of a strict format (a full e-mail
address, an IP address in range, a card number with a right check digit, a phone
number with its plus sign) are always kept. The other candidates look like them but
fail the strict form: a phone number without the plus, an address with an accented
letter, a card number of 15 digits. Nothing is known about these, so they teach nothing. Boosted trees learn what
personal data looks like from the strict spans of the same corpus, with what makes them
strict hidden, and what it doesn't look like from candidates that can't be personal data,
such as dates and digits within a code. A threshold per kind, calibrated to a wanted
precision on these two, decides which of the others are added. A number of a card's
length without a right check digit is no candidate: nothing else tells it from a card.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonemetrics.llm import boosting
from zonemetrics.llm.common import find_spans, let, store

KINDS = ("email", "ip", "card", "phone")

# Strict forms. Possessive quantifiers and the look-behind (a match starts where a run
# starts, or where the previous match ended) keep the search linear on long runs.
_STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Loose forms: an address with letters of any script, an apostrophe or a quoted name, without
# the punctuation around it; and any run of digits with the usual separators.
_LOOSE_ADDRESS = (r"(?:\G|(?<![\p{L}\p{M}\p{N}._%+-]))[\p{L}\p{M}\p{N}._%+-]++(?:['\u2019][\p{L}\p{M}\p{N}._%+-]++){0,2}+"
                  r"\"?+@[\p{L}\p{M}\p{N}-]++(?:\.[\p{L}\p{M}\p{N}-]++)*+")
_LOOSE_NUMBER = r"(?<![0-9])[0-9(][0-9().\x20-]{5,}[0-9]"
# Numbers that can't be personal data: dates, with or without a time, and one group of too many digits.
_DAY, _MONTH, _YEAR = "(?:0?[1-9]|[12][0-9]|3[01])", "(?:0?[1-9]|1[0-2])", "(?:19|20)[0-9]{2}"
_NO_PERSONAL_NUMBER = (rf"^(?:{_YEAR}([.\x20-]){_MONTH}\1{_DAY}|{_DAY}([.\x20-]){_MONTH}\2{_YEAR}"
                       r"|(?:19|20)[0-9]{2}(?:0[1-9]|1[0-2])(?:0[1-9]|[12][0-9]|3[01])(?:[01][0-9][0-5][0-9][0-5][0-9])?"
                       r"|[0-9]{20,})$")

_CANDIDATE = ("array<struct<kind:int,start:bigint,end:bigint,strict:boolean,"
              "ruled_out:boolean,levels:array<int>>>")
CONTEXT = 24


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _has_check_digit(number: Column) -> Column:
    """Luhn's test: from the right, every second digit doubled, digits summed, a multiple of ten."""
    digits = F.split(F.reverse(_digits(number)), "")
    values = F.transform(F.filter(digits, lambda d: d != ""), lambda d, i: let(
        d.cast("int") * (i % 2 + 1), lambda v: v - F.when(v > 9, 9).otherwise(0)))
    return F.aggregate(values, F.lit(0), lambda total, v: total + v) % 10 == 0


def _is_strict(kind: str, match: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: F.regexp_replace(part, "^0+(?=.)", "").rlike(
            "^(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.length(_digits(match)).between(16, 19) & _has_check_digit(match)
    if kind == "phone":
        return F.length(_digits(match)).between(8, 15)
    return F.lit(True)


def _kind_of_number(match: Column) -> Column:
    count = F.length(_digits(match))
    return (F.when(match.rlike(r"^[0-9]+(?:\.[0-9]+){3}$"), KINDS.index("ip"))
            .when(match.rlike("^00[1-9]") & (count <= 15), KINDS.index("phone"))  # 00 for the plus sign
            .when(count >= 13, KINDS.index("card")).otherwise(KINDS.index("phone")))


def _levels(text: Column, kind: Column, span: Column) -> Column:
    """Features of a candidate, each with a few levels; none tells the strict test itself.

    Kind, count of digits, separators, end of the last group, and what stands around it.
    """
    match = F.regexp_replace(span["match"], r"^(?:\+|00)?(?:[0-9]{1,2} )?", "")
    before = F.substring(text, (F.greatest(span["start"] - CONTEXT, F.lit(0)) + 1).cast("int"),
                         F.least(span["start"], F.lit(CONTEXT)).cast("int"))
    after = F.substring(text, (span["end"] + 1).cast("int"), F.lit(1))
    return F.array(
        kind,
        F.least(F.length(_digits(match)), F.lit(20)).cast("int"),
        F.least(F.length(F.regexp_replace(match, r"[^\x20().-]", "")), F.lit(6)).cast("int"),
        F.when(match.rlike(r"[\x20.-][0-9]{4}$"), 2).when(match.rlike("[0-9]$"), 1).otherwise(0),
        F.when(before == "", 0).when(before.rlike(r"\s$"), 1).when(before.rlike(r"[\p{L}0-9]$"), 2).otherwise(3),
        F.when(after == "", 0).when(after.rlike(r"\s"), 1).when(after.rlike(r"[\p{L}0-9]"), 2).otherwise(3),
        before.rlike("(?i)mail|phone|tel|call|contact|card|address").cast("int"))


def _is_ruled_out(text: Column, kind: Column, span: Column) -> Column:
    """Whether a candidate without the strict form can't be personal data at all."""
    match = span["match"]
    before = F.substring(text, F.greatest(span["start"] - 5, F.lit(0)).cast("int") + 1,
                         F.least(span["start"], F.lit(5)).cast("int"))
    after = F.substring(text, (span["end"] + 1).cast("int"), F.lit(1))
    # digits next to a letter belong to a code, but for "tel0..." and an extension "...x12"
    in_code = before.rlike(r"(?i)(?<=[a-z_])(?<!tel|fax|phone|call|card)$") | after.rlike("[A-WYZa-wyz_]")
    return (F.when(kind == KINDS.index("email"), ~match.rlike(r"@.*\."))
            .when(kind == KINDS.index("ip"), True)  # a part above 255
            .otherwise(in_code | (F.length(_digits(match)) < 7) | match.rlike(_NO_PERSONAL_NUMBER)))


def candidates(text: Column) -> Column:
    """All candidate spans of a text, overlapping ones included; null counts as empty."""
    text = F.coalesce(text, F.lit(""))

    def marked(spans: Column, kind, strict: bool) -> Column:
        return F.transform(spans, lambda s: F.struct(
            kind(s).alias("kind"), s["start"], s["end"], F.lit(strict).alias("strict"),
            (F.lit(False) if strict else _is_ruled_out(text, kind(s), s)).alias("ruled_out"),
            _levels(text, kind(s), s).alias("levels")))

    def strict(kind: str) -> Column:
        spans = F.filter(find_spans(text, _STRICT[kind]), lambda s: _is_strict(kind, s["match"]))
        return marked(spans, lambda _: F.lit(KINDS.index(kind)), True)

    def loose(certain: Column) -> Column:
        numbers = F.filter(find_spans(text, _LOOSE_NUMBER), lambda s: (
            (_kind_of_number(s["match"]) != KINDS.index("card")) | _has_check_digit(s["match"])))
        found = F.concat(
            marked(find_spans(text, _LOOSE_ADDRESS), lambda _: F.lit(KINDS.index("email")), False),
            marked(numbers, lambda s: _kind_of_number(s["match"]), False))
        # one that lies within a certain span says nothing new; one that reaches beyond it may be the whole
        return F.concat(certain, F.filter(found, lambda x: ~F.exists(
            certain, lambda c: (c["start"] <= x["start"]) & (x["end"] <= c["end"]))))

    some = text.rlike(r"@|[0-9][0-9().\x20-]{5}")
    return F.when(some, let(F.concat(*map(strict, KINDS)), loose)).otherwise(F.array().cast(_CANDIDATE))


def find_personal_data(docs: DataFrame, text_col: str = "text", precision: float = 0.95) -> DataFrame:
    """Spans of personal data in every row's text.

    Returns the rows of ``docs`` without the text, plus ``spans``: an array of (kind as
    its place in ``KINDS``, start, end, strict), sorted, in code points, end exclusive.
    Rows count for themselves, repeated ones and null keys included. A null or empty text
    has no spans. A table without any strict span adds none.

    ``precision``: the share of strict spans among all candidates above the threshold of which
    it is known whether they are personal data. Those that can't be are never added.
    """
    found = store(docs.withColumn("spans", candidates(F.col(text_col))).drop(text_col), "personal-data")
    # as many rows as combinations of feature levels, whatever the size of the corpus
    counts = (found.select(F.explode("spans").alias("s")).where("s.strict or s.ruled_out").groupBy("s.levels")
              .agg(F.count("*").alias("rows"), F.sum(F.col("s.strict").cast("int")).alias("positive")))
    cells = sorted(boosting.Cell(tuple(r["levels"]), r["rows"], r["positive"]) for r in counts.collect())
    trees = boosting.fit(cells)
    own = [[c for c in cells if c.levels[0] == kind] for kind in range(len(KINDS))]
    # a kind without strict spans goes by those of all kinds
    least = [boosting.threshold(some if any(c.positive for c in some) else cells, trees, precision) for some in own]

    def kept(span: Column) -> Column:
        score = boosting.score_column(trees, lambda i: F.get(span["levels"], F.lit(i)))
        enough = F.get(F.array(*map(F.lit, least)), span["kind"])
        return span["strict"] | (~span["ruled_out"] & (score >= enough))

    spans = F.transform(F.filter("spans", kept), lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["strict"].alias("strict")))
    return found.withColumn("spans", F.array_sort(spans))


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans are merged."""
    names = F.array(*(F.lit(f"[{kind.upper()}]") for kind in KINDS))
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))

    def pieces(all_spans: Column) -> Column:
        def piece(s: Column, i: Column) -> Column:
            done = F.coalesce(F.array_max(F.transform(F.slice(all_spans, F.lit(1), i), lambda x: x["end"])), F.lit(0))
            gap = F.substring(text, (done + 1).cast("int"), F.greatest(s["start"] - done, F.lit(0)).cast("int"))
            return F.concat(gap, F.when(s["start"] >= done, F.get(names, s["kind"])).otherwise(""))
        last = F.coalesce(F.array_max(F.transform(all_spans, lambda x: x["end"])), F.lit(0))
        rest = F.substring(text, (last + 1).cast("int"), F.length(text))
        return F.concat(F.array_join(F.transform(all_spans, piece), ""), rest)

    return let(ordered, pieces)
