"""Scalar column expressions: number parsing, rounding, codes, labels and bands.

Everything here returns a ``Column`` built from Spark built-ins, so it stays
inside whole-stage code generation. Raw text is parsed strictly: ANSI mode is on
in Spark 4, so every conversion of untrusted text goes through a validating
regular expression or a ``try_`` function.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with a point: optional sign, digits, optional fraction,
# optional exponent. Rejects decimal commas, inner spaces, 'nan' and 'inf'.
NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
NUMBER_PATTERN = f"^{NUMBER}$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# District numbering of the city: postcodes 75001-75020, commune codes 751 + two digits.
POSTCODE_BASE = 75000
FIRST_ZONE, LAST_ZONE = 1, 20
COMMUNE_CODE_PATTERN = r"^751[0-9]{2}$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (tabs, newlines too)."""
    return F.regexp_replace(_c(col), r"^\s+|\s+$", "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def trimmed_match(text: Column, pattern: str, read: Callable[[Column], Column]) -> Column:
    """``read`` of the text without surrounding white space, if all of that is ``pattern``; else null."""
    return let(F.regexp_extract(text, rf"^\s*({pattern})\s*\z", 1), lambda t: F.when(t != "", read(t)))


def parse_number(col: Column | str) -> Column:
    """Trimmed text read as a finite double; anything else (decimal comma, empty, NaN) is null.

    Whole numbers in their usual notation, which are most of them, need no regular expression.
    """
    text = _c(col).cast("string")
    whole = text.try_cast("long")
    value = trimmed_match(text, NUMBER, lambda t: t.try_cast("double"))
    other = let(value, lambda v: F.when(F.abs(v) < F.lit(float("inf")), v))
    return F.when(whole.cast("string") == text, whole.cast("double")).otherwise(other)


def iso_date(text: Column) -> Column:
    """'YYYY-MM-DD' text as a date; any other shape or an impossible date gives null."""
    date = text.try_cast("date")
    other = trimmed_match(text, "[0-9]{4}-[0-9]{2}-[0-9]{2}", lambda t: F.try_to_date(t, "yyyy-MM-dd"))
    return F.when((F.length(text) == 10) & (date.cast("string") == text), date).otherwise(other)


def parse_integer(col: Column | str) -> Column:
    """Trimmed text read as a whole number (no fraction), else null."""
    text = strip_ws(_c(col).cast("string"))
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("long"))


def round_half_even(col: Column | str, digits: int) -> Column:
    """Round a double to ``digits`` decimals, halves to even, as pandas and DuckDB's round_even do."""
    scale = float(10 ** digits)
    return F.rint(_c(col) * F.lit(scale)) / F.lit(scale)


def ratio_round_half_up(num: Column | str, den: Column | str, digits: int) -> Column:
    """``num / den`` rounded to ``digits`` decimals, halves away from zero, exactly.

    Both inputs are whole numbers of up to 30 digits; the rounding is done in whole decimals,
    so no binary floating-point tie is ever misjudged. Ratios too large for a double to
    have decimals aren't rounded. Null when ``den`` is null or 0. Numbers of usual size
    need no decimals: all steps are exact in 64 bits.
    """
    n = _c(num).cast("decimal(38,0)")
    d = _c(den).cast("decimal(38,0)")
    scale = 10 ** digits
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    an, ad = F.abs(n), F.abs(d)
    ratio = n.cast("double") / F.nullif(d, F.lit(0)).cast("double")
    small = F.abs(ratio) < 1e15 / scale
    q = (an * F.lit(2 * scale) + ad).cast("double") / F.nullif(ad * F.lit(2), F.lit(0)).cast("double")
    whole = F.floor(F.when(small, q)).cast("decimal(20,0)")
    # floor of an exact rational: correct it with integer arithmetic in case the
    # double division landed on the wrong side of an integer.
    whole = F.when((whole * ad * 2) > (an * F.lit(2 * scale) + ad), whole - 1).otherwise(whole)
    whole = F.when(((whole + 1) * ad * 2) <= (an * F.lit(2 * scale) + ad), whole + 1).otherwise(whole)
    exact = F.when(small, sign * whole.cast("double") / F.lit(float(scale))).otherwise(ratio)
    ln, ld, most = _c(num).try_cast("long"), _c(den).try_cast("long"), 10 ** (15 - digits) - 1
    doubled = F.abs(ln) * F.lit(2 * scale) + ld
    rounded = (doubled - doubled % (ld * 2)) / (ld * 2)  # a multiple, so the quotient is whole
    return F.when(ln.between(-most, most) & ld.between(1, most),
                  F.when(ln < 0, -rounded).otherwise(rounded) / F.lit(float(scale))).otherwise(exact)


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double, null when ``den`` is 0 or null (no division error under ANSI)."""
    return F.try_divide(_c(num).cast("double"), F.when(_c(den) != 0, _c(den).cast("double")))


def zone_label(zone: Column | str) -> Column:
    """District name: '1er' for 1, '<n>e' otherwise."""
    z = _c(zone)
    return F.when(z == 1, F.lit("1er")).otherwise(F.concat(z.cast("string"), F.lit("e")))


def zone_label_or_number(zone: Column | str) -> Column:
    """'1er', '<n>e' for 2-20, and the bare number as text for anything else."""
    z = _c(zone)
    return (F.when(z == 1, F.lit("1er"))
            .when(z.between(2, LAST_ZONE), F.concat(z.cast("string"), F.lit("e")))
            .otherwise(z.cast("string")))


def zone_from_postcode(code: Column | str) -> Column:
    """Postcodes 75001-75020 (read as numbers) become districts 1-20; others null."""
    text = _c(code).cast("string")
    whole, bounds = text.try_cast("long"), (POSTCODE_BASE + FIRST_ZONE, POSTCODE_BASE + LAST_ZONE)
    other = let(parse_number(text), lambda value: F.when(
        value.between(*bounds) & (value == F.floor(value)), (value - POSTCODE_BASE).cast("int")))
    return F.when(whole.cast("string") == text, F.when(whole.between(*bounds), (whole - POSTCODE_BASE).cast("int"))).otherwise(other)


def padded_code(col: Column | str, width: int) -> Column:
    """Trimmed code, left-padded with zeros only when shorter than ``width`` (never truncated)."""
    code = strip_ws(_c(col))
    return F.when(F.length(code) < width, F.lpad(code, width, "0")).otherwise(code)


def zone_from_commune_code(code: Column) -> Column:
    """District number for a commune code '751' + two digits, else null."""
    return F.when(code.rlike(COMMUNE_CODE_PATTERN), F.substring(code, 4, 2).cast("int"))


def room_class(rooms: Column | str) -> Column:
    """Room count truncated toward zero: up to 1 'T1', 2-4 'T2'-'T4', above 4 'T5+'; null stays null."""
    n = F.when(_c(rooms).isNotNull(), F.when(_c(rooms) < 0, F.ceil(_c(rooms))).otherwise(F.floor(_c(rooms))))
    return (F.when(n.isNull(), F.lit(None).cast("string"))
            .when(n <= 1, F.lit("T1"))
            .when(n == 2, F.lit("T2"))
            .when(n == 3, F.lit("T3"))
            .when(n == 4, F.lit("T4"))
            .otherwise(F.lit("T5+")))


# Market segment bands on the median price per m2 (upper bounds exclusive of the band above).
SEGMENT_PREMIUM_ABOVE = 12000
SEGMENT_INTERMEDIATE_ABOVE = 9000


def market_segment(price: Column | str) -> Column:
    p = _c(price)
    return (F.when(p > SEGMENT_PREMIUM_ABOVE, F.lit("premium"))
            .when(p > SEGMENT_INTERMEDIATE_ABOVE, F.lit("intermediaire"))
            .otherwise(F.lit("accessible")))


def price_trend(change: Column | str) -> Column:
    """Trend label from the yearly change in percent; null is 'inconnu'."""
    c = _c(change)
    return (F.when(c.isNull(), F.lit("inconnu"))
            .when(c > 5, F.lit("forte_hausse"))
            .when(c > 0, F.lit("hausse"))
            .when(c > -5, F.lit("baisse"))
            .otherwise(F.lit("forte_baisse")))


def air_band(index: Column | str) -> Column:
    """Air-quality band: up to 25 'bon', 50 'moyen', 75 'mauvais', above 'tres_mauvais'; null stays null."""
    a = _c(index)
    return (F.when(a.isNull(), F.lit(None).cast("string"))
            .when(a <= 25, F.lit("bon"))
            .when(a <= 50, F.lit("moyen"))
            .when(a <= 75, F.lit("mauvais"))
            .otherwise(F.lit("tres_mauvais")))


def mobility_band(mean_bikes: Column | str) -> Column:
    """Bike availability band: below 2 'critique', below 5 'tendu', else (null too) 'normal'."""
    m = _c(mean_bikes)
    return (F.when(m < 2, F.lit("critique"))
            .when(m < 5, F.lit("tendu"))
            .otherwise(F.lit("normal")))


def parse_lat_lon(text: Column | str) -> tuple[Column, Column]:
    """Split '"lat, lon"' at the first comma into (lon, lat) finite doubles; both null if either fails."""
    t = _c(text)
    has_comma = F.instr(t, ",") > 0
    lat = parse_number(F.when(has_comma, F.substring_index(t, ",", 1)))
    lon = parse_number(F.when(has_comma, F.regexp_replace(t, r"^[^,]*,", "")))
    ok = lat.isNotNull() & lon.isNotNull()
    return F.when(ok, lon), F.when(ok, lat)


def _address_part(col: Column) -> Column:
    part = strip_ws(col.cast("string"))
    return F.when((part != "") & (F.lower(part) != "nan"), part)


def build_address(number: Column | str, street_type: Column | str, street: Column | str,
                  postcode: Column | str) -> Column:
    """'<number> <type> <street>, <postcode> Paris' skipping blank and 'nan' parts; null when empty."""
    voie = F.concat_ws(" ", _address_part(_c(number)), _address_part(_c(street_type)), _address_part(_c(street)))
    cp = _address_part(_c(postcode))
    full = strip_ws(F.concat(voie, F.when(cp.isNotNull(), F.concat(F.lit(", "), cp, F.lit(" Paris"))).otherwise(F.lit(""))))
    return F.when(full != "", full)


def address_key(text: Column | str) -> Column:
    """Address lookup key: outer white space removed, inner runs collapsed to one space, upper case."""
    return F.upper(F.regexp_replace(strip_ws(_c(text)), r"\s+", " "))
