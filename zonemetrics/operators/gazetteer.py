"""Gazetteer lookup of addresses that contain typing errors.

Each gazetteer address is indexed by three pieces of its text. Two typing errors leave at least
one piece as it is, moved by two characters at most. So an equality join on pieces finds every
address within reach, and only those are compared letter by letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_ERRORS = 2


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _start(size: Column, number: Column, errors: int) -> Column:
    """Where piece ``number`` of a text of ``size`` characters starts (from 0)."""
    return F.floor(size * number / (errors + 1)).cast("int")


def _piece(text: Column, size: Column, number: Column, shift: Column, errors: int) -> Column:
    """What ``text`` has in place of piece ``number`` of a text of ``size``, moved by ``shift``; null beyond its ends."""
    start = _start(size, number, errors)
    length = _start(size, number + 1, errors) - start
    return F.when((size >= 0) & (start + shift >= 0) & (start + shift + length <= F.length(text)),
                  F.struct(size.alias("size"), number.alias("number"), F.substring(text, start + shift + 1, length).alias("piece")))


def _indexed(key: Column, errors: int) -> Column:
    return F.transform(F.sequence(F.lit(0), F.lit(errors)), lambda n: _piece(key, F.length(key), n, F.lit(0), errors))


def _looked_up(text: Column, errors: int) -> Column:
    """All pieces that an address within ``errors`` of ``text`` may have left in it."""
    moves = F.sequence(F.lit(-errors), F.lit(errors))
    found = F.transform(moves, lambda more: F.flatten(F.transform(moves, lambda shift: F.transform(
        F.sequence(F.lit(0), F.lit(errors)), lambda n: _piece(text, F.length(text) + more, n, shift, errors)))))
    return F.array_distinct(F.array_compact(F.flatten(found)))


def match_misspelt(texts: DataFrame, gazetteer: DataFrame, text_col: str = "texte", errors: int = MOST_ERRORS) -> DataFrame:
    """Add the gazetteer address nearest in spelling to each row: adresse_key, distance, lon, lat.

    ``gazetteer`` has adresse_key, place_id, lon, lat and score. An address matches if it has the
    same digits in the same order (house numbers and postcodes are never guessed) and at most
    ``errors`` characters must be inserted, deleted or replaced. The smallest distance wins, then the
    greatest score, then the smallest place_id. Without a match the new columns are null.
    """
    text, key = F.col("_text"), F.col("adresse_key")
    asked = texts.select(F.col(text_col).alias("_text")).where(text.isNotNull()).distinct()
    asked = asked.select("_text", _digits(text).alias("digits"), F.explode(_looked_up(text, errors)).alias("p")).select("_text", "digits", "p.*")
    held = (gazetteer.where(key.isNotNull()).select("adresse_key", "place_id", "lon", "lat", "score", _digits(key).alias("digits"),
                                                    F.explode(_indexed(key, errors)).alias("p")).select("*", "p.*").drop("p"))
    near = (asked.join(held, ["digits", "size", "number", "piece"])
            .withColumn("distance", F.levenshtein(text, key, errors)).where("distance >= 0"))
    order = F.struct("distance", F.col("score").isNull().alias("unrated"), (-F.col("score")).alias("rating"), "place_id")
    best = near.groupBy("_text").agg(F.min_by(F.struct("adresse_key", "distance", "lon", "lat"), order).alias("best"))
    return texts.join(best, F.col(text_col) == text, "left").select(*texts.columns, "best.*")
