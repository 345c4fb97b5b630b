"""Cleaning of raw property-sale lots into dwelling sales with a district and a price per m2.

Each yearly file (``source_year``) is cleaned on its own, in file row order:

1. prices, areas, postcodes and room counts are parsed as plain decimal numbers;
2. only 'Appartement' and 'Maison' lots are kept (case matters);
3. the district comes from postcodes 75001-75020; other rows are dropped;
4. price per m2 = price / area (null for a null or zero area);
5. the first remaining lot of each sale id is kept;
6. a missing price per m2 takes the exact median of its district and year;
7. prices per m2 outside 1,000-30,000 are dropped (nulls too).

:func:`clean_sales` returns the clean rows and a per-year report of what each
step removed. Both come from one tagged plan, so the counters always add up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonemetrics.functions.expressions import iso_date, parse_number, round_half_even, zone_from_postcode
from zonemetrics.operators.stats import exact_median
from zonemetrics.sources.tables import ORDER_COL

# Dwelling types kept by the cleaner, exactly as written in the national files.
DWELLING_TYPES = ("Appartement", "Maison")
# Accepted price per m2, bounds included.
MIN_PRICE_M2, MAX_PRICE_M2 = 1000.0, 30000.0

CLEAN_COLUMNS = ["annee", "id_mutation", "arrondissement", "prix_m2", "surface_reelle_bati",
                 "date_mutation", "type_local", "nombre_pieces_principales"]


def tag_sales(mutations: DataFrame) -> DataFrame:
    """Steps 1-4 as columns; ``mutations`` must carry the file-order column ``_ord``."""
    return mutations.select(
        F.col("source_year").cast("int").alias("annee"),
        "id_mutation",
        F.col(ORDER_COL),
        F.col("type_local"),
        F.col("type_local").isin(*DWELLING_TYPES).alias("_dwelling"),
        zone_from_postcode(F.col("code_postal")).alias("arrondissement"),
        parse_number(F.col("valeur_fonciere")).alias("_valeur"),
        parse_number(F.col("surface_reelle_bati")).alias("surface_reelle_bati"),
        parse_number(F.col("nombre_pieces_principales")).alias("nombre_pieces_principales"),
        iso_date(F.col("date_mutation")).alias("date_mutation"),
    ).withColumn("prix_m2", F.try_divide(F.col("_valeur"), F.when(F.col("surface_reelle_bati") != 0,
                                                                     F.col("surface_reelle_bati"))))


def first_per_sale(tagged: DataFrame) -> DataFrame:
    """Step 5 on rows that passed steps 2-3: the first lot per (year, sale id) in file order.

    A ``min_by`` aggregation (partial, map-side) rather than a window, so no full sort.
    """
    kept = tagged.where(F.col("_dwelling") & F.col("arrondissement").isNotNull())
    payload = F.struct(*[c for c in kept.columns if c not in ("annee", "id_mutation", "_dwelling", "_valeur", ORDER_COL)])
    firsts = kept.groupBy("annee", "id_mutation").agg(F.min_by(payload, F.col(ORDER_COL)).alias("_r"))
    return firsts.select("annee", "id_mutation", "_r.*")


def impute_and_filter(deduped: DataFrame, file: str = "annee") -> DataFrame:
    """Steps 6-7: fill null prices with the median of district and ``file``, then mark outliers.

    Also keeps ``_missing`` (price was null before step 6) for the quality report.
    """
    medians = exact_median(deduped, [file, "arrondissement"], "prix_m2", out="_med")
    filled = (deduped.join(medians, [file, "arrondissement"], "left")
              .withColumn("_missing", F.col("prix_m2").isNull())
              .withColumn("prix_m2", F.coalesce(F.col("prix_m2"), F.col("_med")))
              .withColumn("_kept", F.col("prix_m2").between(MIN_PRICE_M2, MAX_PRICE_M2)
                          & F.col("prix_m2").isNotNull()))
    return filled


def clean_rows(filled: DataFrame) -> DataFrame:
    return filled.where(F.col("_kept")).select(*CLEAN_COLUMNS)


def clean_sales(mutations: DataFrame, stage=None) -> tuple[DataFrame, DataFrame]:
    """Clean sale lots. Returns (clean rows, per-year quality report).

    ``stage``, when given, is applied to the two reused intermediate frames
    (the deduplicated lots and the imputed lots), e.g. to checkpoint them.
    """
    stage = stage or (lambda frame: frame)
    tagged = tag_sales(mutations)
    filled = stage(impute_and_filter(stage(first_per_sale(tagged))))
    return clean_rows(filled), quality_report(tagged, filled)


def quality_report(tagged: DataFrame, filled: DataFrame) -> DataFrame:
    """Per source year: rows in, rows removed by each step, rows out and retention.

    rows_in = non_dwelling + no_zone + duplicates + outliers + rows_out.
    """
    before = tagged.groupBy("annee").agg(
        F.count("*").alias("rows_in"),
        F.count_if(~F.col("_dwelling") | F.col("_dwelling").isNull()).alias("non_dwelling"),
        F.count_if(F.col("_dwelling") & F.col("arrondissement").isNull()).alias("no_zone"),
        F.count_if(F.col("_dwelling") & F.col("arrondissement").isNotNull()).alias("_located"))
    after = filled.groupBy("annee").agg(
        F.count("*").alias("_unique"),
        F.count_if(F.col("_missing")).alias("missing_price"),
        F.count_if(~F.col("_kept")).alias("outliers"),
        F.count_if(F.col("_kept")).alias("rows_out"))
    report = before.join(after, "annee", "left").fillna(0, ["_unique", "missing_price", "outliers", "rows_out"])
    return report.select(
        "annee", "rows_in", "non_dwelling", "no_zone",
        (F.col("_located") - F.col("_unique")).alias("duplicates"),
        "missing_price", "outliers", "rows_out",
        round_half_even(F.lit(100.0) * F.col("rows_out") / F.col("rows_in"), 1).alias("retention_pct"))
