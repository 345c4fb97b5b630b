"""Property-market aggregates over clean sales: yearly medians, trends, typology and the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonemetrics.functions.expressions import (LAST_ZONE, FIRST_ZONE, market_segment, price_trend, room_class,
                                               round_half_even, zone_label)
from zonemetrics.operators.stats import approx_median, exact_median

PRICE_COLUMNS = ["arrondissement", "annee", "nb_transactions", "prix_m2_median", "variation_pct"]


def yearly_prices(clean: DataFrame) -> DataFrame:
    """Median price per m2 per district and year, and the change from the previous year present."""
    return yearly_changes(yearly_medians(clean))


def yearly_medians(clean: DataFrame) -> DataFrame:
    """Unrounded median ``_med`` and number of sales per district and year."""
    return exact_median(clean, ["arrondissement", "annee"], "prix_m2", out="_med", count_col="nb_transactions")


def yearly_changes(med: DataFrame) -> DataFrame:
    """Prices of the given years, each compared with the district's previous one among them.

    The change uses unrounded medians; both outputs are rounded to 2 decimals, halves to even.
    The window is per district over its few yearly rows, after aggregation.
    """
    prev = F.lag("_med").over(Window.partitionBy("arrondissement").orderBy("annee"))
    return med.select(
        F.col("arrondissement").cast("int").alias("arrondissement"),
        F.col("annee").cast("int").alias("annee"),
        F.col("nb_transactions").cast("long").alias("nb_transactions"),
        round_half_even("_med", 2).alias("prix_m2_median"),
        round_half_even((F.col("_med") / prev - F.lit(1.0)) * F.lit(100.0), 2).alias("variation_pct"),
    )


def approx_yearly_medians(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """One-pass approximate median per district and year with exact counts."""
    return approx_median(clean, ["arrondissement", "annee"], "prix_m2", out="prix_m2_median_approx",
                         count_col="nb_transactions", accuracy=accuracy).select(
        F.col("arrondissement").cast("int"), F.col("annee").cast("int"),
        F.col("nb_transactions").cast("long"), "prix_m2_median_approx")


def housing_typology(clean: DataFrame) -> DataFrame:
    """Share of each district's sales by dwelling type and by room class, stacked.

    Type rows: null types count in the denominator but get no row. Room rows:
    null room counts are left out of both. Counts are aggregated first (map-side
    combined), and the per-district totals come from those small counts.
    """
    rows = clean.select("arrondissement", "type_local",
                        room_class(F.col("nombre_pieces_principales")).alias("nb_pieces_cat"))
    by_type = rows.groupBy("arrondissement", "type_local").agg(F.count("*").alias("n"))
    by_room = rows.groupBy("arrondissement", "nb_pieces_cat").agg(F.count("*").alias("n"))
    totals = by_type.groupBy("arrondissement").agg(F.sum("n").alias("total"))
    room_totals = (by_room.where(F.col("nb_pieces_cat").isNotNull())
                   .groupBy("arrondissement").agg(F.sum("n").alias("total")))
    type_rows = (by_type.where(F.col("type_local").isNotNull()).join(totals, "arrondissement")
                 .select("arrondissement", "type_local", F.lit("all").alias("nb_pieces_cat"),
                         round_half_even(F.lit(100.0) * F.col("n") / F.col("total"), 2).alias("part_pct")))
    room_rows = (by_room.where(F.col("nb_pieces_cat").isNotNull()).join(room_totals, "arrondissement")
                 .select("arrondissement", F.lit("all").alias("type_local"), "nb_pieces_cat",
                         round_half_even(F.lit(100.0) * F.col("n") / F.col("total"), 2).alias("part_pct")))
    return type_rows.unionByName(room_rows)


def typology_maps(typology: DataFrame) -> DataFrame:
    """Per district: map type -> share (rows with nb_pieces_cat 'all') and map room class -> share."""
    entry_type = F.when(F.col("nb_pieces_cat") == "all", F.struct(F.col("type_local").alias("k"),
                                                                   F.col("part_pct").alias("v")))
    entry_room = F.when(F.col("type_local") == "all", F.struct(F.col("nb_pieces_cat").alias("k"),
                                                                F.col("part_pct").alias("v")))
    return typology.groupBy("arrondissement").agg(
        F.map_from_entries(F.array_sort(F.collect_list(entry_type))).alias("par_type"),
        F.map_from_entries(F.array_sort(F.collect_list(entry_room))).alias("par_pieces"))


def pivot_years(prices: DataFrame, years: list[int]) -> DataFrame:
    """One row per district with value_prixM2_<year> and value_variationPct_<year> columns."""
    cols = []
    for y in years:
        cols.append(F.max(F.when(F.col("annee") == y, F.col("prix_m2_median"))).alias(f"value_prixM2_{y}"))
    for y in years:
        cols.append(F.max(F.when(F.col("annee") == y, F.col("variation_pct"))).alias(f"value_variationPct_{y}"))
    return prices.groupBy("arrondissement").agg(*cols)


def series_by_zone(prices: DataFrame, years: list[int], zones: list[int]) -> DataFrame:
    """One row per listed year (even with no price), one zone_<n> column per listed district."""
    spark = prices.sparkSession
    year_rows = spark.createDataFrame([(int(y),) for y in years], "annee int")
    wide = (prices.where(F.col("annee").isin(years) & F.col("arrondissement").isin(zones))
            .groupBy("annee")
            .agg(*[F.max(F.when(F.col("arrondissement") == z, F.col("prix_m2_median"))).alias(f"zone_{z}")
                   for z in zones]))
    return year_rows.join(wide, "annee", "left").select("annee", *[f"zone_{z}" for z in zones])


def district_dimension(centres: DataFrame) -> DataFrame:
    """Districts 1-20: id, label and area in km2 (first feature's surface / 1e6, 3 decimals)."""
    spark = centres.sparkSession
    ids = spark.range(FIRST_ZONE, LAST_ZONE + 1).select(F.col("id").cast("int").alias("arrondissement_id"))
    return ids.join(centres.select(F.col("arrondissement").alias("arrondissement_id"), "surface"),
                    "arrondissement_id", "left").select(
        "arrondissement_id", zone_label(F.col("arrondissement_id")).alias("nom"),
        round_half_even(F.col("surface") / F.lit(1e6), 3).alias("superficie_km2"))


def year_dimension(prices: DataFrame) -> DataFrame:
    return prices.select(F.col("annee").alias("annee_id")).distinct().withColumn("annee", F.col("annee_id"))


def price_facts(prices: DataFrame) -> DataFrame:
    return prices.select(F.col("arrondissement").alias("arrondissement_id"), F.col("annee").alias("annee_id"),
                         "prix_m2_median", "variation_pct", "nb_transactions")


def mart_market(facts: DataFrame, districts: DataFrame, years: DataFrame) -> DataFrame:
    """Inner star join of facts with both dimensions, labelled by segment and trend.

    The dimensions are bounded by the district list and the year list, so they are broadcast.
    """
    joined = (facts.join(F.broadcast(districts.select("arrondissement_id", "nom")), "arrondissement_id")
              .join(F.broadcast(years.select("annee_id", "annee")), "annee_id"))
    return joined.select(
        F.col("arrondissement_id").alias("arrondissement"), "annee",
        F.col("nom").alias("arrondissement_nom"), "prix_m2_median", "variation_pct", "nb_transactions",
        market_segment(F.col("prix_m2_median")).alias("segment_marche"),
        price_trend(F.col("variation_pct")).alias("tendance"))


def filter_prices(prices: DataFrame, year: int | None = None) -> DataFrame:
    """Yearly prices for one year (all years when None), ordered by district then year."""
    out = prices if year is None else prices.where(F.col("annee") == year)
    return out.select("arrondissement", "annee", "prix_m2_median", "variation_pct").orderBy("arrondissement", "annee")


def price_timeline(prices: DataFrame, zone: int) -> DataFrame:
    """One district's year, median and change in year order."""
    return (prices.where(F.col("arrondissement") == zone)
            .select("annee", "prix_m2_median", "variation_pct").orderBy("annee"))
