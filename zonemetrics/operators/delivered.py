"""Cleaners for delivered files whose layout and header names differ from file to file.

Each takes lines as ``read_delivered_lines`` gives them, for the header rules named beside
it, and cleans every file on its own. ``file_reports`` tells what was found in each file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonemetrics.functions.expressions import (COMMUNE_CODE_PATTERN, parse_lat_lon, parse_number, strip_ws,
                                               zone_from_commune_code, zone_from_postcode)
from zonemetrics.operators import indicators, sales
from zonemetrics.operators.spatial import ZoneIndex, assign_zones

SALES_RULES = {name: [("exact", name)] for name in (
    "id_mutation", "date_mutation", "valeur_fonciere", "code_postal", "type_local", "surface_reelle_bati",
    "arrondissement", "prix_m2")}

SOCIAL_HOUSING_RULES = {
    "com": [("exact", "com"), ("exact", "codgeo"), ("exact", "code_commune")],
    "tot21": [("exact", "tot21"), ("exact", "tot20"), ("exact", "loue")],
}
CENSUS_RULES = {
    "iris": [("exact", "iris"), ("exact", "code_iris"), ("exact", "com_iris")],
    "p21_log": [("exact", "p21_log"), ("exact", "p21_rp"), ("exact", "p20_log")],
    "p21_maison": [("contains", "maison")],
    "p21_appart": [("contains", "appart")],
}

TRANSIT_RULES = {
    "metro": [("exact", "metro")],
    "rer": [("exact", "rer")],
    "mode": [("exact", "mode"), ("exact", "mode_stif_stop")],
    "point": [("contains", "geo_point"), ("exact", "geo point")],
    "lat": [("exact", "lat"), ("exact", "latitude"), ("exact", "stop_lat")],
    "lon": [("exact", "lon"), ("exact", "longitude"), ("exact", "stop_lon"), ("exact", "lng")],
}
BIKE_STATION_RULES = {"point": [*TRANSIT_RULES["point"], ("contains", "coordonnees")]}

# Area of districts 1 to 20 in km2, for files with neither density nor area.
DISTRICT_KM2 = [1.83, 0.99, 1.17, 1.60, 2.54, 2.15, 4.09, 3.88, 2.18, 2.89,
                3.67, 16.32, 7.15, 5.64, 8.50, 16.31, 5.67, 6.01, 6.79, 5.98]


def has(field: str) -> Column:
    """Whether the line's file has a column for ``field``."""
    return F.array_contains("present", field)


def data_lines(lines: DataFrame, *needed: str) -> DataFrame:
    """Lines below the header, of the files that have all ``needed`` fields."""
    kept = lines.where(F.col("line") > 0)
    for field in needed:
        kept = kept.where(has(field))
    return kept


def is_raw_sales_file() -> Column:
    """Raw sale lots have a postcode; the other layout carries the district and the price per m2."""
    return has("code_postal") & ~has("arrondissement")


def clean_sales_files(lines: DataFrame) -> DataFrame:
    """Clean sales of either layout: the first line of each sale, missing prices imputed, outliers dropped."""
    raw = is_raw_sales_file()
    area = parse_number("surface_reelle_bati")
    rows = data_lines(lines).where(~raw | F.col("type_local").isin(*sales.DWELLING_TYPES)).select(
        "delivery_id", "line",
        F.when(has("id_mutation"), F.col("id_mutation")).otherwise(F.col("record")).alias("_sale"),
        F.when(raw, zone_from_postcode("code_postal"))
        .otherwise(parse_number("arrondissement").try_cast("int")).alias("arrondissement"),
        F.when(raw, F.try_divide(parse_number("valeur_fonciere"), area)).otherwise(parse_number("prix_m2"))
        .alias("prix_m2"),
        area.alias("surface_reelle_bati"), sales.iso_date(F.col("date_mutation")).alias("date_mutation"))
    values = ["date_mutation", "arrondissement", "prix_m2", "surface_reelle_bati"]
    firsts = (rows.where(F.col("arrondissement").isNotNull()).groupBy("delivery_id", "_sale")
              .agg(F.min_by(F.struct(*values), "line").alias("_first")).select("delivery_id", "_first.*"))
    return sales.impute_and_filter(firsts, file="delivery_id").where("_kept").select("delivery_id", *values)


def population_lines(lines: DataFrame) -> DataFrame:
    """Lines of city districts; files without a commune type are judged by the code alone."""
    code = strip_ws("code")
    district = ~has("typecom") | F.coalesce(F.upper(strip_ws("typecom")) == "ARM", F.lit(False))
    return (data_lines(lines, "code", "population").where(district & code.rlike(COMMUNE_CODE_PATTERN))
            .withColumn("arrondissement", zone_from_commune_code(code)))


def clean_population_files(lines: DataFrame) -> DataFrame:
    """Population and density per file and district, from its first line.

    Density comes from the file's density column, or else its area column, or else the
    known area of the district.
    """
    people = parse_number("population")
    known = F.get(F.array(*[F.lit(km2) for km2 in DISTRICT_KM2]), F.col("arrondissement") - 1)
    area = F.when(has("area"), parse_number("area")).otherwise(known)
    density = F.when(has("density"), parse_number("density")).otherwise(
        F.try_divide(people, F.when(area != 0, area)))
    first = population_lines(lines).groupBy("delivery_id", "arrondissement").agg(F.min_by(F.struct(
        F.rint(people).try_cast("long").alias("population"),
        F.rint(density).try_cast("long").alias("densite_hab_km2")), "line").alias("_first"))
    return first.select("delivery_id", "arrondissement", "_first.*")


def clean_housing_files(social: DataFrame, census: DataFrame) -> DataFrame:
    """Social dwellings per line of the register, and dwellings, houses and flats per district of the census."""
    register = indicators.social_housing_counts(data_lines(social, "com", "tot21"), "delivery_id")
    counts = {"p21_log": "nb_logements", "p21_maison": "nb_maisons", "p21_appart": "nb_appartements"}
    stock = (indicators.housing_block_matches(data_lines(census, "iris", "p21_log"))
             .groupBy("delivery_id", "arrondissement")
             .agg(*[F.sum(F.coalesce(parse_number(c), F.lit(0.0))).alias(name) for c, name in counts.items()]))
    both = register.unionByName(stock, allowMissingColumns=True)
    return both.select("delivery_id", "arrondissement", "nb_lls", *counts.values())


def transit_lines(lines: DataFrame) -> DataFrame:
    """Metro and regional-rail lines: by flag columns, or else by mode; a file that names no such mode keeps all."""
    flagged = F.coalesce(parse_number("metro") == 1, F.lit(False)) | F.coalesce(parse_number("rer") == 1, F.lit(False))
    by_mode = F.coalesce(F.upper(strip_ws("mode")).isin("METRO", "RER"), F.lit(False))
    rows = data_lines(lines).withColumn("_rail", F.when(has("metro") | has("rer"), flagged).otherwise(by_mode))
    unnamed = (rows.where(~has("metro") & ~has("rer")).groupBy("delivery_id")
               .agg(F.max("_rail").alias("_named")).where(~F.col("_named")))
    return rows.join(unnamed, "delivery_id", "left").where(F.col("_rail") | F.col("_named").isNotNull())


def count_station_files(bikes: DataFrame, transit: DataFrame, zones: DataFrame | ZoneIndex) -> DataFrame:
    """Located lines per file and district."""
    def points(lines: DataFrame, lon: Column, lat: Column) -> DataFrame:
        in_text_lon, in_text_lat = parse_lat_lon("point")
        return lines.select("delivery_id", F.when(has("point"), in_text_lon).otherwise(lon).alias("lon"),
                            F.when(has("point"), in_text_lat).otherwise(lat).alias("lat"))

    nowhere = F.lit(None).cast("double")
    both = points(data_lines(bikes), nowhere, nowhere).unionByName(
        points(transit_lines(transit), parse_number("lon"), parse_number("lat")))
    return (assign_zones(both, "lon", "lat", zones).where(F.col("arrondissement").isNotNull())
            .groupBy("delivery_id", "arrondissement").agg(F.count("*").alias("nb_stations")))


def file_reports(lines: DataFrame, kept: DataFrame, fields: list[str]) -> DataFrame:
    """Per file: the header read for each field, missing fields, lines read, and rows in ``kept``."""
    header = F.struct(*[F.max(F.when(F.col("line") == 0, F.col(f))).alias(f) for f in fields])
    files = lines.groupBy("delivery_id", "source").agg(
        header.alias("columns"), F.max("present").alias("present"), F.count_if(F.col("line") > 0).alias("lines_read"))
    rows = kept.groupBy("delivery_id").agg(F.count("*").alias("rows_kept"))
    missing = F.array_except(F.array(*[F.lit(f) for f in fields]), "present")
    return (files.join(rows, "delivery_id", "left").fillna(0, ["rows_kept"])
            .withColumn("missing", missing))
