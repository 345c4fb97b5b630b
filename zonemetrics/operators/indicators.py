"""Per-district indicators from commune-coded files, located places and the air feed.

Each cleaner shrinks its source to district level before anything is joined,
so the final indicator table joins a handful of rows per source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, IntegerType

from zonemetrics.functions.expressions import (COMMUNE_CODE_PATTERN, FIRST_ZONE, LAST_ZONE, NUMBER_PATTERN,
                                               address_key, air_band, build_address, padded_code, parse_integer,
                                               parse_number, ratio_round_half_up, round_half_even, strip_ws,
                                               zone_from_commune_code, zone_from_postcode, zone_label)
from zonemetrics.operators.spatial import assign_zones, with_lat_lon
from zonemetrics.sources.tables import ORDER_COL

INDICATOR_SCHEMA = StructType([
    StructField("arrondissement", IntegerType()),
    StructField("population", LongType()),
    StructField("densite_hab_km2", LongType()),
    StructField("indice_qualite_air", DoubleType()),
    StructField("nb_espaces_verts", LongType()),
    StructField("taux_criminalite", DoubleType()),
    StructField("nb_stations_velib", LongType()),
    StructField("nb_stations_metro", LongType()),
    StructField("pct_logements_sociaux", DoubleType()),
    StructField("pct_appartements", DoubleType()),
    StructField("type_dominant", StringType()),
])

# Numeric indicators scored from 0 to 1, and those where a lower value is better.
SCORED_INDICATORS = ["population", "densite_hab_km2", "indice_qualite_air", "nb_espaces_verts",
                     "taux_criminalite", "nb_stations_velib", "nb_stations_metro", "pct_logements_sociaux",
                     "pct_appartements"]
LOWER_IS_BETTER = {"densite_hab_km2", "taux_criminalite", "indice_qualite_air"}


def all_zones(spark) -> DataFrame:
    return spark.range(FIRST_ZONE, LAST_ZONE + 1).select(F.col("id").cast("int").alias("arrondissement"))


# ------------------------------------------------------------------ commune-coded files

def population_matches(communes: DataFrame) -> DataFrame:
    """Rows passing the district rule: typecom 'ARM' (trimmed, any case) and code '751' + 2 digits."""
    code = strip_ws(F.col("code_commune_insee"))
    return (communes.withColumn("_code", code)
            .where((F.upper(strip_ws(F.col("typecom"))) == "ARM") & F.col("_code").rlike(COMMUNE_CODE_PATTERN))
            .withColumn("arrondissement", zone_from_commune_code(F.col("_code"))))


def clean_population(communes: DataFrame) -> DataFrame:
    """Population and density per district: first matching row per district in file order."""
    matched = population_matches(communes)
    first = matched.groupBy("arrondissement").agg(
        F.min_by(F.struct(F.col("population").cast("long").alias("population"),
                          F.col("densite").cast("long").alias("densite_hab_km2")), F.col(ORDER_COL)).alias("r"))
    return first.select("arrondissement", "r.population", "r.densite_hab_km2")


def city_offence_rows(offences: DataFrame) -> DataFrame:
    """National crime rows of the city's districts (code zero-padded to 5, '751' + 2 digits)."""
    return offences.where(padded_code(F.col("codgeo_2024"), 5).rlike(COMMUNE_CODE_PATTERN))


def crime_rate(offences: DataFrame) -> DataFrame:
    """Offences per 1,000 residents per district for the latest year of the city's rows."""
    rows = (offences.withColumn("_code", padded_code(F.col("codgeo_2024"), 5))
            .where(F.col("_code").rlike(COMMUNE_CODE_PATTERN))
            .select(zone_from_commune_code(F.col("_code")).alias("arrondissement"),
                    parse_integer(F.col("annee")).cast("int").alias("annee"),
                    F.coalesce(parse_number(F.col("nombre")), F.lit(0.0)).alias("nombre"),
                    parse_number(F.col("insee_pop")).alias("pop"),
                    F.col(ORDER_COL)))
    latest = rows.agg(F.max("annee").alias("annee"))  # one row: broadcast-safe
    current = rows.join(F.broadcast(latest), "annee", "left_semi")
    agg = current.groupBy("arrondissement", "annee").agg(
        F.sum("nombre").alias("nb_faits"),
        F.min_by(F.col("pop"), F.when(F.col("pop").isNotNull(), F.col(ORDER_COL))).alias("pop"))
    population = F.col("pop").try_cast("long")
    return agg.select(
        "arrondissement", "annee", F.col("nb_faits").cast("double").alias("nb_faits"),
        population.alias("population"),
        F.when(population.isNotNull() & (population != 0),
               round_half_even(F.col("nb_faits") / population * F.lit(1000.0), 2)).alias("taux_criminalite"))


def social_housing_counts(social_housing: DataFrame, *keep: str) -> DataFrame:
    """Social dwellings per kept register row (no aggregation): nb_lls = tot21 truncated, else 0.

    ``keep`` names further columns to carry along.
    """
    code = padded_code(F.col("com"), 5)
    return social_housing.where(code.rlike(COMMUNE_CODE_PATTERN)).select(
        zone_from_commune_code(code).alias("arrondissement"),
        F.coalesce(parse_number(F.col("tot21")).try_cast("long"), F.lit(0).cast("long")).alias("nb_lls"), *keep)


def housing_block_matches(blocks: DataFrame) -> DataFrame:
    code = padded_code(F.col("iris"), 9)
    prefix = F.substring(code, 1, 5)
    return (blocks.where(prefix.rlike(COMMUNE_CODE_PATTERN))
            .withColumn("arrondissement", zone_from_commune_code(prefix)))


def housing_stock(blocks: DataFrame) -> DataFrame:
    """Dwellings, houses and flats per district, flat share (1 decimal) and dominant type."""
    agg = housing_block_matches(blocks).groupBy("arrondissement").agg(
        F.coalesce(F.sum(F.coalesce(F.col("p21_log"), F.lit(0.0))), F.lit(0.0)).alias("nb_logements"),
        F.coalesce(F.sum(F.coalesce(F.col("p21_maison"), F.lit(0.0))), F.lit(0.0)).alias("nb_maisons"),
        F.coalesce(F.sum(F.coalesce(F.col("p21_appart"), F.lit(0.0))), F.lit(0.0)).alias("nb_appartements"))
    return agg.select(
        "arrondissement", "nb_logements", "nb_maisons", "nb_appartements",
        F.when(F.col("nb_logements") != 0,
               round_half_even(F.lit(100.0) * F.col("nb_appartements") / F.col("nb_logements"), 1))
        .alias("pct_appartements"),
        F.when(F.col("nb_appartements") >= F.col("nb_maisons"), F.lit("appartement"))
        .otherwise(F.lit("maison")).alias("type_dominant"))


# ------------------------------------------------------------------ located places

def bike_station_counts(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Distinct stations per district, each at its latest non-null position."""
    stations = (readings
                .where(F.col("stationcode").isNotNull() & (F.col("stationcode") != "")
                       & F.col("coordonnees_geo.lon").isNotNull() & F.col("coordonnees_geo.lat").isNotNull())
                .groupBy("stationcode")
                .agg(F.max_by(F.struct(F.col("coordonnees_geo.lon").alias("lon"),
                                       F.col("coordonnees_geo.lat").alias("lat")),
                              F.col("fetched_at")).alias("p"))
                .select("stationcode", "p.lon", "p.lat"))
    located = assign_zones(stations, "lon", "lat", zones).where(F.col("arrondissement").isNotNull())
    return located.groupBy("arrondissement").agg(F.count("*").alias("nb_stations_velib"))


def transit_rows(places: DataFrame) -> DataFrame:
    """Metro and regional-rail stop rows.

    With metro/rer flag columns: keep rows where either, read as a number, is 1.
    Without them: keep a trimmed, upper-cased mode of METRO or RER, unless no
    row has one, in which case every row is kept.
    """
    stops = places.where(F.col("kind") == "station_transport")
    if "metro" in places.columns or "rer" in places.columns:
        flag = F.lit(False)
        for c in ("metro", "rer"):
            if c in places.columns:
                flag = flag | F.coalesce(parse_number(F.col(c)) == 1, F.lit(False))
        return stops.where(flag)
    mode_ok = F.upper(strip_ws(F.col("mode"))).isin("METRO", "RER")
    if stops.where(mode_ok).isEmpty():
        return stops
    return stops.where(mode_ok)


def transit_station_counts(places: DataFrame, zones: DataFrame) -> DataFrame:
    rows = with_lat_lon(transit_rows(places), "geom_x_y")
    located = assign_zones(rows, "lon", "lat", zones).where(F.col("arrondissement").isNotNull())
    return located.groupBy("arrondissement").agg(F.count("*").alias("nb_stations_metro"))


def green_space_rows(places: DataFrame) -> DataFrame:
    return (places.where(F.col("kind") == "espace_vert")
            .withColumn("adresse", build_address(F.col("adresse_numero"), F.col("adresse_typevoie"),
                                                 F.col("adresse_libellevoie"), F.col("adresse_codepostal"))))


def locate_green_spaces(places: DataFrame, zones: DataFrame) -> DataFrame:
    """Every green space with an address and a district: by polygon, else by postcode."""
    rows = with_lat_lon(green_space_rows(places), "geom_x_y", "longitude", "latitude")
    located = assign_zones(rows, "longitude", "latitude", zones, out="_poly")
    postcode = zone_from_postcode(F.col("adresse_codepostal"))
    return located.select(
        "place_id", "nom", "adresse", "longitude", "latitude",
        F.coalesce(F.col("_poly"), postcode).alias("arrondissement"),
        F.when(F.col("_poly").isNotNull(), F.lit("polygon"))
        .when(postcode.isNotNull(), F.lit("postcode")).alias("methode"))


def geocode_addresses(places: DataFrame) -> DataFrame:
    """Gazetteer: best candidate (greatest score, then smallest place_id) per normalised address."""
    cands = (places.where((F.col("kind") == "adresse") & F.col("label").isNotNull())
             .withColumn("adresse_key", address_key(F.col("label"))))
    rank = F.struct(F.col("score").isNotNull().alias("s0"), F.coalesce(F.col("score"), F.lit(0.0)).alias("s1"),
                    (-F.col("place_id")).alias("s2"))
    best = cands.groupBy("adresse_key").agg(
        F.max_by(F.struct("place_id", "lon", "lat", "score"), rank).alias("b"),
        F.count("*").alias("n_candidates"))
    return best.select("adresse_key", "b.place_id", "b.lon", "b.lat", "b.score", "n_candidates")


def locate_addresses(places: DataFrame, zones: DataFrame) -> DataFrame:
    """Geocode each green space's address through the gazetteer, then assign its district."""
    gaz = geocode_addresses(places).select("adresse_key", F.col("lon").alias("_glon"), F.col("lat").alias("_glat"))
    rows = green_space_rows(places).withColumn("adresse_key", address_key(F.col("adresse")))
    joined = rows.join(gaz, "adresse_key", "left")
    joined = (joined.withColumn("longitude", F.col("_glon")).withColumn("latitude", F.col("_glat")))
    located = assign_zones(joined, "longitude", "latitude", zones)
    return located.select("place_id", "nom", "adresse", "longitude", "latitude", "arrondissement")


def location_quality_report(by_polygon: DataFrame, by_geocoding: DataFrame) -> DataFrame:
    """How green spaces were located by the two locating jobs (one row each)."""
    def counters(df: DataFrame, source: str, with_rate: bool) -> DataFrame:
        has = F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
        method = F.col("methode") if "methode" in df.columns else F.when(F.col("arrondissement").isNotNull(),
                                                                          F.lit("polygon"))
        agg = df.agg(F.count("*").alias("rows_in"), F.count_if(has).alias("with_coords"),
                     F.count_if(~has).alias("without_coords"),
                     F.count_if(method == "polygon").alias("by_polygon"),
                     F.count_if(method == "postcode").alias("by_postcode"),
                     F.count_if(F.col("arrondissement").isNull()).alias("unresolved"))
        rate = (round_half_even(F.lit(100.0) * F.col("with_coords") / F.col("rows_in"), 1) if with_rate
                else F.lit(None).cast("double"))
        return agg.select(F.lit(source).alias("methode_source"), "rows_in", "with_coords", "without_coords",
                          "by_polygon", "by_postcode", "unresolved",
                          F.when(F.col("rows_in") > 0, rate).alias("geocoded_pct"))
    return counters(by_polygon, "polygon", False).unionByName(counters(by_geocoding, "geocoding", True))


# ------------------------------------------------------------------ air quality

AIR_READING_COLUMNS = ["poll_id", "uid", "horodatage", "arrondissement", "indice_qualite_air"]


def air_candidates(polls: DataFrame) -> DataFrame:
    """Elements of 'ok' polls with a finite numeric index (one row per element, repeats kept)."""
    ok = polls.where(F.col("status") == "ok")
    elems = ok.select("poll_id", F.col("fetched_at").alias("horodatage"), F.explode("data").alias("d"))
    aqi = strip_ws(F.col("d.aqi"))
    return (elems.where(aqi.rlike(NUMBER_PATTERN) & parse_number(F.col("d.aqi")).isNotNull())
            .select("poll_id", F.col("d.uid").alias("uid"), "horodatage",
                    F.col("d.lon").alias("lon"), F.col("d.lat").alias("lat"),
                    parse_number(F.col("d.aqi")).alias("indice_qualite_air"),
                    aqi.try_cast("decimal(38,6)").alias("_aqi_dec")))


def air_readings(polls: DataFrame, zones: DataFrame, keep_exact: bool = False) -> DataFrame:
    """Located air readings: poll_id, uid, horodatage, arrondissement, indice_qualite_air."""
    located = assign_zones(air_candidates(polls), "lon", "lat", zones).where(F.col("arrondissement").isNotNull())
    cols = AIR_READING_COLUMNS + (["_aqi_dec"] if keep_exact else [])
    return located.select(*cols)


def air_quality_idw(readings: DataFrame, centres: DataFrame, max_zone: int = LAST_ZONE) -> DataFrame:
    """Mean index per district with readings; other districts filled by inverse-distance weighting.

    Known means are exact decimal means rounded half away from zero; only values too large
    for that are added up as doubles. A missing
    district gets sum(w*v)/sum(w) over known districts, w = 1/max(d^2, 1e-9),
    d = planar distance between centres, rounded to 2 decimals. A district without a
    centre gives no other its value and gets none. The list of known
    districts is bounded by the district table, so it is gathered with a window
    over that small table and every missing district reads it: no cross join.
    """
    known = readings.groupBy("arrondissement").agg(
        F.try_sum("_aqi_dec").alias("_s"), F.count("*").alias("_c"), F.count("_aqi_dec").alias("_exact"),
        F.avg("indice_qualite_air").alias("_mean"))
    exact = (F.col("_exact") == F.col("_c")) & (F.abs("_s") < 1e24)
    known = known.select("arrondissement", F.when(exact, ratio_round_half_up(
        F.when(exact, F.col("_s")) * F.lit(1_000_000), F.col("_c") * F.lit(1_000_000), 2)).otherwise(F.col("_mean")).alias("_known"))
    base = (all_zones(readings.sparkSession).where(F.col("arrondissement") <= max_zone)
            .join(centres.select("arrondissement", "lon", "lat"), "arrondissement", "left")
            .join(known, "arrondissement", "left"))
    everyone = Window.partitionBy(F.lit(1))
    base = base.withColumn("_ref", F.collect_list(
        F.when(F.col("_known").isNotNull() & F.col("lon").isNotNull() & F.col("lat").isNotNull(), F.struct(F.col("lon").alias("x"), F.col("lat").alias("y"),
                                                      F.col("_known").alias("v")))).over(everyone))
    weights = F.expr("transform(_ref, r -> struct(1.0D / greatest(pow(r.x - lon, 2) + pow(r.y - lat, 2), 1e-9D) "
                     "AS w, r.v AS v))")
    base = base.withColumn("_wv", weights)
    num = F.aggregate("_wv", F.lit(0.0), lambda acc, r: acc + r["w"] * r["v"])
    den = F.aggregate("_wv", F.lit(0.0), lambda acc, r: acc + r["w"])
    filled = F.when(F.col("lon").isNotNull() & F.col("lat").isNotNull() & (F.size("_wv") > 0),
                    round_half_even(num / den, 2))
    out = base.select("arrondissement",
                      F.coalesce(F.col("_known"), filled).alias("indice_qualite_air"),
                      F.col("_known").isNull().alias("interpolated"), F.count("_known").over(everyone).alias("_nk"))
    return out.where(F.col("_nk") > 0).drop("_nk")


# ------------------------------------------------------------------ indicator table

def zone_indicators(population: DataFrame, air: DataFrame, green: DataFrame, crime: DataFrame,
                    bikes: DataFrame, transit: DataFrame, social: DataFrame, stock: DataFrame) -> DataFrame:
    """Exactly one row per district 1-20, left-joining every district-level source.

    ``green`` are located green spaces (arrondissement may be null); ``social`` are
    social-housing rows with ``_ord`` (the district's first row is used).
    """
    spark = population.sparkSession
    green_counts = green.where(F.col("arrondissement").isNotNull()).groupBy("arrondissement").agg(
        F.count("*").alias("_gv"))
    social_first = social.groupBy("arrondissement").agg(F.min_by("nb_lls", F.col(ORDER_COL)).alias("nb_lls"))
    df = (all_zones(spark)
          .join(population, "arrondissement", "left")
          .join(air.select("arrondissement", "indice_qualite_air"), "arrondissement", "left")
          .join(green_counts, "arrondissement", "left")
          .join(crime.select("arrondissement", "taux_criminalite"), "arrondissement", "left")
          .join(bikes, "arrondissement", "left")
          .join(transit, "arrondissement", "left")
          .join(social_first, "arrondissement", "left")
          .join(stock.select("arrondissement", "pct_appartements", "type_dominant"), "arrondissement", "left"))
    pct_social = F.when(F.col("population").isNotNull() & (F.col("population") != 0) & F.col("nb_lls").isNotNull(),
                        round_half_even(F.col("nb_lls") / F.col("population") * F.lit(100.0), 2))
    # The district table has one row per district, so a window over all of it is small.
    df = df.withColumn("_any", F.max(F.coalesce(F.col("_gv"), F.lit(0))).over(Window.partitionBy(F.lit(1))))
    df = df.select(
        "arrondissement", "population", "densite_hab_km2", "indice_qualite_air",
        F.when(F.col("_any") > 0, F.coalesce(F.col("_gv"), F.lit(0))).alias("nb_espaces_verts"),
        "taux_criminalite", "nb_stations_velib", "nb_stations_metro",
        pct_social.alias("pct_logements_sociaux"), "pct_appartements", "type_dominant")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in INDICATOR_SCHEMA.fields])


def scale_indicators(indicators: DataFrame) -> DataFrame:
    """Score each district 0-1 per numeric indicator, best highest (lower is better for some)."""
    stacked = indicators.select(
        "arrondissement",
        F.explode(F.array(*[F.struct(F.lit(c).alias("indicator"), F.col(c).cast("double").alias("value"))
                            for c in SCORED_INDICATORS])).alias("s")).select("arrondissement", "s.*")
    w = Window.partitionBy("indicator")
    lo, hi = F.min("value").over(w), F.max("value").over(w)
    rng = F.when(hi - lo == 0, F.lit(1.0)).otherwise(hi - lo)
    raw = F.least(F.greatest((F.col("value") - lo) / rng, F.lit(0.0)), F.lit(1.0))
    score = F.when(F.col("indicator").isin(*LOWER_IS_BETTER), F.lit(1.0) - raw).otherwise(raw)
    return stacked.select("arrondissement", "indicator", "value", F.when(F.col("value").isNotNull(), score)
                          .alias("score"))


def mart_quality_of_life(indicators: DataFrame) -> DataFrame:
    """Population, air and green spaces per district with an air band and green spaces per 10k residents."""
    per10k = F.when(F.col("population") > 0,
                    ratio_round_half_up(F.col("nb_espaces_verts") * F.lit(10000), F.col("population"), 2))
    return indicators.select(
        "arrondissement", zone_label(F.col("arrondissement")).alias("arrondissement_nom"), "population",
        "densite_hab_km2", "indice_qualite_air", "nb_espaces_verts", per10k.alias("espaces_verts_pour_10k_hab"),
        air_band(F.col("indice_qualite_air")).alias("niveau_qualite_air"))


def zone_profiles(indicators: DataFrame) -> DataFrame:
    return (indicators.select("arrondissement", "population", "densite_hab_km2", "indice_qualite_air",
                              "nb_espaces_verts").orderBy("arrondissement"))


def city_kpis(prices: DataFrame, indicators: DataFrame, year: int) -> DataFrame:
    """Headline figures for one year: mean positive median, mean change, stations, population.

    Both inputs are stacked into one frame and reduced by a single global aggregation.
    """
    p = prices.where(F.col("annee") == year).select(
        F.when(F.col("prix_m2_median") > 0, F.col("prix_m2_median")).alias("_price"),
        F.when(F.col("prix_m2_median") > 0, F.col("variation_pct")).alias("_change"),
        F.lit(None).cast("long").alias("_metro"), F.lit(None).cast("long").alias("_pop"))
    i = indicators.select(F.lit(None).cast("double").alias("_price"), F.lit(None).cast("double").alias("_change"),
                          F.col("nb_stations_metro").cast("long").alias("_metro"),
                          F.when(F.col("population") > 0, F.col("population")).cast("long").alias("_pop"))
    return p.unionByName(i).agg(
        F.lit(year).cast("int").alias("annee"),
        F.avg("_price").alias("prix_m2_moyen"), F.avg("_change").alias("variation_moyenne"),
        F.coalesce(F.sum("_metro"), F.lit(0)).cast("long").alias("nb_stations_metro_total"),
        F.coalesce(F.sum("_pop"), F.lit(0)).cast("long").alias("population_totale"))


def coverage_report(communes: DataFrame, social: DataFrame, blocks: DataFrame,
                    population_out: DataFrame, social_out: DataFrame, stock_out: DataFrame,
                    expected_zones: int = LAST_ZONE - FIRST_ZONE + 1) -> DataFrame:
    """Rows read, matched and written per commune-coded source; warns on population coverage."""
    def one(name: str, read: DataFrame, matched: DataFrame, written: DataFrame, warn: bool) -> DataFrame:
        tagged = (read.select(F.lit(0).alias("_t")).unionByName(matched.select(F.lit(1).alias("_t")))
                  .unionByName(written.select(F.lit(2).alias("_t"))))
        out = tagged.agg(F.count_if(F.col("_t") == 0).alias("rows_read"),
                         F.count_if(F.col("_t") == 1).alias("rows_matched"),
                         F.count_if(F.col("_t") == 2).alias("rows_written"))
        warning = (F.col("rows_matched") != expected_zones) if warn else F.lit(False)
        return out.select(F.lit(name).alias("source"), "rows_read", "rows_matched", "rows_written",
                          warning.alias("warning"))
    social_matched = social.where(padded_code(F.col("com"), 5).rlike(COMMUNE_CODE_PATTERN))
    return (one("population", communes, population_matches(communes), population_out, True)
            .unionByName(one("social_housing", social, social_matched, social_out, False))
            .unionByName(one("housing_blocks", blocks, housing_block_matches(blocks), stock_out, False)))
