"""Serving views: enriched district features, indicator slices, comparisons and mart queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonemetrics.functions.expressions import FIRST_ZONE, LAST_ZONE, zone_label
from zonemetrics.operators.indicators import INDICATOR_SCHEMA
from zonemetrics.operators.spatial import zone_id

# Indicators a map reads from feature properties, as value_<name> or value_<name>_<year>.
SLICE_INDICATORS = ["prixM2", "variationPct", "population", "densite_hab_km2", "indice_qualite_air",
                    "nb_espaces_verts", "taux_criminalite", "nb_stations_velib", "nb_stations_metro",
                    "pct_logements_sociaux", "pct_appartements"]


def _num(col: F.Column) -> F.Column:
    """A finite number as a JSON variant value (NaN and infinities are left out)."""
    d = col.cast("double")
    return F.when(d.isNotNull() & ~F.isnan(d) & (F.abs(d) < F.lit(float("inf"))), d.cast("variant"))


def enrich_zones(zones: DataFrame, prices: DataFrame, indicators: DataFrame) -> DataFrame:
    """One row per feature with an id, in feature_pos order, with JSON properties.

    Properties: NUM_ARR, NOM, value_prixM2_<year> and value_variationPct_<year>
    for each yearly price, and value_<indicator> for each indicator; null values
    are omitted, so no NaN or null reaches the JSON. Prices and indicators are
    folded to one row per district before the join with the features.
    """
    price_entries = prices.select(
        "arrondissement",
        F.explode(F.array(
            F.struct(F.concat(F.lit("value_prixM2_"), F.col("annee").cast("string")).alias("k"),
                     _num(F.col("prix_m2_median")).alias("v")),
            F.struct(F.concat(F.lit("value_variationPct_"), F.col("annee").cast("string")).alias("k"),
                     _num(F.col("variation_pct")).alias("v")))).alias("e"))
    ind_cols = [f.name for f in INDICATOR_SCHEMA.fields if f.name != "arrondissement"]
    ind_entries = indicators.select(
        "arrondissement",
        F.explode(F.array(*[
            F.struct(F.lit(f"value_{c}").alias("k"),
                     (F.col(c).cast("variant") if c == "type_dominant" else _num(F.col(c))).alias("v"))
            for c in ind_cols])).alias("e"))
    entries = (price_entries.unionByName(ind_entries)
               .where(F.col("e.v").isNotNull())
               .groupBy("arrondissement").agg(F.collect_list("e").alias("entries")))
    feats = zones.select(F.col("feature_pos").cast("int").alias("feature_pos"),
                         zone_id(F.col("c_ar"), F.col("num_arr"), F.col("c_arinsee")).alias("arrondissement"),
                         "geometry").where(F.col("arrondissement").isNotNull())
    joined = feats.join(entries, "arrondissement", "left")
    head = F.array(F.struct(F.lit("NUM_ARR").alias("k"), F.col("arrondissement").cast("variant").alias("v")),
                   F.struct(F.lit("NOM").alias("k"), zone_label(F.col("arrondissement")).cast("variant").alias("v")))
    props = F.to_json(F.map_from_entries(F.concat(head, F.coalesce(F.col("entries"), F.array().cast(
        "array<struct<k:string,v:variant>>")))))
    return joined.select("feature_pos", "arrondissement", props.alias("properties"), "geometry").orderBy("feature_pos")


def feature_collection(features: DataFrame) -> DataFrame:
    """One row holding the FeatureCollection text of all features, ordered by feature_pos.

    The feature list is bounded by the polygon file (one entry per district
    feature), so gathering it in one row is safe.
    """
    feature = F.concat(F.lit('{"type": "Feature", "properties": '), F.col("properties"),
                       F.lit(', "geometry": '), F.col("geometry"), F.lit("}"))
    gathered = features.agg(F.array_sort(F.collect_list(F.struct("feature_pos", feature.alias("f")))).alias("a"))
    return gathered.select(F.concat(F.lit('{"type": "FeatureCollection", "features": ['),
                                    F.array_join(F.transform("a", lambda s: s["f"]), ", "),
                                    F.lit("]}")).alias("value"))


def indicator_slice(features: DataFrame, year: int, indicators: list[str] = SLICE_INDICATORS) -> DataFrame:
    """Per feature and indicator: value_<ind>_<year> when present, else value_<ind>; numbers only."""
    m = F.from_json(F.col("properties"), "map<string,string>")
    df = features.select("feature_pos", "arrondissement", m.alias("_m"))
    rows = df.select("feature_pos", "arrondissement", F.explode(F.array(*[
        F.struct(F.lit(i).alias("indicator"),
                 F.coalesce(F.col("_m")[f"value_{i}_{year}"], F.col("_m")[f"value_{i}"]).alias("raw"))
        for i in indicators])).alias("s"))
    raw = F.col("s.raw")
    value = raw.try_cast("double")
    return rows.select("feature_pos", "arrondissement", F.col("s.indicator").alias("indicator"),
                       F.when(~F.isnan(value), value).alias("value"))


def compare_zones(prices: DataFrame, indicators: DataFrame, first: int, second: int) -> DataFrame:
    """Both districts' price timelines beside their indicators; no rows for equal districts
    or when either district has no prices."""
    wanted = [first, second]
    timelines = (prices.where(F.col("arrondissement").isin(wanted))
                 .groupBy("arrondissement")
                 .agg(F.sort_array(F.collect_list(F.struct(F.col("annee").cast("int").alias("annee"),
                                                           "prix_m2_median", "variation_pct"))).alias("timeline")))
    out = timelines.join(indicators.select("arrondissement", "population", "densite_hab_km2",
                                           "indice_qualite_air", "nb_espaces_verts"), "arrondissement", "left")
    # At most two rows: the count over them decides whether the comparison is valid.
    out = out.withColumn("_n", F.count("*").over(Window.partitionBy(F.lit(1))))
    valid = (F.col("_n") == 2) & F.lit(first != second)
    return out.where(valid).drop("_n")


def query_market_mart(mart: DataFrame, annee: int | None = None, segment: str | None = None) -> DataFrame:
    """Market mart rows for a year and segment (None does not filter), ordered by key."""
    out = mart
    if annee is not None:
        out = out.where(F.col("annee") == annee)
    if segment is not None:
        out = out.where(F.col("segment_marche") == segment)
    return out.orderBy("arrondissement", "annee")


ZONE_RULE = {"arrondissement": f"arrondissement between {FIRST_ZONE} and {LAST_ZONE}"}

# What the serving tables accept, by table; a rule is named after its column and holds only if it is true.
SERVING_RULES = {
    "prix_m2_arrondissement": ZONE_RULE | {
        "annee": "annee between 2000 and 2100",
        "prix_m2_median": "prix_m2_median > 0",
        "variation_pct": "variation_pct is null or abs(variation_pct) < 10000"},
    "typologie_logements": ZONE_RULE | {
        "type_local": "type_local is null or length(type_local) <= 20"},
    "qualite_air_temps_reel": ZONE_RULE | {
        "indice_qualite_air": "abs(round(indice_qualite_air, 2)) < 1000"},
    "disponibilite_velib_temps_reel": ZONE_RULE | {
        "station_code": "station_code is null or length(station_code) <= 20",
        "station_nom": "station_nom is null or length(station_nom) <= 255",
        "velos_disponibles": "velos_disponibles >= 0",
        "bornes_libres": "bornes_libres >= 0"},
}


def with_broken_rules(rows: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Add ``broken_rules``: the names of all rules that a row fails."""
    failed = [F.when(~F.coalesce(F.expr(holds), F.lit(False)), F.lit(name)) for name, holds in rules.items()]
    return rows.withColumn("broken_rules", F.array_compact(F.array(*failed)))


def count_broken_rules(checked: DataFrame, table: str, rules: dict[str, str]) -> DataFrame:
    """One row per rule: rows checked and rows that fail it, also when there are none."""
    counts = F.array(*[F.struct(F.lit(name).alias("rule"),
                                F.count_if(F.array_contains("broken_rules", name)).alias("rows_failed"))
                       for name in rules])
    return (checked.agg(F.count("*").alias("rows_checked"), counts.alias("_rules"))
            .select(F.lit(table).alias("table_name"), "rows_checked", F.inline("_rules"))
            .select("table_name", "rule", "rows_checked", "rows_failed"))
