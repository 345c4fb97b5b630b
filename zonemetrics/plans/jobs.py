"""Jobs: each takes a SparkSession and the folder holding the raw tables and returns a DataFrame.

Tables that later runs go on from (yearly prices, the star schema, typology, indicators,
the run log, published features) are kept per input folder below ``table_root``. Other
output goes to a fresh folder below the checkpoint root (``spark.checkpoint.dir``) and is
returned as read back from storage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonemetrics.operators import favourites, indicators, listings, market, runs, sales, serving
from zonemetrics.operators.spatial import zone_centres
from zonemetrics.plans import batch, publish
from zonemetrics.plans.districts import indicator_rows
from zonemetrics.session import materialize, new_workspace, store, table_root
from zonemetrics.streaming import feeds
from zonemetrics.sources import snapshots
from zonemetrics.sources.tables import read_table, table_path

YEARS = [2019, 2020, 2021, 2022, 2023, 2024]


# ---------------------------------------------------------------- sales and prices

def _clean(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return sales.clean_sales(read_table(spark, root, "mutations", ordered=True), stage=lambda lots: store(lots, "lots"))


def clean_sales(spark: SparkSession, root: str) -> DataFrame:
    """Clean sale lots; writes the clean rows as a snapshot and the per-year quality report beside it."""
    clean, report = _clean(spark, root)
    ws = new_workspace(spark, "clean_sales")
    sid = snapshots.snapshot_id()
    path = snapshots.write_snapshot(clean, f"{ws}/sales", sid)
    write_quality_reports(report, f"{ws}/sales_reports/snapshot={sid}",
                          F.lit(table_path(root, "mutations")), F.lit(path))
    return spark.read.parquet(path)


def write_quality_reports(report: DataFrame, out: str, input_path, output_path) -> str:
    """Write one JSON document per source year: the counters plus the input and output they describe."""
    (report.withColumn("input", input_path).withColumn("output", output_path)
     .repartition("annee").write.mode("errorifexists").partitionBy("annee").json(out))
    return out


def sales_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per source year: rows each cleaning step removed or changed; also written as one JSON document per year,
    beside the clean rows that it names as its output."""
    clean, report = _clean(spark, root)
    report, tables, sid = materialize(report), table_root(spark, root), snapshots.snapshot_id()
    path = snapshots.write_snapshot(clean, f"{tables}/sales", sid)
    write_quality_reports(report, f"{tables}/sales_reports/snapshot={sid}", F.lit(table_path(root, "mutations")), F.lit(path))
    return report


def yearly_prices_frame(spark: SparkSession, root: str) -> DataFrame:
    return market.yearly_prices(_clean(spark, root)[0])


def yearly_zone_prices(spark: SparkSession, root: str) -> DataFrame:
    """Median price per m2 per district and year with the yearly change.

    Upserts the result into the yearly price table (years absent from the
    input are kept) and leaves the table untouched when the result is empty.
    """
    prices = materialize(yearly_prices_frame(spark, root))
    publish.publish_prices(prices, table_root(spark, root))
    return prices


def rolling_price_loads(spark: SparkSession, root: str, window: int = 5) -> DataFrame:
    """Yearly prices loaded night after night into one table, while the delivered years move on.

    Each year of the input has a night, which delivers that year's file and those of the
    ``window - 1`` years before. Its prices replace the stored rows of the same district and
    year; rows of years that are no longer delivered stay. ``last_load`` names the night that
    last wrote a row. Files are cleaned one by one, so their medians are found only once.
    """
    from zonemetrics.operators.tables import upsert

    nights = [r[0] for r in read_table(spark, root, "mutations").select("source_year").distinct().collect()]
    medians = materialize(market.yearly_medians(_clean(spark, root)[0]))
    table = f"{new_workspace(spark, 'rolling_prices')}/prix_m2_arrondissement"
    loaded = None
    for night in sorted(nights):
        delivered = medians.where(F.col("annee").between(night - window + 1, night))
        prices = market.yearly_changes(delivered).withColumn("last_load", F.lit(night).cast("int"))
        if prices.isEmpty():
            continue
        if loaded is not None:
            prices = upsert(loaded, prices, ["arrondissement", "annee"])
        loaded = spark.read.parquet(snapshots.write_snapshot(prices, table, f"{night:04d}"))
    if loaded is None:
        return market.yearly_changes(medians).withColumn("last_load", F.lit(None).cast("int"))
    return loaded


def approx_median_price(spark: SparkSession, root: str) -> DataFrame:
    return market.approx_yearly_medians(_clean(spark, root)[0])


def price_quantiles_to_date(spark: SparkSession, root: str) -> DataFrame:
    """Price quartiles per district over all sales up to each year; every year extends the stored summaries."""
    from zonemetrics.operators.quantiles import extend_summaries, quantiles_of

    clean = materialize(_clean(spark, root)[0].select("annee", "arrondissement", "prix_m2"))
    table = f"{new_workspace(spark, 'price_summaries')}/prix_m2"
    years = sorted(r[0] for r in clean.select("annee").distinct().collect())
    loads = [spark.read.parquet(extend_summaries(spark, table, year, clean.where(F.col("annee") == year), "arrondissement", "prix_m2"))
             .withColumn("annee", F.lit(year).cast("int")) for year in years]
    if not loads:
        return spark.createDataFrame([], "arrondissement int, annee int, nb_ventes long, prix_m2_q1 double, prix_m2_mediane double, prix_m2_q3 double")
    quartiles = {"prix_m2_q1": 0.25, "prix_m2_mediane": 0.5, "prix_m2_q3": 0.75}
    return quantiles_of(reduce(DataFrame.unionByName, loads), quartiles).select(
        "arrondissement", "annee", F.col("n").alias("nb_ventes"), *quartiles)


def build_housing_typology(spark: SparkSession, root: str) -> DataFrame:
    """Typology shares; replaces the typology table unless the result is empty."""
    typology = market.housing_typology(_clean(spark, root)[0])
    ws = table_root(spark, root)
    snapshots.guarded_replace(typology, f"{ws}/typologie_logements", snapshots.snapshot_id())
    return typology


def typology_maps(spark: SparkSession, root: str) -> DataFrame:
    return market.typology_maps(market.housing_typology(_clean(spark, root)[0]))


def pivot_years(spark: SparkSession, root: str) -> DataFrame:
    return market.pivot_years(yearly_prices_frame(spark, root), YEARS)


def series_by_zone(spark: SparkSession, root: str) -> DataFrame:
    return market.series_by_zone(yearly_prices_frame(spark, root), YEARS, [1, 15, 20])


def prices_by_year(spark: SparkSession, root: str) -> DataFrame:
    return market.filter_prices(yearly_prices_frame(spark, root), 2023)


def price_timeline(spark: SparkSession, root: str) -> DataFrame:
    return market.price_timeline(yearly_prices_frame(spark, root), 15)


def _star(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return publish.star_schema(materialize(yearly_prices_frame(spark, root)), read_table(spark, root, "zones"))


def publish_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Writes the district dimension (upsert on id), the year dimension (insert unseen years only)
    and the fact table (upsert on both keys); returns the fact rows."""
    star = _star(spark, root)
    publish.publish_star(star, table_root(spark, root))
    return star[0]


def mart_market(spark: SparkSession, root: str) -> DataFrame:
    return market.mart_market(*_star(spark, root))


def query_marts(spark: SparkSession, root: str) -> DataFrame:
    from zonemetrics.operators.serving import query_market_mart

    return query_market_mart(mart_market(spark, root), annee=2024, segment="premium")


# ---------------------------------------------------------------- districts and indicators

def load_zone_polygons(spark: SparkSession, root: str) -> DataFrame:
    from zonemetrics.operators.spatial import load_zone_polygons as summary

    return summary(read_table(spark, root, "zones"))


def assign_zone_to_points(spark: SparkSession, root: str) -> DataFrame:
    from zonemetrics.operators.spatial import assign_zones, place_points

    pts = place_points(read_table(spark, root, "places"))
    return assign_zones(pts, "lon", "lat", read_table(spark, root, "zones")).select(
        "place_id", "lon", "lat", "arrondissement")


def clean_population(spark: SparkSession, root: str) -> DataFrame:
    """Population per district; writes the clean snapshot and its coverage counters."""
    out = indicators.clean_population(read_table(spark, root, "communes", ordered=True))
    ws = new_workspace(spark, "population")
    path = snapshots.write_snapshot(out, f"{ws}/population", snapshots.snapshot_id())
    coverage_report(spark, root).where(F.col("source") == "population").write.json(f"{ws}/population_report")
    return spark.read.parquet(path)


def crime_rate(spark: SparkSession, root: str) -> DataFrame:
    return indicators.crime_rate(read_table(spark, root, "offences", ordered=True))


def city_offences_scan(spark: SparkSession, root: str) -> DataFrame:
    return indicators.city_offence_rows(read_table(spark, root, "offences")).select(
        "codgeo_2024", "annee", "nombre", "insee_pop", "taux_pour_mille")


def social_housing_counts(spark: SparkSession, root: str) -> DataFrame:
    return indicators.social_housing_counts(read_table(spark, root, "social_housing"))


def housing_stock(spark: SparkSession, root: str) -> DataFrame:
    return indicators.housing_stock(read_table(spark, root, "housing_blocks"))


def coverage_report(spark: SparkSession, root: str) -> DataFrame:
    communes = read_table(spark, root, "communes", ordered=True)
    social = read_table(spark, root, "social_housing")
    blocks = read_table(spark, root, "housing_blocks")
    return indicators.coverage_report(communes, social, blocks, indicators.clean_population(communes),
                                      indicators.social_housing_counts(social), indicators.housing_stock(blocks))


def bike_station_counts(spark: SparkSession, root: str) -> DataFrame:
    return indicators.bike_station_counts(read_table(spark, root, "bike_readings"), read_table(spark, root, "zones"))


def transit_station_counts(spark: SparkSession, root: str) -> DataFrame:
    return indicators.transit_station_counts(read_table(spark, root, "places"), read_table(spark, root, "zones"))


def locate_green_spaces(spark: SparkSession, root: str) -> DataFrame:
    return indicators.locate_green_spaces(read_table(spark, root, "places"), read_table(spark, root, "zones"))


def geocode_addresses(spark: SparkSession, root: str) -> DataFrame:
    return indicators.geocode_addresses(read_table(spark, root, "places"))


def locate_addresses(spark: SparkSession, root: str) -> DataFrame:
    return indicators.locate_addresses(read_table(spark, root, "places"), read_table(spark, root, "zones"))


def location_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return indicators.location_quality_report(locate_green_spaces(spark, root), locate_addresses(spark, root))


def air_quality_idw(spark: SparkSession, root: str) -> DataFrame:
    zones = read_table(spark, root, "zones")
    readings = indicators.air_readings(read_table(spark, root, "air_polls"), zones, keep_exact=True)
    return indicators.air_quality_idw(readings, zone_centres(zones))


def zone_indicator_frame(spark: SparkSession, root: str) -> DataFrame:
    return materialize(indicator_rows(spark, root))


def build_zone_indicators(spark: SparkSession, root: str) -> DataFrame:
    """The indicator table; replaces the stored table unless the result is empty."""
    frame = zone_indicator_frame(spark, root)
    ws = table_root(spark, root)
    snapshots.guarded_replace(frame, f"{ws}/indicateurs_socio", snapshots.snapshot_id())
    return frame


def scale_indicator(spark: SparkSession, root: str) -> DataFrame:
    return indicators.scale_indicators(zone_indicator_frame(spark, root))


def zone_profiles(spark: SparkSession, root: str) -> DataFrame:
    return indicators.zone_profiles(zone_indicator_frame(spark, root))


def mart_quality_of_life(spark: SparkSession, root: str) -> DataFrame:
    return indicators.mart_quality_of_life(zone_indicator_frame(spark, root))


def city_kpis(spark: SparkSession, root: str) -> DataFrame:
    return indicators.city_kpis(yearly_prices_frame(spark, root), zone_indicator_frame(spark, root), 2024)


def conform_schema(spark: SparkSession, root: str) -> DataFrame:
    from zonemetrics.operators.tables import conform_schema as conform

    population = indicators.clean_population(read_table(spark, root, "communes", ordered=True))
    return conform(population, indicators.INDICATOR_SCHEMA)


def enriched_zone_frame(spark: SparkSession, root: str) -> DataFrame:
    return serving.enrich_zones(read_table(spark, root, "zones"), yearly_prices_frame(spark, root),
                                zone_indicator_frame(spark, root))


def publish_enriched_zones(spark: SparkSession, root: str) -> DataFrame:
    """Enriched features; adds one FeatureCollection as the newest version of a table with a lasting name."""
    features = materialize(enriched_zone_frame(spark, root))
    publish.publish_features(features, table_root(spark, root))
    return features


def indicator_slice(spark: SparkSession, root: str) -> DataFrame:
    return serving.indicator_slice(enriched_zone_frame(spark, root), 2023)


def compare_zones(spark: SparkSession, root: str) -> DataFrame:
    return serving.compare_zones(yearly_prices_frame(spark, root), zone_indicator_frame(spark, root), 7, 15)


# ---------------------------------------------------------------- listings and favourites

DEMO_CLIENT = 1073741824


def validated_changes(spark: SparkSession, root: str) -> DataFrame:
    return materialize(listings.validate_changes(read_table(spark, root, "listing_changes")))


def validate_listing_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every change with its failed rules; writes the rejected ones to a rejects table."""
    report = listings.validation_report(validated_changes(spark, root))
    ws = new_workspace(spark, "listing_rejects")
    report.where(~F.col("valid")).write.parquet(f"{ws}/rejets")
    return report


def current_listings(spark: SparkSession, root: str) -> DataFrame:
    return listings.apply_changes(validated_changes(spark, root))


def apply_listing_changes(spark: SparkSession, root: str) -> DataFrame:
    """Current listings; writes rejected changes and the listing table as a new snapshot."""
    validated = validated_changes(spark, root)
    ws = new_workspace(spark, "biens")
    listings.validation_report(validated).where(~F.col("valid")).write.parquet(f"{ws}/rejets")
    path = snapshots.write_snapshot(listings.apply_changes(validated), f"{ws}/biens", snapshots.snapshot_id())
    return spark.read.parquet(path)


def insert_listings(spark: SparkSession, root: str) -> DataFrame:
    return listings.insert_listings(validated_changes(spark, root))


def patch_listings(spark: SparkSession, root: str) -> DataFrame:
    out, rejected = listings.patch_listings(validated_changes(spark, root))
    rejected.write.parquet(f"{new_workspace(spark, 'patch_rejects')}/rejets")
    return out


def merge_listing_attributes(spark: SparkSession, root: str) -> DataFrame:
    return listings.merge_attribute_documents(validated_changes(spark, root))


def listing_attributes(spark: SparkSession, root: str) -> DataFrame:
    return listings.listing_attributes(current_listings(spark, root))


def search_listings(spark: SparkSession, root: str) -> DataFrame:
    return listings.search_listings(current_listings(spark, root), arrondissement=15, type_bien="T2",
                                    statut="disponible", prix_max=600000.0)


def featured_listings(spark: SparkSession, root: str) -> DataFrame:
    return listings.featured_listings(current_listings(spark, root))


def listing_price_history(spark: SparkSession, root: str) -> DataFrame:
    return listings.listing_price_history(current_listings(spark, root), yearly_prices_frame(spark, root))


def listing_price_vs_market(spark: SparkSession, root: str) -> DataFrame:
    return listings.listing_price_vs_market(current_listings(spark, root), yearly_prices_frame(spark, root))


def _periods(spark: SparkSession, root: str) -> DataFrame:
    return materialize(favourites.presence_periods(read_table(spark, root, "favourites", ordered=True),
                                                   validated_changes(spark, root)))


def add_favourites_if_absent(spark: SparkSession, root: str) -> DataFrame:
    """Favourites present at the end; writes the table as a snapshot and the rejected adds."""
    favs = favourites.current_favourites(_periods(spark, root))
    ws = new_workspace(spark, "favoris")
    favourites.rejected_adds(read_table(spark, root, "favourites", ordered=True),
                             validated_changes(spark, root)).write.parquet(f"{ws}/rejets")
    path = snapshots.write_snapshot(favs, f"{ws}/favoris", snapshots.snapshot_id())
    return spark.read.parquet(path)


def delete_listings_cascade(spark: SparkSession, root: str) -> DataFrame:
    """Favourites removed by listing deletions; writes listings and favourites without the deleted rows."""
    periods = _periods(spark, root)
    ws = new_workspace(spark, "cascade")
    sid = snapshots.snapshot_id()
    snapshots.write_snapshot(favourites.current_favourites(periods), f"{ws}/favoris", sid)
    snapshots.write_snapshot(current_listings(spark, root), f"{ws}/biens", sid)
    return favourites.cascaded_removals(periods)


def remove_users(spark: SparkSession, root: str, users: DataFrame) -> DataFrame:
    """Remove the accounts in ``users``; writes both tables as they are then, and returns every changed row."""
    favs = favourites.current_favourites(_periods(spark, root))
    left, biens, effects = favourites.remove_users(favs, materialize(current_listings(spark, root)), users)
    ws, sid = new_workspace(spark, "removed_users"), snapshots.snapshot_id()
    snapshots.write_snapshot(left, f"{ws}/favoris", sid)
    snapshots.write_snapshot(biens, f"{ws}/biens", sid)
    return effects


def client_favourites(spark: SparkSession, root: str) -> DataFrame:
    return favourites.client_favourites(favourites.current_favourites(_periods(spark, root)),
                                        current_listings(spark, root), DEMO_CLIENT)


def flag_favourites(spark: SparkSession, root: str) -> DataFrame:
    return favourites.flag_favourites(current_listings(spark, root),
                                      favourites.current_favourites(_periods(spark, root)), DEMO_CLIENT)


def favourite_zone_trends(spark: SparkSession, root: str) -> DataFrame:
    return favourites.favourite_zone_trends(client_favourites(spark, root), yearly_prices_frame(spark, root), 2024)


# ---------------------------------------------------------------- batch runs

def run_summary(spark: SparkSession, root: str) -> DataFrame:
    return runs.run_summary(read_table(spark, root, "run_outcomes"))


def append_run_reports(spark: SparkSession, root: str) -> DataFrame:
    """Run log rows; runs that the lasting run log lacks are appended to it."""
    log = materialize(runs.run_log(read_table(spark, root, "run_outcomes")))
    table = f"{table_root(spark, root)}/pipeline_rapports"
    new = log
    if snapshots.has_files(spark, table):
        new = log.join(spark.read.schema(log.schema).parquet(table).select("run_id"), "run_id", "left_anti")
    new.write.mode("append").parquet(table)
    return log


def degraded_runs(spark: SparkSession, root: str) -> DataFrame:
    return runs.degraded_runs(runs.run_log(read_table(spark, root, "run_outcomes")), "silver", 80.0, 20)


def recent_run_metrics(spark: SparkSession, root: str) -> DataFrame:
    return runs.recent_run_metrics(runs.run_log(read_table(spark, root, "run_outcomes")), None, 30)


# ---------------------------------------------------------------- live feeds

AIR_MESSAGE_SCHEMA = "status string, data array<struct<uid:bigint,station:string,aqi:string,lat:double,lon:double>>"


def _bike_history(spark: SparkSession, root: str, ws: str) -> str:
    feeds.bike_feed_stream(spark, root, read_table(spark, root, "zones"), ws)
    return f"{ws}/history"


def air_feed_stream(spark: SparkSession, root: str) -> DataFrame:
    return feeds.air_feed_stream(spark, root, read_table(spark, root, "zones"), new_workspace(spark, "air_stream"))


def bike_feed_stream(spark: SparkSession, root: str) -> DataFrame:
    return feeds.bike_feed_stream(spark, root, read_table(spark, root, "zones"), new_workspace(spark, "bike_stream"))


def bike_running_mean_stream(spark: SparkSession, root: str) -> DataFrame:
    ws = new_workspace(spark, "bike_running_mean")
    return feeds.bike_running_mean_stream(spark, _bike_history(spark, root, ws), ws)


def bike_window_stream(spark: SparkSession, root: str) -> DataFrame:
    ws = new_workspace(spark, "bike_windows")
    return feeds.bike_window_stream(spark, root, read_table(spark, root, "zones"), ws)


def current_bike_state(spark: SparkSession, root: str) -> DataFrame:
    """Bikes and free docks available now per district."""
    return feeds.current_bike_state(spark, root, read_table(spark, root, "zones"), new_workspace(spark, "bike_state"))


def mart_mobility(spark: SparkSession, root: str) -> DataFrame:
    return feeds.mart_mobility(bike_running_mean_stream(spark, root))


def realtime_change_feed(spark: SparkSession, root: str) -> DataFrame:
    return feeds.realtime_change_feed(spark, root, read_table(spark, root, "zones"),
                                      new_workspace(spark, "change_feed"))


def feed_message_routing(spark: SparkSession, root: str) -> DataFrame:
    """Publish both feeds as JSON messages per topic, then consume them as one stream and dispatch.

    The topic sink is a Parquet folder partitioned by topic (a Kafka topic in
    production); outcomes and rejected messages (with the reason) are written
    per micro-batch, overwriting that batch's folder on replay.
    """
    from zonemetrics.operators.spatial import prepare_index

    ws = new_workspace(spark, "topics")
    polls = read_table(spark, root, "air_polls", ordered=True)
    bikes = read_table(spark, root, "bike_readings", ordered=True)
    # file and row together, so that tables of several files give no id twice
    message_id = F.concat_ws(":", "_ord.file", "_ord.row")
    air_msgs = feeds.encode_messages(polls.withColumn("message_id", message_id), "air",
                                     ["status", "data"], keep=("message_id",))
    bike_cols = [c for c in bikes.columns if c != "_ord"]
    bike_msgs = feeds.encode_messages(bikes.withColumn("message_id", message_id), "velib",
                                      bike_cols, keep=("message_id",))
    air_msgs.unionByName(bike_msgs).write.partitionBy("topic").parquet(f"{ws}/messages")

    bike_schema = read_table(spark, root, "bike_readings").schema
    index = prepare_index(read_table(spark, root, "zones"))
    stream = spark.readStream.schema("value string, message_id string, topic string").parquet(f"{ws}/messages")

    def dispatch(batch: DataFrame, batch_id: int) -> None:
        outcomes, written = feeds.route_messages(batch, AIR_MESSAGE_SCHEMA, bike_schema, index)[0], f"{ws}/outcomes/batch={batch_id}"
        outcomes.write.mode("overwrite").parquet(written)
        # from the written outcomes, so that no message is decoded and located twice
        rejected = spark.read.schema(outcomes.schema).parquet(written).where(F.col("reason").isNotNull())
        rejected.write.mode("overwrite").parquet(f"{ws}/rejects/batch={batch_id}")

    q = (stream.writeStream.foreachBatch(dispatch).option("checkpointLocation", f"{ws}/_chk")
         .trigger(availableNow=True).start())
    feeds.run_to_end(q)
    return feeds.routing_summary(spark.read.parquet(f"{ws}/outcomes"))


# ---------------------------------------------------------------- storage jobs

def check_serving_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows bound for the serving tables, counted by the rules that they break.

    Valid rows are written to ``valid``, the others to ``quarantine`` with all broken rules.
    """
    clean = _clean(spark, root)[0]
    bound = {"prix_m2_arrondissement": market.yearly_prices(clean),
             "typologie_logements": market.housing_typology(clean),
             "qualite_air_temps_reel": air_feed_stream(spark, root),
             "disponibilite_velib_temps_reel": bike_feed_stream(spark, root)}
    ws, counts = new_workspace(spark, "serving_rows"), []
    for table, rules in serving.SERVING_RULES.items():
        checked = materialize(serving.with_broken_rules(bound[table], rules))
        valid = F.size("broken_rules") == 0
        checked.where(valid).drop("broken_rules").write.parquet(f"{ws}/valid/{table}")
        checked.where(~valid).write.parquet(f"{ws}/quarantine/{table}")
        counts.append(serving.count_broken_rules(checked, table, rules))
    return reduce(DataFrame.unionByName, counts)


def write_versioned_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Clean sales written as snapshots s1 and s2, then the 2024 rows as s3; rows per snapshot read back."""
    clean = _clean(spark, root)[0]
    table = f"{new_workspace(spark, 'versioned')}/ventes"
    snapshots.write_snapshot(clean, table, "s1")
    snapshots.write_snapshot(clean, table, "s2")
    snapshots.write_snapshot(clean.where(F.col("annee") == 2024), table, "s3")
    ids = snapshots.committed_snapshots(spark, table)
    frames = [spark.read.parquet(snapshots.snapshot_path(table, s)).select(F.lit(s).alias("snapshot")) for s in ids]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.groupBy("snapshot").agg(F.count("*").alias("n_rows"))


def export_csv(spark: SparkSession, root: str) -> DataFrame:
    """The market mart exported as UTF-8 CSV with a header, read back as text."""
    from zonemetrics.sources.files import export_csv as write_csv

    path = f"{new_workspace(spark, 'export')}/mart_marche_immobilier"
    write_csv(mart_market(spark, root), path)
    back = spark.read.option("header", True).option("encoding", "UTF-8").csv(path)
    return back.agg(F.lit(",".join(back.columns)).alias("header"), F.count("*").alias("n_rows"))


def write_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-year sales reports written as JSON documents naming their input and output, read back."""
    clean, report = _clean(spark, root)
    ws = new_workspace(spark, "reports")
    sid = snapshots.snapshot_id()
    path = snapshots.write_snapshot(clean, f"{ws}/sales", sid)
    out = write_quality_reports(report, f"{ws}/sales_reports/snapshot={sid}",
                                F.lit(table_path(root, "mutations")), F.lit(path))
    back = spark.read.json(out)
    return back.select(F.col("annee").cast("int"), F.col("rows_in").cast("long"), F.col("rows_out").cast("long"),
                       F.col("retention_pct").cast("double"), "input", "output")


def guarded_replace_load(spark: SparkSession, root: str) -> DataFrame:
    """All yearly prices, then a load of the 2024 rows, then an empty load: the table keeps the 2024 rows."""
    prices = materialize(yearly_prices_frame(spark, root))
    table = f"{new_workspace(spark, 'serving')}/prix_m2_arrondissement"
    snapshots.guarded_replace(prices, table, "000001")
    snapshots.guarded_replace(prices.where(F.col("annee") == 2024), table, "000002")
    snapshots.guarded_replace(prices.where(F.lit(False)), table, "000003")
    return snapshots.read_latest_snapshot(spark, table).drop("snapshot").select(*market.PRICE_COLUMNS)


def upsert_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Prices up to 2023 upserted with the rows from 2023 on (change set with nulled variation)."""
    from zonemetrics.operators.tables import upsert

    prices = materialize(yearly_prices_frame(spark, root)).select(*market.PRICE_COLUMNS)
    target = prices.where(F.col("annee") <= 2023)
    changes = prices.where(F.col("annee") >= 2023).withColumn("variation_pct", F.lit(None).cast("double"))
    return upsert(target, changes, ["arrondissement", "annee"])


def land_raw_sources(spark: SparkSession, root: str) -> DataFrame:
    """Copy every delivered raw table file into a timestamped raw snapshot, with one outcome per source.

    The manifest is the list of raw tables plus the sources named in the run outcomes; a
    source with no delivered file gets an error outcome, and the others still land.
    """
    from zonemetrics.sources.files import land_sources

    names = ["mutations", "zones", "communes", "social_housing", "housing_blocks", "offences", "places",
             "air_polls", "bike_readings", "listing_changes", "favourites", "run_outcomes"]
    tables = spark.createDataFrame([(n, f"{n}.parquet") for n in names], "source string, file_name string")
    named = (read_table(spark, root, "run_outcomes").select("source").distinct()
             .select("source", F.concat("source", F.lit(".parquet")).alias("file_name")))
    manifest = tables.unionByName(named)
    return land_sources(spark, manifest, root, f"{new_workspace(spark, 'bronze')}/raw", snapshots.snapshot_id())


def clean_all_sources(spark: SparkSession, root: str) -> DataFrame:
    """Every raw source through its cleaner: rows read and written, and where the clean rows and their input are."""
    return batch.clean_all(spark, root, new_workspace(spark, "silver"), table_root(spark, root))


def clean_all_sources_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """The cleaning stage, told by source, status and rows alone."""
    return clean_all_sources(spark, root).select("source", "status", "rows_in", "rows_out")


def refresh_marts(spark: SparkSession, root: str) -> DataFrame:
    """The three marts computed together and published under one snapshot id, all or nothing."""
    return batch.refresh_marts(spark, root, new_workspace(spark, "marts"))


def nightly_batch_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Raw tables to clean snapshots, prices, star schema, marts and features; one row per step, with times and errors."""
    return batch.nightly(spark, root, new_workspace(spark, "nightly"), table_root(spark, root))


def nightly_batch_refresh_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """The nightly run, told by stage, step, status and rows alone."""
    return nightly_batch_refresh(spark, root).select("stage", "step", "status", "rows_written")
