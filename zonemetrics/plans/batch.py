"""Composite batch plans: the cleaning stage, the mart refresh and the whole nightly run.

Each step writes its output as a snapshot under the run's folder, and later steps read
what was written. So raw sales are cleaned once a night, and a lost executor never forces
a recomputation from the raw files. A failing step is recorded; the steps that don't need
its output still run.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonemetrics.operators import indicators, market, runs, sales, serving
from zonemetrics.operators.spatial import prepare_index, zone_centres
from zonemetrics.plans import publish
from zonemetrics.plans.districts import indicator_rows
from zonemetrics.session import materialize, store
from zonemetrics.sources import snapshots
from zonemetrics.sources.tables import ORDER_COL, read_table, table_path
from zonemetrics.streaming import feeds

RAW_TABLES = ["mutations", "zones", "communes", "social_housing", "housing_blocks", "offences", "places", "air_polls",
              "bike_readings"]
SOURCE_SCHEMA = ("source string, status string, rows_in long, rows_out long, input string, output string, "
                 "error string, duration_s double")
STEP_SCHEMA = "stage string, step string, status string, rows_written long, duration_s double, error string"


def _log(outcomes: DataFrame, stage: str, name: str, rows: str, tables: str, started: float) -> None:
    """Append a stage's report to the run log."""
    runs.append_report(outcomes.select(
        F.lit(int(started * 1_000_000)).alias("run_id"), F.lit(stage).alias("stage"), F.col(name).alias("source"),
        F.when(F.col("status") == "failed", F.lit("error")).otherwise(F.col("status")).alias("status"),
        F.lit(None).cast("long").alias("bytes"), F.col(rows).alias("rows_out"), "duration_s",
        F.timestamp_seconds(F.lit(started)).alias("started_at")),
        f"{tables}/pipeline_rapports", time.time() - started)


def _clean_sales(spark: SparkSession, root: str, ws: str, sid: str) -> list[tuple]:
    """All sales files in one pass: an outcome per file, and the clean rows in a folder per year."""
    started, raw = time.time(), table_path(root, "mutations")
    mutations = read_table(spark, root, "mutations", ordered=True)
    try:
        clean, report = sales.clean_sales(mutations, stage=lambda lots: store(lots, "lots"))
        report = materialize(report)
        path = snapshots.write_snapshot(clean, f"{ws}/sales", sid, partition_by=["annee"])
        report.write.partitionBy("annee").json(f"{ws}/sales_reports/snapshot={sid}")
        found, error = report.select("annee", "rows_in", "rows_out").collect(), None
    except Exception as exc:  # the other sources still run
        path, error = None, str(exc)
        found = mutations.groupBy("source_year").agg(F.count("*"), F.lit(None).cast("long")).collect()
    took = (time.time() - started) / max(len(found), 1)
    return [(f"dvf_{year}", "success" if rows_out else "failed", rows_in, rows_out, raw,
             f"{path}/annee={year}" if rows_out else None, error, took) for year, rows_in, rows_out in found]


def clean_all(spark: SparkSession, root: str, ws: str, tables: str, sid: str | None = None) -> DataFrame:
    """Every raw source through its cleaner; one outcome per source, with rows read and written.

    Each source with clean rows gets a snapshot, and each source a quality report. A source
    without input is 'skipped'; one whose rows give no clean ones has 'failed'.
    """
    started, sid = time.time(), sid or snapshots.snapshot_id()
    index = prepare_index(read_table(spark, root, "zones"))

    def raw(name: str) -> DataFrame:
        return read_table(spark, root, name, ordered=True)

    def places(kind: str) -> DataFrame:
        return raw("places").where(F.col("kind") == kind)

    steps: list[tuple[str, str, Callable[[], DataFrame], Callable[[DataFrame], DataFrame]]] = [
        ("communes_insee", "communes", lambda: raw("communes"), indicators.clean_population),
        ("espaces_verts", "places", lambda: places("espace_vert"),
         lambda rows: indicators.locate_green_spaces(rows, index)),
        ("criminalite_communale", "offences", lambda: raw("offences"), indicators.crime_rate),
        ("velib_stations", "bike_readings", lambda: raw("bike_readings"),
         lambda rows: indicators.bike_station_counts(rows, index)),
        ("metro_stations", "places", lambda: places("station_transport"),
         lambda rows: indicators.transit_station_counts(rows, index)),
        ("rpls_logements_sociaux", "social_housing", lambda: raw("social_housing"),
         lambda rows: indicators.social_housing_counts(rows, ORDER_COL)),
        ("insee_rp_logements", "housing_blocks", lambda: raw("housing_blocks"), indicators.housing_stock),
    ]
    outcomes = _clean_sales(spark, root, ws, sid)
    for source, table, read, clean in steps:
        began, rows_in, rows_out, path, error = time.time(), None, None, None, None
        try:
            rows_in, rows_out = read().count(), 0
            if rows_in:
                cleaned = store(clean(read()), source)
                rows_out = cleaned.count()
                if rows_out:
                    path = snapshots.write_snapshot(cleaned, f"{ws}/{source}", sid)
        except Exception as exc:  # one failing source must not stop the others
            rows_out, error = None, str(exc)
        status = "skipped" if rows_in == 0 else "success" if rows_out else "failed"
        outcomes.append((source, status, rows_in, rows_out, table_path(root, table), path, error, time.time() - began))
    found = spark.createDataFrame(outcomes, SOURCE_SCHEMA)
    found.write.partitionBy("source").json(f"{ws}/reports/snapshot={sid}")
    _log(found, "silver", "source", "rows_out", tables, started)
    return found


def mobility_mart(spark: SparkSession, root: str, ws: str) -> DataFrame:
    """The mobility mart from the live bike state."""
    feeds.bike_feed_stream(spark, root, read_table(spark, root, "zones"), f"{ws}/live")
    return feeds.mart_mobility(feeds.bike_running_mean_stream(spark, f"{ws}/live/history", f"{ws}/live"))


def refresh_marts(spark: SparkSession, root: str, ws: str) -> DataFrame:
    """Write the three marts under one snapshot id and publish them together; rows per mart."""
    clean = sales.clean_sales(read_table(spark, root, "mutations", ordered=True), stage=lambda lots: store(lots, "lots"))[0]
    star = publish.star_schema(materialize(market.yearly_prices(clean)), read_table(spark, root, "zones"))
    frames = {"mart_marche_immobilier": market.mart_market(*star), "mart_mobilite": mobility_mart(spark, root, ws),
              "mart_qualite_vie": indicators.mart_quality_of_life(indicator_rows(spark, root))}
    snapshots.publish_group(spark, frames, f"{ws}/marts", snapshots.snapshot_id())
    out = None
    for name in frames:
        counted = snapshots.read_published(spark, f"{ws}/marts", name).agg(
            F.lit(name).alias("mart"), F.count("*").alias("n_rows"))
        out = counted if out is None else out.unionByName(counted)
    return out


def nightly(spark: SparkSession, root: str, ws: str, tables: str) -> DataFrame:
    """The nightly run: land every raw table, clean every source, publish all district results.

    ``ws`` takes this run's snapshots, and ``tables`` holds the tables that outlive it.
    Returns one row per stage and step; each stage's report is appended to the run log.
    """
    sid, steps, done = snapshots.snapshot_id(), [], {}

    def step(stage: str, name: str, make: Callable[[], DataFrame],
             then: Callable[[DataFrame], None] = lambda rows: None) -> None:
        """Make and store a step's rows and pass them on; a step whose input is missing fails in turn."""
        began = time.time()
        try:
            rows = store(make(), name)
            written = rows.count()
            then(rows)
            done[name] = rows
            steps.append((stage, name, "success", written, time.time() - began, None))
        except Exception as exc:  # steps that don't need this one still run
            steps.append((stage, name, "failed", None, time.time() - began, f"{type(exc).__name__}: {exc}"))

    def log(stage: str, started: float) -> None:
        made = spark.createDataFrame([s for s in steps if s[0] == stage], STEP_SCHEMA)
        _log(made, stage, "step", "rows_written", tables, started)

    started = time.time()
    for table in RAW_TABLES:
        began = time.time()
        try:
            path = snapshots.write_snapshot(read_table(spark, root, table), f"{ws}/bronze/{table}", sid)
            steps.append(("bronze", table, "success", spark.read.parquet(path).count(), time.time() - began, None))
        except Exception as exc:  # the other tables still land
            steps.append(("bronze", table, "failed", None, time.time() - began, str(exc)))
    log("bronze", started)

    silver = clean_all(spark, root, f"{ws}/silver", tables, sid).select(
        F.lit("silver"), "source", "status", "rows_out", "duration_s", "error").collect()  # a row per source
    steps += [tuple(row) for row in silver]

    def cleaned(source: str) -> DataFrame:
        return spark.read.parquet(snapshots.snapshot_path(f"{ws}/silver/{source}", sid))

    def district_indicators() -> DataFrame:
        zones = read_table(spark, root, "zones")
        readings = indicators.air_readings(read_table(spark, root, "air_polls"), zones, keep_exact=True)
        return indicators.zone_indicators(
            population=cleaned("communes_insee"), air=indicators.air_quality_idw(readings, zone_centres(zones)),
            green=cleaned("espaces_verts"), crime=cleaned("criminalite_communale"), bikes=cleaned("velib_stations"),
            transit=cleaned("metro_stations"), social=cleaned("rpls_logements_sociaux"),
            stock=cleaned("insee_rp_logements"))

    def star() -> tuple[DataFrame, DataFrame, DataFrame]:
        return publish.star_schema(done["prix_m2_arrondissement"], read_table(spark, root, "zones"))

    def replace(table: str) -> Callable[[DataFrame], bool]:
        return lambda rows: snapshots.guarded_replace(rows, f"{tables}/{table}", sid)

    started = time.time()
    step("gold", "prix_m2_arrondissement", lambda: market.yearly_prices(cleaned("sales")),
         lambda rows: publish.publish_prices(rows, tables))
    step("gold", "fait_prix_immobilier", lambda: star()[0], lambda rows: publish.publish_star(star(), tables))
    step("gold", "indicateurs_socio", district_indicators, replace("indicateurs_socio"))
    step("gold", "typologie_logements", lambda: market.housing_typology(cleaned("sales")),
         replace("typologie_logements"))
    step("gold", "mart_marche_immobilier", lambda: market.mart_market(*star()))
    step("gold", "mart_mobilite", lambda: mobility_mart(spark, root, ws))
    step("gold", "mart_qualite_vie", lambda: indicators.mart_quality_of_life(done["indicateurs_socio"]))
    marts = {name: done[name] for name in ("mart_marche_immobilier", "mart_mobilite", "mart_qualite_vie") if name in done}
    if len(marts) == 3:  # all of them or none
        snapshots.publish_group(spark, marts, f"{tables}/marts", sid)
    step("gold", "enriched_arrondissements",
         lambda: serving.enrich_zones(read_table(spark, root, "zones"), done["prix_m2_arrondissement"],
                                      done["indicateurs_socio"]),
         lambda rows: publish.publish_features(rows, tables))
    log("gold", started)
    return spark.createDataFrame(steps, STEP_SCHEMA)
