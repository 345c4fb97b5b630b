"""Jobs over the files of the landing zone: land them all, and clean those of each source.

Each cleaning job reads only its own sources, stores the lines it found once, and writes a
report per file below its work folder.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonemetrics.operators import delivered, runs
from zonemetrics.session import new_workspace, store, table_root
from zonemetrics.sources import snapshots
from zonemetrics.sources.deliveries import land_deliveries, read_delivered_lines
from zonemetrics.sources.files import POPULATION_HEADER_RULES
from zonemetrics.sources.tables import read_table


def _lines(spark: SparkSession, root: str, sources: Column, rules: dict) -> DataFrame:
    deliveries = read_table(spark, root, "deliveries").where(sources)
    return store(read_delivered_lines(deliveries, rules), "delivered_lines")


def land_raw_sources_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Land every delivered file, unpacked, in a new raw snapshot; returns what became of each.

    Appends the run's report to the lasting run log.
    """
    started, sid = time.time(), snapshots.snapshot_id()
    manifest = land_deliveries(read_table(spark, root, "deliveries"), f"{table_root(spark, root)}/bronze", sid)
    outcomes = manifest.select(
        F.lit(int(started * 1_000_000)).alias("run_id"), F.lit("bronze").alias("stage"), "source",
        F.when(F.col("status") == "failed", F.lit("error")).otherwise(F.col("status")).alias("status"), "bytes",
        F.lit(None).cast("long").alias("rows_out"), F.lit(None).cast("double").alias("duration_s"),
        F.timestamp_seconds(F.lit(started)).alias("started_at"))
    runs.append_report(outcomes, f"{table_root(spark, root)}/pipeline_rapports", time.time() - started)
    return manifest


def clean_delivered_sales(spark: SparkSession, root: str) -> DataFrame:
    """Clean sales of every delivered sales file, raw or with district and price per m2 already there."""
    lines = _lines(spark, root, F.col("source").startswith("dvf_"), delivered.SALES_RULES)
    clean = store(delivered.clean_sales_files(lines), "delivered_sales")
    layout = F.when(delivered.is_raw_sales_file(), F.lit("raw sale lots")).otherwise(F.lit("priced sales"))
    reports = delivered.file_reports(lines, clean, list(delivered.SALES_RULES)).withColumn("layout", layout)
    reports.write.json(f"{new_workspace(spark, 'delivered_sales_reports')}/reports")
    return clean


def clean_delivered_population(spark: SparkSession, root: str) -> DataFrame:
    """Population and density per district of every delivered population file."""
    lines = _lines(spark, root, F.col("source") == "population", POPULATION_HEADER_RULES)
    reports = delivered.file_reports(lines, delivered.population_lines(lines), list(POPULATION_HEADER_RULES))
    (reports.withColumn("warning", F.when(F.col("rows_kept") != 20, F.lit("lines of city districts are not exactly 20")))
     .write.json(f"{new_workspace(spark, 'delivered_population_reports')}/reports"))
    return delivered.clean_population_files(lines)


def clean_delivered_housing(spark: SparkSession, root: str) -> DataFrame:
    """Social dwellings and housing stock per district of every delivered housing file."""
    social = _lines(spark, root, F.col("source") == "social_housing", delivered.SOCIAL_HOUSING_RULES)
    census = _lines(spark, root, F.col("source") == "census_housing", delivered.CENSUS_RULES)
    clean = store(delivered.clean_housing_files(social, census), "delivered_housing")
    out = new_workspace(spark, "delivered_housing_reports")
    delivered.file_reports(social, clean, list(delivered.SOCIAL_HOUSING_RULES)).write.json(f"{out}/social_housing")
    delivered.file_reports(census, clean, list(delivered.CENSUS_RULES)).write.json(f"{out}/census_housing")
    return clean


def count_delivered_stations(spark: SparkSession, root: str) -> DataFrame:
    """Stations per district of every delivered bike-share and transit file."""
    bikes = _lines(spark, root, F.col("source") == "velib_stations", delivered.BIKE_STATION_RULES)
    transit = _lines(spark, root, F.col("source") == "transit_stations", delivered.TRANSIT_RULES)
    counts = store(delivered.count_station_files(bikes, transit, read_table(spark, root, "zones")), "stations")
    out = new_workspace(spark, "delivered_station_reports")
    delivered.file_reports(bikes, counts, list(delivered.BIKE_STATION_RULES)).write.json(f"{out}/velib_stations")
    delivered.file_reports(transit, counts, list(delivered.TRANSIT_RULES)).write.json(f"{out}/transit_stations")
    return counts
