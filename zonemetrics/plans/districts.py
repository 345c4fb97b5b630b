"""The district indicators computed from a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonemetrics.operators import indicators
from zonemetrics.operators.spatial import prepare_index, zone_centres
from zonemetrics.sources.tables import ORDER_COL, read_table


def indicator_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per district from every cleaned source; the polygon index is built once for all of them."""
    zones, places = read_table(spark, root, "zones"), read_table(spark, root, "places")
    index = prepare_index(zones)
    readings = indicators.air_readings(read_table(spark, root, "air_polls"), index, keep_exact=True)
    return indicators.zone_indicators(
        population=indicators.clean_population(read_table(spark, root, "communes", ordered=True)),
        air=indicators.air_quality_idw(readings, zone_centres(zones)),
        green=indicators.locate_green_spaces(places, index),
        crime=indicators.crime_rate(read_table(spark, root, "offences", ordered=True)),
        bikes=indicators.bike_station_counts(read_table(spark, root, "bike_readings"), index),
        transit=indicators.transit_station_counts(places, index),
        social=indicators.social_housing_counts(read_table(spark, root, "social_housing", ordered=True),
                                                ORDER_COL),
        stock=indicators.housing_stock(read_table(spark, root, "housing_blocks")))
