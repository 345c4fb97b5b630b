"""Publication of district results into the tables that outlive a run, all below one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from zonemetrics.operators import market, serving
from zonemetrics.operators.spatial import zone_centres
from zonemetrics.operators.tables import insert_if_absent, upsert
from zonemetrics.sources import snapshots


def star_schema(prices: DataFrame, zones: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Price facts, district dimension and year dimension."""
    return market.price_facts(prices), market.district_dimension(zone_centres(zones)), market.year_dimension(prices)


def _merge(frame: DataFrame, table: str, keys: list[str], merge=upsert) -> None:
    """Merge ``frame`` into the newest version of ``table``; an empty result leaves the table as it is."""
    current = snapshots.read_latest_snapshot(frame.sparkSession, table)
    merged = frame if current is None else merge(current.drop("snapshot"), frame, keys)
    snapshots.guarded_replace(merged, table, snapshots.snapshot_id())


def publish_prices(prices: DataFrame, tables: str) -> None:
    """Upsert yearly prices, keeping years that are absent from ``prices``."""
    _merge(prices.select(*market.PRICE_COLUMNS), f"{tables}/prix_m2_arrondissement", ["arrondissement", "annee"])


def publish_star(star: tuple[DataFrame, DataFrame, DataFrame], tables: str) -> None:
    """Upsert facts and districts, and add unseen years."""
    facts, districts, years = star
    _merge(districts, f"{tables}/dim_arrondissement", ["arrondissement_id"])
    _merge(years, f"{tables}/dim_temps", ["annee_id"], insert_if_absent)
    _merge(facts, f"{tables}/fait_prix_immobilier", ["arrondissement_id", "annee_id"])


def publish_features(features: DataFrame, tables: str) -> None:
    """Write one FeatureCollection as a new version, and put it in place of the current file in one step."""
    folder, sid = f"{tables}/geojson", snapshots.snapshot_id()
    version = snapshots.write_snapshot(serving.feature_collection(features).coalesce(1), f"{folder}/versions", sid, fmt="text")
    snapshots.put_in_place(features.sparkSession, version, f"{folder}/arrondissements_enrichis.geojson")
