"""The cleaning stage with sources that are empty or give nothing, and price loads night after night."""
import pytest

from zonemetrics.operators import favourites, serving
from zonemetrics.plans import batch, jobs
from zonemetrics.sources.tables import read_table

EMPTY = ["places", "offences"]


@pytest.fixture(scope="module")
def raw(spark, small, tmp_path_factory):
    """Raw tables of which two are empty, and the communes are all outside the city."""
    root = str(tmp_path_factory.mktemp("raw"))
    for name in ["mutations", "zones", "communes", "social_housing", "housing_blocks", "offences", "places",
                 "bike_readings"]:
        rows = read_table(spark, small, name)
        if name == "communes":
            rows = rows.where("typecom = 'COM'")
        if name == "mutations":
            rows = rows.where("source_year != 2021")
        (rows.where("false") if name in EMPTY else rows).write.parquet(f"{root}/{name}.parquet")
    return root


def test_outcome_of_every_source(spark, raw, tmp_path):
    found = {r.source: r for r in batch.clean_all(spark, raw, f"{tmp_path}/run", f"{tmp_path}/tables").collect()}
    status = {source: r.status for source, r in found.items()}
    assert status == {
        **{f"dvf_{year}": "success" for year in (2019, 2020, 2022, 2023, 2024)},
        "communes_insee": "failed", "espaces_verts": "skipped", "criminalite_communale": "skipped",
        "metro_stations": "skipped", "velib_stations": "success", "rpls_logements_sociaux": "success",
        "insee_rp_logements": "success"}
    assert found["communes_insee"].rows_in > 0 and found["communes_insee"].rows_out == 0
    assert all((r.output is not None) == (r.status == "success") and r.error is None for r in found.values())
    sales = found["dvf_2022"]
    assert spark.read.parquet(sales.output).count() == sales.rows_out
    report = spark.read.parquet(f"{tmp_path}/tables/pipeline_rapports").first()
    assert report.stage == "silver" and report.taux_succes_pct == round(100 * 8 / 12, 1)


def test_rolling_loads_keep_years_no_longer_delivered(spark, raw):
    rows = jobs.rolling_price_loads(spark, raw, window=2).where("arrondissement = 15").orderBy("annee").collect()
    # no file for 2021, so the night of 2022 delivers that year alone
    assert [(r.annee, r.last_load) for r in rows] == [(2019, 2020), (2020, 2020), (2022, 2023), (2023, 2024), (2024, 2024)]
    changes = [r.variation_pct for r in rows]
    assert changes[0] is None and changes[2] is None and changes[3] is None
    assert abs(changes[4] - 100 * (rows[4].prix_m2_median / rows[3].prix_m2_median - 1)) < 0.01


def test_rows_are_counted_under_every_rule_they_break(spark):
    rules = serving.SERVING_RULES["disponibilite_velib_temps_reel"]
    rows = spark.createDataFrame(
        [(1, "a", "x", 0, 0), (21, "a", "x", -1, 3), (None, "b" * 21, None, 5, None), (20, None, "n" * 255, 1, 1)],
        "arrondissement int, station_code string, station_nom string, velos_disponibles long, bornes_libres long")
    checked = serving.with_broken_rules(rows, rules)
    counts = {r.rule: (r.rows_checked, r.rows_failed) for r in serving.count_broken_rules(checked, "t", rules).collect()}
    assert counts == {"arrondissement": (4, 2), "station_code": (4, 1), "station_nom": (4, 0),
                      "velos_disponibles": (4, 1), "bornes_libres": (4, 1)}
    none = serving.count_broken_rules(checked.where("false"), "t", rules).collect()
    assert [(r.rows_checked, r.rows_failed) for r in none] == [(0, 0)] * 5


def test_removed_users_leave_listings_without_employee(spark):
    favs = spark.createDataFrame([(1, 10), (1, 11), (2, 10)], "client_id long, bien_id long")
    biens = spark.createDataFrame([(10, 2, "a"), (11, 3, "b"), (12, None, "c")], "id long, employe_id long, titre string")
    users = spark.createDataFrame([(1,), (2,), (2,), (9,), (None,)], "user_id long")
    left, listings, effects = favourites.remove_users(favs, biens, users)
    assert left.count() == 0
    assert sorted(map(tuple, listings.collect())) == [(10, None, "a"), (11, 3, "b"), (12, None, "c")]
    assert sorted(map(tuple, effects.collect())) == [
        (1, 10, "favourite_deleted"), (1, 11, "favourite_deleted"), (2, 10, "employee_cleared"),
        (2, 10, "favourite_deleted")]
