"""Key rules, summaries that grow, misspelt addresses, air means and published files, on small made-up rows."""

import json
import random

import pytest
from pyspark.sql import functions as F

from zonemetrics.operators.gazetteer import match_misspelt
from zonemetrics.operators.indicators import air_quality_idw
from zonemetrics.operators.quantiles import extend_summaries, quantiles_of
from zonemetrics.plans.publish import publish_features
from zonemetrics.session import new_workspace


def test_summaries_grow_by_new_rows_alone(spark):
    table = f"{new_workspace(spark, 'summaries')}/prices"
    draw = random.Random(2)
    values = {load: [float(draw.randint(1, 40_000)) for _ in range(30_000)] for load in (1, 2, 3)}

    def load(number, numbers):
        rows = spark.createDataFrame([("x", v) for v in numbers] + [("y", 5.0)], "k string, v double")
        return spark.read.parquet(extend_summaries(spark, table, number, rows, "k", "v"))

    for number, numbers in values.items():
        load(number, numbers)
    again = load(3, [1.0] * 9)  # a load that is stored already
    got = {r.k: r for r in quantiles_of(again, {"low": 0.25, "middle": 0.5}).collect()}
    everything = sorted(v for numbers in values.values() for v in numbers)
    assert (got["x"].n, got["y"].n, got["y"].middle) == (90_000, 3, 5.0)
    for found, share in ((got["x"].low, 0.25), (got["x"].middle, 0.5)):
        assert found in everything
        assert everything[int((share - 0.01) * 90_000)] <= found <= everything[int((share + 0.01) * 90_000)]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_misspelt_addresses_find_their_place(spark):
    draw = random.Random(4)
    keys = sorted({f"{draw.randint(1, 3)} RUE " + "".join(draw.choices("ABÉ", k=draw.randint(0, 5))) for _ in range(150)} | {"1", "12"})
    gazetteer = [(k, i, 2.0 + i, 48.0, draw.choice([None, 0.5, 0.9])) for i, k in enumerate(keys)]
    texts = ["1 RUE ABBA", "1 RU ABA", "2 RUE X", "3 RUEAB", "12", "1?", "", None, "4 RUE AB", "1 RUE ABBA"]
    texts += [k[:4] + draw.choice(["", "?", "??"]) + k[5:] for k in keys]
    frame = spark.createDataFrame(list(enumerate(texts)), "i int, texte string")
    places = spark.createDataFrame(gazetteer, "adresse_key string, place_id int, lon double, lat double, score double")
    got = {r.i: (r.adresse_key, r.distance) for r in match_misspelt(frame, places).collect()}

    def nearest(text):
        def digits(t):
            return [c for c in t if c.isdigit()]
        found = [(distance(text, k), s is None, -(s or 0), i, k) for k, i, _, _, s in gazetteer if digits(k) == digits(text)]
        best = min((f for f in found if f[0] <= 2), default=None)
        return (best[4], best[0]) if best else (None, None)

    assert got == {i: (None, None) if t is None else nearest(t) for i, t in enumerate(texts)}


def test_air_means_keep_large_values_and_skip_districts_without_a_centre(spark):
    rows = [(1, "10"), (1, "9e20"), (2, "10"), (2, "10.01"), (3, "90"), (5, "1e40")]
    readings = spark.createDataFrame(rows, "arrondissement int, t string").select(
        "arrondissement", F.col("t").cast("double").alias("indice_qualite_air"), F.expr("try_cast(t AS DECIMAL(38,6))").alias("_aqi_dec"))
    centres = spark.createDataFrame([(2, 2.30, 48.8), (4, 2.31, 48.8)], "arrondissement int, lon double, lat double")
    got = {r.arrondissement: r.indice_qualite_air for r in air_quality_idw(readings, centres).collect()}
    assert got[1] == pytest.approx(4.5e20) and got[5] == pytest.approx(1e40)
    assert (got[2], got[3]) == (10.01, 90.0)
    assert got[4] == 10.01  # only district 2 has a centre to measure from
    assert got[6] is None


def test_the_published_file_is_replaced_whole(spark):
    tables = new_workspace(spark, "published")
    for name in ("old", "new"):
        publish_features(spark.createDataFrame([(1, f'{{"NOM": "{name}"}}', "null")], "feature_pos int, properties string, geometry string"), tables)
    current = spark.read.text(f"{tables}/geojson/arrondissements_enrichis.geojson").collect()
    assert len(current) == 1 and json.loads(current[0].value)["features"][0]["properties"] == {"NOM": "new"}
    assert spark.read.text(f"{tables}/geojson/versions").count() == 2
