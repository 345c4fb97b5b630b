import json

from pyspark.sql import functions as F

from zonemetrics.operators import runs
from zonemetrics.streaming import feeds
from zonemetrics.operators.spatial import prepare_index
from zonemetrics.sources.tables import read_table
from zonemetrics.session import new_workspace


def test_run_log_metrics(spark):
    # made up for the test: run reports with a summary object, root metrics, text numbers and broken JSON
    reports = [
        json.dumps({"summary": {"duree_s": 2.5, "volume_octets": 10.9, "taux_succes_pct": "75.5"}, "duree_s": 9}),
        json.dumps({"duree_s": "abc", "debit_lignes_par_s": 3, "taux_succes_pct": True}),
        '{"summary": {"duree_s": 1',
        json.dumps([1, 2]),
    ]
    rows = [(i, i, "silver", "s", "success", 1, 1, 1.0, None, "2024-01-0%d 00:00:00" % (i + 1), r)
            for i, r in enumerate(reports)]
    df = spark.createDataFrame(rows, "outcome_id long, run_id long, stage string, source string, status string, "
                                     "bytes long, rows_out long, duration_s double, error string, started_at string, "
                                     "report string").withColumn("started_at", F.col("started_at").cast("timestamp"))
    got = {r.run_id: r for r in runs.run_log(df).collect()}
    assert got[0].duree_s == 2.5 and got[0].volume_octets == 10 and got[0].taux_succes_pct == 75.5
    assert got[1].duree_s is None and got[1].debit_lignes_par_s == 3.0 and got[1].taux_succes_pct is None
    assert got[2].duree_s is None and got[2].payload == reports[2]
    assert got[3].duree_s is None
    top = runs.degraded_runs(runs.run_log(df), "silver", 80.0, 2).collect()
    assert [r.run_id for r in top] == [3, 2]


def test_run_summary(spark, small):
    out = runs.run_summary(read_table(spark, small, "run_outcomes"))
    for r in out.collect():
        total = r.succeeded + r.failed + r.skipped
        assert total > 0 and 0 <= r.taux_succes_pct <= 100


def test_bike_stream_restart_and_batch_equivalence(spark, small):
    zones = read_table(spark, small, "zones")
    ws = new_workspace(spark, "test_bikes")
    first = feeds.bike_feed_stream(spark, small, zones, ws).count()
    again = feeds.bike_feed_stream(spark, small, zones, ws).count()  # restart: nothing new to read
    assert first == again
    batch = feeds.locate_bikes(read_table(spark, small, "bike_readings"), prepare_index(zones)).count()
    assert first == batch
    mean = feeds.bike_running_mean_stream(spark, f"{ws}/history", ws)
    mean_again = feeds.bike_running_mean_stream(spark, f"{ws}/history", ws)
    assert sorted(mean.collect()) == sorted(mean_again.collect())
    total = mean.agg(F.sum("nb_stations_actives")).first()[0]
    assert total == first
