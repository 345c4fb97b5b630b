"""Windows whose state expires, batch by batch, on made-up readings."""

from datetime import datetime, timedelta

from zonemetrics.session import new_workspace
from zonemetrics.sources import snapshots
from zonemetrics.streaming.windows import add_batch, read_windows

START = datetime(2024, 3, 1, 12)


def readings(spark, rows):
    return spark.createDataFrame([(z, START + timedelta(minutes=m), v) for z, m, v in rows],
                                 "arrondissement int, duedate timestamp, velos_disponibles long")


def test_late_readings_are_counted_and_state_expires(spark):
    out = new_workspace(spark, "windows")
    batches = [
        [(1, 0, 4), (1, 90, 2), (1, 0, 5)],  # nothing is late in the first batch
        [(1, 0, 9), (1, 30, 7), (1, 29, 7), (2, 200, 1)],  # windows up to 12:30 are closed
        [],
        [(1, 90, 3), (2, 200, 2)],
    ]
    for number, rows in enumerate(batches):
        add_batch(spark, readings(spark, rows), number, out)
        if number == 1:
            before = sorted(map(tuple, read_windows(spark, out).collect()))
            add_batch(spark, readings(spark, rows), number, out)  # the batch runs again after a failure
            assert sorted(map(tuple, read_windows(spark, out).collect())) == before
    got = {(r.arrondissement, (r.fenetre_debut - START).seconds // 60): (r.nb_stations, r.velos_moyen, r.nb_late)
           for r in read_windows(spark, out).collect()}
    assert got == {(1, 0): (2, 4.5, 1), (1, 90): (1, 2.0, 1), (1, 30): (1, 7.0, 0), (1, 29): (0, None, 1), (2, 200): (2, 1.5, 0)}
    last = snapshots.committed_snapshots(spark, f"{out}/open")[-1]
    assert spark.read.parquet(snapshots.snapshot_path(f"{out}/open", last)).count() == 1
