"""Bike streams against plain sequential replays, on the table as it is and cut into several files."""

import os
from datetime import datetime, timedelta

import pytest

from zonemetrics.operators.spatial import prepare_index
from zonemetrics.plans import jobs
from zonemetrics.session import new_workspace
from zonemetrics.sources.tables import read_table
from zonemetrics.streaming import feeds


@pytest.fixture(scope="module")
def several_files(spark, small):
    """The first readings and polls, in order, over three files."""
    folder = new_workspace(spark, "several").removeprefix("file:")
    for name, count in (("bike_readings", 3000), ("air_polls", 60)):
        rows = read_table(spark, small, name, ordered=True).orderBy("_ord").limit(count).drop("_ord").toPandas()
        schema = read_table(spark, small, name).schema
        for part in range(3):
            cut = rows.iloc[part * count // 3:(part + 1) * count // 3]
            target = f"{folder}/{name}.parquet/part={part}"
            spark.createDataFrame(cut, schema).coalesce(1).write.parquet(target)
    read_table(spark, small, "zones").coalesce(1).write.parquet(f"{folder}/zones.parquet")
    return folder


def located(spark, root):
    index = prepare_index(read_table(spark, root, "zones"))
    rows = feeds.locate_bikes(read_table(spark, root, "bike_readings", ordered=True), index, "duedate", "_ord").collect()
    return sorted(rows, key=lambda r: r._ord)


def test_late_readings_are_dropped_in_table_order(spark):
    start = datetime(2024, 3, 1, 12)
    minutes = [0, 90, 29, 30, 10, 200, 141, 139]  # the second one comes early
    rows = [(i, start + timedelta(minutes=m), ("f%d" % (i // 3), i % 3)) for i, m in enumerate(minutes)]
    frame = spark.createDataFrame(rows, "i int, horodatage timestamp, _ord struct<file:string,row:long>")
    assert sorted(r.i for r in feeds.drop_late(frame, None).collect()) == [0, 1, 3, 5, 6]
    assert sorted(r.i for r in feeds.drop_late(frame, start + timedelta(minutes=100)).collect()) == [1, 5, 6]


def test_current_state_is_each_stations_newest_reading(spark, small):
    newest = {}
    for r in located(spark, small):
        if r.station_code:
            key = (r.horodatage, r.duedate, r._ord)
            if r.station_code not in newest or key > newest[r.station_code][0]:
                newest[r.station_code] = (key, r)
    want = {}
    for _, r in newest.values():
        n, bikes, docks, last = want.get(r.arrondissement, (0, 0, 0, r.horodatage))
        want[r.arrondissement] = (n + 1, bikes + r.velos_disponibles, docks + r.bornes_libres, max(last, r.horodatage))
    found = {r.arrondissement: tuple(r)[1:] for r in jobs.current_bike_state(spark, small).collect()}
    assert found == want


def test_messages_of_several_files_are_counted_once(spark, several_files):
    found = {r.topic: r for r in jobs.feed_message_routing(spark, several_files).collect()}
    assert found["velib"].messages == 3000 and found["air"].messages == 60
    assert found["velib"].stored + found["velib"].rejected == 3000
    assert found["velib"].stored == len(located(spark, several_files))


def test_every_message_has_an_outcome_and_is_read_once_per_topic(spark, small):
    place = '"lon": 2.3522, "lat": 48.8566'
    values = {  # made up for the test
        "two readings": f'{{"status": "ok", "data": [{{"aqi": "41", {place}}}, {{"aqi": " 7 ", {place}}}, {{"aqi": "-", {place}}}]}}',
        "no number": f'{{"status": "ok", "data": [{{"aqi": "-", {place}}}, {{{place}}}, null]}}',
        "elsewhere": '{"status": "ok", "data": [{"aqi": "41", "lon": 9.0, "lat": 9.0}, {"aqi": "41"}]}',
        "failed": f'{{"status": "error", "data": [{{"aqi": "41", {place}}}]}}',
        "no status": f'{{"data": [{{"aqi": "41", {place}}}]}}',
        "empty": '{"status": "ok", "data": []}', "no data": '{"status": "ok"}', "cut off": '{"status": "ok", "da', "null": None}
    messages = spark.createDataFrame([("air", k, v) for k, v in values.items()] + [("velib", "bike", None)],
                                     "topic string, message_id string, value string")
    path = new_workspace(spark, "messages")
    messages.write.parquet(path)
    bikes, index = read_table(spark, small, "bike_readings").schema, prepare_index(read_table(spark, small, "zones"))
    outcomes, rejected = feeds.route_messages(spark.read.parquet(path), jobs.AIR_MESSAGE_SCHEMA, bikes, index)
    found = {r.message_id: (r.topic, r.stored, r.reason) for r in outcomes.collect()}
    none = ("air", 0, "no valid reading")
    assert found == dict.fromkeys(values, none) | {
        "two readings": ("air", 2, None), "null": ("air", 0, "undecodable"), "bike": ("velib", 0, "undecodable")}
    assert outcomes.count() == len(values) + 1 and rejected.count() == len(values)
    plan = outcomes._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Relation [" in line and "value#" in line for line in plan.splitlines()) == 2


def test_stored_tables_go_on_from_the_last_run(spark, small):
    spark.conf.set("spark.zonemetrics.tables", new_workspace(spark, "tables"))
    try:
        first = jobs.append_run_reports(spark, small).count()
        assert jobs.append_run_reports(spark, small).count() == first
        table = f"{jobs.table_root(spark, small)}/pipeline_rapports"
        assert spark.read.parquet(table).count() == first > 0
        assert os.path.basename(jobs.table_root(spark, small)) != os.path.basename(jobs.table_root(spark, "/elsewhere"))
    finally:
        spark.conf.unset("spark.zonemetrics.tables")
