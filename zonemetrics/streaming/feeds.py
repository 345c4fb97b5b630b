"""Streaming ingest and live aggregates over the air-quality and bike-share feeds.

Each job is a Structured Streaming query with its own checkpoint:

* ingest (air, bike): validate, locate each sensor with the stream-static band
  join, append readings to a Parquet history (exactly once through the file
  sink's commit log); malformed air polls go to a rejects sink with a reason;
* running mean per district: built-in streaming aggregation (count, sum, max)
  in update mode, upserted after every batch as absolute values, so a replayed
  batch rewrites the same rows and nothing is counted twice;
* 10-second event-time windows: every batch writes its own sums per (district,
  window start), and a replayed batch replaces them; a reading that comes over an
  hour behind the latest one before it is dropped;
* a change feed of JSON messages, one per stored reading, on one output stream;
* feed messages published per topic and decoded back by topic, with rejects.

``run_to_end`` drives a query with an ``availableNow`` trigger, which processes
everything available and stops; rerunning with the same checkpoint adds nothing.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zonemetrics.functions.expressions import (NUMBER_PATTERN, let, mobility_band, parse_number, ratio_round_half_up,
                                               strip_ws, zone_label_or_number)
from zonemetrics.operators.spatial import assign_zones, prepare_index
from zonemetrics.operators.tables import upsert
from zonemetrics.sources import snapshots
from zonemetrics.session import store
from zonemetrics.sources.tables import file_order, table_path

WINDOW = "10 seconds"
LATENESS = "1 hour"
# Rows whose order one task looks at.
ORDER_BLOCK = 100_000

AIR_COLUMNS = ["poll_id", "uid", "horodatage", "arrondissement", "indice_qualite_air"]
BIKE_COLUMNS = ["horodatage", "arrondissement", "station_code", "station_nom", "velos_disponibles",
                "bornes_libres"]


def read_table_stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A raw Parquet table as a file stream (a single file or a folder of files)."""
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    fs, jpath, _ = snapshots._fs(spark, path)
    if fs.isFile(jpath):
        return reader.option("pathGlobFilter", jpath.getName()).parquet(jpath.getParent().toString())
    return reader.parquet(path)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an availableNow query to finish, surfacing its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# ------------------------------------------------------------------ validation

def air_elements(polls: DataFrame, *keep: str, every_poll: bool = False) -> DataFrame:
    """Candidate air readings of 'ok' polls with a finite numeric index (before locating).

    ``keep`` names further columns to carry along. With ``every_poll``, readings without such an
    index stay, with a null one, and a poll without readings has one row.
    """
    ok = F.col("status") == "ok"
    if every_poll:
        readings = polls.withColumn("data", F.when(ok, F.col("data"))).withColumn("d", F.explode_outer("data"))
    else:
        readings = polls.where(ok).withColumn("d", F.explode("data"))
    index = F.when(strip_ws(F.col("d.aqi")).rlike(NUMBER_PATTERN), parse_number(F.col("d.aqi")))
    found = readings.select("poll_id", F.col("d.uid").alias("uid"), F.col("fetched_at").alias("horodatage"),
                            F.col("d.lon").alias("lon"), F.col("d.lat").alias("lat"),
                            index.alias("indice_qualite_air"), *keep)
    return found if every_poll else found.where(F.col("indice_qualite_air").isNotNull())


def air_rejects(polls: DataFrame) -> DataFrame:
    """Polls that cannot give any reading, with the reason."""
    reason = (F.when(F.col("status").isNull() | (F.col("status") != "ok"), F.lit("status not ok"))
              .when(F.col("data").isNull() | (F.size("data") == 0), F.lit("no data")))
    return polls.select("poll_id", "fetched_at", "status", reason.alias("reason")).where(F.col("reason").isNotNull())


def locate_air(polls: DataFrame, index) -> DataFrame:
    located = assign_zones(air_elements(polls), "lon", "lat", None, index=index)
    return located.where(F.col("arrondissement").isNotNull()).select(*AIR_COLUMNS)


def bike_elements(readings: DataFrame, *keep: str) -> DataFrame:
    """Bike readings with coordinates and both counts (before locating); empty text for null ids.

    ``keep`` names further columns to carry along.
    """
    return (readings
            .where(F.col("coordonnees_geo").isNotNull() & F.col("coordonnees_geo.lon").isNotNull()
                   & F.col("coordonnees_geo.lat").isNotNull()
                   & F.col("numbikesavailable").isNotNull() & F.col("numdocksavailable").isNotNull())
            .select(F.col("fetched_at").alias("horodatage"),
                    F.col("coordonnees_geo.lon").alias("lon"), F.col("coordonnees_geo.lat").alias("lat"),
                    F.coalesce(F.col("stationcode"), F.lit("")).alias("station_code"),
                    F.coalesce(F.col("name"), F.lit("")).alias("station_nom"),
                    F.col("numbikesavailable").cast("long").alias("velos_disponibles"),
                    F.col("numdocksavailable").cast("long").alias("bornes_libres"), *keep))


def locate_bikes(readings: DataFrame, index, *keep: str) -> DataFrame:
    located = assign_zones(bike_elements(readings, *keep), "lon", "lat", None, index=index)
    return located.where(F.col("arrondissement").isNotNull()).select(*BIKE_COLUMNS, *keep)


# ------------------------------------------------------------------ ingest jobs

def air_feed_stream(spark: SparkSession, root: str, zones: DataFrame, out: str) -> DataFrame:
    """Append located air readings to ``out/history``; rejected polls to ``out/rejects``."""
    index = prepare_index(zones)
    polls = read_table_stream(spark, root, "air_polls")
    q1 = (locate_air(polls, index).writeStream.format("parquet").option("checkpointLocation", f"{out}/_chk/history")
          .trigger(availableNow=True).start(f"{out}/history"))
    q2 = (air_rejects(polls).writeStream.format("parquet").option("checkpointLocation", f"{out}/_chk/rejects")
          .trigger(availableNow=True).start(f"{out}/rejects"))
    run_to_end(q1)
    run_to_end(q2)
    return spark.read.parquet(f"{out}/history")


def bike_feed_stream(spark: SparkSession, root: str, zones: DataFrame, out: str) -> DataFrame:
    """Append located bike readings to ``out/history``."""
    index = prepare_index(zones)
    rows = read_table_stream(spark, root, "bike_readings")
    q = (locate_bikes(rows, index).writeStream.format("parquet")
         .option("checkpointLocation", f"{out}/_chk/history").trigger(availableNow=True).start(f"{out}/history"))
    run_to_end(q)
    return spark.read.parquet(f"{out}/history")


def history_stream(spark: SparkSession, history: str) -> DataFrame:
    """The bike history written by :func:`bike_feed_stream`, read back as a stream."""
    schema = spark.read.parquet(history).schema
    return spark.readStream.schema(schema).parquet(history)


# ------------------------------------------------------------------ state jobs

def _upsert_batch(spark: SparkSession, table: str, keys: list[str]):
    """foreachBatch writer: upsert the batch's absolute values into snapshot ``batch_id`` of ``table``.

    The previous state is the newest committed snapshot older than this batch,
    so replaying a batch after a failure recomputes exactly the same snapshot.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        sid = f"{batch_id:012d}"
        older = [s for s in snapshots.committed_snapshots(spark, table) if s < sid]
        if older:
            current = spark.read.parquet(snapshots.snapshot_path(table, older[-1]))
            merged = upsert(current, batch.select(*current.columns), keys)
        else:
            merged = batch
        merged.write.mode("overwrite").parquet(snapshots.snapshot_path(table, sid))
    return write


def latest_state(spark: SparkSession, table: str) -> DataFrame | None:
    ids = snapshots.committed_snapshots(spark, table)
    return spark.read.parquet(snapshots.snapshot_path(table, ids[-1])) if ids else None


def bike_running_mean_stream(spark: SparkSession, history: str, out: str) -> DataFrame:
    """Per district: readings, exact mean bikes (rounded once) and last update, over all readings."""
    agg = (history_stream(spark, history).groupBy("arrondissement")
           .agg(F.count("*").alias("nb_stations_actives"), F.sum("velos_disponibles").alias("velos_total"),
                F.max("horodatage").alias("derniere_maj")))
    table = f"{out}/velib_agregats"
    q = (agg.writeStream.outputMode("update").foreachBatch(_upsert_batch(spark, table, ["arrondissement"]))
         .option("checkpointLocation", f"{out}/_chk/running_mean").trigger(availableNow=True).start())
    run_to_end(q)
    state = latest_state(spark, table)
    if state is None:
        state = spark.createDataFrame([], "arrondissement int, nb_stations_actives long, velos_total long, "
                                          "derniere_maj timestamp")
    return state.select("arrondissement", "nb_stations_actives",
                        ratio_round_half_up(F.col("velos_total"), F.col("nb_stations_actives"), 2)
                        .alias("velos_disponibles_moyen"), "derniere_maj")


def drop_late(rows: DataFrame, latest: datetime | None, lateness: str = LATENESS) -> DataFrame:
    """Readings at most ``lateness`` behind the latest one before them in table order.

    ``latest`` is the latest time before all of ``rows``, which carry their place in
    ``_ord``. Running maxima are taken over blocks of rows first and then within each
    block, so no task orders the whole table.
    """
    rows = rows.withColumn("_block", F.floor(F.col("_ord.row") / F.lit(ORDER_BLOCK)))
    before = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (rows.groupBy(F.col("_ord.file").alias("_file"), "_block").agg(F.max("horodatage").alias("_top"))
              .select("_file", "_block", F.max("_top").over(before).alias("_earlier")))
    within = (Window.partitionBy("_ord.file", "_block").orderBy("_ord.row")
              .rowsBetween(Window.unboundedPreceding, -1))
    latest_before = F.greatest(F.max("horodatage").over(within), F.col("_earlier"), F.lit(latest).cast("timestamp"))
    return (rows.join(blocks.withColumnRenamed("_block", "_b"), (F.col("_ord.file") == F.col("_file"))
                      & (F.col("_block") == F.col("_b")))
            .withColumn("_latest", latest_before)
            .where(F.col("_latest").isNull() | (F.col("horodatage") >= F.col("_latest") - F.expr(f"interval {lateness}")))
            .drop("_block", "_b", "_file", "_earlier", "_latest"))


def bike_window_stream(spark: SparkSession, root: str, zones: DataFrame, out: str, window: str = WINDOW,
                       lateness: str = LATENESS) -> DataFrame:
    """Count and mean bikes per district and epoch-aligned event-time window.

    Batch N writes its sums and its latest time under its own number. Later batches go on
    from that time, and a batch that runs again after a failure replaces what it wrote.
    """
    index = prepare_index(zones)
    rows = locate_bikes(read_table_stream(spark, root, "bike_readings").withColumn("_ord", file_order()), index, "_ord")
    sums, times = f"{out}/window_sums", f"{out}/latest_times"

    def write(batch: DataFrame, batch_id: int) -> None:
        located = store(batch, "located-readings")
        latest = None
        if snapshots.has_files(spark, times):
            latest = (spark.read.schema("latest timestamp, batch long").parquet(times)
                      .where(F.col("batch") < batch_id).agg(F.max("latest")).first()[0])
        (drop_late(located, latest, lateness)
         .groupBy("arrondissement", F.window("horodatage", window).alias("w"))
         .agg(F.count("*").alias("nb_stations"), F.sum("velos_disponibles").alias("velos_total"))
         .select("arrondissement", F.col("w.start").alias("fenetre_debut"), F.col("w.end").alias("fenetre_fin"),
                 "nb_stations", "velos_total")
         .write.mode("overwrite").parquet(f"{sums}/batch={batch_id}"))
        (located.agg(F.max("horodatage").alias("latest"))
         .write.mode("overwrite").parquet(f"{times}/batch={batch_id}"))

    q = (rows.writeStream.foreachBatch(write).option("checkpointLocation", f"{out}/_chk/windows")
         .trigger(availableNow=True).start())
    run_to_end(q)
    schema = ("arrondissement int, fenetre_debut timestamp, fenetre_fin timestamp, nb_stations long, velos_total long")
    state = (spark.read.schema(schema).parquet(sums) if snapshots.path_exists(spark, sums)
             else spark.createDataFrame([], schema))
    total = state.groupBy("arrondissement", "fenetre_debut", "fenetre_fin").agg(
        F.sum("nb_stations").alias("nb_stations"), F.sum("velos_total").alias("velos_total"))
    return total.select("arrondissement", "fenetre_debut", "fenetre_fin", "nb_stations",
                        ratio_round_half_up(F.col("velos_total"), F.col("nb_stations"), 2).alias("velos_moyen"))


def current_bike_state(spark: SparkSession, root: str, zones: DataFrame, out: str) -> DataFrame:
    """Bikes and free docks per district, from the newest reading of each station.

    The newest has the greatest poll time, then the greatest report time, then the last
    place in the table, so late and repeated readings change nothing. Each batch writes the
    stations' state under its own number, starting from the newest earlier one.
    """
    index = prepare_index(zones)
    stream = read_table_stream(spark, root, "bike_readings").withColumn("_ord", file_order())
    rows = locate_bikes(stream, index, "duedate", "_ord").where("station_code != ''")
    table = f"{out}/stations"

    def write(batch: DataFrame, batch_id: int) -> None:
        sid = f"{batch_id:012d}"
        older = [s for s in snapshots.committed_snapshots(spark, table) if s < sid]
        if older:
            batch = spark.read.parquet(snapshots.snapshot_path(table, older[-1])).unionByName(batch)
        newest = F.max_by(F.struct(*(c for c in batch.columns if c != "station_code")),
                          F.struct("horodatage", "duedate", "_ord"))
        (batch.groupBy("station_code").agg(newest.alias("r")).select("station_code", "r.*")
         .write.mode("overwrite").parquet(snapshots.snapshot_path(table, sid)))

    q = (rows.writeStream.foreachBatch(write).option("checkpointLocation", f"{out}/_chk/stations")
         .trigger(availableNow=True).start())
    run_to_end(q)
    state = latest_state(spark, table)
    if state is None:
        state = spark.createDataFrame([], rows.schema)
    return state.groupBy("arrondissement").agg(
        F.count("*").alias("nb_stations"), F.sum("velos_disponibles").alias("velos_disponibles"),
        F.sum("bornes_libres").alias("bornes_libres"), F.max("horodatage").alias("derniere_maj"))


def mart_mobility(state: DataFrame) -> DataFrame:
    """Live bike state per district, named and banded by mean bikes available."""
    return state.select("arrondissement", zone_label_or_number(F.col("arrondissement")).alias("arrondissement_nom"),
                        "nb_stations_actives", "velos_disponibles_moyen", "derniere_maj",
                        mobility_band(F.col("velos_disponibles_moyen")).alias("etat_mobilite"))


# ------------------------------------------------------------------ change feed and topics

def change_messages(air: DataFrame, bikes: DataFrame) -> DataFrame:
    """One JSON message per stored reading of either feed: type, horodatage, arrondissement, payload."""
    ts = F.date_format(F.col("horodatage"), "yyyy-MM-dd'T'HH:mm:ss")
    a = air.select(F.lit("qualite_air").alias("type"), ts.alias("horodatage"), "arrondissement",
                   F.to_json(F.struct(F.lit("qualite_air").alias("type"), ts.alias("horodatage"), "arrondissement",
                                      "indice_qualite_air")).alias("payload"))
    b = bikes.select(F.lit("velib").alias("type"), ts.alias("horodatage"), "arrondissement",
                     F.to_json(F.struct(F.lit("velib").alias("type"), ts.alias("horodatage"), "arrondissement",
                                        "station_code", "station_nom", "velos_disponibles", "bornes_libres"))
                     .alias("payload"))
    return a.unionByName(b)


def realtime_change_feed(spark: SparkSession, root: str, zones: DataFrame, out: str) -> DataFrame:
    """Both feeds validated, located and emitted as JSON change messages on one output stream."""
    index = prepare_index(zones)
    air = locate_air(read_table_stream(spark, root, "air_polls"), index)
    bikes = locate_bikes(read_table_stream(spark, root, "bike_readings"), index)
    q = (change_messages(air, bikes).writeStream.format("parquet")
         .option("checkpointLocation", f"{out}/_chk/changes").trigger(availableNow=True).start(f"{out}/changes"))
    run_to_end(q)
    return spark.read.parquet(f"{out}/changes")


def encode_messages(df: DataFrame, topic: str, columns: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """Keyless JSON messages on one topic: (topic, value), as a Kafka or file sink expects.

    ``keep`` names extra columns carried along (e.g. a message id).
    """
    return df.select(F.lit(topic).alias("topic"), F.to_json(F.struct(*columns)).alias("value"), *keep)


def route_messages(messages: DataFrame, air_schema, bike_schema, index) -> tuple[DataFrame, DataFrame]:
    """Decode (topic, value) messages by topic and apply each feed's rules.

    ``messages`` carry a unique ``message_id``. Returns (per-message outcomes:
    topic, message_id, stored, reason; the rejected ones). Nothing is lost: a
    message that fails to decode or gives no reading is rejected with a reason.
    """
    msgs = messages
    air = (msgs.where(F.col("topic") == "air")
           .select("topic", "message_id", F.from_json("value", air_schema).alias("m")))
    air_polls = air.select("topic", F.col("m").isNull().alias("undecodable"), F.col("m.status").alias("status"),
                           F.col("m.data").alias("data"), F.col("message_id").alias("poll_id"),
                           F.lit(None).cast("timestamp").alias("fetched_at"))
    # every message keeps a row, so that they need not be read again to find those without a reading
    located_air = assign_zones(air_elements(air_polls, "topic", "undecodable", every_poll=True), "lon", "lat", None,
                               index=index)
    valid = F.col("indice_qualite_air").isNotNull() & F.col("arrondissement").isNotNull()
    air_out = (located_air.groupBy("topic", F.col("poll_id").alias("message_id"), "undecodable")
               .agg(F.count_if(valid).alias("stored"))
               .select("topic", "message_id", "stored", F.when(F.col("undecodable"), F.lit("undecodable"))
                       .when(F.col("stored") == 0, F.lit("no valid reading")).alias("reason")))
    # decoded once, and without a filter, so that every message keeps its row
    bike = (msgs.where(F.col("topic") == "velib")
            .select("topic", "message_id", let(F.from_json("value", bike_schema), lambda m: F.struct(
                m.isNull().alias("undecodable"),
                F.when(m["numbikesavailable"].isNotNull() & m["numdocksavailable"].isNotNull()
                       & m["coordonnees_geo"]["lon"].isNotNull() & m["coordonnees_geo"]["lat"].isNotNull(),
                       m["coordonnees_geo"]).alias("place"))).alias("m")))
    located = assign_zones(bike.select("topic", "message_id", "m.undecodable", F.col("m.place.lon").alias("lon"),
                                       F.col("m.place.lat").alias("lat")), "lon", "lat", None, index=index)
    kept = F.col("arrondissement").isNotNull()
    bike_out = located.select("topic", "message_id", kept.cast("long").alias("stored"),
                              F.when(F.col("undecodable"), F.lit("undecodable"))
                              .when(~kept, F.lit("no valid reading")).alias("reason"))
    outcomes = air_out.unionByName(bike_out)
    return outcomes, outcomes.where(F.col("reason").isNotNull())


def routing_summary(outcomes: DataFrame) -> DataFrame:
    """Per topic: messages read, readings stored, messages rejected."""
    return outcomes.groupBy("topic").agg(F.count("*").alias("messages"), F.sum("stored").cast("long").alias("stored"),
                                         F.count_if(F.col("reason").isNotNull()).alias("rejected"))
