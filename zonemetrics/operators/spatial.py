"""District polygons and the point-in-polygon join.

Polygons arrive as GeoJSON text, one feature per row with its file position.
The join works in three steps, all in DataFrame code:

1. Every ring of every polygon is cut into edges.
2. Edges are bucketed into horizontal latitude bands of fixed height (absolute
   band numbers, so no global extent has to be computed first). A band row holds
   the list of all edges that overlap it: a horizontal ray from any point of the
   band meets only edges of that band.
3. Each point is equi-joined to the row of its own band and tested with the
   even-odd rule using built-in array functions: an odd number of crossings of
   a ring means inside that ring; a point inside an outer ring, outside every
   hole of that polygon and on none of its edges is strictly contained.

The result is one row per input point with no aggregation afterwards, so the
same code serves batch and streaming inputs. Most points lie in cells that no edge
crosses; these are answered once per cell when the index is built. The index is stored,
so Spark chooses the join from its real size.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonemetrics.functions.expressions import let, parse_lat_lon, parse_number
from zonemetrics.session import store

# Height of a latitude band in degrees (about 220 m). A band lists every edge it overlaps.
DEFAULT_BAND_HEIGHT = 0.002

EDGE_SCHEMA = "struct<fpos:int,zone:int,part:int,ring:int,x1:double,y1:double,x2:double,y2:double>"


def zone_id(c_ar: Column, num_arr: Column, c_arinsee: Column) -> Column:
    """District id of a feature: first of the three id properties that is non-null and not 0,
    minus 75100 when it is a commune code (above 100)."""
    raw = F.coalesce(F.nullif(c_ar, F.lit(0)), F.nullif(num_arr, F.lit(0)), F.nullif(c_arinsee, F.lit(0)))
    return F.when(raw > 100, raw - 75100).otherwise(raw).cast("int")


def parse_polygons(zones: DataFrame) -> DataFrame:
    """One row per feature that has an id, with its geometry as a list of polygons.

    Output: feature_pos, arrondissement, geom_type, parts (array of polygons, each
    an array of rings, each an array of [lon, lat] pairs), plus the counts
    n_polygons, n_rings and n_vertices (closing pairs included, as written).
    """
    geo = F.from_json(F.col("geometry"), "struct<type:string,coordinates:string>")
    df = (zones
          .select(F.col("feature_pos").cast("int").alias("feature_pos"),
                  zone_id(F.col("c_ar"), F.col("num_arr"), F.col("c_arinsee")).alias("arrondissement"),
                  geo.alias("_g"))
          .where(F.col("arrondissement").isNotNull()))
    single = F.from_json(F.col("_g.coordinates"), "array<array<array<double>>>")
    multi = F.from_json(F.col("_g.coordinates"), "array<array<array<array<double>>>>")
    parts = (F.when(F.col("_g.type") == "Polygon", F.array(single))
             .when(F.col("_g.type") == "MultiPolygon", multi))
    df = df.select("feature_pos", "arrondissement", F.col("_g.type").alias("geom_type"), parts.alias("parts"))
    return df.select(
        "feature_pos", "arrondissement", "geom_type", "parts",
        F.size("parts").alias("n_polygons"),
        F.aggregate("parts", F.lit(0), lambda acc, p: acc + F.size(p)).alias("n_rings"),
        F.aggregate("parts", F.lit(0),
                    lambda acc, p: acc + F.aggregate(p, F.lit(0), lambda a2, r: a2 + F.size(r))).alias("n_vertices"),
    )


def load_zone_polygons(zones: DataFrame) -> DataFrame:
    """Feature summary: feature_pos, arrondissement, geom_type, n_polygons, n_rings, n_vertices."""
    return parse_polygons(zones).select("feature_pos", "arrondissement", "geom_type",
                                        "n_polygons", "n_rings", "n_vertices")


def polygon_edges(polygons: DataFrame) -> DataFrame:
    """One row per ring edge: fpos, zone, part, ring, x1, y1, x2, y2 (lon/lat degrees).

    Rings are closed in GeoJSON; an unclosed ring gets its closing edge added.
    """
    parts = polygons.select("feature_pos", "arrondissement", F.posexplode("parts").alias("part", "rings"))
    rings = parts.select("feature_pos", "arrondissement", "part", F.posexplode("rings").alias("ring", "pts"))
    rings = rings.withColumn(
        "pts", F.when((F.size("pts") > 1) & (F.element_at("pts", 1) != F.element_at("pts", -1)),
                      F.concat("pts", F.array(F.element_at("pts", 1)))).otherwise(F.col("pts")))
    edges = rings.select(
        "feature_pos", "arrondissement", "part", "ring",
        F.explode(F.expr("transform(sequence(0, size(pts) - 2), i -> "
                         "struct(pts[i][0] AS x1, pts[i][1] AS y1, pts[i + 1][0] AS x2, pts[i + 1][1] AS y2))"))
        .alias("e"))
    return edges.select(
        F.col("feature_pos").alias("fpos"), F.col("arrondissement").alias("zone"),
        F.col("part").cast("int").alias("part"), F.col("ring").cast("int").alias("ring"),
        "e.x1", "e.y1", "e.x2", "e.y2")


def band_index(zones: DataFrame, band_height: float = DEFAULT_BAND_HEIGHT) -> DataFrame:
    """Band id -> list of the edges overlapping that latitude band."""
    edges = polygon_edges(parse_polygons(zones))
    lo = F.floor(F.least("y1", "y2") / F.lit(band_height))
    hi = F.floor(F.greatest("y1", "y2") / F.lit(band_height))
    banded = edges.select(F.explode(F.sequence(lo, hi)).alias("_zband"),
                          F.struct("fpos", "zone", "part", "ring", "x1", "y1", "x2", "y2").alias("edge"))
    return banded.groupBy("_zband").agg(F.collect_list("edge").alias("_edges"))


class ZoneIndex(NamedTuple):
    """Edges per latitude band, and the answer for every cell that no edge crosses."""
    bands: DataFrame
    cells: DataFrame
    size: float


def prepare_index(zones: DataFrame, size: float = DEFAULT_BAND_HEIGHT) -> ZoneIndex:
    """Build and store the index of the districts; pass it on where several steps locate points."""
    polygons = parse_polygons(zones)
    bands = store(band_index(zones, size), "zone-bands")
    boxes = polygon_edges(polygons).select(
        *(F.floor(f(a, b) / F.lit(size)).alias(name) for name, f, a, b in (
            ("x_lo", F.least, "x1", "x2"), ("x_hi", F.greatest, "x1", "x2"),
            ("y_lo", F.least, "y1", "y2"), ("y_hi", F.greatest, "y1", "y2"))), "fpos", "part")

    def cells_of(frame: DataFrame) -> DataFrame:
        rows = frame.select("x_lo", "x_hi", F.explode(F.sequence("y_lo", "y_hi")).alias("_y"))
        return rows.select(F.explode(F.sequence("x_lo", "x_hi")).alias("_x"), "_y").distinct()

    whole = boxes.groupBy("fpos", "part").agg(*(f(c).alias(c) for c, f in (
        ("x_lo", F.min), ("x_hi", F.max), ("y_lo", F.min), ("y_hi", F.max))))
    clear = cells_of(whole).join(cells_of(boxes), ["_x", "_y"], "left_anti")
    centres = clear.select("_x", "_y", ((F.col("_x") + 0.5) * size).alias("x"), ((F.col("_y") + 0.5) * size).alias("y"))
    cells = _test_edges(centres, "x", "y", bands, F.col("_y"), "_cell_zone").drop("x", "y")
    return ZoneIndex(bands, store(cells, "zone-cells"), size)


_CROSSING = ("((e.y1 > {y}) <> (e.y2 > {y})) AND "
             "({x} < e.x1 + try_divide(({y} - e.y1) * (e.x2 - e.x1), e.y2 - e.y1))")
_ON_EDGE = ("((e.x2 - e.x1) * ({y} - e.y1) - (e.y2 - e.y1) * ({x} - e.x1)) = 0 AND "
            "{x} >= least(e.x1, e.x2) AND {x} <= greatest(e.x1, e.x2) AND "
            "{y} >= least(e.y1, e.y2) AND {y} <= greatest(e.y1, e.y2)")


def assign_zones(points: DataFrame, lon: str, lat: str, zones: DataFrame | ZoneIndex | None, out: str = "arrondissement",
                 band_height: float = DEFAULT_BAND_HEIGHT, index: ZoneIndex | None = None) -> DataFrame:
    """Add column ``out``: the id of the first feature (in feature_pos order) strictly containing
    the point (``lon``, ``lat``); null for null coordinates or points outside every feature.

    ``zones`` may be an index already prepared, also under ``index``.
    Works on batch and streaming ``points`` alike (stream-static left joins). A point in a cell
    that no edge crosses has the cell's answer; only the others are tested against edges.
    """
    index = index or (zones if isinstance(zones, ZoneIndex) else prepare_index(zones, band_height))
    place = [F.when(F.col(lon).isNotNull() & F.col(lat).isNotNull(), F.floor(F.col(c) / F.lit(index.size)))
             for c in (lon, lat)]
    cells = index.cells.withColumn("_clear", F.lit(True))
    looked_up = (points.withColumn("_px", place[0]).withColumn("_py", place[1])
                 .join(cells, (F.col("_px") == F.col("_x")) & (F.col("_py") == F.col("_y")), "left"))
    tested = _test_edges(looked_up, lon, lat, index.bands, F.when(F.col("_clear").isNull(), F.col("_py")), "_edge_zone")
    found = F.when(F.col("_clear"), F.col("_cell_zone")).otherwise(F.col("_edge_zone"))
    return tested.withColumn(out, found).drop("_px", "_py", "_x", "_y", "_clear", "_cell_zone", "_edge_zone")


def _test_edges(points: DataFrame, lon: str, lat: str, bands: DataFrame, band: Column, out: str) -> DataFrame:
    """Add ``out`` by the even-odd rule over the edges of ``band``; null where ``band`` is."""
    x, y = f"`{lon}`", f"`{lat}`"
    joined = points.withColumn("_pband", band).join(bands, F.col("_pband") == F.col("_zband"), "left")
    crossed = F.expr(f"transform(filter(_edges, e -> {_CROSSING.format(x=x, y=y)}), "
                     "e -> named_struct('fpos', e.fpos, 'zone', e.zone, 'part', e.part, 'ring', e.ring))")
    touched = F.expr(f"transform(filter(_edges, e -> {_ON_EDGE.format(x=x, y=y)}), "
                     "e -> named_struct('fpos', e.fpos, 'part', e.part))")
    # Named with let, not as columns: a filter on ``out`` copies the formula of a column to each place
    # that uses it, and would go through all edges again for every ring.
    odd = let(crossed, lambda rings: F.filter(
        F.array_distinct(rings), lambda k: F.size(F.filter(rings, lambda c: c == k)) % 2 == 1))
    inside = let(F.struct(odd.alias("odd"), touched.alias("touched")), lambda t: F.filter(t["odd"], lambda k: (
        (k["ring"] == 0)
        & ~F.exists(t["odd"], lambda h: (h["fpos"] == k["fpos"]) & (h["part"] == k["part"]) & (h["ring"] > 0))
        & ~F.exists(t["touched"], lambda o: (o["fpos"] == k["fpos"]) & (o["part"] == k["part"])))))
    first = F.array_min(F.transform(inside, lambda k: F.struct(k["fpos"].alias("fpos"), k["zone"].alias("zone"))))
    return joined.withColumn(out, F.when(F.col("_edges").isNotNull(), first["zone"])).drop("_pband", "_zband", "_edges")


def with_lat_lon(df: DataFrame, text_col: str, lon_out: str = "lon", lat_out: str = "lat") -> DataFrame:
    """Add (lon, lat) parsed from a '"lat, lon"' text column, in steps so the parse runs once per row."""
    t = F.col(text_col)
    has_comma = F.instr(t, ",") > 0
    df = df.withColumn("_lat_t", parse_number(F.when(has_comma, F.substring_index(t, ",", 1))))
    df = df.withColumn("_lon_t", parse_number(F.when(has_comma, F.regexp_replace(t, r"^[^,]*,", ""))))
    ok = F.col("_lat_t").isNotNull() & F.col("_lon_t").isNotNull()
    return (df.withColumn(lon_out, F.when(ok, F.col("_lon_t"))).withColumn(lat_out, F.when(ok, F.col("_lat_t")))
            .drop("_lat_t", "_lon_t"))


def place_points(places: DataFrame) -> DataFrame:
    """Point of each places row: lon/lat columns for kind 'adresse', else geom_x_y ('lat, lon')."""
    df = with_lat_lon(places.withColumnRenamed("lon", "_raw_lon").withColumnRenamed("lat", "_raw_lat"),
                      "geom_x_y", "_glon", "_glat")
    is_address = F.col("kind") == "adresse"
    raw_ok = (F.col("_raw_lon").isNotNull() & F.col("_raw_lat").isNotNull()
              & ~F.isnan("_raw_lon") & ~F.isnan("_raw_lat"))
    return (df.withColumn("lon", F.when(is_address, F.when(raw_ok, F.col("_raw_lon"))).otherwise(F.col("_glon")))
            .withColumn("lat", F.when(is_address, F.when(raw_ok, F.col("_raw_lat"))).otherwise(F.col("_glat")))
            .drop("_raw_lon", "_raw_lat", "_glon", "_glat"))


def zone_centres(zones: DataFrame) -> DataFrame:
    """Per district id: centre (lon, lat) from geom_x_y and surface (m2) of its first feature."""
    lon, lat = parse_lat_lon(F.col("geom_x_y"))
    feats = zones.select(F.col("feature_pos").cast("int").alias("feature_pos"),
                         zone_id(F.col("c_ar"), F.col("num_arr"), F.col("c_arinsee")).alias("arrondissement"),
                         lon.alias("lon"), lat.alias("lat"), F.col("surface"))
    first = (feats.where(F.col("arrondissement").isNotNull())
             .groupBy("arrondissement")
             .agg(F.min_by(F.struct("lon", "lat", "surface"), F.col("feature_pos")).alias("f")))
    return first.select("arrondissement", "f.lon", "f.lat", "f.surface")
