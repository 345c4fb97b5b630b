"""Point-in-polygon join on small polygons drawn for the test."""
import json

from pyspark.sql import functions as F

from zonemetrics.operators import spatial


def square(x0, y0, x1, y1):
    return [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]


def zones_frame(spark):
    feats = [
        # feature 0: zone 1, a square with a square hole
        (0, 1, None, None, json.dumps({"type": "Polygon", "coordinates": [square(0, 0, 4, 4), square(1, 1, 2, 2)]})),
        # feature 1: zone 2, multipolygon with a detached island
        (1, None, 2, None, json.dumps({"type": "MultiPolygon", "coordinates": [[square(4, 0, 8, 4)],
                                                                               [square(10, 10, 11, 11)]]})),
        # feature 2: zone 3 by commune code, overlaps zone 1 (later in file order, so zone 1 wins)
        (2, 0, None, 75103, json.dumps({"type": "Polygon", "coordinates": [square(3, 3, 6, 6)]})),
        # feature 3: no id at all: skipped
        (3, None, None, None, json.dumps({"type": "Polygon", "coordinates": [square(-5, -5, -1, -1)]})),
        # feature 4: concave triangle-ish shape for zone 4
        (4, 4, None, None, json.dumps({"type": "Polygon", "coordinates": [[[0, 6], [3, 9], [0, 12], [1.5, 9], [0, 6]]]})),
    ]
    return spark.createDataFrame(feats, "feature_pos int, c_ar long, num_arr long, c_arinsee long, geometry string")


def brute_force(x, y, polys):
    """Plain even-odd test with exact on-edge exclusion, first feature in file order."""
    def on_segment(px, py, a, b):
        cross = (b[0] - a[0]) * (py - a[1]) - (b[1] - a[1]) * (px - a[0])
        return cross == 0 and min(a[0], b[0]) <= px <= max(a[0], b[0]) and min(a[1], b[1]) <= py <= max(a[1], b[1])

    def in_ring(px, py, ring):
        inside = False
        for a, b in zip(ring, ring[1:]):
            if (a[1] > py) != (b[1] > py) and px < a[0] + (py - a[1]) * (b[0] - a[0]) / (b[1] - a[1]):
                inside = not inside
        return inside

    for zone, parts in polys:
        for rings in parts:
            edges = [(a, b) for r in rings for a, b in zip(r, r[1:])]
            if any(on_segment(x, y, a, b) for a, b in edges):
                continue
            if in_ring(x, y, rings[0]) and not any(in_ring(x, y, h) for h in rings[1:]):
                return zone
    return None


def test_polygon_summary(spark):
    rows = {r.feature_pos: r for r in spatial.load_zone_polygons(zones_frame(spark)).collect()}
    assert sorted(rows) == [0, 1, 2, 4]
    assert rows[0].arrondissement == 1 and rows[0].n_rings == 2 and rows[0].n_vertices == 10
    assert rows[1].geom_type == "MultiPolygon" and rows[1].n_polygons == 2 and rows[1].arrondissement == 2
    assert rows[2].arrondissement == 3


def test_lattice_matches_brute_force(spark):
    zones = zones_frame(spark)
    polys = []
    for feat in sorted(zones.collect(), key=lambda r: r.feature_pos):
        zone = next((v for v in (feat.c_ar, feat.num_arr, feat.c_arinsee) if v), None)
        if zone is None:
            continue
        zone = zone - 75100 if zone > 100 else zone
        g = json.loads(feat.geometry)
        parts = [g["coordinates"]] if g["type"] == "Polygon" else g["coordinates"]
        polys.append((zone, parts))
    # a lattice in steps of 0.25 hits vertices, edges, holes and the overlap exactly
    pts = [(i * 0.25, j * 0.25) for i in range(-4, 50) for j in range(-4, 50)] + [(None, None)]
    df = spark.createDataFrame(pts, "lon double, lat double")
    got = spatial.assign_zones(df, "lon", "lat", zones, band_height=0.7).collect()
    assert len(got) == len(pts)
    for r in got:
        expected = None if r.lon is None else brute_force(r.lon, r.lat, polys)
        assert r.arrondissement == expected, (r.lon, r.lat)


def test_partitioning_does_not_change_result(spark):
    zones = zones_frame(spark)
    df = spark.createDataFrame([(i * 0.37, j * 0.41) for i in range(30) for j in range(30)], "lon double, lat double")
    a = spatial.assign_zones(df.repartition(1), "lon", "lat", zones).orderBy("lon", "lat").collect()
    b = spatial.assign_zones(df.repartition(7), "lon", "lat", zones, band_height=0.01) \
        .orderBy("lon", "lat").collect()
    assert a == b


def test_filter_on_the_district_tests_edges_no_more_than_twice(spark):
    points = spark.createDataFrame([(0.5, 0.5)], "lon double, lat double")
    located = spatial.assign_zones(points, "lon", "lat", zones_frame(spark)).where(F.col("arrondissement").isNotNull())
    plan = located._jdf.queryExecution().optimizedPlan().toString()
    assert 1 <= plan.count(".y1 > lat") <= 2  # in the filter and in the column


def test_repeated_features_and_odd_points(spark):
    def polygon(*rings):
        return json.dumps({"type": "Polygon", "coordinates": rings})

    zones = spark.createDataFrame([
        (0, 1, polygon(square(0, 0, 4, 4))), (0, 1, polygon(square(0, 0, 4, 4))),  # delivered twice: rings cancel out
        (1, 2, polygon(square(0, 0, 2, 2))),
        (2, 5, polygon(square(6, 0, 9, 3))), (2, 4, polygon(square(6, 0, 9, 3))),  # one position, two districts
        (3, 6, polygon(square(6, 0, 9, 9), square(7, 4, 8, 5))),
        (4, 7, None), (5, 8, polygon()), (None, 9, polygon(square(20, 0, 24, 4), square(21, 1, 22, 2))),
    ], "feature_pos int, c_ar long, geometry string").selectExpr("*", "0L AS num_arr", "0L AS c_arinsee")
    expected = {(1.0, 1.0): 2, (3.0, 3.0): None, (2.0, 1.0): None, (7.0, 1.0): 4, (7.5, 4.5): None, (6.5, 4.5): 6,
                (23.0, 3.0): 9, (21.5, 1.5): None, (None, 1.0): None, (1.0, None): None, (float("inf"), 1.0): None}
    points = spark.createDataFrame(list(expected), "lon double, lat double")
    for height in (0.7, 50.0):  # with clear cells, and with every point tested against edges
        found = spatial.assign_zones(points, "lon", "lat", zones, band_height=height).collect()
        assert {(r.lon, r.lat): r.arrondissement for r in found} == expected


def test_places_file(spark, small):
    from zonemetrics.plans import jobs

    out = jobs.assign_zone_to_points(spark, small)
    places = spark.read.parquet(f"{small}/places.parquet")
    assert out.count() == places.count()
    assert out.where(F.col("arrondissement").isNotNull() & F.col("lon").isNull()).count() == 0
