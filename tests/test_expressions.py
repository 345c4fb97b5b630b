from pyspark.sql import functions as F

from zonemetrics.functions import expressions as X


def evaluate(spark, expr, values, schema="x string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_parse_number(spark):
    got = evaluate(spark, X.parse_number("x"), [" 12.5 ", "12,5", "", None, "nan", "inf", "1e3", "75015.0", "1 234"])
    assert got == [12.5, None, None, None, None, None, 1000.0, 75015.0, None]


def test_zone_from_postcode(spark):
    got = evaluate(spark, X.zone_from_postcode("x"), ["75001", "75020", "75021", "75015.0", "92100", None, "75000"])
    assert got == [1, 20, None, 15, None, None, None]


def test_commune_codes(spark):
    code = X.padded_code("x", 5)
    got = evaluate(spark, X.zone_from_commune_code(code), ["75101", " 75120 ", "751011", "7511", "75056", "1001"])
    assert got == [1, 20, None, None, None, None]


def test_rounding(spark):
    # rint(x * 100) / 100, as pandas and DuckDB round_even: 2.675 * 100 is exactly 267.5 in binary
    assert evaluate(spark, X.round_half_even("x", 2), [2.675, 0.125, 1.005], "x double") == [2.68, 0.12, 1.0]
    df = spark.createDataFrame([(1, 8), (-1, 8), (5, 2), (7, 0)], "n long, d long")
    got = [r[0] for r in df.select(X.ratio_round_half_up("n", "d", 2)).collect()]
    assert got == [0.13, -0.13, 2.5, None]


def test_labels_and_bands(spark):
    assert evaluate(spark, X.zone_label("x"), [1, 2, 20], "x int") == ["1er", "2e", "20e"]
    assert evaluate(spark, X.market_segment("x"), [12000.0, 12000.01, 9000.0], "x double") == [
        "intermediaire", "premium", "accessible"]
    assert evaluate(spark, X.price_trend("x"), [5.0, 0.0, -5.0, None, 0.01], "x double") == [
        "hausse", "baisse", "forte_baisse", "inconnu", "hausse"]
    assert evaluate(spark, X.air_band("x"), [25.0, 50.0, 75.0, 75.1, None], "x double") == [
        "bon", "moyen", "mauvais", "tres_mauvais", None]
    assert evaluate(spark, X.room_class("x"), [0.0, 1.0, 2.9, 4.0, 5.0, None], "x double") == [
        "T1", "T1", "T2", "T4", "T5+", None]


def test_address(spark):
    df = spark.createDataFrame([("12.0", "nan", " RUE  X ", "75015"), (None, "", None, None), (None, None, None, "75001")],
                               "n string, t string, s string, cp string")
    got = [r[0] for r in df.select(X.build_address("n", "t", "s", "cp")).collect()]
    assert got == ["12.0 RUE  X, 75015 Paris", None, ", 75001 Paris"]
    assert evaluate(spark, X.address_key("x"), ["  12  rue\tX , 75015 paris "]) == ["12 RUE X , 75015 PARIS"]


def test_lat_lon(spark):
    df = spark.createDataFrame([("48.85, 2.29",), ("48.85; 2.29",), ("pt 48.85, 2.29",), (None,)], "x string")
    lon, lat = X.parse_lat_lon("x")
    got = [(r[0], r[1]) for r in df.select(lon, lat).collect()]
    assert got == [(2.29, 48.85), (None, None), (None, None), (None, None)]


def test_usual_and_unusual_notations_give_the_same_values(spark):
    got = evaluate(spark, X.parse_number("x"), ["12", "-7", "+12", "0012", " 12\n", "12.0", "12d", "1e999", "9223372036854775808", "\x0112"])
    assert got == [12.0, -7.0, 12.0, 12.0, 12.0, 12.0, None, None, 2.0 ** 63, None]
    got = evaluate(spark, X.zone_from_postcode("x"), ["75001", "75020", "75021", " 75002 ", "75003.0", "075004", "75003.5", None])
    assert got == [1, 20, None, 2, 3, 4, None, None]
    got = evaluate(spark, X.iso_date(F.col("x")).cast("string"), ["2024-02-29", " 2024-02-29 ", "2023-02-29", "2024-2-9", "2024-02", "2024-02-29T10"])
    assert got == ["2024-02-29", "2024-02-29", None, None, None, None]


def test_ratios_of_any_size_are_rounded_alike(spark):
    pairs = [(n, d) for n in (0, 1, -1, 5, -5, 12345, 10**12 + 7, -(10**13), 10**17 + 1) for d in (1, 2, 3, 8, 200, 10**6, -8)]
    df = spark.createDataFrame(pairs, "n long, d long")
    wide = [F.col(c).cast("decimal(38,0)") * F.lit(10**10).cast("decimal(12,0)") for c in ("n", "d")]
    rows = df.select(X.ratio_round_half_up("n", "d", 2).alias("a"), X.ratio_round_half_up(*wide, 2).alias("b")).collect()
    assert [r.a for r in rows] == [r.b for r in rows]
