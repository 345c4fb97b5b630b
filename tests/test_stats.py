import random

from pyspark.sql import functions as F

from zonemetrics.operators.stats import exact_median


def python_median(values):
    v = sorted(values)
    n = len(v)
    return v[n // 2] if n % 2 else (v[n // 2 - 1] + v[n // 2]) / 2


def test_exact_median(spark):
    rnd = random.Random(7)
    rows = []
    for g in range(6):
        n = [1, 2, 5, 400, 1001, 3000][g]
        for _ in range(n):
            rows.append((g, float(rnd.randint(0, 50)) if g == 4 else rnd.random() * 1000))
    rows.append((9, None))  # a group with only nulls has no median
    df = spark.createDataFrame(rows, "g int, v double")
    expected = {}
    for g, v in rows:
        if v is not None:
            expected.setdefault(g, []).append(v)
    found = {r.g: r.m for r in exact_median(df, ["g"], "v", "m").collect()}
    assert found == {g: python_median(values) for g, values in expected.items()}


def test_exact_median_of_one_large_group_and_of_equal_values(spark):
    df = spark.range(0, 20_000).select(F.lit(1).alias("g"), (F.col("id") - 9_000).cast("double").alias("v"))
    df = df.union(spark.range(0, 4_000).select(F.lit(2), F.lit(7.5))).union(spark.createDataFrame([(3, -2.0), (3, 5.0)], "g int, v double"))
    out = {r.g: (r.m, r.n) for r in exact_median(df, ["g"], "v", "m", count_col="n").collect()}
    assert out == {1: (999.5, 20_000), 2: (7.5, 4_000), 3: (1.5, 2)}
