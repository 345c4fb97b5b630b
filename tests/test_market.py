"""Sales cleaning and yearly prices against the SQL statement (DuckDB) over the same table."""
import duckdb
import pytest

from zonemetrics.operators import market, sales
from zonemetrics.sources.tables import read_table
from zonemetrics.sql import statement


@pytest.fixture(scope="module")
def cleaned(spark, small):
    return sales.clean_sales(read_table(spark, small, "mutations", ordered=True))


def duck(small, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW mutations AS SELECT * FROM read_parquet('{small}/mutations.parquet')")
    return con.execute(sql).fetchall()


def test_yearly_prices_match_sql(cleaned, small):
    got = sorted(tuple(r) for r in market.yearly_prices(cleaned[0]).collect())
    want = sorted(duck(small, statement("yearly_zone_prices")))
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:3] == w[:3]
        assert abs(g[3] - w[3]) < 1e-9
        assert (g[4] is None and w[4] is None) or abs(g[4] - w[4]) < 1e-9


def test_clean_rows_match_sql(cleaned, small):
    got = sorted((r.annee, r.id_mutation, round(r.prix_m2, 6)) for r in cleaned[0].collect())
    want = sorted((r[0], r[1], round(r[3], 6)) for r in duck(small, statement("clean_sales")))
    assert got == want


def test_quality_report_adds_up(cleaned):
    for r in cleaned[1].collect():
        assert r.rows_in == r.non_dwelling + r.no_zone + r.duplicates + r.outliers + r.rows_out
        assert r.missing_price <= r.rows_out + r.outliers


def test_typology_shares(cleaned):
    typ = market.housing_typology(cleaned[0])
    for r in typ.groupBy("arrondissement").agg({"part_pct": "sum"}).collect():
        assert 99.9 < r[1] <= 200.5  # type shares and room shares each sum to at most 100


def test_first_lots_carry_only_what_later_steps_use(spark, small):
    from zonemetrics.operators import sales
    from zonemetrics.sources.tables import read_table

    lots = sales.first_per_sale(sales.tag_sales(read_table(spark, small, "mutations", ordered=True)))
    assert set(lots.columns) == set(sales.CLEAN_COLUMNS)
