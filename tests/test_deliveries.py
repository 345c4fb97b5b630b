"""Delivered files: landing, both sales layouts, and header names that differ from file to file."""
import base64
import gzip
import hashlib
import io
import zipfile

import pytest

from zonemetrics.operators import delivered
from zonemetrics.sources.deliveries import land_deliveries, read_delivered_lines, read_landed

SCHEMA = "delivery_id long, source string, kind string, member string, content string"


def b64(data):
    return base64.b64encode(data if isinstance(data, bytes) else data.encode()).decode()


def zipped(name, text):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        archive.writestr(name, text)
    return out.getvalue()


def lines_of(spark, rules, *texts, source="s"):
    rows = [(n, source, "csv", None, b64(text)) for n, text in enumerate(texts, start=1)]
    return read_delivered_lines(spark.createDataFrame(rows, SCHEMA), rules)


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_landing_keeps_bytes_and_isolates_damage(spark, tmp_path):
    # damaged files made up for the test
    packed = gzip.compress(b"a,b\n1,2\n")
    made = [(1, "sales", "gzip_csv", None, b64(packed)), (2, "sales", "gzip_csv", None, b64(packed[:-6])),
            (3, "people", "zip_extract", "x.csv", b64(zipped("x.csv", "a\n"))),
            (4, "people", "zip_extract", "X.csv", b64(zipped("x.csv", "a\n"))),
            (5, "people", "zip_extract", None, b64(zipped("x.csv", "a\n"))),
            (6, "map", "binary", None, b64(b"\x00\xff")), (7, "map", "binary", None, "not base64!"),
            (8, "map", "json", None, None), (9, "map", "geojson", None, ""), (10, "sales", "gzip_csv", None, "")]
    manifest = {r.delivery_id: r for r in
                land_deliveries(spark.createDataFrame(made, SCHEMA), str(tmp_path), "s1").collect()}
    assert {n for n, r in manifest.items() if r.status == "success"} == {1, 3, 6, 9}
    assert all((r.error is None) == (r.status == "success") for r in manifest.values())
    assert all(r.bytes is None and r.sha256 is None for r in manifest.values() if r.status == "failed")
    assert manifest[1].file_name == "sales.csv" and manifest[6].file_name == "map.bin"
    assert (manifest[1].bytes, manifest[1].stored_bytes) == (len(packed), 8)
    assert manifest[9].sha256 == hashlib.sha256(b"").hexdigest()
    stored = read_landed(spark, str(tmp_path), "s1").where("source = 'sales' and delivery_id = 1").first()
    assert bytes(stored.content) == b"a,b\n1,2\n"


def test_lines_of_untidy_files(spark):
    # separators, marks, blank, short and long lines made up for the test
    text = b'\xef\xbb\xbf Code ;Name\n\n1;"a ""b""; c"\n2\n3;x;\n4;\xff\n  \n;\n'
    got = rows(lines_of(spark, {"code": [("exact", "code")], "name": [("prefix", "na")], "no": [("exact", "no")]}, text)
               .select("line", "code", "name", "no", "present"), "line")
    both = ["code", "name"]
    assert got == [(0, "code", "name", None, both), (1, "1", 'a "b"; c', None, both), (2, "2", None, None, both),
                   (4, "4", "�", None, both), (5, None, None, None, both)]


def test_sales_of_both_layouts(spark):
    raw = ("id_mutation,date_mutation,valeur_fonciere,code_postal,type_local,surface_reelle_bati\n"
           "a,2020-01-02,500000,75003,Appartement,50\n"      # 10,000
           "a,2020-01-02,500000,75003,Appartement,10\n"      # same sale
           "b,02/01/2020,,75003,Maison,40\n"                 # no price: median of 10,000 and 12,000
           "c,2020-01-02,600000,75003,Maison,50\n"           # 12,000
           "d,2020-01-02,600000,75003,maison,50\n"           # other type
           "e,2020-01-02,600000,93100,Maison,50\n"           # outside the city
           ",2020-01-03,400000,75001,Maison,50\n"            # 8,000; no id
           ",2020-01-04,400000,75001,Maison,40\n"            # no id either: the same sale
           "f,2020-01-02,40,75001,Maison,50\n")              # far too cheap
    priced = ("date_mutation,arrondissement,prix_m2,surface_reelle_bati,note\n"
              "2021-01-02,4.0,9000,30,x\n2021-01-02,4.0,9000,30,x\n2021-01-02,4.0,9000,30,y\n2021-01-02,,9000,30,y\n"
              "2021-01-02,5,,30,y\n")                        # no price in its district: dropped
    got = delivered.clean_sales_files(lines_of(spark, delivered.SALES_RULES, raw, priced))
    assert [(r[0], str(r[1]), *r[2:]) for r in rows(got, "delivery_id", "arrondissement", "prix_m2")] == [
        (1, "2020-01-03", 1, 8000.0, 50.0), (1, "2020-01-02", 3, 10000.0, 50.0), (1, "None", 3, 11000.0, 40.0),
        (1, "2020-01-02", 3, 12000.0, 50.0), (2, "2021-01-02", 4, 9000.0, 30.0), (2, "2021-01-02", 4, 9000.0, 30.0)]


def test_housing_headers(spark):
    social = lines_of(spark, delivered.SOCIAL_HOUSING_RULES, " CODGEO;TOT20;TOT21\n75101;7.9;1\n75101;nan;1\n1001;5;5\n",
                      "com,other\n75101,5\n")
    census = lines_of(spark, delivered.CENSUS_RULES, "COM_IRIS,P21_RP,nb_appart\n751020001,10,4\n751020002,,3\n")
    got = delivered.clean_housing_files(social, census)
    assert rows(got, "arrondissement", "nb_lls") == [
        (1, 1, 0, None, None, None), (1, 1, 7, None, None, None), (1, 2, None, 10.0, 0.0, 7.0)]


def test_transit_lines_by_flag_or_mode(spark):
    got = delivered.transit_lines(lines_of(
        spark, delivered.TRANSIT_RULES, "metro,mode\n1.0,BUS\n0,METRO\n,RER\n", "Mode\n metro \nBUS\nRER\n",
        "mode,x\nBUS,1\nTRAM,1\n", "nom,x\na,1\n"))
    assert rows(got.select("delivery_id", "line"), "delivery_id", "line") == [
        (1, 1), (2, 1), (2, 3), (3, 1), (3, 2), (4, 1)]


@pytest.mark.parametrize("text", ["", "\n\n", "com"])
def test_files_without_lines(spark, text):
    lines = lines_of(spark, delivered.SOCIAL_HOUSING_RULES, text)
    report = delivered.file_reports(lines, lines.where("line > 0"), list(delivered.SOCIAL_HOUSING_RULES)).first()
    assert (report.lines_read, report.rows_kept) == (0, 0)
    assert "tot21" in report.missing
