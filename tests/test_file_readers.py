import zipfile

from zonemetrics.session import new_workspace
from zonemetrics.sources import archives


def _write(spark, text):
    """A text file made up for the test, in a folder that the session can read."""
    path = f"{new_workspace(spark, 'reader')}".removeprefix("file:")
    spark.createDataFrame([(text,)], "t string").coalesce(1).write.text(path)
    return path


def test_blank_lines_in_a_zip_member(spark, tmp_path):
    for name, text in (("a", "id,v\n1,x\n\n2\n"), ("b", ""), ("c", None)):
        with zipfile.ZipFile(tmp_path / f"{name}.zip", "w") as archive:
            archive.writestr("other.txt" if text is None else "data.csv", text or "")
    (tmp_path / "d.zip").write_bytes(b"no archive")
    rows = archives.read_zip_member(spark, f"{tmp_path}/*.zip", "data.csv")
    found = {r.path[-5:-4]: (r.status, r.n_rows, r.n_ids) for r in archives.archive_outcomes(rows, "id").collect()}
    assert found == {"a": ("ok", 2, 2), "b": ("ok", 0, 0), "c": ("missing_member", None, None), "d": ("bad_archive", None, None)}
    assert sorted((r.id, r.v) for r in rows.where("line is not null").select(
        archives.member_field("id").alias("id"), archives.member_field("v").alias("v")).collect()) == [("1", "x"), ("2", None)]


def test_archive_outcomes_do_not_sort_whole_rows(spark):
    """Rows made up for the test: an archive that breaks off after some rows still counts as read."""
    rows = spark.createDataFrame([("a", "ok", 1, ["id"], ["x"]), ("a", "ok", 2, ["id"], ["x"]), ("a", "bad_archive", None, None, None),
                                  ("b", "missing_member", None, None, None)], archives.MEMBER_ROW_SCHEMA)
    found = archives.archive_outcomes(rows, "id")
    assert sorted(map(tuple, found.collect())) == [("a", "ok", 2, 1), ("b", "missing_member", None, None)]
    assert "Sort" not in found._jdf.queryExecution().executedPlan().toString()
