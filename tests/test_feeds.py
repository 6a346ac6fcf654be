import pytest
from pyspark.sql import functions as F

from cinemetry.plans import feeds
from tests.conftest import assert_same_rows, duck_query


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_parse_report_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(feeds.feed_parse_report(spark, folder), duck_query(folder, feeds.PARSE_REPORT_SQL))


def test_quarantine_holds_each_malformed_value(spark):
    basics = spark.createDataFrame(
        [("tt1", "19x5", "90", "Drama"), ("tt1", "1990", "\\N", "Drama,,Comedy"), ("tt2", " 1990 ", "1.5", "")],
        "tconst string, startYear string, runtimeMinutes string, genres string")
    report, quarantine = feeds.parse_report({"title_basics": basics})
    rows = {r.column_name: r for r in report.collect()}
    assert rows["startYear"].malformed == 1 and rows["runtimeMinutes"].unknown == 1
    assert rows["runtimeMinutes"].malformed == 1 and rows["genres"].malformed == 1
    assert rows["genres"].unknown == 1 and rows["startYear"].duplicate_keys == 1
    assert sorted(tuple(r[1:]) for r in quarantine.collect()) == [
        ("genres", "Drama,,Comedy"), ("runtimeMinutes", "1.5"), ("startYear", "19x5")]


def test_conform_types_defaults_and_comments(spark):
    batch = spark.createDataFrame([("tt1", "A", "1999", "abc"), ("tt2", "", "x", "95")],
                                  "imdb_id string, title string, release_year string, runtime_min string")
    out = feeds.conform(batch, "movies", F.lit("2027-01-01 00:00:00").cast("timestamp_ntz"))
    assert out.columns == ["movie_id", "imdb_id", "title", "release_year", "runtime_min", "quality",
                           "status", "added_at"]
    assert dict(out.dtypes)["release_year"] == "int"
    rows = {r.imdb_id: r for r in out.collect()}
    assert rows["tt1"].release_year == 1999 and rows["tt1"].runtime_min is None
    assert rows["tt2"].title is None and rows["tt2"].quality == "HD"
    assert out.schema["runtime_min"].metadata["comment"] == "Running time in minutes"
