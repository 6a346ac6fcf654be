"""Change scripts on a small catalogue with faults of its own."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cinemetry.operators import snapshots
from cinemetry.plans import script
from cinemetry.schema import LOAD_ORDER, TABLES

NOW = dt.datetime(2025, 5, 5)


@pytest.fixture
def folder(spark, tmp_path):
    # Made up for the test: a repeated genre link, a reply to comment 2, an unknown status.
    rows = {
        "genres": [(1, "Drama"), (2, "Comedy")],
        "people": [(1, "nm1", "Ann", None)],
        "users": [(1, "u", "e", "h", "d", "Y", NOW)],
        "movies": [(5, "tt5", "test_film", 1990, 90, "UHD", None, NOW), (6, "tt12030303", "Old", 1990, 90, "HD", "available", NOW)],
        "movie_genres": [(5, 1), (5, 1), (6, 2)],
        "movie_cast": [(5, 1, "actor"), (6, 1, "writer")],
        "friendships": [],
        "comments": [(1, 5, 1, None, "a", NOW), (2, 5, 1, None, "b", NOW), (3, 5, 1, 2, "c", NOW)],
        "ratings": [(1, 5, 11, NOW)],
        "watch_history": [(1, 1, 5, NOW, 60), (1, 1, 5, NOW, 60)],
    }
    for name in LOAD_ORDER:
        spark.createDataFrame(rows[name], TABLES[name].struct).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def changes(df):
    return sorted(map(tuple, df.collect()))


def test_example_script(spark, folder, tmp_path):
    root = str(tmp_path / "versions")
    got = changes(script.change_live_catalogue(spark, folder, target=root))
    # The removed movie had the largest id, so the first new one takes its key.
    assert got == [
        ("comments", "1", "removed"), ("movie_cast", "6:1:writer", "removed"), ("movie_cast", "6:2:actor", "added"),
        ("movie_genres", "7:2", "added"), ("movies", "5", "updated"), ("movies", "6", "updated"), ("movies", "7", "added"),
        ("people", "2", "added")]
    rows = snapshots.manifest_rows(spark, root)
    versions = {r.version: r.n for r in rows.groupBy("version").agg(F.count_distinct("table_name").alias("n")).collect()}
    assert len(versions) == 6 and set(versions.values()) == {10}
    for version in versions:
        assert all(table.count() >= 0 for table in snapshots.read_version(spark, root, version).values())
    last = snapshots.read_version(spark, root)
    assert {r.title: r.status for r in last["movies"].collect()} == {"test_film": "archived", "TCL_FILM": "available"}
    assert last["genres"].count() == 2
    steps = {r.step: r.outcome for r in spark.read.parquet(root + "/steps").collect()}
    assert steps["add genre"] == "discarded" and set(steps.values()) == {"kept", "discarded"}


@pytest.mark.parametrize("change", [
    lambda d: d.delete("comments", F.col("comment_id") == 2),                        # has a reply
    lambda d: d.delete("movies", F.col("movie_id") == 5),                            # has links and activity
    lambda d: d.insert("genres", genre_id=3, name="Drama"),                          # the name is taken
    lambda d: d.insert("movie_genres", movie_id=5, genre_id=1),                      # one copy more
    lambda d: d.insert("movie_genres", movie_id=5, genre_id=9),                      # unknown genre
    lambda d: d.update("movies", F.col("movie_id") == 6, status="lost"),
    lambda d: d.insert("people", person_id=2, imdb_id="nm2"),                        # no name
    lambda d: (d.insert("genres", genre_id=3, name="New"), d.insert("genres", genre_id=3, name="Newer")),
])
def test_refused_step_leaves_no_trace(spark, folder, tmp_path, change):
    root = str(tmp_path / "versions")
    steps = [script.Step("bad", change), script.Step("good", lambda d: d.insert("genres", genre_id=4, name="Noir"))]
    assert changes(script.change_live_catalogue(spark, folder, steps, root)) == [("genres", "4", "added")]
    assert [r.outcome for r in spark.read.parquet(root + "/steps").orderBy("step").collect()] == ["refused", "kept"]


def test_added_rows_are_all_that_is_written(spark, folder, tmp_path):
    root = str(tmp_path / "versions")
    script.change_live_catalogue(spark, folder, [script.Step("one", lambda d: d.insert("genres", genre_id=4, name="Noir"))], root)
    paths = snapshots.table_paths(spark, root)["genres"]
    assert sorted(spark.read.parquet(p).count() for p in paths) == [1, 2]
    again = script.change_live_catalogue(spark, folder, [script.Step("two", lambda d: d.insert("genres", genre_id=5, name="War"))], root)
    assert changes(again) == [("genres", "5", "added")]
    assert snapshots.read_snapshot_table(spark, root, "genres").count() == 4
