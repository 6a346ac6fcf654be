"""Change jobs: SQL cross-checks and hand-made scenarios."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from cinemetry.operators import changes as ops
from cinemetry.operators import snapshots
from cinemetry.operators.quality import ValidationError
from cinemetry.plans import changes
from tests.conftest import assert_same_rows, duck_query

CASES = [
    (changes.archive_movies_by_title, changes.ARCHIVE_BY_TITLE_SQL),
    (changes.delete_comment, changes.DELETE_COMMENT_SQL),
    (changes.delete_movie_with_children, changes.DELETE_MOVIE_SQL),
    (changes.view_checked_write, changes.CHECKED_WRITE_SQL),
    (changes.load_watch_history, changes.LOADED_VIEWINGS_SQL),
    (changes.refresh_movies_upsert, changes.REFRESHED_MOVIES_SQL),
    (changes.apply_defaults, changes.FILLED_DEFAULTS_SQL),
]

NOW = dt.datetime(2026, 5, 1, 12, 0, 0)
MOVIE_SCHEMA = ("movie_id long, imdb_id string, title string, release_year int, runtime_min int, "
                "quality string, status string, added_at timestamp_ntz")


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), duck_query(folder, sql))


def test_archive_two_movies_sharing_a_title(spark):
    movies = spark.createDataFrame([(1, "tt1", "Twin", 2000, 90, "HD", "available", NOW),
                                    (2, "tt2", "Twin", 2001, 90, "HD", None, NOW),
                                    (3, "tt3", "twin", 2001, 90, "HD", "available", NOW)], MOVIE_SCHEMA)
    new, report = changes.archive_by_title(spark, movies, "Twin", tempfile.mkdtemp())
    assert report.counts["matched"] == 2
    assert {r.movie_id: r.status for r in new.collect()} == {1: "archived", 2: "archived", 3: "available"}


def test_delete_comment_with_reply_is_refused(spark):
    comments = spark.createDataFrame([(1, 1, 1, None, "a", NOW), (2, 1, 1, 1, "b", NOW)],
                                     "comment_id long, movie_id long, user_id long, parent_comment_id long, "
                                     "body string, created_at timestamp_ntz")
    _, report = changes.delete_comment_checked(spark, comments, 1, tempfile.mkdtemp())
    assert report.refused
    new, report = changes.delete_comment_checked(spark, comments, 2, tempfile.mkdtemp())
    assert not report.refused and report.counts["deleted"] == 1 and new.count() == 1


def test_bundle_inserted_or_refused(spark):
    movies = spark.createDataFrame([(7, "tt7", "Seven", 2000, 90, "HD", "available", NOW)], MOVIE_SCHEMA)
    genres = spark.createDataFrame([(2, "Drama")], "genre_id long, name string")
    existing = {"movies": movies, "genres": genres,
                "movie_genres": spark.createDataFrame([], "movie_id long, genre_id long")}
    bundle = changes.movie_bundle(spark, movies, imdb_id="tt99", title="New", genre_id=2,
                                  full_name="Someone", cast_role="actor", person_id=1, added_at=NOW)
    root = tempfile.mkdtemp()
    report = changes.checked_insert(spark, bundle, existing, root)
    rows = sorted(tuple(r) for r in changes.bundle_rows(bundle).collect())
    assert ("movies", 8, None, None, None) in rows and ("movie_cast", 8, None, 1, "actor") in rows
    new_movies = snapshots.read_snapshot_table(spark, root, "movies", report.version)
    added = new_movies.where("movie_id = 8").first()
    assert added.quality == "HD" and added.status == "available" and added.added_at == NOW
    # An unknown genre breaks a reference: nothing is written.
    bad = changes.movie_bundle(spark, movies, imdb_id="tt98", title="Bad", genre_id=99,
                               full_name="Someone", cast_role="actor", person_id=1)
    other = tempfile.mkdtemp()
    with pytest.raises(ValidationError):
        changes.checked_insert(spark, bad, existing, other)
    assert snapshots.latest_version(spark, other) is None


def test_staged_batch_keeps_first_step(spark):
    movies = spark.createDataFrame([(1, "tt1", "One", 2000, 90, "HD", "available", NOW)], MOVIE_SCHEMA)
    genres = spark.createDataFrame([(1, "Drama")], "genre_id long, name string")
    links = spark.createDataFrame([], "movie_id long, genre_id long")
    staged = {
        "movies": spark.createDataFrame([(2, "tt2", "Two", 2001, 95, "HD", "available", NOW, 1)],
                                        MOVIE_SCHEMA + ", step int"),
        "movie_genres": spark.createDataFrame([(2, 1, 1)], "movie_id long, genre_id long, step int"),
        "genres": spark.createDataFrame([(2, "Noir", 2)], "genre_id long, name string, step int"),
    }
    root = tempfile.mkdtemp()
    manifest = changes.publish_staged(spark, staged, {"movies": movies, "genres": genres,
                                                      "movie_genres": links}, 1, root)
    counts = {r.table_name: r.row_count for r in manifest.collect()}
    assert counts == {"movies": 2, "movie_genres": 1, "genres": 1}


def test_append_survives_replay_and_restart(spark):
    rows = [(i, i % 3, 1, NOW, 10) for i in range(1, 26)] + [(5, 2, 1, NOW, 10)]
    delivered = spark.createDataFrame(rows, "watch_id long, user_id long, movie_id long, "
                                            "watched_at timestamp_ntz, seconds_watched long")
    target = tempfile.mkdtemp() + "/viewings"
    first = ops.append_new_rows(spark, delivered.where("watch_id < 12"), target, "watch_id", 10)
    assert first.rows_appended == 11
    # Replaying everything appends only the missing ids; marked batches are skipped.
    again = ops.append_new_rows(spark, delivered, target, "watch_id", 10)
    table = spark.read.parquet(target)
    assert table.count() == 25 and table.select("watch_id").distinct().count() == 25
    assert again.skipped == 1


def test_append_sizes_batches_from_rows(spark):
    delivered = spark.range(1, 1001).select(F.col("id").alias("watch_id"), (F.col("id") % 7).alias("user_id"))
    target = tempfile.mkdtemp() + "/viewings"
    report = ops.append_new_rows(spark, delivered, target, "watch_id", batch_rows=250)
    assert 4 <= report.batches <= 5 and report.rows_appended == 1000
    again = ops.append_new_rows(spark, delivered.union(delivered), target, "watch_id", batch_rows=10)
    assert again.rows_appended == 0 and spark.read.parquet(target).count() == 1000


def test_update_and_delete_keep_unknown_rows(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "k long, s string")
    updated = ops.update_where(df, F.col("s") == "a", {"s": F.lit("b")})
    assert sorted((r.k, r.s) for r in updated.collect()) == [(1, "b"), (2, None)]
    assert ops.delete_where(df, F.col("s") == "a").count() == 1


def test_write_through_view_splits_rows(spark):
    movies = spark.createDataFrame([(1, "tt1", "A", 2000, 90, "HD", "AVAILABLE", NOW),
                                    (2, "tt2", "B", 2000, 90, "HD", "archived", NOW),
                                    (3, "tt3", "C", 2000, 90, "HD", None, NOW)], MOVIE_SCHEMA)
    target = tempfile.mkdtemp() + "/available"
    verdicts, rejected = changes.write_through_view(spark, movies, target)
    assert {r.movie_id: r.accepted for r in verdicts.collect()} == {1: True, 2: False, 3: False}
    assert rejected == 2
    assert [r.movie_id for r in spark.read.parquet(target).collect()] == [1]
    assert sorted(r.movie_id for r in spark.read.parquet(target + "_rejected").collect()) == [2, 3]
