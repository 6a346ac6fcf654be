"""Integrity checks against SQL statements, and planted violations on hand-made rows."""

import datetime as dt

import pytest

from cinemetry.operators import quality
from cinemetry.plans import integrity as q
from tests.conftest import assert_same_rows, duck_query

CASES = [
    (q.check_not_null, q.NOT_NULL_VIOLATIONS_SQL),
    (q.check_unique_keys, q.KEY_DUPLICATES_SQL),
    (q.check_row_rules, q.ROW_RULE_VIOLATIONS_SQL),
    (q.check_foreign_keys, q.FOREIGN_KEY_VIOLATIONS_SQL),
    (q.check_types_lengths, q.LENGTH_VIOLATIONS_SQL),
    (q.check_delete_restrict, q.DELETE_BLOCKERS_SQL),
    (q.validate_catalogue, q.ALL_VIOLATIONS_SQL),
    (q.quarantine_bad_viewings, q.CLEAN_VIEWINGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), duck_query(folder, sql))


NOW = dt.datetime(2026, 1, 1)


def test_planted_violations(spark):
    movies = spark.createDataFrame(
        [(1, "tt1", "A", 2000, 90, None, "available", NOW), (2, "tt2", "B", 2000, 90, "HD", "archived", NOW)],
        "movie_id long, imdb_id string, title string, release_year int, runtime_min int, quality string, "
        "status string, added_at timestamp_ntz")
    users = spark.createDataFrame([(1, "u1", "e1", "h", None, "Y", NOW), (2, "u2", "e2", "h", None, "N", NOW)],
                                  "user_id long, username string, email string, password_hash string, "
                                  "display_name string, is_active string, created_at timestamp_ntz")
    ratings = spark.createDataFrame([(1, 1, 0, NOW), (2, 1, 11, NOW)],
                                    "user_id long, movie_id long, score int, rated_at timestamp_ntz")
    friendships = spark.createDataFrame([(1, 1, "pending", NOW)],
                                        "user_id long, friend_id long, status string, requested_at timestamp_ntz")
    genres = spark.createDataFrame([(1, "Drama")], "genre_id long, name string")
    links = spark.createDataFrame([(1, 1), (1, 7)], "movie_id long, genre_id long")
    comments = spark.createDataFrame([(1, 2, 1, None, "x", NOW), (2, 2, 1, 1, "reply", NOW)],
                                     "comment_id long, movie_id long, user_id long, parent_comment_id long, "
                                     "body string, created_at timestamp_ntz")
    tables = {"movies": movies, "users": users, "ratings": ratings, "friendships": friendships,
              "genres": genres, "movie_genres": links, "comments": comments}
    rules = sorted(r.rule for r in quality.row_rule_violations(tables).collect())
    # A null quality passes; score 0, score 11 and the self-friendship fail.
    assert rules == ["ck_friendships_diff", "ck_ratings_score", "ck_ratings_score"]
    fks = [tuple(r) for r in quality.foreign_key_violations(tables).collect()]
    assert fks == [("movie_genres", "fk_moviegenres_genre", "1:7", 7)]
    with pytest.raises(quality.ValidationError):
        quality.refuse_if_invalid(tables)
    doomed = movies.where("status = 'archived'")
    blockers = sorted(tuple(r) for r in quality.delete_blockers(tables, doomed).collect())
    assert blockers == [("comments", "fk_comments_movie", "1"), ("comments", "fk_comments_movie", "2")]


def test_quarantine_is_idempotent(spark, odd_dir):
    from cinemetry.sources import Tables
    t = Tables(spark, odd_dir)
    good, bad = quality.split_viewings(t.watch_history, t.users, t.movies)
    again, bad_again = quality.split_viewings(good, t.users, t.movies)
    assert bad_again.count() == 0 and again.count() == good.count()
    assert bad.where("size(failed_rules) = 0").count() == 0


def test_bad_viewings_carry_their_rules(spark):
    watch = spark.createDataFrame(
        [(1, 1, 1, NOW, 10), (1, 1, 1, NOW, 10), (2, None, 1, NOW, 5), (3, 1, 9, NOW, -1), (4, 1, 1, None, None)],
        "watch_id long, user_id long, movie_id long, watched_at timestamp_ntz, seconds_watched long")
    users = spark.createDataFrame([(1,)], "user_id long")
    movies = spark.createDataFrame([(1,)], "movie_id long")
    good, bad = quality.split_viewings(watch, users, movies)
    assert [r.watch_id for r in good.collect()] == [1]
    rules = {r.watch_id: sorted(r.failed_rules) for r in bad.collect()}
    assert rules == {2: ["nn_watch_history_user_id"], 3: ["ck_watch_seconds", "fk_watch_movie"],
                     4: ["nn_watch_history_watched_at"]}
