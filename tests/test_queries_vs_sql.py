"""Each query against an SQL statement of the same result, run by DuckDB."""

import pytest

from cinemetry.plans import catalogue as c
from cinemetry.plans import engagement as e
from tests.conftest import assert_same_rows, duck_query

CASES = [
    (c.filter_archived_movies, c.ARCHIVED_MOVIES_SQL),
    (c.find_movies_by_title_ci, c.MOVIES_BY_TITLE_CI_SQL),
    (c.search_titles_contains, c.MOVIES_TITLE_CONTAINS_SQL),
    (c.list_replies, c.REPLIES_SQL),
    (c.view_available_movies, c.AVAILABLE_MOVIES_SQL),
    (c.view_public_users, c.PUBLIC_USERS_SQL),
    (c.join_movie_genres_by_title, c.MOVIE_GENRES_BY_TITLE_SQL),
    (c.join_movie_detail, c.MOVIE_DETAIL_SQL),
    (c.join_movie_genre_cast, c.MOVIE_GENRE_CAST_SQL),
    (c.join_left_comments, c.LEFT_COMMENTS_SQL),
    (c.join_right_comments, c.RIGHT_COMMENTS_SQL),
    (c.topk_by_title, c.FIRST_BY_TITLE_SQL),
    (c.agg_status_counts, c.STATUS_COUNTS_SQL),
    (e.user_activity_summary, e.ACTIVITY_SUMMARY_SQL),
    (e.genre_watch_counts, e.GENRE_COUNTS_SQL),
    (e.favourite_genre_per_user, e.FAVOURITE_GENRES_SQL),
    (e.monthly_watch_counts, e.MONTHLY_COUNTS_SQL),
    (e.daily_active_viewers, e.DAILY_VIEWERS_SQL),
    (e.movie_completion_rates, e.COMPLETION_RATES_SQL),
    (e.top_movies_by_watch, e.MOST_WATCHED_SQL),
    (e.movie_rating_histogram, e.RATING_HISTOGRAM_SQL),
    (e.dedup_ratings_latest, e.LATEST_RATINGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), duck_query(folder, sql))


def test_limit_rows(spark, sf_dir):
    got = c.limit_rows(spark, sf_dir).toPandas()
    assert len(got) == 10 and got.movie_id.is_unique
