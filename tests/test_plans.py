"""Plan checks: queries stay in the JVM and never form cartesian products."""

import contextlib
import io

import pytest

from cinemetry.plans import approx, catalogue, engagement, feeds, integrity, learning, load, overview

QUERIES = [
    overview.view_movie_overview, catalogue.agg_user_watch_counts, catalogue.join_movie_genre_cast,
    catalogue.join_movie_detail, catalogue.topk_by_title, catalogue.join_right_comments,
    engagement.user_activity_summary, engagement.genre_watch_counts, engagement.favourite_genre_per_user,
    engagement.monthly_watch_counts, engagement.movie_completion_rates, engagement.top_movies_by_watch,
    engagement.dedup_ratings_latest, approx.approx_distinct_viewers_per_movie,
    approx.approx_median_seconds_per_movie, integrity.check_foreign_keys, integrity.check_unique_keys,
    load.etl_movies, load.etl_cast, load.build_movie_cast,
    learning.predict_ratings, learning.recommend_movies, feeds.conform_schema,
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_or_cartesian_operators(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    for op in FORBIDDEN:
        assert op not in text, op


def test_literal_filters_reach_the_scan(spark, small_dir):
    text = plan_text(catalogue.find_movies_by_title_ci(spark, small_dir, "NIGHT"))
    assert "PushedFilters: [IsNotNull(title)" in text
    text = plan_text(catalogue.join_movie_detail(spark, small_dir, "tt0000001"))
    assert "EqualTo(imdb_id,tt0000001)" in text and "EqualTo(tconst,tt0000001)" in text


def test_column_pruning(spark, small_dir):
    text = plan_text(catalogue.agg_user_watch_counts(spark, small_dir))
    assert "ReadSchema: struct<user_id:bigint>" in text
