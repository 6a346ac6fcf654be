"""Approximate aggregates against exact answers computed by DuckDB."""

import pytest

from cinemetry.plans import approx
from tests.conftest import duck_query


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_distinct_viewers(spark, request, which):
    folder = request.getfixturevalue(which)
    exact = duck_query(folder, "SELECT movie_id, count(DISTINCT user_id) AS n FROM watch_history GROUP BY 1")
    got = approx.approx_distinct_viewers_per_movie(spark, folder).toPandas().merge(exact, on="movie_id")
    assert len(got) == len(exact)
    err = (got.viewers - got.n).abs() / got.n
    assert (err <= 0.05).mean() >= 0.95 and err.max() <= 0.15


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_median_rank(spark, request, which):
    folder = request.getfixturevalue(which)
    values = duck_query(folder, "SELECT movie_id, list(seconds_watched) AS v FROM watch_history "
                                "WHERE seconds_watched >= 0 GROUP BY 1")
    got = approx.approx_median_seconds_per_movie(spark, folder).toPandas().merge(values, on="movie_id")
    assert len(got) == len(values)
    for m, v in zip(got.median_seconds, got.v):
        v = sorted(v)
        n = len(v)
        below = sum(1 for x in v if x < m)
        at_or_below = sum(1 for x in v if x <= m)
        slack = max(1, 0.01 * n)
        assert m in v and below - slack <= n / 2 <= at_or_below + slack


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_daily_viewers(spark, request, which):
    folder = request.getfixturevalue(which)
    exact = duck_query(folder, "SELECT CAST(watched_at AS DATE) AS day, count(DISTINCT user_id) AS n "
                               "FROM watch_history WHERE watched_at IS NOT NULL GROUP BY 1")
    exact["day"] = exact.day.dt.date
    got = approx.approx_daily_viewers(spark, folder).toPandas().merge(exact, on="day")
    assert len(got) == len(exact)
    err = (got.viewer_count - got.n).abs() / got.n
    assert (err[got.n >= 1000] <= 0.02).all() and (err <= 0.05).all()


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_heavy_hitters(spark, request, which):
    folder = request.getfixturevalue(which)
    exact = duck_query(folder, "SELECT movie_id, count(*) AS n, sum(count(*)) OVER () AS total "
                               "FROM watch_history GROUP BY 1")
    got = {r.movie_id: r.watch_count for r in approx.approx_heavy_hitter_movies(spark, folder).collect()}
    total = exact.total.iloc[0]
    for movie, n in zip(exact.movie_id, exact.n):
        if n >= 0.01 * total:
            assert abs(got[movie] - n) <= 0.001 * total
        if n < 0.009 * total:
            assert movie not in got
