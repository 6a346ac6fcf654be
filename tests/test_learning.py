"""Prediction quality against the mean baseline; suggestions against a brute-force ranking."""

import math
from itertools import zip_longest

import pytest

from cinemetry.plans import engagement, learning
from tests.conftest import duck_query

LATEST = """
SELECT user_id, movie_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, score DESC) AS rn
  FROM ratings WHERE score IS NOT NULL) WHERE rn = 1
"""


APPEAL = f"""
WITH l AS ({LATEST}), mu AS (SELECT avg(score) AS mu FROM l), s AS (SELECT movie_id, sum(score) AS total, count(*) AS n FROM l GROUP BY 1),
v AS (SELECT movie_id, count(DISTINCT watch_id) AS views FROM watch_history GROUP BY 1)
SELECT movie_id, CAST((coalesce(views, 0) + 1) * (coalesce(total, 0) + 25e0 * mu) / (coalesce(n, 0) + 25e0) AS DOUBLE) AS appeal
FROM (SELECT DISTINCT movie_id FROM movies) LEFT JOIN s USING (movie_id) LEFT JOIN v USING (movie_id), mu
"""


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_predictions_beat_mean(spark, request, which):
    folder = request.getfixturevalue(which)
    truth = duck_query(folder, LATEST)
    got = learning.predict_ratings(spark, folder).toPandas()
    merged = got.merge(truth, on=["user_id", "movie_id"])
    assert len(merged) == len(got) and merged[["user_id", "movie_id"]].duplicated().sum() == 0
    share = len(got) / len(truth)
    assert 0.17 <= share <= 0.23
    keys = set(zip(got.user_id, got.movie_id))
    train = truth[[(u, m) not in keys for u, m in zip(truth.user_id, truth.movie_id)]]
    mean = train.score.mean()
    rmse = math.sqrt(((merged.predicted - merged.score) ** 2).mean())
    base = math.sqrt(((mean - merged.score) ** 2).mean())
    assert rmse <= 1.02 * base


def test_suggestions_match_brute_force(spark, small_dir):
    got = learning.recommend_movies(spark, small_dir).toPandas()
    appeal = {r.movie_id: r.appeal for r in duck_query(small_dir, APPEAL).itertuples()}
    movies = duck_query(small_dir, "SELECT DISTINCT movie_id FROM movies").movie_id.tolist()
    links = duck_query(small_dir, "SELECT DISTINCT mg.movie_id, mg.genre_id FROM movie_genres mg "
                                  "JOIN genres g USING (genre_id) JOIN movies m USING (movie_id)")
    seen = duck_query(small_dir, "SELECT user_id, movie_id FROM watch_history UNION "
                                 "SELECT user_id, movie_id FROM ratings WHERE score IS NOT NULL")
    fav = {r.user_id: r.genre_id for r in
           spark.createDataFrame(duck_query(small_dir, """
             WITH v AS (SELECT DISTINCT * FROM watch_history), l AS (SELECT DISTINCT movie_id, genre_id FROM movie_genres),
             ug AS (SELECT v.user_id, l.genre_id, count(*) AS n FROM v JOIN l USING (movie_id) GROUP BY 1, 2)
             SELECT user_id, genre_id FROM (SELECT ug.*, row_number() OVER (PARTITION BY user_id
               ORDER BY n DESC, g.name, g.genre_id) AS rn FROM ug JOIN genres g USING (genre_id)) WHERE rn = 1
           """)).collect()}
    users = duck_query(small_dir, "SELECT DISTINCT user_id FROM users").user_id.tolist()
    seen_by = {}
    for u, m in zip(seen.user_id, seen.movie_id):
        seen_by.setdefault(u, set()).add(m)
    for u in users:
        def unseen(pool):
            return [m for m in sorted(pool, key=lambda m: (-appeal[m], m)) if m not in seen_by.get(u, set())]

        # One from all movies, one from the favourite genre, and so on.
        turns = zip_longest(unseen(movies), unseen(links[links.genre_id == fav.get(u)].movie_id))
        expected = list(dict.fromkeys(m for turn in turns for m in turn if m is not None))[:10]
        assert got[got.user_id == u].sort_values("rank").movie_id.tolist() == expected


def test_last_discoveries_and_their_ranks(spark, small_dir, tmp_path):
    got = learning.recommend_movies_quality(spark, small_dir, target=str(tmp_path / "quality"))
    suggested = got.toPandas()
    views = duck_query(small_dir, """
      SELECT DISTINCT watch_id, user_id, movie_id, watched_at FROM watch_history WHERE watched_at IS NOT NULL
      AND user_id IN (SELECT user_id FROM users) AND movie_id IN (SELECT movie_id FROM movies)""")
    first = views.sort_values(["watched_at", "watch_id"]).drop_duplicates(["user_id", "movie_id"])
    last = first[first.groupby("user_id").movie_id.transform("size") > 1].drop_duplicates("user_id", keep="last")
    held = dict(zip(last.user_id, last.movie_id))
    assert dict(zip(suggested.user_id, suggested.movie_id)) == held and len(suggested) == len(held) > 10

    rest = views[[held.get(u) != m for u, m in zip(views.user_id, views.movie_id)]]
    counts = rest.movie_id.value_counts().to_dict()
    order = sorted(duck_query(small_dir, "SELECT movie_id FROM movies").movie_id, key=lambda m: (-counts.get(m, 0), m))
    for row in suggested.itertuples():
        seen = set(rest[rest.user_id == row.user_id].movie_id)
        assert [m for m in order if m not in seen].index(row.movie_id) + 1 == row.popular_rank
    rates = spark.read.parquet(str(tmp_path / "quality" / "rates")).first()
    assert rates.users == len(held) and rates.hit_rate == pytest.approx(suggested.hit_rank.notna().mean())


def test_suggestions_find_what_most_people_watch(spark, sf_dir):
    hits = learning.recommend_movies_quality(spark, sf_dir).toPandas()
    assert hits.hit_rank.notna().sum() >= 0.5 * (hits.popular_rank <= 10).sum() > 0


def test_repeated_viewings_are_removed_once(spark, small_dir, monkeypatch):
    calls, plain = [], engagement.distinct_viewings
    for module in (engagement, learning):
        monkeypatch.setattr(module, "distinct_viewings", lambda rows: calls.append(1) or plain(rows))
    # Made up for the test: both movies were first watched in the same second, so the later viewing decides.
    views = spark.sql("SELECT * FROM VALUES (3L, 1L, 1L), (5L, 1L, 2L), (5L, 1L, 2L), (9L, 1L, 1L) AS v(watch_id, user_id, movie_id)")
    views = views.selectExpr("*", "TIMESTAMP_NTZ'2026-01-01 00:00:00' AS watched_at")
    t = learning.Tables(spark, small_dir)
    hits = learning.held_out_hits(t.movies, t.genres, t.movie_genres, t.ratings, views, t.users).collect()
    assert [(r.user_id, r.movie_id) for r in hits] == [(1, 2)] and len(calls) == 1
