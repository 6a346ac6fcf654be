"""Estimated overlaps of audiences against exact ones."""

import random

import pytest

from cinemetry.plans import similar
from tests.conftest import duck_query


def exact_overlap(a: set, b: set) -> float:
    return len(a & b) / len(a | b)


def test_series_are_found_among_shared_viewers(spark):
    # Made up for the test: 60 series of 5 films with a common audience; account 0 watches every film.
    rng = random.Random(3)
    audiences = {}
    for series in range(60):
        fans = rng.sample(range(1, 5000), 40)
        for film in range(5):
            audiences[series * 5 + film] = {0, *rng.sample(fans, 36)}
    rows = [(m, u) for m, users in audiences.items() for u in users]
    views = spark.createDataFrame(rows + rows[:500] + [(None, 1), (7, None)], "movie_id long, user_id long")
    got = similar.similar_audiences(views).toPandas()
    assert not got.duplicated(["movie_id", "similar_id"]).any() and (got.movie_id != got.similar_id).all()
    first = got[got.position <= 4]
    assert (first.movie_id // 5 == first.similar_id // 5).mean() >= 0.99
    errors = [abs(r.overlap - exact_overlap(audiences[r.movie_id], audiences[r.similar_id])) for r in got.itertuples()]
    assert sum(errors) / len(errors) < 0.06


def test_many_equal_audiences(spark):
    # 3,000 films that only one account watched: every film still gets ten, without forming all pairs.
    views = spark.range(3000).selectExpr("id AS movie_id", "1L AS user_id")
    got = similar.similar_audiences(views)
    assert got.count() == 30000 and got.where("overlap < 1").count() == 0
    pairs = similar.neighbour_pairs(similar.audience_signatures(views)).count()
    assert pairs <= 3000 * similar.ORDERS * similar.NEIGHBOURS


def test_no_viewings(spark):
    assert similar.similar_audiences(spark.createDataFrame([], "movie_id long, user_id long")).count() == 0


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_close_to_the_best_overlaps(spark, request, which):
    folder = request.getfixturevalue(which)
    got = similar.similar_movies_by_viewers(spark, folder).toPandas()
    seen = duck_query(folder, "SELECT movie_id, list(DISTINCT user_id) AS users FROM watch_history "
                              "WHERE movie_id IS NOT NULL AND user_id IS NOT NULL GROUP BY movie_id")
    audiences = {m: set(u) for m, u in zip(seen.movie_id, seen.users)}
    found = best = 0.0
    for movie in sorted(audiences)[:200]:
        exact = sorted((exact_overlap(audiences[movie], a) for m, a in audiences.items() if m != movie), reverse=True)
        best += sum(exact[:10])
        found += sum(exact_overlap(audiences[movie], audiences[m]) for m in got[got.movie_id == movie].similar_id)
    assert found >= 0.85 * best


def test_one_row_for_each_movie_and_order_however_orders_are_cut(spark, monkeypatch):
    views = spark.range(4000).selectExpr("id % 150 AS movie_id", "hash(id) % 90 AS user_id")
    near = similar.nearest_neighbours(similar.audience_signatures(views))
    assert near.count() == 150 * similar.ORDERS and near.where("size(near) > 10").count() == 0
    whole = sorted(map(tuple, similar.similar_audiences(views).collect()))
    monkeypatch.setattr(similar, "RUN", 7)
    assert sorted(map(tuple, similar.similar_audiences(views).collect())) == whole
