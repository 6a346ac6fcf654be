import pytest

from cinemetry.plans import overview
from tests.conftest import assert_same_rows, duck_query

@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_scores_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(overview.agg_movie_avg_score(spark, folder), duck_query(folder, overview.MOVIE_AVG_SCORE_SQL))


def test_genre_lists_and_comment_counts(spark):
    # Made up for the test: a repeated link, an unknown genre, a reply and a redelivered comment.
    movies = spark.createDataFrame([(1,), (2,), (3,)], "movie_id long")
    genres = spark.createDataFrame([(1, "Western"), (2, "Action"), (3, "action")], "genre_id long, name string")
    links = spark.createDataFrame([(1, 3), (1, 1), (1, 1), (1, 2), (2, 99), (7, 1)], "movie_id long, genre_id long")
    got = {r.movie_id: r.genres for r in overview.movie_genre_list(movies, genres, links).collect()}
    assert got == {1: "Action, Western, Western, action", 2: None, 3: None}
    comments = spark.createDataFrame([(10, 1, None), (11, 1, 10), (11, 1, 10), (12, 3, None), (13, 7, None)],
                                     "comment_id long, movie_id long, parent_comment_id long")
    got = {r.movie_id: r.comment_count for r in overview.movie_comment_counts(movies, comments).collect()}
    assert got == {1: 3, 2: 0, 3: 1}


def test_hand_made_overview(spark):
    movies = spark.createDataFrame(
        [(1, "A", 2000), (2, "B", 2001)], "movie_id long, title string, release_year int")
    genres = spark.createDataFrame([(1, "Drama"), (2, "Comedy")], "genre_id long, name string")
    links = spark.createDataFrame([(1, 1), (1, 2), (1, 99)], "movie_id long, genre_id long")
    ratings = spark.createDataFrame([(1, 1), (1, 2), (1, 2), (1, None)], "movie_id long, score int")
    comments = spark.createDataFrame([(1,), (1,)], "movie_id long")
    rows = {r.movie_id: r for r in overview.movie_overview(movies, genres, links, ratings, comments).collect()}
    assert rows[1].genres == "Comedy, Drama"
    assert rows[1].avg_score == pytest.approx(1.67)
    assert rows[1].comment_count == 2
    assert rows[2].genres is None and rows[2].avg_score is None and rows[2].comment_count == 0


def test_half_up_rounding(spark):
    from pyspark.sql import functions as F

    from cinemetry.functions.numbers import round_half_up_ratio
    df = spark.createDataFrame([(1005, 1000), (-1005, 1000), (100499, 100000), (5, 3)], "t long, n long")
    got = [r[0] for r in df.select(round_half_up_ratio(F.col("t"), F.col("n"))).collect()]
    assert got == [pytest.approx(1.01), pytest.approx(-1.01), pytest.approx(1.0), pytest.approx(1.67)]
