"""The movie overview and the per-movie aggregates it is built from.

Each aggregate is computed on its own child table and reduced to one row per
movie *before* it meets the movies table, so a movie's genres, ratings and
comments never multiply each other. Partial (map-side) aggregation absorbs hot
movies before the shuffle, and all three results are hash-partitioned on
``movie_id`` so the final left joins reuse that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetry.functions.numbers import round_half_up_ratio
from cinemetry.sources import Tables


def genre_lists(movie_genres: DataFrame, genres: DataFrame) -> DataFrame:
    """(movie_id, genres): known genre names of each linked movie, sorted by code
    point and joined with ', '. A repeated link repeats its name; unknown genre
    ids contribute nothing, so a movie with only unknown links has no row.
    """
    named = movie_genres.select("movie_id", "genre_id").join(
        genres.select("genre_id", "name"), "genre_id")
    return named.groupBy("movie_id").agg(
        F.array_join(F.sort_array(F.collect_list("name")), ", ").alias("genres"))


def score_means(ratings: DataFrame) -> DataFrame:
    """(movie_id, avg_score): mean of the non-null scores, rounded half up to 2 decimals."""
    sums = ratings.groupBy("movie_id").agg(
        F.sum("score").alias("_total"), F.count("score").alias("_n"))
    return sums.select("movie_id", round_half_up_ratio(F.col("_total"), F.col("_n")).alias("avg_score"))


def comment_counts(comments: DataFrame) -> DataFrame:
    """(movie_id, comment_count): every comment row, replies and repeats included."""
    return comments.groupBy("movie_id").agg(F.count(F.lit(1)).alias("comment_count"))


def movie_overview(movies: DataFrame, genres: DataFrame, movie_genres: DataFrame,
                   ratings: DataFrame, comments: DataFrame) -> DataFrame:
    """Every movie, archived ones too, with its genre list, average score and comment count."""
    return (movies.select("movie_id", "title", "release_year")
            .join(genre_lists(movie_genres, genres), "movie_id", "left")
            .join(score_means(ratings), "movie_id", "left")
            .join(comment_counts(comments), "movie_id", "left")
            .select("movie_id", "title", "release_year", "genres", "avg_score",
                    F.coalesce("comment_count", F.lit(0)).alias("comment_count")))


def movie_genre_list(movies: DataFrame, genres: DataFrame, movie_genres: DataFrame) -> DataFrame:
    return (movies.select("movie_id")
            .join(genre_lists(movie_genres, genres), "movie_id", "left"))


def movie_avg_score(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    return movies.select("movie_id").join(score_means(ratings), "movie_id", "left")


def movie_comment_counts(movies: DataFrame, comments: DataFrame) -> DataFrame:
    return (movies.select("movie_id")
            .join(comment_counts(comments), "movie_id", "left")
            .select("movie_id", F.coalesce("comment_count", F.lit(0)).alias("comment_count")))


# Jobs over a folder of tables.

def view_movie_overview(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return movie_overview(t.movies, t.genres, t.movie_genres, t.ratings, t.comments)


def agg_movie_genre_list(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return movie_genre_list(t.movies, t.genres, t.movie_genres)


def agg_movie_avg_score(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return movie_avg_score(t.movies, t.ratings)


def agg_movie_comment_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return movie_comment_counts(t.movies, t.comments)


# SQL of the same result, used to cross-check the job.

MOVIE_AVG_SCORE_SQL = """
SELECT m.movie_id,
       (SELECT CASE WHEN count(r.score) > 0 THEN
                 sign(sum(r.score)) * ((200 * abs(sum(r.score)) + count(r.score)) // (2 * count(r.score))) / 100.0
               END
          FROM ratings r WHERE r.movie_id = m.movie_id) AS avg_score
FROM movies m
"""
