"""Generation jobs: repeatable activity for the movies and users of a folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cinemetry.operators import generate
from cinemetry.plans.load import DEFAULT_AS_OF, DEFAULT_SEED, movie_attributes
from cinemetry.sources import Tables


def gen_users(spark: SparkSession, folder: str, n: int = 300, seed: int = DEFAULT_SEED,
              as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Users for a new catalogue; the folder is not read, the size is the parameter."""
    return generate.users(spark, n, seed, as_of)


def gen_friendships(spark: SparkSession, folder: str, n: int = 1000, seed: int = DEFAULT_SEED,
                    as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return generate.friendships(Tables(spark, folder).users, n, seed, as_of)


def gen_comments(spark: SparkSession, folder: str, n: int = 5000, seed: int = DEFAULT_SEED,
                 as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return generate.comments(t.users, t.movies, n, seed, as_of)


def gen_ratings(spark: SparkSession, folder: str, n: int = 100_000, seed: int = DEFAULT_SEED,
                as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return generate.ratings(t.users, t.movies, n, seed, as_of)


def gen_watch_history(spark: SparkSession, folder: str, n: int = 200_000, seed: int = DEFAULT_SEED,
                      as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return generate.watch_history(t.users, t.movies, n, seed, as_of)


def gen_movie_attributes(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED,
                         as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return movie_attributes(Tables(spark, folder).movies.select("movie_id"), seed, as_of)
