"""Approximate aggregates for dashboards.

Distinct counts use HyperLogLog sketches and the median a quantile sketch
(``percentile_approx``). Each task sketches its rows, only sketches are shuffled,
and a hot movie or day costs no more than a cold one. The sketches per movie grow
with the movie's viewers up to a fixed size, as most movies have few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetry.sources import Tables

# A sketch of 2^12 slots has a relative standard error of 1.6%.
MOVIE_VIEWERS_SLOTS_LOG2 = 12
# Relative standard error of the daily distinct counts.
DAILY_VIEWERS_RSD = 0.005
MEDIAN_ACCURACY = 10_000
HEAVY_SHARE = 0.01


def distinct_viewers_per_movie(watch_history: DataFrame, slots_log2: int = MOVIE_VIEWERS_SLOTS_LOG2) -> DataFrame:
    return (watch_history.groupBy("movie_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", slots_log2)).alias("viewers")))


def median_seconds_per_movie(watch_history: DataFrame, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    return (watch_history.where(F.col("seconds_watched") >= 0)
            .groupBy("movie_id")
            .agg(F.percentile_approx("seconds_watched", 0.5, accuracy).cast("long").alias("median_seconds")))


def daily_viewers(watch_history: DataFrame, rsd: float = DAILY_VIEWERS_RSD) -> DataFrame:
    return (watch_history.where(F.col("watched_at").isNotNull())
            .groupBy(F.to_date("watched_at").alias("day"))
            .agg(F.approx_count_distinct("user_id", rsd).alias("viewer_count")))


def heavy_hitters(watch_history: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Movies holding at least ``share`` of all viewing rows, with their row counts.

    Per-movie counts are partial aggregates (one row per movie per task), so
    the exact count is as cheap as a sketch here; the threshold comes from the
    row count, which Parquet answers from its footers.
    """
    total = watch_history.count()
    return (watch_history.groupBy("movie_id").agg(F.count(F.lit(1)).alias("watch_count"))
            .where(F.col("watch_count") >= F.lit(share * total)))


def approx_distinct_viewers_per_movie(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_viewers_per_movie(Tables(spark, folder).watch_history)


def approx_median_seconds_per_movie(spark: SparkSession, folder: str) -> DataFrame:
    return median_seconds_per_movie(Tables(spark, folder).watch_history)


def approx_daily_viewers(spark: SparkSession, folder: str) -> DataFrame:
    return daily_viewers(Tables(spark, folder).watch_history)


def approx_heavy_hitter_movies(spark: SparkSession, folder: str) -> DataFrame:
    return heavy_hitters(Tables(spark, folder).watch_history)
