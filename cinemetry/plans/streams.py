"""Streaming jobs over a folder of tables: each table is read as a file stream.

With ``target``, the folder of an earlier run, a job goes on where that run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinemetry.session import work_dir
from cinemetry.sources import Tables
from cinemetry.streaming import jobs


def stream_user_watch_counts(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    base = target or work_dir(spark, "stream-watch-counts")
    jobs.run_user_watch_counts(spark, jobs.table_glob(folder, "watch_history"), f"{base}/checkpoint",
                               f"{base}/counts")
    return jobs.current_watch_counts(spark, f"{base}/counts")


def stream_hourly_viewings(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    base = target or work_dir(spark, "stream-hourly")
    jobs.run_hourly_viewings(spark, jobs.table_glob(folder, "watch_history"), f"{base}/checkpoint",
                             f"{base}/hourly")
    return jobs.current_hourly_viewings(spark, f"{base}/hourly")


def stream_comment_ingest(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    base = target or work_dir(spark, "stream-comments")
    t = Tables(spark, folder)
    jobs.run_comment_ingest(spark, jobs.table_glob(folder, "comments"), t.movies, t.users,
                            f"{base}/checkpoint", f"{base}/comments", f"{base}/quarantine")
    return jobs.ingested_comments(spark, f"{base}/comments")


def stream_ratings_upsert(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    base = target or work_dir(spark, "stream-ratings")
    jobs.run_ratings_upsert(spark, jobs.table_glob(folder, "ratings"), f"{base}/checkpoint", f"{base}/log")
    jobs.compact_ratings(spark, f"{base}/log", f"{base}/table")
    return jobs.merged_ratings(spark, f"{base}/log", f"{base}/table")


# SQL statements of the final tables, used to cross-check the jobs.

USER_WATCH_COUNTS_SQL = """
SELECT user_id, count(DISTINCT watch_id) AS watch_count FROM watch_history GROUP BY user_id
"""

INGESTED_COMMENTS_SQL = """
SELECT DISTINCT c.* FROM comments c
WHERE c.body IS NOT NULL AND regexp_matches(c.body, '[^ ]')
  AND c.movie_id IN (SELECT movie_id FROM movies) AND c.user_id IN (SELECT user_id FROM users)
"""

LATEST_RATINGS_SQL = """
SELECT user_id, movie_id, score, rated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, score DESC) AS rn
  FROM ratings WHERE score IS NOT NULL) WHERE rn = 1
"""
