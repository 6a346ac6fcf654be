"""Comment threads and friend groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinemetry.operators.graph import connected_components, thread_roots
from cinemetry.plans.engagement import latest_ratings
from cinemetry.sources import Tables


def friend_groups(friendships: DataFrame) -> DataFrame:
    """(user_id, component_id, component_size) over accepted friendships, taken without direction."""
    edges = (friendships.where((F.col("status") == "accepted") & (F.col("user_id") != F.col("friend_id")))
             .select(F.col("user_id").alias("src"), F.col("friend_id").alias("dst")))
    comps = connected_components(edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, "component").select(
        F.col("vertex").alias("user_id"), F.col("component").alias("component_id"), "component_size")


def activities(watch_history: DataFrame, ratings: DataFrame, comments: DataFrame) -> DataFrame:
    """(friend_id, kind, movie_id, happened_at): every viewing, latest rating and comment, redeliveries once."""
    viewings = watch_history.where("watched_at IS NOT NULL").dropDuplicates(["watch_id"])
    parts = [(viewings, "watched", "watched_at"), (latest_ratings(ratings), "rated", "rated_at"),
             (comments.dropDuplicates(["comment_id"]), "commented", "created_at")]
    rows = [df.select(F.col("user_id").alias("friend_id"), F.lit(kind).alias("kind"), "movie_id", F.col(at).alias("happened_at"))
            for df, kind, at in parts]
    return rows[0].unionByName(rows[1]).unionByName(rows[2])


def activity_feed(friendships: DataFrame, done: DataFrame, n: int = 20) -> DataFrame:
    """(user_id, position, friend_id, kind, movie_id, happened_at): the n latest activities of each user's friends.

    No feed shows more than n activities of one friend, so everyone's activities are
    cut to n before they are joined to friends. Both cuts keep n rows per task and
    user ahead of the shuffle, so neither a busy account nor one with very many
    friends is gathered whole.
    """
    accepted = friendships.where((F.col("status") == "accepted") & (F.col("user_id") != F.col("friend_id")))
    friends = accepted.select("user_id", "friend_id").unionByName(
        accepted.select(F.col("friend_id").alias("user_id"), F.col("user_id").alias("friend_id"))).distinct()
    order = [F.desc("happened_at"), "friend_id", "kind", "movie_id"]
    latest = (done.withColumn("position", F.row_number().over(Window.partitionBy("friend_id").orderBy(*order)))
              .where(F.col("position") <= n).drop("position"))
    return (friends.join(latest, "friend_id")
            .withColumn("position", F.row_number().over(Window.partitionBy("user_id").orderBy(*order)))
            .where(F.col("position") <= n)
            .select("user_id", "position", "friend_id", "kind", "movie_id", "happened_at"))


def comment_thread_roots(spark: SparkSession, folder: str) -> DataFrame:
    return thread_roots(Tables(spark, folder).comments)


def friend_components(spark: SparkSession, folder: str) -> DataFrame:
    return friend_groups(Tables(spark, folder).friendships)


def friend_activity_feed(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    t = Tables(spark, folder)
    return activity_feed(t.friendships, activities(t.watch_history, t.ratings, t.comments), n)


# SQL of the same result, used to cross-check the job.

ACTIVITY_FEED_SQL = """
WITH f AS (SELECT user_id, friend_id FROM friendships WHERE status = 'accepted' AND user_id <> friend_id
           UNION SELECT friend_id, user_id FROM friendships WHERE status = 'accepted' AND user_id <> friend_id),
a AS (SELECT user_id AS friend_id, 'watched' AS kind, movie_id, watched_at AS happened_at
      FROM (SELECT DISTINCT * FROM watch_history) WHERE watched_at IS NOT NULL
      UNION ALL SELECT user_id, 'rated', movie_id, max(rated_at) FROM ratings WHERE score IS NOT NULL GROUP BY user_id, movie_id
      UNION ALL SELECT user_id, 'commented', movie_id, created_at FROM (SELECT DISTINCT * FROM comments))
SELECT f.user_id, CAST(row_number() OVER (PARTITION BY f.user_id ORDER BY happened_at DESC, friend_id, kind, movie_id) AS INTEGER)
       AS position, friend_id, kind, movie_id, happened_at
FROM f JOIN a USING (friend_id)
QUALIFY position <= 20
"""
