"""Generated tables: rules hold, shares are close to their probabilities, output is repeatable."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cinemetry.operators import generate
from cinemetry.plans import generate as jobs
from cinemetry.plans.load import movie_attributes

AS_OF = dt.datetime(2027, 1, 1)


def test_friendships_rules_and_shares(spark):
    users = generate.users(spark, 300)
    df = generate.friendships(users, 20_000).cache()
    assert df.count() == 20_000
    assert df.select("user_id", "friend_id").distinct().count() == 20_000
    assert df.where("user_id = friend_id").count() == 0
    shares = {r.status: r["count"] / 20_000 for r in df.groupBy("status").count().collect()}
    for status, p in [("pending", 0.2), ("accepted", 0.7), ("blocked", 0.1)]:
        assert abs(shares[status] - p) <= 0.01
    low = F.lit(AS_OF - dt.timedelta(days=730)).cast("timestamp_ntz")
    assert df.where((F.col("requested_at") < low) | (F.col("requested_at") > F.lit(AS_OF))).count() == 0


def test_friendships_all_pairs_when_few_users(spark):
    users = generate.users(spark, 5)
    df = generate.friendships(users, 1000)
    assert df.count() == 20 and df.select("user_id", "friend_id").distinct().count() == 20


def test_repeatable_and_partition_independent(spark):
    users = generate.users(spark, 50)
    movies = spark.range(1, 41).select(F.col("id").alias("movie_id"), F.lit(90).alias("runtime_min"))
    a = generate.watch_history(users, movies, 2000).orderBy("watch_id").collect()
    b = generate.watch_history(users.repartition(7), movies.repartition(3), 2000).orderBy("watch_id").collect()
    assert a == b


def test_comments_replies(spark):
    users = generate.users(spark, 100)
    movies = spark.range(1, 201).select(F.col("id").alias("movie_id"))
    df = generate.comments(users, movies, 20_000).cache()
    assert df.count() == 20_000 and df.select("comment_id").distinct().count() == 20_000
    parents = df.select(F.col("comment_id").alias("pid"), F.col("movie_id").alias("pmovie"))
    replies = df.where("parent_comment_id IS NOT NULL").join(parents, F.col("parent_comment_id") == F.col("pid"))
    assert replies.where("pmovie <> movie_id OR pid >= comment_id").count() == 0
    assert replies.count() == df.where("parent_comment_id IS NOT NULL").count()
    first = df.groupBy("movie_id").agg(F.min("comment_id").alias("first"))
    could = df.join(first, "movie_id").where("comment_id > first").count()
    share = df.where("parent_comment_id IS NOT NULL").count() / could
    assert abs(share - 0.3) <= 0.02
    words = df.select(F.size(F.split("body", " ")).alias("w"))
    assert words.where("w < 6 OR w > 20").count() == 0


def test_ratings_distinct_and_uniform(spark):
    users = generate.users(spark, 300)
    movies = spark.range(1, 2001).select(F.col("id").alias("movie_id"))
    df = generate.ratings(users, movies, 100_000).cache()
    assert df.count() == 100_000
    assert df.select("user_id", "movie_id").distinct().count() == 100_000
    for r in df.groupBy("score").count().collect():
        assert 1 <= r.score <= 10 and abs(r["count"] / 100_000 - 0.1) <= 0.01


def test_watch_seconds_within_runtime(spark):
    users = generate.users(spark, 300)
    movies = spark.range(1, 501).select(F.col("id").alias("movie_id"),
                                        (F.col("id") % 150 + 1).cast("int").alias("runtime_min"))
    df = generate.watch_history(users, movies.union(spark.createDataFrame([(999, 0)], "movie_id long, runtime_min int")),
                                100_000)
    joined = df.join(movies, "movie_id")
    assert joined.count() == 100_000
    assert joined.where("seconds_watched < 0 OR seconds_watched > runtime_min * 60").count() == 0
    mean = joined.agg(F.avg(F.col("seconds_watched") / (F.col("runtime_min") * 60))).first()[0]
    assert abs(mean - 0.5) <= 0.01


def test_movie_attribute_shares(spark):
    movies = spark.range(1, 20_001).select(F.col("id").alias("movie_id"))
    df = movie_attributes(movies).cache()
    n = 20_000
    q = {r.quality: r["count"] / n for r in df.groupBy("quality").count().collect()}
    assert abs(q["SD"] - 0.2) <= 0.01 and abs(q["HD"] - 0.65) <= 0.01 and abs(q["4K"] - 0.15) <= 0.01
    assert abs(df.where("status = 'available'").count() / n - 0.9) <= 0.01
    days = df.select(F.datediff(F.lit(AS_OF), F.col("added_at")).alias("d"))
    assert days.where("d < 0 OR d > 730").count() == 0


@pytest.mark.parametrize("job", [jobs.gen_friendships, jobs.gen_comments, jobs.gen_ratings,
                                 jobs.gen_watch_history, jobs.gen_movie_attributes])
def test_jobs_read_the_folder(spark, small_dir, job):
    assert job(spark, small_dir).count() > 0


def test_dense_index_matches_numbering(spark):
    users = generate.users(spark, 40)
    movies = spark.range(1, 31).select(F.col("id").alias("movie_id"), F.lit(100).alias("runtime_min"))
    u_idx, m_idx = generate.dense_index(users, "user_id"), generate.dense_index(movies, "movie_id", "runtime_min")
    plain = generate.watch_history(users, movies, 500).orderBy("watch_id").collect()
    fast = generate.watch_history(users, movies, 500, user_index=u_idx, playable_index=m_idx).orderBy("watch_id").collect()
    assert plain == fast
    plain = generate.ratings(users, movies, 300).orderBy("user_id", "movie_id").collect()
    fast = generate.ratings(users, movies, 300, user_index=u_idx, movie_index=m_idx).orderBy("user_id", "movie_id").collect()
    assert plain == fast
