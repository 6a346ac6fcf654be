"""Viewing, rating and comment analytics.

The viewing log is the largest table and is skewed: one shared account and a
handful of popular movies hold a large share of its rows. The jobs therefore

* remove redelivered viewings with one shuffle on ``watch_id``, which is
  uniform, before anything is grouped by user or movie;
* reduce by user or movie with partial (map-side) aggregation, so a hot key
  costs one row per task rather than one overloaded reducer;
* join dimension tables only after that reduction, or leave the choice of
  broadcast versus sort-merge (with skew splitting) to adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinemetry.functions.numbers import round_half_up_ratio
from cinemetry.operators.changes import latest_per_key
from cinemetry.sources import Tables


def distinct_viewings(watch_history: DataFrame) -> DataFrame:
    """One row per watch_id; rows sharing a watch_id are identical copies."""
    return watch_history.dropDuplicates(["watch_id"])


def usable_seconds() -> F.Column:
    """seconds_watched when it is known and not negative, else null."""
    return F.when(F.col("seconds_watched") >= 0, F.col("seconds_watched"))


def activity_summary(users: DataFrame, watch_history: DataFrame, ratings: DataFrame,
                     comments: DataFrame) -> DataFrame:
    """Per user: distinct viewings, watched seconds, last viewing, ratings and comments."""
    views = (distinct_viewings(watch_history.select("watch_id", "user_id", "watched_at", "seconds_watched"))
             .groupBy("user_id")
             .agg(F.count(F.lit(1)).alias("watch_count"),
                  F.sum(usable_seconds()).alias("total_seconds"),
                  F.max("watched_at").alias("last_watched_at")))
    rates = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("rating_count"))
    notes = comments.groupBy("user_id").agg(F.count(F.lit(1)).alias("comment_count"))
    return (users.select("user_id")
            .join(views, "user_id", "left")
            .join(rates, "user_id", "left")
            .join(notes, "user_id", "left")
            .select("user_id",
                    F.coalesce("watch_count", F.lit(0)).alias("watch_count"),
                    F.coalesce("total_seconds", F.lit(0)).alias("total_seconds"),
                    "last_watched_at",
                    F.coalesce("rating_count", F.lit(0)).alias("rating_count"),
                    F.coalesce("comment_count", F.lit(0)).alias("comment_count")))


def watched_movies(watch_history: DataFrame) -> DataFrame:
    """(movie_id, user_id, n): distinct viewings of each movie by each user."""
    return (distinct_viewings(watch_history.select("watch_id", "movie_id", "user_id"))
            .groupBy("movie_id", "user_id").agg(F.count(F.lit(1)).alias("n")))


def user_genre_viewings(watched: DataFrame, movie_genres: DataFrame) -> DataFrame:
    """(genre_id, user_id, watch_count): distinct viewings of each user in each genre.

    Viewings come as (movie, user) counts, so the join with the genre links
    carries one row per pair instead of one per viewing.
    """
    links = movie_genres.select("movie_id", "genre_id").distinct()
    return (watched.join(links, "movie_id")
            .groupBy("genre_id", "user_id").agg(F.sum("n").alias("watch_count")))


def genre_counts(genres: DataFrame, movie_genres: DataFrame, watch_history: DataFrame) -> DataFrame:
    """Per genre: viewings and distinct viewers; zeros for unwatched genres."""
    per_genre = (user_genre_viewings(watched_movies(watch_history), movie_genres)
                 .groupBy("genre_id")
                 .agg(F.sum("watch_count").alias("watch_count"),
                      F.count(F.lit(1)).alias("viewer_count")))
    return (genres.select("genre_id", "name").join(per_genre, "genre_id", "left")
            .select("genre_id", "name",
                    F.coalesce("watch_count", F.lit(0)).cast("long").alias("watch_count"),
                    F.coalesce("viewer_count", F.lit(0)).alias("viewer_count")))


def favourite_genres(genres: DataFrame, movie_genres: DataFrame, watched: DataFrame) -> DataFrame:
    """Each viewer's most-watched known genre, ties by genre name (code-point order)."""
    named = user_genre_viewings(watched, movie_genres).join(
        genres.select("genre_id", "name"), "genre_id")
    best = named.groupBy("user_id").agg(
        F.min_by(F.struct("genre_id", "name", "watch_count"),
                 F.struct((-F.col("watch_count")).alias("k"), F.col("name"), F.col("genre_id"))).alias("b"))
    return best.select("user_id", "b.genre_id", "b.name", F.col("b.watch_count").cast("long").alias("watch_count"))


def monthly_counts(watch_history: DataFrame) -> DataFrame:
    """Per calendar month of watched_at: viewings, distinct viewers and watched seconds."""
    views = distinct_viewings(watch_history.select("watch_id", "user_id", "watched_at", "seconds_watched"))
    return (views.where(F.col("watched_at").isNotNull())
            .groupBy(F.date_trunc("month", "watched_at").cast("timestamp_ntz").alias("month"))
            .agg(F.count(F.lit(1)).alias("watch_count"),
                 F.countDistinct("user_id").alias("viewer_count"),
                 F.coalesce(F.sum(usable_seconds()), F.lit(0)).alias("total_seconds")))


def daily_viewers(watch_history: DataFrame) -> DataFrame:
    """Distinct viewers per calendar day of watched_at."""
    return (watch_history.where(F.col("watched_at").isNotNull())
            .groupBy(F.to_date("watched_at").alias("day"))
            .agg(F.countDistinct("user_id").alias("viewer_count")))


def completion_rates(movies: DataFrame, watch_history: DataFrame) -> DataFrame:
    """Per movie with a known running time: viewings, mean watched share and full views."""
    views = (distinct_viewings(watch_history.select("watch_id", "movie_id", "seconds_watched"))
             .where(F.col("seconds_watched") >= 0))
    per_movie = views.groupBy("movie_id", "seconds_watched").agg(F.count(F.lit(1)).alias("n"))
    lengths = movies.where(F.col("runtime_min") > 0).select(
        "movie_id", (F.col("runtime_min").cast("long") * 60).alias("length"))
    joined = per_movie.join(lengths, "movie_id")
    return (joined.groupBy("movie_id")
            .agg(F.sum("n").alias("viewings"),
                 (F.sum(F.col("seconds_watched") * F.col("n")) / (F.sum("n") * F.first("length")))
                 .alias("avg_completion"),
                 F.sum(F.when(F.col("seconds_watched") >= F.col("length"), F.col("n")).otherwise(0))
                 .alias("full_views"))
            .select("movie_id", F.col("viewings").cast("long"), "avg_completion",
                    F.col("full_views").cast("long")))


def most_watched(movies: DataFrame, watch_history: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` movies with most distinct viewings (unwatched count 0), ties by movie_id."""
    counts = (distinct_viewings(watch_history.select("watch_id", "movie_id"))
              .groupBy("movie_id").agg(F.count(F.lit(1)).alias("watch_count")))
    ranked = (movies.select("movie_id", "title").join(counts, "movie_id", "left")
              .select("movie_id", "title", F.coalesce("watch_count", F.lit(0)).alias("watch_count"))
              .orderBy(F.desc("watch_count"), "movie_id").limit(k))
    return ranked.select(
        F.row_number().over(Window.orderBy(F.desc("watch_count"), "movie_id")).cast("int").alias("rank"),
        "movie_id", "title", "watch_count")


def rating_histogram(ratings: DataFrame) -> DataFrame:
    return (ratings.where(F.col("score").isNotNull())
            .groupBy("movie_id", "score").agg(F.count(F.lit(1)).alias("rating_count")))


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """One rating per (user, movie): the latest, ties by the highest score.

    A max over (rated_at, score) is an ordinary aggregate, so re-ratings are
    combined map-side before the shuffle and the result does not depend on
    the order in which rows arrive.
    """
    return latest_per_key(ratings.where(F.col("score").isNotNull()), ["user_id", "movie_id"],
                          ["rated_at", "score"], ["score", "rated_at"])


def people_pages(people: DataFrame, movie_cast: DataFrame, movies: DataFrame, watch_history: DataFrame, ratings: DataFrame) -> DataFrame:
    """(person_id, full_name, roles, movie_count, watch_count, avg_score) of every person.

    Viewings and ratings are summed per movie before they meet the credits, so a busy
    movie is one row however many people worked on it.
    """
    credits = movie_cast.join(movies.select("movie_id").distinct(), "movie_id", "left_semi")
    roles = credits.groupBy("person_id").agg(F.array_join(F.sort_array(F.collect_set("cast_role")), ", ").alias("roles"))
    views = (watch_history.select("watch_id", "movie_id").dropDuplicates(["watch_id"])
             .groupBy("movie_id").agg(F.count(F.lit(1)).alias("views")))
    scores = ratings.groupBy("movie_id").agg(F.sum("score").alias("total"), F.count("score").alias("n"))
    sums = (credits.select("person_id", "movie_id").distinct().join(views, "movie_id", "left").join(scores, "movie_id", "left")
            .groupBy("person_id").agg(F.count(F.lit(1)).alias("movies"), F.sum("views").alias("views"),
                                      F.sum("total").alias("total"), F.sum("n").alias("n")))
    return people.select("person_id", "full_name").join(roles, "person_id", "left").join(sums, "person_id", "left").select(
        "person_id", "full_name", F.when(F.col("roles") != "", F.col("roles")).alias("roles"),
        F.coalesce("movies", F.lit(0)).alias("movie_count"), F.coalesce("views", F.lit(0)).alias("watch_count"),
        round_half_up_ratio(F.col("total"), F.col("n")).alias("avg_score"))


# Jobs over a folder of tables.

def user_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return activity_summary(t.users, t.watch_history, t.ratings, t.comments)


def genre_watch_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return genre_counts(t.genres, t.movie_genres, t.watch_history)


def favourite_genre_per_user(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return favourite_genres(t.genres, t.movie_genres, watched_movies(t.watch_history))


def monthly_watch_counts(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_counts(Tables(spark, folder).watch_history)


def daily_active_viewers(spark: SparkSession, folder: str) -> DataFrame:
    return daily_viewers(Tables(spark, folder).watch_history)


def movie_completion_rates(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return completion_rates(t.movies, t.watch_history)


def top_movies_by_watch(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return most_watched(t.movies, t.watch_history)


def movie_rating_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return rating_histogram(Tables(spark, folder).ratings)


def dedup_ratings_latest(spark: SparkSession, folder: str) -> DataFrame:
    return latest_ratings(Tables(spark, folder).ratings)


def person_overview(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return people_pages(t.people, t.movie_cast, t.movies, t.watch_history, t.ratings)


# SQL statements of the same results, used to cross-check the jobs.

_VIEWINGS = "(SELECT DISTINCT * FROM watch_history)"

ACTIVITY_SUMMARY_SQL = f"""
WITH v AS {_VIEWINGS}
SELECT u.user_id,
  (SELECT count(*) FROM v WHERE v.user_id = u.user_id) AS watch_count,
  (SELECT coalesce(sum(CASE WHEN seconds_watched >= 0 THEN seconds_watched END), 0)
     FROM v WHERE v.user_id = u.user_id) AS total_seconds,
  (SELECT max(watched_at) FROM v WHERE v.user_id = u.user_id) AS last_watched_at,
  (SELECT count(*) FROM ratings r WHERE r.user_id = u.user_id) AS rating_count,
  (SELECT count(*) FROM comments c WHERE c.user_id = u.user_id) AS comment_count
FROM users u
"""

GENRE_COUNTS_SQL = f"""
WITH v AS {_VIEWINGS},
l AS (SELECT DISTINCT movie_id, genre_id FROM movie_genres),
gv AS (SELECT l.genre_id, v.watch_id, v.user_id FROM v JOIN l ON l.movie_id = v.movie_id)
SELECT g.genre_id, g.name,
  (SELECT count(*) FROM gv WHERE gv.genre_id = g.genre_id) AS watch_count,
  (SELECT count(DISTINCT user_id) FROM gv WHERE gv.genre_id = g.genre_id) AS viewer_count
FROM genres g
"""

FAVOURITE_GENRES_SQL = f"""
WITH v AS {_VIEWINGS},
l AS (SELECT DISTINCT movie_id, genre_id FROM movie_genres),
ug AS (SELECT v.user_id, l.genre_id, count(*) AS watch_count
       FROM v JOIN l ON l.movie_id = v.movie_id GROUP BY v.user_id, l.genre_id),
named AS (SELECT ug.*, g.name,
                 row_number() OVER (PARTITION BY ug.user_id ORDER BY ug.watch_count DESC, g.name, g.genre_id) AS rn
          FROM ug JOIN genres g ON g.genre_id = ug.genre_id)
SELECT user_id, genre_id, name, watch_count FROM named WHERE rn = 1
"""

MONTHLY_COUNTS_SQL = f"""
SELECT CAST(date_trunc('month', watched_at) AS TIMESTAMP) AS month, count(*) AS watch_count,
       count(DISTINCT user_id) AS viewer_count,
       coalesce(sum(CASE WHEN seconds_watched >= 0 THEN seconds_watched END), 0) AS total_seconds
FROM {_VIEWINGS} v WHERE watched_at IS NOT NULL GROUP BY 1
"""

DAILY_VIEWERS_SQL = """
SELECT CAST(watched_at AS DATE) AS day, count(DISTINCT user_id) AS viewer_count
FROM watch_history WHERE watched_at IS NOT NULL GROUP BY 1
"""

COMPLETION_RATES_SQL = f"""
SELECT m.movie_id, count(*) AS viewings,
       sum(v.seconds_watched) / (count(*) * (m.runtime_min * 60)) AS avg_completion,
       count(*) FILTER (WHERE v.seconds_watched >= m.runtime_min * 60) AS full_views
FROM {_VIEWINGS} v JOIN movies m ON m.movie_id = v.movie_id
WHERE m.runtime_min > 0 AND v.seconds_watched >= 0
GROUP BY m.movie_id, m.runtime_min
"""

MOST_WATCHED_SQL = f"""
WITH c AS (SELECT m.movie_id, m.title,
                  (SELECT count(*) FROM {_VIEWINGS} v WHERE v.movie_id = m.movie_id) AS watch_count
           FROM movies m)
SELECT CAST(row_number() OVER (ORDER BY watch_count DESC, movie_id) AS INTEGER) AS rank,
       movie_id, title, watch_count
FROM c ORDER BY watch_count DESC, movie_id LIMIT 100
"""

RATING_HISTOGRAM_SQL = """
SELECT movie_id, score, count(*) AS rating_count FROM ratings WHERE score IS NOT NULL GROUP BY 1, 2
"""

LATEST_RATINGS_SQL = """
SELECT user_id, movie_id, score, rated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, score DESC) AS rn
  FROM ratings WHERE score IS NOT NULL) WHERE rn = 1
"""
