"""Learning from ratings and viewings: score prediction and personal suggestions.

Both models are sums and counts over the rating table, so they train with
ordinary partial aggregates; nothing is collected beyond one scalar (the
global mean) and no user-by-movie product is ever formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinemetry.functions.draws import uniform
from cinemetry.operators.ids import number_rows
from cinemetry.plans.engagement import distinct_viewings, favourite_genres, latest_ratings, watched_movies
from cinemetry.session import shared_dir, work_dir
from cinemetry.sources import Tables

HOLDOUT_SHARE = 0.2
# Shrinkage of the movie and user offsets towards zero, in pseudo-ratings.
MOVIE_SHRINK = 25.0
USER_SHRINK = 25.0
TOP_K = 10
# Ranks of each genre that are sent to every task: at most this many rows a genre.
COMMON_RANKS = 1000


def split_holdout(ratings: DataFrame, seed: int, share: float = HOLDOUT_SHARE) -> tuple[DataFrame, DataFrame]:
    """(train, held out): a repeatable ``share`` of the (user, movie) pairs is held out."""
    draw = uniform(seed, "holdout", "user_id", "movie_id")
    return ratings.where(draw >= share), ratings.where(draw < share)


def fit_offsets(train: DataFrame, movie_shrink: float = MOVIE_SHRINK, user_shrink: float = USER_SHRINK
                ) -> tuple[float, DataFrame, DataFrame]:
    """Global mean plus shrunk movie and user offsets (a baseline preference model).

    A movie's offset is its mean deviation from the global mean, pulled towards
    zero by ``movie_shrink`` pseudo-ratings; a user's offset is the same over the
    residuals after the movie offset. Few ratings therefore move a prediction
    little, which keeps the model no worse than the mean on noisy data.
    """
    mu = train.agg(F.avg("score")).first()[0] or 0.0
    movie = (train.groupBy("movie_id")
             .agg((F.sum(F.col("score") - mu) / (F.count(F.lit(1)) + movie_shrink)).alias("b_movie")))
    resid = train.join(movie, "movie_id").select("user_id", (F.col("score") - mu - F.col("b_movie")).alias("r"))
    user = resid.groupBy("user_id").agg((F.sum("r") / (F.count(F.lit(1)) + user_shrink)).alias("b_user"))
    return mu, movie, user


def predict(pairs: DataFrame, mu: float, movie: DataFrame, user: DataFrame) -> DataFrame:
    """(user_id, movie_id, predicted), clipped to the score range 1..10."""
    raw = (F.lit(mu) + F.coalesce(F.col("b_movie"), F.lit(0.0)) + F.coalesce(F.col("b_user"), F.lit(0.0)))
    return (pairs.select("user_id", "movie_id").join(movie, "movie_id", "left").join(user, "user_id", "left")
            .select("user_id", "movie_id", F.least(F.lit(10.0), F.greatest(F.lit(1.0), raw)).alias("predicted")))


def held_out_predictions(ratings: DataFrame, seed: int = 42) -> DataFrame:
    latest = latest_ratings(ratings)
    train, test = split_holdout(latest, seed)
    mu, movie, user = fit_offsets(train)
    return predict(test, mu, movie, user)


def movie_appeal(movies: DataFrame, ratings: DataFrame, watched: DataFrame, shrink: float = MOVIE_SHRINK) -> DataFrame:
    """(movie_id, appeal): viewings plus one, times the mean score shrunk towards the global mean."""
    mu = ratings.agg(F.avg("score")).first()[0] or 1.0
    scores = ratings.groupBy("movie_id").agg(F.sum("score").alias("total"), F.count("score").alias("n"))
    views = watched.groupBy("movie_id").agg(F.sum("n").alias("views"))
    return (movies.select("movie_id").distinct().join(scores, "movie_id", "left").join(views, "movie_id", "left")
            .fillna(0, ["total", "n", "views"])
            .select("movie_id", ((F.col("views") + 1) * (F.col("total") + shrink * mu) / (F.col("n") + shrink)).alias("appeal")))


def suggestions(movies: DataFrame, genres: DataFrame, movie_genres: DataFrame, ratings: DataFrame,
                watched: DataFrame, users: DataFrame, k: int = TOP_K) -> DataFrame:
    """(user_id, rank, movie_id, appeal): k movies that the user has neither watched nor
    rated, taken in turn from the most appealing of all movies and of the user's
    favourite genre. ``watched`` holds the viewings of each movie by each user as counts ``n``.

    Each pool (all movies, and every genre) is ranked once. A user needs at most k
    plus the number of the pool's movies already seen, so exactly those ranks are
    generated per user and joined on (genre, rank): the work grows with the users'
    own activity, never with users times movies.
    """
    latest = latest_ratings(ratings)
    appeal = movie_appeal(movies, latest, watched)
    everything = F.lit(0).cast("long").alias("genre_id")
    links = movie_genres.select("movie_id", "genre_id").distinct().join(genres.select("genre_id").distinct(), "genre_id")
    pools = (links.join(appeal, "movie_id").select("genre_id", "movie_id", "appeal")
             .unionByName(appeal.select(everything, "movie_id", "appeal")))
    # Ranks within each pool come from one distributed numbering minus the pool's
    # first number, so no pool (the whole catalogue among them) is sorted in one task.
    numbered = number_rows(pools, [F.asc("genre_id"), F.desc("appeal"), F.asc("movie_id")], "_pos")
    starts = numbered.groupBy("genre_id").agg(F.min("_pos").alias("_start"))
    ranked = (numbered.join(F.broadcast(starts), "genre_id")
              .select("genre_id", "movie_id", "appeal", (F.col("_pos") - F.col("_start") + 1).alias("rank")))

    people = users.select("user_id").distinct()
    favourite = favourite_genres(genres, movie_genres, watched).select("user_id", "genre_id")
    wanted = people.select("user_id", everything).unionByName(favourite.join(people, "user_id", "left_semi"))
    seen = (watched.select("user_id", "movie_id").unionByName(latest.select("user_id", "movie_id"))
            .distinct())
    n_seen = (seen.join(wanted, "user_id").join(numbered.select("genre_id", "movie_id"), ["genre_id", "movie_id"])
              .groupBy("user_id", "genre_id").agg(F.count(F.lit(1)).alias("n_seen")))
    needs = (wanted.join(n_seen, ["user_id", "genre_id"], "left").fillna(0, ["n_seen"])
             .select("user_id", "genre_id", F.explode(F.sequence(F.lit(1), F.col("n_seen") + k)).alias("rank")))
    # Everyone asks for the first ranks, so these few rows go to every task. Only users
    # who have seen very much ask for later ones, which are spread over many keys.
    first = F.col("rank") <= COMMON_RANKS
    candidates = (needs.where(first).join(F.broadcast(ranked.where(first)), ["genre_id", "rank"])
                  .unionByName(needs.where(~first).join(ranked.where(~first), ["genre_id", "rank"]))
                  .join(seen, ["user_id", "movie_id"], "left_anti"))
    in_pool = Window.partitionBy("user_id", "genre_id").orderBy("rank")
    best = (candidates.withColumn("place", F.row_number().over(in_pool)).where(F.col("place") <= k)
            .groupBy("user_id", "movie_id", "appeal").agg(F.min(F.struct("place", "genre_id")).alias("turn")))
    return (best.withColumn("rank", F.row_number().over(Window.partitionBy("user_id").orderBy("turn")))
            .where(F.col("rank") <= k).select("user_id", "rank", "movie_id", "appeal"))


def last_discoveries(watched: DataFrame) -> DataFrame:
    """(user_id, movie_id): the movie that each user with two movies or more was last to watch for the ``first`` time."""
    return (watched.groupBy("user_id").agg(F.max_by("movie_id", "first").alias("movie_id"), F.count(F.lit(1)).alias("movies"))
            .where("movies > 1").select("user_id", "movie_id"))


def unseen_ranks(movies: DataFrame, watched: DataFrame, held_out: DataFrame) -> DataFrame:
    """(user_id, popular_rank): the place of each held-out movie among the most watched movies that the user has not seen.

    All movies are ranked once; a user's place is that rank less the number of
    movies above it that the user has watched.
    """
    totals = watched.groupBy("movie_id").agg(F.sum("n").alias("total"))
    ranked = number_rows(movies.select("movie_id").distinct().join(totals, "movie_id", "left").fillna(0, ["total"]),
                         [F.desc("total"), F.asc("movie_id")], "place").select("movie_id", "place")
    own = held_out.join(ranked, "movie_id").select("user_id", F.col("place").alias("own_place"))
    above = (watched.join(ranked, "movie_id").join(own, "user_id").where(F.col("place") < F.col("own_place"))
             .groupBy("user_id").agg(F.count(F.lit(1)).alias("n_above")))
    return own.join(above, "user_id", "left").select(
        "user_id", (F.col("own_place") - F.coalesce("n_above", F.lit(0))).alias("popular_rank"))


def held_out_hits(movies: DataFrame, genres: DataFrame, movie_genres: DataFrame, ratings: DataFrame,
                  watch_history: DataFrame, users: DataFrame, k: int = TOP_K) -> DataFrame:
    """(user_id, movie_id, hit_rank, popular_rank): where the movie that each user discovered last
    stands among suggestions made without it, null if absent, and among the most watched unseen movies."""
    shared_dir(movies.sparkSession)
    pair = ["user_id", "movie_id"]
    # Every later step needs only these counts, so repeated viewings are removed once. Plain
    # minima of single columns stay in hash tables, where a minimum of structs would need sorting.
    moments = (distinct_viewings(watch_history.select("watch_id", *pair, "watched_at")).repartition(*pair)
               .groupBy(*pair, "watched_at").agg(F.count(F.lit(1)).alias("n"), F.min("watch_id").alias("watch_id")))
    watched = (moments.groupBy(*pair)
               .agg(F.sum("n").alias("n"), F.sum(F.when(F.col("watched_at").isNotNull(), F.col("n"))).alias("timed"),
                    F.min("watched_at").alias("first_at"), F.min_by("watch_id", "watched_at").alias("first_id"))
               .checkpoint(eager=True))

    def known(rows: DataFrame) -> DataFrame:
        return (rows.where("timed > 0").join(users.select("user_id"), "user_id", "left_semi")
                .join(movies.select("movie_id"), "movie_id", "left_semi"))

    held_out = last_discoveries(known(watched).withColumn("first", F.struct("first_at", "first_id"))).checkpoint(eager=True)
    rest = watched.drop("first_at", "first_id").join(held_out, pair, "left_anti").checkpoint(eager=True)
    suggested = suggestions(movies, genres, movie_genres, ratings.join(held_out, pair, "left_anti"), rest, users, k)
    return (held_out.join(suggested.select(*pair, F.col("rank").alias("hit_rank")), pair, "left")
            .join(unseen_ranks(movies, known(rest).select(*pair, F.col("timed").alias("n")), held_out), "user_id")
            .select("user_id", "movie_id", "hit_rank", "popular_rank"))


def hit_rates(hits: DataFrame, k: int = TOP_K) -> DataFrame:
    """(users, hit_rate, popular_hit_rate): shares of users whose held-out movie was suggested, or is among the k most watched unseen ones."""
    return hits.agg(F.count(F.lit(1)).alias("users"), F.avg(F.col("hit_rank").isNotNull().cast("int")).alias("hit_rate"),
                    F.avg((F.col("popular_rank") <= k).cast("int")).alias("popular_hit_rate"))


# Jobs over a folder of tables.

def predict_ratings(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    return held_out_predictions(Tables(spark, folder).ratings, seed)


def recommend_movies(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    shared_dir(spark)
    watched = watched_movies(t.watch_history).checkpoint(eager=True)
    return suggestions(t.movies, t.genres, t.movie_genres, t.ratings, watched, t.users)


def recommend_movies_quality(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Judge the suggestions on each user's last discovery; the hit rates lie under ``<target>/rates``."""
    t = Tables(spark, folder)
    root = (target or work_dir(spark, "suggestion-quality")).rstrip("/")
    held_out_hits(t.movies, t.genres, t.movie_genres, t.ratings, t.watch_history, t.users).write.parquet(f"{root}/hits")
    hits = spark.read.parquet(f"{root}/hits")
    hit_rates(hits).coalesce(1).write.parquet(f"{root}/rates")
    return hits
