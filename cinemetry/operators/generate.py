"""Repeatable activity generators for a catalogue.

Every generated row starts from ``spark.range`` and draws its values from
hashes of (seed, purpose, row id) (see :mod:`cinemetry.functions.draws`), so
the output depends on the seed only, never on partitioning, and any size is
produced in parallel. Users and movies are addressed by a dense index
(0..n-1) issued with :func:`number_rows`, and a draw picks an index.
"""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinemetry.functions.draws import seconds_before, uniform, uniform_int, weighted_choice
from cinemetry.operators.ids import number_rows

DAY = 86_400
TWO_YEARS = 730 * DAY
THREE_YEARS = 3 * 365 * DAY

FRIEND_STATUS = [("pending", 0.2), ("accepted", 0.7), ("blocked", 0.1)]
ACTIVE_SHARE = 0.95
REPLY_SHARE = 0.3
WORDS_MIN, WORDS_MAX = 6, 20
PASSWORD_PLACEHOLDER = "not-a-real-hash"

# Word pools for made-up names and comment text.
FIRST_NAMES = ["Ada", "Bram", "Chloe", "Daan", "Elif", "Femke", "Goran", "Hana", "Ivo", "Jade",
               "Kofi", "Lotte", "Mila", "Noah", "Omar", "Pia", "Quinn", "Rosa", "Sem", "Tess"]
LAST_NAMES = ["Adams", "Bakker", "Claes", "Dumont", "Evers", "Fischer", "Goossens", "Hermans",
              "Jansen", "Kaya", "Lambert", "Maes", "Novak", "Peeters", "Rossi", "Smit", "Visser", "Wouters"]
SENTENCE_WORDS = ["story", "scene", "actor", "plot", "music", "ending", "camera", "light", "voice",
                  "moment", "pace", "twist", "drama", "laugh", "tears", "hero", "villain", "city",
                  "night", "river", "dream", "road", "house", "friend", "family", "war", "love",
                  "time", "world", "color", "sound", "silence", "memory", "journey", "secret",
                  "great", "slow", "quiet", "bright", "dark", "strange", "simple", "bold", "warm",
                  "watch", "again", "really", "never", "always", "quite"]


def _at(as_of: dt.datetime) -> F.Column:
    return F.lit(as_of).cast("timestamp_ntz")


def _pick(pool: list[str], u: F.Column) -> F.Column:
    return F.element_at(F.array(*[F.lit(w) for w in pool]), (F.floor(u * len(pool)) + 1).cast("int"))


def indexed(df: DataFrame, key: str) -> DataFrame:
    """(idx, key) with idx = 0..n-1 over the distinct non-null keys, in key order."""
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    return number_rows(keys, [key], "idx", start=0).select("idx", key)


def dense_index(df: DataFrame, key: str, *extra: str) -> DataFrame:
    """(idx, key, ...) for a table whose keys are already 1..n, as a fresh load issues them."""
    return df.select((F.col(key) - 1).alias("idx"), key, *extra)


def users(spark: SparkSession, n: int = 300, seed: int = 42, as_of: dt.datetime = dt.datetime(2027, 1, 1)
          ) -> DataFrame:
    """n users with unique usernames and emails, 95% active, created in the 3 years before as_of."""
    base = spark.range(1, n + 1).withColumnRenamed("id", "user_id")
    first = _pick(FIRST_NAMES, uniform(seed, "first", "user_id"))
    last = _pick(LAST_NAMES, uniform(seed, "last", "user_id"))
    # The id suffix keeps usernames and emails unique.
    username = F.concat(F.lower(first), F.lit("."), F.lower(last), F.col("user_id").cast("string"))
    return base.select(
        "user_id", username.alias("username"),
        F.concat(username, F.lit("@example.org")).alias("email"),
        F.lit(PASSWORD_PLACEHOLDER).alias("password_hash"),
        F.concat(first, F.lit(" "), last).alias("display_name"),
        F.when(uniform(seed, "active", "user_id") < ACTIVE_SHARE, F.lit("Y")).otherwise(F.lit("N")).alias("is_active"),
        seconds_before(_at(as_of), uniform(seed, "created", "user_id"), THREE_YEARS).alias("created_at"))


def _pair_of(k: F.Column, u_count: int) -> tuple[F.Column, F.Column]:
    """The k-th ordered pair (a, b), a != b, of indexes 0..u_count-1."""
    a = (k / (u_count - 1)).cast("long")
    r = k - a * (u_count - 1)
    return a, F.when(r >= a, r + 1).otherwise(r)


def friendships(user_rows: DataFrame, n: int = 1000, seed: int = 42,
                as_of: dt.datetime = dt.datetime(2027, 1, 1), user_index: DataFrame | None = None) -> DataFrame:
    """min(n, U*(U-1)) distinct ordered pairs of different users.

    Pairs are taken in one repeatable order of all pairs: the i-th pair has the
    number (start + i * step) modulo their count, step and count having no common
    divisor. The work is proportional to n, and for one seed a smaller n always
    gives a subset of a larger one.
    """
    spark = user_rows.sparkSession
    idx = user_index if user_index is not None else indexed(user_rows, "user_id")
    u_count = idx.count()
    pairs_total = u_count * (u_count - 1)
    n = min(n, pairs_total)
    if n <= 0:
        return spark.createDataFrame([], "user_id long, friend_id long, status string, requested_at timestamp_ntz")
    rng = random.Random(seed)
    start, step = rng.randrange(pairs_total), rng.randrange(1, pairs_total + 1)
    while math.gcd(step, pairs_total) > 1:
        step = rng.randrange(1, pairs_total + 1)
    wide = "decimal(19,0)"      # products of two pair numbers exceed 64 bits for many users
    k = ((F.col("id").cast(wide) * F.lit(step).cast(wide) + F.lit(start).cast(wide)) % F.lit(pairs_total).cast(wide)).cast("long")
    chosen = spark.range(n).select(k.alias("k"))
    a, b = _pair_of(F.col("k"), u_count)
    chosen = chosen.select("k", a.alias("a"), b.alias("b"))
    ua = idx.select(F.col("idx").alias("a"), F.col("user_id"))
    ub = idx.select(F.col("idx").alias("b"), F.col("user_id").alias("friend_id"))
    return (chosen.join(ua, "a").join(ub, "b")
            .select("user_id", "friend_id",
                    weighted_choice(uniform(seed, "status", "k"), FRIEND_STATUS).alias("status"),
                    seconds_before(_at(as_of), uniform(seed, "requested", "k"), TWO_YEARS).alias("requested_at")))


def sentence(seed: int, key: str) -> F.Column:
    """A capitalised sentence of 6 to 20 words drawn per row."""
    count = uniform_int(uniform(seed, "words", key), WORDS_MIN, WORDS_MAX).cast("int")
    pool = F.array(*[F.lit(w) for w in SENTENCE_WORDS])
    words = F.transform(F.sequence(F.lit(1), count), lambda i: F.element_at(
        pool, (F.floor(uniform(seed, "word", F.col(key), i) * len(SENTENCE_WORDS)) + 1).cast("int")))
    text = F.array_join(words, " ")
    return F.concat(F.upper(F.substring(text, 1, 1)), F.substring(text, 2, 2000), F.lit("."))


def comments(user_rows: DataFrame, movie_rows: DataFrame, n: int = 5000, seed: int = 42,
             as_of: dt.datetime = dt.datetime(2027, 1, 1), user_index: DataFrame | None = None,
             movie_index: DataFrame | None = None) -> DataFrame:
    """n comments; a comment on a movie that already has one is a reply with probability 0.3.

    A reply's parent is drawn uniformly among the earlier comments of the same
    movie: comments are numbered per movie with a window partitioned by movie,
    and the parent is found by an equi-join on (movie, position).
    """
    spark = user_rows.sparkSession
    u_idx = user_index if user_index is not None else indexed(user_rows, "user_id")
    m_idx = (movie_index if movie_index is not None else indexed(movie_rows, "movie_id")).select("idx", "movie_id")
    u_count, m_count = u_idx.count(), m_idx.count()
    base = spark.range(1, n + 1).select(
        F.col("id").alias("comment_id"),
        F.floor(uniform(seed, "movie", "id") * m_count).cast("long").alias("m"),
        F.floor(uniform(seed, "user", "id") * u_count).cast("long").alias("u"))
    placed = (base.join(m_idx.withColumnRenamed("idx", "m"), "m")
              .join(u_idx.withColumnRenamed("idx", "u"), "u")
              .withColumn("pos", F.row_number().over(Window.partitionBy("movie_id").orderBy("comment_id"))))
    reply = (F.col("pos") > 1) & (uniform(seed, "reply", "comment_id") < REPLY_SHARE)
    wanted = placed.withColumn(
        "parent_pos", F.when(reply, uniform_int(uniform(seed, "parent", "comment_id"), 1, F.col("pos") - 1)))
    parents = placed.select("movie_id", F.col("pos").alias("parent_pos"),
                            F.col("comment_id").alias("parent_comment_id"))
    return (wanted.join(parents, ["movie_id", "parent_pos"], "left")
            .select("comment_id", "movie_id", "user_id", "parent_comment_id",
                    sentence(seed, "comment_id").alias("body"),
                    seconds_before(_at(as_of), uniform(seed, "created", "comment_id"), TWO_YEARS)
                    .alias("created_at")))


def ratings(user_rows: DataFrame, movie_rows: DataFrame, n: int = 100_000, seed: int = 42,
            as_of: dt.datetime = dt.datetime(2027, 1, 1), user_index: DataFrame | None = None,
            movie_index: DataFrame | None = None) -> DataFrame:
    """Up to n distinct (user, movie) pairs: the first distinct pairs of 5n uniform draws."""
    spark = user_rows.sparkSession
    u_idx = user_index if user_index is not None else indexed(user_rows, "user_id")
    m_idx = (movie_index if movie_index is not None else indexed(movie_rows, "movie_id")).select("idx", "movie_id")
    u_count, m_count = u_idx.count(), m_idx.count()
    if u_count == 0 or m_count == 0:
        return spark.createDataFrame([], "user_id long, movie_id long, score int, rated_at timestamp_ntz")
    draws = (spark.range(5 * n).select(
        F.col("id").alias("draw"),
        F.floor(uniform(seed, "user", "id") * u_count).cast("long").alias("u"),
        F.floor(uniform(seed, "movie", "id") * m_count).cast("long").alias("m"))
        .groupBy("u", "m").agg(F.min("draw").alias("draw")))
    kept = number_rows(draws, ["draw"], "rank").where(F.col("rank") <= n)
    return (kept.join(u_idx.withColumnRenamed("idx", "u"), "u").join(m_idx.withColumnRenamed("idx", "m"), "m")
            .select("user_id", "movie_id",
                    uniform_int(uniform(seed, "score", "draw"), 1, 10).cast("int").alias("score"),
                    seconds_before(_at(as_of), uniform(seed, "rated", "draw"), TWO_YEARS).alias("rated_at")))


def watch_history(user_rows: DataFrame, movie_rows: DataFrame, n: int = 200_000, seed: int = 42,
                  as_of: dt.datetime = dt.datetime(2027, 1, 1), user_index: DataFrame | None = None,
                  playable_index: DataFrame | None = None) -> DataFrame:
    """n viewings; watched seconds uniform in 0..runtime*60, so never longer than the movie.

    ``playable_index`` may give (idx, movie_id, runtime_min) over the movies with a
    positive running time, numbered 0..n-1.
    """
    spark = user_rows.sparkSession
    u_idx = user_index if user_index is not None else indexed(user_rows, "user_id")
    if playable_index is not None:
        m_idx = playable_index
    else:
        playable = movie_rows.where(F.col("runtime_min") > 0).select("movie_id", "runtime_min")
        m_idx = number_rows(playable, ["movie_id", "runtime_min"], "idx", start=0)
    u_count, m_count = u_idx.count(), m_idx.count()
    base = spark.range(1, n + 1).select(
        F.col("id").alias("watch_id"),
        F.floor(uniform(seed, "user", "id") * u_count).cast("long").alias("u"),
        F.floor(uniform(seed, "movie", "id") * m_count).cast("long").alias("m"))
    return (base.join(u_idx.withColumnRenamed("idx", "u"), "u").join(m_idx.withColumnRenamed("idx", "m"), "m")
            .select("watch_id", "user_id", "movie_id",
                    seconds_before(_at(as_of), uniform(seed, "watched", "watch_id"), TWO_YEARS).alias("watched_at"),
                    uniform_int(uniform(seed, "seconds", "watch_id"), 0, F.col("runtime_min") * 60)
                    .alias("seconds_watched")))
