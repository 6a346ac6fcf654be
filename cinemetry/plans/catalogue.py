"""Catalogue lookups, joins, listings and simple counts.

Parameters that pick rows (a title, an imdb id) are resolved to literals first,
so the comparison is pushed into the Parquet scan as a filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinemetry.functions.credits import clean_people, mapped_credits
from cinemetry.sources import Tables

MOVIE_COLUMNS = ["movie_id", "imdb_id", "title", "release_year", "runtime_min", "quality",
                 "status", "added_at"]


def first_movie_value(movies: DataFrame, column: str, last: bool = False):
    """``column`` of the movie with the smallest (or largest) movie_id; one row reaches the driver."""
    pick = F.max_by if last else F.min_by
    return movies.agg(pick(column, "movie_id")).first()[0]


# Filters.

def archived_movies(movies: DataFrame) -> DataFrame:
    """Movies whose status is exactly 'archived' (case-sensitive)."""
    return movies.where(F.col("status") == "archived").select(*MOVIE_COLUMNS)


def movies_by_title_ci(movies: DataFrame, title_upper: str) -> DataFrame:
    """Movies whose upper-cased title equals ``title_upper``; white space is kept.

    Each letter stands for one upper-case letter; one without such a letter, like
    ß, stays as it is.
    """
    def upper_letter(c: Column) -> Column:
        return F.when(F.length(F.upper(c)) == 1, F.upper(c)).otherwise(c)

    by_letter = F.array_join(F.transform(F.split("title", ""), upper_letter), "")
    upper = F.when(F.length(F.upper("title")) == F.length("title"), F.upper("title")).otherwise(by_letter)
    return movies.where(F.col("title").isNotNull() & (upper == title_upper)).select("movie_id", "title")


def movies_title_contains(movies: DataFrame, text: str) -> DataFrame:
    """Movies whose title contains ``text`` (case-sensitive, untrimmed)."""
    return movies.where(F.col("title").contains(text)).select("movie_id", "title")


def replies(comments: DataFrame) -> DataFrame:
    """Comments that reply to another comment, dangling parents included."""
    return comments.where(F.col("parent_comment_id").isNotNull())


def available_movies(movies: DataFrame) -> DataFrame:
    """Movies that can be watched: status 'available' in any letter case."""
    return movies.where(F.upper("status") == "AVAILABLE").select(*MOVIE_COLUMNS)


def public_users(users: DataFrame) -> DataFrame:
    """Active users (is_active exactly 'Y') without email or password hash."""
    return (users.where(F.col("is_active") == "Y")
            .select("user_id", "username", "display_name", "created_at"))


# Joins.

def movie_genre_links_by_title(movies: DataFrame, movie_genres: DataFrame, title: str) -> DataFrame:
    picked = movies.where(F.col("title") == title).select("movie_id", "imdb_id", "title", "status")
    return (picked.join(movie_genres.select("movie_id", "genre_id"), "movie_id")
            .select("movie_id", "imdb_id", "title", "status", "genre_id"))


def credited_people(principals: DataFrame, names: DataFrame) -> DataFrame:
    """(tconst, nconst, cast_role, full_name, birth_year) for credits of known people.

    The name feed is cut to the credited people (a semi join) before it is
    de-duplicated, so a lookup of one movie never shuffles the whole feed.
    """
    credits = mapped_credits(principals)
    wanted = names.join(credits.select("nconst").distinct(), "nconst", "left_semi")
    return credits.join(clean_people(wanted), "nconst")


def movie_detail(movies: DataFrame, movie_genres: DataFrame, principals: DataFrame,
                 names: DataFrame, imdb_id: str) -> DataFrame:
    """One movie's row times its genre links times its credits."""
    movie = movies.where(F.col("imdb_id") == imdb_id).select("movie_id", "title", "imdb_id")
    credits = credited_people(principals.where(F.col("tconst") == imdb_id), names)
    return (movie.join(movie_genres.select("movie_id", "genre_id"), "movie_id")
            .join(credits, F.col("imdb_id") == F.col("tconst"))
            .select("movie_id", "title", "genre_id", "nconst", "cast_role", "full_name", "birth_year"))


def movie_genre_cast(movies: DataFrame, genres: DataFrame, movie_genres: DataFrame,
                     principals: DataFrame, names: DataFrame) -> DataFrame:
    """Every movie's known genres crossed with its credits.

    Genre links are resolved first (genres is tiny and is broadcast by the
    adaptive planner). The credit feed is cut to the catalogue's titles before
    anything else happens to it.
    """
    links = (movie_genres.select("movie_id", "genre_id")
             .join(genres.select("genre_id", F.col("name").alias("genre")), "genre_id")
             .join(movies.select("movie_id", "imdb_id", "title", "quality"), "movie_id"))
    own = principals.join(movies.select(F.col("imdb_id").alias("tconst")), "tconst", "left_semi")
    credits = credited_people(own, names)
    return (links.join(credits, F.col("imdb_id") == F.col("tconst"))
            .select("movie_id", "title", "quality", "genre", "nconst",
                    F.col("cast_role").alias("role"), F.col("full_name").alias("name")))


def movies_with_comments(movies: DataFrame, comments: DataFrame) -> DataFrame:
    """Every movie with each of its comments; movies without comments appear once."""
    return (movies.select("movie_id", "title", "status")
            .join(comments.select("movie_id", "comment_id", "user_id", "parent_comment_id",
                                  "body", "created_at"), "movie_id", "left")
            .select("movie_id", "title", "status", "comment_id", "user_id",
                    "parent_comment_id", "body", "created_at"))


def comments_with_movies(movies: DataFrame, comments: DataFrame) -> DataFrame:
    """The pairs of :func:`movies_with_comments`, written as a right join from comments."""
    c = comments.select(F.col("movie_id").alias("c_movie_id"), "comment_id", "user_id",
                        "parent_comment_id", "body", "created_at")
    m = movies.select("movie_id", "title", "status")
    return (c.join(m, c.c_movie_id == m.movie_id, "right")
            .select("comment_id", "user_id", "parent_comment_id", "body", "created_at",
                    "movie_id", "title", "status"))


# Ordering and limits.

def first_by_title(movies: DataFrame, k: int = 20) -> DataFrame:
    """The first ``k`` movies by title (code-point order), ties by movie_id.

    ``orderBy(..).limit(k)`` plans as a per-partition top-k and a merge of
    k rows per partition, never a full sort.
    """
    top = movies.select("movie_id", "title", "status").orderBy("title", "movie_id").limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy("title", "movie_id")))
    return ranked.select(F.col("rank").cast("int"), "movie_id", "title", "status")


def any_movies(movies: DataFrame, n: int = 10) -> DataFrame:
    return movies.select(*MOVIE_COLUMNS).limit(n)


# Counts.

def status_counts(movies: DataFrame) -> DataFrame:
    return movies.groupBy("status").agg(F.count(F.lit(1)).alias("movie_count"))


def user_watch_counts(users: DataFrame, watch_history: DataFrame) -> DataFrame:
    """Viewings of every user, zero included; every row counted.

    The counts are reduced per user before the join, so a user holding a large
    share of the log costs one partial-aggregate row per task, not a skewed join.
    """
    counts = watch_history.groupBy("user_id").agg(F.count(F.lit(1)).alias("watch_count"))
    return (users.select("user_id").join(counts, "user_id", "left")
            .select("user_id", F.coalesce("watch_count", F.lit(0)).alias("watch_count")))


# Jobs over a folder of tables.

def filter_archived_movies(spark: SparkSession, folder: str) -> DataFrame:
    return archived_movies(Tables(spark, folder).movies)


def find_movies_by_title_ci(spark: SparkSession, folder: str, title_upper: str = "NIGHT") -> DataFrame:
    return movies_by_title_ci(Tables(spark, folder).movies, title_upper)


def search_titles_contains(spark: SparkSession, folder: str, text: str = "River") -> DataFrame:
    return movies_title_contains(Tables(spark, folder).movies, text)


def list_replies(spark: SparkSession, folder: str) -> DataFrame:
    return replies(Tables(spark, folder).comments)


def view_available_movies(spark: SparkSession, folder: str) -> DataFrame:
    return available_movies(Tables(spark, folder).movies)


def view_public_users(spark: SparkSession, folder: str) -> DataFrame:
    return public_users(Tables(spark, folder).users)


def join_movie_genres_by_title(spark: SparkSession, folder: str, title: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    if title is None:
        title = first_movie_value(t.movies, "title")
    return movie_genre_links_by_title(t.movies, t.movie_genres, title)


def join_movie_detail(spark: SparkSession, folder: str, imdb_id: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    if imdb_id is None:
        imdb_id = first_movie_value(t.movies, "imdb_id")
    return movie_detail(t.movies, t.movie_genres, t.title_principals, t.name_basics, imdb_id)


def join_movie_genre_cast(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return movie_genre_cast(t.movies, t.genres, t.movie_genres, t.title_principals, t.name_basics)


def join_left_comments(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return movies_with_comments(t.movies, t.comments)


def join_right_comments(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return comments_with_movies(t.movies, t.comments)


def topk_by_title(spark: SparkSession, folder: str) -> DataFrame:
    return first_by_title(Tables(spark, folder).movies)


def limit_rows(spark: SparkSession, folder: str) -> DataFrame:
    return any_movies(Tables(spark, folder).movies)


def agg_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return status_counts(Tables(spark, folder).movies)


def agg_user_watch_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return user_watch_counts(t.users, t.watch_history)


# SQL statements of the same results, used to cross-check the jobs.

ARCHIVED_MOVIES_SQL = "SELECT * FROM movies WHERE status = 'archived'"

MOVIES_BY_TITLE_CI_SQL = "SELECT movie_id, title FROM movies WHERE upper(title) = 'NIGHT'"

MOVIES_TITLE_CONTAINS_SQL = "SELECT movie_id, title FROM movies WHERE contains(title, 'River')"

REPLIES_SQL = "SELECT * FROM comments WHERE parent_comment_id IS NOT NULL"

AVAILABLE_MOVIES_SQL = "SELECT * FROM movies WHERE upper(status) = 'AVAILABLE'"

PUBLIC_USERS_SQL = """
SELECT user_id, username, display_name, created_at FROM users WHERE is_active = 'Y'
"""

MOVIE_GENRES_BY_TITLE_SQL = """
SELECT m.movie_id, m.imdb_id, m.title, m.status, mg.genre_id
FROM movies m JOIN movie_genres mg ON mg.movie_id = m.movie_id
WHERE m.title = (SELECT title FROM movies ORDER BY movie_id LIMIT 1)
"""

CREDITS_SQL = """
WITH credits AS (
  SELECT DISTINCT tconst, nconst,
         CASE category WHEN 'actor' THEN 'actor' WHEN 'actress' THEN 'actor' WHEN 'self' THEN 'actor'
                       WHEN 'director' THEN 'director' WHEN 'writer' THEN 'writer' END AS cast_role
  FROM title_principals
), people AS (
  SELECT nconst, any_value(primaryName) AS primaryName, any_value(birthYear) AS birthYear
  FROM name_basics GROUP BY nconst
), parsed AS (
  SELECT nconst, substring(primaryName, 1, 120) AS full_name,
         CASE WHEN regexp_matches(birthYear, '^\\s*[+-]?[0-9]+\\s*$')
              THEN TRY_CAST(trim(birthYear, ' \t\n\r\x0B\x0C') AS BIGINT) END AS y
  FROM people
)
SELECT c.tconst, c.nconst, c.cast_role, p.full_name,
       CAST(CASE WHEN p.y BETWEEN 1850 AND 2027 THEN p.y END AS INTEGER) AS birth_year
FROM credits c JOIN parsed p ON p.nconst = c.nconst
WHERE c.cast_role IS NOT NULL
"""

MOVIE_DETAIL_SQL = f"""
WITH cp AS ({CREDITS_SQL}),
m AS (SELECT * FROM movies WHERE imdb_id = (SELECT imdb_id FROM movies ORDER BY movie_id LIMIT 1))
SELECT m.movie_id, m.title, mg.genre_id, cp.nconst, cp.cast_role, cp.full_name, cp.birth_year
FROM m JOIN movie_genres mg ON mg.movie_id = m.movie_id JOIN cp ON cp.tconst = m.imdb_id
"""

MOVIE_GENRE_CAST_SQL = f"""
WITH cp AS ({CREDITS_SQL})
SELECT m.movie_id, m.title, m.quality, g.name AS genre, cp.nconst, cp.cast_role AS role,
       cp.full_name AS name
FROM movies m JOIN movie_genres mg ON mg.movie_id = m.movie_id
JOIN genres g ON g.genre_id = mg.genre_id
JOIN cp ON cp.tconst = m.imdb_id
"""

LEFT_COMMENTS_SQL = """
SELECT m.movie_id, m.title, m.status, c.comment_id, c.user_id, c.parent_comment_id, c.body, c.created_at
FROM movies m LEFT JOIN comments c ON c.movie_id = m.movie_id
"""

RIGHT_COMMENTS_SQL = """
SELECT c.comment_id, c.user_id, c.parent_comment_id, c.body, c.created_at, m.movie_id, m.title, m.status
FROM comments c RIGHT JOIN movies m ON c.movie_id = m.movie_id
"""

FIRST_BY_TITLE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY title, movie_id) AS INTEGER) AS rank, movie_id, title, status
FROM movies ORDER BY title, movie_id LIMIT 20
"""

STATUS_COUNTS_SQL = "SELECT status, count(*) AS movie_count FROM movies GROUP BY status"
