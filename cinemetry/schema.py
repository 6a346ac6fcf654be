"""Declared shape of the ten catalogue tables, with their rules kept as data.

Every integrity job, the schema conformer and the exporters read these
declarations, so a rule is stated once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

TS = T.TimestampNTZType()


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    required: bool = False
    max_chars: int | None = None      # text limit in characters
    max_digits: int | None = None     # integer limit in decimal digits
    default: str | None = None        # SQL expression filled in when the column is omitted
    comment: str | None = None


@dataclass(frozen=True)
class Table:
    name: str
    columns: tuple[Column, ...]
    primary_key: tuple[str, ...]
    comment: str
    # Short name used in rule names (pk_moviegenres, fk_watch_movie, ...).
    rule_stem: str = ""
    unique_keys: dict[str, tuple[str, ...]] = field(default_factory=dict)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        return next(c for c in self.columns if c.name == name)

    @property
    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def stem(self) -> str:
        return self.rule_stem or self.name

    @property
    def primary_key_rule(self) -> str:
        return "pk_" + (self.rule_stem if self.rule_stem in ("moviegenres", "moviecast") else self.name)


NOW = "localtimestamp()"

GENRES = Table(
    "genres",
    (
        Column("genre_id", T.LongType(), True, comment="Surrogate key of the genre"),
        Column("name", T.StringType(), True, max_chars=40, comment="Genre name as delivered by the feed"),
    ),
    ("genre_id",),
    "Film genres, numbered by name",
    unique_keys={"uq_genres_name": ("name",)},
)

PEOPLE = Table(
    "people",
    (
        Column("person_id", T.LongType(), True, comment="Surrogate key of the person"),
        Column("imdb_id", T.StringType(), max_chars=12, comment="Person code of the title feeds (nconst)"),
        Column("full_name", T.StringType(), True, max_chars=120),
        Column("birth_year", T.IntegerType(), max_digits=4, comment="Year of birth, 1850 to 2027, or unknown"),
    ),
    ("person_id",),
    "Actors, directors and writers credited on catalogue movies",
    unique_keys={"uq_people_imdb": ("imdb_id",)},
)

USERS = Table(
    "users",
    (
        Column("user_id", T.LongType(), True),
        Column("username", T.StringType(), True, max_chars=30, comment="Public login name"),
        Column("email", T.StringType(), True, max_chars=120),
        Column("password_hash", T.StringType(), True, max_chars=120, comment="Hash of the password, never the password"),
        Column("display_name", T.StringType(), max_chars=60),
        Column("is_active", T.StringType(), max_chars=1, default="'Y'", comment="Y for an active account, N otherwise"),
        Column("created_at", TS, True, default=NOW),
    ),
    ("user_id",),
    "Viewers who watch, rate and comment",
    unique_keys={"uq_users_username": ("username",), "uq_users_email": ("email",)},
)

MOVIES = Table(
    "movies",
    (
        Column("movie_id", T.LongType(), True, comment="Surrogate key, numbered by popularity"),
        Column("imdb_id", T.StringType(), True, max_chars=12, comment="Title code of the feeds (tconst)"),
        Column("title", T.StringType(), True, max_chars=300),
        Column("release_year", T.IntegerType(), max_digits=4),
        Column("runtime_min", T.IntegerType(), max_digits=4, comment="Running time in minutes"),
        Column("quality", T.StringType(), max_chars=4, default="'HD'", comment="SD, HD or 4K"),
        Column("status", T.StringType(), max_chars=10, default="'available'", comment="available or archived"),
        Column("added_at", TS, True, default=NOW, comment="When the movie entered the catalogue"),
    ),
    ("movie_id",),
    "Movies of the catalogue",
    unique_keys={"uq_movies_imdb": ("imdb_id",)},
)

FRIENDSHIPS = Table(
    "friendships",
    (
        Column("user_id", T.LongType(), True, comment="User who sent the request"),
        Column("friend_id", T.LongType(), True, comment="User who received the request"),
        Column("status", T.StringType(), max_chars=10, default="'pending'", comment="pending, accepted or blocked"),
        Column("requested_at", TS, True, default=NOW),
    ),
    ("user_id", "friend_id"),
    "Directed friend requests between users",
)

MOVIE_GENRES = Table(
    "movie_genres",
    (
        Column("movie_id", T.LongType(), True),
        Column("genre_id", T.LongType(), True),
    ),
    ("movie_id", "genre_id"),
    "Links movies to their genres",
    rule_stem="moviegenres",
)

MOVIE_CAST = Table(
    "movie_cast",
    (
        Column("movie_id", T.LongType(), True),
        Column("person_id", T.LongType(), True),
        Column("cast_role", T.StringType(), True, max_chars=20, comment="actor, director or writer"),
    ),
    ("movie_id", "person_id", "cast_role"),
    "Credits: who played in, directed or wrote a movie",
    rule_stem="moviecast",
)

COMMENTS = Table(
    "comments",
    (
        Column("comment_id", T.LongType(), True),
        Column("movie_id", T.LongType(), True),
        Column("user_id", T.LongType(), True),
        Column("parent_comment_id", T.LongType(), comment="Comment replied to; empty for a top-level comment"),
        Column("body", T.StringType(), True, max_chars=2000),
        Column("created_at", TS, True, default=NOW),
    ),
    ("comment_id",),
    "Comments on movies, with replies forming threads",
)

RATINGS = Table(
    "ratings",
    (
        Column("user_id", T.LongType(), True),
        Column("movie_id", T.LongType(), True),
        Column("score", T.IntegerType(), True, max_digits=2, comment="Score from 1 to 10"),
        Column("rated_at", TS, True, default=NOW),
    ),
    ("user_id", "movie_id"),
    "One score per user and movie",
)

WATCH_HISTORY = Table(
    "watch_history",
    (
        Column("watch_id", T.LongType(), True),
        Column("user_id", T.LongType(), True),
        Column("movie_id", T.LongType(), True),
        Column("watched_at", TS, True, default=NOW),
        Column("seconds_watched", T.LongType(), comment="Seconds of the movie watched in this viewing"),
    ),
    ("watch_id",),
    "One row per viewing of a movie",
    rule_stem="watch",
)

TABLES: dict[str, Table] = {
    t.name: t for t in (GENRES, PEOPLE, USERS, MOVIES, FRIENDSHIPS, MOVIE_GENRES, MOVIE_CAST,
                        COMMENTS, RATINGS, WATCH_HISTORY)
}

# Parents before children: the order for loading and dumping.
LOAD_ORDER = ("genres", "people", "users", "movies", "movie_genres", "movie_cast",
              "friendships", "comments", "ratings", "watch_history")

# Tables whose single-column key is issued by a counter.
KEYED_TABLES = {"genres": "genre_id", "people": "person_id", "movies": "movie_id",
                "users": "user_id", "comments": "comment_id", "watch_history": "watch_id"}


@dataclass(frozen=True)
class ForeignKey:
    rule: str
    table: str
    column: str
    parent: str
    parent_column: str


FOREIGN_KEYS = (
    ForeignKey("fk_moviegenres_movie", "movie_genres", "movie_id", "movies", "movie_id"),
    ForeignKey("fk_moviegenres_genre", "movie_genres", "genre_id", "genres", "genre_id"),
    ForeignKey("fk_moviecast_movie", "movie_cast", "movie_id", "movies", "movie_id"),
    ForeignKey("fk_moviecast_person", "movie_cast", "person_id", "people", "person_id"),
    ForeignKey("fk_friendships_user", "friendships", "user_id", "users", "user_id"),
    ForeignKey("fk_friendships_friend", "friendships", "friend_id", "users", "user_id"),
    ForeignKey("fk_comments_movie", "comments", "movie_id", "movies", "movie_id"),
    ForeignKey("fk_comments_user", "comments", "user_id", "users", "user_id"),
    ForeignKey("fk_comments_parent", "comments", "parent_comment_id", "comments", "comment_id"),
    ForeignKey("fk_ratings_user", "ratings", "user_id", "users", "user_id"),
    ForeignKey("fk_ratings_movie", "ratings", "movie_id", "movies", "movie_id"),
    ForeignKey("fk_watch_user", "watch_history", "user_id", "users", "user_id"),
    ForeignKey("fk_watch_movie", "watch_history", "movie_id", "movies", "movie_id"),
)

# Row rules as (rule name, table, SQL predicate). A rule fails only when the
# predicate is false; an unknown (null) value passes, as in SQL CHECK clauses.
ROW_RULES = (
    ("ck_people_birthyear", "people", "birth_year BETWEEN 1850 AND 2027"),
    ("ck_users_active", "users", "is_active IN ('Y', 'N')"),
    ("ck_movies_year", "movies", "release_year > 1888"),
    ("ck_movies_runtime", "movies", "runtime_min > 0"),
    ("ck_movies_quality", "movies", "quality IN ('SD', 'HD', '4K')"),
    ("ck_movies_status", "movies", "status IN ('available', 'archived')"),
    ("ck_friendships_status", "friendships", "status IN ('pending', 'accepted', 'blocked')"),
    ("ck_friendships_diff", "friendships", "user_id <> friend_id"),
    ("ck_moviecast_role", "movie_cast", "cast_role IN ('actor', 'director', 'writer')"),
    ("ck_ratings_score", "ratings", "score BETWEEN 1 AND 10"),
    ("ck_watch_seconds", "watch_history", "seconds_watched >= 0"),
)


def row_key_expr(table: Table) -> str:
    """SQL text of a row's primary key: parts joined by ':', a null part as ''."""
    parts = [f"coalesce(cast({c} AS STRING), '')" for c in table.primary_key]
    return parts[0] if len(parts) == 1 else "concat_ws(':', " + ", ".join(parts) + ")"
