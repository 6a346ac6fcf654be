"""Load: pick the catalogue's movies, credits and people from the four title feeds
and number them into catalogue tables.

The vote feed is reduced to one row per title before it meets the title feed,
and the kept movies (bounded by the catalogue size) filter the large credit and
name feeds through semi joins, so the big feeds are scanned once and shuffled
only on their join keys. Ids are issued by :func:`number_rows`, which sorts in
parallel instead of numbering in one task.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetry.functions.credits import clean_people, mapped_credits
from cinemetry.functions.draws import uniform, uniform_int, weighted_choice
from cinemetry.functions.numbers import parse_int
from cinemetry.operators import generate, quality, snapshots
from cinemetry.operators.ids import next_ids, number_rows
from cinemetry.schema import KEYED_TABLES, LOAD_ORDER, TABLES
from cinemetry.session import shared_dir, work_dir
from cinemetry.sources.feeds import Feeds

log = logging.getLogger(__name__)

MIN_VOTES = 1_000
CATALOGUE_SIZE = 100_000
TITLE_CHARS = 300
UNKNOWN = "\\N"
DEFAULT_SEED = 42
DEFAULT_AS_OF = dt.datetime(2027, 1, 1)

# Probabilities of the drawn movie attributes.
QUALITY_SHARES = [("SD", 0.2), ("HD", 0.65), ("4K", 0.15)]
AVAILABLE_SHARE = 0.9
ADDED_WITHIN_DAYS = 730


def title_votes(ratings: DataFrame) -> DataFrame:
    """(tconst, votes): the largest parseable vote count of each title."""
    return (ratings.select("tconst", parse_int(F.col("numVotes")).alias("votes"))
            .where(F.col("votes").isNotNull())
            .groupBy("tconst").agg(F.max("votes").alias("votes")))


def genre_names(genres: F.Column) -> F.Column:
    """Genre list of a title: empty for ``\\N``, else the comma-separated names in
    feed order with repeats removed (first kept)."""
    return F.when(genres == UNKNOWN, F.array().cast("array<string>")).otherwise(
        F.array_distinct(F.split(genres, ",")))


def pick_movies(basics: DataFrame, ratings: DataFrame, min_votes: int = MIN_VOTES,
                size: int = CATALOGUE_SIZE) -> DataFrame:
    """Real movies with enough votes, most-voted first, with their rank.

    Returns (rank, tconst, title, year, runtime, genres, votes); rank 1 is the
    most-voted title, ties broken by tconst.
    """
    year = parse_int(F.col("startYear"))
    runtime = parse_int(F.col("runtimeMinutes"))
    candidates = (basics.where(F.col("titleType") == "movie")
                  .select("tconst", "primaryTitle", "genres",
                          year.alias("year"), runtime.alias("runtime"))
                  # Numbers beyond the column type cannot be a year or a running time.
                  .where((F.col("year") > 1888) & (F.col("year") < 1 << 31)
                         & (F.col("runtime") > 0) & (F.col("runtime") < 1 << 31))
                  .dropDuplicates(["tconst"])
                  .join(title_votes(ratings).where(F.col("votes") >= min_votes), "tconst"))
    ranked = number_rows(candidates, [F.desc("votes"), F.asc("tconst")], "rank")
    return (ranked.where(F.col("rank") <= size)
            .select("rank", "tconst",
                    F.substring("primaryTitle", 1, TITLE_CHARS).alias("title"),
                    F.col("year").cast("int").alias("year"),
                    F.col("runtime").cast("int").alias("runtime"),
                    genre_names(F.col("genres")).alias("genres"),
                    F.col("votes").cast("long").alias("votes")))


def kept_credits(principals: DataFrame, movies: DataFrame) -> DataFrame:
    """(tconst, nconst, cast_role) of kept movies, mapped to catalogue roles, de-duplicated."""
    kept = principals.join(movies.select("tconst"), "tconst", "left_semi")
    return mapped_credits(kept)


def needed_people(names: DataFrame, credits: DataFrame) -> DataFrame:
    """(nconst, full_name, birth_year) of credited people found in the name feed."""
    wanted = credits.select("nconst").distinct()
    return clean_people(names.join(wanted, "nconst", "left_semi"))


def movie_attributes(movies: DataFrame, seed: int = DEFAULT_SEED,
                     as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Add quality, status and added_at, drawn per movie_id and repeatable per seed."""
    q = uniform(seed, "quality", "movie_id")
    s = uniform(seed, "status", "movie_id")
    days = uniform_int(uniform(seed, "added", "movie_id"), 0, ADDED_WITHIN_DAYS).cast("int")
    return movies.withColumns({
        "quality": weighted_choice(q, QUALITY_SHARES),
        "status": F.when(s < AVAILABLE_SHARE, F.lit("available")).otherwise(F.lit("archived")),
        "added_at": F.lit(as_of).cast("timestamp_ntz") - F.make_dt_interval(days),
    })


def catalogue_genres(picked: DataFrame) -> DataFrame:
    """(genre_id, name): distinct genre names numbered by code-point order."""
    names = picked.select(F.explode("genres").alias("name")).distinct()
    return number_rows(names, ["name"], "genre_id").select("genre_id", "name")


def catalogue_movies(picked: DataFrame, seed: int = DEFAULT_SEED,
                     as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    base = picked.select(F.col("rank").alias("movie_id"), F.col("tconst").alias("imdb_id"), "title",
                         F.col("year").alias("release_year"), F.col("runtime").alias("runtime_min"))
    return movie_attributes(base, seed, as_of)


def catalogue_movie_genres(picked: DataFrame, genres: DataFrame) -> DataFrame:
    links = picked.select(F.col("rank").alias("movie_id"), F.explode("genres").alias("name")).distinct()
    return links.join(genres, "name").select("movie_id", "genre_id")


def catalogue_people(people: DataFrame) -> DataFrame:
    numbered = number_rows(people, ["nconst"], "person_id")
    return numbered.select("person_id", F.col("nconst").alias("imdb_id"), "full_name", "birth_year")


def catalogue_cast(credits: DataFrame, picked: DataFrame, people: DataFrame) -> DataFrame:
    """Credits resolved to movie and person ids; credits of unknown people are dropped."""
    return (credits
            .join(people.select("person_id", F.col("imdb_id").alias("nconst")), "nconst")
            .join(picked.select(F.col("rank").alias("movie_id"), "tconst"), "tconst")
            .select("movie_id", "person_id", "cast_role"))


class CatalogueBuild:
    """The five catalogue tables of one load, derived lazily from the feeds."""

    def __init__(self, feeds: Feeds, seed: int = DEFAULT_SEED, as_of: dt.datetime = DEFAULT_AS_OF,
                 min_votes: int = MIN_VOTES, size: int = CATALOGUE_SIZE):
        self.picked = pick_movies(feeds.title_basics, feeds.title_ratings, min_votes, size)
        self.credits = kept_credits(feeds.title_principals, self.picked)
        self.names = feeds.name_basics
        self.seed, self.as_of = seed, as_of

    def persist(self) -> "CatalogueBuild":
        """Keep the kept movies in memory and store their credits: other tables of the load
        read them, and the credit feed, the largest, is scanned once."""
        self.picked = self.picked.cache()
        shared_dir(self.picked.sparkSession)
        self.credits = self.credits.checkpoint(eager=True)
        return self

    @property
    def genres(self) -> DataFrame:
        return catalogue_genres(self.picked)

    @property
    def movies(self) -> DataFrame:
        return catalogue_movies(self.picked, self.seed, self.as_of)

    @property
    def movie_genres(self) -> DataFrame:
        return catalogue_movie_genres(self.picked, self.genres)

    @property
    def people(self) -> DataFrame:
        return catalogue_people(needed_people(self.names, self.credits))

    @property
    def movie_cast(self) -> DataFrame:
        return catalogue_cast(self.credits, self.picked, self.people)


def drop_wide_numbers(movies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(movies, report): years and running times with more digits than their column holds become null.

    The report has one row (movie_id, column_name, value) for each of them.
    """
    limits = {c.name: 10 ** c.max_digits for c in TABLES["movies"].columns if c.max_digits is not None}
    wide = F.filter(F.array(*[F.when(F.abs(name) >= limit, F.struct(F.lit(name).alias("column_name"),
                                                                    F.col(name).alias("value")))
                              for name, limit in limits.items()]), lambda found: found.isNotNull())
    report = movies.select("movie_id", F.inline(wide))
    return movies.withColumns({name: F.when(F.abs(name) < limit, F.col(name)) for name, limit in limits.items()}), report


ACTIVITY_SIZES = {"users": 300, "friendships": 1_000, "comments": 5_000, "ratings": 100_000,
                  "watch_history": 200_000}
CATALOGUE_TABLES = ("genres", "movies", "movie_genres", "people", "movie_cast")


def load_version(spark: SparkSession, feeds_folder: str, seed: int, as_of: dt.datetime,
                 sizes: dict[str, int]) -> str:
    """A version id fixed by the load's inputs, so a rerun targets the same version.

    The feeds' files count with their sizes and times: feeds delivered anew to the
    same folder make a new version.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .option("pathGlobFilter", "*.{parquet,gz}").load(feeds_folder)
             .where(F.col("path").rlike("(title|name)[._](basics|ratings|principals)"))
             .select("path", "length", F.col("modificationTime").cast("string")))
    state = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*files.columns))).first()
    key = repr((feeds_folder.rstrip("/"), *state, seed, as_of.isoformat(), sorted(sizes.items()), MIN_VOTES,
                CATALOGUE_SIZE))
    return "load-" + hashlib.sha1(key.encode()).hexdigest()[:16]


@dataclass
class LoadResult:
    """Outcome of a full load: the version, whether it was published, and the
    staged tables' (table_name, path, row_count)."""
    version: str
    published: bool
    tables: list[tuple[str, str, int]]
    report_path: str | None = None


def write_activity(spark: SparkSession, root: str, version: str, movies: DataFrame, sizes: dict[str, int],
                   seed: int, as_of: dt.datetime) -> list[tuple[str, str, int]]:
    """Generate users and what they do with the stored movies; (table_name, path, row_count) of each table."""
    written = snapshots.write_tables(spark, root, version, {
        "users": generate.users(spark, sizes["users"], seed, as_of)})
    users = spark.read.parquet(written[0][1])
    # A load numbers users and movies 1..n, so the draws need no extra numbering pass.
    u_idx, m_idx = generate.dense_index(users, "user_id"), generate.dense_index(movies, "movie_id")
    return written + snapshots.write_tables(spark, root, version, {
        "friendships": generate.friendships(users, sizes["friendships"], seed, as_of, user_index=u_idx),
        "comments": generate.comments(users, movies, sizes["comments"], seed, as_of, u_idx, m_idx),
        "ratings": generate.ratings(users, movies, sizes["ratings"], seed, as_of, u_idx, m_idx),
        "watch_history": generate.watch_history(users, movies, sizes["watch_history"], seed, as_of, u_idx)})


def full_load(spark: SparkSession, feeds_folder: str, root: str, seed: int = DEFAULT_SEED,
              as_of: dt.datetime = DEFAULT_AS_OF, sizes: dict[str, int] | None = None) -> LoadResult:
    """Turn the four feeds into all ten tables and publish them as one snapshot.

    The tables are written into a version folder that no reader trusts yet,
    validated from the written copies (so nothing is computed twice), and
    published by writing the manifest, with row counts and next ids, last.
    A rerun with the same inputs finds the published version and returns it;
    after a stop part-way it rewrites the unpublished folder. A load with any
    violation is refused: no manifest is written, so readers keep the previous
    snapshot, and the violation report is kept under ``root/reports``, as are the
    years and running times that do not fit their columns. Activity is generated
    only for a catalogue without violations.
    """
    sizes = {**ACTIVITY_SIZES, **(sizes or {})}
    version = load_version(spark, feeds_folder, seed, as_of, sizes)
    if snapshots.is_published(spark, root, version):
        rows = snapshots.manifest_rows(spark, root).where(F.col("version") == version).collect()
        return LoadResult(version, True, [(r.table_name, r.path, r.row_count) for r in rows])
    build = CatalogueBuild(Feeds(spark, feeds_folder), seed, as_of).persist()
    report_path = f"{root.rstrip('/')}/reports/{version}-{snapshots.new_version()}"
    movies, wide = drop_wide_numbers(build.movies)
    try:
        wide.write.parquet(report_path + "-wide-numbers")
        written = snapshots.write_tables(spark, root, version, {
            "genres": build.genres, "people": build.people, "movies": movies})
        stored = {name: spark.read.parquet(path) for name, path, _ in written}
        written += snapshots.write_tables(spark, root, version, {
            "movie_genres": catalogue_movie_genres(build.picked, stored["genres"]),
            "movie_cast": catalogue_cast(build.credits, build.picked, stored["people"])})
        tables = {name: spark.read.parquet(path) for name, path, _ in written}
        quality.refuse_if_invalid(tables, report_path + "-catalogue")
        activity = write_activity(spark, root, version, tables["movies"], sizes, seed, as_of)
        written += activity
        tables |= {name: spark.read.parquet(path) for name, path, _ in activity}
        quality.refuse_if_invalid(tables, report_path)
    except quality.ValidationError as refusal:
        log.warning("load %s refused: violations reported at %s", version, refusal.report_path)
        return LoadResult(version, False, written, refusal.report_path)
    finally:
        build.picked.unpersist()
    written.sort(key=lambda row: LOAD_ORDER.index(row[0]))
    ids = next_ids({n: (tables[n], KEYED_TABLES[n]) for n in KEYED_TABLES}).collect()
    next_id = {r.table_name: {"next_id": r.next_id} for r in ids}
    snapshots.write_manifest(spark, root, version, written, next_id)
    return LoadResult(version, True, written)


# Jobs over a folder holding the four feeds.

def etl_movies(spark: SparkSession, folder: str) -> DataFrame:
    feeds = Feeds(spark, folder)
    return pick_movies(feeds.title_basics, feeds.title_ratings).drop("rank")


def etl_cast(spark: SparkSession, folder: str) -> DataFrame:
    feeds = Feeds(spark, folder)
    return kept_credits(feeds.title_principals, pick_movies(feeds.title_basics, feeds.title_ratings))


def etl_people(spark: SparkSession, folder: str) -> DataFrame:
    feeds = Feeds(spark, folder)
    picked = pick_movies(feeds.title_basics, feeds.title_ratings)
    return needed_people(feeds.name_basics, kept_credits(feeds.title_principals, picked))


def build_genres(spark: SparkSession, folder: str) -> DataFrame:
    return CatalogueBuild(Feeds(spark, folder)).genres


def build_movie_ids(spark: SparkSession, folder: str) -> DataFrame:
    return CatalogueBuild(Feeds(spark, folder)).movies


def build_movie_genres(spark: SparkSession, folder: str) -> DataFrame:
    return CatalogueBuild(Feeds(spark, folder)).movie_genres


def build_people(spark: SparkSession, folder: str) -> DataFrame:
    return CatalogueBuild(Feeds(spark, folder)).people


def build_movie_cast(spark: SparkSession, folder: str) -> DataFrame:
    return CatalogueBuild(Feeds(spark, folder)).movie_cast


# SQL statements of the same results, used to cross-check the jobs.

_PARSE = "CASE WHEN regexp_matches({c}, '^\\s*[+-]?[0-9]+\\s*$') THEN TRY_CAST(trim({c}, ' \t\n\r\x0B\x0C') AS BIGINT) END"

PICKED_MOVIES_SQL = f"""
WITH votes AS (
  SELECT tconst, max({_PARSE.format(c='numVotes')}) AS votes FROM title_ratings GROUP BY tconst
), basics AS (
  SELECT DISTINCT tconst, primaryTitle, genres,
         {_PARSE.format(c='startYear')} AS year, {_PARSE.format(c='runtimeMinutes')} AS runtime
  FROM title_basics WHERE titleType = 'movie'
), cand AS (
  SELECT b.*, v.votes FROM basics b JOIN votes v USING (tconst)
  WHERE v.votes >= 1000 AND b.year > 1888 AND b.runtime > 0
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY votes DESC, tconst) AS rank FROM cand
)
SELECT rank, tconst, substring(primaryTitle, 1, 300) AS title, CAST(year AS INTEGER) AS year,
       CAST(runtime AS INTEGER) AS runtime,
       CASE WHEN genres = '\\N' THEN []::VARCHAR[]
            ELSE list_filter(string_split(genres, ','),
                             lambda x, i: list_position(string_split(genres, ','), x) = i) END AS genres,
       votes
FROM ranked
WHERE rank <= 100000
"""

ETL_MOVIES_SQL = f"""
SELECT tconst, title, year, runtime, genres, votes FROM ({PICKED_MOVIES_SQL})
"""

ETL_CAST_SQL = f"""
WITH kept AS (SELECT tconst FROM ({PICKED_MOVIES_SQL}))
SELECT DISTINCT p.tconst, p.nconst,
       CASE p.category WHEN 'actor' THEN 'actor' WHEN 'actress' THEN 'actor' WHEN 'self' THEN 'actor'
                       WHEN 'director' THEN 'director' WHEN 'writer' THEN 'writer' END AS cast_role
FROM title_principals p JOIN kept k ON k.tconst = p.tconst
WHERE p.category IN ('actor', 'actress', 'self', 'director', 'writer')
"""

ETL_PEOPLE_SQL = f"""
WITH needed AS (SELECT DISTINCT nconst FROM ({ETL_CAST_SQL})),
people AS (SELECT DISTINCT nconst, primaryName, birthYear FROM name_basics WHERE nconst IN (SELECT nconst FROM needed)),
parsed AS (SELECT nconst, substring(primaryName, 1, 120) AS full_name,
                  {_PARSE.format(c='birthYear')} AS y FROM people)
SELECT nconst, full_name, CAST(CASE WHEN y BETWEEN 1850 AND 2027 THEN y END AS INTEGER) AS birth_year
FROM parsed
"""

BUILD_GENRES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY name) AS BIGINT) AS genre_id, name
FROM (SELECT DISTINCT unnest(genres) AS name FROM ({PICKED_MOVIES_SQL}))
"""

BUILD_MOVIE_GENRES_SQL = f"""
WITH p AS ({PICKED_MOVIES_SQL}), g AS ({BUILD_GENRES_SQL})
SELECT DISTINCT CAST(l.rank AS BIGINT) AS movie_id, g.genre_id
FROM (SELECT rank, unnest(genres) AS name FROM p) l JOIN g ON g.name = l.name
"""

BUILD_PEOPLE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY nconst) AS BIGINT) AS person_id, nconst AS imdb_id, full_name, birth_year
FROM ({ETL_PEOPLE_SQL})
"""

BUILD_MOVIE_CAST_SQL = f"""
WITH p AS ({PICKED_MOVIES_SQL}), pe AS ({BUILD_PEOPLE_SQL}), c AS ({ETL_CAST_SQL})
SELECT CAST(p.rank AS BIGINT) AS movie_id, pe.person_id, c.cast_role
FROM c JOIN pe ON pe.imdb_id = c.nconst JOIN p ON p.tconst = c.tconst
"""


def etl_catalogue(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Full load of the folder's feeds; (table_name, row_count) of the five catalogue tables.

    The counts are those of the built tables, whether or not validation let
    the load be published. With ``target``, the snapshot joins the versions there.
    """
    result = full_load(spark, folder, target or work_dir(spark, "catalogue"))
    rows = [(name, count) for name, _, count in result.tables if name in CATALOGUE_TABLES]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


ETL_CATALOGUE_COUNTS_SQL = f"""
SELECT 'genres' AS table_name, count(*) AS row_count FROM ({BUILD_GENRES_SQL})
UNION ALL SELECT 'movies', count(*) FROM ({PICKED_MOVIES_SQL})
UNION ALL SELECT 'movie_genres', count(*) FROM ({BUILD_MOVIE_GENRES_SQL})
UNION ALL SELECT 'people', count(*) FROM ({BUILD_PEOPLE_SQL})
UNION ALL SELECT 'movie_cast', count(*) FROM ({BUILD_MOVIE_CAST_SQL})
"""
