"""Catalogue change jobs.

Every job reads the current tables, computes the new state, validates what it
adds and publishes the changed tables as one snapshot under a new folder of the
shared folder (see :mod:`cinemetry.operators.snapshots`). Counts for the
report are gathered while writing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cinemetry.operators import changes, snapshots
from cinemetry.operators.quality import ValidationError
from cinemetry.plans.catalogue import MOVIE_COLUMNS, first_movie_value
from cinemetry.plans.load import DEFAULT_AS_OF, pick_movies
from cinemetry.session import work_dir
from cinemetry.sources import Tables
from cinemetry.sources.feeds import Feeds


@dataclass
class ChangeReport:
    """Outcome of a change: the published version and its counts."""
    version: str | None
    refused: bool = False
    counts: dict[str, int] = field(default_factory=dict)


def archive_by_title(spark: SparkSession, movies: DataFrame, title: str, root: str
                     ) -> tuple[DataFrame, ChangeReport]:
    """Set status 'archived' on every movie titled exactly ``title``; publish the table."""
    hit = F.col("title") == title
    obs = Observation("archive")
    new = changes.update_where(movies, hit, {"status": F.lit("archived")}).observe(
        obs, F.count(F.when(hit, 1)).alias("matched"))
    version, _ = snapshots.publish(spark, root, {"movies": new})
    report = ChangeReport(version, counts={"matched": int(obs.get["matched"])})
    return snapshots.read_snapshot_table(spark, root, "movies", version), report


def delete_comment_checked(spark: SparkSession, comments: DataFrame, comment_id: int, root: str
                           ) -> tuple[DataFrame, ChangeReport]:
    """Delete comment ``comment_id`` unless another comment replies to it."""
    if comments.where(F.col("parent_comment_id") == comment_id).limit(1).count():
        return comments, ChangeReport(None, refused=True, counts={"deleted": 0})
    obs = Observation("delete_comment")
    kept = changes.delete_where(comments, F.col("comment_id") == comment_id)
    version, manifest = snapshots.publish(spark, root, {"comments": kept.observe(obs, F.count(F.lit(1)).alias("n"))})
    before = comments.count()
    report = ChangeReport(version, counts={"deleted": before - int(obs.get["n"])})
    return snapshots.read_snapshot_table(spark, root, "comments", version), report


def delete_movie_cascade_links(spark: SparkSession, tables: dict[str, DataFrame], imdb_id: str, root: str
                               ) -> tuple[DataFrame, ChangeReport]:
    """Remove movies with ``imdb_id`` and their genre and credit links, unless activity refers to them."""
    movies = tables["movies"]
    targets = movies.where(F.col("imdb_id") == imdb_id).select("movie_id")
    for name in ("comments", "ratings", "watch_history"):
        if name in tables and tables[name].join(targets, "movie_id", "left_semi").limit(1).count():
            return movies, ChangeReport(None, refused=True, counts={"blocked_by": 0})
    changed = {}
    counts = {}
    # Links go first, then the movies; all are published together.
    for name in ("movie_genres", "movie_cast"):
        if name in tables:
            changed[name] = changes.delete_referencing(tables[name], "movie_id", targets, "movie_id")
    changed["movies"] = changes.delete_where(movies, F.col("imdb_id") == imdb_id)
    version, manifest = snapshots.publish(spark, root, changed)
    after = {r.table_name: r.row_count for r in manifest.collect()}
    for name in changed:
        counts[name] = tables[name].count() - after[name]
    return snapshots.read_snapshot_table(spark, root, "movies", version), ChangeReport(version, counts=counts)


def checked_insert(spark: SparkSession, batch: dict[str, DataFrame], existing: dict[str, DataFrame],
                   root: str) -> ChangeReport:
    """Insert rows into several tables as one change, or refuse the whole batch."""
    problems = changes.insert_violations(batch, existing)
    if problems is not None:
        found = problems.count()
        if found:
            raise ValidationError(found, None)
    merged = {name: (existing[name].unionByName(rows) if name in existing else rows)
              for name, rows in batch.items()}
    version, _ = snapshots.publish(spark, root, merged)
    return ChangeReport(version, counts={name: rows.count() for name, rows in batch.items()})


def refresh_movies(spark: SparkSession, movies: DataFrame, feed: DataFrame, as_of: dt.datetime, root: str
                   ) -> tuple[DataFrame, ChangeReport]:
    table, updated, added = changes.upsert_movies(movies, feed, F.lit(as_of).cast("timestamp_ntz"))
    version, _ = snapshots.publish(spark, root, {"movies": table.select(*MOVIE_COLUMNS)})
    new = snapshots.read_snapshot_table(spark, root, "movies", version)
    report = ChangeReport(version, counts={"updated": updated.count(), "added": added.count()})
    return new, report


def write_through_view(spark: SparkSession, batch: DataFrame, target: str) -> tuple[DataFrame, int]:
    """Write a movie batch through the available-movies view (with check option).

    Rows the view would show are written to ``target``; the rest are refused
    and written beside it as ``<target>_rejected``. Returns (per-row verdicts,
    rejected count).
    """
    accepted = F.coalesce(F.upper("status") == "AVAILABLE", F.lit(False))
    judged = batch.withColumn("accepted", accepted)
    judged.where("accepted").drop("accepted").write.parquet(target)
    rejected = judged.where(~F.col("accepted")).drop("accepted")
    obs = Observation("rejected")
    rejected.observe(obs, F.count(F.lit(1)).alias("n")).write.parquet(target + "_rejected")
    return judged.select("movie_id", "accepted"), int(obs.get["n"])


def movie_bundle(spark: SparkSession, movies: DataFrame, *, imdb_id: str, title: str, genre_id: int,
                 full_name: str, cast_role: str, person_id: int,
                 added_at: dt.datetime | None = None) -> dict[str, DataFrame]:
    """The four rows of one new movie: the movie, a genre link, a person and a credit.

    The movie takes the next id after the largest movie_id; the person id is
    given (the next free person id of the catalogue). Omitted columns get
    their declared defaults.
    """
    movie_id = int(movies.agg(F.coalesce(F.max("movie_id"), F.lit(0)) + 1).first()[0])
    now = F.lit(added_at).cast("timestamp_ntz") if added_at else None
    one = spark.range(1)
    return {
        "movies": changes.fill_defaults(
            one.select(F.lit(movie_id).alias("movie_id"), F.lit(imdb_id).alias("imdb_id"),
                       F.lit(title).alias("title")), "movies", now),
        "movie_genres": changes.fill_defaults(
            one.select(F.lit(movie_id).alias("movie_id"), F.lit(genre_id).alias("genre_id")), "movie_genres"),
        "people": changes.fill_defaults(
            one.select(F.lit(person_id).alias("person_id"), F.lit(full_name).alias("full_name")), "people"),
        "movie_cast": changes.fill_defaults(
            one.select(F.lit(movie_id).alias("movie_id"), F.lit(person_id).alias("person_id"),
                       F.lit(cast_role).alias("cast_role")), "movie_cast"),
    }


BUNDLE_COLUMNS = {"movie_id": "long", "genre_id": "long", "person_id": "long", "cast_role": "string"}


def bundle_rows(batch: dict[str, DataFrame]) -> DataFrame:
    """(table_name, movie_id, genre_id, person_id, cast_role) of each row of a bundle;
    columns a table lacks are null."""
    frames = [rows.select(F.lit(name).alias("table_name"),
                          *[(F.col(c) if c in rows.columns else F.lit(None)).cast(t).alias(c)
                            for c, t in BUNDLE_COLUMNS.items()])
              for name, rows in batch.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def publish_staged(spark: SparkSession, staged: dict[str, DataFrame], existing: dict[str, DataFrame],
                   keep_step: int, root: str) -> DataFrame:
    """Publish a staged multi-step change up to ``keep_step`` and discard later steps.

    ``staged`` maps table names to rows with a ``step`` column. The kept rows
    are validated against the existing tables and published as one snapshot;
    returns its manifest (table_name, row_count, ...).
    """
    kept = {name: changes.staged_rows(rows, keep_step) for name, rows in staged.items()}
    report = checked_insert(spark, kept, existing, root)
    return snapshots.manifest_rows(spark, root).where(F.col("version") == report.version)


# Jobs over a folder of tables. With ``target``, a folder of published versions, a job
# changes the latest version there; without it, it starts a new one from the tables.

def current_table(spark: SparkSession, folder: str, root: str, name: str) -> DataFrame:
    """A table of the latest version under ``root``, or of the folder if none holds it."""
    paths = snapshots.table_paths(spark, root)
    return spark.read.parquet(*paths[name]) if name in paths else Tables(spark, folder).get(name)


def store_report(spark: SparkSession, root: str, report: ChangeReport) -> None:
    """Keep a change's counts as a small table under ``root/reports``."""
    rows = [(report.version, report.refused, name, count) for name, count in report.counts.items()]
    (spark.createDataFrame(rows, "version string, refused boolean, name string, rows long")
     .coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/reports"))


def archive_movies_by_title(spark: SparkSession, folder: str, title: str | None = None,
                            target: str | None = None) -> DataFrame:
    root = target or work_dir(spark, "archive")
    movies = current_table(spark, folder, root, "movies")
    if title is None:
        title = first_movie_value(movies, "title")
    new, report = archive_by_title(spark, movies, title, root)
    store_report(spark, root, report)
    return new.select("movie_id", "status")


def delete_comment(spark: SparkSession, folder: str, comment_id: int = 1, target: str | None = None) -> DataFrame:
    root = target or work_dir(spark, "delete-comment")
    new, report = delete_comment_checked(spark, current_table(spark, folder, root, "comments"), comment_id, root)
    store_report(spark, root, report)
    return new


def delete_movie_with_children(spark: SparkSession, folder: str, imdb_id: str | None = None,
                               target: str | None = None) -> DataFrame:
    root = target or work_dir(spark, "delete-movie")
    tables = {n: current_table(spark, folder, root, n)
              for n in ("movies", "movie_genres", "movie_cast", "comments", "ratings", "watch_history")}
    if imdb_id is None:
        imdb_id = first_movie_value(tables["movies"], "imdb_id", last=True)
    new, report = delete_movie_cascade_links(spark, tables, imdb_id, root)
    store_report(spark, root, report)
    return new.select("movie_id")


def refresh_movies_upsert(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF,
                          target: str | None = None) -> DataFrame:
    root = target or work_dir(spark, "refresh")
    feeds = Feeds(spark, folder)
    feed = pick_movies(feeds.title_basics, feeds.title_ratings)
    new, report = refresh_movies(spark, current_table(spark, folder, root, "movies"), feed, as_of, root)
    store_report(spark, root, report)
    return new


def view_checked_write(spark: SparkSession, folder: str) -> DataFrame:
    verdicts, _ = write_through_view(spark, Tables(spark, folder).movies, work_dir(spark, "available-movies"))
    return verdicts


def load_watch_history(spark: SparkSession, folder: str, batch_rows: int = 10_000_000,
                       target: str | None = None) -> DataFrame:
    """Append the delivered viewings to ``target`` in id-range batches of about ``batch_rows``
    rows; replays and restarts add nothing twice."""
    target = target or work_dir(spark, "watch-history")
    delivered = Tables(spark, folder).watch_history
    changes.append_new_rows(spark, delivered, target, "watch_id", batch_rows=batch_rows)
    return spark.read.parquet(target)


def apply_defaults(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Insert the load's movies naming only imdb_id, title, year and runtime; fill the rest."""
    feeds = Feeds(spark, folder)
    batch = pick_movies(feeds.title_basics, feeds.title_ratings).select(
        F.col("tconst").alias("imdb_id"), "title", F.col("year").alias("release_year"),
        F.col("runtime").alias("runtime_min"))
    filled = changes.fill_defaults(batch, "movies", F.lit(as_of).cast("timestamp_ntz"))
    return filled.select("imdb_id", "quality", "status", "added_at")


# SQL statements of the same results, used to cross-check the jobs.

ARCHIVE_BY_TITLE_SQL = """
SELECT movie_id, CASE WHEN title = (SELECT title FROM movies ORDER BY movie_id LIMIT 1)
                      THEN 'archived' ELSE status END AS status
FROM movies
"""

DELETE_COMMENT_SQL = """
SELECT * FROM comments
WHERE EXISTS (SELECT 1 FROM comments WHERE parent_comment_id = 1) OR comment_id IS DISTINCT FROM 1
"""

DELETE_MOVIE_SQL = """
WITH t AS (SELECT movie_id FROM movies WHERE imdb_id = (SELECT imdb_id FROM movies ORDER BY movie_id DESC LIMIT 1)),
blocked AS (SELECT EXISTS (SELECT 1 FROM comments WHERE movie_id IN (SELECT movie_id FROM t))
                OR EXISTS (SELECT 1 FROM ratings WHERE movie_id IN (SELECT movie_id FROM t))
                OR EXISTS (SELECT 1 FROM watch_history WHERE movie_id IN (SELECT movie_id FROM t)) AS b)
SELECT movie_id FROM movies
WHERE (SELECT b FROM blocked) OR imdb_id IS DISTINCT FROM (SELECT imdb_id FROM movies ORDER BY movie_id DESC LIMIT 1)
"""

CHECKED_WRITE_SQL = """
SELECT movie_id, coalesce(upper(status) = 'AVAILABLE', false) AS accepted FROM movies
"""

LOADED_VIEWINGS_SQL = "SELECT DISTINCT * FROM watch_history"

def _refresh_sql() -> str:
    from cinemetry.plans.load import PICKED_MOVIES_SQL
    return f"""
WITH f AS ({PICKED_MOVIES_SQL}),
top AS (SELECT coalesce(max(movie_id), 0) AS m FROM movies),
new AS (SELECT * FROM f WHERE tconst NOT IN (SELECT imdb_id FROM movies))
SELECT m.movie_id, m.imdb_id, coalesce(f.title, m.title) AS title,
       CASE WHEN f.tconst IS NOT NULL THEN f.year ELSE m.release_year END AS release_year,
       CASE WHEN f.tconst IS NOT NULL THEN f.runtime ELSE m.runtime_min END AS runtime_min,
       m.quality, m.status, m.added_at
FROM movies m LEFT JOIN f ON f.tconst = m.imdb_id
UNION ALL
SELECT (SELECT m FROM top) + row_number() OVER (ORDER BY votes DESC, tconst) AS movie_id, tconst AS imdb_id,
       title, year AS release_year, runtime AS runtime_min, 'HD' AS quality, 'available' AS status,
       TIMESTAMP '2027-01-01 00:00:00' AS added_at
FROM new
"""


def _defaults_sql() -> str:
    from cinemetry.plans.load import PICKED_MOVIES_SQL
    return f"""
SELECT tconst AS imdb_id, 'HD' AS quality, 'available' AS status, TIMESTAMP '2027-01-01 00:00:00' AS added_at
FROM ({PICKED_MOVIES_SQL})
"""


REFRESHED_MOVIES_SQL = _refresh_sql()
FILLED_DEFAULTS_SQL = _defaults_sql()
