"""Upkeep of the stored catalogue: merging rows it holds twice, and erasing closed accounts.

Both jobs publish the tables they change as one version. With ``target``, a folder of
published versions, they work on the latest one there; without it, on the given tables.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetry.operators import snapshots
from cinemetry.plans.changes import ChangeReport, current_table, store_report
from cinemetry.plans.engagement import latest_ratings
from cinemetry.session import shared_dir, work_dir


def replaced_ids(table: DataFrame, id_col: str) -> DataFrame:
    """(old_id, kept_id): rows that share their imdb_id with a row of a smaller id; null and empty codes match nothing."""
    coded = table.where("imdb_id <> ''").select("imdb_id", F.col(id_col).alias("old_id"))
    smallest = coded.groupBy("imdb_id").agg(F.min("old_id").alias("kept_id"))
    return (coded.join(smallest, "imdb_id").where("old_id <> kept_id")
            .groupBy("old_id").agg(F.min("kept_id").alias("kept_id")))


def redirect(table: DataFrame, replaced: dict[str, DataFrame]) -> tuple[DataFrame, int]:
    """The table with replaced ids in the given columns, and how many of its rows changed."""
    new, columns, changed = table, {c: F.col(c) for c in table.columns}, F.lit(False)
    for column, ids in replaced.items():
        old, kept = f"_old_{column}", f"_kept_{column}"
        new = new.join(ids.toDF(old, kept), F.col(column) == F.col(old), "left")
        columns[column] = F.coalesce(kept, column).alias(column)
        changed = changed | F.col(kept).isNotNull()
    return new.select(*columns.values()), new.where(changed).count()


def merge_tables(tables: dict[str, DataFrame], movie_ids: DataFrame, person_ids: DataFrame) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """The seven tables after merging movies and people, and the number of redirected rows of each."""
    new = {"movies": tables["movies"].join(movie_ids, F.col("movie_id") == F.col("old_id"), "left_anti"),
           "people": tables["people"].join(person_ids, F.col("person_id") == F.col("old_id"), "left_anti")}
    changed = {}
    for name in ("movie_genres", "movie_cast", "comments", "ratings", "watch_history"):
        ids = {"movie_id": movie_ids} | ({"person_id": person_ids} if name == "movie_cast" else {})
        new[name], changed[name] = redirect(tables[name], ids)
    for name in ("movie_genres", "movie_cast"):
        new[name] = new[name].distinct()
    new["ratings"] = latest_ratings(new["ratings"]).select(*tables["ratings"].columns)
    return new, changed


def merged_movies(tables: dict[str, DataFrame], movie_ids: DataFrame) -> DataFrame:
    """Per kept movie: rows merged into it, and its links and activity."""
    def per_movie(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("movie_id").agg(F.count(F.lit(1)).alias(name))

    counts = [per_movie(movie_ids.select(F.col("kept_id").alias("movie_id")), "merged_count"),
              per_movie(tables["movie_genres"], "genre_count"), per_movie(tables["movie_cast"], "credit_count"),
              per_movie(tables["comments"].dropDuplicates(["comment_id"]), "comment_count"), per_movie(tables["ratings"], "rating_count"),
              per_movie(tables["watch_history"].select("watch_id", "movie_id").dropDuplicates(["watch_id"]), "watch_count")]
    return reduce(lambda df, n: df.join(n, "movie_id", "left"), counts, tables["movies"].select("movie_id")).fillna(0)


def doomed_comments(comments: DataFrame, gone: DataFrame) -> DataFrame:
    """(comment_id): comments by users of ``gone``, and all replies below them at any depth.

    Every comment looks at an ancestor twice as far away in each round, so long
    threads take few rounds. Comments in a cycle have seen all of it after the last.
    """
    shared_dir(comments.sparkSession)
    nodes = comments.select("comment_id", "parent_comment_id", "user_id").dropDuplicates(["comment_id"])
    writers = gone.select(F.col("user_id").alias("_writer")).distinct()
    state = (nodes.join(writers, F.col("user_id") == F.col("_writer"), "left")
             .select("comment_id", F.col("parent_comment_id").alias("above"), F.col("_writer").isNotNull().alias("doomed"))
             .checkpoint(eager=True))
    undecided = F.col("above").isNotNull() & ~F.col("doomed")
    for _ in range(math.ceil(math.log2(state.count() + 1)) + 1):
        if not state.where(undecided).limit(1).count():
            break
        seen = state.toDF("_id", "_above", "_doomed")
        moved = (state.where(undecided).join(seen, F.col("above") == F.col("_id"), "left")
                 .select("comment_id", F.col("_above").alias("above"), F.coalesce("_doomed", F.lit(False)).alias("doomed")))
        state = state.where(~undecided).unionByName(moved).checkpoint(eager=True)
    return state.where("doomed").select("comment_id")


ERASED_KEYS = {"users": ["user_id"], "friendships": ["user_id", "friend_id"], "comments": ["comment_id"],
               "ratings": ["user_id", "movie_id"], "watch_history": ["watch_id"]}


def split_accounts(tables: dict[str, DataFrame], gone: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """The five tables without the users of ``gone`` and what they did, and (table_name, row_key, removed_rows) of the rest."""
    marks = {name: gone.select("user_id") for name in ("users", "ratings", "watch_history")}
    marks["comments"] = doomed_comments(tables["comments"], gone)
    friendships = tables["friendships"]
    marks["friendships"] = (friendships.join(gone, "user_id", "left_semi").select("user_id", "friend_id").unionByName(
        friendships.join(gone.toDF("friend_id"), "friend_id", "left_semi").select("user_id", "friend_id")).distinct())
    kept = {name: tables[name].join(keys, keys.columns, "left_anti").select(*tables[name].columns) for name, keys in marks.items()}
    removed = [tables[name].join(keys, keys.columns, "left_semi")
               .groupBy(F.lit(name).alias("table_name"), F.concat_ws(":", *ERASED_KEYS[name]).alias("row_key"))
               .agg(F.count(F.lit(1)).alias("removed_rows")) for name, keys in marks.items()]
    return kept, reduce(DataFrame.unionByName, removed)


# Jobs over a folder of tables.

def merge_duplicates(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Merge movies and people held twice; old and kept ids lie under ``<target>/merged``, row counts under ``reports``."""
    root = (target or work_dir(spark, "merge")).rstrip("/")
    shared_dir(spark)
    names = ("movies", "people", "movie_genres", "movie_cast", "comments", "ratings", "watch_history")
    tables = {n: current_table(spark, folder, root, n) for n in names}
    movie_ids = replaced_ids(tables["movies"], "movie_id").checkpoint(eager=True)
    person_ids = replaced_ids(tables["people"], "person_id").checkpoint(eager=True)
    new, changed = merge_tables(tables, movie_ids, person_ids)
    version = snapshots.new_version()
    (movie_ids.withColumn("table_name", F.lit("movies")).unionByName(person_ids.withColumn("table_name", F.lit("people")))
     .withColumn("version", F.lit(version)).write.mode("append").parquet(f"{root}/merged"))
    snapshots.publish(spark, root, new, version=version)
    stored = snapshots.read_version(spark, root, version)
    counts = {f"{n} changed": c for n, c in changed.items()} | {f"{n} dropped": tables[n].count() - stored[n].count() for n in names}
    store_report(spark, root, ChangeReport(version, counts=counts))
    return merged_movies(stored, movie_ids)


def erase_accounts(spark: SparkSession, folder: str, user_ids: list[int] | None = None, target: str | None = None) -> DataFrame:
    """Erase the given accounts, by default all inactive ones; the removed keys are returned, row counts lie under ``<target>/reports``."""
    root = (target or work_dir(spark, "erase")).rstrip("/")
    tables = {n: current_table(spark, folder, root, n) for n in ERASED_KEYS}
    gone = (tables["users"].where(F.col("is_active").isin("N", "n")).select("user_id").distinct() if user_ids is None
            else spark.createDataFrame([(i,) for i in set(user_ids)], "user_id long"))
    kept, removed = split_accounts(tables, gone)
    version = snapshots.new_version()
    removed.write.parquet(f"{root}/erased/{version}")
    removed = spark.read.parquet(f"{root}/erased/{version}")
    snapshots.publish(spark, root, kept, version=version)
    totals = dict.fromkeys(ERASED_KEYS, 0) | {r.table_name: r.n for r in removed.groupBy("table_name").agg(F.sum("removed_rows").alias("n")).collect()}
    store_report(spark, root, ChangeReport(version, counts=totals))
    return removed.select("table_name", "row_key")


# SQL of the same results, used to cross-check the jobs.

MERGED_MOVIES_SQL = """
WITH m AS (SELECT movie_id AS old, CASE WHEN imdb_id <> '' THEN min(movie_id) OVER (PARTITION BY imdb_id) ELSE movie_id END AS kept FROM movies),
p AS (SELECT person_id AS old, CASE WHEN imdb_id <> '' THEN min(person_id) OVER (PARTITION BY imdb_id) ELSE person_id END AS kept FROM people),
g AS (SELECT kept, count(DISTINCT genre_id) AS n FROM movie_genres JOIN m ON movie_id = old GROUP BY kept),
c AS (SELECT kept, count(*) AS n FROM (SELECT DISTINCT m.kept, coalesce(p.kept, person_id) AS person, cast_role
      FROM movie_cast JOIN m ON movie_id = m.old LEFT JOIN p ON person_id = p.old) GROUP BY kept),
k AS (SELECT kept, count(DISTINCT comment_id) AS n FROM comments JOIN m ON movie_id = old GROUP BY kept),
r AS (SELECT kept, count(DISTINCT user_id) AS n FROM ratings JOIN m ON movie_id = old WHERE score IS NOT NULL GROUP BY kept),
w AS (SELECT kept, count(DISTINCT watch_id) AS n FROM watch_history JOIN m ON movie_id = old GROUP BY kept)
SELECT m.kept AS movie_id, count(*) - 1 AS merged_count, coalesce(any_value(g.n), 0) AS genre_count, coalesce(any_value(c.n), 0) AS credit_count,
       coalesce(any_value(k.n), 0) AS comment_count, coalesce(any_value(r.n), 0) AS rating_count, coalesce(any_value(w.n), 0) AS watch_count
FROM m LEFT JOIN g USING (kept) LEFT JOIN c USING (kept) LEFT JOIN k USING (kept) LEFT JOIN r USING (kept) LEFT JOIN w USING (kept)
GROUP BY m.kept
"""

ERASED_KEYS_SQL = """
WITH RECURSIVE gone AS (SELECT user_id FROM users WHERE is_active IN ('N', 'n')),
d AS (SELECT comment_id FROM comments WHERE user_id IN (FROM gone)
      UNION SELECT c.comment_id FROM comments c JOIN d ON c.parent_comment_id = d.comment_id)
SELECT 'users' AS table_name, CAST(user_id AS VARCHAR) AS row_key FROM gone
UNION SELECT 'friendships', user_id || ':' || friend_id FROM friendships WHERE user_id IN (FROM gone) OR friend_id IN (FROM gone)
UNION SELECT 'comments', CAST(comment_id AS VARCHAR) FROM d
UNION SELECT 'ratings', user_id || ':' || movie_id FROM ratings WHERE user_id IN (FROM gone)
UNION SELECT 'watch_history', CAST(watch_id AS VARCHAR) FROM watch_history WHERE user_id IN (FROM gone)
"""
