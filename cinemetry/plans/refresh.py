"""Bringing the stored catalogue up to date with a new delivery of the title feeds.

Rows that are known by name or feed code keep their ids, new ones are numbered after
the largest. Links are replaced only for movies that the delivery covers. Viewers'
activity is carried forward by reference, and running the same delivery twice
changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetry.operators import changes, snapshots
from cinemetry.operators.ids import number_rows
from cinemetry.plans.load import DEFAULT_AS_OF, kept_credits, needed_people, pick_movies
from cinemetry.plans.script import adopt_tables, version_differences
from cinemetry.session import shared_dir, work_dir
from cinemetry.sources.feeds import Feeds


def add_missing(table: DataFrame, found: DataFrame, key: str, id_col: str) -> DataFrame:
    """The table with the rows of ``found`` whose ``key`` it lacks, numbered after its largest id in key order."""
    new = found.join(table.select(key).distinct(), key, "left_anti")
    top = table.agg(F.coalesce(F.max(id_col), F.lit(0))).first()[0]
    return table.unionByName(number_rows(new, [key], id_col, start=int(top) + 1).select(*table.columns))


def merge_people(people: DataFrame, feed: DataFrame) -> DataFrame:
    """Known people take the feed's name and birth year, new ones are added; ``feed`` holds (nconst, full_name, birth_year)."""
    found = feed.select(F.col("nconst").alias("imdb_id"), F.col("full_name").alias("new_name"), F.col("birth_year").alias("new_year"))
    known = F.col("new_name").isNotNull()
    merged = people.join(found, "imdb_id", "left").select(
        "person_id", "imdb_id", F.when(known, F.col("new_name")).otherwise(F.col("full_name")).alias("full_name"),
        F.when(known, F.col("new_year")).otherwise(F.col("birth_year")).alias("birth_year"))
    return add_missing(merged, found.toDF("imdb_id", "full_name", "birth_year"), "imdb_id", "person_id")


def replace_links(links: DataFrame, covered: DataFrame, fresh: DataFrame) -> DataFrame:
    """Links of ``covered`` movies give way to ``fresh`` ones, all others stay as they are."""
    kept = links.join(covered.select("movie_id"), "movie_id", "left_anti")
    return kept.select(*links.columns).unionByName(fresh.select(*links.columns).distinct())


def refresh_tables(tables: dict[str, DataFrame], feeds: Feeds, as_of: dt.datetime = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The five catalogue tables merged with a delivery."""
    shared_dir(tables["movies"].sparkSession)
    picked = pick_movies(feeds.title_basics, feeds.title_ratings).checkpoint(eager=True)
    credits = kept_credits(feeds.title_principals, picked).checkpoint(eager=True)
    movies = changes.upsert_movies(tables["movies"], picked, F.lit(as_of).cast("timestamp_ntz"))[0].checkpoint(eager=True)
    names = picked.select("tconst", F.explode("genres").alias("name"))
    genres = add_missing(tables["genres"], names.select("name").distinct(), "name", "genre_id").checkpoint(eager=True)
    people = merge_people(tables["people"], needed_people(feeds.name_basics, credits)).checkpoint(eager=True)

    covered = movies.join(picked.select(F.col("tconst").alias("imdb_id")), "imdb_id").select("movie_id", F.col("imdb_id").alias("tconst"))
    genre_ids = genres.groupBy("name").agg(F.min("genre_id").alias("genre_id"))
    person_ids = people.groupBy(F.col("imdb_id").alias("nconst")).agg(F.min("person_id").alias("person_id"))
    return {"genres": genres, "people": people, "movies": movies,
            "movie_genres": replace_links(tables["movie_genres"], covered, covered.join(names, "tconst").join(genre_ids, "name")),
            "movie_cast": replace_links(tables["movie_cast"], covered, covered.join(credits, "tconst").join(person_ids, "nconst"))}


def named_links(tables: dict[str, DataFrame]) -> DataFrame:
    """(movie_id, link, target_id, name): the distinct genre and credit links with the names they lead to."""
    genres = tables["movie_genres"].distinct().join(tables["genres"], "genre_id", "left").select(
        "movie_id", F.lit("genre").alias("link"), F.col("genre_id").alias("target_id"), "name")
    people = tables["movie_cast"].distinct().join(tables["people"].select("person_id", "full_name"), "person_id", "left").select(
        "movie_id", F.col("cast_role").alias("link"), F.col("person_id").alias("target_id"), F.col("full_name").alias("name"))
    return genres.unionByName(people)


def refresh_catalogue(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF, target: str | None = None) -> DataFrame:
    """Publish the refreshed catalogue as a new version and return its links.

    With ``target``, a folder of published versions, the latest one there is
    refreshed; without it, the tables of ``folder``. The numbers of rows added,
    updated and removed lie under ``<target>/refreshed``.
    """
    root = target or work_dir(spark, "refresh")
    before = snapshots.latest_version(spark, root) or adopt_tables(spark, folder, root)
    version, _ = snapshots.publish(spark, root, refresh_tables(snapshots.read_version(spark, root, before), Feeds(spark, folder), as_of))
    (version_differences(spark, root, before, version).groupBy("table_name", "change").count()
     .withColumn("version", F.lit(version)).coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/refreshed"))
    return named_links(snapshots.read_version(spark, root, version))
