"""The catalogue's search index: which movies have a word in their title, genres or credits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetry.session import work_dir
from cinemetry.sources import Tables

# Letters, marks and digits of any script; everything else separates words.
WORD = r"[\p{L}\p{M}\p{N}]+"


def words(text: F.Column) -> F.Column:
    """The words of a text in lower case, repeated ones included."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower)


def search_index(movies: DataFrame, genres: DataFrame, movie_genres: DataFrame, people: DataFrame, movie_cast: DataFrame) -> DataFrame:
    """(word, movie_id, field, hits): how often a word occurs in a movie's title, genre names or credited names.

    A genre or person counts once a movie, however many links lead to it. Links
    to or of unknown rows give nothing.
    """
    def linked(links: DataFrame, table: DataFrame, key: str, name: str, field: str) -> DataFrame:
        pairs = links.select("movie_id", key).distinct().join(movies.select("movie_id"), "movie_id", "left_semi")
        return pairs.join(table.select(key, name), key).select("movie_id", F.lit(field).alias("field"), F.col(name).alias("text"))

    texts = (movies.select("movie_id", F.lit("title").alias("field"), F.col("title").alias("text"))
             .unionByName(linked(movie_genres, genres, "genre_id", "name", "genre"))
             .unionByName(linked(movie_cast, people, "person_id", "full_name", "person")))
    return (texts.select(F.explode(words(F.col("text"))).alias("word"), "movie_id", "field")
            .groupBy("word", "movie_id", "field").agg(F.count(F.lit(1)).alias("hits")))


def write_index(index: DataFrame, path: str) -> None:
    """Store the index in word order, so that a filter on a word skips all files but those that hold it.

    The movie is part of the order, which lets a very common word span several files.
    """
    index.repartitionByRange("word", "movie_id").sortWithinPartitions("word", "movie_id").write.parquet(path)


def find_word(spark: SparkSession, path: str, word: str) -> DataFrame:
    """Entries of a stored index for one word, in any letter case."""
    return spark.read.parquet(path).where(F.col("word") == F.lower(F.lit(word)))


def build_search_index(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    path = target or work_dir(spark, "search-index")
    write_index(search_index(t.movies, t.genres, t.movie_genres, t.people, t.movie_cast), path)
    return spark.read.parquet(path)


# SQL of the same result, used to cross-check the job.

SEARCH_INDEX_SQL = r"""
WITH texts AS (
  SELECT movie_id, 'title' AS field, title AS text FROM movies
  UNION ALL SELECT movie_id, 'genre', name FROM (SELECT DISTINCT movie_id, genre_id FROM movie_genres) JOIN genres USING (genre_id)
  UNION ALL SELECT movie_id, 'person', full_name FROM (SELECT DISTINCT movie_id, person_id FROM movie_cast) JOIN people USING (person_id))
SELECT word, movie_id, field, count(*) AS hits
FROM (SELECT movie_id, field, lower(unnest(regexp_extract_all(text, '[\p{L}\p{M}\p{N}]+'))) AS word FROM texts)
WHERE movie_id IN (SELECT movie_id FROM movies) GROUP BY ALL
"""
