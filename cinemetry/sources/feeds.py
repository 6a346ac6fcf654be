"""The four raw title feeds, read as text by header name.

Feeds arrive either as the published gzipped, tab-separated files with a header
(``title.basics.tsv.gz``) or already landed as Parquet with every column as
text (``title_basics.parquet``). Gzip files cannot be split, so a landed copy
is preferred; :func:`land_feed` makes one with a parallel layout.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Columns the load reads from each feed; the files carry more, so columns are
# always chosen by header name, never by position.
FEED_COLUMNS = {
    "title_basics": ["tconst", "titleType", "primaryTitle", "originalTitle", "isAdult", "startYear",
                     "endYear", "runtimeMinutes", "genres"],
    "title_ratings": ["tconst", "averageRating", "numVotes"],
    "title_principals": ["tconst", "ordering", "nconst", "category", "job", "characters"],
    "name_basics": ["nconst", "primaryName", "birthYear", "deathYear", "primaryProfession",
                    "knownForTitles"],
}

# Without these a feed cannot be loaded; other columns may be missing.
NEEDED_COLUMNS = {
    "title_basics": {"tconst", "titleType", "primaryTitle", "startYear", "runtimeMinutes", "genres"},
    "title_ratings": {"tconst", "numVotes"},
    "title_principals": {"tconst", "nconst", "category"},
    "name_basics": {"nconst", "primaryName", "birthYear"},
}

# A text that never occurs in a feed: with it as the reader's null marker,
# empty fields stay empty text instead of turning into nulls.
_NO_NULL_MARKER = "\u0001\u0002"


def read_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read a tab-separated file with a header, every column as text.

    Quote handling is switched off: a stray leading quote in a title must not
    swallow the following lines.
    """
    return (spark.read
            .option("sep", "\t")
            .option("header", True)
            .option("quote", "")
            .option("inferSchema", False)
            .option("nullValue", _NO_NULL_MARKER)
            .option("encoding", "UTF-8")
            .csv(path))


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One feed by name: landed Parquet when present, else the gzipped TSV file.

    A feed that lacks a needed column is refused: read as nulls, it would give an
    empty catalogue.
    """
    base = folder.rstrip("/")
    try:
        df = spark.read.parquet(f"{base}/{name}.parquet")
    except AnalysisException:
        df = read_tsv(spark, f"{base}/{name.replace('_', '.')}.tsv.gz")
    missing = NEEDED_COLUMNS.get(name, set()) - set(df.columns)
    if missing:
        raise ValueError(f"feed {name} lacks {', '.join(sorted(missing))}")
    wanted = [c for c in FEED_COLUMNS.get(name, df.columns) if c in df.columns]
    return df.select(*wanted)


def land_feed(spark: SparkSession, tsv_path: str, target: str, partitions: int) -> int:
    """Copy a gzipped feed to Parquet spread over ``partitions`` files; returns rows written."""
    df = read_tsv(spark, tsv_path).repartition(partitions)
    df.write.parquet(target)
    return spark.read.parquet(target).count()


class Feeds:
    """Lazy access to the feeds of one folder: ``Feeds(spark, path).title_basics``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name not in FEED_COLUMNS:
            raise AttributeError(name)
        return read_feed(self.spark, self.folder, name)
