"""Feed validation and schema conforming of incoming batches."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetry.functions.numbers import parse_int
from cinemetry.operators.changes import fill_defaults
from cinemetry.schema import TABLES
from cinemetry.session import work_dir
from cinemetry.sources.feeds import Feeds

UNKNOWN = "\\N"

# Checked feed columns: (feed, column, kind). Integers must parse as the loader
# parses them; a genre list must not contain an empty name.
CHECKED_COLUMNS = [
    ("title_basics", "startYear", "int"),
    ("title_basics", "runtimeMinutes", "int"),
    ("title_basics", "genres", "list"),
    ("title_ratings", "numVotes", "int"),
    ("name_basics", "birthYear", "int"),
]


def _unknown(c: F.Column) -> F.Column:
    return c.isNull() | (c == UNKNOWN) | (c == "")


def _malformed(c: F.Column, kind: str) -> F.Column:
    if kind == "int":
        bad = parse_int(c).isNull()
    else:
        bad = F.array_contains(F.split(c, ","), "")
    return ~_unknown(c) & bad


def parse_report(feeds: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """(report, quarantine) over the raw feeds.

    The report has one row per checked column: rows, unknown, malformed and
    duplicate_keys (rows beyond the first of each repeated first-column
    value). Each feed is scanned once: all its checks are conditional counts
    of one aggregate. The quarantine holds (feed, column_name, raw_value) of
    every malformed value.
    """
    reports, bad = [], []
    for feed, df in feeds.items():
        checks = [(col, kind) for f, col, kind in CHECKED_COLUMNS if f == feed]
        if not checks:
            continue
        key = df.columns[0]
        aggs = [F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("keys")]
        for col, kind in checks:
            aggs += [F.sum(F.when(_unknown(F.col(col)), 1).otherwise(0)).alias(f"u_{col}"),
                     F.sum(F.when(_malformed(F.col(col), kind), 1).otherwise(0)).alias(f"m_{col}")]
        summary = df.agg(*aggs)
        rows = F.array(*[F.struct(F.lit(col).alias("column_name"),
                                  F.col(f"u_{col}").cast("long").alias("unknown"),
                                  F.col(f"m_{col}").cast("long").alias("malformed")) for col, _ in checks])
        reports.append(summary.select(F.lit(feed).alias("feed"), "rows",
                                      (F.col("rows") - F.col("keys")).alias("duplicate_keys"),
                                      F.inline(rows))
                       .select("feed", "column_name", "rows", "unknown", "malformed", "duplicate_keys"))
        failed = F.filter(F.array(*[F.when(_malformed(F.col(col), kind),
                                           F.struct(F.lit(col).alias("column_name"),
                                                    F.col(col).alias("raw_value")))
                                    for col, kind in checks]), lambda x: x.isNotNull())
        bad.append(df.select(F.lit(feed).alias("feed"), F.explode(failed).alias("x"))
                   .select("feed", "x.column_name", "x.raw_value"))
    return _union(reports), _union(bad)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def conform(batch: DataFrame, table: str, as_of: F.Column | None = None) -> DataFrame:
    """Give a batch the declared columns, types and column descriptions.

    Omitted columns take their defaults; empty text becomes null (a database
    stores '' as null); text in number or time columns is converted with
    ``try_cast``, so unparseable values become null instead of failing the job.
    The description of each column travels in its metadata (``comment``).
    """
    filled = fill_defaults(batch, table, as_of, cast=False)
    out = []
    for c in TABLES[table].columns:
        value = F.col(c.name)
        if c.dtype.typeName() == "string":
            value = F.when(value.cast("string") != "", value.cast("string"))
        else:
            value = value.try_cast(c.dtype)
        out.append(value.alias(c.name, metadata={"comment": c.comment or ""}))
    return filled.select(*out)


def feed_parse_report(spark: SparkSession, folder: str) -> DataFrame:
    feeds = Feeds(spark, folder)
    report, quarantine = parse_report({name: getattr(feeds, name)
                                       for name in ("title_basics", "title_ratings", "name_basics")})
    base = work_dir(spark, "feed-report")
    quarantine.write.parquet(f"{base}/quarantine")
    report.write.parquet(f"{base}/report")
    return spark.read.parquet(f"{base}/report")


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Raw feed movies conformed to the movies table: text converted, defaults filled."""
    basics = Feeds(spark, folder).title_basics.where(F.col("titleType") == "movie")
    batch = basics.select(F.col("tconst").alias("imdb_id"), F.col("primaryTitle").alias("title"),
                          F.col("startYear").alias("release_year"),
                          F.col("runtimeMinutes").alias("runtime_min"))
    return conform(batch, "movies")


_INT = "CASE WHEN regexp_matches({c}, '^\\s*[+-]?[0-9]+\\s*$') THEN TRY_CAST(trim({c}, ' \t\n\r\x0B\x0C') AS BIGINT) END"


def _report_sql() -> str:
    parts = []
    for feed, col, kind in CHECKED_COLUMNS:
        unknown = f"({col} IS NULL OR {col} = '\\N' OR {col} = '')"
        bad = (f"({_INT.format(c=col)}) IS NULL" if kind == "int"
               else f"list_contains(string_split({col}, ','), '')")
        key = {"title_basics": "tconst", "title_ratings": "tconst", "name_basics": "nconst"}[feed]
        parts.append(f"SELECT '{feed}' AS feed, '{col}' AS column_name, count(*) AS rows, "
                     f"count(*) FILTER (WHERE {unknown}) AS unknown, "
                     f"count(*) FILTER (WHERE NOT {unknown} AND {bad}) AS malformed, "
                     f"count(*) - count(DISTINCT {key}) AS duplicate_keys FROM {feed}")
    return "\nUNION ALL\n".join(parts)


PARSE_REPORT_SQL = _report_sql()
