"""Data-quality jobs over a folder of catalogue tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetry.operators import quality
from cinemetry.schema import FOREIGN_KEYS, ROW_RULES, TABLES, row_key_expr
from cinemetry.session import work_dir
from cinemetry.sources import Tables

# Tables of a stored catalogue that the checks read.
CHECKED_TABLES = ("genres", "movies", "movie_genres", "users", "friendships", "comments",
                  "ratings", "watch_history")


def catalogue_tables(spark: SparkSession, folder: str, names=CHECKED_TABLES) -> dict[str, DataFrame]:
    t = Tables(spark, folder)
    return {name: t.get(name) for name in names}


def _report(df: DataFrame | None, spark: SparkSession, with_missing: bool = False) -> DataFrame:
    if df is not None:
        return df
    schema = "table_name string, rule string, row_key string" + (", missing_id bigint" if with_missing else "")
    return spark.createDataFrame([], schema)


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return _report(quality.not_null_violations(catalogue_tables(spark, folder)), spark)


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.key_duplicates(catalogue_tables(spark, folder))


def check_row_rules(spark: SparkSession, folder: str) -> DataFrame:
    return _report(quality.row_rule_violations(catalogue_tables(spark, folder)), spark)


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return _report(quality.foreign_key_violations(catalogue_tables(spark, folder)), spark, True)


def check_types_lengths(spark: SparkSession, folder: str) -> DataFrame:
    return _report(quality.length_violations(catalogue_tables(spark, folder)), spark)


def check_delete_restrict(spark: SparkSession, folder: str, status: str = "archived") -> DataFrame:
    """Child rows that forbid deleting the movies whose status is exactly ``status``."""
    tables = catalogue_tables(spark, folder, ("movie_genres", "comments", "ratings", "watch_history"))
    doomed = Tables(spark, folder).movies.where(F.col("status") == status)
    return _report(quality.delete_blockers(tables, doomed), spark)


def validate_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """The combined report; it is also written to a new folder under the shared folder."""
    report = quality.violations(catalogue_tables(spark, folder))
    path = work_dir(spark, "validation-report")
    report.write.parquet(path)
    return spark.read.parquet(path)


def quarantine_bad_viewings(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the viewing log: bad rows go to a quarantine table with their failed rules.

    The judged log is stored first, so the joins behind the verdicts run once.
    """
    t = Tables(spark, folder)
    base = work_dir(spark, "viewings")
    quality.judge_viewings(t.watch_history, t.users, t.movies).write.parquet(f"{base}/judged")
    good, bad = quality.split_judged(spark.read.parquet(f"{base}/judged"))
    bad.write.parquet(f"{base}/quarantine")
    good.write.parquet(f"{base}/clean")
    return spark.read.parquet(f"{base}/clean")


# SQL statements of the same results, built from the declared rules.

def _sql_key(name: str) -> str:
    return row_key_expr(TABLES[name]).replace("AS STRING", "AS VARCHAR")


def _not_null_sql() -> str:
    parts = []
    for name in CHECKED_TABLES:
        for c in TABLES[name].columns:
            if c.required:
                empty = f"{c.name} IS NULL" + (f" OR length({c.name}) = 0" if c.dtype.typeName() == "string" else "")
                parts.append(f"SELECT '{name}' AS table_name, 'nn_{name}_{c.name}' AS rule, "
                             f"{_sql_key(name)} AS row_key FROM {name} WHERE {empty}")
    return "\nUNION\n".join(parts)


def _unique_sql() -> str:
    parts = []
    for name in CHECKED_TABLES:
        t = TABLES[name]
        for rule, cols in {t.primary_key_rule: t.primary_key, **t.unique_keys}.items():
            key = " || ':' || ".join(f"CAST({c} AS VARCHAR)" for c in cols)
            present = " AND ".join(f"{c} IS NOT NULL" for c in cols)
            parts.append(f"SELECT '{name}' AS table_name, '{rule}' AS rule, {key} AS key_value, "
                         f"count(*) AS occurrences FROM {name} WHERE {present} "
                         f"GROUP BY {', '.join(cols)} HAVING count(*) > 1")
    return "\nUNION ALL\n".join(parts)


def _row_rules_sql() -> str:
    return "\nUNION\n".join(
        f"SELECT '{table}' AS table_name, '{rule}' AS rule, {_sql_key(table)} AS row_key "
        f"FROM {table} WHERE NOT ({pred})"
        for rule, table, pred in ROW_RULES if table in CHECKED_TABLES)


def _foreign_keys_sql() -> str:
    return "\nUNION\n".join(
        f"SELECT '{fk.table}' AS table_name, '{fk.rule}' AS rule, {_sql_key(fk.table)} AS row_key, "
        f"CAST({fk.column} AS BIGINT) AS missing_id FROM {fk.table} c WHERE {fk.column} IS NOT NULL "
        f"AND NOT EXISTS (SELECT 1 FROM {fk.parent} p WHERE p.{fk.parent_column} = c.{fk.column})"
        for fk in FOREIGN_KEYS if fk.table in CHECKED_TABLES and fk.parent in CHECKED_TABLES)


def _lengths_sql() -> str:
    parts = []
    for name in CHECKED_TABLES:
        for c in TABLES[name].columns:
            if c.max_chars is not None:
                parts.append(f"SELECT '{name}' AS table_name, 'len_{name}_{c.name}' AS rule, "
                             f"{_sql_key(name)} AS row_key FROM {name} WHERE length({c.name}) > {c.max_chars}")
            if c.max_digits is not None:
                parts.append(f"SELECT '{name}' AS table_name, 'digits_{name}_{c.name}' AS rule, "
                             f"{_sql_key(name)} AS row_key FROM {name} "
                             f"WHERE abs({c.name}) >= {10 ** c.max_digits}")
    return "\nUNION\n".join(parts)


def _delete_restrict_sql() -> str:
    return "\nUNION\n".join(
        f"SELECT '{fk.table}' AS table_name, '{fk.rule}' AS rule, {_sql_key(fk.table)} AS row_key "
        f"FROM {fk.table} WHERE {fk.column} IN (SELECT movie_id FROM movies WHERE status = 'archived')"
        for fk in FOREIGN_KEYS if fk.parent == "movies" and fk.table in CHECKED_TABLES)


NOT_NULL_VIOLATIONS_SQL = _not_null_sql()
KEY_DUPLICATES_SQL = _unique_sql()
ROW_RULE_VIOLATIONS_SQL = _row_rules_sql()
FOREIGN_KEY_VIOLATIONS_SQL = _foreign_keys_sql()
LENGTH_VIOLATIONS_SQL = _lengths_sql()
DELETE_BLOCKERS_SQL = _delete_restrict_sql()
ALL_VIOLATIONS_SQL = "\nUNION\n".join([
    f"SELECT * FROM ({NOT_NULL_VIOLATIONS_SQL})",
    f"SELECT * FROM ({ROW_RULE_VIOLATIONS_SQL})",
    f"SELECT * FROM ({LENGTH_VIOLATIONS_SQL})",
    f"SELECT table_name, rule, row_key FROM ({FOREIGN_KEY_VIOLATIONS_SQL})",
    f"SELECT table_name, rule, key_value AS row_key FROM ({KEY_DUPLICATES_SQL})",
])

CLEAN_VIEWINGS_SQL = """
SELECT DISTINCT w.* FROM watch_history w
WHERE w.user_id IS NOT NULL AND w.movie_id IS NOT NULL AND w.watched_at IS NOT NULL
  AND (w.seconds_watched IS NULL OR w.seconds_watched >= 0)
  AND w.user_id IN (SELECT user_id FROM users) AND w.movie_id IN (SELECT movie_id FROM movies)
"""
