"""Integrity rules as data-quality jobs.

Each check returns the violating rows as (table_name, rule, row_key[, ...]),
one row per distinct violation. A writer refuses a batch while any check
returns a row. Rules come from :mod:`cinemetry.schema`; rules whose table is
not supplied are skipped.

All rules of one kind are evaluated in a single scan per table: a row yields
an array of the rule names it breaks, which is exploded, so adding a rule adds
no pass over the data. Foreign keys are anti joins against the parent's key
column only; adaptive execution broadcasts small parents and splits skewed
child keys for large ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetry.schema import FOREIGN_KEYS, ROW_RULES, TABLES, row_key_expr
from cinemetry.schema import Column as Declared

REPORT_COLUMNS = ["table_name", "rule", "row_key"]


def _union(frames: list[DataFrame | None]) -> DataFrame | None:
    frames = [f for f in frames if f is not None]
    if not frames:
        return None
    return reduce(lambda a, b: a.unionByName(b), frames)


def _rule_rows(name: str, df: DataFrame, failures: list[F.Column]) -> DataFrame | None:
    """Explode an array of (possibly null) failed-rule names into report rows."""
    if not failures:
        return None
    broken = F.filter(F.array(*failures), lambda r: r.isNotNull())
    return (df.select(F.expr(row_key_expr(TABLES[name])).alias("row_key"), F.explode(broken).alias("rule"))
            .select(F.lit(name).alias("table_name"), "rule", "row_key"))


def _empty(c: Declared) -> F.Column:
    col = F.col(c.name)
    if c.dtype.typeName() == "string":
        return col.isNull() | (F.length(col) == 0)
    return col.isNull()


def not_null_violations(tables: dict[str, DataFrame]) -> DataFrame | None:
    """Required columns that are null or, for text, empty. Rule nn_<table>_<column>."""
    frames = []
    for name, df in tables.items():
        table = TABLES.get(name)
        if table is None:
            continue
        failures = [F.when(_empty(c), F.lit(f"nn_{name}_{c.name}")) for c in table.columns if c.required]
        frames.append(_rule_rows(name, df, failures))
    out = _union(frames)
    return out.distinct() if out is not None else None


def key_duplicates(tables: dict[str, DataFrame]) -> DataFrame | None:
    """Primary and unique key values held by two or more rows (null keys skipped).

    Returns (table_name, rule, key_value, occurrences).
    """
    frames = []
    for name, df in tables.items():
        table = TABLES.get(name)
        if table is None:
            continue
        keys = {table.primary_key_rule: table.primary_key, **table.unique_keys}
        for rule, cols in keys.items():
            present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
            counted = (df.where(present).groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences"))
                       .where(F.col("occurrences") > 1))
            frames.append(counted.select(
                F.lit(name).alias("table_name"), F.lit(rule).alias("rule"),
                F.concat_ws(":", *[F.col(c).cast("string") for c in cols]).alias("key_value"),
                "occurrences"))
    return _union(frames)


def row_rule_violations(tables: dict[str, DataFrame]) -> DataFrame | None:
    """List, range and two-column rules; only a false rule fails, unknown passes."""
    frames = []
    for name, df in tables.items():
        if name not in TABLES:
            continue
        failures = [F.when(~F.expr(pred), F.lit(rule)) for rule, table, pred in ROW_RULES if table == name]
        frames.append(_rule_rows(name, df, failures))
    out = _union(frames)
    return out.distinct() if out is not None else None


def length_violations(tables: dict[str, DataFrame]) -> DataFrame | None:
    """Text longer than its character limit (len_...) or integers wider than their digits (digits_...)."""
    frames = []
    for name, df in tables.items():
        table = TABLES.get(name)
        if table is None:
            continue
        failures = []
        for c in table.columns:
            if c.max_chars is not None:
                failures.append(F.when(F.length(c.name) > c.max_chars, F.lit(f"len_{name}_{c.name}")))
            if c.max_digits is not None:
                failures.append(F.when(F.abs(F.col(c.name).cast("long")) >= 10 ** c.max_digits,
                                       F.lit(f"digits_{name}_{c.name}")))
        frames.append(_rule_rows(name, df, failures))
    out = _union(frames)
    return out.distinct() if out is not None else None


def dangling_rows(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-null reference matches no parent row.

    The distinct references are compared with the parents' keys, and only the
    missing ones, normally few, are looked up in the child table: its rows are not
    shuffled, however often one parent is referred to.
    """
    known = parent.select(F.col(parent_column).alias("_ref"))
    missing = (child.where(F.col(column).isNotNull()).select(F.col(column).alias("_missing")).distinct()
               .join(known, F.col("_missing") == F.col("_ref"), "left_anti"))
    return child.join(missing, F.col(column) == F.col("_missing"), "left_semi")


def foreign_key_violations(tables: dict[str, DataFrame]) -> DataFrame | None:
    """Child rows whose non-null reference matches no parent row.

    Returns (table_name, rule, row_key, missing_id).
    """
    frames = []
    for fk in FOREIGN_KEYS:
        if fk.table not in tables or fk.parent not in tables:
            continue
        dangling = dangling_rows(tables[fk.table], fk.column, tables[fk.parent], fk.parent_column)
        frames.append(dangling.select(
            F.lit(fk.table).alias("table_name"), F.lit(fk.rule).alias("rule"),
            F.expr(row_key_expr(TABLES[fk.table])).alias("row_key"),
            F.col(fk.column).cast("long").alias("missing_id")))
    out = _union(frames)
    return out.distinct() if out is not None else None


def delete_blockers(tables: dict[str, DataFrame], doomed_movies: DataFrame) -> DataFrame | None:
    """Child rows that still refer to movies about to be deleted (no reference cascades)."""
    keys = doomed_movies.select(F.col("movie_id").alias("_ref")).distinct()
    frames = []
    for fk in FOREIGN_KEYS:
        if fk.parent != "movies" or fk.table not in tables:
            continue
        child = tables[fk.table]
        blocked = child.join(keys, F.col(fk.column) == F.col("_ref"), "left_semi")
        frames.append(blocked.select(
            F.lit(fk.table).alias("table_name"), F.lit(fk.rule).alias("rule"),
            F.expr(row_key_expr(TABLES[fk.table])).alias("row_key")))
    out = _union(frames)
    return out.distinct() if out is not None else None


def row_failures(name: str) -> list[F.Column]:
    """Every per-row rule of a table as a (possibly null) failed-rule name."""
    table = TABLES[name]
    failures = [F.when(_empty(c), F.lit(f"nn_{name}_{c.name}")) for c in table.columns if c.required]
    failures += [F.when(~F.expr(pred), F.lit(rule)) for rule, t, pred in ROW_RULES if t == name]
    for c in table.columns:
        if c.max_chars is not None:
            failures.append(F.when(F.length(c.name) > c.max_chars, F.lit(f"len_{name}_{c.name}")))
        if c.max_digits is not None:
            failures.append(F.when(F.abs(F.col(c.name).cast("long")) >= 10 ** c.max_digits,
                                   F.lit(f"digits_{name}_{c.name}")))
    return failures


def row_violations(tables: dict[str, DataFrame]) -> DataFrame | None:
    """Not-null, row and length rules in one pass per table."""
    return _union([_rule_rows(name, df, row_failures(name)) for name, df in tables.items() if name in TABLES])


def violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One report over every rule: (table_name, rule, row_key), each violation once.

    Not-null, row and length rules share one pass per table; references and key
    uniqueness read key columns only; a single distinct at the end removes repeats.
    """
    parts = [row_violations(tables)]
    dangling = foreign_key_violations(tables)
    if dangling is not None:
        parts.append(dangling.select(*REPORT_COLUMNS))
    dup = key_duplicates(tables)
    if dup is not None:
        parts.append(dup.select("table_name", "rule", F.col("key_value").alias("row_key")))
    return _union(parts).distinct()


class ValidationError(Exception):
    """Raised when a batch breaks a rule; ``report_path`` holds the violations."""

    def __init__(self, count: int, report_path: str | None):
        super().__init__(f"{count} violations; report at {report_path}")
        self.count = count
        self.report_path = report_path


def refuse_if_invalid(tables: dict[str, DataFrame], report_path: str | None = None) -> int:
    """Write the violation report (when a path is given) and raise if it has any row."""
    report = violations(tables)
    if report_path:
        report.write.parquet(report_path)
        report = report.sparkSession.read.parquet(report_path)
    count = report.count()
    if count:
        raise ValidationError(count, report_path)
    return 0


# The viewing log cleaner.

VIEWING_RULES = [
    ("nn_watch_history_user_id", "user_id IS NULL"),
    ("nn_watch_history_movie_id", "movie_id IS NULL"),
    ("nn_watch_history_watched_at", "watched_at IS NULL"),
    ("ck_watch_seconds", "seconds_watched < 0"),
    ("fk_watch_user", "user_id IS NOT NULL AND NOT _user_known"),
    ("fk_watch_movie", "movie_id IS NOT NULL AND NOT _movie_known"),
]


def judge_viewings(watch_history: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Every viewing with the list of rules it fails, as ``failed_rules``.

    Parents are reduced to flagged key lists before the joins, so the viewing
    log is joined on keys only.
    """
    known_users = users.select("user_id").distinct().withColumn("_user_known", F.lit(True))
    known_movies = movies.select("movie_id").distinct().withColumn("_movie_known", F.lit(True))
    flagged = (watch_history.join(known_users, "user_id", "left")
               .join(known_movies, "movie_id", "left")
               .fillna(False, ["_user_known", "_movie_known"]))
    failed = F.filter(F.array(*[F.when(F.expr(cond), F.lit(rule)) for rule, cond in VIEWING_RULES]),
                      lambda r: r.isNotNull())
    return flagged.select(*watch_history.columns, failed.alias("failed_rules"))


def split_judged(judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good, bad): one copy of each good viewing, and bad rows with their failed rules."""
    good = judged.where(F.size("failed_rules") == 0).drop("failed_rules").dropDuplicates(["watch_id"])
    return good, judged.where(F.size("failed_rules") > 0)


def split_viewings(watch_history: DataFrame, users: DataFrame, movies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Judge the viewings and split them in one plan; for large logs, store the judged rows in between."""
    return split_judged(judge_viewings(watch_history, users, movies))
