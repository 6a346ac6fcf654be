"""Batch data changes: checked inserts, updates, deletes, upserts and appends.

Stored tables are immutable Parquet, so each change computes the new state of
a table as a DataFrame; :mod:`cinemetry.operators.snapshots` publishes it.
Conditions follow SQL: a row whose condition is unknown (null) is neither
updated nor deleted.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetry.operators import quality
from cinemetry.operators.ids import number_rows
from cinemetry.schema import FOREIGN_KEYS, TABLES, row_key_expr


def update_where(df: DataFrame, condition: Column, assignments: dict[str, Column]) -> DataFrame:
    """``UPDATE t SET c = v WHERE condition``: other rows keep their values."""
    hit = F.coalesce(condition, F.lit(False))
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()})


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """``DELETE FROM t WHERE condition``: rows where the condition is null stay."""
    return df.where(~F.coalesce(condition, F.lit(False)))


def delete_referencing(child: DataFrame, column: str, keys: DataFrame, key: str) -> DataFrame:
    """Child rows that survive the removal of parents ``keys``: an anti join on the key only."""
    return child.join(keys.select(F.col(key).alias("_gone")).distinct(),
                      F.col(column) == F.col("_gone"), "left_anti")


def fill_defaults(batch: DataFrame, table: str, as_of: Column | None = None, cast: bool = True) -> DataFrame:
    """Give a batch the declared columns, filling *omitted* ones with their defaults.

    A column present in the batch keeps its values, nulls included (cast to the
    declared type unless ``cast`` is false). Time defaults use ``as_of`` (the
    current local time when not given).
    """
    now = as_of if as_of is not None else F.localtimestamp()
    cols = []
    for c in TABLES[table].columns:
        if c.name in batch.columns:
            cols.append((F.col(c.name).cast(c.dtype) if cast else F.col(c.name)).alias(c.name))
        elif c.default is None:
            cols.append(F.lit(None).cast(c.dtype).alias(c.name))
        elif c.default == "localtimestamp()":
            cols.append(now.cast(c.dtype).alias(c.name))
        else:
            cols.append(F.expr(c.default).cast(c.dtype).alias(c.name))
    return batch.select(*cols)


def insert_violations(batch: dict[str, DataFrame], existing: dict[str, DataFrame]) -> DataFrame | None:
    """Rule violations that inserting ``batch`` into ``existing`` would cause.

    Only the new rows are checked: their own rules, their keys against the
    existing keys (semi joins on key columns) and among themselves, and their
    references against the existing parents plus the parents in the batch.
    Existing rows are never rescanned beyond their key columns.
    """
    frames = [quality.not_null_violations(batch), quality.row_rule_violations(batch),
              quality.length_violations(batch)]
    dup = quality.key_duplicates(batch)
    if dup is not None:
        frames.append(dup.select("table_name", "rule", F.col("key_value").alias("row_key")))
    for name, rows in batch.items():
        table = TABLES[name]
        if name not in existing:
            continue
        for rule, cols in {table.primary_key_rule: table.primary_key, **table.unique_keys}.items():
            clash = rows.join(existing[name].select(*cols).distinct(), list(cols), "left_semi")
            frames.append(clash.select(F.lit(name).alias("table_name"), F.lit(rule).alias("rule"),
                                       F.concat_ws(":", *[F.col(c).cast("string") for c in cols])
                                       .alias("row_key")))
    for fk in FOREIGN_KEYS:
        if fk.table not in batch:
            continue
        parents = [t.select(F.col(fk.parent_column).alias("_ref"))
                   for t in (existing.get(fk.parent), batch.get(fk.parent)) if t is not None]
        if not parents:
            continue
        known = reduce(lambda a, b: a.unionByName(b), parents).distinct()
        dangling = (batch[fk.table].where(F.col(fk.column).isNotNull())
                    .join(known, F.col(fk.column) == F.col("_ref"), "left_anti"))
        frames.append(dangling.select(F.lit(fk.table).alias("table_name"), F.lit(fk.rule).alias("rule"),
                                      F.expr(row_key_expr(TABLES[fk.table])).alias("row_key")))
    frames = [f for f in frames if f is not None]
    return reduce(lambda a, b: a.unionByName(b), frames).distinct() if frames else None


def free_id(tables: dict[str, DataFrame], name: str) -> int:
    """The first id above all that a table holds and all that other tables refer to.

    References to rows that are gone, or that never came, may lie above the table's own
    ids. A new row that took such an id would get their links and activity.
    """
    key = TABLES[name].primary_key[0]
    used = [(name, key)] + [(fk.table, fk.column) for fk in FOREIGN_KEYS if fk.parent == name and fk.table in tables]
    tops = [tables[table].agg(F.max(column).alias("top")) for table, column in used]
    return int(reduce(DataFrame.unionByName, tops).agg(F.coalesce(F.max("top"), F.lit(0)) + 1).first()[0])


def latest_per_key(df: DataFrame, keys: list[str], order: list[str], columns: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` values (an aggregate, so
    partial aggregation combines rows before the shuffle)."""
    best = df.groupBy(*keys).agg(F.max(F.struct(*order, *[c for c in columns if c not in order]))
                                 .alias("_b"))
    return best.select(*keys, *[F.col(f"_b.{c}").alias(c) for c in columns])


def upsert_movies(movies: DataFrame, feed: DataFrame, as_of: Column) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Merge feed movies into the movie table.

    ``feed`` holds (tconst, title, year, runtime, votes). Known imdb ids take the
    feed's title, year and runtime; new ones are numbered after the largest
    movie_id by votes (descending, ties by tconst) with default attributes.
    Returns (new table, updated rows, added rows).
    """
    f = feed.select("tconst", F.col("title").alias("f_title"), F.col("year").alias("f_year"),
                    F.col("runtime").alias("f_runtime"), "votes")
    joined = movies.join(f, movies.imdb_id == f.tconst, "left")
    updated_flag = F.col("tconst").isNotNull()
    refreshed = joined.select(
        "movie_id", "imdb_id",
        F.when(updated_flag, F.col("f_title")).otherwise(F.col("title")).alias("title"),
        F.when(updated_flag, F.col("f_year")).otherwise(F.col("release_year")).alias("release_year"),
        F.when(updated_flag, F.col("f_runtime")).otherwise(F.col("runtime_min")).alias("runtime_min"),
        "quality", "status", "added_at", updated_flag.alias("_updated"))
    new = f.join(movies.select(F.col("imdb_id").alias("tconst")), "tconst", "left_anti")
    top = movies.agg(F.coalesce(F.max("movie_id"), F.lit(0))).first()[0]
    numbered = number_rows(new, [F.desc("votes"), F.asc("tconst")], "movie_id", start=int(top) + 1)
    added = fill_defaults(numbered.select("movie_id", F.col("tconst").alias("imdb_id"),
                                          F.col("f_title").alias("title"),
                                          F.col("f_year").alias("release_year"),
                                          F.col("f_runtime").alias("runtime_min")), "movies", as_of)
    table = refreshed.drop("_updated").unionByName(added)
    return table, refreshed.where("_updated").drop("_updated"), added


def staged_rows(staged: DataFrame, keep_step: int) -> DataFrame:
    """Rows of a staged change up to ``keep_step``; later steps are discarded."""
    return staged.where(F.col("step") <= keep_step).drop("step")


@dataclass
class AppendReport:
    batches: int
    skipped: int
    rows_appended: int


def append_new_rows(spark: SparkSession, delivered: DataFrame, target: str, key: str,
                    span: int | None = None, batch_rows: int = 10_000_000) -> AppendReport:
    """Append delivered rows to ``target`` in key-range batches, never adding a key twice.

    Batch ``b`` covers keys ``[b * span, (b + 1) * span)``. The span is fixed
    for a target by its first load (given, or sized so a batch holds about
    ``batch_rows`` delivered rows) and stored with the progress markers, so
    replays and restarts work on the same ranges. Each batch is de-duplicated
    on ``key``, anti-joined with the target rows of its range (the range filter
    reaches the Parquet scan) and appended; then a marker records the batch's
    delivered row count, highest key and a sum over the hashes of all its keys. A rerun skips a batch whose delivery
    is unchanged since its marker, and the anti join makes a batch that stopped
    half-way, or that grew since, safe to run again.
    """
    from pyspark.sql import Observation

    progress = f"{target.rstrip('/')}/_progress"
    try:
        markers = spark.read.parquet(progress).collect()
    except AnalysisException:
        markers = []
    if markers:
        span = markers[0].span
    elif span is None:
        lo, hi, n = delivered.agg(F.min(key), F.max(key), F.count(key)).first()
        if n == 0:
            return AppendReport(0, 0, 0)
        span = max(1, int((hi - lo + 1) * batch_rows // n))
    done = {(r.batch, r.delivered, r.high, r.keys_sum) for r in markers}
    batch_no = F.floor(F.col(key) / span).cast("long")
    # One small row per batch: what was delivered for each key range.
    stats = (delivered.where(F.col(key).isNotNull())
             .groupBy(batch_no.alias("batch"))
             .agg(F.count(F.lit(1)).alias("delivered"), F.max(key).alias("high"),
                  F.sum(F.pmod(F.xxhash64(key), F.lit(1 << 31))).alias("keys_sum"))
             .orderBy("batch").collect())
    appended = skipped = 0
    for st in stats:
        if (st.batch, st.delivered, st.high, st.keys_sum) in done:
            skipped += 1
            continue
        lo, hi = st.batch * span, (st.batch + 1) * span
        rows = delivered.where((F.col(key) >= lo) & (F.col(key) < hi)).dropDuplicates([key])
        try:
            present = spark.read.parquet(target).where((F.col(key) >= lo) & (F.col(key) < hi)).select(key)
            rows = rows.join(present, key, "left_anti")
        except AnalysisException:
            pass
        obs = Observation(f"append_{st.batch}")
        rows.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("append").parquet(target)
        n = int(obs.get["n"])
        appended += n
        spark.createDataFrame([(st.batch, st.delivered, st.high, st.keys_sum, n, span)],
                              "batch long, delivered long, high long, keys_sum long, appended long, span long") \
            .write.mode("append").parquet(progress)
    return AppendReport(len(stats), skipped, appended)
