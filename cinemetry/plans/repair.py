"""Turning a stored catalogue with faults into one that passes every integrity rule.

Values are cut or emptied first where that mends them. Then rows are accepted as
if they were inserted one by one, parents before children and by primary key, each
refused if it breaks a rule, given the rows accepted before it. Spark decides all
rows of a table together: a row whose keys nobody claims earlier is accepted, rows
that share a key with an accepted one are refused, and the few left over are
looked at again until none is left.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetry.operators import quality, snapshots
from cinemetry.operators.graph import thread_roots
from cinemetry.schema import FOREIGN_KEYS, LOAD_ORDER, ROW_RULES, TABLES, Table, row_key_expr
from cinemetry.session import work_dir
from cinemetry.sources import Tables

CUT = ("title", "full_name", "username", "email", "display_name", "body")
LATEST = {"ratings": "rated_at", "friendships": "requested_at"}   # of these the latest row of a key stays


def mended(table: Table) -> dict[str, Column]:
    """Each column with text cut to its limit, empty text as null, and values that break a rule emptied if they may be."""
    rules = {c.name: [F.expr(p) for _, t, p in ROW_RULES if t == table.name and p.split()[0] == c.name and "<>" not in p]
             for c in table.columns}
    out = {}
    for c in table.columns:
        value = F.col(c.name)
        if c.dtype.typeName() == "string":
            value = F.substring(value, 1, c.max_chars) if c.name in CUT else value
            value = F.when(value != "", value)
        checks = rules[c.name]
        if c.max_digits:
            checks = [*checks, F.abs(F.col(c.name).cast("long")) < 10 ** c.max_digits]
        if checks and not c.required and c.name not in table.primary_key:
            value = F.when(F.coalesce(reduce(lambda a, b: a & b, checks), F.lit(True)), value)
        out[c.name] = value
    return out


def mend_values(df: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """(mended rows, (table_name, column, cut, emptied)): how many values of each column were cut or set to null."""
    table, new = TABLES[name], mended(TABLES[name])
    counts = [F.struct(F.lit(c).alias("column"),
                       F.count_if(v.isNotNull() & (v != F.col(c))).alias("cut"),
                       F.count_if(v.isNull() & F.col(c).isNotNull()).alias("emptied")) for c, v in new.items()]
    report = df.agg(F.array(*counts).alias("r")).select(F.lit(name).alias("table_name"), F.inline("r"))
    return df.select(*[new[c].alias(c) for c in table.column_names]), report


def first_claims(rows: DataFrame, keys: list[tuple[str, ...]], order: list[str]) -> DataFrame:
    """The rows that one-by-one insertion in ``order`` accepts, where rows may not share any of the keys.

    A null in a key claims nothing. Only rows that share a key take part in the rounds.
    """
    def marked(df: DataFrame) -> DataFrame:
        df = df.withColumn("place", F.struct(*order))
        for i, key in enumerate(keys):
            least = df.dropna(subset=list(key)).groupBy(*key).agg(F.min("place").alias(f"first{i}"), F.count(F.lit(1)).alias(f"n{i}"))
            df = df.join(least, list(key), "left")
        return df

    columns = rows.columns
    shares = reduce(lambda a, b: a | b, [F.coalesce(F.col(f"n{i}") > 1, F.lit(False)) for i in range(len(keys))])
    wins = reduce(lambda a, b: a & b, [F.coalesce(F.col(f"first{i}") == F.col("place"), F.lit(True)) for i in range(len(keys))])
    found = marked(rows).withColumn("shares", shares).checkpoint(eager=True)
    accepted, left = [found.where("NOT shares").select(*columns)], found.where("shares").select(*columns)
    while left.limit(1).count():
        winners = marked(left).where(wins).select(*columns).checkpoint(eager=True)
        accepted.append(winners)
        for key in keys:
            left = left.join(winners.select(*key), list(key), "left_anti")
        left = left.checkpoint(eager=True)
    return reduce(DataFrame.unionByName, accepted)


def accept_rows(name: str, rows: DataFrame, accepted: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, refused rows with the ``rule`` they failed) of one table of mended rows."""
    table = TABLES[name]
    judged = rows.distinct().withColumn("rule", F.coalesce(*quality.row_failures(name)))
    for fk in (fk for fk in FOREIGN_KEYS if fk.table == name and fk.parent != name):
        known = accepted[fk.parent].select(F.col(fk.parent_column).alias("known")).distinct()
        missing = F.col("rule").isNull() & F.col(fk.column).isNotNull() & F.col("known").isNull()
        judged = (judged.join(known, F.col(fk.column) == F.col("known"), "left")
                  .withColumn("rule", F.when(missing, F.lit(fk.rule)).otherwise(F.col("rule"))).drop("known"))
    judged = judged.checkpoint(eager=True)
    good, refused = judged.where("rule IS NULL").drop("rule"), [judged.where("rule IS NOT NULL")]
    order = [*table.primary_key, *[c for c in table.column_names if c not in table.primary_key]]
    if name in LATEST:
        last = F.struct(LATEST[name], *order)
        kept = good.groupBy(*table.primary_key).agg(F.max_by(F.struct(*table.column_names), last).alias("row")).select("row.*")
    elif table.unique_keys:
        kept = first_claims(good, [table.primary_key, *table.unique_keys.values()], order)
    else:
        kept = good.groupBy(*table.primary_key).agg(F.min(F.struct(*order)).alias("row")).select("row.*").select(*table.column_names)
    if name == "comments":
        # A reply needs a parent that was there before it, and so do all messages above it.
        kept = kept.checkpoint(eager=True)
        earlier = kept.where("parent_comment_id IS NULL OR parent_comment_id < comment_id")
        rooted = thread_roots(earlier).where("NOT orphan").select("comment_id")
        refused.append(kept.join(rooted, "comment_id", "left_anti").withColumn("rule", F.lit("fk_comments_parent")))
        kept = kept.join(rooted, "comment_id", "left_semi")
    kept = kept.checkpoint(eager=True)
    lost = good.exceptAll(kept) if name != "comments" else good.join(kept.select("comment_id"), "comment_id", "left_semi").exceptAll(kept)
    refused.append(lost.withColumn("rule", F.lit(table.primary_key_rule if not table.unique_keys else "key taken")))
    return kept, reduce(DataFrame.unionByName, refused)


def repair_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Publish the accepted rows of all ten tables as one version under ``root``; (table_name, row_key) of keys lost.

    Refused rows lie under ``<root>/refused/<table>`` with the rule they failed, and
    ``<root>/mended`` counts the cut and emptied values of each column.
    """
    accepted, lost, reports = {}, [], []
    for name in LOAD_ORDER:
        rows, report = mend_values(tables[name], name)
        reports.append(report)
        accepted[name], refused = accept_rows(name, rows, accepted)
        refused.write.parquet(f"{root}/refused/{name}")
        key = F.expr(row_key_expr(TABLES[name])).alias("row_key")
        refused = spark.read.parquet(f"{root}/refused/{name}")
        lost.append(refused.select(key).distinct().join(accepted[name].select(key), "row_key", "left_anti")
                    .select(F.lit(name).alias("table_name"), "row_key"))
    reduce(DataFrame.unionByName, reports).coalesce(1).write.parquet(f"{root}/mended")
    snapshots.publish(spark, f"{root}/catalogue", accepted)
    return reduce(DataFrame.unionByName, lost)


def repair_catalogue(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Repair the tables of a folder into ``target``; returns the keys of which no row could be kept."""
    stored = Tables(spark, folder)
    return repair_tables(spark, {name: stored.get(name) for name in LOAD_ORDER}, target or work_dir(spark, "repair"))
