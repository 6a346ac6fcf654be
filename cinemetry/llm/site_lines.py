"""Removing lines that a site repeats on many of its pages.

For each site, the number of different pages that hold a line is divided by the
number of pages of the site; lines above the boilerplate ratio are dropped from
all of its pages. Copies of a page count once. So do near copies, which are looked
for only among the pages that hold a suspected line: neither copying nor editing
a text turns its lines into boilerplate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetry.llm.near_copies import label_rows
from cinemetry.llm.tables import read_corpus
from cinemetry.session import shared_dir

RATIO = 0.01
CERTAINTY = 1.7                   # standard deviations by which a count must exceed the ratio
BROADCAST_LINES = 500_000         # 4 MB of line keys
SALTS = 32                        # parts of a site, where the keys are too many to broadcast
BLANKS = " \t\r"


def line_keys(text: Column) -> Column:
    """The different lines of a text as hashes, without blank ones and without blanks at their ends."""
    filled = F.filter(F.transform(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS))), lambda line: line != "")
    return F.array_distinct(F.transform(filled, lambda line: F.xxhash64(line)))


def repeated_often(n: str, total: str, ratio: float) -> Column:
    """Whether a line on n of ``total`` pages is above the ratio by more than chance.

    A share of few pages is uncertain, so the count is taken less CERTAINTY standard
    deviations; the two added to the variance keep one or two pages from proving anything.
    """
    deviation = F.sqrt(F.col(n) * (1 - F.col(n) / F.col(total)) + 2)
    return F.col(n) - CERTAINTY * deviation > ratio * F.col(total)


def by_site(lines: DataFrame) -> DataFrame:
    """(site, lines, salt) from (site, line): one row per site, or SALTS of them where all keys together are many."""
    found = lines.groupBy("site").agg(F.collect_list("line").alias("lines")).checkpoint(eager=True)
    size = found.agg(F.coalesce(F.sum(F.size("lines") + 1), F.lit(0))).first()[0]
    if size <= BROADCAST_LINES:
        return F.broadcast(found.withColumn("salt", F.lit(0)))
    return found.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))


def with_lines(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """(site, text, ...) with the ``lines`` of each row's site, null if it has none."""
    salts = lines.agg(F.coalesce(F.max("salt"), F.lit(0)) + 1).first()[0]
    return rows.withColumn("salt", F.pmod(F.xxhash64("text"), F.lit(salts)).cast("int")).join(lines, ["site", "salt"], "left").drop("salt")


def boilerplate_lines(pages: DataFrame, ratio: float = RATIO) -> DataFrame:
    """(site, line): the keys of each site's boilerplate lines, for a table of (site, text).

    Pages that near copies link count as one page, which holds the lines of all of
    them. Pages that differ in a few words only are such copies too, even if what
    they share is a menu. Blank lines are never among the keys.
    """
    keyed = (pages.where("text IS NOT NULL").select("site", F.xxhash64("text").alias("page"), line_keys(F.col("text")).alias("lines"))
             .dropDuplicates(["site", "page"]).checkpoint(eager=True))
    totals = keyed.groupBy("site").agg(F.count(F.lit(1)).alias("total"))
    suspected = (keyed.select("site", F.explode("lines").alias("line")).groupBy("site", "line").agg(F.count(F.lit(1)).alias("n"))
                 .where("n > 2").join(totals, "site").where(repeated_often("n", "total", ratio)).select("site", "line"))
    lines = by_site(suspected)
    holding = with_lines(pages.where("text IS NOT NULL").select("site", "text"), lines).select(
        "site", "text", F.array_intersect("lines", line_keys(F.col("text"))).alias("held")).where(F.size("held") > 0)
    holding = holding.select("site", F.xxhash64("text").alias("doc_id"), "text", "held").checkpoint(eager=True)
    families = label_rows(holding.select("doc_id", "text")).select("doc_id", "component_id").distinct()
    # Fewer families than pages hold a line, so no line that was not suspected can be one.
    return (holding.select("site", "doc_id", "held").dropDuplicates(["site", "doc_id"]).join(families, "doc_id")
            .select("site", F.explode("held").alias("line"), "component_id").distinct()
            .groupBy("site", "line").agg(F.count(F.lit(1)).alias("n"))
            .join(totals, "site").where(repeated_often("n", "total", ratio)).select("site", "line"))


def drop_site_lines(docs: DataFrame, site: str = "source", text: str = "text", ratio: float = RATIO) -> DataFrame:
    """All rows with the boilerplate lines of their site taken out of the text.

    Rows without a site form one site together with those of an empty name. A null
    text stays null; a text of boilerplate only becomes empty. Other columns, whatever
    their names, and repeated rows stay as they are.
    """
    shared_dir(docs.sparkSession)
    columns = docs.columns
    rows = docs.select(F.coalesce(F.col(f"`{site}`").cast("string"), F.lit("")).alias("site"), F.col(f"`{text}`").alias("text"),
                       F.struct(*[F.col(f"`{c}`") for c in columns if c != text]).alias("row"))
    joined = with_lines(rows, by_site(boilerplate_lines(rows.select("site", "text"), ratio)))
    kept = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("lines", F.xxhash64(F.btrim(line, F.lit(BLANKS)))))
    cleaned = F.when(F.col("lines").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return joined.select(*[(cleaned if c == text else F.col("row").getField(c)).alias(c) for c in columns])


def cleaned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, source, text, n_dropped_lines) of every document without the boilerplate of its source."""
    before = F.size(F.split("text", "\n")).alias("before")
    docs = read_corpus(spark, folder, "documents").select("doc_id", "source", "text", before)
    after = F.when(F.col("text") == "", 0).otherwise(F.size(F.split("text", "\n")))
    dropped = F.when(F.col("text").isNull(), 0).otherwise(F.greatest(F.col("before") - after, F.lit(0)))
    return drop_site_lines(docs).select("doc_id", "source", "text", dropped.cast("long").alias("n_dropped_lines"))
