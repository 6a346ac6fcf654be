"""Conversations rebuilt from messages that quote each other.

A reply repeats lines of the message it answers behind ``>`` signs, one more for
each level; it may leave lines out or quote several messages. Runs of the lines it
quotes at its first two levels are hashed, with case and white space evened out, and
looked up among what messages say themselves and quote in turn. Of the messages found
the reply answers the one with the most of its quoted lines. Links from replies to
originals make up trees, whose messages are put in reply order without their quotations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinemetry.operators.graph import thread_roots
from cinemetry.operators.ids import number_rows
from cinemetry.session import shared_dir

MARKS = r"^((?:\s?>)*)"
RUNS = (1, 2, 4, 8)       # lines hashed together: longer runs tell apart messages that share single lines


def parse_levels(text: Column) -> Column:
    """Array of (level, line): the number of quotation marks and the line without them."""
    return F.transform(F.split(text, "\n"), lambda line: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 1), r"\s", "")).alias("level"),
        F.regexp_replace(line, MARKS + " ?", "").alias("line")))


def even_lines(lines: Column, lowest: int) -> Column:
    """Array of (level, key) of the filled lines at ``lowest`` and the level above it.

    Levels are counted from the lowest, so a quotation and its original agree.
    """
    chosen = F.filter(lines, lambda x: (F.trim(x["line"]) != "") & x["level"].between(lowest, lowest + 1))
    return F.transform(chosen, lambda x: F.struct((x["level"] - lowest).alias("level"), F.xxhash64(
        x["level"] - lowest, F.lower(F.trim(F.regexp_replace(x["line"], r"\s+", " ")))).alias("key")))


def line_runs(lines: Column) -> Column:
    """Hashes of all runs of some lengths, and of all lines together, that have a line of the lowest level."""

    def of_length(n: int) -> Column:
        starts = F.when(F.size(lines) >= n, F.sequence(F.lit(1), F.size(lines) - n + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.slice(lines, i, n))

    own = F.filter(lines, lambda x: x["level"] == 0)
    runs = F.filter(F.concat(*[of_length(n) for n in RUNS]), lambda run: F.exists(run, lambda x: x["level"] == 0))
    # The numbers keep whole passages apart from runs inside longer ones.
    whole = F.when(F.size(own) > 0, F.array(F.xxhash64(F.lit(1), lines), F.xxhash64(F.lit(2), own)))
    return F.array_distinct(F.concat(F.transform(runs, lambda run: F.xxhash64(run)),
                                     F.coalesce(whole, F.array().cast("array<bigint>"))))


def common_lines(quoted: str, said: str, level: int) -> Column:
    keys = [F.transform(F.filter(c, lambda x: x["level"] == level), lambda x: x["key"]) for c in (quoted, said)]
    return F.size(F.array_intersect(*keys))


def link_quotations(messages: DataFrame, id_col: str = "message_id", text_col: str = "text") -> DataFrame:
    """(message_id, reply_to, text): the message each one answers, and its own words.

    ``reply_to`` is null for messages that quote nothing known. Among messages with as
    many of the quoted lines, one with more of the lines quoted there in turn comes
    first, then one with fewer other lines, then the smallest id. A null text has no
    words; of rows with one id, one is used, and rows without an id are left out.
    """
    lines = F.col("_lines")
    parsed = (messages.where(F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("message_id"), F.coalesce(text_col, F.lit("")).alias("_text"))
              .groupBy("message_id").agg(F.min("_text").alias("_text"))
              .select("message_id", parse_levels(F.col("_text")).alias("_lines")))
    said = parsed.select("message_id", even_lines(lines, 0).alias("said"))
    quoted = (parsed.select("message_id", even_lines(lines, 1).alias("quoted"))
              .where(F.exists("quoted", lambda x: x["level"] == 0)))
    # Each run leads to one message, so common lines do not pair all replies with all originals.
    originals = (said.select("message_id", F.explode(line_runs(F.col("said"))).alias("run"))
                 .groupBy("run").agg(F.min("message_id").alias("original")))
    possible = (quoted.select("message_id", F.explode(line_runs(F.col("quoted"))).alias("run")).join(originals, "run")
                .where("original <> message_id").select("message_id", "original").distinct())
    own, context = common_lines("quoted", "said", 0), common_lines("quoted", "said", 1)
    best = (possible.join(quoted, "message_id").join(said.withColumnRenamed("message_id", "original"), "original")
            .select("message_id", F.struct((-own).alias("own"), (-context).alias("context"),
                                           F.size("said").alias("lines"), "original").alias("found"))
            .groupBy("message_id").agg(F.min("found").alias("found"))
            .select("message_id", F.col("found.original").alias("reply_to")))
    words = F.array_join(F.transform(F.filter(lines, lambda x: x["level"] == 0), lambda x: x["line"]), "\n")
    return (parsed.select("message_id", F.btrim(words, F.lit(" \t\r\n")).alias("text")).join(best, "message_id", "left")
            .select("message_id", "reply_to", "text"))


def build_conversations(messages: DataFrame, id_col: str = "message_id", text_col: str = "text") -> DataFrame:
    """(conversation_id, position, message_id, reply_to, depth, text), one row per message id.

    A conversation is named after the message that started it. Positions run from 0
    through the levels of replies, within a level by id, so every message follows
    the one it answers.
    """
    shared_dir(messages.sparkSession)
    linked = link_quotations(messages, id_col, text_col).checkpoint(eager=True)
    roots = thread_roots(linked.select(F.col("message_id").alias("comment_id"), F.col("reply_to").alias("parent_comment_id")))
    placed = linked.join(roots.select(F.col("comment_id").alias("message_id"), F.col("root_id").alias("conversation_id"), "depth"),
                         "message_id")
    numbered = number_rows(placed.drop("text", "reply_to"), ["conversation_id", "depth", "message_id"], "_n", 0)
    first = numbered.groupBy("conversation_id").agg(F.min("_n").alias("_first"))
    return (numbered.join(first, "conversation_id").join(linked, "message_id")
            .select("conversation_id", (F.col("_n") - F.col("_first")).alias("position"), "message_id", "reply_to", "depth", "text"))
