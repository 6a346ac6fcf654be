"""Structured Streaming ingest and incremental aggregates.

All jobs read a folder of Parquet files as a file stream, keep their progress
and state in a checkpoint folder, and write through ``foreachBatch`` into
folders keyed by the micro-batch id and a fresh attempt id. A micro-batch
replayed after a failure writes a new attempt and readers keep only the latest
attempt of each batch, so each sink is exactly-once without deleting anything,
and a restart with the same checkpoint resumes after the last committed batch.

``trigger(availableNow=True)`` processes what is present and stops, which
suits scheduled runs and tests; a long-running deployment uses a processing
time trigger with the same code.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinemetry.operators import snapshots
from cinemetry.operators.changes import latest_per_key
from cinemetry.schema import TABLES

BATCH_COLUMN = "batch_id"
ATTEMPT_COLUMN = "attempt"


def file_stream(spark: SparkSession, path: str, table: str, files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet files of ``path`` (a folder or a glob) with the table's schema."""
    reader = spark.readStream.schema(TABLES[table].struct)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def table_glob(folder: str, table: str) -> str:
    """A glob naming one table of a folder, whether stored as a file or a folder."""
    return f"{folder.rstrip('/')}/{table}[.]parquet"


def batch_path(target: str, batch_id: int) -> str:
    """A new folder for one attempt at writing micro-batch ``batch_id``."""
    attempt = f"a{time.time_ns():020d}{uuid.uuid4().hex[:6]}"
    return f"{target.rstrip('/')}/{BATCH_COLUMN}={batch_id}/{ATTEMPT_COLUMN}={attempt}"


def _batch_writer(target: str, transform):
    """foreachBatch function writing ``transform(batch)`` to a new attempt folder of the batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch)
        if out is not None:
            out.write.parquet(batch_path(target, batch_id))
    return write


def _run(query) -> None:
    query.awaitTermination()


def read_batches(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """All rows written by a batch sink, with their batch_id; empty when nothing was written."""
    try:
        rows = spark.read.parquet(target)
    except AnalysisException:
        return spark.createDataFrame([], schema.add(BATCH_COLUMN, "long"))
    # One small row per micro-batch: the attempt that counts is the latest.
    latest = rows.groupBy(BATCH_COLUMN).agg(F.max(ATTEMPT_COLUMN).alias(ATTEMPT_COLUMN))
    return rows.join(F.broadcast(latest), [BATCH_COLUMN, ATTEMPT_COLUMN], "left_semi").drop(ATTEMPT_COLUMN)


# Per-user viewing counts.

def run_user_watch_counts(spark: SparkSession, source: str, checkpoint: str, target: str,
                          files_per_trigger: int | None = None) -> None:
    """Keep per-user counts of distinct viewings current.

    Redeliveries are removed by streaming de-duplication on watch_id, whose
    state lives in the checkpoint (use the RocksDB state store for large
    logs), so a record delivered again however late counts once. Every batch
    writes the complete, small per-user result.
    """
    counts = (file_stream(spark, source, "watch_history", files_per_trigger)
              .dropDuplicates(["watch_id"])
              .groupBy("user_id").agg(F.count(F.lit(1)).alias("watch_count")))
    q = (counts.writeStream.outputMode("complete")
         .foreachBatch(_batch_writer(target, lambda b: b))
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    _run(q)


def current_watch_counts(spark: SparkSession, target: str) -> DataFrame:
    """The counts written by the latest batch."""
    rows = read_batches(spark, target, T.StructType().add("user_id", "long").add("watch_count", "long"))
    latest = rows.agg(F.max(BATCH_COLUMN)).first()[0]
    return rows.where(F.col(BATCH_COLUMN) == F.lit(latest)).select("user_id", "watch_count")


# Hourly viewing counts with a lateness limit.

def run_hourly_viewings(spark: SparkSession, source: str, checkpoint: str, target: str,
                        lateness: str = "1 day", files_per_trigger: int | None = None) -> None:
    """Viewings per hour of watched_at; rows later than ``lateness`` behind the newest are dropped.

    Redeliveries within the lateness limit count once. Updated hours are
    appended per batch; :func:`current_hourly_viewings` keeps each hour's
    latest value.
    """
    # Event time is the zone-less wall clock read as UTC, so hours follow the
    # catalogue's clock whatever the session time zone is.
    zone = spark.conf.get("spark.sql.session.timeZone")
    events = (file_stream(spark, source, "watch_history", files_per_trigger)
              .where(F.col("watched_at").isNotNull())
              .withColumn("event_time", F.timestamp_seconds(F.unix_timestamp("watched_at")))
              .withWatermark("event_time", lateness)
              .dropDuplicatesWithinWatermark(["watch_id"]))
    hourly = events.groupBy(F.window("event_time", "1 hour")).agg(F.count(F.lit(1)).alias("viewings"))
    hour = F.convert_timezone(F.lit(zone), F.lit("UTC"), F.col("window.start").cast("timestamp_ntz"))
    q = (hourly.select(hour.alias("hour"), "viewings")
         .writeStream.outputMode("update")
         .foreachBatch(_batch_writer(target, lambda b: b))
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    _run(q)


def current_hourly_viewings(spark: SparkSession, target: str) -> DataFrame:
    rows = read_batches(spark, target, T.StructType().add("hour", "timestamp_ntz").add("viewings", "long"))
    best = rows.groupBy("hour").agg(F.max_by("viewings", BATCH_COLUMN).alias("viewings"))
    return best


# Comment ingest with quarantine.

COMMENT_RULES = [
    ("nn_comments_body", "body IS NULL OR NOT body RLIKE '[^ ]'"),
    ("fk_comments_movie", "NOT _movie_known"),
    ("fk_comments_user", "NOT _user_known"),
]


def split_comments(batch: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """Tag each comment with the rules it fails (empty array when good)."""
    known_movies = movies.select("movie_id").distinct().withColumn("_movie_known", F.lit(True))
    known_users = users.select("user_id").distinct().withColumn("_user_known", F.lit(True))
    flagged = (batch.join(known_movies, "movie_id", "left").join(known_users, "user_id", "left")
               .fillna(False, ["_movie_known", "_user_known"]))
    failed = F.filter(F.array(*[F.when(F.expr(cond), F.lit(rule)) for rule, cond in COMMENT_RULES]),
                      lambda r: r.isNotNull())
    return flagged.withColumn("failed_rules", failed).drop("_movie_known", "_user_known")


def run_comment_ingest(spark: SparkSession, source: str, movies: DataFrame, users: DataFrame,
                       checkpoint: str, target: str, quarantine: str,
                       files_per_trigger: int | None = None) -> None:
    """Append good comments once each; set bad ones aside with their failed rules.

    Redeliveries are dropped by streaming de-duplication on comment_id. Each
    micro-batch is joined with the current movies and users (stream-static
    joins on the keys only).
    """
    columns = TABLES["comments"].column_names

    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = split_comments(batch, movies, users).persist()
        tagged.where(F.size("failed_rules") == 0).select(*columns).write.parquet(batch_path(target, batch_id))
        tagged.where(F.size("failed_rules") > 0).select(*columns, "failed_rules") \
            .write.parquet(batch_path(quarantine, batch_id))
        tagged.unpersist()

    q = (file_stream(spark, source, "comments", files_per_trigger)
         .dropDuplicates(["comment_id"])
         .writeStream.foreachBatch(write)
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    _run(q)


def ingested_comments(spark: SparkSession, target: str) -> DataFrame:
    return read_batches(spark, target, TABLES["comments"].struct).drop(BATCH_COLUMN)


# Rating upserts.

def run_ratings_upsert(spark: SparkSession, source: str, checkpoint: str, log: str,
                       files_per_trigger: int | None = None) -> None:
    """Merge streamed ratings so the table holds each user's latest score per movie.

    Each batch is reduced to one row per (user, movie) - the latest rated_at,
    ties by the higher score - and appended to a change log. The merge rule is
    a maximum, so the table read by :func:`merged_ratings` does not depend on
    arrival order or batching, and compaction can rewrite the log at any time.
    """
    def reduce_batch(batch: DataFrame) -> DataFrame:
        return latest(batch.where(F.col("score").isNotNull()))

    q = (file_stream(spark, source, "ratings", files_per_trigger)
         .writeStream.foreachBatch(_batch_writer(log, reduce_batch))
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    _run(q)


def latest(ratings: DataFrame) -> DataFrame:
    """Latest rating per (user, movie), ties by the higher score."""
    return latest_per_key(ratings, ["user_id", "movie_id"], ["rated_at", "score"], ["score", "rated_at"])


def merged_ratings(spark: SparkSession, log: str, base_root: str | None = None) -> DataFrame:
    """The ratings table: the latest compacted base (if any) merged with newer log batches."""
    rows = read_batches(spark, log, TABLES["ratings"].struct)
    base, through = _compacted_base(spark, base_root)
    if base is None:
        return latest(rows.drop(BATCH_COLUMN))
    newer = rows.where(F.col(BATCH_COLUMN) > through).drop(BATCH_COLUMN)
    return latest(base.unionByName(newer))


def _compacted_base(spark: SparkSession, base_root: str | None) -> tuple[DataFrame | None, int]:
    if base_root is None:
        return None, -1
    paths = snapshots.table_paths(spark, base_root)
    if not paths:
        return None, -1
    through = spark.read.parquet(*paths["covered"]).first()["through_batch"]
    return spark.read.parquet(*paths["ratings"]), through


def compact_ratings(spark: SparkSession, log: str, base_root: str) -> int:
    """Fold the change log into a new base snapshot; returns the last batch it covers.

    Readers that pass ``base_root`` to :func:`merged_ratings` then merge only
    the batches written after it, so reading stays proportional to the table
    plus recent changes. Nothing is deleted; older log folders can be expired
    by the owner of the log once a base covers them.
    """
    rows = read_batches(spark, log, TABLES["ratings"].struct)
    through = rows.agg(F.max(BATCH_COLUMN)).first()[0]
    if through is None:
        return -1
    base, previous = _compacted_base(spark, base_root)
    if through <= previous:
        return previous
    upto = rows.where((F.col(BATCH_COLUMN) > previous) & (F.col(BATCH_COLUMN) <= through)).drop(BATCH_COLUMN)
    merged = latest(upto if base is None else base.unionByName(upto))
    covered = spark.createDataFrame([(int(through),)], "through_batch long")
    snapshots.publish(spark, base_root, {"ratings": merged, "covered": covered})
    return int(through)
