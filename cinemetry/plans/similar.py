"""Movies with similar audiences.

Comparing every pair of movies that share a viewer would grow with the square of a
viewer's history, and one shared account has watched nearly everything. Instead each
audience is reduced to a min-hash signature of fixed size. Movies are sorted by
several parts of their signatures, which brings similar audiences together, and each
is compared with a fixed number of neighbours in every order. Signatures travel once
an order, in runs of neighbouring movies, not once for every pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetry.operators.ids import number_rows
from cinemetry.session import shared_dir
from cinemetry.sources import Tables

# The estimated overlap has a standard error of at most 0.5 / sqrt(HASHES), about 0.06.
HASHES = 64
ORDERS = 32
NEIGHBOURS = 10
TOP_K = 10
# Places of an order that one group compares.
RUN = 2000


def audience_signatures(watch_history: DataFrame, hashes: int = HASHES) -> DataFrame:
    """(movie_id, signature): for each hash function, the smallest hash among the movie's viewers.

    Minima are combined within each task first, so a popular movie costs one row per
    task, and viewings that are repeated or delivered twice change nothing.
    """
    known = watch_history.where("movie_id IS NOT NULL AND user_id IS NOT NULL")
    return known.groupBy("movie_id").agg(
        F.array(*[F.min(F.xxhash64(F.lit(i), "user_id")) for i in range(hashes)]).alias("signature"))


def nearest_in_run(run: pa.Table, neighbours: int, k: int) -> pa.Table:
    """(movie_id, near): the k movies that share most with each among those at most ``neighbours`` places away.

    Rows without ``own`` were added from the next runs and are only compared with.
    """
    run = run.sort_by("place")
    ids, own = run["movie_id"].to_numpy(), run["own"].to_numpy()
    marks = run["marks"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    other, shared = np.zeros((len(ids), 2 * neighbours), "int64"), np.zeros((len(ids), 2 * neighbours), "int32")
    for i in range(min(neighbours, len(ids) - 1)):
        equal = (marks[:-i - 1] == marks[i + 1:]).sum(axis=1)
        other[:-i - 1, 2 * i], shared[:-i - 1, 2 * i] = ids[i + 1:], equal
        other[i + 1:, 2 * i + 1], shared[i + 1:, 2 * i + 1] = ids[:-i - 1], equal
    best = np.lexsort((other, -shared), axis=-1)[own, :k]
    other, shared = (np.take_along_axis(x[own], best, axis=1) for x in (other, shared))
    found = shared > 0
    near = pa.StructArray.from_arrays([pa.array(-shared[found]), pa.array(other[found])], ["unlike", "similar_id"])
    ends = np.concatenate([[0], found.sum(axis=1).cumsum()]).astype("int32")
    return pa.table({"movie_id": ids[own], "near": pa.ListArray.from_arrays(pa.array(ends), near)})


def nearest_neighbours(signatures: DataFrame, orders: int = ORDERS, neighbours: int = NEIGHBOURS, k: int = TOP_K) -> DataFrame:
    """(movie_id, near): for each order, the movie's k best neighbours as (minus the number of equal minima, similar_id)."""
    turned = F.concat(F.expr("slice(signature, start + 1, size(signature))"), F.expr("slice(signature, 1, start)"))
    keys = (signatures.withColumn("order", F.explode(F.sequence(F.lit(0), F.lit(orders - 1))))
            .withColumn("start", (F.col("order") * F.size("signature") / orders).cast("int"))
            .select("order", F.slice(turned, 1, 4).alias("key"), "movie_id"))
    placed = number_rows(keys, ["order", "key", "movie_id"], "place").select("order", "place", "movie_id")
    # Half of a hash tells two minima apart: they agree by chance once in four billion comparisons.
    marks = signatures.select("movie_id", F.transform("signature", lambda x: (x.bitwiseAND(0xFFFFFFFF) - (1 << 31)).cast("int")).alias("marks"))
    run = F.floor(F.col("place") / RUN)
    runs = F.sequence(F.floor((F.col("place") - neighbours) / RUN), F.floor((F.col("place") + neighbours) / RUN))
    return (placed.join(marks, "movie_id").select("order", F.explode(runs).alias("run"), "place", "movie_id", "marks")
            .withColumn("own", F.col("run") == run).groupBy("order", "run")
            .applyInArrow(lambda rows: nearest_in_run(rows, neighbours, k), "movie_id long, near array<struct<unlike:int,similar_id:long>>"))


def neighbour_pairs(signatures: DataFrame, orders: int = ORDERS, neighbours: int = NEIGHBOURS) -> DataFrame:
    """(movie_id, similar_id): the pairs of neighbours that are kept for each order."""
    return nearest_neighbours(signatures, orders, neighbours).select("movie_id", F.explode("near.similar_id").alias("similar_id"))


def similar_audiences(watch_history: DataFrame, k: int = TOP_K) -> DataFrame:
    """(movie_id, position, similar_id, overlap): the k movies whose audiences overlap each movie's most.

    ``overlap`` estimates the share of common viewers among all viewers of both
    movies. Movies without viewers, or without a neighbour that shares any, have no row.
    """
    shared_dir(watch_history.sparkSession)
    signatures = audience_signatures(watch_history).checkpoint(eager=True)
    # A movie has at most k neighbours from each order, so its group stays small.
    near = F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("near")))), 1, k)
    return (nearest_neighbours(signatures, k=k).groupBy("movie_id").agg(near.alias("near"))
            .select("movie_id", F.posexplode("near").alias("at", "best"))
            .select("movie_id", (F.col("at") + 1).alias("position"), "best.similar_id", (-F.col("best.unlike") / HASHES).alias("overlap")))


def similar_movies_by_viewers(spark: SparkSession, folder: str) -> DataFrame:
    return similar_audiences(Tables(spark, folder).watch_history)
