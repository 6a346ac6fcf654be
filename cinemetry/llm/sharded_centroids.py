"""K-means over vectors whose columns are split into shards.

Vectors are dealt into chunks of rows, and each chunk into blocks of columns. A
task sees one block of a chunk and the same columns of the centroids, and computes
exact partial distances in integers. Summing these over the blocks of a chunk gives
whole distances and the nearest centroid of each row. The choices go back to the
blocks, where each shard of columns averages its own part of the new centroids.
Only centroids, whose size is fixed, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetry.llm.tables import read_corpus
from cinemetry.session import shared_dir

DIMENSIONS = 64
SHARDS = 4
CLUSTERS = 40
ROUNDS = 5
SEED = 2
SCALE = 256             # a component becomes floor(SCALE * x)
LARGEST = 1 << 26       # integers are held to this size, so that distances fit into 64 bits
ROWS_AT_ONCE = 2048


def whole_numbers(vector: Column) -> Column:
    """The components as integers."""
    return F.transform(vector, lambda x: F.floor(F.greatest(F.least(x.cast("double") * SCALE, F.lit(float(LARGEST))),
                                                            F.lit(-float(LARGEST)))))


def usable(vector: Column, dimensions: int) -> Column:
    """Whether a vector has the right length and only finite components."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) == dimensions) & ~odd, F.lit(False))


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest digests, in that order."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = vectors.select(digest.alias("digest"), "whole").orderBy("digest", "whole").limit(clusters).collect()
    return np.array([r["whole"] for r in rows], np.int64)


def narrow(values: np.ndarray) -> bytes:
    """The values in 32 bits each where all fit, else in 64."""
    fits = not values.size or np.abs(values).max() < 2 ** 31
    return values.astype("<i4" if fits else "<i8").tobytes()


def widen(data: bytes, rows: int, columns: int) -> np.ndarray:
    return np.frombuffer(data, "<i4" if len(data) == 4 * rows * columns else "<i8").reshape(rows, columns).astype(np.int64)


def deal_blocks(vectors: DataFrame, dimensions: int, shards: int) -> DataFrame:
    """(chunk, shard, n, ids, data): the columns of one shard for up to ROWS_AT_ONCE rows.

    The first shard carries the ids of the rows.
    """
    bounds = np.linspace(0, dimensions, shards + 1).astype(int)
    kind = pa.list_(pa.int64())

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(first, ROWS_AT_ONCE)
                whole = part.column("whole").flatten().to_numpy().reshape(-1, dimensions)
                data = [narrow(whole[:, a:b]) for a, b in zip(bounds, bounds[1:])]
                ids = [part.column("vec_id").to_pylist()] + [None] * (shards - 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number] * shards), pa.array(range(shards), pa.int32()), pa.array([len(part)] * shards, pa.int32()),
                     pa.array(ids, kind), pa.array(data, pa.binary())], ["chunk", "shard", "n", "ids", "data"])
                number += 1

    return vectors.mapInArrow(deal, "chunk long, shard int, n int, ids array<long>, data binary")


def partial_distances(blocks: DataFrame, centroids: np.ndarray, shards: int) -> DataFrame:
    """(chunk, n, ids, partial): squared distances over one shard's columns, to every centroid's slice."""
    slices = np.array_split(centroids, np.linspace(0, centroids.shape[1], shards + 1).astype(int)[1:-1], axis=1)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                shard, n = batch.column("shard")[row].as_py(), batch.column("n")[row].as_py()
                own = widen(batch.column("data")[row].as_py(), n, slices[shard].shape[1])
                found = np.stack([((own - c) ** 2).sum(axis=1) for c in slices[shard]], axis=1)
                one = batch.slice(row, 1)
                yield pa.RecordBatch.from_arrays([one.column("chunk"), one.column("n"), one.column("ids"),
                                                  pa.array([narrow(found)], pa.binary())], ["chunk", "n", "ids", "partial"])

    return blocks.mapInArrow(measure, "chunk long, n int, ids array<long>, partial binary")


def nearest(partials: DataFrame, clusters: int) -> DataFrame:
    """(chunk, ids, clusters, distances): partial distances of a chunk added up, and the smallest of each row."""

    def add(blocks: pa.Table) -> pa.Table:
        n = blocks.column("n")[0].as_py()
        whole = reduce(np.add, (widen(p.as_py(), n, clusters) for p in blocks.column("partial")))
        best = whole.argmin(axis=1)  # the first of equal ones
        ids = next(x for x in blocks.column("ids").to_pylist() if x is not None)
        return pa.table({"chunk": blocks.column("chunk").slice(0, 1), "ids": pa.array([ids], pa.list_(pa.int64())),
                         "clusters": pa.array([best.astype(np.int32)], pa.list_(pa.int32())),
                         "distances": pa.array([whole[np.arange(n), best]], pa.list_(pa.int64()))})

    return partials.groupBy("chunk").applyInArrow(add, "chunk long, ids array<long>, clusters array<int>, distances array<long>")


def shard_sums(blocks: DataFrame, chosen: DataFrame, dimensions: int, shards: int) -> DataFrame:
    """(shard, cluster, n, sums): each shard's columns summed over the rows of each cluster."""
    widths = np.diff(np.linspace(0, dimensions, shards + 1).astype(int))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[int, int], tuple[int, np.ndarray]] = {}
        for batch in batches:
            for row in range(len(batch)):
                shard, clusters = batch.column("shard")[row].as_py(), batch.column("clusters")[row].values.to_numpy()
                own = widen(batch.column("data")[row].as_py(), len(clusters), widths[shard])
                for cluster in np.unique(clusters).tolist():
                    inside = own[clusters == cluster]
                    n, sums = totals.get((shard, cluster), (0, 0))
                    totals[shard, cluster] = n + len(inside), sums + inside.sum(axis=0)
        keys = sorted(totals)
        yield pa.RecordBatch.from_arrays(
            [pa.array([s for s, _ in keys], pa.int32()), pa.array([c for _, c in keys], pa.int32()),
             pa.array([totals[k][0] for k in keys], pa.int64()), pa.array([totals[k][1] for k in keys], pa.list_(pa.int64()))],
            ["shard", "cluster", "n", "sums"])

    joined = blocks.join(chosen.select("chunk", "clusters"), "chunk").select("shard", "data", "clusters")
    return joined.mapInArrow(add, "shard int, cluster int, n long, sums array<long>")


def moved(centroids: np.ndarray, sums: DataFrame, shards: int) -> np.ndarray:
    """The centroids after each shard has averaged its own columns; empty clusters stay."""
    bounds = np.linspace(0, centroids.shape[1], shards + 1).astype(int)
    parts = (sums.select("shard", "cluster", "n", F.posexplode("sums").alias("place", "value"))
             .groupBy("shard", "cluster", "place").agg(F.sum("value").alias("value"), F.sum("n").alias("n"))
             .select("shard", "cluster", "place", F.expr("value div n - int(value % n < 0)").alias("value")))
    out = centroids.copy()
    for row in parts.collect():  # one number per centroid and column
        out[row["cluster"], bounds[row["shard"]] + row["place"]] = row["value"]
    return out


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS,
                    shards: int = SHARDS, seed: int = SEED) -> tuple[DataFrame, np.ndarray]:
    """((vec_id, cluster, distance), centroids) for a table of (vec_id long, embedding).

    Vectors of another length, null ones and those with a null or non-finite
    component are left out; repeated rows and ids are clustered as rows of their
    own. Distances are exact while integers stay within LARGEST, which larger
    components are set to. Fewer vectors than clusters give as many clusters as
    there are vectors, an empty table none.
    """
    shared_dir(vectors.sparkSession)
    known = (vectors.where(usable(F.col("embedding"), dimensions))
             .select(F.col("vec_id").cast("long").alias("vec_id"), whole_numbers(F.col("embedding")).alias("whole")))
    centroids = first_centroids(known, clusters, seed)
    if not len(centroids):
        return known.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    # The checkpoint fixes which rows share a chunk.
    blocks = deal_blocks(known, dimensions, shards).checkpoint(eager=True)
    for _ in range(rounds):
        chosen = nearest(partial_distances(blocks, centroids, shards), len(centroids))
        centroids = moved(centroids, shard_sums(blocks, chosen, dimensions, shards), shards)
    last = nearest(partial_distances(blocks, centroids, shards), len(centroids))
    rows = last.select(F.inline(F.arrays_zip("ids", "clusters", "distances"))).toDF("vec_id", "cluster", "distance")
    return rows, centroids


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's cluster and distance, with the inertia and a digest of the final centroids."""
    rows, centroids = cluster_vectors(read_corpus(spark, folder, "embeddings"))
    rows = rows.checkpoint(eager=True)
    digests = spark.createDataFrame([(i, ",".join(map(str, c))) for i, c in enumerate(centroids.tolist())],
                                    "cluster int, components string")
    # One row per cluster. A sum beyond 64 bits is null.
    inertia = rows.agg(F.try_sum("distance")).first()[0]
    totals = (digests.join(rows.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia")), "cluster", "left")
              .select("cluster", "cluster_inertia", F.lit(inertia).cast("long").alias("inertia"),
                      F.sha2("components", 256).alias("centroid_sha256")))
    return (rows.join(F.broadcast(totals), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
