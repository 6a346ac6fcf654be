"""Near-duplicate vectors by cross-polytope hashing.

A vector is turned by random signs and fast Hadamard transforms; its hash is the
axis, with its sign, that it then lies closest to. A table joins the hashes of
two rotations into one bucket, and a vector also looks into the buckets that its
second choices name. Vectors that meet in a bucket are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetry.llm.tables import read_corpus
from cinemetry.operators.graph import connected_components
from cinemetry.session import shared_dir

COSINE = 0.98
TABLES = 8
PROBES = 3                # buckets per table: the vector's own and two second choices
BLOCK_ROWS = 1000
SEED = 23


def hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Walsh-Hadamard transform of every row; the width is a power of two."""
    step = 1
    while step < x.shape[1]:
        pairs = x.reshape(len(x), -1, 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), -1)
        step *= 2
    return x


def polytope_buckets(vectors: np.ndarray, tables: int = TABLES) -> np.ndarray:
    """[row, table, probe] bucket numbers; the first probe is the vector's own bucket."""
    width = 1 << max(int(vectors.shape[1] - 1).bit_length(), 1)
    padded = np.zeros((len(vectors), width))
    padded[:, :vectors.shape[1]] = vectors
    rng = np.random.default_rng(SEED)
    out = np.empty((len(vectors), tables, PROBES), np.int64)
    rows = np.arange(len(vectors))
    for table in range(tables):
        choices = []
        for _ in range(2):
            turned = padded
            for _ in range(3):
                turned = hadamard(turned * rng.choice([-1.0, 1.0], width))
            size = np.abs(turned)
            best = size.argmax(axis=1)
            first = 2 * best + (turned[rows, best] < 0)
            size[rows, best] = -1
            best = size.argmax(axis=1)
            choices.append((first, 2 * best + (turned[rows, best] < 0)))
        (a, a2), (b, b2) = choices
        out[:, table] = np.stack([a, a2, a], axis=1) * 2 * width + np.stack([b, b, b2], axis=1)
    return out


def compare_block(ids: np.ndarray, copies: np.ndarray, sides: np.ndarray, probes: np.ndarray, vectors: np.ndarray,
                  buckets: np.ndarray, table: int, bucket: int, within: bool) -> list[tuple[int, int, int]]:
    """[(id, linked copies, smallest id that links in the block reach)] for the pairs that belong to this bucket.

    A pair may meet in several buckets; its copies are counted in the first one only.
    """
    close = vectors @ vectors.T >= COSINE
    allowed = np.triu(np.ones(close.shape, bool), 1) if within else (sides[:, None] < sides[None, :])
    close &= allowed & ((probes[:, None] == 0) | (probes[None, :] == 0))
    a, b = np.nonzero(close)
    if not len(a):
        return []
    counted = np.ones(len(a), bool)
    for t in range(table + 1):
        x, y = buckets[a, t], buckets[b, t]
        for p in range(PROBES):
            for q in range(PROBES):
                if p == 0 or q == 0:
                    met = x[:, p] == y[:, q]
                    counted &= ~(met & (x[:, p] < bucket)) if t == table else ~met
    linked, lowest = np.zeros(len(ids), np.int64), ids.copy()
    np.add.at(linked, a, copies[b] * counted)
    np.add.at(linked, b, copies[a] * counted)
    while True:
        low = np.minimum(lowest[a], lowest[b])
        if (low == lowest[a]).all() and (low == lowest[b]).all():
            break
        np.minimum.at(lowest, a, low)
        np.minimum.at(lowest, b, low)
    return [(int(ids[i]), int(linked[i]), int(lowest[i])) for i in np.unique(np.concatenate([a, b]))]


def compare_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the vectors of each block of rows with one key; rows come sorted by key."""
    waiting: list[pa.RecordBatch] = []

    def finish(rows: pa.Table) -> list[tuple[int, int, int]]:
        column = {name: rows.column(name).combine_chunks() for name in rows.column_names}
        ids = column["rep"].to_numpy()
        vectors = column["unit"].flatten().to_numpy().reshape(len(ids), -1)
        buckets = column["buckets"].flatten().to_numpy().reshape(len(ids), -1, PROBES)
        keys = np.stack([column[k].to_numpy() for k in ("place", "low", "high")], axis=1)
        edges = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1), [True]]))
        out = []
        for start, end in zip(edges, edges[1:]):
            if end - start > 1:
                part = slice(start, end)
                out += compare_block(ids[part], column["copies"].to_numpy()[part], column["side"].to_numpy()[part],
                                     column["probe"].to_numpy()[part], vectors[part], buckets[part],
                                     int(column["table"][start].as_py()), int(column["bucket"][start].as_py()),
                                     keys[start, 1] == keys[start, 2])
        return out

    def result(rows: list[tuple[int, int, int]]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [[], [], []]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["rep", "links", "lowest"])

    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([*waiting, batch])
        last = [table.column(k)[-1].as_py() for k in ("place", "low", "high")]
        keys = np.stack([table.column(k).to_numpy() for k in ("place", "low", "high")], axis=1)
        whole = int(np.argmax((keys == last).all(axis=1)))
        if whole:
            yield result(finish(table.slice(0, whole)))
        waiting = table.slice(whole).to_batches()
    if waiting:
        yield result(finish(pa.Table.from_batches(waiting)))


def link_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, n_links, component_id, kept), one row per input row.

    Vectors are compared when their labels are equal and not null. Vectors that are
    null, zero, or hold nulls or numbers that are not finite are linked with
    nothing, as are rows without an id. Equal vectors are compared once and counted
    as often as they occur. Buckets with many vectors are compared in blocks.
    """
    shared_dir(vectors.sparkSession)
    sound = F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.exists(
        "embedding", lambda x: x != 0) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", "label", F.when(sound, F.col("embedding")).alias("embedding"))
    distinct = (rows.where("embedding IS NOT NULL").groupBy("label", "embedding")
                .agg(F.min("vec_id").cast("long").alias("first"), F.count(F.lit(1)).alias("copies")).checkpoint(eager=True)
                .withColumn("rep", F.monotonically_increasing_id()))

    def hash_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            widths = np.array([len(v) for v in whole.column("embedding")])
            for width in np.unique(widths):
                batch = whole.filter(pa.array(widths == width))
                x = batch.column("embedding").flatten().to_numpy().astype(np.float64).reshape(batch.num_rows, -1)
                x /= np.abs(x).max(axis=1, keepdims=True)
                x /= np.sqrt((x * x).sum(axis=1, keepdims=True))
                buckets = polytope_buckets(x)
                lists = [pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * v.shape[1], pa.array(v.reshape(-1)))
                         for v in (x, buckets.reshape(len(x), -1))]
                yield pa.RecordBatch.from_arrays([batch.column("label"), batch.column("rep"), batch.column("copies"), *lists],
                                                 ["label", "rep", "copies", "unit", "buckets"])

    kinds = distinct.select(F.xxhash64("label", F.size("embedding")).alias("label"), "rep", "copies", "embedding")
    hashed = kinds.mapInArrow(hash_rows, "label long, rep long, copies long, unit array<double>, buckets array<long>")
    hashed = hashed.checkpoint(eager=True)
    spots = hashed.select("label", "rep", F.posexplode("buckets").alias("spot", "bucket")).select(
        "rep", F.floor(F.col("spot") / PROBES).cast("long").alias("table"), (F.col("spot") % PROBES).cast("long").alias("probe"),
        "bucket", F.xxhash64("label", F.floor(F.col("spot") / PROBES), "bucket").alias("place"))
    sizes = (spots.groupBy("place").agg(F.count(F.lit(1)).alias("n"), F.min("probe").alias("own"))
             .where("n > 1 AND own = 0").select("place", F.ceil(F.col("n") / BLOCK_ROWS).alias("blocks")))
    placed = spots.join(sizes, "place").withColumn("side", F.pmod(F.xxhash64("rep"), "blocks"))
    paired = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    keyed = (paired.withColumn("low", F.least("side", "other")).withColumn("high", F.greatest("side", "other"))
             .drop("other", "blocks").join(hashed.drop("label"), "rep"))
    order = ["place", "low", "high"]
    found = (keyed.repartition(*order).sortWithinPartitions(*order)
             .mapInArrow(compare_buckets, "rep long, links long, lowest long").checkpoint(eager=True))
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    components = connected_components(found.select("rep", "lowest").distinct(), "rep", "lowest")
    known = (distinct.join(links, "rep", "left").join(components.toDF("rep", "component"), "rep", "left")
             .withColumn("component", F.coalesce("component", "rep")).checkpoint(eager=True))
    smallest = known.groupBy("component").agg(F.min("first").alias("component_id"))
    # Equal vectors find their row again by the vector itself, so repeated ids do no harm.
    named = known.join(smallest, "component").select("label", "embedding", "copies", "links", "component_id")
    component = F.coalesce("component_id", "vec_id")
    return rows.join(named, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def embedding_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its number of near-duplicates and their component."""
    return link_vectors(read_corpus(spark, folder, "embeddings"))
