"""Documents that share most of their word shingles, by a grouped prefix join.

Two sets with a Jaccard similarity of at least 3/4 have their first common
shingle, in any order of all shingles, among the first quarter of each. Shingles
that many documents share come last in the order used here, so these prefixes
hold rare ones. Which are frequent is counted over all documents in a table of
fixed size. Among the others the order is random, and after k of them the chance
that two similar sets still had nothing in common shrinks with the k-th power;
prefixes are cut where it falls below MISS.

Documents with equal sets are one row from the start. Sets with the same prefix
and size form one group. The comparison runs in three steps, and each leaves out sets
that the step before has joined. First every group is compared with one other group
for each prefix shingle that it shares, and its members with one of them. Then every
set is compared with the set of another component that looks most like it. At last
all pairs that share a prefix shingle and are still apart are compared, however many
there are. A short sketch of each set gives a lower bound on how many shingles two sets
do not share; pairs that it rules out are not formed. All others are verified on the
whole texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetry.llm.shingles import grouped, shingle_sets, similar
from cinemetry.llm.tables import read_corpus
from cinemetry.operators.graph import compact, connected_components
from cinemetry.session import shared_dir

PERCENT = 75
MISS = 1e-12
COUNTERS = 1 << 20
BLOCK = 1 << 14
LEADERS = 16
SKETCH_BITS = 512
SETS_AT_ONCE = 1024                  # of one shingle, compared in one piece of work
MEMBERS_AT_ONCE = 64                 # of one text, verified in one piece of work
BROADCAST_TEXTS = 1_000_000          # keys of texts to fetch: about 60 MB


def count_shingles(docs: DataFrame) -> np.ndarray:
    """Documents per shingle, summed over the shingles that share one of COUNTERS counters."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for _, texts in grouped(batch.column("text")):
                found = np.concatenate(shingle_sets(texts)) & np.uint64(COUNTERS - 1)
                totals += np.bincount(found.astype(np.int64), minlength=COUNTERS)
        blocks = [(i, b.astype("<i8").tobytes()) for i, b in enumerate(totals.reshape(-1, BLOCK)) if b.any()]
        yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in blocks], pa.int32()),
                                          pa.array([b for _, b in blocks], pa.binary())], ["block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts")):
                own = sums.setdefault(block, np.zeros(BLOCK, np.int64))
                own += np.frombuffer(counts.as_py(), "<i8")
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()),
                                          pa.array([b.tobytes() for b in sums.values()], pa.binary())],
                                         ["block", "counts"])

    schema = "block int, counts binary"
    blocks = docs.select("text").mapInArrow(count, schema).repartition("block").mapInArrow(add, schema)
    table = np.zeros((COUNTERS // BLOCK, BLOCK), np.int64)
    for row in blocks.collect():  # the table has the same size for any corpus
        table[row["block"]] = np.frombuffer(row["counts"], "<i8")
    return table.reshape(-1)


def frequency_levels(counts: np.ndarray) -> np.ndarray:
    """0 for counters near the average, else the doublings above it: the order of frequent shingles."""
    usual = counts.mean() + 6 * np.sqrt(counts.mean()) + 16
    return np.where(counts > usual, 1 + np.log2(np.maximum(counts / usual, 1)), 0).astype(np.uint8)


def prefix(shingles: np.ndarray, levels: np.ndarray, miss: float = MISS) -> np.ndarray:
    """The first shingles of a set, rare ones first, that a similar set must share one of.

    With ``miss`` 0 they are as many as make this certain.
    """
    n = len(shingles)
    needed = n - (-(-PERCENT * n // 100)) + 1 if n else 0
    level = levels[(shingles & np.uint64(len(levels) - 1)).astype(np.int64)]
    rare = int((level == 0).sum())
    if miss and 4 * rare > n:
        enough = int(np.ceil(np.log(miss) / np.log(n / (4 * rare))))
        if enough <= rare:
            needed = min(needed, enough)
    # Low bits choose the counter, so the order among equals goes by the rotated value.
    rotated = (shingles >> np.uint64(32)) | (shingles << np.uint64(32))
    return shingles[np.lexsort((rotated, level))[:needed]]


def sketch(shingles: np.ndarray) -> np.ndarray:
    """SKETCH_BITS bits, each telling whether an odd number of the shingles falls on it.

    A shingle that only one of two sets has changes one bit, so the sketches differ
    in at most as many bits as the sets differ in shingles.
    """
    places = (shingles >> np.uint64(40)) & np.uint64(SKETCH_BITS - 1)
    odd = np.bincount(places.astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def describe_documents(docs: DataFrame, levels: np.ndarray, miss: float = MISS) -> DataFrame:
    """(doc_id, text_key, n_shingles, set_a, set_b, sketch, prefix) per row; set_a and set_b identify the set."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in grouped(batch.column("text")):
                sets = shingle_sets(texts)
                prefixes = [prefix(s, levels, miss) for s in sets]
                offsets = np.concatenate([[0], np.cumsum([len(p) for p in prefixes])]).astype(np.int32)
                words = SKETCH_BITS // 64 * np.arange(len(sets) + 1, dtype=np.int32)
                rows = batch.slice(first, len(texts))
                yield pa.RecordBatch.from_arrays([
                    rows.column("doc_id"), rows.column("text_key"), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                    pa.array(np.array([np.bitwise_xor.reduce(s * s) for s in sets], np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(words, pa.array(np.concatenate([sketch(s) for s in sets]))),
                    pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(prefixes).view(np.int64)))],
                    ["doc_id", "text_key", "n_shingles", "set_a", "set_b", "sketch", "prefix"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        describe, f"doc_id {kind}, text_key long, n_shingles long, set_a long, set_b long, "
                  "sketch array<long>, prefix array<long>")


def group_sets(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Members (set_id, n_shingles, sketch, group_id, leader) and shared places (shingle, group_id, leader, first, left).

    A place is a prefix shingle that at least two groups have, ``first`` being one
    of the leaders there; a group with several members is a place of its own.
    ``left`` counts the shingles of the group from this one on, in the common order.
    Places that share many groups choose among them in LEADERS different orders:
    versions of a text can each be similar to some others only, so each meets several.
    """
    keyed = sets.select("set_id", "n_shingles", "sketch", F.xxhash64("prefix", "n_shingles").alias("group_id"),
                        "prefix")
    groups = keyed.groupBy("group_id").agg(F.min("set_id").alias("leader"), F.count(F.lit(1)).alias("n_members"),
                                           F.first("n_shingles").alias("n_shingles"),
                                           F.first("prefix").alias("prefix"))
    members = keyed.drop("prefix").join(groups.select("group_id", "leader"), "group_id")
    every = (groups.select("group_id", "leader", "n_shingles", F.posexplode("prefix").alias("before", "shingle"))
             .withColumn("left", F.col("n_shingles") - F.col("before")))
    order = F.xxhash64("leader", F.pmod("shingle", F.lit(LEADERS)))
    shared = (every.groupBy("shingle").agg(F.min(F.struct(order, "leader")).alias("chosen"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").select("shingle", F.col("chosen.leader").alias("first")))
    own = groups.where("n_members > 1").select(F.col("group_id").alias("shingle"), "group_id", "leader",
                                               F.col("leader").alias("first"), F.col("n_shingles").alias("left"))
    places = every.join(shared, "shingle").select("shingle", "group_id", "leader", "first", "left")
    return members, places.unionByName(own)


def sizes_fit(n: str, other: str) -> Column:
    return F.least(n, other) * 100 >= F.greatest(n, other) * PERCENT


def few_differences(n: str, sketch: str, other_n: str, other_sketch: str) -> Column:
    """Whether the sketches of two sets, n and other_n shingles large, leave room for enough common shingles."""
    bits = sum(F.bit_count(F.col(sketch)[i].bitwiseXOR(F.col(other_sketch)[i])) for i in range(SKETCH_BITS // 64))
    return bits * (100 + PERCENT) <= (F.col(n) + F.col(other_n)) * (100 - PERCENT)


def leading_pairs(members: DataFrame, places: DataFrame) -> DataFrame:
    """(a, b): each member b with its group's leader, each leader with the first one of its places."""
    inside = members.where("set_id > leader").select(F.col("leader").alias("a"), F.col("set_id").alias("b"))
    between = places.where("leader <> first").select(F.col("first").alias("a"), F.col("leader").alias("b")).distinct()
    known = members.select("set_id", "n_shingles", "sketch")
    possible = (between.join(known.toDF("a", "n_a", "sketch_a"), "a").join(known.toDF("b", "n_b", "sketch_b"), "b")
                .where(sizes_fit("n_a", "n_b") & few_differences("n_a", "sketch_a", "n_b", "sketch_b"))
                .select("a", "b"))
    return inside.unionByName(possible)


def meetings(members: DataFrame, places: DataFrame, linked: DataFrame) -> DataFrame:
    """(cell, side, set_id, component, n_shingles, left, sketch): who is to be compared with whom.

    Rows of one cell share a shingle; those of side 0 meet those of side 1, and
    without a side 1 each other. Shingles whose sets are all in one component have no
    cell. Frequent ones are cut into blocks with a cell for each pair of blocks; sets
    of their largest component form blocks of their own, which do not meet each other.
    """
    labelled = compact(members.join(linked.toDF("set_id", "component"), "set_id", "left").select(
        "set_id", "n_shingles", "sketch", "group_id", F.coalesce("component", "set_id").alias("component")))
    weights = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("weight"))
    held = compact(labelled.groupBy("group_id", "component").agg(F.count(F.lit(1)).alias("n")).join(weights, "component"))
    mixed = compact(places.select("shingle", "group_id").join(held, "group_id").groupBy("shingle")
                    .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.sum("n").alias("n"),
                         F.max(F.struct("weight", "component"))["component"].alias("main"))
                    .where("low < high")
                    .select("shingle", "main", F.ceil(F.col("n") / SETS_AT_ONCE).cast("int").alias("blocks")))
    found = (places.select("shingle", "group_id", "left").join(mixed, "shingle").join(labelled, "group_id")
             .withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks").cast("int")))

    def cells(first: Column, last: Column, cell: Callable[[Column], Column]) -> Column:
        return F.when(first <= last, F.transform(F.sequence(first, last), cell)).otherwise(F.array())

    block, blocks, zero = F.col("block"), F.col("blocks"), F.lit(0)
    # Blocks of other sets are numbered from 0, those of the largest component follow.
    as_row = cells(block, 2 * blocks - 1, lambda j: F.struct(block.alias("i"), j.alias("j"), F.lit(0).alias("side")))
    as_column = cells(zero, block - 1, lambda i: F.struct(i.alias("i"), block.alias("j"), F.lit(1).alias("side")))
    of_main = cells(zero, blocks - 1, lambda i: F.struct(i.alias("i"), (blocks + block).alias("j"), F.lit(1).alias("side")))
    alone = F.array(F.struct(zero.alias("i"), zero.alias("j"), zero.alias("side")))
    where = (F.when(blocks == 1, alone).when(F.col("component") == F.col("main"), of_main)
             .otherwise(F.concat(as_row, as_column)))
    return (found.withColumn("at", F.explode(where))
            .select(F.xxhash64("shingle", "at.i", "at.j").alias("cell"), "at.side", "set_id", "component", "n_shingles", "left",
                    "sketch"))


def pairs_apart(members: DataFrame, places: DataFrame, linked: DataFrame, nearest: bool) -> DataFrame:
    """(a, b): sets that share a place but no component yet, and can still be similar.

    If a place is the first shingle that two sets have in common, all they share is
    among what is left from there in both. Similar sets always pass this test at
    that place, while versions of a text that differ too much fail at every place.
    With ``nearest`` each set comes with one other only, the one with the most similar sketch.
    """

    def compare(rows: pa.Table) -> pa.RecordBatch:
        cell, side, ids, component, n, left = (rows.column(i).to_numpy() for i in range(6))
        sketches = rows.column(6).combine_chunks().flatten().to_numpy().reshape(len(rows), -1).view(np.uint64)
        last = np.flatnonzero(np.append(cell[1:] != cell[:-1], True))
        ends = np.repeat(last + 1, np.diff(last, prepend=-1))
        sided = np.repeat(np.add.reduceat(side, np.append(0, last[:-1] + 1)) > 0, np.diff(last, prepend=-1))
        a, found, step = np.arange(len(rows)), [], 1
        while (a := a[a + step < ends[a]]).size:  # each row with the one ``step`` rows on
            b = a + step
            both = n[a] + n[b]
            fits = ((component[a] != component[b]) & (~sided[a] | (side[a] != side[b]))
                    & (np.minimum(n[a], n[b]) * 100 >= np.maximum(n[a], n[b]) * PERCENT)
                    & (np.minimum(left[a], left[b]) * (100 + PERCENT) >= both * PERCENT))
            x, y = a[fits], b[fits]
            bits = np.bitwise_count(sketches[x] ^ sketches[y]).sum(axis=1, dtype=np.int64)
            near = bits * (100 + PERCENT) <= both[fits] * (100 - PERCENT)
            found.append(np.stack([ids[x[near]], ids[y[near]], bits[near]]))
            step += 1
        a, b, bits = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
        if nearest:
            a, b, bits = np.append(a, b), np.append(b, a), np.append(bits, bits)
            order = np.lexsort((b, bits, a))
            keep = order[np.append(True, np.diff(a[order]) != 0)[:len(order)]]
        else:
            a, b = np.minimum(a, b), np.maximum(a, b)
            order = np.lexsort((b, a))
            keep = order[np.append(True, (np.diff(a[order]) != 0) | (np.diff(b[order]) != 0))[:len(order)]]
        return pa.RecordBatch.from_arrays([pa.array(v[keep]) for v in (a, b, bits)], ["a", "b", "bits"])

    rows = meetings(members, places, linked).repartition("cell").sortWithinPartitions("cell", "side")
    pairs = rows.mapInArrow(lambda batches: map(compare, whole_groups(batches)), "a long, b long, bits long")
    if nearest:
        best = pairs.groupBy("a").agg(F.min(F.struct("bits", "b"))["b"].alias("b"))
        return best.select(F.col("b").alias("a"), F.col("a").alias("b"))
    return pairs.select("a", "b").distinct()


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows again, cut only where the first column changes."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        key = batch.column(0).to_numpy()
        cut = int(np.searchsorted(key, key[-1]))
        if cut or (waiting and waiting[-1].column(0)[-1].as_py() != key[0]):
            waiting.append(batch.slice(0, cut))
            yield pa.Table.from_batches(waiting)
            waiting = []
        waiting.append(batch.slice(cut))
    if waiting:
        yield pa.Table.from_batches(waiting)


def verify(pairs: DataFrame, docs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs of sets whose whole texts are similar.

    The text of ``a`` travels once for every MEMBERS_AT_ONCE partners.
    """
    counts = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / MEMBERS_AT_ONCE).cast("int").alias("parts"))
    members = pairs.join(counts, "a").select("a", F.pmod(F.xxhash64("b"), "parts").cast("int").alias("part"), "b")
    wanted = members.select("a", "part", F.col("a").alias("set_id")).distinct().unionByName(
        members.select("a", "part", F.col("b").alias("set_id")))
    keys = (wanted.join(sets.select("set_id", "sample"), "set_id")
            .select("a", "part", "set_id", F.col("sample.doc_id").alias("id"), F.col("sample.text_key").alias("key")))
    keys = compact(keys)
    few = keys.count() <= BROADCAST_TEXTS
    texts = (docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
             .join(F.broadcast(keys) if few else keys, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")))
             .select("a", "part", "set_id", "text"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leader, own = None, np.zeros(0, np.uint64)
        for batch in batches:
            firsts, ids = batch.column("a").to_pylist(), batch.column("set_id").to_pylist()
            for at, group in grouped(batch.column("text")):
                found = []
                for first, one, shingles in zip(firsts[at:], ids[at:], shingle_sets(group)):
                    if one == first:
                        leader, own = first, shingles
                    elif leader == first and similar(own, shingles, PERCENT):
                        found.append((first, one))
                yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    # The text that the others are compared with comes first.
    return (texts.repartition("a", "part").sortWithinPartitions("a", "part", F.col("set_id") != F.col("a"))
            .select("a", "set_id", "text").mapInArrow(check, "a long, b long"))


def label_rows(docs: DataFrame, miss: float = MISS) -> DataFrame:
    """(doc_id, text_key, n_shingles, component_id), one row per input row; text_key is xxhash64(text).

    ``component_id`` is the smallest doc_id that links of similar texts reach from
    the row's text. Texts without words have no shingles and are linked with
    nothing; null texts are such texts. Rows without an id count as texts but
    never name a component. A repeated id is judged by the text of each row. Two
    similar sets are missed with a probability below ``miss``; 0 leaves no doubt,
    at the price of longer prefixes.
    """
    shared_dir(docs.sparkSession)
    levels = frequency_levels(count_shingles(docs))
    rows = describe_documents(docs, levels, miss).checkpoint(eager=True)
    key = ["n_shingles", "set_a", "set_b"]
    sets = (rows.where("n_shingles > 0").groupBy(*key)
            .agg(F.min("doc_id").alias("first_doc"), F.min(F.struct("doc_id", "text_key")).alias("sample"),
                 F.first("sketch").alias("sketch"), F.first("prefix").alias("prefix"))
            .checkpoint(eager=True)
            .withColumn("set_id", F.monotonically_increasing_id()))
    members, places = (compact(part) for part in group_sets(sets))
    named_sets = compact(sets.select("set_id", *key, "first_doc", "sample"))
    links = compact(verify(compact(leading_pairs(members, places)), docs, named_sets))
    for nearest in (True, False):
        linked = compact(connected_components(links, "a", "b"))
        apart = compact(pairs_apart(members, places, linked, nearest))
        links = compact(links.unionByName(verify(apart, docs, named_sets)))
    linked = compact(connected_components(links, "a", "b"))
    named = compact(named_sets.join(linked, F.col("set_id") == F.col("vertex"), "left").select(
        *key, "first_doc", F.coalesce("component", "set_id").alias("component")))
    smallest = named.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    found = compact(named.join(smallest, "component").select(*key, "component_id"))
    return (rows.select("doc_id", "text_key", *key).join(found, key, "left")
            .select("doc_id", "text_key", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def near_copies(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id), one row per input row, as label_rows defines them."""
    return label_rows(docs).drop("text_key")


def drop_copies(docs: DataFrame) -> DataFrame:
    """The document with the smallest id of every group of near copies, with all columns.

    Texts without words stay. Of repeated rows with one id and text, one stays.
    """
    kept = (label_rows(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .select(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).distinct())
    # Inside a struct the columns cannot clash with the ones added here.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id", F.xxhash64("text").alias("text_key"))
    return (rows.join(kept, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")), "left_semi")
            .dropDuplicates(["doc_id", "text_key"]).select("row.*"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the component of its near copies."""
    return near_copies(read_corpus(spark, folder, "documents"))
