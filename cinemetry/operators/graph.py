"""Graph walks over edge tables, as iterated joins.

Both walks keep one row per vertex and improve it with a join per round, so
the number of rounds grows with the logarithm of path lengths (pointer
jumping) or with the graph diameter (label propagation), never with the
number of vertices. Each round's state is checkpointed to the shared folder,
which cuts the lineage and lets a lost executor recompute one round only.
A scalar count per round decides when to stop.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetry.session import shared_dir

ROWS_PER_TASK = 250_000
BROADCAST_ROWS = 50_000              # of a few numbers each: about 5 MB


def _freeze(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def compact(df: DataFrame) -> DataFrame:
    """The rows, computed once, in as many partitions as their number needs.

    For tables of a few numbers a row that many steps read: spread over all shuffle
    partitions, a small one would cost each step a task and a file for every partition.
    Spark does not know how small it is after joins, so it is told to broadcast it.
    """
    rows = _freeze(df)
    n = rows.count()
    return _light(rows.coalesce(_tasks(n)), n)


def _light(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def _tasks(rows: int) -> int:
    return math.ceil((rows + 1) / ROWS_PER_TASK)


def _jump(state: DataFrame) -> DataFrame:
    """One pointer-jumping round over (node, anc, dist, stop, orphan, pmin)."""
    t = state.select(F.col("node").alias("t_node"), F.col("anc").alias("t_anc"),
                     F.col("dist").alias("t_dist"), F.col("stop").alias("t_stop"),
                     F.col("orphan").alias("t_orphan"), F.col("pmin").alias("t_pmin"))
    moving = state.where(~F.col("stop")).join(t, F.col("anc") == F.col("t_node"))
    moved = moving.select(
        "node", F.col("t_anc").alias("anc"), (F.col("dist") + F.col("t_dist")).alias("dist"),
        F.col("t_stop").alias("stop"), F.col("t_orphan").alias("orphan"),
        F.least("pmin", "t_pmin").alias("pmin"))
    return state.where(F.col("stop")).unionByName(moved)


def _jump_until_settled(state: DataFrame) -> DataFrame:
    """Jump until every node reaches a stop, or the unfinished set stops shrinking
    (then every unfinished node leads into a cycle)."""
    state = _freeze(state)
    left = state.where(~F.col("stop")).count()
    while left:
        state = _freeze(_jump(state))
        now = state.where(~F.col("stop")).count()
        if now == left:
            break
        left = now
    return state


def thread_roots(comments: DataFrame) -> DataFrame:
    """(comment_id, root_id, depth, orphan) for every distinct comment.

    A chain follows parent_comment_id while it names an existing comment. It
    stops at a comment without a parent (orphan false) or with a missing
    parent (orphan true). A chain that runs into a cycle stops at the smallest
    comment_id on that cycle (orphan false); depth counts the steps taken.
    """
    nodes = comments.select("comment_id", "parent_comment_id").dropDuplicates(["comment_id"])
    known = nodes.select(F.col("comment_id").alias("_known"))
    linked = nodes.join(known, F.col("parent_comment_id") == F.col("_known"), "left")
    has_parent = F.col("_known").isNotNull()
    state = linked.select(
        F.col("comment_id").alias("node"),
        F.when(has_parent, F.col("_known")).otherwise(F.col("comment_id")).alias("anc"),
        F.when(has_parent, F.lit(1)).otherwise(F.lit(0)).alias("dist"),
        (~has_parent).alias("stop"),
        (~has_parent & F.col("parent_comment_id").isNotNull()).alias("orphan"),
        F.col("comment_id").alias("pmin"))
    settled = _jump_until_settled(state)
    open_nodes = settled.where(~F.col("stop")).count()
    if open_nodes:
        settled = _break_cycles(settled.where(F.col("stop")), linked, open_nodes)
    return settled.select(F.col("node").alias("comment_id"), F.col("anc").alias("root_id"),
                          F.col("dist").cast("int").alias("depth"), "orphan")


def _break_cycles(finished: DataFrame, linked: DataFrame, open_nodes: int) -> DataFrame:
    """Finish the nodes whose chains run into cycles.

    Among those nodes every parent exists and is itself such a node. After
    ceil(log2(n)) + 1 doubling rounds a node's ancestor lies on its cycle and
    the minimum over an ancestor's window is the cycle's minimum. That
    minimum becomes a stop, and a second walk gives roots and depths.
    """
    stuck = linked.join(finished.select(F.col("node").alias("comment_id")), "comment_id", "left_anti")
    walk = stuck.select(F.col("comment_id").alias("node"), F.col("_known").alias("anc"),
                        F.col("comment_id").alias("pmin"))
    for _ in range(math.ceil(math.log2(max(open_nodes, 2))) + 1):
        t = walk.select(F.col("node").alias("t_node"), F.col("anc").alias("t_anc"),
                        F.col("pmin").alias("t_pmin"))
        walk = _freeze(walk.join(t, F.col("anc") == F.col("t_node"))
                       .select("node", F.col("t_anc").alias("anc"),
                               F.least("pmin", "t_pmin").alias("pmin")))
    on_cycle = walk.select(F.col("node").alias("c"), F.col("pmin").alias("cycle_min"))
    cycle_mins = (walk.join(on_cycle, F.col("anc") == F.col("c"))
                  .select(F.col("cycle_min").alias("m")).distinct())
    restart = (stuck.join(cycle_mins, F.col("comment_id") == F.col("m"), "left")
               .select(F.col("comment_id").alias("node"),
                       F.when(F.col("m").isNotNull(), F.col("comment_id")).otherwise(F.col("_known")).alias("anc"),
                       F.when(F.col("m").isNotNull(), F.lit(0)).otherwise(F.lit(1)).alias("dist"),
                       F.col("m").isNotNull().alias("stop"), F.lit(False).alias("orphan"),
                       F.col("comment_id").alias("pmin")))
    return finished.unionByName(_jump_until_settled(restart))


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(vertex, component): the smallest vertex id reachable from each vertex.

    Edges are taken without direction. Two steps alternate until nothing changes:
    every vertex hands the smallest vertex it knows first to its larger neighbours,
    then to itself and its smaller ones. Groups end up as stars around their
    smallest vertex, in a number of rounds that grows with the logarithm of the
    longest path. Each step reduces edges before it joins them, so a vertex with
    very many neighbours is not gathered in one task. The number of tasks follows
    the number of edges: many rounds over few edges would else write a file for
    every shuffle partition in each of them.
    """
    ids = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    state = _freeze(ids.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    edge_count = state.count()
    most = _tasks(edge_count)
    state = state.coalesce(most)
    loops = state.where("a = b").select("a")
    state, before = state.where("a > b"), None
    while True:
        now = state.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before, tasks = now, _tasks(now[0])
        state = state.coalesce(tasks)
        # A union has the partitions of both sides; in one partition again, few edges need no shuffle.
        both = state.unionByName(state.select(F.col("b").alias("a"), F.col("a").alias("b"))).coalesce(tasks)
        least = both.groupBy(F.col("a").alias("v")).agg(F.least(F.col("v"), F.min("b")).alias("m"))
        # state holds (larger, smaller): the larger neighbour learns what the smaller knows.
        large = (state.join(_light(least, now[0]), F.col("b") == F.col("v"))
                 .select("a", F.col("m").alias("b")).coalesce(tasks).distinct().coalesce(tasks))
        least = large.groupBy(F.col("a").alias("v")).agg(F.min("b").alias("m"))
        small = large.join(_light(least, now[0]), F.col("a") == F.col("v")).select("b", "v", "m")
        state = _freeze(small.select(F.explode(F.array(
            F.struct(F.col("v").alias("a"), F.col("m").alias("b")),
            F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
            .select("e.*").where("a > b").coalesce(tasks).distinct().coalesce(tasks))
    stars = state.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
    alone = loops.unionByName(state.select(F.col("b").alias("a"))).coalesce(most).distinct()
    alone = alone.join(_light(state.select("a").distinct(), edge_count), "a", "left_anti")
    return stars.unionByName(alone.select(F.col("a").alias("vertex"), F.col("a").alias("component"))).coalesce(most)
