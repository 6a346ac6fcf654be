"""Graph jobs against brute-force walks over small tables."""

import datetime as dt
import random

import pytest

from cinemetry.operators.graph import thread_roots
from cinemetry.plans import social
from tests.conftest import assert_same_rows, duck_query


def brute_roots(rows):
    parent = {}
    for cid, pid in rows:
        parent[cid] = pid
    out = {}
    for start in parent:
        seen, path, node = {}, [], start
        while True:
            if node in seen:
                cycle = path[seen[node]:]
                m = min(cycle)
                out[start] = (m, path.index(m), False)
                break
            seen[node] = len(path)
            path.append(node)
            p = parent[node]
            if p is None:
                out[start] = (node, len(path) - 1, False)
                break
            if p not in parent:
                out[start] = (node, len(path) - 1, True)
                break
            node = p
    return out


def brute_components(edges):
    adj = {}
    for a, b in edges:
        adj.setdefault(a, set()).add(b)
        adj.setdefault(b, set()).add(a)
    comp = {}
    for v in adj:
        if v in comp:
            continue
        stack, members = [v], set()
        while stack:
            x = stack.pop()
            if x in members:
                continue
            members.add(x)
            stack.extend(adj[x] - members)
        for x in members:
            comp[x] = (min(members), len(members))
    return comp


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_thread_roots_match_walk(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = [(r.comment_id, r.parent_comment_id)
            for r in spark.read.parquet(f"{folder}/comments.parquet").dropDuplicates(["comment_id"]).collect()]
    got = {r.comment_id: (r.root_id, r.depth, r.orphan) for r in social.comment_thread_roots(spark, folder).collect()}
    assert got == brute_roots(rows)


def test_thread_roots_with_cycles(spark):
    rows = [(1, None), (2, 1), (3, 2), (4, 99), (5, 4),      # plain chain; missing parent
            (10, 12), (11, 10), (12, 11), (13, 12), (14, 13),  # cycle 10-12-11 with a tail
            (20, 20), (21, 20)]                                # a comment replying to itself
    df = spark.createDataFrame(rows + [(3, 2)], "comment_id long, parent_comment_id long")
    got = {r.comment_id: (r.root_id, r.depth, r.orphan) for r in thread_roots(df).collect()}
    assert got == brute_roots(rows)
    assert got[14] == (10, 4, False) and got[5] == (4, 1, True) and got[21] == (20, 1, False)


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_components_match_search(spark, request, which):
    folder = request.getfixturevalue(which)
    edges = [(r.user_id, r.friend_id) for r in spark.read.parquet(f"{folder}/friendships.parquet")
             .where("status = 'accepted' AND user_id <> friend_id").collect()]
    got = {r.user_id: (r.component_id, r.component_size) for r in social.friend_components(spark, folder).collect()}
    assert got == brute_components(edges)


def test_long_path_component(spark):
    from cinemetry.operators.graph import connected_components
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101)], "src long, dst long")
    got = {r.vertex: r.component for r in connected_components(edges).collect()}
    assert all(got[i] == 1 for i in range(1, 61)) and got[101] == 100


def test_activity_feed_equals_brute_force(spark):
    # Made up for the test: one user is a friend of all others, requests repeat and go both ways, times tie.
    day = [dt.datetime(2025, 1, d) for d in range(1, 6)]
    rng = random.Random(1)
    friends = [(1, i, "accepted") for i in range(1, 30)] + [(i, 1, "accepted") for i in range(2, 9)] + [(2, 3, "pending"), (4, 5, "accepted")]
    done = [(rng.randint(1, 29), rng.choice(["watched", "rated"]), rng.randint(1, 3), rng.choice(day)) for _ in range(200)]
    got = social.activity_feed(spark.createDataFrame(friends, "user_id long, friend_id long, status string"),
                               spark.createDataFrame(done, "friend_id long, kind string, movie_id long, happened_at timestamp_ntz"), 4)
    pairs = {p for a, b, s in friends if s == "accepted" and a != b for p in ((a, b), (b, a))}
    want = []
    for user in {a for a, _ in pairs}:
        own = sorted((x for x in done if (user, x[0]) in pairs), key=lambda x: (-x[3].timestamp(), *x[:3]))
        want += [(user, i, *x) for i, x in enumerate(own[:4], 1)]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_activity_feed_equals_sql(spark, small_dir):
    assert_same_rows(social.friend_activity_feed(spark, small_dir), duck_query(small_dir, social.ACTIVITY_FEED_SQL))


def test_few_edges_take_few_tasks(spark):
    from cinemetry.operators.graph import connected_components

    edges = spark.createDataFrame([(i, i + 1) for i in range(100) if i % 10] + [(500, 500)], "src long, dst long").coalesce(1)
    context, group = spark.sparkContext, "few edges"
    kept = {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in kept}
    for key, value in kept.items():
        spark.conf.set(key, value)
    context.setJobGroup(group, group)
    try:
        got = {r.vertex: r.component for r in connected_components(edges).collect()}
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        for key, value in before.items():
            spark.conf.set(key, value)
    assert got == {i: (i - 1) // 10 * 10 + 1 for i in range(1, 101)} | {500: 500}
    tracker = context.statusTracker()
    stages = {stage for job in tracker.getJobIdsForGroup(group) for stage in tracker.getJobInfo(job).stageIds}
    # One pass over all partitions finds the edges, another counts them; the rounds take a few tasks each.
    assert 0 < sum(info.numCompletedTasks for info in map(tracker.getStageInfo, stages) if info) < 4 * 64
