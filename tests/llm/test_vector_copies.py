"""Cross-polytope links against all pairs."""

import numpy as np

from cinemetry.llm import vector_copies

SCHEMA = "vec_id long, label int, embedding array<float>, rep string"


def brute_force(rows):
    """{id: (links, component)} and the set of linked pairs for distinct ids."""
    links, label = {i: 0 for i, *_ in rows}, {i: i for i, *_ in rows}
    units = {i: np.array(v, float) / np.linalg.norm(np.array(v, float)) for i, _, v, _ in rows}
    for n, (i, a, *_) in enumerate(rows):
        for j, b, *_ in rows[:n]:
            if a == b and units[i] @ units[j] >= 0.98:
                links[i] += 1
                links[j] += 1
                low, high = sorted((label[i], label[j]))
                label = {k: low if v == high else v for k, v in label.items()}
    return {i: (links[i], label[i]) for i in links}


def test_recall_and_no_false_links(spark, monkeypatch):
    rng = np.random.default_rng(8)
    rows = []
    for _ in range(60):
        centre = rng.standard_normal(64)
        for _ in range(rng.integers(1, 9)):
            noise = rng.standard_normal(64) * rng.choice([0, 0.02, 0.1, 0.14])
            rows.append((len(rows) * 3 % 1009, int(rng.integers(0, 2)), (centre + noise).astype("f4").tolist(), "x"))
    expected = brute_force(rows)
    docs = spark.createDataFrame(rows, SCHEMA)
    for block in (1000, 3):             # small blocks take the way of very full buckets
        monkeypatch.setattr(vector_copies, "BLOCK_ROWS", block)
        got = {r.vec_id: r for r in vector_copies.link_vectors(docs).collect()}
        assert len(got) == len(rows)
        assert all(got[i].n_links <= n for i, (n, _) in expected.items())
        assert sum(r.n_links for r in got.values()) >= 0.98 * sum(n for n, _ in expected.values())
        assert np.mean([got[i].component_id == c for i, (_, c) in expected.items()]) >= 0.98
        assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_odd_rows(spark):
    v, nan, inf = [1.0] + [0.0] * 63, float("nan"), float("inf")
    rows = [(5, 1, v, ""), (3, 1, v, ""), (4, 2, v, ""), (6, None, v, ""), (7, 1, None, ""), (8, 1, [0.0] * 64, ""),
            (9, 1, [nan] * 64, ""), (10, 1, [inf] + [0.0] * 63, ""), (11, 1, [None] + v[1:], ""), (12, 1, [2 * x for x in v], ""),
            (13, 1, [-x for x in v], ""), (14, 1, [], "")]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_copies.link_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[3] == (2, 3, True) and got[5] == (2, 3, False) and got[12] == (2, 3, False)
    assert all(got[i] == (0, i, True) for i in (4, 6, 7, 8, 9, 10, 11, 13, 14))
    assert vector_copies.link_vectors(spark.createDataFrame([], SCHEMA)).collect() == []


def test_one_id_on_different_vectors(spark):
    # Made up for the test.
    rows = [(1, [1.0, 0.0], 0), (1, [0.0, 1.0], 0), (2, [0.0, 1.0], 0)]
    got = vector_copies.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert sorted(map(tuple, got)) == [(1, 0, 1, True), (1, 1, 1, True), (2, 1, 1, False)]
