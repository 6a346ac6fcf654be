"""Gradients against finite differences, held-out accuracy, and odd texts."""

import numpy as np
import pytest

from cinemetry.llm import passage_quality as quality


def test_gradients_equal_finite_differences():
    rng = np.random.default_rng(2)
    sizes, labels = np.array([1, 4, 2]), np.array([1.0, 0.0, 1.0])
    x = rng.standard_normal((7, quality.FEATURES))
    model = quality.fit(x.astype(np.float32), sizes, labels.astype(np.float32), steps=3)
    model.weights = [w.astype(np.float64) + 0.1 * rng.standard_normal(w.shape) for w in model.weights]

    def loss():
        scores = model.forward(x, sizes)[0]
        return -float(np.sum(labels * np.log(scores) + (1 - labels) * np.log(1 - scores)))

    scores, kept = model.forward(x, sizes)
    for weight, gradient in zip(model.weights, model.gradients(scores - labels, sizes, kept)):
        for _ in range(6):
            at = tuple(rng.integers(0, n) for n in weight.shape)
            old, step = weight[at], 1e-5
            weight[at] = old + step
            up = loss()
            weight[at] = old - step
            down = loss()
            weight[at] = old
            assert (up - down) / (2 * step) == pytest.approx(gradient[at], rel=1e-4, abs=1e-6)


def test_held_out_accuracy(spark, sf_dir):
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = quality.document_quality(spark, sf_dir)
    assert found.count() == docs.count()
    unseen = found.where("held_out").join(labels, "doc_id").toPandas()
    good, bad = unseen[unseen.quality == 1], unseen[unseen.quality == 0]
    assert len(bad) > 5 and good.predicted.mean() > 0.97 and bad.predicted.mean() < 0.2


def test_measures_do_not_depend_on_neighbours():
    # Made up for the test: spaces at the edges, no words, very long words and texts.
    texts = ["  \n lead and trail \n", "", " \n ", "x" * 5000, "A word!!\n" * 3000, "é中 \x00", "a b a b"]
    x, sizes = quality.describe(texts)
    assert sizes.tolist() == [1, 1, 1, 1, 120, 1, 1] and np.isfinite(x).all()
    alone = np.concatenate([quality.describe([t])[0] for t in texts])
    assert np.array_equal(x, alone)
    assert not x[1].any() and not x[2].any()


def test_one_bad_passage_is_noticed():
    rng = np.random.default_rng(8)
    sizes = rng.integers(1, 12, 800)
    x = rng.standard_normal((int(sizes.sum()), quality.FEATURES)).astype(np.float32)
    bad = rng.random(800) < 0.5
    x[(np.concatenate([[0], np.cumsum(sizes)[:-1]]) + rng.integers(0, 99, 800) % sizes)[bad], 3] += 8
    model = quality.fit(x[:int(sizes[:600].sum())], sizes[:600], 1 - bad[:600].astype(np.float32), steps=400)
    rest = (x[int(sizes[:600].sum()):] - model.mean) / model.scale
    scores = model.forward(rest, sizes[600:])[0]
    assert ((scores < 0.5) == bad[600:]).mean() > 0.95


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None, "x"), (1, None, "x"), (None, "", "x"), (3, "some words here", "x")],
                                 "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    got = quality.score_quality(docs, quality.fit(*quality.sample_measures(docs, labels))).collect()
    assert len(got) == 4 and {r.score for r in got} == {0.5} and {r.predicted for r in got} == {0}
    labels = spark.createDataFrame([(1, 1), (1, 0), (3, 0), (3, 0), (8, 1)], "doc_id long, quality int")
    got = quality.score_quality(docs, quality.fit(*quality.sample_measures(docs, labels), steps=20)).collect()
    assert all(0 <= r.score <= 1 for r in got)
    assert quality.score_quality(docs.limit(0), quality.fit(*quality.sample_measures(docs.limit(0), labels.limit(0)))).collect() == []
