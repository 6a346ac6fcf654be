"""Gradients against finite differences, held-out accuracy, and texts without a language."""

import numpy as np

from cinemetry.llm import language


def test_gradients_equal_finite_differences():
    rng = np.random.default_rng(4)
    reader = language.Reader.random(rng, 3, 2)
    for name in ("inputs", "gate", "candidate", "output"):
        setattr(reader, name, getattr(reader, name).astype(np.float64))
    codes = rng.integers(0, 5, (6, 4))
    pull = rng.standard_normal((6, 4, 2)).astype(np.float32)

    def loss():
        return float(((reader.read(codes) @ reader.output) * pull).sum())

    kept: list = []
    states = reader.read(codes, kept)
    for weight, gradient in zip(reader.weights, reader.gradients(codes, states, kept, pull)):
        for _ in range(8):
            at = tuple(rng.integers(0, min(n, 5)) for n in weight.shape)
            old, step = weight[at], 1e-2
            weight[at] = old + step
            up = loss()
            weight[at] = old - step
            down = loss()
            weight[at] = old
            assert abs((up - down) / (2 * step) - gradient[at]) < 0.02 + 0.02 * abs(gradient[at])


def test_held_out_accuracy(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = language.document_languages(spark, sf_dir).join(docs.select("doc_id", "lang"), "doc_id").toPandas()
    assert len(found) == docs.count()
    unseen = found[found.held_out & found.lang.notna()]
    assert len(unseen) > 100
    assert (unseen.lang == unseen.lang_pred).mean() >= 0.97
    assert found.score.between(0, 1).all()


def test_odd_rows(spark):
    texts = ["ein Haus und der Garten", "the house and the garden"] * 40
    model = language.fit(texts, ["de", "en"] * 40, steps=60)
    # Made up for the test: nothing to read, no letters, a very long text.
    rows = [(1, None, "a"), (2, "", "b"), (3, "12 ²Ⅷ _ !", "c"), (None, "und der Garten", "d"), (5, "the garden " * 20_000, "e"),
            (5, "the garden " * 20_000, "e")]
    got = language.identify(spark.createDataFrame(rows, "doc_id long, text string, lang_pred string"), model).collect()
    assert [(r.doc_id, r.lang_pred) for r in got] == [(1, "und"), (2, "und"), (3, "und"), (None, "de"), (5, "en"), (5, "en")]
    assert [r.score for r in got[:3]] == [0, 0, 0]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = language.fit(*language.training_sample(docs))
    assert language.identify(docs, model).collect() == []
    only = spark.createDataFrame([(1, "words", None)], "doc_id long, text string, lang string")
    assert language.identify(only, model).collect()[0].lang_pred == "und"
