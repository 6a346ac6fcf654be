"""Judging the quality of texts by the passages that matter most.

A text is a bag of passages of equal length, and only whole texts have labels. Every
passage is encoded from measures of its writing: letter case, punctuation, symbols,
word lengths, repetition. A gated attention weighs the passages of a text against
each other, and the weighted mean of their codes gives the score:

    h = tanh(x E + e),  a = softmax((tanh(h V) * sigmoid(h U)) w),  score = sigmoid((sum a h) c + d)

All weights are learned together from the labels, in numpy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetry.llm.shingles import ODD, SPACE, hash_words, mix
from cinemetry.llm.tables import read_corpus, text_measures

PASSAGE = 50                 # words
SAMPLE = 6000                # expected number of labelled texts to learn from
PASSAGES_PER_TEXT = 64       # read of each of these, spread over the text
HIDDEN, GATE = 16, 8
STEPS, BATCH = 1200, 256
GOOD = 0.7                   # score from which a text counts as good
CHARS_AT_ONCE = 500_000

KINDS = ["lower", "upper", "digit", "blank", "newline", "point", "shout", "symbol", "mark", "wide", "control"]
KIND = np.full(256, KINDS.index("mark"), np.uint8)
for _name, _bytes in {"lower": range(97, 123), "upper": range(65, 91), "digit": range(48, 58), "blank": b" \t", "newline": b"\r\n",
                      "point": b".,;:", "shout": b"!?", "symbol": b"#*$%&|<>", "wide": range(128, 256),
                      "control": [*range(9), 11, 12, *range(14, 32), 127]}.items():
    KIND[list(_bytes)] = KINDS.index(_name)
FEATURES = len(KINDS) + 6


def describe(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(measures [passage, FEATURES], passages per text); a text without words is one passage of zeros."""
    hashes, counts = hash_words(texts)
    data = [t.encode("utf-8", "replace") for t in texts]
    codes = np.frombuffer(b" ".join(data) + b" ", np.uint8)
    kinds, space = KIND[codes], SPACE[codes]
    starts = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
    lengths = np.flatnonzero(space & np.concatenate([[False], ~space[:-1]])) - starts

    passages = np.maximum(-(-counts // PASSAGE), 1)
    first_passage = np.concatenate([[0], np.cumsum(passages)])
    first_word = np.concatenate([[0], np.cumsum(counts)])
    owner = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(len(hashes)) - first_word[owner]
    passage = first_passage[owner] + place // PASSAGE
    total = int(first_passage[-1])
    out = np.zeros((total, FEATURES), np.float32)
    if not len(hashes):
        return out, passages

    # A byte belongs to the passage of the last word of its text that began before it, or else of the first.
    text = np.repeat(np.arange(len(texts)), [len(d) + 1 for d in data])
    word = np.maximum(np.cumsum(np.bincount(starts, minlength=len(kinds))) - 1, first_word[text])
    inside = (counts[text] > 0) & (np.diff(text, append=len(texts)) == 0)
    of_byte = passage[word[inside]]
    shares = np.bincount(of_byte * len(KINDS) + kinds[inside], minlength=total * len(KINDS)).reshape(total, len(KINDS))
    out[:, :len(KINDS)] = shares / np.maximum(shares.sum(axis=1, keepdims=True), 1)

    words = np.maximum(np.bincount(passage, minlength=total), 1)
    ends = kinds[starts + lengths - 1]
    following = np.where(np.diff(owner, append=len(texts)) == 0, np.append(hashes[1:], np.uint64(0)), np.uint64(0))
    pairs = mix(hashes * ODD + following + owner.astype(np.uint64))
    measures = [
        lengths / 10.0, np.minimum(lengths, 40) ** 2 / 100.0,
        kinds[starts] == KINDS.index("upper"),
        np.isin(ends, [KINDS.index(k) for k in ("shout", "symbol", "mark")]),
        repeated(mix(hashes + passage.astype(np.uint64) * ODD)), repeated(pairs)]
    for i, values in enumerate(measures, len(KINDS)):
        out[:, i] = np.bincount(passage, values, total) / words
    return out, passages


def repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each value occurred before."""
    order = np.argsort(keys, kind="stable")
    again = np.zeros(len(keys), bool)
    again[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    return again


def sigmoid(x: np.ndarray) -> np.ndarray:
    return (np.tanh(x / 2) + 1) / 2


@dataclass
class PassageModel:
    """Means and scales of the measures, and the weights E, e, V, U, w, c, d."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def forward(self, x: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, tuple]:
        """(score per text, what the backward pass needs) for standardised measures."""
        encode, shift, gate_tanh, gate_sigmoid, attend, judge, base = self.weights
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        h = np.tanh(x @ encode + shift)
        t, s = np.tanh(h @ gate_tanh), sigmoid(h @ gate_sigmoid)
        a = (t * s) @ attend
        a = np.exp(a - np.repeat(np.maximum.reduceat(a, starts), sizes))
        a /= np.repeat(np.add.reduceat(a, starts), sizes)
        z = np.add.reduceat(a[:, None] * h, starts, axis=0)
        return sigmoid(z @ judge + base[0]), (x, starts, h, t, s, a, z)

    def gradients(self, errors: np.ndarray, sizes: np.ndarray, kept: tuple) -> list[np.ndarray]:
        """Gradients of the weights from the errors (score minus label) of the texts."""
        _, _, gate_tanh, gate_sigmoid, attend, judge, _ = self.weights
        x, starts, h, t, s, a, z = kept
        dz = np.repeat(errors, sizes)[:, None] * judge
        pull = (dz * h).sum(axis=1)
        da = a * (pull - np.repeat(np.add.reduceat(a * pull, starts), sizes))
        dg = da[:, None] * attend
        dt, ds = dg * s * (1 - t * t), dg * t * s * (1 - s)
        dh = (a[:, None] * dz + dt @ gate_tanh.T + ds @ gate_sigmoid.T) * (1 - h * h)
        return [x.T @ dh, dh.sum(axis=0), h.T @ dt, h.T @ ds, (t * s).T @ da, z.T @ errors, errors.sum(keepdims=True)]

    def score(self, texts: list[str]) -> pa.Array:
        """The score of each whole text, from 0 to 1."""
        x, sizes = describe(texts)
        found = self.forward((x - self.mean) / self.scale, sizes)[0] if texts else np.zeros(0)
        return pa.array(found.astype(np.float64))


def fit(measures: np.ndarray, sizes: np.ndarray, labels: np.ndarray, steps: int = STEPS, seed: int = 5) -> PassageModel:
    """Learn from bags of passages (Adam, cross-entropy); without labels every score is one half."""
    rng = np.random.default_rng(seed)
    shapes = (FEATURES, HIDDEN), (HIDDEN,), (HIDDEN, GATE), (HIDDEN, GATE), (GATE,), (HIDDEN,), (1,)
    weights = [(rng.standard_normal(s) / np.sqrt(s[0]) if i not in (1, 5, 6) else np.zeros(s)).astype(np.float32)
               for i, s in enumerate(shapes)]
    if not len(labels):
        return PassageModel(np.zeros(FEATURES, np.float32), np.ones(FEATURES, np.float32), weights)
    model = PassageModel(measures.mean(axis=0), measures.std(axis=0) + np.float32(0.01), weights)
    x = (measures - model.mean) / model.scale
    starts = np.concatenate([[0], np.cumsum(sizes)])
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        chosen = rng.integers(0, len(labels), BATCH)
        rows = np.concatenate([np.arange(starts[i], starts[i + 1]) for i in chosen])
        scores, kept = model.forward(x[rows], sizes[chosen])
        found = model.gradients(((scores - labels[chosen]) / BATCH).astype(np.float32), sizes[chosen], kept)
        rate = 0.01 * min(1.0, 2 * (1 - (step - 1) / steps))
        for w, g, m, v in zip(weights, found, first, second):
            g = g + 1e-4 * w
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= (rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
    return model


def held_out(doc_id: Column) -> Column:
    """The quarter of the ids that is never learned from; a missing id counts as not held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def sample_measures(docs: DataFrame, labels: DataFrame, size: int = SAMPLE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(measures, passages per text, labels) of about ``size`` labelled texts, none of them held out.

    A hash of the id chooses the texts. Their passages are measured where the texts
    lie, and at most PASSAGES_PER_TEXT of each, evenly spread, reach the driver.
    """

    def measure(texts: list[str]) -> pa.Array:
        x, sizes = describe(texts)
        out, at = [], 0
        for n in sizes.tolist():
            rows = at + np.linspace(0, n - 1, min(n, PASSAGES_PER_TEXT)).astype(int)
            out.append(x[rows].astype("<f4").tobytes())
            at += n
        return pa.array(out, pa.binary())

    usable = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "quality")
    rate = size / max(usable.count(), size)
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) / 1_000_000.0
    chosen = usable.where(draw < rate).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # about ``size`` ids
            .select("doc_id", "quality", text_measures(measure, "binary", CHARS_AT_ONCE)("text").alias("data")).collect())
    rows.sort(key=lambda r: (r.doc_id, bytes(r.data)))
    parts = [np.frombuffer(bytes(r.data), "<f4").reshape(-1, FEATURES) for r in rows]
    return (np.concatenate(parts) if parts else np.zeros((0, FEATURES), np.float32),
            np.array([len(p) for p in parts], np.int64), np.array([r.quality for r in rows], np.float32))


def score_quality(docs: DataFrame, model: PassageModel, good: float = GOOD) -> DataFrame:
    """(doc_id, held_out, score, predicted), one row per input row; a null text is scored as an empty one."""
    score = text_measures(model.score, "double", CHARS_AT_ONCE)("text")
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= good).cast("int")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, by a model trained on the labelled ones that are not held out."""
    docs = read_corpus(spark, folder, "documents")
    return score_quality(docs, fit(*sample_measures(docs, read_corpus(spark, folder, "labels"))))
