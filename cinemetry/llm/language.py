"""Language identification by a bidirectional gated recurrent network over bytes.

A text is read in segments of equal length, each by one network from left to
right and one from right to left. Together they give every byte position a
distribution over the languages; the mean over all positions of the whole text
is the prediction. Training runs in numpy by backpropagation through time on
segments of a bounded sample of labelled texts. The gated unit has one gate:

    f = sigmoid(W_f x + U_f h),  c = tanh(W_c x + U_c (f h)),  h' = (1 - f) h + f c
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetry.llm.tables import read_corpus, text_measures

UNKNOWN = "und"
SEGMENT = 64                 # bytes read between two resets of the state
HIDDEN = 8                   # numbers of state in each direction
TEXTS_PER_LANGUAGE = 400     # expected size of the training sample
SEGMENTS_PER_TEXT = 8
STEPS = 250
BATCH = 384
CHARS_AT_ONCE = 400_000
SEGMENTS_AT_ONCE = 2048
LETTER = regex.compile(r"\p{L}")


def segments(data: bytes) -> np.ndarray:
    """The bytes of a text as rows of SEGMENT codes: the byte plus one, and 0 after the end."""
    codes = np.zeros(-(-len(data) // SEGMENT) * SEGMENT, np.int64)
    codes[:len(data)] = np.frombuffer(data, np.uint8)
    codes[:len(data)] += 1
    return codes.reshape(-1, SEGMENT)


@dataclass
class Reader:
    """One direction: input table [257, 2 hidden], gate and candidate matrices, output matrix."""

    inputs: np.ndarray
    gate: np.ndarray
    candidate: np.ndarray
    output: np.ndarray

    @classmethod
    def random(cls, rng: np.random.Generator, hidden: int, languages: int) -> Reader:
        scale = 1 / np.sqrt(hidden)
        shapes = (257, 2 * hidden), (hidden, hidden), (hidden, hidden), (hidden, languages)
        return cls(*[(rng.standard_normal(s) * scale).astype(np.float32) for s in shapes])

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.gate, self.candidate, self.output]

    def read(self, codes: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States [position, segment, hidden]; codes are [position, segment].

        ``keep`` receives what the backward pass needs: state before, gate and
        candidate of every position.
        """
        n = self.gate.shape[0]
        h = np.zeros((codes.shape[1], n), np.float32)
        states = np.empty((*codes.shape, n), np.float32)
        # sigmoid(x) = (tanh(x / 2) + 1) / 2; halving the weights once spares a pass per position.
        gate_inputs, gate = self.inputs[:, :n] / 2, self.gate / 2
        candidate_inputs = np.ascontiguousarray(self.inputs[:, n:])
        for t, code in enumerate(codes):
            f = h @ gate
            f += gate_inputs.take(code, axis=0, mode="clip")
            np.tanh(f, out=f)
            f += 1
            f *= 0.5
            c = (f * h) @ self.candidate
            c += candidate_inputs.take(code, axis=0, mode="clip")
            np.tanh(c, out=c)
            if keep is not None:
                keep.append((h, f, c))
            before, h = h, c - h
            h *= f
            h += before
            states[t] = h
        return states

    def gradients(self, codes: np.ndarray, states: np.ndarray, kept: list, errors: np.ndarray) -> list[np.ndarray]:
        """Gradients of the weights, backwards through time from the errors [position, segment, language]."""
        d_inputs, d_gate, d_candidate = (np.zeros_like(w) for w in self.weights[:3])
        d_output = np.einsum("tbh,tbl->hl", states, errors)
        from_scores = errors @ self.output.T
        carry = np.zeros_like(states[0])
        for t in range(len(codes) - 1, -1, -1):
            h, f, c = kept[t]
            d = carry + from_scores[t]
            dc = d * f * (1 - c * c)
            back = dc @ self.candidate.T
            df = (d * (c - h) + back * h) * f * (1 - f)
            d_candidate += (f * h).T @ dc
            d_gate += h.T @ df
            np.add.at(d_inputs, codes[t], np.concatenate([df, dc], axis=1))
            carry = d * (1 - f) + back * f + df @ self.gate.T
        return [d_inputs, d_gate, d_candidate, d_output]


@dataclass
class LanguageModel:
    languages: list[str]
    forward: Reader
    backward: Reader

    def probabilities(self, forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
        """[language, position, segment] from the states of both directions, the second in reading order."""
        scores = forward @ self.forward.output
        scores += backward @ self.backward.output
        # With languages first, sums and maxima run over long rows.
        scores = np.ascontiguousarray(np.moveaxis(scores, -1, 0))
        scores -= scores.max(axis=0)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=0)
        return scores

    def predict(self, texts: list[str]) -> pa.StructArray:
        """(lang_pred, score) of each whole text: the largest mean probability over its positions."""
        rows = [segments(t.encode("utf-8", "replace") if self.languages and LETTER.search(t) else b"") for t in texts]
        owner = np.repeat(np.arange(len(texts)), [len(r) for r in rows])
        codes = np.concatenate(rows)
        totals = np.zeros((len(texts), max(len(self.languages), 1)))
        for at in range(0, len(codes), SEGMENTS_AT_ONCE):
            part = codes[at:at + SEGMENTS_AT_ONCE]
            columns = np.ascontiguousarray(part.T)
            found = self.probabilities(self.forward.read(columns), self.backward.read(columns[::-1])[::-1])
            np.add.at(totals, owner[at:at + SEGMENTS_AT_ONCE], (found * (columns > 0)).sum(axis=1).T)
        best = totals.argmax(axis=1)
        known = totals.sum(axis=1) > 0
        share = totals.max(axis=1) / np.where(known, totals.sum(axis=1), 1)
        names = [self.languages[int(b)] if k else UNKNOWN for b, k in zip(best, known)]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.minimum(share, 1.0))],
                                          ["lang_pred", "score"])


def fit(texts: list[str], labels: list[str], steps: int = STEPS, seed: int = 11) -> LanguageModel:
    """Train on random segments of the texts, every language equally often (Adam, cross-entropy per position)."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    pools = []
    for language in languages:
        rows = [segments(t.encode("utf-8", "replace")) for t, label in zip(texts, labels) if label == language and t]
        rows = [r[rng.integers(0, len(r), min(len(r), SEGMENTS_PER_TEXT))] for r in rows]
        if rows:
            pools.append((languages.index(language), np.concatenate(rows)))
    model = LanguageModel(languages, *[Reader.random(rng, HIDDEN, max(len(languages), 1)) for _ in range(2)])
    weights = model.forward.weights + model.backward.weights
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1 if pools else 1):
        share = BATCH // len(pools) + 1
        codes = np.concatenate([rows[rng.integers(0, len(rows), share)] for _, rows in pools]).T
        wanted = np.repeat([language for language, _ in pools], share)
        kept: tuple[list, list] = ([], [])
        forward, backward = model.forward.read(codes, kept[0]), model.backward.read(codes[::-1], kept[1])
        errors = np.ascontiguousarray(np.moveaxis(model.probabilities(forward, backward[::-1]), 0, -1))
        errors[:, np.arange(len(wanted)), wanted] -= 1
        errors *= (codes > 0)[:, :, None] / np.float32((codes > 0).sum())
        found = (model.forward.gradients(codes, forward, kept[0], errors)
                 + model.backward.gradients(codes[::-1], backward, kept[1], errors[::-1]))
        rate = 0.02 * min(1.0, 2 * (1 - (step - 1) / steps))
        for w, g, m, v in zip(weights, found, first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= (rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return model


def held_out(doc_id: Column) -> Column:
    """The fifth of the ids that is never learned from; a missing id counts as not held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_sample(docs: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> tuple[list[str], list[str]]:
    """About ``per_language`` labelled texts of each language, none of them held out.

    Texts are chosen by a hash of their id at a rate that follows from the
    number of texts in the language, so the sample has the same size for any
    corpus.
    """
    usable = docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & F.col("text").isNotNull()
                        & ~held_out(F.col("doc_id")))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) / 1_000_000.0
    counts = usable.select("lang", "doc_id").groupBy("lang").count().collect()  # one row per language
    if not counts:
        return [], []
    rate = F.create_map([F.lit(x) for r in counts for x in (r["lang"], min(1.0, per_language / r["count"]))])
    rows = usable.where(draw < rate[F.col("lang")]).select("text", "lang").collect()
    rows.sort(key=lambda r: (r.lang, r.text))
    return [r.text for r in rows], [r.lang for r in rows]


def prediction(model: LanguageModel, text: str = "text") -> Column:
    """(lang_pred, score) of a text column; UNKNOWN with score 0 for null texts and texts without letters."""
    return text_measures(model.predict, "lang_pred string, score double", CHARS_AT_ONCE)(F.col(text))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, held_out, lang_pred, score), one row per input row."""
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), prediction(model).alias("_p"))
            .select("doc_id", "held_out", "_p.*"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, by a model trained on its labelled part."""
    docs = read_corpus(spark, folder, "documents")
    return identify(docs, fit(*training_sample(docs)))


def drop_unclear(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows whose text is in a known language with a score of at least ``least``, unchanged.

    The model learns from the labelled part of the same rows; without labels every
    row stays.
    """
    model = fit(*training_sample(docs))
    if not model.languages:
        return docs
    found = prediction(model)
    return docs.where((found["lang_pred"] != UNKNOWN) & (found["score"] >= least))
