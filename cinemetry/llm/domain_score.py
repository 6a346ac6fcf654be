"""Scoring texts by the difference of two language models' cross-entropies.

The target model counts texts labelled as good, the background model all texts;
they are matched in size before smoothing. Each has two parts. One counts all
words of the corpus, in a distributed table that grows with it; scripts without
spaces count by characters. The other counts trigrams of the most frequent
characters and judges spelling and word endings, also of words seen once; its
table has a fixed size. A loss is a negative log probability, and the differences
between the losses of both parts, summed over a text and divided by its
characters, score it: the higher, the closer it is to the target.

Texts fall into two halves, and each half is scored by models of the other, so no
score depends on whether the text itself was counted as a good one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetry.llm import shingles
from cinemetry.llm.shingles import grouped
from cinemetry.llm.tables import read_corpus, text_measures
from cinemetry.session import shared_dir

SYMBOLS = 128                 # vocabulary size: 0 for other characters, 1 for the start of a text
SMOOTHING = 4.0               # weight of the shorter context, in occurrences
FREQUENT = 50_000             # words that make up over one in so many are looked up where the texts lie
BROADCAST_IDS = 1_000_000     # target ids: about 40 MB
CHARS_AT_ONCE = 1_000_000
# Thai to Tibetan, Burmese, Khmer, and the characters of Chinese and Japanese.
UNSPACED = re.compile("[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u2e80-\ua4cf\uf900-\ufaff\U00020000-\U0003ffff]")


def code_points(texts: list[str]) -> np.ndarray:
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)


def vocabulary(docs: DataFrame) -> np.ndarray:
    """Symbol number of every code point: the most frequent ones of the corpus get their own."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(0x110000, np.int64)
        for batch in batches:
            for _, texts in grouped(batch.column("text"), CHARS_AT_ONCE):
                found = np.bincount(code_points(texts))
                totals[:len(found)] += found
        points = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(points, pa.int64()), pa.array(totals[points])], ["point", "n"])

    counted = docs.select("text").mapInArrow(count, "point long, n long").groupBy("point").agg(F.sum("n").alias("n"))
    symbols = np.zeros(0x110000, np.uint8)
    for i, row in enumerate(counted.orderBy(F.desc("n"), "point").limit(SYMBOLS - 2).collect()):
        symbols[row["point"]] = i + 2
    return symbols


def trigrams(texts: list[str], symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(trigram numbers of all characters, length of each text); every text starts afresh."""
    sizes = np.array([len(t) for t in texts], np.int64)
    codes = np.ones(int(sizes.sum()) + 2 * len(texts), np.int64)
    places = np.arange(int(sizes.sum())) + 2 * (np.repeat(np.arange(len(texts)), sizes) + 1)
    codes[places] = symbols[code_points(texts)]
    return (codes[places - 2] * SYMBOLS + codes[places - 1]) * SYMBOLS + codes[places], sizes


def half(text: str) -> int:
    """The half of the corpus a text belongs to; equal texts share it."""
    return crc32(text.encode("utf-8", "replace")) & 1


def count_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of all words in order, number of words per text)."""
    return shingles.hash_words([UNSPACED.sub(r" \g<0> ", t) for t in texts])


def count_corpus(docs: DataFrame, target_ids: DataFrame, symbols: np.ndarray) -> DataFrame:
    """(word, key, every_0, every_1, target_0, target_1): occurrences in each half, in all texts and in target texts.

    Keys are hashes of words or, where ``word`` is false, numbers of trigrams.
    """
    names = ["every_0", "every_1", "target_0", "target_1"]

    def columns(word: bool, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([word]).take(pa.array(np.zeros(len(keys), np.int64))), pa.array(keys.view(np.int64)),
                                           *[pa.array(c) for c in counts]], ["word", "key", *names])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((4, SYMBOLS ** 3), np.int64)
        for batch in batches:
            target = batch.column("target").to_numpy(zero_copy_only=False)
            for first, texts in grouped(batch.column("text"), CHARS_AT_ONCE):
                halves, chosen = np.array([half(t) for t in texts]), target[first:first + len(texts)]
                found, sizes = trigrams(texts, symbols)
                hashes, words = count_words(texts)
                order = np.argsort(hashes)
                hashes, owner = hashes[order], np.repeat(np.arange(len(texts)), words)[order]
                starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)])
                own = []
                for i, rows in enumerate([halves == 0, halves == 1, (halves == 0) & chosen, (halves == 1) & chosen]):
                    totals[i] += np.bincount(found[np.repeat(rows, sizes)], minlength=SYMBOLS ** 3)
                    own.append(np.add.reduceat(rows[owner].astype(np.int64), starts) if len(starts) else np.zeros(0, np.int64))
                yield columns(True, hashes[starts], np.array(own))
        seen = np.flatnonzero(totals[:2].any(axis=0))
        yield columns(False, seen, totals[:, seen])

    ids = target_ids.select(F.col("doc_id").alias("target_id")).distinct()
    few = ids.count() <= BROADCAST_IDS
    marked = (docs.select("doc_id", "text").join(F.broadcast(ids) if few else ids, F.col("doc_id") == F.col("target_id"), "left")
              .select("text", F.col("target_id").isNotNull().alias("target")))
    return (marked.mapInArrow(count, "word boolean, key long, " + ", ".join(f"{n} long" for n in names))
            .groupBy("word", "key").agg(*[F.sum(n).alias(n) for n in names]))


def trigram_tables(counts: DataFrame) -> np.ndarray:
    """Trigram occurrences as [every_0, every_1, target_0, target_1]."""
    rows = counts.where("NOT word").drop("word").toArrow()  # at most SYMBOLS ** 3 rows
    out = np.zeros((4, SYMBOLS ** 3))
    for i in range(4):
        out[i][rows.column("key").to_numpy()] = rows.column(i + 1).to_numpy()
    return out


def losses(counts: np.ndarray) -> np.ndarray:
    """Negative log probability of every trigram's last character, smoothed by bigrams and single characters."""
    three = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    two, one = three.sum(axis=0), three.sum(axis=(0, 1))
    p = (one + 1) / (one.sum() + SYMBOLS)
    p = (two + SMOOTHING * p) / (two.sum(axis=1, keepdims=True) + SMOOTHING)
    p = (three + SMOOTHING * p[None]) / (three.sum(axis=2, keepdims=True) + SMOOTHING)
    return -np.log(p).reshape(-1)


def loss_differences(target: np.ndarray, every: np.ndarray) -> np.ndarray:
    """Background loss minus target loss of each trigram, both models scaled to the target's size."""
    scale = target.sum() / every.sum() if every.any() else 1.0
    return (losses(every * scale) - losses(target)).astype(np.float32)


def score_documents(docs: DataFrame, target_ids: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, score) by words and trigrams, one row per input row; null and empty texts score 0."""
    shared_dir(docs.sparkSession)
    symbols = vocabulary(docs)
    counts = count_corpus(docs, target_ids, symbols).checkpoint(eager=True)
    tables = trigram_tables(counts)
    by_trigram = np.stack([loss_differences(tables[3 - h], tables[1 - h]) for h in (0, 1)])
    totals = counts.where("word").agg(*[F.coalesce(F.sum(n), F.lit(0)) for n in ("every_0", "every_1", "target_0", "target_1")]).first()

    def difference(other: int) -> Column:
        # Both models have the same size and vocabulary, so only the counts differ.
        scale = totals[2 + other] / totals[other] if totals[other] else 0.0
        return F.log((F.col(f"target_{other}") + 1) / (F.col(f"every_{other}") * scale + 1))

    differences = counts.where("word").select("key", difference(1).alias("half_0"), difference(0).alias("half_1"),
                                              ((F.col("every_0") + F.col("every_1")) * FREQUENT > totals[0] + totals[1]).alias("frequent"))
    known = differences.where("frequent").orderBy("key").toArrow()  # fewer than FREQUENT rows
    keys = known.column("key").to_numpy()
    by_word = np.stack([known.column("half_0").to_numpy(), known.column("half_1").to_numpy()])

    def score(texts: list[str]) -> pa.StructArray:
        halves = np.array([half(t) for t in texts], np.int64)
        found, sizes = trigrams(texts, symbols)
        owner = np.repeat(np.arange(len(texts)), sizes)
        sums = np.bincount(owner, by_trigram[halves[owner], found], len(texts))
        hashes, words = count_words(texts)
        hashes, owner = hashes.view(np.int64), np.repeat(np.arange(len(texts)), words)
        at = np.minimum(np.searchsorted(keys, hashes), max(len(keys) - 1, 0))
        frequent = keys[at] == hashes if len(keys) else np.zeros(len(hashes), bool)
        sums += np.bincount(owner[frequent], by_word[halves[owner[frequent]], at[frequent]], len(texts))
        rare = hashes[~frequent]
        offsets = np.append(0, np.cumsum(np.bincount(owner[~frequent], minlength=len(texts)))).astype(np.int32)
        return pa.StructArray.from_arrays([pa.array(sizes), pa.array(halves), pa.array(sums), pa.ListArray.from_arrays(offsets, pa.array(rare))],
                                          ["n_tokens", "half", "sum", "rare"])

    measured = text_measures(score, "n_tokens long, half long, sum double, rare array<long>", shingles.CHARS_AT_ONCE)("text")
    rows = (docs.select("doc_id", measured.alias("m"))
            .select(F.monotonically_increasing_id().alias("row"), "doc_id", "m.*").checkpoint(eager=True))
    rare = (rows.select("row", "half", F.explode("rare").alias("key")).join(differences.where("NOT frequent"), "key")
            .groupBy("row").agg(F.sum(F.when(F.col("half") == 0, F.col("half_0")).otherwise(F.col("half_1"))).alias("rare_sum")))
    return rows.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", ((F.col("sum") + F.coalesce("rare_sum", F.lit(0.0))) / F.greatest("n_tokens", F.lit(1))).alias("score"))


def closeness_to_good_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document scored against the documents that are labelled as good."""
    return score_documents(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "labels").where("quality = 1"))
