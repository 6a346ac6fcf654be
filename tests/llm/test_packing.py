"""Packing: every id in exactly one piece, gapless sequences, little padding."""

import os
import zlib

import numpy as np
import pytest

from cinemetry.llm import packing

tokenizers = pytest.importorskip("tokenizers")
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check_layout(rows, window):
    by_sequence, by_doc = {}, {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
        by_doc.setdefault(r.doc_id, []).append((r.start, r.length, r.doc_tokens))
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at and length > 0
            at += length
        assert at <= window
    return by_sequence, by_doc


def test_pieces_equal_library_ids(spark):
    # Made up for the test: odd spacing, capitals, reserved words and a long text.
    texts = ["", None, "Hello  World\tagain\n\nit's", "É é ǅ İ ß Σς", "x<|endoftext|>y <|startoftext|>", "\x1c a　b",
             "many words " * 5000, "w" * 9000]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    rows = packing.pack_documents(docs, TOKENIZER).collect()
    _, by_doc = check_layout(rows, 4096)
    library = tokenizers.Tokenizer.from_file(TOKENIZER)
    crcs = {(r.doc_id, r.start): r.ids_crc32 for r in rows}
    for i, text in enumerate(texts):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        at = 0
        for start, length, total in sorted(by_doc[i]):
            assert start == at and total == len(ids)
            assert crcs[i, start] == zlib.crc32(ids[start:start + length].tobytes())
            at += length
        assert at == len(ids)


def test_little_padding(spark):
    rng = np.random.default_rng(3)
    lengths = np.minimum(rng.lognormal(6.3, 1.1, 6000).astype(int) + 1, 4096)
    pieces = spark.createDataFrame([(i, 0, int(n)) for i, n in enumerate(lengths)] + [(0, 0, int(lengths[0]))],
                                   "doc_id long, start long, length long")
    rows = packing.pack(pieces.withColumn("doc_tokens", pieces.length)).collect()
    by_sequence, _ = check_layout(rows, 4096)
    assert len(rows) == 6001
    assert len(by_sequence) * 4096 <= 1.02 * lengths.sum() + 4096


def test_least_squares_reaches_the_optimum():
    rng = np.random.default_rng(1)
    a, b = rng.random((12, 30)), rng.random(12) * 5 - 0.5
    x = packing.nonnegative_least_squares(a, b)
    gradient = a.T @ (b - a @ x)
    assert (x >= 0).all() and gradient.max() < 1e-6 and abs(gradient[x > 1e-9]).max() < 1e-6


def test_plan_uses_every_length_once():
    histogram = np.array([5, 0, 7, 1, 0, 0, 2, 3])
    used = np.zeros(8, int)
    for times, lengths in packing.plan_windows(histogram):
        assert times > 0 and sum(lengths) <= 8
        for length in lengths:
            used[length - 1] += times
    assert (used == histogram).all()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(docs, TOKENIZER).collect() == []
