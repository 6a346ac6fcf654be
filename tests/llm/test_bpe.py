"""The transducer against the tokenizers library, and decoding as an exact round trip."""

import hashlib
import os
import random

import numpy as np
import pytest

from cinemetry.llm import bpe

tokenizers = pytest.importorskip("tokenizers")
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

# Made up for the test: unusual spacing, symbols, scripts and reserved words.
ODD_TEXTS = ["", " ", "  ", "a", " a", "a ", "a  b", "a \n b", "\n\n x\n", "it's we'll  I'd", "x  y　z", "\x1c \x1d a",
             "tab\t\tend\t", "é é ß 漢字 😀😀 👩‍👧", "<|endoftext|>", "a<|endoftext|> b <|endoftext|>", "<|endo ftext|>",
             "2024-01-02 3.14 ²Ⅷ", "#$%&* | <html> </p>", "a" * 1000, "ab" * 700, " " * 500 + "x", "\n" * 300,
             "=" * 999, "é" * 400, "supercalifragilistic" * 60, "�\x00 \x7f"]


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(TOKENIZER)


@pytest.fixture(scope="module")
def codec():
    return bpe.codec(open(TOKENIZER).read())


def test_encoding_equals_library(library, codec):
    rng = random.Random(5)
    texts = ODD_TEXTS + ["".join(rng.choices(" \n\tabcdeéß'.,1-", k=rng.randint(1, 600))) for _ in range(300)]
    texts += ["".join(rng.choices(alphabet, k=900)) for alphabet in ("ab", "the", "ingest", "aeiou", "=-_") for _ in range(6)]
    for text in texts:
        got = np.frombuffer(codec.encode(text), np.uint32)
        want = library.encode(text, add_special_tokens=False).ids
        assert got.tolist() == want, text[:80]
        assert codec.decode(got) == library.decode(want, skip_special_tokens=False), text[:80]


def test_streamed_tokens_come_early_and_are_right(codec):
    rng = random.Random(7)
    for alphabet in ("a", "ab", "interna", " "):
        data = "".join(rng.choices(alphabet, k=1500)).encode()
        assert list(codec.stream(data)) == codec.merge(data)


def test_decoding_broken_characters(library, codec):
    ids = library.encode("😀漢é", add_special_tokens=False).ids
    for cut in range(len(ids)):
        part = ids[:cut] + ids[cut + 1:]
        assert codec.decode(np.array(part, np.int64)) == library.decode(part, skip_special_tokens=False)


def test_documents_with_nulls_repeats_and_extra_columns(spark, library, tmp_path):
    rows = [(i, t, 1, "x") for i, t in enumerate(ODD_TEXTS)] + [(None, None, 2, "y"), (3, "a", 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int, token_ids string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = bpe.token_digests(spark, str(tmp_path), TOKENIZER).collect()
    want = []
    for doc_id, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        want.append((doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                     hashlib.sha256(decoded.encode()).hexdigest()))
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.decode_documents(bpe.encode_documents(docs, TOKENIZER), TOKENIZER).collect() == []
