"""Cuts against a regular expression and plain counting; exact round trips."""

import hashlib
import random
import re

import numpy as np

from cinemetry.llm import fill_in_middle as fim

SCHEMA = "doc_id long, text string, made string, output string"


def expected(doc_id, text):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or re.search("<[PSM]>", text):
        return len(units), "plain", None, None, text
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_cuts_equal_a_list_of_lines(spark):
    rng = random.Random(3)
    # Made up for the test: line ends of every kind, markers and their parts, wide characters.
    texts = [None, "", "\n", "\n\n", "one", "one\n", "a<S>b\nc", "<<P>", "<S\n>x<\n", "é\n\U0001f600\nz\n\n中", "a\r\nb\r\n", "x" * 70 + "\n" + "y" * 200]
    texts += ["".join(rng.choice("ab \n<>SPM.\U0001f600") for _ in range(rng.randint(1, 300))) for _ in range(300)]
    texts += ["line of a very long text\n" * 60_000]
    rows = [(i if i != 5 else None, text, "own", "own") for i, text in enumerate(texts)] + [(9, texts[9], "", "")] * 2
    docs = spark.createDataFrame(rows, SCHEMA)
    made = fim.fill_in_middle(docs).collect()
    assert sorted(map(str, ((r.doc_id, *expected(r.doc_id, r.text)) for r in docs.collect()))) == sorted(map(str, map(tuple, made)))


def test_restored_texts(spark):
    rows = [(i, text, "", "") for i, text in enumerate(["a\nb\nc\n<", "x", None, "<P>", "one\ntwo <S\nthree>"] * 20)]
    docs = spark.createDataFrame(rows, SCHEMA)
    made = fim.fill_in_middle(docs)
    back = {r[0]: r[1] for r in made.select("doc_id", fim.restored(made.output, made.form)).collect()}
    assert back == {i: text or "" for i, text, *_ in rows}
    assert {r.form for r in made.collect()} == {"plain", "psm", "spm"}


def test_ranks_equal_counting():
    rng = np.random.default_rng(1)
    for size in (0, 1, 63, 64, 65, 128, 1000):
        symbols = rng.integers(0, 4, size).astype(np.uint8)
        matrix = fim.WaveletMatrix(symbols)
        for symbol in range(4):
            want = np.concatenate([[0], np.cumsum(symbols == symbol)])
            assert (matrix.rank(symbol, np.arange(size + 1)) == want).all()


def test_other_units():
    texts = ["One two. Three!\nfour", "", "no end"]
    found = fim.Boundaries(texts, "words")
    assert found.units.tolist() == [4, 0, 2]
    assert found.after(np.array([2, 0, 1])).tolist() == [9, 0, 3]
    found = fim.Boundaries(texts, "sentences")
    assert found.units.tolist() == [4, 0, 1]
    assert found.after(np.array([1, 0, 1])).tolist() == [8, 0, 6]


def test_shares_of_forms_and_empty_table(spark):
    docs = spark.range(400).selectExpr("id AS doc_id", "'a\nb' AS text")
    plain = fim.fill_in_middle(docs, percent_cut=30, percent_suffix_first=100).groupBy("form").count().collect()
    counts = {r["form"]: r["count"] for r in plain}
    assert set(counts) == {"plain", "spm"} and 80 < counts["spm"] < 160
    assert fim.fill_in_middle(docs.limit(0)).collect() == []
