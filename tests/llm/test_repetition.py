"""Suffix arrays against a search of all pairs of positions, and the verdicts."""

import random
import re

from cinemetry.llm import repetition

SCHEMA = "doc_id long, text string, lang string, n_words string"


def brute_force(text):
    """(n_words, words in repeated five-word passages, longest repeated passage)."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    covered, longest = set(), 0
    for i in range(len(words)):
        for j in range(i):
            k = 0
            while i + k < len(words) and words[i + k] == words[j + k]:
                k += 1
            if k >= 5:
                covered.update(range(i, i + k), range(j, j + k))
                longest = max(longest, k)
    return len(words), len(covered), longest, covered


def test_repeats_equal_brute_force(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choices(letters, k=rng.randint(0, 60))) for letters in ("ab", "abc", "abcdef") for _ in range(60)]
    # Made up for the test: white space and symbols that split words only in some definitions.
    texts += [None, "", " \n ", "a b c d e\x0ba b c d e", "one two", "x " * 300, "é  é\x1cz é  é\x1cz", "# $5 a|b <b>\n# $5 a|b <b>"]
    docs = spark.createDataFrame([(i, t, None, "own") for i, t in enumerate(texts)] + [(None, "a", None, None)], SCHEMA)
    rows = {r.doc_id: r for r in repetition.measure_repetition(docs).collect()}
    assert len(rows) == len(texts) + 1
    for i, text in enumerate(texts):
        r, (n, covered, longest, places) = rows[i], brute_force(text)
        assert (r.n_words, r.n_repeat_words, r.longest_repeat) == (n, covered, longest), text
        assert {p for s in r.repeats for p in range(s.first, s.end)} == places
        assert r.word_chars == sum(map(len, re.findall(r"[^\x20\x09-\x0D]+", text or "")))
        assert r.base_failed == (n < 10 or 100 * covered > 20 * n)
        assert r.kept == (not r.base_failed and longest <= 50)
    assert rows[len(texts) - 1].n_symbols == 10 and rows[len(texts) - 1].n_dup_lines == 1


def test_long_repeat_is_rejected_though_coverage_is_small(spark):
    words = [f"w{i}" for i in range(2000)]
    passage = " ".join(words[:60])
    docs = spark.createDataFrame([(1, " ".join(words), "en", ""), (2, " ".join(words) + " " + passage, "en", ""),
                                  (2, " ".join(words), "en", "")], SCHEMA)
    kept = repetition.drop_repetitive(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert repetition.measure_repetition(docs).collect() == []
    assert repetition.drop_repetitive(docs).collect() == []
