"""The prefix join against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from cinemetry.llm import near_copies as join

SCHEMA = "doc_id long, text string, n_shingles string"


def brute_force(rows):
    """[(doc_id, set size, smallest id reachable)] for distinct ids."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    label = {i: i for i in range(len(rows))}
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                old, new = label[i], label[j]
                label = {k: new if v == old else v for k, v in label.items()}
    return sorted((doc, len(sets[i]), min(rows[j][0] for j in label if label[j] == label[i])) for i, (doc, _) in enumerate(rows))


def made_up_texts(rng):
    """Copies with edits of every strength, short texts, and a passage that many texts hold."""
    passage = " ".join(f"p{i}" for i in range(40))
    texts = []
    for family in range(30):
        words = [f"w{rng.randint(0, 400)}" for _ in range(rng.choice([3, 7, 20, 60, 250, 700]))]
        if family % 3 == 0:
            words += passage.split()
        for copy in range(rng.randint(1, 6)):
            own = list(words)
            for _ in range(int(rng.choice([0, 0.01, 0.03, 0.05, 0.08]) * len(own))):
                own[rng.randrange(len(own))] = f"x{rng.randint(0, 99)}"
            texts.append(" ".join(own))
    return texts + [None, "", " \n", "One two", "one  TWO", "é È", "é è", "one"]


@pytest.mark.parametrize("seed", [1, 2])
def test_components_equal_brute_force(spark, seed):
    rng = random.Random(seed)
    texts = made_up_texts(rng)
    ids = rng.sample(range(1000), len(texts))
    rows = list(zip(ids, texts))
    docs = spark.createDataFrame([(i, t, "own") for i, t in rows], SCHEMA)
    assert sorted(map(tuple, join.near_copies(docs).collect())) == brute_force(rows)


def test_large_groups_in_pieces(spark, monkeypatch):
    # Made up for the test: versions of one text, some too different from all others, and exact prefixes.
    monkeypatch.setattr(join, "SETS_AT_ONCE", 5)
    monkeypatch.setattr(join, "MEMBERS_AT_ONCE", 2)
    monkeypatch.setattr(join, "BROADCAST_TEXTS", 0)
    rng = random.Random(9)
    base = [f"w{i}" for i in range(90)]
    rows = []
    for i in range(70):
        own = list(base)
        for _ in range(rng.choice([1, 2, 3, 4])):
            own[rng.randrange(len(own))] = f"x{i}"
        rows.append((i, " ".join(own)))
    docs = spark.createDataFrame([(i, t, "own") for i, t in rows], SCHEMA)
    got = sorted((r.doc_id, r.n_shingles, r.component_id) for r in join.label_rows(docs, miss=0).collect())
    assert got == brute_force(rows)
    assert len({component for *_, component in got}) > 1


def test_sketches_differ_in_no_more_bits_than_sets():
    rng = random.Random(5)
    for size in (1, 30, 400, 5000):
        common, own, other = (np.array([rng.getrandbits(64) for _ in range(n)], np.uint64) for n in (size, size // 5, size // 7))
        bits = join.sketch(np.concatenate([common, own])) ^ join.sketch(np.concatenate([common, other]))
        assert int(np.bitwise_count(bits.view(np.uint64)).sum()) <= len(own) + len(other)
    assert not join.sketch(np.zeros(0, np.uint64)).any()


def test_dropped_copies_keep_every_column(spark):
    # Made up for the test: columns named like helpers, a very long text in two versions.
    text = " ".join(f"word{i}" for i in range(200_000))
    rows = [(1, "one two three", 5, "k", "t"), (2, "ONE two three", 6, "k", "t"), (3, text, 7, "k", "t"), (4, text + " end", 8, "k", "t")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id long, _key string, _text_key string")
    kept = join.drop_copies(docs)
    assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == [rows[0], rows[2]]


def test_repeated_rows_and_missing_ids(spark):
    text = "the same text in several rows of the table"
    rows = [(3, text, ""), (3, text, ""), (None, text, ""), (7, text, ""), (7, "another text with other words in it", ""), (9, None, None)]
    got = join.near_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [(3, 5, 3), (3, 5, 3), (None, 5, 3), (7, 5, 3), (7, 3, 7), (9, 0, 9)]))


def test_empty_table(spark):
    assert join.near_copies(spark.createDataFrame([], SCHEMA)).collect() == []
