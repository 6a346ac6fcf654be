"""Rejecting texts that repeat themselves, by suffix arrays over their words.

The suffixes of many texts are sorted together, by doubling the compared length
each round; only suffixes that still tie go on, so text without repetition is
settled after a few rounds. The longest common prefix of neighbours in that
order gives, for every word, the longest passage from there that occurs again
in the same text. The union of these passages and the longest of them decide.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetry.llm.tables import read_corpus, text_measures

MIN_REPEAT = 5          # words of the shortest passage that counts as repeated
MIN_WORDS = 10
MAX_COVERED = 0.2       # of the words may lie in repeated passages
MAX_LONGEST = 50        # words of the longest passage that occurs again
CHARS_AT_ONCE = 2_400_000
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\r\x0b\x0c"

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "longest_repeat long, repeats array<struct<first:int,end:int>>")
FIELDS = [field.split()[0] for field in MEASURES.split(" long, ")]


def rank_suffixes(words: np.ndarray, text: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... words, until no two tie.

    ``text`` numbers the text of each word; suffixes of different texts never
    tie, and a suffix that ends comes before its continuations. The last entry
    is the inverse of the suffix array.
    """
    n = len(words)
    key = text * (int(words.max(initial=0)) + 1) + words
    order = np.argsort(key, kind="stable")
    new = np.ones(n, bool)
    new[1:] = key[order[1:]] != key[order[:-1]]
    rank = np.empty(n, np.int64)
    starts = np.flatnonzero(new)
    sizes = np.diff(np.append(starts, n))
    rank[order] = np.repeat(starts, sizes)
    tied, levels, step = order[np.repeat(sizes, sizes) > 1], [rank.copy()], 1
    while tied.size:
        later = np.minimum(tied + step, n - 1)
        inside = (tied + step < n) & (text[later] == text[tied])
        group = rank[tied]
        key = group * (n + 1) + np.where(inside, rank[later] + 1, 0)
        order = np.argsort(key, kind="stable")
        key, group, tied = key[order], group[order], tied[order]
        new = np.ones(len(tied), bool)
        new[1:] = key[1:] != key[:-1]
        starts = np.flatnonzero(new)
        sizes = np.diff(np.append(starts, len(tied)))
        first_of_group = np.ones(len(tied), bool)
        first_of_group[1:] = group[1:] != group[:-1]
        origin = np.maximum.accumulate(np.where(first_of_group, np.arange(len(tied)), 0))
        rank[tied] = group + np.repeat(starts, sizes) - origin
        levels.append(rank.copy())
        tied, step = tied[np.repeat(sizes, sizes) > 1], 2 * step
    return levels


def longest_repeats(words: np.ndarray, text: np.ndarray, least: int = MIN_REPEAT) -> np.ndarray:
    """For each word, the length of the longest passage from there that its text holds twice.

    Passages under ``least`` words count as 0.
    """
    n = len(words)
    levels = rank_suffixes(words, text)
    suffixes = np.empty(n, np.int64)
    suffixes[levels[-1]] = np.arange(n)
    longest = np.zeros(n, np.int64)
    known = min(max(least, 1).bit_length() - 1, len(levels) - 1)
    near = np.flatnonzero(levels[known][suffixes[1:]] == levels[known][suffixes[:-1]])
    a, b = suffixes[near], suffixes[near + 1]
    common = np.zeros(len(near), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        i, j = a + common, b + common
        here = np.maximum(i, j) < n
        i, j = np.where(here, i, 0), np.where(here, j, 0)
        common += (here & (levels[level][i] == levels[level][j])).astype(np.int64) << level
    common[common < least] = 0
    np.maximum.at(longest, a, common)
    np.maximum.at(longest, b, common)
    return longest


def measure(texts: list[str]) -> pa.StructArray:
    """The fields of MEASURES for a list of texts that are treated together."""
    split = [t.encode("utf-8", "replace").split() for t in texts]
    counts = np.array([len(w) for w in split], np.int64)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    n = int(bounds[-1])
    ids: dict[bytes, int] = {}
    words = np.fromiter((ids.setdefault(w, len(ids)) for ws in split for w in ws), np.int64, n)
    text = np.repeat(np.arange(len(texts)), counts)
    longest = longest_repeats(words, text) if n else np.zeros(0, np.int64)
    change = np.zeros(n + 1, np.int64)
    starts = np.flatnonzero(longest)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + longest[starts], -1)
    covered = np.cumsum(change[:n]) > 0
    edge = np.diff(np.concatenate([[0], covered.astype(np.int8), [0]]))
    # A passage that ends one text may touch one that begins the next.
    inner = bounds[1:-1]
    inner = inner[(inner > 0) & (inner < n)]
    joined = np.unique(inner[covered[inner] & covered[inner - 1]]) if inner.size else inner
    first = np.sort(np.concatenate([np.flatnonzero(edge == 1), joined]))
    end = np.sort(np.concatenate([np.flatnonzero(edge == -1), joined]))
    offsets = np.searchsorted(first, bounds).astype(np.int32)
    base = bounds[text[first]] if n else first
    spans = pa.StructArray.from_arrays([pa.array((first - base).astype(np.int32)), pa.array((end - base).astype(np.int32))],
                                       ["first", "end"])
    most = np.zeros(len(texts), np.int64)
    np.maximum.at(most, text[starts], longest[starts])
    lines = [[x for x in t.split("\n") if x.strip(SPACES)] for t in texts]
    return pa.StructArray.from_arrays([
        pa.array(counts),
        pa.array([len(t) - sum(map(t.count, SPACES)) for t in texts], pa.int64()),
        pa.array([sum(map(t.count, SYMBOLS)) for t in texts], pa.int64()),
        pa.array([len(x) - len(set(x)) for x in lines], pa.int64()),
        pa.array(np.bincount(text[covered], minlength=len(texts)).astype(np.int64)), pa.array(most),
        pa.ListArray.from_arrays(offsets, spans)], FIELDS)


def measures(text: str = "text") -> Column:
    """A struct of the fields of MEASURES for a text column.

    Words are runs of characters other than ASCII white space. ``repeats`` lists
    the word ranges covered by passages of at least five words that the text
    holds twice or more. A null text has no words.
    """
    return text_measures(measure, MEASURES, CHARS_AT_ONCE)(F.col(text))


def base_failed(m: Column) -> Column:
    """Too few words, or over a fifth of them in repeated five-word windows."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > 20 * m["n_words"])


def accepted(m: Column, max_covered: float = MAX_COVERED, max_longest: int = MAX_LONGEST) -> Column:
    """Whether a text passes the base rules and both limits on its repeated passages."""
    return (~base_failed(m) & (m["n_repeat_words"] <= max_covered * m["n_words"])
            & (m["longest_repeat"] <= max_longest))


def measure_repetition(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, the fields of MEASURES, base_failed, kept), one row per input row.

    Ids and further columns may hold anything, nulls and repeated values included.
    """
    m = F.col("_m")
    measured = docs.select(F.col(id_col).alias("doc_id"), measures(text_col).alias("_m"))
    return measured.select("doc_id", "_m.*", base_failed(m).alias("base_failed"), accepted(m).alias("kept"))


def repetition_report(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict for every document, without the passages themselves."""
    return measure_repetition(read_corpus(spark, folder, "documents")).drop("repeats")


def drop_repetitive(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows whose text is accepted, unchanged and with all their columns."""
    return docs.where(accepted(measures(text_col)))
