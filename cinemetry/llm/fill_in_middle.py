"""Rearranging texts so that a model learns to fill in a missing middle.

A text is cut twice at unit boundaries: lines, words or sentences. The classes of
all its characters lie in a wavelet matrix, whose ranks say how many characters of
a class come before any position. The boundaries before a position are the sum of
the ranks of the classes that end a unit, and bisection on that sum finds the end
of the n-th unit, without a list of all units. Many texts share one matrix.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetry.llm.shingles import grouped
from cinemetry.llm.tables import read_corpus

OTHER, NEWLINE, SPACE, STOP = range(4)
UNITS = {"lines": (NEWLINE,), "words": (NEWLINE, SPACE), "sentences": (NEWLINE, STOP)}
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 7
PERCENT_CUT = 100           # of the texts are rearranged, the others stay plain
PERCENT_SUFFIX_FIRST = 50   # of those begin with the suffix
CHARS_AT_ONCE = 1_000_000

CLASSES = np.zeros(0x10000, np.uint8)
CLASSES[ord("\n")] = NEWLINE
CLASSES[[ord(c) for c in " \t\r\v\f\u00a0\u3000"]] = SPACE
CLASSES[[ord(c) for c in ".!?。！？"]] = STOP

FIELDS = "n long, form string, prefix_chars long, middle_chars long, output string"


class BitRanks:
    """Bits with running counts of ones before every 64th."""

    def __init__(self, bits: np.ndarray):
        packed = np.zeros((len(bits) // 64 + 1) * 8, np.uint8)
        packed[:-(-len(bits) // 8)] = np.packbits(bits, bitorder="little")
        self.words = packed.view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def ones(self, ends: np.ndarray) -> np.ndarray:
        """Ones before each of the given positions."""
        word, bit = ends >> 6, (ends & 63).astype(np.uint64)
        inside = self.words[word] & ((np.uint64(1) << bit) - np.uint64(1))
        return self.before[word] + np.bitwise_count(inside)


class WaveletMatrix:
    """Ranks of small symbols: one row of bits per bit of a symbol, high bit first, zeros sorted before ones."""

    def __init__(self, symbols: np.ndarray, bits: int = 2):
        self.rows = []
        for bit in range(bits - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            self.rows.append((bit, BitRanks(ones), len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: int, ends: np.ndarray) -> np.ndarray:
        """How often the symbol occurs before each of the given positions."""
        first, last = np.zeros_like(ends), ends
        for bit, ranks, zeros in self.rows:
            if symbol >> bit & 1:
                first, last = zeros + ranks.ones(first), zeros + ranks.ones(last)
            else:
                first, last = first - ranks.ones(first), last - ranks.ones(last)
        return last - first


class Boundaries:
    """Units of several joined texts; ``starts`` and ``ends`` are the texts' positions."""

    def __init__(self, texts: list[str], unit: str = "lines"):
        codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
        symbols = CLASSES.take(codes, mode="clip")
        self.matrix, self.classes = WaveletMatrix(symbols), UNITS[unit]
        self.ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
        self.starts = np.concatenate([[0], self.ends[:-1]])
        self.closed = self.before(self.ends) - self.before(self.starts)
        last = np.where(self.ends > self.starts, self.ends - 1, 0)
        open_end = ~np.isin(symbols[last], self.classes) if len(symbols) else np.zeros(len(texts), bool)
        self.units = self.closed + (open_end & (self.ends > self.starts))

    def before(self, positions: np.ndarray) -> np.ndarray:
        """Ends of units before each position, by the sum of the ranks of the classes that end one."""
        return sum(self.matrix.rank(c, positions) for c in self.classes)

    def after(self, wanted: np.ndarray) -> np.ndarray:
        """The position in each text after its first ``wanted`` units."""
        target = self.before(self.starts) + wanted
        low, high = self.starts.copy(), self.ends.copy()
        while (low < high).any():
            middle = (low + high) // 2
            enough = self.before(middle) >= target
            low, high = np.where(enough | (low >= high), low, middle + 1), np.where(enough, middle, high)
        return low - self.starts


def rearrange(texts: list[str], draws: np.ndarray, unit: str = "lines", percent_cut: int = PERCENT_CUT,
              percent_suffix_first: int = PERCENT_SUFFIX_FIRST) -> list[tuple]:
    """Rows of FIELDS; ``draws`` holds four numbers a text: two for the cuts, two for the form."""
    found = Boundaries(texts, unit)
    cuts = draws[:, :2] % (found.units + 1)[:, None]
    first, second = found.after(cuts.min(axis=1)), found.after(cuts.max(axis=1))
    rows = []
    for text, n, a, b, (_, _, cut, order) in zip(texts, found.units.tolist(), first.tolist(), second.tolist(), draws.tolist()):
        if not text or cut % 100 >= percent_cut or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
            rows.append((n, "plain", None, None, text))
        elif order % 100 < percent_suffix_first:
            rows.append((n, "spm", a, b - a, "".join([SUFFIX, text[b:], PREFIX, text[:a], MIDDLE, text[a:b]])))
        else:
            rows.append((n, "psm", a, b - a, "".join([PREFIX, text[:a], SUFFIX, text[b:], MIDDLE, text[a:b]])))
    return rows


def id_draws(ids: Column, seed: int = SEED) -> Column:
    """Four repeatable numbers below 2**32 for each id; all missing ids share theirs."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(ids.cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)])


def fill_in_middle(docs: DataFrame, unit: str = "lines", seed: int = SEED, percent_cut: int = PERCENT_CUT,
                   percent_suffix_first: int = PERCENT_SUFFIX_FIRST) -> DataFrame:
    """(doc_id and the columns of FIELDS), one row per input row.

    A unit ends after each character of its classes or at the end of the text.
    Where the cuts fall depends on the id, so repeated ids are cut alike. Empty
    texts and texts that hold a marker stay plain; a null text counts as empty.
    """

    def apply(texts: pa.Array, draws: pa.Array) -> pa.Array:
        numbers = draws.flatten().to_numpy().reshape(-1, 4)
        names = [field.split()[0] for field in FIELDS.split(", ")]
        types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
        parts = [rearrange(group, numbers[first:first + len(group)], unit, percent_cut, percent_suffix_first)
                 for first, group in grouped(texts, CHARS_AT_ONCE)]
        columns = zip(*[row for part in parts for row in part]) if parts else [[]] * len(names)
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    made = F.arrow_udf(apply, FIELDS)("text", id_draws(F.col("doc_id"), seed))
    return docs.select("doc_id", made.alias("made")).select("doc_id", "made.*")


def restored(output: Column, form: Column) -> Column:
    """The original text of a rearranged one."""
    middle = F.substring_index(output, MIDDLE, -1)

    def between(start: str, end: str) -> Column:
        return F.substring_index(F.substring_index(output, start, -1), end, 1)

    return (F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
            .when(form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
            .otherwise(output))


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document was cut, with digests of the rearranged and of the restored text."""
    made = fill_in_middle(read_corpus(spark, folder, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
