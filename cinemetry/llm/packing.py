"""Packing token sequences into training windows by non-negative least squares.

Texts longer than a window fill whole windows by themselves; what is left of
each text is one piece. The pieces' lengths, rounded up to a small unit, form a
histogram of bounded size. All shallow combinations of lengths that fill a
window are enumerated, and non-negative least squares finds how often to use
each so that together they use up the histogram. The counts are rounded, and
lengths left over are packed greedily, longest first. Only the histogram and
this plan pass through the driver; each piece finds its window from its rank
among the pieces of its length.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinemetry.llm.bpe import byte_symbols
from cinemetry.llm.tables import map_texts, read_corpus, tokenizer_path
from cinemetry.operators.ids import number_rows
from cinemetry.session import shared_dir

WINDOW = 4096
UNIT = 16
END_ID = 2
CACHED_WORDS = 1_000_000
CACHED_WORD_CHARS = 64
PIECES = ("doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long")


# Characters that every normal form keeps and that lower-case one to one; none starts a reserved word.
PLAIN_WORD = regex.compile(r"[!-;=-~\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u00FF]+").fullmatch


def word_split(spec: str) -> Callable[[str], list[str]] | None:
    """How a vocabulary cuts lower-cased plain words, or None if it treats them in another way."""
    steps = json.loads(spec)
    before = [s["type"] for s in (steps["normalizer"] or {}).get("normalizers", [])]
    cuts = (steps["pre_tokenizer"] or {}).get("pretokenizers", [])
    usual = before == ["NFC", "Replace", "Lowercase"] and [c["type"] for c in cuts] == ["Split", "ByteLevel"]
    if usual and cuts[0]["invert"] and all(t["content"].startswith("<") for t in steps["added_tokens"]):
        return regex.compile(cuts[0]["pattern"]["Regex"]).findall
    return None


class WordEncoder:
    """Ids of whole texts for vocabularies that drop white space, from a bounded cache of words.

    New plain words go straight to the vocabulary's model where its other steps
    are known; this takes a fraction of the time of the whole tokenizer.
    """

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.words: dict[str, bytes] = {}
        self.split = word_split(spec)
        self.tokenize = self.tokenizer.model.tokenize
        symbols = {byte: symbol for symbol, byte in byte_symbols().items()}
        self.symbols = {c: "".join(symbols[b] for b in chr(c).encode()) for c in range(0xC0, 0x100)}

    def encode(self, word: str) -> list[int]:
        if self.split and PLAIN_WORD(word):
            return [t.id for piece in self.split(word.lower())
                    for t in self.tokenize(piece if piece.isascii() else piece.translate(self.symbols))]
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def word(self, word: str) -> bytes:
        ids = self.words.get(word)
        if ids is None:
            ids = np.array(self.encode(word), "<u4").tobytes()
            if len(word) <= CACHED_WORD_CHARS:
                if len(self.words) >= CACHED_WORDS:
                    self.words.clear()
                self.words[word] = ids
        return ids

    def text(self, text: str) -> bytes:
        """Little-endian unsigned 32-bit ids; a token never reaches across a space or a line end."""
        known, word = self.words.get, self.word
        return b"".join([known(w) or word(w) for w in text.replace("\n", " ").split(" ")])


@lru_cache(maxsize=2)
def word_encoder(spec: str) -> WordEncoder:
    return WordEncoder(spec)


def cut_documents(docs: DataFrame, tokenizer_file: str, window: int = WINDOW, end_id: int = END_ID,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: whole windows of each tokenized text, then the rest.

    A text's ids end with ``end_id``; a null or empty text is that id alone.
    """
    spec = Path(tokenizer_file).read_text()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(spec), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows, row_of = [], []
            for row, text in enumerate(batch.column("text")):
                ids = encoder.text(text.as_py() or "") + end
                total = len(ids) // 4
                for start in range(0, total, window):
                    part = ids[4 * start:4 * (start + window)]
                    rows.append((start, len(part) // 4, zlib.crc32(part), total))
                    row_of.append(row)
            if rows:
                columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(row_of)), *columns],
                                                 ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    return map_texts(docs, {"doc_id": id_col, "text": text_col}, cut, PIECES.format(kind=kind))


def shallow_combinations(units: int) -> np.ndarray:
    """All ways to fill ``units`` with up to three lengths, as counts per length (columns)."""
    fills = [(a, b, units - a - b) for a in range(units // 3 + 1) for b in range(a, (units - a) // 2 + 1)]
    table = np.zeros((units + 1, len(fills)))
    for column, lengths in enumerate(fills):
        np.add.at(table[:, column], list(lengths), 1)
    return table[1:]


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray, rounds: int | None = None) -> np.ndarray:
    """x >= 0 that minimises |a x - b|, by the active-set method."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    tolerance = 1e-9 * max(1.0, np.abs(a.T @ b).max(initial=0))
    for _ in range(rounds or 3 * a.shape[0]):
        gradient = a.T @ (b - a[:, active] @ x[active])
        gradient[active] = -np.inf
        best = int(np.argmax(gradient))
        if gradient[best] <= tolerance:
            break
        active[best] = True
        while True:
            chosen = np.flatnonzero(active)
            solved = np.linalg.lstsq(a[:, chosen], b, rcond=None)[0]
            if (solved > 0).all():
                x[:] = 0
                x[chosen] = solved
                break
            down = solved <= 0
            now = x[chosen]
            step = np.min(now[down] / np.maximum(now[down] - solved[down], 1e-300))
            x[chosen] = now + step * (solved - now)
            active[chosen[down & (x[chosen] <= 1e-9)]] = False
            x[~active] = 0
            if not active.any():
                break
    return x


def plan_windows(histogram: np.ndarray) -> list[tuple[int, list[int]]]:
    """[(repeats, lengths)] that use each length exactly as often as it occurs.

    ``histogram[i]`` counts the pieces of i + 1 units; the window has as many
    units as the histogram has entries.
    """
    units, left, plan = len(histogram), histogram.astype(np.int64).copy(), []
    if left.any():
        fills = shallow_combinations(units)
        repeats = nonnegative_least_squares(fills, left / left.max()) * left.max()
        for column in np.argsort(-repeats):
            used = fills[:, column].astype(np.int64)
            times = min(int(round(repeats[column])), *(left[used > 0] // used[used > 0]).tolist())
            if times > 0:
                plan.append((times, [int(i) + 1 for i in np.flatnonzero(used) for _ in range(used[i])]))
                left -= times * used
    while left.any():
        free, used = units, np.zeros(units, np.int64)
        while free and (fits := np.flatnonzero(left[:free] > used[:free])).size:
            used[fits[-1]] += 1
            free -= int(fits[-1]) + 1
        times = int((left[used > 0] // used[used > 0]).min())
        plan.append((times, [int(i) + 1 for i in np.flatnonzero(used)[::-1] for _ in range(used[i])]))
        left -= times * used
    return plan


class Slots:
    """Where the k-th piece of a length goes: runs of slots, sorted by length and rank."""

    def __init__(self, plan: list[tuple[int, list[int]]], units: int):
        taken, self.windows, runs = np.zeros(units + 1, np.int64), 0, []
        for repeats, lengths in plan:
            for place, length in enumerate(lengths):
                runs.append((length, taken[length], self.windows, place))
                taken[length] += repeats
            self.windows += repeats
        self.runs = np.array(sorted(runs), np.int64).reshape(-1, 4)
        self.firsts = np.concatenate([[0], np.cumsum(taken)])
        self.keys = self.firsts[self.runs[:, 0]] + self.runs[:, 1]

    def find(self, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(window, place) for ranks over all pieces sorted by length."""
        run = np.searchsorted(self.keys, rank, "right") - 1
        return self.runs[run, 2] + rank - self.keys[run], self.runs[run, 3]


def pack(pieces: DataFrame, window: int = WINDOW, unit: int = UNIT) -> DataFrame:
    """Add (sequence_id, offset) to pieces of at most ``window`` tokens.

    Every piece lands in exactly one sequence, and the pieces of a sequence lie
    side by side from offset 0. Repeated rows are packed once each. An empty
    input gives no rows.
    """
    shared_dir(pieces.sparkSession)
    units = window // unit
    sized = pieces.withColumn("_units", F.ceil(F.col("length") / unit).cast("int")).checkpoint(eager=True)
    histogram = np.zeros(units, np.int64)
    for row in sized.groupBy("_units").count().collect():  # at most one row per length in units
        histogram[row["_units"] - 1] = row["count"]
    slots = Slots(plan_windows(histogram), units)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sequence, order = slots.find(frame.pop("_rank").to_numpy())
            yield frame.assign(sequence_id=sequence, _place=order)

    ranked = number_rows(sized, ["_units", *[c for c in pieces.columns if c in ("doc_id", "start")]], "_rank", 0)
    ranked = ranked.drop("_units")
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ranked.schema if f.name != "_rank")
    placed = ranked.mapInPandas(place, f"{kinds}, sequence_id long, _place long")
    before = Window.partitionBy("sequence_id").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))).drop("_place")


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, window: int = WINDOW) -> DataFrame:
    """(doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset) of every piece of every text."""
    return pack(cut_documents(docs, tokenizer_path("word_bpe_49k.json", tokenizer_file), window), window)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into windows of 4096 tokens."""
    return pack_documents(read_corpus(spark, folder, "documents"))
