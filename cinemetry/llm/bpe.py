"""Byte-pair encoding as a streaming transducer, and incremental decoding.

A text is cut at the places where the split pattern always cuts, so a word is
encoded the same way wherever it stands and frequent words come from a bounded
cache. Inside one pre-token the merges decide. Every later token starts within
the last ``lookahead`` bytes, ``lookahead`` being the length of the longest
token that the merge list can build. A pre-token that ends inside this window
is encoded at once; a longer one is read byte by byte, and its tokens are emitted
as soon as every way to go on from the window agrees on them. The memory needed
beside the text therefore does not grow with the length of a pre-token.
"""

from __future__ import annotations

import codecs
import hashlib
import json
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetry.llm.tables import map_texts, read_corpus, tokenizer_path

# The public split pattern of byte-level BPE vocabularies of this family.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                 r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
CACHED_WORDS = 1_000_000
CACHED_PAIRS = 1_000_000
CACHED_WORD_CHARS = 64
DECODE_IDS = 65_536
BATCH_IDS = 4_000_000


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairCodec:
    """Encoder and decoder of one byte-level vocabulary, given as its JSON text."""

    def __init__(self, spec: str):
        model = json.loads(spec)
        symbols = byte_symbols()
        raw = {token: bytes(symbols[c] for c in token) for token in model["model"]["vocab"]}
        vocab = model["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.token_bytes = {i: raw[t] for t, i in vocab.items()} | {i: t.encode() for t, i in self.special.items()}
        self.by_bytes = {raw[t]: i for t, i in vocab.items()}
        self.byte_ids = [self.by_bytes[bytes([b])] for b in range(256)]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"]]
        self.ranks = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(merges)}
        self.lookahead = max(map(len, self.by_bytes))
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._special_split = (regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split
                               if self.special else lambda text: [text])
        # A space before a visible character always starts a pre-token.
        self._word_start = regex.compile(r" (?=\S)").split
        self._odd_space = regex.compile(r" (?:\s|\Z)").search
        self._words: dict[str, bytes] = {}
        self._pairs: dict[tuple[int | None, int], bool] = {}

    def merge(self, data: bytes) -> list[int]:
        """Apply the merges to a complete byte string, lowest rank and leftmost first."""
        ids = [self.byte_ids[b] for b in data]
        ranks = self.ranks
        while len(ids) > 1:
            found = [r for r in map(ranks.get, zip(ids, ids[1:])) if r]
            if not found:
                break
            _, merged = best = min(found)
            out, i, last = [], 0, len(ids) - 1
            while i <= last:
                if i < last and ranks.get((ids[i], ids[i + 1])) == best:
                    out.append(merged)
                    i += 2
                else:
                    out.append(ids[i])
                    i += 1
            ids = out
        return ids

    def _follows(self, left: int | None, right: int) -> bool:
        """Whether the two tokens can stand side by side in an encoding, or the right one at its start."""
        known = self._pairs.get((left, right))
        if known is None:
            if len(self._pairs) >= CACHED_PAIRS:
                self._pairs.clear()
            tokens = [right] if left is None else [left, right]
            known = self.merge(b"".join([self.token_bytes[t] for t in tokens])) == tokens
            self._pairs[left, right] = known
        return known

    def short(self, data: bytes) -> list[int]:
        """Tokens of a pre-token that ends inside the window.

        Only one sequence of tokens has neighbours that can all stand side by side.
        It is looked for with the longest tokens first, stepping back from places
        where no token fits.
        """
        known, pairs, size = self.by_bytes.get, self._pairs.get, len(data)
        tokens: list[int] = []
        closed = set()
        before, start, end = None, 0, size
        while start < size:
            while end > start:
                token = known(data[start:end])
                if token is not None and end not in closed:
                    fits = pairs((before, token))
                    if self._follows(before, token) if fits is None else fits:
                        break
                end -= 1
            if end > start:
                tokens.append(token)
                before, start, end = token, end, size
            else:
                closed.add(start)
                end = start - 1
                start -= len(self.token_bytes[tokens.pop()])
                before = tokens[-1] if tokens else None
        return tokens

    def stream(self, data: bytes) -> Iterator[int]:
        """Tokens of a pre-token of any length, emitted once no later byte can change them.

        For each position the last token of the encoding so far is unique: it is
        the token that may follow the encoding that ends where it starts. The
        chains of these tokens, followed back from every position of the window,
        meet at a boundary that all continuations share.
        """
        last: dict[int, int] = {}
        base = 0
        for end in range(1, len(data) + 1):
            for start in range(max(base, end - self.lookahead), end):
                token = self.by_bytes.get(data[start:end])
                if token is None or (start > base and start not in last):
                    continue
                before = last.get(start)
                if self._follows(before, token):
                    last[end] = token
                    break
            if end - base >= 2 * self.lookahead:
                stable = self._meeting_point(last, base, end)
                if stable > base:
                    yield from self._chain(last, base, stable)
                    # The token before the boundary still decides what may follow it.
                    last = {p: t for p, t in last.items() if p >= stable}
                    base = stable
        yield from self._chain(last, base, len(data))

    def _meeting_point(self, last: dict[int, int], base: int, end: int) -> int:
        ends = set(range(end - self.lookahead + 1, end + 1))
        while len(ends) > 1:
            latest = max(ends)
            ends.remove(latest)
            ends.add(max(base, latest - len(self.token_bytes[last[latest]])))
        return ends.pop()

    def _chain(self, last: dict[int, int], base: int, end: int) -> list[int]:
        tokens = []
        while end > base:
            tokens.append(last[end])
            end -= len(self.token_bytes[last[end]])
        return tokens[::-1]

    def _encode_word(self, word: str) -> bytes:
        ids = array("I")
        for piece in self._split(word):
            data = piece.encode("utf-8", "replace")
            ids.extend(self.short(data) if len(data) <= self.lookahead else self.stream(data))
        return ids.tobytes()

    def _cached(self, word: str) -> bytes:
        """Ids of a word that follows a space."""
        ids = self._words.get(word)
        if ids is None:
            ids = self._encode_word(" " + word)
            if len(word) <= CACHED_WORD_CHARS:
                if len(self._words) >= CACHED_WORDS:
                    self._words.clear()
                self._words[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text as unsigned 32-bit integers in native byte order."""
        out = []
        for part in self._special_split(text):
            if part in self.special:
                out.append(array("I", [self.special[part]]).tobytes())
            elif part:
                first, *rest = self._word_start(part) if self._odd_space(part) else part.split(" ")
                out.append(self._encode_word(first))
                known, cached = self._words.get, self._cached
                out += [known(word) or cached(word) for word in rest]
        return b"".join(out)

    def decode(self, ids: np.ndarray) -> str:
        """Text of the ids; bytes that are not valid UTF-8 become replacement characters.

        The decoder keeps only the bytes of an unfinished character between
        slices of ids. Ids outside the vocabulary add nothing.
        """
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        table = self.token_bytes
        pieces = [machine.decode(b"".join([table.get(i, b"") for i in ids[at:at + DECODE_IDS].tolist()]))
                  for at in range(0, len(ids), DECODE_IDS)]
        return "".join(pieces) + machine.decode(b"", True)


@lru_cache(maxsize=2)
def codec(spec: str) -> BytePairCodec:
    return BytePairCodec(spec)


def list_batch(columns: dict[str, pa.Array], lists: str, parts: list[bytes]) -> pa.RecordBatch:
    """A batch with one more column of integer lists, given as their native bytes."""
    offsets = np.zeros(len(parts) + 1, np.int32)
    np.cumsum([len(p) // 4 for p in parts], out=offsets[1:])
    values = pa.array(np.frombuffer(b"".join(parts), np.int32))
    return pa.RecordBatch.from_pydict(columns | {lists: pa.ListArray.from_arrays(offsets, values)})


def encode_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """(doc_id, token_ids array<int>) of every whole text; a null text is an empty one.

    The vocabulary is read once by the driver and travels with the function, so
    executors need no copy of the file. Repeated rows give repeated results.
    """
    spec = Path(tokenizer_file).read_text()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = codec(spec)
        for batch in batches:
            parts, size, start = [], 0, 0
            for row, text in enumerate(batch.column("text")):
                parts.append(encoder.encode(text.as_py() or ""))
                size += len(parts[-1]) // 4
                if size >= BATCH_IDS:
                    yield list_batch({"doc_id": batch.column("doc_id")[start:row + 1]}, "token_ids", parts)
                    parts, size, start = [], 0, row + 1
            if parts:
                yield list_batch({"doc_id": batch.column("doc_id")[start:]}, "token_ids", parts)

    kind = docs.schema[id_col].dataType.simpleString()
    return map_texts(docs, {"doc_id": id_col, "text": text_col}, encode, f"doc_id {kind}, token_ids array<int>")


def decode_documents(tokens: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, text) of encoded documents.

    ``ids_sha256`` is the SHA-256 digest, in lower-case hexadecimal, of the ids as
    little-endian unsigned 32-bit integers: equal digests mean equal encodings.
    """
    spec = Path(tokenizer_file).read_text()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = codec(spec)
        for batch in batches:
            lists = batch.column("token_ids")
            values, offsets = lists.values.to_numpy(), lists.offsets.to_numpy()
            rows = [values[a:b] for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "n_tokens": pa.array([len(ids) for ids in rows], pa.int64()),
                "ids_sha256": pa.array([hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest() for ids in rows],
                                       pa.string()),
                "text": pa.array([decoder.decode(ids) for ids in rows], pa.string()),
            })

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.mapInArrow(decode, f"doc_id {kind}, n_tokens long, ids_sha256 string, text string")


def token_digests(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): every document encoded and decoded again."""
    tokenizer_file = tokenizer_path("byte_bpe_50k.json", tokenizer_file)
    tokens = encode_documents(read_corpus(spark, folder, "documents"), tokenizer_file)
    return decode_documents(tokens, tokenizer_file).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))
