"""Sets of word shingles as 64-bit hashes, computed for many texts at once with numpy."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SHINGLE = 5
CHARS_AT_ONCE = 500_000
ODD = np.uint64(0x9E3779B97F4A7C15)
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse."""
    inverse = pow(int(ODD), -1, 2 ** 64)
    steps = np.ones((2, length + 1), np.uint64)
    steps[0, 1:], steps[1, 1:] = ODD, np.uint64(inverse)
    return tuple(np.multiply.accumulate(steps, axis=1))


def mix(values: np.ndarray) -> np.ndarray:
    """A reversible scrambling of 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def hash_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of all words in order, number of words per text), A-Z taken as lower case.

    Words are runs of characters other than ASCII white space. A word's hash is a
    polynomial in its bytes, read off running sums over the joined texts.
    """
    data = [t.encode("utf-8", "replace").lower() for t in texts]
    joined = np.frombuffer(b" ".join(data) + b" ", np.uint8)
    space = SPACE[joined]
    edge = np.flatnonzero(np.diff(space.astype(np.int8), prepend=1))
    starts, ends = edge[0::2], edge[1::2]
    size = 1 << int(len(joined)).bit_length()
    up, down = _powers(max(size, 2 * CHARS_AT_ONCE))
    sums = np.zeros(len(joined) + 1, np.uint64)
    np.cumsum((joined.astype(np.uint64) + np.uint64(1)) * up[:len(joined)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    bounds = np.cumsum([len(d) + 1 for d in data])
    return hashes, np.diff(np.searchsorted(starts, bounds), prepend=0)


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text with fewer than SHINGLE words has its whole sequence of words as its
    one shingle, a text without words has none.
    """
    words, counts = hash_words(texts)
    rolled = np.zeros(max(len(words) - SHINGLE + 1, 0), np.uint64)
    for i in range(SHINGLE):
        rolled = rolled * ODD + words[i:i + len(rolled)]
    rolled = mix(rolled)
    out, at = [], 0
    for n in counts.tolist():
        if n >= SHINGLE:
            own = np.sort(rolled[at:at + n - SHINGLE + 1])
            out.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        elif n:
            value = np.uint64(n)
            for word in words[at:at + n]:
                value = np.uint64((int(value) * int(ODD) + int(word)) % 2 ** 64)
            out.append(mix(np.array([value], np.uint64)))
        else:
            out.append(np.zeros(0, np.uint64))
        at += n
    return out


def grouped(texts: pa.Array, chars: int = CHARS_AT_ONCE) -> Iterator[tuple[int, list[str]]]:
    """Runs of texts of about ``chars`` characters with the row of their first; null texts are empty."""
    group, size, first = [], 0, 0
    for row, text in enumerate(texts):
        group.append(text.as_py() or "")
        size += len(group[-1])
        if size >= chars:
            yield first, group
            group, size, first = [], 0, row + 1
    if group:
        yield first, group


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether the Jaccard similarity of two sorted sets is at least ``percent`` / 100."""
    if not len(a) or not len(b):
        return False
    both = len(a) + len(b) - len(np.union1d(a, b))
    return 100 * both >= percent * (len(a) + len(b) - both)
