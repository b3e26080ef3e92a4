"""Words, shingles and window fingerprints of whole texts, computed on their UTF-8 bytes.

Tasks receive texts as Arrow columns. The functions here work on the column's own byte buffer with
NumPy, a few hundred kilobytes at a time, so no text is turned into Python strings and memory stays bounded
by the longest single text.

Fingerprints are 64-bit: a polynomial in an odd base over random byte weights, taken modulo 2**64 and
mixed. Equal byte strings always have equal fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at a time.
BLOCK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15 | 1
_SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits (the finaliser of the SplitMix64 generator)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_weights() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


_EXACT = _byte_weights()
_LOWER = _EXACT.copy()
_LOWER[65:91] = _EXACT[97:123]
_IS_WORD = np.ones(256, bool)
_IS_WORD[list(_SPACES)] = False


class _Powers:
    """Powers of the base and of its inverse, grown to the longest block seen."""

    def __init__(self) -> None:
        self.up = np.ones(1, np.uint64)
        self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            inverse = pow(_BASE, -1, 1 << 64)
            size = max(n, BLOCK_BYTES + 1)
            with np.errstate(over="ignore"):
                self.up, self.down = (
                    np.concatenate([np.ones(1, np.uint64), np.full(size - 1, base, np.uint64)]).cumprod(dtype=np.uint64)
                    for base in (_BASE, inverse)
                )
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


class Fingerprints:
    """Fingerprints of any byte range of `data`, in constant time each."""

    def __init__(self, data: np.ndarray, fold_case: bool = False) -> None:
        up, self._down = _POWERS.upto(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((_LOWER if fold_case else _EXACT)[data] * up[:-1], out=self._sums[1:])

    def all_of(self, size: int) -> np.ndarray:
        """Fingerprints of the ranges of `size` bytes at every place."""
        prints = (self._sums[size:] - self._sums[:-size]) * self._down[: len(self._sums) - size]
        prints ^= prints >> np.uint64(32)
        prints *= np.uint64(0xBF58476D1CE4E5B9)
        return prints

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a text column into runs of whole texts of about `block_bytes` bytes.

    Yields the first row, the run's bytes and the bounds of its texts (one more than texts). A null text
    has no bytes. A text longer than `block_bytes` is a run of its own.
    """
    column = column.cast(pa.large_string()).fill_null("") if len(column) else column.cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1)
        last = min(last, len(column))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_ranges(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all words of a block of texts.

    A word is a longest run of bytes other than space, tab, line feed, vertical tab, form feed and
    carriage return; it never reaches over the end of its text.
    """
    word = np.zeros(len(data) + 2, bool)
    word[1:-1] = _IS_WORD[data]
    starts = np.flatnonzero(word[1:] & ~word[:-1])
    ends = np.flatnonzero(word[:-1] & ~word[1:])
    inner = np.unique(bounds[(bounds > 0) & (bounds < len(data))])
    cut = inner[word[inner] & word[inner + 1]]
    if len(cut):
        starts, ends = np.sort(np.concatenate([starts, cut])), np.sort(np.concatenate([ends, cut]))
    return starts, ends


def word_fingerprints(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all words, A-Z taken as a-z, and the bounds of each text's words among them."""
    starts, ends = word_ranges(data, bounds)
    return Fingerprints(data, fold_case=True)(starts, ends), np.searchsorted(starts, bounds)


def shingle_sets(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of `size` words of each text, sorted, and the bounds of each text's set.

    A text with fewer words has one shingle, its whole sequence; a text without words has none.
    """
    counts = np.diff(bounds)
    full = np.maximum(counts - size + 1, 0)
    text = np.repeat(np.arange(len(counts)), full)
    starts = np.arange(len(text)) - np.repeat(np.cumsum(full) - full, full) + np.repeat(bounds[:-1], full)
    values = np.zeros(len(text), np.uint64)
    for k in range(size):
        values = (values + words[starts + k]) * np.uint64(_BASE)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for k in range(size - 1):
            there = k < counts[short]
            whole = np.where(there, (whole + words[np.where(there, bounds[short] + k, 0)]) * np.uint64(_BASE), whole)
        values, text = np.concatenate([values, whole + np.uint64(size)]), np.concatenate([text, short])
    values = mix(values)
    order = np.lexsort((values, text))
    values, text = values[order], text[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    return values[new], np.searchsorted(text[new], np.arange(len(counts) + 1))
