"""Words, lines and n-grams of many texts at once, as numpy arrays.

The functions work on the UTF-8 bytes of an Arrow string column. A span of bytes is
identified by a 64-bit polynomial hash taken from running sums, so hashing every word
or line of a batch costs a few passes over its bytes and no Python string is built.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# White space that separates words: space and the control characters tab to carriage return.
SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
# Bytes of text handled at a time; a longer text is handled alone.
SLICE_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_NGRAM = tuple(np.uint64(k) for k in (0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB,
                                      0x8EBC6AF09C88C6E3, 0x589965CC75374CC3))

_is_word = np.ones(256, bool)
_is_word[list(SPACES)] = False
_lower = np.arange(256, dtype=np.uint8)
_lower[ord("A"):ord("Z") + 1] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values (the splitmix64 finaliser)."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    both = []
    for base in (_BASE, _INVERSE):
        values = np.full(size, base, np.uint64)
        values[0] = 1
        both.append(np.cumprod(values, dtype=np.uint64))
    return both[0], both[1]


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of texts of about ``limit`` bytes.

    Yields the index of the first text, the bytes of the run and the texts' offsets in it.
    """
    if len(column) == 0:
        return
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


class Words:
    """The words of a run of texts: byte spans, hashes and the first word of every text."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, fold_case: bool = False):
        self.data = _lower[data] if fold_case else data
        self.offsets = offsets
        size = len(data)
        inside = _is_word[self.data]
        cut = offsets[:-1][offsets[:-1] < size]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        begins[cut] = inside[cut]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:]
        cut = offsets[1:][offsets[1:] > 0] - 1
        ends[cut] = inside[cut]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.starts, offsets)  # of every text, and the total
        self._sums: np.ndarray | None = None

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of byte spans; equal bytes have equal hashes wherever they stand."""
        size = len(self.data)
        powers, inverses = _powers(1 << max(10, int(size).bit_length()))
        if self._sums is None:
            self._sums = np.zeros(size + 1, np.uint64)
            np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * powers[:size], out=self._sums[1:])
        return mix((self._sums[ends] - self._sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))

    def hashes(self) -> np.ndarray:
        return self.spans(self.starts, self.ends)


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the runs of ``n`` consecutive words of one text."""
    if len(hashes) < n:
        return np.empty(0, np.uint64)
    total = hashes[:len(hashes) - n + 1] * _NGRAM[0]
    for k in range(1, n):
        total = total + hashes[k:len(hashes) - n + 1 + k] * _NGRAM[k]
    return mix(total)


def shingles(hashes: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct n-grams of one text; the whole sequence if it has fewer words, none if it has none."""
    if 0 < len(hashes) < n:
        return mix(np.array([int((hashes * np.array(_NGRAM[:len(hashes)])).sum()) ^ len(hashes)], np.uint64))
    return np.unique(ngrams(hashes, n))
