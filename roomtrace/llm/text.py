"""Words and substring hashes of many texts at once, in numpy.

An Arrow string column is one run of UTF-8 bytes with offsets.  `Texts` looks
at that run as a whole: it finds the words of all texts and hashes any of their
substrings without a Python loop over characters or words.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text is handled alone, whole.
SLICE_BYTES = 2 << 20
#: Bytes that hashes are summed over at once, also within a longer text.  Workers
#: keep two tables of eight times this size.
_SPAN = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

#: Bytes of words: all but the space and the characters from tab to carriage return.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

#: Bytes of words made of digits, ASCII lower-case letters and all other scripts.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[ord("0"):ord("9") + 1] = True
ALPHANUMERIC[ord("a"):ord("z") + 1] = True
ALPHANUMERIC[0x80:] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


@cache
def _powers(base: int) -> np.ndarray:
    out = np.full(_SPAN + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mixed(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """64-bit hashes whose every bit depends on every bit of ``values``."""
    x = values + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def give_back_memory() -> None:
    """Return to the system what Arrow and the C library hold in reserve."""
    pa.default_memory_pool().release_unused()
    library = ctypes.CDLL(None)
    if hasattr(library, "malloc_trim"):
        library.malloc_trim(0)


def frugal(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """``work`` on a task's batches, after which its worker gives memory back to the system.

    Spark keeps Python workers for later tasks.  What they hold in reserve would
    count against the executor meanwhile.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        give_back_memory()
    return run


def run_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a column in one run, and the texts' bounds in it; nulls are empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)
    offsets = offsets[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


class Texts:
    """The texts of one slice of a string column; nulls are empty."""

    def __init__(self, column: pa.Array, lower: bool = False) -> None:
        data, self.offsets = run_of(column)
        self.data = _LOWER[data] if lower else data
        self._sums: tuple[int, np.ndarray] | None = None

    def words(self, table: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Byte positions where words start and end, and each text's first word.

        The last array has one entry more than there are texts.
        """
        inside = table[self.data]
        edges = self.offsets[:-1][np.diff(self.offsets) > 0]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        first[edges] = inside[edges]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        last[edges[1:] - 1] = inside[edges[1:] - 1]
        starts = np.flatnonzero(first)
        return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, self.offsets)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of the substrings from ``starts`` to ``ends``, both ascending."""
        out, done = np.zeros(len(starts), np.uint64), 0
        while done < len(starts):
            first = int(starts[done]) if len(self.data) > _SPAN else 0
            upto = int(np.searchsorted(ends, first + _SPAN, side="right"))
            if upto > done:
                sums = self._sums_from(first)
                a, b = starts[done:upto] - first, ends[done:upto] - first
                out[done:upto] = (sums[b] - sums[a]) * _powers(_INVERSE)[a]
            else:
                upto = done + 1
                out[done] = self._long_sum(first, int(ends[done]))
            done = upto
        return mixed(out)

    def _sums_from(self, first: int) -> np.ndarray:
        """Running sums of the coded bytes from ``first`` on, over a span."""
        if self._sums is None or self._sums[0] != first:
            codes = self.data[first:first + _SPAN].astype(np.uint64)
            codes += np.uint64(1)
            codes *= _powers(_BASE)[:len(codes)]
            self._sums = first, np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes)])
        return self._sums[1]

    def _long_sum(self, start: int, end: int) -> int:
        """The sum for one substring longer than a span."""
        total = 0
        for first in range(start, end, _SPAN):
            part = int(self._sums_from(first)[min(_SPAN, end - first)])
            total += part * pow(_BASE, first - start, 1 << 64)
        return total % (1 << 64)


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``limit`` bytes of text each."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)
    offsets = offsets[column.offset:column.offset + len(column) + 1]
    start = 0
    while start < len(column):
        end = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        end = min(max(end, start + 1), len(column))
        yield start, end
        start = end


def hash_of(word: str) -> int:
    """The hash that `Texts.hashes` gives the UTF-8 bytes of ``word``."""
    texts = Texts(pa.array([word]))
    return int(texts.hashes(np.array([0]), np.array([len(texts.data)]))[0])


def runs(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Sums of ``values`` from each entry of ``firsts`` to the next."""
    sums = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[firsts[1:]] - sums[firsts[:-1]]
