"""Vectorised work on runs: words within the bytes of many texts, or words of token ids.

A batch of texts is one long number array with boundaries.  Hashing, counting and looking up the
runs between boundaries are array operations, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread numbers over all 64 bits (the finaliser of splitmix64)."""
    x = x.astype(np.uint64) + np.uint64(_BASE)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTES = mixed(np.arange(256))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for every run; it depends on the content alone."""
    global _powers
    n = len(values)
    if len(_powers[0]) <= n:
        both = np.full((2, n + n // 4 + 2), [[_BASE], [pow(_BASE, -1, 1 << 64)]], np.uint64)
        both[:, 0] = 1
        _powers = tuple(np.cumprod(both, axis=1, dtype=np.uint64))
    sums = np.zeros(n + 1, np.uint64)
    terms = _BYTES[values] if values.dtype == np.uint8 else mixed(values)
    terms *= _powers[0][:n]
    np.cumsum(terms, out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _powers[1][starts] + (ends - starts).astype(np.uint64))


def offsets_of(lengths) -> np.ndarray:
    """Offsets of consecutive runs: ``[0, l0, l0 + l1, ...]``."""
    out = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=out[1:])
    return out


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices ``starts[i] .. starts[i] + lengths[i]`` of all runs, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(int(ends[-1]) if len(ends) else 0, dtype=np.int64) + np.repeat(starts - (ends - lengths), lengths)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts (null: none) and their offsets."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``most_bytes`` per slice (one row at least).

    Memory then follows the longest text, not the number of rows in a batch.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(lengths, dtype=np.int64), 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] - lengths[start] + most_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


class Memory:
    """Remembers a sequence of numbers for every distinct run seen by this worker process.

    ``compute`` gets the bytes of each new run and returns all their results, one after the
    other, and the length of each.  Runs are known by their hashes, kept sorted in an array, so a run
    takes 20 bytes besides its results.  ``most_bytes`` bounds all of it: beyond it the memory starts anew.
    """

    def __init__(self, compute: Callable[[list[bytes]], tuple[np.ndarray, list[int]]], dtype, most_bytes: int = 64 << 20):
        self.compute, self.dtype, self.most_bytes = compute, np.dtype(dtype), most_bytes
        self._clear()

    def _clear(self) -> None:
        self.hashes, self.places = np.empty(0, np.uint64), np.empty(0, np.int32)
        self.pool, self.offsets, self.used = np.empty(1 << 16, self.dtype), np.zeros(1 << 16, np.int64), 0

    def _append(self, results: np.ndarray, lengths: list[int]) -> None:
        first, new = len(self.places), offsets_of(lengths) + self.used
        while len(self.offsets) <= first + len(lengths):
            self.offsets = np.concatenate([self.offsets, np.zeros_like(self.offsets)])
        while len(self.pool) < new[-1]:
            self.pool = np.concatenate([self.pool, np.empty_like(self.pool)])
        self.offsets[first : first + len(new)] = new
        self.pool[self.used : new[-1]] = results
        self.used = int(new[-1])

    def __call__(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The remembered sequences of all runs, one after the other, and their lengths."""
        if not len(starts):
            return np.empty(0, self.dtype), np.empty(0, np.int64)
        hashes, first, inverse = np.unique(run_hashes(values, starts, ends), return_index=True, return_inverse=True)
        if 20 * len(self.hashes) + self.pool.itemsize * self.used > self.most_bytes:
            self._clear()
        at = np.searchsorted(self.hashes, hashes)
        known = np.zeros(len(hashes), bool)
        inside = at < len(self.hashes)
        known[inside] = self.hashes[at[inside]] == hashes[inside]
        places = np.empty(len(hashes), np.int32)
        places[known] = self.places[at[known]]
        if len(new := np.flatnonzero(~known)):
            data, width = values.tobytes(), values.itemsize
            runs = [data[a * width : b * width] for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)]
            self._append(*self.compute(runs))
            places[new] = np.arange(len(self.places), len(self.places) + len(new))
            self.hashes, self.places = np.insert(self.hashes, at[new], hashes[new]), np.insert(self.places, at[new], places[new])
        places = places[inverse]
        lengths = self.offsets[places + 1] - self.offsets[places]
        return self.pool[spans(self.offsets[places], lengths)], lengths


LETTER, MARK, VISIBLE_END, VISIBLE_START = 1, 2, 4, 8
#: What a byte is in UTF-8 text.  Some bytes from 0x80 on may end, and four may begin, a
#: white-space character; all visible ASCII characters are surely something else.
KINDS = np.array([
    LETTER * (b < 128 and chr(b).isalpha()) + MARK * (33 <= b < 127 and not chr(b).isalnum())
    + VISIBLE_END * (33 <= b < 127) + VISIBLE_START * (33 <= b < 127 or b > 0xC2 and b not in (0xE1, 0xE2, 0xE3))
    for b in range(256)], np.uint8)


def word_cuts(data: np.ndarray) -> np.ndarray:
    """Where public tokenizers surely start a new word: at a space with other white space on at
    most one side, and between an ASCII letter and ASCII punctuation."""
    kinds = KINDS[data]
    before, after = np.roll(kinds, 1), np.roll(kinds, -1)
    cut = (data == 32) & ((before & VISIBLE_END | after & VISIBLE_START) > 0)
    return cut | (kinds & MARK > 0) & (before & LETTER > 0)


def by_run(memory: Memory, values: np.ndarray, offsets: np.ndarray, cut: np.ndarray, skip: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Translate rows run by run: the results of every row, one after the other, and their offsets.

    A run starts at every row and wherever ``cut`` is true; a first value of ``skip`` is left out.
    """
    cut = np.append(cut, False)
    cut[offsets] = True
    starts = np.flatnonzero(cut[:-1])
    ends = np.append(starts[1:], len(values))[: len(starts)]
    result, lengths = memory(values, starts if skip is None else starts + (values[starts] == skip), ends)
    return result, offsets_of(lengths)[np.searchsorted(starts, offsets)]
