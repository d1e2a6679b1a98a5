"""Numpy views of Arrow text columns: words, lines and rolling hashes.

A batch of texts is one byte buffer with offsets.  Words are the runs of
bytes other than space and 0x09-0x0D, never crossing documents.  Hashes are
64-bit polynomial hashes read off one running sum, so hashing every word (or
every window of k bytes) costs a few vector passes over the bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES, SLICE_ROWS = 1 << 20, 2048

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_RNG = np.random.default_rng(20250101)
_BYTE_CODES = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[65:91] = _BYTE_CODES[97:123]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept between calls."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        steps = np.full(1 << max(n, 1 << 20).bit_length(), base, np.uint64)
        steps[0] = 1
        table = _powers[base] = np.multiply.accumulate(steps)
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all input bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0xFF51AFD7ED558CCD)
    return values ^ (values >> np.uint64(32))


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES, rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``rows`` rows and ``limit`` text
    bytes, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        total = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            done = total[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(total, done + limit, "right")))
            stop = min(stop, start + rows)
            yield batch.slice(start, stop - start)
            start = stop


class Texts:
    """The texts of one column as bytes; nulls count as empty texts."""

    def __init__(self, column: pa.Array):
        self._read(pc.fill_null(column.cast(pa.large_string()), ""))

    @classmethod
    def of_bytes(cls, column: pa.Array) -> Texts:
        """The same view of a binary column."""
        texts = cls.__new__(cls)
        texts._read(pc.fill_null(column.cast(pa.large_binary()), b""))
        return texts

    def _read(self, column: pa.Array) -> None:
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
        self.n = len(column)
        self.bounds = bounds - bounds[0]
        self.data = (np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]]
                     if data is not None else np.zeros(0, np.uint8))

    def lower(self) -> Texts:
        """The same texts with ASCII letters lower-cased."""
        self.data = self.data + np.uint8(32) * ((self.data >= 65) & (self.data <= 90))
        return self

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, ends and counts per text of the runs of True, cut at text ends."""
        size = len(self.data)
        if not size:
            none = np.zeros(0, np.int64)
            return none, none, np.zeros(self.n, np.int64)
        cut = np.zeros(size + 1, bool)
        cut[self.bounds] = True
        before = np.zeros(size + 1, bool)
        before[1:] = inside
        after = np.zeros(size + 1, bool)
        after[:-1] = inside
        starts = np.flatnonzero(after & (~before | cut))
        ends = np.flatnonzero(before & (~after | cut))
        counts = np.diff(np.searchsorted(starts, self.bounds))
        return starts, ends, counts

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.runs(~IS_SPACE[self.data])

    def running_hash(self, fold: bool = False) -> np.ndarray:
        """The running sum from which :func:`span_hashes` reads any span."""
        codes = (_FOLDED_CODES if fold else _BYTE_CODES)[self.data]
        codes *= _power_table(_BASE, len(codes))[:len(codes)]
        total = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes, out=total[1:])
        return total

    def sums(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a value per byte over each text."""
        total = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=total[1:])
        return np.diff(total[self.bounds])


def span_hashes(running: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span of bytes; equal spans have equal hashes."""
    inverse = _power_table(_INVERSE, len(running))
    return mix((running[ends] - running[starts]) * inverse[starts])


def window_hashes(running: np.ndarray, width: int) -> np.ndarray:
    """Hash of every window of ``width`` bytes."""
    count = max(0, len(running) - width)
    inverse = _power_table(_INVERSE, len(running))
    return mix((running[width:] - running[:count]) * inverse[:count])


def shingle_hashes(words: np.ndarray, counts: np.ndarray,
                   width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``width`` consecutive words and the text of each.

    A text with fewer words than that has its whole sequence as one shingle.
    """
    owner = np.repeat(np.arange(len(counts)), counts)
    if not len(words):
        return words, owner
    first = np.cumsum(counts) - counts
    left = np.repeat(first + counts, counts) - np.arange(len(words))
    value = np.zeros(len(words), np.uint64)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    for step in range(width):
        part = np.where(left > step, padded[step:step + len(words)], np.uint64(step + 1))
        value = mix(value * np.uint64(0x100000001B3) + part)
    keep = left >= width
    short = (counts > 0) & (counts < width)
    keep[first[short]] = True
    return value[keep], owner[keep]


