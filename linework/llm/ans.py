"""Range asymmetric numeral system for blocks of token ids.

One static frequency table serves many blocks.  A block deals its ids in turn
to interleaved lanes; every lane is a coder of its own, so numpy steps all
lanes at once.  The lanes' final states are the block's checkpoint: any block
decodes from its checkpoint and stream alone.
"""

from __future__ import annotations

import zlib

import numpy as np

SCALE_BITS = 20
LANES = 4096
_LOW = np.uint64(1 << 31)
_BITS = np.uint64(SCALE_BITS)
_WORD = np.uint64(32)
_MASK = np.uint64((1 << SCALE_BITS) - 1)


class Table:
    """Frequencies of the ids that occur, scaled to sum to 2**SCALE_BITS."""

    def __init__(self, ids: np.ndarray, frequencies: np.ndarray):
        self.ids = ids.astype(np.uint32)
        self.frequencies = frequencies.astype(np.uint64)
        self.below = np.cumsum(self.frequencies) - self.frequencies

    @classmethod
    def fit(cls, tokens: np.ndarray) -> Table:
        counts = np.bincount(tokens)
        ids = np.flatnonzero(counts)
        counts = counts[ids]
        total = 1 << SCALE_BITS
        if len(ids) > total:
            raise ValueError(f"more than {total} different ids in one table")
        spare = total - len(ids)
        scaled = 1 + (counts * (spare / max(1, counts.sum()))).astype(np.int64)
        scaled[np.argmax(scaled)] += total - scaled.sum()
        return cls(ids, scaled)

    def to_bytes(self) -> bytes:
        steps = np.diff(self.ids, prepend=np.uint32(0)).astype("<u4")
        return zlib.compress(steps.tobytes() + self.frequencies.astype("<u4").tobytes(), 1)

    @classmethod
    def from_bytes(cls, data: bytes) -> Table:
        steps, frequencies = np.frombuffer(zlib.decompress(data), "<u4").reshape(2, -1)
        return cls(np.cumsum(steps), frequencies)


def checksum(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def encode(tokens: np.ndarray, table: Table) -> tuple[bytes, bytes]:
    """The lanes' final states and the stream of a block of ids."""
    symbols = np.searchsorted(table.ids, tokens)
    frequencies, below = table.frequencies[symbols], table.below[symbols]
    states = np.full(LANES, _LOW, np.uint64)
    stream = []
    for start in range((max(len(tokens), 1) - 1) // LANES * LANES, -1, -LANES):
        f, c = frequencies[start:start + LANES], below[start:start + LANES]
        x = states[:len(f)]
        full = x >= f << np.uint64(63 - SCALE_BITS)
        stream.append(x[full].astype("<u4"))
        x = np.where(full, x >> _WORD, x)
        whole = x // f
        states[:len(f)] = (whole << _BITS) + (x - whole * f) + c
    return states.astype("<u8").tobytes(), b"".join(s.tobytes() for s in reversed(stream))


def decode(states: bytes, stream: bytes, n: int, table: Table, slots: np.ndarray) -> np.ndarray:
    """The ``n`` ids of a block; ``slots`` is :func:`slot_symbols` of its table."""
    states = np.frombuffer(states, "<u8").astype(np.uint64)
    words, at = np.frombuffer(stream, "<u4").astype(np.uint64), 0
    found = np.empty(n, np.int64)
    for start in range(0, n, LANES):
        x = states[:min(LANES, n - start)]
        slot = x & _MASK
        symbols = slots[slot]
        found[start:start + LANES] = symbols
        x = table.frequencies[symbols] * (x >> _BITS) + slot - table.below[symbols]
        empty = np.flatnonzero(x < _LOW)
        x[empty] = (x[empty] << _WORD) | words[at:at + len(empty)]
        at += len(empty)
        states[:len(x)] = x
    return table.ids[found]


def slot_symbols(table: Table) -> np.ndarray:
    return np.repeat(np.arange(len(table.ids), dtype=np.int32), table.frequencies.astype(np.int64))
