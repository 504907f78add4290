"""A static range asymmetric numeral system for token ids.

All blocks of a segment share one frequency table. A block codes many
interleaved lanes at once: lane ``i`` holds ids ``i``, ``i + lanes`` and so on,
so every coding step is one numpy operation over all lanes. A checkpoint keeps
the lanes' states and the place in the words, from which decoding can start.
"""

import zlib
from dataclasses import dataclass

import numpy as np

LANES = 1024
#: Coding steps between two checkpoints.
CHECKPOINT_STEPS = 256
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)


@dataclass
class FrequencyTable:
    """Ids that occur, ascending, with frequencies that add up to 2**bits."""
    ids: np.ndarray
    frequencies: np.ndarray
    bits: int

    @classmethod
    def of(cls, ids: np.ndarray) -> "FrequencyTable":
        counts = np.bincount(ids)
        found = np.flatnonzero(counts)
        bits = max(16, len(found).bit_length() + 2)
        scaled = 1 + counts[found] * ((1 << bits) - len(found)) // len(ids)
        scaled[np.argmax(scaled)] += (1 << bits) - scaled.sum()
        return cls(found.astype(np.uint32), scaled.astype(np.uint32), bits)

    def pack(self) -> bytes:
        gaps = np.diff(self.ids, prepend=np.uint32(0)).astype("<u4")
        return zlib.compress(gaps.tobytes() + self.frequencies.astype("<u4").tobytes(), 6)

    @classmethod
    def unpack(cls, data: bytes) -> "FrequencyTable":
        gaps, frequencies = np.frombuffer(zlib.decompress(data), "<u4").reshape(2, -1)
        return cls(np.cumsum(gaps, dtype=np.uint32), frequencies, int(frequencies.sum(dtype=np.int64)).bit_length() - 1)

    def starts(self) -> np.ndarray:
        return np.cumsum(self.frequencies, dtype=np.uint64) - self.frequencies


def encode(ids: np.ndarray, table: FrequencyTable) -> dict:
    """One independent block: its words, checkpoints, length and checksum."""
    symbols = np.searchsorted(table.ids, ids)
    steps = -(-len(ids) // LANES)
    symbols = np.concatenate([symbols, np.full(steps * LANES - len(ids), symbols[-1])]).reshape(steps, LANES)
    frequency, start = table.frequencies.astype(np.uint64), table.starts()
    bits, limit = np.uint64(table.bits), np.uint64(63 - table.bits)
    state, words, states, sizes = np.full(LANES, _LOW), [], [], np.zeros(steps, np.int64)
    for step in range(steps - 1, -1, -1):
        f = frequency[symbols[step]]
        full = np.flatnonzero(state >= f << limit)
        words.append(state[full].astype(np.uint32))
        sizes[step] = len(full)
        state[full] >>= _WORD
        whole = state // f
        state = (whole << bits) + (state - whole * f) + start[symbols[step]]
        if step % CHECKPOINT_STEPS == 0:
            states.append(state.copy())
    places = np.concatenate([[0], np.cumsum(sizes)])[:-1:CHECKPOINT_STEPS]
    return {"n_ids": len(ids), "crc32": zlib.crc32(ids.astype("<u4").tobytes()),
            "words": np.concatenate(words[::-1]).astype("<u4").tobytes(),
            "states": np.concatenate(states[::-1]).astype("<u8").tobytes(), "places": places.tolist()}


class Decoder:
    """Decodes blocks that share one frequency table."""

    def __init__(self, table: FrequencyTable):
        self._table = table
        self._symbol = np.repeat(np.arange(len(table.ids)), table.frequencies)
        self._frequency, self._start = table.frequencies.astype(np.uint64), table.starts()

    def decode(self, block: dict, checkpoint: int = 0, n_checkpoints: int | None = None) -> np.ndarray:
        """The ids from ``checkpoint`` on, up to ``n_checkpoints`` later."""
        steps = -(-block["n_ids"] // LANES)
        first = checkpoint * CHECKPOINT_STEPS
        last = steps if n_checkpoints is None else min(steps, first + n_checkpoints * CHECKPOINT_STEPS)
        words = np.frombuffer(block["words"], "<u4")
        state = np.frombuffer(block["states"], "<u8")[checkpoint * LANES:(checkpoint + 1) * LANES].astype(np.uint64)
        at, out = block["places"][checkpoint], np.empty((last - first, LANES), np.uint32)
        bits, mask = np.uint64(self._table.bits), np.uint64((1 << self._table.bits) - 1)
        for row in out:
            slot = state & mask
            symbol = self._symbol[slot.astype(np.int64)]
            row[:] = self._table.ids[symbol]
            state = self._frequency[symbol] * (state >> bits) + slot - self._start[symbol]
            low = np.flatnonzero(state < _LOW)
            state[low] = (state[low] << _WORD) | words[at:at + len(low)]
            at += len(low)
        return out.reshape(-1)[:block["n_ids"] - first * LANES]

    def checked(self, block: dict) -> np.ndarray:
        """All ids of a block, whose checksum must agree."""
        ids = self.decode(block)
        if zlib.crc32(ids.astype("<u4").tobytes()) != block["crc32"]:
            raise ValueError("a block of token ids does not match its checksum")
        return ids
