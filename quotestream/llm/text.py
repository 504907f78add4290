"""Words of whole Arrow text columns as numpy arrays.

A word is a maximal run of word bytes. Which bytes count is a lookup table,
so callers choose between white-space words and letter-or-digit words. Words
are told apart by a 64-bit polynomial hash, computed for all words of a batch
at once.
"""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes worked on at once, which bounds the memory of a batch of long texts.
CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Everything but ASCII white space.
NOT_SPACE = ~_SPACE
#: ASCII letters and digits, and every byte of a non-ASCII character.
ALPHANUMERIC = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    with np.errstate(over="ignore"):
        return tuple(np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full((1 << bits) - 1, b, np.uint64))])
                     for b in (_BASE, pow(_BASE, -1, 1 << 64)))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all its bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and each text's offset; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(offsets):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, max_bytes: int = 1 << 21) -> Iterator[tuple[int, pa.Array]]:
    """Runs of texts of at most ``max_bytes``, or one longer text, with the
    position of each run's first text."""
    sizes, at = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64), 0
    while at < len(texts):
        stop = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + max_bytes, "right")))
        yield at, texts.slice(at, stop - at)
        at = stop


def word_hashes(texts: pa.Array, word_bytes: np.ndarray = ALPHANUMERIC, lower: bool = True,
                affixes: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the position of each text's first
    word in them, with the total at the end. ``lower`` folds letters' case.
    With ``affixes``, each word has a row of hashes: its own, then those of its
    first n bytes for each positive n, and of its last n for each negative."""
    data, offsets = buffers(pc.utf8_lower(texts) if lower else texts)
    found, firsts, at, row = [], [np.zeros(0, np.int64)], 0, 0
    total = 0
    while at < len(data):
        stop = min(len(data), at + CHUNK_BYTES)
        while stop < len(data) and word_bytes[data[stop - 1]] and stop not in offsets[np.searchsorted(offsets, stop):][:1]:
            gap = np.flatnonzero(~word_bytes[data[stop:stop + CHUNK_BYTES]])[:1]
            stop = stop + int(gap[0]) + 1 if len(gap) else min(len(data), stop + CHUNK_BYTES)
        part, inside = data[at:stop], word_bytes[data[at:stop]]
        last = int(np.searchsorted(offsets, stop, "left"))
        breaks = offsets[row:last] - at
        fresh = np.ones(len(part) + 1, bool)
        fresh[1:-1] = ~inside[:-1]
        fresh[breaks[breaks >= 0]] = True
        starts = np.flatnonzero(inside & fresh[:-1])
        closes = np.ones(len(part), bool)
        closes[:-1] = ~inside[1:] | fresh[1:-1]
        ends = np.flatnonzero(inside & closes) + 1
        power, inverse = _powers(max(CHUNK_BYTES.bit_length(), len(part).bit_length()))
        with np.errstate(over="ignore"):
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum((part.astype(np.uint64) + np.uint64(1)) * power[:len(part)], out=sums[1:])
            spans = [(starts, ends), *((starts, np.minimum(ends, starts + n)) if n > 0 else (np.maximum(starts, ends + n), ends)
                                       for n in affixes)]
            hashes = [mix((sums[b] - sums[a]) * inverse[a]) for a, b in spans]
            found.append(np.stack(hashes, axis=1) if affixes else hashes[0])
        firsts.append(total + np.searchsorted(starts, breaks))
        total, at, row = total + len(starts), stop, last
    firsts.append(np.full(len(offsets) - row, total, np.int64))
    empty = np.zeros((0, 1 + len(affixes)) if affixes else 0, np.uint64)
    return np.concatenate([empty, *found]), np.concatenate(firsts)
