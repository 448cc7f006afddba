"""Hashed word shingles of text batches, computed on the raw Arrow bytes.

Words are runs of bytes other than space and tab to carriage return, with A-Z
lower-cased.  A word's hash is a polynomial over random byte values, taken from
prefix sums, so a batch needs a few array operations instead of a loop over
its words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_random = np.random.default_rng(20_260_201)
_BYTE_VALUES = _random.integers(1, 2 ** 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]
_IS_GAP = np.zeros(256, bool)
_IS_GAP[[32, 9, 10, 11, 12, 13]] = True
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 2 ** 64)
_PLACE_VALUES = _random.integers(1, 2 ** 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


class _Powers:
    """Powers of the base and its inverse, grown on demand and kept by the worker."""

    up = down = np.zeros(0, np.uint64)

    @classmethod
    def get(cls, n: int):
        if len(cls.up) < n:
            cls.up, cls.down = _powers(_BASE, n), _powers(_INVERSE, n)
        return cls.up[:n], cls.down[:n]


def word_hashes(data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start positions and hashes of the words in ``data``; ``breaks`` are the
    positions where a new text begins, which end a word too."""
    starts, hashes = [], []
    at = 0
    while at < len(data):
        end = min(at + CHUNK_BYTES, len(data))
        while end < len(data) and not _IS_GAP[data[end]]:
            step = data[end:end + 4096]
            gap = np.flatnonzero(_IS_GAP[step])
            end += int(gap[0]) if len(gap) else len(step)
        part = data[at:end]
        gap = _IS_GAP[part]
        first = np.ones(len(part), bool)
        first[1:] = gap[:-1]
        inside = breaks[np.searchsorted(breaks, at):np.searchsorted(breaks, end)] - at
        first[inside] = True
        last = np.ones(len(part), bool)
        last[:-1] = gap[1:]
        last[inside[inside > 0] - 1] = True
        s, e = np.flatnonzero(first & ~gap), np.flatnonzero(last & ~gap)
        up, down = _Powers.get(len(part))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(np.where(gap, np.uint64(0), _BYTE_VALUES[part]) * up, out=sums[1:])
        value = (sums[e + 1] - sums[s]) * down[s]
        hashes.append(mix(value + (e - s).astype(np.uint64)))
        starts.append(s + at)
        at = end
    if not starts:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(starts), np.concatenate(hashes)


def shingle_sets(texts: pa.Array, size: int):
    """Yield, for each text, the sorted distinct hashes of its ``size``-word
    shingles.  A text with fewer words has its whole word sequence as its one
    shingle; a null text or one without words has none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    starts, words = word_hashes(data, np.unique(offsets[:-1]))
    bounds = np.searchsorted(starts, offsets)
    for a, b in zip(bounds[:-1], bounds[1:]):
        own = words[a:b]
        if b - a >= size:
            n = b - a - size + 1
            total = np.zeros(n, np.uint64)
            for place in range(size):
                total += own[place:place + n] * _PLACE_VALUES[place]
            yield np.unique(mix(total))
        else:
            total = np.sum(own * _PLACE_VALUES[:b - a], dtype=np.uint64, keepdims=True)
            yield mix(total + np.uint64(b - a)) if b > a else own
