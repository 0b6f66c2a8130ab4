"""Hashed word shingles of whole columns of text, worked out over their bytes in numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BYTES = np.arange(256)
_SPACE = (_BYTES == 32) | (_BYTES >= 9) & (_BYTES <= 13)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)
_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, np.uint64)[_LOWER]
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_powers = {"forth": np.ones(1, np.uint64), "back": np.ones(1, np.uint64)}
GROUP_BYTES = 2_000_000


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _power(name: str, factor: np.uint64, n: int) -> np.ndarray:
    if len(_powers[name]) < n:
        steps = np.full(max(n, GROUP_BYTES * 2), factor)
        steps[0] = 1
        _powers[name] = np.cumprod(steps)
    return _powers[name][:n]


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash and first byte of each word, ASCII letters in lower case, for words of any length."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    inside = np.concatenate([[False], ~_SPACE[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    # A running sum of weighted bytes gives the sum of any word as a difference.
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[data] * _power("forth", _STEP, len(data)))])
    return mix((sums[ends] - sums[starts]) * _power("back", _BACK, len(data))[starts] + (ends - starts).astype(np.uint64)), starts


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text its distinct shingles of ``size`` words as sorted hashes.

    A text with fewer words is one shingle; a text without words, or null, has none.
    """
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + GROUP_BYTES)) - 1)
        # One byte of space between texts keeps their words apart.
        lengths = np.diff(offsets[at:stop + 1])
        begins = np.cumsum(lengths + 1) - lengths - 1
        spaced = np.full(int((lengths + 1).sum()), 32, np.uint8)
        own = np.ones(len(spaced), bool)
        own[begins + lengths] = False
        spaced[own] = data[offsets[at]:offsets[stop]]
        words, places = word_hashes(spaced)
        cuts = np.append(np.searchsorted(places, begins), len(words))
        joined = np.zeros(len(words), np.uint64)
        for k in range(size):
            full = max(0, len(words) - k)
            joined[:full] = mix(joined[:full] * _STEP + words[k:])
        for first, last in zip(cuts[:-1], cuts[1:]):
            if last - first >= size:
                yield np.unique(joined[first:last - size + 1])
            elif last > first:
                whole = np.zeros(1, np.uint64)
                for word in words[first:last]:
                    whole = mix(whole * _STEP + word)
                yield mix(whole + np.uint64(last - first))
            else:
                yield np.zeros(0, np.uint64)
        at = stop
