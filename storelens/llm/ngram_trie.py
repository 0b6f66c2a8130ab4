"""A two-level n-gram trie in Elias-Fano form, looked up for whole arrays at once.

The first level has every word with its log probability and its backoff weight. The second
has the known followers of each word, side by side. Both the pointers to a word's followers
and the followers themselves are rising numbers, so each is kept as low bits plus a bit list
of the high parts. A follower is found by successor search, relative to its context: numbers
within a context start where those of the context before it end.
"""

from __future__ import annotations

import mmap

import numpy as np

#: Lookups worked on at once.
LOOKUPS = 250_000
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
_ONES = _BITS.sum(axis=1).astype(np.uint8)
#: Place of the k-th one in each byte.
_PLACE = np.argsort(1 - _BITS, axis=1, kind="stable").astype(np.uint8)


def mapped(values: np.ndarray) -> np.ndarray:
    """The same values in a memory map of their own, which goes back to the system with its last user."""
    room = mmap.mmap(-1, max(1, values.nbytes))
    view = np.frombuffer(room, values.dtype, values.size)
    view[:] = values
    return view


class BitList:
    """Bits in bytes of eight to a block, with the number of ones before each block."""

    def __init__(self, ones: np.ndarray, length: int):
        blocks = length // 64 + 1
        bits = np.zeros(blocks * 64, bool)
        bits[ones] = True
        self.bytes = mapped(np.packbits(bits, bitorder="little"))
        counts = _ONES[self.bytes].reshape(-1, 8).sum(axis=1, dtype=np.int64)
        self.ones_before = mapped(np.concatenate([[0], np.cumsum(counts)[:-1]]))

    def select(self, k: np.ndarray, bit: int) -> np.ndarray:
        """The place of the k-th (from 0) bit of this kind."""
        before = self.ones_before if bit else np.arange(len(self.ones_before)) * 64 - self.ones_before
        block = np.searchsorted(before, k, "right") - 1
        rest = k - before[block]
        own = self.bytes.reshape(-1, 8)[block]
        own = own if bit else ~own
        sums = np.cumsum(_ONES[own], axis=1, dtype=np.uint8)
        byte = (sums <= rest[:, None]).sum(axis=1)
        rows = np.arange(len(k))
        rest = rest - np.where(byte > 0, sums[rows, byte - 1], 0)
        return block * 64 + byte * 8 + _PLACE[own[rows, byte], rest]


class Rising:
    """Numbers that never fall, as low bits of whole bytes and a list of high parts."""

    def __init__(self, values: np.ndarray):
        top = int(values[-1]) if len(values) else 0
        self.size = len(values)
        spare = max(0, (top // max(1, self.size)).bit_length() - 1)
        self.width = next(w for w in (0, 8, 16, 32) if w >= spare or w == 32)
        self.low = mapped((values & ((1 << self.width) - 1)).astype(f"u{max(1, self.width // 8)}"))
        high = values >> self.width
        self.high = BitList(high + np.arange(self.size), self.size + (top >> self.width) + 2)
        self.last_high = top >> self.width

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return (self.high.select(at, 1) - at) << self.width | self.low[at].astype(np.int64)

    def successor(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of the first number that is not below each wanted one, and whether it equals it."""
        high, low = np.minimum(wanted >> self.width, self.last_high + 1), wanted & ((1 << self.width) - 1)
        # All numbers with one high part stand together, between two zeros of the bit list.
        place = np.where(high > 0, self.high.select(np.maximum(high - 1, 0), 0) - high + 1, 0)
        end = np.where(high <= self.last_high, self.high.select(np.minimum(high, self.last_high), 0) - high, self.size)
        # Halve each such stretch until the place is known.
        stop, open_rows = end.copy(), np.flatnonzero(place < end)
        while len(open_rows):
            middle = (place[open_rows] + stop[open_rows]) // 2
            below = self.low[middle] < low[open_rows]
            place[open_rows[below]] = middle[below] + 1
            stop[open_rows[~below]] = middle[~below]
            open_rows = open_rows[place[open_rows] < stop[open_rows]]
        hit = place < end
        hit[hit] = self.low[place[hit]] == low[hit]
        return place, hit


class Quantised:
    """Log values in steps of one 65,535th of their range."""

    def __init__(self, values: np.ndarray):
        self.least = float(values.min()) if len(values) else 0.0
        self.step = (float(values.max()) - self.least) / 65535 if len(values) else 0.0
        self.codes = mapped(np.rint((values - self.least) / (self.step or 1.0)).astype(np.uint16))

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return self.least + self.codes[at] * self.step


class NgramTrie:
    """Words 0 to n - 1 with their log probabilities and backoffs, and the log probabilities of known pairs.

    ``first`` and ``second`` are the words of the pairs, ordered by both.
    """

    def __init__(self, word_logs: np.ndarray, backoffs: np.ndarray, first: np.ndarray, second: np.ndarray, pair_logs: np.ndarray):
        ends = np.searchsorted(first, np.arange(len(word_logs) + 1))
        self.pointers = Rising(ends)
        # Each context's numbers follow on from the last one of the context before.
        lasts = np.where(np.diff(ends) > 0, second[np.maximum(ends[1:] - 1, 0)] + 1 if len(second) else 0, 0)
        self.followers = Rising((np.cumsum(lasts) - lasts)[first] + second)
        self.word_logs, self.backoffs, self.pair_logs = Quantised(word_logs), Quantised(backoffs), Quantised(pair_logs)

    def score(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The log probability of each word after its context."""
        parts = [self._score(context[start:start + LOOKUPS], word[start:start + LOOKUPS]) for start in range(0, len(context), LOOKUPS)]
        return np.concatenate(parts) if parts else np.zeros(0)

    def _score(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        logs = self.backoffs[context] + self.word_logs[word]
        if self.followers.size:
            start, end = self.pointers[context], self.pointers[context + 1]
            base = np.where(start > 0, self.followers[np.maximum(start - 1, 0)] + 1, 0)
            place, hit = self.followers.successor(base + word)
            hit &= place < end
            logs[hit] = self.pair_logs[place[hit]]
        return logs
