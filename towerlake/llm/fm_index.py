"""A compressed full-text index over sequences of numbers, searched in bulk.

The Burrows-Wheeler transform of the text lies in a wavelet matrix: one bit
vector per bit of a symbol, packed into words with a count before each.
"""

from __future__ import annotations

import numpy as np

_ONE, _LOW = np.uint64(1), np.uint64(63)


class _Bits:
    """A packed bit vector that counts the ones before any position."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.zeros((len(bits) // 64 + 1) * 64, dtype=np.uint8)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate(
            [[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])
        self.zeros = len(bits) - int(self.before[-1])

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        mask = (_ONE << (at.astype(np.uint64) & _LOW)) - _ONE
        return self.before[word] + np.bitwise_count(self.words[word] & mask)


class FMIndex:
    """Index of ``text``, whose symbols are 0 (a separator) to ``symbols`` - 1.

    Suffixes are sorted by their first ``depth`` symbols, which is exact for
    patterns up to that length.
    """

    def __init__(self, text: np.ndarray, symbols: int, depth: int) -> None:
        rank, length = text.astype(np.int64), 1
        while length < depth:
            after = np.zeros_like(rank)
            after[:-length] = rank[length:] + 1
            rank = np.unique(rank * (int(rank.max()) + 2) + after, return_inverse=True)[1]
            length *= 2
        self.places = np.argsort(rank, kind="stable")
        counts = np.bincount(text, minlength=symbols)
        self.first = np.concatenate([[0], np.cumsum(counts)])
        self.levels: list[tuple[int, _Bits]] = []
        left = text[self.places - 1]
        for bit in reversed(range(max(1, int(symbols - 1).bit_length()))):
            ones = left >> bit & 1
            self.levels.append((bit, _Bits(ones)))
            left = np.concatenate([left[ones == 0], left[ones == 1]])
        every = np.arange(symbols)
        # From a place on the last level to the suffixes that start with the symbol.
        self.shift = self.first[:-1] - self._descend(every, np.zeros_like(every))

    def _descend(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Follow each symbol's bits from a position down to the last level."""
        for bit, bits in self.levels:
            ones = bits.ones(at)
            at = np.where(symbols >> bit & 1 == 1, bits.zeros + ones, at - ones)
        return at

    def search(self, patterns: np.ndarray, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Backward search for each row; the matching suffixes, from and to.

        A pattern that occurs less than ``least`` times gets an empty range, and
        is given up as soon as its end is known to be that rare.
        """
        low, high = (np.zeros(len(patterns), dtype=np.int64) for _ in range(2))
        rows, last = np.arange(len(patterns)), patterns[:, -1]
        start, end = self.first[last], self.first[last + 1]
        for column in reversed(range(patterns.shape[1] - 1)):
            often = end - start >= least
            rows, start, end = rows[often], start[often], end[often]
            symbols = patterns[rows, column]
            shift = self.shift[symbols]
            start = shift + self._descend(symbols, start)
            end = shift + self._descend(symbols, end)
        often = end - start >= least
        low[rows[often]], high[rows[often]] = start[often], end[often]
        return low, high

    def earliest(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The smallest text position among each range of suffixes (none empty)."""
        best, length = [self.places], 1
        while 2 * length <= int((high - low).max(initial=1)):
            last = best[-1]
            best.append(np.minimum(last[:len(last) - length], last[length:]))
            length *= 2
        found = np.empty(len(low), dtype=np.int64)
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        for k, row in enumerate(best):
            mine = level == k
            found[mine] = np.minimum(row[low[mine]], row[high[mine] - (1 << k)])
        return found
