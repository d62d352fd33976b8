"""Vectorised hashes of words, word n-grams and sliding windows."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BLOCK = 1 << 18
"""Bytes that are hashed at a time (more if a single word is longer)."""


def words_of(text: str) -> list[bytes]:
    """The words of a text in UTF-8, parted by the six ASCII white-space characters."""
    return text.encode("utf-8", "surrogatepass").split()


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the SplitMix64 finalizer)."""
    with np.errstate(over="ignore"):
        values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
        values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_BYTES = mixed(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=4)
def _powers(base: int, count: int) -> np.ndarray:
    """``base`` to the power of 0, 1, 2 and so on, modulo 2 to the power of 64."""
    factors = np.full(count, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def hashed_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of some texts, and each text's first and end word.

    Words are hashed where they lie in the column's UTF-8 bytes, without a
    Python object for each: a word's hash is the sum of its bytes' codes times
    powers of a base, divided by the power at which the word starts.  With
    ``lower``, A to Z count as a to z.
    """
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[
        texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or offsets[0] == offsets[-1]:
        return np.empty(0, dtype=np.uint64), np.zeros(len(texts) + 1, dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    inside = np.zeros(len(data) + 1, dtype=bool)
    np.logical_not(_SPACE[data], out=inside[:-1])
    border = np.zeros(len(data) + 1, dtype=bool)
    border[offsets] = True
    starts = np.flatnonzero(inside[:-1] & (border[:-1] | ~np.roll(inside, 1)[:-1]))
    ends = np.flatnonzero(inside[:-1] & (border[1:] | ~inside[1:])) + 1
    codes = _BYTES
    if lower:
        codes = codes.copy()
        codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    hashes = np.empty(len(starts), dtype=np.uint64)
    cuts = np.unique(np.append(np.searchsorted(starts, np.arange(0, len(data), _BLOCK)),
                               len(starts))).tolist()
    inverse = _powers(pow(int(_BASE), -1, 1 << 64), _BLOCK)
    for first, end in zip(cuts, cuts[1:]):
        low, high = int(starts[first]), int(ends[end - 1])
        powers = _powers(int(_BASE), max(2 * _BLOCK, high - low))[:high - low]
        edges = np.stack([starts[first:end], ends[first:end]], axis=1).ravel()[:-1] - low
        sums = np.add.reduceat(codes[data[low:high]] * powers, edges)[::2]
        hashes[first:end] = sums * inverse[starts[first:end] - low]
    return mixed(hashes), np.searchsorted(starts, offsets)


def gram_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` values, built from runs of powers of two."""
    count = len(values) - size + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    result, done, run, length = None, 0, values, 1
    with np.errstate(over="ignore"):
        while True:
            if size & length:
                part = run[done:done + count]
                result = part if result is None else result * _power(length) + part
                done += length
            if done == size:
                return mixed(result)
            run = run[:len(run) - length] * _power(length) + run[length:]
            length *= 2


@lru_cache(maxsize=64)
def _power(exponent: int) -> np.uint64:
    return np.uint64(pow(int(_BASE), exponent, 1 << 64))


def window_minima(hashes: np.ndarray, size: int, rightmost: bool = False) -> np.ndarray:
    """Position of the smallest hash (by its upper half) in each window of ``size``.

    The position breaks ties: the first one wins, or the last with ``rightmost``.
    """
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, dtype=np.int64)
    low = np.uint64(0xFFFFFFFF)
    places = np.arange(len(hashes), dtype=np.uint64)
    best = hashes & ~low | (low - places if rightmost else places)
    length = 1
    while 2 * length <= size:
        best = np.minimum(best[:len(best) - length], best[length:])
        length *= 2
    best = np.minimum(best[:count], best[size - length:size - length + count]) & low
    return (low - best if rightmost else best).astype(np.int64)
