"""Hashes of all words, and of all windows of words, of a text at once.

A window's hash is a difference of prefix sums of values times powers of an
odd number modulo 2^64, divided by the power where it starts, so it doesn't
depend on the place.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: Odd multipliers of the two independent hashes, with their inverses modulo 2^64.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])

#: Bytes whose prefix sums are held at a time.
BLOCK = 1 << 20

#: Only so many powers are kept; a higher one is the product of two.
STRIDE = 1 << 13


def mixed(x: np.ndarray) -> np.ndarray:
    """A reversible scrambling of 64 bits in which each bit depends on all."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A value for each byte.
BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=16)
def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``."""
    return np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(n - 1, base, np.uint64))])


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, which: int = 0) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for each pair; ``which`` chooses one of two hashes."""
    strides = len(values) // STRIDE + 1
    up, down = (
        (_powers(base, STRIDE), _powers(pow(base, STRIDE, 1 << 64), strides)) for base in (BASES[which], pow(BASES[which], -1, 1 << 64))
    )
    sums = np.zeros(len(values) + 1, np.uint64)
    for stride in range(strides):
        block = values[stride * STRIDE : (stride + 1) * STRIDE]
        out = sums[stride * STRIDE + 1 :][: len(block)]
        np.multiply(block, up[0][: len(block)], out=out)
        out *= up[1][stride]
    np.cumsum(sums, out=sums)
    hashes = sums[ends] - sums[starts]
    hashes *= down[0][starts % STRIDE]
    hashes *= down[1][starts // STRIDE]
    return mixed(hashes)


def word_places(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of ``text`` (bytes) start and end."""
    inside = np.concatenate([[False], ~SPACE[text], [False]])
    turns = np.flatnonzero(inside[1:] != inside[:-1])
    return turns[::2], turns[1::2]


def word_hashes(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, block by block, as the sums take 8 times the text's memory."""
    out, at = np.empty(len(starts), np.uint64), 0
    while at < len(starts):
        begin = starts[at]
        upto = max(at + 1, int(np.searchsorted(ends, begin + BLOCK, "right")))
        block = BYTE_VALUES[text[begin : ends[upto - 1]]]
        out[at:upto] = span_hashes(block, starts[at:upto] - begin, ends[at:upto] - begin)
        at = upto
    return out


def window_hashes(values: np.ndarray, starts: np.ndarray, size: int, which: int = 0) -> np.ndarray:
    """A 64-bit hash of ``values[start : start + size]`` for each start; ``which`` chooses one of two hashes."""
    return span_hashes(values, starts, starts + size, which)
