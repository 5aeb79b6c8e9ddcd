"""Words and runs of words in UTF-8 text as arrays of numbers.

A word is a run of bytes other than ASCII white space.  All functions take and
return whole arrays, so that millions of words cost no Python loop.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTES = np.random.default_rng(1).integers(1, 2 ** 64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2 ** 64)
#: Bytes that are hashed at once: each takes some thirty bytes of memory meanwhile.
BLOCK = 1 << 16


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all of them, one to one."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def words(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and 64-bit hashes of the words in an array of bytes."""
    edges = np.flatnonzero(np.diff(_SPACE[text].view(np.int8), prepend=np.int8(1), append=np.int8(1)))
    powers, inverses = _powers(_BASE, BLOCK), _powers(_INVERSE, BLOCK + 1)
    sums, shifts = np.empty((2, len(edges)), np.uint64)
    total, local = np.zeros(1, np.uint64), np.zeros(BLOCK + 1, np.uint64)
    for start in range(0, len(text), BLOCK):
        part = text[start:start + BLOCK]
        np.cumsum(_BYTES[part] * powers[:len(part)], out=local[1:len(part) + 1])
        stop = start + len(part)
        one, two = np.searchsorted(edges, [start, stop + (stop == len(text))])  # the last word may end with the text
        at = edges[one:two] - start
        scale, back = (np.uint64(pow(b, start, 2 ** 64)) for b in (_BASE, _INVERSE))
        sums[one:two] = total + local[at] * scale
        shifts[one:two] = inverses[at] * back
        total += local[len(part):len(part) + 1] * scale
    return edges[::2], edges[1::2], mixed((sums[1::2] - sums[::2]) * shifts[::2])


def over_windows(values: np.ndarray, width: int, combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray]) -> np.ndarray:
    """``combine`` applied over each window of ``width`` neighbours; its last argument is the right side's width."""
    if len(values) < width:
        return values[:0]
    out, covered, block, size = None, 0, values, 1
    while True:
        if width & size:
            out = block if out is None else combine(out[:len(block) - covered], block[covered:], size)
            covered += size
        if covered == width:
            return out
        block = combine(block[:-size], block[size:], size)
        size *= 2


def hashed_windows(words: np.ndarray, width: int, base: int = 0xD6E8FEB86659FD93) -> np.ndarray:
    """A 64-bit hash of each run of ``width`` words."""
    return mixed(over_windows(words, width, lambda a, b, n: a * np.uint64(pow(base, n, 2 ** 64)) + b))


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """True where a row differs from the one before in any key, and in the first row."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return new
