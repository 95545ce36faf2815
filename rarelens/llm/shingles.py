"""Shingle sets and MinHash signatures of many texts at once, with NumPy.

Texts are handled as one byte buffer, so the cost for each character is a few
array passes and no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_TABLE = np.random.default_rng(20_240_229).integers(0, 2**64, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n - 1) modulo 2**64."""
    have = _powers.get(int(base))
    if have is None or len(have) < n:
        have = np.full(1 << max(20, int(n).bit_length()), base, np.uint64)
        have[0] = 1
        have = _powers[int(base)] = np.multiply.accumulate(have)
    return have[:n]


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word of the texts, and where each text's words begin
    and end: text i has ``hashes[bounds[i]:bounds[i + 1]]``.

    Words are runs of anything but the six ASCII white-space characters, with
    A-Z lower-cased.  Null and empty texts have none."""
    parts = [(t or "").encode("utf-8", "surrogatepass").lower() for t in texts]
    buffer = np.frombuffer(b"\n" + b"\n".join(parts) + b"\n", np.uint8)
    space = _SPACE[buffer]
    edge = np.flatnonzero(space[1:] != space[:-1]) + 1
    begin, end = edge[0::2], edge[1::2]
    sums = np.zeros(len(buffer) + 1, np.uint64)
    np.cumsum(_TABLE[buffer] * _power(_BASE, len(buffer)), out=sums[1:])
    hashes = mix((sums[end] - sums[begin]) * _power(_BASE_INVERSE, len(buffer))[begin])
    starts = np.cumsum([1, *[len(p) + 1 for p in parts]])
    return hashes, np.searchsorted(begin, starts)


def shingle_sets(texts: list[str | None], size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of ``size`` words of each text as sorted 64-bit
    hashes, with bounds as in ``word_hashes``.  A text of fewer words has its
    whole sequence as its one shingle; one without words has none."""
    words, bounds = word_hashes(texts)
    counts = np.diff(bounds)
    run = np.zeros(len(words), np.uint64)
    for i in range(size):
        held = max(0, len(words) - i)
        run[:held] = run[:held] * _BASE + words[i:]
    text = np.repeat(np.arange(len(texts)), counts)
    last = bounds[1:][text] if len(text) else text
    keep = np.arange(len(words)) + size <= last
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        value = int(counts[i])
        for w in words[bounds[i]:bounds[i + 1]].tolist():
            value = (value * int(_BASE_INVERSE) + w) % 2**64
        run[bounds[i]], keep[bounds[i]] = value, True
    run, text = mix(run[keep]), text[keep]
    bounds = np.searchsorted(text, np.arange(len(texts) + 1))
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        run[a:b].sort()
    new = np.ones(len(run), bool)
    new[1:] = (run[1:] != run[:-1]) | (text[1:] != text[:-1])
    return run[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def minima(sets: np.ndarray, bounds: np.ndarray, count: int, seed: int = 1) -> np.ndarray:
    """The smallest value of each non-empty set under ``count`` random
    orders: an array of (sets, count) 32-bit values."""
    rng = np.random.default_rng(seed)
    factors = rng.integers(0, 2**32, count, dtype=np.uint32) | np.uint32(1)
    terms = rng.integers(0, 2**32, count, dtype=np.uint32)
    filled = bounds[:-1][np.diff(bounds) > 0]
    out = np.empty((len(filled), count), np.uint32)
    values = (sets >> np.uint64(32)).astype(np.uint32)
    for j in range(count):
        # the upper half of a product depends on all bits of the value
        y = values * factors[j] + terms[j]
        out[:, j] = np.minimum.reduceat(y, filled) if len(filled) else 0
    return out


def blocks(texts: list[str | None], most: int = 1 << 20) -> Iterator[slice]:
    """Slices of consecutive texts of about ``most`` characters, so that the
    arrays stay small whatever the lengths."""
    begin = held = 0
    for i, t in enumerate(texts):
        held += len(t or "")
        if held >= most:
            yield slice(begin, i + 1)
            begin, held = i + 1, 0
    if begin < len(texts):
        yield slice(begin, len(texts))
