"""Vectorised word and shingle hashes for batches of texts.

A word's hash is a polynomial in its UTF-8 bytes modulo 2**64, finished by a
bit mixer.  Prefix sums over a block of bytes give the hashes of all its words
at once, so the cost is a few array operations per byte, not a call per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 28, 29, 30, 31, 32]] = True  # ASCII white space
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambler of 64-bit numbers (the splitmix64 finisher)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def uniform(x: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1) from 64-bit hashes."""
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) / 2**53


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES)
        inverse = pow(_BASE, -1, 2**64)
        steps = np.ones((2, size), np.uint64)
        steps[0, 1:], steps[1, 1:] = _BASE, inverse
        _powers = tuple(np.cumprod(steps, axis=1, dtype=np.uint64))
    return _powers


def word_hashes(texts: list[str] | list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (runs without ASCII white space) of the texts in
    order, and the offsets at which each text's words begin and end."""
    encoded = [t if isinstance(t, bytes) else t.encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b"\n".join([*encoded, b""]), np.uint8)
    text_starts = np.concatenate([[0], np.cumsum([len(e) + 1 for e in encoded])]).astype(np.int64)
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    gap = np.concatenate([[True], _SPACE[data]])  # the joiners end every text's last word
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    starts, ends = edges[::2], edges[1::2]
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + BLOCK_BYTES, "right")))
        low, high = starts[first], ends[last - 1]
        power, inverse = _base_powers(high - low)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data[low:high]] * power[: high - low], out=sums[1:])
        s, e = starts[first:last] - low, ends[first:last] - low
        hashes[first:last] = mix((sums[e] - sums[s]) * inverse[s])
        first = last
    return hashes, np.searchsorted(starts, text_starts)


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within a text, and each text's
    offsets.  A text with fewer words has one shingle of all its words; a text
    without words has none."""
    n = np.diff(offsets)
    counts = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    out = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
    position = np.arange(out[-1]) - np.repeat(out[:-1], counts) + np.repeat(offsets[:-1], counts)
    end = np.repeat(offsets[1:], counts)
    total = np.zeros(out[-1], np.uint64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    for j in range(size):
        factor = np.uint64((_BASE * (2 * j + 1)) % 2**64)
        total += np.where(position + j < end, padded[position + j] * factor, np.uint64(j))
    return mix(total), out


def text_blocks(texts: list[str], chars: int = BLOCK_BYTES) -> Iterator[slice]:
    """Slices of consecutive texts with about ``chars`` characters each, so that
    working memory does not grow with the batch; one long text is a block."""
    start = held = 0
    for i, text in enumerate(texts):
        if i > start and held + len(text) > chars:
            yield slice(start, i)
            start, held = i, 0
        held += len(text)
    if start < len(texts):
        yield slice(start, len(texts))
