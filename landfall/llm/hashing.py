"""Hashes of the words of many texts at once, computed on Arrow's own buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000

_random = np.random.default_rng(20)
_BYTE = _random.integers(1, 2**63, 256, dtype="u8") * np.uint64(2) + np.uint64(1)
_FOLDED = _BYTE.copy()
_FOLDED[65:91] = _BYTE[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
# Every ASCII character but letters and digits.
NOT_ALPHANUMERIC = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
_BASE, _STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1342543DE82EF95)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, "u8")
    out[:1] = 1
    return np.multiply.accumulate(out)


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Runs of rows that hold about ``limit`` bytes of text, one row at least."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(sizes):
        last = max(int(np.searchsorted(sizes, (sizes[first - 1] if first else 0) + limit)), first + 1)
        yield slice(first, last)
        first = last
    # Arrow keeps what it frees; a Python process outlives many tasks.
    pa.default_memory_pool().release_unused()


def hashed_words(texts: pa.Array, fold_case: bool = False, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and where each text's words start (one entry more than texts).

    Words are separated by the bytes marked in ``between``, ASCII white space by default; ``fold_case``
    takes A-Z as a-z.  NULL texts have no words.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], "i8")[texts.offset:texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, "u1")[offsets[0]:offsets[-1]] if held is not None else np.empty(0, "u1")
    bounds = offsets - offsets[0]
    if not len(data):
        return np.empty(0, "u8"), np.zeros(len(bounds), "i8")
    inside = ~between[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    starts = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate(([False], inside[:-1]))))
    ends = np.flatnonzero(inside & (edge[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    # A word's hash is the sum of its bytes' codes times powers of a base, counted from its start.
    value = (_FOLDED if fold_case else _BYTE)[data] * powers(_BASE, len(data))
    total = np.concatenate((np.zeros(1, "u8"), np.cumsum(value, dtype="u8")))
    back = powers(np.uint64(pow(int(_BASE), -1, 2**64)), len(data))
    words = mixed((total[ends] - total[starts]) * back[starts])
    return words, np.searchsorted(starts, bounds)


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words; runs that cross two texts are among them."""
    if len(words) < size:
        return np.empty(0, "u8")
    total = np.zeros(len(words) - size + 1, "u8")
    for k in range(size):
        total = total * _STEP + words[k:len(words) - size + 1 + k]
    return mixed(total)
