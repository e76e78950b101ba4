"""Vectorised hashing of words and byte ranges, shared by the text operators.

A batch of texts is laid end to end in one byte buffer and hashed with numpy,
so no Python object is made per word.  Every hash depends on the bytes alone,
never on the batch, the task or the process.
"""

from __future__ import annotations

import numpy as np

#: Base of the polynomial hash (odd, so it has an inverse modulo 2**64).
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
#: Powers are kept for buffers up to this size.
_KEPT_POWERS = 1 << 19


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit hash over all others."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(32))


#: One random-looking 64-bit value per byte value.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, length: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < length:
        table = np.full(max(length, _KEPT_POWERS), base, dtype=np.uint64)
        table[0] = 1
        table = np.cumprod(table)
        if length <= _KEPT_POWERS:
            _powers[base] = table
    return table[:length]


class RangeHasher:
    """Hashes of any byte ranges of one buffer, each in constant time."""

    def __init__(self, buffer: np.ndarray, values: np.ndarray = BYTE_VALUES):
        self._sums = np.zeros(len(buffer) + 1, dtype=np.uint64)
        np.cumsum(values[buffer] * _power_table(_BASE, len(buffer)), out=self._sums[1:])
        self._inverse = _power_table(_INVERSE, len(buffer) + 1)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start] + (end - start).astype(np.uint64))


def find_words(texts: list[bytes]) -> tuple[RangeHasher, np.ndarray, np.ndarray, np.ndarray]:
    """All words of the texts: a hasher over them, their starts and ends, and where each text's words begin (one more entry: the end).

    Words are runs of bytes other than ASCII white space; A-Z count as a-z.
    """
    buffer = np.frombuffer(b" ".join([b"", *texts, b""]).lower(), dtype=np.uint8)
    space = _IS_SPACE[buffer]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    limits = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return RangeHasher(buffer), edges[::2], edges[1::2], np.searchsorted(edges[::2], limits)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, and where each text's words begin (one more entry: the end)."""
    hashed, starts, ends, begins = find_words(texts)
    return hashed(starts, ends), begins
