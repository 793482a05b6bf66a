"""Vectorised 64-bit hashes of words, word shingles and substrings of a byte buffer."""

from __future__ import annotations

import numpy as np

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all output bits."""
    values = values ^ (values >> _U(32))
    values = values * _U(0xD6E8FEB86659FD93)
    values ^= values >> _U(32)
    values *= _U(0xD6E8FEB86659FD93)
    values ^= values >> _U(32)
    return values


def _byte_codes(lower: bool) -> np.ndarray:
    byte = np.arange(256, dtype=np.uint64)
    if lower:
        byte[65:91] += _U(32)
    return mix((byte + _U(1)) * _U(0xA24BAED4963EE407))


BYTE_CODES = _byte_codes(lower=False)
LOWER_CODES = _byte_codes(lower=True)


class Powers:
    """Powers of the hash base and of its inverse modulo 2^64, grown when a longer buffer comes."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
                steps = np.full(n, _U(base))
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.up[:n], cls.down[:n]


class Substrings:
    """Hashes of any substrings of ``data``: equal substrings have equal hashes wherever they stand."""

    def __init__(self, data: np.ndarray, codes: np.ndarray = BYTE_CODES):
        up, self.down = Powers.upto(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * up[:-1], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def every(self, width: int) -> np.ndarray:
        """The hash of each substring of ``width`` bytes, by its start."""
        return mix((self.sums[width:] - self.sums[:-width]) * self.down[:len(self.sums) - width])


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of some texts, A-Z lower-cased, and where each text's words start and the last end.

    Words are runs of bytes other than a space and 9 to 13. ``offsets`` bound the texts in ``data``.
    """
    base, data = int(offsets[0]), data[offsets[0]:offsets[-1]]
    inside = (data != 32) & ((data < 9) | (data > 13))
    edges = np.zeros(len(data) + 1, bool)
    edges[offsets[1:-1] - base] = True  # a word ends with its text
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | edges[:-1]))
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    ends = np.flatnonzero(inside & (~after | edges[1:])) + 1
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return Substrings(data, LOWER_CODES).of(starts, ends), np.searchsorted(starts, offsets - base)


def shingle_sets(words: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    """Each text's sorted distinct shingles of ``size`` words; a shorter text is one shingle, one without words none."""
    rolled = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for j in range(size):
        rolled = rolled * _U(0xD1342543DE82EF95) + words[j:len(words) - size + 1 + j]
    rolled = mix(rolled)
    sets = []
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        if end - start >= size:
            sets.append(np.unique(rolled[start:end - size + 1]))
        elif end > start:
            short = _U(end - start)
            for word in words[start:end]:
                short = mix(np.array([short]) * _U(0xD1342543DE82EF95) + word)[0]
            sets.append(np.array([short], np.uint64))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
