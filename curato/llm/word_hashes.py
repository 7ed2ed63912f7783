"""Words of a text as offsets into one byte string, and hashes of any run of them.

Words are split at ASCII white space and joined again by single spaces, so a run
of words is a slice of that string.  A polynomial prefix hash gives the 64-bit
hash of any such slice in constant time, for whole arrays of slices at once.
"""

from __future__ import annotations

import numpy as np

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
_powers = np.ones((2, 1), dtype=np.uint64)


def _powers_up_to(n: int) -> np.ndarray:
    """Powers of the multiplier (row 0) and of its inverse (row 1), grown on demand."""
    global _powers
    if _powers.shape[1] < n:
        grown = np.empty((2, max(n, 2 * _powers.shape[1])), dtype=np.uint64)
        for row, base in enumerate((_MULTIPLIER, _INVERSE)):
            grown[row] = np.uint64(base)
            grown[row, 0] = 1
            np.multiply.accumulate(grown[row], out=grown[row])
        _powers = grown
    return _powers


class WordRuns:
    """The words of one text with constant-time hashes of word runs."""

    def __init__(self, words: list[bytes]):
        self.words = words
        self.joined = b" ".join(words)
        data = np.frombuffer(self.joined, dtype=np.uint8)
        gaps = np.flatnonzero(data == 32)
        self.starts = np.concatenate(([0], gaps + 1)) if words else np.empty(0, dtype=np.int64)
        self.ends = np.concatenate((gaps, [len(data)])) if words else np.empty(0, dtype=np.int64)
        self._prefix = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _powers_up_to(len(data) + 1)[0, :len(data)], out=self._prefix[1:])

    def __len__(self) -> int:
        return len(self.words)

    def hashes(self, length: int) -> np.ndarray:
        """Hash of every run of ``length`` consecutive words, by its first word."""
        n = len(self.words) - length + 1
        if n <= 0:
            return np.empty(0, dtype=np.uint64)
        return self.slice_hashes(self.starts[:n], self.ends[length - 1:])

    def slice_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each slice of the joined words."""
        return mix((self._prefix[ends] - self._prefix[starts]) * _powers_up_to(len(self.joined) + 1)[1, starts])
