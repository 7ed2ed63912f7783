"""Blocked Bloom filters: built by a Spark aggregate, of bounded size, probed in SQL or numpy.

A key is a well-mixed 64-bit hash.  Its low bits choose a block of seven 64-bit
words; six further bits for each word choose one bit in it.  All bits of a key
lie in one block, so a probe touches one row (or one cache line).

The number of blocks follows the number of keys up to ``MAX_BLOCKS`` (56 MB of
words), which bounds what is sent to every executor.  Beyond that the filter lets more false
positives through; callers remove those exactly, so results don't change.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 7
BITS_PER_KEY = 14
MAX_BLOCKS = 1 << 20
_BLOCK_BITS = 20


def block_count(keys: int) -> int:
    """The power of two that gives each of ``keys`` keys about ``BITS_PER_KEY`` bits, bounded."""
    wanted = max(1, keys * BITS_PER_KEY // (64 * WORDS))
    return min(MAX_BLOCKS, 1 << (wanted - 1).bit_length())


def _bit(key: str, word: int) -> str:
    """SQL for the bit of ``key`` in one word of its block."""
    return f"shiftleft(1L, cast(shiftright({key}, {_BLOCK_BITS + 6 * word}) & 63 AS int))"


def block_of(key: Column, blocks: int) -> Column:
    return key.bitwiseAND(F.lit(blocks - 1))


def filter_blocks(keys: DataFrame, key: str, blocks: int) -> DataFrame:
    """The non-empty blocks (``block``, ``w0`` ... ``w6``) of a filter over ``keys``."""
    return keys.groupBy(block_of(F.col(key), blocks).alias("block")).agg(
        *[F.expr(f"bit_or({_bit(key, i)})").alias(f"w{i}") for i in range(WORDS)])


def may_contain(key: str) -> Column:
    """Whether the filter block joined to the row has every bit of ``key``."""
    return F.expr(" AND ".join(f"(w{i} & {_bit(key, i)}) != 0" for i in range(WORDS)))


class BloomFilter:
    """The same filter as an array, for tasks that probe whole numpy arrays of keys."""

    def __init__(self, keys: DataFrame, key: str, count: int):
        self.blocks = block_count(count)
        self.words = np.zeros((self.blocks, WORDS), dtype=np.uint64)
        table = filter_blocks(keys, key, self.blocks).toArrow()
        rows = table["block"].to_numpy()
        for i in range(WORDS):
            self.words[rows, i] = table[f"w{i}"].to_numpy().view(np.uint64)

    def __contains__(self, key: int) -> bool:
        return bool(self.contains(np.array([key], dtype=np.uint64))[0])

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """For each 64-bit key, whether it may be in the filter (never false for one that is)."""
        rows = (keys & np.uint64(self.blocks - 1)).astype(np.int64)
        found = np.ones(len(keys), dtype=bool)
        for i in range(WORDS):
            bit = (keys >> np.uint64(_BLOCK_BITS + 6 * i)) & np.uint64(63)
            found &= (self.words[rows, i] >> bit) & np.uint64(1) == 1
        return found
