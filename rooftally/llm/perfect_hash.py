"""Minimal perfect hashing of 128-bit keys, using about 3.3 bits per key.

Based on Limasset et al., "Fast and scalable minimal perfect hashing for massive key sets" (2017).
Each level is a bit array in which collision-free keys set their bit; colliding keys move on to the
next level. A key's slot is the rank of its bit, i.e. the number of set bits preceding it.
"""

from __future__ import annotations

import numpy as np

from rooftally.llm.arrays import sizes_to_bounds, mix64

BITS_PER_KEY_AND_LEVEL = 2


class PerfectHash:
    """Maps n distinct keys, given as rows of two unsigned 64-bit integers, onto 0 to n - 1."""

    def __init__(self, level_bits: np.ndarray, words: np.ndarray):
        self.level_bits, self.words = level_bits, words
        self._set_before = sizes_to_bounds(np.bitwise_count(words))

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            num_bits = 64 * (len(keys) * BITS_PER_KEY_AND_LEVEL // 64 + 1)
            positions = _position(keys, len(levels), num_bits)
            levels.append(np.bincount(positions, minlength=num_bits) == 1)
            keys = keys[~levels[-1][positions]]
        bits = np.packbits(
            np.concatenate([np.zeros(0, bool), *levels]), bitorder="little"
        )
        return cls(
            np.array([len(level) for level in levels], np.int64), bits.view("<u8")
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. Keys outside the build set get an arbitrary slot or -1."""
        slots = np.full(len(keys), -1)
        unresolved = np.arange(len(keys))
        for level, (start, num_bits) in enumerate(
            zip(sizes_to_bounds(self.level_bits), self.level_bits)
        ):
            word_index, bit_index = np.divmod(
                start + _position(keys[unresolved], level, num_bits), 64
            )
            prefix_bits = self.words[word_index] << (63 - bit_index).astype(np.uint64)
            is_set = prefix_bits >= 2**63
            rank = self._set_before[word_index] + np.bitwise_count(prefix_bits) - 1
            slots[unresolved[is_set]] = rank[is_set]
            unresolved = unresolved[~is_set]
        return slots


def _position(keys: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    hashes = mix64(keys[:, 0] ^ mix64(keys[:, 1] + np.uint64(level)))
    return (hashes % np.uint64(num_bits)).astype(np.int64)
