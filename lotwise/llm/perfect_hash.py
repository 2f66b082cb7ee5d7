"""A minimal perfect hash function (MPHF) for 128-bit keys, built as a cascade of bit arrays (Limasset et al., 2017).

Each level hashes the remaining keys into twice as many cells. A key with no collision sets its cell's bit, and
colliding keys move to the next level. A key's slot is the rank of its bit: the number of set bits before it.
"""

from dataclasses import dataclass

import numpy as np

from lotwise.llm.batches import sizes_to_offsets
from lotwise.llm.bits import mix64, pack_bits

_CELLS_PER_KEY = 2


@dataclass(frozen=True)
class PerfectHash:
    """Maps n distinct keys, each a row of two 64-bit words, to slots 0 to n - 1 using just over three bits per key."""

    level_cells: np.ndarray
    words: np.ndarray
    bits_before: np.ndarray

    @classmethod
    def of(cls, level_cells: np.ndarray, words: np.ndarray) -> "PerfectHash":
        """Reconstruct a hash from its level sizes and packed bit arrays."""
        return cls(level_cells, words, sizes_to_offsets(np.bitwise_count(words)))

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build a perfect hash over `keys`, which must be distinct. Key order does not matter."""
        levels = []
        while len(keys):
            size = -(-_CELLS_PER_KEY * len(keys) // 64) * 64
            cells = _hash_to_cells(keys, len(levels), size)
            has_single_key = np.bincount(cells, minlength=size) == 1
            levels.append(has_single_key)
            keys = keys[~has_single_key[cells]]
        level_cells = np.array([len(level) for level in levels], np.int64)
        return cls.of(
            level_cells, pack_bits(np.concatenate([np.zeros(0, bool), *levels]))
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. A key outside the original key set maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1, np.int64)
        pending, level_offset = np.arange(len(keys)), 0
        for level, size in enumerate(self.level_cells.tolist()):
            cells = level_offset + _hash_to_cells(keys[pending], level, size)
            words = self.words[cells >> 6]
            bit_masks = np.uint64(1) << (cells & 63).astype(np.uint64)
            is_set = (words & bit_masks) != 0
            ranks = self.bits_before[cells >> 6] + np.bitwise_count(
                words & (bit_masks - np.uint64(1))
            )
            slots[pending[is_set]] = ranks[is_set]
            pending = pending[~is_set]
            level_offset = level_offset + size
        return slots


def _hash_to_cells(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (
        mix64(mix64(keys[:, 0] + np.uint64(level)) ^ keys[:, 1]) % np.uint64(size)
    ).astype(np.int64)
