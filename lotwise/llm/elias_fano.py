"""Elias-Fano coding of a non-decreasing sequence, with direct access to any element.

n values up to u take under 2 + log2(u / n) bits each. A value's low bits are stored as they are. Its high bits are
stored in unary: element i sets bit i + high. Reading element i thus means selecting the i-th set bit, for which a
directory holds the number of set bits before each block of 512.
"""

from dataclasses import dataclass

import numpy as np

from lotwise.llm.batches import sizes_to_offsets
from lotwise.llm.bits import pack_bits

_BLOCK_WORDS = 8
_HEADER_WORDS = 3


@dataclass(frozen=True)
class EliasFano:
    """An encoded sequence of `count` values."""

    count: int
    low_width: int
    lows: np.ndarray
    highs: np.ndarray
    directory: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Code one or more non-negative values in non-decreasing order."""
        values = np.asarray(values, np.int64)
        if not len(values) or values[0] < 0 or (np.diff(values) < 0).any():
            raise ValueError(
                "Elias-Fano coding needs non-negative values in non-decreasing order."
            )
        low_width = max(0, (int(values[-1]) // len(values)).bit_length() - 1)
        lows = pack_bits(
            ((values[:, None] >> np.arange(low_width)) & 1).astype(bool).ravel()
        )
        set_bit_positions = (values >> low_width) + np.arange(len(values))
        highs = pack_bits(np.bincount(set_bit_positions).astype(bool))
        directory = sizes_to_offsets(np.bitwise_count(highs))[:-1:_BLOCK_WORDS]
        return cls(len(values), low_width, lows, highs, directory)

    def to_bytes(self) -> bytes:
        """Serialize as little-endian 64-bit words: count, low width, high word count, lows, highs and directory."""
        parts = [
            np.array([self.count, self.low_width, len(self.highs)]),
            self.lows,
            self.highs,
            self.directory,
        ]
        return b"".join(part.astype("<u8").tobytes() for part in parts)

    @classmethod
    def from_bytes(cls, data: bytes) -> "EliasFano":
        """Deserialize the output of `to_bytes` without decoding the values."""
        words = np.frombuffer(data, "<u8")
        count, low_width, high_words = words[:_HEADER_WORDS].tolist()
        lows, highs, directory = np.split(
            words[_HEADER_WORDS:], np.cumsum([-(-count * low_width // 64), high_words])
        )
        return cls(count, low_width, lows, highs, directory.astype(np.int64))

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices."""
        bit_offsets = indices[:, None] * self.low_width + np.arange(self.low_width)
        is_set = (self.lows.view(np.uint8)[bit_offsets >> 3] >> (bit_offsets & 7)) & 1
        return (self._select(indices) - indices) << self.low_width | (
            is_set << np.arange(self.low_width)
        ).sum(axis=1)

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the set bits with the given ranks by locating the block, word and bit in turn."""
        blocks = np.searchsorted(self.directory, ranks, side="right") - 1
        word_indices = blocks * _BLOCK_WORDS
        remaining = ranks - self.directory[blocks]
        for _ in range(_BLOCK_WORDS - 1):
            popcounts = np.bitwise_count(self.highs[word_indices])
            should_advance = remaining >= popcounts
            word_indices = word_indices + should_advance
            remaining = remaining - popcounts * should_advance
        bits = np.unpackbits(
            self.highs[word_indices].view(np.uint8), bitorder="little"
        ).reshape(-1, 64)
        return 64 * word_indices + (
            bits.cumsum(axis=1, dtype=np.uint8) <= remaining[:, None]
        ).sum(axis=1)
