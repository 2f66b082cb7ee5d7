"""Bit operations on arrays of 64-bit words."""

import numpy as np

# The multipliers of the SplitMix64 finaliser.
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(words: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a uint64 bijection in which every output bit depends on every input bit."""
    words = (words ^ (words >> np.uint64(30))) * _FIRST_MULTIPLIER
    words = (words ^ (words >> np.uint64(27))) * _SECOND_MULTIPLIER
    return words ^ (words >> np.uint64(31))


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack bits into uint64 words, least significant bit first, zero-padding the last word."""
    return np.packbits(np.pad(bits, (0, -len(bits) % 64)), bitorder="little").view(
        "<u8"
    )
