"""Vectorized word counting and lookup in a fixed vocabulary.

Nearly all words are short enough to be packed into one or two integers, which compare much faster than byte strings.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lotwise.llm.batches import (
    to_binary_array,
    flatten_bytes,
    sizes_to_offsets,
    positions_in_runs,
)
from lotwise.llm.bits import mix64

_POSITION_WEIGHTS = mix64(np.arange(1, 257, dtype=np.uint64))
_PREFIX_MASKS = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)
# The last byte of a packed word stores its length.
_SIZE_SHIFT = np.uint64(56)
_SINGLE_BYTES, _PAIR_BYTES = 7, 15


class WordIndex:
    """A linear-probing hash table from distinct words (as bytes) to 1-based ids. Earlier words need fewer probes."""

    def __init__(self, words: pa.Array):
        self._words = words.cast(pa.large_binary())
        self._table = np.zeros(2 << len(words).bit_length(), np.int32)
        heads, tails = _encode_keys(words)
        self._heads = np.pad(heads, (1, 0))
        self._tails = np.pad(tails, (1, 0))
        pending = np.arange(1, len(words) + 1)
        slots = self._first_slots(heads, tails)
        while len(pending):
            unique_slots, first_indices = np.unique(slots, return_index=True)
            is_free = self._table[unique_slots] == 0
            self._table[unique_slots[is_free]] = pending[first_indices[is_free]]
            collided = self._table[slots] != pending
            pending = pending[collided]
            slots = (slots[collided] + 1) % len(self._table)

    def numbers(self, words: pa.Array) -> np.ndarray:
        """Return each word's id, or 0 if it is not in the index. Hash matches are verified against the full word."""
        heads, tails = _encode_keys(words)
        slots = self._first_slots(heads, tails)
        word_ids = self._table.take(slots)
        pending = np.flatnonzero(self._are_other_words(word_ids, heads, tails))
        while len(pending):
            slots[pending] += 1
            word_ids[pending] = probed_ids = self._table.take(
                slots[pending], mode="wrap"
            )
            pending = pending[
                self._are_other_words(probed_ids, heads[pending], tails[pending])
            ]
        hashed = np.flatnonzero((tails >> _SIZE_SHIFT > _PAIR_BYTES) & (word_ids > 0))
        word_ids[hashed] *= np.asarray(
            pc.equal(self._words.take(word_ids[hashed] - 1), words.take(hashed))
        )
        return word_ids

    def _first_slots(self, heads: np.ndarray, tails: np.ndarray) -> np.ndarray:
        return mix64(heads + tails * _POSITION_WEIGHTS[0]).view(np.intp) & (
            len(self._table) - 1
        )

    def _are_other_words(
        self, word_ids: np.ndarray, heads: np.ndarray, tails: np.ndarray
    ) -> np.ndarray:
        return (word_ids > 0) & (
            (self._heads.take(word_ids) != heads)
            | (self._tails.take(word_ids) != tails)
        )


def count_words(words: pa.Array) -> pa.Table:
    """Return each distinct word as `token`, with its `count`."""
    data, offsets = flatten_bytes(words)
    sizes = np.diff(offsets)
    is_short = sizes <= _SINGLE_BYTES
    packed = (
        _pack_prefix(data, offsets[:-1], sizes) | sizes.view(np.uint64) << _SIZE_SHIFT
    )
    distinct, short_counts = np.unique(packed[is_short], return_counts=True)
    word_bytes = distinct.astype("<u8").view(np.uint8).reshape(-1, 8)
    short_words = to_binary_array(
        word_bytes[np.arange(8) < word_bytes[:, -1:]],
        sizes_to_offsets(word_bytes[:, -1]),
    )
    parts = [
        (short_words, short_counts),
        pc.value_counts(words.filter(~is_short)).flatten(),
    ]
    return pa.concat_tables(
        pa.table({"token": tokens.cast(pa.binary()), "count": counts})
        for tokens, counts in parts
    )


def _encode_keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pack each word into two integers. If the word is too long to fit, the second is a hash."""
    data, offsets = flatten_bytes(words)
    starts, sizes = offsets[:-1], np.diff(offsets)
    tails = np.minimum(sizes, _PAIR_BYTES + 1).view(np.uint64) << _SIZE_SHIFT
    long_indices = np.flatnonzero(sizes > 8)
    inlined = long_indices[sizes[long_indices] <= _PAIR_BYTES]
    hashed = long_indices[sizes[long_indices] > _PAIR_BYTES]
    tails[inlined] |= _pack_prefix(data, starts[inlined] + 8, sizes[inlined] - 8)
    tails[hashed] |= _hash_words(words.take(hashed)) >> np.uint64(8)
    return _pack_prefix(data, starts, sizes), tails


def _pack_prefix(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Pack up to eight bytes from each start offset into one integer."""
    sliding_windows = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=1)
    return sliding_windows[starts] & _PREFIX_MASKS.take(sizes, mode="clip")


def _hash_words(words: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(words)
    terms = _POSITION_WEIGHTS.take(positions_in_runs(np.diff(offsets)), mode="clip") * (
        data + np.uint16(1)
    )
    return np.diff(np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])[offsets])
