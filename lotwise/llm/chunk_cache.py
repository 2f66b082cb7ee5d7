"""Cache token ids so that each distinct word in a corpus is tokenized once instead of at every occurrence.

Byte-level BPE first splits text with `SPLIT_PATTERN`. That pattern always starts a new piece at whitespace that
follows a visible character or precedes a letter, and at punctuation that follows a letter. The chunks between these
boundaries can therefore be encoded independently and their token ids cached.
"""

import string
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lotwise.llm.batches import to_binary_array, flatten_bytes, sizes_to_offsets

# BPE pre-tokenization: contractions, then letters, digits or symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Takes texts as bytes. Returns their concatenated int32 token ids and the per-text offsets.
EncodeFn = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

CACHE_BYTES = 48 * 1024 * 1024

# Character classes for known ASCII bytes. All other bytes have class 0.
_SPACE, _SIGN, _DIGIT, _LETTER = range(1, 5)
_CHARS_BY_CLASS = {
    _SPACE: " \n",
    _SIGN: string.punctuation,
    _DIGIT: string.digits,
    _LETTER: string.ascii_letters,
}
_BYTE_CLASSES = bytes(
    sum(
        char_class
        for char_class, chars in _CHARS_BY_CLASS.items()
        if chr(byte) in chars
    )
    for byte in range(256)
)


class ChunkCache:
    """Encodes texts chunk by chunk, calling `encode_chunks` for cache misses.

    Every call scans the whole cache, so pass texts in batches of a few megabytes.
    """

    def __init__(self, encode_chunks: EncodeFn):
        self._encode_chunks = encode_chunks
        self._chunks = self._packed_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        data, text_offsets = flatten_bytes(texts)
        chunk_offsets = _chunk_offsets(data, text_offsets)
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
        cache_indices = self._remember(chunks.dictionary)
        ids, byte_offsets = flatten_bytes(
            self._packed_ids.take(cache_indices).take(chunks.indices)
        )
        return (
            ids.view(np.int32),
            byte_offsets[np.searchsorted(chunk_offsets, text_offsets)] // 4,
        )

    def _remember(self, distinct: pa.Array) -> np.ndarray:
        """Encode and cache any uncached chunks, and return the cache index of each chunk in `distinct`."""
        while self._chunks.nbytes + self._packed_ids.nbytes > CACHE_BYTES:
            # Evict the newer half: frequent chunks are seen early, so later entries tend to be rare.
            self._chunks, self._packed_ids = (
                array[: len(array) // 2] for array in (self._chunks, self._packed_ids)
            )
        cache_indices = np.full(len(distinct), -1)
        matches = pc.index_in(self._chunks, distinct)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._chunks) + np.arange(len(misses))
        ids, offsets = self._encode_chunks(distinct.take(misses))
        self._chunks = pa.concat_arrays([self._chunks, distinct.take(misses)])
        self._packed_ids = pa.concat_arrays(
            [self._packed_ids, to_binary_array(ids.view(np.uint8), 4 * offsets)]
        )
        return cache_indices


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode UTF-8 bytes to strings, replacing invalid sequences."""
    return [
        text.decode(errors="replace") for text in texts.to_numpy(zero_copy_only=False)
    ]


def flatten_id_lists(
    id_lists: Iterable[Sequence[int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten per-text token ids into the (ids, offsets) pair that an `EncodeFn` returns."""
    ids, sizes = [], []
    for id_list in id_lists:
        ids += id_list
        sizes.append(len(id_list))
    return np.array(ids, np.int32), sizes_to_offsets(sizes)


def _chunk_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    prev = byte_classes[:-2]
    curr = byte_classes[1:-1]
    next_ = byte_classes[2:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (curr == _SPACE) & ((prev > _SPACE) | (next_ == _LETTER)) | (
        curr == _SIGN
    ) & (prev == _LETTER)
    # The lookahead at a text's last byte reads into the next text, so it cannot determine a boundary.
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
