"""Linear-time byte-level BPE encoding, and decoding.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible, meaning that the
pair's bytes alone would encode to those two tokens. The encoder therefore never runs merges over a full text. An
Aho-Corasick automaton finds the longest token ending at each byte, and a backtracking search tries shorter ones until
all adjacent pairs are compatible. Each suffix of a piece has only one such sequence, so the search visits each
position at most once.
"""

import base64
import re
from collections.abc import Mapping
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from lotwise.functions.columns import column
from lotwise.llm.batches import (
    to_binary_array,
    flatten_bytes,
    sizes_to_offsets,
    map_text_batches,
)
from lotwise.llm.chunk_cache import (
    SPLIT_PATTERN,
    ChunkCache,
    decode_texts,
    flatten_id_lists,
)
from lotwise.sources import files
from lotwise.workers import WorkerSingleton

_SLICE_BYTES = 3 * 1024 * 1024
_PAIR_CACHE_SIZE = 200_000
_NO_MERGE = float("inf")

# Letters and digits added after Unicode 16. Pre-tokenization for rank files treats them as symbols.
_POST_UNICODE_16_CODE_POINTS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_POST_UNICODE_16_RE = re.compile(
    "["
    + re.sub(
        r"\s*(\w+)\s*",
        lambda match: chr(int(match[1], 16)),
        _POST_UNICODE_16_CODE_POINTS,
    )
    + "]"
)
_PRETOKENIZE_RE = regex.compile(SPLIT_PATTERN)


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Read a rank file with one Base64-encoded token and its id per line. Lower ids are merged first."""
    entries = (
        line.split()
        for line in files.read_bytes(spark, path).splitlines()
        if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def encode_texts(
    documents: DataFrame,
    ranks: Mapping[bytes, int],
    text_column: str = "text",
    decode: bool = False,
) -> DataFrame:
    """Add `token_ids` and, if `decode` is set, the round-tripped bytes as `decoded`. Requires no shuffle.

    Null and empty texts produce no tokens. Special token strings are treated as ordinary text. Each row is encoded
    independently, regardless of length or duplicates. Existing columns with the same names are replaced, and all
    others are preserved.
    """
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes."
        )
    codec = WorkerSingleton(
        documents.sparkSession,
        lambda: (ChunkCache(Encoder(ranks).encode_all), Decoder(ranks)),
    )

    def encode_batch(texts: pa.Array) -> list:
        encoder, decoder = codec.get()
        ids, offsets = encoder.encode(texts)
        token_ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)
        return [token_ids, decoder.decode(token_ids)] if decode else [token_ids]

    schema = (
        "token_ids array<int>, decoded binary" if decode else "token_ids array<int>"
    )
    return map_text_batches(documents, text_column, schema, encode_batch, _SLICE_BYTES)


def decode_ids(
    df: DataFrame, ranks: Mapping[bytes, int], ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a binary `decoded` column, replacing any existing column with that name.

    A null or empty list decodes to empty bytes. A null or unknown id decodes to the replacement character U+FFFD.
    """
    decoder = WorkerSingleton(df.sparkSession, lambda: Decoder(ranks))

    def decode_batch(token_ids: pa.Array) -> pa.Array:
        return decoder.get().decode(token_ids)

    return df.withColumn(
        "decoded", arrow_udf(decode_batch, "binary")(column(ids_column))
    )


def pretokenize(text: str) -> list[str]:
    """Split text into pieces that are encoded independently, using Unicode 16 character classes."""
    if text.isascii() or not _POST_UNICODE_16_RE.search(text):
        return _PRETOKENIZE_RE.findall(text)
    return [
        text[match.start() : match.end()]
        for match in _PRETOKENIZE_RE.finditer(_POST_UNICODE_16_RE.sub("#", text))
    ]


class Encoder:
    """Backtracking encoder equivalent to merge-based BPE. Bytes are stored as Latin-1 strings."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
        self._automaton = ahocorasick.Automaton()
        for token in self._ranks:
            self._automaton.add_word(token, token)
        self._automaton.make_automaton()
        self._next_shorter = {token: self._longest_tail(token) for token in self._ranks}

    def encode(self, text: str) -> list[int]:
        """Return the token ids for a text."""
        return [
            rank for piece in pretokenize(text) for rank in self._encode_piece(piece)
        ]

    def encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        return flatten_id_lists(map(self.encode, decode_texts(texts)))

    def _encode_piece(self, piece: str) -> list[int]:
        piece = piece.encode().decode("latin-1")
        if piece in self._ranks:
            return [self._ranks[piece]]
        # The automaton yields matches that end at the same byte from longest to shortest.
        longest_by_end = dict(reversed(list(self._automaton.iter(piece))))
        is_compatible = self._compatible
        next_shorter = self._next_shorter
        stack, end = [""], len(piece) - 1
        while end >= 0:
            token = longest_by_end[end]
            while not is_compatible(token, stack[-1]):
                token = next_shorter[token]
                while not token:
                    popped = stack.pop()
                    end += len(popped)
                    token = next_shorter[popped]
            stack.append(token)
            end -= len(token)
        return [self._ranks[token] for token in stack[:0:-1]]

    def _longest_tail(self, token: str) -> str:
        return next(
            (
                token[start:]
                for start in range(1, len(token))
                if token[start:] in self._ranks
            ),
            "",
        )

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check whether BPE encodes `left + right` as the same two tokens. `right` is empty at the end of a piece."""
        get_rank = self._ranks.get
        parts = list(left + right)
        ranks = [
            get_rank(first + second, _NO_MERGE) for first, second in pairwise(parts)
        ]
        while ranks and (min_rank := min(ranks)) != _NO_MERGE:
            index = ranks.index(min_rank)
            parts[index] += parts.pop(index + 1)
            del ranks[index]
            if index:
                ranks[index - 1] = get_rank(parts[index - 1] + parts[index], _NO_MERGE)
            if index < len(ranks):
                ranks[index] = get_rank(parts[index] + parts[index + 1], _NO_MERGE)
        return parts == ([left, right] if right else [left])


class Decoder:
    """Decodes lists of token ids to bytes."""

    def __init__(self, ranks: Mapping[bytes, int]):
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self._unknown = max(tokens_by_id) + 1
        token_bytes = [
            tokens_by_id.get(rank, "�".encode()) for rank in range(self._unknown + 1)
        ]
        self._tokens = pa.array(token_bytes, pa.large_binary())

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Return the decoded bytes for each list of token ids."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids < 0) | (ids > self._unknown), self._unknown, ids)
        data, offsets = flatten_bytes(self._tokens.take(ids))
        sizes = token_ids.value_lengths().fill_null(0).to_numpy()
        return to_binary_array(data, offsets[sizes_to_offsets(sizes)]).cast(pa.binary())
