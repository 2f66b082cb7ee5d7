"""Batch text encoding with the `tokenizers` library, avoiding its per-word overhead."""

import json
import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from lotwise.llm.batches import to_binary_array, flatten_bytes
from lotwise.llm.chunk_cache import ChunkCache, EncodeFn, decode_texts, flatten_id_lists

# Matches chunks guaranteed to be a single pre-token: an optional space, then UTF-8 encoded Latin-1 letters.
_PLAIN_WORD_PATTERN = r"\A ?(?:[A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])+\z"
# The NUL byte and its representation in byte-level vocabularies.
_SEPARATOR, _SEPARATOR_TOKEN = "\0", "Ā"
_WORDS_PER_CALL = 32
_TEXT_BATCH_SIZE = 500


def load_encoder(definition: str) -> EncodeFn:
    """Return an encoder that matches `Tokenizer.encode(text, add_special_tokens=False)`, without truncation."""
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode_full = partial(_encode_texts, tokenizer)
    if not _is_plain_byte_level(json.loads(definition)):
        return encode_full
    unsplit = Tokenizer(tokenizer.model)
    unsplit.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=False
    )
    encode_chunked = ChunkCache(
        partial(
            _encode_by_pattern,
            _PLAIN_WORD_PATTERN,
            partial(_encode_words, unsplit),
            encode_full,
        )
    ).encode
    # Chunking could split a special token, so texts that contain one are encoded whole.
    special_tokens = [
        token.content.encode()
        for token in tokenizer.get_added_tokens_decoder().values()
    ]
    special_pattern = "|".join(
        "".join(f"\\x{byte:02X}" for byte in token) for token in special_tokens
    )
    return (
        partial(_encode_by_pattern, special_pattern, encode_full, encode_chunked)
        if special_tokens
        else encode_chunked
    )


def _is_plain_byte_level(definition: dict) -> bool:
    """Return whether the tokenizer uses only byte-level regex splitting and BPE, and never merges the separator."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
    ):
        return False
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        definition["normalizer"]
        or "merges" not in model
        or any(map(model.get, unsupported_options))
    ):
        return False
    return [token for token in model["vocab"] if _SEPARATOR_TOKEN in token] == [
        _SEPARATOR_TOKEN
    ]


def _iter_token_ids(tokenizer: Tokenizer, texts: list[str]) -> Iterator[list[int]]:
    for start in range(0, len(texts), _TEXT_BATCH_SIZE):
        for encoding in tokenizer.encode_batch_fast(
            texts[start : start + _TEXT_BATCH_SIZE], add_special_tokens=False
        ):
            yield encoding.ids


def _encode_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    return flatten_id_lists(_iter_token_ids(tokenizer, decode_texts(texts)))


def _encode_words(unsplit: Tokenizer, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode pre-tokens in batches, terminating each with a separator byte that no BPE merge can cross."""
    words = decode_texts(words)
    batches = (
        words[start : start + _WORDS_PER_CALL]
        for start in range(0, len(words), _WORDS_PER_CALL)
    )
    ids, _ = flatten_id_lists(
        _iter_token_ids(unsplit, [_SEPARATOR.join([*batch, ""]) for batch in batches])
    )
    ends = np.flatnonzero(ids == unsplit.token_to_id(_SEPARATOR_TOKEN))
    return np.delete(ids, ends), np.concatenate([[0], ends - np.arange(len(ends))])


def _encode_by_pattern(
    pattern: str, matching: EncodeFn, others: EncodeFn, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts that contain the byte `pattern` with `matching` and the rest with `others`, preserving order."""
    matches = pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
    if not matches.any():
        return others(texts)
    parts = (others(texts.filter(~matches)), matching(texts.filter(matches)))
    packed = pa.concat_arrays(
        [to_binary_array(ids.view(np.uint8), 4 * offsets) for ids, offsets in parts]
    )
    ids, byte_offsets = flatten_bytes(
        packed.take(np.argsort(np.argsort(matches, kind="stable"), kind="stable"))
    )
    return ids.view(np.int32), byte_offsets // 4
