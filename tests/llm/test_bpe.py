"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import base64
import itertools
import random
import time

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from lotwise.llm import bpe, chunk_cache
from lotwise.llm.queries import RANK_FILE
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_colliding_columns_preserved,
    generate_text,
    create_df,
    tokenizer_file,
    with_colliding_columns,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
EDGE_CASE_TEXTS = st.lists(
    st.sampled_from([*" \n\t\r 　\x1c\x85'.,-_1٣aAsé東😀", "  ", "'ll", "the", "tion"])
).map("".join)


@pytest.fixture(scope="module")
def ranks():
    lines = map(bytes.split, tokenizer_file(RANK_FILE).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@pytest.fixture(scope="module")
def encoder(ranks):
    return bpe.Encoder(ranks)


@pytest.fixture(scope="module")
def expected(ranks):
    return make_reference_encoder(ranks)


def make_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=chunk_cache.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    return encoding.encode_ordinary


def encode_with_cache(cache, texts):
    token_ids, offsets = cache.encode(
        pa.array([text.encode() for text in texts], pa.binary())
    )
    return [
        token_ids[start:stop].tolist() for start, stop in itertools.pairwise(offsets)
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        EDGE_CASE_TEXTS | st.text(st.characters(exclude_categories=["Cs"])), max_size=4
    )
)
def test_token_ids_match_tiktoken(encoder, expected, texts):
    assert encode_with_cache(chunk_cache.ChunkCache(encoder.encode_all), texts) == [
        expected(text) for text in texts
    ]


@pytest.mark.parametrize(("kind", "example"), [(r"\p{L}", "a"), (r"\p{N}", "1")])
def test_unicode_letter_and_digit_classes_match_tiktoken(kind, example):
    characters = "".join(
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    )
    category_encoding = tiktoken.Encoding(
        "test", pat_str=kind, mergeable_ranks=BYTE_RANKS, special_tokens={}
    )
    matching_chars = {
        char for char in characters if len(bpe.pretokenize(example + char)) == 1
    }
    assert matching_chars == set(
        bytes(category_encoding.encode_ordinary(characters)).decode()
    )


def test_recent_unicode_letters_are_split_as_symbols(encoder, expected):
    text = "the \U000323b0's and\u088f'll 1\U00011de0's"
    assert encoder.encode(text) == expected(text)


@pytest.mark.parametrize("seed", range(20))
def test_merges_match_tiktoken_with_random_ranks_and_unreachable_tokens(seed):
    rng = random.Random(seed)
    tokens = rng.sample(
        [
            bytes(token)
            for size in range(2, 6)
            for token in itertools.product(b"ab", repeat=size)
        ],
        25,
    )
    ranks = BYTE_RANKS | {token: 256 + index for index, token in enumerate(tokens)}
    bpe_encoder = bpe.Encoder(ranks)
    reference_encode = make_reference_encoder(ranks)
    for text in ("".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(100)):
        assert bpe_encoder.encode(text) == reference_encode(text)


def test_long_piece_encodes_in_linear_time(encoder, expected):
    def time_encoding(text):
        start = time.process_time()
        encoder.encode(text)
        return time.process_time() - start

    piece = generate_text(1, 3000).replace(" ", "") + "a" * 3001
    assert encoder.encode(piece) == expected(piece)
    assert time_encoding(piece * 16) < 64 * time_encoding(piece)


def test_encoding_is_independent_of_adjacent_texts():
    ranks = BYTE_RANKS | {b"\n\n": 256, b"  ": 257, b" \n": 258, b" a": 259, b"..": 260}
    short_texts = [
        "".join(chars)
        for size in range(4)
        for chars in itertools.product("a. \n", repeat=size)
    ]
    texts = [text for pair in itertools.product(short_texts, repeat=2) for text in pair]
    cache = chunk_cache.ChunkCache(bpe.Encoder(ranks).encode_all)
    assert encode_with_cache(cache, texts) == [
        *map(make_reference_encoder(ranks), texts)
    ]


def test_cache_eviction_does_not_change_token_ids(encoder, expected, monkeypatch):
    monkeypatch.setattr(chunk_cache, "CACHE_BYTES", 2000)
    cache = chunk_cache.ChunkCache(encoder.encode_all)
    for text in (generate_text(seed, 300) for seed in range(5)):
        assert encode_with_cache(cache, [text]) == [expected(text)]


def test_edge_case_documents_round_trip(spark, ranks, expected):
    assert bpe.read_ranks(spark, str(tokenizer_file(RANK_FILE))) == ranks
    documents = with_colliding_columns(
        create_df(spark, EDGE_CASE_DOCUMENTS)
    ).selectExpr("*", "'stale' AS token_ids")
    rows = bpe.decode_ids(bpe.encode_texts(documents, ranks), ranks).collect()
    assert [(row.doc_id, row.text) for row in rows] == EDGE_CASE_DOCUMENTS
    assert [row.token_ids for row in rows] == [
        expected(text or "") for _, text in EDGE_CASE_DOCUMENTS
    ]
    assert [row.decoded.decode() for row in rows] == [
        text or "" for _, text in EDGE_CASE_DOCUMENTS
    ]
    assert_colliding_columns_preserved(rows)
    assert bpe.encode_texts(create_df(spark, []), ranks, decode=True).collect() == []


def test_null_and_unknown_ids_decode_to_replacement_character(spark):
    df = create_df(
        spark, [(None,), ([],), ([104, None, -5, 10**6, 105],)], "token_ids array<int>"
    )
    assert [
        row.decoded.decode() for row in bpe.decode_ids(df, BYTE_RANKS).collect()
    ] == ["", "", "h���i"]


def test_vocabulary_must_cover_all_bytes(spark):
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.encode_texts(create_df(spark, []), {b"a": 0})
