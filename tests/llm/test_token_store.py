"""Tests for the token store: Elias-Fano offset encoding, tokenization and file I/O."""

import itertools
import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from lotwise.llm import token_store
from lotwise.llm.elias_fano import EliasFano
from lotwise.llm.queries import TOKENIZER_FILE
from lotwise.llm.tokenizer_files import load_encoder
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    generate_text,
    create_df,
    tokenizer_file,
    with_colliding_columns,
)

TOKENIZER_PATH = str(tokenizer_file(TOKENIZER_FILE))
EDGE_CASE_FRAGMENTS = [
    *" \n\t\0 \x85'.,1aAsé×東😀",
    "\n\n",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = tokenizer_file(request.param).read_text()
    return load_encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@pytest.fixture
def many_shards(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3) | st.integers(0, 2**50), min_size=1, max_size=60),
    st.integers(1, 40),
)
def test_elias_fano_round_trip_supports_random_access(gaps, repeats):
    values = np.cumsum(np.repeat(gaps, repeats))
    indices = np.random.default_rng(0).permutation(len(values))
    assert (
        EliasFano.from_bytes(EliasFano.encode(values).to_bytes()).take(indices)
        == values[indices]
    ).all()


def test_elias_fano_size_is_near_optimal():
    values = np.cumsum(np.random.default_rng(0).integers(1, 2000, 50_000))
    assert (
        8 * len(EliasFano.encode(values).to_bytes()) / len(values)
        < math.log2(values[-1] / len(values)) + 2.5
    )
    with pytest.raises(ValueError, match="non-decreasing"):
        EliasFano.encode(values[::-1])


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        max_size=4,
    )
)
@example(["\n\n", "A", "end.\n\n", "", "Next"])
def test_token_ids_match_reference_tokenizer(encoders, texts):
    encode, reference_tokenizer = encoders
    ids, offsets = encode(pa.array([text.encode() for text in texts], pa.binary()))
    actual_ids = [
        ids[start:stop].tolist() for start, stop in itertools.pairwise(offsets)
    ]
    assert actual_ids == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_case_documents_are_stored_contiguously_in_id_order(
    spark, tmp_path, monkeypatch, many_shards, end_id
):
    monkeypatch.setattr(token_store, "TOKENS_PER_SEGMENT", 500)
    rows = [
        (i * 37 % 200, generate_text(i, i % 40)) for i in range(200)
    ] + EDGE_CASE_DOCUMENTS
    token_store.write_token_store(
        with_colliding_columns(create_df(spark, rows)),
        str(tmp_path),
        TOKENIZER_PATH,
        end_id,
    )
    stored_rows = (
        token_store.read_token_store(spark, str(tmp_path)).orderBy("start").collect()
    )

    reference_tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    expected = [
        (
            doc_id,
            *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
            end_id,
        )
        for doc_id, text in rows
    ]
    assert to_multiset(
        (row.doc_id, *np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ) == to_multiset(expected)
    assert [row.doc_id for row in stored_rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in stored_rows] == [
        0,
        *itertools.accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]
    assert spark.read.parquet(f"{tmp_path}/shards").count() > 1

    rows_in_range = (
        token_store.read_token_store(spark, str(tmp_path), id_range=(50, 59))
        .orderBy("start")
        .collect()
    )
    assert rows_in_range == [row for row in stored_rows if row.doc_id in range(50, 60)]


def test_empty_input_writes_empty_store_that_cannot_be_overwritten(spark, tmp_path):
    token_store.write_token_store(
        create_df(spark, []), str(tmp_path), TOKENIZER_PATH, 2
    )
    assert token_store.read_token_store(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        token_store.write_token_store(
            create_df(spark, [(1, "a")]), str(tmp_path), TOKENIZER_PATH, 2
        )
