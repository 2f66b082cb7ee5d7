"""Tests for the corpus pipeline, using a synthetic corpus with one test case per stage."""

import hashlib

import pytest

import corpus_pipeline
from lotwise import scratch
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    generate_text,
    create_df,
    with_colliding_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN_TEXTS = {doc_id: generate_text(doc_id, 300) for doc_id in range(12)}
LEAKED_TEXT = generate_text(99, 40)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    texts = {
        doc_id: f"{text}\nAll rights reserved" for doc_id, text in CLEAN_TEXTS.items()
    }
    texts |= {
        20: "1234 5678",
        21: None,
        22: CLEAN_TEXTS[3].upper(),
        23: f"{generate_text(23, 100)} {LEAKED_TEXT}",
    }
    path = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, "xx", "web", len(text or "")) for doc_id, text in texts.items()
    ]
    create_df(spark, rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    create_df(spark, [(1, LEAKED_TEXT)], "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_pipeline_applies_all_stages_and_encodes_clean_documents(spark, folder):
    digests = {
        row.doc_id: row.decoded_sha256
        for row in corpus_pipeline.run(spark, folder).collect()
    }
    assert digests == {
        doc_id: hashlib.sha256(text.encode()).hexdigest()
        for doc_id, text in CLEAN_TEXTS.items()
    }


@pytest.mark.parametrize(
    "rows",
    [[], [(1, "with a label", "xx"), *EDGE_CASE_DOCUMENTS]],
    ids=["empty", "odd"],
)
@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_filter_stage_preserves_input_schema(spark, folder, name, stage, rows):
    documents = scratch.materialize(
        with_colliding_columns(create_df(spark, rows, SCHEMA)), name
    )
    result = stage(spark, documents, folder)
    assert result.dtypes == documents.dtypes
    assert {row.doc_id for row in result.collect()} >= {
        row[0] for row in rows if row[1] and row[1].strip()
    }
