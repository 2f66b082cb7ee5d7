"""Tests for the built-in text queries on the sample tables, extended with synthetic edge-case rows."""

import html
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lotwise.llm import queries, queries_sql
from tests.llm.support import EDGE_CASE_DOCUMENTS, run_sql
from tests.support import assert_same_rows, get_data_dir, to_pandas

REFERENCE_SQL = {
    queries.benchmark_decontamination: queries_sql.BENCHMARK_OVERLAPS,
    queries.line_deduplication: queries_sql.TEXTS_WITHOUT_DUPLICATE_LINES,
    queries.exact_top_k: queries_sql.TOP_INNER_PRODUCTS,
}
EDGE_CASE_VECTORS = [
    None,
    [None] * 64,
    [float("nan")] * 64,
    [float("inf")] * 64,
    [0.0] * 64,
    [0.5] * 64,
    [0.5] * 64,
]
EDGE_CASE_ROWS = {
    "documents": [
        {"doc_id": doc_id, "text": text and text[:5000]}
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ],
    "benchmark": [
        {"item_id": 900 + i, "text": text}
        for i, text in enumerate([None, "?", "The SAME", "one"])
    ],
    "embeddings": [
        {"vec_id": 1000 + 20 * i, "embedding": vector}
        for i, vector in enumerate(EDGE_CASE_VECTORS)
    ],
    "pages": [{"page_id": 900}],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory, small_folder):
    output_dir = tmp_path_factory.mktemp("texts")
    for table_name, rows in EDGE_CASE_ROWS.items():
        sample_table = pq.read_table(f"{small_folder}/{table_name}.parquet")
        extended_table = pa.concat_tables(
            [sample_table, pa.Table.from_pylist(rows, sample_table.schema)]
        )
        pq.write_table(extended_table, output_dir / f"{table_name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, folder, query):
    assert_same_rows(query(spark, folder), run_sql(folder, REFERENCE_SQL[query]))


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, folder
):
    scores = queries.language_model_scores(spark, folder).toArrow()
    assert_same_rows(
        scores.drop_columns("score"), run_sql(folder, queries_sql.UNIGRAM_SCORES)
    )
    held_out = scores.to_pandas().query("held_out")
    assert held_out["base_score"].sum() < held_out["score"].sum() < 0


def test_language_identification_is_accurate_on_held_out_documents(spark):
    data_dir = get_data_dir("sf0.01")
    documents = pq.read_table(f"{data_dir}/documents.parquet").to_pandas()
    held_out = (
        to_pandas(queries.language_identification(spark, data_dir))
        .merge(documents)
        .query("held_out")
    )
    assert len(held_out) == pytest.approx(len(documents) / 4, rel=0.2)
    assert np.mean(held_out["lang_pred"] == held_out["lang"]) >= 0.97


def test_main_text_of_sample_pages_matches_article_element(spark, folder):
    def extract_article_text(page):
        inner_html = (
            re.search("<article>(.*)</article>", page, re.DOTALL)[1] if page else ""
        )
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected_texts = {
        page["page_id"]: extract_article_text(page["html"])
        for page in pq.read_table(f"{folder}/pages.parquet").to_pylist()
    }
    extracted = {
        row.page_id: (row.text, row.n_chars)
        for row in queries.html_main_text(spark, folder).collect()
    }
    assert extracted == {
        page_id: (text, len(text)) for page_id, text in expected_texts.items()
    }
