"""Tests for the minimal perfect hash and for line deduplication against a reference implementation."""

from collections import Counter

import numpy as np
import pytest

from lotwise.llm import line_dedup
from lotwise.llm.perfect_hash import PerfectHash
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_colliding_columns_preserved,
    to_multiset,
    generate_text,
    create_df,
    with_colliding_columns,
)
from tests.support import get_physical_plan

DOCUMENTS = [
    *(
        (
            doc_id,
            "\n".join(
                generate_text(doc_id * line_number % 150, 2)
                for line_number in range(1, 6)
            )
            + "\n\nHome",
        )
        for doc_id in range(60)
    ),
    (60, " HOME\t\r\nÉté\nété\nonce\nonce\nonce\n"),
    (61, "ÉTé\n home"),
    (62, "Été\ntwice the same row"),
    *EDGE_CASE_DOCUMENTS,
]


def reference_line_dedup(documents, min_documents):
    def normalize_line(line):
        return line.encode().strip(b" \t\n\v\f\r").lower()

    document_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in documents]
    doc_frequencies = Counter(
        key
        for _, lines in document_lines
        for key in set(map(normalize_line, lines))
        if key
    )
    for doc_id, lines in document_lines:
        retained_lines = [
            line
            for line in lines
            if doc_frequencies[normalize_line(line)] < min_documents
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("size", [0, 1, 2, 65, 50_000])
def test_perfect_hash_is_minimal_and_compact(size):
    keys = np.column_stack([np.arange(size) // 3, np.arange(size) % 3]).astype(
        np.uint64
    )
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(size))
    assert 64 * len(perfect_hash.words) <= 3.5 * size + 256
    assert (perfect_hash.slots(keys + np.uint64(10**9)) < size).all()


def test_removes_duplicate_lines_from_all_documents(spark, monkeypatch, either_join):
    monkeypatch.setattr(line_dedup, "KEYS_PER_SHARD", 3)
    monkeypatch.setattr(line_dedup, "PROBES_PER_TASK", 20)
    documents_df = with_colliding_columns(create_df(spark, DOCUMENTS)).selectExpr(
        "*", "'stale' AS n_lines"
    )
    cleaned_df = line_dedup.remove_duplicate_lines(documents_df, min_documents=3)
    rows = cleaned_df.collect()
    assert to_multiset(
        (row.doc_id, row.text, row.n_lines, row.n_dropped) for row in rows
    ) == to_multiset(reference_line_dedup(DOCUMENTS, 3))
    assert cleaned_df.columns == [*documents_df.columns, "n_dropped"]
    assert_colliding_columns_preserved(rows)


def test_index_is_reusable_at_higher_thresholds_without_shuffle(spark):
    documents_df = create_df(spark, DOCUMENTS)
    index = line_dedup.LineIndex.build(documents_df, min_documents=2)
    cleaned_df = index.remove_lines(documents_df, 5)
    assert to_multiset(cleaned_df) == to_multiset(reference_line_dedup(DOCUMENTS, 5))
    assert "Exchange" not in get_physical_plan(cleaned_df)
    with pytest.raises(ValueError, match="at least 2"):
        index.remove_lines(documents_df, 1)


@pytest.mark.parametrize("rows", [[], [(1, "alone")]])
def test_empty_index_removes_no_lines(spark, rows):
    assert to_multiset(
        line_dedup.remove_duplicate_lines(create_df(spark, rows))
    ) == to_multiset(reference_line_dedup(rows, 10))
