"""Tests for detecting and removing benchmark contamination."""

from lotwise.llm import decontamination
from lotwise.llm.decontamination import (
    find_overlaps,
    remove_contaminated_documents,
    remove_contaminated_spans,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_colliding_columns_preserved,
    to_multiset,
    generate_text,
    create_df,
    with_colliding_columns,
)
from tests.support import get_physical_plan

BENCHMARK_SCHEMA = "item_id long, text string"
BENCHMARK = [
    *[(1, "a b c d e")] * 2,
    (10, "C, D; e f"),
    (2, "Élan vital"),
    (None, "q r"),
    (3, None),
    (4, "!"),
]
DOCUMENTS = [
    (1, "-- x A b-c d e f. Then élan vital, Élan VITAL!"),
    (2, "a b c x d e f"),
    (3, "a b c d " + "z " * 76),
    (4, "a b c d " + "z " * 77),
    (5, "q r"),
    (5, "q r"),
    (5, "clean"),
]


def run_find_overlaps(spark, documents_df, benchmark_rows=BENCHMARK):
    return find_overlaps(
        documents_df, create_df(spark, benchmark_rows, BENCHMARK_SCHEMA), window=4
    )


def test_find_overlaps_matches_full_windows_and_short_items(spark, either_join):
    overlaps = run_find_overlaps(spark, create_df(spark, DOCUMENTS)).collect()
    assert sorted((row.doc_id, *row[2:]) for row in overlaps) == [
        (1, 12, 8, [1, 2, 10], [(2, 7), (11, 12)], True),
        (2, 7, 0, [], [], False),
        (3, 80, 4, [1], [(1, 4)], True),
        (4, 81, 4, [1], [(1, 4)], False),
        (5, 1, 0, [], [], False),
        (5, 2, 2, [], [(1, 2)], True),
        (5, 2, 2, [], [(1, 2)], True),
    ]


def test_overlaps_match_brute_force_across_item_lengths(spark, either_join):
    texts = [generate_text(seed, 120).split() for seed in range(20)]
    items = {
        size: texts[size][-size:] if size % 2 else texts[size][7 : 7 + size]
        for size in range(1, 18)
    }

    def brute_force_overlap(words):
        hits = [
            (item_id, range(start, start + len(window)))
            for item_id, item in items.items()
            for window in (
                item[offset : offset + 13] for offset in range(max(1, len(item) - 12))
            )
            for start in range(len(words))
            if words[start : start + len(window)] == window
        ]
        return len(
            {position for _, positions in hits for position in positions}
        ), sorted({item_id for item_id, _ in hits})

    documents_df = create_df(spark, list(enumerate(map(" ".join, texts))))
    overlaps_df = find_overlaps(
        documents_df,
        create_df(
            spark,
            [(item_id, " ".join(item)) for item_id, item in items.items()],
            BENCHMARK_SCHEMA,
        ),
    )
    assert [(row.n_hit, row.item_ids) for row in sorted(overlaps_df.collect())] == [
        *map(brute_force_overlap, texts)
    ]


def test_prefilter_drops_unmatched_windows_even_with_single_word_item(
    spark, either_join, monkeypatch
):
    captured_dfs = []
    original_measured = decontamination.ManyToOne.measured
    monkeypatch.setattr(
        decontamination.ManyToOne,
        "measured",
        lambda df, *args: captured_dfs.append(df) or original_measured(df, *args),
    )
    documents_df = create_df(
        spark, [(seed, generate_text(seed, 500)) for seed in range(20)]
    )
    find_overlaps(
        documents_df,
        create_df(spark, [(1, "zebra"), (2, generate_text(99, 400))], BENCHMARK_SCHEMA),
    )
    assert captured_dfs[0].count() == 20


def test_removal_preserves_other_rows_and_columns(spark):
    documents_df = with_colliding_columns(
        create_df(spark, DOCUMENTS + EDGE_CASE_DOCUMENTS)
    )
    overlaps_df = run_find_overlaps(spark, documents_df)
    assert "Python" not in get_physical_plan(overlaps_df)

    filtered_rows = remove_contaminated_documents(documents_df, overlaps_df).collect()
    assert to_multiset(row[:2] for row in filtered_rows) == to_multiset(
        [DOCUMENTS[1], DOCUMENTS[3], DOCUMENTS[6], *EDGE_CASE_DOCUMENTS]
    )
    cleaned_rows = remove_contaminated_spans(documents_df, overlaps_df).collect()
    expected_modified = [
        (1, "-- x Then élan vital, "),
        (3, "z " * 76),
        (4, "z " * 77),
        (5, ""),
        (5, ""),
    ]
    assert to_multiset(row[:2] for row in cleaned_rows) == to_multiset(
        [*expected_modified, DOCUMENTS[1], DOCUMENTS[6], *EDGE_CASE_DOCUMENTS]
    )
    assert_colliding_columns_preserved(filtered_rows + cleaned_rows)


def test_fully_contaminated_long_document_has_single_span(spark):
    [row] = run_find_overlaps(
        spark, create_df(spark, [(1, "a b c d e " * 20_000)])
    ).collect()
    assert (row.n_hit, row.spans) == (100_000, [(1, 100_000)])


def test_handles_empty_documents_or_benchmark(spark):
    assert run_find_overlaps(spark, create_df(spark, [])).collect() == []
    assert to_multiset(
        run_find_overlaps(spark, create_df(spark, DOCUMENTS), []).select("n_hit")
    ) == {(0,): len(DOCUMENTS)}
