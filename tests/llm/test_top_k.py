"""Tests for dual-tree top-k search against brute-force scoring of all pairs."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotwise.llm import top_k, vector_cells
from lotwise.llm.cover_tree import NO_SCORE, CoverTree, DualTreeSearch
from tests.llm.support import to_multiset, create_df, with_colliding_columns

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, data, k):
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in data
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], start=1)
        )


def search(points, ids, num_queries, k, leaf_size):
    query_tree = CoverTree.build(points[:num_queries], leaf_size)
    result = DualTreeSearch(
        query_tree, ids[:num_queries], CoverTree.build(points, leaf_size), ids, k
    )
    rows, ranks = np.nonzero(result.scores != NO_SCORE)
    actual = zip(
        ids[query_tree.order[rows]],
        ranks + 1,
        result.ids[rows, ranks],
        result.scores[rows, ranks],
    )
    vector_rows = list(zip(ids.tolist(), points.tolist()))
    assert to_multiset(actual) == to_multiset(
        brute_force_top_k(vector_rows[:num_queries], vector_rows, k)
    )
    return result


@settings(max_examples=150, deadline=None)
@given(
    st.integers(0, 5),
    st.integers(1, 120),
    st.integers(1, 12),
    st.sampled_from([1, 3, 100, 2**29]),
    st.integers(0),
)
def test_search_is_exact_with_ties_duplicate_ids_and_large_components(
    dimensions, num_points, k, max_abs_value, seed
):
    rng = np.random.default_rng(seed)
    points = rng.integers(-max_abs_value, max_abs_value, (num_points, dimensions))
    ids = rng.integers(0, num_points, num_points)
    search(points, ids, 30, k, leaf_size=rng.choice([1, 4, 32]))


def test_nodes_cover_their_points_and_children_partition_them():
    tree = CoverTree.build(
        np.random.default_rng(0).integers(-50, 50, (600, 3)), leaf_size=4
    )
    for node in np.arange(len(tree.radii))[:, None]:
        assert (
            np.linalg.norm(
                tree.points[tree.members(node)] - tree.centres[node], axis=1
            ).max()
            <= tree.radii[node]
        )
        if len(children := tree.children(node)):
            assert np.array_equal(tree.members(children), tree.members(node))
            assert (
                tree.radii[children][tree.sizes[children] > 4] < tree.radii[node] / 1.29
            ).all()


def test_most_pairs_of_clustered_vectors_are_pruned():
    rng = np.random.default_rng(0)
    points = (
        rng.normal(0, 100, (20, 16))[rng.integers(0, 20, 2000)]
        + rng.normal(0, 3, (2000, 16))
    ).astype(int)
    assert (
        search(points, np.arange(2000), 200, 5, leaf_size=8).products
        < 0.15 * 200 * 2000
    )


def test_merges_block_results_and_ignores_invalid_rows(spark, monkeypatch):
    monkeypatch.setattr(top_k, "DATA_BLOCK_COMPONENTS", 300)
    monkeypatch.setattr(top_k, "QUERY_BLOCK_COMPONENTS", 60)
    random_rows = enumerate(
        np.random.default_rng(0).integers(-3, 4, (150, 4)).tolist(), start=100
    )
    valid_rows = [
        (0, []),
        (1, [9]),
        (2, [1, 1]),
        (2, [-1, 2]),
        *random_rows,
        *((vec_id, [3, 3, 3, 3]) for vec_id in range(3, 80)),
    ]
    invalid_rows = [(None, [1, 2, 3, 4]), (90, None), (91, [1, None, 3, 4])]
    queries_df = with_colliding_columns(
        create_df(
            spark, [*valid_rows[:25], valid_rows[1], *invalid_rows], VECTOR_SCHEMA
        )
    )
    result_df = top_k.top_inner_products(
        queries_df,
        create_df(spark, [*valid_rows, valid_rows[1], *invalid_rows], VECTOR_SCHEMA),
        k=7,
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force_top_k(valid_rows[:25], [*valid_rows, valid_rows[1]], 7)
    )


@pytest.mark.parametrize(("max_cells", "share_sent"), [(1, 1.0), (5, 1.0), (200, 0.25)])
def test_distant_clusters_are_pruned_and_results_are_independent_of_sample(
    spark, monkeypatch, max_cells, share_sent
):
    monkeypatch.setattr(vector_cells, "MAX_CELLS", max_cells)
    monkeypatch.setattr(top_k, "DATA_BLOCK_COMPONENTS", 100 * 16)
    monkeypatch.setattr(top_k, "QUERY_BLOCK_COMPONENTS", 10 * 16)
    replicated_dfs = []
    original_sent_to = vector_cells.Blocks.sent_to
    monkeypatch.setattr(
        vector_cells.Blocks,
        "sent_to",
        lambda *args: replicated_dfs.append(original_sent_to(*args))
        or replicated_dfs[-1],
    )
    rng = np.random.default_rng(0)
    points = (
        rng.normal(0, 100, (20, 16))[rng.integers(0, 20, 2000)]
        + rng.normal(0, 3, (2000, 16))
    ).astype(int)
    rows = list(enumerate(points.tolist()))
    result_df = top_k.top_inner_products(
        create_df(spark, rows[:100], VECTOR_SCHEMA),
        create_df(spark, rows, VECTOR_SCHEMA),
        k=5,
    )
    assert to_multiset(result_df) == to_multiset(brute_force_top_k(rows[:100], rows, 5))
    assert sum(df.count() for df in replicated_dfs) <= share_sent * (
        100 * 20 + 2000 * 10
    )


def test_rows_sharing_query_id_do_not_prune_other_candidates(spark):
    rows = [*[(1, [100, 0])] * 50, (2, [-100, 0]), (3, [0, 100])]
    result_df = top_k.top_inner_products(
        create_df(spark, rows[:1], VECTOR_SCHEMA),
        create_df(spark, rows, VECTOR_SCHEMA),
        k=2,
    )
    assert sorted(result_df.collect()) == [(1, 1, 3, 0), (1, 2, 2, -10_000)]


def test_small_or_empty_inputs_return_fewer_than_k_results(spark):
    two_row_df = create_df(spark, [(1, [2]), (2, [3])], VECTOR_SCHEMA)
    empty_df = create_df(spark, [], VECTOR_SCHEMA)
    assert sorted(top_k.top_inner_products(two_row_df, two_row_df, k=5).collect()) == [
        (1, 1, 2, 6),
        (2, 1, 1, 6),
    ]
    assert top_k.top_inner_products(two_row_df, empty_df, k=5).collect() == []
    assert top_k.top_inner_products(empty_df, two_row_df, k=5).collect() == []


def test_quantize_floors_values_and_returns_null_for_invalid_vectors(spark):
    vectors = [
        [0.5, -0.001],
        [],
        None,
        [1.0, None],
        [float("nan")],
        [float("-inf")],
        [3e38],
    ]
    embeddings_df = create_df(
        spark, [(vector,) for vector in vectors], "embedding array<float>"
    )
    assert [
        row[0] for row in embeddings_df.select(top_k.quantize("embedding")).collect()
    ] == [[32, -1], [], *[None] * 5]
    with pytest.raises(ValueError, match="at least 1"):
        top_k.top_inner_products(embeddings_df, embeddings_df, k=0)
