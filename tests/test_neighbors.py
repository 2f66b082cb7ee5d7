"""Test the neighbor join against brute force, including tiles small enough to require both passes."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotwise.operators import neighbor_join, neighbors
from lotwise.operators.kdtree import PointIndex
from lotwise.queries import spatial, spatial_sql
from tests.support import (
    assert_same_rows,
    to_pandas,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.integers(1, 4),
    st.integers(0, 300),
    st.integers(1, 40),
    st.sampled_from([1, 3, 1000]),
    st.integers(0),
)
def test_point_index_matches_brute_force(dimensions, num_points, k, num_levels, seed):
    rng = np.random.default_rng(seed)
    points = rng.integers(0, num_levels, (dimensions, num_points)).astype(float)
    query_points = rng.integers(-num_levels, 2 * num_levels, (dimensions, 50)).astype(
        float
    )
    squared_distances = ((query_points[:, :, None] - points[:, None, :]) ** 2).sum(
        axis=0
    )
    indices, distances = PointIndex(points).nearest(query_points, k)
    np.testing.assert_array_equal(
        indices, np.argsort(squared_distances, axis=1, kind="stable")[:, :k]
    )
    np.testing.assert_array_equal(distances, np.sort(squared_distances, axis=1)[:, :k])


def test_neighbors_are_weighted_by_inverse_distance(spark):
    rows = [
        (0, 0, 100),
        (1, 0, 10),
        (0, 2, 20),
        (-4, 0, 40),
        (0, -5, 50),
        (6, 8, 100),
        (20, 0, 999),
        (None, 0, 1),
    ]
    df = spark.createDataFrame(
        [(key, *row) for key, row in enumerate(rows)], "id int, x int, y int, tax int"
    )
    means = collect_sorted_rows(
        neighbors.neighbor_means(df, "id", ["tax"], ["x", "y"]),
        "neighbor_mean_tax_wrt_x_y",
    )
    assert means[0] == pytest.approx((50 / 2.05,))
    assert means[-1] == (None,)
    with_self_df = neighbors.neighbor_means(
        df, "id", ["tax"], ["x", "y"], include_self=True
    )
    assert collect_sorted_rows(with_self_df, "neighbor_mean_tax_wrt_x_y")[0] == (100,)


def test_neighbor_mean_rejects_multiple_targets(spark):
    with pytest.raises(ValueError, match="exactly one target"):
        neighbors.neighbor_mean(spark.range(1), "id", ["a", "b"], "x", "mean")


def use_small_cells(monkeypatch, cell_rows, tile_rows=neighbor_join.TILE_ROWS):
    monkeypatch.setattr(neighbor_join, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(neighbor_join, "TILE_ROWS", tile_rows)
    monkeypatch.setattr(neighbor_join, "MAX_TASKS", 4)


def make_skewed_points() -> pd.DataFrame:
    """Return points with a third of the rows at one location, a grid of distance ties, outliers and two tiny groups."""
    rng = np.random.default_rng(1)
    grid = np.indices((20, 20)).reshape(2, -1).T
    coords = np.vstack(
        [np.full((250, 2), 7), grid, rng.integers(-(10**6), 10**6, (100, 2))]
    )
    points_pdf = pd.DataFrame(coords, columns=["x", "y"]).assign(
        id=rng.permutation(len(coords)), group="main"
    )
    points_pdf.loc[[0, 300, 700], "group"] = ["pair", "pair", "alone"]
    ids = points_pdf["id"]
    return points_pdf.assign(
        common=ids.where(ids % 9 > 0), rare=ids.where(ids % 97 == 0)
    )


@pytest.mark.parametrize(
    ("cell_rows", "tile_rows"), [(1000, 1000), (100, 1000), (100, 100), (10, 10)]
)
def test_nearest_neighbors_are_exact_on_skewed_data(
    spark, monkeypatch, cell_rows, tile_rows
):
    use_small_cells(monkeypatch, cell_rows, tile_rows)
    points_pdf = make_skewed_points()
    df = spark.createDataFrame(points_pdf)
    result_rows = neighbors.nearest_neighbors(
        df, df, "id", ["x", "y"], ["common", "rare"], by=["group"]
    ).collect()

    assert sorted(row.id for row in result_rows) == sorted(points_pdf["id"])
    for row in result_rows:
        others = points_pdf[
            (points_pdf["group"] == row.group) & (points_pdf["id"] != row.id)
        ]
        ranked = others.iloc[
            np.lexsort(
                [others["id"], (others["x"] - row.x) ** 2 + (others["y"] - row.y) ** 2]
            )
        ]
        for value_col in ("common", "rare"):
            assert [neighbor.id for neighbor in row[value_col]] == ranked[
                value_col
            ].dropna()[:5].tolist()


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (spatial.neighbor_means, spatial_sql.NEIGHBOR_MEANS),
        (spatial.neighbor_mean_by_size, spatial_sql.NEIGHBOR_MEAN_BY_SIZE),
        (spatial.neighbor_mean_by_traits, spatial_sql.NEIGHBOR_MEAN_BY_TRAITS),
        (spatial.nearby_sale_error, spatial_sql.NEARBY_SALE_ERROR),
    ],
    ids=["location", "size", "traits", "sales"],
)
def test_two_pass_join_matches_brute_force(
    spark, monkeypatch, odd_folder, query, statement
):
    use_small_cells(monkeypatch, 60, 60)
    assert_same_rows(query(spark, odd_folder), run_sql(odd_folder, statement))


def test_oversized_cells_are_split_into_tiles_without_losing_neighbors(
    spark, monkeypatch, odd_folder
):
    use_small_cells(monkeypatch, 100, 100)
    monkeypatch.setattr(neighbor_join, "MAX_CELLS", 4)
    assert_same_rows(
        spatial.nearest_parcels(spark, odd_folder),
        run_sql(odd_folder, spatial_sql.NEAREST_PARCELS),
    )


@pytest.mark.parametrize("cell_rows", [neighbor_join.CELL_ROWS, 900, 60])
def test_approximate_search_meets_recall_threshold(
    spark, monkeypatch, odd_folder, cell_rows
):
    use_small_cells(monkeypatch, cell_rows)
    approx = to_pandas(spatial.approx_nearest_parcels(spark, odd_folder)).sort_values(
        ["parcelid", "neighbor_rank"]
    )
    exact = run_sql(odd_folder, spatial_sql.NEAREST_PARCELS).to_pandas()
    coords = run_sql(
        odd_folder, "SELECT parcelid, latitude, longitude FROM properties_2017"
    ).to_pandas()
    coords = coords.set_index("parcelid")
    parcel_coords, neighbor_coords = (
        coords.loc[approx[col]].to_numpy() for col in ("parcelid", "neighbor_parcelid")
    )

    np.testing.assert_allclose(
        approx["distance"], np.hypot(*(parcel_coords - neighbor_coords).T)
    )
    assert approx.equals(
        approx.sort_values(["parcelid", "distance", "neighbor_parcelid"])
    )
    assert (approx["neighbor_rank"] == approx.groupby("parcelid").cumcount() + 1).all()
    assert (approx["parcelid"] != approx["neighbor_parcelid"]).all()
    assert not approx.duplicated(["parcelid", "neighbor_parcelid"]).any()
    hits = approx["distance"] <= approx["parcelid"].map(
        exact.groupby("parcelid")["distance"].max()
    )
    assert hits.sum() >= 0.95 * len(exact)


def test_approximate_search_shuffles_once_and_splits_hotspot_across_partitions(spark):
    df = spark.createDataFrame(make_skewed_points())
    exact_df, approx_df = (
        neighbors.neighbor_table(df, "id", ["x", "y"], approximate=flag)
        for flag in (False, True)
    )
    assert (
        get_physical_plan(approx_df).count(") Exchange")
        == 1
        < get_physical_plan(exact_df).count(") Exchange")
    )
    hotspot_pdf = to_pandas(
        approx_df.selectExpr("*", "spark_partition_id() AS task")
    ).query("distance == 0")
    assert len(hotspot_pdf) >= 0.95 * 5 * 251
    assert hotspot_pdf["task"].nunique() > 1


def test_second_pass_shuffles_only_candidates_near_cell_boundaries(spark, monkeypatch):
    use_small_cells(monkeypatch, 4000)
    candidate_dfs = []
    original_method = neighbor_join.NeighborJoin._donors_in_reach

    def capture_candidates(*args):
        candidate_dfs.append(original_method(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr(
        neighbor_join.NeighborJoin, "_donors_in_reach", capture_candidates
    )
    points_df = spark.range(10_000).selectExpr("id", "hash(id) AS x", "hash(-id) AS y")
    assert neighbors.neighbor_table(points_df, "id", ["x", "y"]).count() == 50_000
    assert 0 < candidate_dfs[0].count() < 1500


def test_outliers_do_not_widen_search_margin_for_other_points(spark, monkeypatch):
    dense_df = spark.range(10_000).selectExpr(
        "id", "hash(id) / 2e9 AS x", "hash(-id) / 2e9 AS y"
    )
    outliers_df = spark.range(1, 9).selectExpr(
        "-id", "1.9 * cos(id * pi() / 4)", "1.9 * sin(id * pi() / 4)"
    )
    points_df = dense_df.union(outliers_df)
    single_cell_result = neighbors.neighbor_table(points_df, "id", ["x", "y"]).toArrow()
    use_small_cells(monkeypatch, 4000)
    candidate_dfs = []
    original_method = neighbor_join.NeighborJoin._donors_in_reach

    def capture_candidates(*args):
        candidate_dfs.append(original_method(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr(
        neighbor_join.NeighborJoin, "_donors_in_reach", capture_candidates
    )
    assert_same_rows(
        neighbors.neighbor_table(points_df, "id", ["x", "y"]), single_cell_result
    )
    assert 0 < candidate_dfs[0].count() < 1500
