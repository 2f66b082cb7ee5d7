"""Tests that fitted location centres satisfy k-means invariants, verified by brute force."""

import numpy as np
import pytest

from lotwise.operators.areas import Centres, fit_centres
from lotwise.plans.areas import load_centres, run_area_refinement
from lotwise.queries import spatial
from lotwise.queries.common_sql import SNAPSHOTS
from lotwise.queries.defaults import scratch_settings
from lotwise.schema import COORDINATES, PARCEL_KEY
from tests.support import assert_same_rows, to_pandas, collect_sorted_rows, run_sql


def load_parcel_coordinates(data_dir):
    statement = (
        f"SELECT latitude, longitude FROM {SNAPSHOTS} ORDER BY snapshot_year, parcelid"
    )
    return run_sql(data_dir, statement).to_pandas().to_numpy()


def squared_distances(points, centres):
    return ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)


def test_assign_breaks_ties_by_lowest_area_id(spark):
    centres_df = spark.createDataFrame(
        [(9, 10, 0), (4, 0, 0)], "area_id long, x int, y int"
    )
    centres = Centres.from_table(centres_df, ["x", "y"])
    points_df = spark.createDataFrame(
        [(None, 1), (3, 4), (5, 0), (9, 0)], "x int, y int"
    )
    assert collect_sorted_rows(
        centres.assign(points_df), "area_id", "area_center_distance"
    ) == [(None, None), (4, 5), (4, 5), (9, 1)]


def test_assign_returns_null_area_without_centres(spark):
    centres = Centres.from_table(
        spark.createDataFrame([], "area_id long, x double"), ["x"]
    )
    assert collect_sorted_rows(
        centres.assign(spark.createDataFrame([(1.0,)], "x double"))
    ) == [(1, None, None)]


@pytest.mark.parametrize(
    ("rows", "counts"), [([], []), ([(1, 1)] * 3 + [(0, 5), (None, 2)], [1, 3])]
)
def test_fit_uses_distinct_points_as_centres_when_fewer_than_k(spark, rows, counts):
    clusters = fit_centres(
        spark.createDataFrame(rows, "x int, y int"), ["x", "y"], count=4, seed=1
    )
    assert clusters.point_count.tolist() == counts
    assert clusters.squared_distance_sum.sum() == 0


def test_fitted_centres_converge(spark, odd_folder):
    areas_pdf = to_pandas(spatial.cluster_locations(spark, odd_folder)).sort_values(
        "area_id"
    )
    points, centres = (
        load_parcel_coordinates(odd_folder),
        areas_pdf[COORDINATES].to_numpy(),
    )
    points = points[~np.isnan(points).any(axis=1)]
    sq_distances = squared_distances(points, centres)
    assignments = sq_distances.argmin(axis=1)
    sq_errors = sq_distances.min(axis=1)

    assert areas_pdf["area_id"].tolist() == list(range(300))
    assert areas_pdf["point_count"].tolist() == np.bincount(assignments).tolist()
    assert areas_pdf["point_count"].min() > 0
    np.testing.assert_allclose(
        areas_pdf["squared_distance_sum"],
        np.bincount(assignments, sq_errors),
        atol=1e-6,
    )
    assert ((centres >= points.min(axis=0)) & (centres <= points.max(axis=0))).all()
    means = np.array(
        [points[assignments == area_id].mean(axis=0) for area_id in range(300)]
    )
    assert ((points - means[assignments]) ** 2).sum() >= 0.99 * sq_errors.sum()
    inertia_with_extra_centre = np.minimum(
        squared_distances(points, points), sq_errors
    ).sum(axis=1)
    assert inertia_with_extra_centre.min() > sq_errors.sum() / 10


def test_parcels_are_assigned_to_nearest_reloaded_centre(spark, odd_folder):
    assigned_pdf = to_pandas(
        spatial.fit_and_assign_areas(spark, odd_folder)
    ).sort_values(PARCEL_KEY)
    points = load_parcel_coordinates(odd_folder)
    has_coordinates = ~np.isnan(points).any(axis=1)
    assert (
        assigned_pdf.drop(columns=PARCEL_KEY).notna().to_numpy()
        == has_coordinates[:, None]
    ).all()

    assigned_pdf = assigned_pdf[has_coordinates]
    points = points[has_coordinates]
    centres_pdf = assigned_pdf[
        ["area_id", "centre_latitude", "centre_longitude"]
    ].set_index("area_id")
    assert centres_pdf.drop_duplicates().index.is_unique
    np.testing.assert_allclose(
        assigned_pdf["area_center_distance"],
        np.hypot(*(points - centres_pdf.to_numpy()).T),
    )
    min_distances = (
        squared_distances(points, centres_pdf.drop_duplicates().to_numpy()).min(axis=1)
        ** 0.5
    )
    np.testing.assert_allclose(assigned_pdf["area_center_distance"], min_distances)


def test_refined_centres_load_as_area_model(spark, small_folder):
    settings = scratch_settings(spark, small_folder)
    refined_df = run_area_refinement(spark, settings)
    reload_settings = scratch_settings(
        spark, small_folder, area_model=settings.output("areas")
    )
    assert_same_rows(
        load_centres(spark, reload_settings).to_table(spark),
        refined_df.drop("point_count"),
    )


def test_fit_raises_when_centres_do_not_converge(spark, monkeypatch):
    monkeypatch.setattr("lotwise.operators.areas._MAX_SETTLING_STEPS", 0)
    with pytest.raises(RuntimeError, match="not settled"):
        fit_centres(
            spark.range(50).selectExpr("id AS x", "id % 7 AS y"), ["x", "y"], 3, seed=0
        )
