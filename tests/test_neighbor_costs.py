"""Tests that nearest-neighbour search avoids redundant work for each candidate neighbour (donor)."""

import numpy as np
import pyarrow as pa
import pytest

from lotwise.operators import neighbor_join, neighbor_tiles
from lotwise.operators.kdtree import PointIndex, split_at_medians
from tests.support import get_physical_plan, collect_sorted_rows


@pytest.mark.parametrize(
    ("depth", "how"), [(0, "inner"), (7, "inner"), (7, "left_semi")]
)
def test_cell_assignment_traverses_tree_once_without_python_udf(spark, depth, how):
    points = np.random.default_rng(0).integers(-50, 50, (2, 4096)).astype(float)
    splits, _ = split_at_medians(points, depth)
    points_df = spark.createDataFrame(
        pa.table({"id": np.arange(4096), "x": points[0], "y": points[1]})
    ).repartition(2)
    cells_df = spark.range(1 << depth).selectExpr("int(id) AS cell")
    assigned_df = neighbor_join.with_cell(points_df, splits, ["x", "y"]).join(
        cells_df, "cell", how
    )
    assert "Python" not in get_physical_plan(assigned_df)
    assert get_physical_plan(assigned_df).count(">=") == depth
    assert collect_sorted_rows(assigned_df.select("id", "cell")) == list(
        enumerate(splits.leaf_of(points))
    )


@pytest.mark.parametrize(("gap", "indexes"), [(10, 1), (100, 2)])
def test_dense_column_needs_extra_index_only_for_large_null_gap(
    monkeypatch, gap, indexes
):
    index_builds, ids = [], np.arange(1000)
    monkeypatch.setattr(
        neighbor_tiles,
        "PointIndex",
        lambda points: index_builds.append(points) or PointIndex(points),
    )
    tile_columns = dict.fromkeys(
        ["cell", "donor_slice", "donor_slices"], np.zeros(1000, int)
    )
    records = {
        "id": ids,
        "x": ids * 1.0,
        "value": pa.array(ids * 1.0, mask=ids < gap),
        "is_donor": ids > 0,
        **tile_columns,
    }
    tile_search = neighbor_tiles.TileSearch(
        [], ["x"], ["value"], k=3, include_self=False
    )
    [result_batch] = tile_search.search(iter([pa.record_batch(records)]), None)
    assert [neighbor["id"] for neighbor in result_batch["value"][0].as_py()] == [
        gap,
        gap + 1,
        gap + 2,
    ]
    assert len(index_builds) == indexes
