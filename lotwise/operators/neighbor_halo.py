"""Approximate k-nearest-neighbour join that uses a single shuffle regardless of input size.

Space is partitioned into cells with roughly equal row counts. Each row is searched only against its own cell's donors
and a thin halo of donors just outside the cell boundary. Only neighbours beyond the halo can be missed.
"""

import itertools
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    explode,
    lit,
    pmod,
    when,
    xxhash64,
)

from lotwise.operators import neighbor_join
from lotwise.operators.kdtree import KdSplits, PointIndex, split_at_medians, to_points
from lotwise.operators.neighbor_tiles import TileSearch
from lotwise.operators.sizing import collect_bounded
from lotwise.operators.unions import union_by_name
from lotwise.workers import WorkerSingleton

_MIN_CELLS = 8
# Halo width as a multiple of the median k-th neighbour distance in the donor's cell.
_HALO_WIDTH = 1.5
_HASH_BUCKETS = 1 << 40


def halo_join(
    search: TileSearch, summaries: Sequence[Column], rows: DataFrame, donors: DataFrame
) -> DataFrame:
    """Return each row with its neighbour list summaries. Rows and donors should have similar spatial distributions."""
    # A tiny per-id jitter lets the splits separate even records with identical coordinates.
    jittered_coords = [
        col(axis) + (F.abs(axis) + 1) * 1e-9 * _uniform_hash(axis)
        for axis in search.axes
    ]
    n_donors = donors.count()
    n_cells = min(
        max(_MIN_CELLS, n_donors / neighbor_join.CELL_ROWS), neighbor_join.MAX_CELLS
    )
    depth = math.ceil(math.log2(n_cells))
    n_samples = neighbor_join.sample_size(depth)
    sample_df = (
        donors.filter(_uniform_hash("sample") * n_donors < n_samples)
        .select(jittered_coords)
        .toDF(*search.axes)
    )
    sample = np.unique(
        to_points(
            collect_bounded(sample_df, 4 * n_samples, "sampled points"), search.axes
        ),
        axis=1,
    )
    splits, halo_widths = _cells_and_halos(sample, depth, n_donors, search.candidates)
    partition_plan = WorkerSingleton(rows.sparkSession, lambda: (splits, halo_widths))

    @arrow_udf("array<int>")
    def assign_cells(*coords: pa.Array) -> pa.Array:
        return _halo_cells(np.array(coords), *partition_plan.get())

    cell_ids = assign_cells(*jittered_coords)
    records = union_by_name([donors, rows]).withColumn("near", cell_ids)
    cell = explode(
        when(col("is_donor"), array_distinct("near")).otherwise(F.slice("near", 1, 1))
    )
    tiled = (
        records.withColumn("cell", cell)
        .withColumns({"tile": col("cell"), "donor_slices": lit(1)})
        .drop("near")
    )
    neighbor_lists = neighbor_join.search_tiles(search, tiled, 1 << splits.depth)
    return neighbor_lists.select("id", *search.axes, *summaries)


def _uniform_hash(salt: str) -> Column:
    return pmod(xxhash64("id", lit(salt)), lit(_HASH_BUCKETS)) / _HASH_BUCKETS


def _cells_and_halos(
    sample: np.ndarray, depth: int, n_donors: int, k: int
) -> tuple[KdSplits, np.ndarray]:
    """Return balanced splits and per-cell halo widths, scaling sample distances to the density of all donors."""
    n_dims, n_samples = sample.shape
    depth = min(
        depth,
        max(0, (n_samples // (2 * k)).bit_length() - 1),
        max(0, (n_donors // (10 * k)).bit_length() - 1),
    )
    if depth == 0:
        return split_at_medians(sample, 0)[0], np.zeros(1)
    sample = sample[
        :, np.linspace(0, n_samples - 1, n_samples >> depth << depth, dtype=np.int64)
    ]
    splits, order = split_at_medians(sample, depth)
    kth_distances = np.sqrt(PointIndex(sample).nearest(sample, k)[1][:, -1]) * (
        n_samples / n_donors
    ) ** (1 / n_dims)
    return splits, _HALO_WIDTH * np.median(
        kth_distances[order].reshape(1 << depth, -1), axis=1
    )


def _halo_cells(points: np.ndarray, splits: KdSplits, widths: np.ndarray) -> pa.Array:
    """Return each point's cell, followed by the cells at the corners of its halo."""
    cell = splits.leaf_of(points)
    corners = itertools.product((-1, 1), repeat=len(points))
    cells = np.column_stack(
        [
            cell,
            *(
                splits.leaf_of(points + np.outer(corner, widths[cell]))
                for corner in corners
            ),
        ]
    )
    offsets = np.arange(0, cells.size + 1, cells.shape[1], np.int32)
    return pa.ListArray.from_arrays(offsets, cells.astype(np.int32).ravel())
