"""Distributed exact k-nearest-neighbour join.

Among donors with identical coordinates, only the few with the lowest ids can be selected, so the rest are
pruned. If each group's donors then fit in one cell, every slice of its rows is searched against all of
them. Larger groups require two passes:

1. Space is partitioned into cells with roughly equal donor counts, so dense areas get smaller cells. Splits come
   from a sample, as in range partitioning; this affects load balance, never the result. Each row is searched in its
   own cell and is resolved unless its search radius (k-th distance) reaches the bounding box of another cell's donors.
2. The few unresolved rows are searched against those cells' donors within their radius, and the partial neighbour
   lists are merged.

A cell with too many rows or donors is hash-partitioned on that side, so no task holds more than a tile of each.
"""

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_max,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    flatten,
    isnull,
    lit,
    log2,
    rint,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lotwise import scratch
from lotwise.operators.kdtree import (
    BoundingBoxes,
    KdSplits,
    split_at_medians,
    to_points,
)
from lotwise.operators.neighbor_tiles import TileSearch
from lotwise.operators.ranking import top_n_per_key
from lotwise.operators.sizing import TableSize, collect_bounded
from lotwise.operators.unions import union_by_name
from lotwise.workers import WorkerSingleton

# Cells target `CELL_ROWS` donors. At `MAX_CELLS` cells they grow larger instead, and above `TILE_ROWS` they are sliced.
CELL_ROWS = 300_000
MAX_CELLS = 1 << 17
TILE_ROWS = 4_000_000
MAX_TASKS = 1 << 18

_MAX_TOTAL_CELLS = 1 << 19
_SAMPLED_POINTS_PER_CELL = 64
_MAX_SAMPLED_POINTS = 1 << 21
_MIN_SLICE_ROWS = 5000
_NEIGHBOR_LIST_TYPE = (
    "array<struct<squared_distance: double, id: bigint, value: double>>"
)


class NeighborJoin:
    """Runs one neighbour search on Spark. A record is either a query row or a donor, as defined by `TileSearch`."""

    def __init__(self, search: TileSearch, summaries: Sequence[Column]):
        self.search = search
        self.summaries = summaries
        self.row_columns = [*search.groups, "id", *search.axes]
        self.cell_key = [*search.groups, "cell"]
        self.alike = [
            *search.groups,
            *search.axes,
            *(isnull(name) for name in search.values),
        ]

    def run(self, rows: DataFrame, donors: DataFrame) -> DataFrame:
        """Return each row with its neighbour list summaries."""
        point_count = approx_count_distinct(
            when(col("is_donor"), xxhash64(*self.alike))
        ).alias("points")
        group_stats = self._describe(
            union_by_name([donors, rows]).withColumn("cell", lit(0)), point_count
        )
        donor_counts = group_stats["donors"].to_numpy()
        retained_counts = np.minimum(
            donor_counts, group_stats["points"].to_numpy() * self.search.candidates
        )
        if retained_counts.max(initial=0) <= CELL_ROWS:
            records = union_by_name([self._thinned(donors), rows])
            cell_stats = group_stats.drop_columns("donors").append_column(
                "donors", pa.array(retained_counts)
            )
            neighbor_lists = self._search_tiles(
                records.withColumn("cell", lit(0)), cell_stats
            )
            return neighbor_lists.select(*self.row_columns, *self.summaries)

        splits = _plan_cells(
            donors.select(self.search.axes), int(donor_counts.sum()), retained_counts
        )
        return self._in_two_passes(
            *(
                with_cell(records, splits, self.search.axes)
                for records in (rows, donors)
            )
        )

    def _thinned(self, donors: DataFrame) -> DataFrame:
        return top_n_per_key(donors, self.alike, ["id"], self.search.candidates)

    def _without_large_crowds(
        self, rows: DataFrame, donors: DataFrame
    ) -> tuple[DataFrame, pa.Table]:
        """Prune coincident donors in oversized cells, and return the donors with statistics for all cells.

        Smaller sets of coincident donors are pruned within each task, without a shuffle.
        """
        cell_stats = self._describe(
            union_by_name([donors, rows]), *self._box_measures()
        )
        oversized = cell_stats.filter(
            cell_stats["donors"].to_numpy() > 2 * CELL_ROWS
        ).select(self.cell_key)
        if not oversized.num_rows:
            return donors, cell_stats
        oversized = broadcast(donors.sparkSession.createDataFrame(oversized))
        pruned_df = scratch.materialize(
            self._thinned(donors.join(oversized, self.cell_key, "left_semi")), "crowds"
        )
        donors = donors.join(oversized, self.cell_key, "left_anti").unionByName(
            pruned_df
        )
        return donors, self._describe(
            union_by_name([donors, rows]), *self._box_measures()
        )

    def _in_two_passes(self, rows: DataFrame, donors: DataFrame) -> DataFrame:
        value_cols = self.search.values
        donors, cell_stats = self._without_large_crowds(rows, donors)
        records = union_by_name([donors, rows])
        # With multiple donor slices, a row gets several partial lists from its own cell, which must be merged.
        is_resolved = (col("donor_slices") == 1) & (array_size("visits") == 0)
        first_pass = self._search_tiles(
            records, cell_stats, self._boxes(cell_stats)
        ).select(
            *self.row_columns,
            is_resolved.alias("settled"),
            struct(*self.summaries).alias("summaries"),
            when(
                ~is_resolved, struct(*value_cols, "visits", col("cell").alias("home"))
            ).alias("open"),
        )
        first_pass = scratch.materialize(first_pass, "neighbor-lists")
        unresolved = first_pass.where(~col("settled")).select(
            *self.row_columns, "open.*"
        )

        boundary_queries = unresolved.withColumn("cell", explode("visits"))
        boundary_donors = self._donors_in_reach(donors, boundary_queries)
        query_records = boundary_queries.select(
            *self.row_columns, "cell", lit(False).alias("is_donor")
        )
        boundary_records = scratch.materialize(
            union_by_name([boundary_donors, query_records]), "borders"
        )
        partial = [
            unresolved,
            self._search_tiles(boundary_records, self._describe(boundary_records)),
        ]
        top_k = [
            F.slice(sort_array(flatten(collect_list(v))), 1, self.search.k).alias(v)
            for v in value_cols
        ]
        merged = (
            union_by_name(partial)
            .groupBy(self.row_columns)
            .agg(*top_k)
            .select(*self.row_columns, *self.summaries)
        )
        return (
            first_pass.where("settled")
            .select(*self.row_columns, "summaries.*")
            .unionByName(merged)
        )

    def _donors_in_reach(self, donors: DataFrame, queries: DataFrame) -> DataFrame:
        """Filter donors to the bounding boxes of the queries' search areas, per target cell, source cell and value.

        Queries are also bucketed by search radius, so an outlier does not widen a box along the entire boundary.
        """
        bounds, box_conds, radii = [], [], []
        for value in self.search.values:
            # With fewer than k neighbours the radius is infinite. The margin allows for rounding error.
            radius = f"1.000001 * sqrt(coalesce(get({value}, {self.search.k - 1}).squared_distance, double('inf')))"
            radii.append(expr(radius))
            for axis in self.search.axes:
                bounds.append(f"min({axis} - {radius}) AS {value}_{axis}_low")
                bounds.append(f"max({axis} + {radius}) AS {value}_{axis}_top")
            ranges = [
                f"{axis} BETWEEN box.{value}_{axis}_low AND box.{value}_{axis}_top"
                for axis in self.search.axes
            ]
            box_conds.append(" AND ".join([f"{value} IS NOT NULL", *ranges]))
        # Most donors are far from a box, so one check against the envelope over all values rejects them.
        max_dist, envelope, prefilter = array_max(array(*radii)), {}, []
        for axis in self.search.axes:
            envelope |= {
                f"{axis}_low": F.min(col(axis) - max_dist),
                f"{axis}_top": F.max(col(axis) + max_dist),
            }
            prefilter.append(col(axis).between(col(f"{axis}_low"), col(f"{axis}_top")))
        aggs = [
            expr(f"struct({', '.join(bounds)}) AS box"),
            *(bound.alias(name) for name, bound in envelope.items()),
        ]
        log_radius = rint(log2(max_dist))
        boxes = (
            queries.groupBy(*self.cell_key, "home", log_radius)
            .agg(*aggs)
            .select(*self.cell_key, "box", *envelope)
        )
        boxes = scratch.checkpoint(
            boxes.withColumnsRenamed({c: f"box_{c}" for c in self.cell_key})
        )
        conds = [
            *(col(c) == col(f"box_{c}") for c in self.cell_key),
            *prefilter,
            expr(" OR ".join(box_conds)),
        ]
        fits_broadcast = TableSize.measure(boxes).fits_broadcast
        return donors.join(
            broadcast(boxes) if fits_broadcast else boxes, conds, "left_semi"
        )

    def _describe(self, records: DataFrame, *measures: Column) -> pa.Table:
        """Collect per-cell row and donor counts and `measures`. The size limit also bounds derived broadcasts."""
        counts = [
            count_if(~col("is_donor")).alias("rows"),
            count_if("is_donor").alias("donors"),
        ]
        cell_stats = records.groupBy(self.cell_key).agg(*counts, *measures)
        return collect_bounded(
            cell_stats, _MAX_TOTAL_CELLS, "cells; search fewer groups at a time"
        )

    def _box_measures(self) -> list[Column]:
        bounds = [
            expr(
                f"{agg}({axis}) FILTER (WHERE {value} IS NOT NULL) AS {value}_{agg}_{axis}"
            )
            for value in self.search.values
            for axis in self.search.axes
            for agg in ("min", "max")
        ]
        return [
            *bounds,
            *(count(value).alias(f"{value}_count") for value in self.search.values),
        ]

    def _boxes(self, cell_stats: pa.Table) -> dict[tuple, BoundingBoxes]:
        """Build a tree of per-cell donor bounding boxes for each group and value column."""
        cells_pdf = cell_stats.to_pandas()
        cell_ids = range(1 << int(cells_pdf["cell"].max()).bit_length())
        boxes = {}
        for group, stats in (
            cells_pdf.groupby(self.search.groups)
            if self.search.groups
            else [((), cells_pdf)]
        ):
            stats = stats.set_index("cell").reindex(cell_ids)
            for value in self.search.values:
                low, high = (
                    stats[[f"{value}_{agg}_{axis}" for axis in self.search.axes]]
                    for agg in ("min", "max")
                )
                counts = stats[f"{value}_count"].fillna(0)
                boxes[(*group, value)] = BoundingBoxes(
                    low.to_numpy(float).T, high.to_numpy(float).T, counts.to_numpy()
                )
        return boxes

    def _search_tiles(
        self, records: DataFrame, cell_stats: pa.Table, boxes: Mapping | None = None
    ) -> DataFrame:
        """Search every (row slice, donor slice) pair within each cell, with one task per such tile."""
        spark = records.sparkSession
        counts = cell_stats.select([*self.cell_key, "rows", "donors"])
        layout, tile_count = _plan_tiles(counts, spark.sparkContext.defaultParallelism)
        hash_slice = "pmod(xxhash64(id), if(is_donor, donor_slices, row_slices))"
        row_slice = expr(f"if(is_donor, other_slice, {hash_slice})")
        donor_slice = expr(f"if(is_donor, {hash_slice}, other_slice)")
        tile_id = (
            col("first_tile") + row_slice * col("donor_slices") + donor_slice
        ).cast("int")
        tiled = (
            records.join(broadcast(spark.createDataFrame(layout)), self.cell_key)
            .withColumn(
                "other_slice",
                expr(
                    "explode(sequence(0, if(is_donor, row_slices, donor_slices) - 1))"
                ),
            )
            .select(
                *records.columns,
                "donor_slices",
                donor_slice.alias("donor_slice"),
                tile_id.alias("tile"),
            )
        )
        return search_tiles(self.search, tiled, tile_count, boxes)


def with_cell(records: DataFrame, splits: KdSplits, axes: Sequence[str]) -> DataFrame:
    """Add the `cell` containing each record. Runs in the JVM because every pass over the donors recomputes it."""
    split_axis = lit(splits.axis.astype(np.int32))
    split_position = lit(splits.position)
    node = col("cell")
    coord = coalesce(
        *(when(split_axis[node] == i, col(name)) for i, name in enumerate(axes))
    )
    # A non-nullable expression stops Spark from repeating the tree traversal in filters inferred from joins.
    child = 2 * node + when(coord >= split_position[node], 1).otherwise(0)
    records = records.withColumn("cell", lit(1))
    for _ in range(splits.depth):
        records = records.withColumn("cell", child)
    return records.withColumn("cell", node - (1 << splits.depth))


def search_tiles(
    search: TileSearch, tiled: DataFrame, tile_count: int, boxes: Mapping | None = None
) -> DataFrame:
    """Repartition records by `tile` and search each tile's rows against its donors."""
    neighbors_ddl = ", ".join(f"{name} {_NEIGHBOR_LIST_TYPE}" for name in search.values)
    schema = f"{tiled.select(search.kept).schema.toDDL()}, {neighbors_ddl}, visits array<int>"
    shared_boxes = WorkerSingleton(tiled.sparkSession, lambda: boxes)

    def search_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return search.search(batches, shared_boxes.get())

    num_partitions = min(max(tile_count, 1), MAX_TASKS)
    return (
        tiled.repartitionById(num_partitions, "tile")
        .groupBy("tile")
        .applyInArrow(search_tile, schema)
    )


def _plan_tiles(cell_stats: pa.Table, parallelism: int) -> tuple[pa.Table, int]:
    """Return the cells that have rows, with `row_slices`, `donor_slices` and `first_tile`, and the tile count."""
    cell_stats = cell_stats.filter(cell_stats["rows"].to_numpy() > 0)
    row_counts = cell_stats["rows"].to_numpy()
    donor_counts = cell_stats["donors"].to_numpy()
    # Donors are replicated to every row slice, so limit slicing even if that leaves cores idle.
    max_rows = np.minimum(np.maximum(2 * donor_counts, CELL_ROWS), TILE_ROWS)
    slice_size = np.minimum(
        np.maximum(row_counts.sum() / parallelism, donor_counts / 4 + _MIN_SLICE_ROWS),
        max_rows,
    )
    row_slices = np.ceil(row_counts / slice_size).astype(np.int32)
    donor_slices = np.ceil(np.maximum(donor_counts, 1) / TILE_ROWS).astype(np.int32)
    tile_counts = row_slices * donor_slices
    layout = (
        cell_stats.append_column("row_slices", pa.array(row_slices))
        .append_column("donor_slices", pa.array(donor_slices))
        .append_column("first_tile", pa.array(tile_counts.cumsum() - tile_counts))
    )
    return layout, int(tile_counts.sum())


def sample_size(depth: int) -> int:
    """Return the number of points to sample for `depth` levels of splits."""
    return min(_SAMPLED_POINTS_PER_CELL << depth, _MAX_SAMPLED_POINTS)


def _plan_cells(
    points: DataFrame, point_count: int, group_sizes: np.ndarray
) -> KdSplits:
    """Choose splits that keep the largest group's cells well below `CELL_ROWS`."""
    max_cells = min(MAX_CELLS, _MAX_TOTAL_CELLS // len(group_sizes))
    depth = min(
        math.ceil(math.log2(1.5 * group_sizes.max() / CELL_ROWS)),
        max_cells.bit_length() - 1,
    )
    n_samples = sample_size(depth)
    fraction = min(1.0, n_samples / point_count)
    sample = collect_bounded(
        points.sample(fraction, seed=0), 4 * n_samples, "sampled points"
    )
    # Deduplicate coordinates, since only a few donors per point remain after pruning.
    distinct = np.unique(to_points(sample, sample.column_names), axis=1)
    depth = min(depth, (distinct.shape[1] // (n_samples >> depth)).bit_length())
    subsample_idx = np.linspace(
        0, distinct.shape[1] - 1, distinct.shape[1] >> depth << depth, dtype=np.int64
    )
    return split_at_medians(distinct[:, subsample_idx], depth)[0]
