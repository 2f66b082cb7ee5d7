"""Top level of the cover tree search, which determines the vectors to compare before any shuffle.

Query and data vectors are assigned to their nearest sampled centre. A cell's centre and covering radius bound its
inner products with any other cell, so entire cell pairs can be pruned. The sample affects only performance, not
results, because the radii are computed over all rows.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    explode,
    floor,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from lotwise import scratch
from lotwise.llm.batches import sizes_to_offsets
from lotwise.llm.cover_tree import (
    CoverTree,
    kth_score_lower_bound,
    inner_product_bounds,
)
from lotwise.workers import WorkerSingleton

# Caps the sample size. Its square bounds the size of the broadcast routing table.
MAX_CELLS = 1024

_ROW_BATCH_SIZE = 1024


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, min_dimensions: int = 0
) -> np.ndarray:
    """Return a matrix with one vector per row, zero-padded to a common length."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_dimensions)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(vectors)
    return matrix


def sample_centres(df: DataFrame) -> np.ndarray:
    """Sample at most `MAX_CELLS` values of `vector`, in cover tree order so that nearby vectors are adjacent."""
    fraction = min(1.0, MAX_CELLS / max(1, df.count()))
    sample = as_matrix(
        df.select("vector")
        .sample(fraction, seed=0)
        .limit(MAX_CELLS)
        .toArrow()["vector"]
    )
    return (
        CoverTree.build(sample, leaf_size=1).points.astype(np.float64)
        if len(sample)
        else np.zeros((1, 1))
    )


@dataclass(frozen=True)
class Cells:
    """Vectors with their assigned `cell`, plus each cell's row count and covering radius."""

    rows: DataFrame
    centres: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray
    dimensions: int

    @classmethod
    def around(cls, centres: np.ndarray, df: DataFrame) -> "Cells":
        """Assign each row to its nearest centre. Rows are materialized to keep their blocks stable on task retry."""
        shared_centres = WorkerSingleton(df.sparkSession, lambda: centres)

        def find_nearest(vectors: pa.Array) -> pa.Array:
            return _nearest(
                as_matrix(vectors, shared_centres.get().shape[1]), shared_centres.get()
            )

        assigned = df.withColumn(
            "nearest", arrow_udf(find_nearest, "cell long, distance double")("vector")
        )
        salt = xxhash64(monotonically_increasing_id()).alias("draw")
        assigned = scratch.materialize(
            assigned.select(*df.columns, "nearest.*", salt), "vectors"
        )
        sizes = np.zeros(len(centres), np.int64)
        radii = np.zeros(len(centres))
        dimensions = 1
        cell_stats = assigned.groupBy("cell").agg(
            F.count("*"), F.max("distance"), F.max(F.size("vector"))
        )
        for cell, size, radius, max_length in cell_stats.collect():
            sizes[cell], radii[cell], dimensions = (
                size,
                radius,
                max(dimensions, max_length),
            )
        return cls(assigned, centres, sizes, radii, dimensions)

    def reach(self, data: "Cells", k: int) -> np.ndarray:
        """Return a boolean matrix marking the `data` cells that may contain a top-`k` row for each query cell."""
        candidate_mask = np.zeros((len(self.sizes), len(data.sizes)), bool)
        for cell in np.flatnonzero(self.sizes):
            lower, upper = inner_product_bounds(
                self.centres[cell], self.radii[cell], data.centres, data.radii
            )
            candidate_mask[cell] = (data.sizes > 0) & (
                upper >= kth_score_lower_bound(lower, data.sizes, k)
            )
        return candidate_mask


@dataclass(frozen=True)
class Blocks:
    """Consecutive cells partitioned into `count` equal-sized blocks, with the block id in column `name`.

    Small cells share a block, and large cells are spread evenly over several.
    """

    cells: Cells
    name: str
    count: int

    @classmethod
    def of(
        cls, cells: Cells, name: str, block_components: int, min_blocks: int = 1
    ) -> "Blocks":
        """Partition `cells` into blocks of at most roughly `block_components` vector components."""
        return cls(
            cells,
            name,
            max(
                min_blocks,
                -(-int(cells.sizes.sum()) * cells.dimensions // block_components),
            ),
        )

    @property
    def block_rows(self) -> int:
        """Return the target number of rows per block."""
        return max(1, -(-int(self.cells.sizes.sum()) // self.count))

    def sent_to(self, other: "Blocks", candidate_mask: np.ndarray) -> DataFrame:
        """Assign each row its block id and replicate it for every block of `other` that contains a candidate cell."""
        runs = [other.runs_holding(cell_mask) for cell_mask in candidate_mask]
        cells = np.repeat(
            np.arange(len(candidate_mask)), [len(cell_runs) for cell_runs in runs]
        )
        first, last = np.concatenate(runs).T
        offsets = sizes_to_offsets(self.cells.sizes)
        sizes = self.cells.sizes
        df = self.cells.rows
        routes = pa.table(
            {
                "cell": cells,
                "offset": offsets[cells],
                "size": sizes[cells],
                "first": first,
                "last": last,
            }
        )
        position = col("offset") + pmod("draw", "size")
        return (
            df.join(broadcast(df.sparkSession.createDataFrame(routes)), "cell")
            .withColumn(self.name, floor(position / self.block_rows))
            .withColumn(other.name, explode(sequence("first", "last")))
            .drop("distance", "draw", *routes.column_names)
        )

    def runs_holding(self, cell_mask: np.ndarray) -> np.ndarray:
        """Return the (first, last) block ranges that cover the selected cells. Those cells must be non-empty."""
        offsets = sizes_to_offsets(self.cells.sizes)
        first = offsets[:-1][cell_mask] // self.block_rows
        last = (offsets[1:][cell_mask] - 1) // self.block_rows
        mergeable = np.flatnonzero(first[1:] <= last[:-1] + 1)
        return np.column_stack(
            [np.delete(first, mergeable + 1), np.delete(last, mergeable)]
        )


def _nearest(points: np.ndarray, centres: np.ndarray) -> pa.Array:
    centres = np.pad(centres, ((0, 0), (0, points.shape[1] - centres.shape[1])))
    half_squared_norms = (centres**2).sum(axis=1) / 2
    batches = np.array_split(
        points.astype(np.float64), 1 + len(points) // _ROW_BATCH_SIZE
    )
    cells = np.concatenate(
        [(batch @ centres.T - half_squared_norms).argmax(axis=1) for batch in batches]
    )
    return pa.StructArray.from_arrays(
        [cells, np.linalg.norm(points - centres[cells], axis=1)], ["cell", "distance"]
    )
