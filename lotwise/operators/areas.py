"""Cluster planar coordinates into areas with k-means and assign each row to its nearest centre."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, greatest, least, lit

from lotwise import scratch
from lotwise.functions.columns import require_columns
from lotwise.operators.kdtree import PointIndex, to_points
from lotwise.operators.sizing import collect_bounded

log = logging.getLogger(__name__)

AREA_COLUMN = "area_id"
AREA_DISTANCE_COLUMN = "area_center_distance"
MAX_CENTRES = 1_000_000

# A fit has converged when updating the centres would reduce the squared error by at most this fraction.
_CONVERGENCE_TOLERANCE = 0.005
_MAX_SETTLING_STEPS = 100


@dataclass(frozen=True)
class Centres:
    """Up to `MAX_CENTRES` cluster centres. `ids` is sorted ascending and `positions` has one row per coordinate."""

    coordinates: Sequence[str]
    ids: np.ndarray
    positions: np.ndarray

    @classmethod
    def from_table(cls, table: DataFrame, coordinates: Sequence[str]) -> "Centres":
        """Load centres from a DataFrame with `area_id` and the coordinate columns."""
        require_columns(table, [AREA_COLUMN, *coordinates], "The area model")
        rows = collect_bounded(
            table.select(AREA_COLUMN, *coordinates), MAX_CENTRES, "area centres"
        ).sort_by(AREA_COLUMN)
        return cls(
            coordinates, rows[AREA_COLUMN].to_numpy(), to_points(rows, coordinates)
        )

    def to_table(self, spark: SparkSession, **extra: np.ndarray) -> DataFrame:
        """Return the centres as a DataFrame that `from_table` can load, with any `extra` columns appended."""
        return spark.createDataFrame(
            pa.table(
                {
                    AREA_COLUMN: self.ids,
                    **dict(zip(self.coordinates, self.positions)),
                    **extra,
                }
            )
        )

    def assign(self, table: DataFrame) -> DataFrame:
        """Add the nearest centre's `area_id` and `area_center_distance`, or nulls if any coordinate is null.

        Ties resolve to the lowest id. Each batch queries a spatial index of the centres, which avoids a shuffle and
        also works on streaming DataFrames.
        """
        ids = self.ids
        index = PointIndex(self.positions) if len(self.ids) else None

        @arrow_udf("id bigint, distance double")
        def find_nearest_centre(*axes: pa.Array) -> pa.Array:
            points = np.array(
                [
                    pc.cast(axis, pa.float64()).to_numpy(zero_copy_only=False)
                    for axis in axes
                ]
            )
            is_invalid = ~np.isfinite(points).all(axis=0)
            centre_idx, squared_distances = index.nearest(
                np.where(is_invalid, 0.0, points), 1
            )
            fields = [
                pa.array(ids[centre_idx[:, 0]], pa.int64()),
                pa.array(np.sqrt(squared_distances[:, 0])),
            ]
            return pa.StructArray.from_arrays(
                fields, ["id", "distance"], mask=pa.array(is_invalid)
            )

        nearest = (
            find_nearest_centre(*self.coordinates)
            if index
            else lit(None).cast(find_nearest_centre.returnType)
        )
        return (
            table.withColumn("_nearest", nearest)
            .withColumns(
                {
                    AREA_COLUMN: col("_nearest.id"),
                    AREA_DISTANCE_COLUMN: col("_nearest.distance"),
                }
            )
            .drop("_nearest")
        )


@dataclass(frozen=True)
class Clusters:
    """Per-cluster statistics: point count, sum of squared distances to the centre, and mean position."""

    centres: Centres
    point_count: np.ndarray
    squared_distance_sum: np.ndarray
    means: np.ndarray

    @classmethod
    def measure(cls, points: DataFrame, centres: Centres) -> "Clusters":
        """Compute cluster statistics from weighted `points` in one pass. An empty cluster's mean is its centre."""
        weight = col("weight")
        # Clamp to [min, max] so that floating-point error cannot shift the mean of identical points.
        means = [
            least(
                greatest(F.sum(weight * col(name)) / F.sum(weight), F.min(name)),
                F.max(name),
            ).alias(name)
            for name in centres.coordinates
        ]
        sums = [F.sum(weight).alias("count"), F.sum(_weighted_error()).alias("squared")]
        stats = collect_bounded(
            centres.assign(points).groupBy(AREA_COLUMN).agg(*sums, *means),
            MAX_CENTRES,
            "areas",
        )
        stats = stats.drop_null()
        num_centres = len(centres.ids)
        clusters = cls(
            centres,
            np.zeros(num_centres, np.int64),
            np.zeros(num_centres),
            centres.positions.copy(),
        )
        non_empty_idx = np.searchsorted(centres.ids, stats[AREA_COLUMN].to_numpy())
        clusters.point_count[non_empty_idx] = stats["count"].to_numpy()
        clusters.squared_distance_sum[non_empty_idx] = stats["squared"].to_numpy()
        clusters.means[:, non_empty_idx] = to_points(stats, centres.coordinates)
        return clusters

    def moved(self) -> Centres:
        """Return the centres updated to their cluster means."""
        return replace(self.centres, positions=self.means)

    def is_settled(self) -> bool:
        """Return whether the error reduction from another update is within the convergence tolerance."""
        error_reduction = (
            self.point_count * (self.means - self.centres.positions) ** 2
        ).sum()
        return (
            error_reduction <= _CONVERGENCE_TOLERANCE * self.squared_distance_sum.sum()
        )


def refine_centres(
    table: DataFrame, centres: Centres, iterations: int
) -> tuple[Centres, np.ndarray]:
    """Warm-start k-means from `centres`. Return the updated centres and the point counts from the last assignment."""
    if iterations < 1:
        raise ValueError("Refining needs at least one iteration.")
    with _weighted_points(table, centres.coordinates) as points:
        for _ in range(iterations):
            clusters = Clusters.measure(points, centres)
            centres = clusters.moved()
    return centres, clusters.point_count


def fit_centres(
    table: DataFrame, coordinates: Sequence[str], count: int, seed: int
) -> Clusters:
    """Fit `count` centres to the rows with complete coordinates, or one per distinct point if there are fewer.

    Spark ML's KMeans may stop before converging or leave clusters empty, so extra iterations run until the
    fit has converged and every cluster is non-empty.
    """
    if not 2 <= count <= MAX_CENTRES:
        raise ValueError(f"The number of centres must be from 2 to {MAX_CENTRES:,}.")
    with _weighted_points(table, coordinates) as points:
        bounds = [array(*map(agg_func, coordinates)) for agg_func in (F.min, F.max)]
        distinct_count, total_count, lower, upper = points.agg(
            F.count("*"), F.sum("weight"), *bounds
        ).first()
        log.info(
            "Fitting %d centres to %d complete points at %d locations",
            count,
            total_count or 0,
            distinct_count,
        )
        if distinct_count <= count:
            positions = to_points(
                collect_bounded(points.orderBy(*coordinates), count, "points"),
                coordinates,
            )
            return Clusters.measure(points, _assign_centre_ids(coordinates, positions))

        features_df = points.select(
            array_to_vector(array(*coordinates)).alias("features"), "weight"
        )
        model = KMeans(
            k=count, seed=seed, weightCol="weight", initSteps=4, maxIter=15
        ).fit(features_df)
        positions = np.clip(np.array(model.clusterCenters()), lower, upper).T
        clusters = Clusters.measure(points, _assign_centre_ids(coordinates, positions))
        for _ in range(_MAX_SETTLING_STEPS):
            if (
                clusters.is_settled()
                and np.count_nonzero(clusters.point_count) == count
            ):
                return clusters
            clusters = Clusters.measure(
                points, _update_centres(points, clusters, count)
            )
    raise RuntimeError(
        f"The centres have not settled after {_MAX_SETTLING_STEPS} steps; try fewer or another seed."
    )


def _update_centres(points: DataFrame, clusters: Clusters, count: int) -> Centres:
    """Update centres to their cluster means and reseed empty clusters at the points with the highest weighted error."""
    coordinates = clusters.centres.coordinates
    positions = clusters.means[:, clusters.point_count > 0]
    if num_empty := count - positions.shape[1]:
        seeds = (
            clusters.centres.assign(points)
            .orderBy(_weighted_error().desc(), *coordinates)
            .limit(num_empty)
            .toArrow()
        )
        positions = np.hstack([positions, to_points(seeds, coordinates)])
    return _assign_centre_ids(coordinates, positions)


def _weighted_error() -> Column:
    return col("weight") * col(AREA_DISTANCE_COLUMN) * col(AREA_DISTANCE_COLUMN)


@contextmanager
def _weighted_points(
    table: DataFrame, coordinates: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield deduplicated non-null points with their row count as `weight`, materialised for reuse in the context."""
    non_null_df = table.select(
        *(col(name).cast("double") for name in coordinates)
    ).dropna()
    weighted_df = non_null_df.groupBy(*coordinates).agg(F.count("*").alias("weight"))
    with scratch.temporary(table.sparkSession):
        yield scratch.materialize(
            weighted_df.sortWithinPartitions(*coordinates), "points"
        )


def _assign_centre_ids(coordinates: Sequence[str], positions: np.ndarray) -> Centres:
    """Assign zero-based ids in coordinate order so that tree splits on the id are spatially meaningful."""
    return Centres(
        coordinates,
        np.arange(positions.shape[1]),
        positions[:, np.lexsort(positions[::-1])],
    )
