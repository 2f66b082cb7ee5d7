"""Location clustering and nearest-neighbour queries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_max, avg, sqrt, struct

from lotwise.operators import neighbors
from lotwise.operators.areas import AREA_COLUMN, AREA_DISTANCE_COLUMN, Centres
from lotwise.operators.cleaning import drop_outliers
from lotwise.operators.joins import join_lookup
from lotwise.plans import areas
from lotwise.plans.features import NEIGHBOR_TARGETS
from lotwise.queries.defaults import scratch_settings
from lotwise.schema import (
    COORDINATES,
    LABEL,
    OUTLIER_THRESHOLD,
    PARCEL_ID,
    PARCEL_KEY,
    SNAPSHOT_YEAR,
    YEARS,
)
from lotwise.sources.inputs import SALES, SNAPSHOTS

_ASSESSED_VALUE = "taxvaluedollarcnt"
_LIVING_AREA = "calculatedfinishedsquarefeet"


def _load_saved_centres(spark: SparkSession, folder: str) -> Centres:
    return areas.load_centres(spark, scratch_settings(spark, folder))


def cluster_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save 300 cluster centres on both snapshots; return each with its point count and error."""
    return areas.run_area_fit(spark, scratch_settings(spark, folder))


def refine_area_centres(spark: SparkSession, folder: str) -> DataFrame:
    """Refine the saved centres with ten k-means iterations on the current snapshots, preserving their IDs."""
    return areas.run_area_refinement(spark, scratch_settings(spark, folder))


def fit_and_assign_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, save and reload cluster centres, then return each parcel's area, distance and centre coordinates."""
    settings = scratch_settings(spark, folder, area_model=None)
    areas.run_area_fit(spark, settings)
    centres = areas.load_centres(spark, settings)
    centres_df = centres.to_table(spark).withColumnsRenamed(
        {name: f"centre_{name}" for name in COORDINATES}
    )
    assigned_df = centres.assign(settings.snapshots(spark)).select(
        *PARCEL_KEY, AREA_COLUMN, AREA_DISTANCE_COLUMN
    )
    return join_lookup(assigned_df, centres_df, [AREA_COLUMN])


def assign_nearest_area(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each parcel to the nearest saved centre and return the area ID and distance."""
    assigned_df = _load_saved_centres(spark, folder).assign(
        SNAPSHOTS.read(spark, folder)
    )
    return assigned_df.select(*PARCEL_KEY, AREA_COLUMN, AREA_DISTANCE_COLUMN)


def area_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate parcel counts, distances to the centre, assessed values and sales by saved area and year."""
    snapshots_df = SNAPSHOTS.read(spark, folder)
    sales_df = SALES.read(spark, folder)
    return areas.summarise_areas(
        snapshots_df, sales_df, _load_saved_centres(spark, folder), YEARS
    )


def area_deviation_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each parcel's deviations from its area's means, for areas with at least 100 parcels."""
    return areas.compute_area_deviations(
        SNAPSHOTS.read(spark, folder), _load_saved_centres(spark, folder)
    )


def neighbor_means(spark: SparkSession, folder: str) -> DataFrame:
    """Compute inverse-distance-weighted means of four attributes over each parcel's five nearest neighbours."""
    snapshots_df = SNAPSHOTS.read(spark, folder)
    return neighbors.neighbor_means(
        snapshots_df, PARCEL_ID, NEIGHBOR_TARGETS, COORDINATES, by=[SNAPSHOT_YEAR]
    ).drop(*COORDINATES)


def neighbor_mean_by_size(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the weighted mean assessed value of each parcel's five nearest neighbours by living area."""
    output_col = f"neighbor_mean_{_ASSESSED_VALUE}_wrt_size"
    return neighbors.neighbor_mean(
        SNAPSHOTS.read(spark, folder),
        PARCEL_ID,
        _ASSESSED_VALUE,
        _LIVING_AREA,
        output_col,
        by=[SNAPSHOT_YEAR],
    )


def neighbor_mean_by_traits(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the weighted mean assessed value of each parcel's five nearest neighbours by size, lot size and age."""
    feature_cols = [_LIVING_AREA, "lotsizesquarefeet", "yearbuilt"]
    output_col = f"neighbor_mean_{_ASSESSED_VALUE}_wrt_traits"
    return neighbors.neighbor_mean(
        SNAPSHOTS.read(spark, folder),
        PARCEL_ID,
        _ASSESSED_VALUE,
        feature_cols,
        output_col,
        by=[SNAPSHOT_YEAR],
    )


def nearest_parcels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five nearest neighbours of each parcel in the latest snapshot, with their distances."""
    return neighbors.neighbor_table(
        SNAPSHOTS.read(spark, folder, YEARS[-1:]), PARCEL_ID, COORDINATES
    )


def approx_nearest_parcels(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate `nearest_parcels` in one shuffle, searching each cell plus a narrow buffer. Recall is above 95%."""
    parcels_df = SNAPSHOTS.read(spark, folder, YEARS[-1:])
    return neighbors.neighbor_table(
        parcels_df, PARCEL_ID, COORDINATES, approximate=True
    )


def nearby_sale_error(spark: SparkSession, folder: str) -> DataFrame:
    """For each latest-year parcel, compute the weighted mean label of the five nearest parcels sold the prior year."""
    prior_year, latest_year = YEARS
    sales_df = drop_outliers(
        SALES.read(spark, folder, [prior_year]), LABEL, OUTLIER_THRESHOLD
    )
    candidates_df = (
        sales_df.groupBy(PARCEL_ID)
        .agg(avg(LABEL).alias(LABEL))
        .join(SNAPSHOTS.read(spark, folder, [prior_year]), PARCEL_ID)
    )

    def aggregate_neighbors(neighbors_col: str, k: int) -> Column:
        return struct(
            neighbors.inverse_distance_mean(neighbors_col, k).alias(f"nearby_{LABEL}"),
            sqrt(array_max(f"{neighbors_col}.squared_distance")).alias(
                "farthest_distance"
            ),
        )

    parcels_df = SNAPSHOTS.read(spark, folder, [latest_year])
    neighbor_stats_df = neighbors.nearest_neighbors(
        parcels_df,
        candidates_df,
        PARCEL_ID,
        COORDINATES,
        [LABEL],
        summary=aggregate_neighbors,
    )
    return neighbor_stats_df.select(PARCEL_ID, f"{LABEL}.*")
