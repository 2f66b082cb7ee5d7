"""Fit location clusters (areas) shared across all years and compute per-area statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, explode, lit, try_divide

from lotwise import scratch
from lotwise.operators.areas import (
    AREA_COLUMN,
    AREA_DISTANCE_COLUMN,
    Centres,
    fit_centres,
    refine_centres,
)
from lotwise.operators.groups import PeerGroups
from lotwise.operators.joins import join_large
from lotwise.schema import COORDINATES, LABEL, PARCEL_KEY, SNAPSHOT_YEAR
from lotwise.settings import Settings
from lotwise.sources.store import StoredTable, read_table

AREAS = "areas"
REFINEMENT_ITERATIONS = 10

_AREA_MEASURES = [
    "lotsizesquarefeet",
    "yearbuilt",
    "calculatedfinishedsquarefeet",
    "taxamount",
]
_MIN_AREA_PARCELS = 100


def load_centres(spark: SparkSession, settings: Settings) -> Centres:
    """Load the cluster centres from `settings.area_model`, falling back to the area job's output."""
    return Centres.from_table(
        read_table(spark, settings.area_model or settings.output(AREAS)), COORDINATES
    )


def run_area_fit(spark: SparkSession, settings: Settings) -> DataFrame:
    """Fit cluster centres to the parcel coordinates of all years and write them to `areas`."""
    snapshots = settings.snapshots(spark)
    clusters = fit_centres(snapshots, COORDINATES, settings.area_count, settings.seed)
    centres_df = clusters.centres.to_table(
        spark,
        point_count=clusters.point_count,
        squared_distance_sum=clusters.squared_distance_sum,
    )
    complete_points = int(clusters.point_count.sum())
    return StoredTable(spark, settings.output(AREAS)).replace(
        centres_df.coalesce(1), complete_points=complete_points
    )


def run_area_refinement(spark: SparkSession, settings: Settings) -> DataFrame:
    """Refine a saved area model on the current parcels, preserving its area ids, and write it to `areas`."""
    snapshots = settings.snapshots(spark)
    centres, point_count = refine_centres(
        snapshots, load_centres(spark, settings), REFINEMENT_ITERATIONS
    )
    StoredTable(spark, settings.output(AREAS)).replace(
        centres.to_table(spark).coalesce(1)
    )
    return centres.to_table(spark, point_count=point_count)


def summarise_areas(
    snapshots: DataFrame, sales: DataFrame, centres: Centres, years: Sequence[int]
) -> DataFrame:
    """Aggregate parcel counts, distances to the centre, tax values and sales by year and area, including empty areas."""
    sales_per_parcel = sales.groupBy(*PARCEL_KEY).agg(
        count("*").alias("sales"),
        count(LABEL).alias("labels"),
        F.sum(LABEL).alias("label_sum"),
    )
    parcel_stats = (
        centres.assign(snapshots)
        .groupBy(SNAPSHOT_YEAR, AREA_COLUMN)
        .agg(
            count("*").alias("parcel_count"),
            avg(AREA_DISTANCE_COLUMN).alias("mean_distance"),
            F.max(AREA_DISTANCE_COLUMN).alias("max_distance"),
            avg("taxvaluedollarcnt").alias("mean_tax_value"),
        )
    )
    mean_label = try_divide(F.sum("label_sum"), F.sum("labels"))
    sale_stats = (
        centres.assign(join_large(sales_per_parcel, snapshots, PARCEL_KEY, "inner"))
        .groupBy(SNAPSHOT_YEAR, AREA_COLUMN)
        .agg(F.sum("sales").alias("sale_count"), mean_label.alias(f"mean_{LABEL}"))
    )
    area_stats = parcel_stats.join(sale_stats, [SNAPSHOT_YEAR, AREA_COLUMN], "left")
    all_areas = centres.to_table(snapshots.sparkSession).select(
        explode(lit(list(years))).alias(SNAPSHOT_YEAR), AREA_COLUMN
    )
    summary = all_areas.join(
        scratch.checkpoint(area_stats), [SNAPSHOT_YEAR, AREA_COLUMN], "left"
    )
    return summary.fillna(0, ["parcel_count", "sale_count"])


def compute_area_deviations(snapshots: DataFrame, centres: Centres) -> DataFrame:
    """Compute each parcel's deviations from its area's means for the same year, unless the area has too few parcels."""
    parcel_areas = scratch.materialize(
        centres.assign(snapshots).select(*PARCEL_KEY, AREA_COLUMN, *_AREA_MEASURES),
        "parcel-areas",
    )
    peers = PeerGroups.fit(
        parcel_areas, AREA_COLUMN, _AREA_MEASURES, by=[SNAPSHOT_YEAR]
    )
    return peers.add_deviations(
        parcel_areas, _MIN_AREA_PARCELS, skip_percent=["yearbuilt"]
    ).drop(*_AREA_MEASURES)
