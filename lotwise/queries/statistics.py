"""Queries for medians, dominant values and bin edges."""

from pyspark.sql import DataFrame, SparkSession

from lotwise.functions.columns import double_columns
from lotwise.operators import quantiles
from lotwise.operators.dominant import dominant_values
from lotwise.schema import (
    LABEL,
    PARCEL_ID,
    PARCEL_KEY,
    SALE_DATE,
    SALES_SCHEMA,
    SNAPSHOT_YEAR,
    YEARS,
    ZIP,
)
from lotwise.sources.inputs import SALES, SNAPSHOTS

DOMINANT_VALUE_COLUMNS = [
    "lotsizesquarefeet",
    "yearbuilt",
    "calculatedfinishedsquarefeet",
    "taxvaluedollarcnt",
    "taxamount",
]
_NUM_BINS = 255


def period_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact median label by year, by month of year and by quarter of year."""
    medians_df = quantiles.period_medians(SALES.read(spark, folder), SALE_DATE, LABEL)
    return medians_df.withColumnsRenamed(
        {"value_count": "label_count", "median": f"median_{LABEL}"}
    )


def approx_period_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate `period_medians` in a single pass."""
    medians_df = quantiles.period_medians(
        SALES.read(spark, folder), SALE_DATE, LABEL, exact=False
    )
    return medians_df.withColumnsRenamed(
        {"value_count": "label_count", "median": "median_estimate"}
    )


def period_median_features(spark: SparkSession, folder: str) -> DataFrame:
    """Replace each sale's date with its year, month and quarter label medians, which include its own label."""
    return quantiles.add_period_medians(
        SALES.read(spark, folder), SALE_DATE, LABEL
    ).drop(SALE_DATE)


def prior_year_median_features(spark: SparkSession, folder: str) -> DataFrame:
    """Add month and quarter label medians to the latest year's sales, using the prior year to avoid target leakage."""
    prior_year_df, latest_year_df = (
        SALES.read(spark, folder, [year]).select(SALES_SCHEMA.names) for year in YEARS
    )
    return quantiles.add_period_medians(
        latest_year_df, SALE_DATE, LABEL, ["month", "quarter"], fit_on=prior_year_df
    )


def dominant_value_by_column(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the dominant value (the largest cluster's centre) of five columns in each snapshot."""
    # Add a placeholder row per year so that empty snapshots still appear in the result.
    years_df = spark.range(YEARS[0], YEARS[-1] + 1, numPartitions=1).selectExpr(
        f"int(id) AS {SNAPSHOT_YEAR}"
    )
    parcels_df = SNAPSHOTS.read(spark, folder).unionByName(
        years_df, allowMissingColumns=True
    )
    unpivoted_df = parcels_df.unpivot(
        PARCEL_KEY, DOMINANT_VALUE_COLUMNS, "column_name", "value"
    )
    return dominant_values(
        unpivoted_df, [SNAPSHOT_YEAR, "column_name"], "value", order=PARCEL_ID
    )


def dominant_value_by_zip(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the dominant assessed value by year and ZIP code. The estimate is robust to a few outliers."""
    return dominant_values(
        SNAPSHOTS.read(spark, folder),
        [SNAPSHOT_YEAR, ZIP],
        "taxvaluedollarcnt",
        order=PARCEL_ID,
    )


def feature_bin_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the edges of 255 equal-frequency bins per numeric column, shared by both snapshots."""
    snapshots_df = SNAPSHOTS.read(spark, folder)
    return quantiles.bin_edges(snapshots_df, double_columns(snapshots_df), _NUM_BINS)
