"""Profiles, audits and correlations of the raw inputs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lotwise.functions.columns import double_columns
from lotwise.operators import correlation, profiling
from lotwise.operators.audits import find_changed_rows
from lotwise.operators.unions import union_with_tag
from lotwise.plans import exploration
from lotwise.queries.defaults import scratch_settings
from lotwise.schema import LABEL, PARCEL_ID, SNAPSHOT_YEAR, YEARS
from lotwise.sources.inputs import SALES, SNAPSHOTS

# Pairs of columns that measure the same attribute.
REDUNDANT_PAIRS = [
    ("bathroomcnt", "calculatedbathnbr"),
    ("finishedsquarefeet50", "finishedfloor1squarefeet"),
    ("calculatedfinishedsquarefeet", "finishedsquarefeet12"),
    ("calculatedfinishedsquarefeet", "finishedsquarefeet15"),
]


def _apply_per_snapshot(
    spark: SparkSession, folder: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return union_with_tag(
        SNAPSHOT_YEAR,
        {year: transform(SNAPSHOTS.read_year(spark, folder, year)) for year in YEARS},
    )


def _read_sold_parcels(spark: SparkSession, folder: str) -> DataFrame:
    return exploration.join_sales_to_parcels(
        SALES.read(spark, folder), SNAPSHOTS.read(spark, folder)
    )


def explore_sold_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Run the exploration job and return its column profile of the sold parcels."""
    return exploration.run_exploration(spark, scratch_settings(spark, folder))


def audit_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Check that joining sales to parcels preserves the row count, and count orphan sales, duplicates and resales."""
    return exploration.audit_join(
        SALES.read(spark, folder), SNAPSHOTS.read(spark, folder), YEARS
    )


def profile_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every column of each full snapshot to identify mostly null or constant columns."""
    return _apply_per_snapshot(spark, folder, profiling.profile_columns)


def approx_profile_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the snapshots in one pass, with approximate distinct counts per year and overall."""
    return profiling.estimate_profile(
        {str(year): SNAPSHOTS.read_year(spark, folder, year) for year in YEARS}
    )


def numeric_sales_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the all-numeric table of sold parcels used to compute correlations."""
    return exploration.to_numeric_table(_read_sold_parcels(spark, folder))


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations between the numeric columns of the sold parcels."""
    numeric_df = numeric_sales_table(spark, folder).drop(SNAPSHOT_YEAR)
    return correlation.correlation_matrix(numeric_df, numeric_df.columns)


def label_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each numeric column's correlation with the label, for feature screening."""
    numeric_df = numeric_sales_table(spark, folder).drop(SNAPSHOT_YEAR)
    return correlation.label_correlations(numeric_df, numeric_df.columns, LABEL)


def census_id_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sold parcels whose two census IDs differ. Two nulls are treated as equal."""
    return exploration.census_id_mismatches(_read_sold_parcels(spark, folder))


def smallest_positive_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find each numeric column's minimum positive value, and count its zeros and negative sentinel values."""

    def profile_snapshot(snapshot: DataFrame) -> DataFrame:
        parsed_df = exploration.with_numeric_census_ids(snapshot)
        return profiling.smallest_positive_values(
            parsed_df.select(double_columns(parsed_df))
        )

    return _apply_per_snapshot(spark, folder, profile_snapshot)


def redundant_column_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Measure agreement within each redundant column pair, to decide which columns to merge or drop."""
    return _apply_per_snapshot(
        spark,
        folder,
        lambda snapshot: profiling.column_agreement(snapshot, REDUNDANT_PAIRS),
    )


def category_level_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each raw category code per snapshot and in the sales, to find levels absent from the training data."""
    return exploration.count_category_levels(
        SALES.read(spark, folder), SNAPSHOTS.read(spark, folder), YEARS
    )


def snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the parcels added, removed or changed between the snapshots, along with the changed columns."""
    return find_changed_rows(
        *(SNAPSHOTS.read_year(spark, folder, year) for year in YEARS), PARCEL_ID
    )
