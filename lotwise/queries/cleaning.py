"""Queries for cleaning and encoding the snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lotwise import scratch
from lotwise.functions.arithmetic import COMBINE_METHODS, combine_values
from lotwise.operators import cleaning, encoding
from lotwise.operators.sizing import repartition_if_needed
from lotwise.operators.target_encoding import TargetEncoding
from lotwise.operators.vocabulary import apply_vocabulary, fit_vocabulary
from lotwise.plans.categories import (
    MAIN_CODES,
    run_category_encoding,
    run_level_pooling,
)
from lotwise.plans.exploration import join_sales_to_parcels
from lotwise.plans.features import (
    VOCABULARY_THRESHOLDS,
    fit_one_hot_layout,
    run_one_hot,
)
from lotwise.plans.validation import run_validation
from lotwise.queries.defaults import scratch_settings
from lotwise.schema import (
    CODE_LISTS,
    FLAGS,
    LABEL,
    OUTLIER_THRESHOLD,
    PARCEL_ID,
    PARCEL_KEY,
    SNAPSHOT_YEAR,
    YEARS,
    ZIP,
)
from lotwise.sources.inputs import SALES, SNAPSHOTS
from lotwise.sources.typed_csv import read_typed_csv, write_typed_csv


def parse_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the three string flag columns as numbers and count the invalid flags per parcel."""
    parsed_df = cleaning.parse_flags(
        SNAPSHOTS.read(spark, folder), FLAGS, count_as="invalid_flags"
    )
    return parsed_df.select(*PARCEL_KEY, *FLAGS, "invalid_flags")


def validate_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Report the flags, codes and census IDs that the feature job cannot parse or recognize."""
    return run_validation(spark, scratch_settings(spark, folder)).drop("value")


def downcast_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Downcast the snapshots' double columns to float, halving their size."""
    return cleaning.downcast_doubles(SNAPSHOTS.read(spark, folder))


def combine_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Combine the two bathroom counts using each method, with and without -1 as a null sentinel."""
    combined_columns = [
        combine_values("bathroomcnt", "calculatedbathnbr", method, sentinel).alias(
            f"{prefix}_{method}"
        )
        for prefix, sentinel in (("plain", None), ("sentinel", -1))
        for method in COMBINE_METHODS
    ]
    return SNAPSHOTS.read(spark, folder).select(*PARCEL_KEY, *combined_columns)


def typed_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the snapshots as typed CSV and read them back as a downstream job would."""
    path = scratch.new_scratch_path(spark, "typed-csv")
    snapshots = repartition_if_needed(SNAPSHOTS.read(spark, folder), PARCEL_ID)
    write_typed_csv(encoding.mark_categorical(snapshots, MAIN_CODES), path)
    return read_typed_csv(spark, path)


def encode_fixed_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Encode nine categorical columns as code list indices, with reserved codes for null and unknown values."""
    return encoding.encode_fixed_lists(
        SNAPSHOTS.read(spark, folder), CODE_LISTS
    ).select(*PARCEL_KEY, *CODE_LISTS)


def encode_min_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Encode ZIP area, year built and bathroom count as integer offsets from their minimum in each snapshot."""
    columns = [ZIP, "yearbuilt", "bathroomcnt"]
    parcels = SNAPSHOTS.read(spark, folder).select(*PARCEL_KEY, *columns)
    return encoding.encode_min_shift(parcels, columns, by=[SNAPSHOT_YEAR]).drop(
        *columns
    )


def encode_one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """Write the wide one-hot table and return the index of the active indicator for each categorical column."""
    snapshots = SNAPSHOTS.read(spark, folder)
    layout = fit_one_hot_layout(snapshots)
    run_one_hot(spark, scratch_settings(spark, folder), layout)
    index_columns = [
        index_expr.alias(name) for name, index_expr in layout.slots().items()
    ]
    return snapshots.select(
        *PARCEL_KEY, *index_columns, lit(len(layout.names)).alias("indicator_count")
    )


def one_hot_table(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot encode the nine categorical columns, including null indicators, with the same layout for both years."""
    snapshots = SNAPSHOTS.read(spark, folder)
    return fit_one_hot_layout(snapshots).widen(snapshots)


def frequent_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a vocabulary of frequent zoning and land use codes, with IDs shared across both snapshots."""
    return fit_vocabulary(
        SNAPSHOTS.read(spark, folder), VOCABULARY_THRESHOLDS, SNAPSHOT_YEAR, YEARS
    )


def encode_shared_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Encode zoning and land use strings as their IDs in the shared vocabularies."""
    parcels = SNAPSHOTS.read(spark, folder).select(*PARCEL_KEY, *VOCABULARY_THRESHOLDS)
    vocabulary = fit_vocabulary(parcels, VOCABULARY_THRESHOLDS, SNAPSHOT_YEAR, YEARS)
    return apply_vocabulary(parcels, vocabulary, list(VOCABULARY_THRESHOLDS))


def target_encode_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a smoothed target encoding on the earlier year's sales and apply it to the later year's parcels."""
    fit_year, apply_year = YEARS
    columns = [*MAIN_CODES, ZIP, "propertyzoningdesc"]
    sales = cleaning.drop_outliers(
        SALES.read(spark, folder, [fit_year]), LABEL, OUTLIER_THRESHOLD
    )
    encoder = TargetEncoding.fit(
        join_sales_to_parcels(sales, SNAPSHOTS.read(spark, folder, [fit_year])),
        columns,
        LABEL,
    )
    return encoder.apply(
        SNAPSHOTS.read(spark, folder, [apply_year]).select(PARCEL_ID, *columns)
    ).drop(*columns)


def out_of_fold_category_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Apply smoothed out-of-fold target encoding to the training sales, with folds assigned by parcel."""
    return run_category_encoding(spark, scratch_settings(spark, folder))


def pool_rare_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Index each parcel's categorical columns, pooling values with fewer than 100 training sales into one level."""
    return run_level_pooling(spark, scratch_settings(spark, folder))
