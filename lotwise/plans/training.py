"""Build the training table and select the rows and columns used for model training."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64

from lotwise import scratch
from lotwise.functions.dates import extract_date_parts
from lotwise.modeling.inputs import ModelInputs, holdout_split
from lotwise.operators.cleaning import drop_outliers
from lotwise.operators.joins import join_large
from lotwise.plans.corrected import (
    STORED_SALES,
    STORED_SNAPSHOTS,
    read_current_sales,
    count_ingested_files,
)
from lotwise.plans.features import (
    FEATURES,
    current_features,
    get_feature_table,
    get_features_for_sales,
)
from lotwise.schema import (
    BASE_YEAR,
    DROP_GROUPS,
    LABEL,
    PARCEL_KEY,
    SALE_DATE,
    SALE_KEY,
    SALES_SCHEMA,
    SNAPSHOT_YEAR,
)
from lotwise.session import tuned_for_wide_tables
from lotwise.settings import Settings
from lotwise.sources.csv_files import write_csv
from lotwise.sources.inputs import SALES
from lotwise.sources.store import VersionedOutput, StoredTable
from lotwise.sources.typed_csv import read_typed_csv, write_typed_csv

log = logging.getLogger(__name__)

TRAINING = "training"
PREVIEW_ROWS = 10


def sale_key() -> Column:
    """Hash the sale's columns into a surrogate key.

    Sales have no natural key, and the holdout split must stay stable after the sale date is dropped.
    """
    return xxhash64(*SALES_SCHEMA.names)


def with_date_parts(sales: DataFrame) -> DataFrame:
    """Add the `year`, `month` and `quarter` of each sale."""
    return sales.withColumns(extract_date_parts(SALE_DATE, BASE_YEAR))


def with_parcel_attributes(
    sales: DataFrame, snapshots: DataFrame, attribute_columns: list[str]
) -> DataFrame:
    """Add date parts, `has_parcel` and the given parcel attributes from the snapshot for each sale's year."""
    parcels = snapshots.select(
        *PARCEL_KEY, lit(True).alias("has_parcel"), *attribute_columns
    )
    return join_large(with_date_parts(sales), parcels, PARCEL_KEY).fillna(
        {"has_parcel": False}
    )


def build_training_rows(spark: SparkSession, settings: Settings) -> DataFrame:
    """Join sales to parcel features and add date parts. Sales with no matching parcel get null features."""
    sales = read_current_sales(spark, settings).select(
        *PARCEL_KEY, SALE_DATE, LABEL, sale_key().alias(SALE_KEY)
    )
    return with_date_parts(
        join_large(sales, get_features_for_sales(spark, settings, sales), PARCEL_KEY)
    )


def split_sales(df: DataFrame, settings: Settings) -> DataFrame:
    """Assign each labelled row a `split_name` for holdout validation. Requires a `sale_key` column."""
    return holdout_split(
        df,
        LABEL,
        SALE_KEY,
        settings.validation_share,
        settings.seed,
        settings.outlier_threshold,
    )


def filter_trainable_rows(training_df: DataFrame, settings: Settings) -> DataFrame:
    """Return the labelled, non-outlier sales used for a full refit."""
    return drop_outliers(training_df, LABEL, settings.outlier_threshold)


def select_model_inputs(training_df: DataFrame, settings: Settings) -> ModelInputs:
    """Select all columns except the keys, sale date, label and dropped feature groups as model inputs."""
    dropped_columns = [
        name for group in settings.drop_groups for name in DROP_GROUPS[group]
    ]
    inputs = ModelInputs.of(
        training_df, [*PARCEL_KEY, SALE_KEY, SALE_DATE, LABEL, *dropped_columns]
    )
    log.info(
        "%d model inputs: %s. Categorical: %s",
        len(inputs.names),
        inputs.names,
        inputs.categorical,
    )
    return inputs


def get_training_table(spark: SparkSession, settings: Settings) -> StoredTable:
    """Return the stored training table."""
    return StoredTable(spark, settings.output(TRAINING), partition_by=[SNAPSHOT_YEAR])


def current_training(spark: SparkSession, settings: Settings) -> DataFrame:
    """Read the stored training table. Raise `ValueError` if deliveries have been ingested since it was built."""
    table = get_training_table(spark, settings)
    if table.current().notes.get("deliveries", [0, 0]) != _get_ingested_file_counts(
        spark, settings
    ):
        raise ValueError(
            f"{table.path} was made with other deliveries; run the refresh job."
        )
    return table.read()


def training_is_current(spark: SparkSession, settings: Settings) -> bool:
    """Return whether the stored training table was built from the latest stored features and current sales."""
    latest_version = get_training_table(spark, settings).latest()
    return (
        latest_version is not None
        and _get_lineage(spark, settings).items() <= latest_version.notes.items()
    )


def _get_lineage(spark: SparkSession, settings: Settings) -> dict:
    feature_version = get_feature_table(spark, settings).latest()
    sales_sources = settings.origins(spark, SALES)
    return {
        "features": feature_version and feature_version.folder,
        "sales": sales_sources,
        "deliveries": _get_ingested_file_counts(spark, settings),
    }


def _get_ingested_file_counts(spark: SparkSession, settings: Settings) -> list[int]:
    return [
        count_ingested_files(spark, settings, name)
        for name in (STORED_SNAPSHOTS, STORED_SALES)
    ]


@tuned_for_wide_tables
def run_training_table(spark: SparkSession, settings: Settings) -> DataFrame:
    """Join the sales to their features, and write `training` and a `training_preview` CSV."""
    lineage = _get_lineage(spark, settings)
    with scratch.temporary(spark):
        training_df = get_training_table(spark, settings).replace(
            build_training_rows(spark, settings).drop(SALE_DATE), **lineage
        )
    with VersionedOutput(
        spark, settings.output("training_preview")
    ).publish() as version:
        write_csv(training_df.limit(PREVIEW_ROWS), version.folder)
    return training_df


@tuned_for_wide_tables
def run_export(spark: SparkSession, settings: Settings) -> DataFrame:
    """Export the feature and training tables to `export/` as typed CSV, for tools that cannot read Parquet."""
    for name, read_table in (
        (FEATURES, current_features),
        (TRAINING, current_training),
    ):
        write_typed_csv(read_table(spark, settings), settings.output(f"export/{name}"))
    return read_typed_csv(spark, settings.output(f"export/{TRAINING}"))
