"""Jobs that fit target encoding and rare-level pooling on the training sales and save the results for scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod

from lotwise import scratch
from lotwise.operators.joins import join_large
from lotwise.operators.pooling import fit_frequent_levels, pool_rare_levels
from lotwise.operators.target_encoding import TargetEncoding
from lotwise.plans.training import filter_trainable_rows
from lotwise.schema import (
    LABEL,
    PARCEL_ID,
    PARCEL_KEY,
    SALE_DATE,
    SNAPSHOT_YEAR,
    TEXT_CODES,
)
from lotwise.settings import Settings
from lotwise.sources.store import StoredTable

CATEGORY_STATISTICS = "category_statistics"
KEPT_LEVELS = "kept_levels"

MAIN_CODES = ["heatingorsystemtypeid", "propertylandusetypeid", "airconditioningtypeid"]
CATEGORICAL_COLUMNS = [*MAIN_CODES, *TEXT_CODES]
FOLD, FOLDS = "fold_no", 5


def _read_parcel_categories(spark: SparkSession, settings: Settings) -> DataFrame:
    return settings.snapshots(spark).select(*PARCEL_KEY, *CATEGORICAL_COLUMNS)


def _read_training_sales(spark: SparkSession, settings: Settings) -> DataFrame:
    return filter_trainable_rows(settings.sales(spark), settings).select(
        *PARCEL_KEY, SALE_DATE, LABEL
    )


def run_category_encoding(spark: SparkSession, settings: Settings) -> DataFrame:
    """Write out-of-fold target encodings to `encoded_sales`, and the statistics for scoring to `category_statistics`.

    Folds are assigned by parcel to prevent target leakage through resales. Sales with no matching parcel have null levels.
    """
    with scratch.temporary(spark):
        sales = _read_training_sales(spark, settings).withColumn(
            FOLD, pmod(PARCEL_ID, lit(FOLDS)).cast("int")
        )
        training = scratch.materialize(
            join_large(sales, _read_parcel_categories(spark, settings), PARCEL_KEY),
            "sold",
        )
        smoothing = settings.first_parameters().smoothing
        full_encoding = TargetEncoding.fit(
            training, CATEGORICAL_COLUMNS, LABEL, smoothing
        )
        StoredTable(spark, settings.output(CATEGORY_STATISTICS)).replace(
            full_encoding.levels, prior=full_encoding.prior
        )
        encoded = (
            TargetEncoding.fit(training, CATEGORICAL_COLUMNS, LABEL, smoothing, FOLD)
            .apply(training)
            .drop(*CATEGORICAL_COLUMNS)
        )
        return StoredTable(
            spark, settings.output("encoded_sales"), [SNAPSHOT_YEAR]
        ).replace(encoded)


def load_category_statistics(spark: SparkSession, settings: Settings) -> TargetEncoding:
    """Load the target encoding fitted on all folds, used to encode parcels for scoring."""
    table = StoredTable(spark, settings.output(CATEGORY_STATISTICS))
    return TargetEncoding(
        CATEGORICAL_COLUMNS, table.read(), table.current().notes["prior"]
    )


def run_level_pooling(spark: SparkSession, settings: Settings) -> DataFrame:
    """Write levels with enough training sales to `kept_levels`, and every parcel's pooled categories to `pooled_levels`."""
    parcels = _read_parcel_categories(spark, settings)
    sold_parcels = join_large(
        _read_training_sales(spark, settings), parcels, PARCEL_KEY, "inner"
    )
    frequent_levels = fit_frequent_levels(
        sold_parcels, CATEGORICAL_COLUMNS, settings.min_level_sales
    )
    frequent_levels = StoredTable(spark, settings.output(KEPT_LEVELS)).replace(
        frequent_levels, min_level_sales=settings.min_level_sales
    )
    pooled = pool_rare_levels(parcels, frequent_levels, CATEGORICAL_COLUMNS).drop(
        *CATEGORICAL_COLUMNS
    )
    return StoredTable(
        spark, settings.output("pooled_levels"), [SNAPSHOT_YEAR]
    ).replace(pooled)
