"""Queries that run the streaming jobs on the available files and return their final tables."""

from pyspark.sql import DataFrame, SparkSession

from lotwise.queries.defaults import saved_model_settings, scratch_settings
from lotwise.schema import SNAPSHOT_YEAR, YEARS
from lotwise.streaming import parcels, sales


def stream_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich incoming sales with date parts and parcel attributes, and append them to a training table."""
    return sales.run_training_stream(spark, scratch_settings(spark, folder))


def stream_monthly_label_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain monthly sale counts, outlier counts and label means, including late-arriving sales."""
    return sales.run_label_stream(spark, scratch_settings(spark, folder))


def stream_model_error(spark: SparkSession, folder: str) -> DataFrame:
    """Score incoming sales with the saved model and track the weekly mean absolute error."""
    return sales.run_error_stream(spark, saved_model_settings(spark, folder))


def stream_score_parcels(spark: SparkSession, folder: str) -> DataFrame:
    """Assign an area and compute the October prediction for each incoming parcel of the latest year."""
    return parcels.run_scoring_stream(
        spark, saved_model_settings(spark, folder, years=YEARS[-1:])
    ).drop(SNAPSHOT_YEAR)


def stream_current_parcels(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a table of the latest record per parcel as snapshots arrive."""
    return parcels.run_current_parcel_stream(spark, scratch_settings(spark, folder))


def stream_zip_means(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the parcel count and seven running means per ZIP code as snapshots arrive."""
    return parcels.run_zip_stream(spark, scratch_settings(spark, folder))
