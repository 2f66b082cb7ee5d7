"""Scoring and evaluation queries for the saved tree model."""

from pyspark.sql import DataFrame, SparkSession

from lotwise.plans import monitoring
from lotwise.plans.prediction import load_snapshot_model, run_prediction
from lotwise.queries.defaults import saved_model_settings


def predict_from_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Write the prediction file from the saved model, reusing October's prediction for November and December."""
    return run_prediction(spark, saved_model_settings(spark, folder))


def predict_each_month_from_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Write the prediction file from the saved model, scoring each of the six months separately."""
    return run_prediction(spark, saved_model_settings(spark, folder, each_month=True))


def saved_model_error_by_zip(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the saved model on actual sales by year and ZIP area, against a baseline that predicts zero."""
    settings = saved_model_settings(spark, folder)
    model = load_snapshot_model(spark, settings)
    return monitoring.compute_error_by_zip(
        settings.sales(spark), settings.snapshots(spark), model
    )


def compare_month_modes(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the saved model's error in the prediction months when reusing October versus scoring each month."""
    settings = saved_model_settings(spark, folder)
    model = load_snapshot_model(spark, settings)
    return monitoring.compute_error_by_month_mode(
        settings.sales(spark), settings.snapshots(spark), model, settings.years
    )
