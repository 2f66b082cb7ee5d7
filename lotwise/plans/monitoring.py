"""Monitor a saved model's prediction error against actual sales."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, isnotnull, lit, month, year

from lotwise.functions.dates import year_month
from lotwise.modeling.evaluation import mean_absolute_error
from lotwise.modeling.trees import PREDICTION_COLUMN
from lotwise.operators.joins import join_large, join_lookup
from lotwise.plans.exploration import join_sales_to_parcels
from lotwise.plans.prediction import OCTOBER, PREDICTED_MONTHS, Model, score_months
from lotwise.plans.training import with_date_parts
from lotwise.schema import LABEL, PARCEL_ID, SALE_DATE, SNAPSHOT_YEAR, ZIP


def score_sales(sales: DataFrame, parcels: DataFrame, model: Model) -> DataFrame:
    """Score each labelled sale that has a matching parcel, using its actual sale date."""
    return model.predict(
        with_date_parts(join_sales_to_parcels(sales.filter(isnotnull(LABEL)), parcels))
    )


def compute_error_by_zip(
    sales: DataFrame, parcels: DataFrame, model: Model
) -> DataFrame:
    """Compute the model's error by year and ZIP code, alongside a baseline that always predicts 0."""
    return (
        score_sales(sales, parcels.filter(isnotnull(ZIP)), model)
        .groupBy(SNAPSHOT_YEAR, ZIP)
        .agg(
            count("*").alias("sale_count"),
            mean_absolute_error(LABEL).alias("mae"),
            avg(col(PREDICTION_COLUMN) - col(LABEL)).alias("mean_error"),
            mean_absolute_error(LABEL, lit(0.0)).alias("zero_mae"),
        )
    )


def compute_error_by_month_mode(
    sales: DataFrame, parcels: DataFrame, model: Model, years: Sequence[int]
) -> DataFrame:
    """Compare the MAE of reusing October's predictions and of scoring each month, on sales the prediction table covers."""
    in_scope = (
        (year(SALE_DATE) == col(SNAPSHOT_YEAR))
        & month(SALE_DATE).isin(PREDICTED_MONTHS)
        & isnotnull(LABEL)
    )
    sales = sales.filter(in_scope)
    matched_ids = join_large(
        sales.select(PARCEL_ID).distinct(),
        parcels.select(PARCEL_ID),
        [PARCEL_ID],
        "inner",
    )
    ids_in_all_years = (
        matched_ids.groupBy(PARCEL_ID)
        .count()
        .filter(col("count") == len(years))
        .select(PARCEL_ID)
    )
    covered_sales = join_sales_to_parcels(
        join_lookup(sales, ids_in_all_years, [PARCEL_ID], "inner"), parcels
    )
    return (
        score_months(
            covered_sales, model, {"october": OCTOBER, "own_month": month(SALE_DATE)}
        )
        .groupBy(year_month(SALE_DATE).alias("sale_period"))
        .agg(
            count("*").alias("sale_count"),
            mean_absolute_error(LABEL, "october").alias("october_mae"),
            mean_absolute_error(LABEL, "own_month").alias("each_month_mae"),
        )
    )
