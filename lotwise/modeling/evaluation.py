"""Regression evaluation metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, when

from lotwise.functions.columns import ColumnOrName, column
from lotwise.modeling.inputs import SPLIT_COLUMN, TRAIN, VALIDATION
from lotwise.modeling.trees import PREDICTION_COLUMN

HOLDOUT_SCHEMA = "train_rows bigint, validation_rows bigint, train_mae double, validation_mae double, baseline_mae double"


def mean_absolute_error(
    label_col: ColumnOrName, prediction_col: ColumnOrName = PREDICTION_COLUMN
) -> Column:
    """Return an aggregate expression for the mean absolute error (MAE) over labelled rows."""
    return avg(F.abs(column(prediction_col) - column(label_col)))


def holdout_errors(
    scored_df: DataFrame, label_col: str, train_mean: float | None
) -> dict[str, float | None]:
    """Compute row counts and MAE per split, matching `HOLDOUT_SCHEMA`. The baseline always predicts `train_mean`."""
    y_train, y_val = (
        when(col(SPLIT_COLUMN) == split, col(label_col))
        for split in (TRAIN, VALIDATION)
    )
    metrics_df = scored_df.agg(
        count(y_train).alias("train_rows"),
        count(y_val).alias("validation_rows"),
        mean_absolute_error(y_train).alias("train_mae"),
        mean_absolute_error(y_val).alias("validation_mae"),
        mean_absolute_error(y_val, lit(train_mean)).alias("baseline_mae"),
    )
    return metrics_df.first().asDict()
