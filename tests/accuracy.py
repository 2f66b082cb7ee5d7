"""Accuracy checks for models fitted on the sample tables."""

import numpy as np
import pandas as pd

from lotwise.queries.common_sql import SALES
from tests.support import run_sql

# Maximum ratio of a model's error to that of a constant baseline.
MAX_ERROR_RATIO = 0.95


def mean_absolute_error(labels: pd.Series, predictions: pd.Series | float) -> float:
    """Return the mean absolute error over the labelled rows."""
    return (labels - predictions).abs().mean()


def assert_useful_predictions(predictions: pd.DataFrame, folder: str) -> None:
    """Assert that each parcel in both years has six rounded predictions, and that October's beat the mean baseline."""
    common_parcels = run_sql(
        folder,
        "SELECT parcelid FROM properties_2016 INTERSECT SELECT parcelid FROM properties_2017",
    )
    assert sorted(predictions["parcelid"]) == sorted(
        common_parcels["parcelid"].to_pylist()
    )
    values = predictions.drop(columns="parcelid")
    assert list(values) == [
        f"m{year}{month}" for year in (2016, 2017) for month in (10, 11, 12)
    ]
    assert np.isfinite(values).all(axis=None)
    assert values.equals(values.round(4))

    sales = (
        run_sql(folder, f"FROM {SALES} WHERE abs(logerror) <= 0.4")
        .to_pandas()
        .merge(predictions)
    )
    labels = sales["logerror"]
    october_predictions = sales["m201610"].where(
        sales["snapshot_year"] == 2016, sales["m201710"]
    )
    assert mean_absolute_error(
        labels, october_predictions
    ) <= MAX_ERROR_RATIO * mean_absolute_error(labels, labels.mean())
