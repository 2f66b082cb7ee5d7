"""Feature column selection and train/validation splitting."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull, lit, pmod, when, xxhash64
from pyspark.sql.types import BooleanType, NumericType

from lotwise.functions.arithmetic import within
from lotwise.functions.columns import ColumnOrName, categorical_columns

SPLIT_COLUMN = "split_name"
TRAIN = "train"
VALIDATION = "validation"
OUTLIER = "outlier"

_HASH_BUCKETS = 1 << 32


@dataclass(frozen=True)
class ModelInputs:
    """A model's ordered feature columns and the subset that is categorical."""

    names: list[str]
    categorical: list[str]

    @classmethod
    def of(cls, df: DataFrame, exclude: Iterable[str]) -> "ModelInputs":
        """Select all columns not in `exclude` as features. Excluded names missing from `df` are ignored."""
        excluded = set(exclude)
        fields = [field for field in df.schema if field.name not in excluded]
        if invalid := [
            field.name
            for field in fields
            if not isinstance(field.dataType, (NumericType, BooleanType))
        ]:
            raise ValueError(
                f"Model inputs must be numbers; encode or exclude {', '.join(invalid)}."
            )
        categorical_cols = [
            name for name in categorical_columns(df) if name not in excluded
        ]
        return cls([field.name for field in fields], categorical_cols)


def holdout_split(
    df: DataFrame,
    label_col: str,
    split_key: ColumnOrName,
    fraction: float,
    seed: int,
    outlier_threshold: float | None,
) -> DataFrame:
    """Return labelled rows with `split_name` set to validation for about `fraction` of them, else train or outlier.

    The split hashes `split_key`, so rows with the same key are held out together regardless of order or partitioning.
    Outliers are kept in the validation set because they also occur in the sales to be scored.
    """
    is_validation: Column = (
        pmod(xxhash64(lit(seed), split_key), _HASH_BUCKETS) < fraction * _HASH_BUCKETS
    )
    split = (
        when(is_validation, VALIDATION)
        .when(within(label_col, outlier_threshold), TRAIN)
        .otherwise(OUTLIER)
    )
    return df.filter(isnotnull(label_col)).withColumn(SPLIT_COLUMN, split)
