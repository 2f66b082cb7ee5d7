"""Smoothed mean target encoding for categorical columns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    grouping,
    isnotnull,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from lotwise import scratch
from lotwise.operators.joins import ManyToOne, join_lookup

DEFAULT_SMOOTHING = 17.0

_AGGREGATE_COLUMNS = ["rows", "label_sum"]


@dataclass(frozen=True)
class TargetEncoding:
    """Label statistics per level. Null is treated as a separate level, and unseen levels get the `prior`.

    `levels` has one row per column and level: `column_name`, the level in the column of that name, and
    `encoded`. There can be as many levels as input rows, so it stays a DataFrame.
    """

    names: Sequence[str]
    levels: DataFrame
    prior: float | None
    fold: str | None = None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        label_col: str,
        smoothing: float = DEFAULT_SMOOTHING,
        fold_col: str | None = None,
    ) -> "TargetEncoding":
        """Fit all columns in one pass, shrinking each mean towards the prior with `smoothing` as the pseudo-count.

        With `fold_col`, encodings are computed out of fold. Training data needs this to prevent target leakage
        through the means of rare levels. The prior is also computed out of fold, so if there is only one fold,
        its rows are encoded as null.
        """
        fold_cols = [fold_col] if fold_col else []
        grouped_col_name = coalesce(
            *(when(grouping(name) == 0, name) for name in columns)
        )
        totals_df = (
            df.filter(isnotnull(label_col))
            .groupingSets(
                [[name, *fold_cols] for name in columns], *columns, *fold_cols
            )
            .agg(
                grouped_col_name.alias("column_name"),
                count("*").alias("rows"),
                F.sum(label_col).alias("label_sum"),
            )
        )
        totals_df = scratch.checkpoint(totals_df)
        if fold_col:
            prior = None
            totals_df = scratch.checkpoint(
                _compute_out_of_fold_totals(totals_df, columns, fold_col)
            )
        else:
            prior = (
                totals_df.filter(col("column_name") == columns[0])
                .agg(F.sum("label_sum") / F.sum("rows"))
                .first()[0]
            )
            totals_df = totals_df.withColumn("_prior", lit(prior).cast("double"))
        smoothed_mean = try_divide(
            col("label_sum") + smoothing * col("_prior"), col("rows") + smoothing
        )
        levels_df = totals_df.select(
            "column_name",
            *columns,
            *fold_cols,
            coalesce(smoothed_mean, "_prior").alias("encoded"),
        )
        return cls(list(columns), levels_df, prior, fold_col)

    def apply(self, df: DataFrame) -> DataFrame:
        """Add `<name>_encoded` for every fitted column."""
        encoded_df = df
        for name in self.names:
            join_keys = [name, self.fold] if self.fold else [name]
            levels_df = self.levels.filter(col("column_name") == name).select(
                *join_keys, col("encoded").alias("_encoded")
            )
            encoded_df = (
                ManyToOne.measured(df, levels_df, join_keys)
                .join(encoded_df, levels_df, match_nulls=True)
                .withColumn(
                    f"{name}_encoded",
                    coalesce("_encoded", lit(self.prior).cast("double")),
                )
                .drop("_encoded")
            )
        return encoded_df


def _compute_out_of_fold_totals(
    totals_df: DataFrame, columns: Sequence[str], fold_col: str
) -> DataFrame:
    """Return the out-of-fold totals and `_prior` for each level and fold."""
    priors_df = (
        totals_df.groupBy("column_name", fold_col)
        .agg(*(F.sum(name).alias(name) for name in _AGGREGATE_COLUMNS))
        .withColumns(
            _sum_excluding_current_row(
                Window.partitionBy("column_name").orderBy(fold_col)
            )
        )
        .select(
            "column_name", fold_col, try_divide("label_sum", "rows").alias("_prior")
        )
    )
    out_of_fold_df = totals_df.withColumns(
        _sum_excluding_current_row(
            Window.partitionBy("column_name", *columns).orderBy(fold_col)
        )
    )
    return join_lookup(
        out_of_fold_df, priors_df, ["column_name", fold_col], match_nulls=True
    )


def _sum_excluding_current_row(window: WindowSpec) -> dict[str, Column]:
    # Subtracting the current row from the total would leak its labels through floating-point rounding.
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    return {
        name: zeroifnull(F.sum(name).over(preceding))
        + zeroifnull(F.sum(name).over(following))
        for name in _AGGREGATE_COLUMNS
    }
