"""Pooling of rare categorical levels, so that tree models cannot overfit to levels with few rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, when

from lotwise.functions.columns import categorical
from lotwise.operators.encoding import MISSING_CODE
from lotwise.operators.joins import ManyToOne
from lotwise.operators.ranking import add_row_numbers


def fit_frequent_levels(
    df: DataFrame, columns: Sequence[str], min_rows: int
) -> DataFrame:
    """Index each column's values that occur in at least `min_rows` rows, in ascending order.

    Returns `column_name`, the value in the column of that name, its `row_count` and its `level`. The number of
    frequent values grows with the input, so the result stays a DataFrame.
    """
    non_null_col_name = coalesce(*(when(isnotnull(name), name) for name in columns))
    frequent_df = (
        df.groupingSets([[name] for name in columns], *columns)
        .agg(count("*").alias("row_count"))
        .select(non_null_col_name.alias("column_name"), *columns, "row_count")
        .filter(isnotnull("column_name") & (col("row_count") >= min_rows))
    )
    return add_row_numbers(frequent_df, ["column_name"], columns, "level")


def pool_rare_levels(
    df: DataFrame, frequent_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add the categorical `<name>_level`: a frequent value's level, -1 for null, or the next unused level otherwise."""
    num_levels = dict(
        frequent_df.filter(col("column_name").isin(*columns))
        .groupBy("column_name")
        .count()
        .take(len(columns))
    )
    pooled_df = df
    for name in columns:
        levels_df = frequent_df.filter(col("column_name") == name).select(
            name, col("level").alias("_level")
        )
        level = coalesce(
            "_level",
            when(isnull(name), MISSING_CODE).otherwise(num_levels.get(name, 0)),
        )
        joined_df = ManyToOne.measured(df, levels_df, [name]).join(pooled_df, levels_df)
        pooled_df = joined_df.select("*", categorical(level, f"{name}_level")).drop(
            "_level"
        )
    return pooled_df
