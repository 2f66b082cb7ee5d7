"""Helpers to union DataFrames and unpivot columns."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, get, lit, posexplode

_COLUMNS_PER_SCAN = 9


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_tag(tag_col: str, dfs_by_tag: Mapping[object, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a `tag_col` column that holds each one's mapping key."""
    return union_by_name(
        df.select(lit(tag).alias(tag_col), "*") for tag, df in dfs_by_tag.items()
    )


def stack_columns(df: DataFrame, value_cols: Sequence[Column]) -> DataFrame:
    """Unpivot `value_cols`, which must share a type, into rows of `position` (the column's index) and `value`.

    Each scan reads only a few columns, which keeps tasks on a wide Parquet table short without a shuffle.
    Materialize `df` first if it is expensive to compute.
    """
    return union_by_name(
        df.select(
            posexplode(array(*value_cols[start : start + _COLUMNS_PER_SCAN]))
        ).selectExpr(f"pos + {start} AS position", "col AS value")
        for start in range(0, len(value_cols), _COLUMNS_PER_SCAN)
    )


def column_name_at_position(columns: Sequence[str]) -> Column:
    """Map the `position` from `stack_columns` back to its `column_name`."""
    return get(lit(list(columns)), "position").alias("column_name")
