"""Data quality checks for table reconciliation and rule-based value validation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from lotwise.functions.columns import column, quoted


def find_mismatched_rows(
    df: DataFrame, left_col: str, right_col: str, fill_value: float = -1
) -> DataFrame:
    """Return the rows where two columns differ after filling their nulls with `fill_value`."""
    return df.fillna(fill_value, [left_col, right_col]).filter(
        col(left_col) != col(right_col)
    )


def find_invalid_values(
    df: DataFrame,
    key: Sequence[str],
    value_cols: Sequence[str],
    reason: str,
    is_invalid: Column,
) -> DataFrame:
    """Return `key`, `column_name`, `problem` and `value` (cast to string) for each invalid non-null value.

    `value_cols` must share a data type. `is_invalid` is a predicate on the unpivoted `column_name` and `value`.
    """
    return (
        df.unpivot(
            list(key), [column(name) for name in value_cols], "column_name", "value"
        )
        .filter(isnotnull("value") & is_invalid)
        .select(
            *key,
            "column_name",
            lit(reason).alias("problem"),
            col("value").cast("string"),
        )
    )


def find_changed_rows(before_df: DataFrame, after_df: DataFrame, key: str) -> DataFrame:
    """Return the keys that were added, removed or changed, with the names of the changed columns.

    `key` must be unique in each DataFrame. Columns present in both are compared using null-safe equality.
    """
    common_cols = sorted(set(before_df.columns) & set(after_df.columns) - {key})
    old_df, new_df = (
        df.select(key, struct(*map(column, common_cols)).alias(alias))
        for alias, df in (("old", before_df), ("new", after_df))
    )
    change_kind = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    diff_exprs = [
        when(expr(f"NOT old.{quoted(name)} <=> new.{quoted(name)}"), name)
        for name in common_cols
    ]
    changed_cols = when(change_kind == "changed", array_compact(array(*diff_exprs)))
    return (
        old_df.join(new_df, key, "full")
        .filter(~col("old").eqNullSafe(col("new")))
        .select(key, change_kind.alias("change_kind"), changed_cols.alias("names"))
        .withColumns(
            {
                "changed_count": array_size("names"),
                "changed_columns": array_join("names", ","),
            }
        )
        .drop("names")
    )
