"""Dense ids for the frequent values of string columns with unbounded cardinality."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count_if,
    isnotnull,
    lit,
    map_from_arrays,
)

from lotwise.functions.columns import categorical
from lotwise.operators.encoding import MISSING_CODE
from lotwise.operators.joins import ManyToOne
from lotwise.operators.ranking import add_row_numbers


def fit_vocabulary(
    table: DataFrame,
    min_counts: Mapping[str, int],
    period_col: str,
    periods: Sequence[int],
) -> DataFrame:
    """Assign ids, in sorted order, to the values that reach their column's minimum count in at least one period.

    Returns `column_name`, `code`, `code_id` and one `count_<period>` per period. The vocabulary can grow
    with the table, so it stays a DataFrame.
    """
    period_counts = {
        f"count_{period}": count_if(col(period_col) == period) for period in periods
    }
    min_count = map_from_arrays(lit(list(min_counts)), lit(list(min_counts.values())))[
        col("column_name")
    ]
    frequent_df = (
        table.unpivot(period_col, list(min_counts), "column_name", "code")
        .filter(isnotnull("code"))
        .groupBy("column_name", "code")
        .agg(*(count.alias(name) for name, count in period_counts.items()))
        .filter(array_max(array(*period_counts)) >= min_count)
    )
    return add_row_numbers(frequent_df, ["column_name"], ["code"], "code_id").select(
        "column_name", "code", "code_id", *period_counts
    )


def apply_vocabulary(
    table: DataFrame, vocabulary: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Replace each string column with the categorical `<name>id`. Out-of-vocabulary and null values map to -1."""
    for name in names:
        lookup_df = vocabulary.filter(col("column_name") == name).select(
            col("code").alias(name), "code_id"
        )
        code_id = categorical(coalesce("code_id", lit(MISSING_CODE)), f"{name}id")
        table = (
            ManyToOne.measured(table, lookup_df, [name])
            .join(table, lookup_df)
            .select("*", code_id)
            .drop(name, "code_id")
        )
    return table
