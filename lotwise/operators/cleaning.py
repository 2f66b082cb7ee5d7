"""Row-level cleaning: parse flags, combine overlapping columns, downcast doubles and drop outliers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit, raise_error, when

from lotwise.functions.arithmetic import combine_values, within
from lotwise.functions.columns import column, double_columns
from lotwise.functions.parsing import TRUE_VALUES, is_decimal, parse_flag


def is_invalid_flag(name: str) -> Column:
    """Return a predicate matching non-null strings that are neither in `TRUE_VALUES` nor numeric."""
    return (
        column(name).isNotNull() & ~column(name).isin(TRUE_VALUES) & ~is_decimal(name)
    )


def parse_flags(
    table: DataFrame,
    flags: Sequence[str],
    strict: bool = False,
    count_as: str | None = None,
) -> DataFrame:
    """Parse string flag columns as numbers. Invalid values become null, or fail the job if `strict` is set.

    If `count_as` is given, add a column of that name with the number of invalid flags in each row.
    """
    exprs = {
        name: _parse_flag_strict(name) if strict else parse_flag(name) for name in flags
    }
    if count_as:
        exprs[count_as] = sum(is_invalid_flag(name).cast("int") for name in flags)
    return table.withColumns(exprs)


def _parse_flag_strict(name: str) -> Column:
    error_message = concat(lit(f"Invalid flag in {name}: "), column(name))
    return when(is_invalid_flag(name), raise_error(error_message)).otherwise(
        parse_flag(name)
    )


def binarize_flags(
    table: DataFrame, true_values: Mapping[str, str | None]
) -> DataFrame:
    """Set each flag to 1.0 where it matches its true value, else 0.0. None matches any non-empty string."""
    is_set = {
        name: column(name) != "" if val is None else column(name) == val
        for name, val in true_values.items()
    }
    return table.withColumns(
        {
            name: when(condition, 1.0).otherwise(0.0)
            for name, condition in is_set.items()
        }
    )


def combine_columns(
    table: DataFrame,
    a: str,
    b: str,
    output: str,
    method: str = "max",
    sentinel: float | None = None,
    drop_inputs: bool = False,
) -> DataFrame:
    """Combine two columns into `output` using `combine_values`. It may overwrite an input and is never dropped."""
    combined_df = table.withColumn(output, combine_values(a, b, method, sentinel))
    return combined_df.drop(*({a, b} - {output})) if drop_inputs else combined_df


def downcast_doubles(table: DataFrame) -> DataFrame:
    """Cast every double column to float, which preserves about seven significant digits."""
    return table.withColumns(
        {
            name: column(name)
            .cast("float")
            .alias(name, metadata=table.schema[name].metadata)
            for name in double_columns(table)
        }
    )


def drop_outliers(
    table: DataFrame, label_col: str, threshold: float | None
) -> DataFrame:
    """Keep rows whose label is within `threshold` of zero, or all labelled rows if `threshold` is None."""
    return table.filter(within(label_col, threshold))
