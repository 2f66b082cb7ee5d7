"""Column profiling: distinct counts, non-null ratios and minimum positive values.

Every function returns one row per column, even for an empty table.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    lit,
    map_from_arrays,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)
from pyspark.sql.types import DataType, FractionalType, IntegralType

from lotwise import scratch
from lotwise.functions.columns import column, quoted
from lotwise.operators.sizing import collect_bounded, create_small_df
from lotwise.operators.unions import (
    column_name_at_position,
    stack_columns,
    union_by_name,
)

# 2 ** 14 buckets give a standard error of 0.8%.
_SKETCH_BITS = 14


def profile_columns(table: DataFrame) -> DataFrame:
    """Return each column's type, row count, exact distinct count (including null) and non-null ratio.

    Grouping by (column, value) distributes the work across all tasks. Columns of the same type are counted
    together, which avoids casting numbers to strings.
    """
    dtypes = dict(table.dtypes)
    count_dfs = [
        _value_counts(table, [name for name in dtypes if dtypes[name] == data_type])
        for data_type in sorted(set(dtypes.values()))
    ]
    dtype_map = map_from_arrays(lit(list(dtypes)), lit(list(dtypes.values())))
    return (
        union_by_name([*count_dfs, _column_names_df(table)])
        .groupBy("column_name")
        .agg(
            dtype_map[col("column_name")].alias("data_type"),
            coalesce(F.sum("count"), lit(0)).alias("row_count"),
            count("count").alias("distinct_count"),
            F.sum(when(col("filled"), col("count")).otherwise(0)).alias(
                "non_null_count"
            ),
        )
        .withColumn("non_null_share", try_divide("non_null_count", "row_count"))
    )


def _value_counts(table: DataFrame, columns: list[str]) -> DataFrame:
    return (
        stack_columns(table, [column(name) for name in columns])
        .groupBy("position", "value")
        .count()
        .select(
            column_name_at_position(columns),
            "count",
            isnotnull("value").alias("filled"),
        )
    )


def _column_names_df(table: DataFrame) -> DataFrame:
    rows = [
        {"position": position, "column_name": name}
        for position, name in enumerate(table.columns)
    ]
    return create_small_df(table.sparkSession, rows, "position int, column_name string")


def profile_with_values(table: DataFrame, max_listed: int = 20) -> DataFrame:
    """Return the profile with sorted `listed_values` for columns with at most `max_listed` distinct values."""
    profile_df = scratch.checkpoint(profile_columns(table))
    low_cardinality = collect_bounded(
        profile_df.filter(col("distinct_count") <= max_listed),
        len(table.columns),
        "columns",
    )
    columns = low_cardinality["column_name"].to_pylist()
    if not columns:
        return profile_df.withColumn("listed_values", lit(None).cast("string"))
    value_lists = [
        struct(
            lit(name).alias("column_name"),
            _format_value_list(name, table.schema[name].dataType).alias(
                "listed_values"
            ),
        )
        for name in columns
    ]
    return profile_df.join(
        table.agg(array(*value_lists).alias("rows")).select(inline("rows")),
        "column_name",
        "left",
    )


def _format_value_list(name: str, data_type: DataType) -> Column:
    def format_value(value: Column) -> Column:
        if isinstance(data_type, FractionalType):
            return format_string("%.4f", value.cast("double"))
        if isinstance(data_type, IntegralType):
            return value.cast("decimal(38,4)").cast("string")
        return value.cast("string")

    # Adding zero normalizes -0.0 to 0.0, matching the distinct count.
    values = collect_set(
        column(name) + 0 if isinstance(data_type, FractionalType) else column(name)
    )
    return array_join(transform(sort_array(values), format_value), "|")


def estimate_profile(
    dfs_by_scope: Mapping[str, DataFrame], combined_scope: str = "all"
) -> DataFrame:
    """Profile each DataFrame and their union in a single pass, using approximate distinct counts.

    Each task emits only one fixed-size HyperLogLog sketch per column. The combined profile merges those sketches.
    """
    sketches_df = union_by_name(
        _sketch_columns(table).withColumn(
            "profile_scope", explode(lit([scope, combined_scope]))
        )
        for scope, table in dfs_by_scope.items()
    )
    row_count, non_null_count = (
        coalesce(F.sum(name), lit(0)) for name in ("rows", "filled")
    )
    estimate = least(hll_sketch_estimate(hll_union_agg("sketch")), non_null_count) + (
        non_null_count < row_count
    ).cast("bigint")
    return sketches_df.groupBy("profile_scope", "column_name").agg(
        row_count.alias("row_count"),
        non_null_count.alias("non_null_count"),
        estimate.alias("distinct_estimate"),
    )


def _sketch_columns(table: DataFrame) -> DataFrame:
    hashes = [
        expr(f"nvl2({name}, xxhash64({name}), NULL)")
        for name in map(quoted, table.columns)
    ]
    sketches_df = (
        stack_columns(table, hashes)
        .groupBy("position")
        .agg(
            count("*").alias("rows"),
            count("value").alias("filled"),
            hll_sketch_agg("value", _SKETCH_BITS).alias("sketch"),
            column_name_at_position(table.columns),
        )
    )
    return union_by_name([sketches_df, _column_names_df(table)])


def smallest_positive_values(table: DataFrame) -> DataFrame:
    """Return each numeric column's minimum positive value and its counts of zero and negative values."""
    value = col("value").cast("double")
    values_df = stack_columns(table, [column(name) for name in table.columns]).filter(
        value.isNotNull()
    )
    return (
        union_by_name([values_df, _column_names_df(table)])
        .groupBy("position")
        .agg(
            column_name_at_position(table.columns),
            F.min(when(value > 0, value)).alias("min_positive"),
            count_if(value == 0).alias("zero_count"),
            count_if(value < 0).alias("negative_count"),
        )
        .drop("position")
    )


def column_agreement(table: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """For each pair of numeric columns, count the rows where they match, differ or contain a null."""

    def compare_columns(name_a: str, name_b: str) -> Column:
        a, b = column(name_a), column(name_b)
        return struct(
            lit(name_a).alias("column_a"),
            lit(name_b).alias("column_b"),
            count_if(a == b).alias("equal_rows"),
            count_if(a != b).alias("different_rows"),
            count_if(a.isNotNull() & b.isNull()).alias("only_a_rows"),
            count_if(a.isNull() & b.isNotNull()).alias("only_b_rows"),
            count_if(a.isNull() & b.isNull()).alias("neither_rows"),
            F.max(F.abs(a - b)).cast("double").alias("max_difference"),
        )

    return table.agg(
        array(*(compare_columns(*pair) for pair in pairs)).alias("rows")
    ).select(inline("rows"))


def level_counts(
    table: DataFrame, columns: Sequence[str], weights: Mapping[str, Column]
) -> DataFrame:
    """Return `column_name`, `level_value` and the sum of each weight, per non-null value of `columns`."""
    return (
        table.select(
            *map(column, columns),
            *(weight.cast("bigint").alias(alias) for alias, weight in weights.items()),
        )
        .unpivot(
            list(weights),
            [column(name) for name in columns],
            "column_name",
            "level_value",
        )
        .filter(isnotnull("level_value"))
        .groupBy("column_name", "level_value")
        .agg(*(coalesce(F.sum(alias), lit(0)).alias(alias) for alias in weights))
    )
