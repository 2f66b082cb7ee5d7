"""Exact and approximate medians of very large groups, and equal-frequency binning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    median,
    percentile_approx,
    posexplode,
    sort_array,
    try_divide,
    when,
)

from lotwise import scratch
from lotwise.functions.columns import column
from lotwise.functions.dates import PERIOD_KINDS
from lotwise.operators.joins import ManyToOne
from lotwise.operators.unions import column_name_at_position, stack_columns

MEDIAN_BUFFER_VALUES = 100_000
# The relative rank error of percentile_approx is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 4000

_GRID_STEPS = 1000
_GRID_MARGIN = 2


def exact_medians(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return `value_count` and the exact `median` per group, ignoring null values and groups with a null key.

    Spark's `median` buffers all distinct values of a group in one task. To limit memory use, first find bounds
    that bracket each group's middle values, then clamp all values to those bounds. This preserves the median
    and leaves few distinct values. Each narrowing pass shrinks a bracket by a factor of more than 100.
    """
    values_df = rows.select(*keys, col(value).cast("double").alias("value")).dropna(
        subset=list(keys)
    )
    brackets_df = scratch.checkpoint(
        values_df.groupBy(*keys)
        .agg(
            count("value").alias("value_count"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .withColumn("inside", col("value_count"))
    )
    bracket_join = ManyToOne.measured(values_df, brackets_df, keys)
    while not brackets_df.filter(col("inside") > MEDIAN_BUFFER_VALUES).isEmpty():
        brackets_df = scratch.checkpoint(
            _narrow_brackets(bracket_join.join(values_df, brackets_df), keys)
        )
    clamped = when(isnotnull("value"), least(greatest("value", "low"), "high"))
    return (
        bracket_join.join(values_df, brackets_df)
        .groupBy(*keys)
        .agg(count("value").alias("value_count"), median(clamped).alias("median"))
    )


def _narrow_brackets(bracketed_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Narrow each bracket around the median, using approximate quantiles of the values strictly inside it."""
    value = col("value")
    interior_value = when((value > col("low")) & (value < col("high")), value)
    quantiles_df = bracketed_df.groupBy(*keys, "value_count", "low", "high").agg(
        count_if(value <= col("low")).alias("below"),
        count(interior_value).alias("inside"),
        percentile_approx(
            interior_value,
            _fractions(range(_GRID_STEPS + 1), _GRID_STEPS),
            SKETCH_ACCURACY,
        ).alias("grid"),
    )

    def get_grid_point(rank: Column, margin: int) -> Column:
        step = F.round(try_divide(rank - col("below"), "inside") * _GRID_STEPS)
        return get(
            "grid", least(greatest(step, lit(0)), lit(_GRID_STEPS)).cast("int") + margin
        )

    median_rank = col("value_count") / 2
    return quantiles_df.select(
        *keys,
        "value_count",
        coalesce(get_grid_point(median_rank - 1, -_GRID_MARGIN), "low").alias("low"),
        coalesce(get_grid_point(median_rank + 2, _GRID_MARGIN), "high").alias("high"),
        floor(col("inside") * (2 * _GRID_MARGIN + 2) / _GRID_STEPS).alias("inside"),
    )


def _fractions(numerators: range, denominator: int) -> Column:
    return expr(
        f"array({', '.join(f'{numerator} / {denominator}' for numerator in numerators)})"
    )


def estimated_medians(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Approximate `exact_medians` in a single pass, with a relative rank error of at most 1 / `SKETCH_ACCURACY`."""
    return (
        rows.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(
            count(value).alias("value_count"),
            percentile_approx(value, 0.5, SKETCH_ACCURACY).alias("median"),
        )
    )


def period_medians(
    rows: DataFrame,
    date: str,
    value: str,
    period_kinds: Sequence[str] = tuple(PERIOD_KINDS),
    exact: bool = True,
) -> DataFrame:
    """Return the median per `period_kind` and `period_value`. Months and quarters are aggregated across years."""
    unpivoted_df = rows.select(
        value, *(PERIOD_KINDS[kind](date).alias(kind) for kind in period_kinds)
    ).unpivot(value, list(period_kinds), "period_kind", "period_value")
    return (exact_medians if exact else estimated_medians)(
        unpivoted_df, ["period_kind", "period_value"], value
    )


def add_period_medians(
    rows: DataFrame,
    date: str,
    value: str,
    period_kinds: Sequence[str] = tuple(PERIOD_KINDS),
    fit_on: DataFrame | None = None,
) -> DataFrame:
    """Add `<value>_<kind>`, the median of the row's period. Pass separate data as `fit_on` to avoid leakage."""
    medians_df = scratch.checkpoint(
        period_medians(rows if fit_on is None else fit_on, date, value, period_kinds)
    )
    for kind in period_kinds:
        lookup_df = medians_df.filter(col("period_kind") == kind).select(
            "period_value", col("median").alias(f"{value}_{kind}")
        )
        rows = rows.withColumn("period_value", PERIOD_KINDS[kind](date))
        rows = (
            ManyToOne.measured(rows, lookup_df, ["period_value"])
            .join(rows, lookup_df)
            .drop("period_value")
        )
    return rows


def bin_edges(table: DataFrame, columns: Sequence[str], num_bins: int) -> DataFrame:
    """Estimate the edges of `num_bins` equal-frequency bins for each column, skipping all-null columns."""
    edges = percentile_approx(
        "value", _fractions(range(1, num_bins), num_bins), SKETCH_ACCURACY
    )
    return (
        stack_columns(table, [column(name) for name in columns])
        .filter(isnotnull("value"))
        .groupBy("position")
        .agg(count("*").alias("value_count"), sort_array(edges).alias("edges"))
        .select(
            column_name_at_position(columns),
            "value_count",
            posexplode("edges").alias("edge", "edge_value"),
        )
        .select(
            "column_name",
            (col("edge") + 1).alias("edge_no"),
            "value_count",
            "edge_value",
        )
    )
