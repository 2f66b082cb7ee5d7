"""Pearson correlations over pairwise-complete observations.

Spark ML's `Correlation` requires complete rows, and `corr` fails on a constant column. Instead, each batch is
reduced to centred moments per column pair and Spark aggregates those, which avoids shuffling the input rows.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    expr,
    inline,
    lit,
    signum,
    sqrt,
    struct,
    try_divide,
    when,
)

from lotwise.functions.columns import column
from lotwise.operators.sizing import create_small_df
from lotwise.operators.unions import union_by_name

# Statistics per pair (x, y): the row count, one observation used as the origin, the means relative to that origin,
# and the centred sums of squares and cross-products. Shifting by an actual observation preserves precision for
# large values such as ids, and keeps the variance of a constant column at exactly 0.
_MOMENTS = ["n", "origin_x", "origin_y", "x", "y", "xx", "yy", "xy"]


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return `column_a`, `column_b`, `pair_count` and `correlation` for every ordered pair of `cols`."""
    a, b = col("column_a"), col("column_b")
    symmetric_pairs = array_distinct(
        F.array(struct(a, b), struct(b.alias("column_a"), a.alias("column_b")))
    )
    lower_triangle_df = _correlate(
        df, {name: cols[: i + 1] for i, name in enumerate(cols)}
    )
    return lower_triangle_df.select(
        inline(symmetric_pairs), "pair_count", "correlation"
    )


def label_correlations(df: DataFrame, cols: Sequence[str], label_col: str) -> DataFrame:
    """Return `column_name`, `pair_count` and `correlation` with `label_col` for each of `cols`."""
    return _correlate(df, {label_col: cols}).select(
        col("column_b").alias("column_name"), "pair_count", "correlation"
    )


def _correlate(df: DataFrame, partners: dict[str, Sequence[str]]) -> DataFrame:
    """Correlate each key in `partners` with the columns it maps to. The result is null if either column is constant."""
    pairs = [
        (name, other) for name, other_cols in partners.items() for other in other_cols
    ]
    cols = dict.fromkeys(name for pair in pairs for name in pair)
    moments_df = df.select(*(column(name).cast("double") for name in cols)).mapInArrow(
        partial(_partition_moments, partners),
        ", ".join(["pair bigint", *(f"{name} double" for name in _MOMENTS)]),
    )
    means = {
        name: expr(
            f"origin_{name} - min(origin_{name}) OVER (PARTITION BY pair) + {name}"
        )
        for name in "xy"
    }
    xx, yy, xy = (
        expr(
            f"sum({a}{b}) + (sum(n * {a} * {b}) - sum(n * {a}) * sum(n * {b}) / sum(n))"
        )
        for a, b in _MOMENTS[-3:]
    )
    pair_rows = [
        {"pair": pair_id, "column_a": a, "column_b": b}
        for pair_id, (a, b) in enumerate(pairs)
    ]
    pairs_df = create_small_df(
        df.sparkSession, pair_rows, "pair bigint, column_a string, column_b string"
    )
    return (
        union_by_name([moments_df.withColumns(means), pairs_df])
        .groupBy("pair")
        .agg(
            F.max("column_a").alias("column_a"),
            F.max("column_b").alias("column_b"),
            coalesce(F.sum("n"), lit(0)).cast("bigint").alias("pair_count"),
            try_divide(xy, sqrt(xx) * sqrt(yy)).alias("raw"),
        )
        .withColumn(
            "correlation", when(F.abs("raw") > 1, signum("raw")).otherwise(col("raw"))
        )
    )


def _partition_moments(
    partners: dict[str, Sequence[str]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row of `_MOMENTS` for each column pair with a complete observation in this partition."""
    acc = None
    for batch in batches:
        values = {
            name: batch[name].to_numpy(zero_copy_only=False)
            for name in batch.column_names
        }
        not_null = {name: ~np.isnan(array) for name, array in values.items()}
        pairs = (
            (name, other)
            for name, other_cols in partners.items()
            for other in other_cols
        )
        moments = np.array(
            [
                _compute_moments(
                    values[a], values[b], np.flatnonzero(not_null[a] & not_null[b])
                )
                for a, b in pairs
            ]
        )
        acc = moments.T if acc is None else _merge_moments(acc, moments.T)
    if acc is not None:
        pair_ids = np.flatnonzero(acc[0])
        yield pa.record_batch([pair_ids, *acc[:, pair_ids]], ["pair", *_MOMENTS])


def _compute_moments(
    x: np.ndarray, y: np.ndarray, row_idx: np.ndarray
) -> tuple[float, ...]:
    if not len(row_idx):
        return (0.0,) * len(_MOMENTS)
    origin_x = x[row_idx[0]]
    origin_y = y[row_idx[0]]
    n = len(row_idx)
    x = x.take(row_idx) - origin_x
    y = y.take(row_idx) - origin_y
    mean_x, mean_y = x.sum() / n, y.sum() / n
    x, y = x - mean_x, y - mean_y
    return n, origin_x, origin_y, mean_x, mean_y, x @ x, y @ y, x @ y


def _merge_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    n, origin, means, sums = np.split(left, [1, 3, 5])
    other_n, other_origin, other_means, other_sums = np.split(right, [1, 3, 5])
    origin = np.where(n > 0, origin, other_origin)
    weight = other_n / np.maximum(n + other_n, 1)
    delta_x, delta_y = deltas = other_origin - origin + other_means - means
    correction = (
        n * weight * np.array([delta_x * delta_x, delta_y * delta_y, delta_x * delta_y])
    )
    return np.vstack(
        [n + other_n, origin, means + weight * deltas, sums + other_sums + correction]
    )
