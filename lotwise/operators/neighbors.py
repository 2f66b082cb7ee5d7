"""K-nearest-neighbour search in any number of dimensions, and features derived from it.

Neighbours are selected from donors: rows whose coordinates and requested value are all non-null.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode, sqrt, try_divide, when

from lotwise.operators.neighbor_halo import halo_join
from lotwise.operators.neighbor_join import NeighborJoin
from lotwise.operators.neighbor_tiles import TileSearch
from lotwise.operators.unions import union_by_name

DEFAULT_NUM_NEIGHBORS = 5

# Takes the name of a neighbour list column and the maximum list length.
SummaryFn = Callable[[str, int], Column]


def whole_list(neighbors: str, k: int) -> Column:
    """Return the neighbour list unchanged: an array of (squared_distance, id, value), nearest first."""
    return col(neighbors)


def inverse_distance_mean(neighbors: str, k: int) -> Column:
    """Return the inverse-distance-weighted mean. Neighbours at distance 0, if any, share all the weight."""
    # Unroll the sums because Spark has no codegen for higher-order array functions.
    sq_distances = [f"get({neighbors}, {rank}).squared_distance" for rank in range(k)]
    weights = [
        f"CASE WHEN {sq_distance} = 0 THEN 1 WHEN {sq_distances[0]} > 0 THEN 1 / sqrt({sq_distance}) END"
        for sq_distance in sq_distances
    ]
    terms = [
        f"{weight} * get({neighbors}, {rank}).value"
        for rank, weight in enumerate(weights)
    ]
    return try_divide(
        *(
            F.expr(" + ".join(f"coalesce({expr}, 0)" for expr in exprs))
            for exprs in (terms, weights)
        )
    )


def nearest_neighbors(
    query_df: DataFrame,
    donors: DataFrame,
    key: str,
    coordinate_cols: Sequence[str],
    value_cols: Sequence[str],
    by: Sequence[str] = (),
    k: int = DEFAULT_NUM_NEIGHBORS,
    include_self: bool = False,
    summary: SummaryFn = whole_list,
    approximate: bool = False,
) -> DataFrame:
    """Return `by`, `key`, `coordinate_cols` and, per value column, the `summary` of the `k` nearest non-null donors.

    `key` is an integer that is unique within each `by` group in both inputs; ties are broken by the lowest key. Rows
    with a null coordinate or group get null. The `approximate` search does not support grouping; it shuffles once
    and may miss a few neighbours at cell boundaries.
    """
    if k < 1 or not coordinate_cols or not value_cols:
        raise ValueError(
            "A neighbour search needs a positive k, a coordinate and a value."
        )
    if approximate and by:
        raise ValueError("The approximate search takes no groups.")
    group_aliases = {f"group_{index}": name for index, name in enumerate(by)}
    axis_aliases = {f"axis_{index}": name for index, name in enumerate(coordinate_cols)}
    value_aliases = {f"value_{index}": name for index, name in enumerate(value_cols)}
    search = TileSearch(
        list(group_aliases), list(axis_aliases), list(value_aliases), k, include_self
    )

    key_exprs = [
        *(col(name).alias(alias) for alias, name in group_aliases.items()),
        col(key).cast("bigint").alias("id"),
    ]
    query_df = query_df.select(
        *key_exprs, *_finite_or_null(axis_aliases), lit(False).alias("is_donor")
    )
    donors = donors.select(
        *key_exprs,
        *_finite_or_null(axis_aliases),
        lit(True).alias("is_donor"),
        *_finite_or_null(value_aliases),
    )
    is_searchable = F.expr(
        " AND ".join(f"{name} IS NOT NULL" for name in [*group_aliases, *axis_aliases])
    )
    donors = donors.filter(is_searchable).dropna(how="all", subset=search.values)

    summaries = [summary(name, k).alias(name) for name in search.values]
    join_fn = (
        partial(halo_join, search, summaries)
        if approximate
        else NeighborJoin(search, summaries).run
    )
    joined_df = join_fn(query_df.filter(is_searchable), donors)
    skipped_df = query_df.filter(~is_searchable).drop("is_donor")
    return union_by_name([joined_df, skipped_df]).toDF(
        *by, key, *coordinate_cols, *value_cols
    )


def _finite_or_null(aliases: Mapping[str, str]) -> list[Column]:
    double_exprs = {alias: col(name).cast("double") for alias, name in aliases.items()}
    return [
        when(F.abs(expr) < math.inf, expr).alias(alias)
        for alias, expr in double_exprs.items()
    ]


def neighbor_means(
    df: DataFrame,
    key: str,
    target_cols: Sequence[str],
    coordinate_cols: Sequence[str],
    by: Sequence[str] = (),
    k: int = DEFAULT_NUM_NEIGHBORS,
    include_self: bool = False,
    donors: DataFrame | None = None,
) -> DataFrame:
    """Return `by`, `key`, `coordinate_cols` and `neighbor_mean_<target>_wrt_<coordinates>` for each target.

    Neighbours are selected from `donors`, which defaults to `df`. All targets share the same shuffles.
    """
    donors = df if donors is None else donors
    means_df = nearest_neighbors(
        df,
        donors,
        key,
        coordinate_cols,
        target_cols,
        by,
        k,
        include_self,
        inverse_distance_mean,
    )
    output_cols = [
        f"neighbor_mean_{target}_wrt_{'_'.join(coordinate_cols)}"
        for target in target_cols
    ]
    return means_df.toDF(*by, key, *coordinate_cols, *output_cols)


def neighbor_mean(
    df: DataFrame,
    key: str,
    target_col: str,
    feature_cols: str | Sequence[str],
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return `by`, `key` and `output_col`: the target's weighted mean over the nearest neighbours in feature space."""
    if not isinstance(target_col, str):
        raise ValueError(f"Give exactly one target column, not {target_col!r}.")
    feature_cols = [feature_cols] if isinstance(feature_cols, str) else feature_cols
    return (
        neighbor_means(df, key, [target_col], feature_cols, by)
        .drop(*feature_cols)
        .toDF(*by, key, output_col)
    )


def neighbor_table(
    df: DataFrame,
    key: str,
    coordinate_cols: Sequence[str],
    k: int = DEFAULT_NUM_NEIGHBORS,
    approximate: bool = False,
) -> DataFrame:
    """Return each row's `k` nearest other rows as `key`, `neighbor_rank`, `neighbor_<key>` and `distance`."""
    donors = df.withColumn("neighbors", lit(0.0))
    neighbors_df = nearest_neighbors(
        df, donors, key, coordinate_cols, ["neighbors"], k=k, approximate=approximate
    )
    return neighbors_df.select(
        key, posexplode("neighbors").alias("position", "neighbor")
    ).select(
        key,
        (col("position") + 1).alias("neighbor_rank"),
        col("neighbor.id").alias(f"neighbor_{key}"),
        sqrt("neighbor.squared_distance").alias("distance"),
    )
