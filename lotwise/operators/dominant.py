"""Per-group dominant value estimation that is robust to outliers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    least,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
    try_divide,
    when,
)

from lotwise import scratch
from lotwise.operators.joins import ManyToOne

_CLUSTER_IDS = range(3)


def dominant_values(
    df: DataFrame, keys: Sequence[str], value: str, order: str, iterations: int = 10
) -> DataFrame:
    """Return `value_count`, `dominant_value` and `cluster_size` for each group with non-null keys.

    The dominant value is the centroid of the largest of three k-means clusters, initialised at the minimum,
    midrange and maximum. Groups with at most three values use the mean of the first and last by `order` instead.
    All groups are fitted together, with one aggregation per iteration, so no task has to hold an entire group.
    """
    if iterations < 1:
        raise ValueError("Clustering needs at least one iteration.")
    df = df.dropna(subset=list(keys)).select(
        *keys,
        col(value).cast("double").alias("value"),
        when(isnotnull(value), col(order)).alias("place"),
    )
    group_stats = scratch.checkpoint(
        df.groupBy(*keys)
        .agg(
            count("value").alias("value_count"),
            ((min_by("value", "place") + max_by("value", "place")) / 2).alias(
                "ends_mean"
            ),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .withColumn("group_no", monotonically_increasing_id())
    )
    joined_df = ManyToOne.measured(df, group_stats, keys).join(
        df.filter(isnotnull("value")), group_stats, "inner"
    )
    value_counts = joined_df.groupBy("group_no", "value").agg(
        count("*").alias("weight")
    )
    clusters = _fit_group_kmeans(
        scratch.materialize(value_counts, "value-counts"), group_stats, iterations
    )

    largest_cluster = greatest(
        *(
            struct(
                col(f"size_{c}").alias("size"), (-col(f"centre_{c}")).alias("negated")
            )
            for c in _CLUSTER_IDS
        )
    )
    is_clustered = col("value_count") > len(_CLUSTER_IDS)
    centroid = least(greatest(-largest_cluster["negated"], col("low")), col("high"))
    return group_stats.join(clusters, "group_no", "left").select(
        *keys,
        "value_count",
        when(is_clustered, centroid)
        .otherwise(col("ends_mean"))
        .alias("dominant_value"),
        when(is_clustered, largest_cluster["size"]).alias("cluster_size"),
    )


def _fit_group_kmeans(
    value_counts: DataFrame, groups: DataFrame, iterations: int
) -> DataFrame:
    """Return each group's three centroids and cluster sizes. Ties go to the lower id; empty clusters do not move."""
    dist_0, dist_1, dist_2 = (
        F.abs(col("value") - col(f"centre_{c}")) for c in _CLUSTER_IDS
    )
    nearest_cluster = (
        when(dist_0 <= least(dist_1, dist_2), 0).when(dist_1 <= dist_2, 1).otherwise(2)
    )
    update_exprs = []
    for c in _CLUSTER_IDS:
        weight = when(col("cluster") == c, col("weight")).otherwise(0)
        mean = try_divide(F.sum(weight * col("value")), F.sum(weight))
        update_exprs += [
            F.sum(weight).alias(f"size_{c}"),
            coalesce(mean, F.min(f"centre_{c}")).alias(f"centre_{c}"),
        ]

    centroids = groups.selectExpr(
        "group_no",
        "low AS centre_0",
        "(low + high) / 2 AS centre_1",
        "high AS centre_2",
    )
    join_strategy = ManyToOne.measured(value_counts, centroids, ["group_no"])
    for _ in range(iterations):
        assignments = join_strategy.join(value_counts, centroids, "inner").withColumn(
            "cluster", nearest_cluster
        )
        centroids = scratch.checkpoint(
            assignments.groupBy("group_no").agg(*update_exprs)
        )
    return centroids
