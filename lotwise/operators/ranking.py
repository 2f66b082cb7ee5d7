"""Top-N selection and row numbering that avoid sorting a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, row_number, spark_partition_id

from lotwise import scratch
from lotwise.functions.columns import ColumnOrName
from lotwise.operators.joins import join_lookup
from lotwise.operators.sizing import TableSize


def top_n_per_key(
    rows: DataFrame,
    key: Sequence[ColumnOrName],
    order: Sequence[ColumnOrName],
    n: int = 1,
) -> DataFrame:
    """Return the first `n` rows per key by `order`. Spark also applies the limit before the shuffle."""
    rank = row_number().over(Window.partitionBy(*key).orderBy(*order))
    return rows.withColumn("_rank", rank).filter(col("_rank") <= n).drop("_rank")


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, sorting by `order` descending with nulls last."""
    return top_n_per_key(rows, key, [desc_nulls_last(name) for name in order])


def add_row_numbers(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add zero-based row numbers within each group, sorted by `order`.

    Large tables are range-partitioned. Each partition is numbered separately, then shifted by its offset.
    """
    rows = scratch.checkpoint(rows)
    if TableSize.measure(rows).fits_broadcast:
        return rows.withColumn(
            output_col,
            row_number().over(Window.partitionBy(*group_cols).orderBy(*order)) - 1,
        )
    partitioned_df = scratch.checkpoint(
        rows.repartitionByRange(*group_cols, *order).withColumn(
            "_range", spark_partition_id()
        )
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy("_range")
    ) - col("count")
    offsets_df = (
        partitioned_df.groupBy(*group_cols, "_range")
        .count()
        .select(*group_cols, "_range", preceding_count.alias("_offset"))
    )
    local_row_number = (
        row_number().over(Window.partitionBy(*group_cols, "_range").orderBy(*order)) - 1
    )
    return (
        join_lookup(
            partitioned_df, offsets_df, [*group_cols, "_range"], match_nulls=True
        )
        .withColumn(output_col, (col("_offset") + local_row_number).cast("int"))
        .drop("_range", "_offset")
    )
