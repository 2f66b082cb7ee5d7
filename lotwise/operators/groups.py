"""Peer group statistics and per-row deviations from them.

Group keys are low-cardinality and skewed, so statistics are aggregated and joined back. A window function would
sort the largest group in a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, try_divide, when

from lotwise import scratch
from lotwise.operators.joins import ManyToOne


def group_means(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str], count_col: str
) -> DataFrame:
    """Return the row count and `<measure>_mean` for each group with non-null keys. Supports streaming DataFrames."""
    return (
        df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(
            count("*").alias(count_col),
            *(avg(name).alias(f"{name}_mean") for name in measures),
        )
    )


@dataclass(frozen=True)
class PeerGroups:
    """Per-group row counts and means of `measures`, with the strategy for joining them back to rows."""

    group: str
    measures: Sequence[str]
    means: DataFrame
    to_groups: ManyToOne

    @classmethod
    def fit(
        cls, df: DataFrame, group: str, measures: Sequence[str], by: Sequence[str] = ()
    ) -> "PeerGroups":
        """Compute the statistics for each `group` within `by` in one pass."""
        keys = [*by, group]
        means = scratch.checkpoint(group_means(df, keys, measures, f"{group}_groupcnt"))
        return cls(group, measures, means, ManyToOne.measured(df, means, keys))

    def add_deviations(
        self, df: DataFrame, min_group_size: int = 0, skip_percent: Sequence[str] = ()
    ) -> DataFrame:
        """Add `<group>_groupcnt`, each measure's `_diff` from its group mean, and `_percent` (diff / mean).

        Deviations are null for groups smaller than `min_group_size`, whose means are unreliable. Rows with a null
        group key are retained, with null in all new columns.
        """
        mean_cols = [f"{name}_mean" for name in self.measures]
        meets_min_size = col(f"{self.group}_groupcnt") >= min_group_size
        means = self.means.withColumns(
            {name: when(meets_min_size, col(name)) for name in mean_cols}
        )
        deviations = {}
        for name, mean_col in zip(self.measures, mean_cols):
            deviations[f"{self.group}_{name}_diff"] = difference = col(name) - col(
                mean_col
            )
            if name not in skip_percent:
                deviations[f"{self.group}_{name}_percent"] = try_divide(
                    difference, mean_col
                )
        return self.to_groups.join(df, means).withColumns(deviations).drop(*mean_cols)
