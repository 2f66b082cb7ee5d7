"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    equal_null,
    explode,
    isnotnull,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from lotwise import scratch
from lotwise.operators.key_filter import split_by_keys
from lotwise.operators.sizing import TableSize

HOT_KEY_ROWS = 200_000
# Hot keys are broadcast, so cap them at a million by requiring each to hold this fraction of all hot-key rows.
_MIN_HOT_KEY_FRACTION = 1e-6
_SAMPLED_ROWS_PER_HOT_KEY = 100
_HOT, _SALT = "_hot_hash", "_salt"


@dataclass(frozen=True)
class ManyToOne:
    """Join strategy for a lookup table with unique keys: a broadcast join, or a shuffle join with salted hot keys.

    Iterative operators can choose a strategy once and reuse it to `join` any tables of the measured size.
    """

    keys: Sequence[str]
    broadcast: bool = False
    hot_hashes: DataFrame | None = None

    @classmethod
    def shuffled(cls, rows: DataFrame, keys: Sequence[str]) -> "ManyToOne":
        """Plan a shuffle join, sampling `rows` for hot keys. Sampling only affects salting; all rows are joined."""
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / HOT_KEY_ROWS)
        sample_counts = (
            rows.select(*keys)
            .sample(fraction, seed=0)
            .groupBy(xxhash64(*keys).alias(_HOT))
            .count()
        )
        hot_keys = scratch.checkpoint(
            sample_counts.filter(col("count") >= HOT_KEY_ROWS * fraction)
        )
        num_hot_rows = hot_keys.agg(F.sum("count")).first()[0]
        if not num_hot_rows:
            return cls(keys)
        return cls(
            keys,
            hot_hashes=hot_keys.filter(
                col("count") >= _MIN_HOT_KEY_FRACTION * num_hot_rows
            ).select(_HOT),
        )

    @classmethod
    def measured(
        cls, rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
    ) -> "ManyToOne":
        """Plan a broadcast join if the already materialized `lookup` is small enough, otherwise a shuffle join."""
        return (
            cls(keys, broadcast=True)
            if TableSize.measure(lookup).fits_broadcast
            else cls.shuffled(rows, keys)
        )

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        how: str = "left",
        match_nulls: bool = False,
    ) -> DataFrame:
        """Run a left or inner join, returning the columns of `rows` followed by the non-key columns of `lookup`."""
        if how not in ("left", "inner"):
            raise ValueError(f"A many-to-one join is left or inner, not {how!r}.")
        join_keys = list(self.keys)
        if self.hot_hashes is not None:
            rows, lookup = self._salted(rows, lookup)
            join_keys.append(_SALT)
        aliases = {name: f"_lookup_{name}" for name in join_keys}
        lookup = lookup.withColumnsRenamed(aliases)
        conds = [
            equal_null(left, right) if match_nulls else col(left) == col(right)
            for left, right in aliases.items()
        ]
        return rows.join(
            F.broadcast(lookup) if self.broadcast else lookup, conds, how
        ).drop(_SALT, *aliases.values())

    def _salted(
        self, rows: DataFrame, lookup: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

        def add_salt(table: DataFrame, salt: Column) -> DataFrame:
            # Hashes are type-dependent, so cast the keys on both sides to their types in `rows`.
            key_hash = xxhash64(
                *(col(name).try_cast(rows.schema[name].dataType) for name in self.keys)
            )
            flagged_df = table.join(
                F.broadcast(self.hot_hashes), key_hash == col(_HOT), "left"
            )
            return flagged_df.withColumn(_SALT, salt).drop(_HOT)

        max_salt = when(isnotnull(_HOT), num_salts - 1).otherwise(0)
        # Salting by partition id distributes even identical rows and is stable across task retries.
        row_salt = spark_partition_id() % (max_salt + 1)
        lookup_salts = explode(sequence(lit(0), max_salt))
        return add_salt(rows, row_salt), add_salt(lookup, lookup_salts)


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join a typically small derived table, such as group statistics, after checkpointing and measuring it."""
    lookup = scratch.checkpoint(lookup)
    return ManyToOne.measured(rows, lookup, keys).join(rows, lookup, how, match_nulls)


def join_large(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a table that grows with the data and has unique keys, such as parcels onto sales.

    `other` is filtered at scan time by the keys of `rows`, so few of its unmatched rows are shuffled.
    """
    keys_df = rows.select(*keys)
    size = TableSize.measure(keys_df)
    join_strategy = (
        ManyToOne.shuffled(rows, keys) if size.rows > HOT_KEY_ROWS else ManyToOne(keys)
    )
    return join_strategy.join(rows, prefilter_by_keys(other, keys_df, size), how)


def prefilter_by_keys(
    table: DataFrame, keys_df: DataFrame, size: TableSize | None = None
) -> DataFrame:
    """Filter `table` by `keys_df` without a shuffle. Key sets too large to broadcast may yield false positives."""
    if (size or TableSize.measure(keys_df)).fits_broadcast:
        return table.join(F.broadcast(keys_df), keys_df.columns, "left_semi")
    return split_by_keys(table, keys_df)[0]


def join_sparse(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a narrow table that matches a small fraction of `rows`, such as sales onto parcels.

    `how` must be left or left_anti. Rows that cannot match bypass the shuffle.
    """
    if how not in ("left", "left_anti"):
        raise ValueError(f"A sparse join is left or left_anti, not {how!r}.")
    lookup = scratch.materialize(lookup, "lookup")
    if TableSize.measure(lookup).fits_broadcast:
        return rows.join(F.broadcast(lookup), list(keys), how)
    candidate_df, unmatched_df = split_by_keys(rows, lookup.select(*keys))
    return candidate_df.join(lookup, list(keys), how).unionByName(
        unmatched_df, allowMissingColumns=True
    )
