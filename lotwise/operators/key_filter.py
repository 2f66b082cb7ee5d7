"""Scan-time Bloom filtering of a large table against a key set that is too large to broadcast."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from lotwise import scratch
from lotwise.functions.columns import column
from lotwise.operators import sizing

# A blocked Bloom filter stored as a table. A key sets one bit in each word of its block.
# The false positive rate is about 1 in 300.
_WORD_COLUMNS = [f"_word_{i}" for i in range(8)]
_KEYS_PER_BLOCK = 40
_BLOCK_BYTES = 104


def split_by_keys(df: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows that may match `keys_df` and rows that definitely do not.

    The columns of `keys_df` form the join key, and matching is null-safe. The filter is capped at the broadcast
    limit, so its false positive rate gradually rises beyond about 25 million keys.
    """
    max_blocks = sizing.BROADCAST_BYTES // _BLOCK_BYTES
    if not max_blocks:
        return df, df.limit(0)
    # Hashes are type-dependent, so cast the keys on both sides to their common types.
    common_schema = keys_df.union(df.select(*map(column, keys_df.columns))).schema
    key_hash = xxhash64(
        *(column(field.name).cast(field.dataType) for field in common_schema)
    )
    block_id = pmod(
        key_hash, lit(min(keys_df.count() // _KEYS_PER_BLOCK + 1, max_blocks))
    )
    bit_positions = [
        shiftright(xxhash64(key_hash), 6 * i).bitwiseAND(63)
        for i in range(len(_WORD_COLUMNS))
    ]
    masks = [
        call_function("shiftleft", lit(1).cast("bigint"), position.cast("int"))
        for position in bit_positions
    ]

    word_aggs = [bit_or(mask).alias(c) for c, mask in zip(_WORD_COLUMNS, masks)]
    bloom_filter = broadcast(
        scratch.checkpoint(keys_df.groupBy(block_id.alias("_block")).agg(*word_aggs))
    )
    conds = [
        block_id == col("_block"),
        *(col(c).bitwiseAND(mask) != 0 for c, mask in zip(_WORD_COLUMNS, masks)),
    ]
    return df.join(bloom_filter, conds, "left_semi"), df.join(
        bloom_filter, conds, "left_anti"
    )
