"""Filter rows against a broadcast set of 64-bit hashes using only native Spark expressions.

A set too large to broadcast is replaced by a fixed-size blocked Bloom filter, where each hash sets four bits of one
word. The false positive rate is about 1 in 400 with 20 million hashes. The filtered rows are never shuffled.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    map_from_entries,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
)

from lotwise import scratch
from lotwise.operators.sizing import TableSize

# The bitmap has at most 2 ** 16 rows of 64 words, or 32 MB.
ROW_BITS = 16

_BITS_PER_HASH = 4


def prefilter_by_hash(df: DataFrame, row_hash: Column, hashes: DataFrame) -> DataFrame:
    """Keep rows whose `row_hash` is null or in the `hash` column of `hashes`. False positives are possible."""
    hashes = scratch.checkpoint(hashes.select("hash").distinct())
    probes = df.withColumn("_hash", row_hash)
    probe_hash = col("_hash")
    if TableSize.measure(hashes).fits_broadcast:
        joined = probes.join(
            broadcast(hashes.toDF("_listed")), probe_hash == col("_listed"), "left"
        )
        is_match = col("_listed").isNotNull()
    else:
        row, word, mask = _bitmap_position(probe_hash)
        joined = probes.join(
            broadcast(_build_bitmap(hashes)), row == col("_row"), "left"
        )
        is_match = get("_words", word).bitwiseAND(mask) == mask
    return joined.filter(probe_hash.isNull() | is_match).drop(
        "_hash", "_listed", "_row", "_words"
    )


def _bitmap_position(value: Column) -> tuple[Column, Column, Column]:
    """Return the bitmap row index, the word index within that row, and the bit mask for a hash."""
    word, *offsets = (
        shiftright(value, 6 * field).bitwiseAND(63).cast("int")
        for field in range(1 + _BITS_PER_HASH)
    )
    masks = (
        call_function("shiftleft", lit(1).cast("long"), offset) for offset in offsets
    )
    return (
        shiftrightunsigned(value, 64 - ROW_BITS),
        word,
        reduce(lambda left, right: left.bitwiseOR(right), masks),
    )


def _build_bitmap(hashes: DataFrame) -> DataFrame:
    row, word, mask = _bitmap_position(col("hash"))
    words = hashes.groupBy(row.alias("_row"), word.alias("word")).agg(
        bit_or(mask).alias("bits")
    )
    sparse = words.groupBy("_row").agg(
        map_from_entries(collect_list(struct("word", "bits"))).alias("set")
    )
    dense = transform(
        sequence(lit(0), lit(63)), lambda index: coalesce(col("set")[index], lit(0))
    )
    return sparse.select("_row", dense.alias("_words"))
