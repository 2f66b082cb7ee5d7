"""Tests for prefiltering by broadcast hashes, stored as an exact set or a lossy bitmap."""

from pyspark.sql.functions import col, when, xxhash64

from lotwise.llm import hash_set


def test_prefilter_keeps_matching_and_null_hashes_once_with_few_false_positives(
    spark, either_join, monkeypatch
):
    # Match the load factor (hashes per word) of a full-size bitmap holding 20 million hashes.
    monkeypatch.setattr(hash_set, "ROW_BITS", 4)
    hashes_df = spark.range(10_000).select(xxhash64(col("id") % 5000).alias("hash"))
    filtered_df = hash_set.prefilter_by_hash(
        spark.range(-3, 105_000), when(col("id") >= 0, xxhash64("id")), hashes_df
    )
    ids = sorted(row_id for (row_id,) in filtered_df.collect())
    assert ids[:5003] == list(range(-3, 5000))
    assert len(ids) - 5003 < 1000
