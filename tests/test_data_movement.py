"""Tests for shuffle, sort and write costs when the join keys are too large to broadcast."""

import re
import time
from functools import partial

import pyarrow.parquet as pq
import pytest

from lotwise import scratch
from lotwise.operators import joins, key_filter, neighbor_join, neighbors, sizing
from lotwise.operators.ranking import latest_per_key
from lotwise.plans import exploration, features
from lotwise.queries.defaults import scratch_settings
from lotwise.session import tuned_for_wide_tables
from lotwise.sources.store import KeyedTable, StoredTable
from tests.support import assert_same_rows, get_physical_plan


@pytest.fixture(autouse=True)
def small_broadcasts(spark, monkeypatch):
    """Lower the broadcast limit so a filter over a few hundred keys fits, but the keys themselves do not."""
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 4000)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def parcels(spark):
    return spark.range(10_000).selectExpr(
        "2016 AS snapshot_year", "nullif(id, 1) AS parcelid", "-id AS size"
    )


@pytest.fixture
def sales(spark):
    """Return 500 sales with duplicate, unmatched and null join keys, of a narrower type than in `parcels`."""
    key_expr = "int(nullif(id % 450, 3) * 25) AS parcelid"
    return spark.range(500).selectExpr(
        "2016 AS snapshot_year",
        key_expr,
        "date(NULL) AS transactiondate",
        "id AS logerror",
    )


def measure_max_shuffle_rows(df) -> float:
    """Execute the query and return the row count of its largest shuffle stage."""
    df.collect()
    row_counts = re.findall(
        r"ShuffleQueryStage \(\d+\), Statistics\(.*rowCount=([\d.E+]+)",
        get_physical_plan(df),
    )
    return max(map(float, row_counts), default=0)


def test_key_filter_splits_rows_without_false_negatives(parcels, sales):
    candidates_df, unmatched_df = key_filter.split_by_keys(
        parcels, sales.select("parcelid")
    )
    assert_same_rows(candidates_df.union(unmatched_df), parcels)
    assert unmatched_df.select("parcelid").intersect(sales.select("parcelid")).isEmpty()


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_sparse_join_shuffles_only_candidate_matches(parcels, sales, how):
    counts_df = sales.groupBy("parcelid").count()
    joined_df = joins.join_sparse(parcels, counts_df, ["parcelid"], how)
    assert 0 < measure_max_shuffle_rows(joined_df) < 600
    assert_same_rows(joined_df, parcels.join(counts_df, "parcelid", how))


def test_large_join_avoids_shuffling_all_parcels(parcels, sales):
    join_keys = ["snapshot_year", "parcelid"]
    joined_df = joins.join_large(sales, parcels, join_keys)
    assert 0 < measure_max_shuffle_rows(joined_df) < 600
    assert_same_rows(joined_df, sales.join(parcels, join_keys, "left"))


def test_jobs_write_tables_with_zstd_compression(spark, parcels, tmp_path):
    tuned_for_wide_tables(
        lambda session: StoredTable(session, str(tmp_path)).replace(parcels)
    )(spark)
    codecs = {
        pq.read_metadata(path).row_group(0).column(0).compression
        for path in tmp_path.rglob("*.parquet")
    }
    assert codecs == {"ZSTD"}


def test_scattered_points_are_shuffled_once_before_first_neighbor_search(
    spark, monkeypatch
):
    plans = []
    original_materialize = scratch.materialize

    def spy_materialize(df, purpose):
        plans.append(get_physical_plan(df))
        return original_materialize(df, purpose)

    monkeypatch.setattr(scratch, "materialize", spy_materialize)
    monkeypatch.setattr(neighbor_join, "CELL_ROWS", 1000)
    neighbors.neighbor_table(
        spark.range(1200).selectExpr("id", "hash(id) AS x", "hash(-id) AS y"),
        "id",
        ["x", "y"],
    )
    assert "FlatMapGroupsInArrow" in plans[0]
    assert plans[0].count(") Exchange") == 1


def test_sort_partition_count_scales_with_table_size(parcels, monkeypatch):
    monkeypatch.setattr(sizing, "SORT_BYTES", 56_000)
    assert (
        sizing.partition_for_sorting(parcels, 10_000, "parcelid").rdd.getNumPartitions()
        == 10
    )


def test_sales_features_filter_parcels_without_shuffle(
    spark, parcels, sales, small_folder, monkeypatch
):
    monkeypatch.setattr(features, "_checked_snapshots", lambda *_: parcels)
    monkeypatch.setattr(features, "property_features", lambda df, *_: df)
    features_df = features.get_features_for_sales(
        spark, scratch_settings(spark, small_folder), sales
    )
    assert measure_max_shuffle_rows(features_df) == 0
    assert features_df.count() < 600
    assert_same_rows(
        features_df.join(sales, "parcelid", "left_semi"),
        parcels.join(sales, "parcelid", "left_semi"),
    )


def test_multi_bucket_upsert_does_not_shuffle_unchanged_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "BUCKET_ROWS", 2000)
    deduplicate = partial(latest_per_key, key=["key"], order=["version"])
    existing_df = spark.range(5010).selectExpr(
        "nullif(id % 5000, 50) AS key", "id AS version"
    )
    updates_df = spark.range(110).selectExpr(
        "nullif(id * 50, 50) AS key", "4001L AS version", "id AS porches"
    )
    table = KeyedTable(spark, str(tmp_path), ["key"], deduplicate)
    shuffle_row_counts = []
    original_write = type(existing_df).write.fget
    table.replace(existing_df)

    def spy_write(df):
        shuffle_row_counts.append(measure_max_shuffle_rows(df))
        return original_write(df)

    monkeypatch.setattr(type(existing_df), "write", property(spy_write))
    table.upsert(updates_df)
    assert 0 < max(shuffle_row_counts) < 300
    assert_same_rows(
        table.read(),
        deduplicate(existing_df.unionByName(updates_df, allowMissingColumns=True)),
    )


def test_outer_join_includes_unsold_parcels_without_shuffling_them(parcels, sales):
    joined_df = exploration.outer_join_sales_and_parcels(sales, parcels)
    assert 0 < measure_max_shuffle_rows(joined_df) < 600
    assert dict(joined_df.groupBy("is_sale").count().collect()) == {
        True: 500,
        False: 9601,
    }


def test_partitioned_write_starts_before_input_is_exhausted(spark, tmp_path):
    def yield_then_wait_for_output(batches):
        yield from batches
        deadline = time.monotonic() + 30
        while not any(tmp_path.rglob("*.parquet")):
            if time.monotonic() > deadline:
                raise TimeoutError("The task holds all of its rows back.")
            time.sleep(0.1)

    df = spark.range(100_000, numPartitions=1).selectExpr("id", "id % 2 AS year")
    df = df.mapInArrow(yield_then_wait_for_output, df.schema)
    job = tuned_for_wide_tables(
        lambda session: StoredTable(session, str(tmp_path), ["year"]).replace(df)
    )
    assert job(spark).count() == 100_000
