"""Test operator scalability on large and skewed tables: size checks, salting and pushdown."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from lotwise import scratch, session
from lotwise.concurrency import run_together
from lotwise.operators import joins, sizing
from lotwise.operators.cleaning import drop_outliers
from lotwise.operators.groups import PeerGroups
from lotwise.operators.ranking import latest_per_key, add_row_numbers
from lotwise.queries.spatial import assign_nearest_area
from lotwise.schema import LABEL, PARCEL_ID
from lotwise.sources import files
from lotwise.sources.inputs import SALES, SNAPSHOTS
from tests.support import (
    assert_same_rows,
    get_data_dir,
    get_physical_plan,
    collect_sorted_rows,
)


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Simulate large tables: disable size-based broadcasts and partition coalescing, and lower the hot key limit."""
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 200)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one hot key and a third have a null key."""
    return spark.range(3000, numPartitions=16).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("join", [joins.join_large, joins.join_lookup])
def test_salted_join_matches_unsalted_join(spark, as_if_large, skewed, join, how):
    lookup_df = spark.range(2000).selectExpr("int(id) AS key", "-id AS value")
    joined_df = join(skewed, lookup_df, ["key"], how)
    broadcast_columns = re.findall(
        r"\) BroadcastExchange\nInput \[\d+\]: \[(.*)#", get_physical_plan(joined_df)
    )
    assert broadcast_columns == ["_hot_hash", "_hot_hash"]
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))
    assert (
        joined_df.select("key", spark_partition_id())
        .filter("key = 7")
        .distinct()
        .count()
        > 1
    )


def test_salts_all_keys_when_many_are_hot(spark, as_if_large):
    df = spark.range(1500 * 400).selectExpr("id % 1500 AS key")
    assert joins.ManyToOne.shuffled(df, ["key"]).hot_hashes.count() == 1500


def test_broadcast_check_uses_size_in_bytes(spark, monkeypatch):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 10_000)
    assert sizing.TableSize.measure(
        spark.range(10).selectExpr("repeat('x', 10) AS text")
    ).fits_broadcast
    assert not sizing.TableSize.measure(
        spark.range(10).selectExpr("repeat('x', 1000) AS text")
    ).fits_broadcast
    assert not sizing.TableSize.measure(
        spark.range(10).selectExpr("array(struct(repeat('x', 1000)))")
    ).fits_broadcast


def test_collect_bounded_raises_above_row_limit(spark):
    assert sizing.collect_bounded(spark.range(5), 5, "numbers").num_rows == 5
    with pytest.raises(ValueError, match="more than 5 numbers"):
        sizing.collect_bounded(spark.range(6), 5, "numbers")


def test_row_numbers_are_consecutive_across_range_partitions(spark, as_if_large):
    df = spark.range(1000, numPartitions=5).selectExpr(
        "nullif(id % 2, 1) AS group", "id"
    )
    assert (
        add_row_numbers(df, ["group"], ["id"], "number")
        .filter("number = id DIV 2")
        .count()
        == 1000
    )


def test_latest_per_key_partially_deduplicates_before_shuffle(skewed):
    latest_df = latest_per_key(
        skewed.withColumn("version", spark_partition_id()), ["key"], ["version"]
    )
    assert "1, Partial" in get_physical_plan(latest_df)
    assert collect_sorted_rows(latest_df.filter("key = 7")) == [(7, 15)]


def test_peer_groups_work_without_broadcast_or_window(spark, as_if_large):
    rows = [
        (1, "a", 10.0),
        (2, "a", 30.0),
        (3, "a", None),
        (4, "b", 5.0),
        (5, None, 1.0),
    ]
    df = spark.createDataFrame(rows, "id int, zip string, tax double")
    deviations_df = PeerGroups.fit(df, "zip", ["tax"]).add_deviations(
        df, min_group_size=2
    )
    assert "Window" not in get_physical_plan(deviations_df)
    assert collect_sorted_rows(
        deviations_df, "zip_groupcnt", "zip_tax_diff", "zip_tax_percent"
    ) == [
        (3, -10, -0.5),
        (3, 10, 0.5),
        (3, None, None),
        (1, None, None),
        (None, None, None),
    ]


def test_repartitions_only_tables_with_few_large_files(spark, small_folder):
    small_df, large_df = (
        SNAPSHOTS.read_year(spark, folder, 2016)
        for folder in (small_folder, get_data_dir("sf0.1"))
    )
    assert sizing.repartition_if_needed(small_df, PARCEL_ID) is small_df
    partition_ids_df = (
        sizing.repartition_if_needed(large_df, PARCEL_ID)
        .select(spark_partition_id())
        .distinct()
    )
    assert partition_ids_df.count() == spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("query", [assign_nearest_area])
def test_row_wise_queries_prune_columns_and_do_not_shuffle(spark, small_folder, query):
    plan = get_physical_plan(query(spark, small_folder))
    assert "Exchange" not in plan
    assert "propertyzoningdesc" not in plan


def test_outlier_filter_is_pushed_down_to_scan(spark, small_folder):
    filtered_df = drop_outliers(SALES.read(spark, small_folder), LABEL, 0.4)
    assert "LessThanOrEqual(logerror,0.4)" in get_physical_plan(filtered_df)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert scratch.get_checkpoint_folder(spark).startswith(
        files.qualify_path(spark, checkpoint_dir)
    )
    assert all(
        checkpoint_dir in path
        for path in scratch.materialize(spark.range(3), "numbers").inputFiles()
    )


def test_temporary_context_deletes_only_tables_created_inside_it(spark):
    outer_df = scratch.materialize(spark.range(3), "numbers")
    with scratch.temporary(spark):
        [temp_files] = run_together(
            spark, [lambda: scratch.materialize(outer_df, "copy").inputFiles()]
        )
    assert temp_files and not any(files.exists(spark, path) for path in temp_files)
    assert outer_df.count() == 3


def test_job_tuning_respects_session_overrides_and_restores_config(spark):
    override_key, unset_key = session.WIDE_TABLE_TUNING
    job = session.tuned_for_wide_tables(
        lambda s: [s.conf.get(override_key), s.conf.get(unset_key)]
    )
    spark.conf.set(override_key, "77")
    try:
        assert job(spark) == ["77", session.WIDE_TABLE_TUNING[unset_key]]
        assert [
            spark.conf.get(override_key, None),
            spark.conf.get(unset_key, None),
        ] == ["77", None]
    finally:
        spark.conf.unset(override_key)
