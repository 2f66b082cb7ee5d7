"""Tests for categorical encodings fitted on sales: target leakage prevention and rare-level pooling."""

from dataclasses import replace

import pytest

from lotwise.functions.columns import categorical_columns
from lotwise.operators import sizing
from lotwise.operators.pooling import fit_frequent_levels, pool_rare_levels
from lotwise.operators.target_encoding import TargetEncoding
from lotwise.plans import categories
from lotwise.schema import SALES_SCHEMA, SNAPSHOT_SCHEMA
from lotwise.settings import Settings
from lotwise.sources.store import read_table
from tests.support import assert_same_rows, collect_sorted_rows, write_rows


@pytest.fixture
def settings(tmp_path):
    parcels = [
        {"parcelid": parcel_id, "propertyzoningdesc": zone}
        for parcel_id, zone in enumerate("aabc")
    ]
    sales = [
        {"parcelid": parcel_id, "logerror": label}
        for parcel_id, label in enumerate([0.1, 0.2, -0.3, 9.0])
    ]
    write_rows(tmp_path / "properties_2016.parquet", parcels, SNAPSHOT_SCHEMA)
    write_rows(tmp_path / "train_2016.parquet", sales, SALES_SCHEMA)
    return Settings(str(tmp_path), f"{tmp_path}/out", [2016])


def encode_out_of_fold(spark, rows):
    df = spark.createDataFrame(rows, "fold int, zone string, label double")
    return collect_sorted_rows(
        TargetEncoding.fit(df, ["zone"], "label", 1.0, "fold").apply(df), "zone_encoded"
    )


def test_label_does_not_leak_into_own_fold_via_level_or_prior(spark):
    other_fold_rows = [(1, "a", 0.5), (2, "b", 0.25)]
    for label in (0.1, 1e20):
        assert encode_out_of_fold(spark, [(0, "a", label), *other_fold_rows])[0] == (
            (0.5 + 0.375) / 2,
        )


def test_out_of_fold_encoding_is_null_for_single_fold(spark):
    assert encode_out_of_fold(spark, [(0, "a", 0.1), (0, None, 0.2)]) == [
        (None,),
        (None,),
    ]


def test_saved_statistics_cover_all_folds(spark, settings):
    categories.run_category_encoding(spark, settings)
    encoded_df = categories.load_category_statistics(spark, settings).apply(
        settings.snapshots(spark)
    )
    actual = [
        value
        for (value,) in collect_sorted_rows(encoded_df, "propertyzoningdesc_encoded")
    ]
    assert actual == pytest.approx([0.3 / 19, 0.3 / 19, -0.3 / 18, 0])


@pytest.mark.parametrize("broadcast_bytes", [sizing.BROADCAST_BYTES, 0])
def test_rare_and_unseen_values_are_pooled_into_last_level(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", broadcast_bytes)
    training_df = spark.createDataFrame(
        [(zone, None) for zone in [*"bbbBBa", None, None]], "zone string, code double"
    )
    scoring_df = spark.createDataFrame(
        [(zone, 1.0) for zone in [None, *"Babz"]], training_df.schema
    )
    pooled_df = pool_rare_levels(
        scoring_df,
        fit_frequent_levels(training_df, training_df.columns, min_rows=2),
        training_df.columns,
    )
    assert collect_sorted_rows(pooled_df, "zone_level", "code_level") == [
        (-1, 0),
        (0, 0),
        (2, 0),
        (1, 0),
        (2, 0),
    ]


def test_saved_levels_reproduce_pooling_without_sales(spark, settings):
    pooled_df = categories.run_level_pooling(
        spark, replace(settings, min_level_sales=2)
    )
    assert categorical_columns(pooled_df) == [
        f"{name}_level" for name in categories.CATEGORICAL_COLUMNS
    ]
    assert collect_sorted_rows(pooled_df, "propertyzoningdesc_level") == [
        (0,),
        (0,),
        (1,),
        (1,),
    ]
    levels_df = read_table(spark, settings.output(categories.KEPT_LEVELS))
    assert_same_rows(
        pool_rare_levels(
            settings.snapshots(spark), levels_df, categories.CATEGORICAL_COLUMNS
        ).select(pooled_df.columns),
        pooled_df,
    )
