"""Tests for flag parsing, column merging and categorical encoding."""

import pytest
from pyspark.errors import SparkRuntimeException

from lotwise.functions.columns import categorical_columns
from lotwise.operators import cleaning, encoding, sizing
from lotwise.operators.target_encoding import TargetEncoding
from lotwise.operators.vocabulary import apply_vocabulary, fit_vocabulary
from lotwise.queries.cleaning import encode_one_hot, one_hot_table
from lotwise.schema import CODE_LISTS, PARCEL_KEY, PARCEL_ATTRIBUTES
from tests.support import to_pandas, collect_sorted_rows


def test_strict_flag_parsing_raises_on_invalid_flag(spark):
    flags_df = spark.createDataFrame(
        [(1, "Y"), (2, None), (3, "N")], "id int, flag string"
    )
    assert collect_sorted_rows(
        cleaning.parse_flags(flags_df, ["flag"], count_as="invalid")
    ) == [(1, 1, 0), (2, None, 0), (3, None, 1)]
    assert collect_sorted_rows(
        cleaning.parse_flags(flags_df.where("id < 3"), ["flag"], strict=True)
    ) == [(1, 1), (2, None)]
    with pytest.raises(SparkRuntimeException, match="Invalid flag in flag: N"):
        cleaning.parse_flags(flags_df, ["flag"], strict=True).collect()


@pytest.mark.parametrize("output", ["a", "b", "c"])
def test_combine_columns_keeps_output_when_dropping_inputs(spark, output):
    df = spark.createDataFrame([(1.0, 2.0)], "a double, b double")
    assert cleaning.combine_columns(
        df, "a", "b", output, "sum", drop_inputs=True
    ).first().asDict() == {output: 3}


def test_downcast_affects_only_doubles_and_preserves_categorical_metadata(spark):
    df = spark.createDataFrame(
        [(2**40, 16_777_217.0, "x")], "id bigint, code double, text string"
    )
    downcast_df = cleaning.downcast_doubles(encoding.mark_categorical(df, ["code"]))
    assert downcast_df.dtypes == [
        ("id", "bigint"),
        ("code", "float"),
        ("text", "string"),
    ]
    assert collect_sorted_rows(downcast_df) == [(2**40, 16_777_216.0, "x")]
    assert categorical_columns(downcast_df) == ["code"]


def test_fixed_list_encoding_handles_unknown_and_null_values(spark):
    df = spark.createDataFrame(
        list(enumerate([6111.0, 6059.0, 6037.5, None])), "id int, fips double"
    )
    encoded_df = encoding.encode_fixed_lists(df, {"fips": [6111, 6037, 6059]})
    assert collect_sorted_rows(encoded_df) == list(enumerate([0, 2, 3, -1]))
    assert categorical_columns(encoded_df) == ["fips"]


def test_min_shift_starts_each_group_at_zero(spark):
    rows = [
        (1, "a", 5.0),
        (2, "a", 7.9),
        (3, "a", None),
        (4, "b", None),
        (5, None, -2.0),
        (6, None, 1.0),
    ]
    df = spark.createDataFrame(rows, "id int, group string, value double")
    encoded_df = encoding.encode_min_shift(df, ["value"], by=["group"])
    assert collect_sorted_rows(encoded_df, "value_code") == [
        (0,),
        (2,),
        (-1,),
        (-1,),
        (0,),
        (3,),
    ]
    assert categorical_columns(encoded_df) == ["value_code"]


def test_one_hot_replaces_categorical_columns(spark):
    df = spark.createDataFrame(
        [(1, 2.5, None), (2, 1.0, None), (3, None, None)], "id int, a double, b string"
    )
    df = encoding.mark_categorical(df, ["a", "b"])
    wide_df = encoding.OneHotLayout.fit(df).widen(df)
    assert wide_df.columns == ["id", "a_1", "a_2_5", "a_null", "b_null"]
    assert collect_sorted_rows(wide_df) == [
        (1, 0, 1, 0, 1),
        (2, 1, 0, 0, 1),
        (3, 0, 0, 1, 1),
    ]
    assert encoding.OneHotLayout.fit(df, null_indicator=False).names == ["a_1", "a_2_5"]


def test_one_hot_rejects_high_cardinality(spark, monkeypatch):
    monkeypatch.setattr(encoding, "MAX_INDICATORS", 10)
    with pytest.raises(ValueError, match="use a vocabulary"):
        encoding.OneHotLayout.fit(spark.range(11), ["id"])


def test_wide_one_hot_indicators_match_slot_indices(spark, odd_folder):
    wide_pdf, slots_pdf = (
        to_pandas(query(spark, odd_folder).orderBy(PARCEL_KEY))
        for query in (one_hot_table, encode_one_hot)
    )
    passthrough_columns = [
        *PARCEL_KEY,
        *(name for name in PARCEL_ATTRIBUTES if name not in CODE_LISTS),
    ]
    indicators = wide_pdf.drop(columns=passthrough_columns).to_numpy()
    assert set(slots_pdf["indicator_count"]) == {indicators.shape[1]}
    assert (
        indicators.nonzero()[1].tolist()
        == slots_pdf.filter(like="_slot").to_numpy().ravel().tolist()
    )


@pytest.mark.parametrize("broadcast_bytes", [sizing.BROADCAST_BYTES, 0])
def test_vocabulary_requires_min_count_within_single_period(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", broadcast_bytes)
    rows = [(1, code) for code in [*"cccbb", None, None, None]] + [
        (2, code) for code in "bbaaac"
    ]
    df = spark.createDataFrame(rows, "period int, zone string")
    vocabulary_df = fit_vocabulary(df, {"zone": 3}, "period", [1, 2])
    assert collect_sorted_rows(vocabulary_df) == [
        ("zone", "a", 0, 0, 3),
        ("zone", "c", 1, 3, 1),
    ]
    encoded_df = apply_vocabulary(df, vocabulary_df, ["zone"])
    assert collect_sorted_rows(encoded_df.groupBy("zoneid").count()) == [
        (-1, 7),
        (0, 3),
        (1, 4),
    ]
    assert categorical_columns(encoded_df) == ["zoneid"]


@pytest.mark.parametrize("broadcast_bytes", [sizing.BROADCAST_BYTES, 0])
def test_target_encoding_smooths_levels_towards_prior(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", broadcast_bytes)
    training_df = spark.createDataFrame(
        [("a", 1.0), ("a", 3.0), (None, 8.0), ("b", None)], "level string, label double"
    )
    encoder = TargetEncoding.fit(training_df, ["level"], "label", smoothing=2)
    encoded_df = encoder.apply(
        spark.createDataFrame([(None,), ("a",), ("b",)], "level string")
    )
    assert collect_sorted_rows(encoded_df) == [(None, 16 / 3), ("a", 3), ("b", 4)]
