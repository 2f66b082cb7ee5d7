"""Test medians, dominant values, correlations and profiles, comparing approximations with exact results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import median

from lotwise.operators import quantiles
from lotwise.operators.correlation import correlation_matrix
from lotwise.operators.dominant import dominant_values
from lotwise.operators.profiling import profile_with_values
from lotwise.queries import common_sql, exploration, statistics
from lotwise.schema import NUMERIC_ATTRIBUTES, SNAPSHOT_SCHEMA
from tests.support import (
    assert_same_rows,
    get_data_dir,
    to_pandas,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture(params=["odd rows", "many rows"])
def folder(request, odd_folder):
    return odd_folder if request.param == "odd rows" else get_data_dir("sf0.1")


def test_exact_medians_match_builtin_when_groups_exceed_buffer(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "MEDIAN_BUFFER_VALUES", 20)
    distributions = {
        "distinct": "double(hash(id))",
        "odd count": "if(id = 0, NULL, exp(hash(id) % 200))",
        "two values": "id % 2",
        "gap in the middle": "if(id % 2 = 0, -1e9 - id, 1e9 + id)",
        "hot middle": "if(id % 3 = 0, 0, hash(id))",
        "hot minimum": "if(id % 2 = 0, -1, id)",
        "no values": "NULL",
    }
    stack_args = ", ".join(
        f"'{name}', double({expr})" for name, expr in distributions.items()
    )
    df = spark.range(20_000, numPartitions=4).selectExpr(
        f"stack({len(distributions)}, {stack_args}) AS (shape, value)"
    )
    expected_df = df.groupBy("shape").agg(
        F.count("value").alias("value_count"), median("value").alias("median")
    )
    assert_same_rows(quantiles.exact_medians(df, ["shape"], "value"), expected_df)


def test_approx_medians_are_within_rank_tolerance(spark, folder):
    sales_pdf = run_sql(
        folder, f"SELECT logerror, {common_sql.DATE_PARTS} FROM {common_sql.SALES}"
    ).to_pandas()
    sales_pdf["year"] += 2016
    estimates = statistics.approx_period_medians(spark, folder).collect()
    assert len(estimates) == sales_pdf[["year", "month", "quarter"]].nunique().sum()
    for period_type, period, count, estimate in estimates:
        labels = sales_pdf.loc[sales_pdf[period_type] == period, "logerror"].dropna()
        assert count == len(labels)
        assert (estimate is None) == labels.empty
        assert (
            max(labels.lt(estimate).sum(), labels.gt(estimate).sum())
            <= 0.501 * count + 1
        )


def test_bin_edges_are_within_rank_tolerance(spark, folder):
    parcels_pdf = run_sql(folder, f"FROM {common_sql.SNAPSHOTS}").to_pandas()
    edges_pdf = to_pandas(statistics.feature_bin_edges(spark, folder)).sort_values(
        "edge_no"
    )
    assert set(edges_pdf["column_name"]) == set(
        parcels_pdf[NUMERIC_ATTRIBUTES].dropna(axis=1, how="all")
    )
    for col_name, col_edges in edges_pdf.groupby("column_name"):
        values = np.sort(parcels_pdf[col_name].dropna())
        probs = col_edges["edge_no"] / 255
        assert col_edges["edge_no"].tolist() == list(range(1, 255))
        assert set(col_edges["value_count"]) == {len(values)}
        assert (
            col_edges["edge_value"].is_monotonic_increasing
            and col_edges["edge_value"].isin(values).all()
        )
        assert (
            values.searchsorted(col_edges["edge_value"], "left")
            <= (probs + 0.001) * len(values) + 1
        ).all()
        assert (
            values.searchsorted(col_edges["edge_value"], "right")
            >= (probs - 0.001) * len(values) - 1
        ).all()


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    parcels_pdf = run_sql(folder, f"FROM {common_sql.SNAPSHOTS}").to_pandas()
    scopes = {
        "all": parcels_pdf,
        **{
            str(year): year_pdf
            for year, year_pdf in parcels_pdf.groupby("snapshot_year")
        },
    }
    profile_rows = exploration.approx_profile_snapshots(spark, folder).collect()
    assert len(profile_rows) == len(scopes) * len(SNAPSHOT_SCHEMA)
    for scope, col_name, row_count, non_null_count, estimate in profile_rows:
        values = scopes[scope][col_name]
        assert (row_count, non_null_count) == (len(values), values.count())
        assert 1 <= estimate <= row_count
        assert estimate == pytest.approx(values.nunique(dropna=False), rel=0.05, abs=2)


def test_empty_snapshot_has_no_distinct_values(spark, empty_folder):
    profile_df = exploration.approx_profile_snapshots(spark, empty_folder)
    counts = collect_sorted_rows(
        profile_df, "row_count", "non_null_count", "distinct_estimate"
    )
    assert counts == [(0, 0, 0)] * 3 * len(SNAPSHOT_SCHEMA)


def test_dominant_values_of_small_groups(spark):
    groups = {
        "a": [None],
        "b": [7],
        "c": [1, None, 100, 3],
        "d": [1, 2, 3, 50, 100],
        "e": [9, 9, 1, 1],
        "f": [4] * 5,
    }
    rows = [
        (name, position, value)
        for name, values in groups.items()
        for position, value in enumerate(values)
    ]
    df = spark.createDataFrame(rows, "group string, place int, value int")
    assert collect_sorted_rows(dominant_values(df, ["group"], "value", "place")) == [
        ("a", 0, None, None),
        ("b", 1, 7, None),
        ("c", 3, 2, None),
        ("d", 5, 2, 3),
        ("e", 4, 1, 2),
        ("f", 5, 4, 5),
    ]


def test_correlation_matrix_handles_large_offsets_and_zero_variance(spark):
    rng = np.random.default_rng(0)
    noise = pd.Series(rng.integers(0, 1000, 50_000), dtype=float)
    columns = {
        "noise": noise,
        "related": (noise + rng.integers(0, 1000, len(noise))).where(noise % 3 > 0),
        "sometimes constant": noise.where(noise % 3 == 0, 0.1),
        "single": noise[:1],
    }
    baseline_pdf = pd.DataFrame(columns)
    df = spark.createDataFrame(baseline_pdf.assign(noise=noise + 6e13)).coalesce(2)
    result_pdf = to_pandas(correlation_matrix(df, df.columns)).set_index(
        ["column_a", "column_b"]
    )

    def pivot_to_matrix(col_name):
        return (
            result_pdf[col_name]
            .unstack()
            .loc[baseline_pdf.columns, baseline_pdf.columns]
        )

    np.testing.assert_allclose(
        pivot_to_matrix("correlation"), baseline_pdf.corr(), rtol=1e-9
    )
    np.testing.assert_array_equal(
        pivot_to_matrix("pair_count"),
        baseline_pdf.notna().T.astype(int) @ baseline_pdf.notna(),
    )


def test_profile_counts_null_as_distinct_value(spark):
    rows = [(1.0, "b", 1), (1.0, "B", 2), (2.5, "", 3), (None, "b", 4)]
    profile_df = profile_with_values(
        spark.createDataFrame(rows, "number double, text string, id int"), max_listed=3
    )
    assert collect_sorted_rows(profile_df) == [
        ("id", "int", 4, 4, 4, 1.0, None),
        ("number", "double", 4, 3, 3, 0.75, "1.0000|2.5000"),
        ("text", "string", 4, 3, 4, 1.0, "|B|b"),
    ]
