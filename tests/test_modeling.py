"""Tests for gradient-boosted trees on small synthetic datasets with a known signal."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit, xxhash64
from lotwise.modeling.evaluation import mean_absolute_error
from lotwise.modeling.inputs import ModelInputs
from lotwise.modeling.parameters import BOOSTED, DEFAULTS, parameter_grid
from lotwise.operators.encoding import mark_categorical

INPUTS = ModelInputs(["size", "kind", "constant", "blank"], ["kind"])


def make_fast_params(learner=BOOSTED, **overrides):
    fast_params = {
        "rounds": 6,
        "learning_rate": 0.8,
        "max_leaves": 8,
        "min_leaf_rows": 5,
        "feature_share": 1.0,
    }
    return replace(DEFAULTS[learner], **{**fast_params, **overrides})


def make_synthetic_data(spark, start, end, noise=0.0):
    """Generate rows whose label depends on a numeric feature, whether it is null, and a categorical feature."""
    df = spark.range(start, end, numPartitions=2).selectExpr(
        "id",
        "nullif(pmod(hash(id), 10), 9) AS size",
        "int(id % 7) - 1 AS kind",
        "1.5D AS constant",
        "double(NULL) AS blank",
    )
    signal = expr(
        "CASE WHEN size IS NULL THEN -2 WHEN size > 4 THEN 1 ELSE 0 END + if(kind IN (-1, 2, 4), 3, 0)"
    )
    return mark_categorical(df, ["kind"]).withColumn(
        "label", signal + xxhash64("id") / 2.0**63 * noise
    )


def compute_mae(model, df):
    return model.predict(df).agg(mean_absolute_error("label")).first()[0]


def test_model_inputs_select_non_excluded_numeric_columns(spark):
    df = make_synthetic_data(spark, 0, 1)
    assert ModelInputs.of(df, ["id", "label", "absent"]) == INPUTS
    with pytest.raises(ValueError, match="encode or exclude remark"):
        ModelInputs.of(df.withColumn("remark", lit("x")), [])


def test_parameter_grid_lists_all_combinations_in_order():
    grid = parameter_grid(
        BOOSTED, {"max_leaves": [191, 31], "rounds": 5, "seed": [1, 2]}
    )
    combinations = [(params.max_leaves, params.rounds, params.seed) for params in grid]
    assert combinations == [(191, 5, 1), (191, 5, 2), (31, 5, 1), (31, 5, 2)]
    assert all(2**params.depth <= params.max_leaves for params in grid)


@pytest.mark.parametrize(
    "space", [{"hessian": 1}, {"rounds": []}, {"rounds": 0}, {"row_share": 1.5}]
)
def test_parameter_grid_rejects_invalid_parameters(space):
    with pytest.raises(ValueError):
        parameter_grid(BOOSTED, space)
