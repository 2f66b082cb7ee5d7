"""Tests for the number of concurrent model fits sharing cluster memory."""

import pytest
from lotwise.plans import experiments
from lotwise.settings import Settings


@pytest.mark.parametrize(("sales", "at_once"), [(100, 4), (5_000_000, 1)])
def test_large_ablation_runs_fits_sequentially(
    spark, tmp_path, monkeypatch, sales, at_once
):
    calls = []

    def fake_run_together(_, fits, parallelism):
        calls.append((len(fits), parallelism))
        return []

    training_df = spark.range(sales).selectExpr("id AS sale_key", "0.1D AS logerror")
    monkeypatch.setattr(experiments, "current_training", lambda *_: training_df)
    monkeypatch.setattr(experiments, "run_together", fake_run_together)
    experiments.run_ablation(
        spark,
        Settings(
            input_folder=str(tmp_path / "in"), output_folder=str(tmp_path / "out")
        ),
    )
    assert calls == [(4, at_once)]
