"""Evaluate models on held-out sales: single fits, grid searches, ablations and backtests."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit

from lotwise import scratch
from lotwise.concurrency import run_together
from lotwise.modeling.boosting import fit_regressor, fit_with_early_stopping
from lotwise.modeling.evaluation import (
    HOLDOUT_SCHEMA,
    holdout_errors,
    mean_absolute_error,
)
from lotwise.modeling.inputs import SPLIT_COLUMN, TRAIN, VALIDATION, ModelInputs
from lotwise.modeling.parameters import PARAMETER_SCHEMA, Parameters
from lotwise.modeling.trees import PREDICTION_COLUMN
from lotwise.modeling.vectors import TrainingSet, fits_at_once
from lotwise.operators.sizing import create_small_df
from lotwise.plans.training import (
    current_training,
    filter_trainable_rows,
    select_model_inputs,
    split_sales,
    build_training_rows,
)
from lotwise.schema import LABEL, PARCEL_ID, PARCEL_KEY, SALE_DATE, SNAPSHOT_YEAR
from lotwise.session import tuned_for_wide_tables
from lotwise.settings import Settings
from lotwise.sources.store import VersionedOutput, StoredTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Holdout:
    """A train/validation split of the labelled sales, shared by all models being compared."""

    rows: DataFrame
    train: DataFrame
    validation: DataFrame
    train_mean: float | None
    train_rows: int

    @classmethod
    def of(cls, training: DataFrame, settings: Settings) -> "Holdout":
        """Split the training rows according to the settings."""
        rows = split_sales(training, settings)
        train, validation = (
            rows.filter(col(SPLIT_COLUMN) == split) for split in (TRAIN, VALIDATION)
        )
        return cls(rows, train, validation, *train.agg(avg(LABEL), count("*")).first())

    def prepare(self, inputs: ModelInputs, parameters: Parameters) -> TrainingSet:
        """Assemble feature vectors for the training and validation sets."""
        return TrainingSet.prepare(
            self.train, LABEL, inputs, parameters, self.validation
        )

    def run_fits(
        self, fits: Sequence[Callable[[], dict]], max_concurrency: int
    ) -> list[dict]:
        """Run fits on this split concurrently, or sequentially if they are large, and return their results in order."""
        spark = self.rows.sparkSession
        concurrency = fits_at_once(
            self.train_rows, spark.sparkContext.defaultParallelism, max_concurrency
        )
        return run_together(spark, fits, concurrency)

    def errors(self, scored: DataFrame) -> dict[str, float | None]:
        """Compute and log the training and validation errors from a model's predictions for `rows`."""
        errors = holdout_errors(scored, LABEL, self.train_mean)
        log.info("The holdout split gives %s", errors)
        return errors


def _build_dated_training_rows(spark: SparkSession, settings: Settings) -> DataFrame:
    """Build training rows that retain the sale date, for reports that list individual sales."""
    return scratch.materialize(build_training_rows(spark, settings), "dated-sales")


@tuned_for_wide_tables
def run_holdout_fit(spark: SparkSession, settings: Settings) -> DataFrame:
    """Fit one model on the training split, save it to `holdout_model`, and score every labelled sale."""
    training = _build_dated_training_rows(spark, settings)
    holdout = Holdout.of(training, settings)
    model = fit_regressor(
        holdout.train,
        LABEL,
        select_model_inputs(training, settings),
        settings.first_parameters(),
    )
    scored = model.predict(holdout.rows).select(
        *PARCEL_KEY, SALE_DATE, LABEL, SPLIT_COLUMN, PREDICTION_COLUMN
    )
    scored = StoredTable(spark, settings.output("report/holdout")).replace(scored)
    model.save(spark, settings.output("holdout_model"), **holdout.errors(scored))
    return scored


@tuned_for_wide_tables
def run_early_stopping(spark: SparkSession, settings: Settings) -> DataFrame:
    """Fit with early stopping, save the best round's model to `best_round_model`, and report the learning curve."""
    training = current_training(spark, settings)
    holdout = Holdout.of(training, settings)
    inputs = select_model_inputs(training, settings)
    parameters = settings.first_parameters()
    model, curve = fit_with_early_stopping(
        holdout.prepare(inputs, parameters), parameters
    )
    model.save(
        spark,
        settings.output("best_round_model"),
        **holdout.errors(model.predict(holdout.rows)),
    )
    return StoredTable(spark, settings.output("report/learning_curve")).replace(
        curve.to_table(spark)
    )


@tuned_for_wide_tables
def run_search(spark: SparkSession, settings: Settings) -> DataFrame:
    """Run a grid search on one split, save each model under `search_models`, and report its errors."""
    training = current_training(spark, settings)
    holdout = Holdout.of(training, settings)
    inputs = select_model_inputs(training, settings)
    grid = settings.parameter_grid()
    parameters_by_preparation = {
        parameters.preparation: parameters for parameters in grid
    }
    training_sets = {
        key: holdout.prepare(inputs, parameters)
        for key, parameters in parameters_by_preparation.items()
    }

    def run_trial(parameters: Parameters, model_path: str) -> dict:
        model, curve = fit_with_early_stopping(
            training_sets[parameters.preparation], parameters
        )
        errors = holdout.errors(model.predict(holdout.rows))
        model.save(spark, model_path, **errors)
        return {
            **asdict(parameters),
            "rounds_kept": curve.best_round,
            **errors,
            "model_path": model_path,
        }

    with VersionedOutput(spark, settings.output("search_models")).publish() as models:
        trials = [
            partial(run_trial, parameters, f"{models.folder}/combination_{number:03d}")
            for number, parameters in enumerate(grid, start=1)
        ]
        results = holdout.run_fits(trials, settings.parallel_fits)
    schema = f"{PARAMETER_SCHEMA}, rounds_kept int, {HOLDOUT_SCHEMA}, model_path string"
    return StoredTable(spark, settings.output("report/search")).replace(
        create_small_df(spark, results, schema)
    )


@tuned_for_wide_tables
def run_ablation(spark: SparkSession, settings: Settings) -> DataFrame:
    """Refit with each dropped column group restored in turn, and report the errors alongside the baseline."""
    training = current_training(spark, settings)
    holdout = Holdout.of(training, settings)

    def run_trial(restored_group: str) -> dict:
        dropped_groups = [
            group for group in settings.drop_groups if group != restored_group
        ]
        inputs = select_model_inputs(
            training, replace(settings, drop_groups=dropped_groups)
        )
        model = fit_regressor(holdout.train, LABEL, inputs, settings.first_parameters())
        errors = holdout.errors(model.predict(holdout.rows))
        return {
            "restored_group": restored_group,
            "input_count": len(inputs.names),
            **errors,
        }

    trials = [
        partial(run_trial, restored_group)
        for restored_group in ["none", *settings.drop_groups]
    ]
    results = holdout.run_fits(trials, settings.parallel_fits)
    schema = f"restored_group string, input_count int, {HOLDOUT_SCHEMA}"
    return StoredTable(spark, settings.output("report/ablation")).replace(
        create_small_df(spark, results, schema)
    )


@tuned_for_wide_tables
def run_backtest(spark: SparkSession, settings: Settings) -> DataFrame:
    """Train on the earlier years, score every sale in the final year, and report the errors."""
    if len(settings.years) < 2:
        raise ValueError("A backtest needs at least two years.")
    training = _build_dated_training_rows(spark, settings)
    is_last_year = col(SNAPSHOT_YEAR) == settings.years[-1]
    train = filter_trainable_rows(training.filter(~is_last_year), settings)
    model = fit_regressor(
        train,
        LABEL,
        select_model_inputs(training, settings),
        settings.first_parameters(),
    )

    scored = model.predict(training.filter(is_last_year)).select(
        PARCEL_ID, SALE_DATE, LABEL, PREDICTION_COLUMN
    )
    scored = StoredTable(spark, settings.output("report/backtest")).replace(scored)
    baseline = lit(train.agg(avg(LABEL)).first()[0])
    errors = scored.agg(
        mean_absolute_error(LABEL).alias("model_mae"),
        mean_absolute_error(LABEL, baseline).alias("constant_mae"),
    )
    errors = StoredTable(spark, settings.output("report/backtest_errors")).replace(
        errors
    )
    log.info("The backtest on %d gives %s", settings.years[-1], errors.first().asDict())
    return scored
