"""Jobs that evaluate prediction files against sales from the last quarter of the latest year."""

import logging
from dataclasses import replace
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    format_string,
    isnotnull,
    lit,
    raise_error,
    when,
)

from lotwise.concurrency import run_together
from lotwise.modeling.boosting import fit_regressor
from lotwise.modeling.evaluation import mean_absolute_error
from lotwise.modeling.parameters import BOOSTED, TARGET_ENCODED
from lotwise.operators.joins import join_large
from lotwise.operators.sizing import create_small_df
from lotwise.plans.features import current_features
from lotwise.plans.prediction import OCTOBER, PREDICTED_MONTHS, prediction_table
from lotwise.plans.training import (
    current_training,
    filter_trainable_rows,
    select_model_inputs,
)
from lotwise.schema import BASE_YEAR, LABEL, PARCEL_ID
from lotwise.session import tuned_for_wide_tables
from lotwise.settings import Settings
from lotwise.sources.predictions import read_predictions, write_predictions
from lotwise.sources.store import StoredTable

log = logging.getLogger(__name__)

PERIOD = "sale_period"
_ERROR_SCHEMA = f"{PERIOD} int, train_rows bigint, sale_count bigint, mae double, baseline_mae double"


class LastQuarterSplit:
    """A time-based train/test split: models are fitted on `train` and tested on the last quarter's sales in `withheld`."""

    def __init__(self, training: DataFrame, settings: Settings):
        self.periods = [100 * settings.years[-1] + month for month in PREDICTED_MONTHS]
        period = 100 * (col("year") + BASE_YEAR) + col("month")
        is_holdout = period.isin(self.periods).eqNullSafe(True)
        self.withheld = training.filter(is_holdout & isnotnull(LABEL)).select(
            PARCEL_ID, LABEL, period.alias(PERIOD)
        )
        self.train = filter_trainable_rows(training.filter(~is_holdout), settings)
        self.train_rows, self.train_mean = self.train.agg(
            count("*"), avg(LABEL)
        ).first()

    def errors(self, predictions: DataFrame) -> list[dict]:
        """Compute holdout errors for the parcels in `predictions`: one row per month, plus a total with a null period."""
        predicted = coalesce(
            *(when(col(PERIOD) == period, col(f"m{period}")) for period in self.periods)
        )
        metrics = (
            join_large(self.withheld, predictions, [PARCEL_ID], "inner")
            .select(PERIOD, LABEL, _require_prediction(predicted).alias("predicted"))
            .rollup(PERIOD)
            .agg(
                count("*").alias("sale_count"),
                mean_absolute_error(LABEL, "predicted").alias("mae"),
                mean_absolute_error(LABEL, lit(self.train_mean)).alias("baseline_mae"),
            )
        )
        metrics_by_period = {
            row[PERIOD]: row.asDict() for row in metrics.take(len(self.periods) + 1)
        }
        defaults = {"train_rows": self.train_rows, "sale_count": 0}
        return [
            {PERIOD: period, **defaults, **metrics_by_period.get(period, {})}
            for period in [*self.periods, None]
        ]


def _require_prediction(predicted: Column) -> Column:
    return coalesce(
        predicted,
        raise_error(format_string("A prediction for parcel %d is missing.", PARCEL_ID)),
    )


def _copy_october_predictions(predictions: DataFrame) -> DataFrame:
    period_columns = predictions.drop(PARCEL_ID).columns
    return predictions.withColumns(
        {name: col(f"{name[: len('myyyy')]}{OCTOBER}") for name in period_columns}
    )


@tuned_for_wide_tables
def run_comparison(spark: SparkSession, settings: Settings) -> DataFrame:
    """Fit both learners with the last quarter held out, and write their errors to `report/learners`.

    Each learner writes one prediction file per month mode under `compared/`. The files are read back for evaluation.
    """
    parcels = current_features(spark, settings)
    split = LastQuarterSplit(current_training(spark, settings), settings)
    inputs = select_model_inputs(split.train, settings)

    def evaluate_learner(learner: str) -> list[dict]:
        model = fit_regressor(
            split.train,
            LABEL,
            inputs,
            replace(settings, learner=learner).first_parameters(),
        )
        paths = {
            mode: settings.output(f"compared/{learner}_{mode}")
            for mode in ("october", "each_month")
        }
        write_predictions(
            prediction_table(parcels, model, settings.years, each_month=True),
            paths["each_month"],
        )
        write_predictions(
            _copy_october_predictions(read_predictions(spark, paths["each_month"])),
            paths["october"],
        )
        return [
            {"model_kind": learner, "month_mode": mode, **errors}
            for mode, path in paths.items()
            for errors in split.errors(read_predictions(spark, path))
        ]

    rows = list(
        chain(
            *run_together(
                spark,
                [
                    partial(evaluate_learner, learner)
                    for learner in (BOOSTED, TARGET_ENCODED)
                ],
            )
        )
    )
    log.info(
        "Errors over the whole quarter: %s",
        [row for row in rows if row[PERIOD] is None],
    )
    report = create_small_df(
        spark, rows, f"model_kind string, month_mode string, {_ERROR_SCHEMA}"
    )
    return StoredTable(spark, settings.output("report/learners")).replace(report)


def run_file_evaluation(spark: SparkSession, settings: Settings) -> DataFrame:
    """Evaluate `prediction_file`, from any source, on the last quarter's sales and write `report/prediction_file`."""
    if not settings.prediction_file:
        raise ValueError("This job needs the setting prediction_file.")
    split = LastQuarterSplit(current_training(spark, settings), settings)
    report = create_small_df(
        spark,
        split.errors(read_predictions(spark, settings.prediction_file)),
        _ERROR_SCHEMA,
    )
    return StoredTable(spark, settings.output("report/prediction_file")).replace(report)
