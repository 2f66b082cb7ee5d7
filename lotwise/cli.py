"""Command-line interface. Runs one job per invocation, configured by a settings file and command-line overrides."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import asdict

from lotwise import scratch
from lotwise.modeling.parameters import DEFAULTS
from lotwise.plans import (
    areas,
    categories,
    comparison,
    deliveries,
    experiments,
    exploration,
    features,
    prediction,
    refresh,
    training,
    validation,
    workflow,
)
from lotwise.session import build_session
from lotwise.settings import Settings
from lotwise.sources.store import VersionedOutput
from lotwise.streaming import parcels, sales

JOBS = {
    "run": workflow.run_workflow,
    "explore": exploration.run_exploration,
    "validate": validation.run_validation,
    "fit-areas": areas.run_area_fit,
    "refine-areas": areas.run_area_refinement,
    "features": features.run_features,
    "training-table": training.run_training_table,
    "export": training.run_export,
    "one-hot": features.run_one_hot,
    "encode-categories": categories.run_category_encoding,
    "pool-levels": categories.run_level_pooling,
    "fit": experiments.run_holdout_fit,
    "early-stopping": experiments.run_early_stopping,
    "search": experiments.run_search,
    "ablation": experiments.run_ablation,
    "backtest": experiments.run_backtest,
    "compare": comparison.run_comparison,
    "evaluate": comparison.run_file_evaluation,
    "refit": prediction.run_refit,
    "predict": prediction.run_prediction,
    "load-parcels": deliveries.run_parcel_load,
    "load-sales": deliveries.run_sales_load,
    "upsert-parcels": deliveries.run_parcel_upsert,
    "append-sales": deliveries.run_sales_append,
    "refresh": refresh.run_refresh,
    "rescore": deliveries.run_rescoring,
    "stream-training-rows": sales.run_training_stream,
    "stream-labels": sales.run_label_stream,
    "stream-errors": sales.run_error_stream,
    "stream-scores": parcels.run_scoring_stream,
    "stream-parcels": parcels.run_current_parcel_stream,
    "stream-zip-means": parcels.run_zip_stream,
}


def _build_parser() -> argparse.ArgumentParser:
    summaries = "\n".join(
        f"  {name:<22}{job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="lotwise",
        epilog=f"jobs:\n{summaries}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
        argument_default=argparse.SUPPRESS,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the jobs below"
    )
    parser.add_argument(
        "--settings", help="JSON settings file; the options below override it"
    )
    parser.add_argument(
        "--master", help="Spark master, when not run through spark-submit"
    )
    parser.add_argument(
        "--input-folder", help="folder with properties_<year> and train_<year>"
    )
    parser.add_argument("--output-folder", help="folder for tables, models and reports")
    parser.add_argument("--years", type=int, nargs="+", help="snapshot years")
    parser.add_argument(
        "--seed", type=int, help="seed of the areas, the holdout split and the trees"
    )
    parser.add_argument(
        "--area-count", type=int, help="number of location centres to fit"
    )
    parser.add_argument(
        "--area-model", help="saved centres to use instead of fitted ones"
    )
    parser.add_argument(
        "--learner", choices=DEFAULTS, help="how the trees treat categories"
    )
    parser.add_argument(
        "--saved-model", help="saved model to score with instead of refitting"
    )
    parser.add_argument(
        "--each-month",
        action="store_true",
        help="score each month instead of copying October",
    )
    parser.add_argument("--prediction-file", help="prediction CSV to evaluate")
    parser.add_argument(
        "--strict", action="store_true", help="stop on invalid flags and unpaired sales"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and record its settings."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    master = options.pop("master", None)
    try:
        settings = Settings.load(options.pop("settings", None), **options)
    except (OSError, ValueError) as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lotwise").setLevel(logging.INFO)
    spark = build_session(master)
    VersionedOutput(spark, settings.output(f"settings/{job}")).note(**asdict(settings))
    with scratch.temporary(spark):
        JOBS[job](spark, settings)
