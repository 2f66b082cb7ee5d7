"""Streaming jobs that process sales."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, isnotnull, lit

from lotwise.functions.arithmetic import within
from lotwise.functions.columns import select_columns
from lotwise.functions.dates import week_start, year_month
from lotwise.modeling.evaluation import mean_absolute_error
from lotwise.plans.monitoring import score_sales
from lotwise.plans.prediction import load_snapshot_model
from lotwise.plans.training import with_parcel_attributes
from lotwise.schema import LABEL, PARCEL_KEY, SALE_DATE, SNAPSHOT_YEAR, ZIP
from lotwise.settings import Settings
from lotwise.sources.inputs import SALES, SNAPSHOTS
from lotwise.sources.store import KeyedTable, StoredTable
from lotwise.streaming.sinks import (
    appending,
    make_aggregating_writer,
    upsert_aggregates,
    run_stream,
)

_TRAINING_ATTRIBUTES = [
    ZIP,
    "yearbuilt",
    "calculatedfinishedsquarefeet",
    "taxvaluedollarcnt",
]
_UNDATED_PERIOD = 0


def _read_sales_stream(spark: SparkSession, settings: Settings) -> DataFrame:
    return SALES.stream(
        spark, settings.input_folder, settings.years, settings.files_per_batch
    )


def _build_parcel_lookup(
    spark: SparkSession,
    settings: Settings,
    table: StoredTable,
    attributes: Sequence[str],
) -> KeyedTable:
    """Build or reuse a lookup of parcel `attributes` under `table`, bucketed so a batch reads only what it needs."""
    lookup = KeyedTable(
        spark, f"{table.path}/parcels", PARCEL_KEY, lambda df: df, [SNAPSHOT_YEAR]
    )
    lineage = [settings.origins(spark, SNAPSHOTS), list(attributes)]
    latest_version = lookup.latest()
    if latest_version is None or latest_version.notes["origin"] != lineage:
        snapshots = settings.snapshots(spark)
        lookup_columns = [
            name for name in snapshots.columns if name in {*PARCEL_KEY, *attributes}
        ]
        lookup.replace(select_columns(snapshots, lookup_columns), origin=lineage)
    return lookup


def run_training_stream(spark: SparkSession, settings: Settings) -> DataFrame:
    """Append incoming sales, enriched with date parts and parcel attributes, to `stream/training_rows`."""
    table = StoredTable(spark, settings.output("stream/training_rows"), [SNAPSHOT_YEAR])
    sales_stream = _read_sales_stream(spark, settings)
    parcel_lookup = _build_parcel_lookup(spark, settings, table, _TRAINING_ATTRIBUTES)
    is_trainable = coalesce(within(LABEL, settings.outlier_threshold), lit(False))

    # Joining per micro-batch rather than on the stream allows salting of skewed parcel keys.
    def enrich_sales(sales: DataFrame) -> DataFrame:
        enriched_df = with_parcel_attributes(
            sales, parcel_lookup.read_around(sales), _TRAINING_ATTRIBUTES
        )
        return enriched_df.withColumn("trainable", is_trainable).drop(SALE_DATE)

    return run_stream(
        sales_stream, table, appending(table, enrich_sales), settings.stream_interval
    )


def run_label_stream(spark: SparkSession, settings: Settings) -> DataFrame:
    """Maintain monthly sale counts, outlier counts and label means in `stream/monthly_labels`."""
    period = coalesce(year_month(SALE_DATE), lit(_UNDATED_PERIOD)).alias("sale_period")
    monthly_stats = (
        _read_sales_stream(spark, settings)
        .groupBy(period)
        .agg(
            count("*").alias("sale_count"),
            count(LABEL).alias("label_count"),
            (count(LABEL) - count_if(within(LABEL, settings.outlier_threshold))).alias(
                "outlier_count"
            ),
            avg(LABEL).alias(f"mean_{LABEL}"),
            avg(F.abs(LABEL)).alias(f"mean_abs_{LABEL}"),
        )
    )
    return upsert_aggregates(
        monthly_stats,
        settings.output("stream/monthly_labels"),
        ["sale_period"],
        settings.stream_interval,
    )


def run_error_stream(spark: SparkSession, settings: Settings) -> DataFrame:
    """Score incoming sales with `saved_model` and maintain its weekly MAE in `stream/weekly_errors`."""
    model = load_snapshot_model(spark, settings)
    table = StoredTable(spark, settings.output("stream/weekly_errors"))
    sales_stream = _read_sales_stream(spark, settings)
    parcel_lookup = _build_parcel_lookup(spark, settings, table, model.trees.tested)

    def update_weekly_errors(
        previous_errors: DataFrame | None, sales: DataFrame
    ) -> DataFrame:
        batch_errors = (
            score_sales(
                sales.filter(isnotnull(SALE_DATE)),
                parcel_lookup.read_around(sales),
                model,
            )
            .groupBy(week_start(SALE_DATE).alias("week_start"))
            .agg(
                count("*").alias("sale_count"), mean_absolute_error(LABEL).alias("mae")
            )
        )
        if previous_errors is None:
            return batch_errors
        total_count = F.sum("sale_count")
        weighted_mae = F.sum(col("mae") * col("sale_count")) / total_count
        return (
            batch_errors.unionByName(previous_errors)
            .groupBy("week_start")
            .agg(total_count.alias("sale_count"), weighted_mae.alias("mae"))
        )

    return run_stream(
        sales_stream,
        table,
        make_aggregating_writer(table, update_weekly_errors),
        settings.stream_interval,
    )
