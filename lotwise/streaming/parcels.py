"""Streaming jobs that process parcel snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

from lotwise.modeling.trees import PREDICTION_COLUMN
from lotwise.operators.areas import AREA_COLUMN
from lotwise.operators.groups import group_means
from lotwise.plans.areas import load_centres
from lotwise.plans.features import ZIP_MEASURES, ratio_columns
from lotwise.plans.prediction import load_snapshot_model, score_october
from lotwise.schema import PARCEL_ID, PARCEL_KEY, PARCEL_ATTRIBUTES, SNAPSHOT_YEAR, ZIP
from lotwise.session import tuned_for_wide_tables
from lotwise.settings import Settings
from lotwise.sources.inputs import SNAPSHOTS
from lotwise.sources.store import KeyedTable, StoredTable
from lotwise.streaming.sinks import appending, upsert_aggregates, run_stream


def _read_parcel_stream(spark: SparkSession, settings: Settings) -> DataFrame:
    return SNAPSHOTS.stream(
        spark, settings.input_folder, settings.years, settings.files_per_batch
    )


def run_scoring_stream(spark: SparkSession, settings: Settings) -> DataFrame:
    """Append each incoming parcel's area and October prediction to `stream/scored_parcels`."""
    parcels_with_area = load_centres(spark, settings).assign(
        _read_parcel_stream(spark, settings)
    )
    scored_df = score_october(
        parcels_with_area.select(*PARCEL_KEY, AREA_COLUMN, *PARCEL_ATTRIBUTES),
        load_snapshot_model(spark, settings),
    )
    table = StoredTable(
        spark, settings.output("stream/scored_parcels"), [SNAPSHOT_YEAR]
    )
    return run_stream(
        scored_df.select(*PARCEL_KEY, AREA_COLUMN, PREDICTION_COLUMN),
        table,
        appending(table),
        settings.stream_interval,
    )


def newest_records(parcels: DataFrame) -> DataFrame:
    """Return each parcel's full record from its latest snapshot year, with the minimum `first_year` of its rows."""
    latest_record = max_by(
        struct(SNAPSHOT_YEAR, *PARCEL_ATTRIBUTES), SNAPSHOT_YEAR
    ).alias("newest")
    merged_df = parcels.groupBy(PARCEL_ID).agg(
        F.min("first_year").alias("first_year"), latest_record
    )
    return merged_df.select(PARCEL_ID, "first_year", "newest.*").select(
        PARCEL_ID, SNAPSHOT_YEAR, "first_year", *PARCEL_ATTRIBUTES
    )


@tuned_for_wide_tables
def run_current_parcel_stream(spark: SparkSession, settings: Settings) -> DataFrame:
    """Upsert each parcel's latest record into `stream/current_parcels`. Years may arrive out of order."""
    parcels = _read_parcel_stream(spark, settings).withColumn(
        "first_year", col(SNAPSHOT_YEAR)
    )
    table = KeyedTable(
        spark, settings.output("stream/current_parcels"), [PARCEL_ID], newest_records
    )
    return run_stream(
        parcels,
        table,
        lambda batch_df, _: table.upsert(batch_df),
        settings.stream_interval,
    )


def run_zip_stream(spark: SparkSession, settings: Settings) -> DataFrame:
    """Maintain parcel counts and means per snapshot year and ZIP area in `stream/zip_means`."""
    parcels = _read_parcel_stream(spark, settings).withColumns(ratio_columns())
    zip_means = group_means(parcels, [SNAPSHOT_YEAR, ZIP], ZIP_MEASURES, "parcel_count")
    return upsert_aggregates(
        zip_means,
        settings.output("stream/zip_means"),
        [SNAPSHOT_YEAR, ZIP],
        settings.stream_interval,
    )
