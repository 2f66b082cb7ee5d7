"""Read the current parcels and sales, with all ingested deliveries applied."""

from pyspark.sql import DataFrame, SparkSession

from lotwise.functions.columns import select_columns
from lotwise.schema import SALES_SCHEMA, SNAPSHOT_YEAR, SNAPSHOT_SCHEMA
from lotwise.settings import Settings
from lotwise.sources.inputs import SALES, SNAPSHOTS, YearlyInput
from lotwise.sources.store import StoredTable

STORED_SNAPSHOTS = "snapshots"
STORED_SALES = "sales"
SOURCE_FILE = "source_file"
SOURCE_LINE = "source_line"


def read_current_snapshots(spark: SparkSession, settings: Settings) -> DataFrame:
    """Read the corrected snapshots, or the raw inputs if nothing was ingested. Extra columns come last, sorted by name."""
    stored = _read_stored_table(spark, settings, STORED_SNAPSHOTS, SNAPSHOTS)
    if stored is None:
        return settings.snapshots(spark)
    schema_columns = [SNAPSHOT_YEAR, *SNAPSHOT_SCHEMA.names]
    return select_columns(
        stored,
        [
            *schema_columns,
            *sorted(set(stored.columns) - {*schema_columns, SOURCE_FILE, SOURCE_LINE}),
        ],
    )


def read_current_sales(spark: SparkSession, settings: Settings) -> DataFrame:
    """Read the input sales plus any ingested from later deliveries."""
    stored = _read_stored_table(spark, settings, STORED_SALES, SALES)
    return (
        settings.sales(spark)
        if stored is None
        else stored.select(SNAPSHOT_YEAR, *SALES_SCHEMA.names)
    )


def count_ingested_files(
    spark: SparkSession, settings: Settings, table_name: str
) -> int:
    """Count the files ingested into a table. The file manifest is append-only, so the count identifies the table's state."""
    table = StoredTable(spark, settings.output(table_name))
    version = table.latest()
    manifest_path = version and version.notes.get("loaded_files")
    return (
        spark.read.parquet(f"{table.path}/{manifest_path}").count()
        if manifest_path
        else 0
    )


def _read_stored_table(
    spark: SparkSession, settings: Settings, table_name: str, source: YearlyInput
) -> DataFrame | None:
    table = StoredTable(spark, settings.output(table_name))
    if (version := table.latest()) is None:
        return None
    if version.notes.get("origins") not in (None, settings.origins(spark, source)):
        raise ValueError(
            f"{table.path} was started from other inputs or years; use a new output folder."
        )
    return table.read()
