"""Validate snapshots and report values that the feature job cannot parse or recognize."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lotwise.functions.parsing import is_decimal
from lotwise.operators.audits import find_invalid_values
from lotwise.operators.cleaning import is_invalid_flag
from lotwise.operators.unions import union_by_name
from lotwise.schema import CENSUS_IDS, CODE_LISTS, FLAGS, PARCEL_KEY
from lotwise.settings import Settings
from lotwise.sources.store import StoredTable


def find_invalid_flags(snapshots: DataFrame) -> DataFrame:
    """Return flag values that are neither a recognized truthy string nor a number."""
    return find_invalid_values(
        snapshots, PARCEL_KEY, FLAGS, "invalid_flag", is_invalid_flag("value")
    )


def find_validation_errors(snapshots: DataFrame) -> DataFrame:
    """Return invalid flags, non-numeric census IDs and codes not in `CODE_LISTS`. Nulls are valid."""
    when_clauses = " ".join(
        f"WHEN '{name}' THEN value IN ({', '.join(map(str, codes))})"
        for name, codes in CODE_LISTS.items()
    )
    is_known_code = expr(f"CASE column_name {when_clauses} END")
    return union_by_name(
        [
            find_invalid_flags(snapshots),
            find_invalid_values(
                snapshots, PARCEL_KEY, CENSUS_IDS, "not_a_number", ~is_decimal("value")
            ),
            find_invalid_values(
                snapshots, PARCEL_KEY, list(CODE_LISTS), "unknown_code", ~is_known_code
            ),
        ]
    )


def run_validation(spark: SparkSession, settings: Settings) -> DataFrame:
    """Validate the snapshots and write the errors to `report/problems`."""
    snapshots = settings.snapshots(spark)
    return StoredTable(spark, settings.output("report/problems")).replace(
        find_validation_errors(snapshots)
    )
