"""Exploratory data analysis: audit the join between sales and parcels, and profile the sold parcels."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct, when

from lotwise import scratch
from lotwise.concurrency import run_together
from lotwise.functions.columns import select_columns
from lotwise.functions.parsing import parse_decimal
from lotwise.operators.audits import find_mismatched_rows
from lotwise.operators.cleaning import binarize_flags
from lotwise.operators.correlation import correlation_matrix
from lotwise.operators.joins import join_large, join_sparse
from lotwise.operators.profiling import (
    level_counts,
    profile_with_values,
    smallest_positive_values,
)
from lotwise.operators.unions import union_by_name
from lotwise.schema import (
    CENSUS_IDS,
    CODE_LISTS,
    LABEL,
    PARCEL_KEY,
    SALE_DATE,
    SNAPSHOT_YEAR,
    TEXT_CODES,
)
from lotwise.session import tuned_for_wide_tables
from lotwise.settings import Settings
from lotwise.sources.store import StoredTable

log = logging.getLogger(__name__)

# The value treated as true for each flag in the numeric table; None means any non-empty string.
_FLAG_TRUE_VALUES = {
    "hashottuborspa": None,
    "fireplaceflag": None,
    "taxdelinquencyflag": "Y",
}


def join_sales_to_parcels(sales: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Join each sale to its parcel in the same year's snapshot, dropping unmatched sales."""
    return join_large(sales, snapshots, PARCEL_KEY, "inner")


def outer_join_sales_and_parcels(sales: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the full outer join of sales and parcels, keeping unmatched sales and unsold parcels."""
    sold = join_large(sales, snapshots, PARCEL_KEY).withColumn("is_sale", lit(True))
    unsold = join_sparse(
        snapshots, sales.select(PARCEL_KEY).distinct(), PARCEL_KEY, "left_anti"
    )
    combined = sold.unionByName(
        unsold.withColumn("is_sale", lit(False)), allowMissingColumns=True
    )
    leading_columns = [*PARCEL_KEY, "is_sale", SALE_DATE, LABEL]
    return select_columns(
        combined, [*leading_columns, *combined.drop(*leading_columns).columns]
    )


def with_numeric_census_ids(parcels: DataFrame) -> DataFrame:
    """Parse both census ids as numbers. Unparseable values become null."""
    return parcels.withColumns({name: parse_decimal(name) for name in CENSUS_IDS})


def to_numeric_table(sold_parcels: DataFrame) -> DataFrame:
    """Binarize flags, parse census ids, drop string columns and the sale date, and move the label to the end."""
    numeric = with_numeric_census_ids(
        binarize_flags(sold_parcels, _FLAG_TRUE_VALUES)
    ).drop(*TEXT_CODES, SALE_DATE)
    string_columns = [
        name for name, data_type in numeric.dtypes if data_type == "string"
    ]
    return (
        numeric.withColumnRenamed(LABEL, "_label")
        .withColumn(LABEL, col("_label"))
        .drop("_label", *string_columns)
    )


def census_id_mismatches(sold_parcels: DataFrame) -> DataFrame:
    """Return the sold parcels whose two census ids differ numerically. A missing id is treated as -1."""
    return find_mismatched_rows(
        with_numeric_census_ids(sold_parcels.select(*PARCEL_KEY, *CENSUS_IDS)),
        *CENSUS_IDS,
    )


def audit_join(
    sales: DataFrame, snapshots: DataFrame, years: Sequence[int], strict: bool = False
) -> DataFrame:
    """Count the rows that joining sales to parcels would drop or duplicate, per year and overall.

    Both sides are aggregated to counts per parcel, so the join itself is never executed. If `strict`, raise
    ValueError when a year's joined row count differs from its sale count.
    """
    sales_per_parcel = (
        sales.groupBy(*sales.columns)
        .agg(count("*").alias("copies"))
        .groupBy(*PARCEL_KEY)
        .agg(F.sum("copies").alias("sales"), count("*").alias("distinct_sales"))
    )
    counts_per_parcel = (
        union_by_name(
            [sales_per_parcel, snapshots.select(*PARCEL_KEY, lit(1).alias("parcels"))]
        )
        .fillna(0)
        .groupBy(*PARCEL_KEY)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("parcels", "sales", "distinct_sales")
            )
        )
    )
    metrics = {
        "parcel_rows": col("parcels"),
        "sale_rows": col("sales"),
        "paired_rows": col("sales") * col("parcels"),
        "orphan_sales": when(col("parcels") == 0, col("sales")),
        "repeated_sales": col("sales") - col("distinct_sales"),
        "resold_parcels": (col("sales") > 1).cast("bigint"),
    }

    def sum_metrics(scope: str, in_scope: Column) -> Column:
        sums = [
            coalesce(F.sum(when(in_scope, value)), lit(0)).alias(name)
            for name, value in metrics.items()
        ]
        return struct(lit(scope).alias("audit_scope"), *sums)

    scopes = [
        *(sum_metrics(str(year), col(SNAPSHOT_YEAR) == year) for year in years),
        sum_metrics("all", lit(True)),
    ]
    audit = (
        counts_per_parcel.agg(array(*scopes).alias("scopes"))
        .select(inline("scopes"))
        .withColumn("counts_match", col("paired_rows") == col("sale_rows"))
    )
    if strict:
        _report_mismatches(audit, strict)
    return audit


def _report_mismatches(audit: DataFrame, strict: bool) -> None:
    for row in audit.filter(~col("counts_match")).collect():
        message = f"Pairing turns the {row.sale_rows} sales of {row.audit_scope} into {row.paired_rows} rows."
        if strict:
            raise ValueError(message)
        log.warning(message)


def count_category_levels(
    sales: DataFrame, snapshots: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Count each raw code per snapshot and across sales, to find levels that are new or unseen in training."""
    sales_per_parcel = sales.groupBy(*PARCEL_KEY).agg(count("*").alias("sale_count"))
    sold_parcels = join_large(sales_per_parcel, snapshots, PARCEL_KEY, "inner").select(
        *CODE_LISTS, "sale_count"
    )
    weights = {
        **{f"count_{year}": col(SNAPSHOT_YEAR) == year for year in years},
        "sale_count": col("sale_count"),
    }
    return level_counts(
        union_by_name([snapshots.select(SNAPSHOT_YEAR, *CODE_LISTS), sold_parcels]),
        list(CODE_LISTS),
        weights,
    )


@tuned_for_wide_tables
def run_exploration(spark: SparkSession, settings: Settings) -> DataFrame:
    """Audit the row counts, then profile the sold parcels and compute correlations. Reports are written to `report/`."""

    def write_report(name: str, df: DataFrame) -> DataFrame:
        return StoredTable(spark, settings.output(f"report/{name}")).replace(df)

    snapshots = settings.snapshots(spark)
    sales = settings.sales(spark)
    _report_mismatches(
        write_report("row_counts", audit_join(sales, snapshots, settings.years)),
        settings.strict,
    )

    def write_correlations(numeric: DataFrame) -> None:
        matrix = write_report(
            "correlations", correlation_matrix(numeric, numeric.columns)
        )
        label_correlations = matrix.filter(col("column_b") == LABEL).drop("column_b")
        write_report(
            "label_correlations",
            label_correlations.withColumnRenamed("column_a", "column_name"),
        )

    with scratch.temporary(spark):
        sold_parcels = scratch.materialize(
            join_sales_to_parcels(sales, snapshots), "sold-parcels"
        )
        numeric = to_numeric_table(sold_parcels).drop(SNAPSHOT_YEAR)
        jobs = [
            lambda: write_report(
                "profile", profile_with_values(sold_parcels.drop(SNAPSHOT_YEAR))
            ),
            lambda: write_correlations(numeric),
            lambda: write_report(
                "census_id_mismatches", census_id_mismatches(sold_parcels)
            ),
            lambda: write_report(
                "smallest_census_ids",
                smallest_positive_values(numeric.select(CENSUS_IDS)),
            ),
        ]
        return run_together(spark, jobs)[0]
