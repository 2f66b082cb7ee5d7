"""Read and write standard CSV files with a header row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, from_csv, posexplode, when
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from lotwise.functions.columns import column
from lotwise.functions.parsing import (
    COMMON_CSV_FORMAT,
    CsvFormat,
    parse_decimal,
    parse_integer,
    without_null_words,
)
from lotwise.sources.csv_blocks import read_records
from lotwise.sources.fields import parse_fields

# Quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Candidate types for schema inference, ordered from narrowest to widest.
INFERRED_TYPES = [LongType(), DoubleType(), StringType()]


def narrowest_type_index(text: Column) -> Column:
    """Return the index in `INFERRED_TYPES` of the narrowest type that can represent a value.

    Nulls count as doubles, so that a code column gets the same type whether or not it is empty.
    """
    return (
        when(text.isNull(), 1)
        .when(parse_integer(text).isNotNull(), 0)
        .when(parse_decimal(text).isNotNull(), 1)
        .otherwise(2)
    )


def read_csv(
    spark: SparkSession,
    path: str,
    declared_schema: StructType | None = None,
    csv_format: CsvFormat = COMMON_CSV_FORMAT,
) -> DataFrame:
    """Read a CSV file or folder, applying `declared_schema` by column name and inferring the remaining types.

    Inference takes an extra pass over the undeclared columns. A value that cannot be parsed as its type fails the job.
    """
    raw_df = _read_as_text(spark, path)
    column_types = {field.name: field.dataType for field in declared_schema or []}
    if undeclared_cols := [name for name in raw_df.columns if name not in column_types]:
        column_types.update(_infer_types(raw_df, undeclared_cols, csv_format))
    schema = StructType(
        [StructField(name, column_types[name]) for name in raw_df.columns]
    )
    return parse_fields(
        raw_df,
        {name: column(name) for name in raw_df.columns},
        schema,
        strict=True,
        spelling=csv_format,
    )


def _read_as_text(spark: SparkSession, path: str) -> DataFrame:
    schema_ddl = (
        spark.read.options(**CSV_OPTIONS).csv(path, multiLine=True).schema.toDDL()
    )
    fields = from_csv(
        "text", schema_ddl, {**CSV_OPTIONS, "header": False, "mode": "FAILFAST"}
    )
    return read_records(spark, path).select(fields.alias("fields")).select("fields.*")


def _infer_types(
    raw_df: DataFrame, column_names: list[str], csv_format: CsvFormat
) -> dict[str, DataType]:
    widest_types_df = (
        raw_df.select(
            posexplode(array(*map(column, column_names))).alias("position", "text")
        )
        .groupBy("position")
        .agg(
            F.max(
                narrowest_type_index(without_null_words("text", csv_format.null_words))
            )
        )
    )
    inferred_types = {
        column_names[position]: INFERRED_TYPES[type_index]
        for position, type_index in widest_types_df.take(len(column_names))
    }
    return {name: inferred_types.get(name, DoubleType()) for name in column_names}


def write_csv(df: DataFrame, folder: str) -> None:
    """Write `df` to a new folder as CSV files, each with a header row."""
    df.write.options(**CSV_OPTIONS).csv(folder)
