"""CSV with a sidecar schema, for exporting a table to a job that cannot read Parquet.

Null is an empty field and an empty string is a pair of quotes. In strings, the percent sign, line breaks and
the NUL character are percent-encoded, so every record is one line and large files are splittable.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, replace, when
from pyspark.sql.types import StringType, StructType

from lotwise.functions.columns import column
from lotwise.sources.csv_files import CSV_OPTIONS, write_csv
from lotwise.sources.store import VersionedOutput

_ESCAPES = [("%", "%25"), ("\n", "%0A"), ("\r", "%0D"), ("\0", "%00")]
# Spark reads empty strings as null unless given a sentinel. An encoded string is never a bare percent sign.
_EMPTY_STRING_MARKER = "%"


def write_typed_csv(df: DataFrame, path: str) -> None:
    """Write `df` as CSV files with a header, storing its schema and categorical metadata alongside them."""
    if len(df.columns) < 2:
        raise ValueError(
            "Typed CSV needs two columns or more: a lone null would be an empty line."
        )
    string_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    with VersionedOutput(df.sparkSession, path).publish(
        schema=df.schema.jsonValue()
    ) as version:
        write_csv(
            df.withColumns({name: _encode(column(name)) for name in string_columns}),
            version.folder,
        )


def read_typed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `write_typed_csv`, restoring its values, types and column metadata."""
    version = VersionedOutput(spark, path).current()
    schema = StructType.fromJson(version.notes["schema"])
    reader = spark.read.schema(schema).options(
        **CSV_OPTIONS,
        emptyValue=_EMPTY_STRING_MARKER,
        enforceSchema=False,
        mode="FAILFAST"
    )
    return reader.csv(version.folder).withColumns(
        {
            field.name: _decode(column(field.name)).alias(
                field.name, metadata=field.metadata
            )
            for field in schema
            if field.dataType == StringType()
        }
    )


def _encode(text: Column) -> Column:
    for char, escaped in _ESCAPES:
        text = replace(text, lit(char), lit(escaped))
    return text


def _decode(encoded: Column) -> Column:
    text = encoded
    for char, escaped in reversed(_ESCAPES):
        text = replace(text, lit(escaped), lit(char))
    return when(encoded == _EMPTY_STRING_MARKER, "").otherwise(text)
