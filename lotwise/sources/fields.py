"""Parse the string fields of CSV records into typed columns.

Fields of the same type are parsed together as an array. One expression per column would be compiled into a
single method that is too large for the JVM to optimise.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    expr,
    get,
    lit,
    raise_error,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from lotwise.functions.parsing import CsvFormat, parse_array, without_null_words

PARSE_ERROR_COLUMN = "unreadable_column"


def parse_fields(
    df: DataFrame,
    raw_fields: Mapping[str, Column],
    schema: StructType,
    passthrough_columns: Sequence[str] = (),
    strict: bool = False,
    spelling: CsvFormat = CsvFormat(),
) -> DataFrame:
    """Return `passthrough_columns`, then the columns of `schema`, each parsed from its entry in `raw_fields`.

    If `strict`, an unparseable value fails the job. Otherwise it becomes null, and a trailing
    `unreadable_column` column names one of the record's unparseable fields.
    """
    column_types = {field.name: field.dataType.simpleString() for field in schema}
    columns_by_type = {
        dtype: [name for name in column_types if column_types[name] == dtype]
        for dtype in column_types.values()
    }
    raw_arrays = {
        dtype: transform(
            F.array(*map(raw_fields.get, names)),
            lambda text: without_null_words(text, spelling.null_words),
        )
        for dtype, names in columns_by_type.items()
    }
    parsed_df = df.select(
        *passthrough_columns,
        *(array.alias(f"_{dtype}_texts") for dtype, array in raw_arrays.items()),
    ).withColumns(
        {
            f"_{dtype}_values": parse_array(
                col(f"_{dtype}_texts"), dtype, spelling.date_format
            )
            for dtype in columns_by_type
        }
    )
    parse_errors = {
        dtype: _first_unparseable_column(dtype, names)
        for dtype, names in columns_by_type.items()
        if dtype != "string"
    }
    values = [
        expr(f"get(_{dtype}_values, {columns_by_type[dtype].index(name)})").alias(name)
        for name, dtype in column_types.items()
    ]
    if not strict:
        return parsed_df.select(
            *passthrough_columns,
            *values,
            coalesce(*parse_errors.values(), lit(None)).alias(PARSE_ERROR_COLUMN),
        )
    validated_arrays = {
        f"_{dtype}_values": _values_or_raise(dtype, failed_column)
        for dtype, failed_column in parse_errors.items()
    }
    return parsed_df.withColumns(validated_arrays).select(*passthrough_columns, *values)


def _first_unparseable_column(dtype: str, names: Sequence[str]) -> Column:
    parse_failed = zip_with(
        f"_{dtype}_texts",
        f"_{dtype}_values",
        lambda text, value: text.isNotNull() & value.isNull(),
    )
    return get(lit(list(names)), array_position(parse_failed, True).cast("int") - 1)


def _values_or_raise(dtype: str, failed_column: Column) -> Column:
    error_message = concat(
        lit("A CSV field of "), failed_column, lit(f" is not a {dtype}.")
    )
    return when(failed_column.isNull(), col(f"_{dtype}_values")).otherwise(
        raise_error(error_message)
    )
