"""Strict parsers for numbers, dates and flags. Malformed input returns null.

Spark's casts are too permissive on their own: they accept "1d" and "Infinity" as numbers and "2016" as a date.
"""

import sys
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    coalesce,
    greatest,
    lit,
    substr,
    transform,
    trim,
    try_to_date,
    when,
)

from lotwise.functions.columns import ColumnOrName, column

# Strings that represent true in a flag column and null in a CSV file.
TRUE_VALUES = ["true", "Y"]
NULL_VALUES = ["", "NA", "NaN", "NULL"]

_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_DECIMAL_CHARS_PATTERN = r"\A[0-9.eE+ -]*+\z"
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_DATE_PATTERN = r"\A *+(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *+\z"


@dataclass(frozen=True)
class CsvFormat:
    """Null markers and date format of a CSV file. Without a Spark `date_format`, only yyyy-MM-dd is accepted."""

    null_words: Sequence[str] = tuple(NULL_VALUES)
    date_format: str | None = None


# The format commonly exported by spreadsheets and DataFrame libraries.
COMMON_CSV_FORMAT = CsvFormat(
    (*NULL_VALUES, "N/A", "nan", "null"), "yyyy-MM-dd[ HH:mm:ss]"
)


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a finite decimal number, allowing a sign, an exponent and surrounding spaces."""
    number = _null_unless_matches(text, _DECIMAL_PATTERN).try_cast("double")
    return when(number.between(-sys.float_info.max, sys.float_info.max), number)


def is_decimal(text: ColumnOrName) -> Column:
    """Check whether `parse_decimal` can parse the text."""
    return column(text).rlike(_DECIMAL_PATTERN) & (
        F.abs(column(text).try_cast("double")) <= sys.float_info.max
    )


def parse_integer(text: ColumnOrName) -> Column:
    """Parse a 64-bit integer, allowing a sign, leading zeros and surrounding spaces."""
    return _null_unless_matches(text, _INTEGER_PATTERN).try_cast("bigint")


def parse_date(text: ColumnOrName, date_format: str | None = None) -> Column:
    """Parse a valid calendar date in `date_format` (yyyy-MM-dd by default), allowing surrounding spaces."""
    return (
        try_to_date(trim(column(text)), date_format)
        if date_format
        else _null_unless_matches(text, _DATE_PATTERN).try_cast("date")
    )


def _null_unless_matches(text: ColumnOrName, pattern: str) -> Column:
    return when(column(text).rlike(pattern), column(text))


def parse_array(
    texts: Column, type_name: str, date_format: str | None = None
) -> Column:
    """Parse each element of a string array as a bigint, double, date or string."""
    parsers = {
        "bigint": parse_integer,
        "double": parse_decimal,
        "date": lambda text: parse_date(text, date_format),
        "string": column,
    }
    if type_name not in parsers:
        raise ValueError(
            f"Cannot read text as {type_name}; choose from {', '.join(parsers)}."
        )
    parsed_elements = transform(texts, parsers[type_name])
    if type_name != "double":
        return parsed_elements
    # Fast path: a cast is strict enough for digits, points, signs and exponents, so most arrays need one cheap check.
    numbers = texts.try_cast("array<double>")
    is_finite = greatest(array_max(numbers), -array_min(numbers)) <= sys.float_info.max
    return when(
        array_join(texts, "").rlike(_DECIMAL_CHARS_PATTERN) & is_finite, numbers
    ).otherwise(parsed_elements)


def parse_flag(text: ColumnOrName) -> Column:
    """Parse a flag as 1.0 if it is in `TRUE_VALUES`, otherwise as a decimal number."""
    return coalesce(parse_decimal(text), when(column(text).isin(TRUE_VALUES), 1.0))


def without_null_words(
    text: ColumnOrName, words: Sequence[str] = NULL_VALUES
) -> Column:
    """Replace the null markers in `words` with null."""
    text = column(text)
    return when(~text.isin(*words), text)


def parse_integer_suffix(text: ColumnOrName, skip: int) -> Column:
    """Skip the first `skip` characters of a composite code and parse the rest as an integer."""
    return parse_integer(substr(column(text), lit(skip + 1)))
