"""Tests for column expressions against hand-computed expected values."""

from datetime import date

import pytest
from pyspark.sql.functions import array, col, lit

from lotwise.functions import arithmetic, dates, parsing

VALID_DECIMALS = {
    " -1.5e2 ": -150.0,
    "+.5": 0.5,
    "7.": 7.0,
    "06037": 6037.0,
    "1e308": 1e308,
}
INVALID_DECIMALS = [
    "",
    " ",
    ".",
    "1 2",
    "1-2",
    "1e",
    "1e999",
    "-1e999",
    "1d",
    "0x1p3",
    "NaN",
    "Infinity",
    "1\n",
    "١",
    None,
]


def evaluate(spark, expression, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression).collect()]


@pytest.mark.parametrize(
    ("parse", "cases"),
    [
        (parsing.parse_decimal, {**VALID_DECIMALS, **dict.fromkeys(INVALID_DECIMALS)}),
        (
            parsing.parse_integer,
            {
                " +007 ": 7,
                "-9223372036854775808": -(2**63),
                str(2**63): None,
                "1.0": None,
            },
        ),
        (
            parsing.parse_date,
            {
                " 2016-02-29": date(2016, 2, 29),
                "2017-02-29": None,
                "2016": None,
                "2016-1-1": None,
            },
        ),
        (
            parsing.parse_flag,
            {
                "true": 1.0,
                "Y": 1.0,
                "0": 0.0,
                "2.5": 2.5,
                "TRUE": None,
                "true ": None,
                None: None,
            },
        ),
        (
            parsing.without_null_words,
            {
                "": None,
                "NA": None,
                "NaN": None,
                "NULL": None,
                "null": "null",
                " NA": " NA",
            },
        ),
    ],
)
def test_strings_are_parsed_strictly(spark, parse, cases):
    assert evaluate(spark, parse("value"), cases) == list(cases.values())


def test_parse_array_matches_scalar_parsing(spark):
    strings = [*VALID_DECIMALS, *INVALID_DECIMALS]
    array_expr = parsing.parse_array(array(lit("1"), "value"), "double")
    assert evaluate(spark, array_expr, strings) == [
        [1.0, VALID_DECIMALS.get(text)] for text in strings
    ]


def test_parse_array_rejects_unsupported_type(spark):
    with pytest.raises(ValueError, match="Cannot read text as float"):
        parsing.parse_array(col("value"), "float")


def test_parse_integer_suffix_extracts_census_block_number(spark):
    cases = {
        "60371066461001": 461001,
        "60371066000007": 7,
        "60371066": None,
        "60371066461001.0": None,
        None: None,
    }
    assert evaluate(
        spark, parsing.parse_integer_suffix("value", skip=8), cases
    ) == list(cases.values())


@pytest.mark.parametrize(
    ("a", "b", "sentinel", "expected"),
    [
        (2, 3, None, (3, 2, 2.5, 5, -1)),
        (None, 3, None, (3, 3, 3, None, None)),
        (None, None, None, (None, None, None, None, None)),
        (2, 3, -1, (3, 2, 2.5, 5, None)),
        (None, 3, -1, (3, None, 1, 2, -4)),
        (None, None, -1, (None, None, None, -2, 0)),
        (None, 3, 0, (3, None, 1.5, 3, -3)),
    ],
)
def test_combine_values_by_max_min_mean_sum_and_difference(
    spark, a, b, sentinel, expected
):
    a, b = (lit(value).cast("double") for value in (a, b))
    expressions = [
        arithmetic.combine_values(a, b, method, sentinel)
        for method in ("max", "min", "mean", "sum", "dif")
    ]
    assert tuple(spark.range(1).select(expressions).first()) == expected


def test_combine_values_rejects_unknown_method(spark):
    with pytest.raises(ValueError, match="Unknown method 'median'"):
        arithmetic.combine_values("a", "b", "median")


def test_safe_divide_returns_null_for_invalid_divisors(spark):
    divisors = [3.0, 0.5, 0.0, None]
    assert evaluate(
        spark, arithmetic.safe_divide(lit(900), "value"), divisors, "double"
    ) == [300, 1800, None, None]
    assert evaluate(
        spark, arithmetic.safe_divide(lit(900), "value", 1), divisors, "double"
    ) == [300, None, None, None]


def test_outlier_threshold_is_inclusive(spark):
    labels = [-0.41, -0.4, 0.4, 0.41, None]
    assert evaluate(spark, arithmetic.within("value", 0.4), labels, "double") == [
        False,
        True,
        True,
        False,
        None,
    ]
    assert evaluate(spark, arithmetic.within("value", None), labels, "double") == [
        True,
        True,
        True,
        True,
        False,
    ]


def test_extracts_date_parts(spark):
    input_dates = [date(2016, 1, 3), date(2017, 12, 25), None]
    date_parts = array(
        *dates.extract_date_parts("value", 2016).values(), dates.year_month("value")
    )
    assert evaluate(spark, date_parts, input_dates, "date") == [
        [0, 1, 1, 201601],
        [1, 12, 4, 201712],
        [None] * 4,
    ]
    assert evaluate(spark, dates.week_start("value"), input_dates, "date") == [
        date(2015, 12, 28),
        date(2017, 12, 25),
        None,
    ]
