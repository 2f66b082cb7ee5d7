"""Row-wise arithmetic for derived features."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    greatest,
    least,
    lit,
    nullif,
    try_divide,
    when,
)

from lotwise.functions.columns import ColumnOrName, column

COMBINE_METHODS = {
    "max": greatest,
    "min": least,
    "mean": lambda a, b: coalesce((a + b) / 2, a, b),
    "sum": lambda a, b: a + b,
    "dif": lambda a, b: a - b,
}


def combine_values(
    a: ColumnOrName, b: ColumnOrName, method: str = "max", sentinel: float | None = None
) -> Column:
    """Combine two values. `max`, `min` and `mean` ignore nulls; `sum` and `dif` propagate them.

    If `sentinel` is set, it replaces null inputs, and a result equal to it becomes null.
    """
    if method not in COMBINE_METHODS:
        raise ValueError(
            f"Unknown method {method!r}; choose from {', '.join(COMBINE_METHODS)}."
        )
    combine_fn = COMBINE_METHODS[method]
    if sentinel is None:
        return combine_fn(column(a), column(b))
    fill_value = lit(sentinel)
    return nullif(
        combine_fn(coalesce(column(a), fill_value), coalesce(column(b), fill_value)),
        fill_value,
    )


def safe_divide(
    numerator: ColumnOrName, divisor: ColumnOrName, min_divisor: float | None = None
) -> Column:
    """Divide, returning null if the divisor is 0 or below `min_divisor`."""
    quotient = try_divide(column(numerator), column(divisor))
    return (
        quotient
        if min_divisor is None
        else when(column(divisor) >= min_divisor, quotient)
    )


def missing_indicator(value: ColumnOrName) -> Column:
    """Return 1.0 for null and 0.0 otherwise."""
    return column(value).isNull().cast("double")


def rotate_coordinates(
    first: ColumnOrName, second: ColumnOrName, weight: float
) -> Column:
    """Return a linear combination of two coordinates so that tree models can split along a diagonal."""
    return column(first) + weight * column(second)


def within(value: ColumnOrName, limit: float | None) -> Column:
    """Check that `abs(value) <= limit`, in a form that supports Parquet predicate pushdown.

    If `limit` is None, all non-null values pass.
    """
    return (
        column(value).isNotNull()
        if limit is None
        else column(value).between(-limit, limit)
    )
