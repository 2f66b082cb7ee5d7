"""Shared SQL fragments. Input tables are views named after their source files."""

from collections.abc import Iterable

SNAPSHOTS = """(
    SELECT 2016 AS snapshot_year, * FROM properties_2016
    UNION ALL SELECT 2017, * FROM properties_2017)"""

SALES = """(
    SELECT 2016 AS snapshot_year, * FROM train_2016
    UNION ALL SELECT 2017, * FROM train_2017)"""

SOLD_PARCELS = (
    f"(SELECT * FROM {SALES} s JOIN {SNAPSHOTS} p USING (snapshot_year, parcelid))"
)

DATE_PARTS = """(year(transactiondate) - 2016)::INT AS year,
    month(transactiondate)::INT AS month, quarter(transactiondate)::INT AS quarter"""


def format_each(template: str, values: Iterable, separator: str = ", ") -> str:
    """Substitute each value for `{0}` in `template` and join the results with `separator`."""
    return separator.join(template.format(value) for value in values)


def decimal(text: str) -> str:
    """Return SQL that parses the expression `text` as a finite double, or NULL if it is invalid."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    cast_expr = f"TRY_CAST(trim({text}) AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def integer(text: str) -> str:
    """Return SQL that parses the expression `text` as a 64-bit integer, or NULL if it is invalid."""
    return f"CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim({text}) AS BIGINT) END"
