"""Column expressions for extracting date parts."""

from pyspark.sql import Column
from pyspark.sql.functions import month, quarter, trunc, year

from lotwise.functions.columns import ColumnOrName

PERIOD_KINDS = {"year": year, "month": month, "quarter": quarter}


def extract_date_parts(date: ColumnOrName, base_year: int) -> dict[str, Column]:
    """Return `year` (relative to `base_year`), `month` and `quarter` expressions for `withColumns`."""
    return {
        "year": year(date) - base_year,
        "month": month(date),
        "quarter": quarter(date),
    }


def year_month(date: ColumnOrName) -> Column:
    """Return the date's year and month as a yyyyMM integer."""
    return year(date) * 100 + month(date)


def week_start(date: ColumnOrName) -> Column:
    """Return the Monday on or before the date."""
    return trunc(date, "week")
