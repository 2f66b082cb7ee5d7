"""Helpers for column references, required-column validation and categorical metadata."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

ColumnOrName = Column | str

_CATEGORICAL = "categorical"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(value: ColumnOrName) -> Column:
    """Convert an exact column name, including dots and spaces, to a Column. Expressions are returned unchanged."""
    return col(quoted(value)) if isinstance(value, str) else value


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select columns by exact name. On wide tables this is much faster than calling `column` for each name."""
    return df.selectExpr(*map(quoted, names))


def require_columns(df: DataFrame, names: Iterable[str], table_name: str) -> None:
    """Raise a ValueError listing any of `names` that are missing from `df`."""
    existing = set(df.columns)
    missing = [name for name in names if name not in existing]
    if missing:
        raise ValueError(f"{table_name} lacks the columns {', '.join(missing)}.")


def double_columns(df: DataFrame) -> list[str]:
    """Return the names of the DoubleType columns."""
    return [name for name, data_type in df.dtypes if data_type == "double"]


def categorical(value: ColumnOrName, name: str) -> Column:
    """Alias `value` and tag it as an unordered categorical. Parquet and typed CSV preserve this metadata."""
    return column(value).alias(name, metadata={_CATEGORICAL: True})


def categorical_columns(df: DataFrame) -> list[str]:
    """Return the names of the columns tagged as categorical."""
    return [field.name for field in df.schema if field.metadata.get(_CATEGORICAL)]
