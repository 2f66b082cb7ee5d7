"""Column expressions for strings."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import translate

from lotwise.functions.columns import ColumnOrName, column


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters only. Unlike `lower`, this is independent of locale and Unicode version."""
    return translate(column(text), string.ascii_uppercase, string.ascii_lowercase)
