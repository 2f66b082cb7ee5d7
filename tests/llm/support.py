"""Test data and helpers for the text operators. All texts are synthetic."""

import os
import random
import zlib
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string"

# Names that collide with the operators' intermediate columns.
COLLIDING_COLUMNS = [
    "row",
    "text_hash",
    "words",
    "count",
    "spans",
    "fingerprint",
    "wrapper",
    "_salt",
    "_rank",
    "odd.name",
]


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi tu ren sa vi do"
) -> str:
    """Generate synthetic text that is deterministic for a given seed."""
    rng = random.Random(seed)
    choices = syllables.split()
    return " ".join(
        "".join(rng.choices(choices, k=rng.randint(1, 4))) for _ in range(num_words)
    )


# Null and duplicate IDs, duplicate rows, blank texts, unusual whitespace and Unicode, and one very long text.
EDGE_CASE_DOCUMENTS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\v\f \n"),
    (903, "One"),
    (904, "ÉCOLE İstanbul ΟΔΟΣ straße 東京 駅 😀 a b\x1cc \0 it's  'll\n\nEnd. "),
    (905, "twice the same row"),
    (905, "twice the same row"),
    (905, "the same id with another text"),
    (None, "no id at all"),
    (None, None),
    (-7, generate_text(7, 150_000)),
]


def create_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add `COLLIDING_COLUMNS`, each with its own name as its value."""
    return df.withColumns({name: lit(name) for name in COLLIDING_COLUMNS})


def assert_colliding_columns_preserved(rows: Iterable) -> None:
    """Assert that the columns added by `with_colliding_columns` are unchanged in the collected rows."""
    assert all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Count the occurrences of each row, for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def tokenizer_file(name: str) -> Path:
    """Return the path of one of the public vocabulary files."""
    return Path(os.environ["TOKENIZER_DIR"]) / name


def run_sql(folder: str, statement: str) -> pa.Table:
    """Run DuckDB SQL over the text tables in `folder`."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages", "embeddings"):
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        return connection.sql(statement).to_arrow_table()
