"""Helpers for locating test data, querying it with DuckDB, and comparing tables regardless of row order."""

import os
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from threading import Lock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotwise.sources import files

TABLES = [
    "properties_2016",
    "properties_2017",
    "train_2016",
    "train_2017",
    "property_csv_lines",
    "train_csv_lines",
    "area_centres",
    "model_nodes",
]

_EXPLAIN_LOCK = Lock()


def get_data_dir(scale_factor: str) -> str:
    """Return the test data directory for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def run_sql(data_dir: str, statement: str, **extra_tables: pa.Table) -> pa.Table:
    """Run DuckDB SQL over the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Doubles are compared with a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in actual.column_names:
        if actual[name].type == pa.float64():
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def _sort_rows(table: pa.Table) -> pa.Table:
    sort_fields = sorted(table.schema, key=lambda field: field.type == pa.float64())
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Sort by all columns from left to right, then collect `columns` (all by default) as tuples."""
    return [
        tuple(row)
        for row in df.orderBy(df.columns).select(*(columns or ["*"])).collect()
    ]


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Collect a Spark DataFrame into pandas via Arrow."""
    return df.toArrow().to_pandas()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text."""
    with _EXPLAIN_LOCK, redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def write_rows(path: Path, rows: list[dict], schema: StructType | None = None) -> None:
    """Write rows to a single Parquet file. Columns in `schema` that are missing from a row are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(schema) if schema else None), path
    )


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_before_finish(
    monkeypatch: pytest.MonkeyPatch, output: str, after: int = 0
) -> Iterator[None]:
    """Let `after` versions of `output` commit, then fail the job between writing and committing the next one."""
    original_write_json = files.write_json
    committed_paths = []

    def write_json_or_fail(spark: SparkSession, path: str, content: dict) -> None:
        if f"/{output}/output_version" in path:
            if len(committed_paths) == after:
                raise SimulatedJobFailure
            committed_paths.append(path)
        original_write_json(spark, path, content)

    with monkeypatch.context() as patch, pytest.raises(
        (SimulatedJobFailure, StreamingQueryException)
    ):
        patch.setattr(files, "write_json", write_json_or_fail)
        yield
