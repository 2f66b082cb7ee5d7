"""Size checks to run before collecting, broadcasting or repartitioning a DataFrame."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, count, lit, octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from lotwise.functions.columns import column
from lotwise.operators.packing import Packing
from lotwise.sources import files

BROADCAST_BYTES = 64 * 1024 * 1024
SORT_BYTES = 192 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 32

_FILE_COUNT_THRESHOLD = 32
_ROW_GROUP_BYTES = 64 * 1024 * 1024
_MIN_TASK_BYTES = 256 * 1024


def collect_bounded(table: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect a table whose size is bounded by a parameter, such as a model. Raise if it exceeds `max_rows`."""
    rows = table.limit(max_rows + 1).toArrow()
    if rows.num_rows > max_rows:
        raise ValueError(f"There are more than {max_rows:,} {description}.")
    return rows


def create_small_df(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few result rows, such as the error metrics of a search."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), arrow_schema)
    ).coalesce(1)


@dataclass(frozen=True)
class TableSize:
    """A table's row count and in-memory size in bytes."""

    rows: int
    bytes: int

    @classmethod
    def measure(cls, table: DataFrame) -> "TableSize":
        """Count rows and bytes exactly. Spark's estimates use compressed file sizes and can be far too low."""
        variable_sizes = [
            _variable_length_bytes(column(field.name), field.dataType)
            for field in table.schema
            if isinstance(
                field.dataType, (StringType, BinaryType, ArrayType, StructType)
            )
        ]
        row_bytes = sum(
            variable_sizes, lit(_ROW_OVERHEAD_BYTES + 8 * len(table.columns))
        )
        return cls(*table.agg(count("*"), coalesce(F.sum(row_bytes), lit(0))).first())

    @property
    def fits_broadcast(self) -> bool:
        """Return whether the table is small enough to broadcast."""
        return self.bytes <= BROADCAST_BYTES


def _variable_length_bytes(value: Column, data_type: DataType) -> Column:
    """Return a value's size in bytes, excluding its fixed eight-byte slot."""
    size = zero = lit(0).cast("long")
    if isinstance(data_type, (StringType, BinaryType)):
        size = octet_length(value)
    elif isinstance(data_type, ArrayType):
        item_type = data_type.elementType
        size = aggregate(
            value,
            zero + 16,
            lambda acc, item: acc + 8 + _variable_length_bytes(item, item_type),
        )
    elif isinstance(data_type, StructType):
        size = sum(
            (
                8 + _variable_length_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            zero + 8,
        )
    return coalesce(size, zero)


def partition_for_sorting(
    table: DataFrame, rows: int, *key: str, packed: bool = False
) -> DataFrame:
    """Repartition a numeric table of `rows` rows by its unique `key`, so each partition can be sorted in memory.

    With `packed`, a table that needs several partitions is scanned once more to bit-pack its integers for the shuffle.
    """
    num_partitions = math.ceil(
        rows * (_ROW_OVERHEAD_BYTES + 8 * len(table.columns)) / SORT_BYTES
    )
    repartition_args = (
        key
        if num_partitions
        <= int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        else (num_partitions, *key)
    )
    if not packed or num_partitions <= 1:
        return table.repartition(*repartition_args)
    packing = Packing.fit(table, keep=key)
    return packing.unpack(packing.pack(table).repartition(*repartition_args))


def repartition_if_needed(table: DataFrame, *key: str) -> DataFrame:
    """Repartition a table by its unique `key` only if scanning its input files would leave most cores idle.

    A task reads at least one whole Parquet row group. Use this before work that costs much more than a shuffle.
    """
    spark = table.sparkSession
    paths = table.inputFiles()
    if not 0 < len(paths) <= _FILE_COUNT_THRESHOLD:
        return table
    file_sizes = [files.size(spark, path) for path in paths]
    scan_tasks = sum(math.ceil(size / _ROW_GROUP_BYTES) for size in file_sizes)
    target_partitions = min(
        spark.sparkContext.defaultParallelism, sum(file_sizes) // _MIN_TASK_BYTES
    )
    return (
        table.repartition(target_partitions, *key)
        if target_partitions > 2 * scan_tasks
        else table
    )
