"""Helpers for running NumPy code on text inside Spark tasks, in batches of a few megabytes."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotwise.functions.columns import ColumnOrName, column

SLICE_BYTES = 2 * 1024 * 1024


def text_bytes(text: ColumnOrName) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return coalesce(column(text).cast("string"), lit("")).cast("binary")


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive runs to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_in_runs(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run: sizes 2 and 3 give 0, 1, 0, 1, 2."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def split_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Split rows into slices with a total size of at most `max_size`. An oversized row gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the byte size of their `text` column."""
    for batch in batches:
        for row_slice in _text_ranges(batch["text"], slice_bytes):
            yield batch[row_slice]


def _text_ranges(texts: pa.Array, slice_bytes: int) -> Iterator[slice]:
    for row_slice in split_by_size(pc.binary_length(texts).to_numpy(), slice_bytes):
        yield row_slice
        # Arrow's memory pool would retain the slice's peak allocation, and a worker lives as long as its executor.
        pa.default_memory_pool().release_unused()


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes and the per-text offsets."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def map_text_batches(
    documents: DataFrame,
    text: ColumnOrName,
    schema: str,
    batch_fn: Callable[[pa.Array], Sequence],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `batch_fn` to slices of UTF-8 encoded texts and add its results as the columns in `schema`.

    Existing columns with the same names are replaced. Only the text column is serialized to Python.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(output_schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in _text_ranges(texts, slice_bytes):
                results = zip(batch_fn(texts[row_slice]), fields, strict=True)
                yield pa.StructArray.from_arrays(
                    [pa.array(data, field.type) for data, field in results],
                    fields=fields,
                )

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter on its output.
    batch_udf = arrow_udf(process_batches, output_schema).asNondeterministic()
    temp_col = f"results_{uuid.uuid4().hex}"
    result_df = documents.withColumn(temp_col, batch_udf(text_bytes(text)))
    return result_df.withColumns(
        {name: col(temp_col)[name] for name in output_schema.names}
    ).drop(temp_col)
