"""Storage for a corpus as one array of token ids in document order, with Elias-Fano encoded document boundaries.

The array is range-partitioned into shards by document id, and shards are split into segments of whole documents.
A store has two tables:

- `segments`: `ids` (little-endian, `id_bytes` each), their encoded `boundaries`, the `doc_ids`, and the segment's
  `offset` in its shard;
- `shards`, written last: each shard's start offset in the global array.

Parquet serves only as a container format. It lets Spark commit the files exactly once on any file system, even if
tasks are retried, and skip segments on read using their document id ranges.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from lotwise.functions.columns import column
from lotwise.llm.batches import (
    split_by_size,
    to_binary_array,
    text_bytes,
    slice_text_batches,
)
from lotwise.llm.chunk_cache import EncodeFn
from lotwise.llm.elias_fano import EliasFano
from lotwise.llm.tokenizer_files import load_encoder
from lotwise.operators.joins import ManyToOne
from lotwise.sources import files
from lotwise.workers import WorkerSingleton

TOKENS_PER_SEGMENT = 256 * 1024

_SLICE_BYTES = 8 * 1024 * 1024
_SEGMENT_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "offset": pa.int64(),
        "n_tokens": pa.int64(),
        "first_doc_id": pa.int64(),
        "last_doc_id": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "boundaries": pa.binary(),
        "id_bytes": pa.int32(),
        "ids": pa.binary(),
    }
)
# Rows are large, so keep row groups small and check their size every few rows.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 * 1024 * 1024),
    "parquet.page.size.row.check.min": "4",
    "parquet.enable.dictionary": "false",
}


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize each text with a `tokenizers` file, append `end_id`, and write the ids to a new store at `path`.

    Documents are sorted by integer id (ascending, nulls first), then by text hash. Duplicate rows are preserved. A null
    or empty text is stored as just `end_id`. The tokenizer adds no special tokens, but recognises those that appear in
    the text. Other columns are ignored. Empty input produces an empty store.
    """
    spark = documents.sparkSession
    encoder = WorkerSingleton(
        spark, partial(load_encoder, files.read_bytes(spark, tokenizer_file).decode())
    )
    texts = documents.select(
        column(id_column).cast("long").alias("doc_id"),
        text_bytes(text_column).alias("text"),
    )
    # Add the text hash and input partition id so range partitioning can split skewed ids and identical rows.
    texts = texts.withColumns(
        {"text_hash": xxhash64("text"), "origin": spark_partition_id()}
    )
    ordered = texts.repartitionByRange(
        "doc_id", "text_hash", "origin"
    ).sortWithinPartitions("doc_id", "text_hash")
    encode_partition = partial(_encode_segments, encoder=encoder, end_id=end_id)
    segments = ordered.select("doc_id", "text").mapInArrow(
        encode_partition, from_arrow_schema(_SEGMENT_SCHEMA)
    )
    segments.write.options(**_PARQUET_OPTIONS).parquet(f"{path}/segments")

    shard_sizes = (
        _read_segments(spark, path)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    shard_start = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shard_sizes.select("shard", shard_start.alias("shard_start")).write.parquet(
        f"{path}/shards"
    )


def read_token_store(
    spark: SparkSession, path: str, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Return `doc_id`, `start` (global token offset), `n_tokens` and `ids` (little-endian 32-bit) per document.

    If `id_range` (inclusive) is given, only the segments that overlap it are read.
    """
    segments = _read_segments(spark, path)
    if id_range:
        segments = segments.where(
            (col("last_doc_id") >= id_range[0]) & (col("first_doc_id") <= id_range[1])
        )
    shards = spark.read.parquet(f"{path}/shards")
    joined = ManyToOne.measured(segments, shards, ["shard"]).join(segments, shards)
    documents = joined.mapInArrow(
        _decode_segments, "doc_id long, start long, n_tokens long, ids binary"
    )
    return documents.where(col("doc_id").between(*id_range)) if id_range else documents


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_SEGMENT_SCHEMA)).parquet(
        f"{path}/segments"
    )


def _encode_segments(
    batches: Iterator[pa.RecordBatch], encoder: WorkerSingleton[EncodeFn], end_id: int
) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId()
    tokens_written = 0
    for documents in slice_text_batches(batches, _SLICE_BYTES):
        ids, offsets = encoder.get()(documents["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        for rows in split_by_size(np.diff(offsets), TOKENS_PER_SEGMENT):
            bounds = offsets[rows.start : rows.stop + 1]
            doc_ids = documents["doc_id"][rows]
            segment_tokens = ids[bounds[0] : bounds[-1]]
            id_bytes = 2 if segment_tokens.max() < 2**16 else 4
            segment = {
                "shard": shard,
                "offset": tokens_written,
                "n_tokens": len(segment_tokens),
                "first_doc_id": pc.min(doc_ids).as_py(),
                "last_doc_id": pc.max(doc_ids).as_py(),
                "doc_ids": doc_ids.to_pylist(),
                "boundaries": EliasFano.encode(bounds - bounds[0]).to_bytes(),
                "id_bytes": id_bytes,
                "ids": segment_tokens.astype(f"<u{id_bytes}").tobytes(),
            }
            yield pa.RecordBatch.from_pylist([segment], _SEGMENT_SCHEMA)
            tokens_written += len(segment_tokens)


def _decode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index in range(batch.num_rows):
            (segment,) = batch.slice(row_index, 1).to_pylist()
            boundaries = EliasFano.from_bytes(segment["boundaries"])
            offsets = boundaries.take(np.arange(boundaries.count))
            ids = np.frombuffer(segment["ids"], f"<u{segment['id_bytes']}").astype(
                "<u4"
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(segment["doc_ids"], pa.int64()),
                    "start": segment["shard_start"] + segment["offset"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(ids.view(np.uint8), 4 * offsets).cast(
                        pa.binary()
                    ),
                }
            )
