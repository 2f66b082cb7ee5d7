"""Parallel reader for CSV files with multiline quoted fields.

Spark reads such a file in a single task, because it cannot tell whether a block starts inside quotes. Here, a first
pass parses each block in both quote states and keeps only its boundary fragments: the first record and the incomplete
last one. Merging a file's fragments in order resolves each block's initial quote state. A second pass then reads the
interior records.
"""

from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count_distinct,
    isnull,
    lit,
    raise_error,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from lotwise import scratch
from lotwise.operators.sizing import collect_bounded

MAX_RECORD_LINES = 10_000
_MAX_BLOCKS = 2_000_000
_BLOCK_COUNT_SETTING = "spark.sql.files.minPartitionNum"

# Match a line that ends inside quotes. A quote opens a field only at the field's start; elsewhere it is a literal.
_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:{_QUOTED_FIELD_PATTERN}"|(?!"))[^,]*+,)*+{_QUOTED_FIELD_PATTERN}\z'
)
_FRAGMENTS_TYPE = pa.list_(pa.list_(pa.string()))
_BOUNDARY_FRAGMENTS_SCHEMA = pa.schema(
    {
        "file": pa.int64(),
        "start": pa.int64(),
        "block": pa.int64(),
        "heads": _FRAGMENTS_TYPE,
        "tails": _FRAGMENTS_TYPE,
    }
)
_BOUNDARY_RECORDS_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "inside": pa.bool_(),
        "is_header": pa.bool_(),
        "text": pa.string(),
    }
)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Return the raw `text` of each record, skipping empty lines and headers. All files must have the same header."""
    # Pin the block size so both passes see the same blocks; by default it depends on the number of live executors.
    if spark.conf.get(_BLOCK_COUNT_SETTING, None) is None:
        spark.conf.set(_BLOCK_COUNT_SETTING, spark.sparkContext.defaultParallelism)
    lines = spark.read.text(path, lineSep="\n").select(
        xxhash64("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("start"),
        xxhash64(
            "_metadata.file_path",
            "_metadata.file_block_start",
            "_metadata.file_block_length",
        ).alias("block"),
        "value",
        (
            col("value").contains('"') & col("value").rlike(_UNCLOSED_QUOTE_PATTERN)
        ).alias("opens"),
        (
            ~col("value").contains('"')
            | concat(lit('"'), "value").rlike(_UNCLOSED_QUOTE_PATTERN)
        ).alias("stays_open"),
    )
    fragments_df = lines.mapInArrow(
        _extract_boundary_fragments, from_arrow_schema(_BOUNDARY_FRAGMENTS_SCHEMA)
    )
    boundary_df = scratch.checkpoint(
        fragments_df.groupBy("file").applyInArrow(
            _merge_boundary_fragments, from_arrow_schema(_BOUNDARY_RECORDS_SCHEMA)
        )
    )
    header = when(col("is_header"), col("text"))
    has_unclosed_quote, distinct_header_count = boundary_df.agg(
        bool_or(isnull("text")), count_distinct(header)
    ).first()
    if has_unclosed_quote:
        raise ValueError(
            f"A quote is left open in {path}, to its end or for over {MAX_RECORD_LINES:,} lines."
        )
    if distinct_header_count > 1:
        raise ValueError(f"The files of {path} have different headers.")
    quote_states = collect_bounded(
        boundary_df.select("block", "inside"), _MAX_BLOCKS, "blocks; use larger ones"
    ).to_pydict()
    starts_in_quotes = spark.sparkContext.broadcast(
        dict(zip(quote_states["block"], quote_states["inside"]))
    )

    def read_interior_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (_, _, block_id), block_lines in _group_lines_by_block(batches):
            if block_id not in starts_in_quotes.value:
                raise RuntimeError(
                    f"The files of {path} or their block size changed while they were read."
                )
            records = filter(
                None,
                map(
                    _RecordAssembler(starts_in_quotes.value[block_id]).add, block_lines
                ),
            )
            next(records, None)
            while chunk := list(islice(records, 10_000)):
                yield pa.record_batch(
                    {"text": pa.array(map(_join_record_lines, chunk), pa.string())}
                )

    interior_df = lines.mapInArrow(read_interior_records, "text string")
    validated_df = interior_df.select(
        coalesce("text", raise_error(f"A quote is left open in {path}.")).alias("text")
    )
    return validated_df.union(
        boundary_df.where("NOT is_header AND text != ''").select("text")
    )


class _RecordAssembler:
    """Assembles lines into records. A record longer than `MAX_RECORD_LINES` is replaced by a None sentinel."""

    def __init__(self, inside: bool):
        self.inside, self.head, self.tail = inside, [], []

    def add(self, line: tuple) -> list[str | None] | None:
        """Consume a line and return the completed record's lines, or None if a quoted field is still open."""
        text, opens_quote, quote_stays_open = line[3:]
        if self.inside or text not in ("", "\r"):
            self.tail.append(text)
            self.tail = (
                [None]
                if len(self.tail) > MAX_RECORD_LINES or self.tail[0] is None
                else self.tail
            )
        self.inside = quote_stays_open if self.inside else opens_quote
        if self.inside:
            return None
        record, self.head, self.tail = self.tail, self.head or self.tail, []
        return record


def _group_lines_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    column_batches = (
        (column.to_numpy(zero_copy_only=False).tolist() for column in batch.columns)
        for batch in batches
    )
    return groupby(
        (line for batch in column_batches for line in zip(*batch)), itemgetter(0, 1, 2)
    )


def _join_record_lines(lines: list[str | None]) -> str | None:
    return (
        None
        if None in lines or len(lines) > MAX_RECORD_LINES
        else "\n".join(lines).removesuffix("\r")
    )


def _extract_boundary_fragments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for (file_id, start_offset, block_id), block_lines in _group_lines_by_block(
        batches
    ):
        unquoted_assembler = _RecordAssembler(False)
        quoted_assembler = _RecordAssembler(True)
        for line in block_lines:
            unquoted_assembler.add(line)
            quoted_assembler.add(line)
        fragments = {
            "heads": [unquoted_assembler.head, quoted_assembler.head],
            "tails": [unquoted_assembler.tail, quoted_assembler.tail],
        }
        yield pa.RecordBatch.from_pylist(
            [{"file": file_id, "start": start_offset, "block": block_id, **fragments}],
            _BOUNDARY_FRAGMENTS_SCHEMA,
        )


def _merge_boundary_fragments(blocks: pa.Table) -> pa.Table:
    """For each block of a file, return its initial quote state and the first record ending in it (empty if none)."""
    boundary_records = []
    pending_lines = []
    is_header = True
    for block in blocks.sort_by("start").to_pylist():
        inside = bool(pending_lines)
        head = block["heads"][inside]
        tail = block["tails"][inside]
        block_state = {
            "block": block["block"],
            "inside": inside,
            "is_header": is_header and bool(head),
        }
        boundary_records.append(
            {
                **block_state,
                "text": _join_record_lines(pending_lines + head) if head else "",
            }
        )
        pending_lines = tail if head else pending_lines + tail
        is_header = is_header and not head
    return pa.Table.from_pylist(
        [*boundary_records, {"text": None}] if pending_lines else boundary_records,
        _BOUNDARY_RECORDS_SCHEMA,
    )
