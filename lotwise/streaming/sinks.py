"""Sinks that write micro-batches to stored tables with exactly-once semantics."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from lotwise.operators.ranking import latest_per_key
from lotwise.sources.store import KeyedTable, StoredTable

BatchWriter = Callable[[DataFrame, int], None]

_BATCH_ID = "batch_id"


def run_stream(
    stream_df: DataFrame,
    table: StoredTable,
    write_batch: BatchWriter,
    interval: str | None = None,
    mode: str = "append",
) -> DataFrame:
    """Pass each micro-batch to `write_batch`, and return the table once the query terminates.

    Without an `interval`, the query stops after processing all files available at startup. The checkpoint is in
    the table's folder, so the next run resumes from it. After a restart, the last batch may be replayed.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{table.path}/_stream"
    )
    writer.trigger(**trigger).foreachBatch(write_batch).start().awaitTermination()
    if table.latest() is None:
        write_batch(stream_df.sparkSession.createDataFrame([], stream_df.schema), -1)
    return table.read()


def appending(
    table: StoredTable, transform: Callable[[DataFrame], DataFrame] = lambda df: df
) -> BatchWriter:
    """Return a writer that appends each transformed batch. It commits the batch ID too, so replays are skipped."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if _is_new_batch(table, batch_id):
            table.append(transform(batch_df), batch_id=batch_id)

    return write_batch


def make_aggregating_writer(
    table: StoredTable, merge: Callable[[DataFrame | None, DataFrame], DataFrame]
) -> BatchWriter:
    """Return a writer that uses `merge` to combine the stored aggregates, if any, with each batch, skipping replays."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if _is_new_batch(table, batch_id):
            table.replace(
                merge(table.read() if table.latest() else None, batch_df),
                batch_id=batch_id,
            )

    return write_batch


def _is_new_batch(table: StoredTable, batch_id: int) -> bool:
    version = table.latest()
    return version is None or version.notes[_BATCH_ID] < batch_id


def upsert_aggregates(
    aggregates: DataFrame, path: str, key: Sequence[str], interval: str | None = None
) -> DataFrame:
    """Upsert the changed groups of a streaming aggregation into the table at `path`, and return that table."""
    table = KeyedTable(
        aggregates.sparkSession,
        path,
        key,
        partial(latest_per_key, key=key, order=[_BATCH_ID]),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df.withColumn(_BATCH_ID, lit(batch_id).cast("bigint")))

    return run_stream(aggregates, table, write_batch, interval, mode="update").drop(
        _BATCH_ID
    )
