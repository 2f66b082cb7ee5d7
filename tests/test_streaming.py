"""Test streaming sink idempotency and input validation."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from lotwise.queries.defaults import saved_model_settings
from lotwise.sources.store import StoredTable
from lotwise.streaming import sales, sinks
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(
    "sink",
    [
        sinks.appending,
        lambda table: sinks.make_aggregating_writer(
            table, lambda acc, df: acc.union(df) if acc else df
        ),
    ],
)
def test_replayed_batch_is_skipped(spark, tmp_path, sink):
    table = StoredTable(spark, str(tmp_path))
    for batch_id in (0, 0, 1, 1):
        sink(table)(spark.range(batch_id, batch_id + 1), batch_id)
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]


def test_stream_rejects_missing_or_non_parquet_inputs(spark, tmp_path):
    settings = saved_model_settings(spark, str(tmp_path), years=[2016])
    with pytest.raises(FileNotFoundError, match="train_2016"):
        sales.run_label_stream(spark, settings)
    (tmp_path / "train_2016.csv").write_text(
        "parcelid,transactiondate,logerror\n1,2016-01-02,0\n"
    )
    with pytest.raises(ValueError, match="Parquet files only"):
        sales.run_label_stream(spark, settings)
