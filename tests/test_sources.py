"""Test CSV ingestion and atomic table writes.

The malformed CSV data in these tests is synthetic.
"""

import csv
import itertools
from datetime import date
from functools import partial
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from lotwise.functions.columns import categorical_columns
from lotwise.operators.encoding import mark_categorical
from lotwise.operators.ranking import latest_per_key
from lotwise.schema import SNAPSHOT_SCHEMA
from lotwise.settings import Settings
from lotwise.sources import csv_blocks
from lotwise.sources.csv_files import read_csv
from lotwise.sources.inputs import SALES
from lotwise.sources.store import KeyedTable, StoredTable
from lotwise.sources.typed_csv import read_typed_csv, write_typed_csv
from tests.support import get_physical_plan, collect_sorted_rows, stopping_before_finish


def test_read_csv_applies_schema_by_name_and_infers_other_types(spark, tmp_path):
    path = tmp_path / "parcels.csv"
    path.write_text(
        "units,propertyzoningdesc,parcelid,fips,pools,owner.name,blank\n"
        '1,0100,7,06037,2,"A ""B"", C\\",\n'
        '2," two\nlines ",8,NA,,NULL,\n'
    )
    df = read_csv(spark, str(path), SNAPSHOT_SCHEMA)
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "string",
        "bigint",
        "double",
        "double",
        "string",
        "double",
    ]
    assert sorted(df.collect()) == [
        (1, "0100", 7, 6037, 2, 'A "B", C\\', None),
        (2, " two\nlines ", 8, None, None, None, None),
    ]


@pytest.fixture
def tiny_blocks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", 101)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("block_bytes", [7, 30, 1_000_000])
def test_parsed_rows_are_independent_of_block_size(
    spark, tmp_path, tiny_blocks, block_bytes
):
    spark.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    text = 'id,a,b\r\n1,6" pipe,x\r\n2,"p\r\n\n3,no,row\n""q"",\nr",y\n\n4,8" pipe,"\n"\r\n5,z,9"'
    (tmp_path / "pipes.csv").write_bytes(text.encode("utf-8-sig"))
    assert collect_sorted_rows(read_csv(spark, str(tmp_path))) == [
        (1, '6" pipe', "x"),
        (2, 'p\r\n\n3,no,row\n"q",\nr', "y"),
        (4, '8" pipe', "\n"),
        (5, "z", '9"'),
    ]
    assert "Exchange" not in get_physical_plan(
        csv_blocks.read_records(spark, str(tmp_path))
    )


def test_block_size_change_between_passes_raises(spark, tmp_path, tiny_blocks):
    (tmp_path / "ones.csv").write_text("a\n" + "1\n" * 200)
    records_df = csv_blocks.read_records(spark, str(tmp_path))
    spark.conf.set("spark.sql.files.maxPartitionBytes", 202)
    with pytest.raises(PySparkException, match="changed while they were read"):
        records_df.collect()


def test_null_markers_and_date_format_are_configurable(spark, tmp_path):
    header = "parcelid,transactiondate,logerror\n"
    (tmp_path / "train_2016.csv").write_text(
        f"{header}1,2016-01-02 00:00:00,nan\n2,N/A,null\n"
    )
    (tmp_path / "train_2017.csv").write_text(f"{header}3,02.01.2017,?\n")
    defaults = Settings(str(tmp_path), "", [16])
    custom = Settings(
        str(tmp_path), "", [17], null_words=["?"], date_format="dd.MM.yyyy"
    )
    assert collect_sorted_rows(defaults.sales(spark)) == [
        (2016, 1, date(2016, 1, 2), None),
        (2016, 2, None, None),
    ]
    assert collect_sorted_rows(custom.sales(spark)) == [
        (2017, 3, date(2017, 1, 2), None)
    ]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
@pytest.mark.parametrize(
    "texts", [["plain", 'a "b", c'], ["plain", "a\nb", '"\n\n"x"\n1,2,3\n', "é\r\n,"]]
)
def test_reads_files_spanning_multiple_blocks(
    spark, tmp_path, tiny_blocks, texts, ending
):
    rows = [
        (key, *pair)
        for key, pair in enumerate(list(itertools.product(texts, repeat=2)) * 6)
    ]
    for part in (0, 1):
        with (tmp_path / f"part_{part}.csv").open(
            "w", newline="", encoding="utf-8"
        ) as file:
            csv.writer(file, lineterminator=ending).writerows(
                [("id", "first", "second"), *rows[part::2], ()]
            )
    df = read_csv(spark, str(tmp_path))
    assert collect_sorted_rows(df) == rows


@pytest.mark.parametrize(
    ("contents", "complaint"),
    [
        (['a\n"1\n2\n'], "left open"),
        (['a\n"' + "1\n" * 500 + '"\n'], "left open"),
        (["a,b\n", "b,a\n"], "headers"),
    ],
    ids=["unclosed", "runaway", "swapped"],
)
def test_read_csv_rejects_unclosed_quotes_oversized_records_and_mismatched_headers(
    spark, tmp_path, monkeypatch, tiny_blocks, contents, complaint
):
    monkeypatch.setattr(csv_blocks, "MAX_RECORD_LINES", 400)
    for part, content in enumerate(contents):
        (tmp_path / f"part_{part}.csv").write_text(content)
    with pytest.raises(ValueError, match=complaint):
        read_csv(spark, str(tmp_path))


@pytest.mark.parametrize(
    "record", ["1,2016-01-01,much", "1,2016-02-30,0", "1,2016-01-01"]
)
def test_malformed_record_fails_job(spark, tmp_path, record):
    (tmp_path / "train_2016.csv").write_text(
        f"parcelid,transactiondate,logerror\n{record}\n"
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="is not a|MALFORMED"):
        SALES.read(spark, str(tmp_path), [2016]).collect()


def test_yearly_files_are_unioned_by_name(spark, tmp_path):
    (tmp_path / "train_2016.csv").write_text(
        "parcelid,logerror,transactiondate\n1,0.5,2016-01-02\n"
    )
    (tmp_path / "train_2017.csv").write_text(
        "transactiondate,agent,logerror,parcelid\n2016-12-31,x,,2\n"
    )
    assert collect_sorted_rows(SALES.read(spark, str(tmp_path), [16, 2017])) == [
        (2016, 1, 0.5, date(2016, 1, 2), None),
        (2017, 2, None, date(2016, 12, 31), "x"),
    ]


def test_errors_report_missing_files_and_columns(spark, tmp_path):
    (tmp_path / "train_2016.csv").write_text("parcelid\n1\n")
    with pytest.raises(ValueError, match="lacks the columns transactiondate, logerror"):
        SALES.read(spark, str(tmp_path), [2016])
    with pytest.raises(FileNotFoundError, match="train_2017.csv"):
        SALES.read(spark, str(tmp_path), [2017])


def test_typed_csv_round_trip_preserves_values_types_and_categorical_metadata(
    spark, tmp_path
):
    texts = [
        None,
        "",
        " ",
        "%",
        "%25",
        "NULL",
        '""',
        'a"b,\\',
        "\r\n",
        "\0",
        "#1",
        "007",
        "é",
    ]
    numbers = [None, 0.1 + 0.2, 5e-324, 1.7976931348623157e308]
    rows = [
        (text, key, numbers[key % 4], date(2016, 1, key + 1))
        for key, text in enumerate(texts)
    ]
    df = spark.createDataFrame(
        [*rows, (None,) * 4], "text string, code int, number double, day date"
    )
    write_typed_csv(mark_categorical(df, ["text", "code"]), str(tmp_path))
    restored_df = read_typed_csv(spark, str(tmp_path))
    assert restored_df.dtypes == df.dtypes
    assert collect_sorted_rows(restored_df) == collect_sorted_rows(df)
    assert categorical_columns(restored_df) == ["text", "code"]


def test_interrupted_write_leaves_table_unchanged(spark, tmp_path, monkeypatch):
    table = StoredTable(spark, f"{tmp_path}/numbers", partition_by=["odd"])
    df = mark_categorical(spark.range(2).selectExpr("int(id % 2) AS odd", "id"), ["id"])
    with stopping_before_finish(monkeypatch, "numbers"):
        table.replace(df)
    with pytest.raises(FileNotFoundError, match="no finished output"):
        table.read()

    table.replace(df)
    with stopping_before_finish(monkeypatch, "numbers"):
        table.append(df)
    table.append(df.filter("id = 1"))
    assert collect_sorted_rows(table.read()) == [(0, 0), (1, 1), (1, 1)]
    table.replace(df)
    assert collect_sorted_rows(table.read()) == [(0, 0), (1, 1)]
    assert categorical_columns(table.read()) == ["id"]


def test_append_compacts_parts_and_retains_files_from_previous_runs(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(StoredTable, "PARTS_PER_MERGE", 3)
    previous_run_table, table = (
        StoredTable(spark, f"{tmp_path}/numbers", partition_by=["odd"])
        for _ in range(2)
    )
    batches = [
        spark.range(i, i + 1).selectExpr("int(id % 2) AS odd", "id") for i in range(11)
    ]
    for batch_df in batches[:2]:
        previous_run_table.append(batch_df)
    previous_files = set(tmp_path.rglob("*.parquet"))
    for batch_df in batches[2:9]:
        table.append(batch_df)
    with stopping_before_finish(monkeypatch, "numbers"):
        table.append(batches[9])
    assert table.read().count() == 9

    for batch_df in batches[9:]:
        table.append(batch_df)
    assert sorted(table.read().collect()) == sorted((i % 2, i) for i in range(11))
    assert len(table.current().notes["parts"]) == 3
    assert previous_files <= set(tmp_path.rglob("*.parquet"))
    assert len(list(tmp_path.rglob("_finished.json"))) == 4


def make_keyed_table(spark, folder):
    return KeyedTable(
        spark,
        str(folder),
        ["key"],
        partial(latest_per_key, key=["key"], order=["version"]),
    )


def test_upserts_merge_on_write_and_read_without_shuffle(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path)
    for rows in [[], [(1, 1), (2, 1)], [(2, 3), (3, 1), (3, 2)], [(2, 2)], [(2, 3)]]:
        table.upsert(spark.createDataFrame(rows, "key int, version int"))
    assert collect_sorted_rows(table.read()) == [(1, 1), (2, 3), (3, 2)]
    assert "Exchange" not in get_physical_plan(table.read())


def test_upsert_scales_bucket_count_and_rewrites_only_affected_buckets(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "BUCKET_ROWS", 20)
    previous_run_table = make_keyed_table(spark, tmp_path)
    table = make_keyed_table(spark, tmp_path)
    for num_rows in (10, 160):
        previous_run_table.upsert(
            spark.range(num_rows).selectExpr("id AS key", "0 AS version")
        )
    assert table.current().notes["buckets"] == 8
    previous_files = set(tmp_path.rglob("*.parquet"))

    for version in range(1, 9):
        update_df = spark.range(1).selectExpr("7 AS key", f"{version} AS version")
        table.upsert(update_df)
    assert previous_files <= set(tmp_path.rglob("*.parquet"))
    assert len(set(tmp_path.rglob("*.parquet")) - previous_files) == 2
    assert collect_sorted_rows(table.read()) == [
        (key, 8 if key == 7 else 0) for key in range(160)
    ]
    assert len(table.read_around(update_df).inputFiles()) == 1
