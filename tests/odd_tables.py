"""Copies of the sample tables with edge-case rows appended, or with all rows removed.

All rows defined here, including the malformed CSV lines, are synthetic test data.
"""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import TABLES

EDGE_CASE_START_ID = 9_000_000_000_000_000_001
MODEL_TABLES = ["area_centres", "model_nodes"]

_EDGE_CASE_STRINGS = [
    "",
    " ",
    "NULL",
    "NA",
    "%",
    "%0A",
    '"',
    "a,b",
    "a\\",
    "line\r\nbreak",
    "#x",
    "é",
    "é",
    "\U0001f3e0",
    "￮",
]
_EDGE_CASE_NUMERIC_STRINGS = [
    "1e3",
    " -.5 ",
    "5.",
    "+7",
    "1d",
    "Infinity",
    "NaN",
    "1e999",
    "0x10",
    "1\n",
    "\t1",
    "١",
    "60371066 007 ",
]


def _make_edge_case_parcels(year: int) -> list[dict]:
    colocated_parcel = {
        "latitude": 34_000_000.0,
        "longitude": -118_000_000.0,
        "calculatedfinishedsquarefeet": 700.0,
    }
    rows = [
        {},
        {
            "latitude": 0.0,
            "longitude": -0.0,
            "taxvaluedollarcnt": 1.0,
            "regionidzip": -0.0,
            "taxamount": 0.0,
        },
        {
            "latitude": -0.0,
            "longitude": 0.0,
            "taxvaluedollarcnt": 3.0,
            "regionidzip": 0.0,
            "taxamount": 0.0,
        },
        {
            "latitude": 34_000_000.0,
            "regionidzip": 1.5,
            "roomcnt": 0.5,
            "calculatedfinishedsquarefeet": 0.0,
        },
        {
            "bathroomcnt": -1.0,
            "calculatedbathnbr": -9.0,
            "garagecarcnt": 0.0,
            "garagetotalsqft": 0.0,
            "fips": 6037.5,
        },
        {
            "storytypeid": 1e12,
            "heatingorsystemtypeid": -1.0,
            "lotsizesquarefeet": 1e15,
            "yearbuilt": float(year),
        },
        *(
            {**colocated_parcel, "taxvaluedollarcnt": 1000.0 * i if i % 3 else None}
            for i in range(20)
        ),
        *(
            {"propertyzoningdesc": text, "hashottuborspa": text}
            for text in _EDGE_CASE_STRINGS
        ),
        *(
            {
                "fireplaceflag": text,
                "censustractandblock": text,
                "rawcensustractandblock": "7",
            }
            for text in _EDGE_CASE_NUMERIC_STRINGS
        ),
        *(
            {"propertycountylandusecode": code}
            for code in _EDGE_CASE_STRINGS[-2:]
            for _ in range(300 if year == 2016 else 1)
        ),
    ]
    return [
        {"parcelid": EDGE_CASE_START_ID + i, **row} for i, row in enumerate(rows)
    ] + [{"parcelid": -year}]


def _make_edge_case_sales(year: int) -> list[dict]:
    sales = [
        *(
            (EDGE_CASE_START_ID + i, 0.01 * i, date(year, 10 + i % 3, 1))
            for i in range(60)
        ),
        *[(EDGE_CASE_START_ID + 7, 0.4, date(year, 11, 30))] * 100,
        (EDGE_CASE_START_ID, None, None),
        (EDGE_CASE_START_ID, None, None),
        (EDGE_CASE_START_ID, -0.4, None),
        (EDGE_CASE_START_ID + 1, None, date(1999, 12, 31)),
        (-2016, 0.0, date(2016, 2, 29)),
        (0, 0.1, date(year, 12, 31)),
    ]
    return [
        dict(zip(["parcelid", "logerror", "transactiondate"], sale)) for sale in sales
    ]


def make_csv_line_rows(lines_by_file: dict[str, list[str | None]]) -> list[dict]:
    """Build one row per CSV line, numbered from 1 within each file. A None entry skips that line number."""
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for file_name, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, start=1)
        if text is not None
    ]


_EDGE_CASE_ROWS = {
    "properties_2016": _make_edge_case_parcels(2016),
    "properties_2017": _make_edge_case_parcels(2017),
    "train_2016": _make_edge_case_sales(2016),
    "train_2017": _make_edge_case_sales(2017),
    "property_csv_lines": make_csv_line_rows(
        {
            "odd/properties_2016.csv": [
                'taxamount,"parcelid",propertyzoningdesc,taxamount,remark',
                f'1e2, +{EDGE_CASE_START_ID} ,"a ""b"", c\\",x,',
                f'"NA",{EDGE_CASE_START_ID},"",x,',
                "1e999,1,,,",
                "1d,2,,,",
                "1-2,3,,,",
                " ,4,,,",
                "5.,9223372036854775808,,,",
                '6,6,a"b,,',
                '7,7,"a"b,,',
                f'8,8,"{"long, " * 5000}",,',
            ],
            "odd/headless_2017.csv": [None, "1,2"],
            "odd/header_only_2017.csv": ["parcelid,taxamount"],
            "odd/other_year_1999.csv": ["parcelid", "5", "NULL", "5.0"],
        }
    ),
    "train_csv_lines": make_csv_line_rows(
        {
            "odd/train_2017.csv": [
                "transactiondate,parcelid",
                f" 2016-02-29 ,{EDGE_CASE_START_ID}",
                "2017-02-29,1",
                "2017-1-1,1",
                "2017-01-01T00:00,1",
                "transactiondate,parcelid",
                ",1",
            ],
            "odd/broken_header_2016.csv": ['"parcelid,logerror', "1,0.1"],
        }
    ),
    "area_centres": [
        {"area_id": 1000, "latitude": 34_000_000.0, "longitude": -118_000_001.0},
        {"area_id": -5, "latitude": 34_000_001.0, "longitude": -118_000_000.0},
    ],
    "model_nodes": [
        dict(
            zip(["tree_id", "node_no", "feature_name", "threshold", "node_value"], node)
        )
        for node in [
            (100, 1, "unheard_of", 0.0, 0.25),
            (100, 2, "month", 10.5, 0.125),
            (100, 5, None, 0.0, 0.0625),
            (100, 10, None, 0.0, 0.03125),
            (100, 9, None, 0.0, 7.0),
            (101, 1, None, 0.0, -0.125),
        ]
    ],
}


def write_edge_case_tables(source_dir: str, target_dir: Path) -> str:
    """Copy the tables in `source_dir` to `target_dir`, appending edge-case rows to each."""
    for name in TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        edge_case_rows = pa.Table.from_pylist(_EDGE_CASE_ROWS[name], table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_case_rows]), target_dir / f"{name}.parquet"
        )
    return str(target_dir)


def write_empty_tables(source_dir: str, target_dir: Path) -> str:
    """Copy the model tables in `source_dir` in full, and only the schemas of the other tables."""
    for name in TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        pq.write_table(
            table if name in MODEL_TABLES else table.slice(0, 0),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)
