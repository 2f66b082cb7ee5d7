"""Test that integer-valued columns are bit-packed and unpacked losslessly."""

import math
import re

import pytest

from lotwise.functions.columns import categorical_columns
from lotwise.operators.encoding import mark_categorical
from lotwise.operators.packing import Packing
from tests.support import collect_sorted_rows

# Synthetic edge-case values.
PACKABLE_COLUMNS = {
    "rooms double": [0.0, None, 12.0],
    "`odd.name` float": [-3.0, 2.0**24, None],
    "blank double": [None, None, None],
    "code int": [-(2**31), 2**31 - 1, None],
    "wide double": [1 - 2.0**52, 2.0**52 - 1, 0.0],
    "tiny byte": [-128, 127, None],
}
NON_PACKABLE_COLUMNS = {
    "id long": [1, 2, 3],
    "half double": [1.0, 2.5, 3.0],
    "signed_zero double": [0.0, -0.0, 1.0],
    "undefined double": [1.0, math.nan, None],
    "endless double": [-math.inf, 1.0, None],
    "huge long": [2**63 - 1, 2**63 - 2, None],
    "text string": ["007", "", None],
}


@pytest.fixture
def table(spark):
    columns = NON_PACKABLE_COLUMNS | PACKABLE_COLUMNS
    return mark_categorical(
        spark.createDataFrame(list(zip(*columns.values())), ", ".join(columns)),
        ["code"],
    )


def test_packs_only_integer_valued_columns_and_round_trips(table):
    packing = Packing.fit(table, keep=["id"])
    assert list(packing.places) == [
        "rooms",
        "odd.name",
        "blank",
        "code",
        "wide",
        "tiny",
    ]
    assert len(packing.pack(table).columns) == len(NON_PACKABLE_COLUMNS) + 2
    unpacked_df = packing.unpack(packing.pack(table).repartition(2))
    assert (unpacked_df.dtypes, categorical_columns(unpacked_df)) == (
        table.dtypes,
        ["code"],
    )
    assert repr(unpacked_df.orderBy("id").collect()) == repr(
        table.orderBy("id").collect()
    )


def test_round_trips_with_no_rows_or_no_packable_columns(table):
    for df in (table.select("id", "rooms").limit(0), table.select("id", "text")):
        packing = Packing.fit(df, keep=["id"])
        assert collect_sorted_rows(
            packing.unpack(packing.pack(df))
        ) == collect_sorted_rows(df)
