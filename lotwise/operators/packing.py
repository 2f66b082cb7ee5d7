"""Lossless bit packing to reduce the shuffle size of wide tables.

A shuffled row uses eight bytes per column, although counts, codes and years need only a few bits.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegralType,
    StructField,
    StructType,
)

from lotwise.functions.columns import column, quoted

_WORD_BITS = 63
# A double represents every integer up to this limit exactly.
_MAX_PACKED_VALUE = 2**52


@dataclass(frozen=True)
class _BitField:
    """A column's bit range in a packed word. Stores 0 for null, otherwise the value minus `offset`."""

    word: str
    shift: int
    bits: int
    offset: int

    def write(self, name: str) -> str:
        return f"shiftleft(coalesce(bigint({quoted(name)}) - ({self.offset}L), 0L), {self.shift})"

    def read(self, field: StructField) -> Column:
        value = expr(
            f"nullif(shiftright({self.word}, {self.shift}) & {2**self.bits - 1}L, 0L) + ({self.offset}L)"
        )
        return value.cast(field.dataType).alias(field.name, metadata=field.metadata)


@dataclass(frozen=True)
class Packing:
    """A layout for packing integer-valued columns into longs. Only valid for the data it was fitted on."""

    schema: StructType
    places: Mapping[str, _BitField]

    @classmethod
    def fit(cls, df: DataFrame, keep: Sequence[str]) -> "Packing":
        """Compute the layout from the numeric column ranges in one full scan. Columns in `keep` are not packed."""
        numeric_fields = [
            field
            for field in df.schema
            if isinstance(field.dataType, (IntegralType, FloatType, DoubleType))
        ]
        candidate_cols = [
            field.name for field in numeric_fields if field.name not in keep
        ]
        ranges = (
            df.agg(*map(_integer_range, candidate_cols)).first()
            if candidate_cols
            else []
        )
        bit_fields, word_index, used_bits = {}, 0, 0
        for name, (low, high) in zip(candidate_cols, ranges):
            if abs(low) < _MAX_PACKED_VALUE and abs(high) < _MAX_PACKED_VALUE:
                offset = int(low) - 1
                bit_width = (int(high) - offset).bit_length()
                if used_bits + bit_width > _WORD_BITS:
                    word_index, used_bits = word_index + 1, 0
                bit_fields[name] = _BitField(
                    f"_packed_{word_index}", used_bits, bit_width, offset
                )
                used_bits += bit_width
        return cls(df.schema, bit_fields)

    def pack(self, df: DataFrame) -> DataFrame:
        """Replace the integer-valued columns with bit-packed long columns."""
        exprs_by_word = {}
        for name, bit_field in self.places.items():
            exprs_by_word.setdefault(bit_field.word, []).append(bit_field.write(name))
        passthrough_cols = [
            quoted(name) for name in self.schema.names if name not in self.places
        ]
        return df.selectExpr(
            *passthrough_cols,
            *(
                f"{' | '.join(exprs)} AS {word}"
                for word, exprs in exprs_by_word.items()
            ),
        )

    def unpack(self, df: DataFrame) -> DataFrame:
        """Restore the original columns, including their order, types and categorical metadata."""
        return df.select(
            [
                (
                    self.places[field.name].read(field)
                    if field.name in self.places
                    else column(field.name)
                )
                for field in self.schema
            ]
        )


def _integer_range(name: str) -> Column:
    """Aggregate a column's min and max. The max is infinite if any value is fractional or -0.0, which a long cannot store."""
    value = f"double({quoted(name)})"
    is_non_integer = (
        f"{value} != rint({value}) OR ({value} = 0 AND pow({value}, -1) < 0)"
    )
    return expr(
        f"array(coalesce(min({value}), 0), coalesce(max(if({is_non_integer}, double('inf'), {value})), 0))"
    )
