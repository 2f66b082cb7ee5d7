"""Categorical encoders: fixed-list ordinal, min-shift and one-hot."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, map_from_arrays, when

from lotwise.functions.columns import categorical, categorical_columns, column, quoted
from lotwise.operators.joins import join_lookup
from lotwise.operators.sizing import collect_bounded

MISSING_CODE = -1
MAX_INDICATORS = 10_000


def mark_categorical(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Mark columns as categorical without changing their values."""
    return table.withColumns({name: categorical(name, name) for name in columns})


def encode_fixed_lists(
    table: DataFrame, code_lists: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Replace each value with its index in the column's code list: -1 for null, the list's length if unknown."""
    codes = {
        name: when(column(name).isNull(), MISSING_CODE).otherwise(
            coalesce(
                _category_index(name, [float(code) for code in categories]),
                lit(len(categories)),
            )
        )
        for name, categories in code_lists.items()
    }
    return table.withColumns(
        {name: categorical(code, name) for name, code in codes.items()}
    )


def _category_index(name: str, categories: Sequence) -> Column:
    """Return the value's zero-based index in `categories`, or null if the value is null or unknown."""
    if not categories:
        return lit(None).cast("int")
    return map_from_arrays(
        lit(np.array(categories)), lit(np.arange(len(categories), dtype=np.int32))
    )[column(name)]


def encode_min_shift(
    table: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Add `<name>_code`: the value's offset from its group minimum, rounded down, or -1 for null."""
    group_mins = table.groupBy(*by).agg(*(F.min(c).alias(f"_min_{c}") for c in columns))
    codes = {
        f"{c}_code": coalesce(floor(col(c) - col(f"_min_{c}")), lit(MISSING_CODE))
        for c in columns
    }
    return (
        join_lookup(table, group_mins, by, match_nulls=True)
        .withColumns({name: categorical(code, name) for name, code in codes.items()})
        .drop(*(f"_min_{c}" for c in columns))
    )


@dataclass(frozen=True)
class OneHotLayout:
    """One-hot layout for categorical columns: each column's levels in ascending order, then optionally null."""

    levels: Mapping[str, Sequence]
    null_indicator: bool = True

    @classmethod
    def fit(
        cls,
        table: DataFrame,
        columns: Sequence[str] | None = None,
        null_indicator: bool = True,
    ) -> "OneHotLayout":
        """Collect the distinct levels of `columns` in one pass. Defaults to the columns marked as categorical."""
        columns = categorical_columns(table) if columns is None else list(columns)
        if not columns:
            return cls({}, null_indicator)
        # Each grouping set populates one column and leaves the others null.
        level_counts = table.groupingSets(
            [[name] for name in columns], *columns
        ).count()
        levels = collect_bounded(
            level_counts,
            MAX_INDICATORS,
            "levels, too many for a column each; use a vocabulary",
        )
        return cls(
            {name: sorted(levels[name].drop_null().to_pylist()) for name in columns},
            null_indicator,
        )

    @property
    def names(self) -> list[str]:
        """Return all indicator column names, ordered by source column."""
        return [_indicator_name(name, level) for name, level in self._indicators()]

    def widen(self, table: DataFrame) -> DataFrame:
        """Replace the categorical columns with their 0/1 indicator columns."""
        other_cols = [name for name in table.columns if name not in self.levels]
        if len({name.lower() for name in [*other_cols, *self.names]}) < len(
            other_cols
        ) + len(self.names):
            raise ValueError(
                "Some indicators would share a name with another column; encode the levels first."
            )
        indicator_exprs = [
            f"int({quoted(f'_{name}_slot')} <=> {index}) AS {quoted(_indicator_name(name, level))}"
            for index, (name, level) in enumerate(self._indicators())
        ]
        slots = {f"_{name}": slot for name, slot in self.slots().items()}
        return table.withColumns(slots).selectExpr(
            *map(quoted, other_cols), *indicator_exprs
        )

    def slots(self) -> dict[str, Column]:
        """Return the sparse form of `widen`: the index of each column's active indicator, or null if there is none."""
        slots, offset = {}, 0
        for name, levels in self.levels.items():
            level_index = _category_index(name, levels)
            if self.null_indicator:
                level_index = when(column(name).isNull(), len(levels)).otherwise(
                    level_index
                )
            slots[f"{name}_slot"] = offset + level_index
            offset += len(levels) + self.null_indicator
        return slots

    def _indicators(self) -> list[tuple[str, object]]:
        null_level = [None] if self.null_indicator else []
        return [
            (name, level)
            for name, levels in self.levels.items()
            for level in [*levels, *null_level]
        ]


def _indicator_name(name: str, level: object) -> str:
    if isinstance(level, float) and level.is_integer():
        level = int(level)
    return f"{name}_{'null' if level is None else level}".replace(".", "_")
