"""Hyperparameters, defaults and search grids for the two learners."""

import itertools
from collections.abc import Mapping
from dataclasses import dataclass, fields, replace

BOOSTED = "boosted"
TARGET_ENCODED = "target_encoded"


@dataclass(frozen=True)
class Parameters:
    """Hyperparameters for one training run.

    `boosted` uses native categorical splits and treats levels with fewer than `min_level_rows` training rows as
    unseen. `target_encoded` first replaces each category with its mean label, shrunk towards the global mean with
    a prior weight of `smoothing` rows. `patience` is the number of rounds without validation improvement before
    early stopping.
    """

    learner: str
    rounds: int
    learning_rate: float
    patience: int
    max_leaves: int
    min_leaf_rows: int
    max_depth: int | None = None
    max_bins: int = 255
    feature_share: float = 1.0
    row_share: float = 1.0
    smoothing: float = 17.0
    seed: int = 42
    min_level_rows: int = 1

    def __post_init__(self):
        min_values = dict.fromkeys(
            ["rounds", "patience", "min_leaf_rows", "min_level_rows"], 1
        )
        min_values |= {"max_leaves": 2, "max_bins": 2, "smoothing": 0}
        for name, min_value in min_values.items():
            if getattr(self, name) < min_value:
                raise ValueError(
                    f"{name} must be at least {min_value}, not {getattr(self, name)}."
                )
        for name in ("learning_rate", "feature_share", "row_share"):
            if not 0 < getattr(self, name) <= 1:
                raise ValueError(
                    f"{name} must be above 0 and at most 1, not {getattr(self, name)}."
                )

    @property
    def preparation(self) -> tuple[str, int, float, int]:
        """Return the parameters that affect feature preprocessing. The rest only affect tree training."""
        return self.learner, self.max_bins, self.smoothing, self.min_level_rows

    @property
    def depth(self) -> int:
        """Return the maximum depth allowed by `max_leaves` and `max_depth`, as Spark ML grows trees level-wise."""
        depth_limit = self.max_leaves.bit_length() - 1
        return (
            depth_limit if self.max_depth is None else min(depth_limit, self.max_depth)
        )


PARAMETER_SCHEMA = (
    "learner string, rounds int, learning_rate double, patience int, max_leaves int, min_leaf_rows int, "
    "max_depth int, max_bins int, feature_share double, row_share double, smoothing double, seed bigint, "
    "min_level_rows int"
)

DEFAULTS = {
    BOOSTED: Parameters(
        BOOSTED,
        rounds=2000,
        learning_rate=0.002,
        patience=50,
        max_leaves=191,
        min_leaf_rows=190,
        feature_share=0.3,
        row_share=0.7,
    ),
    TARGET_ENCODED: Parameters(
        TARGET_ENCODED,
        rounds=20_000,
        learning_rate=0.02,
        patience=500,
        max_leaves=64,
        min_leaf_rows=150,
    ),
}


def parameter_grid(
    learner: str, search_space: Mapping[str, object]
) -> list[Parameters]:
    """Return the Cartesian product of `search_space` in input order, using the learner's defaults for the rest."""
    if learner not in DEFAULTS:
        raise ValueError(
            f"Unknown learner {learner!r}; choose from {', '.join(DEFAULTS)}."
        )
    valid_names = [
        field.name for field in fields(Parameters) if field.name != "learner"
    ]
    if unknown_names := [name for name in search_space if name not in valid_names]:
        raise ValueError(
            f"Unknown parameters {', '.join(unknown_names)}; choose from {', '.join(valid_names)}."
        )
    choices = [
        values if isinstance(values, (list, tuple)) else [values]
        for values in search_space.values()
    ]
    if not all(choices):
        raise ValueError("Every parameter needs at least one value.")
    return [
        replace(DEFAULTS[learner], **dict(zip(search_space, combo)))
        for combo in itertools.product(*choices)
    ]
