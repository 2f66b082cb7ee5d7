"""Settings shared by all jobs, optionally loaded from a JSON file."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lotwise.functions.parsing import COMMON_CSV_FORMAT, CsvFormat
from lotwise.modeling.parameters import BOOSTED, Parameters, parameter_grid
from lotwise.schema import DROP_GROUPS, OUTLIER_THRESHOLD, YEARS
from lotwise.sources.inputs import SALES, SNAPSHOTS, YearlyInput, expand_two_digit_year


@dataclass(frozen=True)
class Settings:
    """Input, output and model settings for a job. The README describes each setting."""

    input_folder: str
    output_folder: str
    years: Sequence[int] = YEARS
    strict: bool = False
    seed: int = 42
    null_words: Sequence[str] = COMMON_CSV_FORMAT.null_words
    date_format: str = COMMON_CSV_FORMAT.date_format

    area_count: int = 300
    area_model: str | None = None
    downcast: bool = False

    drop_groups: Sequence[str] = tuple(DROP_GROUPS)
    outlier_threshold: float | None = OUTLIER_THRESHOLD
    validation_share: float = 0.1
    learner: str = BOOSTED
    parameters: Mapping[str, object] = field(default_factory=dict)
    parallel_fits: int = 4
    min_level_sales: int = 100

    saved_model: str | None = None
    each_month: bool = False
    prediction_file: str | None = None

    delivery_years: Sequence[int] | None = None
    files_per_batch: int | None = None
    stream_interval: str | None = None

    def __post_init__(self):
        object.__setattr__(
            self,
            "years",
            tuple(sorted({expand_two_digit_year(year) for year in self.years})),
        )
        if not self.years:
            raise ValueError("Name at least one year.")
        if unknown_groups := [
            name for name in self.drop_groups if name not in DROP_GROUPS
        ]:
            raise ValueError(
                f"Unknown column groups {', '.join(unknown_groups)}; choose from {', '.join(DROP_GROUPS)}."
            )
        if not 0 <= self.validation_share < 1:
            raise ValueError(
                f"validation_share must be at least 0 and below 1, not {self.validation_share}."
            )
        self.parameter_grid()

    @classmethod
    def load(cls, path: str | None = None, **overrides) -> "Settings":
        """Read a JSON settings file, if one is given, and apply `overrides` to it."""
        values = {
            **(json.loads(Path(path).read_text(encoding="utf-8")) if path else {}),
            **overrides,
        }
        if unknown_keys := sorted(
            set(values) - {setting.name for setting in fields(cls)}
        ):
            raise ValueError(f"Unknown settings: {', '.join(unknown_keys)}.")
        if missing_keys := [
            name for name in ("input_folder", "output_folder") if name not in values
        ]:
            raise ValueError(f"Missing settings: {', '.join(missing_keys)}.")
        return cls(**values)

    @property
    def spelling(self) -> CsvFormat:
        """Return the null markers and date format of the CSV inputs."""
        return CsvFormat(self.null_words, self.date_format)

    def origins(self, spark: SparkSession, source: YearlyInput) -> dict[str, list]:
        """Return the input fingerprint of `source` for each configured year."""
        return {
            str(year): source.origin(spark, self.input_folder, year)
            for year in self.years
        }

    def snapshots(self, spark: SparkSession) -> DataFrame:
        """Read the parcel snapshots for all configured years into one DataFrame."""
        return SNAPSHOTS.read(spark, self.input_folder, self.years, self.spelling)

    def sales(self, spark: SparkSession) -> DataFrame:
        """Read the sales for all configured years. The snapshot year comes from the source file, not the sale date."""
        return SALES.read(spark, self.input_folder, self.years, self.spelling)

    def output(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.output_folder}/{name}"

    def parameter_grid(self) -> list[Parameters]:
        """Return every combination of the configured hyperparameter values."""
        return parameter_grid(self.learner, {"seed": self.seed, **self.parameters})

    def first_parameters(self) -> Parameters:
        """Return the first configured value of each hyperparameter, used when fitting a single model."""
        return self.parameter_grid()[0]
