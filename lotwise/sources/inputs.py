"""Readers for the `properties_<year>` and `train_<year>` input tables, in Parquet or CSV format."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lotwise import scratch
from lotwise.functions.columns import require_columns
from lotwise.functions.parsing import COMMON_CSV_FORMAT, CsvFormat
from lotwise.operators.unions import union_with_tag
from lotwise.schema import SALES_SCHEMA, SNAPSHOT_YEAR, SNAPSHOT_SCHEMA, YEARS
from lotwise.sources import files
from lotwise.sources.csv_files import read_csv

_LINEAGE_FILE = "_origin.json"


def expand_two_digit_year(year: int) -> int:
    """Map years 0-99 to 2000-2099, leaving other years unchanged."""
    return year + 2000 if year in range(100) else year


@dataclass(frozen=True)
class YearlyInput:
    """An input dataset with one file or folder per year, named `<stem>_<year>.parquet` or `.csv`.

    Incremental deliveries land as raw CSV lines in the Parquet table `deliveries`.
    """

    stem: str
    schema: StructType
    deliveries: str

    def parquet_name(self, year: int) -> str:
        """Return the Parquet file or folder name for a year."""
        return f"{self.stem}_{expand_two_digit_year(year)}.parquet"

    def find(self, spark: SparkSession, folder: str, year: int) -> str:
        """Return the path of a year's table, preferring Parquet to CSV."""
        candidates = [
            f"{folder}/{self.parquet_name(year)}",
            f"{folder}/{self.stem}_{expand_two_digit_year(year)}.csv",
        ]
        for path in candidates:
            if files.exists(spark, path):
                return path
        raise FileNotFoundError(
            f"Missing input: found neither {' nor '.join(candidates)}."
        )

    def read_year(
        self,
        spark: SparkSession,
        folder: str,
        year: int,
        csv_format: CsvFormat = COMMON_CSV_FORMAT,
    ) -> DataFrame:
        """Read one year's table. The schema's columns are required; extra columns pass through."""
        path = self.find(spark, folder, year)
        df = (
            read_csv(spark, path, self.schema, csv_format)
            if path.endswith(".csv")
            else spark.read.parquet(path)
        )
        require_columns(df, self.schema.names, path)
        return df

    def convert(
        self,
        spark: SparkSession,
        folder: str,
        year: int,
        target_folder: str,
        csv_format: CsvFormat,
    ) -> None:
        """Copy a year's table to the input folder `target_folder` as Parquet, preserving its `origin`."""
        target_path = f"{target_folder}/{self.parquet_name(year)}"
        self.read_year(spark, folder, year, csv_format).write.parquet(target_path)
        files.write_json(
            spark,
            f"{target_path}/{_LINEAGE_FILE}",
            {"origin": self.origin(spark, folder, year)},
        )

    def origin(self, spark: SparkSession, folder: str, year: int) -> list:
        """Return the source fingerprint of a year's table, which outputs record for lineage."""
        path = self.find(spark, folder, year)
        if files.exists(spark, f"{path}/{_LINEAGE_FILE}"):
            return files.read_json(spark, f"{path}/{_LINEAGE_FILE}")["origin"]
        return files.fingerprint(spark, path)

    def read(
        self,
        spark: SparkSession,
        folder: str,
        years: Sequence[int] = YEARS,
        csv_format: CsvFormat = COMMON_CSV_FORMAT,
    ) -> DataFrame:
        """Read and union the tables for `years`, with each file's year as `snapshot_year`.

        Jobs scan their inputs several times, so CSV is parsed once and materialized as Parquet in the scratch folder.
        """
        dfs_by_year = {
            expand_two_digit_year(year): self.read_year(spark, folder, year, csv_format)
            for year in years
        }
        union_df = union_with_tag(SNAPSHOT_YEAR, dfs_by_year)
        has_csv = any(self.find(spark, folder, year).endswith(".csv") for year in years)
        return scratch.materialize(union_df, self.stem) if has_csv else union_df

    def stream(
        self,
        spark: SparkSession,
        folder: str,
        years: Sequence[int] = YEARS,
        files_per_batch: int | None = None,
    ) -> DataFrame:
        """Stream the Parquet files for `years`, with the declared schema and `snapshot_year`.

        Each year's file or folder must exist, though a folder may still be empty.
        """
        for year in years:
            if (path := self.find(spark, folder, year)).endswith(".csv"):
                raise ValueError(
                    f"Streams follow Parquet files only; convert {path} first."
                )
        options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        reader = spark.readStream.schema(self.schema).options(**options)
        # A literal path must be a folder, whereas a glob pattern also matches a single file.
        streams = {
            expand_two_digit_year(year): reader.parquet(
                f"{folder}/{{{self.parquet_name(year)}}}"
            )
            for year in years
        }
        return union_with_tag(SNAPSHOT_YEAR, streams)

    def delivered_lines(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the raw CSV lines of all incremental deliveries."""
        return spark.read.parquet(f"{folder}/{self.deliveries}.parquet")


SNAPSHOTS = YearlyInput("properties", SNAPSHOT_SCHEMA, "property_csv_lines")
SALES = YearlyInput("train", SALES_SCHEMA, "train_csv_lines")
