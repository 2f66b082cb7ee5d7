"""Versioned job outputs, stored as immutable numbered folders.

A version is committed only once its `_finished.json` marker exists, which is written last. Readers therefore see
the previous version until the next is complete, an interrupted job leaves no partial commit, and a
rerun replaces an output without deleting what earlier runs wrote. Each output expects one writer at a time.
"""

import math
import posixpath
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from lotwise import scratch
from lotwise.functions.columns import select_columns
from lotwise.operators.key_filter import split_by_keys
from lotwise.sources import files

_COMMIT_MARKER = "_finished.json"
_BUCKET_COLUMN = "key_bucket"
_VERSION_FOLDER_PATTERN = re.compile(r"output_version=(\d+)")


@dataclass(frozen=True)
class Version:
    """The folder and commit metadata of one output version."""

    folder: str
    notes: dict


class VersionedOutput:
    """The versions of one output, such as a model or a CSV export."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def is_started(self) -> bool:
        """Return whether any version exists, committed or not."""
        return bool(self._numbers())

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        for version_number in reversed(self._numbers()):
            marker_path = f"{self._folder(version_number)}/{_COMMIT_MARKER}"
            if files.exists(self.spark, marker_path):
                return Version(
                    self._folder(version_number),
                    files.read_json(self.spark, marker_path),
                )
        return None

    def current(self) -> Version:
        """Return the latest committed version, or raise `FileNotFoundError`."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(
                f"There is no finished output at {self.path}; run the job that makes it first."
            )
        return version

    @contextmanager
    def publish(self, **metadata) -> Iterator[Version]:
        """Yield a new version to write to, and commit it if the block exits without an exception."""
        version = Version(self._next_folder(), metadata)
        yield version
        files.write_json(
            self.spark, f"{version.folder}/{_COMMIT_MARKER}", version.notes
        )

    def note(self, **metadata) -> None:
        """Commit a metadata-only version."""
        files.write_json(
            self.spark, f"{self._next_folder()}/{_COMMIT_MARKER}", metadata
        )

    def _next_folder(self) -> str:
        return self._folder(max(self._numbers(), default=0) + 1)

    def _numbers(self) -> list[int]:
        matches = map(
            _VERSION_FOLDER_PATTERN.fullmatch, files.list_folder(self.spark, self.path)
        )
        return sorted(int(match[1]) for match in matches if match)

    def _folder(self, version_number: int) -> str:
        return f"{self.path}/output_version={version_number:06d}"


class StoredTable(VersionedOutput):
    """A versioned Parquet table that preserves column order, types and categorical metadata.

    A long-running writer, such as a stream, deletes folders it wrote once neither of the last two versions uses them.
    """

    PARTS_PER_MERGE = 16

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        super().__init__(spark, path)
        self.partition_by = list(partition_by)
        self._own_folders: dict[str, str] = {}

    def read(self) -> DataFrame:
        """Read the latest committed version of the table."""
        metadata = self.current().notes
        return self._scan(metadata["parts"], metadata["schema"])

    def replace(self, df: DataFrame, **metadata) -> DataFrame:
        """Overwrite the table with `df` and return the stored rows."""
        return self._write(df, [], df.schema.jsonValue(), metadata)

    def append(self, df: DataFrame, **metadata) -> None:
        """Append `df` atomically.

        Compaction is tiered: 16 appends are merged into one part, 16 of those parts into one, and so on.
        The part count and write amplification therefore grow logarithmically with the number of appends.
        """
        previous_version = self.latest()
        if previous_version is None:
            self.replace(df, **metadata)
            return
        parts = previous_version.notes["parts"]
        schema = previous_version.notes["schema"]
        num_retained = len(parts)
        tier_appends = metadata["appends"] = (
            previous_version.notes.get("appends", 0) + 1
        )
        while tier_appends % self.PARTS_PER_MERGE == 0:
            num_retained = num_retained - (self.PARTS_PER_MERGE - 1)
            tier_appends = tier_appends // self.PARTS_PER_MERGE
        if parts[num_retained:]:
            df = self._scan(parts[num_retained:], schema).unionByName(
                df, allowMissingColumns=True
            )
        self._write(df, parts[:num_retained], schema, metadata)
        self._remove_own_folders(but=parts)

    def _write(
        self, df: DataFrame, retained_parts: list[str], schema: dict, metadata: dict
    ) -> DataFrame:
        with self.publish(**metadata) as version:
            df.write.partitionBy(self.partition_by).parquet(version.folder)
            part = posixpath.basename(version.folder)
            version.notes.update(parts=[*retained_parts, part], schema=schema)
        self._own_folders[part] = version.folder
        return self._scan([part], schema)

    def _remove_own_folders(self, but: list[str]) -> None:
        for part in self._own_folders.keys() - {*but, *self.current().notes["parts"]}:
            file_system, stale_folder = files.resolve_hadoop_path(
                self.spark, self._own_folders.pop(part)
            )
            file_system.delete(stale_folder, True)

    def _scan(self, parts: list[str], schema_json: dict) -> DataFrame:
        schema = StructType.fromJson(schema_json)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return select_columns(
            reader.parquet(*(f"{self.path}/{part}" for part in parts)), schema.names
        )


class KeyedTable(StoredTable):
    """A hash-bucketed table with one row per key. An upsert rewrites only the affected buckets.

    `merge` reduces rows to one per key; it must be idempotent and order-independent,
    which makes replays safe. Reading is a plain scan.
    """

    BUCKET_ROWS = 2_000_000
    MAX_BUCKETS = 1 << 14

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        merge: Callable[[DataFrame], DataFrame],
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, partition_by)
        self.key = list(key)
        self.merge = merge

    def replace(self, df: DataFrame, **metadata) -> DataFrame:
        """Overwrite the table with `df` and return the stored rows. The row count determines the bucket count."""
        num_buckets = min(
            max(1, math.ceil(df.count() / self.BUCKET_ROWS)), self.MAX_BUCKETS
        )
        return self._write_buckets(
            df,
            [],
            {**metadata, "buckets": num_buckets, "schema": df.schema.jsonValue()},
        )

    def upsert(self, df: DataFrame, **metadata) -> None:
        """Upsert `df` by key. New columns are added to the schema and are null in all other rows.

        When several buckets are affected, existing rows with no key conflict are copied without a shuffle.
        The table is rebucketed once the rewritten buckets average more than twice their target size.
        """
        unchanged_df = None
        if previous_version := self.latest():
            df = scratch.checkpoint(df)
            previous_metadata = previous_version.notes
            affected_parts = self._parts_holding(df, previous_metadata)
            existing_df = self._scan(affected_parts, previous_metadata["schema"])
            if len(affected_parts) > 1:
                existing_df, unchanged_df = split_by_keys(
                    existing_df, self._repeated_keys(existing_df, df)
                )
            df = existing_df.unionByName(df, allowMissingColumns=True)
        else:
            affected_parts = []
            previous_metadata = {
                "parts": [],
                "buckets": 1,
                "schema": StructType().jsonValue(),
            }
        retained_parts = sorted(set(previous_metadata["parts"]) - set(affected_parts))
        merged_df = self.merge(df)
        existing_schema = StructType.fromJson(previous_metadata["schema"])
        metadata["schema"] = StructType(
            [*existing_schema, *merged_df.drop(*existing_schema.names).schema]
        ).jsonValue()
        written_df = self._write_buckets(
            merged_df, retained_parts, {**previous_metadata, **metadata}, unchanged_df
        )
        if previous_metadata[
            "buckets"
        ] < self.MAX_BUCKETS and written_df.count() > 2 * self.BUCKET_ROWS * max(
            1, len(affected_parts)
        ):
            self.replace(self.read(), **{**previous_metadata, **metadata})
        self._remove_own_folders(but=previous_metadata["parts"])

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read only the buckets that the keys in `df` hash to (bucket pruning)."""
        metadata = self.current().notes
        return self._scan(self._parts_holding(df, metadata), metadata["schema"])

    def _bucket(self, metadata: dict) -> Column:
        schema = StructType.fromJson(metadata["schema"])
        key_hash = xxhash64(
            *(col(name).cast(schema[name].dataType) for name in self.key)
        )
        return pmod(key_hash, lit(metadata["buckets"]))

    def _parts_holding(self, df: DataFrame, metadata: dict) -> list[str]:
        bucket_folders = {
            f"{_BUCKET_COLUMN}={bucket}"
            for (bucket,) in df.select(self._bucket(metadata)).distinct().collect()
        }
        return [
            part
            for part in metadata["parts"]
            if posixpath.basename(part) in bucket_folders
        ]

    def _repeated_keys(
        self, existing_df: DataFrame, updates_df: DataFrame
    ) -> DataFrame:
        key_counts = (
            existing_df.select(self.key)
            .union(updates_df.select(self.key))
            .groupBy(self.key)
            .agg(count("*").alias("_rows"))
        )
        return scratch.checkpoint(key_counts.filter(col("_rows") > 1).select(self.key))

    def _write_buckets(
        self,
        df: DataFrame,
        retained_parts: list[str],
        metadata: dict,
        unchanged_df: DataFrame | None = None,
    ) -> DataFrame:
        """Rebalance `df` by bucket and write it with `unchanged_df`, which is already bucketed and needs no shuffle."""
        df = df.withColumn(_BUCKET_COLUMN, self._bucket(metadata))
        with self.publish(**metadata) as version:
            output_df = (
                df.hint("rebalance", _BUCKET_COLUMN) if metadata["buckets"] > 1 else df
            )
            if unchanged_df is not None:
                unchanged_df = unchanged_df.withColumn(
                    _BUCKET_COLUMN, self._bucket(metadata)
                )
                output_df = output_df.unionByName(
                    unchanged_df, allowMissingColumns=True
                )
            output_df.write.partitionBy(_BUCKET_COLUMN, *self.partition_by).parquet(
                version.folder
            )
            bucket_folders = [
                name
                for name in files.list_folder(self.spark, version.folder)
                if name.startswith(_BUCKET_COLUMN)
            ]
            written_parts = {
                f"{posixpath.basename(version.folder)}/{name}": f"{version.folder}/{name}"
                for name in bucket_folders
            }
            version.notes["parts"] = [*retained_parts, *written_parts]
        self._own_folders.update(written_parts)
        return self._scan(list(written_parts), metadata["schema"])


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a `StoredTable`, or plain Parquet written externally."""
    if not files.exists(spark, path):
        raise FileNotFoundError(
            f"There is no table at {path}; check the path or run the job that makes it first."
        )
    table = StoredTable(spark, path)
    return table.read() if table.is_started() else spark.read.parquet(path)
