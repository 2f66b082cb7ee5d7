"""Scratch storage for intermediate results that must survive executor loss.

Results are stored under the shared folder configured in `spark.checkpoint.dir`.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from lotwise.sources import files

_SUBFOLDER = ContextVar("scratch_subfolder", default="lotwise")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint folder, setting it up on first use."""
    sc = spark.sparkContext
    configured_folder = spark.conf.get("spark.checkpoint.dir", None)
    current_folder = sc.getCheckpointDir()
    if configured_folder and not (current_folder or "").startswith(
        files.qualify_path(spark, configured_folder)
    ):
        sc.setCheckpointDir(configured_folder)
    elif current_folder is None:
        sc.setCheckpointDir(_create_local_folder(sc.master))
    return sc.getCheckpointDir()


def _create_local_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    folder = tempfile.mkdtemp(prefix="lotwise-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique, unused path in shared scratch storage."""
    return f"{get_checkpoint_folder(spark)}/{_SUBFOLDER.get()}/{purpose}-{uuid.uuid4().hex[:12]}"


def checkpoint(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint `table` to truncate its lineage. Best for aggregates that are read back in full."""
    get_checkpoint_folder(table.sparkSession)
    return table.checkpoint()


def materialize(table: DataFrame, purpose: str) -> DataFrame:
    """Write `table` to Parquet and read it back. Best for large tables that need column pruning and filter pushdown."""
    folder = new_scratch_path(table.sparkSession, purpose)
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


def cache_via_shuffle(table: DataFrame) -> DataFrame:
    """Run the shuffle for `table` once and reuse its shuffle files for later reads instead of writing a copy.

    Shuffle files are recomputed after executor loss, so the source data must outlive the returned DataFrame.
    """
    spark, jdf = table.sparkSession, table._jdf
    # Use the JVM RDD, because the same call on Python's `table.rdd` would pickle every row.
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


@contextmanager
def temporary(spark: SparkSession) -> Iterator[None]:
    """Place scratch paths created in this context under a unique subfolder, and delete it on exit."""
    subfolder = f"lotwise-{uuid.uuid4().hex}"
    file_system, temp_path = files.resolve_hadoop_path(
        spark, f"{get_checkpoint_folder(spark)}/{subfolder}"
    )
    token = _SUBFOLDER.set(subfolder)
    try:
        yield
    finally:
        _SUBFOLDER.reset(token)
        file_system.delete(temp_path, True)
