"""SparkSession setup for the CLI and tests, and per-job Spark tuning."""

from collections.abc import Callable, Mapping
from functools import wraps
from typing import TypeVar

from pyspark.sql import SparkSession

T = TypeVar("T")

# Whole-stage code generation puts all columns of a stage into one method. For tables as wide as these, the JVM
# JIT-compiles that method late or never, and stages run two to three times slower than with a method per operator.
WIDE_TABLE_TUNING = {
    "spark.sql.codegen.maxFields": "40",
    "spark.sql.codegen.hugeMethodLimit": "8000",
}
WRITE_TUNING = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Without concurrent writers, each task in a partitioned write must first buffer and sort all of its rows.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to `spark-submit`."""
    builder = SparkSession.builder.appName("lotwise").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            "spark.sql.session.timeZone": "UTC",
            # Recording the Python call site of every expression makes wide plans slow to build.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(config or {}),
        }
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def tuned_for_wide_tables(job: Callable[..., T]) -> Callable[..., T]:
    """Apply `WIDE_TABLE_TUNING` and `WRITE_TUNING` while a job runs, without overriding existing session config."""
    tuning_conf = WIDE_TABLE_TUNING | WRITE_TUNING

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> T:
        applied_keys = [key for key in tuning_conf if spark.conf.get(key, None) is None]
        for key in applied_keys:
            spark.conf.set(key, tuning_conf[key])
        try:
            return job(spark, *args, **kwargs)
        finally:
            for key in applied_keys:
                spark.conf.unset(key)

    return wrapper
