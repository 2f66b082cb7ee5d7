"""Submit independent Spark jobs concurrently so that short or low-parallelism jobs can share the cluster."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from lotwise import scratch

T = TypeVar("T")


def run_together(
    spark: SparkSession, jobs: Iterable[Callable[[], T]], max_workers: int = 4
) -> list[T]:
    """Run `jobs` in a thread pool and return their results in order, propagating the first exception."""
    scratch.get_checkpoint_folder(spark)
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]
