"""Broadcast a model to the Python workers once, instead of serializing it with every task."""

import gc
import pickle
from collections.abc import Callable
from functools import cache
from typing import Generic, TypeVar

from pyspark import cloudpickle
from pyspark.sql import SparkSession

T = TypeVar("T")


class WorkerSingleton(Generic[T]):
    """An object, such as a model or an index, that each Python worker builds once and caches across tasks.

    `build` is broadcast together with everything it references, so its size must be bounded.
    """

    def __init__(self, spark: SparkSession, build: Callable[[], T]):
        self._shared = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})

    def get(self) -> T:
        """Return this worker's instance, building it on first use."""
        state = self._shared.value
        if "built" not in state:
            state["built"] = pickle.loads(state["build"])()
        return state["built"]


@cache
def prepare_for_short_tasks() -> None:
    """Exempt the loaded libraries from the garbage collection that a worker runs after every task."""
    gc.collect()
    gc.freeze()
