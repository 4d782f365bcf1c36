"""Cache expensive objects in Python workers for reuse across tasks."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import SparkSession

Built = TypeVar("Built")


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args
) -> Callable[[], Built]:
    """Return a getter for use in tasks that lazily calls `factory(*args)` once per worker and caches the result.

    The arguments are broadcast, so their size must not depend on the data. The result is cached inside
    the broadcast value, which a worker retains for as long as its tasks use it.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create
