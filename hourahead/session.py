"""Helpers for working with a caller-owned Spark session."""

import math
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8

_settings_lock = threading.RLock()


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[T]:
    """Run independent actions concurrently to improve cluster utilization; return results in order.

    Worker threads inherit the caller's job group and scheduler pool, so cancelling the caller
    cancels them too. If an action fails, its exception is raised after the others have finished.
    """
    with ThreadPoolExecutor(min(max_workers, MAX_CONCURRENT_ACTIONS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def choose_partition_count(
    spark: SparkSession, n_rows: int, min_rows: int, max_rows: int
) -> int:
    """Aim for one partition per core, subject to `min_rows` and `max_rows` per partition."""
    parallelism = min(
        math.ceil(n_rows / min_rows), spark.sparkContext.defaultParallelism
    )
    return max(parallelism, math.ceil(n_rows / max_rows), 1)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session config while setting up a stream or cache.

    Keep the block short, since a lock is held until it exits.
    """
    with _settings_lock:
        original_conf = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
