"""Helpers for inspecting query plans and shuffle metrics."""

import contextlib
import io
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by `explain`."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the number of shuffle bytes it writes."""
    sc = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorList(True).head().totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before
