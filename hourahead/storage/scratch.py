"""Checkpointing and caching of intermediate results, resilient to executor loss."""

import functools
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from hourahead.session import session_settings

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Without this, even a tiny cached result keeps one partition per shuffle partition.
_ADAPTIVE_CACHE_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}

_setup_lock = threading.RLock()


@functools.cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return a temporary folder that exists for the lifetime of this process."""
    return tempfile.TemporaryDirectory(prefix="hourahead-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by `spark.checkpoint.dir`.

    Only a session that runs on a single machine may do without the setting.
    """
    configured_folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_folder:
        return configured_folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    with _setup_lock:
        return _get_local_temp_folder().name


def new_run_folder(spark: SparkSession, job_name: str) -> str:
    """Return a unique path in the shared folder for a job run that has no output folder."""
    return f"{get_shared_folder(spark)}/{job_name}-{uuid.uuid4().hex}"


def enable_checkpoints(spark: SparkSession) -> None:
    """Set Spark's checkpoint directory to the shared folder, unless it already points there."""
    with _setup_lock:
        shared_folder = get_shared_folder(spark)
        current_folder = spark.sparkContext.getCheckpointDir()
        if current_folder is None or urlparse(shared_folder).path not in current_folder:
            spark.sparkContext.setCheckpointDir(shared_folder)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared folder."""
    enable_checkpoints(df.sparkSession)
    return df.checkpoint()


def checkpoint_columns(df: DataFrame) -> DataFrame:
    """Checkpoint a wide DataFrame as compressed Parquet, so later scans can prune columns.

    Partitioning is not preserved.
    """
    path = new_run_folder(df.sparkSession, "checkpoint")
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame, *, on_disk: bool = False) -> Iterator[DataFrame]:
    """Cache `df` for the duration of the `with` block. Lost partitions are recomputed.

    With `on_disk`, the cache is disk-only, leaving executor memory free for processing.
    """
    with session_settings(df.sparkSession, _ADAPTIVE_CACHE_SETTINGS):
        df.persist(
            StorageLevel.DISK_ONLY if on_disk else StorageLevel.MEMORY_AND_DISK_DESER
        )
    try:
        yield df
    finally:
        df.unpersist()
