"""Detect whether inputs have changed since an earlier result was built."""

import json
from collections.abc import Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourahead.session import run_concurrently
from hourahead.storage import files

_FILE_METADATA_COLUMNS = ("file_path", "file_size", "file_modification_time")


class StaleOutputError(RuntimeError):
    """Raised when the output folder contains stages built from different inputs or settings."""


def register_or_validate_run(
    tables: Sequence[DataFrame], output_path: str, settings: dict
) -> None:
    """Write a manifest of the run's inputs and settings, or validate a resumed run against it."""
    spark = tables[0].sparkSession
    fingerprints = run_concurrently(
        spark, (partial(get_table_fingerprint, table) for table in tables)
    )
    manifest = {"settings": settings, "inputs": fingerprints}
    path = f"{output_path}/run.json"
    expected_json = json.dumps(manifest, indent=2, default=str)
    stored_json = files.read_text(spark, path)
    if not stored_json:
        files.write_text(spark, path, expected_json)
    elif stored_json != expected_json:
        raise StaleOutputError(
            f"{path} records other inputs or settings; use a new output folder"
        )


def get_table_fingerprint(table: DataFrame) -> str:
    """Return a short fingerprint that changes when the table changes.

    It is computed from the row count and each file's path, size and modification time, so no data
    columns are read. If the table is not backed directly by files, full rows are hashed instead.
    """
    try:
        metadata_columns = [
            table.metadataColumn("_metadata")[name] for name in _FILE_METADATA_COLUMNS
        ]
        digest = F.sum_distinct(F.hash(*metadata_columns))
    except AnalysisException:
        digest = F.sum(F.xxhash64("*").cast("decimal(20)"))
    return "{} rows, digest {}".format(*table.agg(F.count("*"), digest).first())
