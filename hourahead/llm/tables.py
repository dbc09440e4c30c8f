"""Input table and tokenizer locations for the queries and the pipeline."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet`, which may be a single Parquet file or a directory."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str = TOKENIZER_FILE, folder: str | None = None) -> str:
    """Return a tokenizer's URI. `folder` defaults to TOKENIZER_DIR; no scheme means local."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return (
        f"{folder}/{name}"
        if "://" in folder
        else f"file://{Path(folder, name).resolve()}"
    )
