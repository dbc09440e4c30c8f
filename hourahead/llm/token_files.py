"""Compact binary token id files for training jobs.

Token ids are remapped to their corpus-wide frequency rank and encoded in 1 to 4 bytes, with
separate control bytes; see `kernels.token_blocks` for the format. Read in filename order, the
documents are sorted by ascending `doc_id`. `_manifest.json` is written last and stores the
rank-to-id mapping and the starting token offset of each partition.
"""

import json
from functools import partial
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hourahead.llm.documents import apply_kernel
from hourahead.llm.kernels.token_blocks import (
    BLOCK_SCHEMA,
    DOCUMENT_SCHEMA,
    END_MARKER,
    ID_LIMIT,
    STAGED_SCHEMA,
    build_blocks,
    decode_records,
    split_blocks,
    stage_documents,
)
from hourahead.storage import files
from hourahead.storage.scratch import new_run_folder

MANIFEST = "_manifest.json"


def write_token_files(
    docs: DataFrame,
    path: str,
    end_id: int | None = None,
    block_tokens: int = 1 << 18,
    blocks_per_file: int = 128,
) -> None:
    """Write `doc_id` and `token_ids` to a new directory, appending `end_id` to each document.

    A null array is treated as empty; a null or negative token id is an error. Null `doc_id`s sort
    first, and duplicate `doc_id`s are ordered by a hash of their tokens. The input is evaluated
    only once and staged in shared storage while its token ids are counted and ranked.
    """
    spark = docs.sparkSession
    token_ids = F.col("token_ids").cast("array<int>")
    encoded = apply_kernel(
        lambda: partial(stage_documents, end_id), token_ids, STAGED_SCHEMA
    ).alias("coded")
    tokens_df = docs.select(F.col("doc_id").cast("long"), encoded).select(
        "doc_id", "coded.*"
    )

    staging_dir = files.OwnedFolder(spark, new_run_folder(spark, "token_staging"))
    try:
        tokens_df.write.parquet(f"{staging_dir.path}/tokens", compression="zstd")
        staged_df = spark.read.schema(tokens_df.schema).parquet(
            f"{staging_dir.path}/tokens"
        )
        rank_to_id = _ids_by_frequency(staged_df)
        partition_offsets = _write_blocks(
            staged_df, rank_to_id, path, block_tokens, blocks_per_file
        )
    finally:
        staging_dir.remove()
    manifest = {"id_of_rank": rank_to_id, "part_starts": partition_offsets}
    files.write_text(spark, f"{path}/{MANIFEST}", json.dumps(manifest))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and `token_ids`.

    A corrupt file fails the job.
    """
    if not files.exists(spark, f"{path}/{MANIFEST}"):
        raise FileNotFoundError(f"{path} holds no finished token files")
    manifest = json.loads(files.read_text(spark, f"{path}/{MANIFEST}"))
    rank_to_id = np.array(manifest["id_of_rank"], np.int32)
    binary_df = spark.read.format("binaryFile").load(path).select("path", "content")
    docs = binary_df.mapInArrow(
        partial(split_blocks, dict(manifest["part_starts"])), DOCUMENT_SCHEMA
    )
    token_ids = apply_kernel(
        lambda: partial(decode_records, rank_to_id), docs.record, "array<int>"
    )
    return docs.withColumn("token_ids", token_ids).drop("record")


def _ids_by_frequency(tokens_df: DataFrame) -> list[int]:
    """Return the distinct token ids by descending frequency, breaking ties by ascending id."""
    partial_counts_df = tokens_df.select(F.inline("tally"))
    counts = (
        partial_counts_df.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    )
    if -1 in counts["id"].to_numpy():
        raise ValueError(f"token ids must be 0 to {ID_LIMIT - 1}")
    return counts.sort_by([("count", "descending"), ("id", "ascending")])[
        "id"
    ].to_pylist()


def _write_blocks(
    staged_df: DataFrame,
    rank_to_id: list[int],
    path: str,
    block_tokens: int,
    blocks_per_file: int,
) -> list[tuple[int, int]]:
    """Write blocks range-partitioned by `doc_id`, and return each partition's token offset.

    Spark's text writer passes bytes through unchanged. Using it lets Spark's commit protocol
    ensure that failed or retried tasks leave no orphaned files, on any file system.
    """
    id_to_rank = np.zeros(max(rank_to_id, default=0) + 1, np.uint32)
    id_to_rank[rank_to_id] = np.arange(len(rank_to_id))
    sorted_df = staged_df.drop("tally").sort(
        "doc_id", F.xxhash64("n_tokens", "control", "data")
    )
    blocks_df = sorted_df.withColumn("part", F.spark_partition_id()).mapInArrow(
        partial(build_blocks, id_to_rank, block_tokens), BLOCK_SCHEMA
    )
    observation = Observation()
    partition_ends = F.collect_set(
        F.when(F.col("is_last"), F.struct("part", "end"))
    ).alias("ends")
    writer = (
        blocks_df.observe(observation, partition_ends)
        .select(F.col("block").cast("string"))
        .write
    )
    writer.option("maxRecordsPerFile", blocks_per_file).text(
        path, "none", END_MARKER.decode()
    )
    partition_sizes = dict(sorted(observation.get["ends"]))
    return list(zip(partition_sizes, accumulate(partition_sizes.values(), initial=0)))
