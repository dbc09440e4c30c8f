"""Exact deduplication by progressive refinement, implemented with DataFrame functions only.

Documents are grouped by length, then by prefix hash where lengths collide. Only the remaining
duplicate candidates are grouped by the SHA-256 of their full text. Texts are compared without
normalization, and null is treated as an empty string.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourahead.llm.bloom import BloomFilter
from hourahead.llm.documents import (
    deduplicate_by_group,
    unwrap_rows,
    text_or_empty,
    wrap_rows,
)
from hourahead.llm.groups import SaltedGroups
from hourahead.storage.scratch import checkpoint

PREFIX_BYTES = 256


def flag_exact_duplicates(
    docs: DataFrame, prefix_bytes: int = PREFIX_BYTES
) -> DataFrame:
    """Return every row with `text` dropped and `keep_id`, `group_size` and `kept` added.

    Among identical texts, the row with the largest `doc_id` is kept, with null ids ranking lowest.
    If that id is duplicated, only its first row is kept. Text is never shuffled or checkpointed.
    """
    hashed = _with_digests(docs, prefix_bytes)
    groups = SaltedGroups(
        hashed.withColumn("row", F.col("row").dropFields("text")), "digest"
    )
    rank = F.struct(F.col("row.doc_id"), (-F.col("place")).alias("earliness"))
    summaries = groups.summarise(
        F.max(rank).alias("keeper"), F.count("*").alias("size")
    )
    return unwrap_rows(
        groups.attach(summaries.filter("size > 1")),
        keep_id=F.coalesce("keeper.doc_id", "row.doc_id"),
        group_size=F.coalesce("size", F.lit(1)),
        kept=F.coalesce(F.col("keeper") == rank, F.lit(True)),
    )


def drop_exact_duplicates(
    docs: DataFrame, prefix_bytes: int = PREFIX_BYTES
) -> DataFrame:
    """Deduplicate by text, keeping the full row with the largest `doc_id` (only one if tied)."""
    return deduplicate_by_group(
        _with_digests(docs, prefix_bytes), "digest", F.col("row.doc_id")
    )


def _with_digests(docs: DataFrame, prefix_bytes: int) -> DataFrame:
    """Wrap the rows and add `digest`, which is null if length or prefix proves the text unique."""
    content = text_or_empty("row.text").cast("binary")
    length = F.octet_length(text_or_empty("row.text"))
    prefix_hash = F.xxhash64(length, F.substring(content, 1, prefix_bytes))
    wrapped = wrap_rows(docs).withColumns({"length": length, "prefix": prefix_hash})

    fingerprints = checkpoint(wrapped.select("length", "prefix"))
    same_length = _build_duplicate_filter(fingerprints, "length").filter(fingerprints)
    flagged = _build_duplicate_filter(same_length, "prefix").mark(wrapped, "survives")
    return flagged.select(
        "row", F.when(F.col("survives"), F.sha2(content, 256)).alias("digest")
    )


def _build_duplicate_filter(df: DataFrame, key: str) -> BloomFilter:
    """Build a Bloom filter of the `key` values that occur more than once."""
    duplicate_keys = checkpoint(df.groupBy(key).count().filter("count > 1").select(key))
    return BloomFilter(duplicate_keys, key, duplicate_keys.count())
