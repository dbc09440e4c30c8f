"""Bounded samples of labelled texts for training classifiers.

Sampling is hash-based, so results are independent of row order and partitioning.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourahead.llm.documents import valid_utf8_text
from hourahead.storage.output import create_small_dataframe
from hourahead.storage.scratch import checkpoint

# Prefilter to about this multiple of the sample size so that few rows reach the exact top-k step.
_OVERSAMPLING_FACTOR = 2


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_docs: int
) -> DataFrame:
    """Sample up to `max_docs` distinct (`text`, `label`) rows, with a hash sort key `draw`.

    `labels` has `doc_id` and `label`. Labels other than 0 and 1 are ignored, as are ids with
    conflicting labels. If several texts share an id, the first in sort order is used.
    """
    labels_by_doc = labels.filter("doc_id is not null and label in (0, 1)").groupBy(
        "doc_id"
    )
    valid_labels = labels_by_doc.agg(F.avg("label").alias("label")).filter(
        "label in (0, 1)"
    )
    id_hash = F.xxhash64("doc_id")
    candidates = valid_labels.filter(
        _hash_to_fraction(id_hash) * valid_labels.count()
        < _OVERSAMPLING_FACTOR * max_docs
    )
    sampled_labels = candidates.orderBy(id_hash).limit(max_docs)

    texts = docs.select("doc_id", valid_utf8_text().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    deduplicated = texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    examples = deduplicated.select("text", F.col("label").cast("int")).distinct()
    return checkpoint(examples.withColumn("draw", F.xxhash64("text")))


def sample_balanced_excerpts(
    examples: DataFrame, max_docs: int, n_chars: int
) -> DataFrame:
    """Sample (`label`, `excerpt`) rows from distinct texts, splitting `max_docs` evenly by label.

    Null labels are ignored. If there are more than `max_docs` labels, the most frequent ones get
    one text each, with ties broken by label sort order.
    """
    label_counts = examples.filter(F.isnotnull("label")).groupBy("label").count()
    top_counts = label_counts.orderBy(F.desc("count"), "label").take(max_docs)
    quota = max_docs // max(1, len(top_counts))
    counts_df = create_small_dataframe(
        examples.sparkSession, top_counts, "label string, count long"
    )
    hashed = examples.join(F.broadcast(counts_df), "label").withColumn(
        "draw", F.xxhash64("text")
    )
    candidates = hashed.filter(
        _hash_to_fraction(F.col("draw")) * F.col("count") < _OVERSAMPLING_FACTOR * quota
    )
    excerpts = candidates.select(
        "label", "draw", excerpt(n_chars).alias("excerpt")
    ).distinct()
    row_num = F.row_number().over(Window.partitionBy("label").orderBy("draw"))
    return (
        excerpts.withColumn("turn", row_num)
        .filter(F.col("turn") <= quota)
        .drop("draw", "turn")
    )


def excerpt(n_chars: int) -> Column:
    """Return a substring of `text`, up to `n_chars` long, at an offset derived from `draw`."""
    n_offsets = F.greatest(F.length("text") - n_chars, F.lit(0)) + 1
    return F.substring(
        "text", F.pmod("draw", n_offsets).cast("int") + 1, F.lit(n_chars)
    )


def _hash_to_fraction(hash_col: Column) -> Column:
    """Map a signed 64-bit hash to [0, 1], preserving order."""
    return hash_col / 2.0**64 + 0.5
