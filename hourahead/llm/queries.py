"""Queries that run each corpus operator on a directory of tables.

A query takes a session and `sf_dir`, applies one operator to a whole table, and returns one row
per document or page. Texts and token ids are reported as digests. The classifiers exclude a
fraction of the ids from training and flag them as `held_out` so that accuracy can be measured.
Rows with a null id belong to neither the training set nor the held-out set.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourahead.llm import bpe
from hourahead.llm.decontamination import flag_contaminated
from hourahead.llm.documents import apply_kernel, text_or_empty
from hourahead.llm.exact_dedup import flag_exact_duplicates
from hourahead.llm.html_text import extract_main_text
from hourahead.llm.kernels.digests import crc32_of_ids
from hourahead.llm.language import identify_language, train_language_model
from hourahead.llm.quality import score_quality, train_quality_model
from hourahead.llm.sharding import assign_shards
from hourahead.llm.simhash import flag_near_duplicates
from hourahead.llm.tables import read_table, tokenizer_path
from hourahead.llm.token_files import read_token_files, write_token_files
from hourahead.llm.toxicity import score_toxicity, train_toxicity_model
from hourahead.storage.scratch import new_run_folder

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7
N_SHARDS = 8
END_ID = 2


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, allowing a few word substitutions."""
    flagged = flag_contaminated(
        _read_documents(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    )
    return flagged.select("doc_id", "contaminated", "n_overlaps")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's predicted language and its probability."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _id_hash_bucket(3) == 1
    predictions = identify_language(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select("doc_id", _held_out_flag(held_out), "lang_pred", "score")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the probability that each document is of good quality."""
    docs = _read_documents(spark, sf_dir)
    held_out = _id_hash_bucket(5) == 0
    model = train_quality_model(
        docs, _read_labels(spark, sf_dir, "quality").filter(~held_out)
    )
    return _select_predictions(score_quality(docs, model), held_out, QUALITY_THRESHOLD)


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to shards balanced by byte size, co-locating identical texts.

    `grown_shard` is null because assignments may change when a shard is added.
    """
    docs = _read_documents(spark, sf_dir).withColumn(
        "text_crc32", F.crc32(text_or_empty())
    )
    return assign_shards(docs, N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate component."""
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias(
        "fingerprint"
    )
    return flag_near_duplicates(_read_documents(spark, sf_dir)).select(
        "doc_id", fingerprint_hex, "component_id"
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and which document is retained."""
    docs = _read_documents(spark, sf_dir).withColumn(
        "text_sha256", F.sha2(text_or_empty(), 256)
    )
    return flag_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the probability that each document is toxic."""
    docs = _read_documents(spark, sf_dir)
    held_out = _id_hash_bucket(3) == 1
    model = train_toxicity_model(
        docs, _read_labels(spark, sf_dir, "toxic").filter(~held_out)
    )
    return _select_predictions(
        score_toxicity(docs, model), held_out, TOXICITY_THRESHOLD
    )


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return digests of each document's token ids and decoded text."""
    tokenizer = tokenizer_path()
    encoded = bpe.encode(_read_documents(spark, sf_dir), tokenizer)
    decoded = bpe.decode_to_digests(encoded, tokenizer, keep_ids=False)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write token files to shared storage, read them back, and return an index with checksums."""
    output_dir = new_run_folder(spark, "token_files")
    tokens = bpe.encode_with_library(_read_documents(spark, sf_dir), tokenizer_path())
    write_token_files(tokens, output_dir, END_ID)
    checksum = apply_kernel(lambda: crc32_of_ids, F.col("token_ids"), "long").alias(
        "ids_crc32"
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", checksum
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_table(spark, sf_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents").select("doc_id", "text")


def _read_labels(spark: SparkSession, sf_dir: str, label_col: str) -> DataFrame:
    return read_table(spark, sf_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )


def _id_hash_bucket(n_buckets: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_buckets


def _held_out_flag(held_out: Column) -> Column:
    return F.coalesce(held_out, F.lit(False)).alias("held_out")


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", _held_out_flag(held_out), "score", predicted)
