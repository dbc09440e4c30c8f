"""Corpus preprocessing pipeline: language filtering, deduplication, decontamination, tokenization.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
Every stage except the last only filters rows. See `hourahead.llm` for how null, empty and
duplicate rows are handled. All stages accept an empty table.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hourahead.llm import bpe
from hourahead.llm.decontamination import drop_contaminated
from hourahead.llm.exact_dedup import drop_exact_duplicates
from hourahead.llm.language import filter_by_language, train_language_model
from hourahead.llm.simhash import drop_near_duplicates
from hourahead.llm.tables import read_table, tokenizer_path
from hourahead.storage.output import OutputFolder
from hourahead.storage.scratch import new_run_folder
from hourahead.storage.versions import register_or_validate_run


def filter_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a classifier on `lang` and drop documents with no letters or no matching language."""
    return filter_by_language(docs, train_language_model(docs))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on exact text, keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster near-duplicates by SimHash and keep the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_contamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table in `sf_dir`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`, the token count, and digests of the ids and decoded text."""
    tokenizer_file = tokenizer_path()
    return bpe.decode_to_digests(
        bpe.encode(docs, tokenizer_file).drop("text"), tokenizer_file
    )


STAGES = [
    ("language_id", filter_known_languages),
    ("exact_dedup", remove_exact_duplicates),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_contamination),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final result.

    Each stage is materialized as Parquet, so losing an executor recomputes at most part of one
    stage. Results go to subdirectories of `output`, which defaults to a new directory under
    `spark.checkpoint.dir`. Rerunning with the same `output` resumes after the last completed stage,
    or raises `StaleOutputError` if the input tables or the tokenizer path have changed.
    """
    docs = read_table(spark, sf_dir, "documents")
    if output:
        tables = [docs, read_table(spark, sf_dir, "benchmark")]
        register_or_validate_run(tables, output, {"tokenizer": tokenizer_path()})
    folder = OutputFolder(
        spark, output or new_run_folder(spark, "corpus_pipeline"), resume=True
    )
    for name, stage in STAGES:
        docs = folder.table(name, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--tables", required=True, help="the folder of documents and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="the folder to write each stage into"
    )
    args = parser.parse_args()
    builder = SparkSession.builder.appName("corpus-pipeline").config(
        "spark.ui.enabled", "false"
    )
    tokenized_df = run(builder.getOrCreate(), args.tables, args.output)
    tokenized_df.selectExpr("count(*) as documents", "sum(n_tokens) as tokens").show()


if __name__ == "__main__":
    main()
