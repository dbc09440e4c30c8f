"""Test the pipeline on sample documents with synthetic cases injected for each stage."""

import pytest

import corpus_pipeline
from hourahead.llm.tables import read_table
from hourahead.storage.versions import StaleOutputError
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
)
from tests.support.tables import create_df

CORPUS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def run_pipeline(spark, data_dir, docs, items):
    add_conflicting_columns(create_df(spark, CORPUS_SCHEMA, docs)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_df(spark, "item_id bigint, text string", items).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/stages")


@pytest.fixture(scope="module")
def clean(spark, sample_tables):
    docs = read_table(spark, sample_tables, "documents").filter(
        "n_chars between 500 and 2000"
    )
    docs_by_excerpt = {
        doc.text[-300:-200].lower(): doc for doc in docs.orderBy("doc_id").take(80)
    }
    return [(i, *doc[1:]) for i, doc in enumerate(docs_by_excerpt.values())]


def test_each_stage_drops_only_expected_rows(spark, clean, tmp_path):
    def create_doc_row(doc_id, text):
        return doc_id, text, None, None, None

    non_alpha_rows = [
        create_doc_row(100, None),
        create_doc_row(101, ""),
        create_doc_row(None, "1 + 1"),
    ]
    duplicates = [
        clean[0],
        create_doc_row(-1, clean[1][1]),
        create_doc_row(None, clean[1][1]),
    ]
    near_duplicate = create_doc_row(102, clean[2][1].replace(" ", "  "))
    leaked_words = clean[3][1].split()[20:50]
    leaked_words[10] = leaked_words[20] = "replaced"
    items = [(1, " ".join(leaked_words)), (None, None)]
    result = run_pipeline(
        spark, tmp_path, [*clean, *non_alpha_rows, *duplicates, near_duplicate], items
    ).collect()

    def read_stage_ids(stage):
        rows = (
            spark.read.parquet(f"{tmp_path}/stages/{stage}").orderBy("doc_id").collect()
        )
        assert_conflicting_columns_preserved(rows)
        return [row.doc_id for row in rows]

    ids = list(range(len(clean)))
    assert read_stage_ids("language_id") == [None, -1, 0, *ids, 102]
    assert read_stage_ids("exact_dedup") == [*ids, 102]
    assert read_stage_ids("simhash_near_dedup") == ids
    assert (
        read_stage_ids("decontamination")
        == read_stage_ids("bpe_encoding")
        == ids[:3] + ids[4:]
    )
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in result)


def test_all_stages_handle_empty_input(spark, tmp_path):
    result = run_pipeline(spark, tmp_path, [], [])
    assert result.isEmpty() and "token_ids" in result.columns


def test_resumes_from_interrupted_stage_unless_input_changed(
    spark, tmp_path, monkeypatch
):
    input_counts = []

    def drop_first_row(spark, docs, data_dir):
        input_counts.append(docs.count())
        if len(input_counts) == 2:
            raise InterruptedError
        return docs.orderBy("doc_id").offset(1)

    def resume():
        return corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/stages")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("one", drop_first_row), ("two", drop_first_row)]
    )
    with pytest.raises(InterruptedError):
        run_pipeline(
            spark, tmp_path, [(i, "text", None, None, None) for i in range(3)], []
        )
    assert [row.doc_id for row in resume().collect()] == [2] and input_counts == [
        3,
        2,
        2,
    ]

    new_item_df = create_df(spark, "item_id bigint, text string", [(1, "new")])
    new_item_df.write.parquet(f"{tmp_path}/benchmark.parquet", mode="append")
    with pytest.raises(StaleOutputError):
        resume()
