"""Test exact deduplication against an in-memory reference that groups IDs by text."""

import pytest

from hourahead.llm import bloom, exact_dedup, queries, queries_sql
from hourahead.llm.exact_dedup import drop_exact_duplicates, flag_exact_duplicates
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    create_docs_df,
    sort_rows,
    create_docs_from_texts,
    add_conflicting_columns,
)
from tests.support.compare import assert_same_rows, run_sql
from tests.support.plans import get_physical_plan

ROWS = [
    *EDGE_CASE_ROWS,
    (7, LONG_TEXT),
    (8, LONG_TEXT[:-1] + "x"),
    (9, "The same few words"),
]


def group_ids_by_text(rows):
    ids_by_text = {}
    for doc_id, text in rows:
        ids_by_text.setdefault(text or "", []).append(doc_id)
    return {
        text: sorted(ids, key=lambda i: (i is not None, i or 0))
        for text, ids in ids_by_text.items()
    }


@pytest.mark.parametrize(
    "max_words", [bloom.MAX_WORDS, 0], ids=["roomy filter", "full filter"]
)
def test_keep_id_is_max_id_of_duplicate_group(spark, monkeypatch, max_words):
    monkeypatch.setattr(bloom, "MAX_WORDS", max_words)
    rows = [
        *ROWS,
        *((100 + i, "hot" if i % 3 == 0 else str(i // 2)) for i in range(3_000)),
    ]
    flagged_rows = flag_exact_duplicates(
        add_conflicting_columns(create_docs_df(spark, rows), "kept")
    ).collect()
    expected = [
        (doc_id, ids[-1], len(ids), rank == len(ids))
        for ids in group_ids_by_text(rows).values()
        for rank, doc_id in enumerate(ids, start=1)
    ]
    actual = [
        (row.doc_id, row.keep_id, row.group_size, row.kept) for row in flagged_rows
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert_conflicting_columns_preserved(flagged_rows)


def test_keeps_one_complete_row_per_text(spark):
    docs = add_conflicting_columns(create_docs_df(spark, ROWS))
    deduplicated_df = drop_exact_duplicates(docs)
    rows = deduplicated_df.collect()
    expected = [(ids[-1], text) for text, ids in group_ids_by_text(ROWS).items()]
    assert sort_rows((row.doc_id, row.text or "") for row in rows) == sort_rows(
        expected
    )
    assert deduplicated_df.columns == docs.columns
    assert_conflicting_columns_preserved(rows)
    assert "Python" not in get_physical_plan(deduplicated_df)


def test_computes_full_digest_only_when_length_and_prefix_match(spark):
    docs = create_docs_from_texts(
        spark, ["a length of its own", "abcdef", "uvwxyz", "same1", "same2"]
    )
    hashed_df = exact_dedup._with_digests(docs, prefix_bytes=4).filter(
        "digest is not null"
    )
    assert sorted(row.text for row in hashed_df.select("row.text").collect()) == [
        "same1",
        "same2",
    ]


def test_handles_empty_input(spark):
    assert flag_exact_duplicates(create_docs_df(spark, [])).collect() == []
    assert drop_exact_duplicates(create_docs_df(spark, [])).collect() == []


def test_query_matches_sql(spark, sample_tables):
    expected = run_sql(queries_sql.EXACT_DUPLICATES_SQL, sample_tables)
    assert_same_rows(queries.exact_duplicates(spark, sample_tables), expected)
