"""Test sharding against a greedy min-heap reference that assigns one group at a time."""

import heapq
import random
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hourahead.llm import queries, sharding
from hourahead.llm.sharding import assign_shards, schedule_groups, write_shards
from hourahead.llm.tables import read_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    create_docs_df,
    sort_rows,
    add_conflicting_columns,
)


def reference_shard_loads(group_sizes, n_shards):
    heap = [(0, shard) for shard in range(n_shards)]
    for size in sorted(group_sizes, reverse=True):
        heapq.heapreplace(heap, (heap[0][0] + size, heap[0][1]))
    return {shard: load for load, shard in heap if load}


def assert_valid_shard_assignment(assignments, get_group_key, n_shards):
    """Assert that loads match the reference, no group spans shards, and slots are contiguous."""
    group_sizes, loads = Counter(), Counter()
    for row in assignments:
        group_sizes[get_group_key(row)] += row.size
        loads[row.shard] += row.size
    assert loads == reference_shard_loads(group_sizes.values(), n_shards)
    assert len({(get_group_key(row), row.shard) for row in assignments}) == len(
        group_sizes
    )
    for shard, count in Counter(row.shard for row in assignments).items():
        assert sorted(row.slot for row in assignments if row.shard == shard) == list(
            range(count)
        )


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 40), max_size=8),
    st.integers(1, 9),
)
def test_bulk_scheduling_matches_sequential_reference(counts, n_shards):
    sizes = sorted(Counter(counts).elements(), reverse=True)
    runs = schedule_groups(sorted(counts.items(), reverse=True), n_shards)
    loads = Counter()
    for size, shard in zip(
        sizes, (shard for shard, n in runs for _ in range(n)), strict=True
    ):
        loads[shard] += size
    assert loads == reference_shard_loads(sizes, n_shards)


def test_schedules_billion_equal_size_groups_in_few_steps():
    assert len(list(schedule_groups([(5, 10**9 + 3)], 8))) == 8 + 3


def test_assignment_of_edge_case_and_skewed_rows_is_independent_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(sharding, "MAX_RUN", 7)
    rng = random.Random(2)
    rows = EDGE_CASE_ROWS + [
        (i, str(rng.randrange(900)) if i % 3 else "hot") for i in range(10, 900)
    ]
    docs = add_conflicting_columns(create_docs_df(spark, rows), "shard").selectExpr(
        "*", "nvl(text, '') as copy"
    )
    assignments = assign_shards(docs, 5).collect()
    assert_valid_shard_assignment(assignments, lambda row: row.copy, 5)
    assert len(assignments) == len(rows) and all(
        r.size == len(r.copy.encode()) + 1 for r in assignments
    )
    assert_conflicting_columns_preserved(assignments)
    assert sort_rows(assign_shards(docs.coalesce(1), 5).collect()) == sort_rows(
        assignments
    )


def test_supports_custom_group_key_with_nulls(spark):
    docs = create_docs_df(spark, EDGE_CASE_ROWS)
    assignments = assign_shards(docs, 20, group=F.col("doc_id")).collect()
    assert_valid_shard_assignment(assignments, lambda row: row.doc_id, 20)


def test_writes_complete_rows_in_slot_order(spark, tmp_path):
    rows = EDGE_CASE_ROWS + [(i, str(i // 2)) for i in range(10, 90)]
    docs = create_docs_df(spark, rows)
    write_shards(docs, str(tmp_path / "out"), 3)
    files = sorted(tmp_path.glob("out/shard=*/part-*"))
    written_rows = [
        (file.parent.name, row)
        for file in files
        for row in pq.read_table(file).to_pylist()
    ]
    assignments = assign_shards(docs, 3).orderBy("shard", "slot").collect()
    expected = [(f"shard={row.shard}", row.doc_id) for row in assignments]
    assert [
        (partition_dir, row["doc_id"]) for partition_dir, row in written_rows
    ] == expected
    assert sort_rows(
        (row["doc_id"], row["text"]) for _, row in written_rows
    ) == sort_rows(rows)


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(create_docs_df(spark, []), 8).collect() == []
    with pytest.raises(ValueError, match="at least one"):
        assign_shards(create_docs_df(spark, []), 0)


def test_query_assigns_every_sample_document_to_a_shard(spark, sample_tables):
    texts = dict(
        read_table(spark, sample_tables, "documents").select("doc_id", "text").collect()
    )
    assignments = queries.balanced_shards(spark, sample_tables).collect()
    assert_valid_shard_assignment(assignments, lambda row: texts[row.doc_id], 8)
    checksums = {doc_id: zlib.crc32(text.encode()) for doc_id, text in texts.items()}
    assert {row.doc_id: row.text_crc32 for row in assignments} == checksums
