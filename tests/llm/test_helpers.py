"""Test salted aggregation, the Bloom filter, connected components and sampling."""

import random

import pytest
from pyspark.sql import functions as F

from hourahead.llm import bloom
from hourahead.llm.components import connected_components
from hourahead.llm.groups import SaltedGroups
from hourahead.llm.sampling import sample_balanced_excerpts, sample_labelled_documents
from hourahead.operators import skew
from tests.llm.support import create_docs_df, sort_rows
from tests.support.tables import create_df


def test_hot_key_uses_all_salts_and_aggregates_join_to_every_row(spark):
    skewed_df = spark.range(1_000).selectExpr(
        "case when id < 900 then 0 when id < 990 then id end key"
    )
    groups = SaltedGroups(skewed_df, "key")
    summaries_df = groups.summarise(F.count("*").alias("n"))
    assert {row.n: len(row.salts) for row in summaries_df.collect()} == {900: 8, 1: 1}
    counts_df = groups.attach(summaries_df).groupBy("n").count()
    assert dict(counts_df.collect()) == {900: 900, 1: 90, None: 10}


@pytest.mark.parametrize(
    ("max_words", "most_false"), [(bloom.MAX_WORDS, 100), (16, 99_000)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, max_words, most_false
):
    monkeypatch.setattr(bloom, "MAX_WORDS", max_words)
    filtered_df = bloom.BloomFilter(spark.range(1_000), "id", 1_000).filter(
        spark.range(100_000)
    )
    counts = filtered_df.agg(
        F.count_if(F.col("id") < 1_000), F.count_if(F.col("id") >= 1_000)
    ).first()
    assert counts[0] == 1_000 and counts[1] <= most_false


@pytest.mark.parametrize(
    ("cells", "length"), [(0, 12), (10**6, 200)], ids=["salted", "broadcast"]
)
def test_connected_components_of_chain_star_and_pair(spark, monkeypatch, cells, length):
    monkeypatch.setattr(skew, "MAX_BROADCAST_CELLS", cells)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 20)
    chain = random.Random(1).sample(range(length), length)
    star = range(500, 600)
    pair = [-5, -6]
    edges = [*zip(chain, chain[1:]), *((500, leaf) for leaf in star[1:]), tuple(pair)]
    nodes_by_component = {}
    for node, label in connected_components(
        create_df(spark, "a long, b long", edges)
    ).collect():
        nodes_by_component.setdefault(label, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        sorted(pair),
        sorted(chain),
        list(star),
    ]


def test_labelled_sample_excludes_invalid_labels_and_duplicates(spark):
    docs = create_docs_df(
        spark, [(1, "a"), (2, "a"), (3, "b"), (4, None), (5, "d"), (5, "c"), (6, "e")]
    )
    label_rows = [
        (1, 1),
        (1, 1),
        (2, 1),
        (3, 0),
        (3, 1),
        (4, 0),
        (5, 0),
        (6, None),
        (6, 7),
        (None, 1),
    ]
    sample_df = sample_labelled_documents(
        docs, create_df(spark, "doc_id long, label int", label_rows), 100
    )
    assert sort_rows(sample_df.select("text", "label").collect()) == [
        ("", 0),
        ("a", 1),
        ("c", 0),
    ]


def test_samples_are_bounded_and_do_not_depend_on_partitioning(spark):
    def collect_samples(n_partitions):
        ids_df = spark.range(0, 2_000, 1, n_partitions)
        docs = ids_df.selectExpr("id doc_id", "repeat(id || ' ', 50) text")
        labelled_df = sample_labelled_documents(
            docs, docs.selectExpr("doc_id", "doc_id % 2 label"), 50
        )
        examples_df = docs.selectExpr("text", "if(doc_id < 5, 'rare', 'common') label")
        return sorted(labelled_df.collect()), sorted(
            sample_balanced_excerpts(examples_df, 40, 30).collect()
        )

    labelled_rows, excerpts = collect_samples(1)
    assert (labelled_rows, excerpts) == collect_samples(7)
    assert len(labelled_rows) == 50 and {len(row.excerpt) for row in excerpts} == {30}
    assert [row.label for row in excerpts] == ["common"] * 20 + ["rare"] * 5


def test_sample_is_bounded_with_high_cardinality_labels(spark):
    examples_df = spark.range(2_000).selectExpr(
        "'text ' || id text", "string(least(id, 1500)) label"
    )
    labels = [
        row.label for row in sample_balanced_excerpts(examples_df, 40, 30).collect()
    ]
    assert 39 <= len(labels) == len(set(labels)) <= 40
