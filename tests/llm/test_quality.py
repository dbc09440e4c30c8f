"""Test the compression classifier on held-out sample documents and synthetic prose and spam."""

import random

import numpy as np
import pytest

from hourahead.llm import queries
from hourahead.llm.quality import score_quality, train_quality_model
from hourahead.llm.saved_models import load_model, save_model
from hourahead.llm.tables import read_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    create_docs_df,
    create_docs_from_texts,
    generate_random_words,
    add_conflicting_columns,
)
from tests.support.tables import create_df

LABELS_SCHEMA = "doc_id bigint, label int"
WORDS_BY_LABEL = {
    label: generate_random_words(random.Random(label), 80) for label in (0, 1)
}


def generate_text(label, n_words, seed):
    return " ".join(random.Random(seed).choices(WORDS_BY_LABEL[label], k=n_words))


def train_model(spark, texts, labels):
    return train_quality_model(
        create_docs_from_texts(spark, texts),
        create_df(spark, LABELS_SCHEMA, enumerate(labels)),
    )


def score_texts(spark, model, texts):
    return [
        row.score
        for row in sorted(
            score_quality(create_docs_from_texts(spark, texts), model).collect()
        )
    ]


@pytest.fixture(scope="module")
def model(spark):
    labels = [i % 2 for i in range(120)]
    return train_model(
        spark, [generate_text(label, 300, i) for i, label in enumerate(labels)], labels
    )


def test_score_uses_full_text(spark, model):
    good_text = generate_text(1, 2_000, -1)
    bad_text = generate_text(0, 40_000, -2)
    scores = score_texts(spark, model, [good_text, bad_text, f"{good_text} {bad_text}"])
    assert scores[0] > 0.9 and scores[1] < scores[2] < 0.1


def test_edge_case_rows_are_scored_and_empty_texts_score_zero(spark, model):
    rows = score_quality(
        add_conflicting_columns(create_docs_df(spark, EDGE_CASE_ROWS), "score"), model
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(0 <= row.score <= 1 if row.text else row.score == 0 for row in rows)
    assert_conflicting_columns_preserved(rows)
    assert score_quality(create_docs_df(spark, []), model).collect() == []


@pytest.mark.parametrize(("labels", "share"), [([], 1 / 2), ([1, 1, 1, 0], 4 / 6)])
def test_falls_back_to_class_prior_with_too_few_labels(spark, labels, share):
    assert score_texts(spark, train_model(spark, "abcd", labels), ["text"]) == [share]


def test_trains_on_minimal_text(spark):
    minimal_model = train_model(
        spark, ["", "!", "a good text", "another good text"], [0, 0, 1, 1]
    )
    assert minimal_model.judges and all(
        0 <= score <= 1 for score in score_texts(spark, minimal_model, ["good", "!!"])
    )


def test_model_round_trip_preserves_scores(spark, model, tmp_path):
    save_model(spark, model, f"{tmp_path}/model")
    loaded_model = load_model(spark, f"{tmp_path}/model")
    texts = [generate_text(0, 9, -1), generate_text(1, 9, -1)]
    assert score_texts(spark, loaded_model, texts) == score_texts(spark, model, texts)


def test_classifies_held_out_documents_with_calibrated_scores(
    spark, large_sample_tables
):
    labels_df = read_table(spark, large_sample_tables, "labels")
    scored_df = queries.quality_scores(spark, large_sample_tables).filter("held_out")
    rows = (
        scored_df.join(labels_df, "doc_id")
        .select("quality", "predicted", "score")
        .collect()
    )
    y_true, y_pred, y_score = np.array(rows).T
    assert y_pred[y_true == 1].mean() > 0.98 and y_pred[y_true == 0].mean() < 0.1
    assert np.mean((y_score - y_true) ** 2) < 0.02
