"""Test GRU gradients and language identification accuracy on held-out and synthetic texts."""

import random

import numpy as np
import pytest

from hourahead.llm import queries
from hourahead.llm.kernels import gru
from hourahead.llm.language import (
    LanguageTrainingConfig,
    identify_language,
    filter_by_language,
    language_spans,
    train_language_model,
)
from hourahead.llm.saved_models import load_model, save_model
from hourahead.llm.tables import read_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    create_docs_df,
    sort_rows,
    create_docs_from_texts,
    generate_random_words,
    add_conflicting_columns,
)
from tests.support.tables import create_df

LABELLED_SCHEMA = "text string, lang string"
# Alphabets for two synthetic languages.
ALPHABETS = {"soft": "aeilmnou", "hard": "aekprtxzß"}


def generate_text(language, n_words, seed=0):
    return " ".join(
        generate_random_words(random.Random(seed), n_words, ALPHABETS[language])
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(language, 60, seed), language)
        for language in ALPHABETS
        for seed in range(1, 30)
    ]
    invalid_rows = [(None, "soft"), ("123", "digits"), ("no language", None)]
    return train_language_model(
        create_df(spark, LABELLED_SCHEMA, rows + invalid_rows),
        LanguageTrainingConfig(steps=40),
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    net = gru.Network(
        *(weights.astype(float) for weights in gru.Network.random(3, 2, rng))
    )
    symbols = rng.integers(0, 3, (6, 4))
    classes = np.array([0, 1, 1, 0])
    symbols[4:, 0] = gru.PAD
    _, gradients = gru.loss_and_gradients(net, symbols, classes)
    for weights, gradient in zip(net, gradients):
        direction = 1e-6 * rng.normal(size=weights.shape)
        losses = []
        for step in (direction, -2 * direction):
            weights += step
            losses.append(gru.loss_and_gradients(net, symbols, classes)[0])
        weights += direction
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            (gradient * direction).sum(), rel=1e-4
        )


def test_prediction_uses_full_text_and_spans_cover_every_byte(spark, model):
    soft_text = generate_text("soft", 3_000) + " "
    hard_text = generate_text("hard", 6_000)
    docs = create_docs_from_texts(spark, [soft_text + hard_text])
    (row,) = language_spans(identify_language(docs, model), model).collect()
    assert row.lang_pred == "hard" and 0.55 < row.score < 0.8
    predicted_labels = [
        span.language for span in row.spans for _ in range(span.start, span.end)
    ]
    true_labels = ["soft"] * len(soft_text.encode()) + ["hard"] * len(
        hard_text.encode()
    )
    assert (
        np.mean([a == b for a, b in zip(predicted_labels, true_labels, strict=True)])
        > 0.95
    )


def test_texts_without_letters_are_undetermined_and_dropped(spark, model):
    assert model.languages == ("hard", "soft")
    docs = add_conflicting_columns(
        create_docs_df(spark, [*EDGE_CASE_ROWS, (5, "12 + 3 🙂")]), "score"
    )
    rows = identify_language(docs, model).collect()
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            0.5 <= row.score <= 1
            if has_letter
            else (row.lang_pred, row.score) == ("und", 0)
        )
    assert_conflicting_columns_preserved(rows)
    filtered_rows = filter_by_language(docs, model).select("doc_id", "text").collect()
    assert sort_rows(filtered_rows) == sort_rows(
        (r.doc_id, r.text) for r in rows if r.score
    )


def test_filter_drops_other_languages_and_low_confidence_texts(spark, model):
    texts = [
        generate_text("soft", 50),
        generate_text("hard", 50),
        f"{generate_text('soft', 60)} {generate_text('hard', 40)}",
    ]
    filtered_df = filter_by_language(
        create_docs_from_texts(spark, texts), model, min_score=0.8, languages=["soft"]
    )
    assert [row.doc_id for row in filtered_df.collect()] == [0]


def test_untrained_model_predicts_undetermined_and_drops_only_texts_without_letters(
    spark, model
):
    untrained_model = train_language_model(create_df(spark, LABELLED_SCHEMA, []))
    docs = create_docs_from_texts(spark, ["a", "1"])
    assert {row[2:] for row in identify_language(docs, untrained_model).collect()} == {
        ("und", 0)
    }
    assert filter_by_language(docs, untrained_model).collect() == [(0, "a")]
    assert identify_language(create_docs_df(spark, []), model).collect() == []


def test_model_round_trip_preserves_scores(spark, model, tmp_path):
    save_model(spark, model, f"{tmp_path}/model")
    docs = create_docs_from_texts(
        spark, [generate_text("soft", 2), generate_text("hard", 50), "ae", None]
    )
    actual = identify_language(docs, load_model(spark, f"{tmp_path}/model")).collect()
    assert sorted(actual) == sorted(identify_language(docs, model).collect())


def test_accuracy_on_held_out_sample_documents(spark, sample_tables):
    true_labels = dict(
        read_table(spark, sample_tables, "documents").select("doc_id", "lang").collect()
    )
    rows = queries.document_languages(spark, sample_tables).collect()
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    ]
    assert (
        len(rows) == len(true_labels)
        and len(is_correct) > 250
        and np.mean(is_correct) > 0.98
    )
