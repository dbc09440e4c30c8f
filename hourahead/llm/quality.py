"""Quality classifier that compares compression with dictionaries built from good and bad text.

The labelled sample is split into stratified folds. For each fold, a pair of zstandard dictionaries
is built from the other folds, and the normalised difference in compressed size is calibrated on the
held-out fold. Scoring averages the log-odds of all pairs and requires no shuffle.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from hourahead.llm.documents import apply_kernel, valid_utf8_text
from hourahead.llm.kernels.compression import (
    CHUNK_BYTES,
    Calibration,
    DictionaryPair,
    QualityModel,
    compute_compression_features,
)
from hourahead.llm.sampling import excerpt, sample_labelled_documents


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Training settings. Dictionaries use one excerpt each from up to `max_docs` labelled texts."""

    max_docs: int = 10_000
    dictionary_bytes: int = 64 << 10
    folds: int = 3


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    config: QualityTrainingConfig = QualityTrainingConfig(),
) -> QualityModel:
    """Train a quality model from `labels`, which has `doc_id` and `label` (1 = good, 0 = bad).

    If either class has fewer than two texts, the model predicts the smoothed positive rate for
    every text, which is 0.5 when there are no labels.
    """
    sample = sample_labelled_documents(docs, labels, config.max_docs)
    rows = sorted(
        sample.select("label", "draw", excerpt(CHUNK_BYTES).alias("piece")).collect()
    )
    is_good = np.array([row.label for row in rows], int)
    positive_rate = float((is_good.sum() + 1) / (len(rows) + 2))
    n_folds = min(config.folds, *np.bincount(is_good, minlength=2))
    if n_folds < 2:
        return QualityModel(positive_rate)

    # Rows are sorted by label, so round-robin assignment puts both classes in every fold.
    fold_ids = np.arange(len(rows)) % n_folds

    def get_excerpts(label: int, held_out_fold: int) -> list[bytes]:
        train_indices = np.flatnonzero((is_good == label) & (fold_ids != held_out_fold))
        return [rows[i].piece.encode() for i in train_indices]

    pairs = [
        DictionaryPair.build(
            get_excerpts(0, fold), get_excerpts(1, fold), config.dictionary_bytes
        )
        for fold in range(n_folds)
    ]
    features = _compute_full_text_features(sample, pairs)
    calibrations = (
        Calibration.fit(features[fold_ids == fold, fold], is_good[fold_ids == fold])
        for fold in range(n_folds)
    )
    return QualityModel(positive_rate, tuple(zip(pairs, calibrations)))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the probability that the whole text is good. Null and empty texts get 0."""
    return docs.withColumn(
        "score", apply_kernel(lambda: model.score, valid_utf8_text(), "double")
    )


def _compute_full_text_features(
    sample: DataFrame, pairs: list[DictionaryPair]
) -> np.ndarray:
    """Return an array of shape (texts, pairs, features), sorted by `label` and `draw`."""
    features = apply_kernel(
        lambda: partial(compute_compression_features, pairs),
        sample.text,
        "array<double>",
    )
    rows = sorted(sample.select("label", "draw", features.alias("measures")).collect())
    return np.array([row.measures for row in rows]).reshape(len(rows), len(pairs), -1)
