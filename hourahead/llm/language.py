"""Language identification with a byte-level bidirectional GRU.

The network classifies every byte of a text, and document probabilities are the mean of the per-byte
probabilities. Training uses a bounded sample; inference requires no shuffle.
"""

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourahead.llm.documents import apply_kernel, valid_utf8_text
from hourahead.llm.kernels import gru
from hourahead.llm.kernels.language import LETTER, UNDETERMINED, LanguageModel
from hourahead.llm.sampling import sample_balanced_excerpts

# Low enough to keep a text that is split evenly between two languages.
MIN_SCORE = 0.35


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Training settings. Samples one `excerpt_chars` excerpt each from up to `max_docs` documents.

    `n_units` is the hidden size per direction. It defaults to two per language, clamped to between
    8 and 128. For dozens of languages, also increase `max_docs` and `steps`.
    """

    max_docs: int = 3_600
    excerpt_chars: int = 1_000
    n_units: int | None = None
    steps: int = 200
    batch_size: int = 32
    learning_rate: float = 0.02
    seed: int = 0


def train_language_model(
    docs: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel:
    """Train on `text` and `lang`, ignoring rows with a null language or no letters.

    If no rows remain, return an empty model that labels every text as undetermined.
    """
    examples = docs.select(
        valid_utf8_text().alias("text"), F.col("lang").cast("string").alias("label")
    )
    excerpts = sample_balanced_excerpts(examples, config.max_docs, config.excerpt_chars)
    sample = sorted(excerpts.filter(F.col("excerpt").rlike(LETTER)).collect())
    if not sample:
        return LanguageModel()
    languages, class_ids = np.unique([row.label for row in sample], return_inverse=True)
    network = gru.train(
        [row.excerpt.encode() for row in sample],
        class_ids,
        config.n_units or min(max(8, 2 * len(languages)), 128),
        config.steps,
        config.batch_size,
        config.learning_rate,
        config.seed,
    )
    return LanguageModel(tuple(languages.tolist()), network)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its probability, `score`. Texts with no letters get `und` and 0."""
    prediction = _predict_language(model)
    return docs.withColumns(
        {"lang_pred": prediction["language"], "score": prediction["score"]}
    )


def language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `spans`: each span's `language`, `start` and exclusive `end`, as UTF-8 byte offsets."""
    schema = "array<struct<start long, end long, language string>>"
    return docs.withColumn(
        "spans", apply_kernel(lambda: model.spans, valid_utf8_text(), schema)
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Filter to rows whose predicted language is in `languages` and scores at least `min_score`.

    Rows are returned unchanged. `languages` defaults to all of the model's languages; with that
    default and an empty model, only texts with no letters are dropped.
    """
    if not model.languages and languages is None:
        return docs.filter(valid_utf8_text().rlike(LETTER))
    allowed = [
        name for name in model.languages if languages is None or name in languages
    ]
    prediction = _predict_language(model)
    is_allowed = prediction["language"].isin(allowed) & (
        prediction["language"] != UNDETERMINED
    )
    return docs.filter(is_allowed & (prediction["score"] >= min_score))


def _predict_language(model: LanguageModel) -> Column:
    return apply_kernel(
        lambda: model.identify, valid_utf8_text(), "language string, score double"
    )
