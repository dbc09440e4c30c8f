"""A toxicity classifier: gradient-boosted trees over dense features, with isotonic calibration.

Apart from a short built-in list, the lexicon is learned from the labelled data, so it covers any
language found there. A lexicon overfits the texts it was learned from, so the trees are trained on
out-of-fold features to avoid target leakage. Scoring requires no shuffle.
"""

from collections import Counter
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from hourahead.llm.documents import (
    apply_kernel,
    unwrap_rows,
    valid_utf8_text,
    wrap_rows,
)
from hourahead.llm.kernels.abuse import Lexicon, distinct_terms
from hourahead.llm.sampling import sample_labelled_documents
from hourahead.storage.output import create_small_dataframe
from hourahead.storage.scratch import enable_checkpoints

# Minimum ratio of a term's frequency in toxic texts to its frequency in clean texts.
MIN_RATE_RATIO = 30
# Log-likelihood ratio thresholds (against chance) for likely and high-confidence abusive terms.
LIKELY_EVIDENCE, SURE_EVIDENCE = 6.0, 12.0


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training settings. `max_docs` caps the labelled sample and `max_terms` the learned lexicon.

    One in every `calibrate_every` documents is held out from tree training for calibration. If the
    minority class is small, the minimum leaf size is reduced to a fifth of its count.
    """

    max_docs: int = 12_000
    max_terms: int = 50_000
    folds: int = 5
    calibrate_every: int = 4
    trees: int = 12
    depth: int = 3
    min_leaf_docs: int = 10
    learning_rate: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. Falls back to the prior `share_toxic` when `trees` is None."""

    share_toxic: float
    lexicon: Lexicon = Lexicon()
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train a model from `labels`, which has `doc_id` and `label` (1 for toxic, 0 for clean).

    If either class has fewer than two examples, the model predicts the smoothed toxic class
    prior, which is 0.5 when there are no labels.
    """
    sample_df = sample_labelled_documents(docs, labels, config.max_docs)
    sample_df = sample_df.withColumn("fold", F.pmod("draw", F.lit(config.folds)))
    fold_counts = np.array(sample_df.agg(_counts_by_fold(config.folds)).first()[0])
    n_clean, n_toxic = fold_counts.sum(axis=0).tolist()
    toxic_prior = (n_toxic + 1) / (n_clean + n_toxic + 2)
    if min(n_clean, n_toxic) < 2:
        return ToxicityModel(toxic_prior)

    *out_of_fold_lexicons, lexicon = _learn_lexicons(
        sample_df, fold_counts, config.max_terms
    )
    fold_dfs = (
        sample_df.filter(F.col("fold") == fold).select(
            "label", "draw", _extract_features(fold_lexicon)
        )
        for fold, fold_lexicon in enumerate(out_of_fold_lexicons)
    )
    examples = sorted(reduce(DataFrame.union, fold_dfs).collect())
    return ToxicityModel(
        toxic_prior, lexicon, *_fit(docs.sparkSession, examples, config)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that the whole text is toxic. Null and empty texts score 0."""
    features_df = wrap_rows(
        docs,
        is_empty=valid_utf8_text() == "",
        features=_extract_features(model.lexicon),
    )
    if model.trees is None:
        scored_df = features_df.withColumn("score", F.lit(model.share_toxic))
    else:
        uncalibrated_df = model.trees.transform(
            features_df.withColumn("features", array_to_vector("features"))
        )
        scored_df = model.calibration.transform(uncalibrated_df)
    return unwrap_rows(
        scored_df, score=F.when(F.col("is_empty"), 0.0).otherwise(F.col("score"))
    )


def _extract_features(lexicon: Lexicon) -> Column:
    return apply_kernel(lambda: lexicon.features, valid_utf8_text(), "array<double>")


def _counts_by_fold(n_folds: int) -> Column:
    """Build an aggregate expression that counts the clean and toxic rows in each fold."""

    def count_rows(fold: int, label: int) -> Column:
        return F.count_if((F.col("fold") == fold) & (F.col("label") == label))

    return F.array(
        *(F.array(count_rows(fold, 0), count_rows(fold, 1)) for fold in range(n_folds))
    )


def _learn_lexicons(
    sample_df: DataFrame, fold_counts: np.ndarray, max_terms: int
) -> list[Lexicon]:
    """Return one out-of-fold lexicon per fold, followed by a lexicon learned from all folds."""
    folds = range(len(fold_counts))
    terms = F.explode_outer(
        apply_kernel(lambda: distinct_terms, sample_df.text, "array<string>")
    )
    terms_df = sample_df.select("fold", "label", terms.alias("term"))
    term_counts_df = terms_df.groupBy("term").agg(
        _counts_by_fold(len(folds)).alias("counts")
    )

    def score_term(held_out_fold: int | None) -> Column:
        train_folds = [fold for fold in folds if fold != held_out_fold]
        clean, toxic = (
            sum(F.col("counts")[fold][label] for fold in train_folds)
            for label in (0, 1)
        )
        return _log_likelihood_ratio(
            clean, toxic, *fold_counts[train_folds].sum(axis=0).clip(1).tolist()
        )

    scored_df = term_counts_df.select(
        "term", F.array(*map(score_term, [*folds, None])).alias("evidence")
    )
    max_score = F.array_max("evidence")
    candidates_df = scored_df.filter(max_score >= LIKELY_EVIDENCE).orderBy(
        max_score.desc(), "term"
    )
    rows = candidates_df.limit(max_terms).collect()

    def select_terms(lexicon_index: int, threshold: float) -> tuple[str, ...]:
        return tuple(
            row.term for row in rows if row.evidence[lexicon_index] >= threshold
        )

    return [
        Lexicon(
            select_terms(lexicon_index, SURE_EVIDENCE),
            select_terms(lexicon_index, LIKELY_EVIDENCE),
        )
        for lexicon_index in range(len(folds) + 1)
    ]


def _log_likelihood_ratio(
    clean: Column, toxic: Column, n_clean: int, n_toxic: int
) -> Column:
    """Compute the log-likelihood ratio of a term's toxic rate against the sample's base rate."""

    def class_contribution(observed: Column, class_total: int) -> Column:
        expected = (clean + toxic) * (class_total / (n_clean + n_toxic))
        return F.when(
            observed > 0, observed * F.log(F.try_divide(observed, expected))
        ).otherwise(0.0)

    meets_ratio = toxic * n_clean >= MIN_RATE_RATIO * clean * n_toxic
    return F.when(
        meets_ratio,
        class_contribution(toxic, n_toxic) + class_contribution(clean, n_clean),
    ).otherwise(0.0)


def _fit(
    spark: SparkSession, examples: list[Row], config: ToxicityTrainingConfig
) -> tuple[GBTClassificationModel, IsotonicRegressionModel]:
    """Fit the classifier and calibrator. The split is stratified so that each sees both classes."""
    rows = [
        (float(label), features, i % config.calibrate_every == 0)
        for class_label in (0, 1)
        for i, (label, _, features) in enumerate(
            row for row in examples if row.label == class_label
        )
    ]
    examples_df = create_small_dataframe(
        spark, rows, "label double, features array<double>, calibrates boolean"
    )
    examples_df = examples_df.withColumn("features", array_to_vector("features"))
    n_minority = min(Counter(row.label for row in examples).values())
    enable_checkpoints(spark)
    gbt_model = GBTClassifier(
        maxIter=config.trees,
        maxDepth=config.depth,
        minInstancesPerNode=max(1, min(config.min_leaf_docs, n_minority // 5)),
        stepSize=config.learning_rate,
        maxBins=128,
        seed=config.seed,
    ).fit(examples_df.filter("not calibrates"))
    isotonic = IsotonicRegression(
        featuresCol="probability", featureIndex=1, predictionCol="score"
    )
    return gbt_model, isotonic.fit(
        gbt_model.transform(examples_df.filter("calibrates"))
    )
