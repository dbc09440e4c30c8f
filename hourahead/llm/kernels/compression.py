"""Text quality classification based on which of two zstandard dictionaries compresses better."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard

# Texts are compressed in chunks of at most this many bytes. In a longer frame, back-references
# would point to the text itself, so the dictionaries would have no effect on most of a long text.
CHUNK_BYTES = 2048

_COMPRESSION_LEVEL = 3
# Dictionary training needs this many samples, totaling this multiple of the target size.
_MIN_SAMPLES, _MIN_SURPLUS = 16, 2
_RIDGE = 0.01


@dataclass(frozen=True)
class DictionaryPair:
    """Two dictionaries of similar size, so that size alone does not bias the comparison."""

    bad: bytes
    good: bytes

    @classmethod
    def build(
        cls, bad: Sequence[bytes], good: Sequence[bytes], max_bytes: int
    ) -> "DictionaryPair":
        """Train one dictionary on the bad samples and one on the good samples."""
        size = min(max_bytes, sum(map(len, bad)), sum(map(len, good)))
        return cls(_train_dictionary(bad, size), _train_dictionary(good, size))

    def measure(self, texts: Sequence[bytes]) -> np.ndarray:
        """Compute the margin and density features for each text.

        The margin is the difference between the two compressed sizes divided by their sum, and is
        positive if the good dictionary compresses better. The density is the smaller compressed
        size divided by the raw size. Only density detects highly repetitive text, which compresses
        well without either dictionary.
        """
        compressors = [_build_compressor(self.bad), _build_compressor(self.good)]
        sizes = [[_compressed_size(c, text) for c in compressors] for text in texts]
        bad, good = np.array(sizes, float).reshape(-1, 2).T
        raw = np.array([len(text) for text in texts])
        return np.stack(
            [(bad - good) / (bad + good), np.minimum(bad, good) / raw.clip(1)], axis=1
        )


@dataclass(frozen=True)
class Calibration:
    """A logistic model that maps margin and density to the log-odds that a text is good."""

    usual_density: float
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> "Calibration":
        """Fit Platt scaling on texts of both classes held out from dictionary training."""
        n_good = labels.sum()
        n_bad = len(labels) - labels.sum()
        targets = np.where(labels, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
        density_cap = float(np.quantile(features[labels == 1, 1], 0.1))
        clipped = np.minimum(features, [np.inf, density_cap])
        mean = clipped.mean(axis=0)
        std = clipped.std(axis=0).clip(1e-3)
        design = np.column_stack([(clipped - mean) / std, np.ones(len(clipped))])

        # Use an upper bound on the Hessian of the loss so that updates never overshoot.
        step = np.linalg.inv(design.T @ design / 4 + _RIDGE * np.eye(3))
        coefs = np.zeros(3)
        for _ in range(500):
            coefs -= step @ (
                design.T @ (_sigmoid(design @ coefs) - targets) + _RIDGE * coefs
            )
        weights = coefs[:2] / std
        return cls(density_cap, weights, float(coefs[2] - mean @ weights))

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds that each text is good.

        Density is capped at `usual_density` so that unusually dense texts, such as very short
        ones, gain no advantage.
        """
        clipped = np.minimum(features, [np.inf, self.usual_density])
        return (clipped * self.weights).sum(axis=1) + self.bias


@dataclass(frozen=True)
class QualityModel:
    """An ensemble of calibrated dictionary pairs. Falls back to the prior `share_good` if empty."""

    share_good: float
    judges: tuple[tuple[DictionaryPair, Calibration], ...] = ()

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is good. Empty texts score 0."""
        contents = texts.cast(pa.large_binary()).to_pylist()
        logits = [
            calibration.log_odds(pair.measure(contents))
            for pair, calibration in self.judges
        ]
        scores = _sigmoid(np.mean(logits, axis=0)) if logits else self.share_good
        return pa.array(np.where([bool(content) for content in contents], scores, 0.0))


def compute_compression_features(
    pairs: Sequence[DictionaryPair], texts: pa.Array
) -> pa.Array:
    """Return one list per text, with the margin and density for each dictionary pair in order."""
    contents = texts.cast(pa.large_binary()).to_pylist()
    return pa.array(np.hstack([pair.measure(contents) for pair in pairs]).tolist())


def _train_dictionary(samples: Sequence[bytes], size: int) -> bytes:
    """Train a dictionary, or concatenate an equal fraction of each sample if data is too scarce."""
    total = sum(map(len, samples))
    if len(samples) < _MIN_SAMPLES or size < CHUNK_BYTES or total < _MIN_SURPLUS * size:
        return b"".join(
            sample[: len(sample) * size // max(1, total)] for sample in samples
        )
    return zstandard.train_dictionary(
        size, list(samples), k=200, d=6, level=_COMPRESSION_LEVEL
    ).as_bytes()


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_content_size=False,
        write_dict_id=False,
    )


def _compressed_size(compressor: zstandard.ZstdCompressor, text: bytes) -> int:
    n_chunks = len(text) // CHUNK_BYTES + 1
    bounds = [len(text) * i // n_chunks for i in range(n_chunks + 1)]
    return sum(
        len(compressor.compress(text[start:end]))
        for start, end in zip(bounds, bounds[1:])
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
