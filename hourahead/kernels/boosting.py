"""A small gradient-boosted tree learner for one series, since MLlib cannot run inside a task."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class SeriesBooster:
    """`applyInArrow` kernel that fits on a series' training rows and forecasts the rest.

    Input columns are `ts`, `is_train`, `label` and the `features` array. The output contains the
    non-training rows, drops `is_train`, `label` and `features`, and adds `prediction` and `n_train`.
    """

    trees: int = 40
    max_depth: int = 3
    learning_rate: float = 0.25
    min_leaf_rows: int = 5
    max_bins: int = 32

    def forecast(self, series: pa.Table) -> pa.Table:
        """Fit a model on one series and predict its non-training rows."""
        series = series.sort_by("ts").combine_chunks()
        is_train = series["is_train"].to_numpy()
        flat_features = (
            series["features"].chunk(0).flatten().to_numpy(zero_copy_only=False)
        )
        bins = self._bin(flat_features.reshape(series.num_rows, -1), is_train)
        prediction = self._boost(bins, series["label"].to_numpy()[is_train], is_train)[
            ~is_train
        ]
        return (
            series.drop_columns(["is_train", "label", "features"])
            .filter(~is_train)
            .append_column("prediction", pa.array(prediction))
            .append_column("n_train", pa.repeat(int(is_train.sum()), len(prediction)))
        )

    def _bin(self, features: np.ndarray, is_train: np.ndarray) -> np.ndarray:
        """Bin features by training-set quantiles. Missing values go in the lowest bin."""
        features = np.where(np.isnan(features), -np.inf, features)
        sorted_train = np.sort(features[is_train], axis=0)
        edges = sorted_train[
            np.arange(1, self.max_bins) * len(sorted_train) // self.max_bins
        ]
        non_constant = np.flatnonzero(sorted_train[0] < sorted_train[-1]).tolist() or [
            0
        ]
        return np.column_stack(
            [np.searchsorted(edges[:, i], features[:, i]) for i in non_constant]
        )

    def _boost(
        self, bins: np.ndarray, labels: np.ndarray, is_train: np.ndarray
    ) -> np.ndarray:
        """Fit each tree to the training residuals, updating predictions for all rows as it goes."""
        row_idx = np.arange(len(bins))
        train_bins = bins[is_train]
        prediction = np.full(len(bins), labels.mean())
        for _ in range(self.trees):
            residuals = labels - prediction[is_train]
            node = np.zeros(len(bins), dtype=np.int64)
            for depth in range(self.max_depth):
                feature, split_bin = self._best_splits(
                    train_bins, residuals, node[is_train], 2**depth
                )
                node = 2 * node + (bins[row_idx, feature[node]] > split_bin[node])
            sums = np.bincount(node[is_train], residuals, 2**self.max_depth)
            counts = np.bincount(node[is_train], minlength=2**self.max_depth)
            prediction += self.learning_rate * (sums / np.maximum(counts, 1))[node]
        return prediction

    def _best_splits(
        self, bins: np.ndarray, residuals: np.ndarray, node: np.ndarray, n_nodes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's split (feature, last left bin) that minimizes the squared error."""
        shape = (n_nodes, bins.shape[1], self.max_bins)
        hist_idx = (
            (node[:, None] * shape[1] + np.arange(shape[1])) * self.max_bins + bins
        ).ravel()
        weights = np.repeat(residuals, shape[1])
        left_sum = (
            np.bincount(hist_idx, weights, np.prod(shape)).reshape(shape).cumsum(axis=2)
        )
        left_n = (
            np.bincount(hist_idx, minlength=np.prod(shape))
            .reshape(shape)
            .cumsum(axis=2)
        )
        right_sum = left_sum[..., -1:] - left_sum
        right_n = left_n[..., -1:] - left_n
        score = left_sum**2 / np.maximum(left_n, 1) + right_sum**2 / np.maximum(
            right_n, 1
        )
        score[np.minimum(left_n, right_n) < self.min_leaf_rows] = -1
        feature, split_bin = np.divmod(
            score.reshape(n_nodes, -1).argmax(axis=1), self.max_bins
        )
        return feature, np.where(score.max(axis=(1, 2)) < 0, self.max_bins, split_bin)
