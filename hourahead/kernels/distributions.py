"""Kernels that compare train and test distributions, partitioned by value range."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPLITS = ("train", "test")

VALUE_COUNTS_SCHEMA = (
    "position bigint, range_no bigint, x array<double>, next_x double, lowest double, "
    "highest double, train array<bigint>, train_below bigint, train_total bigint, "
    "test array<bigint>, test_below bigint, test_total bigint"
)
RANGE_SCHEMA = (
    "position bigint, n_train bigint, n_test bigint, train_sum double, test_sum double, "
    "area double, n_outside bigint"
)


def count_values(
    cuts: Sequence[np.ndarray], rows_per_sort: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """`mapInArrow` kernel that emits partial value counts per block, feature and range.

    Input columns are `is_train` followed by the features. Each output row holds the block's
    distinct values `x` in that range and their counts per split. It also summarizes the block's
    values outside the range, so that ranges can be processed independently.
    """
    for block in _coalesce_batches(batches, rows_per_sort):
        is_train, *columns = block.columns
        masks = (is_train, pc.invert(is_train))
        for position, column in enumerate(columns):
            samples = [
                np.sort(column.filter(mask).drop_null().to_numpy()) for mask in masks
            ]
            yield _count_values_by_range(position, cuts[position], samples)


def compare_range(margin: float, partials: pa.Table) -> pa.Table:
    """Merge all blocks' partial counts for one range into its contribution to a feature's metrics."""
    x, inverse = np.unique(
        pc.list_flatten(partials["x"]).to_numpy(), return_inverse=True
    )
    counts, cdfs = [], []
    for split in _SPLITS:
        counts.append(
            np.bincount(inverse, pc.list_flatten(partials[split]).to_numpy(), len(x))
        )
        below, total = (
            pc.sum(partials[f"{split}_{name}"]).as_py() for name in ("below", "total")
        )
        cdfs.append((below + np.cumsum(counts[-1])) / max(total, 1))
    next_x, train_mins, train_maxes = (
        np.sort(partials[name].drop_null().to_numpy())
        for name in ("next_x", "lowest", "highest")
    )
    widths = np.diff(np.append(x, next_x[:1] if len(next_x) else x[-1:]))
    train_counts, test_counts = counts
    in_train_range = np.ones(len(x), dtype=bool)
    if len(train_mins):
        in_train_range = (train_mins[0] - x <= margin) & (x - train_maxes[-1] <= margin)
    metrics = {
        "position": partials["position"][0].as_py(),
        "n_train": int(train_counts.sum()),
        "n_test": int(test_counts.sum()),
        "train_sum": np.sum(x * train_counts),
        "test_sum": np.sum(x * test_counts),
        "area": np.sum(np.abs(cdfs[0] - cdfs[1]) * widths),
        "n_outside": int(test_counts[~in_train_range].sum()),
    }
    return pa.Table.from_pylist([metrics])


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _count_values_by_range(
    position: int, cuts: np.ndarray, samples: Sequence[np.ndarray]
) -> pa.RecordBatch:
    """Count a feature's sorted train and test values per range. `cuts` are inclusive lower bounds."""
    x = np.union1d(*map(np.unique, samples))
    n_ranges = len(cuts) + 1
    edges = np.concatenate([[0], np.searchsorted(x, cuts), [len(x)]])
    offsets = pa.array(edges, pa.int32())
    train = samples[0]
    train_min, train_max = (train[0], train[-1]) if len(train) else (None, None)
    columns = {
        "position": np.full(n_ranges, position),
        "range_no": np.arange(n_ranges),
        "x": pa.ListArray.from_arrays(offsets, x),
        "next_x": pa.array(np.append(x, 0)[edges[1:]], mask=edges[1:] == len(x)),
        "lowest": pa.repeat(pa.scalar(train_min, pa.float64()), n_ranges),
        "highest": pa.repeat(pa.scalar(train_max, pa.float64()), n_ranges),
    }
    for split, sample in zip(_SPLITS, samples):
        n_below = np.append(np.searchsorted(sample, x), len(sample))
        columns[split] = pa.ListArray.from_arrays(offsets, np.diff(n_below))
        columns[f"{split}_below"] = n_below[edges[:-1]]
        columns[f"{split}_total"] = np.full(n_ranges, len(sample))
    return pa.record_batch(columns)
