"""Nearest-neighbour search for KNN imputation, within tiles partitioned by Spark.

Rows are compared by NaN-aware Euclidean distance, `sqrt(n / m * sum of squared differences)`, over
the m of n measures present in both. The difference in any one measure gives a lower bound, so
donors are sorted by a measure and scanned outwards from each receiver's position until the bound
rules out any closer donor. This prunes most pairs.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Pairs compared per vectorised step; small enough for the arrays to fit in the CPU cache.
_PAIRS_PER_STEP = 1 << 14
# Neighbours are encoded as `distance + 1j * row`. NumPy sorts complex numbers by real part, then
# imaginary part, and rows are in time order, so ties on distance go to the earlier donor.
_NO_NEIGHBOUR = complex(np.inf, 0)


@dataclass(frozen=True)
class _TileBatch:
    """Complete tiles sorted by tile and time. `values` is (measures, rows), with NaN for missing."""

    tile: np.ndarray
    time: np.ndarray
    values: np.ndarray
    _sorted: dict = field(default_factory=dict)

    def along(self, axis: int) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices sorted by tile and measure `axis`, and each row's rank in that order."""
        if axis not in self._sorted:
            order = np.lexsort((self.values[axis], self.tile))
            self._sorted[axis] = order, np.argsort(order)
        return self._sorted[axis]

    def later_copies(self, max_copies: int) -> np.ndarray:
        """Find duplicate rows past the first `max_copies` in a tile, e.g. from a stuck meter."""
        bits = self.values.view(np.int64)
        order = np.lexsort((bits.sum(axis=0), self.tile))
        dedup_keys = np.vstack([self.tile, bits]).take(order, axis=1)
        is_run_start = np.append(
            True, (dedup_keys[:, 1:] != dedup_keys[:, :-1]).any(axis=0)
        )
        positions = np.arange(len(order))
        return order[
            positions - np.maximum.accumulate(positions * is_run_start) >= max_copies
        ]


@dataclass(frozen=True)
class DonorSearch:
    """`mapInArrow` kernel that finds the `k` nearest donors for each missing value in its tile.

    Input rows contain the keys, `tile`, `ts`, the measures and the `receives` and `donates` flags,
    sorted by keys, tile and time. A `slack` above 1 stops scans early for an approximate search:
    the farthest donor returned is at most `slack` times as far as in an exact search.

    The optional `settles` flag marks receivers with no candidate donors in other tiles. Their
    donors are pre-aggregated into a weighted mean, emitted as a single donor at distance 0.
    """

    keys: Sequence[str]
    measures: Sequence[str]
    targets: Sequence[str]
    k: int
    slack: float
    radius_hours: int | None

    def __call__(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in self._whole_tiles(batches):
            yield from self._search(table)

    def beside(
        self, columns: Sequence[str], batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield every row's `columns` plus an `_estimate_<i>` column per target.

        Each tile must be a complete series. An estimate is null unless the value is missing and
        has donors.
        """
        for table in self._whole_tiles(batches):
            result = table.select(columns)
            for i, (receivers, _, distances, donor_values) in enumerate(
                self._neighbours(table)
            ):
                found = np.isfinite(distances[:, 0])
                estimates = np.zeros(len(table))
                is_null = np.ones(len(table), dtype=bool)
                estimates[receivers[found]] = _weighted_mean(
                    donor_values[found], distances[found]
                )
                is_null[receivers[found]] = False
                result = result.append_column(
                    f"_estimate_{i}", pa.array(estimates, mask=is_null)
                )
            yield from result.to_batches()

    def _whole_tiles(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffer = []
        for batch in batches:
            table = pa.concat_tables([*buffer, pa.table(batch)]).combine_chunks()
            tile_ids = self._number_tiles(table)
            last_tile_start = np.searchsorted(tile_ids, tile_ids[-1])
            buffer = [table.slice(last_tile_start)]
            if last_tile_start:
                yield table.slice(0, last_tile_start)
        yield from buffer

    def _number_tiles(self, table: pa.Table) -> np.ndarray:
        is_tile_start = np.zeros(table.num_rows, dtype=bool)
        for name in (*self.keys, "tile"):
            is_tile_start[1:] |= pc.not_equal(
                table[name][1:], table[name][:-1]
            ).to_numpy()
        return np.cumsum(is_tile_start)

    def _neighbours(self, table: pa.Table) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield receivers and their donor indices, distances and values per target, nearest first."""
        values = np.array(
            [table[name].to_numpy() for name in self.measures], dtype=float
        )
        batch = _TileBatch(self._number_tiles(table), table["ts"].to_numpy(), values)
        is_receiver = table["receives"].to_numpy()
        is_donor = table["donates"].to_numpy()
        # Duplicates tie on distance, so no bound can prune them, but only the first k can be chosen.
        is_donor[batch.later_copies(self.k)] = False
        # Measures with the most hour-to-hour variation prune the most donors.
        axes = np.argsort(-np.nansum(np.abs(np.diff(values)), axis=1), kind="stable")
        for target in self.targets:
            column = values[self.measures.index(target)]
            receivers = np.flatnonzero(is_receiver & np.isnan(column))
            top_k = self._nearest(
                batch, axes, receivers, np.flatnonzero(is_donor & ~np.isnan(column))
            )
            top_k.sort()
            distances = top_k.real.copy()
            donor_idx = top_k.imag.astype(np.int64)
            yield receivers, donor_idx, distances, column[donor_idx]

    def _search(self, table: pa.Table) -> Iterator[pa.RecordBatch]:
        has_flag = "settles" in table.column_names
        single_tile = (
            table["settles"].to_numpy()
            if has_flag
            else np.zeros(len(table), dtype=bool)
        )
        for target, neighbours in zip(self.targets, self._neighbours(table)):
            receivers, donor_idx, distances, donor_values = neighbours
            is_final = single_tile[receivers] & np.isfinite(distances[:, 0])
            donor_values[is_final, 0] = _weighted_mean(
                donor_values[is_final], distances[is_final]
            )
            distances[is_final, 0], distances[is_final, 1:] = 0, np.inf
            found = np.isfinite(distances)
            donors = donor_idx[found]
            receiver_keys = table.select([*self.keys, "ts"]).take(
                receivers[np.nonzero(found)[0]]
            )
            yield from pa.table(
                {
                    **dict(zip(receiver_keys.column_names, receiver_keys.columns)),
                    "measure": pa.repeat(target, len(donors)),
                    "donor_ts": table["ts"].take(donors),
                    "distance": distances[found],
                    "donor_value": donor_values[found],
                }
            ).to_batches()

    def _nearest(
        self,
        batch: _TileBatch,
        axes: np.ndarray,
        receivers: np.ndarray,
        donors: np.ndarray,
    ) -> np.ndarray:
        """Find each receiver's nearest donors, comparing each pair on its first shared axis."""
        top_k = np.full((len(receivers), self.k), _NO_NEIGHBOUR)
        pending = [(np.arange(len(receivers)), donors)]
        for axis in axes:
            present = ~np.isnan(batch.values[axis])
            groups, pending = pending, []
            for receiver_idx, pool in groups:
                if not (len(receiver_idx) and len(pool)):
                    continue
                has_axis = present[receivers[receiver_idx]]
                active = receiver_idx[has_axis]
                candidates = pool[present[pool]]
                if len(active) and len(candidates):
                    top_k[active] = self._walk(
                        batch, axis, receivers[active], candidates, top_k[active]
                    )
                pending += [
                    (active, pool[~present[pool]]),
                    (receiver_idx[~has_axis], pool),
                ]
        return top_k

    def _walk(
        self,
        batch: _TileBatch,
        axis: int,
        receivers: np.ndarray,
        donors: np.ndarray,
        top_k: np.ndarray,
    ) -> np.ndarray:
        """Update `top_k` by scanning donors in both directions, sorted by tile and then `axis`."""
        coordinate = batch.values[axis]
        order, rank = batch.along(axis)
        donors = order[np.sort(rank[donors])]
        insert_pos = np.searchsorted(rank[donors], rank[receivers])
        cursors = {1: insert_pos, -1: insert_pos - 1}
        min_weight = len(batch.values) / np.sum(
            ~np.isnan(batch.values[:, receivers]), axis=0
        )
        stride = self.k
        while cursors:
            for direction, cursor in list(cursors.items()):
                next_donor = donors.take(cursor, mode="clip")
                bound = np.sqrt(
                    min_weight * (coordinate[next_donor] - coordinate[receivers]) ** 2
                )
                in_tile = _in_bounds(cursor, donors) & (
                    batch.tile[next_donor] == batch.tile[receivers]
                )
                active = np.flatnonzero(
                    in_tile & (bound * self.slack <= top_k[:, -1].real)
                )
                if not len(active):
                    del cursors[direction]
                    continue
                for chunk in np.array_split(
                    active, 1 + len(active) * stride // _PAIRS_PER_STEP
                ):
                    positions = cursor[chunk, None] + direction * np.arange(stride)
                    candidates = donors.take(positions, mode="clip")
                    scored = self._measure(batch, receivers[chunk, None], candidates)
                    scored[~_in_bounds(positions, donors)] = _NO_NEIGHBOUR
                    top_k[chunk] = np.partition(
                        np.hstack([top_k[chunk], scored]), self.k - 1
                    )[:, : self.k]
                cursor[active] += direction * stride
            stride += stride // 2 + 1
        return top_k

    def _measure(
        self, batch: _TileBatch, receivers: np.ndarray, donors: np.ndarray
    ) -> np.ndarray:
        """Compute distances as encoded neighbours, or `_NO_NEIGHBOUR` outside the tile or radius."""
        sum_squares = np.zeros(donors.shape)
        n_shared = np.full(donors.shape, len(batch.values), dtype=np.int16)
        for measure in batch.values:
            squared_diff = np.square(measure.take(donors) - measure[receivers])
            missing = np.isnan(squared_diff)
            squared_diff[missing] = 0
            n_shared -= missing
            sum_squares += squared_diff
        is_eligible = batch.tile[donors] == batch.tile[receivers]
        if self.radius_hours is not None:
            time_diff = np.abs(batch.time[donors] - batch.time[receivers])
            is_eligible &= time_diff <= np.timedelta64(self.radius_hours, "h")
        distance = np.sqrt(len(batch.values) / n_shared * sum_squares)
        return np.where(is_eligible, distance + 1j * donors, _NO_NEIGHBOUR)


def _weighted_mean(values: np.ndarray, distances: np.ndarray) -> np.ndarray:
    """Return each row's inverse-distance weighted mean, or the mean of any values at distance 0."""
    is_exact = distances == 0
    mask = np.where(
        is_exact.any(axis=1, keepdims=True), is_exact, np.isfinite(distances)
    )
    divisors = np.where(mask & ~is_exact, distances, 1)
    return sum((np.where(mask, values, 0) / divisors).T) / sum((mask / divisors).T)


def _in_bounds(positions: np.ndarray, array: np.ndarray) -> np.ndarray:
    return (positions >= 0) & (positions < len(array))
