"""K-nearest-neighbour (KNN) imputation of missing hourly measures within each series.

A row with a missing measure is a *receiver*; its *donors* are the rows that have that measure and
share at least one other non-null measure with it. The estimate is the inverse-distance weighted
mean of the nearest donors, or the unweighted mean of those at distance 0 if there are any. Without
donors it falls back to the series mean. Imputed values are never used to impute other values.

Spark partitions each series into *tiles* of bounded size, so that each receiver-donor pair occurs
in exactly one tile. Tasks search the tiles without comparing all pairs (see `kernels.neighbours`)
and return only a few candidates per cell, of which Spark keeps the nearest. When series are
numerous or short, each can be a single tile and is imputed within its existing partition.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourahead.columns import SELECTED_MEASURES, SERIES
from hourahead.functions.clock import HOUR, time_bucket_index
from hourahead.functions.nulls import any_null
from hourahead.kernels.neighbours import DonorSearch
from hourahead.settings import Cleaning


@dataclass(frozen=True)
class KnnImputer:
    """Nearest-neighbour imputer for hourly rows; exact unless `slack` or `lead` is set.

    Attributes:
        neighbours: Number of donors per estimate. Distance ties go to the earlier timestamp.
        measures: Columns used to compute distances, without scaling.
        radius_hours: If set, the maximum time in hours between a receiver and its donors, which
            makes the cost linear in the length of a series.
        slack: Approximation factor. The farthest donor may be this many times as far as in an
            exact search.
        lead: If set, a measure that most others correlate with. For a series too long for one tile,
            the search is limited to rows with similar values of it, which makes the cost linear.
        tile_receivers: Approximate maximum number of receivers per tile.
        tile_donors: Approximate maximum number of donors per tile.
        whole_series: Whether every series is small enough for one task to search. Without
            `radius_hours` or `lead`, `fill` then produces the same values in a single pass.
    """

    neighbours: int = Cleaning.neighbours
    measures: Sequence[str] = SELECTED_MEASURES
    keys: Sequence[str] = SERIES
    radius_hours: int | None = None
    slack: float = 1.0
    lead: str | None = None
    tile_receivers: int = 4_096
    tile_donors: int = 32_768
    whole_series: bool = False

    def estimates(self, hourly: DataFrame) -> DataFrame:
        """Return `measure`, `value`, `n_donors` and `donor_ts` (nearest first) per missing cell."""
        prepared_df = self._prepare(hourly, self.measures, F.lit(True))
        cells_sql = ", ".join(
            f"named_struct('measure', '{name}', '_missing', `{name}` is null, '_mean', _mean_{i})"
            for i, name in enumerate(self.measures)
        )
        receivers_df = prepared_df.filter("_receiver")
        cells_df = receivers_df.selectExpr(
            *self.keys, "ts", f"inline(array({cells_sql}))"
        )
        cell_keys = [*self.keys, "ts", "measure"]
        estimates_df = self._from_donors(prepared_df, self.measures)
        return (
            cells_df.filter("_missing")
            .join(estimates_df, cell_keys, "left")
            .select(
                *cell_keys,
                F.coalesce("value", "_mean").alias("value"),
                F.coalesce("n_donors", F.lit(0)).alias("n_donors"),
                F.coalesce("donor_ts", F.array()).alias("donor_ts"),
            )
        )

    def fill(
        self,
        hourly: DataFrame,
        targets: Sequence[str] | None = None,
        *,
        learn_from: Column | None = None,
        newest: int | None = None,
    ) -> DataFrame:
        """Impute the nulls in `targets`, which defaults to all measures.

        If `learn_from` is set, only rows matching that condition are used as donors or in means.
        If `newest` is set, only that many of the latest rows per series are imputed; older rows
        can still be donors.
        """
        targets = self.measures if targets is None else targets
        prepared_df = self._prepare(
            hourly, targets, F.lit(True) if learn_from is None else learn_from
        )
        if newest is not None:
            recency_rank = F.row_number().over(
                Window.partitionBy(*self.keys).orderBy(F.desc("ts"))
            )
            prepared_df = prepared_df.withColumn(
                "_receiver", F.col("_receiver") & (recency_rank <= newest)
            )
        add_estimates = (
            self._estimate_in_place if self._in_place else self._estimate_in_tiles
        )
        imputed_cols = {
            name: F.expr(
                f"coalesce(`{name}`, _estimate_{i}, if(_receiver, _mean_{i}, null))"
            )
            for i, name in enumerate(targets)
        }
        return (
            add_estimates(prepared_df, targets)
            .withColumns(imputed_cols)
            .select(hourly.columns)
        )

    @property
    def _in_place(self) -> bool:
        return self.whole_series and self.radius_hours is None and self.lead is None

    def _search(self, targets: Sequence[str]) -> DonorSearch:
        return DonorSearch(
            self.keys,
            self.measures,
            targets,
            self.neighbours,
            self.slack,
            self.radius_hours,
        )

    def _estimate_in_place(
        self, prepared_df: DataFrame, targets: Sequence[str]
    ) -> DataFrame:
        """Add `_estimate_<i>` per target, reusing the partitioning from the series means."""
        tiles_df = prepared_df.selectExpr(
            "*", "0 as tile", "_receiver as receives", "_donor as donates"
        )
        estimate_fields = (f"_estimate_{i} double" for i in range(len(targets)))
        schema = ", ".join([prepared_df.schema.toDDL(), *estimate_fields])
        search = partial(self._search(targets).beside, prepared_df.columns)
        return tiles_df.sortWithinPartitions(*self.keys, "ts").mapInArrow(
            search, schema
        )

    def _estimate_in_tiles(
        self, prepared_df: DataFrame, targets: Sequence[str]
    ) -> DataFrame:
        """Add `_estimate_<i>` per target, combining each cell's donors across its tiles."""
        row_keys = [*self.keys, "ts"]
        pivot_aggs = (
            F.expr(f"max(if(measure = '{name}', value, null)) as _estimate_{i}")
            for i, name in enumerate(targets)
        )
        estimates_df = self._from_donors(prepared_df, targets, only_values=True)
        return prepared_df.join(
            estimates_df.groupBy(*row_keys).agg(*pivot_aggs), row_keys, "left"
        )

    def _prepare(
        self, hourly: DataFrame, targets: Sequence[str], is_donor: Column
    ) -> DataFrame:
        """Add the donor and receiver flags and the per-series mean of each target."""
        series_window = Window.partitionBy(*self.keys)
        mean_cols = {
            f"_mean_{i}": F.expr(f"avg(if(_donor, `{name}`, null))").over(series_window)
            for i, name in enumerate(targets)
        }
        role_flags = {"_donor": is_donor, "_receiver": any_null(targets)}
        # The rows feed both the search and the join with its result. Spark would infer non-null
        # keys for only one branch, so filtering explicitly lets both reuse the same shuffle.
        if self.keys:
            hourly = hourly.filter(~any_null(self.keys))
            hourly = hourly if self._in_place else hourly.repartition(*self.keys)
        return hourly.withColumns(role_flags).withColumns(mean_cols)

    def _from_donors(
        self, prepared_df: DataFrame, targets: Sequence[str], only_values: bool = False
    ) -> DataFrame:
        """Estimate the cells that have donors, including donor details unless `only_values`."""
        row_keys = [*self.keys, "ts"]
        distance_window = Window.partitionBy(*row_keys, "measure").orderBy(
            "distance", "donor_ts"
        )
        exact_match_mean = "avg(if(distance = 0, donor_value, null))"
        weighted_mean = (
            "sum(try_divide(donor_value, distance)) / sum(try_divide(1, distance))"
        )
        estimates_df = (
            self._candidates(prepared_df, targets, only_values)
            .repartition(*row_keys)
            .withColumn("rank", F.row_number().over(distance_window))
            .filter(F.col("rank") <= self.neighbours)
            .groupBy(*row_keys, "measure")
            .agg(
                F.expr(f"coalesce({exact_match_mean}, {weighted_mean}) as value"),
                F.expr("int(count(*)) as n_donors"),
                F.expr(
                    "sort_array(collect_list(struct(rank, donor_ts))).donor_ts as donor_ts"
                ),
            )
        )
        return (
            estimates_df.drop("n_donors", "donor_ts") if only_values else estimates_df
        )

    def _candidates(
        self, prepared_df: DataFrame, targets: Sequence[str], settle: bool
    ) -> DataFrame:
        """Find each cell's nearest donors per tile.

        With `settle`, donors are pre-aggregated to their mean for cells that have only one tile.
        """
        assign_tiles = self._hash_tiles if self.lead is None else self._range_tiles
        if self.radius_hours is not None:
            assign_tiles = self._time_tiles
        tile_keys = [*self.keys, "tile"]
        row_keys = [*self.keys, "ts"]
        candidate_fields = "measure string, donor_ts timestamp_ntz, distance double, donor_value double"
        should_aggregate = (F.col("_one_tile") & F.lit(settle)).alias("settles")
        tiles_df = assign_tiles(prepared_df)
        search_cols = [*tile_keys, "ts", "receives", "donates", should_aggregate]

        def filter_tiles(condition: Column) -> DataFrame:
            return tiles_df.filter(condition).select(*search_cols, *self.measures)

        if assign_tiles == self._hash_tiles:
            # The windows already partitioned by series, so single-tile series need no shuffle.
            is_single_tile = F.expr("_rows * _columns = 1")
            partitioned_df = filter_tiles(is_single_tile).union(
                filter_tiles(~is_single_tile).repartition(*tile_keys)
            )
        else:
            partitioned_df = filter_tiles(F.lit(True)).repartition(*tile_keys)
        schema = f"{prepared_df.select(*row_keys).schema.toDDL()}, {candidate_fields}"
        return partitioned_df.sortWithinPartitions(*tile_keys, "ts").mapInArrow(
            self._search(targets), schema
        )

    def _hash_tiles(self, prepared_df: DataFrame) -> DataFrame:
        """Hash-partition each series' receivers and donors into blocks, with one tile per pair.

        The tiles form a matrix with one row per receiver block and one column per donor block.
        Most series fit in a single tile, in which case no rows are replicated.
        """
        series_window = Window.partitionBy(*self.keys)
        block_counts = {
            "_rows": F.ceil(
                F.count_if("_receiver").over(series_window) / self.tile_receivers
            ),
            "_columns": F.ceil(
                F.count_if("_donor").over(series_window) / self.tile_donors
            ),
        }
        receiver_block = "pmod(xxhash64(ts), _rows)"
        donor_block = "pmod(xxhash64(ts), _columns)"
        row_tiles = f"sequence({receiver_block} * _columns, ({receiver_block} + 1) * _columns - 1)"
        column_tiles = f"sequence({donor_block}, _rows * _columns - 1, _columns)"
        receiver_tiles = f"if(_receiver, {row_tiles}, array())"
        donor_tiles = f"if(_donor, {column_tiles}, array())"
        return (
            prepared_df.withColumns(block_counts)
            .filter("_rows > 0 and _columns > 0")
            .selectExpr(
                "*", f"explode(array_union({receiver_tiles}, {donor_tiles})) as tile"
            )
            .selectExpr(
                "*",
                f"_receiver and tile div _columns = {receiver_block} as receives",
                f"_donor and tile % _columns = {donor_block} as donates",
                "_columns = 1 as _one_tile",
            )
        )

    def _range_tiles(self, prepared_df: DataFrame) -> DataFrame:
        """Range-partition each series by the `lead` measure, with donors overlapping boundaries.

        The overlap is counted in donors per measure, so it extends further for a sparse measure and
        every receiver has enough donors. Rows with a null `lead` cannot be assigned a range: they
        are donors in all ranges, and are imputed by exact search.
        """
        series_window = Window.partitionBy(*self.keys)
        ordered_window = series_window.orderBy(F.col(self.lead).asc_nulls_last(), "ts")
        has_lead = F.col(self.lead).isNotNull()
        range_size = self.tile_receivers
        current_range = F.col("_range")
        last_range = F.col("_last_range")
        last_index = F.greatest(F.count_if(has_lead).over(series_window) - 1, F.lit(0))
        row_index = F.row_number().over(ordered_window) - 1
        bucketed_df = prepared_df.withColumn(
            "_last_range", F.floor(last_index / range_size)
        ).withColumn(
            "_range",
            F.when(last_range == 0, 0).when(has_lead, F.floor(row_index / range_size)),
        )

        def overlap_bound(offset_func: str, name: str, default: Column) -> Column:
            is_donor_sql = f"_donor and `{name}` is not null"
            offset_sql = f"{offset_func}(if({is_donor_sql}, _range, null), {max(range_size // 8, self.neighbours)})"
            bound = F.expr(f"{offset_sql} ignore nulls").over(ordered_window)
            return F.when(
                F.expr(is_donor_sql), F.coalesce(F.when(has_lead, bound), default)
            )

        min_range = F.least(
            current_range,
            *(overlap_bound("lag", name, F.lit(0)) for name in self.measures),
        )
        max_range = F.greatest(
            current_range,
            *(overlap_bound("lead", name, last_range) for name in self.measures),
        )
        overlapped_df = bucketed_df.withColumn(
            "_ranges", F.sequence(min_range, max_range)
        )
        tile_cols = {
            "receives": F.col("_receiver") & current_range.eqNullSafe(F.col("tile")),
            "donates": F.col("_donor"),
            "tile": -1 - F.col("tile"),
            "_one_tile": F.lit(True),
        }
        range_tiles_df = overlapped_df.withColumn(
            "tile", F.explode("_ranges")
        ).withColumns(tile_cols)
        fallback_df = bucketed_df.filter(last_range > 0).withColumn(
            "_receiver", F.col("_receiver") & ~has_lead
        )
        return range_tiles_df.unionByName(
            self._hash_tiles(fallback_df), allowMissingColumns=True
        )

    def _time_tiles(self, prepared_df: DataFrame) -> DataFrame:
        """Partition each series by time, copying donors near a boundary to the adjacent tile."""
        radius = self.radius_hours * HOUR
        ts, width = F.col("ts"), max(4 * radius, HOUR)
        tiles_in_radius = F.sequence(
            time_bucket_index(ts - radius, width), time_bucket_index(ts + radius, width)
        )
        is_primary_tile = F.col("tile") == time_bucket_index(ts, width)
        role_flags = {
            "receives": F.col("_receiver") & is_primary_tile,
            "donates": F.col("_donor"),
        }
        tiles_df = prepared_df.withColumn("tile", F.explode(tiles_in_radius))
        return tiles_df.withColumns({**role_flags, "_one_tile": F.lit(True)})
