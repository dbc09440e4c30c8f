"""Equal-width histograms."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourahead.columns import DEMAND, SERIES
from hourahead.operators.skew import join_lookup


def compute_histogram(
    rows: DataFrame, bins: int = 80, value: str = DEMAND, keys: Sequence[str] = SERIES
) -> DataFrame:
    """Count each group's values in equal-width bins between its minimum and maximum.

    Bins include `bin_lo` and exclude `bin_hi`, except that the last bin includes the maximum.
    Empty bins have a count of 0. If all values are equal, the range is padded by 0.5 on each side.
    """
    values_df = rows.select(*keys, value).dropna(subset=[value])
    ranges_df = values_df.groupBy(*keys).agg(
        F.min(value).alias("_min"), F.max(value).alias("_max")
    )
    is_constant = F.col("_min") == F.col("_max")
    padding = F.when(is_constant, 0.5).otherwise(0.0)
    low = F.col("_min") - padding
    high = F.col("_max") + padding

    def bin_edge(index: Column) -> Column:
        return low + index * (high - low) / bins

    # Rounding can put a boundary value in an adjacent bin, so correct the index against the edges.
    x, approx_bin = F.col(value), F.col("_guess")
    corrected_bin = F.when(x < bin_edge(approx_bin), approx_bin - 1).when(
        x >= bin_edge(approx_bin + 1), approx_bin + 1
    )
    bin_index = F.when(is_constant, bins // 2).otherwise(
        corrected_bin.otherwise(approx_bin)
    )
    counts_df = (
        join_lookup(values_df, ranges_df, keys)
        .withColumn("_guess", F.try_divide((x - low) * bins, high - low).cast("int"))
        .groupBy(
            *ranges_df.columns, F.least(bin_index, F.lit(bins - 1)).alias("bin_no")
        )
        .count()
        .groupBy(*ranges_df.columns)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin_no", "count"))).alias(
                "_counts"
            )
        )
    )
    bin_no = F.col("bin_no")
    return counts_df.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    ).select(
        *keys,
        bin_no,
        bin_edge(bin_no).alias("bin_lo"),
        bin_edge(bin_no + 1).alias("bin_hi"),
        F.coalesce(F.try_element_at("_counts", bin_no), F.lit(0)).alias("n_values"),
    )
