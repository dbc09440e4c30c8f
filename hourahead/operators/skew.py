"""Utilities for handling data skew, where a single key may account for most of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourahead.storage.scratch import checkpoint

# Broadcast threshold for a dimension table, in cells: about 40 MB of numeric data.
MAX_BROADCAST_CELLS = 5_000_000
# Above that threshold, hot keys are salted so that each task gets about this many rows.
ROWS_PER_TASK = 2_000_000
# Maximum number of keys to salt, largest first. Any other key has under 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000


def find_large_groups(
    rows: DataFrame, keys: Sequence[Column | str], threshold: int
) -> DataFrame:
    """Return the keys of groups with more than `threshold` rows."""
    return rows.groupBy(*keys).count().filter(F.col("count") > threshold).drop("count")


def find_skewed_days(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the combinations of `keys` and `_day` with more than `ROWS_PER_TASK` rows."""
    return find_large_groups(
        rows, [*keys, F.col("ts").cast("date").alias("_day")], ROWS_PER_TASK
    )


def allow_skew_split(aggregated: DataFrame) -> DataFrame:
    """Rebalance an aggregate so that AQE can handle skew in a join on its grouping keys.

    Adaptive query execution splits a skewed partition only if both sides of the join come directly
    from a shuffle, which is not the case for a side already partitioned by the join keys.
    """
    return aggregated.hint("rebalance")


class Lookup:
    """A dimension table that is materialised and counted once for skew-resistant joins.

    It has few rows per key, each with `width` fixed-width values (by default, one per column).
    A small dimension is broadcast, and a large one is joined with salted keys. Pass `n_rows` if
    the dimension is already materialised and counted.
    """

    def __init__(
        self,
        dimension: DataFrame,
        keys: Sequence[str],
        width: int | None = None,
        n_rows: int | None = None,
    ):
        self.rows = checkpoint(dimension) if n_rows is None else dimension
        self.keys = list(keys)
        self.n_rows = self.rows.count() if n_rows is None else n_rows
        self.is_small = (
            self.n_rows * (width or len(dimension.columns)) <= MAX_BROADCAST_CELLS
        )

    def join(
        self, facts: DataFrame, how: str = "inner", sized_like: DataFrame | None = None
    ) -> DataFrame:
        """Join `facts` to the dimension table on its keys.

        If `facts` is a stream, pass a static DataFrame with a similar key distribution as
        `sized_like`.
        """
        if self.is_small:
            return facts.join(F.broadcast(self.rows), self.keys, how)
        sizing_df = facts if sized_like is None else sized_like
        return _join_salted(facts, self.rows, self.keys, how, sizing_df)


def join_lookup(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Join `facts` to `dimension` on `keys` using a `Lookup`.

    With no join keys, the dimension's single row is added to every fact row as literal columns.
    """
    if not keys:
        dimension_row = dimension.first() or [None] * len(dimension.columns)
        field_values = zip(dimension.schema, dimension_row)
        return facts.withColumns(
            {f.name: F.lit(v).cast(f.dataType) for f, v in field_values}
        )
    return Lookup(dimension, keys).join(facts, how, sized_like)


def _join_salted(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str,
    sized_like: DataFrame,
) -> DataFrame:
    """Join by salting each hot key's fact rows and replicating its dimension rows per salt."""
    key_hash = F.xxhash64(*keys).alias("_key")
    salt_counts = sized_like.groupBy(key_hash).agg(
        F.ceil(F.count("*") / ROWS_PER_TASK).alias("_salts")
    )
    hot_keys = checkpoint(
        salt_counts.filter("_salts > 1").orderBy(F.desc("_salts")).limit(MAX_HOT_KEYS)
    )

    def add_salt_count(df: DataFrame) -> DataFrame:
        joined = df.select("*", key_hash).join(F.broadcast(hot_keys), "_key", "left")
        return joined.fillna(1, ["_salts"]).drop("_key")

    # The partition ID spreads duplicate rows across salts and is stable across task retries.
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), *facts.columns), "_salts")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    left = add_salt_count(facts).withColumn("_salt", salt).drop("_salts")
    right = add_salt_count(dimension).withColumn("_salt", all_salts).drop("_salts")
    return left.join(right.hint("merge"), [*keys, "_salt"], how).drop("_salt")
