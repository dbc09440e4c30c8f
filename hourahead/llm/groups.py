"""Skew-resistant grouping of narrow rows, for data where one key may dominate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourahead.storage.scratch import checkpoint


class SaltedGroups:
    """Emulates a window aggregation over `key` without shuffling a whole group to one task.

    Rows are checkpointed once with a unique row id, `place`, from which the salt is derived. Each
    group's summary lists the salts its rows use, at most one per shuffle partition, and is
    replicated only for those salts when joined back. Salting thus adds no cost for small groups.
    """

    def __init__(self, rows: DataFrame, key: str):
        self.key = key
        self.rows = checkpoint(
            rows.withColumn("place", F.monotonically_increasing_id())
        )
        n_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        salt = F.pmod(F.hash("place"), F.lit(n_salts))
        self._members = self.rows.filter(F.isnotnull(key)).withColumn("salt", salt)

    def summarise(self, *aggregates: Column) -> DataFrame:
        """Return one row per non-null key, with the aggregates and the group's `salts`."""
        salts = F.collect_set("salt").alias("salts")
        return self._members.groupBy(self.key).agg(*aggregates, salts)

    def attach(self, summaries: DataFrame) -> DataFrame:
        """Left join the group summaries onto all rows. Rows without a summary get nulls."""
        replicated = summaries.withColumn("salt", F.explode("salts")).drop("salts")
        joined = self._members.join(replicated, [self.key, "salt"], "left").drop("salt")
        return joined.unionByName(
            self.rows.filter(F.isnull(self.key)), allowMissingColumns=True
        )
