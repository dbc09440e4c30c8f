"""Archiving raw readings, partitioned and sorted for efficient reads by grid and time range."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourahead.columns import SERIES
from hourahead.operators.ordering import sort_by_time
from hourahead.operators.selection import drop_undated
from hourahead.storage.output import OutputFolder


def archive_readings(readings: DataFrame, output: str) -> DataFrame:
    """Write readings to `dated/year=<year>/`, with each file sorted by grid and timestamp.

    Rows with a null timestamp go to `undated/`. A rerun overwrites both tables. Returns the
    archived `dated` table, including its `year` partition column.
    """
    folder = OutputFolder(readings.sparkSession, output)
    folder.table("undated", lambda: readings.filter("ts is null").hint("rebalance"))
    with_year = drop_undated(readings).withColumn("year", F.year("ts"))
    return folder.table(
        "dated", lambda: sort_by_time(with_year, ["year", *SERIES]), ["year"]
    )
