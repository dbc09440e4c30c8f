"""Queries that ingest and audit delivered files."""

from pyspark.sql import DataFrame, SparkSession

from hourahead.plans.ingest import audit_deliveries, ingest
from hourahead.sources.deliveries import (
    INDICATORS,
    KINDS,
    READINGS,
    WEATHER,
    DeliveryKind,
)
from hourahead.sources.tables import read_table
from hourahead.storage.scratch import new_run_folder


def ingest_reading_workbooks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load meter workbooks into one typed table, quarantining invalid files."""
    return _load(spark, sf_dir, READINGS)


def ingest_weather_workbooks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load weather workbooks, skipping preamble rows and stripping units from headers."""
    return _load(spark, sf_dir, WEATHER)


def ingest_indicator_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load wide CSV releases with varying year columns into one long-format table."""
    return _load(spark, sf_dir, INDICATORS)


def delivery_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each delivered file can be loaded and whether it is a duplicate."""
    deliveries = {
        kind: read_table(spark, sf_dir, kind.table) for kind in KINDS.values()
    }
    return audit_deliveries(deliveries)


def _load(spark: SparkSession, sf_dir: str, kind: DeliveryKind) -> DataFrame:
    return ingest(
        read_table(spark, sf_dir, kind.table), kind, new_run_folder(spark, kind.table)
    ).rows()
