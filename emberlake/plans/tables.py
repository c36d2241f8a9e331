"""Loading the named input tables of a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberlake.sources.schema import raw_schema, stored_schema


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def source_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed's records as its pages return them (62 raw fields)."""
    return spark.read.schema(raw_schema()).parquet(f"{tables_dir.rstrip('/')}/incident_rows.parquet")


def stored_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored typed copy with its ``incident_day``."""
    return spark.read.schema(stored_schema()).parquet(
        f"{tables_dir.rstrip('/')}/lake_incidents.parquet")


def fetch_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log of pages the daily fetch runs returned."""
    return table(spark, tables_dir, "feed_pages")


def backfill_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log of pages that later refetches returned."""
    return table(spark, tables_dir, "backfill_pages")


def lake_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The object listing of the store that holds the stored copy."""
    return table(spark, tables_dir, "lake_objects")


def fire_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The station-area dimension."""
    return table(spark, tables_dir, "fire_stations")
