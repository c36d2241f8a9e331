"""Jobs over the object listing of the stored copy (``lake_objects``) and the fetch log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.operators import inventory
from emberlake.plans.tables import fetch_pages, lake_objects
from emberlake.sources import page_log


def lake_file_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored copy's data files, skipping markers, temporary output and stray files."""
    return inventory.data_files(lake_objects(spark, tables_dir))


def lake_inventory_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day folder: data files, bytes, commit marker and leftover temporary output."""
    return inventory.day_summary(lake_objects(spark, tables_dir))


def small_file_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaf folders holding several data files: candidates for compaction."""
    return inventory.crowded_folders(lake_objects(spark, tables_dir))


def path_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed key's name=value segments, values decoded."""
    return inventory.split_paths(lake_objects(spark, tables_dir))


def recover_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each data file's partition values restored from its path."""
    return inventory.recovered_partitions(lake_objects(spark, tables_dir))


def stale_days_by_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored days that a later complete fetch run has superseded since their last commit."""
    runs = page_log.run_status(fetch_pages(spark, tables_dir)).where(F.col("complete"))
    latest = runs.groupBy(F.col("request_day").alias("day")).agg(
        F.max("first_fetched_at").alias("latest_run_at"))
    markers = inventory.marker_times(lake_objects(spark, tables_dir))
    joined = latest.join(markers, "day", "left")
    return (joined.where(F.col("marker_at").isNull() | (F.col("marker_at") < F.col("latest_run_at")))
            .select("day", "marker_at", "latest_run_at"))
