"""Jobs over the log of fetch pages (``feed_pages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberlake.operators import record_history
from emberlake.plans.tables import backfill_pages, fetch_pages
from emberlake.sources import page_log
from emberlake.sources.lake import write_table


def run_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetch run: pages, records, failed requests and whether it read its day completely."""
    return page_log.run_status(fetch_pages(spark, tables_dir))


def schema_drift_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record keys the feed sends that the declared schema lacks."""
    return page_log.drift_keys(fetch_pages(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per requested day: records first seen only in later refetches."""
    return page_log.late_arrivals(fetch_pages(spark, tables_dir))


def feed_page_quarantine(spark: SparkSession, tables_dir: str, side_table: str | None = None) -> DataFrame:
    """Pages that failed or are not a JSON array, written to a side table loads never read.

    Loads take only complete runs (see ``page_log.run_status``), so a run with such a page and
    no good retry is skipped rather than stored in part.
    """
    from emberlake.session import fresh_folder

    target = side_table or fresh_folder(spark, "page-quarantine")
    pages = page_log.quarantined_pages(fetch_pages(spark, tables_dir))
    write_table(pages, target, partition_by=(), sort_by=("page_id",), overwrite="static")
    return spark.read.schema(pages.schema).parquet(target)


def record_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each version of a record that the fetches of its day showed, and from when to when."""
    return record_history.record_versions([fetch_pages(spark, tables_dir), backfill_pages(spark, tables_dir)])


def expected_final_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents seen so far per fetched day, and how many to expect once late records are in."""
    return record_history.expected_final_counts([fetch_pages(spark, tables_dir), backfill_pages(spark, tables_dir)])
