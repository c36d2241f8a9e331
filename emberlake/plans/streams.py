"""Streaming jobs over the fetch-page log, each a job of ``(spark, tables_dir)``.

Each run uses a fresh work folder under the checkpoint root, reads the whole log as a stream
and returns the final result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberlake.session import fresh_folder
from emberlake.streaming.daily_counts import run_daily_counts
from emberlake.streaming.late_pages import run_late_pages
from emberlake.streaming.station_state import run_station_state


def stream_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per incident day and battalion by each day's latest complete fetch run."""
    return run_daily_counts(spark, f"{tables_dir.rstrip('/')}/feed_pages.parquet",
                            fresh_folder(spark, "stream-daily-counts"))


def stream_late_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch pages that arrived more than three days after their day began."""
    return run_late_pages(spark, f"{tables_dir.rstrip('/')}/feed_pages.parquet",
                          fresh_folder(spark, "stream-late-pages"))


def live_station_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations with incidents open, after all fetched pages and those of a backfill have arrived."""
    return run_station_state(spark, [f"{tables_dir.rstrip('/')}/{name}.parquet" for name in ("feed_pages", "backfill_pages")],
                             fresh_folder(spark, "stream-station-state"))
