"""Routing fetch pages that arrive too late for the daily counts to a side table.

A status-200 page is late when it was fetched more than ``late_after_days`` days after 00:00 of
the day it asks for. The stream is bounded in event time by a watermark on ``fetched_at``, but each
page is judged on its own: no state is kept that pages behind the watermark could miss, so none is
dropped, in whatever order the log's files arrive. Pages logged twice under one page id are
written twice and read once. The side table is a file sink whose commit log, together with the
checkpoint, makes a restart neither lose nor repeat pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.sources.lake import path_exists
from emberlake.streaming.page_stream import page_stream

LATE_SCHEMA = ("page_id bigint, run_id bigint, request_day string, fetched_at timestamp_ntz, "
               "lateness_hours double")


def late_pages(pages: DataFrame, late_after_days: int = 3, disorder: str = "30 days") -> DataFrame:
    """Late status-200 pages with their lateness in hours past the end of the requested day."""
    day_start = F.col("request_day").try_cast("date").cast("timestamp_ntz")
    # Watermarks need a zoned timestamp; the zone-less fetch time is read in the session zone.
    timed = pages.withColumn("event_time", F.col("fetched_at").cast("timestamp")).withWatermark("event_time", disorder)
    late = timed.where((F.col("http_status") == 200)
                         & (F.col("fetched_at") > day_start + F.expr(f"INTERVAL {int(late_after_days)} DAYS")))
    lateness = F.timestamp_diff("MICROSECOND", day_start + F.expr("INTERVAL 1 DAY"),
                                F.col("fetched_at")).cast("double") / F.lit(3.6e9)
    return late.select("page_id", "run_id", "request_day", "fetched_at", lateness.alias("lateness_hours"))


def run_late_pages(spark: SparkSession, source_path: str, work_dir: str,
                   files_per_trigger: int = 16) -> DataFrame:
    """Process every page under ``source_path`` not yet seen by the checkpoint in ``work_dir``.

    Returns the side table of late pages as it stands after the run.
    """
    side = f"{work_dir}/late_pages"
    query = (late_pages(page_stream(spark, source_path, files_per_trigger)).writeStream
             .format("parquet").option("path", side)
             .option("checkpointLocation", f"{work_dir}/checkpoint")
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()
    return read_late_pages(spark, side)


def read_late_pages(spark: SparkSession, side: str) -> DataFrame:
    """The side table of late pages, each page id once (only files the sink committed)."""
    if not path_exists(spark, side):
        return spark.createDataFrame([], LATE_SCHEMA)
    return spark.read.schema(LATE_SCHEMA).parquet(side).dropDuplicates(["page_id"])
