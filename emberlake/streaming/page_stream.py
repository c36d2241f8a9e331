"""Reading the fetch-page log as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The page log's columns and types.
PAGE_LOG_SCHEMA = ("page_id bigint, run_id bigint, fetched_at timestamp_ntz, request_day string, "
                   "page_offset bigint, page_limit int, http_status int, body string")


def page_stream(spark: SparkSession, path: str, files_per_trigger: int = 16) -> DataFrame:
    """The Parquet page log at ``path`` as a streaming DataFrame, new files as they land.

    ``path`` is a folder of log files, or a single log file, which is then watched by name in
    its folder.
    """
    from emberlake.sources.lake import is_folder

    reader = spark.readStream.schema(PAGE_LOG_SCHEMA).option("maxFilesPerTrigger", str(files_per_trigger))
    if not is_folder(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
