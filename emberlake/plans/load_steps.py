"""The load's individual steps as jobs of ``(spark, tables_dir)``.

``tables_dir`` holds the source table (``incident_rows``), the fetch-page log
(``feed_pages``) and the stored copy (``lake_incidents``). Jobs that write take a fresh folder
under the session's checkpoint root and return the table read back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.functions.casts import cast_ints
from emberlake.operators import diff, transforms
from emberlake.operators.transforms import conform
from emberlake.plans import loads
from emberlake.plans.tables import fetch_pages, source_rows, stored_rows
from emberlake.session import fresh_folder
from emberlake.sources import page_log
from emberlake.sources.feed import PageLogFeed, TableFeed
from emberlake.sources.lake import read_day_folders, read_table, write_day_folder, write_day_folders, write_table
from emberlake.sources.schema import FIELD_NAMES

# The source's page size.
PAGE_SIZE = 50000


def latest_fetched_day(spark: SparkSession, tables_dir: str) -> str | None:
    """The most recent request day that a complete fetch run covers."""
    runs = page_log.latest_complete_runs(fetch_pages(spark, tables_dir))
    return runs.agg(F.max("request_day")).first()[0]


def feed_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of each day's latest complete fetch run, in the raw schema."""
    return PageLogFeed(fetch_pages(spark, tables_dir)).records(spark)


def feed_scan_day(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    """One day's records from its latest complete fetch run (default: the latest day fetched)."""
    day = day or latest_fetched_day(spark, tables_dir)
    return PageLogFeed(fetch_pages(spark, tables_dir)).records(spark, day)


def conform_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record object of every parseable page, conformed to the 62 declared fields.

    Missing keys become null, unknown keys are dropped, numbers sent for text fields keep
    their JSON text; the page and run ids say where each record came from.
    """
    records = page_log.page_records(fetch_pages(spark, tables_dir))
    return records.select("page_id", "run_id", conform(F.col("record_json")).alias("r")).select(
        "page_id", "run_id", *[F.col(f"r.{c}").alias(c) for c in FIELD_NAMES])


def empty_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records of the empty pages that end each run: no rows, all 62 declared columns."""
    pages = fetch_pages(spark, tables_dir).where(F.json_array_length("body") == 0)
    return PageLogFeed(pages).records(spark)


def cast_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The source rows with the nineteen integer fields typed by the whole-number rule."""
    return cast_ints(source_rows(spark, tables_dir))


def filter_day(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    """Source rows of one day, selected by the day prefix (default: the latest stored day)."""
    if day is None:
        last = stored_rows(spark, tables_dir).agg(F.max("incident_day")).first()[0]
        day = last.isoformat() if last else "1970-01-01"
    return transforms.for_day(source_rows(spark, tables_dir), day)


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows a load of the source would read, store and set aside."""
    return transforms.load_summary(transforms.typed(source_rows(spark, tables_dir)))


def union_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The source table's records followed by the fetch log's, by position, repeats kept."""
    return transforms.union_batches([source_rows(spark, tables_dir).select(*FIELD_NAMES),
                                     feed_scan(spark, tables_dir)])


def union_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows stacked with typed source rows by name; the source side has no day column."""
    stored = stored_rows(spark, tables_dir).withColumn("side", F.lit("stored"))
    source = (diff.source_side(source_rows(spark, tables_dir)).drop("incident_day")
              .withColumn("side", F.lit("source")))
    return transforms.union_batches([stored, source], by_name=True)


def page_slice(spark: SparkSession, tables_dir: str, offset: int = 0, limit: int = PAGE_SIZE) -> DataFrame:
    """One page of the source table in a total order (by every field), as the feed pages it."""
    return transforms.page(source_rows(spark, tables_dir), FIELD_NAMES, offset, limit)


def write_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed source written as a day-partitioned table, read back."""
    root = fresh_folder(spark, "copy")
    write_table(diff.source_side(source_rows(spark, tables_dir)), root)
    return read_table(spark, root)


def day_folder_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest fetched day written as a folder of its own, split by date, district and battalion, read back."""
    root, day = fresh_folder(spark, "day-folders"), latest_fetched_day(spark, tables_dir)
    if day is not None:
        write_day_folder(diff.source_side(feed_scan_day(spark, tables_dir, day)), root, day)
    return read_day_folders(spark, root)


def history_day_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day of the source written as a folder of its own, split by date, district and battalion, read back."""
    root = fresh_folder(spark, "day-folders")
    write_day_folders(diff.source_side(source_rows(spark, tables_dir)), root)
    return read_day_folders(spark, root)


def lake_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored copy read with its declared schema."""
    return read_table(spark, f"{tables_dir.rstrip('/')}/lake_incidents.parquet")


def load_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A full reload of the source into a new copy, read back."""
    root = fresh_folder(spark, "copy")
    loads.load_history(spark, TableFeed(source_rows(spark, tables_dir)), root,
                       quarantine=f"{root}-quarantine")
    return read_table(spark, root)
