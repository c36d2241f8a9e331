"""Record feeds: where a load gets the source's records from.

A feed returns the source's records in the 62-field raw schema, optionally for one day, and,
when the source reports one, the number of records it holds so a load can check that it read
everything before publishing.

* ``TableFeed``   – a table of the source's records as its pages return them.
* ``PageLogFeed`` – the log of fetch pages: each day's latest complete run.
* ``ApiFeed``     – the live paged source, read in parallel on executors through the Python
  data source ``incident_feed`` (see ``emberlake.sources.paged_source``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.functions.dates import format_day, row_day
from emberlake.operators.transforms import conform, for_day
from emberlake.sources import page_log
from emberlake.sources.schema import FIELD_NAMES


class NoCompleteRun(RuntimeError):
    """No fetch run of the requested day is complete, so there is nothing to load it from."""


@dataclass
class TableFeed:
    """A DataFrame of raw records; a day is selected like the source's ``LIKE 'day%'``."""

    table: DataFrame

    def records(self, spark: SparkSession, day=None) -> DataFrame:
        rows = self.table.select(*FIELD_NAMES)
        return for_day(rows, day) if day is not None else rows

    def expected_rows(self, spark: SparkSession, day=None) -> int | None:
        return None


@dataclass
class PageLogFeed:
    """Records of each request day's latest complete fetch run in a page log.

    Runs with a failed or cut-off page that was never fetched again are not complete and are
    never read, so a day is loaded whole or not at all: asking for a day without a complete run
    raises ``NoCompleteRun``. Records dated on another day than the one requested are left out.
    """

    pages: DataFrame

    def records(self, spark: SparkSession, day=None) -> DataFrame:
        pages = self.pages
        if day is not None:
            pages = page_log.parse_once(pages.where(F.col("request_day") == format_day(day)))
            if page_log.latest_complete_runs(pages).isEmpty():
                raise NoCompleteRun(f"no complete fetch run for {format_day(day)}")
        rows = page_log.run_records(pages)
        if day is not None:
            return for_day(rows, day).select(*FIELD_NAMES)
        stored_day = row_day(F.col("incident_date")).cast("string")
        return rows.where(stored_day.isNull() | (stored_day == F.col("request_day"))).select(*FIELD_NAMES)

    def expected_rows(self, spark: SparkSession, day=None) -> int | None:
        return None


@dataclass
class ApiFeed:
    """The live paged source, fetched page by page on executors.

    ``endpoint`` is the dataset's resource URL; pages are requested in the order of
    ``order_by`` (a unique key) so that offsets are stable while the scan runs.
    """

    endpoint: str
    page_size: int = 50000
    order_by: str = ":id"
    max_parallel: int = 8
    source_name: str = "incident_feed"
    source_class: type | None = None

    def _source(self):
        from emberlake.sources.paged_source import PagedFeedSource

        return self.source_class or PagedFeedSource

    def _reader(self, spark: SparkSession, day=None):
        from emberlake.sources.paged_source import register

        register(spark, self.source_name, self._source())
        reader = (spark.read.format(self.source_name).option("endpoint", self.endpoint)
                  .option("page_size", str(self.page_size)).option("order_by", self.order_by)
                  .option("max_parallel", str(self.max_parallel)))
        if day is not None:
            reader = reader.option("day", format_day(day))
        return reader

    def pages(self, spark: SparkSession, day=None) -> DataFrame:
        """The fetched pages in the page-log shape (offset, status, body, fetched_at)."""
        return self._reader(spark, day).load()

    def records(self, spark: SparkSession, day=None) -> DataFrame:
        pages = self.pages(spark, day)
        elements = pages.select(F.explode(F.from_json("body", "array<string>")).alias("record_json"))
        objects = elements.where(F.json_object_keys("record_json").isNotNull())
        rows = objects.select(conform(F.col("record_json")).alias("r")).select(
            *[F.col(f"r.{c}").alias(c) for c in FIELD_NAMES])
        return for_day(rows, day) if day is not None else rows

    def expected_rows(self, spark: SparkSession, day=None) -> int | None:
        from emberlake.sources.paged_source import where_clause

        transport = self._source()({"endpoint": self.endpoint}).transport()
        return transport.count(where_clause(format_day(day) if day else None))
