"""``incident_feed``: a Python data source that reads a paged HTTP dataset on executors.

The driver asks the dataset for its row count and plans one input partition per page of
``page_size`` rows, ordered by a unique key. Each executor task fetches its page; the last
task keeps reading further pages until one comes back empty, so rows added while the scan runs
are still read and a short page never ends the scan early. Requests are retried with backoff,
and a page that still fails fails the task, so a load never sees a partial source.

Each output row is one fetched page: ``page_offset``, ``page_limit``, ``http_status``,
``body`` (the JSON array text) and ``fetched_at``; records are parsed from the bodies on the
JVM side with the declared schema.
"""

from __future__ import annotations

import datetime as _dt
import json
import math
import time
import urllib.parse
import urllib.request
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

PAGE_SCHEMA = ("page_offset bigint, page_limit int, http_status int, body string, "
               "fetched_at timestamp_ntz")


def where_clause(day: str | None) -> str | None:
    """The source-side filter selecting one day: ``incident_date like 'yyyy-MM-dd%'``."""
    return None if day is None else f"incident_date like '{day}%'"


@dataclass
class HttpTransport:
    """GET requests against a dataset resource that pages with ``$offset`` and ``$limit``."""

    endpoint: str
    retries: int = 4
    backoff_seconds: float = 1.0
    timeout_seconds: float = 120.0

    def _get(self, params: dict[str, str]) -> tuple[int, str]:
        url = f"{self.endpoint}?{urllib.parse.urlencode(params)}"
        delay = self.backoff_seconds
        for attempt in range(self.retries + 1):
            try:
                with urllib.request.urlopen(url, timeout=self.timeout_seconds) as resp:
                    return resp.status, resp.read().decode("utf-8")
            except Exception:
                if attempt == self.retries:
                    raise
                time.sleep(delay)
                delay *= 2
        raise RuntimeError("unreachable")

    def page(self, where: str | None, order_by: str, offset: int, limit: int) -> tuple[int, str]:
        params = {"$order": order_by, "$offset": str(offset), "$limit": str(limit)}
        if where:
            params["$where"] = where
        return self._get(params)

    def count(self, where: str | None) -> int:
        params = {"$select": "count(*) AS n"}
        if where:
            params["$where"] = where
        status, body = self._get(params)
        if status != 200:
            raise RuntimeError(f"count request failed with status {status}")
        rows = json.loads(body)
        return int(rows[0]["n"]) if rows else 0


class PageRange(InputPartition):
    """Planned pages fetched one after another by one task; the last task reads on until an
    empty page."""

    def __init__(self, offsets: list[int], last: bool):
        super().__init__((tuple(offsets), last))
        self.offsets = offsets
        self.last = last


class PagedFeedReader(DataSourceReader):
    def __init__(self, options: dict[str, str], transport):
        self.transport = transport
        self.page_size = int(options.get("page_size", "50000"))
        self.order_by = options.get("order_by", ":id")
        self.where = where_clause(options.get("day"))
        self.max_parallel = int(options.get("max_parallel", "8"))
        if self.page_size <= 0 or self.max_parallel <= 0:
            raise ValueError("page_size and max_parallel must be positive")

    def partitions(self):
        """Plan every page from the source's count, in at most ``max_parallel`` tasks.

        At most ``max_parallel`` requests are then in flight at once, which keeps the load on
        the source bounded however large the cluster is.
        """
        total = self.transport.count(self.where)
        pages = max(1, math.ceil(total / self.page_size))
        tasks = min(self.max_parallel, pages)
        offsets = [i * self.page_size for i in range(pages)]
        groups = [offsets[t::tasks] for t in range(tasks)]
        last_task = (pages - 1) % tasks
        return [PageRange(g, t == last_task) for t, g in enumerate(groups)]

    def _fetch(self, offset: int):
        status, body = self.transport.page(self.where, self.order_by, offset, self.page_size)
        if status != 200:
            raise RuntimeError(f"page at offset {offset} failed with status {status}")
        records = json.loads(body)
        if not isinstance(records, list):
            raise ValueError(f"page at offset {offset} is not a JSON array")
        return (offset, self.page_size, status, body, _dt.datetime.now()), len(records)

    def read(self, partition: PageRange):
        for offset in partition.offsets:
            row, _ = self._fetch(offset)
            yield row
        if partition.last:
            offset = partition.offsets[-1]
            n = 1
            while n:
                offset += self.page_size
                row, n = self._fetch(offset)
                yield row


class PagedFeedSource(DataSource):
    """The paged dataset as a batch source of fetched pages."""

    @classmethod
    def name(cls) -> str:
        return "incident_feed"

    def schema(self) -> str:
        return PAGE_SCHEMA

    def transport(self):
        """The client used on the driver (count) and on executors (pages)."""
        return HttpTransport(self.options["endpoint"])

    def reader(self, schema) -> DataSourceReader:
        return PagedFeedReader(dict(self.options), self.transport())


def register(spark: SparkSession, name: str = "incident_feed", source=PagedFeedSource) -> None:
    """Register ``source`` under ``name`` for ``spark.read.format(name)``."""
    if source.name() != name:
        source = type(f"{source.__name__}_{name}", (source,), {"name": classmethod(lambda cls: name)})
    spark.dataSource.register(source)
