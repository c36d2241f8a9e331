"""The log of pages that the daily fetch runs returned, and the records inside them.

A fetch run asks the source for one day, page by page at offsets 0, L, 2L, … until a page is
an empty JSON array. The log keeps every response: failed requests (non-200, no body) that
were retried as new pages, bodies cut off mid-JSON, and rows logged twice under one page id.

A run is *complete* when it has, for its page limit L, parseable status-200 pages at offsets
0, L, …, kL where the page at kL is '[]' and all earlier ones hold records. Loads read only
complete runs, so a partial day is never stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberlake.operators.transforms import conform
from emberlake.session import fresh_folder
from emberlake.sources.schema import FIELD_NAMES

ELEMENTS = "elements"


def distinct_pages(pages: DataFrame) -> DataFrame:
    """One row per page id (rows sharing a page id are copies of one response)."""
    return pages.dropDuplicates(["page_id"])


def parsed_rows(pages: DataFrame) -> DataFrame:
    """Logged rows with ``parseable``, ``elements`` (each record's JSON text) and ``n`` for the body.

    A page is parseable when its status is 200 and its body is one strict JSON array: read as the
    value of a field, it may neither end early nor be followed by anything. Rows that were parsed
    before are returned as they are.
    """
    if ELEMENTS in pages.columns:
        return pages
    body = F.col("body")
    wrapped = F.from_json(F.concat(F.lit('{"a":'), body, F.lit("}")), "a array<string>", {"allowSingleQuotes": "false"})
    elements = wrapped["a"]
    is_array = F.json_array_length(body).isNotNull() & elements.isNotNull()
    parseable = (F.col("http_status") == 200) & body.isNotNull() & F.coalesce(is_array, F.lit(False))
    return (pages.withColumn("parseable", F.coalesce(parseable, F.lit(False)))
            .withColumn(ELEMENTS, F.when(F.col("parseable"), elements))
            .withColumn("n", F.when(F.col("parseable"), F.size(ELEMENTS))).drop("body"))


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Distinct pages, parsed."""
    return distinct_pages(parsed_rows(pages))


def parse_once(pages: DataFrame) -> DataFrame:
    """The parsed rows, written to the shared checkpoint folder and numbered in ``row``.

    Choosing runs and pages then reads only the small columns, and records are read from just the
    rows chosen, without parsing or shuffling a body again.
    """
    if "row" in pages.columns:
        return pages
    folder = fresh_folder(pages.sparkSession, "parsed-pages")
    parsed_rows(pages).withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    return pages.sparkSession.read.parquet(folder)


def quarantined_pages(pages: DataFrame) -> DataFrame:
    """Pages a load must never read: failed requests and bodies that are not a JSON array."""
    reason = (F.when(F.col("http_status") != 200, F.lit("fetch_failed"))
              .when(~F.col("parseable"), F.lit("malformed")))
    return distinct_pages(parsed_rows(pages).select("page_id", "run_id", "request_day", reason.alias("reason"))
                          .where(F.col("reason").isNotNull()))


def run_status(pages: DataFrame) -> DataFrame:
    """Per run: request day, page limit, pages, failed requests, records, first fetch, complete.

    Bodies are reduced to their number of records where they are read, so only small rows are
    shuffled. At each offset the latest parseable page counts (ties: higher page id).
    """
    small = distinct_pages(parsed_rows(pages).select(
        "page_id", "run_id", "request_day", "page_offset", "page_limit", "http_status", "fetched_at", "parseable", "n"))
    latest = F.max(F.when(F.col("parseable"), F.struct("fetched_at", "page_id", "n")))
    offsets = small.groupBy("run_id", "page_offset").agg(
        F.first("request_day").alias("request_day"), F.max("page_limit").alias("page_limit"),
        F.count(F.lit(1)).alias("pages"), F.count(F.when(F.col("http_status") != 200, 1)).alias("failed"),
        F.min("fetched_at").alias("first_fetched_at"), latest["n"].alias("n"))
    runs = offsets.groupBy("run_id").agg(
        F.first("request_day").alias("request_day"),
        F.max("page_limit").alias("page_limit"),
        F.sum("pages").cast("bigint").alias("pages"),
        F.sum("failed").cast("bigint").alias("failed_requests"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("records"),
        F.min("first_fetched_at").alias("first_fetched_at"),
        F.min(F.when(F.col("n") == 0, F.col("page_offset"))).alias("_empty_at"),
        F.collect_list(F.when(F.col("n") > 0, F.col("page_offset"))).alias("_filled"))
    limit = F.col("page_limit").cast("bigint")
    empty_at = F.col("_empty_at")
    filled_before = F.size(F.filter("_filled", lambda o: (o < empty_at) & (o % limit == 0)))
    complete = (empty_at.isNotNull() & (limit > 0) & (empty_at % limit == 0)
                & (filled_before == empty_at / limit))
    return runs.select(
        "run_id", "request_day", F.col("page_limit").cast("int").alias("page_limit"),
        "pages", "failed_requests", "records", "first_fetched_at",
        F.coalesce(complete, F.lit(False)).alias("complete"))


def latest_complete_runs(pages: DataFrame) -> DataFrame:
    """For each request day, the complete run fetched last (ties: higher run id)."""
    runs = run_status(pages).where(F.col("complete"))
    w = Window.partitionBy("request_day").orderBy(F.col("first_fetched_at").desc(),
                                                  F.col("run_id").desc())
    return (runs.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1)
            .select("request_day", "run_id", "first_fetched_at", "pages"))


def page_records(pages: DataFrame) -> DataFrame:
    """Every JSON object of the parseable pages, one row each, with its page's columns."""
    p = parsed_pages(pages).where(F.col("parseable"))
    exploded = p.select("page_id", "run_id", "request_day", "page_offset", "fetched_at",
                        F.explode(ELEMENTS).alias("record_json"))
    return exploded.where(F.json_object_keys("record_json").isNotNull())


def records_of(parsed: DataFrame, runs: DataFrame) -> DataFrame:
    """Records of the given runs in the 62-field raw schema, from pages that ``parse_once`` returned.

    Only the latest page at each offset of a run counts; repeats inside a page are kept.
    """
    latest = (parsed.where("parseable").join(runs.select("run_id"), "run_id", "left_semi")
              .groupBy("run_id", "page_offset").agg(F.max(F.struct("fetched_at", "page_id", "row"))["row"].alias("row")))
    exploded = (parsed.join(latest.select("row"), "row", "left_semi")
                .select("run_id", "request_day", F.explode(ELEMENTS).alias("record_json")))
    objects = exploded.where(F.json_object_keys("record_json").isNotNull())
    return objects.select("run_id", "request_day",
                          conform(F.col("record_json")).alias("r")).select(
        "run_id", "request_day", *[F.col(f"r.{c}").alias(c) for c in FIELD_NAMES])


def run_records(pages: DataFrame) -> DataFrame:
    """Records of each request day's latest complete run, in the 62-field raw schema."""
    parsed = parse_once(pages)
    return records_of(parsed, latest_complete_runs(parsed))


def drift_keys(pages: DataFrame) -> DataFrame:
    """Record keys outside the declared 62 fields, with how many records carry each."""
    keys = page_records(pages).select(F.explode(F.array_distinct(
        F.json_object_keys("record_json"))).alias("key_name"))
    declared = F.array(*[F.lit(c) for c in FIELD_NAMES])
    return (keys.where(~F.array_contains(declared, F.col("key_name")))
            .groupBy("key_name").agg(F.count(F.lit(1)).alias("records")))


def late_arrivals(pages: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per request day: distinct record ids, and those first seen ``late_after_days`` or later."""
    ids = page_records(pages).select(
        "request_day", "fetched_at", F.get_json_object("record_json", "$.id").alias("id"))
    first = (ids.where(F.col("id").isNotNull())
             .groupBy("request_day", "id").agg(F.min("fetched_at").alias("first_seen")))
    cutoff = F.col("request_day").try_cast("date").cast("timestamp_ntz") + F.expr(
        f"INTERVAL {int(late_after_days)} DAYS")
    return first.groupBy("request_day").agg(
        F.count(F.lit(1)).alias("ids"),
        F.count(F.when(F.col("first_seen") >= cutoff, 1)).alias("late_ids"))
