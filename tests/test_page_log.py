"""Fetch-run checks against a plain-Python reading of the page log, plus made-up pages."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from emberlake.sources import page_log
from emberlake.sources.feed import NoCompleteRun, PageLogFeed
from emberlake.streaming.page_stream import PAGE_LOG_SCHEMA
from tests import brute


def made_up_pages(spark):
    """A small page log with a retried 503, a cut-off body, a copy, and a late backfill (made up)."""
    t = dt.datetime(2024, 1, 2, 6, 0)
    rec = lambda i, day, b="B01": {"id": f"{i}", "incident_date": f"{day}T00:00:00.000", "battalion": b}
    rows = [
        # run 1 asks for 2024-01-01: a 503 retried, then the final empty page
        (1, 1, t, "2024-01-01", 0, 2, 503, None),
        (2, 1, t + dt.timedelta(seconds=5), "2024-01-01", 0, 2, 200, json.dumps([rec(1, "2024-01-01"), rec(2, "2024-01-01", None)])),
        (3, 1, t + dt.timedelta(seconds=9), "2024-01-01", 2, 2, 200, json.dumps([rec(3, "2024-01-01")])),
        (4, 1, t + dt.timedelta(seconds=12), "2024-01-01", 4, 2, 200, "[]"),
        (4, 1, t + dt.timedelta(seconds=12), "2024-01-01", 4, 2, 200, "[]"),
        # run 2 asks for 2024-01-02 but its second page is cut off and never refetched
        (5, 2, t + dt.timedelta(days=1), "2024-01-02", 0, 2, 200, json.dumps([rec(4, "2024-01-02"), rec(5, "2024-01-02")])),
        (6, 2, t + dt.timedelta(days=1, seconds=3), "2024-01-02", 2, 2, 200, '[{"id": "6", "incid'),
        # run 3 refetches 2024-01-01 ten days later with a revised battalion and a new record
        (7, 3, t + dt.timedelta(days=10), "2024-01-01", 0, 50000, 200,
         json.dumps([rec(1, "2024-01-01", "B02"), rec(2, "2024-01-01", None), rec(3, "2024-01-01"),
                     rec(9, "2024-01-01"), {"id": "10", "incident_date": "2023-12-31T00:00:00.000", "extra": 1}])),
        (8, 3, t + dt.timedelta(days=10, seconds=2), "2024-01-01", 50000, 50000, 200, "[]"),
    ]
    return spark.createDataFrame(rows, PAGE_LOG_SCHEMA)


def test_run_status_on_made_up_pages(spark):
    got = {r.run_id: r for r in page_log.run_status(made_up_pages(spark)).collect()}
    assert (got[1].pages, got[1].failed_requests, got[1].records, got[1].complete) == (4, 1, 3, True)
    assert (got[2].records, got[2].complete) == (2, False)
    assert (got[3].records, got[3].complete) == (5, True)


def test_quarantine_on_made_up_pages(spark):
    got = sorted((r.page_id, r.reason) for r in page_log.quarantined_pages(made_up_pages(spark)).collect())
    assert got == [(1, "fetch_failed"), (6, "malformed")]


def test_latest_complete_run_wins(spark):
    from emberlake.streaming.daily_counts import day_counts

    counts = {(r.incident_day, r.battalion): r.rows
              for r in day_counts(made_up_pages(spark)).where(~F.col("is_marker")).collect()}
    day = dt.date(2024, 1, 1)
    assert counts == {(day, "B02"): 1, (day, None): 1, (day, "B01"): 2}


def test_drift_keys_and_late_arrivals(spark):
    pages = made_up_pages(spark)
    assert [(r.key_name, r.records) for r in page_log.drift_keys(pages).collect()] == [("extra", 1)]
    late = {r.request_day: (r.ids, r.late_ids) for r in page_log.late_arrivals(pages).collect()}
    assert late == {"2024-01-01": (5, 2), "2024-01-02": (2, 0)}


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_run_status_matches_plain_reading(spark, data_root, scale):
    tables = str(data_root / scale)
    pages = brute.table(tables, "feed_pages")
    want = brute.run_status(pages)
    got = page_log.run_status(spark.read.parquet(f"{tables}/feed_pages.parquet")).collect()
    assert len(got) == len(want)
    for r in got:
        w = want[r.run_id]
        assert (r.request_day, r.page_limit, r.pages, r.failed_requests, r.records, r.complete) == (
            w["request_day"], w["page_limit"], w["pages"], w["failed_requests"], w["records"], w["complete"])
        assert r.first_fetched_at == w["first_fetched_at"]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_daily_counts_match_plain_reading(spark, data_root, scale):
    from emberlake.streaming.daily_counts import day_counts

    tables = str(data_root / scale)
    want = brute.daily_counts(brute.table(tables, "feed_pages"))
    got = {(r.incident_day, r.battalion): r.rows
           for r in day_counts(spark.read.parquet(f"{tables}/feed_pages.parquet"))
           .where(~F.col("is_marker")).collect()}
    assert got == want


def test_only_one_strict_array_is_parseable(spark):
    # Made-up bodies: the first three are whole arrays, the others are damaged.
    bodies = ["[]", '[{"id": "1"}]', ' [{"a": [1, "]"]}] ', '[{"id":"1"}] x', '[{"id":"1"}]]', "[{'id':'1'}]", '{"id":"1"}', '[{"id":', "", "x"]
    t = dt.datetime(2024, 1, 2)
    pages = spark.createDataFrame([(i, 1, t, "2024-01-01", i, 1, 200, b) for i, b in enumerate(bodies)], PAGE_LOG_SCHEMA)
    good = {r.page_id for r in page_log.parsed_pages(pages).where("parseable").collect()}
    assert good == {0, 1, 2}


def test_load_from_log_needs_a_complete_run_and_keeps_to_its_day(spark):
    pages = made_up_pages(spark)
    with pytest.raises(NoCompleteRun):
        PageLogFeed(pages).records(spark, "2024-01-02")
    assert sorted(r.id for r in PageLogFeed(pages).records(spark).collect()) == ["1", "2", "3", "9"]
