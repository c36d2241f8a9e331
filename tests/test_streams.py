"""Streaming jobs equal their batch reading, and resume from a checkpoint without repeats."""

import datetime as dt
import json
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from emberlake.streaming.daily_counts import day_counts, run_daily_counts
from emberlake.streaming.late_pages import run_late_pages
from emberlake.streaming.page_stream import PAGE_LOG_SCHEMA
from emberlake.streaming.station_state import run_station_state
from tests import brute


def split_log(tables, folder, parts):
    """Copy the page log into ``parts`` files by fetch time, as a growing log would look."""
    t = pq.read_table(f"{tables}/feed_pages.parquet")
    t = t.sort_by([("fetched_at", "ascending"), ("page_id", "ascending")])
    n = t.num_rows
    files = []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        files.append((folder / f"part-{i:03d}.parquet", t.slice(lo, hi - lo)))
    return files


def batch_late(tables, days=3):
    out = {}
    for p in brute.distinct_pages(brute.table(tables, "feed_pages")):
        start = dt.datetime.fromisoformat(p["request_day"])
        if p["http_status"] == 200 and p["fetched_at"] > start + dt.timedelta(days=days):
            hours = (p["fetched_at"] - (start + dt.timedelta(days=1))).total_seconds() / 3600
            out[p["page_id"]] = (p["run_id"], p["request_day"], p["fetched_at"], hours)
    return out


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_daily_counts_resume_without_double_counting(spark, data_root, scratch, scale):
    tables = str(data_root / scale)
    log = scratch / "log"
    log.mkdir()
    files = split_log(tables, log, 3)
    work = str(scratch / "work")
    for i, (path, part) in enumerate(files):
        pq.write_table(part, path)
        got = run_daily_counts(spark, str(log), work, files_per_trigger=1)
    # Run once more with nothing new: the result must not change.
    again = run_daily_counts(spark, str(log), work)
    want = brute.daily_counts(brute.table(tables, "feed_pages"))
    assert {(r.incident_day, r.battalion): r.rows for r in got.collect()} == want
    assert {(r.incident_day, r.battalion): r.rows for r in again.collect()} == want


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_late_pages_resume_without_loss_or_repeats(spark, data_root, scratch, scale):
    tables = str(data_root / scale)
    log = scratch / "log"
    log.mkdir()
    files = split_log(tables, log, 2)
    work = str(scratch / "work")
    for path, part in files:
        pq.write_table(part, path)
        got = run_late_pages(spark, str(log), work, files_per_trigger=1)
    rows = got.collect()
    assert len(rows) == len({r.page_id for r in rows})
    want = batch_late(tables)
    assert {r.page_id: (r.run_id, r.request_day, r.fetched_at, pytest.approx(r.lateness_hours)) for r in rows} == {
        k: (v[0], v[1], v[2], pytest.approx(v[3])) for k, v in want.items()}


def test_late_pages_in_any_order_of_files(spark, scratch):
    # Made-up log: every page of 240 days is fetched late, and the files come in no order.
    start = dt.datetime(2024, 1, 1)
    log = scratch / "log"
    log.mkdir()
    rows = [(i, i, start + dt.timedelta(days=i + 9), f"{start + dt.timedelta(days=i):%Y-%m-%d}", 0, 50, 200, "[]") for i in range(240)]
    for n in range(60):
        part = [rows[(i * 77) % 240] for i in range(4 * n, 4 * n + 4)]
        spark.createDataFrame(part, PAGE_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(str(log))
    got = run_late_pages(spark, str(log), str(scratch / "work"))
    assert sorted(r.page_id for r in got.collect()) == list(range(240))


@pytest.mark.parametrize("files", [[3], [2, 1]])
def test_a_day_without_a_complete_run_has_no_counts(spark, scratch, files):
    # Made-up log: the last page holds a record where the run had ended before.
    at, day = dt.datetime(2024, 3, 2), "2024-03-01"
    body = '[{"id": "%s", "incident_date": "2024-03-01T00:00:00.000", "battalion": "B01"}]'
    pages = [(1, 1, at, day, 0, 1, 200, body % "a"), (2, 1, at, day, 1, 1, 200, "[]"),
             (3, 1, at + dt.timedelta(hours=1), day, 1, 1, 200, body % "b")]
    for n in files:
        part, pages = pages[:n], pages[n:]
        spark.createDataFrame(part, PAGE_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(str(scratch / "log"))
        got = run_daily_counts(spark, str(scratch / "log"), str(scratch / "work")).collect()
        assert len(got) == (n == 2)


def stations_with_open_incidents(pages):
    """Plain reading of all pages at once."""
    def clock(text):
        if not isinstance(text, str) or not re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}", text):
            return None
        try:
            return dt.datetime.fromisoformat(text)
        except ValueError:
            return None

    latest = {}
    for page in pages:
        for r in (brute.parse_array(page["body"]) or []) if page["http_status"] == 200 else []:
            if isinstance(r, dict) and r.get("id") is not None:
                over = clock(r.get("alarm_dttm")) is None or clock(r.get("close_dttm")) is not None
                latest[str(r["id"])] = max(latest.get(str(r["id"]), (dt.datetime.min, False, "")), (page["fetched_at"], over, json.dumps(r)))
    found = {}
    for _, over, r in latest.values():
        r = json.loads(r)
        area = str(r.get("station_area") or "").strip()
        if not over and area:
            incidents, alarms = found.setdefault(area.zfill(2) if area.isdigit() else area, (set(), []))
            incidents.update({str(r["incident_number"])} if r.get("incident_number") is not None else set())
            alarms.append(clock(r["alarm_dttm"]))
    return {area: (len(incidents), min(alarms)) for area, (incidents, alarms) in found.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_station_state_resumes_and_does_not_depend_on_order(spark, data_root, scratch, scale):
    tables = str(data_root / scale)
    log = scratch / "log"
    log.mkdir()
    backfill = f"{tables}/backfill_pages.parquet"
    for path, part in reversed(split_log(tables, log, 3)):  # the newest pages first
        pq.write_table(part, path)
        got = run_station_state(spark, [str(log), backfill], str(scratch / "work"), files_per_trigger=1)
    want = stations_with_open_incidents(brute.table(tables, "feed_pages") + brute.table(tables, "backfill_pages"))
    assert want and {r.station_area: (r.open_incidents, r.oldest_alarm) for r in got.collect()} == want


def test_a_station_leaves_the_list_with_its_last_open_incident(spark, scratch):
    # Made-up log: one incident opens and is closed an hour later.
    at, record = dt.datetime(2024, 3, 2), {"id": "7", "incident_number": 7, "station_area": " 4 ", "alarm_dttm": "2024-03-01T10:00:00.000"}
    for hour, shown in enumerate([record, {**record, "close_dttm": "2024-03-01T11:00:00.000"}, record]):
        fetched = at + dt.timedelta(hours=hour if hour < 2 else 0.5)  # the third page was fetched before the second
        page = [(hour, 1, fetched, "2024-03-01", hour, 1, 200, json.dumps([shown]))]
        spark.createDataFrame(page, PAGE_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(str(scratch / "log"))
        got = [tuple(r) for r in run_station_state(spark, [str(scratch / "log")], str(scratch / "work")).collect()]
        assert got == ([("04", 1, dt.datetime(2024, 3, 1, 10))] if hour == 0 else [])
