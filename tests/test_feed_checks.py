"""Page-log checks against plain-Python readings of the tables."""

import datetime as dt
import json

import pytest

from emberlake.plans import feed_runs, inventory
from emberlake.sources.schema import FIELD_NAMES
from tests import brute


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_drift_keys(spark, data_root, scale):
    tables = str(data_root / scale)
    want = {}
    for p in brute.distinct_pages(brute.table(tables, "feed_pages")):
        arr = brute.parse_array(p["body"]) if p["http_status"] == 200 else None
        for rec in arr or []:
            if isinstance(rec, dict):
                for k in set(rec) - set(FIELD_NAMES):
                    want[k] = want.get(k, 0) + 1
    got = {r.key_name: r.records for r in feed_runs.schema_drift_keys(spark, tables).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_late_arrivals(spark, data_root, scale):
    tables = str(data_root / scale)
    first = {}
    for p in brute.distinct_pages(brute.table(tables, "feed_pages")):
        arr = brute.parse_array(p["body"]) if p["http_status"] == 200 else None
        for rec in arr or []:
            if isinstance(rec, dict) and rec.get("id") is not None:
                key = (p["request_day"], str(rec["id"]))
                first[key] = min(first.get(key, p["fetched_at"]), p["fetched_at"])
    want = {}
    for (day, _), seen in first.items():
        ids, late = want.get(day, (0, 0))
        cutoff = dt.datetime.fromisoformat(day) + dt.timedelta(days=2)
        want[day] = (ids + 1, late + (seen >= cutoff))
    got = {r.request_day: (r.ids, r.late_ids) for r in feed_runs.late_arrivals(spark, tables).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_page_quarantine(spark, data_root, scale):
    tables = str(data_root / scale)
    want = set()
    for p in brute.distinct_pages(brute.table(tables, "feed_pages")):
        if p["http_status"] != 200:
            want.add((p["page_id"], "fetch_failed"))
        elif brute.parse_array(p["body"]) is None:
            want.add((p["page_id"], "malformed"))
    got = {(r.page_id, r.reason) for r in feed_runs.feed_page_quarantine(spark, tables).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_stale_days(spark, data_root, scale):
    tables = str(data_root / scale)
    latest = {}
    for run, s in brute.run_status(brute.table(tables, "feed_pages")).items():
        if s["complete"]:
            day = s["request_day"]
            latest[day] = max(latest.get(day, s["first_fetched_at"]), s["first_fetched_at"])
    markers = {o["object_key"].split("/")[1]: o["last_modified"] for o in brute.table(tables, "lake_objects")
               if o["object_key"].startswith("incidents/") and o["object_key"].endswith("/_SUCCESS")
               and o["object_key"].count("/") == 2}
    want = {d: (markers.get(d), t) for d, t in latest.items() if markers.get(d) is None or markers[d] < t}
    got = {r.day: (r.marker_at, r.latest_run_at) for r in inventory.stale_days_by_feed(spark, tables).collect()}
    assert got == want
