"""Plain-Python restatements of jobs, for comparing on small and odd tables."""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq

FRACTION_ONLY = re.compile(r"^\s*[+-]?\.\d*\s*$")
WHOLE = re.compile(r"^\s*([+-]?\d+)(\.\d*)?\s*$")


def table(tables_dir, name):
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def whole(text):
    if text is None:
        return None
    if FRACTION_ONLY.match(text):
        return 0
    m = WHOLE.match(text)
    if not m:
        return None
    v = int(m.group(1))
    return v if -2**31 <= v < 2**31 else None


def strict_day(text):
    if text is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def parse_array(body):
    if body is None:
        return None
    try:
        v = json.loads(body)
    except ValueError:
        return None
    return v if isinstance(v, list) else None


def distinct_pages(pages):
    seen = {}
    for p in pages:
        seen.setdefault(p["page_id"], p)
    return list(seen.values())


def run_status(pages):
    runs = {}
    for p in distinct_pages(pages):
        runs.setdefault(p["run_id"], []).append(p)
    out = {}
    for run, ps in runs.items():
        limit = max(p["page_limit"] for p in ps)
        latest = {}
        for p in ps:
            arr = parse_array(p["body"]) if p["http_status"] == 200 else None
            if arr is None:
                continue
            cur = latest.get(p["page_offset"])
            if cur is None or (p["fetched_at"], p["page_id"]) > (cur[0]["fetched_at"], cur[0]["page_id"]):
                latest[p["page_offset"]] = (p, arr)
        records = sum(len(a) for _, a in latest.values())
        complete = False
        k = 0
        while True:
            off = k * limit
            if off not in latest:
                break
            if len(latest[off][1]) == 0:
                complete = True
                break
            k += 1
        out[run] = dict(request_day=ps[0]["request_day"], page_limit=limit, pages=len(ps),
                        failed_requests=sum(1 for p in ps if p["http_status"] != 200),
                        records=records, first_fetched_at=min(p["fetched_at"] for p in ps),
                        complete=complete, latest=latest)
    return out


def latest_complete(pages):
    best = {}
    for run, s in run_status(pages).items():
        if not s["complete"]:
            continue
        key = (s["first_fetched_at"], run)
        if s["request_day"] not in best or key > best[s["request_day"]][0]:
            best[s["request_day"]] = (key, run, s)
    return best


def daily_counts(pages):
    out = {}
    for day, (_, run, s) in latest_complete(pages).items():
        for _, arr in s["latest"].values():
            for rec in arr:
                if not isinstance(rec, dict):
                    continue
                if str(rec.get("incident_date") or "").startswith(day) and rec.get("incident_date") is not None:
                    b = rec.get("battalion")
                    b = None if b is None else (b if isinstance(b, str) else json.dumps(b))
                    key = (dt.date.fromisoformat(day), b)
                    out[key] = out.get(key, 0) + 1
    return out
