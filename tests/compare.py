"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("incident_rows", "lake_incidents", "feed_pages", "lake_objects", "fire_stations")


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if v is None:
        return ("", None)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        f = float(v)
        if math.isnan(f):
            return ("n", "nan")
        return ("n", f)
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    return ("s", str(v))


def _key(row):
    return tuple((k, round(x, 6) if isinstance(x, float) else x) for k, x in row)


def same_rows(spark_rows, duck, rel=1e-9):
    """Return a list of differences (empty when both sides hold the same multiset of rows)."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=lambda r: repr(_key(r)))
    b = sorted((tuple(_norm(v) for v in r) for r in duck), key=lambda r: repr(_key(r)))
    problems = []
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != {len(b)}")
    for ra, rb in zip(a, b):
        for (ka, va), (kb, vb) in zip(ra, rb):
            if ka == "n" and kb == "n" and isinstance(va, float) and isinstance(vb, float):
                if not math.isclose(va, vb, rel_tol=rel, abs_tol=1e-9 if rel else 0.0):
                    problems.append(f"{ra} != {rb}")
                    break
            elif (ka, va) != (kb, vb):
                problems.append(f"{ra} != {rb}")
                break
        if len(problems) > 5:
            break
    return problems
