"""Places for new stations and shifts of response times, against trying everything."""

import datetime as dt
import itertools
import math
import random

import pytest

from emberlake.operators.durations import response_change_points, stretches
from emberlake.operators.siting import station_siting
from emberlake.sources.schema import stored_schema

STATION = "station_area string, latitude double, longitude double"


def stored_frame(spark, rows):
    return spark.createDataFrame([tuple(r.get(name) for name in stored_schema().fieldNames()) for r in rows], stored_schema())


def km(a, b):
    (lon1, lat1), (lon2, lat2) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371.0088 * math.asin(min(1, math.sqrt(h)))


def plain_siting(rows, stations, count=5):
    incidents, cells = {}, set()
    for number, point in rows:
        cells.add((math.floor(point[0] / 0.01), math.floor(point[1] / 0.01)))
        if number is not None:
            incidents.setdefault(number, set()).add(point)
    left = {n: ps for n, ps in incidents.items() if not any(km(p, s) <= 1 for p in ps for s in stations)}
    chosen = []
    for rank in range(1, count + 1):
        gains = {c: {n for n, ps in left.items() if any(km(p, ((c[0] + 0.5) * 0.01, (c[1] + 0.5) * 0.01)) <= 1 for p in ps)} for c in cells}
        cell = min(gains, key=lambda c: (-len(gains[c]), c), default=None)
        if cell is None or not gains[cell]:
            break
        chosen.append((rank, *cell, len(gains[cell])))
        left = {n: ps for n, ps in left.items() if n not in gains[cell]}
    return chosen


@pytest.mark.parametrize("lon, lat", [(-122.4, 37.7), (179.99, 70.0), (10.0, -85.0)])
def test_sites_are_those_of_trying_every_cell(spark, lon, lat):
    pick = random.Random(4)
    rows = []
    for _ in range(300):
        x = round(lon + pick.gauss(0, 0.02), 4)
        rows.append((pick.choice([None, *range(150)]), (x - 360 if x > 180 else x, round(max(-90, lat + pick.gauss(0, 0.02)), 4))))
    stations = [(lon, lat)]
    frame = stored_frame(spark, [{"id": str(i), "incident_number": n, "point": ("Point", [str(p[0]), str(p[1])])}
                                 for i, (n, p) in enumerate(rows)] * 2 + [{"id": "x", "incident_number": 999, "point": ("Point", ["0", "0"])}])
    known = spark.createDataFrame([("01", lat, lon), ("02", None, None)], STATION)
    found = [tuple(r) for r in station_siting(frame, known).orderBy("rank").collect()]
    assert found == plain_siting(rows, stations) and len(found) > 2


def test_no_incidents_no_sites(spark):
    assert station_siting(stored_frame(spark, []), spark.createDataFrame([], STATION)).collect() == []


def plain_stretches(values):
    n = len(values)
    noise = sum((b - a) ** 2 for a, b in zip(values, values[1:])) / (2 * max(1, n - 1))
    options = []
    for k in range(n):
        for cuts in itertools.combinations(range(1, n), k):
            parts = list(zip([0, *cuts], [*cuts, n]))
            error = sum((v - sum(values[a:b]) / (b - a)) ** 2 for a, b in parts for v in values[a:b])
            options.append((round(error + 2 * noise * math.log(n) * k, 7), k, cuts, parts))
    return min(options)[3]


def test_stretches_are_the_cheapest_of_all_ways_to_cut():
    pick = random.Random(9)
    for n in (1, 2, 3, 7, 11):
        for _ in range(12):
            level = 6.0
            values = [level := level if pick.random() < 0.7 else pick.choice([4.0, 6.0, 9.0]) for _ in range(n)]
            assert stretches(values) == plain_stretches(values)
            noisy = [v + pick.gauss(0, 0.3) for v in values]
            assert stretches(noisy) == plain_stretches(noisy)


def test_a_battalion_that_became_slower(spark):
    rows = []
    for month in range(12):
        day = dt.date(2023, month + 1, 3)
        for minute in (3, 5) if month < 5 else (8, 10):
            rows.append({"id": "x", "battalion": " b01 ", "incident_day": day, "alarm_dttm": f"{day}T10:00:00.000",
                         "arrival_dttm": f"{day}T10:{minute:02d}:00.000"})
    rows += [{"id": "y", "battalion": "B01", "incident_day": dt.date(2023, 1, 1), "alarm_dttm": "2023-01-01T10:00:00.000",
              "arrival_dttm": "2023-01-01T09:00:00.000"}, {"id": "z", "incident_day": dt.date(2023, 1, 1)}]
    found = sorted(tuple(r) for r in response_change_points(stored_frame(spark, rows)).collect())
    assert found == [("B01", dt.date(2023, 1, 1), dt.date(2023, 5, 1), 5, 4.0), ("B01", dt.date(2023, 6, 1), dt.date(2023, 12, 1), 7, 9.0)]
