"""Versions of records, expected counts, nearby fires and the report model, on small made-up rows."""

import datetime as dt
import json

import pytest

from emberlake.operators import diff, report_model
from emberlake.operators.places import fire_series
from emberlake.operators.record_history import expected_final_counts, record_versions
from emberlake.sources.schema import stored_schema
from emberlake.streaming.page_stream import PAGE_LOG_SCHEMA
from tests.rows import raw_frame, record

DAY = "2024-01-01"


def run(number, age, records, limit=10, ends=True):
    """The pages of one fetch of ``DAY``, ``age`` days after it began (made up)."""
    at = dt.datetime(2024, 1, 1, 6) + dt.timedelta(days=age)
    pages = [(number * 10, number, at, DAY, 0, limit, 200, json.dumps(records))]
    return pages + [(number * 10 + 1, number, at + dt.timedelta(seconds=1), DAY, limit, limit, 200, "[]")] * ends


def shown(rid, **fields):
    return {"id": rid, "incident_number": rid, "incident_date": f"{DAY}T00:00:00.000", **fields}


def pages(spark, *runs):
    return spark.createDataFrame([page for pages in runs for page in pages], PAGE_LOG_SCHEMA)


def test_versions_end_when_content_changes_or_the_record_is_missing(spark):
    first = pages(spark, run(1, 1, [shown("1"), shown("2", ems_units=3)]), run(2, 2, [shown("1", city="A")], ends=False),
                  run(3, 3, [shown("1"), shown("2", ems_units="3", city=None), shown("2", ems_units=3)]))
    # The second log uses the same page and run ids for other pages.
    second = pages(spark, run(1, 4, [shown("2", ems_units="3")]), run(2, 5, [shown("1"), shown("2", ems_units="4")]))
    got = {(r.id, r.version): (r.valid_from.day, r.valid_to and r.valid_to.day)
           for r in record_versions([first, second]).collect()}
    assert got == {("1", 1): (2, 5), ("1", 2): (6, None), ("2", 1): (2, 6), ("2", 2): (6, None)}


def test_expected_counts_grow_by_what_other_days_gained(spark):
    grown = run(1, 1, [shown(str(i)) for i in range(4)]) + run(2, 3, [shown(str(i)) for i in range(6)])
    fresh = [(page + 100, number + 100, at, "2024-01-02", *rest) for page, number, at, _, *rest in
             run(3, 2, [{**shown(str(i)), "incident_date": "2024-01-02"} for i in range(8)])]
    got = {r.request_day: (r.age_days, r.incidents, r.expected_incidents)
           for r in expected_final_counts([pages(spark, grown, fresh)]).collect()}
    # Four incidents became five and then six, so eight at the same age become twelve.
    assert got[DAY] == (3, 6, 6.0)
    assert got["2024-01-02"][:2] == (1, 8) and got["2024-01-02"][2] == pytest.approx(12.0)


def test_fires_are_linked_in_chains_and_by_incident(spark):
    def fire(number, hour, metres, situation="111 fire"):
        at = dt.datetime(2024, 1, 1) + dt.timedelta(hours=hour)
        point = ("Point", ["-120.9", str(38.6 + metres / 111195.08)])
        values = {"incident_number": number, "primary_situation": situation, "point": point,
                  "alarm_dttm": at.strftime("%Y-%m-%dT%H:%M:%S.000")}
        return tuple(values.get(name) for name in stored_schema().fieldNames())

    rows = [fire(5, 0, 0), fire(3, 48, 299), fire(4, 96, 598),     # each within reach of the one before
            fire(4, 500, 5000), fire(9, 501, 5100),                # incident 4 again, far away
            fire(6, 0, 900), fire(7, 145, 598),                    # too far, too late
            fire(8, 1, 1, "321 medical"), fire(None, 1, 1)]
    got = fire_series(spark.createDataFrame(rows * 2, stored_schema())).collect()
    assert [(r.series_id, r.incidents, r.first_alarm, r.last_alarm) for r in got] == [
        (3, 4, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 21, 21))]


def test_refresh_sums_only_changed_days_again(spark):
    before = diff.source_side(raw_frame(spark, [record("1", "2024-01-01"), record("2", "2024-01-02"), record("3", "2024-01-03")]))
    after = diff.source_side(raw_frame(spark, [record("1", "2024-01-01"), record("2", "2024-01-02", ems_units="2"),
                                               record("4", "2024-01-04"), record("5", None)]))
    # The model's own figure for the unchanged day is altered, to show that it is not summed again.
    model = report_model.daily_totals(before).selectExpr("* EXCEPT (rows)", "rows + 10 AS rows")
    got = {str(r.incident_day): (r.rows, r.ems_units) for r in report_model.refreshed(model, before, after).collect()}
    assert got == {"2024-01-01": (11, 0), "2024-01-02": (1, 2), "2024-01-04": (1, 0)}
