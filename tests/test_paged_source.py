"""The paged feed reader against a made-up, in-process page server."""

import json
import sys

import pytest
from pyspark import cloudpickle

from emberlake.sources.feed import ApiFeed
from emberlake.sources.paged_source import PagedFeedSource

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ListTransport:
    """Serves a fixed list of made-up records page by page, like the dataset's API would."""

    def __init__(self, records, reported=None, failing_offset=None):
        self.records = records
        self.reported = reported
        self.failing_offset = failing_offset

    def _matching(self, where):
        if not where:
            return self.records
        day = where.split("'")[1].rstrip("%")
        return [r for r in self.records if str(r.get("incident_date", "")).startswith(day)]

    def count(self, where):
        return len(self._matching(where)) if self.reported is None else self.reported

    def page(self, where, order_by, offset, limit):
        if offset == self.failing_offset:
            return 503, None
        rows = sorted(self._matching(where), key=lambda r: str(r.get("id")))
        return 200, json.dumps(rows[offset:offset + limit])


def feed_over(records, page_size, **kw):
    transport = ListTransport(records, **kw)

    class ListSource(PagedFeedSource):
        def transport(self):
            return transport

    return ApiFeed("memory://made-up", page_size=page_size, max_parallel=2,
                   source_name="made_up_feed", source_class=ListSource)


def made_up(n, day="2023-11-01"):
    return [{"id": f"{i:03d}", "incident_number": str(i), "incident_date": f"{day}T00:00:00.000"}
            for i in range(n)]


@pytest.mark.parametrize("n", [0, 1, 3, 4, 7])
def test_every_record_once_at_page_size_three(spark, n):
    df = feed_over(made_up(n), 3).records(spark)
    assert sorted(r.id for r in df.collect()) == [f"{i:03d}" for i in range(n)]
    assert len(df.columns) == 62


def test_page_size_does_not_change_result(spark):
    recs = made_up(10)
    a = sorted(tuple(r) for r in feed_over(recs, 3).records(spark).collect())
    b = sorted(tuple(r) for r in feed_over(recs, 50000).records(spark).collect())
    assert a == b


def test_rows_added_during_scan_are_read(spark):
    # The count is stale: the last task reads on until an empty page.
    df = feed_over(made_up(8), 3, reported=4).records(spark)
    assert df.count() == 8


def test_records_conform_to_declared_fields(spark):
    recs = [{"id": "1", "incident_date": "2023-11-01T00:00:00.000", "suppression_units": 5,
             "mutual_aid": True, "undeclared_field": "dropped",
             "point": {"type": "Point", "coordinates": [-122.40, 37.77]}},
            {"id": "2", "incident_date": "2023-11-01T00:00:00.000"},
            {"id": "2", "incident_date": "2023-11-01T00:00:00.000"}]
    rows = sorted(feed_over(recs, 2).records(spark).collect(), key=lambda r: r.id)
    assert [r.id for r in rows] == ["1", "2", "2"]
    first = rows[0]
    assert (first.suppression_units, first.mutual_aid) == ("5", "true")
    assert first.point.coordinates == ["-122.4", "37.77"]
    assert rows[1].suppression_units is None


def test_day_option_is_sent_to_the_source(spark):
    recs = made_up(3, "2023-11-01") + made_up(2, "2023-11-02")
    df = feed_over(recs, 2).records(spark, "2023-11-02")
    assert df.count() == 2


def test_failed_page_fails_the_read(spark):
    with pytest.raises(Exception):
        feed_over(made_up(7), 3, failing_offset=3).records(spark).collect()


def test_count_check_refuses_partial_reads(spark, scratch):
    from emberlake.plans import loads

    feed = feed_over(made_up(5), 2, reported=9)
    with pytest.raises(loads.IncompleteRead):
        loads.load_history(spark, feed, str(scratch / "copy"))
    assert not (scratch / "copy").exists()
