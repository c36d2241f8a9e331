"""The fields that changed at the source, found with one shuffle of whole rows."""

import re

from emberlake.operators.diff import changed_columns, source_side
from tests.rows import raw_frame, record

DAY = "2023-11-01"


def test_each_whole_row_is_shuffled_once(spark):
    # Records made up for the test: repeats, a record without an id, values that only look alike.
    point = {"type": "Point", "coordinates": ["1", None]}
    stored = [record("a", DAY), record("a", DAY), record("b", DAY, city="SF"), record(None, DAY, city=None),
              record("c", DAY), record("d", DAY, point=point), record("e", DAY), record("e", DAY, city="x")]
    source = [record("a", DAY, city='["x", null]'), record("b", DAY, city="SF"), record(None, DAY, city="null"),
              record("c", DAY, suppression_units="2", box=""), record("d", DAY, point=point | {"coordinates": ["1"]}),
              record("e", DAY, city="y")]
    found = changed_columns(source_side(raw_frame(spark, source)), source_side(raw_frame(spark, stored)))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [("a", "city"), (None, "city"), ("c", "suppression_units"), ("c", "box"), ("d", "point")], key=str)
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    shuffles = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    # On each side: whole rows by id, digests by id and digest, counts by id.
    assert len(shuffles) == 6, shuffles
