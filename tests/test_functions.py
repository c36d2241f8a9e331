"""Column rules on small rows built here, including odd ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from emberlake.functions import casts, dates, paths, text

# Text, and what the whole-number rule reads it as.
CAST_CASES = [
    ("7", 7), (" 7 ", 7), ("007", 7), ("+3", 3), ("1.", 1), ("1.5", 1), ("-1.9", -1), (".5", 0),
    (".", 0), ("1e3", None), ("1_000", None), ("0x10", None), ("", None), ("abc", None),
    ("1,000", None), ("1.2.3", None), ("-", None), (None, None), ("2147483647", 2147483647),
    ("2147483648", None), ("-2147483648", -2147483648), ("2.0", 2), ("0.5", 0), ("n/a", None),
    ("\t5\n", 5), ("+.5", 0), ("-0", 0),
]


def test_whole_number_rule(spark):
    df = spark.createDataFrame([(t,) for t, _ in CAST_CASES], "t string")
    got = [r[0] for r in df.select(casts.whole_number(F.col("t"))).collect()]
    assert got == [want for _, want in CAST_CASES]


def test_cast_ints_leaves_other_columns(spark):
    df = spark.createDataFrame([("4", "x", "2.9")], "a string, b string, c string")
    row = casts.cast_ints(df, ["a", "c"]).first()
    assert (row.a, row.b, row.c) == (4, "x", 2)


@pytest.mark.parametrize("value,key,day", [
    ("2021-03-04T00:00:00.000", "2021-03-04", dt.date(2021, 3, 4)),
    ("2021-03-04", "2021-03-04", dt.date(2021, 3, 4)),
    ("2021/03/04", "2021/03/04", None),
    (" 2021-03-04", " 2021-03-0", None),
    ("2021-02-30T00:00:00.000", "2021-02-30", None),
    ("2021-3-04", "2021-3-04", None),
    ("", "", None),
    (None, None, None),
])
def test_day_key_and_day(spark, value, key, day):
    df = spark.createDataFrame([(value,)], "t string")
    row = df.select(dates.day_key(F.col("t")).alias("k"), dates.row_day(F.col("t")).alias("d")).first()
    assert (row.k, row.d) == (key, day)


def test_wall_clock_is_zone_free(spark):
    df = spark.createDataFrame([("2024-03-10T01:30:00.000", "2024-03-10T03:30:00.000"),
                                ("2024-02-30T01:00:00.000", "2024-03-01T00:00:00.000"),
                                ("2024-01-01 12:00:00.000", None)], "a string, b string")
    got = df.select(dates.minutes_between(dates.wall_clock(F.col("a")), dates.wall_clock(F.col("b")))).collect()
    assert [r[0] for r in got] == [120.0, None, None]


def test_period_starts(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 3),), (dt.date(2023, 12, 31),)], "d date")
    got = {g: [r[0] for r in df.select(dates.period_start(g, F.col("d"))).collect()] for g in dates.GRAINS}
    assert got["week"] == [dt.date(2024, 1, 1), dt.date(2023, 12, 25)]
    assert got["quarter"] == [dt.date(2024, 1, 1), dt.date(2023, 10, 1)]
    assert got["year"] == [dt.date(2024, 1, 1), dt.date(2023, 1, 1)]


def test_parse_day_argument():
    assert dates.format_day("2024-02-29") == "2024-02-29"
    for bad in ("2024-2-29", "2024-02-30", "29/02/2024", ""):
        with pytest.raises(ValueError):
            dates.parse_day(bad)


def test_path_values_decoding(spark):
    keys = [
        "a/incident_date=2018-01-01T00%3A00%3A00.000/neighborhood_district=Harbor%2FEast/battalion=B01/f.parquet",
        "a/x=1/x=2/y=A+B%3DC/z=__HIVE_DEFAULT_PARTITION__/w=100%/v=%C3%B1/k=a=b",
        "no/segments/here",
    ]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    names = ["incident_date", "neighborhood_district", "battalion", "x", "y", "z", "w", "v", "k"]
    found = df.select("k", *[paths.segment_text(F.col("k"), n).alias(f"at_{n}") for n in names]).select(
        *[paths.segment_value(F.col(f"at_{n}"), n).alias(n) for n in names])
    got = [{n: v for n, v in r.asDict().items() if v is not None} for r in found.collect()]
    assert got[0] == {"incident_date": "2018-01-01T00:00:00.000", "neighborhood_district": "Harbor/East",
                      "battalion": "B01"}
    assert got[1] == {"x": "2", "y": "A+B=C", "w": "100%", "v": "ñ", "k": "a=b"}
    assert got[2] == {}


def test_dimension_cleaning(spark):
    df = spark.createDataFrame([(" b01 ", " 5 ", "  Old \t Town ", "  12  main st ", " 94110-123"),
                                ("", "", "", " ", "9411"), (None, "123", None, None, None)],
                               "b string, s string, d string, a string, z string")
    got = df.select(text.clean_battalion(F.col("b")), text.clean_station_area(F.col("s")),
                    text.clean_district(F.col("d")), text.address_key(F.col("a")),
                    text.zip5(F.col("z"))).collect()
    assert [tuple(r) for r in got] == [("B01", "05", "Old Town", "12 MAIN ST", "94110"),
                                       (None, None, None, None, None),
                                       (None, "123", None, None, None)]
