"""Approximate jobs stay within their stated error of the exact answer; planning views hold together."""

import math

import pytest
from pyspark.sql import functions as F

from emberlake.functions.text import clean_battalion
from emberlake.operators import incidents
from emberlake.plans.tables import stored_rows


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_approx_distinct_within_bounds(spark, data_root, scale):
    df = stored_rows(spark, str(data_root / scale))
    approx = {(r.month_start, r.neighborhood_district): r.approx_incidents
              for r in incidents.approx_distinct_incidents(df).collect()}
    exact = {(r.m, r.neighborhood_district): r.n for r in
             df.groupBy(F.trunc("incident_day", "month").alias("m"), "neighborhood_district")
             .agg(F.countDistinct("incident_number").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        if n <= 100:
            assert approx[k] == n, k
        else:
            assert abs(approx[k] - n) <= 0.05 * n, k


def test_approx_distinct_exact_for_small_groups(spark):
    rows = [(f"2024-01-{1 + i % 28:02d}", "North", i % 97) for i in range(5000)]
    df = spark.createDataFrame(rows, "d string, neighborhood_district string, incident_number int") \
        .withColumn("incident_day", F.col("d").cast("date"))
    got = incidents.approx_distinct_incidents(df).first()
    assert got.approx_incidents == 97


@pytest.mark.parametrize("scale", ["sf0.1"])
def test_approx_percentiles_rank_error(spark, data_root, scale):
    df = stored_rows(spark, str(data_root / scale))
    minutes = incidents.response_minutes(df)
    values = {}
    for r in minutes.select("battalion", "minutes").collect():
        values.setdefault(r.battalion, []).append(r.minutes)
    got = {r.battalion: r for r in incidents.approx_response_percentiles(df).collect()}
    assert got.keys() == values.keys()
    for b, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[b].n == n
        slack = max(1, math.ceil(0.01 * n))
        for p, v in ((0.5, got[b].p50_minutes), (0.9, got[b].p90_minutes)):
            target = math.ceil(p * n)
            lo, hi = sum(1 for x in vs if x < v) + 1, sum(1 for x in vs if x <= v)
            assert lo - slack <= target <= hi + slack, (b, p)


def test_approx_distinct_within_five_percent_in_many_large_groups(spark):
    rows = spark.range(1000 * 11_000).selectExpr(
        "date'2020-01-01' incident_day", "cast(id % 1000 as string) neighborhood_district", "cast(id as string) incident_number")
    found = incidents.approx_distinct_incidents(rows).agg(
        F.count("*"), F.min("approx_incidents"), F.max("approx_incidents")).first()
    assert found[0] == 1000 and 0.95 * 11_000 <= found[1] <= found[2] <= 1.05 * 11_000
