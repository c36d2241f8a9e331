"""How long incidents tie up crews, and when response times shifted."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberlake.functions.dates import minutes_between, month_start, wall_clock
from emberlake.functions.text import clean_battalion


def duration_survival(df: DataFrame) -> DataFrame:
    """Per primary situation: the minutes within which half and nine tenths of its incidents end.

    Incidents without a close were still open at the latest time in the table and count as at risk until
    then (Kaplan-Meier), so that long ones that have not ended yet do not make durations look short. Rows are
    first folded by situation and duration.
    """
    times = {name: wall_clock(F.col(f"{name}_dttm")) for name in ("alarm", "arrival", "close")}
    rows = df.select("primary_situation", *[t.alias(name) for name, t in times.items()])
    end = rows.agg(F.max(F.greatest(*times)).alias("end"))
    known = (rows.where("alarm is not null and (close is null or close >= alarm)").crossJoin(F.broadcast(end))
             .withColumn("ms", F.timestamp_diff("MILLISECOND", F.col("alarm"), F.coalesce("close", "end"))))
    lasted = known.groupBy("primary_situation", "ms").agg(F.count("*").alias("n"), F.count("close").alias("closed"))

    longer = Window.partitionBy("primary_situation").orderBy(F.desc("ms"))
    shorter = Window.partitionBy("primary_situation").orderBy("ms").rowsBetween(Window.unboundedPreceding, 0)
    stays = F.when(F.col("closed") < F.col("at_risk"), F.log(1 - F.col("closed") / F.col("at_risk"))).otherwise(-1e9)
    share = lasted.withColumn("at_risk", F.sum("n").over(longer)).withColumn("share", F.exp(F.sum(stays).over(shorter)))

    def within(left: float) -> Column:
        return F.min(F.when((F.col("closed") > 0) & (F.col("share") <= left + 1e-9), F.col("ms"))) / 60000
    return share.groupBy("primary_situation").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") - F.col("closed")).alias("open_n"),
        within(0.5).alias("p50_minutes"), within(0.1).alias("p90_minutes"))


def stretches(values: list[float]) -> list[tuple[int, int]]:
    """Cut a series into stretches [start, end) of about equal values, for the least squared error plus
    a price per cut that grows with the series' own noise. Equal costs: fewest cuts, then the earliest."""
    n = len(values)
    noise = sum((b - a) ** 2 for a, b in zip(values, values[1:])) / (2 * max(1, n - 1))
    price, scale = 2 * noise * math.log(n), max(1.0, max(map(abs, values)) ** 2)
    best: list[tuple[float, int, int]] = [(0.0, -1, n)] * (n + 1)  # from each start: cost, cuts, end of its first stretch
    for start in range(n - 1, -1, -1):
        found, mean, error = None, 0.0, 0.0
        for end in range(start + 1, n + 1):
            step = values[end - 1] - mean
            mean += step / (end - start)
            error += step * (values[end - 1] - mean)
            cost, cuts = error + best[end][0] + price * (end < n), best[end][1] + 1
            if found is None:
                found = cost, cuts, end
                continue
            slack = 1e-9 * max(abs(cost), abs(found[0]), 1e-6 * scale)
            if cost < found[0] - slack or cost <= found[0] + slack and cuts < found[1]:
                found = cost, cuts, end
        best[start] = found
    out, start = [], 0
    while start < n:
        out.append((start, best[start][2]))
        start = best[start][2]
    return out


def response_change_points(df: DataFrame) -> DataFrame:
    """Per battalion: stretches of months with about the same mean response time.

    Rows are averaged by month on the cluster; only a battalion's months meet in one task.
    """
    alarm, arrival = wall_clock(F.col("alarm_dttm")), wall_clock(F.col("arrival_dttm"))
    months = (df.select(clean_battalion(F.col("battalion")).alias("battalion"), month_start(F.col("incident_day")).alias("month"),
                        minutes_between(alarm, arrival).alias("minutes"))
              .where("battalion is not null and month is not null and minutes >= 0")
              .groupBy("battalion", "month").agg(F.avg("minutes").alias("minutes")))

    def cut(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("month")
        values, month = series["minutes"].tolist(), series["month"].tolist()
        return pd.DataFrame([(series["battalion"].iloc[0], month[a], month[b - 1], b - a, sum(values[a:b]) / (b - a))
                             for a, b in stretches(values)],
                            columns=["battalion", "first_month", "last_month", "months", "mean_minutes"])
    return months.groupBy("battalion").applyInPandas(
        cut, "battalion string, first_month date, last_month date, months long, mean_minutes double")
