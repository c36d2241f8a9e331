"""Whether stations have the engine companies that their incidents need."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberlake.functions.dates import minutes_between, wall_clock
from emberlake.functions.text import clean_battalion, clean_station_area


def station_overcommitment(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station area and month: most incidents open at once, and minutes with more than it has engines.

    An incident is open from its earliest alarm to its latest close. It is cut at the ends of months,
    so each station and month is counted on its own: openings add one, closings take one away.
    """
    engines = stations.select("station_area", "engine_companies").dropDuplicates(["station_area"])
    alarm, close = wall_clock(F.col("alarm_dttm")), wall_clock(F.col("close_dttm"))
    incidents = (df.where(F.col("incident_number").isNotNull())
                 .groupBy(clean_station_area(F.col("station_area")).alias("station_area"), "incident_number")
                 .agg(F.min(alarm).alias("opened"), F.max(close).alias("closed"))
                 .where("closed > opened").join(engines.select("station_area"), "station_area", "left_semi"))

    month = F.col("month_start").cast("timestamp_ntz")
    last_moment = F.col("closed") - F.expr("INTERVAL '0.001' SECOND")
    months = F.sequence(F.trunc("opened", "month"), F.trunc(last_moment, "month"), F.expr("INTERVAL 1 MONTH"))
    parts = incidents.withColumn("month_start", F.explode(months)).select(
        "station_area", "month_start", F.greatest("opened", month).alias("opened"),
        F.least(F.col("closed"), month + F.expr("INTERVAL 1 MONTH")).alias("closed"))
    changes = (parts.select("station_area", "month_start", F.explode(F.array(
        F.struct(F.col("opened").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("closed").alias("at"), F.lit(-1).alias("change")))).alias("c"))
        .groupBy("station_area", "month_start", F.col("c.at").alias("at")).agg(F.sum("c.change").alias("change")))

    in_month = Window.partitionBy("station_area", "month_start").orderBy("at")
    open_now = (changes.withColumn("open", F.sum("change").over(in_month.rowsBetween(Window.unboundedPreceding, 0)))
                .withColumn("ms", F.timestamp_diff("MILLISECOND", F.col("at"), F.lead("at").over(in_month)))
                .join(engines, "station_area"))
    over = F.sum(F.when(F.col("open") > F.col("engine_companies"), F.col("ms")))
    return open_now.groupBy("station_area", "month_start").agg(
        F.max("open").cast("bigint").alias("peak_open"), (F.coalesce(over, F.lit(0)) / 60000).alias("over_minutes"))


def response_under_load(df: DataFrame) -> DataFrame:
    """Per battalion and number of its other incidents open at an alarm: incidents, and mean response minutes.

    Openings and closings are added up in order of time. Each battalion and month is added up on its own,
    starting from what earlier months left open, so that a busy battalion is spread over many tasks.
    """
    times = [wall_clock(F.col(f"{name}_dttm")) for name in ("alarm", "arrival", "close")]
    incidents = (df.select(clean_battalion(F.col("battalion")).alias("battalion"), "incident_number", *(
        t.alias(name) for name, t in zip(("alarm", "arrival", "closed"), times)))
        .where("battalion is not null and incident_number is not null").groupBy("battalion", "incident_number")
        .agg(F.min("alarm").alias("alarm"), F.min("arrival").alias("arrival"), F.max("closed").alias("closed"))
        .where("alarm is not null")
        .withColumn("opens", F.coalesce(F.col("closed") > F.col("alarm"), F.lit(False)).cast("int")))
    minutes = minutes_between(F.col("alarm"), F.col("arrival"))
    events = incidents.select("battalion", F.explode(F.array(
        F.struct(F.col("alarm").alias("at"), F.col("opens").alias("change"), F.when(minutes >= 0, minutes).alias("minutes")),
        F.struct(F.when(F.col("opens") == 1, F.col("closed")).alias("at"), (-F.col("opens")).alias("change"),
                 F.lit(None).cast("double").alias("minutes")))).alias("e")).select("battalion", "e.*").where("at is not null")
    events = events.withColumn("month", F.trunc("at", "month"))

    before = Window.partitionBy("battalion").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    left_open = (events.groupBy("battalion", "month").agg(F.sum("change").alias("change"))
                 .select("battalion", "month", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("left_open")))
    so_far = Window.partitionBy("battalion", "month").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    open_now = events.withColumn("open", F.sum("change").over(so_far)).where("minutes is not null").join(left_open, ["battalion", "month"])
    return (open_now.groupBy("battalion", (F.col("left_open") + F.col("open") - F.col("change")).alias("open_before"))
            .agg(F.count("*").alias("incidents"), F.avg("minutes").alias("mean_minutes")))
