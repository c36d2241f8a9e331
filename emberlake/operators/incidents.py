"""Reports over the stored incident table.

Each function takes the stored rows (repeats counted) and returns a small summary. Grouping
keys are the stored text, so a null value is its own group and spelling variants stay apart,
unless the function says it cleans them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberlake.functions.dates import hours_between, minutes_between, month_start, wall_clock
from emberlake.functions.geo import EARTH_RADIUS_KM, haversine_km, latitude, longitude, usable_point
from emberlake.functions.text import address_key, clean_station_area, situation_category, strip, zip5
from emberlake.operators.calendar import zero_filled
from emberlake.session import checkpoint_root
from emberlake.sources.schema import DAY_COLUMN

def _day():
    return F.col(DAY_COLUMN)


def _sum0(name: str, alias: str | None = None):
    return F.coalesce(F.sum(F.col(name).cast("bigint")), F.lit(0)).cast("bigint").alias(alias or name)


def _year():
    return F.year(_day()).cast("int").alias("year")


def response_minutes(df: DataFrame) -> DataFrame:
    """Rows with ``minutes`` from alarm to first arrival, kept when both read and arrival >= alarm."""
    alarm, arrival = wall_clock(F.col("alarm_dttm")), wall_clock(F.col("arrival_dttm"))
    return (df.withColumn("minutes", minutes_between(alarm, arrival))
            .where(F.col("minutes").isNotNull() & (F.col("minutes") >= 0)))


def approx_distinct_incidents(df: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct incident numbers per month and neighborhood district.

    Each group keeps a mergeable HLL sketch (some kilobytes whatever the group's size, with a
    standard error below 1%); its small-cardinality mode stores the hashed values themselves, so
    small groups come out exact.
    """
    return (df.groupBy(month_start(_day()).alias("month_start"), "neighborhood_district")
            .agg(F.hll_sketch_agg(F.col("incident_number"), lg_config_k).alias("sketch"))
            .select("month_start", "neighborhood_district",
                    F.hll_sketch_estimate("sketch").cast("bigint").alias("approx_incidents")))


def approx_response_percentiles(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of response minutes per battalion.

    ``percentile_approx`` keeps a bounded quantile summary per group, with rank error at most
    ``n / accuracy``.
    """
    pct = F.percentile_approx("minutes", [0.5, 0.9], accuracy)
    return (response_minutes(df).groupBy("battalion")
            .agg(F.count(F.lit(1)).alias("n"), pct.alias("p"))
            .select("battalion", "n", F.col("p")[0].cast("double").alias("p50_minutes"),
                    F.col("p")[1].cast("double").alias("p90_minutes")))


def daily_count_anomalies(df: DataFrame, window_days: int = 28, threshold: float = 3.0) -> DataFrame:
    """Days whose city-wide count departs from the previous ``window_days`` days by > threshold σ.

    The series has one row per calendar day (it grows with the time span, not with the data), so
    the trailing window runs over a few thousand rows.
    """
    counts = df.groupBy(_day().alias("day"), F.lit(1).alias("city")).agg(F.count(F.lit(1)).alias("rows"))
    daily = zero_filled(counts, ["city"], "day")
    w = Window.partitionBy("city").orderBy("day")
    trailing = w.rowsBetween(-window_days, -1)
    scored = (daily
              .withColumn("i", F.row_number().over(w))
              .withColumn("mean_28", F.avg(F.col("rows").cast("double")).over(trailing))
              .withColumn("std_28", F.stddev_pop(F.col("rows").cast("double")).over(trailing))
              .where(F.col("i") > window_days)
              .withColumn("z", F.when(F.col("std_28") != 0,
                                      (F.col("rows") - F.col("mean_28")) / F.col("std_28"))))
    return (scored.where(F.abs(F.col("z")) > threshold)
            .select("day", F.col("rows").cast("bigint").alias("rows"), "mean_28", "std_28", "z"))


def battalion_rank_monthly(df: DataFrame) -> DataFrame:
    """Battalions ranked by stored rows within each month (dense rank, highest first)."""
    counts = df.groupBy(month_start(_day()).alias("month_start"), "battalion").agg(
        F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("month_start").orderBy(F.col("rows").desc())
    return counts.withColumn("rank", F.dense_rank().over(w).cast("int"))


def district_share_monthly(df: DataFrame) -> DataFrame:
    """Each neighborhood district's share of the month's stored rows."""
    counts = df.groupBy(month_start(_day()).alias("month_start"), "neighborhood_district").agg(
        F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("month_start"))
    return counts.withColumn("share", F.col("rows") / total)


def month_over_month(df: DataFrame) -> DataFrame:
    """Monthly rows per district over every month in range, with the change from the month before."""
    counts = df.groupBy("neighborhood_district", month_start(_day()).alias("month_start")).agg(
        F.count(F.lit(1)).alias("rows"))
    monthly = zero_filled(counts, ["neighborhood_district"], "month_start",
                          step="interval 1 month")
    w = Window.partitionBy("neighborhood_district").orderBy("month_start")
    prev = F.lag("rows").over(w)
    return (monthly.withColumn("prev_rows", prev)
            .withColumn("change", F.col("rows") - F.col("prev_rows")))


def year_over_year(df: DataFrame) -> DataFrame:
    """Yearly rows per battalion over every year in range, with the relative change."""
    counts = df.groupBy("battalion", _year()).agg(F.count(F.lit(1)).alias("rows"))
    yearly = zero_filled(counts, ["battalion"], "year")
    w = Window.partitionBy("battalion").orderBy("year")
    return (yearly.withColumn("year", F.col("year").cast("int"))
            .withColumn("prev_rows", F.lag("rows").over(w))
            .withColumn("pct_change", F.when(F.col("prev_rows") != 0,
                                             (F.col("rows") - F.col("prev_rows")) / F.col("prev_rows"))))


def rolling_7day(df: DataFrame, days: int = 7) -> DataFrame:
    """Daily rows per district over every day in range, with a trailing calendar-day total."""
    counts = df.groupBy("neighborhood_district", _day().alias("day")).agg(F.count(F.lit(1)).alias("rows"))
    daily = zero_filled(counts, ["neighborhood_district"], "day")
    # The grid has every calendar day, so a row frame is a calendar frame.
    w = Window.partitionBy("neighborhood_district").orderBy("day").rowsBetween(-(days - 1), 0)
    return daily.withColumn("rows_7d", F.sum("rows").over(w).cast("bigint"))


def hourly_weekday_profile(df: DataFrame) -> DataFrame:
    """Rows per weekday (1 = Monday) and hour of the alarm."""
    alarm = wall_clock(F.col("alarm_dttm"))
    return (df.where(alarm.isNotNull())
            .groupBy((F.weekday(alarm) + 1).cast("int").alias("weekday"),
                     F.hour(alarm).cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("rows")))


def unit_hours(df: DataFrame) -> DataFrame:
    """Units on the incident times hours open, per battalion and month."""
    alarm, close = wall_clock(F.col("alarm_dttm")), wall_clock(F.col("close_dttm"))
    hours = hours_between(alarm, close)
    units = (F.coalesce(F.col("suppression_units"), F.lit(0)) + F.coalesce(F.col("ems_units"), F.lit(0))
             + F.coalesce(F.col("other_units"), F.lit(0))).cast("double")
    return (df.withColumn("hours", hours).where(F.col("hours") >= 0)
            .groupBy("battalion", month_start(_day()).alias("month_start"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum(units * F.col("hours")).alias("unit_hours")))


def district_crosswalk(df: DataFrame) -> DataFrame:
    """Rows per (supervisor, neighborhood) district pair and the pair's share of the neighborhood."""
    counts = df.groupBy("supervisor_district", "neighborhood_district").agg(
        F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("neighborhood_district"))
    return counts.withColumn("share", F.col("rows") / total)


def response_time_stats(df: DataFrame) -> DataFrame:
    """Mean and exact nearest-rank p50/p90 response minutes per battalion and year.

    Exact percentiles come from a histogram: rows are counted per distinct minute value (a
    partial aggregate, so hot groups are combined map-side), and a running count over the
    sorted distinct values finds the smallest value reaching rank ceil(p·n). The window sees
    one row per distinct value, never the group's raw rows.
    """
    hist = (response_minutes(df)
            .groupBy("battalion", _year(), "minutes").agg(F.count(F.lit(1)).alias("c")))
    group = Window.partitionBy("battalion", "year")
    running = group.orderBy("minutes").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (hist.withColumn("n", F.sum("c").over(group))
              .withColumn("cum", F.sum("c").over(running)))
    return ranked.groupBy("battalion", "year").agg(
        F.first("n").cast("bigint").alias("n"),
        (F.sum(F.col("minutes") * F.col("c")) / F.first("n")).alias("mean_minutes"),
        F.min(F.when(F.col("cum") >= F.ceil(F.col("n") * 0.5), F.col("minutes"))).alias("p50_minutes"),
        F.min(F.when(F.col("cum") >= F.ceil(F.col("n") * 0.9), F.col("minutes"))).alias("p90_minutes"),
    )


def incident_duration_stats(df: DataFrame) -> DataFrame:
    """Minutes from alarm to close per primary situation: n, mean and max."""
    minutes = minutes_between(wall_clock(F.col("alarm_dttm")), wall_clock(F.col("close_dttm")))
    return (df.withColumn("m", minutes).where(F.col("m") >= 0)
            .groupBy("primary_situation")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("m").alias("mean_minutes"),
                 F.max("m").alias("max_minutes")))


def top_situations(df: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent primary situations per district, ties by situation text."""
    counts = (df.where(F.col("primary_situation").isNotNull())
              .groupBy("neighborhood_district", "primary_situation")
              .agg(F.count(F.lit(1)).alias("rows")))
    w = Window.partitionBy("neighborhood_district").orderBy(F.col("rows").desc(),
                                                            F.col("primary_situation").asc())
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("neighborhood_district", "rank", "primary_situation", "rows"))


def _top(df: DataFrame, k: int, order) -> DataFrame:
    """The first ``k`` rows by ``order`` with their rank 1..k (a global top-k, merged per task)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def repeat_addresses(df: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` places with the most distinct incidents, with their first and last day."""
    keyed = df.withColumn("address_key", address_key(F.col("address"))).where(
        F.col("address_key").isNotNull())
    per_incident = keyed.groupBy("address_key", "incident_number").agg(
        F.min(_day()).alias("lo"), F.max(_day()).alias("hi"))
    per_place = per_incident.groupBy("address_key").agg(
        F.count("incident_number").alias("incidents"), F.min("lo").alias("first_day"),
        F.max("hi").alias("last_day"))
    top = _top(per_place, k, [F.col("incidents").desc(), F.col("address_key").asc()])
    return top.select("rank", "address_key", "incidents", "first_day", "last_day")


def incident_chains(df: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """Chains of incidents at one place, each within ``gap_minutes`` of the one before.

    Chains are cut in parallel: incidents are first chained within (place, day) buckets, then a
    small per-place series of bucket bounds decides which bucket's first chain continues the
    previous bucket's last one, and a running sum numbers the chains. A very busy place is
    therefore spread over many tasks instead of being sorted in one.
    """
    alarm = wall_clock(F.col("alarm_dttm"))
    rows = (df.where(F.col("incident_number").isNotNull())
            .select("incident_number", alarm.alias("t"), address_key(F.col("address")).alias("k"))
            .where(F.col("t").isNotNull() & F.col("k").isNotNull()))
    first = (rows.groupBy("incident_number").agg(F.min(F.struct("t", "k")).alias("f"))
             .select(F.col("f.k").alias("address_key"), F.col("f.t").alias("t"))
             .withColumn("bucket", F.to_date("t")))
    gap_ms = gap_minutes * 60000
    in_bucket = Window.partitionBy("address_key", "bucket").orderBy("t")
    local = (first
             .withColumn("gap", F.timestamp_diff("MILLISECOND", F.lag("t").over(in_bucket), F.col("t")))
             .withColumn("starts", F.when(F.col("gap").isNull() | (F.col("gap") > gap_ms), 1).otherwise(0))
             .withColumn("local_chain", F.sum("starts").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)))
             .select("address_key", "bucket", "t", "local_chain"))
    # Both the bucket summary and the final numbering read this series: write it once to the
    # checkpoint folder instead of scanning and aggregating the table twice.
    checkpoint_root(df.sparkSession)
    local = local.checkpoint()
    buckets = local.groupBy("address_key", "bucket").agg(
        F.min("t").alias("first_t"), F.max("t").alias("last_t"), F.max("local_chain").alias("chains"))
    per_place = Window.partitionBy("address_key").orderBy("bucket")
    carried = F.when(
        F.timestamp_diff("MILLISECOND", F.lag("last_t").over(per_place), F.col("first_t")) <= gap_ms, 1
    ).otherwise(0)
    numbered = (buckets.withColumn("carried", carried)
                .withColumn("new_chains", F.col("chains") - F.col("carried"))
                .withColumn("before", F.coalesce(F.sum("new_chains").over(
                    per_place.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
                .select("address_key", "bucket", "carried", "before"))
    chained = (local.join(numbered, ["address_key", "bucket"])
               .withColumn("chain", F.col("before") + F.col("local_chain") - F.col("carried")))
    return (chained.groupBy("address_key", "chain")
            .agg(F.min("t").alias("chain_start"), F.max("t").alias("chain_end"),
                 F.count(F.lit(1)).alias("incidents"))
            .where(F.col("incidents") >= 2)
            .select("address_key", "chain_start", "chain_end", "incidents"))


def casualty_summary(df: DataFrame) -> DataFrame:
    """Fatalities and injuries per year and district, and rows with any casualty."""
    names = ["fire_fatalities", "fire_injuries", "civilian_fatalities", "civilian_injuries"]
    any_casualty = F.greatest(*[F.coalesce(F.col(c), F.lit(0)) for c in names]) > 0
    return df.groupBy(_year(), "neighborhood_district").agg(
        *[_sum0(c) for c in names],
        F.count(F.when(any_casualty, 1)).alias("casualty_rows"))


def multi_alarm_fires(df: DataFrame) -> DataFrame:
    """Rows with two or more, and three or more, alarms per year."""
    alarms = F.col("number_of_alarms")
    return (df.groupBy(_year())
            .agg(F.count(F.when(alarms >= 2, 1)).alias("two_plus"),
                 F.count(F.when(alarms >= 3, 1)).alias("three_plus"),
                 F.max(alarms).cast("int").alias("max_alarms"))
            .where(F.col("two_plus") > 0))


def multi_exposure_incidents(df: DataFrame) -> DataFrame:
    """Incidents with at least two distinct exposures, and their first day."""
    per_exposure = (df.where(F.col("incident_number").isNotNull())
                    .groupBy("incident_number", "exposure_number").agg(F.min(_day()).alias("d")))
    return (per_exposure.groupBy("incident_number")
            .agg(F.count("exposure_number").alias("exposures"), F.min("d").alias("first_day"))
            .where(F.col("exposures") >= 2))


def station_workload(df: DataFrame) -> DataFrame:
    """Rows per cleaned station area and month, dense-ranked within the month."""
    counts = (df.withColumn("station_area", clean_station_area(F.col("station_area")))
              .where(F.col("station_area").isNotNull())
              .groupBy(month_start(_day()).alias("month_start"), "station_area")
              .agg(F.count(F.lit(1)).alias("rows")))
    w = Window.partitionBy("month_start").orderBy(F.col("rows").desc())
    return counts.withColumn("rank", F.dense_rank().over(w).cast("int"))


def first_unit_response(df: DataFrame) -> DataFrame:
    """Per first unit on scene: its rows, how many have a response time, and their mean."""
    alarm, arrival = wall_clock(F.col("alarm_dttm")), wall_clock(F.col("arrival_dttm"))
    m = minutes_between(alarm, arrival)
    kept = F.when(m >= 0, m)
    return (df.where(F.col("first_unit_on_scene").isNotNull())
            .groupBy("first_unit_on_scene")
            .agg(F.count(F.lit(1)).alias("rows"), F.count(kept).alias("n"),
                 F.avg(kept).alias("mean_minutes")))


def detector_outcomes(df: DataFrame) -> DataFrame:
    """Rows and civilian casualties per detector presence, operation and effectiveness."""
    return (df.where(F.col("detectors_present").isNotNull())
            .groupBy("detectors_present", "detector_operation", "detector_effectiveness")
            .agg(F.count(F.lit(1)).alias("rows"), _sum0("civilian_injuries"),
                 _sum0("civilian_fatalities")))


def sprinkler_performance(df: DataFrame) -> DataFrame:
    """Rows and sprinkler heads operating per extinguishing-system presence and performance."""
    heads = F.col("number_of_sprinkler_heads_operating")
    return (df.where(F.col("automatic_extinguishing_system_present").isNotNull())
            .groupBy("automatic_extinguishing_system_present",
                     "automatic_extinguishing_system_performance")
            .agg(F.count(F.lit(1)).alias("rows"),
                 _sum0("number_of_sprinkler_heads_operating", "heads"),
                 F.avg(heads).alias("mean_heads")))


def fire_spread_damage(df: DataFrame) -> DataFrame:
    """Rows and damaged floors per extent of fire spread."""
    return (df.where(F.col("fire_spread").isNotNull())
            .groupBy("fire_spread")
            .agg(F.count(F.lit(1)).alias("rows"),
                 _sum0("number_of_floors_with_minimum_damage", "minimum_floors"),
                 _sum0("number_of_floors_with_significant_damage", "significant_floors"),
                 _sum0("number_of_floors_with_heavy_damage", "heavy_floors"),
                 _sum0("number_of_floors_with_extreme_damage", "extreme_floors")))


def ignition_cause_by_year(df: DataFrame) -> DataFrame:
    """Each recorded ignition cause's share of the year's fires with a cause."""
    counts = (df.where(F.col("ignition_cause").isNotNull())
              .groupBy(_year(), "ignition_cause").agg(F.count(F.lit(1)).alias("rows")))
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy("year")))


def property_use_top(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` property uses with the most fire rows (situation code starting with '1')."""
    fires = df.where(strip(F.col("primary_situation")).startswith("1") & F.col("property_use").isNotNull())
    counts = fires.groupBy("property_use").agg(F.count(F.lit(1)).alias("rows"))
    return _top(counts, k, [F.col("rows").desc(), F.col("property_use").asc()]).select(
        "rank", "property_use", "rows")


def mutual_aid_share(df: DataFrame) -> DataFrame:
    """Per year: rows, rows with aid given or received, and their share."""
    aid = strip(F.col("mutual_aid"))
    is_aid = aid.isNotNull() & (aid != "") & (F.lower(aid) != "none")
    return (df.groupBy(_year())
            .agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(is_aid, 1)).alias("aid_rows"))
            .withColumn("share", F.col("aid_rows") / F.col("rows")))


def grid_density(df: DataFrame, cell_degrees: float = 0.01) -> DataFrame:
    """Rows per grid cell of ``cell_degrees`` for rows with a usable point."""
    p = F.col("point")
    return (df.where(usable_point(p))
            .groupBy(F.floor(longitude(p) / F.lit(cell_degrees)).cast("bigint").alias("cell_x"),
                     F.floor(latitude(p) / F.lit(cell_degrees)).cast("bigint").alias("cell_y"))
            .agg(F.count(F.lit(1)).alias("rows")))


def zipcode_summary(df: DataFrame) -> DataFrame:
    """Rows and distinct incident numbers per five-digit zip code."""
    per_incident = (df.groupBy(zip5(F.col("zipcode")).alias("zip5"), "incident_number")
                    .agg(F.count(F.lit(1)).alias("c")))
    return per_incident.groupBy("zip5").agg(F.sum("c").cast("bigint").alias("rows"),
                                            F.count("incident_number").alias("incidents"))


def situation_category_mix(df: DataFrame) -> DataFrame:
    """Monthly rows per leading digit of the situation code, with the share of the month."""
    counts = df.groupBy(month_start(_day()).alias("month_start"),
                        situation_category(F.col("primary_situation")).alias("category")).agg(
        F.count(F.lit(1)).alias("rows"))
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(
        Window.partitionBy("month_start")))


def incident_grain(df: DataFrame) -> DataFrame:
    """One row per incident number, rolling up its exposure rows."""
    alarm = wall_clock(F.col("alarm_dttm"))
    per_exposure = (df.where(F.col("incident_number").isNotNull())
                    .groupBy("incident_number", "exposure_number")
                    .agg(F.count(F.lit(1)).alias("rows"), F.min(_day()).alias("first_day"),
                         F.min(alarm).alias("first_alarm"),
                         F.sum(F.col("suppression_units").cast("bigint")).alias("suppression_units"),
                         F.sum(F.col("civilian_injuries").cast("bigint")).alias("civilian_injuries"),
                         F.max("number_of_alarms").alias("max_alarms")))
    return per_exposure.groupBy("incident_number").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count("exposure_number").alias("exposures"),
        F.min("first_day").alias("first_day"),
        F.min("first_alarm").alias("first_alarm"),
        F.coalesce(F.sum("suppression_units"), F.lit(0)).cast("bigint").alias("suppression_units"),
        F.coalesce(F.sum("civilian_injuries"), F.lit(0)).cast("bigint").alias("civilian_injuries"),
        F.max("max_alarms").cast("int").alias("max_alarms"))


def nearest_station_udf(stations):
    """A vectorised search over (area, latitude, longitude) for the nearest and the own station.

    Each Arrow batch of points is compared with the stations as a numpy distance matrix, some
    thousand stations at a time; ties go to the lower station area because the stations are sorted
    by area and the first minimum wins.
    """
    areas = np.array([a for a, _, _ in stations], dtype=object)
    place = {a: i for i, a in enumerate(areas)}
    s_lat = np.radians(np.array([lat for _, lat, _ in stations], dtype=float))
    s_lon = np.radians(np.array([lon for _, _, lon in stations], dtype=float))
    radius = EARTH_RADIUS_KM

    def distance(lat, lon, to_lat, to_lon):
        a = np.sin((to_lat - lat) / 2) ** 2 + np.cos(lat) * np.cos(to_lat) * np.sin((to_lon - lon) / 2) ** 2
        return 2 * radius * np.arcsin(np.minimum(1.0, np.sqrt(a)))

    @F.pandas_udf("struct<km double, area string, own_km double>")
    def nearest(lat: pd.Series, lon: pd.Series, area: pd.Series) -> pd.DataFrame:
        p_lat, p_lon = np.radians(lat.to_numpy(dtype=float)), np.radians(lon.to_numpy(dtype=float))
        km, best = np.full(len(lat), np.inf), np.zeros(len(lat), int)
        for start in range(0, len(areas), 2048):
            part = slice(start, start + 2048)
            away = distance(p_lat[:, None], p_lon[:, None], s_lat[part], s_lon[part])
            closest = np.argmin(away, axis=1)
            away = away[np.arange(len(away)), closest]
            best = np.where(away < km, closest + start, best)
            km = np.minimum(away, km)
        own = np.array([place.get(a, -1) for a in area], dtype=int)
        own_km = pd.Series(distance(p_lat, p_lon, s_lat[own], s_lon[own])).astype(object).where(own >= 0, None)
        return pd.DataFrame({"km": km, "area": areas[best], "own_km": own_km})

    return nearest


def nearest_station_distance(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Distance from each usable point to its own station and to the nearest station.

    The stations are shipped to every task, where each Arrow batch of points is compared with them,
    so there is no join and no pair of rows is ever materialised.
    """
    known = stations.select("station_area", "latitude", "longitude").dropna().distinct()
    located = sorted((r.station_area, r.latitude, r.longitude) for r in known.toLocalIterator())
    p = F.col("point")
    lon, lat = longitude(p), latitude(p)
    base = df.where(usable_point(p)).select("id", "station_area", lon.alias("lon"), lat.alias("lat"))
    if not located:
        return base.select("id", F.lit(None).cast("double").alias("own_km"),
                           F.lit(None).cast("string").alias("nearest_station_area"),
                           F.lit(None).cast("double").alias("nearest_km"))
    found = nearest_station_udf(located)(F.col("lat"), F.col("lon"), clean_station_area(F.col("station_area")))
    return base.select("id", found.alias("found")).select(
        "id", F.col("found.own_km").alias("own_km"), F.col("found.area").alias("nearest_station_area"),
        F.col("found.km").alias("nearest_km"))
