"""Questions about where incidents happen: series of nearby fires, and locations for unmapped rows."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.functions.dates import wall_clock
from emberlake.functions.geo import EARTH_RADIUS_KM, haversine_km, latitude, longitude, usable_point
from emberlake.functions.text import address_key, clean_station_area, strip
from emberlake.operators.components import components
from emberlake.session import fresh_folder


def fire_series(df: DataFrame, hours: int = 48, metres: float = 300.0) -> DataFrame:
    """Series of fires joined by links of at most ``hours`` and ``metres``, with two incidents or more.

    Alarms at one exact place within one time slot of ``hours`` are always linked, so each place and
    slot is reduced to its first and last alarm and its smallest incident number. Only these meet
    those of nearby places, through cubes of space with edges of ``metres``; a place that holds much of
    the table stays one row a slot. Between slots, the last alarm of the earlier one and the first
    of the later one decide. Repeated rows change nothing.
    """
    p = F.col("point")
    width = hours * 3600 * 1000
    fires = (df.where(strip(F.col("primary_situation")).startswith("1") & usable_point(p))
             .select("incident_number", wall_clock(F.col("alarm_dttm")).alias("alarm"),
                     longitude(p).alias("lon"), latitude(p).alias("lat"))
             .dropna().distinct()
             .withColumn("ms", F.timestamp_diff("MILLISECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("alarm")))
             .withColumn("slot", F.floor(F.col("ms") / width)))
    folder = fresh_folder(df.sparkSession, "fires")
    fires.write.parquet(folder)
    fires = df.sparkSession.read.parquet(folder)

    spots = fires.groupBy("lon", "lat", "slot").agg(
        F.min("ms").alias("first"), F.max("ms").alias("last"), F.min("incident_number").alias("incident"))
    lon, lat = F.radians("lon"), F.radians("lat")
    # Edges are a little longer than the distance, so that rounding cannot part two neighbours.
    edge = metres / 1000 * 1.001
    cube = [F.floor(EARTH_RADIUS_KM * axis / edge)
            for axis in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]
    spots = spots.select("*", *[c.alias(n) for c, n in zip(cube, "xyz")])
    shifts = F.array(*[F.struct(*[F.lit(v).alias(n) for v, n in zip(shift, ("dx", "dy", "dz", "later"))])
                       for shift in product((-1, 0, 1), (-1, 0, 1), (-1, 0, 1), (0, 1))])
    reach = spots.withColumn("to", F.explode(shifts)).select(
        F.col("incident").alias("a"), F.col("last").alias("a_last"), F.col("lon").alias("a_lon"), F.col("lat").alias("a_lat"),
        (F.col("x") + F.col("to.dx")).alias("x"), (F.col("y") + F.col("to.dy")).alias("y"),
        (F.col("z") + F.col("to.dz")).alias("z"), (F.col("slot") + F.col("to.later")).alias("slot"))
    near = reach.join(spots, ["x", "y", "z", "slot"]).where(
        (F.col("first") - F.col("a_last") <= width)
        & (haversine_km(F.col("a_lat"), F.col("a_lon"), F.col("lat"), F.col("lon")) <= metres / 1000))
    same_spot = fires.join(spots, ["lon", "lat", "slot"]).select(F.col("incident_number").alias("a"), F.col("incident").alias("b"))
    roots = components(near.select("a", F.col("incident").alias("b")).union(same_spot))

    incidents = fires.groupBy("incident_number").agg(F.min("alarm").alias("first"), F.max("alarm").alias("last"))
    series = F.coalesce("root", "incident_number").cast("int").alias("series_id")
    return (incidents.join(roots, F.col("incident_number") == F.col("node"), "left")
            .groupBy(series).agg(F.count(F.lit(1)).alias("incidents"), F.min("first").alias("first_alarm"),
                                 F.max("last").alias("last_alarm"))
            .where("incidents >= 2"))


def locate_unmapped(df: DataFrame, stations: DataFrame) -> DataFrame:
    """A location for each row without a usable point, and where it comes from.

    It is the median point of the mapped rows at the same address, else that of the row's station,
    else null. Repeated rows are kept, and count in the medians.
    """
    p = F.col("point")
    rows = df.select("id", address_key(F.col("address")).alias("place"), clean_station_area(F.col("station_area")).alias("area"),
                     usable_point(p).alias("mapped"), longitude(p).alias("lon"), latitude(p).alias("lat"))
    known = rows.where("mapped AND place IS NOT NULL").groupBy("place").agg(
        F.median("lon").alias("place_lon"), F.median("lat").alias("place_lat"))
    houses = stations.select(F.col("station_area").alias("area"), F.col("longitude").alias("area_lon"),
                             F.col("latitude").alias("area_lat")).dropna().dropDuplicates(["area"])
    found = rows.where("NOT mapped").join(known, "place", "left").join(houses, "area", "left")
    by_place, by_area = F.col("place_lon").isNotNull(), F.col("area_lon").isNotNull()
    return found.select(
        "id", F.coalesce("place_lon", "area_lon").alias("longitude"), F.coalesce("place_lat", "area_lat").alias("latitude"),
        F.when(by_place, "address").when(by_area, "station").otherwise("none").alias("source"))
