"""Choosing places for more fire stations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake.functions.geo import EARTH_RADIUS_KM, haversine_km, latitude, longitude, usable_point
from emberlake.session import stored

CELL = 0.01  # degrees
TURN = 36_000  # cells around the globe


def cell(degrees: Column) -> Column:
    return F.floor(degrees / CELL).cast("bigint")


def cells_within(km: float) -> tuple[Column, Column]:
    """The cells around ``lon`` and ``lat`` that a circle of ``km`` can touch; columns count around the globe."""
    reach = km / EARTH_RADIUS_KM * 57.2957796 / CELL
    rows = int(reach) + 2
    wide = F.least(F.lit(TURN // 2), F.ceil(reach / F.greatest(F.cos(F.radians(F.abs("lat") + rows * CELL)), F.lit(1e-9))) + 1)
    return F.transform(F.sequence(-wide, wide), lambda dx: F.pmod(cell(F.col("lon")) + dx, F.lit(TURN))), F.sequence(
        cell(F.col("lat")) - rows, cell(F.col("lat")) + rows)


def station_siting(df: DataFrame, stations: DataFrame, count: int = 5, km: float = 1.0) -> DataFrame:
    """Up to ``count`` map cells, each the one whose centre brings the most further incidents within ``km``.

    Incidents near an existing station do not count. Places are chosen one after another; equal ones go to
    the lower cell. Incidents that the same cells would cover are folded into one row first, so each choice
    only adds up a small table, and one row of it reaches the driver. Repeated rows change nothing. Close to
    a pole a circle touches very many cells, so points there cost more.
    """
    point = F.col("point")
    points = df.where(usable_point(point)).select("incident_number", longitude(point).alias("lon"), latitude(point).alias("lat")).distinct()
    places = points.select("lon", "lat").distinct()
    around_x, around_y = cells_within(km)
    touched = places.withColumn("x", F.explode(F.array_distinct(around_x))).withColumn("y", F.explode(around_y))

    def near(other_lon: Column, other_lat: Column) -> Column:
        return haversine_km(F.col("lat"), F.col("lon"), other_lat, other_lon) <= km

    known = stations.where("longitude is not null and latitude is not null").select(
        "longitude", "latitude", F.pmod(cell(F.col("longitude")), F.lit(TURN)).alias("x"), cell(F.col("latitude")).alias("y"))
    served = touched.join(known, ["x", "y"]).where(near(F.col("longitude"), F.col("latitude"))).select("lon", "lat").distinct()
    sites = places.select(cell(F.col("lon")).alias("cell_x"), cell(F.col("lat")).alias("cell_y")).distinct()
    sites = sites.withColumns({"x": F.pmod("cell_x", F.lit(TURN)), "y": F.col("cell_y")})
    centre = [(F.col(c) + 0.5) * CELL for c in ("cell_x", "cell_y")]
    covered = touched.join(sites, ["x", "y"]).where(near(*centre)).groupBy("lon", "lat").agg(
        F.collect_set(F.struct("cell_x", "cell_y")).alias("sites"))

    incidents = points.where("incident_number is not null")
    done = incidents.join(served, ["lon", "lat"], "left_semi").select("incident_number").distinct()
    choices = (incidents.join(done, "incident_number", "left_anti").join(covered, ["lon", "lat"]).groupBy("incident_number")
               .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("sites")))).alias("sites"))
               .groupBy("sites").agg(F.count("*").alias("n")))
    left, chosen = stored(choices, "siting").rows, []
    while len(chosen) < count:
        best = (left.select(F.explode("sites").alias("site"), "n").groupBy("site").agg(F.sum("n").alias("n"))
                .orderBy(F.desc("n"), "site.cell_x", "site.cell_y").first())
        if best is None:
            break
        x, y = best["site"]
        chosen.append((len(chosen) + 1, x, y, best["n"]))
        left = left.where(~F.exists("sites", lambda s: (s["cell_x"] == x) & (s["cell_y"] == y)))
    return df.sparkSession.createDataFrame(chosen, "rank int, cell_x long, cell_y long, new_incidents long")
