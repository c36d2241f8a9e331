"""Checks of the raw source rows: nulls, casts, duplicates, ids, times, points and spellings.

All checks are single scans with partial aggregation; none collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.functions.casts import whole_number
from emberlake.functions.dates import row_day, wall_clock
from emberlake.functions.geo import latitude, longitude, usable_point
from emberlake.functions.text import clean_battalion, clean_district, clean_station_area, strip
from emberlake.operators.transforms import row_digest
from emberlake.sources.schema import FIELD_NAMES, INT_FIELDS


def column_null_profile(df: DataFrame) -> DataFrame:
    """Per field: all rows, null rows, and blank rows (empty or white space; a point without coordinates)."""
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    for c in FIELD_NAMES:
        col = F.col(c)
        if c == "point":
            coords = col.getField("coordinates")
            blank = col.isNotNull() & (coords.isNull() | (F.size(coords) == 0))
        else:
            blank = col.isNotNull() & col.rlike(r"^\s*$")
        aggs.append(F.count(F.when(col.isNull(), 1)).alias(f"n_{c}"))
        aggs.append(F.count(F.when(blank, 1)).alias(f"b_{c}"))
    wide = df.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("total_rows").alias("total_rows"),
                 F.col(f"n_{c}").alias("null_rows"), F.col(f"b_{c}").alias("blank_rows"))
        for c in FIELD_NAMES
    ])
    return wide.select(F.inline(entries))


def cast_failures(df: DataFrame) -> DataFrame:
    """Per integer field: rows whose text fails the whole-number rule, distinct such texts,
    and rows that read only by dropping a fraction part."""
    spark = df.sparkSession
    # One (field, text) row per non-null integer field; the rule is then written once.
    pairs = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("text")) for c in INT_FIELDS
    ]))).where(F.col("text").isNotNull())
    read = pairs.withColumn("value", whole_number(F.col("text")))
    kind = (F.when(F.col("value").isNull(), F.lit("failed"))
            .when(F.instr(F.col("text"), ".") > 0, F.lit("rounded")))
    flagged = (read.select("column_name", "text", kind.alias("kind")).where(F.col("kind").isNotNull())
               .groupBy("column_name", "kind", "text").agg(F.count(F.lit(1)).alias("c")))
    per_column = flagged.groupBy("column_name").agg(
        F.sum(F.when(F.col("kind") == "failed", F.col("c")).otherwise(0)).cast("bigint").alias("failed_rows"),
        F.count(F.when(F.col("kind") == "failed", 1)).alias("distinct_failed"),
        F.sum(F.when(F.col("kind") == "rounded", F.col("c")).otherwise(0)).cast("bigint").alias("rounded_rows"))
    every = spark.createDataFrame([(c,) for c in INT_FIELDS], "column_name string")
    return (every.join(per_column, "column_name", "left")
            .select("column_name", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                     for c in ("failed_rows", "distinct_failed", "rounded_rows")]))


def row_copies(df: DataFrame) -> DataFrame:
    """Each distinct row (all 62 fields) as its id and digest, with how often it occurs."""
    return df.select("id", row_digest().alias("digest")).groupBy("id", "digest").agg(F.count(F.lit(1)).alias("copies"))


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Distinct rows that occur at least twice, with their id and number of copies."""
    return row_copies(df).where(F.col("copies") >= 2).select("id", "copies")


def conflicting_ids(df: DataFrame) -> DataFrame:
    """Ids carried by at least two distinct rows: versions and all rows with the id."""
    return (row_copies(df).where(F.col("id").isNotNull())
            .groupBy("id").agg(F.count(F.lit(1)).alias("versions"),
                               F.sum("copies").cast("bigint").alias("rows"))
            .where(F.col("versions") >= 2))


def id_format_check(df: DataFrame) -> DataFrame:
    """Rows whose id is not the trimmed incident number followed by the trimmed exposure number."""
    inc, exp = F.col("incident_number"), F.col("exposure_number")
    expected = F.concat(strip(inc), strip(exp))
    return (df.where(inc.isNotNull() & exp.isNotNull() & ~F.col("id").eqNullSafe(expected))
            .select("id", "incident_number", "exposure_number"))


def time_order_violations(df: DataFrame) -> DataFrame:
    """One row per row and violated check among alarm, arrival, close and the incident date."""
    alarm = wall_clock(F.col("alarm_dttm"))
    arrival = wall_clock(F.col("arrival_dttm"))
    close = wall_clock(F.col("close_dttm"))
    day = row_day(F.col("incident_date"))
    checks = F.array(
        F.when(arrival < alarm, F.lit("arrival_before_alarm")),
        F.when(close < arrival, F.lit("close_before_arrival")),
        F.when(close < alarm, F.lit("close_before_alarm")),
        F.when(day != F.to_date(alarm), F.lit("alarm_day_differs")),
    )
    return (df.select("id", F.explode(F.filter(checks, lambda v: v.isNotNull())).alias("violation")))


def point_coordinates(df: DataFrame) -> DataFrame:
    """Each row's point as numeric longitude and latitude, and whether it is usable."""
    p = F.col("point")
    return df.select("id", longitude(p).alias("longitude"), latitude(p).alias("latitude"),
                     usable_point(p).alias("valid"))


def clean_dimensions(df: DataFrame) -> DataFrame:
    """Each raw (battalion, station area, district) spelling with its canonical values and rows."""
    counts = df.groupBy("battalion", "station_area", "neighborhood_district").agg(
        F.count(F.lit(1)).alias("rows"))
    return counts.select(
        "battalion", "station_area", "neighborhood_district",
        clean_battalion(F.col("battalion")).alias("clean_battalion"),
        clean_station_area(F.col("station_area")).alias("clean_station_area"),
        clean_district(F.col("neighborhood_district")).alias("clean_district"),
        "rows")


def station_battalion_mismatch(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Rows whose cleaned battalion differs from their station area's, or whose area is unknown.

    Rows are first counted per cleaned (area, battalion) pair, so the join sees one row per
    pair and a very busy station area costs nothing extra.
    """
    pairs = (df.select(clean_station_area(F.col("station_area")).alias("station_area"),
                       F.upper(strip(F.col("battalion"))).alias("battalion"))
             .where(F.col("station_area").isNotNull() & F.col("battalion").isNotNull())
             .groupBy("station_area", "battalion").agg(F.count(F.lit(1)).alias("rows")))
    dim = stations.select("station_area", F.col("battalion").alias("station_battalion"))
    joined = pairs.join(dim, "station_area", "left")
    return (joined.where(F.col("station_battalion").isNull()
                         | (F.col("station_battalion") != F.col("battalion")))
            .select("station_area", "battalion", "station_battalion", "rows"))
