"""The stored copy seen through its object listing: data files, day folders and markers.

Keys look like ``incidents/<day>/incident_date=<v>/neighborhood_district=<v>/battalion=<v>/
<file>.parquet``, plus ``incidents/<day>/_SUCCESS`` commit markers and any ``_temporary``
output that a failed write left behind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake.functions.dates import strict_day
from emberlake.functions.paths import partition_value, segment_text, segment_value

PREFIX = "incidents/"


def _segments(key: Column) -> Column:
    return F.split(key, "/")


def is_data_file(key: Column) -> Column:
    """Under the prefix, ending in '.parquet', with no segment starting with '_' or '.'."""
    hidden = F.exists(_segments(key), lambda s: s.startswith("_") | s.startswith("."))
    return key.startswith(PREFIX) & key.endswith(".parquet") & ~hidden


def key_day(key: Column) -> Column:
    """The second path segment read as a yyyy-MM-dd date, or null."""
    return strict_day(F.get(_segments(key), 1))


def data_files(objects: DataFrame) -> DataFrame:
    """The data files of the stored copy with their day and size."""
    key = F.col("object_key")
    return objects.where(is_data_file(key)).select(
        "object_key", key_day(key).alias("day"), "size_bytes")


def day_summary(objects: DataFrame) -> DataFrame:
    """Per day folder: data files and bytes, commit marker, leftover temporary output."""
    key = F.col("object_key")
    day = key_day(key)
    data = is_data_file(key)
    marker = key == F.concat(F.lit(PREFIX), F.get(_segments(key), 1), F.lit("/_SUCCESS"))
    temporary = F.array_contains(_segments(key), "_temporary")
    summary = (objects.where(key.startswith(PREFIX) & day.isNotNull())
               .groupBy(day.alias("day"))
               .agg(F.count(F.when(data, 1)).alias("data_files"),
                    F.coalesce(F.sum(F.when(data, F.col("size_bytes"))), F.lit(0)).cast("bigint").alias("data_bytes"),
                    F.max(marker).alias("has_success"),
                    F.count(F.when(temporary, 1)).alias("temporary_files")))
    return summary.withColumn("committed", F.col("has_success") & (F.col("temporary_files") == 0))


def crowded_folders(objects: DataFrame, min_files: int = 2) -> DataFrame:
    """Leaf folders holding at least ``min_files`` data files, with their bytes."""
    key = F.col("object_key")
    folder = F.regexp_extract(key, r"^(.*)/[^/]*$", 1)
    return (objects.where(is_data_file(key))
            .groupBy(folder.alias("folder"))
            .agg(F.count(F.lit(1)).alias("files"), F.sum("size_bytes").cast("bigint").alias("bytes"))
            .where(F.col("files") >= min_files))


def split_paths(objects: DataFrame) -> DataFrame:
    """Every ``name=value`` segment of every key, value decoded (last segment per name wins)."""
    segs = objects.select("object_key", F.split("object_key", "/").alias("segs"))
    exploded = (segs.select("object_key", "segs", F.posexplode("segs").alias("pos", "seg"))
                .where(F.instr("seg", "=") > 0)
                .withColumn("name", F.substring_index("seg", "=", 1)))
    later = F.slice("segs", F.col("pos") + 2, F.size("segs") - F.col("pos") - 1)
    repeated = F.exists(later, lambda s: (F.instr(s, "=") > 0)
                        & (F.substring_index(s, "=", 1) == F.col("name")))
    raw = F.substring(F.col("seg"), F.instr("seg", "=") + 1, F.length("seg"))
    return exploded.where(~repeated).select("object_key", "name", partition_value(raw).alias("value"))


def recovered_partitions(objects: DataFrame) -> DataFrame:
    """Each data file's day folder and decoded partition values (absent or marker as null)."""
    key = F.col("object_key")
    names = ("incident_date", "neighborhood_district", "battalion")
    found = objects.where(is_data_file(key)).select(
        "object_key", key_day(key).alias("day"), *[segment_text(key, n).alias(n) for n in names])
    return found.select("object_key", "day", *[segment_value(F.col(n), n).alias(n) for n in names])


def marker_times(objects: DataFrame) -> DataFrame:
    """When each day's commit marker was last written."""
    key = F.col("object_key")
    return (objects.where(key.rlike(r"^incidents/[^/]+/_SUCCESS$"))
            .select(F.get(_segments(key), 1).alias("day"), F.col("last_modified").alias("marker_at")))
