"""Checks of the raw source table (``incident_rows``), each a job of ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberlake.operators import quality, transforms
from emberlake.plans.tables import fire_stations, source_rows


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per field: how many source rows are null or blank."""
    return quality.column_null_profile(source_rows(spark, tables_dir))


def cast_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per integer field: how much non-null text fails to read as a whole number."""
    return quality.cast_failures(source_rows(spark, tables_dir))


def duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source rows occurring more than once, identical in all fields."""
    return quality.duplicate_rows(source_rows(spark, tables_dir))


def conflicting_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record ids carried by differing source rows."""
    return quality.conflicting_ids(source_rows(spark, tables_dir))


def id_format_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source rows whose id is not incident number followed by exposure number."""
    return quality.id_format_check(source_rows(spark, tables_dir))


def time_order_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source rows whose timestamps contradict each other or the incident date."""
    return quality.time_order_violations(source_rows(spark, tables_dir))


def point_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source row's point as numbers, with a usability flag."""
    return quality.point_coordinates(source_rows(spark, tables_dir))


def clean_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical battalion, station area and district for every raw spelling."""
    return quality.clean_dimensions(source_rows(spark, tables_dir))


def station_battalion_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source rows whose battalion disagrees with their station area's."""
    return quality.station_battalion_mismatch(source_rows(spark, tables_dir),
                                              fire_stations(spark, tables_dir))


def quarantine_rows(spark: SparkSession, tables_dir: str, side_table: str | None = None) -> DataFrame:
    """Source rows a load sets aside, with the reason, written to a quarantine table.

    Loads write the same rows, with their run id, to the quarantine table they are given and
    report the count (``LoadReport.rows_set_aside``).
    """
    from emberlake.session import fresh_folder
    from emberlake.sources.lake import write_table

    rows = transforms.set_aside(source_rows(spark, tables_dir))
    target = side_table or fresh_folder(spark, "row-quarantine")
    write_table(rows, target, partition_by=(), sort_by=(), overwrite="static")
    return spark.read.schema(rows.schema).parquet(target)


def day_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each incident_date text with its day key and the calendar day it names."""
    return transforms.day_key_check(source_rows(spark, tables_dir))


def distinct_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct day keys of the source, null included."""
    return transforms.distinct_days(source_rows(spark, tables_dir))
