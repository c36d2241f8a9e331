"""Comparisons of the source (``incident_rows``) with the stored copy (``lake_incidents``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberlake.operators import diff, report_model
from emberlake.plans.tables import source_rows, stored_rows


def sync_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: keep, replace, add or remove to make the copy match the source."""
    return diff.sync_plan(diff.source_side(source_rows(spark, tables_dir)), stored_rows(spark, tables_dir))


def row_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record ids whose stored rows differ from the source, and how."""
    return diff.row_diff(diff.source_side(source_rows(spark, tables_dir)), stored_rows(spark, tables_dir))


def changed_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For records stored in an earlier version, the fields that changed at the source."""
    return diff.changed_columns(diff.source_side(source_rows(spark, tables_dir)),
                                stored_rows(spark, tables_dir))


def refresh_report_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily totals per district and battalion, built from the copy and refreshed to the source."""
    stored = stored_rows(spark, tables_dir)
    model = report_model.written(report_model.daily_totals(stored))
    return report_model.refreshed(model, stored, diff.source_side(source_rows(spark, tables_dir)))


def report_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, district and battalion: ids that a sync adds, removes or moves."""
    return diff.report_changes(diff.source_side(source_rows(spark, tables_dir)), stored_rows(spark, tables_dir))
