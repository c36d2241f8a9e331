"""A table of daily totals per district and battalion that reports read instead of the records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.functions.text import clean_battalion, clean_district
from emberlake.operators import diff
from emberlake.operators.summarize import summarize
from emberlake.session import checkpoint_root, fresh_folder
from emberlake.sources.schema import DAY_COLUMN


def daily_totals(rows: DataFrame) -> DataFrame:
    """Rows and measure sums per day and cleaned district and battalion of typed rows."""
    return summarize(rows, [DAY_COLUMN, clean_district(F.col("neighborhood_district")).alias("district"),
                            clean_battalion(F.col("battalion")).alias("battalion")])


def written(totals: DataFrame) -> DataFrame:
    """The totals as a table of its own in the shared folder."""
    folder = fresh_folder(totals.sparkSession, "report-model")
    totals.write.parquet(folder)
    return totals.sparkSession.read.parquet(folder)


def refreshed(model: DataFrame, covered: DataFrame, source: DataFrame) -> DataFrame:
    """The next version of ``model``, which holds the totals of ``covered``, for the rows of ``source``.

    Only days whose records differ are summed again, and days that the source no longer has are left
    out. The new version is a new table, so readers of the old one never see half a refresh.
    """
    checkpoint_root(source.sparkSession)
    changed = diff.sync_plan(source, covered).where("action != 'keep'").select(F.col("day").alias(DAY_COLUMN)).checkpoint()
    kept = model.join(changed, DAY_COLUMN, "left_anti")
    return written(kept.unionByName(daily_totals(source.join(changed, DAY_COLUMN, "left_semi"))))
