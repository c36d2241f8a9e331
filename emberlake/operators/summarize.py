"""Counts and sums of the stored incidents along time period, district and battalion.

Every summary here first aggregates the big table once to its finest requested grain (partial
aggregation runs map-side, so hot keys are combined before the shuffle) and then rolls the
small result up, instead of scanning the table once per grain or dimension.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.functions.dates import GRAINS, period_start
from emberlake.sources.schema import DAY_COLUMN, MEASURE_FIELDS


def measure_columns() -> list[Column]:
    """Row count and null-skipping sums of the count fields (0 when all null)."""
    return [F.count(F.lit(1)).alias("rows")] + [
        F.coalesce(F.sum(F.col(c).cast("bigint")), F.lit(0)).cast("bigint").alias(c)
        for c in MEASURE_FIELDS
    ]


def rollup_columns() -> list[Column]:
    """Re-aggregation of already summarised measures."""
    return [F.sum("rows").cast("bigint").alias("rows")] + [
        F.sum(c).cast("bigint").alias(c) for c in MEASURE_FIELDS
    ]


def summarize(df: DataFrame, by: Sequence[str | Column]) -> DataFrame:
    """Rows and measure sums per group of ``by``; a null value is its own group."""
    return df.groupBy(*by).agg(*measure_columns())


def by_period(df: DataFrame, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Measures per period at every grain, from one pass over the table.

    The table is summarised per day once (one shuffle of partial aggregates); each day row is
    then fanned out to the period it falls in at every grain and summed again, which only
    touches the small daily summary.
    """
    daily = summarize(df, [F.col(DAY_COLUMN).alias("day")])
    periods = F.array(*[
        F.struct(F.lit(g).alias("grain"), period_start(g, F.col("day")).alias("period_start"))
        for g in grains
    ])
    fanned = daily.select(F.explode(periods).alias("p"), "rows", *MEASURE_FIELDS)
    return fanned.groupBy(F.col("p.grain").alias("grain"),
                          F.col("p.period_start").alias("period_start")).agg(*rollup_columns())


def by_district(df: DataFrame) -> DataFrame:
    """Measures per neighborhood district and per supervisor district, from one pass.

    The table is summarised per (neighborhood, supervisor) pair, and each pair row is then
    counted once under each kind of district.
    """
    pairs = summarize(df, ["neighborhood_district", "supervisor_district"])
    kinds = F.array(
        F.struct(F.lit("neighborhood").alias("kind"), F.col("neighborhood_district").alias("value")),
        F.struct(F.lit("supervisor").alias("kind"), F.col("supervisor_district").alias("value")),
    )
    fanned = pairs.select(F.explode(kinds).alias("k"), "rows", *MEASURE_FIELDS)
    return fanned.groupBy(F.col("k.kind").alias("district_kind"),
                          F.col("k.value").alias("district")).agg(*rollup_columns())


def by_battalion(df: DataFrame) -> DataFrame:
    """Measures per battalion as stored."""
    return summarize(df, ["battalion"])


# The cube of month, neighborhood district and battalion, asked of a registered view.
CUBE_SQL = """
SELECT CAST(grouping_id(month_start, neighborhood_district, battalion) AS INT) AS grouping_id,
       month_start, neighborhood_district, battalion,
       SUM(rows) AS rows,
       {sums}
FROM (SELECT trunc(incident_day, 'MM') AS month_start, neighborhood_district, battalion,
             COUNT(*) AS rows, {sums}
      FROM {view} GROUP BY ALL)
GROUP BY CUBE (month_start, neighborhood_district, battalion)
"""


def dimension_cube(spark: SparkSession, df: DataFrame, view: str = "stored_incidents") -> DataFrame:
    """Totals for all eight subsets of (month, district, battalion) with ``grouping_id`` bits.

    Rows are first summed per full group, so the cube multiplies groups and not rows.

    The stored table is registered as a temporary view, so analysts can ask the same cube, or
    any other grouping, in SQL. A subtotal has its bit set; a null group keeps it clear.
    """
    df.createOrReplaceTempView(view)
    sums = ",\n       ".join(
        f"CAST(COALESCE(SUM({c}), 0) AS BIGINT) AS {c}" for c in MEASURE_FIELDS)
    return spark.sql(CUBE_SQL.format(sums=sums, view=view))


def period_report(df: DataFrame, first_day: str, last_day: str, grain: str = "month") -> DataFrame:
    """Rows and measures per period, district and battalion for days in [first_day, last_day].

    The day range is a filter on ``incident_day``, which reaches the scan as a partition or
    row-group filter. Empty district or battalion text is grouped with null.
    """
    in_range = df.where(F.col(DAY_COLUMN).between(F.lit(first_day).cast("date"),
                                                  F.lit(last_day).cast("date")))
    return summarize(in_range, [
        period_start(grain, F.col(DAY_COLUMN)).alias("period_start"),
        F.when(F.col("neighborhood_district") != "", F.col("neighborhood_district")).alias(
            "neighborhood_district"),
        F.when(F.col("battalion") != "", F.col("battalion")).alias("battalion"),
    ])
