"""Row-level steps of a load: conform records, type them, pick days, page and count.

Typing a record: the nineteen integer fields follow the whole-number rule, empty district and
battalion text becomes null, and ``incident_day`` is the strict day read from the first ten
characters of ``incident_date``. Rows without such a day cannot be stored; they are set aside
with a reason instead of vanishing.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberlake.functions.casts import cast_ints
from emberlake.functions.dates import day_key, format_day, row_day
from emberlake.functions.text import empty_to_null
from emberlake.sources.schema import DAY_COLUMN, FIELD_NAMES, INT_FIELDS, raw_schema

# Dimensions whose empty text is stored as null.
EMPTY_AS_NULL = ("neighborhood_district", "battalion")


def conform(json_records: Column, schema: T.StructType | None = None) -> Column:
    """Parse one JSON record into the declared struct: missing keys null, unknown keys dropped.

    Numbers and booleans sent for string fields keep their JSON text.
    """
    return F.from_json(json_records, schema or raw_schema())


def typed(df: DataFrame) -> DataFrame:
    """The typed record plus ``incident_day``; rows keep their place and repeats."""
    out = cast_ints(df, INT_FIELDS).withColumns(
        {c: empty_to_null(F.col(c)) for c in EMPTY_AS_NULL})
    return out.select(*FIELD_NAMES, row_day(F.col("incident_date")).alias(DAY_COLUMN))


def row_digest() -> Column:
    """A SHA-256 digest of all 62 fields, which tells null from empty text."""
    return F.unhex(F.sha2(F.to_json(F.struct(*FIELD_NAMES)), 256))


def storable(df: DataFrame) -> DataFrame:
    """Typed rows that have a day and can be stored."""
    return df.where(F.col(DAY_COLUMN).isNotNull())


def set_aside(df: DataFrame) -> DataFrame:
    """Rows a load cannot store, with ``id``, ``incident_date`` and the reason 'no_day'."""
    return (df.where(row_day(F.col("incident_date")).isNull())
            .select("id", "incident_date", F.lit("no_day").alias("reason")))


def for_day(df: DataFrame, day) -> DataFrame:
    """Rows whose ``incident_date`` starts with the day, as the source's ``LIKE 'day%'`` does."""
    return df.where(F.col("incident_date").startswith(format_day(day)))


def distinct_days(df: DataFrame) -> DataFrame:
    """The distinct day keys (first ten characters of ``incident_date``), null included."""
    return df.select(day_key(F.col("incident_date")).alias("day_key")).distinct()


def day_key_check(df: DataFrame) -> DataFrame:
    """Per distinct ``incident_date`` text: its rows, day key and the calendar day it names."""
    return (df.groupBy("incident_date").agg(F.count(F.lit(1)).alias("rows"))
            .select("incident_date", day_key(F.col("incident_date")).alias("day_key"),
                    row_day(F.col("incident_date")).alias("day"), "rows"))


def union_batches(frames: Sequence[DataFrame], by_name: bool = False) -> DataFrame:
    """Stack frames keeping duplicates: by position, or by name filling missing columns with null."""
    if by_name:
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return reduce(lambda a, b: a.union(b), frames)


def page(df: DataFrame, order_by: Sequence[str], offset: int, limit: int) -> DataFrame:
    """Rows ``offset`` .. ``offset + limit - 1`` of ``df`` in a total order on ``order_by``.

    Only the first sort column of the whole table is shuffled, into ranges of its values. Counting the
    ranges tells which of them hold the page, and only rows with their values are read and sorted,
    however deep the page lies.
    """
    key = F.col(order_by[0])
    ranges = (df.select(key.alias("key")).repartitionByRange("key").withColumn("range_no", F.spark_partition_id())
              .groupBy("range_no").agg(F.count("*").alias("rows"), F.count("key").alias("known"),
                                       F.min("key").alias("low"), F.max("key").alias("high")))
    before, skipped, holding = 0, 0, []
    for found in ranges.orderBy("range_no").collect():
        if before + found.rows <= offset:
            skipped += found.rows
        elif before < offset + limit:
            holding.append(found)
        before += found.rows
    known = [r for r in holding if r.known]
    wanted = key.between(known[0].low, known[-1].high) if known else F.lit(False)
    if any(r.known < r.rows for r in holding):
        wanted = wanted | key.isNull()
    return df.where(wanted).orderBy(*order_by).offset(offset - skipped).limit(limit)


def load_summary(df: DataFrame) -> DataFrame:
    """A one-row count of rows read, storable and set aside, for progress and load reports."""
    has_day = F.col(DAY_COLUMN).isNotNull()
    return df.agg(F.count(F.lit(1)).alias("rows_read"),
                  F.count(F.when(has_day, 1)).alias("rows_stored"),
                  F.count(F.when(~has_day, 1)).alias("rows_set_aside"))
