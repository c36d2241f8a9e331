"""Comparing the source with the stored copy as multisets of whole rows.

Each row is reduced to a SHA-256 digest of all its fields where it is read, so that only a day or
an id, the digest and counts cross the network. Repeated rows are folded before they travel, and
grouping by digest first spreads a day or an id that holds much of the table over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberlake.functions.text import empty_to_null
from emberlake.operators.transforms import row_digest, storable, typed
from emberlake.sources.schema import DAY_COLUMN, FIELD_NAMES


def source_side(raw: DataFrame) -> DataFrame:
    """Typed source rows that have a readable day."""
    return storable(typed(raw))


def tagged_groups(source: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Distinct rows as ``key`` and ``digest``, with ``src`` and ``dst`` occurrence counts."""
    both = (source.select(key, row_digest().alias("digest"), F.lit(1).alias("src"), F.lit(0).alias("dst"))
            .unionByName(stored.select(key, row_digest().alias("digest"), F.lit(0).alias("src"), F.lit(1).alias("dst"))))
    return both.groupBy(key, "digest").agg(F.sum("src").cast("bigint").alias("src"),
                                           F.sum("dst").cast("bigint").alias("dst"))


def sync_plan(source: DataFrame, stored: DataFrame) -> DataFrame:
    """Per day with rows on either side: keep, replace, add or remove, and the row counts."""
    days = tagged_groups(source, stored, DAY_COLUMN).groupBy(F.col(DAY_COLUMN).alias("day")).agg(
        F.sum("src").cast("bigint").alias("source_rows"),
        F.sum("dst").cast("bigint").alias("stored_rows"),
        F.max((F.col("src") != F.col("dst")).cast("int")).alias("_differs"))
    action = (F.when(F.col("stored_rows") == 0, F.lit("add"))
              .when(F.col("source_rows") == 0, F.lit("remove"))
              .when(F.col("_differs") == 1, F.lit("replace"))
              .otherwise(F.lit("keep")))
    return days.select("day", action.alias("action"), "source_rows", "stored_rows")


def row_diff(source: DataFrame, stored: DataFrame) -> DataFrame:
    """Ids whose source and stored rows differ as multisets, with a status and row counts."""
    per_id = tagged_groups(source, stored, "id").groupBy("id").agg(
        F.sum("src").cast("bigint").alias("source_rows"),
        F.sum("dst").cast("bigint").alias("stored_rows"),
        F.max((F.col("src") != F.col("dst")).cast("int")).alias("_differs"))
    status = (F.when(F.col("stored_rows") == 0, F.lit("only_source"))
              .when(F.col("source_rows") == 0, F.lit("only_stored"))
              .otherwise(F.lit("changed")))
    return (per_id.where(F.col("_differs") == 1)
            .select("id", status.alias("status"), "source_rows", "stored_rows"))


def changed_columns(source: DataFrame, stored: DataFrame) -> DataFrame:
    """For ids with one distinct source row and one different stored row: the fields that differ.

    Digests tell which ids these are. Whole rows are shuffled once, as a JSON list of their values, which packs
    better than 62 columns; finding the ids' rows, folding their repeats and comparing them all happen where they land.
    """
    # A struct is never null, so rows without an id meet as well.
    key = F.struct("id").alias("key")
    changed = tagged_groups(source.withColumn("key", key), stored.withColumn("key", key), "key").groupBy("key").agg(
        F.count(F.when(F.col("src") > 0, 1)).alias("source_versions"),
        F.count(F.when(F.col("dst") > 0, 1)).alias("stored_versions"),
        F.count(F.when((F.col("src") > 0) & (F.col("dst") > 0), 1)).alias("shared")).where(
        "source_versions = 1 AND stored_versions = 1 AND shared = 0").select("key")
    values = F.array(*[F.to_json(c) if c == "point" else F.col(c).cast("string") for c in FIELD_NAMES])
    text, none = F.to_json(values), F.lit(None).cast("string")
    rows = (source.select(key, text.alias("a"), none.alias("b"))
            .unionByName(stored.select(key, none.alias("a"), text.alias("b"))))
    pairs = rows.join(changed, "key", "left_semi").groupBy("key").agg(
        *(F.from_json(F.first(side, ignorenulls=True), "array<string>").alias(side) for side in ("a", "b")))
    differing = F.array(*[
        F.when(~F.col("a")[i].eqNullSafe(F.col("b")[i]), F.lit(c)) for i, c in enumerate(FIELD_NAMES)
    ])
    return pairs.select("key.id", F.explode(F.filter(differing, lambda v: v.isNotNull())).alias("column_name"))


def report_changes(source: DataFrame, stored: DataFrame) -> DataFrame:
    """Per month, district and battalion: how many ids a sync adds, removes, or moves in and out.

    Each side is reduced to the distinct groups of an id before they meet.
    """
    group = ["month_start", "neighborhood_district", "battalion"]

    def groups(rows: DataFrame, before: int) -> DataFrame:
        return rows.select("id", F.trunc(DAY_COLUMN, "month").alias("month_start"), *(empty_to_null(F.col(c)).alias(c) for c in group[1:]),
                           F.lit(before).alias("before"), F.lit(1 - before).alias("after")).distinct()

    placed = groups(stored, 1).union(groups(source, 0)).groupBy("id", *group).agg(
        F.max("before").alias("before"), F.max("after").alias("after"))
    of_id = Window.partitionBy("id")
    placed = placed.withColumns({"ever_before": F.max("before").over(of_id), "ever_after": F.max("after").over(of_id)})

    def count(condition: str) -> Column:
        return F.count_if(F.expr(condition))
    return placed.groupBy(*group).agg(
        F.sum("before").alias("ids_before"), F.sum("after").alias("ids_after"),
        count("after = 1 and ever_before = 0").alias("added"), count("before = 1 and ever_after = 0").alias("removed"),
        count("after = 1 and before = 0 and ever_before = 1").alias("moved_in"),
        count("before = 1 and after = 0 and ever_after = 1").alias("moved_out"))
