"""Load jobs: daily increment or single-day backfill, full reload, and mirror sync.

Every job follows the same order so that a failure never damages the stored copy:

1. fetch and type the records, writing them to a staging folder made for this run, and count
   the rows read, stored and set aside from the staged table;
2. check the rows read against the source's own count, when it reports one;
3. publish with Spark's overwrite — one day folder, or every changed day in one job;
4. append the rows without a readable day to the quarantine table, with the run's id;
5. remove the staging folder; after a failure it stays, so that nothing fetched is lost.

Reruns are safe: publishing replaces whole day folders, so running a load twice leaves the
same table as running it once.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.functions.dates import format_day
from emberlake.operators import diff
from emberlake.operators.transforms import load_summary, typed
from emberlake.session import fresh_folder
from emberlake.sources.lake import (
    clear_day, read_table, remove_own_folder, replace_day, replace_days, stage, write_table,
)
from emberlake.sources.schema import DAY_COLUMN


@dataclass
class LoadReport:
    """What a load read, stored and set aside."""

    run_id: str
    rows_read: int
    rows_stored: int
    rows_set_aside: int
    days: list[str] = field(default_factory=list)
    removed_days: list[str] = field(default_factory=list)


class IncompleteRead(RuntimeError):
    """The rows read differ from the count the source reported; nothing was published."""


def _stage(spark: SparkSession, feed, day=None):
    """Fetch, type and stage the feed's records; return staged frame, counts and folder."""
    folder = fresh_folder(spark, "staging")
    staged = stage(spark, typed(feed.records(spark, day)), folder)
    counts = load_summary(staged).first().asDict()
    expected = feed.expected_rows(spark, day)
    if expected is not None and expected != counts["rows_read"]:
        remove_own_folder(spark, folder)
        raise IncompleteRead(f"read {counts['rows_read']} rows, source reports {expected}")
    return staged, counts, folder


def _quarantine(staged: DataFrame, quarantine: str | None, run_id: str) -> None:
    if quarantine is None:
        return
    aside = (staged.where(F.col(DAY_COLUMN).isNull()).drop(DAY_COLUMN)
             .withColumn("reason", F.lit("no_day"))
             .withColumn("run_id", F.lit(run_id))
             .withColumn("set_aside_at", F.lit(_dt.datetime.now()).cast("timestamp_ntz")))
    write_table(aside, quarantine, partition_by=("run_id",), sort_by=("id",), mode="append",
                overwrite="static")


def load_day(spark: SparkSession, feed, root: str, day, quarantine: str | None = None,
             sub_partitions: Sequence[str] = ()) -> LoadReport:
    """Fetch one day from ``feed``, type it and replace that day's folder under ``root``.

    A complete fetch without records leaves the day without rows; other days are untouched.
    ``sub_partitions`` must be the same for every load of one table.
    """
    d = format_day(day)
    run_id = uuid.uuid4().hex
    staged, counts, folder = _stage(spark, feed, d)
    replace_day(spark, staged.where(F.col(DAY_COLUMN).isNotNull()), root, d, sub_partitions)
    _quarantine(staged, quarantine, run_id)
    remove_own_folder(spark, folder)
    return LoadReport(run_id, counts["rows_read"], counts["rows_stored"], counts["rows_set_aside"], [d])


def load_history(spark: SparkSession, feed, root: str, quarantine: str | None = None,
                 sub_partitions: Sequence[str] = ()) -> LoadReport:
    """Fetch everything, type it and replace every day found, in one write.

    Days stored earlier but absent from the fetch are kept; ``mirror_sync`` removes them.
    """
    run_id = uuid.uuid4().hex
    staged, counts, folder = _stage(spark, feed)
    replace_days(staged.where(F.col(DAY_COLUMN).isNotNull()), root, sub_partitions)
    _quarantine(staged, quarantine, run_id)
    remove_own_folder(spark, folder)
    return LoadReport(run_id, counts["rows_read"], counts["rows_stored"], counts["rows_set_aside"])


def mirror_sync(spark: SparkSession, feed, root: str, quarantine: str | None = None,
                sub_partitions: Sequence[str] = ()) -> LoadReport:
    """Make the stored copy equal the source: replace changed days, add new ones, drop vanished.

    A source without any row to store is taken for a failed fetch and raises, so it cannot empty the
    copy. The day plan compares whole rows as multisets (``emberlake.operators.diff``); only the
    plan's day list reaches the driver. Changed and new days are written in one job.
    """
    run_id = uuid.uuid4().hex
    staged, counts, folder = _stage(spark, feed)
    if not counts["rows_stored"] and not read_table(spark, root).isEmpty():
        remove_own_folder(spark, folder)
        raise IncompleteRead("the source returned no rows to store; the copy is left as it is")
    source = staged.where(F.col(DAY_COLUMN).isNotNull())
    plan = diff.sync_plan(source, read_table(spark, root)).where(F.col("action") != "keep")
    actions = [(r["day"], r["action"]) for r in plan.select("day", "action").collect()]
    write_days = [d for d, a in actions if a in ("replace", "add")]
    gone = [d for d, a in actions if a == "remove"]
    if write_days:
        replace_days(source.where(F.col(DAY_COLUMN).isin(write_days)), root, sub_partitions)
    if gone:
        # Each vanished day is a small job of its own; submit them side by side.
        with ThreadPoolExecutor(max_workers=min(8, len(gone))) as pool:
            list(pool.map(lambda d: clear_day(spark, root, d), gone))
    _quarantine(staged, quarantine, run_id)
    remove_own_folder(spark, folder)
    return LoadReport(run_id, counts["rows_read"], counts["rows_stored"], counts["rows_set_aside"],
                      [format_day(d) for d in write_days], [format_day(d) for d in gone])
