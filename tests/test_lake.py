"""Replacing days of the stored copy, read back from a fresh folder each time."""

import pytest
from pyspark.sql import functions as F

from emberlake.operators.diff import source_side
from emberlake.plans import loads
from emberlake.sources import lake as lake_module
from emberlake.sources.feed import TableFeed
from emberlake.sources.lake import (
    read_day_folders, read_table, replace_day, replace_days, stage, write_table,
)
from tests.rows import raw_frame, record

DAY1, DAY2 = "2023-11-01", "2023-11-02"
A = record("a", DAY1, "North")
B = record("b", DAY1, "South")
C = record("c", DAY2, "North")
D = record("d", None, "North")


def ids(df):
    return sorted(r.id for r in df.select("id").collect())


@pytest.fixture()
def lake(spark, scratch):
    """A stored copy holding day 1 = {a in North, b in South} and day 2 = {c}."""
    root = str(scratch / "copy")
    write_table(source_side(raw_frame(spark, [A, B, C])), root)
    return root


def staged(spark, scratch, records):
    return stage(spark, source_side(raw_frame(spark, records)), str(scratch / "staging"))


def test_replace_day_again_is_idempotent(spark, scratch, lake):
    replace_day(spark, staged(spark, scratch, [A, B]), lake, DAY1)
    assert ids(read_table(spark, lake)) == ["a", "b", "c"]


def test_replace_day_drops_vanished_rows(spark, scratch, lake):
    replace_day(spark, staged(spark, scratch, [A]), lake, DAY1)
    assert ids(read_table(spark, lake)) == ["a", "c"]


def test_replace_day_with_nothing_empties_it(spark, scratch, lake):
    replace_day(spark, staged(spark, scratch, []), lake, DAY1)
    assert ids(read_table(spark, lake)) == ["c"]


def test_replace_day_with_sub_partitions_drops_rows_of_vanished_folders(spark, scratch):
    root = str(scratch / "copy")
    rows = staged(spark, scratch, [A, B, C])
    replace_day(spark, rows, root, DAY1, sub_partitions=["neighborhood_district", "battalion"])
    only_a = stage(spark, source_side(raw_frame(spark, [A])), str(scratch / "staging-2"))
    replace_day(spark, only_a, root, DAY1, sub_partitions=["neighborhood_district", "battalion"])
    assert [r[0] for r in read_table(spark, root).select("neighborhood_district").distinct().collect()] == ["North"]
    assert ids(read_table(spark, root)) == ["a"]


def test_history_with_sub_partitions_replaces_whole_days(spark, scratch):
    root, folders = str(scratch / "copy"), ["neighborhood_district", "battalion"]
    for records in ([A, B, C], [A]):
        loads.load_history(spark, TableFeed(raw_frame(spark, records)), root, sub_partitions=folders)
    assert ids(read_table(spark, root)) == ["a", "c"]


def test_other_layout_is_refused_before_writing(spark, lake):
    with pytest.raises(ValueError, match="partitioned by"):
        loads.load_day(spark, TableFeed(raw_frame(spark, [A])), lake, DAY1, sub_partitions=["battalion"])
    assert ids(read_table(spark, lake)) == ["a", "b", "c"]


def test_error_while_writing_keeps_the_old_day_and_the_staged_rows(spark, lake, monkeypatch):
    broken = F.udf(lambda v: 1 / 0, "string")
    write = lake_module.write_table

    def failing(df, root, **options):
        write(df.withColumn("id", broken("id")) if root == lake else df, root, **options)

    kept = []
    monkeypatch.setattr(loads, "remove_own_folder", lambda spark, folder: kept.append(folder))
    monkeypatch.setattr(lake_module, "write_table", failing)
    with pytest.raises(Exception, match="ZeroDivision"):
        loads.load_day(spark, TableFeed(raw_frame(spark, [A])), lake, DAY1)
    assert ids(read_table(spark, lake)) == ["a", "b", "c"] and not kept


def test_load_history_keeps_absent_days(spark, lake):
    loads.load_history(spark, TableFeed(raw_frame(spark, [A, B])), lake)
    assert ids(read_table(spark, lake)) == ["a", "b", "c"]


def test_sync_removes_absent_days(spark, lake):
    report = loads.mirror_sync(spark, TableFeed(raw_frame(spark, [A, B])), lake)
    assert ids(read_table(spark, lake)) == ["a", "b"]
    assert report.removed_days == [DAY2]


def test_sync_twice_changes_nothing_more(spark, lake):
    feed = TableFeed(raw_frame(spark, [A, record("b", DAY1, "South", suppression_units="9")]))
    first = loads.mirror_sync(spark, feed, lake)
    second = loads.mirror_sync(spark, feed, lake)
    assert first.days == [DAY1] and second.days == [] and second.removed_days == []
    assert read_table(spark, lake).where("id = 'b'").first().suppression_units == 9


def test_history_sets_aside_rows_without_day(spark, scratch, lake):
    quarantine = str(scratch / "quarantine")
    report = loads.load_history(spark, TableFeed(raw_frame(spark, [A, B, C, D])), lake, quarantine)
    assert ids(read_table(spark, lake)) == ["a", "b", "c"]
    assert (report.rows_read, report.rows_stored, report.rows_set_aside) == (4, 3, 1)
    aside = spark.read.parquet(quarantine)
    assert [(r.id, r.reason) for r in aside.collect()] == [("d", "no_day")]
    assert not any(p.name.startswith("incident_day=__HIVE") for p in (scratch / "copy").iterdir())


def test_load_day_twice_equals_once(spark, lake):
    feed = TableFeed(raw_frame(spark, [A, B, C, record("e", DAY2, "East")]))
    loads.load_day(spark, feed, lake, DAY2)
    once = ids(read_table(spark, lake))
    loads.load_day(spark, feed, lake, DAY2)
    assert ids(read_table(spark, lake)) == once == ["a", "b", "c", "e"]


def test_failed_fetch_leaves_copy_unchanged(spark, lake):
    broken = raw_frame(spark, [A, B]).withColumn(
        "suppression_units", F.when(F.col("id") == "b", F.raise_error(F.lit("fetch failed")))
        .otherwise(F.col("suppression_units")))
    with pytest.raises(Exception):
        loads.load_day(spark, TableFeed(broken), lake, DAY1)
    assert ids(read_table(spark, lake)) == ["a", "b", "c"]


def test_empty_or_missing_root_reads_as_empty_table(spark, scratch):
    assert read_table(spark, str(scratch / "nothing-here")).count() == 0


def test_day_filter_prunes_partitions(spark, lake):
    plan = read_table(spark, lake).where(F.col("incident_day") == F.lit(DAY1).cast("date"))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(incident_day" in text
    assert ids(plan) == ["a", "b"]


def test_replace_days_one_job_for_many_days(spark, scratch, lake):
    rows = staged(spark, scratch, [record("x", DAY2, "West"), record("y", "2023-11-03")])
    replace_days(rows, lake)
    assert ids(read_table(spark, lake)) == ["a", "b", "x", "y"]


# District spellings that must survive the folder-per-value layout (made up for the test).
PATH_VALUES = ["Harbor/East", "Old Town", "A+B=C", "100%", "05", None, "", "Ferry: Pier 3", "O'Hara #2"]


def test_day_folder_layout_round_trip(spark, scratch):
    root = str(scratch / "day-folders")
    recs = [record(f"r{i}", DAY1, v) for i, v in enumerate(PATH_VALUES)]
    typed = source_side(raw_frame(spark, recs)).drop("incident_day")
    # Empty text is written like null, as the folder layout cannot tell them apart.
    typed = typed.withColumn("neighborhood_district", F.when(F.col("id") != "r6", F.col("neighborhood_district")))
    write_table(typed, f"{root}/{DAY1}",
                partition_by=["incident_date", "neighborhood_district", "battalion"], sort_by=())
    back = {r.id: (r.neighborhood_district, r.incident_date, r.battalion)
            for r in read_day_folders(spark, root).collect()}
    want = {f"r{i}": (None if v == "" else v, f"{DAY1}T00:00:00.000", "B01") for i, v in enumerate(PATH_VALUES)}
    assert back == want


def test_sync_removes_several_vanished_days(spark, scratch):
    root = str(scratch / "copy")
    days = ["2023-11-01", "2023-11-02", "2023-11-03", "2023-11-04"]
    write_table(source_side(raw_frame(spark, [record(f"r{i}", d) for i, d in enumerate(days)])), root)
    report = loads.mirror_sync(spark, TableFeed(raw_frame(spark, [record("r0", days[0])])), root)
    assert sorted(report.removed_days) == days[1:]
    assert ids(read_table(spark, root)) == ["r0"]


def test_sync_with_an_empty_source_raises_and_keeps_the_copy(spark, lake):
    with pytest.raises(loads.IncompleteRead):
        loads.mirror_sync(spark, TableFeed(raw_frame(spark, [])), lake)
    assert ids(read_table(spark, lake)) == ["a", "b", "c"]
