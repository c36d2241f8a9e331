"""The load's single steps keep every row, in its place and under its own column."""

import random
from collections import Counter

import pytest

from emberlake.operators import diff, transforms
from emberlake.plans import load_steps
from emberlake.plans.tables import source_rows, stored_rows
from emberlake.sources.lake import read_day_folders, write_day_folders
from emberlake.sources.schema import FIELD_NAMES, stored_schema
from tests.rows import raw_frame, record


@pytest.mark.parametrize("offset, limit", [(0, 7), (95, 10), (190, 50), (300, 5), (0, 500)])
def test_pages_follow_one_total_order(spark, offset, limit):
    rows = [(random.Random(i).choice(["a", "b", None]), i % 90) for i in range(200)]
    df = spark.createDataFrame(rows, "name string, number int").repartition(5)
    want = sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1]))[offset:offset + limit]
    assert [tuple(r) for r in transforms.page(df, ["name", "number"], offset, limit).collect()] == want


def test_union_by_position_keeps_repeats(spark):
    a, b = spark.createDataFrame([(1, "x"), (1, "x")], "n int, t string"), spark.createDataFrame([(1, "x"), (2, None)], "m int, u string")
    got = transforms.union_batches([a, b])
    assert got.columns == ["n", "t"]
    assert Counter(map(tuple, got.collect())) == {(1, "x"): 3, (2, None): 1}


def test_union_by_name_matches_columns_and_fills_missing_ones(spark):
    a, b = spark.createDataFrame([(1, "x")], "n int, t string"), spark.createDataFrame([("y", 2, True)], "t string, n int, more boolean")
    got = transforms.union_batches([a, b], by_name=True)
    assert sorted(map(tuple, got.collect())) == [(1, "x", None), (2, "y", True)]


@pytest.fixture(scope="module")
def tables(data_root):
    return str(data_root / "sf0.001")


def ids(df):
    return Counter(r.id for r in df.select("id").collect())


def test_steps_over_the_source_keep_its_rows(spark, tables):
    source = source_rows(spark, tables)
    every = ids(source)
    counts = load_steps.row_count(spark, tables).first()
    assert counts.rows_read == every.total() == counts.rows_stored + counts.rows_set_aside
    typed = load_steps.cast_counts(spark, tables)
    assert typed.columns == FIELD_NAMES and dict(typed.dtypes)["ems_units"] == "int" and ids(typed) == every
    day = source.where("incident_date LIKE '20__-__-__%'").selectExpr("max(substr(incident_date, 1, 10))").first()[0]
    one_day = load_steps.filter_day(spark, tables, day)
    assert ids(one_day) == ids(source.where(source.incident_date.startswith(day))) and not one_day.isEmpty()


def test_fetched_records_agree_between_steps(spark, tables):
    scanned = load_steps.feed_scan(spark, tables)
    conformed = ids(load_steps.conform_records(spark, tables))
    assert scanned.columns == FIELD_NAMES and ids(scanned) <= conformed
    last = load_steps.latest_fetched_day(spark, tables)
    assert ids(load_steps.feed_scan_day(spark, tables)) == ids(scanned.where(scanned.incident_date.startswith(last)))
    empty = load_steps.empty_feed(spark, tables)
    assert empty.columns == FIELD_NAMES and empty.isEmpty()
    both = load_steps.union_pages(spark, tables)
    assert ids(both) == ids(source_rows(spark, tables)) + ids(scanned)


def test_stored_copies_read_back_whole(spark, tables):
    stored = load_steps.lake_scan(spark, tables)
    assert set(stored.columns) == set(stored_schema().fieldNames()) and ids(stored) == ids(stored_rows(spark, tables))
    written = load_steps.write_partitioned(spark, tables)
    storable = transforms.storable(transforms.typed(source_rows(spark, tables)))
    assert written.select(*storable.columns).exceptAll(storable).isEmpty() and written.count() == storable.count()


def test_a_day_folder_reads_back_whole(spark, tables):
    day = transforms.storable(transforms.typed(load_steps.feed_scan_day(spark, tables))).drop("incident_day")
    copy = load_steps.day_folder_copy(spark, tables)
    assert copy.columns == FIELD_NAMES and copy.count() == day.count() > 0
    assert copy.exceptAll(day).isEmpty()


def test_a_page_reads_only_its_range_of_the_first_sort_column(spark, tables):
    found = load_steps.page_slice(spark, tables, offset=30, limit=5)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(incident_number" in plan.replace("PushedFilters: [Or(And(", "").replace("IsNotNull(incident_number), ", "")
    assert found.count() == 5


def test_every_day_in_its_own_folder(spark, tables, scratch):
    source = diff.source_side(source_rows(spark, tables)).limit(300)
    source = spark.createDataFrame(source.collect(), source.schema)
    root = scratch / "days"
    write_day_folders(source, str(root))
    days = {str(r[0]) for r in source.select("incident_day").distinct().collect()}
    assert {p.name for p in root.iterdir()} == days
    assert all(p.name.startswith("incident_date=") for day in root.iterdir() for p in day.iterdir())
    assert Counter(map(str, read_day_folders(spark, str(root)).collect())) == Counter(map(str, source.drop("incident_day").collect()))
    with pytest.raises(FileExistsError):
        write_day_folders(source, str(root))


def test_day_folders_are_the_same_on_any_store_and_read_in_few_tasks(spark, scratch):
    # Districts made up for the test, with characters that folder names escape.
    districts = ["Harbor/East", "A+B=C", "100%", "O'Hara #2", "Élan [b]", "", None] * 20
    source = diff.source_side(raw_frame(spark, [record(f"r{i}", f"2023-11-{1 + i % 9:02d}", d) for i, d in enumerate(districts)]))
    settings = spark.sparkContext._jsc.hadoopConfiguration()
    settings.set("fs.viewfs.mounttable.days.link./in", f"file://{scratch}")
    write_day_folders(source, f"{scratch}/local")
    write_day_folders(source, "viewfs://days/in/other")

    def folders(name):
        return {str(p.parent.relative_to(scratch / name)) for p in (scratch / name).rglob("*.parquet")}

    assert len(folders("local")) == 54 and folders("local") == folders("other")
    want = Counter(map(str, source.drop("incident_day").collect()))
    for root in (f"{scratch}/local", "viewfs://days/in/other"):
        copy = read_day_folders(spark, root)
        assert Counter(map(str, copy.collect())) == want
        assert copy.rdd.getNumPartitions() <= int(spark.conf.get("spark.sql.shuffle.partitions"))
