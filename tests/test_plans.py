"""Physical plans: filters reach the scan, only used columns are read, no Python in SQL jobs."""

import re

from emberlake.operators import summarize
from emberlake.operators.diff import source_side
from emberlake.plans import reports, source_checks, sync
from emberlake.sources.lake import read_table, write_table
from tests.rows import raw_frame, record


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_period_report_pushes_day_range_to_the_file_scan(spark, data_root):
    text = plan_text(reports.period_report(spark, str(data_root / "sf0.01")))
    assert "PushedFilters: [IsNotNull(incident_day), GreaterThanOrEqual(incident_day" in text
    assert "ReadSchema: struct<battalion:string,suppression_units:int" in text
    assert "alarm_dttm" not in text.split("ReadSchema")[1].split("\n")[0]


def test_period_report_prunes_day_folders_of_a_copy(spark, scratch):
    root = str(scratch / "copy")
    write_table(source_side(raw_frame(spark, [record("a", "2023-10-31"), record("b", "2023-11-05"),
                                               record("c", "2024-01-01")])), root)
    df = summarize.period_report(read_table(spark, root), "2023-11-01", "2023-12-31")
    text = plan_text(df)
    assert "PartitionFilters: [isnotnull(incident_day" in text
    assert [r.rows for r in df.collect()] == [1]


def test_reports_stay_in_the_jvm(spark, data_root):
    tables = str(data_root / "sf0.01")
    for job in (reports.by_period, reports.dimension_cube, reports.response_time_stats,
                reports.incident_chains, reports.rolling_7day):
        text = plan_text(job(spark, tables))
        assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text, job.__name__


def test_comparisons_shuffle_keys_and_digests_only(spark, data_root):
    tables = str(data_root / "sf0.01")
    for job, key in ((sync.sync_plan, "incident_day"), (sync.row_diff, "id"),
                     (source_checks.duplicate_rows, "id"), (source_checks.conflicting_ids, "id")):
        text = plan_text(job(spark, tables))
        first = text.split("Exchange")[-1].split("\n")[0]
        assert re.search(rf"hashpartitioning\({key}#\d+, digest#\d+", first), (job.__name__, first)


def test_dense_calendars_scan_the_table_once(spark, data_root):
    for job in (reports.rolling_7day, reports.month_over_month, reports.year_over_year):
        assert "FileScan" not in plan_text(job(spark, str(data_root / "sf0.01"))), job.__name__
