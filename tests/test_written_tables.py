"""Jobs whose steps register or write tables."""

from pathlib import Path

from pyspark.sql import functions as F

from emberlake.plans import reports
from emberlake.plans.tables import stored_rows


def test_ad_hoc_sql_runs_over_the_registered_view(spark, data_root):
    tables = str(data_root / "sf0.01")
    df = reports.ad_hoc_dimension_sql(spark, tables)
    totals = {r.year: r.rows for r in df.where("grouping_id = 3").collect()}
    want = {r.y: r.n for r in stored_rows(spark, tables).groupBy(F.year("incident_day").alias("y"))
            .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert totals == want
    own = spark.sql("SELECT COUNT(DISTINCT battalion) AS n FROM stored_incidents").first().n
    assert own == stored_rows(spark, tables).where("battalion IS NOT NULL").select("battalion").distinct().count()


def test_incident_grain_table_is_partitioned_by_month(spark, data_root, scratch):
    out = str(scratch / "grain")
    df = reports.incident_grain_table(spark, str(data_root / "sf0.01"), output=out)
    folders = sorted(p.name for p in Path(out).iterdir() if p.is_dir())
    assert folders and all(f.startswith("first_month=") and f.endswith("-01") for f in folders)
    months = {r.m.isoformat() for r in df.select(F.trunc("first_day", "month").alias("m")).distinct().collect()}
    assert {f.split("=")[1] for f in folders} == months
    assert df.count() == df.select("incident_number").distinct().count()
