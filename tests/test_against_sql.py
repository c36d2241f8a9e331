"""Each job with a SQL restatement returns the same rows as DuckDB over the same tables."""

import pytest

from emberlake.plans import feed_runs, inventory, reports, source_checks, sync
from emberlake.plans.sql import statements
from tests.compare import duck_rows, same_rows

JOBS = {}
for module in (reports, source_checks, inventory, feed_runs, sync):
    for name in dir(module):
        JOBS.setdefault(name, getattr(module, name))

SQL = statements()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("scale", ["sf0.01"])
def test_job_matches_sql(spark, data_root, name, scale):
    tables = str(data_root / scale)
    df = JOBS[name](spark, tables)
    cols, expected = duck_rows(tables, SQL[name])
    assert list(df.columns) == cols, f"columns {df.columns} != {cols}"
    problems = same_rows(df.collect(), expected)
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql_on_odd_rows(spark, data_root, name):
    odd = data_root / "odd"
    if not odd.exists():
        pytest.skip("no odd tables")
    tables = str(odd)
    df = JOBS[name](spark, tables)
    cols, expected = duck_rows(tables, SQL[name])
    problems = same_rows(df.collect(), expected)
    assert not problems, "\n".join(problems)
