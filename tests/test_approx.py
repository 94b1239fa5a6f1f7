"""The approximate jobs stay within their stated error of an exact count in DuckDB."""

import math

import duckdb
import pytest

from fixtrack.plans import analysis_jobs, report_jobs
from fixtrack.plans.inputs import with_inputs
from tests.helpers import TABLES

FOLDERS = ["sf0.01", "odd"]


def duck(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("tables", FOLDERS)
def test_unique_contributors_within_five_percent(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    exact = {p: (total, unique) for p, total, unique in duck(folder, report_jobs.TOTALS_BY_PROJECT_SQL)}
    got = {r["project"]: r for r in analysis_jobs.approx_unique_contributors(spark, folder).collect()}
    assert set(got) == set(exact)
    for project, (total, unique) in exact.items():
        assert got[project]["total_issues"] == total
        assert abs(got[project]["approx_contributors"] - unique) <= 0.05 * unique


@pytest.mark.parametrize("tables", FOLDERS)
def test_quantiles_within_rank_error(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    sql = with_inputs(
        f"SELECT project, list({analysis_jobs.DAYS_SQL} ORDER BY {analysis_jobs.DAYS_SQL}) FROM fixed "
        f"WHERE {analysis_jobs.DAYS_SQL} IS NOT NULL GROUP BY project"
    )
    exact = dict(duck(folder, sql))
    got = {r["project"]: r for r in analysis_jobs.approx_fix_time_quantiles(spark, folder).collect()}
    assert set(got) == set(exact)
    for project, values in exact.items():
        n = len(values)
        assert got[project]["n"] == n
        slack = max(1, 0.01 * n)
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = got[project][name]
            assert v in values
            # 1-based positions of v in the sorted list
            first = values.index(v) + 1
            last = n - values[::-1].index(v)
            target = math.ceil(q * n)
            assert first - slack <= target <= last + slack


@pytest.mark.parametrize("tables", FOLDERS)
def test_heavy_assignees_bounds(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    counts = dict(
        duck(folder, with_inputs("SELECT assignee, count(*) FROM fixed WHERE assignee IS NOT NULL GROUP BY 1"))
    )
    total = sum(counts.values())
    got = {r["assignee"]: r["approx_fixed_issues"] for r in analysis_jobs.approx_heavy_assignees(spark, folder).collect()}
    assert len(got) == len(analysis_jobs.approx_heavy_assignees(spark, folder).collect())
    for name, n in counts.items():
        if n >= 0.01 * total:
            assert name in got
        if n < 0.005 * total:
            assert name not in got
    for name, approx_n in got.items():
        assert abs(approx_n - counts[name]) <= 0.001 * total
