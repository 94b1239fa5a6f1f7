"""Catalog tables over a store folder, and the organization report run as SQL with bind values."""

import datetime
import uuid

import pytest
from pyspark.sql import functions as F

from fixtrack.plans import report_jobs, storage_jobs
from fixtrack.sources.catalog import ORGANIZATION_REPORT_STATEMENT, create_tables, scan_table
from fixtrack.sources.tables import CONTRIBUTOR_SCHEMA, FACT_SCHEMA
from tests.helpers import rows


def _write_store(spark, location):
    # Made-up issues and contributors: one matched assignee, one unknown, one missing.
    facts = spark.createDataFrame(
        [
            ("P", 1, "P-1", "ann", "r", datetime.date(2011, 1, 1), datetime.date(2011, 1, 2)),
            ("P", 2, "P-2", "ann", "r", datetime.date(2009, 1, 1), datetime.date(2009, 1, 2)),
            ("P", 3, "P-3", "bob", "r", datetime.date(2011, 1, 1), datetime.date(2011, 2, 2)),
            ("Q", 4, "Q-1", None, "r", datetime.date(2011, 1, 1), datetime.date(2011, 2, 2)),
            ("Q", 5, "Q-2", "ghost", "r", datetime.date(2011, 1, 1), datetime.date(2011, 2, 2)),
        ],
        FACT_SCHEMA,
    )
    people = spark.createDataFrame(
        [("ann", "Ann A", "ann@x.org", "x.org", "X"), ("bob", "Bob B", "bob@y.org", "y.org", None)],
        CONTRIBUTOR_SCHEMA,
    )
    facts.write.parquet(f"{location}/fixed_issues")
    people.write.parquet(f"{location}/contributors")


def test_create_tables_twice_keeps_one_declaration(spark, store):
    _write_store(spark, store)
    prefix = f"t_{uuid.uuid4().hex[:8]}"
    first = create_tables(spark, store, prefix)
    second = create_tables(spark, store, prefix)
    assert first == second == {"fixed_issues": f"{prefix}_fixed_issues", "contributors": f"{prefix}_contributors"}
    assert scan_table(spark, first["fixed_issues"]).count() == 5
    assert scan_table(spark, first["contributors"]).schema == CONTRIBUTOR_SCHEMA


def test_scan_table_prunes_and_filters_at_the_scan(spark, store):
    _write_store(spark, store)
    names = create_tables(spark, store, f"t_{uuid.uuid4().hex[:8]}")
    df = scan_table(spark, names["fixed_issues"], ["project", "key"], F.col("project") == "Q")
    assert sorted(r["key"] for r in df.collect()) == ["Q-1", "Q-2"]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(project), EqualTo(project,Q)]" in plan
    assert "ReadSchema: struct<project:string,key:string>" in plan


def test_report_statement_binds_the_cutoff_and_all_time(spark, store):
    _write_store(spark, store)
    names = create_tables(spark, store, f"t_{uuid.uuid4().hex[:8]}")
    args = {"issues": names["fixed_issues"], "people": names["contributors"]}
    def totals(since):
        df = spark.sql(ORGANIZATION_REPORT_STATEMENT, args={**args, "since": since})
        return {(r["project"], r["organization"]): (r["total_issues"], r["unique_contributors"]) for r in df.collect()}

    assert totals(datetime.date(2010, 10, 1)) == {("P", "X"): (1, 1), ("P", None): (1, 1)}
    assert totals(None) == {("P", "X"): (2, 1), ("P", None): (1, 1)}


def test_catalog_report_equals_the_dataframe_report(spark, data_root, store):
    folder = f"{data_root}/odd"
    got = storage_jobs.catalog_organization_report(spark, folder, store, since=None)
    assert rows(got) == rows(report_jobs.totals_by_organization(spark, folder, since=None))


def test_a_table_of_someone_else_is_never_replaced(spark, store):
    _write_store(spark, store)
    prefix = f"t_{uuid.uuid4().hex[:8]}"
    create_tables(spark, store, prefix)
    spark.sql(f"DROP TABLE {prefix}_contributors")
    spark.range(3).write.saveAsTable(f"{prefix}_contributors")
    with pytest.raises(ValueError):
        create_tables(spark, store, prefix)
    assert spark.table(f"{prefix}_contributors").count() == 3
    assert spark.table(f"{prefix}_fixed_issues").count() == 5
    spark.sql(f"DROP TABLE {prefix}_contributors")
