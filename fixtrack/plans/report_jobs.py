"""The dashboard reports and the checks around them.

Each job derives fixed issues and contributors from the input tables and
returns one report. :mod:`fixtrack.plans.storage_jobs` stores the same
reports from one snapshot.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from fixtrack.functions.columns import DEFAULT_SINCE
from fixtrack.operators import reports
from fixtrack.plans.inputs import contributors, fixed, tables, with_inputs


def contributor_totals(spark: SparkSession, folder: str, since: datetime.date | None = DEFAULT_SINCE) -> DataFrame:
    """Assigned fixed issues and distinct assignees since ``since`` (one row)."""
    return reports.contributor_totals(fixed(tables(spark, folder)), since)


CONTRIBUTOR_TOTALS_SQL = with_inputs(
    "SELECT count(assignee) AS total_issues, count(DISTINCT assignee) AS unique_contributors "
    "FROM fixed WHERE updated >= DATE '2010-10-01'"
)


def legacy_none_totals(spark: SparkSession, folder: str, since: datetime.date | None = DEFAULT_SINCE) -> DataFrame:
    """The same totals with a missing assignee counted as the text None."""
    return reports.legacy_none_totals(fixed(tables(spark, folder)), since)


LEGACY_NONE_TOTALS_SQL = with_inputs(
    "SELECT count(*) AS total_issues, count(DISTINCT coalesce(assignee, 'None')) AS unique_contributors "
    "FROM fixed WHERE updated >= DATE '2010-10-01'"
)


def totals_by_project(spark: SparkSession, folder: str, since: datetime.date | None = DEFAULT_SINCE) -> DataFrame:
    """Per project: assigned fixed issues and distinct assignees since ``since``."""
    return reports.totals_by_project(fixed(tables(spark, folder)), since)


TOTALS_BY_PROJECT_SQL = with_inputs(
    "SELECT project, count(assignee) AS total_issues, count(DISTINCT assignee) AS unique_contributors "
    "FROM fixed WHERE updated >= DATE '2010-10-01' GROUP BY project"
)


def totals_by_organization(
    spark: SparkSession, folder: str, since: datetime.date | None = DEFAULT_SINCE
) -> DataFrame:
    """Per project and organization: matched fixed issues and contributors."""
    t = tables(spark, folder)
    facts = fixed(t)
    return reports.totals_by_organization(facts, contributors(t, facts), since)


TOTALS_BY_ORGANIZATION_SQL = with_inputs(
    "SELECT project, organization, count(*) AS total_issues, count(DISTINCT assignee) AS unique_contributors "
    "FROM matched WHERE updated >= DATE '2010-10-01' GROUP BY project, organization "
    "ORDER BY project NULLS LAST"
)


def order_by_project(spark: SparkSession, folder: str) -> DataFrame:
    """The organization report in project order, NULL project last."""
    return reports.order_by_project(totals_by_organization(spark, folder))


ORDER_BY_PROJECT_SQL = TOTALS_BY_ORGANIZATION_SQL


def issues_per_contributor(spark: SparkSession, folder: str) -> DataFrame:
    """All-time fixed issues per project, full name and organization."""
    t = tables(spark, folder)
    facts = fixed(t)
    return reports.issues_per_contributor(facts, contributors(t, facts))


ISSUES_PER_CONTRIBUTOR_SQL = with_inputs(
    "SELECT project, full_name, organization, count(*) AS fixed_issues FROM matched "
    "GROUP BY project, full_name, organization"
)


def rank_contributors(spark: SparkSession, folder: str) -> DataFrame:
    """Contributor groups numbered per project by falling count."""
    return reports.rank_contributors(issues_per_contributor(spark, folder))


RANK_CONTRIBUTORS_SQL = with_inputs(
    """SELECT project, full_name, organization, fixed_issues,
       CAST(row_number() OVER (PARTITION BY project ORDER BY fixed_issues DESC,
            full_name ASC NULLS LAST, organization ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT project, full_name, organization, count(*) AS fixed_issues FROM matched
      GROUP BY project, full_name, organization)"""
)


def top_contributors(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The top ``n`` contributor groups of each project, all time."""
    return reports.top_contributors(issues_per_contributor(spark, folder), n)


TOP_CONTRIBUTORS_SQL = with_inputs(
    """SELECT project, full_name, organization, fixed_issues FROM (
    SELECT *, row_number() OVER (PARTITION BY project ORDER BY fixed_issues DESC,
           full_name ASC NULLS LAST, organization ASC NULLS LAST) AS rank
    FROM (SELECT project, full_name, organization, count(*) AS fixed_issues FROM matched
          GROUP BY project, full_name, organization))
WHERE rank <= 5"""
)


def sort_report(spark: SparkSession, folder: str, column: str = "project", direction: str = "asc") -> DataFrame:
    """The top-contributor report re-sorted by one column."""
    return reports.sort_report(top_contributors(spark, folder), column, direction)


SORT_REPORT_SQL = TOP_CONTRIBUTORS_SQL + (
    "\nORDER BY project ASC NULLS LAST, fixed_issues DESC NULLS LAST, full_name ASC NULLS LAST, "
    "organization ASC NULLS LAST"
)


def organization_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each organization's share of its project's matched fixed issues."""
    return reports.organization_share(totals_by_organization(spark, folder))


ORGANIZATION_SHARE_SQL = with_inputs(
    """SELECT project, organization, total_issues,
       total_issues / sum(total_issues) OVER (PARTITION BY project) AS share
FROM (SELECT project, organization, count(*) AS total_issues FROM matched
      WHERE updated >= DATE '2010-10-01' GROUP BY project, organization)"""
)


def unknown_assignee_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Per project, fixed issues the organization reports lose, and why."""
    t = tables(spark, folder)
    return reports.unknown_assignee_impact(fixed(t), t.directory_users)


UNKNOWN_ASSIGNEE_IMPACT_SQL = with_inputs(
    """SELECT project, fixed_issues, unassigned, unknown, fixed_issues - unassigned - unknown AS kept,
       (unassigned + unknown) / fixed_issues AS lost_share
FROM (SELECT project, count(*) AS fixed_issues,
             count(*) FILTER (WHERE assignee IS NULL) AS unassigned,
             count(*) FILTER (WHERE assignee IS NOT NULL
                              AND assignee NOT IN (SELECT name FROM directory_users)) AS unknown
      FROM fixed GROUP BY project)"""
)


def dashboard_snapshot_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One row of cross-report totals for one snapshot of the inputs."""
    t = tables(spark, folder)
    facts = fixed(t)
    return reports.snapshot_counts(facts, contributors(t, facts))


DASHBOARD_SNAPSHOT_COUNTS_SQL = with_inputs(
    """SELECT
    (SELECT count(*) FROM fixed WHERE updated >= DATE '2010-10-01') AS listed_issues,
    (SELECT count(assignee) FROM fixed WHERE updated >= DATE '2010-10-01') AS assigned_issues,
    (SELECT count(assignee) FROM fixed WHERE updated >= DATE '2010-10-01') AS project_sum,
    (SELECT count(*) FROM matched WHERE updated >= DATE '2010-10-01') AS organization_sum,
    (SELECT count(*) FROM (
        SELECT row_number() OVER (PARTITION BY project ORDER BY fixed_issues DESC,
               full_name ASC NULLS LAST, organization ASC NULLS LAST) AS rank
        FROM (SELECT project, full_name, organization, count(*) AS fixed_issues FROM matched
              GROUP BY project, full_name, organization)) WHERE rank <= 5) AS top_rows"""
)
