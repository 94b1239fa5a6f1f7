"""Derived inputs shared by the jobs: fixed issues, contributors, matches.

Each job reads the tables of one folder through :class:`Tables` and builds
its plan from these derivations, so every report starts from the same
definition of a fixed issue and of a contributor.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from fixtrack.functions.columns import DEFAULT_SINCE
from fixtrack.operators.contributors import build_contributors, join_contributors
from fixtrack.operators.issues import fixed_issues
from fixtrack.sources.tables import Tables


def tables(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


def fixed(t: Tables, since: datetime.date | None = DEFAULT_SINCE) -> DataFrame:
    """One cleaned row per fixed issue of the configured sources."""
    return fixed_issues(t.tracker_issues, t.issue_sources, since)


def contributors(t: Tables, facts: DataFrame | None = None) -> DataFrame:
    """One contributor per assignee the directory knows, with organization."""
    facts = fixed(t) if facts is None else facts
    return build_contributors(facts, t.directory_users, t.org_rules)


def matched(t: Tables) -> DataFrame:
    """Fixed issues joined to their contributor (unknown assignees drop out)."""
    facts = fixed(t)
    return join_contributors(facts, contributors(t, facts))


def fixed_issues_sql(since: str = "2010-10-01") -> str:
    """Common table expressions, in DuckDB SQL, for the same derivations.

    Each job's check query starts with ``WITH`` and this text, then selects
    from ``fixed``, ``contributors`` or ``matched``. The text restates the
    rules independently of the DataFrame code, so the two can be compared.
    """
    return f"""
qualifying AS (
    SELECT * FROM tracker_issues
    WHERE source IN (SELECT name FROM issue_sources)
      AND status IN ('Closed', 'Resolved') AND resolution = 'Fixed'
      AND updated > TIMESTAMP '{since} 00:00:00'
),
parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(regexp_replace(id, '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+')
                THEN TRY_CAST(regexp_replace(id, '^\\s+|\\s+$', '', 'g') AS BIGINT) END AS id_value
    FROM qualifying
),
accepted AS (
    SELECT * FROM parsed
    WHERE project IS NOT NULL AND key IS NOT NULL AND id_value IS NOT NULL
      AND created IS NOT NULL AND updated IS NOT NULL
),
fixed AS (
    SELECT project, id_value AS id, key, assignee, reporter,
           CAST(created AS DATE) AS created, CAST(updated AS DATE) AS updated
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY project, key
            ORDER BY updated DESC, fetched_at DESC, assignee ASC NULLS LAST,
                     reporter ASC NULLS LAST, id_value ASC NULLS LAST) AS version
        FROM accepted)
    WHERE version = 1
),
users AS (
    SELECT name AS username, fullname AS full_name, email,
           CASE WHEN strpos(email, '@') > 0 THEN split_part(email, '@', 2) END AS email_domain
    FROM directory_users
),
attributed AS (
    SELECT u.*,
           (SELECT r.organization FROM org_rules r
            WHERE (r.match_on = 'email_domain' AND r.match_value = u.email_domain)
               OR (r.match_on = 'username' AND r.match_value = u.username)
            ORDER BY r.priority DESC, r.organization DESC
            LIMIT 1) AS organization
    FROM users u
),
contributors AS (
    SELECT * FROM attributed WHERE username IN (SELECT assignee FROM fixed)
),
matched AS (
    SELECT f.project, f.key, f.assignee, f.updated, c.full_name, c.organization
    FROM fixed f JOIN contributors c ON f.assignee = c.username
)"""


FIXED_ISSUES_CTE = fixed_issues_sql()


def with_inputs(select: str, since: str = "2010-10-01") -> str:
    """A full check query: the shared expressions followed by ``select``."""
    return "WITH " + fixed_issues_sql(since) + "\n" + select
