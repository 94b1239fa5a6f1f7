"""Jobs that build and inspect the contributor dimension and the contribution log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fixtrack.operators import contribution_log, contributors
from fixtrack.plans.inputs import contributors as derived_contributors
from fixtrack.plans.inputs import fixed, matched, tables, with_inputs

# Organization rule parameters used when none are given: the domains and
# usernames of one organization.
DEFAULT_ORG_DOMAINS = ("birchlabs.example", "fb-birch.example")
DEFAULT_ORG_USERNAMES = ("hvarrow", "jyarby")
DEFAULT_ORGANIZATION = "Birch Labs"


def distinct_assignees(spark: SparkSession, folder: str) -> DataFrame:
    """Each assignee value of the fixed issues once, NULL included."""
    return contributors.distinct_assignees(fixed(tables(spark, folder)))


DISTINCT_ASSIGNEES_SQL = with_inputs("SELECT DISTINCT assignee FROM fixed")


def lookup_users(spark: SparkSession, folder: str) -> DataFrame:
    """The directory profile of every assignee that the directory knows."""
    t = tables(spark, folder)
    return contributors.lookup_users(fixed(t), t.directory_users)


LOOKUP_USERS_SQL = with_inputs(
    "SELECT name, fullname, email FROM directory_users WHERE name IN (SELECT assignee FROM fixed)"
)


def normalize_users(spark: SparkSession, folder: str) -> DataFrame:
    """Every directory entry as a contributor row with its email domain."""
    return contributors.normalize_users(tables(spark, folder).directory_users)


NORMALIZE_USERS_SQL = with_inputs("SELECT username, full_name, email, email_domain FROM users")


def email_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Name, email and the domain between the first and second @."""
    return contributors.email_domains(tables(spark, folder).directory_users)


EMAIL_DOMAINS_SQL = with_inputs("SELECT username AS name, email, email_domain FROM users")


def attribute_organizations(spark: SparkSession, folder: str) -> DataFrame:
    """Every directory user with the organization of its winning rule."""
    t = tables(spark, folder)
    users = contributors.normalize_users(t.directory_users)
    return contributors.attribute_organizations(users, t.org_rules).select(
        "username", "email_domain", "organization"
    )


ATTRIBUTE_ORGANIZATIONS_SQL = with_inputs("SELECT username, email_domain, organization FROM attributed")


def assign_org_by_domain(
    spark: SparkSession,
    folder: str,
    domains: Sequence[str] = DEFAULT_ORG_DOMAINS,
    organization: str = DEFAULT_ORGANIZATION,
) -> DataFrame:
    """Directory users whose domain is listed get ``organization``."""
    users = contributors.normalize_users(tables(spark, folder).directory_users)
    return contributors.assign_org_by_domain(users, domains, organization).select(
        "username", "email_domain", "organization"
    )


ASSIGN_ORG_BY_DOMAIN_SQL = with_inputs(
    "SELECT username, email_domain, CASE WHEN email_domain IN ('birchlabs.example', 'fb-birch.example') "
    "THEN 'Birch Labs' END AS organization FROM users"
)


def assign_org_by_name(
    spark: SparkSession,
    folder: str,
    usernames: Sequence[str] = DEFAULT_ORG_USERNAMES,
    organization: str = DEFAULT_ORGANIZATION,
) -> DataFrame:
    """Directory users whose username is listed get ``organization``."""
    users = contributors.normalize_users(tables(spark, folder).directory_users)
    return contributors.assign_org_by_name(users, usernames, organization).select(
        "username", "organization"
    )


ASSIGN_ORG_BY_NAME_SQL = with_inputs(
    "SELECT username, CASE WHEN username IN ('hvarrow', 'jyarby') THEN 'Birch Labs' END AS organization "
    "FROM users"
)


def contributor_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The contributor table as derived from the inputs (not stored)."""
    return derived_contributors(tables(spark, folder))


BUILD_CONTRIBUTORS_SQL = with_inputs(
    "SELECT username, full_name, email, email_domain, organization FROM contributors"
)


def join_contributors(spark: SparkSession, folder: str) -> DataFrame:
    """Fixed issues with the contributor's full name and organization."""
    return matched(tables(spark, folder))


JOIN_CONTRIBUTORS_SQL = with_inputs("SELECT * FROM matched")


def unknown_assignees(spark: SparkSession, folder: str) -> DataFrame:
    """Assignees unknown to the directory, with their fixed-issue counts."""
    t = tables(spark, folder)
    return contributors.unknown_assignees(fixed(t), t.directory_users)


UNKNOWN_ASSIGNEES_SQL = with_inputs(
    "SELECT assignee, count(*) AS fixed_issues FROM fixed WHERE assignee IS NOT NULL "
    "AND assignee NOT IN (SELECT name FROM directory_users) GROUP BY assignee"
)


def invalid_contributor_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Contributors whose email gives no proper domain, with the first reason."""
    return contributors.invalid_contributor_emails(derived_contributors(tables(spark, folder)))


INVALID_CONTRIBUTOR_EMAILS_SQL = with_inputs(
    """SELECT * FROM (
    SELECT username, email,
           CASE WHEN email IS NULL THEN 'missing'
                WHEN strpos(email, '@') = 0 THEN 'no_at'
                WHEN length(email) - length(replace(email, '@', '')) >= 2 THEN 'many_at'
                WHEN email_domain = '' THEN 'empty_domain'
                WHEN regexp_matches(email, '^\\s|\\s$') THEN 'outer_space'
                WHEN email_domain <> lower(email_domain) THEN 'upper_domain' END AS reason
    FROM contributors) WHERE reason IS NOT NULL"""
)


def log_totals_by_organization(spark: SparkSession, folder: str) -> DataFrame:
    """Contribution-log totals per organization, spellings merged."""
    return contribution_log.log_totals_by_organization(tables(spark, folder).fix_log)


LOG_TOTALS_BY_ORGANIZATION_SQL = """
SELECT nullif(regexp_replace(lower(organization), '[^\\p{L}\\p{N}]', '', 'g'), '') AS org_key,
       count(*) AS entries, count(DISTINCT key) AS distinct_keys,
       count(DISTINCT lower(regexp_replace(full_name, '^\\s+|\\s+$', '', 'g'))) AS people,
       min(fixed_on) AS first_fix, max(fixed_on) AS last_fix
FROM fix_log GROUP BY 1
"""


def reconcile_log_with_tracker(spark: SparkSession, folder: str) -> DataFrame:
    """Log people matched to contributors by display name, with both fix counts."""
    t = tables(spark, folder)
    facts = fixed(t)
    return contribution_log.reconcile_log_with_tracker(
        t.fix_log, derived_contributors(t, facts), facts
    )


RECONCILE_LOG_WITH_TRACKER_SQL = with_inputs(
    """, log AS (
    SELECT lower(regexp_replace(full_name, '^\\s+|\\s+$', '', 'g')) AS name_key, count(*) AS log_entries
    FROM fix_log WHERE full_name IS NOT NULL GROUP BY 1),
people AS (
    SELECT lower(regexp_replace(c.full_name, '^\\s+|\\s+$', '', 'g')) AS name_key,
           count(DISTINCT c.username) AS contributors,
           sum((SELECT count(*) FROM fixed f WHERE f.assignee = c.username)) AS tracker_fixed
    FROM contributors c WHERE c.full_name IS NOT NULL GROUP BY 1)
SELECT l.name_key, l.log_entries, coalesce(p.contributors, 0) AS contributors,
       CAST(coalesce(p.tracker_fixed, 0) AS BIGINT) AS tracker_fixed,
       coalesce(p.contributors, 0) >= 1 AS matched
FROM log l LEFT JOIN people p ON l.name_key = p.name_key"""
)


def credit_organization_at_fix(spark: SparkSession, folder: str) -> DataFrame:
    """Each known contributor's fixed issues, credited to the organization they worked for at the time."""
    t = tables(spark, folder)
    facts = fixed(t)
    return contribution_log.organization_at_fix(facts, derived_contributors(t, facts), t.directory_users, t.fix_log)


CREDIT_ORGANIZATION_AT_FIX_SQL = with_inputs("""
, keyed AS (SELECT lower(regexp_replace(fullname, '^\\s+|\\s+$', '', 'g')) AS name_key, name FROM directory_users),
log AS (
    SELECT lower(regexp_replace(full_name, '^\\s+|\\s+$', '', 'g')) AS name_key, fixed_on, organization FROM fix_log
    WHERE regexp_replace(organization, '^\\s+|\\s+$', '', 'g') <> ''),
unique_names AS (SELECT name_key, min(name) AS username FROM keyed WHERE name_key <> '' GROUP BY name_key HAVING count(*) = 1),
credited AS (
    SELECT f.project, f.key, arg_max(l.organization, (l.fixed_on, -rank_of_text)) AS organization
    FROM fixed f JOIN unique_names u ON u.username = f.assignee
    JOIN (SELECT *, dense_rank() OVER (ORDER BY organization) AS rank_of_text FROM log) l
      ON l.name_key = u.name_key AND l.fixed_on <= f.updated
    GROUP BY f.project, f.key)
SELECT f.project, f.key, f.assignee, f.updated, coalesce(c.organization, p.organization) AS organization,
       CASE WHEN c.organization IS NOT NULL THEN 'log' WHEN p.organization IS NOT NULL THEN 'rules' ELSE 'none' END AS basis
FROM fixed f JOIN contributors p ON p.username = f.assignee LEFT JOIN credited c ON c.project = f.project AND c.key = f.key
""")
