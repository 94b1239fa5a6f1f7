"""Jobs over the raw tracker exports: predicates, cleaning, sources and audits.

Every job takes a session and the folder of input tables and returns a
DataFrame; nothing is collected. Check queries in DuckDB SQL sit beside
the jobs they restate.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fixtrack.functions.columns import DEFAULT_SINCE
from fixtrack.operators import audits, issues
from fixtrack.plans.inputs import fixed, tables, with_inputs
from fixtrack.sources import extracts
from fixtrack.sources.staging import serialize_rows as serialize_facts

RAW_COLUMNS_SQL = (
    "project, id, key, assignee, reporter, created, updated, status, resolution, source, fetched_at"
)


def filter_fixed(spark: SparkSession, folder: str, since: datetime.date = DEFAULT_SINCE) -> DataFrame:
    """Raw rows closed or resolved as fixed and updated after midnight of ``since``."""
    return issues.filter_fixed(tables(spark, folder).tracker_issues, since)


FILTER_FIXED_SQL = f"""
SELECT {RAW_COLUMNS_SQL} FROM tracker_issues
WHERE status IN ('Closed', 'Resolved') AND resolution = 'Fixed'
  AND updated > TIMESTAMP '2010-10-01 00:00:00'
"""


def normalize_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row projected to the seven typed fact columns."""
    return issues.normalize_issues(tables(spark, folder).tracker_issues)


ID_VALUE_SQL = (
    "CASE WHEN regexp_full_match(regexp_replace(id, '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+') "
    "THEN TRY_CAST(regexp_replace(id, '^\\s+|\\s+$', '', 'g') AS BIGINT) END"
)

NORMALIZE_ISSUES_SQL = f"""
SELECT project, {ID_VALUE_SQL} AS id, key, assignee, reporter,
       CAST(created AS DATE) AS created, CAST(updated AS DATE) AS updated
FROM tracker_issues
"""


def split_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row with the first reason it cannot become a fact (NULL if none)."""
    return issues.split_rejects(tables(spark, folder).tracker_issues)


SPLIT_REJECTS_SQL = f"""
SELECT {RAW_COLUMNS_SQL},
       CASE WHEN project IS NULL THEN 'missing_project'
            WHEN key IS NULL THEN 'missing_key'
            WHEN id IS NULL THEN 'missing_id'
            WHEN ({ID_VALUE_SQL}) IS NULL THEN 'bad_id'
            WHEN created IS NULL THEN 'missing_created'
            WHEN updated IS NULL THEN 'missing_updated' END AS reject_reason
FROM tracker_issues
"""


def issue_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Creation and update days of every raw row, as dates and as text."""
    return issues.issue_dates(tables(spark, folder).tracker_issues)


ISSUE_DATES_SQL = """
SELECT project, key, CAST(created AS DATE) AS created_day, CAST(updated AS DATE) AS updated_day,
       strftime(CAST(created AS DATE), '%Y-%m-%d') AS created_text,
       strftime(CAST(updated AS DATE), '%Y-%m-%d') AS updated_text
FROM tracker_issues
"""


def coerce_usernames(spark: SparkSession, folder: str, label: str = "None") -> DataFrame:
    """Assignee and reporter as text, a missing user written as ``label``."""
    return issues.coerce_usernames(tables(spark, folder).tracker_issues, label)


COERCE_USERNAMES_SQL = """
SELECT project, key, coalesce(assignee, 'None') AS assignee_text,
       coalesce(reporter, 'None') AS reporter_text
FROM tracker_issues
"""


def serialize_rows(spark: SparkSession, folder: str, since: datetime.date = DEFAULT_SINCE) -> DataFrame:
    """One escaped tab-separated line per accepted fixed row, copies kept."""
    raw = tables(spark, folder).tracker_issues
    return serialize_facts(issues.accepted_facts(raw, since))


def _escaped_sql(c: str) -> str:
    return (
        f"coalesce(replace(replace(replace(replace(CAST({c} AS VARCHAR), '\\', '\\\\'), chr(9), '\\t'), "
        f"chr(10), '\\n'), chr(13), '\\r'), '\\N')"
    )


STAGED_LINE_SQL = " || chr(9) || ".join(
    _escaped_sql(c)
    for c in [
        "project",
        "id_value",
        "key",
        "assignee",
        "reporter",
        "strftime(CAST(created AS DATE), '%Y-%m-%d')",
        "strftime(CAST(updated AS DATE), '%Y-%m-%d')",
    ]
)

SERIALIZE_ROWS_SQL = f"""
WITH accepted AS (
    SELECT *, {ID_VALUE_SQL} AS id_value FROM tracker_issues
    WHERE status IN ('Closed', 'Resolved') AND resolution = 'Fixed'
      AND updated > TIMESTAMP '2010-10-01 00:00:00')
SELECT project, key, {STAGED_LINE_SQL} AS line FROM accepted
WHERE project IS NOT NULL AND key IS NOT NULL AND id_value IS NOT NULL
  AND created IS NOT NULL AND updated IS NOT NULL
"""


def filter_period(spark: SparkSession, folder: str, since: datetime.date | None = DEFAULT_SINCE) -> DataFrame:
    """Fixed issues (extracted from 2000-01-01) updated on or after ``since``."""
    facts = fixed(tables(spark, folder), datetime.date(2000, 1, 1))
    return issues.filter_period(facts, since)


FILTER_PERIOD_SQL = with_inputs(
    "SELECT * FROM fixed WHERE updated >= DATE '2010-10-01'", since="2000-01-01"
)


def list_fixed_issues(spark: SparkSession, folder: str, since: datetime.date | None = DEFAULT_SINCE) -> DataFrame:
    """Project, key, assignee and day of the fixed issues since ``since``."""
    return issues.list_fixed_issues(fixed(tables(spark, folder)), since)


LIST_FIXED_ISSUES_SQL = with_inputs(
    "SELECT project, key, assignee, updated FROM fixed WHERE updated >= DATE '2010-10-01'"
)


def _first_source_of_kind(sources: DataFrame, kind: str):
    """Scalar subquery: the first configured source name of ``kind``."""
    return sources.where(F.col("kind") == kind).agg(F.min("name")).scalar()


def extract_by_query(spark: SparkSession, folder: str, source: str | None = None) -> DataFrame:
    """Fixed rows one query-kind source delivers (default: the first by name)."""
    t = tables(spark, folder)
    name = F.lit(source) if source is not None else _first_source_of_kind(t.issue_sources, "query")
    return extracts.extract_by_query(t.tracker_issues, t.issue_sources, name)


EXTRACT_BY_QUERY_SQL = f"""
SELECT {", ".join("r." + c.strip() for c in RAW_COLUMNS_SQL.split(","))}
FROM tracker_issues r JOIN issue_sources s ON r.source = s.name
WHERE s.kind = 'query'
  AND s.name = (SELECT min(name) FROM issue_sources WHERE kind = 'query')
  AND r.status IN ('Closed', 'Resolved') AND r.resolution = 'Fixed'
  AND r.updated > CAST(s.since AS TIMESTAMP)
"""


def extract_by_saved_filter(spark: SparkSession, folder: str, source: str | None = None) -> DataFrame:
    """Rows one saved-filter source delivers, as returned (default: the first by name)."""
    t = tables(spark, folder)
    name = F.lit(source) if source is not None else _first_source_of_kind(t.issue_sources, "filter")
    return extracts.extract_by_saved_filter(t.tracker_issues, t.issue_sources, name)


EXTRACT_BY_SAVED_FILTER_SQL = f"""
SELECT {RAW_COLUMNS_SQL} FROM tracker_issues
WHERE source = (SELECT min(name) FROM issue_sources WHERE kind = 'filter')
"""


def union_sources(spark: SparkSession, folder: str) -> DataFrame:
    """What all configured sources deliver, tagged by source, copies kept."""
    t = tables(spark, folder)
    return extracts.union_sources(t.tracker_issues, t.issue_sources)


UNION_SOURCES_SQL = """
SELECT r.source, r.project, r.id, r.key, r.assignee, r.reporter, r.created, r.updated,
       r.status, r.resolution, r.fetched_at
FROM tracker_issues r JOIN issue_sources s ON r.source = s.name
WHERE s.kind = 'filter'
   OR (s.kind = 'query' AND r.status IN ('Closed', 'Resolved') AND r.resolution = 'Fixed'
       AND r.updated > CAST(s.since AS TIMESTAMP))
"""


def cap_per_source(spark: SparkSession, folder: str) -> DataFrame:
    """Each source's extract cut to its tracker request cap, in key order."""
    t = tables(spark, folder)
    return extracts.cap_per_source(extracts.union_sources(t.tracker_issues, t.issue_sources), t.issue_sources)


CAP_PER_SOURCE_SQL = (
    "WITH u AS ("
    + UNION_SOURCES_SQL
    + """), ranked AS (
    SELECT u.*, s.kind, row_number() OVER (
        PARTITION BY u.source
        ORDER BY key ASC NULLS LAST, project ASC NULLS LAST, id ASC NULLS LAST,
                 assignee ASC NULLS LAST, reporter ASC NULLS LAST, created ASC NULLS LAST,
                 updated ASC NULLS LAST, status ASC NULLS LAST, resolution ASC NULLS LAST,
                 fetched_at ASC NULLS LAST) AS position
    FROM u JOIN issue_sources s ON u.source = s.name)
SELECT source, project, id, key, assignee, reporter, created, updated, status, resolution, fetched_at
FROM ranked
WHERE position <= CASE WHEN kind = 'filter' THEN 100000 ELSE 1000000 END
"""
)


def load_audit(spark: SparkSession, folder: str, since: datetime.date = DEFAULT_SINCE) -> DataFrame:
    """Fetched, accepted and rejected rows per configured source."""
    t = tables(spark, folder)
    return audits.load_audit(t.tracker_issues, t.issue_sources, since)


LOAD_AUDIT_SQL = f"""
WITH q AS (
    SELECT source, ({ID_VALUE_SQL}) AS id_value, project, key, created, updated FROM tracker_issues
    WHERE status IN ('Closed', 'Resolved') AND resolution = 'Fixed'
      AND updated > TIMESTAMP '2010-10-01 00:00:00'),
f AS (
    SELECT source, count(*) AS fetched,
           count(*) FILTER (WHERE project IS NOT NULL AND key IS NOT NULL AND id_value IS NOT NULL
                            AND created IS NOT NULL AND updated IS NOT NULL) AS accepted
    FROM q GROUP BY source)
SELECT s.name AS source, coalesce(f.fetched, 0) AS fetched, coalesce(f.accepted, 0) AS accepted,
       coalesce(f.fetched - f.accepted, 0) AS rejected
FROM issue_sources s LEFT JOIN f ON f.source = s.name
"""


def late_arrival_report(spark: SparkSession, folder: str, lag_days: int = 30) -> DataFrame:
    """Per source: fixed rows, rows fetched more than ``lag_days`` late, worst lag."""
    t = tables(spark, folder)
    union = extracts.union_sources(t.tracker_issues, t.issue_sources)
    return audits.late_arrival_report(union, t.issue_sources, lag_days)


LATE_ARRIVAL_REPORT_SQL = (
    "WITH u AS ("
    + UNION_SOURCES_SQL
    + """), lagged AS (
    SELECT source, CAST(floor(epoch_us(fetched_at - updated) / 86400000000.0) AS BIGINT) AS lag
    FROM u WHERE status IN ('Closed', 'Resolved') AND resolution = 'Fixed'
      AND updated > TIMESTAMP '2010-10-01 00:00:00'),
agg AS (
    SELECT source, count(*) AS rows, count(*) FILTER (WHERE lag > 30) AS late_rows,
           max(lag) AS max_lag_days
    FROM lagged GROUP BY source)
SELECT s.name AS source, coalesce(a.rows, 0) AS rows, coalesce(a.late_rows, 0) AS late_rows,
       a.max_lag_days
FROM issue_sources s LEFT JOIN agg a ON a.source = s.name
"""
)


def duplicate_fetch_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per source: rows, exact copies and superseded versions of one issue."""
    t = tables(spark, folder)
    union = extracts.union_sources(t.tracker_issues, t.issue_sources)
    return audits.duplicate_fetch_report(union, t.issue_sources)


DUPLICATE_FETCH_REPORT_SQL = (
    "WITH u AS ("
    + UNION_SOURCES_SQL
    + """), d AS (SELECT DISTINCT * FROM u),
per AS (
    SELECT source,
           (SELECT count(*) FROM u WHERE u.source = d.source) AS rows,
           count(*) AS distinct_rows,
           count(*) FILTER (WHERE project IS NULL OR key IS NULL) AS unkeyed,
           count(DISTINCT CASE WHEN project IS NOT NULL AND key IS NOT NULL
                               THEN [project, key] END) AS distinct_issues
    FROM d GROUP BY source)
SELECT s.name AS source, coalesce(p.rows, 0) AS rows, coalesce(p.distinct_rows, 0) AS distinct_rows,
       coalesce(p.distinct_issues, 0) AS distinct_issues,
       coalesce(p.rows - p.distinct_rows, 0) AS exact_copies,
       coalesce(p.distinct_rows - p.distinct_issues - p.unkeyed, 0) AS superseded
FROM issue_sources s LEFT JOIN per p ON p.source = s.name
"""
)


def daily_fixes_with_lateness(spark: SparkSession, folder: str, lateness_days: int = 30) -> DataFrame:
    """Fixed issues per project and day from on-time rows; late rows counted."""
    t = tables(spark, folder)
    union = extracts.union_sources(t.tracker_issues, t.issue_sources)
    return audits.daily_fixes_with_lateness(union, lateness_days)


DAILY_FIXES_WITH_LATENESS_SQL = (
    "WITH u AS ("
    + UNION_SOURCES_SQL
    + """), f AS (
    SELECT project, key, CAST(updated AS DATE) AS day,
           fetched_at <= updated + INTERVAL 30 DAY AS on_time
    FROM u WHERE status IN ('Closed', 'Resolved') AND resolution = 'Fixed'
      AND updated > TIMESTAMP '2010-10-01 00:00:00')
SELECT project, day, count(DISTINCT key) FILTER (WHERE on_time) AS fixed_issues,
       count(*) FILTER (WHERE NOT on_time) AS dropped_late
FROM f GROUP BY project, day
HAVING count(*) FILTER (WHERE on_time) > 0
"""
)
