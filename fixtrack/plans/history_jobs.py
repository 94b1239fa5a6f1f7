"""Jobs about how issues and people change: reopened issues, histories, restated figures, identities and charts.

Jobs that store tables take a store folder, as those of ``storage_jobs`` do.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fixtrack.functions.columns import DEFAULT_SINCE, email_domain
from fixtrack.operators import history, identities, reshape
from fixtrack.operators.contributors import join_contributors
from fixtrack.operators.issues import FACT_COLUMNS
from fixtrack.operators.scales import GroupScale, Scale
from fixtrack.plans.inputs import contributors, fixed, tables, with_inputs
from fixtrack.plans.storage_jobs import ingest_fixed_issues, open_store
from fixtrack.sources.directory import Client, fetch_profiles
from fixtrack.sources.storage import BucketedTable, stored
from fixtrack.sources.tables import ISSUE_KEYS

_KEY_FIELDS = [T.StructField("project", T.StringType()), T.StructField("key", T.StringType())]
RETIRED_SCHEMA = T.StructType(
    [*_KEY_FIELDS, T.StructField("status", T.StringType()), T.StructField("resolution", T.StringType())]
)
_VERSION = T.StructType(
    [T.StructField(c, T.TimestampNTZType()) for c in ("updated", "fetched_at")]
    + [T.StructField(c, T.StringType()) for c in history.STATE]
)
HISTORY_SCHEMA = T.StructType([*_KEY_FIELDS, T.StructField("versions", T.ArrayType(_VERSION))])
PROFILE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ("name", "outcome", "fullname", "email", "error")])


def retire_reopened_issues(
    spark: SparkSession, folder: str, store: str | None = None, since: datetime.date = DEFAULT_SINCE
) -> DataFrame:
    """Takes issues that no longer stand as fixed out of the stored table; returns the ones that remain.

    An issue goes when a configured source delivered a later version of it that is not
    fixed. Retired issues are listed in the store's ``retired_issues`` with their latest
    status and resolution, and leave the list once they are fixed again. The first run fills an
    empty store; later runs work on what is stored, so run them after each load.
    """
    t = tables(spark, folder)
    s = open_store(spark, store, "retire")
    if not s.fixed_issues.manifest().folders:
        ingest_fixed_issues(spark, folder, s.root, since)
    unfixed = history.unfixed_since(t.tracker_issues, t.issue_sources)
    issues = s.fixed_issues.read()
    later = F.col("unfixed") > F.struct(F.col("updated_at").alias("updated"), "fetched_at")
    reopened = stored(issues.join(unfixed, ISSUE_KEYS).where(later), "reopened")
    listed = BucketedTable(spark, s.path("retired_issues"), RETIRED_SCHEMA, ISSUE_KEYS)
    # The list is written first: a run stopped in between finds the same issues again.
    listed.put(reopened.select(*listed.columns))
    s.fixed_issues.put(reopened.select(*s.fixed_issues.columns).withColumn("removed", F.lit(True)))
    again = listed.read().join(s.fixed_issues.read().select(*ISSUE_KEYS), ISSUE_KEYS, "left_semi")
    listed.put(again.withColumn("removed", F.lit(True)))
    return s.fixed_issues.read().select(*FACT_COLUMNS)


_STANDING_SQL = """
SELECT f.* FROM fixed f
JOIN (SELECT project, key, max(updated) AS updated_at FROM accepted GROUP BY project, key) v USING (project, key)
JOIN (SELECT project, key, updated AS updated_at, max(fetched_at) AS fetched_at FROM accepted GROUP BY ALL) w
  USING (project, key, updated_at)
WHERE NOT EXISTS (
    SELECT 1 FROM tracker_issues r
    WHERE r.project = f.project AND r.key = f.key AND r.source IN (SELECT name FROM issue_sources)
      AND NOT (r.status IN ('Closed', 'Resolved') AND coalesce(r.resolution, '') = 'Fixed')
      AND (r.updated > updated_at OR (r.updated = updated_at AND r.fetched_at > w.fetched_at)))
"""
RETIRE_REOPENED_ISSUES_SQL = with_inputs(_STANDING_SQL)

# The top five contributors of each project, counting only the issues that remain.
TOP_STANDING_CONTRIBUTORS_SQL = with_inputs(f""", standing AS ({_STANDING_SQL})
SELECT project, full_name, organization, count(*) AS fixed_issues
FROM standing f JOIN contributors c ON f.assignee = c.username
GROUP BY project, full_name, organization
QUALIFY row_number() OVER (PARTITION BY project ORDER BY fixed_issues DESC, full_name NULLS LAST, organization NULLS LAST) <= 5
""")


def issue_history(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Dated periods of status, resolution and assignee for every issue, from a stored history.

    The store keeps the versions of each issue; a load adds its own, late ones included, and
    writes only the issues it changes. The periods follow from the versions.
    """
    t = tables(spark, folder)
    s = open_store(spark, store, "history")
    table = BucketedTable(spark, s.path("issue_history"), HISTORY_SCHEMA, ISSUE_KEYS)
    new = history.delivered_versions(t.tracker_issues, t.issue_sources)
    known = table.matching(new).select(*ISSUE_KEYS, F.explode("versions").alias("v")).select(*ISSUE_KEYS, "v.*")
    table.put(history.gather_versions(history.latest_per_update(known.unionByName(new))))
    return history.periods(table.read())


ISSUE_HISTORY_SQL = """
WITH versions AS (
    SELECT project, key, updated, status, resolution, assignee FROM tracker_issues
    WHERE source IN (SELECT name FROM issue_sources) AND project IS NOT NULL AND key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY project, key, updated ORDER BY fetched_at DESC,
        status ASC NULLS LAST, resolution ASC NULLS LAST, assignee ASC NULLS LAST) = 1),
starts AS (
    SELECT * FROM versions WINDOW issue AS (PARTITION BY project, key ORDER BY updated)
    QUALIFY lag(updated) OVER issue IS NULL OR lag(status) OVER issue IS DISTINCT FROM status
        OR lag(resolution) OVER issue IS DISTINCT FROM resolution OR lag(assignee) OVER issue IS DISTINCT FROM assignee)
SELECT project, key, updated AS valid_from, lead(updated) OVER issue AS valid_to, status, resolution, assignee,
       lead(updated) OVER issue IS NULL AS is_current
FROM starts WINDOW issue AS (PARTITION BY project, key ORDER BY updated)
"""


def restate_monthly_fixes(spark: SparkSession, folder: str, since: datetime.date = DEFAULT_SINCE) -> DataFrame:
    """Each month's fixed issues as known when it ended, beside what is known now."""
    t = tables(spark, folder)
    return history.restated_months(t.tracker_issues, t.issue_sources, since)


RESTATE_MONTHLY_FIXES_SQL = with_inputs("""
, months AS (SELECT DISTINCT date_trunc('month', updated) AS month FROM accepted),
first AS (
    SELECT m.month, a.project, a.key FROM months m JOIN accepted a ON a.fetched_at < m.month + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY m.month, project, key ORDER BY updated DESC, fetched_at DESC,
        assignee ASC NULLS LAST, reporter ASC NULLS LAST, id_value ASC NULLS LAST) = 1
        AND date_trunc('month', updated) = m.month),
current AS (SELECT date_trunc('month', updated) AS month, project, key FROM fixed)
SELECT project, CAST(month AS DATE) AS month, count(f.key) AS first_fixed, count(c.key) AS current_fixed,
       count(*) FILTER (f.key IS NULL) AS added, count(*) FILTER (c.key IS NULL) AS removed
FROM (SELECT *, key AS k FROM first) f FULL JOIN (SELECT *, key AS k FROM current) c USING (month, project, k)
GROUP BY project, month
""")


def backlog_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each project keeps up: issues reported, finished, reopened and left open per month."""
    t = tables(spark, folder)
    return history.backlog_by_month(t.tracker_issues, t.issue_sources)


BACKLOG_BY_MONTH_SQL = f"""
WITH history AS ({ISSUE_HISTORY_SQL}),
turns AS (
    SELECT project, valid_from, coalesce(status IN ('Closed', 'Resolved'), false) AS done,
           lag(done, 1, false) OVER (PARTITION BY project, key ORDER BY valid_from) AS was_done
    FROM history),
reports AS (
    SELECT project, date_trunc('month', min(least(created, updated))) AS month FROM tracker_issues
    WHERE source IN (SELECT name FROM issue_sources) AND project IS NOT NULL AND key IS NOT NULL GROUP BY project, key),
events AS (
    SELECT project, month, 1 AS reported, 0 AS finished, 0 AS reopened FROM reports
    UNION ALL
    SELECT project, date_trunc('month', valid_from), 0, CAST(done AS INT), CAST(NOT done AS INT) FROM turns WHERE done <> was_done),
grid AS (
    SELECT project, unnest(generate_series(min(month), (SELECT date_trunc('month', max(valid_from)) FROM history), INTERVAL 1 MONTH)) AS month
    FROM reports GROUP BY project),
months AS (
    SELECT project, month, coalesce(sum(reported), 0) AS reported, coalesce(sum(finished), 0) AS finished, coalesce(sum(reopened), 0) AS reopened
    FROM grid LEFT JOIN events USING (project, month) GROUP BY project, month)
SELECT project, CAST(month AS DATE) AS month, reported, finished, reopened,
       sum(reported + reopened - finished) OVER (PARTITION BY project ORDER BY month) AS open_at_end
FROM months
"""


def contributor_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many contributors still fix issues in the quarters after that of their first fix."""
    return history.contributor_retention(fixed(tables(spark, folder)))


CONTRIBUTOR_RETENTION_SQL = with_inputs("""
, active AS (SELECT DISTINCT assignee, CAST(date_trunc('quarter', updated) AS DATE) AS quarter FROM fixed WHERE assignee IS NOT NULL),
cohorts AS (SELECT assignee, min(quarter) AS cohort FROM active GROUP BY assignee),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort),
grid AS (
    SELECT cohort, cohort_size, CAST(unnest(generate_series(cohort, (SELECT max(updated) FROM fixed), INTERVAL 3 MONTH)) AS DATE) AS quarter
    FROM sizes)
SELECT cohort, CAST(date_diff('quarter', cohort, quarter) AS INT) AS quarters_later, cohort_size,
       count(a.assignee) AS active, count(a.assignee) / cohort_size AS share
FROM grid LEFT JOIN (SELECT * FROM active JOIN cohorts USING (assignee)) a USING (cohort, quarter)
GROUP BY cohort, quarter, cohort_size
""")


def merge_contributor_identities(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Which usernames are one person, by their spelling and email; stored as ``identities``."""
    t = tables(spark, folder)
    s = open_store(spark, store, "identities")
    found = identities.merge_identities(fixed(t), t.directory_users)
    found.write.mode("overwrite").parquet(s.path("identities"))
    return spark.read.schema(found.schema).parquet(s.path("identities"))


def fetch_user_profiles(
    spark: SparkSession,
    folder: str,
    store: str | None = None,
    connect: Callable[[], Client] | None = None,
    connections: int = 8,
    attempts: int = 3,
) -> DataFrame:
    """The profile of every assignee from a live directory service, and whether it was found.

    ``connect`` makes a client (see ``fixtrack.sources.directory``); without one the directory
    table answers. Answers are stored in ``user_profiles``, so a later run with the same store
    asks only for new names and for those that failed, whose error is kept.
    """
    t = tables(spark, folder)
    s = open_store(spark, store, "profiles")
    table = BucketedTable(spark, s.path("user_profiles"), PROFILE_SCHEMA, ["name"])
    wanted = stored(fixed(t).where("assignee IS NOT NULL").select(F.col("assignee").alias("name")).distinct(), "assignees")
    missing = wanted.join(table.read().where("outcome <> 'failed'"), "name", "left_anti")
    if connect is None:
        known = t.directory_users.select("name", "fullname", "email", F.lit("found").alias("outcome"))
        answers = missing.join(known, "name", "left").withColumn("outcome", F.coalesce("outcome", F.lit("unknown")))
        answers = answers.withColumn("error", F.lit(None).cast("string"))
    else:
        answers = fetch_profiles(missing, connect, connections, attempts)
    # Stored before anything reads it, so that nobody is asked twice.
    table.put(stored(answers.select(*table.columns), "answers"))
    return table.read().join(wanted, "name", "left_semi").select(
        F.col("name").alias("username"),
        "outcome",
        F.col("fullname").alias("full_name"),
        "email",
        email_domain("email").alias("email_domain"),
    )


FETCH_USER_PROFILES_SQL = with_inputs("""
SELECT a.assignee AS username, CASE WHEN u.username IS NULL THEN 'unknown' ELSE 'found' END AS outcome,
       full_name, email, email_domain
FROM (SELECT DISTINCT assignee FROM fixed WHERE assignee IS NOT NULL) a LEFT JOIN users u ON u.username = a.assignee
""")


def scale_fix_counts(
    spark: SparkSession,
    folder: str,
    base: float = 10.0,
    power: float = 2.0,
    span: tuple[float, float] = (0.0, 1.0),
    pieces: Sequence[tuple[float, float]] = ((0, 0), (10, 0.5), (1000, 1)),
    rounded: bool = True,
) -> DataFrame:
    """Each contributor's fix count on four kinds of chart axes, one axis of each kind per project.

    ``span`` is the output range; ``pieces`` are the points (count, position) of the piecewise
    axis, which all projects share. Without ``rounded`` the axes end at the least and greatest count.
    """
    per_person = fixed(tables(spark, folder)).where("assignee IS NOT NULL").groupBy("project", "assignee")
    counts = per_person.agg(F.count(F.lit(1)).alias("fixed_issues"))
    ends = counts.groupBy(F.col("project").alias("_project")).agg(F.min("fixed_issues").alias("_low"), F.max("fixed_issues").alias("_high"))
    rows = counts.join(ends, F.col("project") == F.col("_project"))
    axes = {
        kind: GroupScale((F.col("_low"), F.col("_high")), span, kind, base, power) for kind in ("linear", "root", "log")
    }
    axes = {kind: axis.rounded() if rounded else axis for kind, axis in axes.items()}
    shared = Scale(tuple(float(x) for x, _ in pieces), tuple(float(y) for _, y in pieces))
    return rows.select(
        "project",
        "assignee",
        "fixed_issues",
        *[axis.apply(F.col("fixed_issues")).alias(kind) for kind, axis in axes.items()],
        shared.apply(F.col("fixed_issues")).alias("piecewise"),
        axes["log"].invert(F.lit(sum(span) / 2)).alias("log_middle"),
    )


SCALE_FIX_COUNTS_SQL = with_inputs("""
, counts AS (SELECT project, assignee, count(*) AS x FROM fixed WHERE assignee IS NOT NULL GROUP BY ALL),
ends AS (SELECT project, min(x) AS a, max(x) AS b FROM counts GROUP BY project),
steps AS (SELECT *, CASE WHEN b > a THEN CAST(power(10, greatest(round(log10(b - a)) - 1, 0)) AS BIGINT) ELSE 1 END AS step FROM ends),
axes AS (
    SELECT project, a // step * step AS lo, (b + step - 1) // step * step AS hi, length(CAST(a AS VARCHAR)) - 1 AS p,
           length(CAST(b - 1 AS VARCHAR)) - CASE WHEN b = 1 THEN 1 ELSE 0 END AS q
    FROM steps)
SELECT project, assignee, x AS fixed_issues,
       CASE WHEN hi > lo THEN (x - lo) / (hi - lo) ELSE 0.5 END AS linear,
       CASE WHEN hi > lo THEN (sqrt(x) - sqrt(lo)) / (sqrt(hi) - sqrt(lo)) ELSE 0.5 END AS root,
       CASE WHEN q > p THEN (log10(x) - p) / (q - p) ELSE 0.5 END AS log,
       CASE WHEN x < 10 THEN x / 20.0 ELSE 0.5 + (x - 10) / 1980.0 END AS piecewise,
       power(10, (p + q) / 2) AS log_middle
FROM counts JOIN axes USING (project)
""")

DRILL_DOWN_KEYS = ("project", "organization", "year", "month")


def nest_by_keys(
    spark: SparkSession, folder: str, keys: Sequence[str] = DRILL_DOWN_KEYS, leaf: str | None = None
) -> DataFrame:
    """Counts of known contributors' fixed issues nested under ``keys``; with ``leaf`` its values instead.

    ``fixtrack.operators.reshape.flatten_entries`` turns the result into rows again.
    """
    t = tables(spark, folder)
    facts = fixed(t)
    rows = join_contributors(facts, contributors(t, facts))
    rows = rows.withColumns({"year": F.date_format("updated", "yyyy"), "month": F.date_format("updated", "yyyy-MM")})
    return reshape.nest_entries(rows, keys, leaf)


# The innermost entries as rows.
NEST_BY_KEYS_FLAT_SQL = with_inputs("""
SELECT project, organization, strftime(updated, '%Y') AS year, strftime(updated, '%Y-%m') AS month, count(*) AS value
FROM matched GROUP BY ALL
""")
