"""Analyses for charts and reviews: time to fix, nesting, trees, graphs, series.

They all start from the fixed issues (and, where organizations matter, the
matched contributor rows) and use the table operators of
:mod:`fixtrack.operators`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fixtrack.operators import activity, approx, graphs, reshape, stats
from fixtrack.operators.contributors import attribute_organizations, normalize_users
from fixtrack.operators.issues import days_to_fix
from fixtrack.plans.inputs import contributors, fixed, matched, tables, with_inputs

DAYS_SQL = "CAST(datediff('day', created, updated) AS INTEGER)"


def _days(spark: SparkSession, folder: str) -> DataFrame:
    return days_to_fix(fixed(tables(spark, folder)))


def time_to_fix_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per project: count, sum, extremes, mean, median and spread of days to fix."""
    return stats.summary_stats(_days(spark, folder), ["project"], "days")


TIME_TO_FIX_STATS_SQL = with_inputs(
    f"""SELECT project, count(*) AS n, CAST(sum(days) AS BIGINT) AS sum_days,
       min(days) AS min_days, max(days) AS max_days, avg(days) AS mean_days,
       CAST(median(days) AS DOUBLE) AS median_days,
       sum(power(days - mean_all, 2)) AS sum_sq_dev, stddev_samp(days) AS stddev_days
FROM (SELECT project, {DAYS_SQL} AS days,
             avg({DAYS_SQL}) OVER (PARTITION BY project) AS mean_all FROM fixed)
GROUP BY project"""
)


def slowest_fastest_fix(spark: SparkSession, folder: str) -> DataFrame:
    """Per project, the first issue with the longest and with the shortest time to fix."""
    return stats.arg_extremes(_days(spark, folder), ["project"], "days", "key", ["updated", "key"])


SLOWEST_FASTEST_FIX_SQL = with_inputs(
    f"""SELECT project, arg_min(key, [-days::BIGINT, epoch(updated)::BIGINT]) AS max_key, max(days) AS max_days,
       arg_min(key, [days::BIGINT, epoch(updated)::BIGINT]) AS min_key, min(days) AS min_days
FROM (SELECT project, key, updated, {DAYS_SQL} AS days FROM fixed
      QUALIFY row_number() OVER (PARTITION BY project, days, updated ORDER BY key) = 1)
GROUP BY project"""
)


def time_to_fix_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Right-closed histogram of days to fix over the default edges."""
    return stats.histogram(_days(spark, folder), "days")


def time_to_fix_quartiles(spark: SparkSession, folder: str, n: int = 4) -> DataFrame:
    """Each fixed issue's quantile bucket of days to fix."""
    return stats.quantile_buckets(_days(spark, folder), "days", n).select(
        "project", "key", "days", "bucket"
    )


TIME_TO_FIX_QUARTILES_SQL = with_inputs(
    f""", d AS (SELECT project, key, {DAYS_SQL} AS days FROM fixed),
sorted AS (SELECT days, row_number() OVER (ORDER BY days) - 1 AS pos FROM d),
total AS (SELECT count(*) AS n FROM d),
bounds AS (SELECT i, (SELECT days FROM sorted WHERE pos = floor(i * (total.n - 1) / 4)) AS q
           FROM range(5) r(i), total)
SELECT project, key, days,
       CAST(least(greatest((SELECT count(*) FROM bounds WHERE q < d.days) - 1, 0), 3) AS INTEGER) AS bucket
FROM d"""
)


def rescale_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days to fix mapped from each project's [min, max] onto [0, 1]."""
    return stats.rescale_linear(_days(spark, folder), ["project"], "days").select(
        "project", "key", "days", "scaled"
    )


RESCALE_DAYS_SQL = with_inputs(
    f"""SELECT project, key, days,
       CASE WHEN hi > lo THEN (days - lo) / CAST(hi - lo AS DOUBLE) ELSE 0.5 END AS scaled
FROM (SELECT project, key, {DAYS_SQL} AS days,
             min({DAYS_SQL}) OVER (PARTITION BY project) AS lo,
             max({DAYS_SQL}) OVER (PARTITION BY project) AS hi FROM fixed)"""
)


def assignee_first_seen_index(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct assignees numbered by the position of their first fixed issue."""
    rows = fixed(tables(spark, folder)).where(F.col("assignee").isNotNull())
    indexed = stats.ordinal_index(rows, "assignee", ["updated", "project", "key"])
    return indexed.select(
        "assignee",
        "idx",
        F.col("first.updated").alias("first_updated"),
        F.col("first.key").alias("first_key"),
    )


ASSIGNEE_FIRST_SEEN_INDEX_SQL = with_inputs(
    """SELECT assignee, CAST(row_number() OVER (ORDER BY updated, project, key) - 1 AS INTEGER) AS idx,
       updated AS first_updated, key AS first_key
FROM (SELECT assignee, updated, project, key FROM fixed WHERE assignee IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY assignee ORDER BY updated, project, key) = 1)"""
)


def fix_time_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Per project, the calendar ticks spanning its fixed issues' update days."""
    return stats.time_grid(fixed(tables(spark, folder)), ["project"], "updated")


def stack_fixes_by_organization(spark: SparkSession, folder: str, offset: str = "zero") -> DataFrame:
    """Monthly matched fixed issues stacked by organization."""
    rows = matched(tables(spark, folder)).withColumn("month", F.trunc("updated", "month"))
    counts = rows.groupBy("month", "organization").agg(F.count(F.lit(1)).alias("y"))
    months = counts.agg(
        F.sequence(F.min("month"), F.max("month"), F.expr("INTERVAL 1 MONTH")).alias("xs")
    ).scalar()
    return stats.stack_series(counts, "month", "organization", "y", offset, xs=months).select(
        "month", "organization", "y", "y0"
    )


STACK_FIXES_BY_ORGANIZATION_SQL = with_inputs(
    """, c AS (SELECT date_trunc('month', updated) AS month, organization, count(*) AS y
           FROM matched GROUP BY 1, 2),
months AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
           FROM c),
layers AS (SELECT DISTINCT organization FROM c),
grid AS (SELECT m.month, l.organization, CAST(coalesce(c.y, 0) AS DOUBLE) AS y
         FROM months m CROSS JOIN layers l
         LEFT JOIN c ON c.month = m.month AND c.organization IS NOT DISTINCT FROM l.organization)
SELECT month, organization, y,
       coalesce(sum(y) OVER (PARTITION BY month ORDER BY organization ASC NULLS LAST
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS y0
FROM grid"""
)


def nest_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Fixed issues nested by project, then assignee, with sorted keys."""
    return reshape.nest(fixed(tables(spark, folder)), ["project", "assignee"], "key", ["assignees", "keys"])


NEST_ISSUES_SQL = with_inputs(
    """, per_assignee AS (
    SELECT project, assignee, list_sort(list(DISTINCT key)) AS keys FROM fixed GROUP BY project, assignee)
SELECT project, list({'assignee': assignee, 'keys': keys} ORDER BY assignee ASC NULLS LAST) AS assignees
FROM per_assignee GROUP BY project"""
)


def nest_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Matched fixed issues counted per organization, nested under the project."""
    return reshape.nest_rollup(
        matched(tables(spark, folder)), ["project", "organization"], ["organizations", "fixed_issues"]
    )


NEST_ROLLUP_SQL = with_inputs(
    """, per_org AS (
    SELECT project, organization, count(*) AS fixed_issues FROM matched GROUP BY project, organization)
SELECT project,
       list({'organization': organization, 'fixed_issues': fixed_issues} ORDER BY organization ASC NULLS LAST)
           AS organizations
FROM per_org GROUP BY project"""
)


def flatten_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """The nested project and organization counts back as one row per leaf."""
    return reshape.flatten(nest_rollup(spark, folder), ["organizations"])


FLATTEN_ROLLUP_SQL = with_inputs(
    "SELECT project, organization, count(*) AS fixed_issues FROM matched GROUP BY project, organization"
)


def _contributor_leaves(spark: SparkSession, folder: str) -> DataFrame:
    return (
        matched(tables(spark, folder))
        .groupBy("project", "organization", F.col("assignee").alias("username"))
        .agg(F.count(F.lit(1)).alias("value"))
    )


def contributor_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Tree of projects, organizations and contributors as a node table."""
    return reshape.hierarchy(
        _contributor_leaves(spark, folder), ["project", "organization", "username"], "value"
    )


def subtree_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Fix counts summed up the tree, with each node's share of its parent."""
    return reshape.subtree_totals(
        matched(tables(spark, folder)).withColumnRenamed("assignee", "username"),
        ["project", "organization", "username"],
    )


CONTRIBUTOR_LEAVES_SQL = """, leaves AS (
    SELECT project, organization, assignee AS username, count(*) AS value
    FROM matched GROUP BY project, organization, assignee)"""

CONTRIBUTOR_HIERARCHY_SQL = with_inputs(
    CONTRIBUTOR_LEAVES_SQL
    + """, nodes AS (
    SELECT [project, organization, username] AS path, value FROM leaves
    UNION ALL SELECT DISTINCT [project, organization], CAST(NULL AS BIGINT) FROM leaves
    UNION ALL SELECT DISTINCT [project], CAST(NULL AS BIGINT) FROM leaves
    UNION ALL SELECT CAST([] AS VARCHAR[]), CAST(NULL AS BIGINT))
SELECT path, CAST(len(path) AS INTEGER) AS depth,
       CASE WHEN len(path) > 0 THEN path[1:len(path) - 1] END AS parent,
       value, len(path) = 3 AS leaf
FROM nodes"""
)

SUBTREE_TOTALS_SQL = with_inputs(
    CONTRIBUTOR_LEAVES_SQL
    + """
SELECT [project, organization, username] AS path, 3 AS depth, value AS total,
       value / sum(value) OVER (PARTITION BY project, organization) AS share
FROM leaves
UNION ALL
SELECT [project, organization], 2, sum(value), sum(value) / sum(sum(value)) OVER (PARTITION BY project)
FROM leaves GROUP BY project, organization
UNION ALL
SELECT [project], 1, sum(value), sum(value) / sum(sum(value)) OVER () FROM leaves GROUP BY project
UNION ALL
SELECT CAST([] AS VARCHAR[]), 0, coalesce(sum(value), 0), 1.0 FROM leaves"""
)


def _links_and_attributes(spark: SparkSession, folder: str):
    t = tables(spark, folder)
    edges = graphs.links(fixed(t))
    users = attribute_organizations(normalize_users(t.directory_users), t.org_rules)
    attrs = users.select(
        F.col("username").alias("node"), "organization", F.col("email_domain").alias("domain")
    )
    return t, edges, attrs


def collaboration_degree(spark: SparkSession, folder: str) -> DataFrame:
    """Per user, the weight of reporter-to-assignee links touching it."""
    t = tables(spark, folder)
    nodes = t.directory_users.select(F.col("name").alias("node"))
    return graphs.weighted_degree(graphs.links(fixed(t)), nodes)


COLLABORATION_DEGREE_SQL = with_inputs(
    """, links AS (SELECT reporter AS src, assignee AS dst FROM fixed
               WHERE reporter IS NOT NULL AND assignee IS NOT NULL),
ends AS (SELECT src AS node FROM links UNION ALL SELECT dst FROM links),
nodes AS (SELECT name AS node FROM directory_users UNION SELECT node FROM ends)
SELECT n.node, (SELECT count(*) FROM ends e WHERE e.node = n.node) AS degree,
       n.node IN (SELECT name FROM directory_users) AS in_directory
FROM nodes n"""
)


def organization_link_rollup(spark: SparkSession, folder: str, directed: bool = True) -> DataFrame:
    """Links summed between groups of users sharing organization and domain."""
    _, edges, attrs = _links_and_attributes(spark, folder)
    return graphs.graph_rollup(edges, attrs, ["organization", "domain"], directed)


ORGANIZATION_LINK_ROLLUP_SQL = with_inputs(
    """SELECT s.organization AS src_organization, s.email_domain AS src_domain,
       d.organization AS dst_organization, d.email_domain AS dst_domain, count(*) AS weight
FROM fixed f LEFT JOIN attributed s ON f.reporter = s.username
             LEFT JOIN attributed d ON f.assignee = d.username
WHERE f.reporter IS NOT NULL AND f.assignee IS NOT NULL
GROUP BY 1, 2, 3, 4"""
)


def organization_matrix(spark: SparkSession, folder: str, dense: bool = False) -> DataFrame:
    """Symmetric link weights between pairs of organizations."""
    _, edges, attrs = _links_and_attributes(spark, folder)
    return graphs.adjacency_matrix(edges, attrs, "organization", dense)


ORGANIZATION_MATRIX_SQL = with_inputs(
    """, l AS (SELECT s.organization AS a, d.organization AS b
           FROM fixed f LEFT JOIN attributed s ON f.reporter = s.username
                        LEFT JOIN attributed d ON f.assignee = d.username
           WHERE f.reporter IS NOT NULL AND f.assignee IS NOT NULL)
SELECT r AS row_organization, c AS col_organization, count(*) AS weight FROM (
    SELECT a AS r, b AS c FROM l
    UNION ALL SELECT b, a FROM l WHERE a IS DISTINCT FROM b)
GROUP BY 1, 2"""
)


def monthly_fixes_by_project(spark: SparkSession, folder: str) -> DataFrame:
    """Per project and month, fixed issues and distinct assignees, gaps zero-filled."""
    return activity.monthly_fixes_by_project(fixed(tables(spark, folder)))


MONTHLY_FIXES_BY_PROJECT_SQL = with_inputs(
    """, m AS (SELECT project, CAST(date_trunc('month', updated) AS DATE) AS month, assignee FROM fixed),
c AS (SELECT project, month, count(*) AS fixed_issues, count(assignee) AS assigned,
             count(DISTINCT assignee) AS contributors FROM m GROUP BY 1, 2),
spine AS (SELECT project, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
          FROM c GROUP BY project)
SELECT s.project, s.month, coalesce(c.fixed_issues, 0) AS fixed_issues,
       coalesce(c.assigned, 0) AS assigned, coalesce(c.contributors, 0) AS contributors
FROM spine s LEFT JOIN c ON c.project IS NOT DISTINCT FROM s.project AND c.month = s.month"""
)


def contributor_activity_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many assignees fixed 1, 2 to 4, 5 to 16, ... issues."""
    return activity.contributor_activity_histogram(fixed(tables(spark, folder)))


CONTRIBUTOR_ACTIVITY_HISTOGRAM_SQL = with_inputs(
    """, per AS (SELECT assignee, count(*) AS n FROM fixed WHERE assignee IS NOT NULL GROUP BY 1),
bins AS (SELECT * FROM (VALUES (0, 0, 1), (1, 1, 4), (2, 4, 16), (3, 16, 64), (4, 64, 256),
                               (5, 256, 1024), (6, 1024, NULL)) v(bin, lower, upper))
SELECT CAST(b.bin AS INTEGER) AS bin, CAST(b.lower AS BIGINT) AS lower, CAST(b.upper AS BIGINT) AS upper,
       count(p.assignee) AS contributors, CAST(coalesce(sum(p.n), 0) AS BIGINT) AS fixed_issues
FROM bins b LEFT JOIN per p ON p.n > b.lower AND (b.upper IS NULL OR p.n <= b.upper)
GROUP BY 1, 2, 3"""
)


def contributor_tenure(spark: SparkSession, folder: str) -> DataFrame:
    """Per assignee: first and last fix, counts, projects and organization."""
    t = tables(spark, folder)
    facts = fixed(t)
    return activity.contributor_tenure(facts, contributors(t, facts))


CONTRIBUTOR_TENURE_SQL = with_inputs(
    """SELECT f.assignee, min(f.updated) AS first_fix, max(f.updated) AS last_fix, count(*) AS fixed_issues,
       count(DISTINCT f.project) AS projects,
       CAST(datediff('day', min(f.updated), max(f.updated)) AS INTEGER) AS active_days,
       any_value(c.organization) AS organization, bool_or(c.username IS NOT NULL) AS known
FROM fixed f LEFT JOIN contributors c ON f.assignee = c.username
WHERE f.assignee IS NOT NULL GROUP BY f.assignee"""
)


def new_contributors_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per project and month, assignees whose first fixed issue there falls in it."""
    return activity.new_contributors_by_month(fixed(tables(spark, folder)))


NEW_CONTRIBUTORS_BY_MONTH_SQL = with_inputs(
    """SELECT project, month, count(*) AS new_contributors, CAST(sum(n) AS BIGINT) AS their_fixed_issues
FROM (SELECT project, assignee, CAST(date_trunc('month', min(updated)) AS DATE) AS month, count(*) AS n
      FROM fixed WHERE assignee IS NOT NULL GROUP BY project, assignee)
GROUP BY project, month"""
)


def shared_contributors_between_projects(spark: SparkSession, folder: str) -> DataFrame:
    """For each pair of projects, assignees with fixed issues in both."""
    return activity.shared_contributors_between_projects(fixed(tables(spark, folder)))


SHARED_CONTRIBUTORS_BETWEEN_PROJECTS_SQL = with_inputs(
    """, pa AS (SELECT DISTINCT project, assignee FROM fixed WHERE assignee IS NOT NULL)
SELECT a.project AS project_a, b.project AS project_b, count(*) AS shared
FROM pa a JOIN pa b ON a.assignee = b.assignee AND a.project < b.project
GROUP BY 1, 2"""
)


def quarterly_top_contributors(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """Per project and quarter, the top ``n`` assignees."""
    return activity.quarterly_top_contributors(fixed(tables(spark, folder)), n)


QUARTERLY_TOP_CONTRIBUTORS_SQL = with_inputs(
    """SELECT * FROM (
    SELECT project, quarter, assignee, fixed_issues,
           CAST(row_number() OVER (PARTITION BY project, quarter ORDER BY fixed_issues DESC, assignee)
                AS INTEGER) AS rank
    FROM (SELECT project, CAST(date_trunc('quarter', updated) AS DATE) AS quarter, assignee,
                 count(*) AS fixed_issues
          FROM fixed WHERE assignee IS NOT NULL GROUP BY 1, 2, 3))
WHERE rank <= 3"""
)


def organization_share_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, each organization's count and share of matched fixed issues."""
    return activity.organization_share_by_month(matched(tables(spark, folder)))


ORGANIZATION_SHARE_BY_MONTH_SQL = with_inputs(
    """SELECT month, organization, fixed_issues,
       fixed_issues / sum(fixed_issues) OVER (PARTITION BY month) AS share
FROM (SELECT CAST(date_trunc('month', updated) AS DATE) AS month, organization, count(*) AS fixed_issues
      FROM matched GROUP BY 1, 2)"""
)


def contributor_activity_by_organization(spark: SparkSession, folder: str) -> DataFrame:
    """Per organization and month, active contributors and their fixed issues."""
    return activity.activity_by_organization(matched(tables(spark, folder)))


CONTRIBUTOR_ACTIVITY_BY_ORGANIZATION_SQL = with_inputs(
    """SELECT organization, CAST(date_trunc('month', updated) AS DATE) AS month,
       count(DISTINCT assignee) AS active_contributors, count(*) AS fixed_issues
FROM matched GROUP BY 1, 2"""
)


def reporter_assignee_pairs(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Per project, the ``n`` reporter and assignee pairs with most fixed issues."""
    return activity.reporter_assignee_pairs(fixed(tables(spark, folder)), n)


REPORTER_ASSIGNEE_PAIRS_SQL = with_inputs(
    """SELECT * FROM (
    SELECT project, reporter, assignee, fixed_issues,
           CAST(row_number() OVER (PARTITION BY project ORDER BY fixed_issues DESC, reporter, assignee)
                AS INTEGER) AS rank
    FROM (SELECT project, reporter, assignee, count(*) AS fixed_issues FROM fixed
          WHERE reporter IS NOT NULL AND assignee IS NOT NULL GROUP BY 1, 2, 3))
WHERE rank <= 5"""
)


def approx_unique_contributors(spark: SparkSession, folder: str) -> DataFrame:
    """Per project, exact assigned issues and estimated distinct assignees."""
    return approx.approx_unique_contributors(fixed(tables(spark, folder)))


def approx_fix_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per project, estimated median, 90th and 99th percentile days to fix."""
    return approx.approx_quantiles(_days(spark, folder), "project", "days")


def approx_heavy_assignees(spark: SparkSession, folder: str) -> DataFrame:
    """Assignees holding at least one percent of all assigned fixed issues."""
    return approx.heavy_assignees(fixed(tables(spark, folder)))


TIME_TO_FIX_HISTOGRAM_SQL = with_inputs(
    f""", d AS (SELECT {DAYS_SQL} AS days FROM fixed),
s AS (SELECT min(days) AS lo, max(days) AS hi, CAST(max(days) - min(days) AS DOUBLE) AS span FROM d),
b AS (SELECT lo, hi, span, power(10.0, floor(log10(span / 10))) AS base FROM s),
st AS (SELECT lo, hi, CASE WHEN 10 * base / span <= 0.15 THEN base * 10
                           WHEN 10 * base / span <= 0.35 THEN base * 5
                           WHEN 10 * base / span <= 0.75 THEN base * 2 ELSE base END AS step FROM b),
edges AS (SELECT row_number() OVER (ORDER BY k) - 1 AS bin, CAST(k AS DOUBLE) * step AS e
          FROM st, range(CAST(ceil(lo / step) AS BIGINT), CAST(floor(hi / step) AS BIGINT) + 1) r(k)),
binned AS (SELECT least(greatest((SELECT count(*) FROM edges WHERE e < d.days) - 1, 0),
                        (SELECT count(*) - 2 FROM edges)) AS bin FROM d)
SELECT CAST(a.bin AS INTEGER) AS bin, a.e AS lower, b.e AS upper, count(binned.bin) AS count,
       count(binned.bin) / (SELECT count(*) FROM d) AS probability
FROM edges a JOIN edges b ON b.bin = a.bin + 1 LEFT JOIN binned ON binned.bin = a.bin
GROUP BY 1, 2, 3"""
)
