"""Activity analyses over the fixed issues: series, tenure, pairs and ranks.

All of them start by counting per (project, assignee, ...) so that a hot
assignee or project shrinks to one row per map task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Right-closed bin edges for issues per contributor; the last bin is open.
ACTIVITY_EDGES = (0, 1, 4, 16, 64, 256, 1024)


def month_of(c: str) -> F.Column:
    return F.trunc(F.col(c), "month")


def monthly_fixes_by_project(fixed: DataFrame) -> DataFrame:
    """Per project and month: fixed issues, assigned ones, distinct assignees.

    Months between a project's first and last month with no issue appear
    with zeros: each month is followed by the empty ones before the next.
    """
    per = (
        fixed.withColumn("month", month_of("updated"))
        .groupBy("project", "month", "assignee")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    counts = per.groupBy("project", "month").agg(
        F.sum("_n").cast("bigint").alias("fixed_issues"),
        F.sum(F.when(F.col("assignee").isNotNull(), F.col("_n")).otherwise(0)).cast("bigint").alias("assigned"),
        F.count("assignee").alias("contributors"),
    )
    following = F.lead("month").over(Window.partitionBy("project").orderBy("month"))
    until = F.coalesce(F.add_months(following, -1), F.col("month"))
    months = F.sequence(F.col("month"), F.col("_until"), F.expr("INTERVAL 1 MONTH"))
    filled = counts.withColumn("_until", until).withColumn("_month", F.explode(months))
    return filled.select(
        "project",
        F.col("_month").alias("month"),
        *[
            F.when(F.col("_month") == F.col("month"), F.col(c)).otherwise(F.lit(0).cast("bigint")).alias(c)
            for c in ("fixed_issues", "assigned", "contributors")
        ],
    )


def assignee_counts(fixed: DataFrame) -> DataFrame:
    return (
        fixed.where(F.col("assignee").isNotNull())
        .groupBy("assignee")
        .agg(F.count(F.lit(1)).alias("fixed_issues"))
    )


def contributor_activity_histogram(fixed: DataFrame, edges: tuple[int, ...] = ACTIVITY_EDGES) -> DataFrame:
    """How many contributors fall in each right-closed bin of issues fixed."""
    edge_arr = F.array(*[F.lit(e).cast("bigint") for e in edges])
    counts = assignee_counts(fixed).withColumn(
        "bin", (F.size(F.filter(edge_arr, lambda e: e < F.col("fixed_issues"))) - 1).cast("int")
    )
    per_bin = counts.groupBy("bin").agg(
        F.count(F.lit(1)).alias("contributors"), F.sum("fixed_issues").cast("bigint").alias("fixed_issues")
    )
    bins = fixed.sparkSession.createDataFrame(
        [(i, edges[i], edges[i + 1] if i + 1 < len(edges) else None) for i in range(len(edges))],
        "bin int, lower bigint, upper bigint",
    )
    out = bins.join(per_bin, "bin", "left")
    return out.select(
        "bin",
        "lower",
        "upper",
        F.coalesce("contributors", F.lit(0).cast("bigint")).alias("contributors"),
        F.coalesce("fixed_issues", F.lit(0).cast("bigint")).alias("fixed_issues"),
    )


def contributor_tenure(fixed: DataFrame, contributors: DataFrame) -> DataFrame:
    """First and last fix, counts, projects and organization per assignee."""
    per = (
        fixed.where(F.col("assignee").isNotNull())
        .groupBy("assignee", "project")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.min("updated").alias("_first"),
            F.max("updated").alias("_last"),
        )
    )
    tenure = per.groupBy("assignee").agg(
        F.min("_first").alias("first_fix"),
        F.max("_last").alias("last_fix"),
        F.sum("_n").cast("bigint").alias("fixed_issues"),
        F.count(F.lit(1)).alias("projects"),
    )
    c = contributors.select(F.col("username"), F.col("organization"))
    out = tenure.join(c, tenure["assignee"] == c["username"], "left")
    return out.select(
        "assignee",
        "first_fix",
        "last_fix",
        "fixed_issues",
        "projects",
        F.datediff("last_fix", "first_fix").alias("active_days"),
        "organization",
        F.col("username").isNotNull().alias("known"),
    )


def new_contributors_by_month(fixed: DataFrame) -> DataFrame:
    """Per project and month, assignees whose first issue there falls in it."""
    per = (
        fixed.where(F.col("assignee").isNotNull())
        .groupBy("project", "assignee")
        .agg(F.trunc(F.min("updated"), "month").alias("month"), F.count(F.lit(1)).alias("_n"))
    )
    return per.groupBy("project", "month").agg(
        F.count(F.lit(1)).alias("new_contributors"),
        F.sum("_n").cast("bigint").alias("their_fixed_issues"),
    )


def shared_contributors_between_projects(fixed: DataFrame) -> DataFrame:
    """For each pair of projects, assignees with fixed issues in both.

    Assignees are grouped by the set of projects they touched first, so pairs
    are formed once per distinct project set rather than once per assignee;
    a set holds at most one entry per project.
    """
    project_sets = (
        fixed.where(F.col("assignee").isNotNull())
        .select("assignee", "project")
        .distinct()
        .groupBy("assignee")
        .agg(F.array_sort(F.collect_list("project")).alias("_projects"))
        .groupBy("_projects")
        .agg(F.count(F.lit(1)).alias("_assignees"))
    )
    indexed = project_sets.select("_projects", "_assignees", F.posexplode("_projects").alias("_i", "project_a"))
    pairs = indexed.select(
        "project_a",
        "_assignees",
        F.explode(F.slice("_projects", F.col("_i") + 2, F.size("_projects"))).alias("project_b"),
    )
    return pairs.groupBy("project_a", "project_b").agg(F.sum("_assignees").cast("bigint").alias("shared"))


def _top_per_group(counts: DataFrame, groups: list[str], order: list, n: int) -> DataFrame:
    w = Window.partitionBy(*groups).orderBy(*order)
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def quarterly_top_contributors(fixed: DataFrame, n: int = 3) -> DataFrame:
    """Top ``n`` assignees per project and calendar quarter."""
    counts = (
        fixed.where(F.col("assignee").isNotNull())
        .withColumn("quarter", F.trunc("updated", "quarter"))
        .groupBy("project", "quarter", "assignee")
        .agg(F.count(F.lit(1)).alias("fixed_issues"))
    )
    return _top_per_group(
        counts, ["project", "quarter"], [F.col("fixed_issues").desc(), F.col("assignee").asc()], n
    ).select("project", "quarter", "assignee", "fixed_issues", "rank")


def reporter_assignee_pairs(fixed: DataFrame, n: int = 5) -> DataFrame:
    """Per project, the reporter and assignee pairs with most fixed issues."""
    counts = (
        fixed.where(F.col("reporter").isNotNull() & F.col("assignee").isNotNull())
        .groupBy("project", "reporter", "assignee")
        .agg(F.count(F.lit(1)).alias("fixed_issues"))
    )
    return _top_per_group(
        counts,
        ["project"],
        [F.col("fixed_issues").desc(), F.col("reporter").asc(), F.col("assignee").asc()],
        n,
    ).select("project", "reporter", "assignee", "fixed_issues", "rank")


def organization_share_by_month(joined: DataFrame) -> DataFrame:
    """Per month, each organization's count and share of matched fixed issues."""
    counts = (
        joined.withColumn("month", month_of("updated"))
        .groupBy("month", "organization")
        .agg(F.count(F.lit(1)).alias("fixed_issues"))
    )
    w = Window.partitionBy("month")
    return counts.withColumn(
        "share", F.try_divide(F.col("fixed_issues").cast("double"), F.sum("fixed_issues").over(w))
    )


def activity_by_organization(joined: DataFrame) -> DataFrame:
    """Per organization and month, contributors with a fixed issue and their fixed issues.

    Rows are counted per (organization, month, assignee) first, so a
    contributor with many fixes reaches the second shuffle as one row per
    map task. Contributors without an organization form the NULL group.
    """
    per_person = (
        joined.withColumn("month", month_of("updated"))
        .groupBy("organization", "month", "assignee")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return per_person.groupBy("organization", "month").agg(
        F.count(F.lit(1)).alias("active_contributors"),
        F.sum("_n").cast("bigint").alias("fixed_issues"),
    )
