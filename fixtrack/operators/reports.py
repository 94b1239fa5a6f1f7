"""The dashboard reports and the checks around them.

Counts are pre-aggregated per (project, assignee) before any join or
distinct count: a hot assignee or project then costs one row per map task
instead of one row per issue, and the contributor join sees few rows.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fixtrack.functions.columns import DEFAULT_SINCE
from fixtrack.operators.issues import filter_period, list_fixed_issues
from fixtrack.operators.ordering import group_row_number


def per_project_assignee(fixed: DataFrame) -> DataFrame:
    """Row count per (project, assignee); the NULL assignee is a group."""
    return fixed.groupBy("project", "assignee").agg(F.count(F.lit(1)).alias("_n"))


def contributor_totals(fixed: DataFrame, since: datetime.date | None = DEFAULT_SINCE) -> DataFrame:
    """Assigned fixed issues and distinct assignees in the period (one row)."""
    per = (
        filter_period(fixed, since)
        .where(F.col("assignee").isNotNull())
        .groupBy("assignee")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return per.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_issues"),
        F.count("assignee").alias("unique_contributors"),
    )


def legacy_none_totals(fixed: DataFrame, since: datetime.date | None = DEFAULT_SINCE) -> DataFrame:
    """Totals with every missing assignee counted as the text None."""
    labelled = fixed.withColumn("assignee", F.coalesce("assignee", F.lit("None")))
    return contributor_totals(labelled, since)


def totals_by_project(fixed: DataFrame, since: datetime.date | None = DEFAULT_SINCE) -> DataFrame:
    """Per project: assigned fixed issues and distinct assignees in the period."""
    per = per_project_assignee(filter_period(fixed, since))
    return per.groupBy("project").agg(
        F.sum(F.when(F.col("assignee").isNotNull(), F.col("_n")).otherwise(0))
        .cast("bigint")
        .alias("total_issues"),
        F.count("assignee").alias("unique_contributors"),
    )


def _matched_counts(fixed: DataFrame, contributors: DataFrame) -> DataFrame:
    per = per_project_assignee(fixed.where(F.col("assignee").isNotNull()))
    c = contributors.select("username", "full_name", "organization")
    return per.join(c, per["assignee"] == c["username"], "inner")


def totals_by_organization(
    fixed: DataFrame, contributors: DataFrame, since: datetime.date | None = DEFAULT_SINCE
) -> DataFrame:
    """Per project and organization: matched fixed issues and contributors."""
    m = _matched_counts(filter_period(fixed, since), contributors)
    return (
        m.groupBy("project", "organization")
        .agg(
            F.sum("_n").cast("bigint").alias("total_issues"),
            F.count_distinct("assignee").alias("unique_contributors"),
        )
        .orderBy(F.col("project").asc_nulls_last())
    )


def order_by_project(report: DataFrame) -> DataFrame:
    return report.orderBy(F.col("project").asc_nulls_last())


def issues_per_contributor(fixed: DataFrame, contributors: DataFrame) -> DataFrame:
    """Fixed issues per (project, full_name, organization), no cutoff."""
    m = _matched_counts(fixed, contributors)
    return m.groupBy("project", "full_name", "organization").agg(
        F.sum("_n").cast("bigint").alias("fixed_issues")
    )


def contributor_rank_order() -> list[Column]:
    return [
        F.col("fixed_issues").desc(),
        F.col("full_name").asc_nulls_last(),
        F.col("organization").asc_nulls_last(),
    ]


def rank_contributors(per_contributor: DataFrame) -> DataFrame:
    """Number contributor groups per project by falling count, fixed tie-break.

    The groups of a large project are ranked in many tasks.
    """
    ranked = group_row_number(per_contributor, ["project"], contributor_rank_order(), "rank")
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def top_contributors(per_contributor: DataFrame, n: int = 5) -> DataFrame:
    """Top ``n`` contributor groups of each project (rank not returned)."""
    w = Window.partitionBy("project").orderBy(*contributor_rank_order())
    return (
        per_contributor.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("project", "full_name", "organization", "fixed_issues")
    )


REPORT_SORT_COLUMNS = ("project", "full_name", "organization", "fixed_issues")


def sort_report(top: DataFrame, column: str = "project", direction: str = "asc") -> DataFrame:
    """Order the top-contributor report by one column, NULLs last either way."""
    if column not in REPORT_SORT_COLUMNS:
        raise ValueError(f"cannot sort by {column!r}; choose one of {REPORT_SORT_COLUMNS}")
    if direction not in ("asc", "desc"):
        raise ValueError("direction must be 'asc' or 'desc'")
    first = F.col(column).asc_nulls_last() if direction == "asc" else F.col(column).desc_nulls_last()
    rest = [
        F.col("project").asc_nulls_last(),
        F.col("fixed_issues").desc_nulls_last(),
        F.col("full_name").asc_nulls_last(),
        F.col("organization").asc_nulls_last(),
    ]
    return top.orderBy(first, *rest)


def organization_share(by_org: DataFrame) -> DataFrame:
    """Each organization's share of its project's matched fixed issues."""
    w = Window.partitionBy("project")
    return by_org.select(
        "project",
        "organization",
        "total_issues",
        F.try_divide(F.col("total_issues").cast("double"), F.sum("total_issues").over(w)).alias("share"),
    )


def unknown_assignee_impact(fixed: DataFrame, directory: DataFrame) -> DataFrame:
    """Per project, fixed issues the organization reports lose, and why."""
    per = per_project_assignee(fixed)
    names = directory.select(F.col("name").alias("_name"), F.lit(True).alias("_known")).distinct()
    flagged = per.join(names, per["assignee"] == names["_name"], "left")
    out = flagged.groupBy("project").agg(
        F.sum("_n").cast("bigint").alias("fixed_issues"),
        F.sum(F.when(F.col("assignee").isNull(), F.col("_n")).otherwise(0)).cast("bigint").alias("unassigned"),
        F.sum(
            F.when(F.col("assignee").isNotNull() & F.col("_known").isNull(), F.col("_n")).otherwise(0)
        ).cast("bigint").alias("unknown"),
    )
    return out.select(
        "project",
        "fixed_issues",
        "unassigned",
        "unknown",
        (F.col("fixed_issues") - F.col("unassigned") - F.col("unknown")).alias("kept"),
        F.try_divide(
            (F.col("unassigned") + F.col("unknown")).cast("double"), F.col("fixed_issues")
        ).alias("lost_share"),
    )


def snapshot_counts(
    fixed: DataFrame,
    contributors: DataFrame,
    since: datetime.date | None = DEFAULT_SINCE,
    n: int = 5,
) -> DataFrame:
    """One row of cross-report totals for one snapshot of the two tables."""
    parts = [
        ("listed_issues", list_fixed_issues(fixed, since).agg(F.count(F.lit(1)).alias("v"))),
        ("assigned_issues", contributor_totals(fixed, since).select(F.col("total_issues").alias("v"))),
        ("project_sum", totals_by_project(fixed, since).agg(F.sum("total_issues").alias("v"))),
        (
            "organization_sum",
            totals_by_organization(fixed, contributors, since).agg(F.sum("total_issues").alias("v")),
        ),
        (
            "top_rows",
            top_contributors(issues_per_contributor(fixed, contributors), n).agg(
                F.count(F.lit(1)).alias("v")
            ),
        ),
    ]
    stacked = None
    for name, df in parts:
        one = df.select(F.lit(name).alias("metric"), F.coalesce(F.col("v").cast("bigint"), F.lit(0)).alias("v"))
        stacked = one if stacked is None else stacked.unionByName(one)
    return stacked.agg(
        *[F.max(F.when(F.col("metric") == name, F.col("v"))).alias(name) for name, _ in parts]
    )


def per_source_counts(
    rows: DataFrame, sources: DataFrame, aggs: Sequence[Column], zero: Sequence[str]
) -> DataFrame:
    """Aggregate per source and give every configured source a row."""
    per = rows.groupBy("source").agg(*aggs)
    names = sources.select(F.col("name").alias("source"))
    out = names.join(per, "source", "left")
    for c in zero:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0).cast("bigint")))
    return out
