"""Cleaning of raw tracker exports into fixed-issue facts.

Raw rows come from tracker exports with eleven columns (see
``fixtrack.sources.tables.RAW_ISSUE_COLUMNS``). The chain is

    configured source -> fixed predicate -> reject rule -> latest version -> facts

and each step is a plain DataFrame function so it composes with
``DataFrame.transform``.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fixtrack.functions.columns import (
    DEFAULT_SINCE,
    FIXED_RESOLUTION,
    FIXED_STATUSES,
    day_of,
    day_text,
    parse_id,
    start_of_day,
    with_label,
)

FACT_COLUMNS = ["project", "id", "key", "assignee", "reporter", "created", "updated"]

# Reasons a raw row cannot become a fact, in the order they are tested.
REJECT_REASONS = (
    "missing_project",
    "missing_key",
    "missing_id",
    "bad_id",
    "missing_created",
    "missing_updated",
)


def fixed_predicate(since: datetime.date | None = DEFAULT_SINCE) -> Column:
    """Closed or Resolved as Fixed, updated strictly after midnight of ``since``."""
    cond = F.col("status").isin(*FIXED_STATUSES) & (F.col("resolution") == FIXED_RESOLUTION)
    if since is not None:
        cond = cond & (F.col("updated") > start_of_day(since))
    return cond & F.col("updated").isNotNull()


def filter_fixed(raw: DataFrame, since: datetime.date | None = DEFAULT_SINCE) -> DataFrame:
    """Raw rows that are fixed and were updated after the start of ``since``."""
    return raw.where(fixed_predicate(since))


def reject_reason() -> Column:
    """First reason that keeps a raw row from becoming a fact, NULL if none."""
    return (
        F.when(F.col("project").isNull(), "missing_project")
        .when(F.col("key").isNull(), "missing_key")
        .when(F.col("id").isNull(), "missing_id")
        .when(parse_id("id").isNull(), "bad_id")
        .when(F.col("created").isNull(), "missing_created")
        .when(F.col("updated").isNull(), "missing_updated")
    )


def split_rejects(raw: DataFrame) -> DataFrame:
    """Every raw row with ``reject_reason`` (NULL for an accepted row)."""
    return raw.withColumn("reject_reason", reject_reason())


def accepted_rows(raw: DataFrame) -> DataFrame:
    # Plain null tests reach the scan. They also make both sides of a join on project read alike,
    # so that Spark shuffles the issues once.
    keyed = F.col("project").isNotNull() & F.col("key").isNotNull()
    return raw.where(keyed & reject_reason().isNull())


def rejected_rows(raw: DataFrame) -> DataFrame:
    return split_rejects(raw).where(F.col("reject_reason").isNotNull())


def to_facts(df: DataFrame) -> DataFrame:
    """Project raw rows to the seven typed fact columns."""
    return df.select(
        "project",
        parse_id("id").alias("id"),
        "key",
        "assignee",
        "reporter",
        day_of("created").alias("created"),
        day_of("updated").alias("updated"),
    )


normalize_issues = to_facts


def version_order() -> list[Column]:
    """Order that puts the surviving version of an issue first."""
    return [
        F.col("updated").desc(),
        F.col("fetched_at").desc(),
        F.col("assignee").asc_nulls_last(),
        F.col("reporter").asc_nulls_last(),
        F.col("id_value").asc_nulls_last(),
    ]


def latest_versions(accepted: DataFrame, keys: tuple[str, ...] = ("project", "key")) -> DataFrame:
    """Keep one row per issue: the latest update, then the latest fetch.

    Rows are hash-partitioned on the issue key; the row-number filter lets
    Spark cut each partition to one row per key before and after the shuffle.
    A single issue never holds more than its handful of fetches, so no key is
    hot even when a project or an assignee is.
    """
    w = Window.partitionBy(*keys).orderBy(*version_order())
    return (
        accepted.withColumn("id_value", parse_id("id"))
        .withColumn("_version", F.row_number().over(w))
        .where(F.col("_version") == 1)
        .drop("_version", "id_value")
    )


def from_configured_sources(raw: DataFrame, sources: DataFrame) -> DataFrame:
    """Raw rows whose source is a configured source name."""
    return raw.join(sources.select(F.col("name").alias("source")), "source", "left_semi")


def qualifying_rows(
    raw: DataFrame, sources: DataFrame, since: datetime.date | None = DEFAULT_SINCE
) -> DataFrame:
    """Rows of configured sources that are fixed after ``since`` (copies kept)."""
    return filter_fixed(from_configured_sources(raw, sources), since)


def fixed_issue_versions(
    raw: DataFrame, sources: DataFrame, since: datetime.date | None = DEFAULT_SINCE
) -> DataFrame:
    """Surviving raw row of every accepted fixed issue (all eleven columns)."""
    return latest_versions(accepted_rows(qualifying_rows(raw, sources, since)))


def fixed_issues(
    raw: DataFrame, sources: DataFrame, since: datetime.date | None = DEFAULT_SINCE
) -> DataFrame:
    """One fact row per fixed issue, keyed by (project, key)."""
    return to_facts(fixed_issue_versions(raw, sources, since))


def accepted_facts(raw: DataFrame, since: datetime.date | None = DEFAULT_SINCE) -> DataFrame:
    """Facts of every accepted fixed row, copies and older fetches included."""
    return to_facts(accepted_rows(filter_fixed(raw, since)))


def coerce_usernames(raw: DataFrame, label: str | None = "None") -> DataFrame:
    """Assignee and reporter as text, a missing user written as ``label``."""
    return raw.select(
        "project",
        "key",
        with_label("assignee", label).alias("assignee_text"),
        with_label("reporter", label).alias("reporter_text"),
    )


def issue_dates(raw: DataFrame) -> DataFrame:
    """Creation and update days, as dates and as YYYY-MM-DD text."""
    return raw.select(
        "project",
        "key",
        day_of("created").alias("created_day"),
        day_of("updated").alias("updated_day"),
        day_text(day_of("created")).alias("created_text"),
        day_text(day_of("updated")).alias("updated_text"),
    )


def filter_period(fixed: DataFrame, since: datetime.date | None = DEFAULT_SINCE) -> DataFrame:
    """Fixed issues updated on or after ``since`` (the cutoff day included)."""
    if since is None:
        return fixed
    return fixed.where(F.col("updated") >= F.lit(since))


def list_fixed_issues(fixed: DataFrame, since: datetime.date | None = DEFAULT_SINCE) -> DataFrame:
    """Project, key, assignee and day of the period's fixed issues."""
    return filter_period(fixed, since).select("project", "key", "assignee", "updated")


def days_to_fix(fixed: DataFrame) -> DataFrame:
    """Adds ``days``: update day minus creation day (may be negative)."""
    return fixed.withColumn("days", F.datediff("updated", "created"))
