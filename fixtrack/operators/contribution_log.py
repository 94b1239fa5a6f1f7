"""The contribution log: a separate record of fixes credited by full name.

The log has no usernames and spells organizations its own way, so it is kept
as its own table and only compared with the tracker through name keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fixtrack.functions.columns import strip_outer_space


def load_contribution_log(log: DataFrame) -> DataFrame:
    """Every log row as delivered, the empty organization read as NULL."""
    return log.select(
        "key",
        "full_name",
        "fixed_on",
        F.when(F.col("organization") != "", F.col("organization")).alias("organization"),
    )


def organization_key(c: str | Column) -> Column:
    """Lower-cased organization with everything but letters and digits removed."""
    k = F.regexp_replace(F.lower(F.col(c) if isinstance(c, str) else c), r"[^\p{L}\p{N}]", "")
    return F.when(k != "", k)


def name_key(c: str | Column) -> Column:
    """A full name with outer white space removed, lower-cased."""
    return F.lower(strip_outer_space(c))


def organization_at_fix(fixed: DataFrame, contributors: DataFrame, directory: DataFrame, log: DataFrame) -> DataFrame:
    """Credits each known contributor's issues to the organization the log last named for them by the day of the fix.

    ``basis`` says where the organization comes from: ``log``; ``rules``, where the log has nothing by then or
    the name belongs to several people; or ``none``. Issues and log meet as days per person, so a person's
    part is as long as the calendar at most, however many issues they have.
    """
    people = directory.groupBy(name_key("fullname").alias("name_key")).agg(F.count_distinct("name").alias("namesakes"))
    unique = people.where("namesakes = 1 AND name_key <> ''").select("name_key")
    known = contributors.select("username", name_key("full_name").alias("name_key"), F.col("organization").alias("by_rules"))
    issues = fixed.select("project", "key", "assignee", "updated").join(known, F.col("assignee") == F.col("username"))
    asked = issues.select("name_key", F.col("updated").alias("day"), F.lit(None).cast("string").alias("organization")).distinct()
    entries = log.where(strip_outer_space("organization") != "").select(name_key("full_name").alias("name_key"), F.col("fixed_on").alias("day"), "organization")
    days = asked.unionByName(entries).join(unique, "name_key", "left_semi")
    days = days.groupBy("name_key", "day").agg(F.min("organization").alias("organization"))
    so_far = Window.partitionBy("name_key").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    credited = days.select("name_key", F.col("day").alias("updated"), F.last("organization", ignorenulls=True).over(so_far).alias("by_log"))
    return issues.join(credited, ["name_key", "updated"], "left").select(
        "project",
        "key",
        "assignee",
        "updated",
        F.coalesce("by_log", "by_rules").alias("organization"),
        F.when(F.col("by_log").isNotNull(), "log").when(F.col("by_rules").isNotNull(), "rules").otherwise("none").alias("basis"),
    )


def log_totals_by_organization(log: DataFrame) -> DataFrame:
    """Log entries per organization, spellings that differ in case or punctuation merged."""
    return (
        log.withColumn("org_key", organization_key("organization"))
        .groupBy("org_key")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.count_distinct("key").alias("distinct_keys"),
            F.count_distinct(name_key("full_name")).alias("people"),
            F.min("fixed_on").alias("first_fix"),
            F.max("fixed_on").alias("last_fix"),
        )
    )


def reconcile_log_with_tracker(log: DataFrame, contributors: DataFrame, fixed: DataFrame) -> DataFrame:
    """Per log name key: log entries, namesake contributors and their tracker fixes."""
    entries = (
        log.where(F.col("full_name").isNotNull())
        .groupBy(name_key("full_name").alias("name_key"))
        .agg(F.count(F.lit(1)).alias("log_entries"))
    )
    fixes = (
        fixed.where(F.col("assignee").isNotNull())
        .groupBy("assignee")
        .agg(F.count(F.lit(1)).alias("_fixed"))
    )
    people = (
        contributors.where(F.col("full_name").isNotNull())
        .select(name_key("full_name").alias("name_key"), "username")
        .join(fixes, F.col("username") == F.col("assignee"), "left")
        .groupBy("name_key")
        .agg(
            F.count_distinct("username").alias("contributors"),
            F.coalesce(F.sum("_fixed"), F.lit(0)).cast("bigint").alias("tracker_fixed"),
        )
    )
    out = entries.join(people, "name_key", "left")
    return out.select(
        "name_key",
        "log_entries",
        F.coalesce("contributors", F.lit(0).cast("bigint")).alias("contributors"),
        F.coalesce("tracker_fixed", F.lit(0).cast("bigint")).alias("tracker_fixed"),
        (F.coalesce("contributors", F.lit(0)) >= 1).alias("matched"),
    )
