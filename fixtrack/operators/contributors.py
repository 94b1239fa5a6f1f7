"""Contributor dimension: directory lookup, normalization and organizations.

The dimension is derived from the fixed issues: each distinct assignee is
looked up in the user directory once, the profile is projected to a
contributor row, and ordered rules attach an organization.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixtrack.functions.columns import email_domain

CONTRIBUTOR_COLUMNS = ["username", "full_name", "email", "email_domain", "organization"]


def distinct_assignees(fixed: DataFrame) -> DataFrame:
    """Each assignee value once; NULL is a row of its own when present."""
    return fixed.select("assignee").distinct()


def _known_assignees(fixed: DataFrame) -> DataFrame:
    return fixed.where(F.col("assignee").isNotNull()).select("assignee").distinct()


def lookup_users(fixed: DataFrame, directory: DataFrame) -> DataFrame:
    """Directory profile of every distinct assignee found, one per username."""
    wanted = _known_assignees(fixed).withColumnRenamed("assignee", "name")
    return directory.join(wanted, "name", "left_semi").select("name", "fullname", "email")


def lookup_misses(fixed: DataFrame, directory: DataFrame) -> DataFrame:
    """Distinct assignees the directory does not know."""
    return _known_assignees(fixed).join(
        directory.select(F.col("name").alias("assignee")), "assignee", "left_anti"
    )


def normalize_users(directory: DataFrame) -> DataFrame:
    """Directory entries as contributor rows (without an organization)."""
    return directory.select(
        F.col("name").alias("username"),
        F.col("fullname").alias("full_name"),
        "email",
        email_domain("email").alias("email_domain"),
    )


def email_domains(directory: DataFrame) -> DataFrame:
    return directory.select("name", "email", email_domain("email").alias("email_domain"))


def _with_organization(users: DataFrame) -> DataFrame:
    if "organization" in users.columns:
        return users
    return users.withColumn("organization", F.lit(None).cast("string"))


def assign_org_by_domain(users: DataFrame, domains: Sequence[str], organization: str) -> DataFrame:
    """Set ``organization`` where the email domain is one of ``domains`` exactly."""
    users = _with_organization(users)
    return users.withColumn(
        "organization",
        F.when(F.col("email_domain").isin(*domains), F.lit(organization)).otherwise(
            F.col("organization")
        ),
    )


def assign_org_by_name(users: DataFrame, usernames: Sequence[str], organization: str) -> DataFrame:
    """Set ``organization`` where the username is one of ``usernames`` exactly."""
    users = _with_organization(users)
    return users.withColumn(
        "organization",
        F.when(F.col("username").isin(*usernames), F.lit(organization)).otherwise(
            F.col("organization")
        ),
    )


def best_rules(rules: DataFrame) -> DataFrame:
    """One rule per (match_on, match_value): greatest priority, then organization."""
    return rules.groupBy("match_on", "match_value").agg(
        F.max(F.struct("priority", "organization")).alias("rule")
    )


def attribute_organizations(users: DataFrame, rules: DataFrame) -> DataFrame:
    """Organization from the matching rule of greatest priority, whatever its kind.

    Equal to applying the rules one at a time in ascending priority, each
    overwriting the last; at equal priority the greatest organization text
    wins. Rules are reduced to one per match value first, so each user joins
    at most one domain rule and one username rule. The rule table is tiny and
    adaptive execution broadcasts it after measuring it.
    """
    best = best_rules(rules)
    by_domain = best.where(F.col("match_on") == "email_domain").select(
        F.col("match_value").alias("_domain"), F.col("rule").alias("_by_domain")
    )
    by_name = best.where(F.col("match_on") == "username").select(
        F.col("match_value").alias("_name"), F.col("rule").alias("_by_name")
    )
    base = users.drop("organization") if "organization" in users.columns else users
    joined = base.join(by_domain, base["email_domain"] == by_domain["_domain"], "left").join(
        by_name, base["username"] == by_name["_name"], "left"
    )
    return joined.withColumn(
        "organization", F.greatest("_by_domain", "_by_name").getField("organization")
    ).drop("_domain", "_by_domain", "_name", "_by_name")


def build_contributors(fixed: DataFrame, directory: DataFrame, rules: DataFrame) -> DataFrame:
    """Contributor rows for every assignee the directory knows, with organization."""
    users = normalize_users(lookup_users(fixed, directory))
    return attribute_organizations(users, rules).select(*CONTRIBUTOR_COLUMNS)


def load_contributor_rows(fixed: DataFrame, directory: DataFrame) -> DataFrame:
    """Contributor rows with the organization left empty."""
    return normalize_users(lookup_users(fixed, directory)).withColumn(
        "organization", F.lit(None).cast("string")
    )


def join_contributors(fixed: DataFrame, contributors: DataFrame) -> DataFrame:
    """Fixed issues with the contributor's name and organization, exact match."""
    c = contributors.select("username", "full_name", "organization")
    return fixed.join(c, fixed["assignee"] == c["username"], "inner").select(
        "project", "key", "assignee", "updated", "full_name", "organization"
    )


def unknown_assignees(fixed: DataFrame, directory: DataFrame) -> DataFrame:
    """Assignees unknown to the directory, with their fixed-issue counts.

    Counting per assignee first means the anti-join sees one row per
    assignee, however many issues a hot assignee holds.
    """
    counts = (
        fixed.where(F.col("assignee").isNotNull())
        .groupBy("assignee")
        .agg(F.count(F.lit(1)).alias("fixed_issues"))
    )
    return counts.join(directory.select(F.col("name").alias("assignee")), "assignee", "left_anti")


# Reasons an address cannot give a proper domain, in the order they are tested.
EMAIL_PROBLEMS = ("missing", "no_at", "many_at", "empty_domain", "outer_space", "upper_domain")


def invalid_contributor_emails(contributors: DataFrame) -> DataFrame:
    """Contributors whose email cannot yield a proper domain, first reason first."""
    e = F.col("email")
    ats = F.size(F.split(e, "@", -1)) - 1
    domain = email_domain(e)
    reason = (
        F.when(e.isNull(), "missing")
        .when(ats == 0, "no_at")
        .when(ats >= 2, "many_at")
        .when(domain == "", "empty_domain")
        .when(e.rlike(r"^\s|\s$"), "outer_space")
        .when(domain != F.lower(domain), "upper_domain")
    )
    return (
        contributors.select("username", "email", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )
