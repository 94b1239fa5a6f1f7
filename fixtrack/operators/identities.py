"""Find the usernames that belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixtrack.functions.columns import strip_outer_space
from fixtrack.operators.components import connected_components


def merge_identities(fixed: DataFrame, directory: DataFrame) -> DataFrame:
    """``username``, ``person``, ``accounts`` and ``fixed_issues`` for each assignee.

    Accounts match by their username in lower case or by their email without outer
    white space in lower case; matches chain. ``person`` is the smallest username of the
    person. Accounts that share a value are all linked to the smallest of them, so a
    value that many accounts share costs a link for each, not one for each pair.
    """
    counts = fixed.where("assignee IS NOT NULL").groupBy(F.col("assignee").alias("username")).agg(F.count(F.lit(1)).alias("issues"))
    emails = directory.select(F.col("name").alias("username"), F.lower(strip_outer_space("email")).alias("email"))
    accounts = counts.join(emails, "username", "left")
    values = accounts.select("username", F.struct(F.lit("name").alias("of"), F.lower("username").alias("value")).alias("shared")).union(
        accounts.where("email <> ''").select("username", F.struct(F.lit("email").alias("of"), F.col("email").alias("value")).alias("shared"))
    )
    first = values.groupBy("shared").agg(F.min("username").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    links = values.join(first, "shared").where("username <> first").select("username", "first")
    members = connected_components(links).withColumnRenamed("node", "username")
    people = counts.join(members, "username", "left").withColumn("person", F.coalesce("component", "username"))
    totals = people.groupBy("person").agg(F.count(F.lit(1)).alias("accounts"), F.sum("issues").alias("fixed_issues"))
    return people.select("username", "person").join(totals, "person").select("username", "person", "accounts", "fixed_issues")
