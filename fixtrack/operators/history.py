"""How issues changed over time: periods, reopened issues and restated figures."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fixtrack.functions.columns import DEFAULT_SINCE, FIXED_RESOLUTION, FIXED_STATUSES, day_of
from fixtrack.operators.issues import accepted_rows, from_configured_sources, parse_id, qualifying_rows, version_order
from fixtrack.sources.storage import merge_latest, stored

KEYS = ["project", "key"]
STATE = ["status", "resolution", "assignee"]


def delivered_versions(raw: DataFrame, sources: DataFrame) -> DataFrame:
    """What configured sources delivered of each issue, whatever its status; one version per update time."""
    rows = from_configured_sources(raw, sources).where("project IS NOT NULL AND key IS NOT NULL")
    return latest_per_update(rows.select(*KEYS, "updated", "fetched_at", *STATE))


def latest_per_update(versions: DataFrame) -> DataFrame:
    """Of several versions with one update time: the latest fetch, then the smallest state."""
    order = [F.desc("fetched_at"), *[F.asc_nulls_last(c) for c in STATE]]
    return merge_latest(versions, [*KEYS, "updated"], order)


def gather_versions(versions: DataFrame) -> DataFrame:
    """One row per issue with its ``versions`` in order of their update; an issue has a handful."""
    version = F.struct("updated", "fetched_at", *STATE)
    return versions.groupBy(*KEYS).agg(F.array_sort(F.collect_list(version)).alias("versions"))


def periods(issues: DataFrame) -> DataFrame:
    """The dated periods of each issue of :func:`gather_versions`; neighbouring versions in one state are one period."""
    state = lambda v: F.struct(*[v[c] for c in STATE])
    starts = F.filter("versions", lambda v, i: (i == 0) | ~state(v).eqNullSafe(state(F.get("versions", i - 1))))
    rows = issues.select(*KEYS, starts.alias("starts")).select(*KEYS, "starts", F.posexplode("starts").alias("at", "version"))
    valid_to = F.get("starts", F.col("at") + 1)["updated"]
    return rows.select(
        *KEYS,
        F.col("version.updated").alias("valid_from"),
        valid_to.alias("valid_to"),
        *[f"version.{c}" for c in STATE],
        valid_to.isNull().alias("is_current"),
    )


def unfixed_since(raw: DataFrame, sources: DataFrame) -> DataFrame:
    """Issues with a version that is not fixed: when the last such one was updated and fetched, and the latest state."""
    fixed = F.col("status").isin(*FIXED_STATUSES) & F.col("resolution").eqNullSafe(F.lit(FIXED_RESOLUTION))
    when = F.struct("updated", "fetched_at")
    rows = from_configured_sources(raw, sources).where("project IS NOT NULL AND key IS NOT NULL")
    found = rows.groupBy(*KEYS).agg(
        F.max(F.when(~fixed, when)).alias("unfixed"),
        F.max(F.struct("updated", "fetched_at", "status", "resolution")).alias("latest"),
    )
    return found.where("unfixed IS NOT NULL").select(*KEYS, "unfixed", "latest.status", "latest.resolution")


def restated_months(raw: DataFrame, sources: DataFrame, since: datetime.date | None = DEFAULT_SINCE) -> DataFrame:
    """Each month's fixed issues as known when it ended and as known now, per project.

    One pass for all months: in the order in which versions of an issue win, a version
    was the month's figure if it had been fetched by the month's end and none before it in that order had.
    """
    rows = accepted_rows(qualifying_rows(raw, sources, since)).withColumn("id_value", parse_id("id"))
    order = Window.partitionBy(*KEYS).orderBy(*version_order())
    month = F.trunc("updated", "month")
    end = F.add_months(month, 1).cast("timestamp_ntz")
    better = F.min("fetched_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
    known = rows.select(
        *KEYS,
        month.alias("month"),
        ((F.col("fetched_at") < end) & (better.isNull() | (better >= end))).alias("first"),
        (F.row_number().over(order) == 1).alias("current"),
    )
    issues = known.where("first OR current").groupBy(*KEYS, "month").agg(F.max("first").alias("first"), F.max("current").alias("current"))
    return issues.groupBy("project", "month").agg(
        F.count_if("first").alias("first_fixed"),
        F.count_if("current").alias("current_fixed"),
        F.count_if(F.expr("current AND NOT first")).alias("added"),
        F.count_if(F.expr("first AND NOT current")).alias("removed"),
    )


def contributor_retention(fixed: DataFrame) -> DataFrame:
    """For each quarter's new contributors, how many fix issues in each later quarter, empty quarters included."""
    quarter = F.date_trunc("quarter", "updated").cast("date")
    active = fixed.where("assignee IS NOT NULL").select("assignee", quarter.alias("quarter")).distinct()
    first = active.groupBy("assignee").agg(F.min("quarter").alias("cohort"))
    later = (F.months_between("quarter", "cohort") / 3).cast("int")
    counts = active.join(first, "assignee").groupBy("cohort", later.alias("quarters_later")).agg(F.count(F.lit(1)).alias("active"))
    # One row per cohort from here on.
    last = fixed.agg(F.date_trunc("quarter", F.max(day_of("updated"))).cast("date").alias("last")).scalar()
    sizes = counts.where("quarters_later = 0").select("cohort", F.col("active").alias("cohort_size"))
    span = F.floor(F.months_between("last", "cohort") / 3).cast("int")
    grid = sizes.withColumn("last", last).withColumn("quarters_later", F.explode(F.sequence(F.lit(0), span)))
    found = F.coalesce("active", F.lit(0))
    return grid.join(counts, ["cohort", "quarters_later"], "left").select(
        "cohort", "quarters_later", "cohort_size", found.alias("active"), (found / F.col("cohort_size")).alias("share")
    )


def backlog_by_month(raw: DataFrame, sources: DataFrame) -> DataFrame:
    """Issues reported, finished, reopened and left open, per project and month, months without changes included.

    An issue is open from when it was reported, the earliest time any of its rows names, until a period that is done.
    """
    rows = from_configured_sources(raw, sources).where("project IS NOT NULL AND key IS NOT NULL")
    reports = rows.groupBy(*KEYS).agg(F.min(F.least("created", "updated")).alias("at")).select("project", "at", F.lit("reported").alias("event"))
    changes = periods(gather_versions(delivered_versions(raw, sources)))
    done = F.coalesce(F.col("status").isin(*FIXED_STATUSES), F.lit(False))
    before = F.lag(done, 1, False).over(Window.partitionBy(*KEYS).orderBy("valid_from"))
    event = F.when(done & ~before, "finished").when(~done & before, "reopened")
    turns = changes.select("project", F.col("valid_from").alias("at"), event.alias("event"))
    counts = reports.unionByName(turns).groupBy("project", F.trunc("at", "month").alias("month")).agg(
        *[F.count_if(F.col("event") == e).alias(e) for e in ("reported", "finished", "reopened")]
    )
    # One row per project and month from here on. Each month with a change has a row, counted or not.
    counts = stored(counts, "backlog-months")
    last = counts.agg(F.max("month").alias("last")).scalar()
    months = F.explode(F.sequence("first", last, F.expr("INTERVAL 1 MONTH"))).alias("month")
    grid = counts.groupBy("project").agg(F.min("month").alias("first")).select("project", months)
    filled = grid.join(counts, ["project", "month"], "left").na.fill(0)
    so_far = Window.partitionBy("project").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    left = F.sum(F.col("reported") + F.col("reopened") - F.col("finished")).over(so_far)
    return filled.select("project", "month", "reported", "finished", "reopened", left.alias("open_at_end"))
