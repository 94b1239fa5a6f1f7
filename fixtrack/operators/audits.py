"""Per-source audits of what the trackers delivered and what cleaning kept."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixtrack.functions.columns import DEFAULT_SINCE, whole_days_between
from fixtrack.operators.issues import filter_fixed, qualifying_rows, reject_reason
from fixtrack.operators.reports import per_source_counts
from fixtrack.sources.tables import RAW_ISSUE_COLUMNS


def load_audit(raw: DataFrame, sources: DataFrame, since: datetime.date | None = DEFAULT_SINCE) -> DataFrame:
    """Fetched, accepted and rejected rows per configured source."""
    q = qualifying_rows(raw, sources, since)
    ok = reject_reason().isNull()
    return per_source_counts(
        q,
        sources,
        [
            F.count(F.lit(1)).alias("fetched"),
            F.count_if(ok).alias("accepted"),
            F.count_if(~ok).alias("rejected"),
        ],
        ["fetched", "accepted", "rejected"],
    ).select("source", "fetched", "accepted", "rejected")


def late_arrival_report(
    union: DataFrame, sources: DataFrame, lag_days: int = 30, since: datetime.date | None = DEFAULT_SINCE
) -> DataFrame:
    """Per source: fixed rows, rows fetched more than ``lag_days`` after update, worst lag."""
    rows = filter_fixed(union, since).withColumn("_lag", whole_days_between("updated", "fetched_at"))
    return per_source_counts(
        rows,
        sources,
        [
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("_lag") > lag_days).alias("late_rows"),
            F.max("_lag").alias("max_lag_days"),
        ],
        ["rows", "late_rows"],
    ).select("source", "rows", "late_rows", "max_lag_days")


def duplicate_fetch_report(union: DataFrame, sources: DataFrame) -> DataFrame:
    """Per source: rows, exact copies, and older versions of the same issue.

    Rows are first grouped on all eleven columns (NULLs equal), which is the
    distinct-row count and folds copies map-side, then per issue, then per
    source.
    """
    distinct_rows = union.groupBy(*(["source"] + [c for c in RAW_ISSUE_COLUMNS if c != "source"])).agg(
        F.count(F.lit(1)).alias("_copies")
    )
    keyed = F.col("project").isNotNull() & F.col("key").isNotNull()
    per_issue = distinct_rows.groupBy("source", "project", "key").agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_versions")
    )
    per_source = per_issue.groupBy("source").agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.sum("_versions").cast("bigint").alias("distinct_rows"),
        F.sum(F.when(~keyed, F.col("_versions"))).cast("bigint").alias("_unkeyed"),
        F.count_if(keyed).alias("distinct_issues"),
    )
    out = sources.select(F.col("name").alias("source")).join(per_source, "source", "left")
    for c in ["rows", "distinct_rows", "_unkeyed", "distinct_issues"]:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0).cast("bigint")))
    return out.select(
        "source",
        "rows",
        "distinct_rows",
        "distinct_issues",
        (F.col("rows") - F.col("distinct_rows")).alias("exact_copies"),
        (F.col("distinct_rows") - F.col("distinct_issues") - F.col("_unkeyed")).alias("superseded"),
    )


def lateness_by_key(
    union: DataFrame, lateness_days: int = 30, since: datetime.date | None = DEFAULT_SINCE
) -> DataFrame:
    """On-time and late fixed rows per (project, day, key).

    A row is on time when it was fetched at most ``lateness_days`` after its
    update. The rule looks at each row alone, so the counts do not depend on
    the order in which rows arrive, and partial counts of separate batches
    add up to the counts of their union.
    """
    on_time = F.col("fetched_at") <= F.col("updated") + F.make_dt_interval(F.lit(lateness_days))
    return (
        filter_fixed(union, since)
        .withColumn("day", F.to_date("updated"))
        .groupBy("project", "day", "key")
        .agg(
            F.count_if(on_time).alias("on_time_rows"),
            F.count_if(~on_time).alias("late_rows"),
        )
    )


def daily_fixes_from_lateness(per_key: DataFrame) -> DataFrame:
    """Fold per-key lateness counts (of one or many batches) into daily counts.

    ``fixed_issues`` counts distinct keys with an on-time row; days with only
    late rows are left to :func:`late_only_days`, since the report lists days with fixes.
    """
    per_day = per_key.groupBy("project", "day").agg(
        F.count_distinct(F.when(F.col("on_time_rows") > 0, F.col("key"))).alias("fixed_issues"),
        F.sum("on_time_rows").alias("_on_time_rows"),
        F.sum("late_rows").cast("bigint").alias("dropped_late"),
    )
    return per_day.where(F.col("_on_time_rows") > 0).select(
        "project", "day", "fixed_issues", "dropped_late"
    )


def late_only_days(per_key: DataFrame) -> DataFrame:
    """Late rows per project and day where no row was on time, so that none goes uncounted."""
    per_day = per_key.groupBy("project", "day").agg(
        F.sum("on_time_rows").alias("_on_time_rows"), F.sum("late_rows").cast("bigint").alias("late_rows")
    )
    return per_day.where(F.col("_on_time_rows") == 0).select("project", "day", "late_rows")


def daily_fixes_with_lateness(
    union: DataFrame, lateness_days: int = 30, since: datetime.date | None = DEFAULT_SINCE
) -> DataFrame:
    """Fixed issues per project and day from rows that arrived on time; late rows counted."""
    return daily_fixes_from_lateness(lateness_by_key(union, lateness_days, since))
