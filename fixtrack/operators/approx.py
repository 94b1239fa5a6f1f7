"""Approximate summaries with a fixed memory per group.

Distinct counts use HyperLogLog sketches that stay exact for small sets, and quantiles use Greenwald-Khanna
summaries, both merged map-side, so the shuffle carries one small sketch per
group and task whatever the group's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixtrack.functions.columns import DEFAULT_SINCE
from fixtrack.operators.issues import filter_period

# The sketch has 2**14 registers: a relative standard deviation of 0.8 percent.
DISTINCT_BITS = 14
# Accuracy of the quantile summary: rank error at most 1 / accuracy of N.
QUANTILE_ACCURACY = 10_000


def approx_unique_contributors(fixed: DataFrame, since=DEFAULT_SINCE) -> DataFrame:
    """Per project: exact assigned issues and estimated distinct assignees."""
    rows = filter_period(fixed, since)
    return rows.groupBy("project").agg(
        F.count("assignee").alias("total_issues"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("assignee", F.lit(DISTINCT_BITS))), F.lit(0)).alias(
            "approx_contributors"
        ),
    )


def approx_quantiles(df: DataFrame, group: str, value: str, qs=(0.5, 0.9, 0.99)) -> DataFrame:
    """Exact n and approximate quantiles (values present in the data) per group."""
    names = [f"p{int(round(q * 100))}" for q in qs]
    agg = df.where(F.col(value).isNotNull()).groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, list(qs), QUANTILE_ACCURACY).alias("_q"),
    )
    return agg.select(group, "n", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(names)])


def heavy_assignees(fixed: DataFrame, share: float = 0.01) -> DataFrame:
    """Assignees holding at least ``share`` of all assigned fixed issues.

    Counts per assignee are combined map-side, so they are exact at the cost
    of one row per distinct assignee; the threshold is a scalar subquery.
    """
    counts = (
        fixed.where(F.col("assignee").isNotNull())
        .groupBy("assignee")
        .agg(F.count(F.lit(1)).alias("approx_fixed_issues"))
    )
    total = counts.agg(F.sum("approx_fixed_issues")).scalar()
    return counts.where(F.col("approx_fixed_issues") >= total * F.lit(share))
