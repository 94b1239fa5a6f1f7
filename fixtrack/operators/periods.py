"""Totals of any period from figures kept per day.

A day's figures are its number of issues and a HyperLogLog sketch of their
assignees. Both can be merged, so a period needs its days only, never the issues.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixtrack.operators.approx import DISTINCT_BITS

Period = tuple[datetime.date, datetime.date]


def daily_figures(fixed: DataFrame) -> DataFrame:
    """Per project and day: assigned issues and a sketch of the assignees, empty on a day without any."""
    people = F.hll_sketch_agg("assignee", F.lit(DISTINCT_BITS))
    return fixed.groupBy("project", F.col("updated").alias("day")).agg(
        F.count("assignee").alias("assigned"), people.alias("people")
    )


def trailing_years(first: datetime.date, last: datetime.date) -> list[Period]:
    """For every calendar month from ``first`` to ``last``, the twelve months that end with it."""
    months = range(first.year * 12 + first.month - 1, last.year * 12 + last.month)
    start = lambda month: datetime.date(month // 12, month % 12 + 1, 1)
    return [(start(m - 11), start(m + 1) - datetime.timedelta(days=1)) for m in months]


def period_totals(figures: DataFrame, periods: Iterable[Period]) -> DataFrame:
    """Assigned issues and estimated people per project and period with any figures.

    ``periods`` are pairs of first and last day, both included. Days that the same periods
    hold are merged first, so overlapping periods merge a few spans each, not all of their days.
    """
    periods = sorted(set(periods))
    if not periods:
        raise ValueError("no periods given")
    day = datetime.timedelta(days=1)
    cuts = sorted({first for first, _ in periods} | {last + day for _, last in periods})
    span = F.array_max(F.filter(F.array(*[F.lit(c) for c in cuts]), lambda cut: cut <= F.col("day")))
    merged = F.hll_union_agg("people")
    spans = figures.groupBy("project", span.alias("span")).agg(F.sum("assigned").alias("assigned"), merged.alias("people"))
    asked = F.array(*[F.struct(F.lit(a).alias("first_day"), F.lit(b).alias("last_day")) for a, b in periods])
    holding = F.filter(asked, lambda p: F.col("span").between(p["first_day"], p["last_day"]))
    totals = spans.withColumn("period", F.explode(holding)).groupBy("project", "period").agg(
        F.sum("assigned").alias("total_issues"), merged.alias("people")
    )
    return totals.select("project", "period.*", "total_issues", F.hll_sketch_estimate("people").alias("approx_contributors"))
