"""Jobs that keep stored figures right when what they stand on changes.

They take a store folder, as those of ``storage_jobs`` do.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fixtrack.functions.columns import DEFAULT_SINCE, day_of
from fixtrack.operators import issues, periods
from fixtrack.operators.issues import FACT_COLUMNS
from fixtrack.plans.inputs import tables, with_inputs
from fixtrack.plans.storage_jobs import (
    Store,
    ingest_fixed_issues,
    issue_version_order,
    issue_versions,
    load_fixed_issues,
    open_store,
)
from fixtrack.sources.storage import BucketedTable, merge_latest, read_marker, stored, write_marker
from fixtrack.sources.tables import ISSUE_KEYS

_DAY = ["project", "day"]
DAILY_SCHEMA = T.StructType([
    T.StructField("project", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("assigned", T.LongType()),
    T.StructField("people", T.BinaryType()),
])
WITHDRAWN_SCHEMA = T.StructType([
    *[T.StructField(c, T.StringType()) for c in (*ISSUE_KEYS, "source", "outcome")],
    T.StructField("was_updated", T.TimestampNTZType()),
    T.StructField("now_updated", T.TimestampNTZType()),
])


def _refresh_daily_figures(s: Store, figures: BucketedTable, changes: DataFrame, version_before: int) -> None:
    """Brings the daily figures up to the stored issues.

    Only the days of ``changes`` are counted again if the figures stood for the table as it
    was before them; after a stop or a load by another job all days are.
    """
    mark = s.path("daily_figures_stand_for")
    facts = s.fixed_issues.read().select("project", "updated", "assignee")
    if read_marker(s.spark, mark) == str(version_before):
        now = changes.select("project", F.col("updated").alias("day"))
        was = changes.where("before IS NOT NULL").select("before.project", F.col("before.updated").alias("day"))
        days = stored(now.unionByName(was).distinct(), "changed-days")
        facts = facts.join(days.withColumnRenamed("day", "updated"), ["project", "updated"], "left_semi")
        known = figures.matching(days)
    else:
        known = figures.read()
    new = stored(periods.daily_figures(facts), "daily-figures")
    emptied = known.join(new, _DAY, "left_anti").withColumn("removed", F.lit(True))
    figures.put(new.withColumn("removed", F.lit(False)).unionByName(emptied))
    write_marker(s.spark, mark, str(s.fixed_issues.version()))


def approx_period_totals(
    spark: SparkSession,
    folder: str,
    store: str | None = None,
    periods_asked: Iterable[periods.Period] | None = None,
    since: datetime.date = DEFAULT_SINCE,
) -> DataFrame:
    """Issues fixed in any period, and about by how many people, from stored daily figures.

    Loads the issues, counts the days that changed again, and answers from the daily figures
    alone. ``periods_asked`` holds pairs of first and last day; by default, for every month, the
    twelve months that end with it. Estimates are within 5 percent.
    """
    s = open_store(spark, store, "periods")
    figures = BucketedTable(spark, s.path("daily_figures"), DAILY_SCHEMA, _DAY)
    before = s.fixed_issues.version()
    changes = load_fixed_issues(tables(spark, folder), s, since)
    _refresh_daily_figures(s, figures, changes, before)
    return stored_period_totals(spark, s.root, periods_asked)


def stored_period_totals(spark: SparkSession, store: str, periods_asked: Iterable[periods.Period] | None = None) -> DataFrame:
    """The totals of :func:`approx_period_totals` from what is stored, without a load."""
    figures = BucketedTable(spark, f"{store.rstrip('/')}/daily_figures", DAILY_SCHEMA, _DAY).read()
    if periods_asked is None:
        first, last = figures.agg(F.min("day"), F.max("day")).first()
        periods_asked = periods.trailing_years(first or DEFAULT_SINCE, last or DEFAULT_SINCE)
    return periods.period_totals(figures, periods_asked)


# With exact numbers of people in place of the estimates.
PERIOD_TOTALS_EXACT_SQL = with_inputs("""
, months AS (
    SELECT unnest(generate_series(date_trunc('month', min(updated)), date_trunc('month', max(updated)), INTERVAL 1 MONTH)) AS month
    FROM fixed)
SELECT project, CAST(month - INTERVAL 11 MONTH AS DATE) AS first_day, CAST(month + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS last_day,
       count(assignee) AS total_issues, count(DISTINCT assignee) AS contributors
FROM months JOIN fixed ON updated >= month - INTERVAL 11 MONTH AND updated < month + INTERVAL 1 MONTH
GROUP BY project, month
""")


def withdraw_bad_fetch(
    spark: SparkSession,
    folder: str,
    store: str | None = None,
    source: str = "Ember",
    first_day: datetime.date = datetime.date(2012, 1, 1),
    last_day: datetime.date = datetime.date(2012, 6, 30),
    since: datetime.date = DEFAULT_SINCE,
) -> DataFrame:
    """Takes what ``source`` delivered from ``first_day`` to ``last_day`` out of the stored issues; returns those that remain.

    Issues stored from a withdrawn row return to their latest other version or leave the
    table; the store's ``withdrawn_issues`` lists both. Only issues the fetch delivered are looked at.
    The first run fills an empty store. Loading the same rows again brings them back.
    """
    t = tables(spark, folder)
    s = open_store(spark, store, "withdraw")
    if not s.fixed_issues.version():
        ingest_fixed_issues(spark, folder, s.root, since)
    rows = issues.accepted_rows(issues.qualifying_rows(t.tracker_issues, t.issue_sources, since))
    # Equal to neither for a row without a fetch time.
    bad = (F.col("source") == source) & F.coalesce(day_of("fetched_at").between(F.lit(first_day), F.lit(last_day)), F.lit(False))
    touched = stored(rows.where(bad).select(*ISSUE_KEYS).distinct(), "withdrawn-keys")
    others = issue_versions(rows.where(~bad).join(touched, ISSUE_KEYS, "left_semi"))
    best = merge_latest(others, ISSUE_KEYS, issue_version_order())
    was = s.fixed_issues.matching(touched)
    columns = F.struct(*was.columns)
    pairs = was.select(*ISSUE_KEYS, columns.alias("was")).join(best.select(*ISSUE_KEYS, columns.alias("now")), ISSUE_KEYS, "left")
    changed = stored(pairs.where(~F.col("was").eqNullSafe(F.col("now"))), "withdrawn")
    listed = BucketedTable(spark, s.path("withdrawn_issues"), WITHDRAWN_SCHEMA, ISSUE_KEYS)
    gone = F.col("now").isNull()
    # The list is written first: a run stopped in between finds the same issues again.
    listed.put(changed.select(
        *ISSUE_KEYS,
        F.lit(source).alias("source"),
        F.when(gone, "removed").otherwise("returned").alias("outcome"),
        F.col("was.updated_at").alias("was_updated"),
        F.col("now.updated_at").alias("now_updated"),
    ))
    s.fixed_issues.put(changed.select(F.when(gone, F.col("was")).otherwise(F.col("now")).alias("row"), gone.alias("removed")).select("row.*", "removed"))
    return s.fixed_issues.read().select(*FACT_COLUMNS)


WITHDRAW_BAD_FETCH_SQL = (
    "WITH kept AS (SELECT * FROM tracker_issues WHERE NOT (source = 'Ember' AND "
    "CAST(fetched_at AS DATE) BETWEEN DATE '2012-01-01' AND DATE '2012-06-30')),"
    + with_inputs("SELECT * FROM fixed").removeprefix("WITH").replace("FROM tracker_issues", "FROM kept")
)
