"""Figures that follow corrections: totals of periods, withdrawn fetches, backlogs, credits and live rankings."""

import collections
import datetime

import duckdb
import pytest
from pyspark.sql import functions as F

from fixtrack.operators import contribution_log, periods
from fixtrack.plans import contributor_jobs, correction_jobs, history_jobs, issue_jobs, storage_jobs
from fixtrack.sources import feed
from fixtrack.sources.storage import BucketedTable
from fixtrack.sources.tables import ISSUE_KEYS, RAW_ISSUE_SCHEMA, read_table
from fixtrack.streaming import streams
from tests.helpers import duck_rows, norm, rows

CASES = [
    (history_jobs.backlog_by_month, history_jobs.BACKLOG_BY_MONTH_SQL),
    (contributor_jobs.credit_organization_at_fix, contributor_jobs.CREDIT_ORGANIZATION_AT_FIX_SQL),
    (correction_jobs.withdraw_bad_fetch, correction_jobs.WITHDRAW_BAD_FETCH_SQL),
    (streams.stream_top_contributors, history_jobs.TOP_STANDING_CONTRIBUTORS_SQL),
    (streams.stream_tracker_search, issue_jobs.UNION_SOURCES_SQL),
]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, name, job, sql):
    folder = f"{data_root}/{name}"
    assert rows(job(spark, folder)) == duck_rows(folder, sql)


def _with_fetches(spark, folder, target, raw):
    """The tables of ``folder`` with other tracker fetches."""
    raw.write.parquet(f"{target}/tracker_issues.parquet")
    for name in ("issue_sources", "directory_users", "org_rules"):
        read_table(spark, folder, name).write.parquet(f"{target}/{name}.parquet")
    return str(target)


def duck_rows_of(folder, sql):
    con = duckdb.connect()
    for t in ("tracker_issues", "issue_sources", "directory_users", "org_rules"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet/*.parquet')")
    return collections.Counter(tuple(norm(x) for x in r) for r in con.execute(sql).fetchall())


def test_period_totals_follow_later_loads_and_stay_within_their_error(spark, data_root, store, tmp_path):
    folder = f"{data_root}/odd"
    raw = read_table(spark, folder, "tracker_issues")
    early = _with_fetches(spark, folder, tmp_path / "early", raw.where("fetched_at < '2013-01-01'"))
    correction_jobs.approx_period_totals(spark, early, store)
    found = rows(correction_jobs.approx_period_totals(spark, folder, store))
    exact = {row[:4]: row[4] for row in duck_rows(folder, correction_jobs.PERIOD_TOTALS_EXACT_SQL)}
    assert {row[:4] for row in found} == set(exact) and sum(found.values()) == len(exact)
    assert all(abs(row[4] - exact[row[:4]]) <= max(1, 0.05 * exact[row[:4]]) for row in found)
    # Another job loads the same table: the figures notice that they stand for an older one.
    other = f"{store}/other"
    correction_jobs.approx_period_totals(spark, early, other)
    storage_jobs.ingest_fixed_issues(spark, folder, other)
    assert {r[:4] for r in rows(correction_jobs.approx_period_totals(spark, folder, other))} == set(exact)


def test_periods_overlap_adjoin_and_repeat(spark):
    day = lambda d: datetime.date(2020, 1, d)
    made = [("P", day(1), "a"), ("P", day(2), "b"), ("P", day(2), "a"), ("P", day(9), None), ("Q", day(3), "a")]
    figures = periods.daily_figures(spark.createDataFrame(made, "project string, updated date, assignee string"))
    asked = [(day(1), day(1)), (day(2), day(3)), (day(1), day(3)), (day(1), day(3)), (day(9), day(9))]
    found = {(r[0], r[1].day, r[2].day): tuple(r[3:]) for r in periods.period_totals(figures, asked).collect()}
    assert found == {
        ("P", 1, 1): (1, 1), ("P", 2, 3): (2, 2), ("P", 1, 3): (3, 2), ("P", 9, 9): (0, 0), ("Q", 2, 3): (1, 1), ("Q", 1, 3): (1, 1)
    }
    assert periods.trailing_years(day(5), datetime.date(2020, 2, 1)) == [
        (datetime.date(2019, 2, 1), day(31)), (datetime.date(2019, 3, 1), datetime.date(2020, 2, 29))
    ]


def test_withdrawn_rows_are_listed_once_and_can_be_loaded_again(spark, data_root, store):
    folder = f"{data_root}/odd"
    loaded = rows(storage_jobs.ingest_fixed_issues(spark, folder, store))
    after = rows(correction_jobs.withdraw_bad_fetch(spark, folder, store))
    listed = BucketedTable(spark, f"{store}/withdrawn_issues", correction_jobs.WITHDRAWN_SCHEMA, ISSUE_KEYS)
    outcomes = rows(listed.read().groupBy("outcome").count())
    gone = {r[1] for r in outcomes if r[0] == "removed"}
    assert gone == {sum(loaded.values()) - sum(after.values())}
    assert rows(correction_jobs.withdraw_bad_fetch(spark, folder, store)) == after
    assert rows(listed.read().groupBy("outcome").count()) == outcomes
    nothing = {"first_day": datetime.date(1990, 1, 1), "last_day": datetime.date(1990, 1, 2)}
    assert rows(correction_jobs.withdraw_bad_fetch(spark, folder, store, **nothing)) == after
    assert rows(storage_jobs.ingest_fixed_issues(spark, folder, store)) == loaded


def test_log_credits_the_latest_entry_by_the_day_of_the_fix(spark):
    day = lambda d: datetime.date(2020, 1, d)
    fixed = spark.createDataFrame(
        [("P", f"P-{d}", who, day(d)) for who, d in [("ann", 1), ("ann", 3), ("ann", 5), ("bo", 5), ("cy", 5), (None, 6)]],
        "project string, key string, assignee string, updated date",
    )
    people = spark.createDataFrame(
        [("ann", " Ann A", "Rule Org"), ("bo", "Same Name", None), ("cy", "same name ", "Rule Org")],
        "username string, full_name string, organization string",
    )
    directory = people.select(F.col("username").alias("name"), F.col("full_name").alias("fullname"))
    log = [("ANN A", day(2), "Old"), ("Ann A ", day(4), "b"), ("Ann A", day(4), "New"), ("Ann A", day(5), " "), ("Same name", day(1), "Old")]
    log = spark.createDataFrame(log, "full_name string, fixed_on date, organization string")
    found = contribution_log.organization_at_fix(fixed, people, directory, log.unionByName(log)).select("assignee", F.day("updated"), "organization", "basis")
    assert sorted(map(tuple, found.collect())) == [
        ("ann", 1, "Rule Org", "rules"), ("ann", 3, "Old", "log"), ("ann", 5, "New", "log"), ("bo", 5, None, "none"), ("cy", 5, "Rule Org", "rules")
    ]


def test_ranking_is_right_after_every_batch(spark, data_root, store, tmp_path):
    folder = f"{data_root}/odd"
    raw = read_table(spark, folder, "tracker_issues").withColumn("part", F.pmod(F.xxhash64("key", "updated"), F.lit(3)))
    landing = tmp_path / "landing"
    for part in range(3):
        raw.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(str(landing))
        seen = _with_fetches(spark, folder, tmp_path / f"seen-{part}", raw.where(F.col("part") <= part).drop("part"))
        found = streams.stream_top_contributors(spark, folder, store, str(landing))
        sql = history_jobs.TOP_STANDING_CONTRIBUTORS_SQL
        assert rows(found) == duck_rows_of(seen, sql)


def flaky_search(folder, results):
    """A made-up tracker: ``results`` results a source, short pages, and a first answer that fails for every page."""

    class Search:
        def total(self, source):
            return results

        def page(self, source, offset, limit):
            try:
                open(f"{folder}/{source}-{offset}", "x").close()
            except FileExistsError:
                at = datetime.datetime(2020, 1, 1)
                return [(source, "P", "1", f"P-{offset // 5}", None, None, at, at, "Open", None, at)] * min(limit, 3)
            raise ConnectionError("made up")

    return Search()


def test_feed_goes_on_after_the_last_page_and_asks_again_for_failed_ones(spark, data_root, store, tmp_path):
    folder = f"{data_root}/odd"
    names = [r.name for r in read_table(spark, folder, "issue_sources").collect()]
    for results in (4, 4, 25):
        found = streams.stream_tracker_search(spark, folder, store, flaky_search(tmp_path, results), page_size=7)
        assert rows(found.groupBy("source").count()) == {(name, results): 1 for name in names}


def test_page_size_and_growth_of_the_export_change_nothing(spark, data_root, store, tmp_path):
    folder = f"{data_root}/odd"
    raw = read_table(spark, folder, "tracker_issues")
    early = _with_fetches(spark, folder, tmp_path / "early", raw.where("fetched_at < '2013-01-01'"))
    streams.stream_tracker_search(spark, early, store, page_size=100)
    assert rows(streams.stream_tracker_search(spark, folder, store, page_size=333)) == duck_rows(folder, issue_jobs.UNION_SOURCES_SQL)


def test_many_pages_are_dealt_out_in_runs():
    runs = feed.page_runs({"a": (5, 1_000_003), "b": (7, 0), "c": (0, 10)}, page_size=10, cores=2)
    assert len(runs) == 2502 and runs[-1] == ("c", 0, 10)
    offsets = [first + i for source, first, rows in runs if source == "a" for i in range(rows)]
    assert offsets == [*range(5, 1_000_008)]
    assert feed.page_runs({"a": (0, 25)}, page_size=10, cores=2) == [("a", 0, 10), ("a", 10, 10), ("a", 20, 5)]


def test_page_that_never_comes_fails(spark):
    class Empty:
        def page(self, source, offset, limit):
            return []

    with pytest.raises(ValueError, match="gave 0 of 5"):
        list(feed.read_page(Empty(), "s", 0, 5, attempts=2, wait_seconds=0))
    assert feed.FEED_SCHEMA.fieldNames()[0] == "source" and len(feed.FEED_SCHEMA) == len(RAW_ISSUE_SCHEMA)
