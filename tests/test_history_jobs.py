"""Histories, reopened issues, restated figures, identities, live lookups and chart axes."""

import datetime
import glob
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fixtrack.operators import history, identities, reshape
from fixtrack.operators.scales import GroupScale
from fixtrack.plans import history_jobs, storage_jobs
from fixtrack.plans.inputs import fixed, tables
from fixtrack.sources.directory import fetch_profiles
from fixtrack.sources.storage import BucketedTable
from fixtrack.sources.tables import RAW_ISSUE_SCHEMA
from tests.helpers import duck_rows, rows

CASES = [
    (history_jobs.retire_reopened_issues, history_jobs.RETIRE_REOPENED_ISSUES_SQL),
    (history_jobs.issue_history, history_jobs.ISSUE_HISTORY_SQL),
    (history_jobs.restate_monthly_fixes, history_jobs.RESTATE_MONTHLY_FIXES_SQL),
    (history_jobs.contributor_retention, history_jobs.CONTRIBUTOR_RETENTION_SQL),
    (history_jobs.fetch_user_profiles, history_jobs.FETCH_USER_PROFILES_SQL),
    (history_jobs.scale_fix_counts, history_jobs.SCALE_FIX_COUNTS_SQL),
]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, name, job, sql):
    folder = f"{data_root}/{name}"
    assert rows(job(spark, folder)) == duck_rows(folder, sql)


def test_nested_counts_flatten_to_plain_groups(spark, data_root):
    nested = history_jobs.nest_by_keys(spark, f"{data_root}/odd")
    flat = reshape.flatten_entries(nested, history_jobs.DRILL_DOWN_KEYS)
    assert rows(flat) == duck_rows(f"{data_root}/odd", history_jobs.NEST_BY_KEYS_FLAT_SQL)
    made = spark.createDataFrame([("b", 1), ("a", 2), (None, 3), ("a", 2), ("a", 1)], "g string, n int")
    assert sorted(map(tuple, reshape.nest_entries(made, ["g"]).collect()), key=str) == [("a", 3), ("b", 1), (None, 1)]
    keys = reshape.nest_entries(made.withColumn("all", F.lit("x")), ["all", "g"], leaf="n").first()["values"]
    assert [(e.key, e["values"]) for e in keys] == [("a", [1, 2]), ("b", [1]), (None, [3])]


def _raw(spark, versions):
    """Made-up fetches of issue P-1: hour of update, hour of fetch, status, assignee."""
    at = lambda hour: datetime.datetime(2011, 1, 1) + datetime.timedelta(hours=hour)
    made = [
        ("P", "1", "P-1", who, None, at(0), at(u), status, "Fixed" if status == "Closed" else None, "s", at(f))
        for u, f, status, who in versions
    ]
    return spark.createDataFrame(made, RAW_ISSUE_SCHEMA)


def _input(spark, raw, folder):
    raw.coalesce(1).write.parquet(f"{folder}/tracker_issues.parquet")
    sources = spark.createDataFrame([("s", None, "filter", 1, None)], "name string, endpoint string, kind string, filter_id long, since date")
    sources.write.parquet(f"{folder}/issue_sources.parquet")
    return str(folder)


def test_late_versions_correct_the_stored_periods(spark, store, tmp_path):
    versions = [(1, 1, "Open", "a"), (2, 2, "Closed", "a"), (3, 3, "Closed", "a"), (4, 4, "Open", "b"), (4, 5, "Open", "c")]
    whole = rows(history_jobs.issue_history(spark, _input(spark, _raw(spark, versions), tmp_path / "all"), f"{store}/all"))
    assert sum(whole.values()) == 3
    for i, part in enumerate(([versions[3], versions[0]], [versions[4], versions[2]], [versions[1], versions[0]])):
        found = history_jobs.issue_history(spark, _input(spark, _raw(spark, part), tmp_path / str(i)), f"{store}/parts")
    assert rows(found) == whole


def test_reopened_issues_leave_once_and_return_when_fixed_again(spark, store, tmp_path):
    reopened = [(1, 1, "Closed", "a"), (2, 2, "Open", "a")]
    folder = _input(spark, _raw(spark, reopened), tmp_path / "one")
    retired = lambda: BucketedTable(spark, f"{store}/retired_issues", history_jobs.RETIRED_SCHEMA, ["project", "key"]).read()
    for _ in range(2):
        assert history_jobs.retire_reopened_issues(spark, folder, store).count() == 0
        assert [r.status for r in retired().collect()] == ["Open"]
    folder = _input(spark, _raw(spark, [*reopened, (3, 3, "Closed", "b")]), tmp_path / "two")
    storage_jobs.ingest_fixed_issues(spark, folder, store)
    assert [r.assignee for r in history_jobs.retire_reopened_issues(spark, folder, store).collect()] == ["b"]
    assert retired().count() == 0


def test_a_small_load_leaves_the_buckets_in_place(spark, data_root, store):
    storage_jobs.ingest_fixed_issues(spark, f"{data_root}/odd", store)
    table = BucketedTable(spark, f"{store}/fixed_issues", storage_jobs.STORED_ISSUE_SCHEMA, ["project", "key"], buckets=7)
    before, all_rows = table.manifest(), rows(table.read())
    assert before.buckets == 64 and not before.changes
    order = storage_jobs.issue_version_order()
    files = set(glob.glob(f"{store}/fixed_issues/write=*/*/*.parquet"))
    assert table.upsert(table.read(), order).count() == 0
    some = table.read().orderBy("key").limit(5)
    some = spark.createDataFrame(some.collect(), some.schema).withColumn("updated_at", F.expr("updated_at + INTERVAL 1 DAY"))
    changes = table.upsert(some.withColumn("assignee", F.lit("new")), order, "small").collect()
    assert len(changes) == 5 and all(c.assignee == "new" and c.before.assignee != "new" for c in changes)
    assert set(glob.glob(f"{store}/fixed_issues/write=*/*/*.parquet")) == files
    assert table.manifest().folders == before.folders and table.upsert(some, order, "small").count() == 5
    assert table.read().where("assignee = 'new'").count() == 5 and table.read().count() == sum(all_rows.values())
    now = rows(table.read())
    assert not table.merge().changes and rows(table.read()) == now


def test_a_chain_of_accounts_is_one_person(spark):
    """Accounts made up for the test: each shares a spelling or an address with the next."""
    names = [f"user{i // 2:02}" if i % 2 else f"User{i // 2:02}" for i in range(40)]
    directory = spark.createDataFrame([(n, None, f" P{(i + 1) // 2}@x.org") for i, n in enumerate(names)] + [("z", "Z", " ")], "name string, fullname string, email string")
    facts = spark.createDataFrame([(n,) for n in [*names, *names, "z", "y", None]], "assignee string")
    found = {r.username: (r.person, r.accounts, r.fixed_issues) for r in identities.merge_identities(facts, directory).collect()}
    assert found == {**dict.fromkeys(names, ("User00", 40, 80)), "z": ("z", 1, 1), "y": ("y", 1, 1)}


def test_identities_cover_every_fixed_issue(spark, data_root, store):
    folder = f"{data_root}/odd"
    found = history_jobs.merge_contributor_identities(spark, folder, store)
    facts = fixed(tables(spark, folder)).where("assignee IS NOT NULL")
    assert found.count() == found.select("username").distinct().count() == facts.select("assignee").distinct().count()
    assert found.select("person", "fixed_issues").distinct().agg({"fixed_issues": "sum"}).first()[0] == facts.count()


def _service(log, broken):
    """Connects to a made-up directory service that logs its calls and fails for some names."""

    class Service:
        def __init__(self):
            self._note("open")

        def _note(self, what):
            with open(log, "a") as f:
                f.write(what + "\n")

        def __call__(self, name):
            self._note(f"ask {name}")
            if name == "flaky" and open(log).read().count("ask flaky") < 2 or name in broken:
                raise OSError(f"no answer for {name}")
            return None if name == "ghost" else (name.title(), f"{name}@x.org")

        def close(self):
            self._note("close")

    return Service


def test_one_failing_user_stops_nobody_and_every_connection_closes(spark, tmp_path):
    log = str(tmp_path / "log")
    names = spark.createDataFrame([(n,) for n in ["ann", "ann", "flaky", "ghost", "bad", None, "bob"]], "name string")
    found = fetch_profiles(names, _service(log, {"bad"}), connections=2, attempts=2, wait_seconds=0).collect()
    assert {r.name: r.outcome for r in found} == {"ann": "found", "bob": "found", "flaky": "found", "ghost": "unknown", "bad": "failed"}
    assert [r.error for r in found if r.error] == ["OSError: no answer for bad"]
    calls = Counter(open(log).read().split("\n"))
    assert calls["open"] == calls["close"] and calls["ask ann"] == 1 and calls["ask bad"] == 2


def test_a_rerun_asks_only_for_failed_users(spark, data_root, store, tmp_path):
    folder, logs = f"{data_root}/odd", [str(tmp_path / x) for x in "ab"]
    bad = fixed(tables(spark, folder)).where("assignee IS NOT NULL").agg({"assignee": "max"}).first()[0]
    run = lambda log, broken: history_jobs.fetch_user_profiles(spark, folder, store, _service(log, broken), 3, 1)
    assert [r.username for r in run(logs[0], {bad}).where("outcome = 'failed'").collect()] == [bad]
    assert run(logs[1], set()).where("outcome <> 'found'").count() == 0
    assert [x for x in open(logs[1]).read().split("\n") if x.startswith("ask")] == [f"ask {bad}"]


def test_axes_lead_back_to_the_values(spark):
    df = spark.createDataFrame([("a", 3.0, 3.0, 870.0), ("a", 500.0, 3.0, 870.0), ("b", 7.0, 7.0, 8.0)], "g string, x double, lo double, hi double")
    for kind in ("linear", "root", "log"):
        for rounded in (False, True):
            axis = GroupScale((F.col("lo"), F.col("hi")), (2.0, 4.0), kind, base=2.0, power=3.0)
            axis = axis.rounded() if rounded else axis
            back = df.select("x", axis.invert(axis.apply(F.col("x"))).alias("y")).collect()
            assert all(abs(r.x - r.y) < 1e-6 for r in back), (kind, rounded)
