"""Laws of the stored-table jobs: reruns, resumes, restarts and round trips."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from fixtrack.plans import storage_jobs
from fixtrack.plans.inputs import fixed, tables
from fixtrack.sources import staging
from fixtrack.streaming import streams
from tests.helpers import rows


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def test_ingest_rerun_leaves_table_unchanged(spark, odd, store):
    first = rows(storage_jobs.ingest_fixed_issues(spark, odd, store))
    second = rows(storage_jobs.ingest_fixed_issues(spark, odd, store))
    assert first == second
    assert sum(first.values()) == fixed(tables(spark, odd)).count()
    audit = spark.read.parquet(f"{store}/load_audit/run=ingest").collect()
    assert all(r["accepted"] + r["rejected"] == r["fetched"] for r in audit)


def test_append_twice_doubles_every_row(spark, odd, store):
    once = rows(storage_jobs.append_issue_load(spark, odd, store, run="first"))
    twice = rows(storage_jobs.append_issue_load(spark, odd, store, run="second"))
    assert twice == once + once


def test_nightly_refresh_resumes_without_reloading(spark, odd, store, monkeypatch):
    calls = []
    outage = {"on": True}
    real = storage_jobs.issues.split_rejects

    def failing_once(df):
        calls.append(1)
        # The joint stage of all sources fails, then the stage of the second source alone.
        if outage["on"] and len(calls) in (1, 3):
            raise RuntimeError("made-up outage of one source")
        return real(df)

    monkeypatch.setattr(storage_jobs.issues, "split_rejects", failing_once)
    with pytest.raises(storage_jobs.RefreshFailed) as failure:
        storage_jobs.nightly_refresh(spark, odd, store, run="night")
    assert len(failure.value.failed) == 1
    assert not os.path.exists(f"{store}/contributors")
    done_before = len(glob.glob(f"{store}/_progress/night/extract/*"))
    calls.clear()
    outage["on"] = False
    resumed = rows(storage_jobs.nightly_refresh(spark, odd, store, run="night"))
    assert len(calls) == 12 - done_before
    uninterrupted = rows(storage_jobs.nightly_refresh(spark, odd, store + "-fresh", run="night"))
    assert resumed == uninterrupted


def test_snapshot_rewrite_is_stable(spark, odd, store):
    first = rows(storage_jobs.dated_source_snapshots(spark, odd, store))
    path = f"{store}/snapshots"
    day = storage_jobs.read_snapshots(spark, path).select("run_date").first()[0]
    again = storage_jobs.read_snapshots(spark, path).where(F.col("run_date") == day)
    storage_jobs.write_snapshots(spark.createDataFrame(again.collect(), again.schema), path)
    assert rows(storage_jobs.read_snapshots(spark, path)) == first


def test_staging_round_trip(spark, odd, store):
    written = storage_jobs.write_staging(spark, odd, store)
    parsed = staging.read_staging(written.withColumn("line_id", F.monotonically_increasing_id()))
    back = rows(parsed.select(*staging.STAGED_FIELDS))
    t = tables(spark, odd)
    from fixtrack.operators import issues

    facts = issues.to_facts(issues.accepted_rows(issues.qualifying_rows(t.tracker_issues, t.issue_sources)))
    assert back == rows(facts)


def test_stream_restart_matches_one_run(spark, odd, store, tmp_path):
    landing = str(tmp_path / "landing")
    raw = tables(spark, odd).tracker_issues
    # Split the export into several files so the stream sees several batches.
    raw.repartition(6).write.parquet(landing)
    files = sorted(glob.glob(f"{landing}/*.parquet"))
    assert len(files) > 1
    part = str(tmp_path / "partial")
    os.makedirs(part)
    for f in files[:2]:
        os.link(f, f"{part}/{os.path.basename(f)}")
    streams.stream_issue_upserts(spark, odd, store, landing=part, files_per_batch=1)
    for f in files[2:]:
        os.link(f, f"{part}/{os.path.basename(f)}")
    restarted = rows(streams.stream_issue_upserts(spark, odd, store, landing=part, files_per_batch=1))
    assert restarted == rows(storage_jobs.ingest_fixed_issues(spark, odd, store + "-batch"))
    totals_store = store + "-totals"
    streams.stream_project_totals(spark, odd, totals_store, landing=landing, files_per_batch=2)
    from fixtrack.operators.reports import totals_by_project

    got = rows(streams.stream_project_totals(spark, odd, totals_store, landing=landing, files_per_batch=2))
    assert got == rows(totals_by_project(fixed(tables(spark, odd))))


def test_daily_fixes_stream_ignores_arrival_order(spark, odd, store, tmp_path):
    from fixtrack.plans import issue_jobs

    landing = str(tmp_path / "landing")
    raw = tables(spark, odd).tracker_issues
    # Newest fetches land first, so a watermark would have dropped the older rows.
    raw.orderBy(F.col("fetched_at").desc()).repartitionByRange(5, F.col("fetched_at").desc()).write.parquet(landing)
    files = sorted(glob.glob(f"{landing}/*.parquet"))
    assert len(files) > 1
    part = str(tmp_path / "partial")
    os.makedirs(part)
    os.link(files[0], f"{part}/{os.path.basename(files[0])}")
    streams.stream_daily_fixes(spark, odd, store, landing=part, files_per_batch=1)
    for f in files[1:]:
        os.link(f, f"{part}/{os.path.basename(f)}")
    got = rows(streams.stream_daily_fixes(spark, odd, store, landing=part, files_per_batch=1))
    assert got == rows(issue_jobs.daily_fixes_with_lateness(spark, odd))
    assert sum(r[3] for r in got.elements()) > 0


def test_report_bundle_matches_each_report(spark, odd, store):
    from fixtrack.plans import issue_jobs, report_jobs

    bundle = {r["report"]: r for r in storage_jobs.report_bundle(spark, odd, store).collect()}
    assert set(bundle) == set(storage_jobs.REPORT_NAMES)
    for name, row in bundle.items():
        stored = rows(spark.read.parquet(row["path"]))
        assert sum(stored.values()) == row["rows"]
        job = getattr(report_jobs, name, None) or getattr(issue_jobs, name)
        assert stored == rows(job(spark, odd))
