"""What the stored tables do when their input changes, is empty, or a load stops half way."""

import datetime

import pytest
from pyspark.sql import functions as F

from fixtrack.operators import approx, audits, reports, stats
from fixtrack.plans import report_jobs, storage_jobs
from fixtrack.plans.inputs import fixed, tables
from fixtrack.sources.catalog import create_tables
from fixtrack.sources.storage import BucketedTable
from fixtrack.streaming import streams
from tests.helpers import TABLES, rows


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def _input(spark, odd, folder, change=lambda df: df, parts=3):
    """A copy of the input tables whose export is a folder of several files."""
    for name in TABLES:
        df = spark.read.parquet(f"{odd}/{name}.parquet")
        df = change(df).repartition(parts) if name == "tracker_issues" else df
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_streams_read_an_export_stored_as_a_folder(spark, odd, store, tmp_path):
    folder = _input(spark, odd, tmp_path / "in")
    want = rows(storage_jobs.ingest_fixed_issues(spark, odd, store + "-batch"))
    assert rows(streams.stream_issue_upserts(spark, folder, store, files_per_batch=2)) == want
    totals = streams.stream_project_totals(spark, folder, store + "-totals", files_per_batch=2)
    assert rows(totals) == rows(reports.totals_by_project(fixed(tables(spark, odd))))


def test_an_export_without_fixed_issues_loads_nothing(spark, odd, store, tmp_path):
    folder = _input(spark, odd, tmp_path / "in", lambda df: df.where("status = 'Open'"))
    assert storage_jobs.ingest_fixed_issues(spark, folder, store).count() == 0
    assert storage_jobs.append_issue_load(spark, folder, store).count() == 0
    assert streams.stream_issue_upserts(spark, folder, store).count() == 0


def test_every_default_append_adds_all_rows(spark, odd, store):
    once = rows(storage_jobs.append_issue_load(spark, odd, store))
    assert rows(storage_jobs.append_issue_load(spark, odd, store)) == once + once


def test_a_second_refresh_on_one_day_follows_the_new_export(spark, odd, store, tmp_path):
    before = {r.username for r in storage_jobs.nightly_refresh(spark, odd, store).collect()}
    gone = sorted(before)[0]
    heir = sorted(before)[1]
    later = F.col("updated") + F.expr("INTERVAL 1 DAY")

    def reassign(df):
        moved = F.col("assignee") == gone
        return df.withColumn("updated", F.when(moved, later).otherwise(F.col("updated"))).withColumn(
            "assignee", F.when(moved, F.lit(heir)).otherwise(F.col("assignee"))
        )

    folder = _input(spark, odd, tmp_path / "in", reassign)
    after = {r.username for r in storage_jobs.nightly_refresh(spark, folder, store).collect()}
    assert gone not in after and heir in after


def test_an_upsert_stopped_before_its_switch_loses_nothing(spark, store, monkeypatch):
    schema = storage_jobs.STORED_ISSUE_SCHEMA
    day, time = datetime.date(2011, 1, 1), datetime.datetime(2011, 1, 1)

    def issues(keys, who):
        return spark.createDataFrame([("P", 1, k, who, None, day, day, time, time) for k in keys], schema)

    table = BucketedTable(spark, f"{store}/t", schema, ["project", "key"], buckets=2)
    order = storage_jobs.issue_version_order()
    table.upsert(issues(["a", "b", "c"], "ann"), order)
    monkeypatch.setattr(table, "_switch", lambda manifest: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        table.upsert(issues(["c", "d"], "aaa"), order)
    assert {r.key: r.assignee for r in table.read().collect()} == dict.fromkeys("abc", "ann")
    monkeypatch.undo()
    table.upsert(issues(["c", "d"], "aaa"), order)
    assert {r.key: r.assignee for r in table.read().collect()} == {"a": "ann", "b": "ann", "c": "aaa", "d": "aaa"}


def test_catalog_tables_show_only_the_current_rows_of_a_store(spark, odd, store):
    storage_jobs.nightly_refresh(spark, odd, store)
    people = storage_jobs.nightly_refresh(spark, odd, store)
    names = create_tables(spark, store, "current_rows")
    assert rows(spark.table(names["contributors"])) == rows(people)
    assert rows(spark.table(names["fixed_issues"])) == rows(fixed(tables(spark, odd)))


def test_parts_of_a_staged_file_all_load_and_reload_nothing(spark, store, tmp_path):
    line = "P\t{}\tP-{}\tann\tbob\t2011-01-01\t2011-01-02"
    schema = "line_id long, line string, file_name string"
    for part in (1, 2, 2):
        rows_ = [(part, line.format(part, part), "20110103x.dat")]
        spark.createDataFrame(rows_, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "landing"))
        loaded = streams.stream_staged_files(spark, str(tmp_path / "landing"), store, files_per_batch=1)
    assert sorted(r.key for r in loaded.collect()) == ["P-1", "P-2"]


def test_two_copies_of_a_staged_file_in_one_batch_load_once(spark, store, tmp_path):
    schema = "line_id long, line string, file_name string"
    line = [(1, "P\t1\tP-1\tann\tbob\t2011-01-01\t2011-01-02", "20110103x.dat")]
    for _ in range(2):
        spark.createDataFrame(line, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "landing"))
    assert streams.stream_staged_files(spark, str(tmp_path / "landing"), store).count() == 1


def test_a_day_written_again_keeps_no_file_of_an_emptied_source(spark, odd, store, tmp_path):
    name = storage_jobs.write_staging(spark, odd, store).first().file_name
    day = datetime.datetime.strptime(name[:8], "%Y%m%d").date()
    folder = _input(spark, odd, tmp_path / "in", lambda df: df.where("status = 'Open'"))
    assert storage_jobs.write_staging(spark, folder, store, run_date=day).count() == 0


def test_days_with_late_rows_only_are_counted_beside_the_report(spark):
    per_key = spark.createDataFrame(
        [("P", datetime.date(2011, 1, 1), "P-1", 0, 2), ("P", datetime.date(2011, 1, 2), "P-2", 1, 3)],
        "project string, day date, key string, on_time_rows long, late_rows long",
    )
    assert [r.late_rows for r in audits.late_only_days(per_key).collect()] == [2]
    assert [r.dropped_late for r in audits.daily_fixes_from_lateness(per_key).collect()] == [3]


def test_unique_contributors_stay_within_five_percent_for_small_projects(spark):
    people = spark.range(3000 * 12).select(
        F.concat(F.lit("p"), F.col("id") % 3000).alias("project"),
        F.concat(F.lit("u"), "id").alias("assignee"),
        F.lit(datetime.date(2012, 1, 1)).alias("updated"),
    )
    found = approx.approx_unique_contributors(people)
    assert found.where("abs(approx_contributors - 12) > 0.6").count() == 0


def test_reports_come_in_order(spark, odd):
    projects = [r.project for r in report_jobs.order_by_project(spark, odd).collect()]
    assert projects == sorted(projects, key=lambda p: (p is None, p))
    counts = [("P", "a", None, 1), ("P", "b", None, 3), ("Q", "c", None, None), ("Q", "d", None, 2)]
    made = spark.createDataFrame(counts, "project string, full_name string, organization string, fixed_issues long")
    for direction, order in (("desc", "bdac"), ("asc", "adbc")):
        report = reports.sort_report(made, "fixed_issues", direction)
        assert [r.full_name for r in report.collect()] == list(order)


def test_year_ticks_stay_under_the_limit(spark):
    days = spark.createDataFrame([("p", datetime.date(1900, 5, 1)), ("p", datetime.date(2012, 5, 1))], "g string, d date")
    ticks = stats.time_grid(days, ["g"], "d").collect()
    assert {(t.unit, t.step) for t in ticks} == {("year", 20)}
    assert [t.tick.year for t in ticks] == [1920, 1940, 1960, 1980, 2000]
