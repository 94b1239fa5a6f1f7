"""Table operators against brute-force versions on small made-up rows."""

import datetime
import random

from pyspark.sql import functions as F
from fixtrack.operators.ordering import global_row_number, group_row_number
from fixtrack.operators.stats import histogram, quantile_buckets, stack_series, time_grid
from fixtrack.sources.extracts import cap_per_source


def test_global_row_number_is_a_permutation_in_order(spark):
    rnd = random.Random(7)
    data = [(rnd.randint(0, 50), i) for i in range(500)]
    df = spark.createDataFrame(data, "v int, i int")
    ranked = global_row_number(df, [F.col("v"), F.col("i")], "pos", partitions=5).collect()
    by_pos = sorted(ranked, key=lambda r: r["pos"])
    assert [r["pos"] for r in by_pos] == list(range(1, 501))
    assert [(r["v"], r["i"]) for r in by_pos] == sorted(data)


def test_group_row_number_with_one_hot_group(spark):
    # One group holds most rows, as a hot key would.
    data = [("hot" if i % 10 else f"g{i % 7}", i) for i in range(300)]
    df = spark.createDataFrame(data, "g string, i int")
    got = {(r["g"], r["i"]): r["rn"] for r in group_row_number(df, ["g"], [F.col("i")], "rn", 6).collect()}
    expected = {}
    for g in {d[0] for d in data}:
        for n, i in enumerate(sorted(i for gg, i in data if gg == g), start=1):
            expected[(g, i)] = n
    assert got == expected


def test_cap_per_source_keeps_first_rows_in_key_order(spark):
    ts = datetime.datetime(2011, 1, 1)
    rows = [("f", "P", str(i), f"P-{i:03d}", None, None, ts, ts, "Open", None, ts) for i in range(30)]
    rows += [("q", "P", str(i), f"P-{i:03d}", None, None, ts, ts, "Closed", "Fixed", ts) for i in range(5)]
    cols = "source string, project string, id string, key string, assignee string, reporter string, created timestamp_ntz, updated timestamp_ntz, status string, resolution string, fetched_at timestamp_ntz"
    union = spark.createDataFrame(rows, cols)
    sources = spark.createDataFrame([("f", "filter"), ("q", "query")], "name string, kind string")
    out = cap_per_source(union, sources, filter_cap=10, query_cap=10)
    keys = sorted(r["key"] for r in out.where("source = 'f'").collect())
    assert keys == [f"P-{i:03d}" for i in range(10)]
    assert out.where("source = 'q'").count() == 5


def test_histogram_is_right_closed_with_empty_bins(spark):
    values = [0, 10, 10, 11, 35, 100]
    df = spark.createDataFrame([(v,) for v in values], "x int")
    got = {r["bin"]: (r["lower"], r["upper"], r["count"]) for r in histogram(df, "x").collect()}
    assert got[0] == (0.0, 10.0, 3)
    assert got[1] == (10.0, 20.0, 1)
    assert got[2] == (20.0, 30.0, 0)
    assert got[3] == (30.0, 40.0, 1)
    assert got[9] == (90.0, 100.0, 1)
    assert sum(v[2] for v in got.values()) == len(values)


def test_quantile_buckets_follow_boundary_positions(spark):
    values = [1, 2, 2, 3, 5, 8, 13, 21, 34]
    df = spark.createDataFrame([(v,) for v in values], "x int")
    n = len(values)
    d = sorted(values)
    q = [d[0]] + [d[(i * (n - 1)) // 4] for i in range(1, 5)]
    expected = sorted(min(max(sum(1 for b in q if b < v) - 1, 0), 3) for v in values)
    got = sorted(r["bucket"] for r in quantile_buckets(df, "x", 4).collect())
    assert got == expected


def test_stack_expand_gives_equal_shares_on_empty_columns(spark):
    df = spark.createDataFrame(
        [(1, "a", 2.0), (1, "b", 6.0), (2, "a", 0.0), (2, "b", 0.0)], "x int, layer string, y double"
    )
    got = {(r["x"], r["layer"]): (r["y"], r["y0"]) for r in stack_series(df, "x", "layer", "y", "expand").collect()}
    assert got == {(1, "a"): (0.25, 0.0), (1, "b"): (0.75, 0.25), (2, "a"): (0.5, 0.0), (2, "b"): (0.5, 0.5)}
    zero = {(r["x"], r["layer"]): r["y0"] for r in stack_series(df, "x", "layer", "y").collect()}
    assert zero[(1, "b")] == 2.0


def test_weeks_start_on_sunday(spark):
    days = [datetime.date(2011, 3, 2), datetime.date(2011, 4, 20)]
    df = spark.createDataFrame([("p", d) for d in days], "g string, d date")
    ticks = time_grid(df, ["g"], "d").collect()
    assert ticks[0]["unit"] == "week"
    assert all(t["tick"].isoweekday() == 7 for t in ticks)


def test_running_total_before_matches_prefix_sums(spark):
    from fixtrack.operators.ordering import running_total_before

    rnd = random.Random(11)
    data = [(v, rnd.randint(1, 9)) for v in rnd.sample(range(1000), 300)]
    df = spark.createDataFrame(data, "v int, w int")
    got = {r["v"]: r["before"] for r in running_total_before(df, [F.col("v")], "w", "before", partitions=4).collect()}
    acc = 0
    for v, w in sorted(data):
        assert got[v] == acc
        acc += w


def test_quantile_buckets_with_one_value_holding_most_rows(spark):
    # Made-up values: 0 holds most rows, as a same-day fix often does.
    values = [0] * 70 + list(range(1, 31))
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x int")
    ordered = sorted(values)
    q = [ordered[(i * (len(ordered) - 1)) // 4] for i in range(5)]
    expected = sorted(
        min(max(sum(1 for b in q if b < v) - 1, 0), 3) if v is not None else 0 for v in values + [None]
    )
    got = sorted(r["bucket"] for r in quantile_buckets(df, "x", 4).collect())
    assert got == expected


def test_cap_per_source_with_a_hot_group_of_copies(spark):
    # Made-up extract: one row is copied 60 times and sits across the cap.
    ts = datetime.datetime(2011, 1, 1)
    cols = "source string, project string, id string, key string, assignee string, reporter string, created timestamp_ntz, updated timestamp_ntz, status string, resolution string, fetched_at timestamp_ntz"
    rows = [("f", "P", str(i), f"P-{i:03d}", None, None, ts, ts, "Open", None, ts) for i in range(20)]
    rows += [("f", "P", "7", "P-007", "ann", None, ts, ts, "Open", None, ts)] * 60
    rows += [("f", None, None, None, None, None, None, None, None, None, None)] * 3
    rows += [("q", "Q", "1", "Q-1", None, None, ts, ts, "Closed", "Fixed", ts)] * 4
    union = spark.createDataFrame(rows, cols)
    sources = spark.createDataFrame([("f", "filter"), ("q", "query")], "name string, kind string")
    out = cap_per_source(union, sources, filter_cap=40, query_cap=10)

    names = [c.split()[0] for c in cols.split(", ")]
    order = [names.index(c) for c in ["key", "project", "id", "assignee", "reporter", "created", "updated",
                                      "status", "resolution", "fetched_at"]]

    def order_key(r):
        # Ascending with NULLs last, column by column, as the cap orders rows.
        return tuple((r[i] is None, r[i] if r[i] is not None else 0) for i in order)

    f_rows = sorted((r for r in rows if r[0] == "f"), key=order_key)
    expected = sorted(map(repr, f_rows[:40] + [r for r in rows if r[0] == "q"]))
    got = sorted(repr(tuple(r)) for r in out.collect())
    assert got == expected


def test_cap_per_source_moves_no_source_into_one_task(spark):
    # The cut lies among the rows without a key, which differ in their other columns.
    ts = datetime.datetime(2011, 1, 1)
    cols = "source string, project string, id string, key string, assignee string, reporter string, created timestamp_ntz, updated timestamp_ntz, status string, resolution string, fetched_at timestamp_ntz"
    rows = [("f", "P", str(i), "P-1" if i < 3 else None, None, None, ts, ts, "Open", None, ts) for i in range(9)]
    union = spark.createDataFrame(rows * 2, cols)
    sources = spark.createDataFrame([("f", "filter")], "name string, kind string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = cap_per_source(union, sources, filter_cap=11, query_cap=1)
        # A sort-merge join would gather all rows of a source.
        assert "SortMergeJoin" not in out._jdf.queryExecution().executedPlan().toString()
        assert sorted(r["id"] for r in out.collect()) == sorted("00112233445")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
