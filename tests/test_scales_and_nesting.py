"""Chart scales, nesting over several keys, and lookups in a live directory."""

import pytest
from pyspark.sql import functions as F

from fixtrack.operators import reshape
from fixtrack.operators.scales import Scale, fit_scale
from fixtrack.sources.directory import look_up_live


def _values(spark, scale, xs):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(xs)], "i int, x double")
    rows = df.select("i", scale.apply(F.col("x")).alias("y")).withColumn("back", scale.invert(F.col("y")))
    return [(r.y, r.back) for r in rows.orderBy("i").collect()]


@pytest.mark.parametrize(
    "scale, expected",
    [
        (Scale((0, 10), (0, 100)), {5: 50, 12: 120, -1: -10}),
        (Scale((0, 10), (100, 0)), {5: 50, 0: 100}),
        (Scale((1, 100), (0, 640), "log"), {1: 0, 10: 320, 1000: 960}),
        (Scale((-100, -1), (0, 2), "log"), {-100: 0, -10: 1, -1: 2}),
        (Scale((1, 8), (0, 3), "log", base=2), {2: 1, 4: 2}),
        (Scale((0, 100), (0, 10), "root"), {25: 5, 400: 20}),
        (Scale((-10, 0, 1), (0, 50, 100)), {-5: 25, 0: 50, 0.5: 75, 2: 150, -12: -10}),
    ],
)
def test_scales_map_and_invert(spark, scale, expected):
    got = _values(spark, scale, [float(x) for x in expected])
    assert [y for y, _ in got] == pytest.approx([float(y) for y in expected.values()])
    assert [back for _, back in got] == pytest.approx([float(x) for x in expected])


def test_scale_of_missing_and_single_values(spark):
    assert _values(spark, Scale((0, 1)), [None]) == [(None, None)]
    assert _values(spark, Scale((1, 10), kind="log"), [0.0, -5.0]) == [(None, None)] * 2
    assert _values(spark, Scale((3, 3), (0, 10)), [3.0])[0][0] == 5.0


def test_rounded_domains():
    assert Scale((0.20147, 0.99667)).rounded().domain == (0.2, 1.0)
    assert Scale((13, 1894)).rounded().domain == (0.0, 1900.0)
    assert Scale((0.20147, 0.99667), kind="log").rounded().domain == (0.1, 1.0)
    assert Scale((1, 1000), kind="log").rounded().domain == (1.0, 1000.0)
    assert Scale((-950, -2), kind="log").rounded().domain == (-1000.0, -1.0)
    with pytest.raises(ValueError, match="zero"):
        Scale((0, 10), kind="log")


def test_scale_fitted_to_a_column(spark):
    df = spark.createDataFrame([(4,), (None,), (9,)], "x int")
    assert fit_scale(df, "x", range=(0.0, 2.0)) == Scale((4.0, 9.0), (0.0, 2.0))
    with pytest.raises(ValueError, match="no values"):
        fit_scale(df.where("x > 10"), "x")


def test_nesting_three_keys_and_flattening_them_again(spark):
    rows = [("p", "x", "u", 1), ("p", "x", "u", 2), ("p", "x", None, 3), ("p", None, "v", 4), ("q", "y", "u", 5)]
    df = spark.createDataFrame(rows, "project string, organization string, assignee string, key int")
    keys = ["project", "organization", "assignee"]
    nested = reshape.nest(df, keys, "key", ["organizations", "assignees", "keys"])
    got = {r.project: r.organizations for r in nested.collect()}
    assert [o.organization for o in got["p"]] == ["x", None]
    assert [(a.assignee, a["keys"]) for a in got["p"][0].assignees] == [("u", [1, 2]), (None, [3])]

    counted = reshape.nest_rollup(df, keys, ["organizations", "assignees", "issues"])
    flat = reshape.flatten(counted, ["organizations", "assignees"])
    assert flat.columns == [*keys, "issues"]
    expected = df.groupBy(*keys).count().collect()
    assert sorted(map(repr, map(tuple, flat.collect()))) == sorted(map(repr, map(tuple, expected)))


def test_live_lookup_asks_once_for_each_name(spark, tmp_path):
    # Made-up people; every question is noted in a file of its own client.
    people = {"ann": ("Ann A", "ann@example.org"), "bob": (None, None)}
    log = str(tmp_path)

    def connect():
        import uuid

        notes = f"{log}/{uuid.uuid4().hex}"

        def client(name):
            with open(notes, "a") as f:
                f.write(f"{name}\n")
            return people.get(name)

        return client

    names = spark.createDataFrame([("ann",), ("bob",), ("ann",), ("eve",), (None,)], "name string")
    got = {tuple(r) for r in look_up_live(names, connect, clients=2).collect()}
    assert got == {
        ("ann", True, "Ann A", "ann@example.org"), ("bob", True, None, None), ("eve", False, None, None)
    }
    clients = list(tmp_path.iterdir())
    assert sorted("".join(c.read_text() for c in clients).split()) == ["ann", "bob", "eve"]
    assert len(clients) <= 2
    empty = look_up_live(names.where("name = 'none'"), connect)
    assert empty.count() == 0
