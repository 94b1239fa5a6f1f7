"""Edge cases of the column rules, built from small rows made up for the tests."""

import datetime


from fixtrack.functions.columns import email_domain, escape_field, parse_id, strict_day, unescape_field
from fixtrack.operators.contributors import (
    assign_org_by_domain,
    assign_org_by_name,
    attribute_organizations,
)
from fixtrack.operators.issues import split_rejects
from fixtrack.sources.tables import RAW_ISSUE_SCHEMA


def test_parse_id(spark):
    values = ["7731", " 7731 ", "+5", "-0", "12O44", "n/a", "", "-", None, "99999999999999999999", "1.0", "\t42\n"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_id("v")).collect()]
    assert got == [7731, 7731, 5, 0, None, None, None, None, None, None, None, 42]


def test_email_domain(spark):
    values = ["a@b.example", "a@b@c", "a@", "@b", "x at y", None, "a@B.EXAMPLE", "a@b.example "]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(email_domain("v")).collect()]
    assert got == ["b.example", "b", "", "b", None, None, "B.EXAMPLE", "b.example "]


def test_strict_day(spark):
    values = ["2011-03-05", "2011-02-30", "2011-3-5", "2011-03-05 10:00", "2011-03-05\r", None, ""]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(strict_day("v")).collect()]
    assert got == [datetime.date(2011, 3, 5), None, None, None, None, None, None]


def test_escape_round_trip(spark):
    # Made-up field values with every character the escaping must handle.
    values = ["plain", "tab\there", "line\nbreak", "cr\rhere", "back\\slash", "\\t literal", "\\N", None, ""]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    back = df.select("v", unescape_field(escape_field("v")).alias("w")).collect()
    for r in back:
        assert r["v"] == r["w"]
    lines = df.select(escape_field("v").alias("e")).collect()
    assert all("\t" not in r["e"] and "\n" not in r["e"] for r in lines)


def _users(spark):
    return spark.createDataFrame(
        [
            ("ann", "a.example"),
            ("bob", "b.example"),
            ("cat", "A.EXAMPLE"),
            ("dan", None),
        ],
        "username string, email_domain string",
    )


def test_attribute_equals_rules_applied_in_order(spark):
    rules = [
        (1, "email_domain", "a.example", "Org A"),
        (2, "username", "ann", "Org N"),
        (3, "email_domain", "b.example", "Org B"),
        (3, "username", "bob", "Org Z"),
        (4, "username", "dan", "Org D"),
        (4, "username", "dan", "Org D"),
        (5, "email_domain", "A.example", "Nobody"),
    ]
    rules_df = spark.createDataFrame(rules, "priority int, match_on string, match_value string, organization string")
    got = {r["username"]: r["organization"] for r in attribute_organizations(_users(spark), rules_df).collect()}
    users = _users(spark)
    for priority, kind, value, org in sorted(rules, key=lambda r: (r[0], r[3])):
        if kind == "email_domain":
            users = assign_org_by_domain(users, [value], org)
        else:
            users = assign_org_by_name(users, [value], org)
    expected = {r["username"]: r["organization"] for r in users.collect()}
    assert got == expected
    assert got == {"ann": "Org N", "bob": "Org Z", "cat": None, "dan": "Org D"}


def test_split_rejects_law(spark):
    ts = datetime.datetime(2011, 1, 2, 3, 4, 5)
    raw = [
        ("P", "1", "P-1", "a", "r", ts, ts, "Closed", "Fixed", "s", ts),
        (None, "2", "P-2", "a", "r", ts, ts, "Closed", "Fixed", "s", ts),
        ("P", "x", "P-3", "a", "r", ts, ts, "Closed", "Fixed", "s", ts),
        ("P", "4", None, "a", "r", ts, ts, "Closed", "Fixed", "s", ts),
        ("P", "5", "P-5", "a", "r", None, ts, "Closed", "Fixed", "s", ts),
        ("P", "", "P-6", None, "r", ts, ts, "Closed", "Fixed", "s", ts),
        ("P", None, "P-7", "Ünï", "r", ts, ts, "Closed", "Fixed", "s", ts),
    ]
    df = split_rejects(spark.createDataFrame(raw, RAW_ISSUE_SCHEMA))
    reasons = [r["reject_reason"] for r in df.orderBy("key").collect()]
    assert df.count() == len(raw)
    by_key = {r["key"]: r["reject_reason"] for r in df.collect()}
    assert by_key == {
        "P-1": None,
        "P-2": "missing_project",
        "P-3": "bad_id",
        None: "missing_key",
        "P-5": "missing_created",
        "P-6": "bad_id",
        "P-7": "missing_id",
    }
    assert reasons.count(None) + sum(1 for r in reasons if r) == len(raw)


def test_assign_org_is_exact(spark):
    users = _users(spark)
    got = {r["username"]: r["organization"] for r in assign_org_by_domain(users, ["a.example"], "X").collect()}
    assert got == {"ann": "X", "bob": None, "cat": None, "dan": None}
    names = assign_org_by_name(users, ["ANN", "bob", "zed"], "Y")
    assert {r["username"]: r["organization"] for r in names.collect()} == {
        "ann": None,
        "bob": "Y",
        "cat": None,
        "dan": None,
    }
