import collections
import datetime
import decimal

TABLES = ["tracker_issues", "directory_users", "staged_lines", "fix_log", "org_rules", "issue_sources"]


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (datetime.datetime, datetime.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    return v


def rows(df):
    return collections.Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck_rows(folder, sql):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return collections.Counter(tuple(norm(x) for x in r) for r in con.execute(sql).fetchall())
