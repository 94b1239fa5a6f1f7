"""Stored tables declared in the session catalog, and SQL with bind values over them.

Declaring the fixed issues and contributors as catalog tables over a store
folder lets analysts and report tools query them by name with Spark SQL.
The tables are external: their files stay in the store, and dropping a
table removes only its name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fixtrack.sources.storage import BucketedTable, VersionedTable
from fixtrack.sources.tables import CONTRIBUTOR_SCHEMA, FACT_SCHEMA, ISSUE_KEYS, STORED_ISSUE_SCHEMA

# The two stored tables and their declared schemas.
STORED_TABLES = {"fixed_issues": FACT_SCHEMA, "contributors": CONTRIBUTOR_SCHEMA}

# Marks what create_tables declared, and so may replace.
_DECLARED = "fixtrack.declared"


def _withdraw(spark: SparkSession, names: Sequence[str]) -> None:
    """Drops earlier declarations of ``names``; if one of them is anything else, nothing is dropped."""
    taken = [name for name in names if spark.catalog.tableExists(name)]
    for name in taken:
        if not spark.sql(f"SHOW TBLPROPERTIES {name}").where(F.col("key") == _DECLARED).count():
            raise ValueError(f"{name} exists and was not declared over a store; choose another prefix")
    for name in taken:
        kind = "VIEW" if spark.catalog.getTable(name).tableType == "VIEW" else "TABLE"
        spark.sql(f"DROP {kind} {name}")


def create_tables(spark: SparkSession, location: str, prefix: str = "fixtrack") -> dict[str, str]:
    """Declare ``<prefix>_fixed_issues`` and ``<prefix>_contributors`` over ``location``.

    ``location`` is a store, of which the current rows are declared, or a
    folder with plain Parquet files under ``location/<table>``. Names that this
    function declared before are pointed at ``location``; call it again after a
    load to see its rows. Any other table or view of such a name stays, and
    ``ValueError`` is raised before anything is declared. Returns the catalog name
    of each table.
    """
    names = {}
    _withdraw(spark, [f"{prefix}_{table}" for table in STORED_TABLES])
    for table, schema in STORED_TABLES.items():
        name, path = f"{prefix}_{table}", f"{location.rstrip('/')}/{table}"
        buckets = BucketedTable(spark, path, STORED_ISSUE_SCHEMA, ISSUE_KEYS).merge().folders
        if buckets:
            # The files of earlier loads lie in other partitions, which the filter prunes.
            held = ", ".join(f"'{folder}/{bucket}'" for bucket, folder in sorted(buckets.items()))
            spark.sql(
                f"CREATE VIEW {name} TBLPROPERTIES ('{_DECLARED}' = 'true') AS "
                f"SELECT {', '.join(schema.fieldNames())} FROM parquet.`{path}` WHERE concat('write=', write, '/', bucket) IN ({held})"
            )
        else:
            current = VersionedTable(spark, path, schema).latest_folder() or path
            spark.catalog.createTable(name, path=current, source="parquet", schema=schema)
            spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{_DECLARED}' = 'true')")
        names[table] = name
    return names


def scan_table(
    spark: SparkSession,
    name: str,
    columns: Sequence[str] | None = None,
    where: Column | str | None = None,
) -> DataFrame:
    """Read a catalog table; the filter and the column list reach the file scan."""
    df = spark.table(name)
    if where is not None:
        df = df.where(where)
    return df.select(*columns) if columns else df


# Matched fixed issues and distinct contributors per project and organization,
# from the two catalog tables named by :issues and :people. Issues are counted
# per (project, assignee) before the join, so a busy assignee is one row per
# task on either side of the shuffle. :since NULL keeps every day.
ORGANIZATION_REPORT_STATEMENT = """
WITH per_assignee AS (
  SELECT project, assignee, count(*) AS n
  FROM IDENTIFIER(:issues)
  WHERE assignee IS NOT NULL AND (:since IS NULL OR updated >= :since)
  GROUP BY project, assignee
)
SELECT p.project, c.organization,
       CAST(sum(p.n) AS BIGINT) AS total_issues,
       count(DISTINCT p.assignee) AS unique_contributors
FROM per_assignee p
JOIN IDENTIFIER(:people) c ON p.assignee = c.username
GROUP BY p.project, c.organization
ORDER BY p.project NULLS LAST
"""
