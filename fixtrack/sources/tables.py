"""Readers for the input tables, with explicit schemas.

Tables are Parquet datasets named ``<name>.parquet`` inside one folder. The
readers take that folder as an argument; nothing here names a location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_ISSUE_COLUMNS = [
    "project",
    "id",
    "key",
    "assignee",
    "reporter",
    "created",
    "updated",
    "status",
    "resolution",
    "source",
    "fetched_at",
]

RAW_ISSUE_SCHEMA = T.StructType(
    [
        T.StructField("project", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("assignee", T.StringType()),
        T.StructField("reporter", T.StringType()),
        T.StructField("created", T.TimestampNTZType()),
        T.StructField("updated", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("resolution", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)

DIRECTORY_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("fullname", T.StringType()),
        T.StructField("email", T.StringType()),
    ]
)

STAGED_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

FIX_LOG_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("fixed_on", T.DateType()),
        T.StructField("organization", T.StringType()),
    ]
)

ORG_RULE_SCHEMA = T.StructType(
    [
        T.StructField("priority", T.IntegerType()),
        T.StructField("match_on", T.StringType()),
        T.StructField("match_value", T.StringType()),
        T.StructField("organization", T.StringType()),
    ]
)

SOURCE_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("filter_id", T.LongType()),
        T.StructField("since", T.DateType()),
    ]
)

FACT_SCHEMA = T.StructType(
    [
        T.StructField("project", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("assignee", T.StringType()),
        T.StructField("reporter", T.StringType()),
        T.StructField("created", T.DateType()),
        T.StructField("updated", T.DateType()),
    ]
)

# The stored fixed-issue table keeps the full timestamps of each version so
# that a later load can tell which version of an issue is the latest.
STORED_ISSUE_SCHEMA = T.StructType(
    FACT_SCHEMA.fields
    + [
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)

ISSUE_KEYS = ["project", "key"]

CONTRIBUTOR_SCHEMA = T.StructType(
    [
        T.StructField("username", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("email_domain", T.StringType()),
        T.StructField("organization", T.StringType()),
    ]
)

SCHEMAS = {
    "tracker_issues": RAW_ISSUE_SCHEMA,
    "directory_users": DIRECTORY_SCHEMA,
    "staged_lines": STAGED_LINE_SCHEMA,
    "fix_log": FIX_LOG_SCHEMA,
    "org_rules": ORG_RULE_SCHEMA,
    "issue_sources": SOURCE_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table; known tables get their declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


class Tables:
    """The input tables of one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
