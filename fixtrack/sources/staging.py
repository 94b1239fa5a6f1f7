"""Tab-separated staging text: writing batches and reading lines back.

A staged line holds the seven fact fields joined by tabs. Fields are escaped
(backslash, tab, newline, carriage return) and NULL is written ``\\N``, so a
line always has exactly seven fields and parses back to the same row.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fixtrack.functions.columns import (
    NULL_MARKER,
    day_text,
    escape_field,
    parse_id,
    strict_day,
    unescape_field,
)
from fixtrack.operators.issues import FACT_COLUMNS

STAGED_FIELDS = FACT_COLUMNS


def serialize_line(df: DataFrame) -> Column:
    """One escaped, tab-joined line from the seven fact columns."""
    fields = [
        escape_field("project"),
        escape_field(F.col("id").cast("string")),
        escape_field("key"),
        escape_field("assignee"),
        escape_field("reporter"),
        escape_field(day_text("created")),
        escape_field(day_text("updated")),
    ]
    return F.concat_ws("\t", *fields)


def serialize_rows(facts: DataFrame) -> DataFrame:
    """Project, key and the staged line of every fact row."""
    return facts.select("project", "key", serialize_line(facts).alias("line"))


def staging_file_name(run_date: datetime.date, source: Column) -> Column:
    """Run day as YYYYMMDD, then the source name, then ``.dat``."""
    return F.concat(F.lit(run_date.strftime("%Y%m%d")), source, F.lit(".dat"))


def write_staging(batch: DataFrame, folder: str, run_date: datetime.date) -> None:
    """Write each source's facts as one staging file per run day and source.

    ``batch`` holds the fact columns and ``source``. A staging file is the
    folder ``file_name=<YYYYMMDD><source>.dat`` inside ``folder``, which holds
    one write and nothing else.
    """
    lines = batch.select(
        staging_file_name(run_date, F.col("source")).alias("file_name"),
        serialize_line(batch).alias("value"),
    )
    (
        lines.hint("rebalance", "file_name")
        .write.mode("overwrite")
        .partitionBy("file_name")
        .text(folder)
    )


STAGED_TEXT_SCHEMA = T.StructType(
    [T.StructField("value", T.StringType()), T.StructField("file_name", T.StringType())]
)


def read_staging_files(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of written staging files as (file_name, line)."""
    return spark.read.schema(STAGED_TEXT_SCHEMA).text(folder).select(
        "file_name", F.col("value").alias("line")
    )


def _fields(line: Column) -> Column:
    return F.split(F.regexp_replace(line, "\r$", ""), "\t", -1)


def _field(i: int) -> Column:
    return F.get(F.col("_fields"), i)


def read_staging(lines: DataFrame) -> DataFrame:
    """Staged lines with exactly seven fields as typed fact columns, by position.

    ``\\N`` is NULL, escapes are decoded, text is kept as written; an id that
    is not an integer and a day that is not a valid YYYY-MM-DD become NULL.
    Lines with another field count give no row.
    """
    split = lines.withColumn("_fields", _fields(F.col("line")))
    seven = split.where(F.size("_fields") == 7)
    text = {name: unescape_field(_field(i)) for i, name in enumerate(STAGED_FIELDS)}
    return seven.select(
        "line_id",
        "file_name",
        text["project"].alias("project"),
        parse_id(text["id"]).alias("id"),
        text["key"].alias("key"),
        text["assignee"].alias("assignee"),
        text["reporter"].alias("reporter"),
        strict_day(text["created"]).alias("created"),
        strict_day(text["updated"]).alias("updated"),
    )


# Reasons a staged line is quarantined, in the order they are tested.
STAGED_REJECT_REASONS = (
    "field_count",
    "missing_project",
    "missing_key",
    "missing_id",
    "bad_id",
    "missing_created",
    "bad_created",
    "missing_updated",
    "bad_updated",
)


def _blank(c: Column) -> Column:
    return c.isNull() | (c == "")


def parse_staged_lines(lines: DataFrame) -> DataFrame:
    """Every staged line with its typed fields and ``reject_reason`` (NULL when good).

    A field equal to ``\\N`` is NULL and an assignee or reporter equal to
    ``None`` is NULL; other text is kept exactly as written.
    """
    split = lines.withColumn("_fields", F.split(F.col("line"), "\t", -1))
    raw = {name: F.when(_field(i) != NULL_MARKER, _field(i)) for i, name in enumerate(STAGED_FIELDS)}
    for user in ("assignee", "reporter"):
        raw[user] = F.when(raw[user] != "None", raw[user])
    reason = (
        F.when(F.size("_fields") != 7, "field_count")
        .when(_blank(raw["project"]), "missing_project")
        .when(_blank(raw["key"]), "missing_key")
        .when(_blank(raw["id"]), "missing_id")
        .when(parse_id(raw["id"]).isNull(), "bad_id")
        .when(_blank(raw["created"]), "missing_created")
        .when(strict_day(raw["created"]).isNull(), "bad_created")
        .when(_blank(raw["updated"]), "missing_updated")
        .when(strict_day(raw["updated"]).isNull(), "bad_updated")
    )
    return split.select(
        "line_id",
        "file_name",
        "line",
        raw["project"].alias("project"),
        parse_id(raw["id"]).alias("id"),
        raw["key"].alias("key"),
        raw["assignee"].alias("assignee"),
        raw["reporter"].alias("reporter"),
        strict_day(raw["created"]).alias("created"),
        strict_day(raw["updated"]).alias("updated"),
        reason.alias("reject_reason"),
    )


def good_staged_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reject_reason").isNull()).select(
        "line_id", "file_name", *STAGED_FIELDS
    )


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reject_reason").isNotNull()).select(
        "line_id", "file_name", "line", "reject_reason"
    )


def staged_counts(parsed: DataFrame) -> DataFrame:
    """Accepted and rejected lines per staging file."""
    ok = F.col("reject_reason").isNull()
    return parsed.groupBy("file_name").agg(
        F.count_if(ok).alias("accepted"), F.count_if(~ok).alias("rejected")
    )
