"""Per-source extracts of the tracker exports.

A configured source is either a saved filter, whose rows the tracker already
selected, or a fixed-issue query with its own start day. All sources are
extracted in one scan: the raw rows are joined to the small source table and
the query predicate is applied per row, instead of one scan per source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fixtrack.functions.columns import FIXED_RESOLUTION, FIXED_STATUSES
from fixtrack.operators.ordering import running_total_before
from fixtrack.sources.storage import stored
from fixtrack.sources.tables import RAW_ISSUE_COLUMNS

# Row caps of one tracker request: saved filters and fixed-issue queries.
FILTER_ROW_CAP = 100_000
QUERY_ROW_CAP = 1_000_000

UNION_COLUMNS = ["source"] + [c for c in RAW_ISSUE_COLUMNS if c != "source"]


def query_predicate(since: Column) -> Column:
    """Closed or Resolved as Fixed and updated strictly after midnight of ``since``."""
    return (
        F.col("status").isin(*FIXED_STATUSES)
        & (F.col("resolution") == FIXED_RESOLUTION)
        & (F.col("updated") > since.cast("timestamp_ntz"))
    )


def _delivered(raw: DataFrame, sources: DataFrame) -> DataFrame:
    src = sources.select(
        F.col("name").alias("source"),
        F.col("kind").alias("_kind"),
        F.col("since").alias("_since"),
    )
    joined = raw.join(src, "source", "inner")
    keep = (F.col("_kind") == "filter") | (
        (F.col("_kind") == "query") & query_predicate(F.col("_since"))
    )
    return joined.where(keep)


def union_sources(raw: DataFrame, sources: DataFrame) -> DataFrame:
    """Rows every configured source delivers, tagged by source, copies kept."""
    return _delivered(raw, sources).select(*UNION_COLUMNS)


def extract_source(raw: DataFrame, sources: DataFrame, name: str | Column, kind: str) -> DataFrame:
    """Rows one source of the given kind delivers, with the eleven raw columns."""
    name = F.lit(name) if isinstance(name, str) else name
    one = sources.where((F.col("name") == name) & (F.col("kind") == kind))
    return _delivered(raw.where(F.col("source") == name), one).select(*RAW_ISSUE_COLUMNS)


def extract_by_query(raw: DataFrame, sources: DataFrame, name: str | Column) -> DataFrame:
    """Fixed issues a query-kind source delivers after its start day.

    The predicate is applied to the raw rows before the join, with the start
    day as a scalar, so that the scan can skip what does not qualify.
    """
    wanted = F.lit(name) if isinstance(name, str) else name
    since = sources.where((F.col("name") == wanted) & (F.col("kind") == "query")).agg(F.min("since")).scalar()
    return extract_source(raw.where(query_predicate(since)), sources, name, "query")


def extract_by_saved_filter(raw: DataFrame, sources: DataFrame, name: str | Column) -> DataFrame:
    """Rows a saved-filter source delivers, exactly as the tracker returned them."""
    return extract_source(raw, sources, name, "filter")


def cap_order() -> list[Column]:
    return [
        F.col(c).asc_nulls_last()
        for c in ["key", "project", "id", "assignee", "reporter", "created", "updated",
                  "status", "resolution", "fetched_at"]
    ]


def cap_per_source(
    union: DataFrame,
    sources: DataFrame,
    filter_cap: int = FILTER_ROW_CAP,
    query_cap: int = QUERY_ROW_CAP,
) -> DataFrame:
    """Keep the first rows of each source in key order, up to its request cap.

    A source holding more rows than its cap is cut at one key: rows with smaller
    keys stay, and of the rows with that key as many as there is room for. The cut
    comes from the number of rows per key, so only the rows of that key are ranked
    by their other columns. There only identical rows tie: they are counted once
    with their number of copies, and at most the cap's worth of copies is expanded
    again. Both running totals go over range partitions (see ``running_total_before``),
    and the cuts, one per source, are broadcast; a source holding a third of all
    rows, or a group of copies that large, is still split over many tasks.
    """
    caps = sources.select(
        F.col("name").alias("source"),
        F.when(F.col("kind") == "filter", F.lit(filter_cap))
        .otherwise(F.lit(query_cap))
        .alias("_cap"),
    )
    sizes = union.groupBy("source").agg(F.count(F.lit(1)).alias("_rows"))
    over = sizes.join(caps, "source").where(F.col("_rows") > F.col("_cap")).select("source", "_cap")
    keys = union.join(F.broadcast(over), "source").groupBy("source", "_cap", "key").agg(F.count(F.lit(1)).alias("_n"))
    cuts = (
        _with_room(keys, [F.col("key").asc_nulls_last()], "_n")
        .where((F.col("_room") > 0) & (F.col("_room") <= F.col("_n")))
        .select("source", F.col("key").alias("_cut"), F.col("_room").alias("_cap"))
    )
    tagged = union.join(F.broadcast(stored(cuts, "cuts")), "source", "left")
    smaller = F.col("key").isNotNull() & (F.col("_cut").isNull() | (F.col("key") < F.col("_cut")))
    passing = tagged.where(F.col("_cap").isNull() | smaller).select(*UNION_COLUMNS)
    copies = (
        tagged.where(F.col("_cap").isNotNull() & F.col("key").eqNullSafe(F.col("_cut")))
        .groupBy(*UNION_COLUMNS, "_cap")
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    kept = (
        _with_room(copies, cap_order(), "_copies")
        .withColumn("_keep", F.least("_copies", "_room").cast("int"))
        .where(F.col("_keep") > 0)
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_keep"))))
        .select(*UNION_COLUMNS)
    )
    return passing.unionByName(kept)


def _with_room(counted: DataFrame, order: list[Column], count: str) -> DataFrame:
    """Adds ``_room``: how much of its source's ``_cap`` the rows before each row in ``order`` leave."""
    placed = running_total_before(counted, [F.col("source").asc(), *order], count, "_before")
    starts = placed.groupBy("source").agg(F.min("_before").alias("_start"))
    return placed.join(F.broadcast(starts), "source").withColumn("_room", F.col("_cap") - (F.col("_before") - F.col("_start")))
