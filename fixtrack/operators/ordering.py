"""Distributed row numbers over a total order.

A plain ``row_number()`` over a window without ``partitionBy`` moves every
row into one task, and a window partitioned by a hot group does the same for
that group. Here rows are range-partitioned on the order instead, so each
task holds one contiguous slice of it; each row gets its position inside the
slice from ``monotonically_increasing_id``; and a table of slice sizes, one
row per partition and so bounded by the partition count, turns local
positions into global ones.

The tagged rows are checkpointed (a reliable checkpoint in the cluster's
``spark.checkpoint.dir``) before they are read twice, so that a lost
executor cannot renumber a slice between the two reads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fixtrack.sources.storage import shared_folder

_LOCAL_BITS = 33


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def global_row_number(
    df: DataFrame,
    order: Sequence[Column],
    out: str = "_rank",
    partitions: int | None = None,
) -> DataFrame:
    """Adds ``out``: the 1-based position of each row in ``order``.

    Rows equal in every order column get distinct, arbitrary positions; they
    share one range partition, so an order with many ties should go through
    :func:`running_total_before` over counts per distinct value instead.
    """
    n = _partitions(df, partitions)
    shared_folder(df.sparkSession)
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ordered.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    tagged = tagged.withColumn("_slice", F.shiftright("_mid", _LOCAL_BITS)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    sizes = tagged.groupBy("_slice").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        tagged.join(F.broadcast(offsets), "_slice")
        .withColumn(out, F.col("_offset") + F.col("_local") + F.lit(1))
        .drop("_mid", "_slice", "_local", "_offset")
    )


def running_total_before(
    df: DataFrame,
    order: Sequence[Column],
    weight: str,
    out: str = "_before",
    partitions: int | None = None,
) -> DataFrame:
    """Adds ``out``: the sum of ``weight`` over all rows before each row in ``order``.

    Meant for rows unique in ``order`` (such as one row per distinct value
    with its count), so the range partitions are even. Each slice sums its
    own rows, and the slice totals, one row per partition, are added in.
    """
    n = _partitions(df, partitions)
    shared_folder(df.sparkSession)
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ordered.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    tagged = tagged.withColumn("_slice", F.shiftright("_mid", _LOCAL_BITS))
    sizes = tagged.groupBy("_slice").agg(F.sum(weight).alias("_w"))
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_slice", F.coalesce(F.sum("_w").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_slice").orderBy("_mid").rowsBetween(Window.unboundedPreceding, -1)
    return (
        tagged.withColumn("_local", F.coalesce(F.sum(weight).over(within), F.lit(0)))
        .join(F.broadcast(offsets), "_slice")
        .withColumn(out, F.col("_offset") + F.col("_local"))
        .drop("_mid", "_slice", "_local", "_offset")
    )


def group_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    out: str = "_rank",
    partitions: int | None = None,
) -> DataFrame:
    """Adds ``out``: the 1-based position of each row within its group.

    Groups of any size, including one holding most rows, are spread over
    many tasks; only one row per group is shuffled to find its first position.
    """
    keys = [F.col(c).asc_nulls_last() for c in group_cols]
    ranked = global_row_number(df, [*keys, *order], "_global", partitions)
    starts = ranked.groupBy(*group_cols).agg(F.min("_global").alias("_start"))
    return (
        ranked.join(starts, [ranked[c].eqNullSafe(starts[c]) for c in group_cols])
        .select(ranked["*"], starts["_start"])
        .withColumn(out, F.col("_global") - F.col("_start") + F.lit(1))
        .drop("_global", "_start")
    )
