"""Nested groups, rollups, flattening and trees over DataFrames.

A nested entry is one row per outer key holding an array of structs; a tree
is a node table keyed by its path (``array<string>``), so that parents,
depths and subtree sums are ordinary joins and aggregations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _sorted_entries(entries: Column, key: str, fields: Sequence[str]) -> Column:
    """Sort an array of structs by ``key`` in code-point order, NULL key last."""
    tagged = F.transform(
        entries, lambda e: F.struct(e.getField(key).isNull().alias("_missing"), *[e.getField(f).alias(f) for f in fields])
    )
    return F.transform(F.array_sort(tagged), lambda e: F.struct(*[e.getField(f).alias(f) for f in fields]))


def _fold(groups: DataFrame, keys: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Folds one row per combination of ``keys`` into one row per value of the first key."""
    if len(keys) != len(names) or not keys:
        raise ValueError("there must be one name for each key")
    for depth in range(len(keys) - 1, 0, -1):
        entry = [keys[depth], names[depth]]
        gathered = _sorted_entries(F.collect_list(F.struct(*entry)), keys[depth], entry)
        groups = groups.groupBy(*keys[:depth]).agg(gathered.alias(names[depth - 1]))
    return groups


def nest(df: DataFrame, keys: Sequence[str], leaf: str, names: Sequence[str]) -> DataFrame:
    """One row per value of the first key, with nested entries for each further key.

    ``names[i]`` names the array below ``keys[i]``; the last one holds the
    sorted distinct values of ``leaf``. Leaves are de-duplicated per
    combination of keys first, so each level gathers one entry per key value,
    not one per row.
    """
    return _fold(df.groupBy(*keys).agg(F.array_sort(F.collect_set(leaf)).alias(names[-1])), keys, names)


def nest_rollup(df: DataFrame, keys: Sequence[str], names: Sequence[str]) -> DataFrame:
    """As :func:`nest`, with the row count of each combination of keys as its leaf; no subtotals."""
    return _fold(df.groupBy(*keys).agg(F.count(F.lit(1)).alias(names[-1])), keys, names)


def nest_entries(df: DataFrame, keys: Sequence[str], leaf: str | None = None) -> DataFrame:
    """Entries nested under any number of ``keys``, outermost first, in the form drill-down charts take.

    An entry has its ``key`` as text and the entries below as ``values``. At the last level
    ``value`` counts the rows; with ``leaf``, ``values`` holds its sorted distinct values there.
    Entries are sorted by key in code-point order, NULL last.
    """
    if not keys:
        raise ValueError("at least one key is needed")
    names = [f"_{i}" for i in range(len(keys))]
    rows = df.select(*[F.col(k).cast("string").alias(n) for k, n in zip(keys, names)], *([leaf] if leaf else []))
    last = F.array_sort(F.collect_set(leaf)).alias("values") if leaf else F.count(F.lit(1)).alias("value")
    groups, below = rows.groupBy(*names).agg(last), "values" if leaf else "value"
    for depth in range(len(keys) - 1, 0, -1):
        entries = F.collect_list(F.struct(F.col(names[depth]).alias("key"), below))
        groups = groups.groupBy(*names[:depth]).agg(_sorted_entries(entries, "key", ["key", below]).alias("values"))
        below = "values"
    return groups.select(F.col(names[0]).alias("key"), below)


def flatten_entries(nested: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The last-level entries of :func:`nest_entries`, one column for each of ``keys``."""
    rows = nested.withColumnRenamed("key", keys[0])
    for depth, key in enumerate(keys[1:], 1):
        rows = rows.select(*keys[:depth], F.explode("values").alias("_entry")).select(*keys[:depth], "_entry.*")
        rows = rows.withColumnRenamed("key", key)
    return rows


def flatten(nested: DataFrame, entries: Sequence[str]) -> DataFrame:
    """One row per innermost entry, one column per level.

    ``entries`` names the arrays of entries from the outermost inwards.
    """
    for name in entries:
        outer = [c for c in nested.columns if c != name]
        nested = nested.select(*outer, F.explode(name).alias("_e")).select(*outer, "_e.*")
    return nested


def hierarchy(leaves: DataFrame, levels: Sequence[str], value: str) -> DataFrame:
    """Node table of the tree whose leaves have paths ``levels`` and ``value``.

    Every prefix of a leaf path is a node, the empty path is the root. Each
    node has depth, parent path (NULL for the root), value (leaves only) and
    a leaf flag. NULL path elements are kept.
    """
    depth = len(levels)
    parts = []
    for d in range(depth + 1):
        cols = [F.col(c) for c in levels[:d]]
        path = F.array(*cols) if cols else F.array().cast("array<string>")
        if d == depth:
            node = leaves.select(path.alias("path"), F.col(value).cast("bigint").alias("value"))
        else:
            node = leaves.select(*levels[:d]).distinct().select(
                path.alias("path"), F.lit(None).cast("bigint").alias("value")
            )
        parts.append(node.withColumn("depth", F.lit(d)))
    nodes = parts[0]
    for p in parts[1:]:
        nodes = nodes.unionByName(p)
    return nodes.select(
        "path",
        F.col("depth").cast("int").alias("depth"),
        F.when(F.col("depth") > 0, F.slice(F.col("path"), F.lit(1), F.col("depth") - 1)).alias("parent"),
        "value",
        (F.col("depth") == depth).alias("leaf"),
    )


def subtree_totals(rows: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Sum of leaf counts at or below every node, and the share of its parent.

    One ``rollup`` over the rows gives every level's totals; ``grouping_id``
    tells a rolled-up level from a NULL value, so NULL stays a real node.
    """
    depth = len(levels)
    rolled = rows.rollup(*levels).agg(F.count(F.lit(1)).alias("total"), F.grouping_id().alias("_gid"))
    # grouping_id has one bit per level, 1 where the level is rolled up.
    node_depth = F.lit(depth) - F.bit_count(F.col("_gid"))
    rolled = rolled.withColumn("depth", node_depth.cast("int"))
    path = F.slice(F.array(*[F.col(c) for c in levels]), F.lit(1), F.col("depth"))
    nodes = rolled.select(F.when(F.col("depth") > 0, path).otherwise(F.array().cast("array<string>")).alias("path"), "depth", "total")
    parents = nodes.select(F.col("path").alias("_ppath"), F.col("total").alias("_ptotal"))
    with_parent = nodes.withColumn(
        "_parent", F.when(F.col("depth") > 0, F.slice(F.col("path"), F.lit(1), F.col("depth") - 1))
    )
    joined = with_parent.join(parents, with_parent["_parent"] == parents["_ppath"], "left")
    return joined.select(
        "path",
        "depth",
        F.col("total").cast("bigint").alias("total"),
        F.when(F.col("depth") == 0, F.lit(1.0))
        .otherwise(F.try_divide(F.col("total").cast("double"), F.col("_ptotal")))
        .alias("share"),
    )
