"""Remove boilerplate lines that many sites share.

A line's spread is the number of distinct sites it occurs on. A HyperLogLog
sketch per line hash estimates it in bounded memory, merged from partial
sketches, so a line on every page of every site is as cheap as any other. The
estimate settles lines well below or above the threshold; only those near it
get their sites counted exactly.

Lines are compared without outer white space. Blank lines are never removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fixtrack.sources.storage import stored

_SKETCH_BITS = 10  # 2**10 registers: a standard error of about 3 percent
_WHITE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())


def _bare(line: Column) -> Column:
    """``line`` without outer white space of any kind; a plain trim takes off spaces only."""
    return F.trim(line, F.lit(_WHITE))


def _key(line: Column) -> Column:
    return F.xxhash64(_bare(line))


def _lines(docs: DataFrame, site: str) -> DataFrame:
    """``site`` and ``line`` (the hash) of each non-blank line of a known site."""
    line = F.explode(F.array_distinct(F.split("text", "\n")))
    found = docs.where(F.col(site).isNotNull()).select(F.col(site).cast("string").alias("site"), line.alias("line"))
    return found.where(_bare(F.col("line")) != "").select("site", _key(F.col("line")).alias("line"))


def widespread_lines(docs: DataFrame, site: str = "source", min_sites: int = 5, margin: float = 0.2) -> DataFrame:
    """``line`` (its hash) and ``sites`` of every line found on at least ``min_sites`` sites.

    ``sites`` is exact where the estimate lies within ``margin`` of the
    threshold, else the estimate.
    """
    lines = _lines(docs, site)
    sketches = lines.groupBy("line").agg(F.hll_sketch_agg("site", F.lit(_SKETCH_BITS)).alias("sketch"))
    spread = sketches.select("line", F.hll_sketch_estimate("sketch").alias("sites"))
    spread = stored(spread.where(F.col("sites") >= (1 - margin) * min_sites), "line-spread")
    near = spread.where(F.col("sites") <= (1 + margin) * min_sites).select("line")
    exact = lines.join(near, "line").distinct().groupBy("line").agg(F.count(F.lit(1)).alias("sites"))
    return (
        spread.where(F.col("sites") > (1 + margin) * min_sites)
        .unionByName(exact)
        .where(F.col("sites") >= min_sites)
    )


def remove_widespread_lines(
    docs: DataFrame, site: str = "source", min_sites: int = 5, margin: float = 0.2
) -> DataFrame:
    """``docs`` without the lines that occur on ``min_sites`` sites or more.

    Adds ``n_lines_removed``, replacing a column of that name. All rows stay;
    a null text stays null. Documents of unknown site lose such lines too but
    do not count towards a line's spread.
    """
    spread = stored(widespread_lines(docs, site, min_sites, margin).select("line"), "boilerplate")
    docs = docs.drop("n_lines_removed")
    texts = docs.select(F.xxhash64("text").alias("text_hash"), F.explode(F.array_distinct(F.split("text", "\n"))).alias("l"))
    # Equal texts hold equal lines, so their hits are gathered once per text.
    hits = (
        texts.select("text_hash", _key(F.col("l")).alias("line")).join(spread, "line")
        .groupBy("text_hash").agg(F.collect_set("line").alias("lines"))
    )
    text, found = docs["text"], hits["lines"]
    split = F.split(text, "\n")
    kept = F.when(found.isNotNull(), F.filter(split, lambda l: (_bare(l) == "") | ~F.array_contains(found, _key(l))))
    joined = docs.join(hits, F.xxhash64(text) == hits["text_hash"], "left")
    return joined.select(
        *[F.coalesce(F.array_join(kept, "\n"), text).alias(c) if c == "text" else docs[c] for c in docs.columns],
        F.coalesce(F.array_size(split) - F.array_size(kept), F.lit(0)).alias("n_lines_removed"),
    )
