"""Token counts for every context limit from one exact histogram of document lengths.

Documents are encoded once and counted per source and encoded length. The
number of distinct lengths is bounded by the longest document, so everything
after the histogram is small: its suffix sums say, for any context limit, how
many documents reach it and how many tokens remain when longer ones are cut.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fixtrack.llm.encoding import TextEncoder
from fixtrack.llm.tables import map_batches
from fixtrack.sources.storage import stored


def length_histogram(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``source``, ``length`` (in tokens), ``documents``. A null or empty text has length 0."""

    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        encode = TextEncoder.open(tokenizer).encode
        lengths = [len(encode(text.as_py())) // 4 for text in batch.column(1)]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64())], ["source", "length"])

    texts = docs.select(F.col("source").cast("string"), "text")
    lengths = map_batches(texts, measure, "source string, length long")
    return lengths.groupBy("source", "length").agg(F.count(F.lit(1)).alias("documents"))


def context_totals(histogram: DataFrame) -> DataFrame:
    """Totals for every encoded length that occurs, taken as a context limit.

    One row per scope (``source`` for each source, null source included, and
    ``corpus`` for all documents) and ``context_limit``: ``documents`` of that
    length, ``documents_reaching`` it, ``tokens_kept`` when longer documents
    are cut there, ``tokens`` of the scope, and ``rank_share``, the share of
    documents no longer than the limit, which gives every quantile.
    """
    histogram = stored(histogram, "length-histogram")
    corpus = histogram.groupBy("length").agg(F.sum("documents").alias("documents"))
    both = histogram.withColumn("scope", F.lit("source")).unionByName(
        corpus.withColumn("scope", F.lit("corpus")).withColumn("source", F.lit(None).cast("string"))
    )
    scope = Window.partitionBy("scope", "source")
    reaching = scope.orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, 0)
    shorter = scope.orderBy("length").rowsBetween(Window.unboundedPreceding, -1)
    n, length = F.col("documents"), F.col("length")
    reach = F.sum("documents").over(reaching)
    return both.select(
        "scope",
        "source",
        length.alias("context_limit"),
        "documents",
        reach.alias("documents_reaching"),
        (F.coalesce(F.sum(n * length).over(shorter), F.lit(0)) + reach * length).alias("tokens_kept"),
        F.sum(n * length).over(scope).alias("tokens"),
        (1 - (reach - n) / F.sum(n).over(scope)).alias("rank_share"),
    )


def length_quantile(totals: DataFrame, share: float) -> DataFrame:
    """The smallest length that at least ``share`` of a scope's documents do not exceed."""
    return (
        totals.where(F.col("rank_share") >= share)
        .groupBy("scope", "source")
        .agg(F.min("context_limit").alias("length"))
    )


def tokens_within(totals: DataFrame, limit: int) -> DataFrame:
    """Tokens of each scope that remain when documents are cut at ``limit``, which need not occur."""
    below = F.col("context_limit") <= limit
    last = F.max_by(F.struct("context_limit", "tokens_kept", "documents_reaching", "documents"), F.when(below, F.col("context_limit")))
    found = totals.groupBy("scope", "source").agg(
        last.alias("at"), F.sum("documents").alias("all"), F.min("context_limit").alias("least")
    )
    longer = F.col("at.documents_reaching") - F.col("at.documents")
    inside = F.col("at.tokens_kept") + longer * (F.lit(limit) - F.col("at.context_limit"))
    return found.select(
        "scope", "source", F.when(F.col("least") > limit, F.col("all") * limit).otherwise(inside).alias("tokens_kept")
    )
