"""Write tokenised documents as Parquet and read them back.

One row per document: its ids as a list column, its place and length beside
them. The columns are separate in the file, so a reader of lengths or places
touches no ids; row groups of a set size and Parquet's page index let it skip
to the documents it wants. Dictionary encoding stores an id in as many bits as
the row group's distinct ids need.

Documents are range-partitioned on the wanted order, encoded where they land
and written in that order. Each file row carries its position within its
partition; one row per partition turns that into a global position.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fixtrack.llm.encoding import TextEncoder
from fixtrack.llm.tables import map_batches

_SCHEMA = "part int, doc_id long, start_in_part long, n_tokens long, ids array<int>"
_SLICE_BYTES = 4 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    order: Sequence[Column] | None = None,
    end_id: int = 0,
    row_group_bytes: int = 32 << 20,
) -> None:
    """Encodes the whole ``text`` of every row of ``docs`` into ``folder``.

    ``end_id`` closes each document, so a null or empty text is one id.
    ``order`` defaults to ascending ``doc_id`` (null first); rows with the
    same id follow the hash of their text. ``tokenizer`` is a file that every
    executor can open.
    """
    order = order or [F.col("doc_id"), F.xxhash64("text")]
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder.open(tokenizer)
        part, start = TaskContext.get().partitionId(), 0

        def rows(docs: pa.RecordBatch) -> pa.RecordBatch:
            nonlocal start
            ids = encoder.encode_all(docs.column(1), end)
            ends = ids.offsets.to_numpy().astype(np.int64)
            columns = [
                pa.array(np.full(len(ids), part, dtype=np.int32)),
                docs.column(0),
                pa.array(start + ends[:-1]),
                pa.array(np.diff(ends)),
                ids,
            ]
            start += int(ends[-1])
            return pa.RecordBatch.from_arrays(columns, ["part", "doc_id", "start_in_part", "n_tokens", "ids"])

        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy()
            slices = np.cumsum(sizes, dtype=np.int64) // _SLICE_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(slices)) + 1).tolist(), len(sizes)]
            for a, b in zip(cuts, cuts[1:]):
                if a < b:
                    yield rows(batch.slice(a, b - a))

    (
        ordered.select(F.col("doc_id").cast("long"), "text")
        .mapInArrow(encode, _SCHEMA)
        .write.option("compression", "snappy")
        .option("parquet.block.size", str(row_group_bytes))
        .parquet(folder)
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The stored documents: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``."""
    files = spark.read.schema(_SCHEMA).parquet(folder)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per written partition, so the ordered window and the broadcast stay small.
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("in_part"))
    offsets = parts.select("part", F.coalesce(F.sum("in_part").over(before), F.lit(0)).alias("offset"))
    return files.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("offset") + F.col("start_in_part")).alias("start"), "n_tokens", "ids"
    )


def with_checksums(tokens: DataFrame) -> DataFrame:
    """Replaces ``ids`` by ``ids_crc32``, the CRC-32 of the ids as little-endian 32-bit integers."""

    def check(batch: pa.RecordBatch) -> pa.RecordBatch:
        lists = batch.column(3)
        ids = memoryview(np.ascontiguousarray(lists.values.to_numpy(), dtype="<i4")).cast("B")
        ends = (lists.offsets.to_numpy() * 4).tolist()
        sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends, ends[1:])]
        return pa.RecordBatch.from_arrays(
            [*batch.columns[:3], pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"]
        )

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return map_batches(tokens.select("doc_id", "start", "n_tokens", "ids"), check, schema)
