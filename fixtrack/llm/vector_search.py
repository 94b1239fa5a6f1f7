"""Approximate nearest neighbours by shifted space-filling curves.

Vectors are projected to a few random directions, shifted, and numbered along
a Hilbert curve, on which near points tend to be near; several projections
make up for neighbours that one curve tears apart. Each curve's order is cut
into blocks of equal size. A query compares itself with the blocks around its
own place on every curve, and the best of all curves are merged and ranked by
the exact inner product of the original vectors.

Rows whose lengths differ by less than a factor of two form a band with curves
of its own, and a query searches every band. A few long vectors so cannot
squeeze all others into a small part of the curves.

``window_share``, the share of all rows that a query meets on one curve,
decides recall. Vectors without structure in many dimensions need a large one.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fixtrack.llm.tables import map_batches
from fixtrack.sources.storage import stored
from fixtrack.operators.ordering import running_total_before

_DIRECTIONS = 6
_BITS = 8


def hilbert_numbers(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places along the Hilbert curve of integer points (one per row) with ``bits`` bits per axis."""
    x = cells.T.astype(np.int64).copy()
    axes = len(x)
    # From the coarsest cells down, undo the reflection and rotation of each cell's own curve.
    for level in range(bits - 1, 0, -1):
        finer = (1 << level) - 1
        for axis in range(axes):
            upper = (x[axis] >> level & 1).astype(bool)
            swapped = np.where(upper, 0, (x[0] ^ x[axis]) & finer)
            x[0] ^= np.where(upper, finer, swapped)
            x[axis] ^= swapped
    # The remaining axes form a Gray code.
    for axis in range(1, axes):
        x[axis] ^= x[axis - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= turn
    number = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in range(axes):
            number = number << 1 | (x[axis] >> level & 1)
    return number


def curve_numbers(vectors: np.ndarray, curve: int) -> np.ndarray:
    """Places of unit ``vectors`` on the ``curve``-th projected and shifted Hilbert curve."""
    size = vectors.shape[1]
    draw = np.random.default_rng([curve, size])
    directions = np.linalg.qr(draw.normal(size=(size, min(_DIRECTIONS, size))))[0]
    # A unit vector's share along a direction has a spread of about 1 / sqrt(size).
    spread = vectors @ directions * math.sqrt(size) / 6 + 0.5 + draw.uniform(-0.1, 0.1, directions.shape[1])
    return hilbert_numbers(np.clip(spread * (1 << _BITS), 0, (1 << _BITS) - 1).astype(np.int64), _BITS)


def usable_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the rows whose ``embedding`` can be compared.

    Left out: rows without an id, and vectors that are null, zero or hold a
    null or a value that is not finite.
    """
    vector = F.col("embedding").cast("array<double>")
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (
        rows.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))
        .where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull())
        .where(~bad & F.exists("vector", lambda x: x != 0))
    )


def _square(vector: str) -> Column:
    """The squared length, within what has a finite logarithm."""
    total = F.aggregate(vector, F.lit(0.0), lambda s, x: s + x * x)
    return F.greatest(F.least(total, F.lit(1e300)), F.lit(1e-300))


def window_blocks(rows: int, window_share: float, block_rows: int, least_rows: int) -> tuple[int, int]:
    """Rows per block, and how many blocks a query looks at to either side of its own.

    Together they hold ``window_share`` of the rows at any table size, but ``least_rows`` at least.
    """
    window = max(1, least_rows, math.ceil(window_share * rows))
    if window >= rows:
        return min(rows, block_rows), math.ceil(rows / block_rows)
    reach = max(2, math.ceil((window / block_rows - 1) / 2))
    return math.ceil(window / (2 * reach + 1)), reach


def nearest(
    rows: DataFrame,
    queries: DataFrame,
    k: int = 20,
    curves: int = 8,
    window_share: float = 0.2,
    block_rows: int = 4096,
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` largest inner products found.

    ``rows`` and ``queries`` come from :func:`usable_vectors`, all of one
    length. A row is no answer to a query of the same id. Equal scores go to
    the smaller ``vec_id``. Repeated rows count once. A block has ``block_rows``
    rows at most.
    """
    # Of equal vectors only the k + 1 smallest ids can be among the answers.
    equal = Window.partitionBy("vector").orderBy("vec_id")
    index = rows.distinct().withColumn("copy", F.row_number().over(equal)).where(F.col("copy") <= k + 1).drop("copy")
    # Rounded, so that lengths around 1 share a band.
    band = F.round(F.log2(_square("vector")) / 2).cast("int")
    index = stored(index.withColumn("query", F.lit(False)).withColumn("band", band), "vectors")
    asked = queries.withColumn("query", F.lit(True)).withColumn("band", F.lit(None).cast("int"))
    asked = stored(asked, "queries")
    asking = asked.count()
    # One row per power of two among the lengths.
    bands = index.groupBy("band").agg(F.max(_square("vector")), F.count(F.lit(1))).orderBy("band").collect()
    norms = {b: math.sqrt(square) for b, square, _ in bands}
    total, plans = 0, []
    for b, _, count in bands:
        size, reach = window_blocks(count, window_share, block_rows, 10 * k)
        last = (count - 1) // size
        met = min(1.0, 2 * (2 * reach + 1) / (last + 1))
        plans.append((b, total, size, reach, last, max(1, math.ceil(asking * met / block_rows))))
        total += count
    plan = "band int, before long, size int, reach int, last int, slices int"
    plans = F.broadcast(rows.sparkSession.createDataFrame(plans, plan))

    def number(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not len(batch):
            return pa.RecordBatch.from_pylist([], _NUMBERED)
        vectors = np.array(batch.column(1).to_pylist())
        length = np.linalg.norm(vectors, axis=1, keepdims=True)
        query = batch.column(2).to_numpy(zero_copy_only=False)
        bands = batch.column(3).to_pylist()
        # One more axis brings all rows of a band to one length, so the largest inner product is the nearest.
        scale = np.array([norms.get(b, x) for b, x in zip(bands, length[:, 0])])[:, None]
        rest = np.where(query, 0, np.sqrt(np.maximum(0, 1 - (length[:, 0] / scale[:, 0]) ** 2)))
        unit = np.column_stack([vectors / scale, rest])
        places = [curve_numbers(unit, c) for c in range(curves)]
        return pa.RecordBatch.from_arrays(
            [
                pa.array(np.repeat(np.arange(curves, dtype=np.int32), len(batch))),
                pa.array(np.concatenate(places)),
                pa.array(np.tile(batch.column(0).to_numpy(), curves)),
                pa.array(np.tile(query, curves)),
                pa.array(bands * curves, pa.int32()),
            ],
            schema=_NUMBERED,
        )

    numbered = map_batches(
        index.union(asked), number, "curve int, place long, vec_id long, query boolean, band int"
    )
    every = F.array(*[F.lit(b) for b in norms]).cast("array<int>")
    numbered = numbered.withColumn("band", F.explode(F.when(F.col("query"), every).otherwise(F.array("band"))))
    numbered = numbered.withColumn("counted", (~F.col("query")).cast("int"))
    order = [F.col(c) for c in ("curve", "band", "place", "vec_id", "query")]
    ranked = running_total_before(numbered, order, "counted", "rank").join(plans, "band")
    # Only rows count, so a query finds its place among them however many queries there are.
    rank = F.col("rank") - F.col("curve") * F.lit(total) - F.col("before")
    ranked = ranked.withColumn("block", F.least(F.floor(rank / F.col("size")).cast("int"), F.col("last")))
    # Blocks at an end of the curve look further to the other side.
    width = 2 * F.col("reach")
    first = F.greatest(F.least(F.col("block") - F.col("reach"), F.col("last") - width), F.lit(0))
    blocks = F.sequence(first, F.least(first + width, F.col("last")))
    # Each block of rows meets the queries in slices, so a group stays small at any size.
    held = (
        ranked.where("NOT query")
        .select(F.col("curve").alias("c"), F.col("band").alias("n"), F.col("block").alias("b"), "slices", F.col("vec_id").alias("id"))
        .join(index.select(F.col("vec_id").alias("id"), F.col("vector").alias("v"), F.col("band").alias("n")), ["id", "n"])
        .select("c", "n", "b", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("s"), "id", "v")
    )
    seeking = (
        ranked.where("query")
        .select("curve", "band", F.explode(blocks).alias("near"), "slices", "vec_id")
        .join(asked.drop("query", "band"), "vec_id")
        .withColumn("slice", F.pmod(F.xxhash64("vec_id"), F.col("slices")).cast("int"))
        .select("curve", "band", "near", "slice", "vec_id", "vector")
    )

    def compare(seeking: pa.Table, held: pa.Table) -> pa.Table:
        if not len(seeking) or not len(held):
            return _FOUND.empty_table()
        held = held.sort_by("id")
        ids, query_ids = held["id"].to_numpy(), seeking["vec_id"].to_numpy()
        a, b = np.array(seeking["vector"].to_pylist()), np.array(held["v"].to_pylist())
        out = []
        for at in range(0, len(a), 256):
            scores = a[at : at + 256] @ b.T
            scores[query_ids[at : at + 256, None] == ids] = -np.inf
            # A stable sort keeps the smaller id first among equal scores.
            best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            found = np.take_along_axis(scores, best, axis=1)
            real = found > -np.inf
            out.append((np.repeat(query_ids[at : at + 256], real.sum(axis=1)), ids[best][real], found[real]))
        return pa.table([np.concatenate(x) for x in zip(*out)], schema=_FOUND)

    found = (
        seeking.groupBy("curve", "band", "near", "slice")
        .cogroup(held.groupBy("c", "n", "b", "s"))
        .applyInArrow(compare, "query_id long, vec_id long, score double")
    )
    merged = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        merged.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


_NUMBERED = pa.schema(
    [("curve", pa.int32()), ("place", pa.int64()), ("vec_id", pa.int64()), ("query", pa.bool_()), ("band", pa.int32())]
)
_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
