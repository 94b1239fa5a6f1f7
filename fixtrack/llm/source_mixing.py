"""Interleave sources so that every stretch of the corpus has the wanted mix.

Each source's documents form blocks of equal size. As in proportionate-fair
scheduling, block i of a source with target weight w may be placed from slot
floor(i / w) on and has to be placed before slot ceil((i + 1) / w); of the
blocks that may be placed, the one with the earliest deadline comes first. At
every slot each source is then less than one block away from its target.

The windows follow from the weights as given, in exact integers, so no error
adds up however long the corpus is. A source that runs out leaves its slots to
the others' blocks, which keep to their windows, so no document is lost.

One task places the blocks one after the other and holds a few numbers per
source; documents join their block's slot by source and block number.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from heapq import heappop, heappush
from itertools import islice
from math import lcm

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixtrack.operators.ordering import group_row_number


_LAST_SLOT = 1 << 59  # later windows are cut to it, so that every slot fits a long


def block_slots(
    weights: dict[str | None, float], blocks: dict[str | None, int]
) -> Iterator[tuple[str | None, int, int]]:
    """Source, number within the source and slot of every block, by release times and earliest deadlines.

    ``blocks`` has the number of blocks of each source. Slots that no block may take stay empty.
    """
    exact = {s: Fraction(w) for s, w in weights.items()}
    unit = lcm(*(w.denominator for w in exact.values()))
    parts = {s: int(w * unit) for s, w in exact.items()}
    total = sum(parts.values())
    sources = sorted((s for s in parts if blocks.get(s)), key=lambda s: (s is not None, s or ""))
    # Sources stand in the heaps by their number, which also settles equal deadlines.
    waiting = [(0, i, 0) for i in range(len(sources))]
    ready: list[tuple[int, int, int]] = []
    slot = 0
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            _, i, nth = heappop(waiting)
            heappush(ready, (-(-(nth + 1) * total // parts[sources[i]]), i, nth))
        _, i, nth = heappop(ready)
        s = sources[i]
        yield s, nth, slot
        slot += 1
        if nth + 1 < blocks[s]:
            heappush(waiting, (min((nth + 1) * total // parts[s], _LAST_SLOT), i, nth + 1))


def target_weights(docs: DataFrame, smoothing: float = 0.5) -> dict[str | None, float]:
    """A weight per source: its number of documents to the power of ``smoothing``.

    1 keeps the sources' own proportions, 0 weighs all sources alike.
    """
    return {s: n**smoothing for s, n in docs.groupBy("source").count().collect()}


def mix_sources(
    docs: DataFrame,
    weights: dict[str | None, float] | None = None,
    block_rows: int = 16,
) -> DataFrame:
    """``docs`` with ``mix_block`` and ``mix_row``, whose order interleaves the sources.

    Sort by the two for the mixed corpus: ``mix_block`` is the slot of the
    document's block, ``mix_row`` its place in the block. ``weights`` are
    the target weights by ``source`` (default :func:`target_weights`); sources
    they do not name follow after all others. Within a source documents follow
    a hash of their id and text. Columns of the two names are replaced.
    """
    docs = docs.drop("mix_block", "mix_row")
    weights = target_weights(docs) if weights is None else {s: w for s, w in weights.items() if w > 0}
    if not weights:
        return docs.withColumn("mix_block", F.lit(0).cast("long")).withColumn("mix_row", F.lit(0))
    # Only ids and sources are ordered; the texts join their places afterwards.
    light = docs.select("source", F.xxhash64("doc_id", "text").alias("_row")).distinct()
    numbered = group_row_number(light, ["source"], [F.col("_row")], "_n")
    block = F.floor((F.col("_n") - 1) / block_rows)
    numbered = numbered.withColumn("_block", block).withColumn("_in", ((F.col("_n") - 1) % block_rows).cast("int"))
    # One row per source.
    blocks = {s: n + 1 for s, n in numbered.groupBy("source").agg(F.max("_block")).collect()}

    def place(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        placed = block_slots(weights, blocks)
        while some := [*islice(placed, 1 << 16)]:
            columns = [pa.array(c, k) for c, k in zip(zip(*some), (pa.string(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["s", "nth", "slot"])

    slots = docs.sparkSession.range(1, numPartitions=1).mapInArrow(place, "s string, nth long, slot long")
    placed_rows = numbered.join(
        slots, F.col("source").eqNullSafe(F.col("s")) & (F.col("_block") == F.col("nth")), "left"
    )
    mixed = placed_rows.select(
        F.col("source").alias("_source"),
        F.col("_row").alias("_key"),
        F.coalesce("slot", F.lit(1 << 60) + F.col("_block")).alias("mix_block"),
        F.col("_in").alias("mix_row"),
    )
    same = (F.xxhash64(docs["doc_id"], docs["text"]) == mixed["_key"]) & docs["source"].eqNullSafe(mixed["_source"])
    return docs.join(mixed, same).select(docs["*"], mixed["mix_block"], mixed["mix_row"])
