"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

Every word shingle of a text votes on 64 bits; texts that share most shingles
get fingerprints that differ in few bits. Two fingerprints within ``max_bits``
differing bits are linked, and linked documents form groups.

The join first deals the distinct fingerprints into buckets: with the bits cut
into ``max_bits + 1`` blocks, two linked fingerprints agree on one block at
least. Within a bucket the sorted fingerprints are a binary trie, whose nodes
are ranges of rows sharing a prefix. Pairs of nodes are followed together from
the root; the bits in which their prefixes differ add up, and a pair is dropped
once they exceed the budget, or once all its rows are known to be linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fixtrack.operators.components import connected_components
from fixtrack.llm.tables import map_batches
from fixtrack.sources.storage import stored

_SEED = 42
_VOTES_AT_ONCE = 1 << 18
_PAIRS_AT_ONCE = 1 << 17


def _shingle_hashes(text: bytes, shingle: int) -> list[int]:
    words = text.lower().split()
    if not words:
        return []
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    return [digest(join(run), _SEED) for run in runs]


def _majority(hashes: list[int], counts: list[int]) -> np.ndarray:
    """The fingerprints of documents with ``counts`` of the ``hashes`` each."""
    out = np.zeros(len(counts), dtype=np.uint64)
    n = np.asarray(counts, dtype=np.int64)
    full = np.flatnonzero(n)
    if len(full):
        bits = np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8), axis=1)
        votes = np.add.reduceat(bits, (np.cumsum(n) - n)[full], axis=0, dtype=np.int32)
        won = np.packbits(2 * votes > n[full, None], axis=1)
        out[full] = won.view(">u8").ravel()
    return out


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fingerprint`` (a long holding the 64 bits) for each row of ``docs``.

    Words are separated by ASCII white space and A-Z is lower-cased. A text of
    fewer words than a shingle is one shingle; a null or blank one has the
    fingerprint 0.
    """

    def sign(batch: pa.RecordBatch) -> pa.RecordBatch:
        found, hashes, counts = [], [], []
        for text in batch.column(2).cast(pa.binary()).to_pylist():
            new = _shingle_hashes(text or b"", shingle)
            hashes += new
            counts.append(len(new))
            if len(hashes) > _VOTES_AT_ONCE:
                found.append(_majority(hashes, counts))
                hashes, counts = [], []
        found.append(_majority(hashes, counts))
        prints = np.concatenate(found).view(np.int64)
        return pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(prints)], ["doc_id", "text_hash", "fingerprint"])

    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    return map_batches(texts, sign, "doc_id long, text_hash long, fingerprint long")


def _blocks(free: int, parts: int) -> list[int]:
    """Cuts the set bits of ``free`` into ``parts`` masks of nearly equal size."""
    bits = [1 << i for i in range(64) if free >> i & 1]
    return [sum(bits[len(bits) * k // parts : len(bits) * (k + 1) // parts]) for k in range(parts)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _deal(prints: DataFrame, max_bits: int, bucket_rows: int) -> DataFrame:
    """``mask``, ``key`` and ``fingerprint``: every close pair shares a (mask, key) bucket.

    A bucket of more than ``bucket_rows`` is cut by blocks of its remaining
    bits in the same way, until none is too large or few bits remain.
    """
    masks = [_blocks((1 << 64) - 1, max_bits + 1)]
    table = F.array(*[F.lit(_signed(m)) for m in masks[0]])
    dealt = prints.select("fingerprint", F.explode(table).alias("mask"))
    dealt = dealt.withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))
    level = masks[0]
    for _ in range(2):
        sizes = dealt.groupBy("mask", "key").agg(F.count(F.lit(1)).alias("n"))
        large = stored(sizes.where(F.col("n") > bucket_rows).select("mask", "key"), "large-buckets")
        if large.isEmpty():
            break
        finer = {m: [m | b for b in _blocks(~m & ((1 << 64) - 1), max_bits + 1)] for m in level}
        cases = F.create_map(
            *[x for m, ms in finer.items() for x in (F.lit(_signed(m)), F.array(*[F.lit(_signed(b)) for b in ms]))]
        )
        flagged = dealt.join(large.withColumn("large", F.lit(True)), ["mask", "key"], "left")
        cut = flagged.where("large").select("fingerprint", F.explode(cases[F.col("mask")]).alias("mask"))
        cut = cut.withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))
        dealt = stored(flagged.where("large IS NULL").select(*dealt.columns).unionByName(cut), "buckets")
        level = [m for ms in finer.values() for m in ms]
    return dealt


class _Trie:
    """The tries of many buckets: rows sorted by bucket, then fingerprint."""

    def __init__(self, prints: np.ndarray, max_bits: int):
        self.prints = prints
        self.max_bits = max_bits
        self.group = np.arange(len(prints))
        self._note_runs()

    def _note_runs(self) -> None:
        """For each row, where the run of neighbouring rows of the same group ends."""
        ends = np.append(np.flatnonzero(np.diff(self.group)) + 1, len(self.group))
        self.run_end = np.repeat(ends, np.diff(ends, prepend=0))

    def _prefix(self, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
        """A mask of the leading bits that all rows of each range share."""
        x = self.prints[lo] ^ self.prints[hi - 1]
        for shift in (1, 2, 4, 8, 16, 32):
            x = x | (x >> np.uint64(shift))
        return ~x

    def _halve(self, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
        """Where the right child of each range of two rows or more begins."""
        shared = self._prefix(lo, hi)
        branch = ~shared ^ (~shared >> np.uint64(1))
        a, b = lo.copy(), hi - 1
        while (open_ := b - a > 1).any():
            middle = (a + b) // 2
            right = (self.prints[middle] & branch) != 0
            b = np.where(open_ & right, middle, b)
            a = np.where(open_ & ~right, middle, a)
        return b

    def _join(self, a: np.ndarray, b: np.ndarray) -> None:
        """Merges the groups of rows ``a`` and ``b``; a group is named by its first row."""
        while len(a):
            ga, gb = self.group[a], self.group[b]
            apart = ga != gb
            a, b, ga, gb = a[apart], b[apart], ga[apart], gb[apart]
            np.minimum.at(self.group, np.maximum(ga, gb), np.minimum(ga, gb))
            while not np.array_equal(up := self.group[self.group], self.group):
                self.group = up
        self._note_runs()

    def link(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Follows all node pairs below the buckets; returns each row's group."""
        waiting = [(starts, ends, starts, ends)]
        while waiting:
            alo, ahi, blo, bhi = waiting.pop()
            if len(alo) > _PAIRS_AT_ONCE:
                waiting.append(tuple(x[_PAIRS_AT_ONCE:] for x in (alo, ahi, blo, bhi)))
                alo, ahi, blo, bhi = (x[:_PAIRS_AT_ONCE] for x in (alo, ahi, blo, bhi))
            linked = (self.run_end[alo] >= ahi) & (self.run_end[blo] >= bhi) & (self.group[alo] == self.group[blo])
            shared = self._prefix(alo, ahi) & self._prefix(blo, bhi)
            differing = np.bitwise_count((self.prints[alo] ^ self.prints[blo]) & shared)
            go = ~linked & (differing <= self.max_bits)
            alo, ahi, blo, bhi = (x[go] for x in (alo, ahi, blo, bhi))
            single = (ahi - alo == 1) & (bhi - blo == 1)
            if single.any():
                self._join(alo[single], blo[single])
                alo, ahi, blo, bhi = (x[~single] for x in (alo, ahi, blo, bhi))
            if not len(alo):
                continue
            own = alo == blo
            lo, hi = alo[own], ahi[own]
            cut = self._halve(lo, hi)
            pairs = [(lo, cut, lo, cut), (cut, hi, cut, hi), (lo, cut, cut, hi)]
            # Of two different nodes, the one with more rows is opened.
            alo, ahi, blo, bhi = (x[~own] for x in (alo, ahi, blo, bhi))
            swap = bhi - blo > ahi - alo
            alo, blo = np.where(swap, blo, alo), np.where(swap, alo, blo)
            ahi, bhi = np.where(swap, bhi, ahi), np.where(swap, ahi, bhi)
            cut = self._halve(alo, ahi)
            pairs += [(alo, cut, blo, bhi), (cut, ahi, blo, bhi)]
            waiting.append(tuple(np.concatenate(x) for x in zip(*pairs)))
        return self.group


def _trie_links(max_bits: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        full = [b for b in batches if len(b)]
        if not full:
            return
        table = pa.Table.from_batches(full)
        mask, key, prints = (table[c].to_numpy() for c in ("mask", "key", "fingerprint"))
        prints = prints.view(np.uint64)
        order = np.lexsort((prints, key, mask))
        mask, key, prints = mask[order], key[order], prints[order]
        new = np.flatnonzero((np.diff(mask) != 0) | (np.diff(key) != 0)) + 1
        starts, ends = np.append(0, new), np.append(new, len(prints))
        several = ends - starts > 1
        group = _Trie(prints, max_bits).link(starts[several], ends[several])
        rest = np.flatnonzero(group != np.arange(len(group)))
        pairs = [pa.array(prints[x].view(np.int64)) for x in (rest, group[rest])]
        yield pa.RecordBatch.from_arrays(pairs, ["a", "b"])

    return link


def link_fingerprints(prints: DataFrame, max_bits: int = 3, bucket_rows: int = 100_000) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct fingerprints that connect all that lie within ``max_bits``.

    Not every close pair is returned: pairs already connected through others
    add nothing to the groups, and a dense group would have a quadratic number.
    """
    dealt = _deal(prints.select("fingerprint").distinct(), max_bits, bucket_rows)
    return dealt.select("mask", "key", "fingerprint").repartition("mask", "key").mapInArrow(
        _trie_links(max_bits), "a long, b long"
    )


def _grouped(docs: DataFrame, shingle: int, max_bits: int, bucket_rows: int) -> DataFrame:
    """The rows of :func:`fingerprints` with ``component`` (a fingerprint of the group) and ``component_id``."""
    signed = stored(fingerprints(docs, shingle), "fingerprints")
    firsts = signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    members = connected_components(link_fingerprints(signed, max_bits, bucket_rows))
    members = members.withColumnRenamed("node", "fingerprint")
    classes = firsts.join(members, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    least = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    named = stored(classes.join(least, "component").select("fingerprint", "component", "component_id"), "classes")
    return signed.join(named, "fingerprint")


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 3, max_bits: int = 3, bucket_rows: int = 100_000
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for each row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the
    document's own included.
    """
    return _grouped(docs, shingle, max_bits, bucket_rows).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_first_of_groups(
    docs: DataFrame, shingle: int = 3, max_bits: int = 3, bucket_rows: int = 100_000
) -> DataFrame:
    """One row of ``docs`` for each group of near copies: that of the smallest ``doc_id``.

    Rows without an id come last. Where several texts have that id, the one
    with the smallest hash stays; of a repeated row one stays.
    """
    row = ["doc_id", "text_hash"]
    grouped = stored(_grouped(docs, shingle, max_bits, bucket_rows), "groups")
    heads = grouped.where("doc_id <=> component_id")
    # Only repeated ids, repeated rows and rows without an id give a group more than one head.
    several = heads.groupBy("component").agg(F.count(F.lit(1)).alias("n"), F.min("text_hash").alias("head"))
    crowded = stored(heads.join(several.where("n > 1"), "component").select(*row, "head").distinct(), "heads")
    copies = grouped.where("NOT doc_id <=> component_id").select(*row)
    copies = copies.union(crowded.where("text_hash <> head").select(*row)).distinct()

    def among(rows: DataFrame) -> Column:
        return docs["doc_id"].cast("long").eqNullSafe(rows["doc_id"]) & (F.xxhash64(docs["text"]) == rows["text_hash"])

    kept = docs.join(copies, among(copies), "left_anti")
    repeated = crowded.where("text_hash = head")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, among(repeated), "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, among(repeated), "left_anti").union(once)
