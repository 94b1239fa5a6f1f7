"""Remove long passages that already occur earlier in the corpus.

A byte is removed if it lies in a string of ``length`` bytes that also starts
earlier: in a document of smaller id, or further up in the same one.

Equal strings have to meet in one task. Each string picks the substring of 16
bytes with the smallest hash inside it as its anchor, so equal strings pick
equal anchors. Neighbouring strings mostly share one, and travel together as a
piece of text. Anchors that occur once cannot repeat; a bitmap of repeated
anchors, of fixed size, keeps nearly all of them out of the shuffle. Pieces of
an anchor too frequent for one task are split into their strings, which meet
by a hash of their own bytes instead.

Within a task the strings are compared from their ends by backward extension,
as on a Burrows-Wheeler transform: rows sorted by the text after them give the
column of bytes before them, and sorting stably by that column extends every
interval of equal strings by one byte. All intervals grow together, so common
lengths are settled in increasing order; an interval of one string is dropped,
and the expansion stops at ``length``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixtrack.llm.tables import map_batches

_GRAM = 16
_BYTES_AT_ONCE = 1 << 21
_PIECES_AT_ONCE = 1 << 17
_HOT_PIECES = _PIECES_AT_ONCE // 4  # pieces that are compared in one go
_PLACE_BITS = np.uint64(28)
_FACTOR = 0x9E3779B97F4A7C15  # odd, so it has an inverse among 64-bit integers


def _gram_hashes(raw: np.ndarray) -> np.ndarray:
    """A hash of the ``_GRAM`` bytes at each place."""
    n = len(raw) - _GRAM + 1
    hashes, width = raw.astype(np.uint64) + np.uint64(1), 1
    while width < _GRAM:
        # Two neighbouring halves make a hash of twice the width.
        hashes = hashes[:-width] * np.uint64(_FACTOR) + (hashes[width:] ^ (hashes[width:] >> np.uint64(29)))
        width *= 2
    hashes = (hashes[:n] ^ (hashes[:n] >> np.uint64(32))) * np.uint64(_FACTOR)
    return hashes ^ (hashes >> np.uint64(31))


def _pieces(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Runs of strings with one anchor: text number, first start, end of the last string, anchor, its place."""
    sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    begins = np.cumsum(sizes) - sizes
    raw = np.frombuffer(b"".join(texts), dtype=np.uint8)
    if len(raw) < length:
        return (np.zeros(0, np.int64),) * 5
    hashes = _gram_hashes(raw)
    least = hashes >> _PLACE_BITS << _PLACE_BITS | np.arange(len(hashes), dtype=np.uint64)
    window, width = length - _GRAM + 1, 1
    while 2 * width <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < window:
        least = np.minimum(least[: width - window], least[window - width :])
    place = (least & np.uint64((1 << int(_PLACE_BITS)) - 1)).astype(np.int64)
    inside = np.zeros(len(raw) + 1, dtype=np.int32)
    full = sizes >= length
    inside[begins[full]] += 1
    inside[begins[full] + sizes[full] - length + 1] -= 1
    starts = np.flatnonzero(np.cumsum(inside))
    if not len(starts):
        return (np.zeros(0, np.int64),) * 5
    place = place[starts]
    edge = np.flatnonzero(np.append(True, np.diff(place) != 0))
    first, last = starts[edge], starts[np.append(edge[1:], len(starts)) - 1]
    text = np.searchsorted(begins + sizes, first, side="right")
    return text, first - begins[text], last + length - begins[text], hashes[place[edge]].view(np.int64), place[edge] - begins[text]


def _groups(texts: list[bytes | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts of a bounded number of bytes, with the number of the first."""
    at, group, size = 0, [], 0
    for i, text in enumerate(texts):
        if group and size + len(text or b"") > _BYTES_AT_ONCE:
            yield at, group
            at, group, size = i, [], 0
        group.append(text or b"")
        size += len(group[-1])
    if group:
        yield at, group


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents in their order: ``doc_id`` (null first), then the hash of the text."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    return docs.select(doc_id.alias("_id"), F.xxhash64("text").alias("_tie"), F.col("text").cast("binary").alias("_raw"))


def _repeated_anchors(docs: DataFrame, length: int, filter_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A bitmap with a bit set for every anchor that occurs more than once, and a sparse one of the hot anchors.

    The sparse one has the numbers of its words, in order, and the words.
    """

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, group in _groups(batch.column(0).to_pylist()):
                yield pa.RecordBatch.from_arrays([pa.array(_pieces(group, length)[3])], ["anchor"])

    found = docs.select(F.col("text").cast("binary")).mapInArrow(anchors, "anchor long")
    repeated = found.groupBy("anchor").count().where("count > 1")
    slot = F.pmod("anchor", F.lit(1 << filter_bits))
    bit = F.expr(f"shiftleft(1L, cast(pmod(anchor, {1 << filter_bits}) % 32 as int))")
    words = repeated.groupBy(F.floor(slot / 32).alias("word")).agg(
        F.bit_or(bit).alias("bits"), F.bit_or(F.when(F.col("count") > _HOT_PIECES, bit).otherwise(F.lit(0))).alias("hot")
    )
    bitmap = np.zeros(1 << (filter_bits - 5), dtype=np.uint32)
    found = words.toArrow()  # at most one row per word of the bitmap
    bitmap[found["word"].to_numpy()] = found["bits"].to_numpy()
    hot = found.filter(pc.greater(found["hot"], 0)).sort_by("word")
    return bitmap, np.stack([hot["word"].to_numpy(), hot["hot"].to_numpy()])


_PIECE = "anchor long, place int, _id long, _tie long, start int, stop int, piece binary"
_PIECE_NAMES = [part.split()[0] for part in _PIECE.split(", ")]
_PIECE_KINDS = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]


def _without_copies(rows: list[tuple]) -> list[tuple]:
    """``rows`` in corpus order; of equal pieces only the first keeps its text."""
    rows.sort(key=lambda r: r[2:5])
    firsts: dict[bytes, tuple] = {}
    # What is known to repeat is no longer compared, so it need not go where its anchor goes.
    return [
        (r[3] ^ r[4], *r[1:6], None) if firsts.setdefault(r[6], r[2:5]) != r[2:5] else r for r in rows
    ]


def _strings(row: tuple, length: int) -> Iterator[tuple]:
    """Each string of a piece as a piece of its own, with a hash of its bytes for an anchor."""
    _, place, doc, tie, start, _, piece = row
    for i in range(len(piece) - length + 1):
        string = piece[i : i + length]
        own = int.from_bytes(hashlib.blake2b(string, digest_size=8).digest(), "little", signed=True)
        yield own, place - i, doc, tie, start + i, start + i + length, string


def _piece_rows(rows: list[tuple], hot: set[int], length: int) -> Iterator[pa.RecordBatch]:
    """Arrow rows of pieces without copies; those of ``hot`` anchors are split into strings."""
    rows = _without_copies(rows)
    split = [r for r in rows if r[6] is not None and r[0] in hot] if hot else []
    if split:
        rows = [r for r in rows if r[6] is None or r[0] not in hot]
    some = _PIECES_AT_ONCE // length
    parts = (
        _without_copies([s for r in split[at : at + some] for s in _strings(r, length)])
        for at in range(0, len(split), some)
    )
    for part in chain([rows], parts):
        if part:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*part), _PIECE_KINDS)], _PIECE_NAMES)


def _candidates(docs: DataFrame, length: int, filter_bits: int) -> DataFrame:
    """Pieces with a repeated anchor; a row without ``piece`` is known to repeat.

    Of equal pieces read together only the first is sent on with its text, so
    a passage that very many documents share stays small in the shuffle.
    """
    bitmap = docs.sparkSession.sparkContext.broadcast(_repeated_anchors(docs, length, filter_bits))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (bits, (hot_words, hot_bits)), rows, hot = bitmap.value, [], set()
        for batch in batches:
            ids, ties = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for at, group in _groups(batch.column(2).to_pylist()):
                text, start, stop, anchor, place = _pieces(group, length)
                slot = anchor % (1 << filter_bits)
                hit = bits[slot >> 5] >> (slot & 31).astype(np.uint32) & 1 > 0
                if len(hot_words):
                    at_word = np.minimum(np.searchsorted(hot_words, slot >> 5), len(hot_words) - 1)
                    often = (hot_words[at_word] == slot >> 5) & (hot_bits[at_word] >> (slot & 31) & 1 > 0)
                    hot.update(anchor[often].tolist())
                for i, a, b, h, p in zip(*(x[hit].tolist() for x in (text, start, stop, anchor, place))):
                    rows.append((h, p - a, ids[at + i], ties[at + i], a, b, group[i][a:b]))
                if len(rows) > _PIECES_AT_ONCE:
                    yield from _piece_rows(rows, hot, length)
                    rows, hot = [], set()
        if rows:
            yield from _piece_rows(rows, hot, length)

    return _keyed(docs).mapInArrow(pick, _PIECE)


def equal_strings(text: np.ndarray, ends: np.ndarray, group: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the strings that equal another one of their group, and a number for each set of equals.

    The strings are the ``length`` bytes of ``text`` before each of ``ends``;
    rows come sorted by ``group``.
    """
    at, interval = ends, group
    for step in range(length + 1):
        new = np.append(True, np.diff(interval) != 0)
        if step:
            new[1:] |= np.diff(column) != 0
        several = ~(new & np.append(new[1:], True))
        at, interval = at[several], np.cumsum(new)[several]
        if step == length or not len(at):
            break
        # The column of bytes before the sorted rows extends each interval backwards.
        column = text[at - 1]
        order = np.argsort(column, kind="stable")
        at, interval, column = at[order] - 1, interval[order], column[order]
    return at, interval


def _later_copies(table: pa.Table, length: int) -> Iterator[pa.RecordBatch]:
    """The ranges of the pieces in ``table`` whose strings occur in an earlier one."""
    # In the order of the corpus, so that the first of equal strings lies first.
    table = table.sort_by([(c, "ascending") for c in ("_id", "_tie", "start")])
    ids, ties, start, stop, anchor, place = (
        table[c].to_numpy() for c in ("_id", "_tie", "start", "stop", "anchor", "place")
    )
    # Rows equal in id and text are one document.
    own = np.append(True, (np.diff(ids) != 0) | (np.diff(ties) != 0) | (np.diff(start) != 0))
    sizes = (stop - start).astype(np.int64)
    begins = np.cumsum(sizes) - sizes
    pieces = table["piece"].to_pylist()
    text = np.frombuffer(b"".join(pieces), dtype=np.uint8)
    # A piece equal to an earlier one repeats whole; only different ones need comparing.
    firsts: dict[bytes, int] = {}
    whole = own & np.fromiter((firsts.setdefault(p, i) != i for i, p in enumerate(pieces)), bool, len(pieces))
    yield pa.RecordBatch.from_arrays([pa.array(x[whole]) for x in (ids, ties, start, stop)], _RANGE_NAMES)
    count = np.where(own & ~whole, sizes - length + 1, 0)
    row = np.repeat(np.arange(len(ids)), count)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    # Equal strings have equal anchors at equal places.
    order = np.lexsort((place[row] - nth, anchor[row]))
    row, nth = row[order], nth[order]
    apart = np.append(True, (np.diff(anchor[row]) != 0) | (np.diff(place[row] - nth) != 0))
    found, equal = equal_strings(text, begins[row] + nth + length, np.cumsum(apart), length)
    if not len(found):
        return
    sets = np.flatnonzero(np.append(True, np.diff(equal) != 0))
    first = np.repeat(np.minimum.reduceat(found, sets), np.diff(np.append(sets, len(found))))
    later = np.sort(found[found != first])
    if not len(later):
        return
    row = np.searchsorted(begins, later, side="right") - 1
    edge = np.flatnonzero(np.append(True, (np.diff(later) > 1) | (np.diff(row) != 0)))
    a, b, row = later[edge], later[np.append(edge[1:], len(later)) - 1] + length, row[edge]
    shift = start[row] - begins[row]
    ranges = [ids[row], ties[row], (a + shift).astype(np.int32), (b + shift).astype(np.int32)]
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in ranges], _RANGE_NAMES)


_RANGE_NAMES = ["_id", "_tie", "start", "stop"]


def _repeats(length: int):
    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = []
        for batch in batches:
            known = batch.column("piece").is_null()
            yield batch.filter(known).select(_RANGE_NAMES)
            met.append(batch.filter(pc.invert(known)))
        table = pa.Table.from_batches(met) if met else None
        if not table:
            return
        # Anchors are compared on their own, a bounded number of pieces at a time.
        table = table.take(pc.sort_indices(table["anchor"]))
        anchor = table["anchor"].to_numpy()
        begin = 0
        while begin < len(anchor):
            end = min(begin + _HOT_PIECES, len(anchor))
            end = int(np.searchsorted(anchor, anchor[end - 1], side="right"))
            yield from _later_copies(table.slice(begin, end - begin), length)
            begin = end

    return resolve


def find_repeats(docs: DataFrame, length: int = 100, filter_bits: int = 27) -> DataFrame:
    """Adds ``repeats``, the byte ranges (start, stop) of each text that occur earlier.

    The ranges may overlap and come in no order. ``docs`` needs ``doc_id`` and
    ``text``; a null or short text has none. Rows equal in id and text are one
    document; different texts of one id follow the hash of the text. A column
    named ``repeats`` is replaced. ``length`` is 32 at least.
    """
    if length < 2 * _GRAM:
        raise ValueError(f"length has to be {2 * _GRAM} or more")
    docs = docs.drop("repeats")
    pieces = _candidates(docs, length, filter_bits).repartition("anchor")
    found = pieces.mapInArrow(_repeats(length), "_id long, _tie long, start int, stop int")
    ranges = found.groupBy("_id", "_tie").agg(F.collect_set(F.struct("start", "stop")).alias("repeats"))
    doc_id = F.coalesce(docs["doc_id"].cast("long"), F.lit(-(1 << 63)))
    return docs.join(ranges, (doc_id == ranges["_id"]) & (F.xxhash64(docs["text"]) == ranges["_tie"]), "left").select(
        *[docs[c] for c in docs.columns], "repeats"
    )


def cut_repeats(found: DataFrame) -> DataFrame:
    """``doc_id``, ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` of each row.

    ``n_spans`` counts the removed runs. A cut may fall inside a character, so
    ``kept`` is binary.
    """
    return _cut(found, "kept binary", bytes)


def describe_cuts(found: DataFrame) -> DataFrame:
    """As :func:`cut_repeats`, with the SHA-256 of the remaining bytes instead of themselves."""
    return _cut(found, "kept_sha256 string", lambda kept: hashlib.sha256(kept).hexdigest())


def _cut(found: DataFrame, column: str, result) -> DataFrame:
    schema = f"doc_id long, n_bytes long, n_removed long, n_spans long, {column}"
    names = [part.split()[0] for part in schema.split(", ")]

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for raw, ranges in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            raw, kept, end, spans = raw or b"", [], 0, 0
            for a, b in sorted((r["start"], r["stop"]) for r in ranges or ()):
                if a > end or not spans:
                    kept.append(raw[end:a])
                    spans += 1
                end = max(end, b)
            left = b"".join([*kept, raw[end:]])
            rows.append((len(raw), len(raw) - len(left), spans, result(left)))
        kind = pa.binary() if column.endswith("binary") else pa.string()
        columns = [pa.array([r[i] for r in rows], kind if i == 3 else pa.int64()) for i in range(4)]
        return pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    return map_batches(found.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"), "repeats"), cut, schema)
