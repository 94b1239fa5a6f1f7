"""Find and cut benchmark passages in training documents.

Benchmark items are normalised to word sequences and put into one generalised
suffix automaton: every word sequence inside any item leads from its root to a
state. A document streams through the automaton word by word; the state and
the longest matching length say at each word which passages end there. A
passage is ``window`` consecutive words of an item, or a whole shorter item.

Words are runs of letters a-z (A-Z lower-cased), digits and every character
beyond ASCII. Null and empty texts have no words. The documents are read once
and never shuffled, so neither a hot source nor a passage that many documents
share gathers in one task.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256)
)
_WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
_FOUND = ["n_words", "n_hit", "passages", "item_ids"]
_PASSAGES = T.ArrayType(
    T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
)


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_FOLD).split()


class PhraseAutomaton:
    """Generalised suffix automaton over the words of ``items`` (id and text pairs)."""

    def __init__(self, items: list[tuple[str, str | None]], window: int):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self._next: list[dict[int, int]] = [{}]
        self._length = [0]
        self._link = [-1]
        sequences = []
        for item_id, text in items:
            sequence = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words(text)]
            if sequence:
                sequences.append((item_id, sequence))
                last = 0
                for w in sequence:
                    last = self._extend(last, w)
        self.shortest = min((min(len(s), window) for _, s in sequences), default=0)
        self._mark(sequences)

    def _state(self, length: int, link: int, moves: dict[int, int]) -> int:
        self._length.append(length)
        self._link.append(link)
        self._next.append(moves)
        return len(self._length) - 1

    def _extend(self, last: int, word: int) -> int:
        """The state of the sequence at ``last`` followed by ``word``."""
        if word in self._next[last]:
            return self._exact(last, word)
        new = self._state(self._length[last] + 1, 0, {})
        p = last
        while p >= 0 and word not in self._next[p]:
            self._next[p][word] = new
            p = self._link[p]
        if p >= 0:
            self._link[new] = self._exact(p, word)
        return new

    def _exact(self, p: int, word: int) -> int:
        """The state reached by ``word`` whose longest sequence is that of ``p`` plus ``word``."""
        q = self._next[p][word]
        if self._length[q] == self._length[p] + 1:
            return q
        part = self._state(self._length[p] + 1, self._link[q], dict(self._next[q]))
        self._link[q] = part
        while p >= 0 and self._next[p].get(word) == q:
            self._next[p][word] = part
            p = self._link[p]
        return part

    def _mark(self, sequences: list[tuple[str, list[int]]]) -> None:
        """Notes which items each window, and each short item, belongs to."""
        n = len(self._length)
        # The state that holds the last ``window`` words of a state's sequences.
        self._window_state = [-1] * n
        for v in sorted(range(1, n), key=self._length.__getitem__):
            if self._length[v] >= self.window:
                up = self._link[v]
                self._window_state[v] = self._window_state[up] if self._length[up] >= self.window else v
        self._items: dict[int, set[str]] = {}
        whole: dict[int, list[tuple[int, str]]] = {}
        for item_id, sequence in sequences:
            v = 0
            for w in sequence:
                v = self._next[v][w]
                if self._window_state[v] >= 0:
                    self._items.setdefault(self._window_state[v], set()).add(item_id)
            if len(sequence) < self.window:
                whole.setdefault(v, []).append((len(sequence), item_id))
        # Short items that end wherever a state's sequences end.
        self._whole: list[tuple[tuple[int, str], ...]] = [()] * n
        if whole:
            for v in sorted(range(1, n), key=self._length.__getitem__):
                self._whole[v] = (*whole.get(v, ()), *self._whole[self._link[v]])

    def match(self, text: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Disjoint word ranges covered by passages, and the items they come from."""
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        if not self.shortest or len(text) < self.shortest:
            return spans, items
        codes = np.fromiter(map(self.vocabulary.get, text, repeat(-1)), dtype=np.int64, count=len(text))
        # Only runs of words that all occur in the benchmark can hold a passage.
        known = np.flatnonzero(np.diff(codes >= 0, prepend=False, append=False))
        for lo, hi in known.reshape(-1, 2)[np.diff(known)[::2] >= self.shortest].tolist():
            self._follow(codes[lo:hi].tolist(), lo, spans, items)
        return spans, items

    def _follow(self, codes: list[int], at: int, spans: list, items: set[str]) -> None:
        state = length = 0
        for i, w in enumerate(codes, at + 1):
            while state and w not in self._next[state]:
                state = self._link[state]
                length = self._length[state]
            state = self._next[state].get(w, 0)
            length = length + 1 if state else 0
            longest = 0
            if length >= self.window:
                items |= self._items[self._window_state[state]]
                longest = length
            for n, item_id in self._whole[state]:
                if n <= length:
                    items.add(item_id)
                    longest = max(longest, n)
            if longest:
                start = i - longest
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, i))


def _benchmark_slices(benchmark: DataFrame, slice_bytes: int) -> Iterator[list[tuple[str, str]]]:
    """The items in slices of about ``slice_bytes``: one, unless the benchmark is larger."""
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text"
    )
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = max(1, math.ceil(size / slice_bytes))
    for k in range(slices):
        part = F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == k
        yield [tuple(r) for r in items.where(part).collect()]


def find_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slice_bytes: int = 64 << 20
) -> DataFrame:
    """Adds to each document its benchmark passages.

    New columns, which replace any of the same names: ``n_words``; ``n_hit``,
    the words inside passages; ``passages``, their character ranges in the
    text; ``item_ids``, the ids of their items in string order. ``docs`` needs
    ``text``, ``benchmark`` needs ``item_id`` and ``text``. A benchmark larger
    than ``slice_bytes`` is searched slice by slice, so the automaton that is
    sent to the executors stays bounded.
    """
    spark = docs.sparkSession
    found = docs.drop(*_FOUND)
    schema = T.StructType([*found.schema.fields])
    for name, kind in zip(_FOUND, (T.LongType(), T.LongType(), _PASSAGES, T.ArrayType(T.StringType()))):
        schema.add(name, kind)
    first = True
    for items in _benchmark_slices(benchmark, slice_bytes):
        shared = spark.sparkContext.broadcast(items)
        found = found.mapInArrow(_searcher(shared, window, first), schema)
        first = False
    return found


# The automaton last used by this Python worker, by the key of its benchmark slice.
_built: dict[str, PhraseAutomaton] = {}


def _searcher(shared, window: int, first: bool):
    key = uuid.uuid4().hex

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _built:
            _built.clear()
            _built[key] = PhraseAutomaton(shared.value, window)
        automaton = _built[key]
        for batch in batches:
            rows = []
            earlier = repeat(None) if first else batch.select(["passages", "item_ids"]).to_pylist()
            for text, before in zip(batch.column("text").to_pylist(), earlier):
                sequence = words(text)
                spans, items = automaton.match(sequence)
                rows.append(_describe(text, len(sequence), spans, items, before))
            kept = batch if first else batch.select([c for c in batch.schema.names if c not in _FOUND])
            added = [
                pa.array([r[0] for r in rows], pa.int64()),
                pa.array([r[1] for r in rows], pa.int64()),
                pa.array([r[2] for r in rows], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                pa.array([r[3] for r in rows], pa.list_(pa.string())),
            ]
            yield pa.RecordBatch.from_arrays([*kept.columns, *added], [*kept.schema.names, *_FOUND])

    return search


def _describe(text, n_words, spans, items, before):
    """One row's results, joined with those of the earlier benchmark slices."""
    if not spans and not (before and before["passages"]):
        return n_words, 0, [], []
    at = [m.span() for m in _WORD.finditer(text)]
    hit = {i for lo, hi in spans for i in range(lo, hi)}
    if before and before["passages"]:
        items = items | set(before["item_ids"])
        ranges = [(p["start"], p["end"]) for p in before["passages"]]
        hit |= {i for i, (a, b) in enumerate(at) if any(lo <= a and b <= hi for lo, hi in ranges)}
    passages: list[dict[str, int]] = []
    last = -2
    for i in sorted(hit):
        if i == last + 1:
            passages[-1]["end"] = at[i][1]
        else:
            passages.append({"start": at[i][0], "end": at[i][1]})
        last = i
    return n_words, len(hit), passages, sorted(items)


def remove_passages(found: DataFrame, max_coverage: float = 0.8) -> DataFrame:
    """Cuts the passages out of the texts of :func:`find_passages`.

    A document with more than ``max_coverage`` of its words inside passages
    is dropped whole; every other document stays, with ``n_chars`` (where
    there is such a column) counted anew for a changed text.
    """
    kept = F.expr(
        """array_join(transform(
            sequence(0, size(passages)),
            i -> substring(text,
                IF(i = 0, 0, get(passages, i - 1).end) + 1,
                IF(i = size(passages), length(text), get(passages, i).start)
                    - IF(i = 0, 0, get(passages, i - 1).end))), '')"""
    )
    changed = F.size("passages") > 0
    cleaned = found.where(F.col("n_hit") <= max_coverage * F.col("n_words")).withColumn(
        "text", F.when(changed, kept).otherwise(F.col("text"))
    )
    if "n_chars" in found.columns:
        counted = F.length("text").cast(found.schema["n_chars"].dataType)
        cleaned = cleaned.withColumn("n_chars", F.when(changed, counted).otherwise(F.col("n_chars")))
    return cleaned.drop(*_FOUND)
