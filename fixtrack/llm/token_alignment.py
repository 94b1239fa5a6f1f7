"""Align the tokens that two tokenizers make of the same text.

Both tokenizers cut a text's bytes from left to right. For each, a dictionary
leads from the byte offset where a token ends to the token's index; the
offsets in both dictionaries, in order, slice the two lists of ids into groups
that cover the same bytes. The last tokens of a group end together, which
links them. How often two ids are linked over the whole corpus says how well
one stands for the other, for instance to carry embeddings from one
vocabulary over to the other.

Tokenizer A is a byte-level BPE file of the ``tokenizers`` library, B a
``sentencepiece`` model with byte fallback, none of whose pieces holds a space
after another character. B puts a space before each text, so A gets one too.
Tokens of both end before a single space between two words, so each word is
aligned on its own, and one that has come up lately not again.

Null and empty texts have no tokens; neither has a text that one of the
tokenizers does not give back byte for byte.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixtrack.llm.encoding import TextEncoder
from fixtrack.sources.storage import stored

_CHARS_AT_ONCE = 1 << 18
_SLICE_BYTES = 8 << 20
_BATCH_BYTES = 1 << 20
_LONGEST_KEPT = 64
_WORD_GAP = re.compile(r"(?<=\S) (?=\S)")
_WHITE_RUN = re.compile(r"\s\s")
_ALIGNED = "slice long, doc_id long, n_a long, n_b long, n_groups long, groups string, links binary"


# The number of tokens of A and of B, the groups as text, and the links' numbers.
Aligned = tuple[int, int, str, bytes]


def _stretches(text: str) -> Iterator[str]:
    """``text`` cut at single spaces between words, which are left out, into parts of bounded length."""
    at = 0
    while at < len(text):
        gap = _WORD_GAP.search(text, at + _CHARS_AT_ONCE)
        end = gap.start() if gap else len(text)
        yield text[at:end]
        at = end + 1


def _words(part: str) -> list[str]:
    """``part`` cut at every single space between words."""
    if _WHITE_RUN.search(part) or part != part.strip():
        return _WORD_GAP.split(part)
    return part.split(" ")


def _steps(ends: np.ndarray) -> np.ndarray:
    """The size of each of the neighbouring ranges that start at 0 and end at ``ends``."""
    steps = ends.copy()
    steps[1:] -= ends[:-1]
    return steps


class TokenAligner:
    """Both tokenizers, with the bytes of each id."""

    _opened: dict[tuple[str, str], TokenAligner] = {}

    def __init__(self, file_a: str, file_b: str, kept_words: int = 100_000):
        from sentencepiece import SentencePieceProcessor

        self._a = TextEncoder(file_a, special_ids=False)
        self._b = SentencePieceProcessor(model_file=file_b)
        self._bytes_a = self._a.token_bytes()
        self._bytes_b = [self._piece_bytes(i) for i in range(self._b.get_piece_size())]
        self.ids_b = len(self._bytes_b)
        self._lengths_a, self._lengths_b = (np.array([*map(len, ids)]) for ids in (self._bytes_a, self._bytes_b))
        numbers = range(max(len(self._bytes_a), self.ids_b))
        self._texts = np.array([f"{i}{mark}" for i in numbers for mark in ",|;"], dtype=object)
        self._text_lengths = np.array([*map(len, self._texts)])
        self._kept: dict[str, Aligned] = {}
        self._older: dict[str, Aligned] = {}
        self._limit = kept_words

    @classmethod
    def open(cls, file_a: str, file_b: str) -> TokenAligner:
        """The aligner of this Python process."""
        if (file_a, file_b) not in cls._opened:
            cls._opened = {(file_a, file_b): cls(file_a, file_b)}
        return cls._opened[file_a, file_b]

    def _piece_bytes(self, i: int) -> bytes:
        piece = self._b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self._b.is_byte(i) else piece.replace("▁", " ").encode()

    def align(self, text: str | None) -> tuple[int, int, int, str, bytes]:
        """Tokens of A and B, groups, the groups as text, and the links' numbers as 64-bit integers."""
        found = []
        for part in _stretches(text or ""):
            words = self._look_up(_words(part))
            if None in words:
                return 0, 0, 0, "", b""
            n_a, n_b, groups, links = zip(*words)
            found.append((sum(n_a), sum(n_b), ";".join(groups), b"".join(links)))
        if not found:
            return 0, 0, 0, "", b""
        n_a, n_b, groups, links = zip(*found)
        links = b"".join(links)
        return sum(n_a), sum(n_b), len(links) // 8, ";".join(groups), links

    def _look_up(self, words: list[str]) -> list[Aligned | None]:
        """What :meth:`_align_words` gives for each word, kept for words that come up again.

        Once enough words are kept, they become the older ones, from which those in use come back.
        """
        if len(self._kept) > self._limit:
            self._kept, self._older = {}, self._kept
        kept, new = self._kept, []
        for word in set(words).difference(kept):
            known = self._older.get(word)
            if known:
                kept[word] = known
            else:
                new.append(word)
        kept.update(zip(new, self._align_words(new)))
        found = [*map(kept.__getitem__, words)]
        for word in new:
            if len(word) > _LONGEST_KEPT or not kept[word]:
                del kept[word]
        return found

    def _align_words(self, words: list[str]) -> list[Aligned | None]:
        """The tokens, groups and links of each word after a space; None if a tokenizer loses some of its bytes.

        The words are joined to one text. Those with outer white space, which would run into the next, go alone.
        """
        joined = [word for word in words if word == word.strip()]
        if not joined or len(joined) < len(words) > 1:
            found = dict(zip(joined, self._align_words(joined))) if joined else {}
            return [found[w] if w in found else self._align_joined([w])[0] for w in words]
        return self._align_joined(words)

    def _align_joined(self, words: list[str]) -> list[Aligned | None]:
        spaced = [" " + word for word in words]
        a, b = self._a.encode_new("".join(spaced)), self._b.encode(" ".join(words))
        parts_a, parts_b = [*map(self._bytes_a.__getitem__, a)], [*map(self._bytes_b.__getitem__, b)]
        raw = "".join(spaced).encode()
        if b"".join(parts_a) != raw or b"".join(parts_b) != raw:
            # Halves lead to the words that are to blame.
            half = len(words) // 2
            return self._align_joined(words[:half]) + self._align_joined(words[half:]) if half else [None]
        a, b = np.array(a), np.array(b)
        ends_a, ends_b = self._lengths_a[a].cumsum(), self._lengths_b[b].cumsum()
        # The last token of A and of B in each group; tokens without bytes go with the one before.
        upto = ends_b.searchsorted(ends_a, "right")
        common = (ends_b[upto - 1] == ends_a) & (ends_a != np.append(ends_a[1:], -1))
        to_a = common.nonzero()[0] + 1
        to_b = upto[to_a - 1]
        links = (a[to_a - 1] * self.ids_b + b[to_b - 1]).astype("<i8").tobytes()
        # Each id as text with what follows it, in the order in which the groups are written.
        texts = np.empty(len(a) + len(b), dtype=np.int64)
        in_a, in_b = _steps(to_a), _steps(to_b)
        texts[np.arange(len(a)) + (to_b - in_b).repeat(in_a)] = a
        texts[np.arange(len(b)) + to_a.repeat(in_b)] = b
        texts *= 3
        texts[to_a + to_b - in_b - 1] += 1
        texts[to_a + to_b - 1] += 2
        groups = "".join(self._texts[texts].tolist())
        # Where each word ends among the groups, the tokens and the written groups.
        at = ends_a[to_a - 1].searchsorted(np.cumsum([len(word.encode()) for word in spaced]))
        to_a, to_b = to_a[at], to_b[at]
        to_groups = self._text_lengths[texts].cumsum()[to_a + to_b - 1].tolist()
        to_links = (8 * (at + 1)).tolist()
        return [
            (n, m, groups[g : h - 1], links[i:j])
            for n, m, g, h, i, j in zip(
                _steps(to_a).tolist(), _steps(to_b).tolist(), [0, *to_groups], to_groups, [0, *to_links], to_links
            )
        ]


def align_tokens(docs: DataFrame, file_a: str, file_b: str) -> DataFrame:
    """Aligns the whole ``text`` of every row of ``docs``.

    Returns ``doc_id``; ``n_a`` and ``n_b``, the tokens of each tokenizer;
    ``n_groups``; ``groups``, written as ``a1,a2|b1;a3|b2,b3`` with the ids of
    A and B; ``links``, a 64-bit number per group, which is the linked A id times
    the size of B's vocabulary plus the linked B id; and ``slice``, which numbers
    stretches of neighbouring documents of about 8 MB.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = TokenAligner.open(file_a, file_b)
        number, size, held, rows = TaskContext.get().partitionId() << 32, 0, 0, []

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            names = [column.split()[0] for column in _ALIGNED.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                rows.append((number, doc_id, *aligner.align(text)))
                held += len(text or "") + 64
                if held > _BATCH_BYTES:
                    yield batch_of(rows)
                    size, held, rows = size + held, 0, []
                    if size > _SLICE_BYTES:
                        number, size = number + 1, 0
        if rows:
            yield batch_of(rows)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _ALIGNED)


def _slice_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each link occurs, for each stretch of rows of one slice."""
    for batch in batches:
        slices = batch.column(0).to_numpy()
        starts = np.append(np.flatnonzero(np.diff(slices, prepend=-1)), len(slices))
        for lo, hi in zip(starts, starts[1:]):
            links, counts = np.unique(_joined(batch.column(1)[lo:hi]), return_counts=True)
            columns = [pa.array(np.full(len(links), slices[lo])), pa.array(links), pa.array(counts)]
            yield pa.RecordBatch.from_arrays(columns, ["slice", "link", "n"])


def _joined(links: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(links.to_pylist()), dtype=np.int64)


def rate_links(aligned: DataFrame, file_a: str, file_b: str) -> DataFrame:
    """Replaces the ``links`` of :func:`align_tokens` by how common they are in the whole corpus.

    New columns: ``n_links``; ``n_best``, the links of a B id to the A id it is
    linked with most often (ties included); ``count_sum``, the sum of the links'
    own numbers of occurrences. ``aligned`` is read several times, so store it first.

    A link gets its corpus-wide count once per slice of documents, not once per
    document, so a common one meets at most a row per slice.
    """
    # One number per model file.
    ids_b = TokenAligner.open(file_a, file_b).ids_b
    found = stored(aligned.select("slice", "links").mapInArrow(_slice_links, "slice long, link long, n long"), "links")
    counts = found.groupBy("link").agg(F.sum("n").alias("count")).withColumn("b", F.col("link") % ids_b)
    most = counts.groupBy("b").agg(F.max("count").alias("most"))
    rated = counts.join(most, "b").select("link", "count", (F.col("count") == F.col("most")).alias("best"))
    rated = found.select("slice", "link").join(rated, "link")
    kept = [f for f in aligned.schema.fields if f.name not in ("slice", "links")]
    added = ["n_links", "n_best", "count_sum"]

    def rate(documents: pa.Table, rated: pa.Table) -> pa.Table:
        links = _joined(documents["links"])
        ends = np.cumsum([0, *(len(x) // 8 for x in documents["links"].to_pylist())])
        known = rated["link"].to_numpy()
        order = np.argsort(known)
        at = order[np.searchsorted(known, links, sorter=order)] if len(links) else links
        columns = [pa.array(np.diff(ends))]
        for values in (rated["best"].to_numpy().astype(np.int64), rated["count"].to_numpy()):
            sums = np.append(0, np.cumsum(values[at] if len(links) else links))
            columns.append(pa.array(np.diff(sums[ends])))
        return pa.Table.from_arrays([*(documents[f.name] for f in kept), *columns], [*(f.name for f in kept), *added])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), *(f"{c} long" for c in added)])
    return aligned.groupBy("slice").cogroup(rated.groupBy("slice")).applyInArrow(rate, schema)
