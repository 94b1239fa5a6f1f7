"""Audit how far the sources of each language diverge in their choice of words.

Only terms found in enough documents of a language are compared. They are
found by refining prefixes: of each byte prefix, the distinct documents that
hold a term beginning with it are counted; a prefix in too few documents is
discarded with all its terms, the others are extended, until the prefixes are
complete terms. A corpus has far more rare terms than common ones, and most
rare ones leave at the first lengths.

The texts are read once. Each stretch of neighbouring documents becomes an
inverted index: a row per language and term with the documents that hold it and
its occurrences per source. Later steps work on these rows alone, so neither a
hot source nor a common word gathers in one task.

Terms are runs of letters a-z (A-Z lower-cased) and of characters beyond ASCII.
Null texts, languages and sources count as empty ones.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fixtrack.sources.storage import stored

_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_SLICE_BYTES = 32 << 20
_SLICE_DOCS = 1 << 16
_BYTES_AT_ONCE = 1 << 22
_CELLS_AT_ONCE = 1 << 20
_SENT_PREFIXES = 1_000_000  # more are joined by shuffling
_INDEX = "slice long, lang int, term binary, docs binary, sources binary, counts binary"
SCALE = 1_000_000_000


class _Slice:
    """The inverted index of a stretch of documents."""

    def __init__(self, number: int):
        self.number, self.docs, self.size = number, 0, 0
        self._codes = defaultdict(count().__next__)
        self._found: list[tuple[int, int, np.ndarray]] = []

    def add(self, lang: int, source: int, text: bytes) -> None:
        raw, at = text.translate(_TERM_BYTES), 0
        while at < len(raw):
            end = raw.find(b" ", at + _BYTES_AT_ONCE)
            end = len(raw) if end < 0 else end
            terms = raw[at:end].split()
            codes = np.fromiter(map(self._codes.__getitem__, terms), np.int64, len(terms))
            # A long text is counted part by part, so that its words never lie in memory together.
            self._found.append((lang, source, self.docs, *np.unique(codes, return_counts=True)))
            at = end
        self.docs += 1
        self.size += len(text) + 64

    def rows(self) -> Iterator[pa.RecordBatch]:
        terms = np.array([*self._codes, None], dtype=object)[:-1]
        for lang in sorted({found[0] for found in self._found}):
            mine = [found for found in self._found if found[0] == lang]
            sizes = [len(codes) for *_, codes, _ in mine]
            code = np.concatenate([codes for *_, codes, _ in mine])
            doc, source = (np.repeat([found[k] for found in mine], sizes) for k in (2, 1))
            n = np.concatenate([counts for *_, counts in mine])
            postings = _distinct(code << 16 | doc)
            ends = np.flatnonzero(np.diff(postings >> 16, append=-1)) + 1
            pairs, place = np.unique(code << 32 | source, return_inverse=True)
            sums = np.bincount(place, n).astype("<i8")
            pair_ends = np.flatnonzero(np.diff(pairs >> 32, append=-1)) + 1
            columns = [
                pa.array(np.full(len(ends), self.number)),
                pa.array(np.full(len(ends), lang, np.int32)),
                pa.array(terms[postings[ends - 1] >> 16], pa.binary()),
                _cut((postings & 0xFFFF).astype("<u2"), ends),
                _cut((pairs & 0xFFFFFFFF).astype("<u4"), pair_ends),
                _cut(sums, pair_ends),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["slice", "lang", "term", "docs", "sources", "counts"])


def _distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order; sorting beats the hashing of ``np.unique`` many times over here."""
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]


def _cut(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """One binary value for the numbers up to each of ``ends``."""
    offsets = np.append(0, ends * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())])


def _numbers(column: pa.Array | pa.ChunkedArray, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all binary values in a row, and how many each value holds."""
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), kind).astype(np.int64), np.array([*map(len, values)], np.int64) // np.dtype(kind).itemsize


def index_terms(docs: DataFrame, groups: dict[tuple[str, str], tuple[int, int]]) -> DataFrame:
    """The inverted index of ``text``, ``lang`` and ``source`` (none null); ``groups`` numbers the last two."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = _Slice(TaskContext.get().partitionId() << 32)
        for batch in batches:
            texts = batch.column(0).cast(pa.binary())
            for text, lang, source in zip(texts, batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                part.add(*groups[lang, source], text.as_py())
                if part.size > _SLICE_BYTES or part.docs == _SLICE_DOCS:
                    yield from part.rows()
                    part = _Slice(part.number + 1)
        yield from part.rows()

    return docs.select("text", "lang", "source").mapInArrow(run, _INDEX)


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct documents per ``lang`` and ``prefix`` of each slice."""

    def counted(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows).combine_chunks()
        prefixes = table["prefix"].combine_chunks().dictionary_encode()
        docs, sizes = _numbers(table["docs"], "<u2")
        key = table["lang"].to_numpy().astype(np.int64) * len(prefixes.dictionary) + prefixes.indices.to_numpy()
        keys = _distinct(np.repeat(key, sizes) << 16 | docs) >> 16
        ends = np.flatnonzero(np.diff(keys, append=-1)) + 1
        keys, counts = keys[ends - 1], np.diff(ends, prepend=0)
        lang, prefix = np.divmod(keys, len(prefixes.dictionary))
        columns = [pa.array(lang.astype(np.int32)), prefixes.dictionary.take(pa.array(prefix)), pa.array(counts)]
        return pa.RecordBatch.from_arrays(columns, ["lang", "prefix", "n"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        slices = batch.column(0).to_numpy()
        edges = [*np.flatnonzero(np.diff(slices)) + 1, len(slices)]
        for lo, hi in zip([0, *edges], edges):
            if held and held[0].column(0)[0].as_py() != slices[lo]:
                yield counted(held)
                held = []
            if hi > lo:
                held.append(batch.slice(lo, hi - lo))
    if held:
        yield counted(held)


def keep_frequent_terms(index: DataFrame, min_docs: int = 10, first_length: int = 8) -> DataFrame:
    """The rows of :func:`index_terms` whose term occurs in ``min_docs`` documents of its language or more.

    Prefixes grow from ``first_length`` bytes, to four times the length each time. A slice that
    the reader cuts in two may count a document of a prefix twice. That can keep a prefix
    too long, but not a term: complete terms have one row per slice.
    """
    length, rows = first_length, index
    while True:
        prefix = F.substring("term", 1, length).alias("prefix")
        counts = rows.select("slice", "lang", prefix, "docs").mapInArrow(_count_documents, "lang int, prefix binary, n long")
        frequent = counts.groupBy("lang", "prefix").agg(F.sum("n").alias("n")).where(F.col("n") >= min_docs)
        frequent = stored(frequent.select("lang", "prefix"), "prefixes")
        small = frequent.count() <= _SENT_PREFIXES
        # A frequent prefix lies below frequent shorter ones, so the last set does the work of all.
        rows = index.select("*", prefix).join(F.broadcast(frequent) if small else frequent, ["lang", "prefix"], "left_semi")
        rows = rows.select(*index.columns)
        if frequent.where(F.octet_length("prefix") == length).isEmpty():
            return rows  # every prefix is a complete term
        if not small:
            # The join takes the rows of a slice apart.
            index = rows = stored(rows.sortWithinPartitions("slice"), "frequent-prefixes")
        length *= 4


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sources, sizes = _numbers(batch.column(2), "<u4")
        rows = pa.array(np.repeat(np.arange(len(batch)), sizes))
        columns = [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(sources.astype(np.int32))]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(_numbers(batch.column(3), "<i8")[0])], ["lang", "term", "source", "n"])


def _share(n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(SCALE * n / total) for n <= total, by long division, so that no product overflows."""
    out = np.zeros(np.broadcast(n, total).shape, np.int64)
    for _ in range(3):
        whole, n = np.divmod(n * 1000, total)
        out = out * 1000 + whole
    return 1 + out


def _share_sql(n: str, total: str) -> Column:
    return F.expr(f"1 + (CAST({SCALE} AS DECIMAL(10, 0)) * ({n})) div ({total})")


def _pair_sums(members: dict[int, np.ndarray], totals: dict[int, int]):
    """Sums the divergence of each pair of one language's sources over the terms of a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            langs = batch.column(0).to_numpy()
            for lang in np.unique(langs).tolist():
                rows, own = batch.filter(pa.array(langs == lang)), members[lang]
                total = np.array([totals[s] for s in own.tolist()])
                step = max(1, _CELLS_AT_ONCE // len(own))
                for lo in range(0, len(rows), step):
                    some = rows.slice(lo, step)
                    counts = np.zeros((len(some), len(own)), np.int64)
                    lists = some.column(1)
                    row = np.repeat(np.arange(len(some)), lists.value_lengths().to_numpy())
                    source, n = (lists.flatten().field(k).to_numpy() for k in (0, 1))
                    counts[row, np.searchsorted(own, source)] = n
                    shares = _share(counts + 2, total)
                    into = sums.setdefault(lang, np.zeros((len(own), len(own)), np.int64))
                    for i in range(len(own) - 1):
                        p, q = shares[:, i, None], shares[:, i + 1 :]
                        into[i, i + 1 :] += ((p - q) ** 2 // (p + q)).sum(axis=0)
        for lang, found in sums.items():
            i, j = np.nonzero(found)
            own = members[lang]
            columns = [np.append(own[i], own[j]), np.append(own[j], own[i]), np.tile(found[i, j], 2)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["a", "b", "value"])

    return run


def audit_sources(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """How the sources of each language diverge, and by which terms.

    With a term's share p of a source's words (smoothed by 2 and scaled to whole
    billionths), the divergence from a share q is (p - q)^2 / (p + q), rounded down.
    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Part
    ``pair`` has every other source of the language with the divergence summed over
    all kept terms; part ``term`` the ``top`` terms that the source uses more than
    the language as a whole. Greater values rank first, equal ones by the item's
    bytes.

    The (lang, source) pairs are numbered on the driver; the result holds more rows
    than there are of them, namely one for each pair of sources.
    """
    spark = docs.sparkSession
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    names = sorted(tuple(r) for r in docs.select("lang", "source").distinct().collect())
    lang_numbers = {lang: i for i, lang in enumerate(sorted({lang for lang, _ in names}))}
    groups = {name: (lang_numbers[name[0]], i) for i, name in enumerate(names)}
    index = stored(index_terms(docs, groups), "term-index")
    kept = keep_frequent_terms(index, min_docs)
    found = kept.select("lang", "term", "sources", "counts").mapInArrow(_occurrences, "lang int, term binary, source int, n long")
    found = found.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"))
    # A term has at most one entry per source.
    terms = found.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "n")).alias("by_source"), F.sum("n").alias("n_lang"))
    terms = stored(terms, "frequent-terms")
    vocabulary = dict(terms.groupBy("lang").count().collect())
    words = dict(terms.select(F.explode("by_source").alias("s")).groupBy("s.source").agg(F.sum("s.n")).collect())
    # What a share is taken of: the words of kept terms, with two more for each term.
    totals = {i: words.get(i, 0) + 2 * vocabulary.get(lang, 0) for lang, i in groups.values()}
    in_lang: dict[int, int] = defaultdict(int)
    for lang, i in groups.values():
        in_lang[lang] += words.get(i, 0)
    numbered = spark.createDataFrame(
        [(*name, lang, i, totals[i], in_lang[lang] + 2 * vocabulary.get(lang, 0)) for name, (lang, i) in groups.items()],
        "lang string, source string, l int, s int, total long, total_lang long",
    )
    members = {lang: np.array([i for l, i in groups.values() if l == lang]) for lang in lang_numbers.values()}
    sums = terms.select("lang", "by_source").mapInArrow(_pair_sums(members, totals), "a long, b long, value long")
    sums = sums.groupBy("a", "b").agg(F.sum("value").alias("value"))
    other = numbered.select("l", F.col("s").alias("b"), F.col("source").alias("item"))
    pairs = numbered.withColumnRenamed("s", "a").join(other, "l").where("a <> b").join(sums, ["a", "b"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    used = terms.select("term", "n_lang", F.explode("by_source").alias("found")).select("term", "n_lang", "found.source", "found.n")
    used = used.withColumnRenamed("source", "s").join(F.broadcast(numbered), "s")
    used = used.withColumn("p", _share_sql("n + 2", "total")).withColumn("q", _share_sql("n_lang + 2", "total_lang"))
    value = F.expr("((p - q) * (p - q)) div (p + q)")
    used = used.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"), value.alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [part.withColumn("rank", F.row_number().over(order)) for part in (pairs, used)]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= top))
