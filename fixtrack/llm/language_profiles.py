"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. Binding multiplies the vectors
of consecutive letters, each permuted by its place, into one vector per letter
n-gram; bundling adds up the n-gram vectors of a text. A language's prototype
bundles the texts labelled with it, and a text belongs to the language whose
prototype has the largest cosine with the text's own vector.

Text is lower-cased, and each run of characters that are no letters counts as
one space, also before the first and after the last word.
"""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fixtrack.llm.tables import map_batches

UNKNOWN = "und"
_CHARS_AT_ONCE = 1 << 18
_GRAMS_AT_ONCE = 1 << 12
_NGRAM = 3


@cache
def _letters() -> np.ndarray:
    """Code point to its lower-case letter's code point; 0 for what is no letter."""
    table = np.zeros(sys.maxunicode + 1, dtype=np.uint32)
    for point in range(sys.maxunicode + 1):
        c = chr(point)
        if c.isalpha():
            table[point] = ord(c.lower()[0])
    return table


def _letter_vectors(letters: np.ndarray, dimensions: int) -> np.ndarray:
    """A row of +1 and -1 for each letter, the hashed bits of its code point."""
    x = letters.astype(np.uint64)[:, None] << np.uint64(32) | np.arange(-(-dimensions // 64), dtype=np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 0x9E3779B97F4A7C15)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    bits = np.unpackbits((x ^ (x >> np.uint64(29))).view(np.uint8), axis=1)[:, :dimensions]
    return 2 * bits.astype(np.int8) - 1


def _symbols(text: str) -> np.ndarray:
    return _letters()[np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)]


def _runs(symbols: np.ndarray) -> np.ndarray:
    return np.stack([symbols[:-2], symbols[1:-1], symbols[2:]], axis=1)


def _add_up(letters: np.ndarray, owner: np.ndarray, texts: int, dimensions: int) -> np.ndarray:
    """For each text, the sum of its n-grams' bound vectors.

    ``letters`` has a row per n-gram, ``owner`` the text it belongs to. A bounded
    number of different n-grams is bound at a time.
    """
    alphabet, codes = _ranked(letters)
    n = len(alphabet)
    grams = (codes[:, 0] * n + codes[:, 1]) * n + codes[:, 2]
    grams, places = np.unique(grams, return_inverse=True)
    keys, counts = np.unique(places * texts + owner, return_counts=True)
    places, owner = keys // texts, keys % texts
    total = np.zeros((texts, dimensions), dtype=np.float32)
    for lo in range(0, len(grams), _GRAMS_AT_ONCE):
        some = grams[lo : lo + _GRAMS_AT_ONCE]
        used, at = np.unique(np.stack([some // n**2, some // n % n, some % n]), return_inverse=True)
        vectors = _letter_vectors(alphabet[used], dimensions)
        first, second, third = at.reshape(_NGRAM, -1)
        bound = np.roll(vectors, 2, axis=1)[first] * np.roll(vectors, 1, axis=1)[second] * vectors[third]
        here = slice(*np.searchsorted(places, (lo, lo + len(some))))
        weights = np.zeros((texts, len(some)), dtype=np.float32)
        weights[owner[here], places[here] - lo] = counts[here]
        total += weights @ bound.astype(np.float32)
    return total


def _bundle(texts: list[str], dimensions: int) -> np.ndarray:
    """The bundled n-gram vectors of ``texts``."""
    symbols = _symbols(" \0 ".join(["", *texts, ""]))
    # The added zero characters divide the texts; texts themselves may hold more of them.
    sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)) + 3
    owner = np.repeat(np.arange(len(texts) + 1), np.append(sizes, len(symbols) - sizes.sum()))
    keep = (symbols != 0) | (np.append(1, symbols[:-1]) != 0)
    symbols, owner = symbols[keep], owner[keep]
    # An n-gram belongs to the text of its first letter; none may reach into the next text.
    a, b, c = symbols[:-2] > 0, symbols[1:-1] > 0, symbols[2:] > 0
    text = np.where(a, owner[:-2], np.where(b, owner[1:-1], owner[2:]))
    inside = (a | b | c) & ~(a & c & (owner[:-2] != owner[2:]))
    return _add_up(_runs(symbols)[inside], text[inside], len(texts), dimensions)


def _long_bundle(text: str, dimensions: int) -> np.ndarray:
    """As :func:`_bundle` for one long text, a bounded number of characters at a time."""
    total = np.zeros((1, dimensions))
    before = np.zeros(1, dtype=np.uint32)  # the last symbols kept; a text opens with a space
    for at in range(0, len(text), _CHARS_AT_ONCE):
        end = " " if at + _CHARS_AT_ONCE >= len(text) else ""
        symbols = np.append(before, _symbols(text[at : at + _CHARS_AT_ONCE] + end))
        keep = (symbols != 0) | (np.append(1, symbols[:-1]) != 0)
        keep[: len(before)] = True
        symbols = symbols[keep]
        letters = _runs(symbols)
        total += _add_up(letters, np.zeros(len(letters), dtype=np.int64), 1, dimensions)
        before = symbols[1 - _NGRAM :]
    return total.astype(np.float32)


def _ranked(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbols that occur and each symbol's rank among them."""
    present = np.zeros(sys.maxunicode + 1, dtype=bool)
    present[symbols] = True
    alphabet = np.flatnonzero(present)
    rank = np.zeros(len(present), dtype=np.int32)
    rank[alphabet] = np.arange(len(alphabet))
    return alphabet, rank[symbols].astype(np.int64)


def _vectors(texts: list[str | None], dimensions: int) -> np.ndarray:
    """Text vectors of length 1 (0 where there is no letter)."""
    out, group, size = [np.zeros((0, dimensions), np.float32)], [], 0
    for text in texts:
        text = text or ""
        if group and size + len(text) > _CHARS_AT_ONCE:
            out.append(_bundle(group, dimensions))
            group, size = [], 0
        if len(text) > _CHARS_AT_ONCE:
            out.append(_long_bundle(text, dimensions))
        else:
            group.append(text)
            size += len(text) + 256  # a text takes memory even when it is empty
    if group:
        out.append(_bundle(group, dimensions))
    bundled = np.concatenate(out)
    return bundled / np.maximum(np.linalg.norm(bundled, axis=1, keepdims=True), 1e-9)


def learn_profiles(
    labelled: DataFrame, texts_per_language: int = 2000, dimensions: int = 1024
) -> dict[str, np.ndarray]:
    """A prototype for each ``lang`` of ``labelled`` (``text``, ``lang``).

    Learns from about ``texts_per_language`` rows of each language, picked by
    a hash of their text; rows without a text or a language teach nothing.
    """
    known = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    sizes = known.groupBy("lang").agg(F.count(F.lit(1)).alias("rows"))
    share = F.lit(float(texts_per_language)) / F.col("rows")
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    sample = known.join(F.broadcast(sizes), "lang").where(place < share).select("lang", "text")

    def add_up(batch: pa.RecordBatch) -> pa.RecordBatch:
        langs, vectors = np.array(batch.column(0).to_pylist()), _vectors(batch.column(1).to_pylist(), dimensions)
        names = sorted(set(langs.tolist()))
        sums = [vectors[langs == lang].sum(axis=0, dtype=np.float64).tolist() for lang in names]
        return pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), pa.array(sums, pa.list_(pa.float64()))], ["lang", "bundle"]
        )

    parts = map_batches(sample, add_up, "lang string, bundle array<double>")
    sums = parts.select("lang", F.posexplode("bundle")).groupBy("lang", "pos").agg(F.sum("col").alias("sum"))
    # One row per language and dimension.
    profiles: dict[str, np.ndarray] = {}
    for lang, pos, value in sums.collect():
        profiles.setdefault(lang, np.zeros(dimensions))[pos] = value
    return {lang: v / max(np.linalg.norm(v), 1e-9) for lang, v in sorted(profiles.items())}


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the cosine with its prototype (0 to 1).

    A text that is null or has no letter gets ``und`` and 0; so does every
    text if there is no profile. Columns of those names are replaced.
    """
    names = [*profiles, UNKNOWN]
    width = len(next(iter(profiles.values()), [0]))
    prototypes = np.array([*profiles.values()], dtype=np.float32).reshape(-1, width)
    docs = docs.drop("lang_pred", "score")
    schema = T.StructType([*docs.schema.fields]).add("lang_pred", "string").add("score", "double")

    def predict(batch: pa.RecordBatch) -> pa.RecordBatch:
        vectors = _vectors(batch.column("text").to_pylist(), width)
        cosines = vectors @ prototypes.T
        empty = ~vectors.any(axis=1)
        if profiles:
            best = np.where(empty, len(profiles), np.argmax(cosines, axis=1))
            score = np.where(empty, 0, np.clip(cosines.max(axis=1), 0, 1))
        else:
            best, score = np.zeros(len(vectors), np.int64), np.zeros(len(vectors))
        return pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array([names[i] for i in best], pa.string()), pa.array(score.astype(float))],
            [*batch.schema.names, "lang_pred", "score"],
        )

    return map_batches(docs, predict, schema)
