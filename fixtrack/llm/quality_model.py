"""A document quality score from hashed word n-grams.

Texts are cut into words (runs of letters and digits) and symbols (runs of
other visible characters). Single ones and neighbouring pairs are hashed to a
fixed number of features. A logistic regression over them is trained by
follow-the-regularised-leader updates, which keep most weights at exactly 0,
and scores a text as one sparse dot product.

A word equal to the word before it becomes one common repeat mark, so that
repetition is learnt whatever word it is that repeats.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fixtrack.llm.tables import map_batches

FEATURE_BITS = 18
_BYTES_AT_ONCE = 1 << 20
_FACTOR = 0x9E3779B97F4A7C15  # odd, so it has an inverse among 64-bit integers
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_REPEAT = np.uint64(0xD1B54A32D192ED03)

# 0 for white space and control characters, 1 for words, 2 for symbols.
_KIND = np.array(
    [0 if b <= 32 or b == 127 else 1 if chr(b).isalnum() or b >= 128 else 2 for b in range(256)], np.uint8
)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_FACTOR, _BYTES_AT_ONCE + 1), _powers(_INVERSE, _BYTES_AT_ONCE + 1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(_FACTOR)
    return x ^ (x >> np.uint64(29))


@dataclass
class Features:
    """Sparse rows: row i holds ``index`` and ``value`` from ``ends[i]`` to ``ends[i + 1]``."""

    ends: np.ndarray
    index: np.ndarray
    value: np.ndarray


def _hash_tokens(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each token of the bytes starts, its hash, and which of the tokens are words.

    Running sums of byte times factor**place give the hash of any range as one
    difference; dividing by factor**start makes it independent of the place.
    """
    kind = _KIND[raw]
    edge = np.flatnonzero(np.diff(kind, prepend=0, append=0))
    starts = edge[:-1][kind[edge[:-1]] > 0]
    stops = edge[1:][kind[edge[:-1]] > 0]
    sums = np.append(np.uint64(0), np.cumsum((raw + np.uint64(1)) * _UP[: len(raw)], dtype=np.uint64))
    hashes = _mixed((sums[stops] - sums[starts]) * _DOWN[starts])
    return starts, hashes, np.flatnonzero(kind[starts] == 1)


def _mark_repeats(hashes: np.ndarray, words: np.ndarray, owner: np.ndarray | None = None) -> None:
    """Gives words equal to the one before them, within the same ``owner``, the common mark."""
    repeated = hashes[words[1:]] == hashes[words[:-1]]
    if owner is not None:
        repeated &= owner[words[1:]] == owner[words[:-1]]
    hashes[words[1:][repeated]] = _REPEAT


def _pairs(hashes: np.ndarray) -> np.ndarray:
    return _mixed(hashes[:-1] + np.uint64(3) * hashes[1:])


def _few_features(texts: list[bytes]) -> Features:
    sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)) + 1
    starts, hashes, words = _hash_tokens(np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8))
    owner = np.searchsorted(np.cumsum(sizes), starts, side="right")
    _mark_repeats(hashes, words, owner)
    pairs = _pairs(hashes)[owner[:-1] == owner[1:]]
    pair_owner = owner[:-1][owner[:-1] == owner[1:]]
    feature = np.concatenate([hashes, pairs]) >> np.uint64(64 - FEATURE_BITS)
    keys = (np.concatenate([owner, pair_owner]) << FEATURE_BITS) + feature.astype(np.int64)
    keys, counts = np.unique(keys, return_counts=True)
    owner = keys >> FEATURE_BITS
    value = counts.astype(np.float64)
    length = np.sqrt(np.bincount(owner, value**2, minlength=len(texts)))
    ends = np.searchsorted(owner, np.arange(len(texts) + 1))
    return Features(ends, keys & ((1 << FEATURE_BITS) - 1), value / length[owner])


def _token_blocks(raw: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the tokens of a long text, and which are words, a bounded number of bytes at a time."""
    at = 0
    while at < len(raw):
        block = raw[at : at + _BYTES_AT_ONCE]
        kind = _KIND[block]
        edge = np.flatnonzero(np.diff(kind))
        if at + len(block) == len(raw) or len(edge):
            # The last run of a block may go on, so it opens the next one.
            block = block if at + len(block) == len(raw) else block[: edge[-1] + 1]
            yield _hash_tokens(block)[1:]
            at += len(block)
            continue
        # One run fills the block: sum it up to its end, wherever that is.
        start, total = at, 0
        while len(block):
            part = np.sum((block + np.uint64(1)) * _UP[: len(block)], dtype=np.uint64)
            total += int(part) * pow(_FACTOR, at - start, 1 << 64)
            at += len(block)
            block = raw[at : at + _BYTES_AT_ONCE]
            other = np.flatnonzero(_KIND[block] != kind[0])
            block = block[: other[0]] if len(other) else block
        if kind[0]:
            yield _mixed(np.array([total % (1 << 64)], np.uint64)), np.flatnonzero(kind[:1] == 1)


def _long_features(text: bytes) -> Features:
    """The features of one long text, counted block by block."""
    counts = np.zeros(1 << FEATURE_BITS)
    last_word, last = np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    for hashes, words in _token_blocks(np.frombuffer(text, dtype=np.uint8)):
        if not len(hashes):
            continue
        # The word and the token before the block stand in front of it, for the repeat and the pair across the cut.
        hashes, words = np.append(last_word, hashes), words + len(last_word)
        words = np.append(np.arange(len(last_word)), words)
        next_word = hashes[words[-1:]]
        _mark_repeats(hashes, words)
        hashes, last_word = hashes[len(last_word) :], next_word
        for found in (hashes, _pairs(np.append(last, hashes))):
            counts += np.bincount((found >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), minlength=len(counts))
        last = hashes[-1:]
    index = np.flatnonzero(counts)
    value = counts[index]
    return Features(np.array([0, len(index)]), index, value / np.sqrt(np.sum(value**2)))


def features(texts: list[bytes | None]) -> Iterator[Features]:
    """Feature rows of ``texts`` in order, for a bounded number of bytes at a time."""
    group, size = [], 0
    for text in texts:
        text = text or b""
        if group and size + len(text) > _BYTES_AT_ONCE:
            yield _few_features(group)
            group, size = [], 0
        if len(text) > _BYTES_AT_ONCE:
            yield _long_features(text)
            continue
        group.append(text)
        size += len(text) + 1
    if group:
        yield _few_features(group)


class FollowTheLeader:
    """Logistic regression with per-coordinate rates and L1 and L2 penalties."""

    def __init__(self, alpha: float = 2.0, beta: float = 1.0, l1: float = 0.3, l2: float = 0.1):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z = np.zeros((1 << FEATURE_BITS) + 1)  # the last entry is the intercept
        self.n = np.zeros_like(self.z)

    def weights(self, index: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[index], self.n[index]
        pull = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -pull / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(self, index: np.ndarray, value: np.ndarray, label: int) -> None:
        index, value = np.append(index, len(self.z) - 1), np.append(value, 1.0)
        weights = self.weights(index)
        slope = (1 / (1 + np.exp(-np.clip(weights @ value, -35, 35))) - label) * value
        n = self.n[index]
        self.z[index] += slope - (np.sqrt(n + slope**2) - np.sqrt(n)) / self.alpha * weights
        self.n[index] = n + slope**2


def train_quality_model(
    labelled: DataFrame, max_rows: int = 12_000, learner_rows: int = 2_000, passes: int = 2
) -> np.ndarray:
    """Weights learnt from ``text`` and ``quality`` (0 or 1) of ``labelled``.

    Learns from about ``max_rows`` rows picked by a hash of the text. They are
    dealt over tasks of about ``learner_rows`` that train side by side; the
    model is the mean of their weights. Rows without a label teach nothing.
    """
    known = labelled.where("quality IN (0, 1)").select("text", F.col("quality").cast("int").alias("quality"))
    place = F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(1 << 30))
    rows = known.count()
    share, learners = min(1.0, max_rows / max(1, rows)), max(1, min(max_rows, rows) // learner_rows)
    sample = known.where(place < int(share * (1 << 30))).withColumn("learner", place % learners)

    def train(table: pa.Table) -> pa.Table:
        texts = table.column("text").cast(pa.binary()).to_pylist()
        labels = table.column("quality").to_pylist()
        # A fixed shuffle that depends on the texts alone.
        order = np.argsort([zlib.crc32(text or b"") for text in texts], kind="stable")
        rows = [
            (f.index[a:b], f.value[a:b])
            for f in features([texts[i] for i in order])
            for a, b in zip(f.ends, f.ends[1:])
        ]
        model = FollowTheLeader()
        for _ in range(passes):
            for i, row in zip(order, rows):
                model.learn(*row, labels[i])
        weights = model.weights()
        used = np.flatnonzero(weights)
        return pa.table({"feature": used, "weight": weights[used]})

    learnt = sample.groupBy("learner").applyInArrow(train, "feature long, weight double")
    # At most one row per feature.
    total = learnt.groupBy("feature").agg(F.sum("weight").alias("weight")).collect()
    groups = max(1, sample.select("learner").distinct().count())
    weights = np.zeros((1 << FEATURE_BITS) + 1)
    for feature, weight in total:
        weights[feature] = weight / groups
    return weights


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` with ``score``, the probability of label 1, which replaces a column of that name.

    Null, empty and blank texts get the score of a text without features.
    """
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    schema = T.StructType([*docs.schema.fields]).add("score", "double")

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        weights = shared.value
        sums = [np.zeros(0)]
        for f in features(batch.column("text").cast(pa.binary()).to_pylist()):
            owner = np.repeat(np.arange(len(f.ends) - 1), np.diff(f.ends))
            sums.append(np.bincount(owner, weights[f.index] * f.value, minlength=len(f.ends) - 1))
        scores = 1 / (1 + np.exp(-np.clip(np.concatenate(sums) + weights[-1], -35, 35)))
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "score"])

    return map_batches(docs, score, schema)
