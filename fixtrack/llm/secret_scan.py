"""Find secrets such as passwords, access keys and hex digests in texts.

Patterns find secrets of a known form. A linear-chain conditional random field
adds others: it tags each token as the beginning of a secret, the inside of one
or neither, by the token's shape, the words around it and how much of the text
is plain words. It learns from what the patterns find in a sample of texts, but
sees only those features, so it also finds secrets that no pattern covers.

Spans are counted in characters, their end exclusive. Null and empty texts have
none. The field tags a very long text in stretches cut at white space.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fixtrack.llm.tables import map_batches

KINDS = ("assign", "access", "hex", "model")
_ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile("AKIA[A-Z0-9]+")
_HEX = re.compile("[0-9a-f]{16,}")
_TOKEN = re.compile(r"\w+|[^\w\s]")
_SPACE = re.compile(r"\s")
_LETTERS, _CAPITALS, _DIGITS = re.compile(r"[^\W\d_A]+"), re.compile("[A-Z]+"), re.compile("[0-9]+")
_SPANS = T.ArrayType(T.StructType().add("kind", "string").add("start", "long").add("end", "long"))

_CHARS_AT_ONCE = 1 << 20
_KEPT_TOKENS = 200_000
_WINDOW = 24
_FEATURE_BITS = 14
_PER_TOKEN = 8  # own shape (4), the word as first and second neighbour before and first after, the text
OUT, BEGIN, IN = range(3)


def known_secrets(text: str) -> list[tuple[str, int, int]]:
    """``kind``, ``start`` and ``end`` of what the patterns find, by start, then in the order of ``KINDS``."""
    found = []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        found += [("assign", *m.span()) for m in _ASSIGNED.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return _ordered(found)


def _ordered(spans: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


@lru_cache(maxsize=1 << 14)
def _hashed(feature: str) -> int:
    return zlib.crc32(feature.encode()) >> (32 - _FEATURE_BITS)


def _token_features(token: str) -> list[int]:
    """Features of a token itself (4) and of the token as a neighbour (3); that of the text is left out."""
    size = len(token) if len(token) < 12 else 12 + min(len(token) // 8, 5)
    if token.isalpha():
        kinds = "a" if token.islower() else "A" if token.isupper() else "Aa"
    else:
        kinds = _LETTERS.sub("a", _CAPITALS.sub("A", _DIGITS.sub("9", token[:64])))
    mask = "".join(sorted(set(kinds)))[:4]
    hexadecimal = len(token) > 7 and not token.strip("0123456789abcdefABCDEF")
    word = (token.lower() if len(token) < 12 else mask).encode()
    return [
        _hashed(f"mask {mask} {hexadecimal}"),
        _hashed(f"switches {min(len(kinds), 9)}"),
        _hashed(f"kinds {kinds[:3]} {size > 8}"),
        _hashed(f"size {size} {mask}"),
        *(zlib.crc32(word, place) >> (32 - _FEATURE_BITS) for place in (1, 2, 3)),
    ]


def _text_feature(plain: float) -> int:
    return _hashed(f"text {int(plain * 10)}")


@dataclass
class SecretModel:
    """Weights per feature and tag, and per pair of neighbouring tags."""

    weights: np.ndarray
    moves: np.ndarray

    def slack(self) -> float:
        """The most that a tag other than ``OUT`` can gain from the moves into and out of it."""
        m = self.moves
        gains = m[:, None, 1:] + m[1:, :].T[None] - m[:, OUT, None, None] - m[OUT][None, :, None]
        return float(gains.max())

    def best_tags(self, scores: list[list[float]]) -> list[int]:
        """The best tags of a run of tokens between two that are ``OUT`` (Viterbi)."""
        moves = self.moves.tolist()
        best, back = [s + m for s, m in zip(scores[0], moves[OUT])], []
        for score in scores[1:]:
            steps = [max((best[a] + moves[a][b], a) for a in range(3)) for b in range(3)]
            back.append([a for _, a in steps])
            best = [value + s for (value, _), s in zip(steps, score)]
        tag = max(range(3), key=lambda t: best[t] + moves[t][OUT])
        tags = [tag]
        for step in reversed(back):
            tags.append(tag := step[tag])
        return tags[::-1]


class _Tagger:
    """Tags texts with a model; keeps the scores of tokens it has seen."""

    def __init__(self, model: SecretModel):
        self._model, self._slack = model, model.slack()
        self._forget()

    def _forget(self) -> None:
        self._codes: dict[str, int] = {}
        # Scores of a token for itself, for the token after it, the one after that and the one before it.
        self._scores = np.zeros((1 << 12, 4, 3), np.float32)
        self._plain = np.zeros(1 << 12, bool)

    def _code(self, tokens: list[str]) -> np.ndarray:
        """The number of each token; new ones get their scores."""
        codes = self._codes
        known = len(codes)
        new = [t for t in dict.fromkeys(tokens) if t not in codes]
        if new:
            codes.update(zip(new, range(known, known + len(new))))
            while len(codes) > len(self._plain):
                self._scores = np.concatenate([self._scores, np.zeros_like(self._scores)])
                self._plain = np.append(self._plain, np.zeros_like(self._plain))
            weights = self._model.weights[np.array([*map(_token_features, new)])]
            self._scores[known : len(codes), 0] = weights[:, :4].sum(axis=1)
            self._scores[known : len(codes), 1:] = weights[:, 4:]
            self._plain[known : len(codes)] = [*map(str.isalpha, new)]
        return np.fromiter(map(codes.__getitem__, tokens), np.int64, len(tokens))

    def spans(self, text: str) -> list[tuple[int, int]]:
        found, at = [], 0
        while at < len(text):
            gap = _SPACE.search(text, at + _CHARS_AT_ONCE)
            end = gap.start() if gap else len(text)
            part = text[at:end] if at or gap else text
            found += [(at + a, at + b) for a, b in self._stretch(part)]
            at = end
        return found

    def _stretch(self, text: str) -> list[tuple[int, int]]:
        tokens = _TOKEN.findall(text)
        if not tokens:
            return []
        if len(self._codes) > _KEPT_TOKENS:
            self._forget()
        codes = self._code(tokens)
        scores = self._scores[codes, 0] + self._model.weights[_text_feature(self._plain[codes].mean())]
        scores[1:] += self._scores[codes[:-1], 1]
        scores[2:] += self._scores[codes[:-2], 2]
        scores[:-1] += self._scores[codes[1:], 3]
        # Elsewhere no path through another tag can be better than the same path through OUT.
        open_ = np.maximum(scores[:, BEGIN], scores[:, IN]) - scores[:, OUT] + self._slack >= 0
        edges = np.flatnonzero(np.diff(open_, prepend=False, append=False)).reshape(-1, 2).tolist()
        secret: list[tuple[int, int]] = []
        for lo, hi in edges:
            for i, tag in enumerate(self._model.best_tags(scores[lo:hi].tolist()), lo):
                if tag == IN and secret and secret[-1][1] == i:
                    secret[-1] = secret[-1][0], i + 1
                elif tag != OUT:
                    secret.append((i, i + 1))
        if not secret:
            return []
        places = [m.span() for m in _TOKEN.finditer(text)]
        return [(places[a][0], places[b - 1][1]) for a, b in secret]


def _training_windows(text: str) -> Iterator[tuple[bytes, bytes]]:
    """Features and tags of the tokens around each known secret, or around the oddest token of a text without any."""
    text = text[:_CHARS_AT_ONCE]
    places = np.array([m.span() for m in _TOKEN.finditer(text)]).reshape(-1, 2)
    if not len(places):
        return
    tokens = [text[a:b] for a, b in places.tolist()]
    tags = np.zeros(len(tokens), np.int8)
    for kind, a, b in reversed(known_secrets(text)):
        a = _ASSIGNED.match(text, a).start(2) if kind == "assign" else a
        lo, hi = np.searchsorted(places[:, 1], a, side="right"), np.searchsorted(places[:, 0], b)
        tags[lo:hi] = IN
        tags[lo] = BEGIN
    plain = np.array([*map(str.isalpha, tokens)])
    centres = np.flatnonzero(tags == BEGIN)
    if not len(centres):
        centres = [np.argmax(np.where(plain, 0, places[:, 1] - places[:, 0]))]
    whole = _text_feature(plain.mean())
    for centre in centres[:10]:
        lo = max(0, centre - _WINDOW // 2)
        first = max(0, lo - 2)
        own = np.array([_token_features(t) for t in tokens[first : lo + _WINDOW + 1]])
        own = np.pad(own, ((2 - lo + first, _WINDOW + 1 - (len(own) - lo + first)), (0, 0)), constant_values=-1)
        here = own[2:-1]
        columns = [*here[:, :4].T, own[1:-2, 4], own[:-3, 5], own[3:, 6], np.full(_WINDOW, whole)]
        labels = np.full(_WINDOW, -1, np.int8)
        labels[: len(tags) - lo] = tags[lo : lo + _WINDOW]
        yield np.stack(columns, axis=1).astype("<i4").tobytes(), labels.tobytes()


def fit_model(features: np.ndarray, tags: np.ndarray, steps: int = 60, rate: float = 0.2, penalty: float = 2e-4) -> SecretModel:
    """Maximises the likelihood of ``tags`` (windows, tokens) given ``features`` (windows, tokens, features).

    A feature of -1 counts as absent, a tag of -1 as past the end.
    """
    size = 1 << _FEATURE_BITS
    n, length = tags.shape
    inside = tags >= 0
    flat = np.where(features < 0, size, features).reshape(n * length, -1)
    gold = np.eye(3)[np.maximum(tags, 0)] * inside[..., None]
    both = inside[:, 1:] & inside[:, :-1]
    gold_moves = np.einsum("nta,ntb->ab", gold[:, :-1], gold[:, 1:] * both[..., None])
    theta = np.zeros((size + 4, 3))  # weights, the absent feature, moves
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        moves = np.exp(theta[size + 1 :])
        scores = theta[flat].sum(axis=1).reshape(n, length, 3)
        local = np.exp(scores - scores.max(axis=2, keepdims=True))
        ahead, behind = np.empty_like(local), np.ones_like(local)
        ahead[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
        for t in range(1, length):
            on = ahead[:, t - 1] @ moves * local[:, t]
            ahead[:, t] = np.where(inside[:, t, None], on / on.sum(axis=1, keepdims=True), ahead[:, t - 1])
        for t in range(length - 2, -1, -1):
            on = (behind[:, t + 1] * local[:, t + 1]) @ moves.T
            behind[:, t] = np.where(inside[:, t + 1, None], on / on.sum(axis=1, keepdims=True), 1.0)
        tag = ahead * behind
        tag *= inside[..., None] / tag.sum(axis=2, keepdims=True)
        pair = ahead[:, :-1, :, None] * moves * (local * behind)[:, 1:, None, :]
        pair *= both[..., None, None] / pair.sum(axis=(2, 3), keepdims=True)
        slope = penalty * n * theta
        apart = np.repeat((tag - gold).reshape(-1, 1, 3), flat.shape[1], axis=1).reshape(-1, 3)
        for t in range(3):
            slope[: size + 1, t] += np.bincount(flat.ravel(), apart[:, t], minlength=size + 1)
        slope[size + 1 :] += pair.sum(axis=(0, 1)) - gold_moves
        slope[size] = 0
        mean += 0.1 * (slope / n - mean)
        square += 0.01 * ((slope / n) ** 2 - square)
        theta -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return SecretModel(theta[:size], theta[size + 1 :])


def learn_secrets(docs: DataFrame, sample_texts: int = 4_000) -> SecretModel | None:
    """Trains the field on about ``sample_texts`` rows of ``docs``, picked by a hash of their text.

    None if the patterns find no secret in them.
    """
    known = docs.where("text IS NOT NULL").select("text")
    share = min(1.0, sample_texts / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(share * (1 << 30)))

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [row for text in batch.column(0).to_pylist() for row in _training_windows(text)]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.binary()) for i in (0, 1)], ["features", "tags"])

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((r["tags"], r["features"]) for batch in batches for r in batch.to_pylist())
        tags = np.frombuffer(b"".join(r[0] for r in rows), np.int8).reshape(-1, _WINDOW)
        if (tags > 0).any():
            features = np.frombuffer(b"".join(r[1] for r in rows), "<i4").reshape(*tags.shape, _PER_TOKEN)
            model = fit_model(features, tags)
            yield pa.RecordBatch.from_arrays(
                [pa.array([x.astype("<f8").tobytes()]) for x in (model.weights, model.moves)], ["weights", "moves"]
            )

    # The sample is bounded, so one task can learn from all of it.
    windows = map_batches(sample, cut, "features binary, tags binary").repartition(1)
    learnt = windows.mapInArrow(train, "weights binary, moves binary").collect()
    return SecretModel(*(np.frombuffer(x, "<f8").reshape(-1, 3) for x in learnt[0])) if learnt else None


def find_secrets(docs: DataFrame, model: SecretModel | None = None, caution: float = 2.0) -> DataFrame:
    """``docs`` with ``secrets``: an array of ``kind``, ``start`` and ``end``, which replaces a column of that name.

    Spans are in the order of their start. Those of the ``model`` have the kind
    ``model`` and are added where they touch no span of the patterns; the greater
    ``caution``, the surer the model has to be of each token.
    """
    docs = docs.drop("secrets")
    schema = T.StructType([*docs.schema.fields]).add("secrets", _SPANS)
    if model:
        # The feature of the whole text goes once into each token's score.
        model = SecretModel(model.weights.copy(), model.moves)
        for share in range(11):
            model.weights[_text_feature(share / 10), OUT] += caution
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = _Tagger(shared.value) if shared.value else None
        for batch in batches:
            found = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                spans = known_secrets(text)
                if tagger:
                    starts, reach = [s[1] for s in spans], [0, *accumulate((s[2] for s in spans), max)]
                    # The patterns' spans that begin before b all end by reach.
                    added = [("model", a, b) for a, b in tagger.spans(text) if reach[bisect_left(starts, b)] <= a]
                    spans = _ordered(spans + added)
                found.append([dict(zip(("kind", "start", "end"), s)) for s in spans])
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], [*batch.schema.names, "secrets"])

    return docs.mapInArrow(scan, schema)
