"""The language vectors and quality features against plain restatements, on made-up texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from fixtrack.llm import encoding, jobs, language_profiles, quality_model

TEXTS = ["Hello  world!! foo", "", "123", "a", "Grüße aus 日本語 текст", None, " x y ", "\0a\0", "zz" * 30, "go go stop"]


def _plain_vector(text, dimensions=256):
    symbols = [0]
    for c in text or "":
        symbol = ord(c.lower()[0]) if c.isalpha() else 0
        if symbol or symbols[-1]:
            symbols.append(symbol)
    if symbols[-1]:
        symbols.append(0)
    total = np.zeros(dimensions)
    for gram in zip(symbols, symbols[1:], symbols[2:]):
        a, b, c = language_profiles._letter_vectors(np.array(gram), dimensions).astype(float)
        total += np.roll(a, 2) * np.roll(b, 1) * c
    return total / max(np.linalg.norm(total), 1e-9)


@pytest.mark.parametrize("chars,grams", [(1 << 18, 1 << 12), (7, 1 << 12), (7, 3)])
def test_language_vectors_do_not_depend_on_the_slices(monkeypatch, chars, grams):
    monkeypatch.setattr(language_profiles, "_CHARS_AT_ONCE", chars)
    monkeypatch.setattr(language_profiles, "_GRAMS_AT_ONCE", grams)
    for text, vector in zip(TEXTS, language_profiles._vectors(TEXTS, 256)):
        assert np.allclose(vector, _plain_vector(text), atol=1e-5), text


def test_a_long_text_of_many_letters_is_identified(spark):
    draw = random.Random(2)
    # Made-up text: random Chinese characters, nearly every triple a new one.
    chinese = "".join(map(chr, draw.choices(range(0x4E00, 0x9FFF), k=400_000)))
    rows = [(1, chinese[:3000], "zh"), (2, "the cat sat on the mat " * 20, "en"), (3, chinese, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language_profiles.identify_languages(docs, language_profiles.learn_profiles(docs)).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {1: "zh", 2: "en", 3: "zh"}


def _plain_features(text):
    (found,) = quality_model.features([text])
    return found.index.tolist(), found.value.tolist()


def test_quality_features_of_a_text_do_not_depend_on_its_neighbours():
    texts = [b"go now", b"now and then", b"then", b"now and then", b"", b"then then", b"now and then"]
    (together,) = quality_model.features(texts)
    for text, a, b in zip(texts, together.ends, together.ends[1:]):
        assert (together.index[a:b].tolist(), together.value[a:b].tolist()) == _plain_features(text)


def test_the_piece_store_stays_small_and_gives_the_same_ids():
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefgh", k=draw.randint(1, 9))) for _ in range(500)]
    texts = [" ".join(draw.choices(words, k=50)) for _ in range(50)] + ["=" * 5000]
    small, large = (encoding.TextEncoder(jobs.tokenizer_file(), n) for n in (20, 100_000))
    assert [small.encode(t) for t in texts] == [large.encode(t) for t in texts]
    assert len(small._pieces) <= 20 and len(small._pieces._older) <= 20


def test_texts_encoded_together_match_the_library_and_look_up_each_piece_once(monkeypatch):
    draw = random.Random(4)
    parts = [" ", " ", " ", "\n", "\t", "　", "\x1c", "\0", "'s", "'", "an", "é", "12", "²", "😀", "_", "<|endoftext|>"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 9))) for _ in range(3000)]
    encoder = encoding.TextEncoder(jobs.tokenizer_file())
    plain = [[*encoder._library.encode(t, add_special_tokens=False).ids, 7] for t in texts]
    end = np.array([7], dtype="<u4").tobytes()
    assert encoder.encode_all(pa.array([*texts, None]), end).to_pylist() == [*plain, [7]]
    assert encoder.encode_all(pa.array(texts).slice(5, 90), end).to_pylist() == plain[5:95]

    class Counted(encoding.Remembered):
        asked = 0

        def __getitem__(self, piece):
            self.asked += 1
            return super().__getitem__(piece)

    monkeypatch.setattr(encoder, "_pieces", Counted(encoder._merge, 1000))
    encoder.encode_all(pa.array(["the old cat, the old dog."] * 500))
    assert encoder._pieces.asked < 600
