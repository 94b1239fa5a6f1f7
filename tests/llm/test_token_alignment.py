"""Token alignment against a plain restatement with both tokenizer libraries, on made-up texts."""

import hashlib
import random
import struct
from collections import Counter

import pytest

from fixtrack.llm import jobs, token_alignment
from fixtrack.sources.storage import stored

ODD = [None, "", " ", "a  b\n\n c ", "<|endoftext|> <s> x</s> <unk> <0x41>", "日本語 текст ½", "a▁b", "\0x\x01", "x" * 300, "é é"]


def _texts():
    draw = random.Random(4)
    words = [*"the quick brown fox's jumps; don't over-think naïve Zürich 12345 ... {} unbelievable".split(), "\n", "  "]
    return ODD + [" ".join(draw.choices(words, k=draw.randint(1, 80))) for _ in range(40)] + ["the fox"] * 3


def _plain(texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    from tokenizers.decoders import ByteLevel

    one = Tokenizer.from_file(jobs.tokenizer_file())
    one.encode_special_tokens = True
    two = SentencePieceProcessor(model_file=jobs.tokenizer_file("piece_bpe_32k.model"))
    letters = {ByteLevel().decode([chr(c)]): chr(c) for c in range(0x21, 0x7F)}
    assert letters["A"] == "A"
    found = []
    for text in texts:
        a = one.encode(" " + text, add_special_tokens=False) if text else None
        ids_b = two.encode(text) if text else []
        bytes_b = [
            bytes([int(p[3:5], 16)]) if two.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in ((i, two.id_to_piece(i)) for i in ids_b)
        ]
        if not text or b"".join(bytes_b) != (" " + text).encode():
            found.append((0, 0, "", []))
            continue
        ends_a, at = [], 0
        for token in a.tokens:  # one letter of a token stands for one byte
            at += len(token)
            ends_a.append(at)
        ends_b, at = [], 0
        for piece in bytes_b:
            at += len(piece)
            ends_b.append(at)
        groups, links, i, j = [], [], 0, 0
        for k, end in enumerate(ends_a, 1):
            if end in ends_b:
                m = ends_b.index(end) + 1
                groups.append(",".join(map(str, a.ids[i:k])) + "|" + ",".join(map(str, ids_b[j:m])))
                links.append((a.ids[k - 1], ids_b[m - 1]))
                i, j = k, m
        found.append((len(a.ids), len(ids_b), ";".join(groups), links))
    return found


@pytest.mark.parametrize("chars", [1 << 18, 10])
def test_alignment_matches_a_plain_restatement(spark, monkeypatch, chars):
    monkeypatch.setattr(token_alignment, "_CHARS_AT_ONCE", chars)
    texts, files = _texts(), (jobs.tokenizer_file(), jobs.tokenizer_file("piece_bpe_32k.model"))
    aligner = token_alignment.TokenAligner(*files)
    plain = _plain(texts)
    for text, (n_a, n_b, groups, links) in zip(texts, plain):
        found = aligner.align(text)
        assert found[:4] == (n_a, n_b, len(links), groups), text
        assert [*struct.unpack(f"<{len(links)}q", found[4])] == [a * aligner.ids_b + b for a, b in links]
    if chars < 100:
        return
    docs = spark.createDataFrame([*enumerate(texts), (5, texts[5])], "doc_id int, text string").repartition(3)
    aligned = stored(token_alignment.align_tokens(docs, *files), "test-aligned")
    rows = token_alignment.rate_links(aligned, *files).collect()
    plain.append(plain[5])
    counts = Counter(link for *_, links in plain for link in links)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))
    wanted = Counter(
        (i % len(texts) if i < len(texts) else 5, a, b, groups, len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links))
        for i, (a, b, groups, links) in enumerate(plain)
    )
    assert Counter((r.doc_id, r.n_a, r.n_b, r.groups, r.n_links, r.n_best, r.count_sum) for r in rows) == wanted


def test_an_empty_table_and_the_digest_of_texts_without_tokens(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string")
    empty.write.parquet(str(tmp_path / "none/documents.parquet"))
    assert jobs.align_tokenizers(spark, str(tmp_path / "none")).count() == 0
    spark.createDataFrame([(1, None), (2, "a")], "doc_id long, text string").write.parquet(str(tmp_path / "two/documents.parquet"))
    found = {r.doc_id: r for r in jobs.align_tokenizers(spark, str(tmp_path / "two")).collect()}
    assert (found[1].groups_sha256, found[1].n_links, found[1].count_sum) == ("", 0, 0)
    assert found[2].groups_sha256 == hashlib.sha256(b"257|264").hexdigest() and found[2].n_best == 1


def test_new_words_of_a_text_reach_a_tokenizer_together(monkeypatch):
    aligner = token_alignment.TokenAligner(jobs.tokenizer_file(), jobs.tokenizer_file("piece_bpe_32k.model"))
    model, asked = aligner._b, []

    class Model:
        def encode(self, text, **options):
            asked.append(text)
            return model.encode(text, **options)

    monkeypatch.setattr(aligner, "_b", Model())
    first = aligner.align("the quick fox and the lazy dog")
    assert aligner.align("the quick fox and the lazy dog") == first
    assert [sorted(text.split()) for text in asked] == [sorted({"the", "quick", "fox", "and", "lazy", "dog"})]
