"""The corpus operators against brute force, round trips and held-out labels, on small made-up texts."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from fixtrack.llm import (
    decontamination,
    jobs,
    language_profiles,
    line_spread,
    quality_model,
    repeated_text,
    simhash,
    source_mixing,
    token_counts,
    token_files,
    vector_search,
)
from fixtrack.operators.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, query string"
WORDS = "the quick brown fox jumps over a lazy dog while rain falls on green hills near old Überlingen café".split()


def _texts():
    """Made-up texts: shared passages, exact and near copies, and odd rows."""
    draw = random.Random(7)
    passage = " ".join(draw.choices(WORDS, k=60))
    texts = [" ".join(draw.choices(WORDS, k=draw.randint(1, 150))) for _ in range(60)]
    texts += [f"{texts[i]} {passage} {texts[i + 1]}" for i in range(8)]
    texts += [texts[3], texts[3], texts[5] + " end", "ab " * 90, passage * 30]
    return [*texts, None, "", " ", "\n\t", "!!! 123", "x", "a  b   c \n \n d ²½ <|endoftext|>", "日本語 текст"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 9 else None, 0, "s", "q") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_near_duplicates_match_all_pairs(docs, spark):
    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())
        runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = np.array([fingerprint(t) for t in _texts()], dtype=np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints) <= 3
    label = np.arange(len(prints))
    for _ in label:
        label = np.where(near, label, len(label)).min(axis=1)
    for bucket_rows in (100_000, 2):
        found = _by_id(simhash.near_duplicate_groups(docs, bucket_rows=bucket_rows))
        assert [found[i].fingerprint for i in range(len(prints))] == [f"{p:016x}" for p in prints]
        assert [found[i].component_id for i in range(len(prints))] == label.tolist()
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    a, b, c = (" ".join(random.Random(i).choices(WORDS, k=80)) for i in range(3))
    rows = [(5, a), (5, a), (7, a), (None, a), (5, b), (6, b), (None, c), (None, c), (9, None), (9, ""), (8, " ")]
    kept = simhash.keep_first_of_groups(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(5, a), (5, b), (None, c), (8, " ")], key=str)


def test_dense_groups_stay_connected():
    draw = np.random.default_rng(1)
    flips = np.uint64(1) << draw.integers(0, 12, (3000, 4)).astype(np.uint64)
    prints = np.unique(np.bitwise_xor.reduce(flips, axis=1))
    near = np.bitwise_count(prints[:, None] ^ prints) <= 1
    label = np.arange(len(prints))
    while not np.array_equal(new := np.where(near, label, len(label)).min(axis=1), label):
        label = new
    group = simhash._Trie(prints, 1).link(np.array([0]), np.array([len(prints)]))
    assert group.tolist() == label.tolist()


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(7, 7), (90, 80), (80, 90), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 80: 80, 90: 80}


def test_benchmark_passages_match_all_windows(docs, spark):
    texts = _texts()
    items = [(1, texts[60]), (2, "lazy dog"), (2, "lazy dog"), (3, None), (4, "..."), (10, texts[62].upper()), (None, "x")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda t: word.findall((t or "").encode().lower().decode())
    windows = {}
    for item, text in items:
        words = split(text)
        for i in range(max(1, len(words) - 9)) if words else ():
            windows.setdefault(tuple(words[i : i + 10]), set()).add("" if item is None else str(item))
    for slice_bytes in (1 << 20, 300):
        found = _by_id(decontamination.find_passages(docs, benchmark, slice_bytes=slice_bytes))
        for i, text in enumerate(texts):
            words, hit, ids = split(text), set(), set()
            for size in {len(w) for w in windows}:
                for at in range(len(words) - size + 1):
                    if match := windows.get(tuple(words[at : at + size])):
                        hit |= set(range(at, at + size))
                        ids |= match
            assert (found[i].n_words, found[i].n_hit, found[i].item_ids) == (len(words), len(hit), sorted(ids))
    kept = decontamination.remove_passages(decontamination.find_passages(docs, benchmark), max_coverage=1)
    assert kept.columns == docs.columns and kept.count() == len(texts)
    assert all(r.text == texts[i] for i, r in _by_id(kept).items() if not found[i].n_hit)


@pytest.mark.parametrize("hot_pieces", [1 << 15, 2])
def test_repeated_text_matches_every_window(docs, monkeypatch, hot_pieces):
    monkeypatch.setattr(repeated_text, "_HOT_PIECES", hot_pieces)
    found = _by_id(repeated_text.describe_cuts(repeated_text.find_repeats(docs, length=40, filter_bits=10)))
    seen = set()
    for i, text in enumerate(_texts()):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for at in range(len(raw) - 39):
            if raw[at : at + 40] in seen:
                gone[at : at + 40] = b"\1" * 40
            seen.add(raw[at : at + 40])
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        runs = len(re.findall(b"\1+", bytes(gone)))
        row = (len(raw), sum(gone), runs, hashlib.sha256(kept).hexdigest())
        assert tuple(found[i])[1:] == row


def test_a_passage_in_very_many_documents_does_not_meet_in_one_task(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "_HOT_PIECES", 50, raising=False)
    draw = random.Random(8)
    noise = lambda: "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=150))
    passage = noise()
    docs = spark.createDataFrame([(i, noise() + passage + noise()) for i in range(600)], "doc_id long, text string")
    pieces = repeated_text._candidates(docs.repartition(4), 100, 20).where("piece IS NOT NULL")
    assert pieces.groupBy("anchor").count().agg({"count": "max"}).first()[0] <= 50


def test_token_files_give_back_every_document(docs, spark, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    token_files.write_token_files(docs, str(tmp_path / "tokens"), path)
    stored = token_files.read_token_files(spark, str(tmp_path / "tokens"))
    found, sums, start = _by_id(stored), _by_id(token_files.with_checksums(stored)), 0
    lengths = []
    for i, text in enumerate(_texts()):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert (found[i].start, found[i].n_tokens, found[i].ids) == (start, len(ids), ids)
        assert sums[i].ids_crc32 == zlib.crc32(np.array(ids, dtype="<u4").tobytes())
        start += len(ids)
        lengths.append(len(ids) - 1)
    totals = token_counts.context_totals(token_counts.length_histogram(docs, path)).cache()
    for limit in (0, 1, 17, 100_000):
        row = token_counts.tokens_within(totals, limit).where("scope = 'corpus'").first()
        assert row.tokens_kept == sum(min(n, limit) for n in lengths)
    median = token_counts.length_quantile(totals, 0.5).where("scope = 'corpus'").first()
    assert median.length == sorted(lengths)[(len(lengths) + 1) // 2 - 1]


def test_source_slots_stay_within_one_block_of_the_given_weights():
    many = {f"s{i}": 1.0 for i in range(1000)} | {"big": 500**0.5}
    for weights in ({"a": 5.0, "b": 3.0, None: 1.0, "c": 0.01}, many):
        total, slots = sum(weights.values()), 30_000
        placed = {s: [] for s in weights}
        for source, nth, slot in source_mixing.block_slots(weights, dict.fromkeys(weights, slots)):
            if slot == slots:
                break
            assert nth == len(placed[source])
            placed[source].append(slot)
        assert sorted(sum(placed.values(), [])) == list(range(slots))
        for source, at in placed.items():
            count = np.searchsorted(at, np.arange(slots), side="right")
            assert np.abs(count - np.arange(1, slots + 1) * weights[source] / total).max() < 1


def test_sources_that_run_out_leave_the_others_in_their_windows():
    weights, blocks = {"a": 1.0, "b": 2.0**-30, None: 2.0, "none": 1.0}, {"a": 3, "b": 3, None: 500}
    placed = [*source_mixing.block_slots(weights, blocks)]
    assert len({slot for *_, slot in placed}) == len(placed) == 506
    for source, nth, slot in placed:
        pace = sum(weights.values()) / weights[source]
        assert int(nth * pace) <= slot <= (nth + 1) * pace


def test_mixing_keeps_every_document(docs):
    mixed = source_mixing.mix_sources(docs, block_rows=2).collect()
    assert sorted(r.doc_id for r in mixed) == list(range(len(_texts())))
    assert len({(r.mix_block, r.mix_row) for r in mixed}) == len(mixed)
    assert source_mixing.mix_sources(docs.limit(0)).count() == 0


def test_shared_lines_go_by_exact_site_counts(spark):
    rows = [(i, f"own {i}\n shared by {n}\n\nshared by {n}", f"s{i % n}") for n in (3, 4, 5, 6, 40) for i in range(2 * n)]
    docs = spark.createDataFrame([*rows, (999, None, "s1"), (998, "shared by 40", None)], "doc_id long, text string, source string")
    found = line_spread.remove_widespread_lines(docs, min_sites=5).collect()
    assert len(found) == len(rows) + 2
    for r in found:
        spread = {int(n) for n in re.findall(r"shared by (\d+)", r.text or "")}
        assert spread <= {3, 4} and r.n_lines_removed in ((0,) if spread or r.text is None else (1, 2))


def test_lines_are_compared_without_any_outer_white_space(spark):
    ends = ["", "\r", "\t", " \r", "\u00a0", "\u3000"]
    rows = [(i, f"own {i}\n\tmenu{end}\n\r\nlast", f"s{i}") for i, end in enumerate(ends)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = _by_id(line_spread.remove_widespread_lines(docs, min_sites=5))
    assert {i: (r.text, r.n_lines_removed) for i, r in found.items()} == {i: (f"own {i}\n\r", 2) for i in range(6)}


def test_vectors_found_on_curves_match_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = [*draw.normal(size=(400, 16)), *[np.ones(16)] * 60]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (None, [1.0] * 16)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    rows += 3 * rows[400:460]
    table = vector_search.usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = vector_search.nearest(table, table.where("vec_id % 20 = 0"), k=10, window_share=0.5, block_rows=64).collect()
    exact = np.array([np.float32(v) for v in vectors], dtype=float)
    hits = 0
    for q in range(0, len(vectors), 20):
        scores = exact @ exact[q]
        order = [i for i in np.lexsort((np.arange(len(scores)), -scores)) if i != q][:10]
        mine = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, 11))
        hits += len({r.vec_id for r in mine} & set(order))
    assert hits >= 0.9 * 10 * len(range(0, len(vectors), 20))


def test_long_vectors_do_not_hide_the_neighbours_of_others(spark):
    draw = np.random.default_rng(4)
    vectors = np.tile(draw.normal(size=(200, 64)), (20, 1)) + 0.1 * draw.normal(size=(4000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[7] *= 100
    vectors[8] /= 100
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    table = vector_search.usable_vectors(rows)
    found = vector_search.nearest(table, table.where("vec_id % 40 = 0"), k=10, window_share=0.05, block_rows=64).collect()
    scores = vectors[::40] @ vectors.T
    scores[np.arange(100), np.arange(0, 4000, 40)] = -np.inf
    best = {(40 * q, int(i)) for q, row in enumerate(np.argsort(-scores, axis=1)[:, :10]) for i in row}
    hits = len(best & {(r.query_id, r.vec_id) for r in found})
    assert len(found) == len(best) and hits >= 0.9 * len(best)


def test_windows_hold_the_same_share_at_every_size():
    for rows in (1_000, 10_000, 50_000, 1_000_000, 10**9):
        size, reach = vector_search.window_blocks(rows, 0.2, 4096, 200)
        assert size <= 4096 and 0.2 <= (2 * reach + 1) * size / rows < 0.21
    for rows in (1, 150, 9_000):
        size, reach = vector_search.window_blocks(rows, 0.2, 4096, 10_000)
        assert reach * size >= rows


def test_curve_steps_go_to_neighbours():
    cells = np.array(np.meshgrid(*[np.arange(8)] * 3)).reshape(3, -1).T
    places = vector_search.hilbert_numbers(cells, 3)
    assert np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(axis=1).tolist() == [1] * 511


def test_languages_and_quality_hold_on_unseen_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    langs = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    unseen = [r for r in jobs.predict_languages(spark, folder).collect() if r.held_out]
    assert np.mean([r.lang_pred == langs[r.doc_id] for r in unseen]) > 0.95
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    scored = [r for r in jobs.score_documents(spark, folder).collect() if r.held_out and r.doc_id in labels]
    assert np.mean([r.predicted == labels[r.doc_id] for r in scored]) > 0.9


def test_long_texts_have_the_features_of_their_tokens(monkeypatch):
    draw = random.Random(5)
    texts = [" ".join(draw.choices([*WORDS, "!?", "go go", "x" * 90, "-" * 70, " " * 80], k=n)).encode() for n in (40, 300)]
    texts += [b"a" * 200, b" " * 200, b"b" * 64 + b" " + b"b" * 64]
    whole = [next(quality_model.features([text])) for text in texts]
    monkeypatch.setattr(quality_model, "_BYTES_AT_ONCE", 32)
    for text, one in zip(texts, whole):
        (blocks,) = quality_model.features([text])
        assert blocks.index.tolist() == one.index.tolist() and blocks.ends.tolist() == one.ends.tolist()
        assert np.allclose(blocks.value, one.value)
    monkeypatch.undo()
    sizes = [len(f.index) for f in quality_model.features([b"one two " * (9 << 17), b"z" * (9 << 20), b"one"])]
    assert sizes == [4, 1, 1]


def test_odd_texts_get_defined_scores(docs):
    empty = language_profiles.identify_languages(docs, language_profiles.learn_profiles(docs.limit(0)))
    assert {(r.lang_pred, r.score) for r in empty.collect()} == {("und", 0.0)}
    found = _by_id(language_profiles.identify_languages(docs, language_profiles.learn_profiles(docs)))
    assert {t for t, r in zip(_texts(), map(found.get, range(len(found)))) if r.lang_pred == "und"} == {
        None, "", " ", "\n\t", "!!! 123"
    }
    weights = quality_model.train_quality_model(docs.limit(0).selectExpr("text", "1 AS quality"))
    assert {r.score for r in quality_model.score_quality(docs, weights).collect()} == {0.5}


def test_operators_keep_other_columns_and_take_empty_tables(docs, spark):
    names = "line site sites text_hash lines _row _key _source _block fingerprint component first share slot label n"
    wide = docs.selectExpr("*", *[f"'{name}' AS {name}" for name in names.split()])
    weights = quality_model.train_quality_model(docs.selectExpr("text", "CAST(doc_id % 2 AS INT) AS quality"))
    benchmark = spark.createDataFrame([("1", _texts()[60])], "item_id string, text string")
    for operator in (
        line_spread.remove_widespread_lines,
        source_mixing.mix_sources,
        repeated_text.find_repeats,
        lambda d: simhash.keep_first_of_groups(d),
        lambda d: decontamination.find_passages(d, benchmark),
        lambda d: quality_model.score_quality(d, weights),
        lambda d: language_profiles.identify_languages(d, language_profiles.learn_profiles(d)),
    ):
        result = operator(wide)
        assert set(wide.columns) <= set(result.columns)
        rows = result.select("doc_id", *names.split()).distinct().collect()
        assert {tuple(r)[1:] for r in rows} == {tuple(names.split())}
        assert operator(wide.limit(0)).count() == 0
    tokenizer = jobs.tokenizer_file()
    assert token_counts.context_totals(token_counts.length_histogram(docs.limit(0), tokenizer)).count() == 0
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_search.nearest(vector_search.usable_vectors(none), vector_search.usable_vectors(none)).count() == 0


def test_every_stage_takes_odd_and_empty_documents(spark, docs, data_root):
    docs = docs.select("doc_id", "text", "lang", "source", "n_chars")
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, f"{data_root}/odd")
        assert result.count() > 0, name
        assert stage(spark, docs.limit(0), f"{data_root}/odd").count() == 0, name
        if name != "token files":
            assert result.columns == docs.columns
