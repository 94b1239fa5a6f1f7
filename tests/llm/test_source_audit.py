"""The source audit against a plain restatement, on made-up texts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from fixtrack.llm import source_audit


def _rows():
    draw = random.Random(6)
    words = "the cat Über naïve weatherboard weatherboards weather we Zoo 日本語 zebra-crossing x1y".split()
    rows = []
    for i in range(160):
        some = draw.choices(words, weights=range(1, len(words) + 1), k=draw.randint(0, 12))
        rows.append((" ".join([*some, f"rare{draw.choice('abcdefghijklmnop')}"]), draw.choice(["en", "de", None]), f"s{draw.randint(0, 4)}"))
    return rows + [(None, "en", "s9"), ("", "en", None), ("123", "xx", "s1"), ("one two", "xx", "s2"), ("q" * 5000, "en", "s1")]


def _plain(rows, min_docs, top):
    rows = [tuple(x or "" for x in row) for row in rows]
    terms = [re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", t) for t, *_ in rows]
    terms = [[re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in found] for found in terms]
    result = []
    for lang in {r[1] for r in rows}:
        mine = [(r[2], found) for r, found in zip(rows, terms) if r[1] == lang]
        docs = Counter(t for _, found in mine for t in set(found))
        kept = {t for t, n in docs.items() if n >= min_docs}
        counts = defaultdict(Counter)
        for source, found in mine:
            counts[source].update(t for t in found if t in kept)
        everything = sum(counts.values(), Counter())

        def share(c, t):
            return 1 + 10**9 * (c[t] + 2) // (sum(c.values()) + 2 * len(kept))

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        for source, c in counts.items():
            pairs = [(-sum(apart(share(c, t), share(o, t)) for t in kept), s) for s, o in counts.items() if s != source]
            over = [(-apart(share(c, t), share(everything, t)), t) for t in c if share(c, t) > share(everything, t)]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(over, key=lambda x: (x[0], x[1].encode()))[:top])):
                result += [(lang, source, part, item, -v, rank) for rank, (v, item) in enumerate(found, 1)]
    return Counter(result)


@pytest.mark.parametrize("min_docs", [1, 10, 1000])
def test_audit_matches_a_plain_restatement(spark, min_docs):
    docs = spark.createDataFrame(_rows(), "text string, lang string, source string").withColumn("term", source_audit.F.lit("x"))
    found = source_audit.audit_sources(docs.repartition(3), min_docs, top=4).collect()
    assert Counter(map(tuple, found)) == _plain(_rows(), min_docs, 4)
    assert source_audit.audit_sources(docs.limit(0)).count() == 0


def test_rare_terms_leave_with_their_prefixes_and_long_texts_are_read_in_parts(spark, monkeypatch):
    part = source_audit._Slice(7)
    monkeypatch.setattr(source_audit, "_BYTES_AT_ONCE", 10)
    part.add(0, 3, b"one two three one two ONE onetwothreefour one")
    (rows,) = part.rows()
    found = {r["term"]: int.from_bytes(r["counts"], "little") for r in rows.to_pylist()}
    assert found == {b"one": 4, b"two": 2, b"three": 1, b"onetwothreefour": 1}
    docs = spark.createDataFrame([(f"common prefix{chr(97 + i % 26)}{chr(97 + i // 26)}", "en", "s") for i in range(30)], "text string, lang string, source string")
    index = source_audit.index_terms(docs, {("en", "s"): (0, 0)})
    kept = source_audit.keep_frequent_terms(index, 10, first_length=3).select("term").distinct().collect()
    assert [bytes(r.term) for r in kept] == [b"common"]


def test_shares_do_not_overflow():
    n, total = 9 * 10**14, 10**15 + 7
    assert source_audit._share(source_audit.np.array([n]), source_audit.np.array(total)).tolist() == [1 + 10**9 * n // total]
