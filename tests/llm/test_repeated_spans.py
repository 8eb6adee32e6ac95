from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from llm.conftest import by_id
from tripyard.llm import repeated_spans
from tripyard.llm.repeated_spans import LENGTH, repeat_report, shared_prefixes


def expected(rows):
    """Every string of LENGTH bytes counted, then every byte of a repeated one marked."""
    data = {i: (t or "").encode() for i, t in rows}
    count = Counter(d[s : s + LENGTH] for d in data.values() for s in range(len(d) - LENGTH + 1))
    out = {}
    for i, d in data.items():
        gone = np.zeros(len(d) + 1, bool)
        end = 0
        for s in range(len(d) - LENGTH + 1):
            if count[d[s : s + LENGTH]] > 1:
                gone[max(end, s) : s + LENGTH] = True
                end = s + LENGTH
        spans = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        kept = bytes(b for b, g in zip(d, gone) if not g)
        out[i] = (len(d), len(d) - len(kept), spans, hashlib.sha256(kept).hexdigest())
    return out


def check(df):
    got = {i: tuple(r)[1:] for i, r in by_id(repeat_report(df)).items()}
    want = expected([(r["doc_id"], r["text"]) for r in df.select("doc_id", "text").collect()])
    assert got == want
    return got


def test_made_passages(docs):
    rng = random.Random(4)
    letters = lambda n: "".join(rng.choices("abcdé fgh", k=n))
    exact, short, long = "x" + "".join(rng.choices("abcdefgh", k=398)) + "y", "".join(rng.choices("abcdefgh", k=399)), letters(1500)
    edited = long[:700] + "#" + long[701:]
    texts = [letters(300) + exact + letters(50), exact + letters(500), letters(90) + short + letters(9), short + letters(600), long, "a" + long, edited, letters(40) + edited + letters(40)]
    texts += [None, "", "ab" * 400, "z" * 401, "same " * 300, "same " * 301, long[200:620] + letters(30) + long[900:1310], exact]
    got = check(docs(texts))
    assert got[1][1] == 400 and got[3][1] == 0 and got[12][1] == 401


def test_given_texts(spark, sf_small):
    got = check(spark.read.parquet(f"{sf_small}/documents.parquet"))
    assert sum(r[1] > 0 for r in got.values()) > 5


def test_passage_with_many_contexts(docs, monkeypatch):
    """A made-up footer in many texts, some of which share more than the footer, is never compared in one task."""
    monkeypatch.setattr(repeated_spans, "CONTEXTS", 20)
    compared = repeated_spans._compare_contexts

    def few(batches):
        def watched():
            for batch in batches:
                assert max(Counter(batch["node"].to_pylist()).values(), default=0) <= 20
                yield batch

        return compared(watched())

    monkeypatch.setattr(repeated_spans, "_compare_contexts", few)
    rng = random.Random(6)
    letters = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    footer, longer = letters(320), letters(90)
    texts = [letters(rng.randint(0, 400)) + rng.choice(["", longer[-60:], longer]) + footer + rng.choice(["", longer[:50]]) + letters(rng.randint(0, 400)) for _ in range(120)]
    got = check(docs(texts))
    assert 20 < sum(r[1] > 0 for r in got.values()) < 120


def test_no_rows(docs):
    assert repeat_report(docs(["a"]).limit(0)).count() == 0


def test_shared_prefixes():
    rng = random.Random(1)
    for _ in range(500):
        text = [rng.randint(1, 3) for _ in range(rng.randint(1, 40))] + [0]
        symbols, depth = np.unique(text, return_inverse=True)[1], rng.randint(1, 6)
        order, boundary = shared_prefixes(symbols, depth)
        heads = [symbols[i : i + depth].tolist() for i in order]
        assert heads == sorted(heads)
        assert boundary.tolist() == [True] + [a != b for a, b in zip(heads, heads[1:])]


def test_long_text_has_the_same_anchors_in_parts():
    rng = np.random.default_rng(6)
    text = rng.integers(97, 123, 40_000, dtype=np.uint8)
    text[9_000:12_000] = text[500:3_500]
    text[20_000:23_000] = 97
    whole = repeated_spans.anchors(text, np.array([0, len(text)]))
    parts = list(repeated_spans.text_anchors(text, np.array([0, len(text)]), part=1_700))
    assert len(parts) > 20
    assert [np.concatenate(c).tolist() for c in zip(*parts)] == [c.tolist() for c in whole]


def test_text_of_several_parts(docs):
    rng = random.Random(8)
    long = "".join(rng.choices("abcdefghij", k=3 * repeated_spans.PART_BYTES))
    border = repeated_spans.PART_BYTES
    got = check_spans(docs([long, long[border - 300 : border + 300], None]))
    assert got == {1: (600, 1), 2: (600, 1), 3: (0, 0)}


def check_spans(df):
    return {i: (r["n_removed"], r["n_spans"]) for i, r in by_id(repeat_report(df)).items()}


def test_columns_of_the_same_names(docs):
    df = docs(["x" * 500, "short"]).selectExpr("doc_id", "text", "1 ranges", "2 _n", "3 anchor", "4 n_spans")
    rows = by_id(repeated_spans.without_repeats(df))
    assert [(r["ranges"], r["anchor"], r["n_removed"], r["n_spans"]) for r in (rows[1], rows[2])] == [(1, 3, 500, 1), (1, 3, 0, 0)]


def test_contexts_and_answers_come_in_small_parts():
    nodes = np.repeat(np.arange(900), 3)
    tables = list(repeated_spans._some_anchors(iter([pa.record_batch([pa.array(nodes)], ["node"])])))
    assert sum(t.num_rows for t in tables) == len(nodes) and max(t.num_rows for t in tables) <= 500
    texts = pa.array(["x" * 300_000] * 20)
    ranges = pa.array([[{"first": 0, "end": 400}]] * 20)
    parts = list(repeated_spans._cut(iter([(texts, ranges)])))
    assert sum(len(p) for p in parts) == 20 and max(len(p) for p in parts) <= 4
    assert {r["n_removed"] for p in parts for r in p.to_pylist()} == {400}
