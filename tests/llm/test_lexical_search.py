"""Rankings against a plain version that scores every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tripyard.llm import lexical_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
DOCS = "doc_id long, text string, score int, rank int"
ITEMS = "item_id long, text string"


def terms(text):
    return WORD.findall((text or "").translate(LOWER))


def plain_ranking(docs, items, k):
    counted = [(i, Counter(terms(text))) for i, text in docs]
    n, total = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    words = {}
    for item, text in items:
        words.setdefault(item, set()).update(terms(text))
    out = []
    for item, found in words.items():
        weights = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) for t in found}
        scores = []
        for i, c in counted:
            if i is not None and c:
                m = 50 + 50 * c.total() * n // total
                scores.append((-sum(w * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t, w in weights.items() if c[t]), i))
        out += [(item, r, i, -s) for r, (s, i) in enumerate(sorted(x for x in scores if x[0])[:k], 1)]
    return Counter(out)


@pytest.fixture(scope="module")
def made():
    """Made-up texts of few different words, so that scores tie; some rare words, odd letters and a long text."""
    draw = random.Random(5)
    vocabulary = [f"w{int(draw.paretovariate(0.4)) % 400}" for _ in range(3000)] + ["ÉÀ", "éà", "Größe", "A1b"]
    texts = [" ".join(draw.choices(vocabulary, k=draw.choice([1, 5, 40, 200]))) for _ in range(600)]
    texts += [None, "", "!?  ", texts[0], texts[0], " ".join(draw.choices(vocabulary, k=60_000))]
    docs = [*enumerate(texts), (None, texts[3]), (3, texts[3])]
    items = [(i, " ".join(draw.choices(vocabulary, k=12))) for i in range(20)]
    items += [(20, None), (21, "--"), (22, "unheardof"), (None, texts[5]), (3, "w1 w2"), (4, items[4][1]), (23, "W7-w7,w7")]
    return docs, items


@pytest.mark.parametrize("words_a_pass", [lexical_search.WORDS_A_PASS, 40])
def test_equals_plain_version(spark, monkeypatch, made, words_a_pass):
    monkeypatch.setattr(lexical_search, "WORDS_A_PASS", words_a_pass)
    docs, items = made
    table = spark.createDataFrame([(i, t, 1, 1) for i, t in docs], DOCS).repartition(3)
    got = lexical_search.rank_documents(table, spark.createDataFrame(items, ITEMS), k=15)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, got.collect())) == plain_ranking(docs, items, 15)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a", 1, 1)], DOCS), spark.createDataFrame([(1, "a")], ITEMS)
    assert lexical_search.rank_documents(docs, items).count() == 1
    assert lexical_search.rank_documents(docs.limit(0), items).count() == 0
    assert lexical_search.rank_documents(docs, items.limit(0)).count() == 0
