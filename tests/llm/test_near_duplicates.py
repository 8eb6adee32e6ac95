from __future__ import annotations

import random
import re

from llm.conftest import by_id
from tripyard.llm import near_duplicates
from tripyard.llm.components import connected_components
from tripyard.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes


def expected(rows, k):
    """All pairs of sets compared, then links followed."""
    sets = {}
    for doc, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(w[i : i + k]) for i in range(max(1, len(w) - k + 1))} if w else set()
    ids = sorted(sets)
    label = {i: i for i in ids}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            if sets[a] and sets[b] and min(len(sets[a]), len(sets[b])) >= 0.8 * max(len(sets[a]), len(sets[b])):
                both = len(sets[a] & sets[b])
                if 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                    x, y = sorted((root(a), root(b)))
                    label[y] = x
    return {i: (len(sets[i]), root(i), root(i) == i) for i in ids}


def check(df, k=4):
    got = {i: tuple(r)[1:] for i, r in by_id(near_duplicate_classes(df, words=k)).items()}
    assert got == expected([(r["doc_id"], r["text"]) for r in df.collect()], k)
    return got


def test_given_tables(spark, sf_mid):
    got = check(spark.read.parquet(f"{sf_mid}/documents.parquet"))
    assert sum(not kept for _, _, kept in got.values()) > 10


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
    return " ".join(words)


def test_large_nodes(docs, monkeypatch):
    """A large group of near copies and many texts that share a passage, with nodes kept small."""
    monkeypatch.setattr(near_duplicates, "NODE_ROWS", 40)
    rng = random.Random(3)
    base = [f"b{i}" for i in range(150)]
    passage = " ".join(f"p{i}" for i in range(60))
    texts = [edited(rng, base, rng.randint(0, 8)) for _ in range(150)]
    texts += [f"{passage} " + " ".join(f"u{rng.randrange(10**6)}" for _ in range(60)) for _ in range(80)]
    check(docs(texts))


def test_near_pairs_among_texts_with_a_template(docs, monkeypatch):
    """Made-up texts share a template but stay below the threshold; some have a near copy, which must be found."""
    monkeypatch.setattr(near_duplicates, "NODE_ROWS", 20)
    monkeypatch.setattr(near_duplicates, "PIVOTS", 1)
    rng = random.Random(7)
    template = [f"p{i}" for i in range(170)]
    texts = [template + [f"u{rng.randrange(10**6)}" for _ in range(24)] for _ in range(300)]
    near = [edited(rng, t, 5) for t in texts]
    got = check(docs([" ".join(t) for t in texts] + near))
    assert sum(not kept for _, _, kept in got.values()) >= 150


def test_near_pairs_among_texts_of_common_clauses(docs, monkeypatch):
    """Made-up texts choose one of two wordings for each clause, so every shingle stands in about half of them."""
    monkeypatch.setattr(near_duplicates, "NODE_ROWS", 4)
    monkeypatch.setattr(near_duplicates, "PIVOTS", 1)
    rng = random.Random(11)
    wording = lambda clause, kind: " ".join(f"c{clause}{'ab'[kind]}{i}" for i in range(6))
    texts = [[rng.randrange(2) for _ in range(24)] for _ in range(1100)]
    for t in texts[:150]:
        at = rng.randrange(23)
        texts.append([1 - k if i == at or (i == at + 1 and rng.random() < 0.5) else k for i, k in enumerate(t)])
    got = check(docs([" ".join(wording(i, k) for i, k in enumerate(t)) for t in texts]))
    assert sum(not kept for _, _, kept in got.values()) >= 150


def test_odd_rows(docs):
    df = docs([None, "", " \n", "one two", "ONE  two", "one two three", "a b c d e", "A b\tc d e", None, "z " * 50000, "z " * 9])
    check(df)
    assert [r["doc_id"] for r in drop_near_duplicates(df).orderBy("doc_id").collect()] == [1, 2, 3, 4, 6, 7, 9, 10]
    assert near_duplicate_classes(df.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    ids = list(range(300))
    random.Random(5).shuffle(ids)
    links = spark.createDataFrame(list(zip(ids, ids[1:])) + [(1000, 1001), (1001, 1001)], "a long, b long")
    got = {r["id"]: r["component"] for r in connected_components(links).collect()}
    assert got == {i: 0 for i in ids} | {1000: 1000, 1001: 1000}
