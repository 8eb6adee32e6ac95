from __future__ import annotations

import hashlib
import re

from llm.conftest import by_id
from tripyard.llm import decontaminate
from tripyard.llm.decontaminate import contamination_report, drop_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(documents, items):
    """Every window of every item against every place of every text."""
    windows = {}
    for item, text in items:
        w = words(text)
        k = min(13, len(w))
        for i in range(len(w) - k + 1 if w else 0):
            windows.setdefault(tuple(w[i : i + k]), set()).add(str(item))
    out = {}
    for doc, text in documents:
        w, hit, found = words(text), set(), set()
        for k in {len(x) for x in windows}:
            for i in range(len(w) - k + 1):
                if named := windows.get(tuple(w[i : i + k])):
                    hit.update(range(i, i + k))
                    found |= named
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out[doc] = (len(w), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(w))
    return out


def check(documents, items):
    got = {k: tuple(r)[1:] for k, r in by_id(contamination_report(documents, items)).items()}
    want = expected([(r["doc_id"], r["text"]) for r in documents.collect()], [tuple(r) for r in items.select("item_id", "text").collect()])
    assert got == want
    return got


def test_given_tables(spark, odd_documents, odd_dir):
    got = check(odd_documents, spark.read.parquet(f"{odd_dir}/benchmark.parquet"))
    assert any(r[4] for r in got.values())


def test_made_rows(spark, docs, monkeypatch):
    long = " ".join(f"w{i}" for i in range(40))
    texts = [None, "", "?!", "Short ITEM", "a short, item here", long, f"x {long.upper()} y", "w3 w4", f"{long} " * 30, " ".join(["n"] * 200) + " short item"]
    items = spark.createDataFrame([(1, long), (2, "short-item"), (3, None), (4, "..."), (5, "short item"), (2, "w38 w39 w0")], "item_id long, text string")
    df = docs(texts)
    whole = check(df, items)
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 150)  # several passes give the same
    assert check(df, items) == whole
    assert {r["doc_id"] for r in drop_contaminated(df, items).collect()} == {1, 2, 3, 8, 10}
    assert drop_contaminated(df, items.limit(0)).count() == len(texts)
    assert contamination_report(df.limit(0), items).count() == 0
