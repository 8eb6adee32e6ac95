from __future__ import annotations

import random
import textwrap

import re
from collections import Counter

from llm.conftest import by_id
from tripyard.llm.quality import quality_report, with_quality


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    count = Counter(runs)
    repeated = {i + k for i, r in enumerate(runs) if count[r] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_figures(docs, odd_documents):
    made = docs([None, "", " \n\t", "a b c a b c", "a a a a", "é\x0bü\n\né\x0bü\n \n", "x y | # 😀", "one two three " * 3000])
    for df in (made, odd_documents, made.limit(0)):
        want = {r["doc_id"]: expected(r["text"]) for r in df.collect()}
        assert {i: tuple(r)[1:7] for i, r in by_id(quality_report(df)).items()} == want


def test_lines(docs):
    prose = " ".join(f"w{i}" for i in range(60)) + "."
    menu = " | ".join(f"m{i}" for i in range(40))
    rows = with_quality(docs([prose, f"{prose}\nAll rights reserved.\n{menu[:40]}", menu + "\n" + menu, f"{prose}\nlast words"])).orderBy("doc_id").collect()
    assert [r["kept"] for r in rows] == [True, True, False, True]
    assert rows[1]["clean_text"] == prose and rows[3]["clean_text"].endswith("last words")


def test_wrapped_prose_is_kept_like_unwrapped(docs):
    """Made-up prose of long sentences: hard line breaks don't change the verdict, and a list of bare phrases still goes."""
    draw = random.Random(7)
    word = lambda: "".join(draw.choices("aeioustrnl", k=draw.randint(2, 9)))
    prose = " ".join(" ".join(word() for _ in range(draw.randint(12, 24))) + "." for _ in range(30))
    phrases = "\n".join(" ".join(word() for _ in range(9)) for _ in range(40))
    got = by_id(with_quality(docs([prose, textwrap.fill(prose, 72), phrases])))
    assert [got[i]["kept"] for i in (1, 2, 3)] == [True, True, False]
    assert got[2]["removed_share"] < 0.1
