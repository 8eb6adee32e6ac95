"""The scanner against the same rules as Python expressions. All credentials here are made up for the test."""

from __future__ import annotations

import random
import re

from tripyard.llm.automaton import compile_rules
from tripyard.llm.secrets import SecretScanner, find_secrets, mask_secrets, secret_report

RULES = [
    (re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), lambda m: len(m[2]) >= 6),
    (re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    (re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 24),
]
PARTS = ["token", "secret", "api_key", "PassWord", "=", ":", " ", '"', "'", "AKIA", "ABCD12", "0a1b2c3d4e5f", "deadbeefdeadbeef", "é", "x", "abc", "_", ".", "\n"]


def expected(text):
    return sorted(((m.start(), m.end(), i) for i, (rule, fits) in enumerate(RULES) for m in rule.finditer(text) if fits(m)), key=lambda s: (s[0], s[2]))


def test_same_spans_as_expressions():
    rng, scanner = random.Random(1), SecretScanner()
    for _ in range(5000):
        text = "".join(rng.choices(PARTS, k=rng.randint(0, 14)))
        assert [s for s in scanner.find(text) if s[2] < 3] == expected(text), text


def test_automaton_is_minimal_and_longest():
    a = compile_rules(["ab|cb", "c+d{2,3}"])
    assert a.longest(b"ccddddx", 0, 7) == 5
    assert a.longest(b"xab", 0, 3) is None
    # start, after a, after c, after d, before the third d, two ends and the dead state
    assert len(a.accepts) <= 9


def test_given_texts(odd_documents):
    texts = {r["doc_id"]: r["text"] or "" for r in odd_documents.collect()}
    for r in find_secrets(odd_documents).select("doc_id", "secrets").collect():
        names = ["assign", "access", "hex"]
        got = [(s["start"], s["end"], names.index(s["kind"])) for s in r["secrets"] if s["kind"] in names]
        assert got == expected(texts[r["doc_id"]])


def test_mask_and_report(docs):
    key = "-----BEGIN PRIVATE KEY-----"
    df = docs([None, "", f'é token = "abcdef123" and {key}', "token: abc", "ab" * 40000])
    assert [r["text"] for r in mask_secrets(df).orderBy("doc_id").collect()] == [None, "", 'é [secret]" and [secret]', "token: abc", "[secret]"]
    rows = [tuple(r)[1:4] + (r["spans"],) for r in secret_report(df).orderBy("doc_id").collect()]
    assert rows == [(0, 0, 0, ""), (0, 0, 0, ""), (1, 0, 0, "assign:2:20,private_key:26:53"), (0, 0, 0, ""), (0, 0, 1, "hex:0:80000")]
    assert secret_report(df.limit(0)).count() == 0


def test_no_part_of_a_private_key_remains(docs):
    """The keys are random characters, made up for the test."""
    rng = random.Random(2)
    body = ["".join(rng.choices("ABCXYZabcxyz0189+/", k=n)) for n in (64, 64, 64, 22)]
    body[-1] += "=="
    first, last = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    info = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0A1B2C3D", ""]
    whole = [glue.join([first, *more, *body, last]) for glue in ("\n", "\r\n", "\n    ", "\\n", " ", '\\n" +\n  "') for more in ([], info)]
    texts = [f"é before {key} (after)" for key in whole]
    texts += [f"é before {glue.join([first, *more, *body])}\n(after)" for glue in ("\n", "\r\n", "\n    ", "\\n", " ") for more in ([], info)]
    got = [r["text"] for r in mask_secrets(docs(texts)).orderBy("doc_id").collect()]
    assert {t.replace("\n", " ") for t in got} == {"é before [secret] (after)"}
    prose = f"A key starts with {first} (see above). It is long! Its end is {last}."
    assert mask_secrets(docs([prose])).first()["text"] == prose.replace(first, "[secret]")
