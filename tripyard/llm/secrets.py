"""Find and mask credentials in texts with one automaton for all rules.

All rules are compiled into a single minimal automaton that reads each byte of a
text once. Where a rule accepts, the rule's own small automata find the match's
start (reading backwards) and its longest end. Matches of one rule are the
leftmost ones that don't overlap; matches of different rules may.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.automaton import Automaton, compile_rules


def _either_case(word: str) -> str:
    return "".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in word)


@dataclass(frozen=True)
class SecretRule:
    """``head`` followed by ``value``; a match counts if its value has ``least`` bytes or more.

    A match that is too short still uses up its text, so nothing else of the same rule starts inside it.
    ``rest`` lengthens a match but isn't needed for one. Only the rule's own automaton reads it, so it
    costs texts without a match nothing.
    """

    name: str
    head: str
    value: str
    least: int = 0
    rest: str = ""


_KEYWORDS = "|".join(map(_either_case, ("password", "passwd", "secret", "token", "api_?key")))

_BASE64 = "[A-Za-z0-9+/=]"
#: A line break, also one written as \n in quoted text, with the blanks and quotes around it.
_BREAK = "([\\x20\\x09\"',+>]*(\\x0D|\\x0A|\\\\+[nr]))+[\\x20\\x09\"',+>]*"
#: What follows a private key's first line: all up to its last line, unless brackets show that code or prose
#: lies between, or else the lines of base64 characters. Where blanks replace line breaks, only long runs count, and one after them.
_KEY = (
    "([^\\-(){}?!]|-{1,4}[^\\-(){}?!])*-----END [A-Z ]*PRIVATE KEY-----"
    f"|(({_BREAK}|\\x20+)(Proc-Type|DEK-Info):\\x20*[^\\x20\\x0D\\x0A\\\\]*)*({_BREAK}{_BASE64}+|\\x20*{_BASE64}{{24,}}(\\x20+{_BASE64}+)?)*"
)

#: Assigned credentials, cloud access keys, long hexadecimal strings and private keys.
SECRET_RULES = (
    SecretRule("assign", f"({_KEYWORDS})[\"']?\\x20*[:=]\\x20*[\"']?", "[A-Za-z0-9+/_.=\\-]+", 6),
    SecretRule("access", "AKIA", "[A-Z0-9]+", 16),
    SecretRule("hex", "", "[0-9a-f]{24,}"),
    SecretRule("private_key", "-----BEGIN ", "[A-Z ]*PRIVATE KEY-----", rest=_KEY),
)


class SecretScanner:
    """Compiled rules. ``find`` returns (start, end, rule index) in code points, by start, then rule."""

    def __init__(self, rules: tuple[SecretRule, ...] = SECRET_RULES):
        self.rules = rules
        whole = [r.head + r.value for r in rules]
        self.combined = compile_rules(whole, anywhere=True)
        self.forward = [compile_rules([f"{p}({r.rest})"]) for p, r in zip(whole, rules)]
        self.backward = [compile_rules([p], backwards=True) for p in whole]
        self.heads: list[Automaton] = [compile_rules([r.head]) for r in rules]
        self._start: list | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_start": None}  # the linked rows are rebuilt in each process

    def find(self, text: str) -> list[tuple[int, int, int]]:
        if self._start is None:
            self._start = self.combined.rows()[0]
        row, data, hits = self._start, text.encode("utf-8", "surrogatepass"), []
        for at, byte in enumerate(data, 1):
            row = row[byte]
            if row[256]:
                hits.append((at, row[256]))
        return self._spans(data, hits) if hits else []

    def _spans(self, data: bytes, hits: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
        spans = []
        for i, rule in enumerate(self.rules):
            used = 0
            for at, mask in hits:
                if at <= used or not mask >> i & 1:
                    continue
                before = self.backward[i].longest(data, at - 1, used - 1, -1)
                if before is None:
                    continue  # this match began inside the one before
                start = before + 1
                used = self.forward[i].longest(data, start, len(data))
                if used - self.heads[i].longest(data, start, used) >= rule.least:
                    spans.append((start, used, i))
        spans.sort(key=lambda s: (s[0], s[2]))
        if len(data) > 0 and not data.isascii():
            marks = sorted({x for s in spans for x in s[:2]})
            points, at, n = {}, 0, 0
            for m in marks:
                n += len(data[at:m].decode("utf-8", "surrogatepass"))
                at, points[m] = m, n
            spans = [(points[a], points[b], i) for a, b, i in spans]
        return spans


def find_secrets(df: DataFrame, text: str = "text", rules: tuple[SecretRule, ...] = SECRET_RULES) -> DataFrame:
    """Add ``secrets``: array of (start, end, kind) in code points, by start, then by rule order.

    A null or empty text has no secrets. Rows, order of rules and all other columns stay; an existing
    column ``secrets`` is replaced. Work and memory are those of one text at a time.
    """
    scanner = SecretScanner(rules)
    names = [r.name for r in rules]
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    def scan(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            yield pa.array(
                ([{"start": a, "end": b, "kind": names[i]} for a, b, i in scanner.find(t)] if t else [] for t in (x.as_py() for x in column)), kind
            )

    udf = F.arrow_udf(scan, "array<struct<start:bigint,end:bigint,kind:string>>")
    return df.withColumn("secrets", udf(F.col(text).cast("string")))


def mask_secrets(df: DataFrame, text: str = "text", mask: str = "[secret]", rules: tuple[SecretRule, ...] = SECRET_RULES) -> DataFrame:
    """Replace every secret by ``mask``; overlapping ones become one. Null texts stay null."""
    scanner = SecretScanner(rules)

    def cut(value: str) -> str:
        out, at = [], 0
        for start, end, _ in scanner.find(value):
            if start >= at:
                out += [value[at:start], mask]
            at = max(at, end)
        return "".join([*out, value[at:]])

    def scan(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            yield pa.array((cut(t) if t else t for t in (x.as_py() for x in column)), pa.string())

    return df.withColumn(text, F.arrow_udf(scan, "string")(F.col(text).cast("string")))


def secret_report(documents: DataFrame) -> DataFrame:
    """Per document: secrets of each base kind, a digest of the base spans and the list of all spans."""
    base = [r.name for r in SECRET_RULES[:3]]
    found = find_secrets(documents.select("doc_id", "text")).drop("text")
    line = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    basic = F.filter("secrets", lambda s: s["kind"].isin(base))
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(number, base),
        F.sha2(F.concat_ws(",", F.transform(basic, line)), 256).alias("base_sha256"),
        F.concat_ws(",", F.transform("secrets", line)).alias("spans"),
    )
