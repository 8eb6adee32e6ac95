"""Split texts the way a tokenizer file says: special strings, normalised text, pieces to merge.

Works for files whose pre-tokenizer is a ``Split`` by a pattern followed by
``ByteLevel``, which is how byte-pair vocabularies with word ends are published.
"""

from __future__ import annotations

import json
import os
import re
import sys
import unicodedata
from collections.abc import Iterator

#: Tokenizer that the corpus jobs use unless told otherwise, a file in the folder TOKENIZER_DIR names.
DEFAULT_TOKENIZER = "word_bpe_49k.json"
SEGMENT = 1 << 20  # characters handled at once; longer texts are cut at blanks

# Code points that count as white space in the files' patterns.
WHITE_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"


def _category_ranges(letter: str, last: int) -> str:
    """Character-class text of the code points up to ``last`` whose general category begins with ``letter``."""
    out, begin = [], None
    for c in range(last + 2):
        inside = c <= last and unicodedata.category(chr(c))[0] == letter
        if inside and begin is None:
            begin = c
        elif not inside and begin is not None:
            out.append(f"\\U{begin:08x}-\\U{c - 1:08x}")
            begin = None
    return "".join(out)


_BEYOND = re.compile("[^\0-\uffff]")


def _finder(pattern: str, last: int):
    """``findall`` of a pattern with \\p{L}, \\p{N} and \\s, for texts of code points up to ``last``."""
    classes = {"\\p{L}": _category_ranges("L", last), "\\p{N}": _category_ranges("N", last), "\\s": WHITE_SPACE}
    for name, members in classes.items():
        pattern = re.sub(r"\[[^\]]*\]", lambda m: m[0].replace(name, members), pattern).replace(name, f"[{members}]")
    return re.compile(pattern).findall


def read_tokenizer(path: str | None = None) -> str:
    """Text of a tokenizer file, so that tasks don't need the file."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER), encoding="utf-8") as f:
        return f.read()


class Pretokenizer:
    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))) if self.special else None
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        # Classes without the rare code points above U+FFFF are looked up several times faster.
        self._findall = _finder(pattern, 0xFFFF)
        self._findall_any = _finder(pattern, sys.maxunicode)
        self.model = spec["model"]

    def parts(self, text: str) -> Iterator[str | list[str]]:
        """Special strings as they are, and lists of pieces for the text between them."""
        at = 0
        for m in self._special.finditer(text) if self._special and "<" in text else ():
            yield from self._pieces(text[at : m.start()])
            yield m[0]
            at = m.end()
        yield from self._pieces(text[at:] if at else text)

    def _pieces(self, text: str) -> Iterator[list[str]]:
        at = 0
        while at < len(text):
            end = text.find(" ", at + SEGMENT) if len(text) - at > SEGMENT else len(text)
            end = len(text) if end < 0 else end
            part = unicodedata.normalize("NFC", text[at:end]).replace("Σ", "σ").lower()
            yield (self._findall_any if _BEYOND.search(part) else self._findall)(part)
            at = end
