"""Count the tokens of texts without producing them.

Each piece of text (a word, a digit, a run of signs) starts as one symbol per
byte in a doubly linked list. A heap holds the rank of every adjacent pair that
the vocabulary merges; the lowest rank is merged first, the leftmost of equal
ones. A merge joins two symbols, so the piece's count is its bytes minus its
merges. Blanks always separate pieces, so a text's count is the sum over its words,
and each distinct word is counted once and remembered per Python worker.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.pretokens import Pretokenizer, read_tokenizer
from tripyard.llm.textbytes import SPACED_WORDS, WORDS_AT_ONCE, Recent, Words, slices

#: Words, and pieces of words, whose counts a worker remembers.
REMEMBERED = 300_000


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class PieceCounts(dict):
    """piece -> number of tokens, computed when first asked for."""

    def __init__(self, model: dict):
        super().__init__()
        self.letters = byte_letters()
        self.suffix = model.get("end_of_word_suffix") or ""
        # symbol numbers, and for each mergeable pair (rank, merged symbol)
        names: dict[str, int] = {}
        name = lambda s: names.setdefault(s, len(names))
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            self.merges.setdefault((name(a), name(b)), (rank, name(a + b)))
        self.first = [name(c) for c in self.letters]
        self.last = [name(c + self.suffix) for c in self.letters]

    def __missing__(self, piece: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        n = self[piece] = self.count(piece.encode())
        return n

    def count(self, data: bytes) -> int:
        symbols = [self.first[b] for b in data[:-1]] + [self.last[data[-1]]]
        n = len(symbols)
        merges = self.merges
        heap = [(found[0], i, found[1], symbols[i], symbols[i + 1]) for i in range(n - 1) if (found := merges.get((symbols[i], symbols[i + 1])))]
        heapify(heap)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        left = n
        while heap:
            _, i, merged, a, b = heappop(heap)
            j = after[i]
            if symbols[i] != a or j >= n or symbols[j] != b:
                continue  # one of the two has been merged since
            symbols[i], symbols[j] = merged, -1
            left -= 1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if found := merges.get((merged, symbols[k])):
                    heappush(heap, (found[0], i, found[1], merged, symbols[k]))
            h = before[i]
            if h >= 0 and (found := merges.get((symbols[h], merged))):
                heappush(heap, (found[0], h, found[1], symbols[h], merged))
        return left


class TokenCounter:
    """Tokens of texts as the sum over their words between blanks, each distinct word counted once."""

    def __init__(self, tokenizer_json: str):
        self.split = Pretokenizer(tokenizer_json)
        self.pieces = PieceCounts(self.split.model)
        self.words = Recent(REMEMBERED)

    def word(self, text: str) -> int:
        known = self.pieces.__getitem__
        return sum(1 if isinstance(part, str) else sum(map(known, part)) for part in self.split.parts(text))

    def __call__(self, column: pa.Array) -> np.ndarray:
        w = Words(column, SPACED_WORDS, lower=False)
        hashes, index, place = w.distinct()
        known, counts = self.words, []
        for h, i in zip(hashes.tolist(), index):
            n = known.get(h)
            if n is None:
                n = self.word(w.text(i))
                known.put(h, n)
            counts.append(n)
        total = np.zeros(len(place) + 1, np.int64)
        np.cumsum(np.array(counts, np.int64)[place], out=total[1:])
        return total[w.first[1:]] - total[w.first[:-1]]


_counters: dict[int, TokenCounter] = {}  # one per tokenizer and worker process, kept between tasks


def with_token_counts(df: DataFrame, text: str = "text", column: str = "n_tokens", tokenizer: str | None = None) -> DataFrame:
    """Add the number of tokens of each text, without any that mark its begin or end.

    ``tokenizer`` is the path of a tokenizer file. Special strings inside a text count as one token each.
    A null or empty text has 0 tokens. Rows and other columns stay; an existing ``column`` is replaced.
    """
    spec = df.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def count(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        key = hash(spec.value)
        counter = _counters.get(key) or _counters.setdefault(key, TokenCounter(spec.value))
        for column in texts:
            parts = slices(pa.record_batch([column], ["text"]), "text", WORDS_AT_ONCE)
            yield pa.array(np.concatenate([counter(p.column(0)) for p in parts] or [np.zeros(0, np.int64)]))

    return df.withColumn(column, F.arrow_udf(count, "long")(F.col(text).cast("string")))


def token_report(documents: DataFrame, limit: int = 2048, tokenizer: str | None = None) -> DataFrame:
    """Per document: bytes, tokens and whether it exceeds a sequence of ``limit`` tokens."""
    counted = with_token_counts(documents.select("doc_id", "text"), tokenizer=tokenizer)
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
