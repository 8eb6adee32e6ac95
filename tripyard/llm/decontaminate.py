"""Find and cut out passages of evaluation items in training texts.

Texts are compared by words: runs of ASCII letters, digits and non-ASCII
characters, with A-Z in lower case. Each item yields its windows of
``WINDOW_WORDS`` consecutive words (a shorter item is one window). The windows'
hashes go to every task as a sorted array; tasks hash all word windows of their
texts, look them up and compare the words of each hit before counting it.

Items are sent in blocks of at most ``BLOCK_BYTES`` of text, one pass per block,
so what a task holds stays bounded however many items there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.llm.textbytes import ALNUM_WORDS, Words, slices

WINDOW_WORDS = 13
BLOCK_BYTES = 16 << 20

_FOUND = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("hits", T.ArrayType(T.LongType())), T.StructField("items", T.ArrayType(T.StringType()))])


def _joined(w: Words, first: int, k: int) -> bytes:
    return b" ".join(w.values[w.starts[i] : w.ends[i]].tobytes() for i in range(first, first + k))


class ItemIndex:
    """Windows of a block of items, by their length in words: sorted hashes and what each stands for."""

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW_WORDS):
        self.by_length: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.windows: dict[bytes, list[str]] = {}
        words = Words(pa.array([text for _, text in items], pa.string()), ALNUM_WORDS)
        for row, (item, _) in enumerate(items):
            first, n = int(words.first[row]), int(words.counts[row])
            if n:
                k = min(n, window)
                for at in range(first, first + n - k + 1):
                    named = self.windows.setdefault(_joined(words, at, k), [])
                    if named[-1:] != [item]:
                        named.append(item)
        for k in {min(int(n), window) for n in words.counts if n}:
            at, h = words.window_hashes(k)
            h = np.unique(h[np.minimum(words.counts, window)[words.rows[at]] == k])
            seen = np.zeros(1 << 20, bool)
            seen[h >> np.uint64(44)] = True
            self.by_length[k] = (h, seen)

    def scan(self, column: pa.Array) -> tuple[Words, list[list[tuple[int, int]]], list[set[str]]]:
        """Per row: (first, end) word ranges that are windows of items, and those items' ids."""
        w = Words(column, ALNUM_WORDS)
        ranges: list[list[tuple[int, int]]] = [[] for _ in range(len(column))]
        items: list[set[str]] = [set() for _ in range(len(column))]
        for k, (known, seen) in self.by_length.items():
            at, h = w.window_hashes(k)
            maybe = np.flatnonzero(seen[h >> np.uint64(44)])
            place = np.minimum(np.searchsorted(known, h[maybe]), len(known) - 1)
            for first in at[maybe[known[place] == h[maybe]]].tolist():
                named = self.windows.get(_joined(w, first, k))
                if named:
                    row = w.rows[first]
                    begin = first - int(w.first[row])
                    ranges[row].append((begin, begin + k))
                    items[row].update(named)
        return w, ranges, items


def _merged(ranges: list[tuple[int, int]]) -> list[int]:
    """Flat, sorted list first, end, first, end ... without overlaps."""
    out: list[int] = []
    for first, end in sorted(ranges):
        if out and first <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += [first, end]
    return out


def _item_blocks(items: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[str, str]]]:
    """Item texts in parts of about BLOCK_BYTES, dealt by a hash of the item."""
    items = items.select(F.col(item_id).cast("string").alias("item"), F.col(text).cast("string").alias("text")).dropna()
    size = items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    for b in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == b) if blocks > 1 else items
        yield [tuple(r) for r in part.distinct().collect()]


def match_items(df: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """Add ``overlap``: struct of n_words, hits and items.

    ``hits`` lists the covered words of the text as flat pairs (first word, end), ``items`` the ids (as
    text, sorted) of items with a window in it. A null text has no words; items without words match
    nothing; equal items under several ids are all named. Rows and other columns stay as they are; an
    existing column ``overlap`` is replaced.
    """
    spark = df.sparkSession
    df = df.drop("overlap")
    blocks = _item_blocks(items, item_id, item_text)
    out = _scanned(spark, df, text, next(blocks, []), window)
    for block in blocks:
        out = _scanned(spark, out.checkpoint(), text, block, window)
    return out


def _scanned(spark: SparkSession, df: DataFrame, text: str, block: list[tuple[str, str]], window: int) -> DataFrame:
    index = spark.sparkContext.broadcast(ItemIndex(block, window))
    again = "overlap" in df.columns
    kind = pa.struct([("n_words", pa.int64()), ("hits", pa.list_(pa.int64())), ("items", pa.list_(pa.string()))])

    def scan(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, earlier in columns:
            batch = pa.record_batch([texts, earlier], ["text", "earlier"])
            parts = []
            for part in slices(batch, "text"):
                w, ranges, named = index.value.scan(part.column(0))
                rows = []
                for n, found, ids, old in zip(w.counts.tolist(), ranges, named, part.column(1)):
                    if again:
                        old = old.as_py()
                        found = found + list(zip(old["hits"][::2], old["hits"][1::2]))
                        ids = ids | set(old["items"])
                    rows.append({"n_words": n, "hits": _merged(found), "items": sorted(ids)})
                parts.append(pa.array(rows, kind))
            yield pa.concat_arrays(parts) if parts else pa.array([], kind)

    udf = F.arrow_udf(scan, _FOUND)
    return df.withColumn("overlap", udf(F.col(text).cast("string"), F.col("overlap") if again else F.lit(0)))


def _n_hit(overlap) -> F.Column:
    """Words inside the flat list of ranges: ends minus starts."""
    return F.aggregate(F.transform(overlap["hits"], lambda x, i: F.when(i % 2 == 0, -x).otherwise(x)), F.lit(0).cast("long"), lambda a, x: a + x)


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: its words, those inside item passages, the items found and whether these are 5% of it or more."""
    found = match_items(documents.select("doc_id", "text"), benchmark)
    o = F.col("overlap")
    report = found.select("doc_id", o["n_words"].alias("n_words"), _n_hit(o).alias("n_hit"), F.size(o["items"]).cast("long").alias("n_items"), F.sha2(F.concat_ws(",", o["items"]), 256).alias("items_sha256"))
    return report.withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, share: float = 0.05) -> DataFrame:
    """Documents without those in which item passages make up ``share`` of the words or more. Their columns stay as they are."""
    found = match_items(documents.select(F.struct("*").alias("_row"), "text"), benchmark)
    hit = _n_hit(F.col("overlap"))
    return found.filter((hit == 0) | (hit < share * F.col("overlap")["n_words"])).select("_row.*")
