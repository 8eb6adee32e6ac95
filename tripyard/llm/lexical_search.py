"""The best documents for each of many queries, by the words they share.

Documents are taken in blocks. A block's signature is a table of bits: a document sets the bits of
its words, a few chosen by hash for each word, and those of "word, twice or more", "four times or
more" and so on. A row of the table, one bit position over all documents, is a bitmap. The
bitmaps of a word's positions combined tell which documents may hold the word, and how often at
most. That is never too little, so sums of these bitmaps, weighted as the score weighs the words,
are upper bounds of the scores. Only documents whose bound reaches the worst score among a query's
best so far are scored exactly.

Texts are read twice and never shuffled: once for the frequencies of the queries' words, once for the
ranking. A task returns at most as many documents for each query as are asked for.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.llm.textbytes import ALNUM_WORDS, Words, mix, slices

#: Query words looked for in one pass over the documents; more queries take more passes.
WORDS_A_PASS = 50_000
#: Query words times documents in a block.
BLOCK_CELLS = 1 << 22
#: Bit positions of a word, bits per different word of an average document, and levels: 1, 2, 4, 8 ... times.
POSITIONS, BITS_A_WORD, LEVELS = 2, 8, 6
#: Parts in which a query's candidates are ranked before the final ranking.
RANK_PARTS = 256

_U = np.uint64


class _Queries:
    """Queries as pairs of query and word, with the words' weights."""

    def __init__(self, ids: list, pairs: list[tuple[int, int]]):
        self.ids = ids
        query, word = np.array(pairs, np.int64).reshape(-1, 2).T
        self.words, self.word = np.unique(word.view(_U), return_inverse=True)
        self.starts = np.searchsorted(query, np.arange(len(ids) + 1))
        self.query = query

    def terms(self, i: int) -> np.ndarray:
        return self.word[self.starts[i] : self.starts[i + 1]]

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(places in ``hashes``, query word) of those that are query words."""
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        found = np.flatnonzero(self.words[at] == hashes)
        return found, at[found]

    def set_weights(self, documents: int, holding: np.ndarray) -> None:
        self.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
        self.table = np.zeros((len(self.ids), len(self.words)), np.float32)
        self.table[self.query, self.word] = self.weights[self.word]
        # Sums of single-precision numbers may come out a little low.
        self.slack = 1 + np.diff(self.starts).max() * 2.0**-22


class _Frequencies:
    """How often each document of a block holds each of its words."""

    def __init__(self, text: pa.Array):
        words = Words(text, ALNUM_WORDS)
        self.lengths = words.counts
        different, _, place = words.distinct()
        pair, self.times = np.unique(words.rows * max(1, len(different)) + place, return_counts=True)
        self.document, place = np.divmod(pair, max(1, len(different)))
        self.hashes = different[place]


def _blocks(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    rows = max(1, BLOCK_CELLS // max(1, words))
    for batch in batches:
        for part in slices(batch, "text"):
            for at in range(0, part.num_rows, rows):
                yield part.slice(at, rows)


def _count(batches: Iterator[pa.RecordBatch], queries: _Queries) -> Iterator[pa.RecordBatch]:
    """Documents that hold each query word; then documents with words, and their words."""
    counts = np.zeros(len(queries.words) + 2, np.int64)
    for block in _blocks(batches, len(queries.words)):
        found = _Frequencies(block.column("text"))
        counts[: len(queries.words)] += np.bincount(queries.find(found.hashes)[1], minlength=len(queries.words))
        counts[-2:] += np.count_nonzero(found.lengths), found.lengths.sum()
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts), dtype=np.int32)), pa.array(counts)], ["place", "n"])


def _positions(hashes: np.ndarray, level: int, bits: int) -> list[np.ndarray]:
    return [(mix(hashes + _U(level * POSITIONS + i + 1)) % _U(bits)).astype(np.int64) for i in range(POSITIONS)]


def _bounds(found: _Frequencies, queries: _Queries, lengths: np.ndarray) -> np.ndarray:
    """For each query and document a number that the score can't exceed."""
    documents = len(lengths)
    bits = 1 << max(6, int(BITS_A_WORD * len(found.hashes) / documents).bit_length())
    bounds, below = 0, 0
    for level in range(LEVELS):
        held = found.times >= 1 << level
        if not held.any():
            break
        signature = np.zeros((bits, documents), bool)
        for position in _positions(found.hashes[held], level, bits):
            signature[position, found.document[held]] = True
        possible = reduce(np.logical_and, [signature[p] for p in _positions(queries.words, level, bits)])
        seen = np.flatnonzero(possible.any(axis=1))
        most = (2 << level) - 1
        factor = 1e9 * most / (1000 * most + 20 * lengths) if level < LEVELS - 1 else np.full(documents, 1e6)
        bounds = bounds + (queries.table[:, seen] @ possible[seen].astype(np.float32)) * (factor - below)
        below = factor
    return np.zeros((len(queries.ids), documents)) + bounds * queries.slack


def _rank(batches: Iterator[pa.RecordBatch], queries: _Queries, documents: int, words: int, k: int, id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    """The task's ``k`` best documents for each query."""
    n = len(queries.ids)
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in range(n)]
    least = np.ones(n)
    for block in _blocks(batches, len(queries.words)):
        found = _Frequencies(block.column("text"))
        ids = block.column("doc_id").to_numpy(zero_copy_only=False)
        lengths = np.array([50 + 50 * n * documents // words for n in found.lengths.tolist()], np.int64)
        wanted = _bounds(found, queries, lengths) >= least[:, None]
        chosen = np.flatnonzero(wanted.any(axis=0)[found.document])
        at, word = queries.find(found.hashes[chosen])
        document, times = found.document[chosen[at]], found.times[chosen[at]]
        parts = np.zeros((len(queries.words), len(ids)), np.int64)
        parts[word, document] = queries.weights[word] * (1_000_000_000 * times // (1000 * times + 20 * lengths[document]))
        for i in np.flatnonzero(wanted.any(axis=1)):
            rows = np.flatnonzero(wanted[i])
            scores = parts[np.ix_(queries.terms(i), rows)].sum(axis=0)
            rows, scores = rows[scores > 0], scores[scores > 0]
            scores, rows = np.r_[best[i][0], scores], np.r_[best[i][1], ids[rows]]
            first = np.lexsort((rows, -scores))[:k]
            best[i] = scores[first], rows[first]
            if len(first) == k:
                least[i] = scores[first[-1]]
    for i, (scores, rows) in enumerate(best):
        columns = [pa.array([queries.ids[i]] * len(rows), id_type), pa.array(rows), pa.array(scores)]
        yield pa.RecordBatch.from_arrays(columns, ["item_id", "doc_id", "score"])


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            words = Words(part.column("text"), ALNUM_WORDS)
            rows = part.column("item_id").take(pa.array(words.rows))
            yield pa.RecordBatch.from_arrays([rows, pa.array(words.hashes.view(np.int64))], ["item_id", "word"])


def rank_documents(documents: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents with the highest scores for each item: item_id, rank (from 1), doc_id, score.

    Words are runs of ASCII letters, digits and any other characters beyond ASCII; A-Z count as a-z. A
    word that few documents hold weighs more, further occurrences in a document add less and less, and long
    documents need more of them. Documents without a common word have no score. Equal scores rank by
    doc_id. Words are compared by 64-bit hashes.

    Null texts have no words. Items with the same id, null included, are one item with the words of all.
    Documents with a null id count in the word frequencies but aren't ranked; repeated ones are
    ranked each. Without documents or items the result is empty. Other columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    id_field = items.schema["item_id"]
    schema = f"item_id {id_field.dataType.simpleString()}, doc_id long, score long"
    words = items.select("item_id", "text").mapInArrow(_item_words, f"item_id {id_field.dataType.simpleString()}, word long").distinct()
    passes = max(1, -(-words.count() // WORDS_A_PASS))
    ranked = [_ranked_once(texts, words.filter(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i), k, schema) for i in range(passes)]
    ranked = [r for r in ranked if r is not None] or [spark.createDataFrame([], schema)]
    found = reduce(DataFrame.unionByName, ranked).withColumn("_part", F.pmod(F.xxhash64("doc_id"), F.lit(RANK_PARTS)))
    for group in (["item_id", "_part"], ["item_id"]):
        order = Window.partitionBy(*group).orderBy(F.desc("score"), "doc_id")
        found = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return found.select("item_id", "rank", "doc_id", "score")


def _ranked_once(texts: DataFrame, words: DataFrame, k: int, schema: str) -> DataFrame | None:
    """Each task's best documents for the items with these words."""
    numbers: dict = {}
    pairs = sorted((numbers.setdefault(r["item_id"], len(numbers)), r["word"]) for r in words.collect())
    if not pairs:
        return None
    queries = _Queries(list(numbers), pairs)
    counted = texts.select("text").mapInArrow(lambda batches: _count(batches, queries), "place int, n long").groupBy("place").agg(F.sum("n").alias("n"))
    counts = np.zeros(len(queries.words) + 2, np.int64)
    for r in counted.collect():
        counts[r["place"]] = r["n"]
    documents, total = counts[-2:].tolist()
    if not documents:
        return None
    queries.set_weights(documents, counts[:-2])
    id_type = words.limit(0).toArrow().schema.field("item_id").type
    return texts.filter("doc_id is not null").mapInArrow(lambda batches: _rank(batches, queries, documents, total, k, id_type), schema)
