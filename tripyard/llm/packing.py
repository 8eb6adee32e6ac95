"""Pack tokenised documents into as few training sequences as possible.

Texts become token ids followed by an end mark; only documents longer than a
sequence are cut. Pieces are packed best-fit decreasing: from the longest to the
shortest, each goes into the open sequence with the least room that still holds
it, found by a segment tree over the remaining capacities in logarithmic time.

Pieces of one length are interchangeable, and so are sequences with equal room.
So the plan is made from the number of pieces of each length alone (at most one
count per token of capacity), in runs of equal placements. It is the plan that
placing the pieces one by one would give, its size depends on the capacity and
not on the corpus, and every piece then finds its place by its number among the
pieces of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.merging import LONG, PieceMerger, gathered
from tripyard.llm.numbering import number_rows
from tripyard.llm.pretokens import Pretokenizer, read_tokenizer
from tripyard.llm.textbytes import SPACED_WORDS, Words, slices, span_hashes
from tripyard.llm.token_counts import byte_letters

SEQUENCE_TOKENS = 2048
#: Words whose ids a worker remembers, about 40 bytes each.
REMEMBERED = 500_000


class RoomTree:
    """Segment tree over the remaining capacities 0..capacity, each with a stack of open sequences."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.size)  # stacks below each node that aren't empty
        self.stacks: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.size
        while node:
            self.open[node] += change
            node >>= 1

    def push(self, room: int, sequences: tuple[int, int]) -> None:
        """Add a run (first id, number) of sequences with this room."""
        if not self.stacks[room]:
            self._count(room, 1)
        self.stacks[room].append(sequences)

    def pop(self, room: int) -> tuple[int, int]:
        run = self.stacks[room].pop()
        if not self.stacks[room]:
            self._count(room, -1)
        return run

    def tightest(self, length: int) -> int | None:
        """Least room of an open sequence that holds ``length`` tokens."""
        node = length + self.size
        if self.open[node]:
            return length
        while node > 1:  # up to the first right neighbour that has one, then down its left edge
            if not node & 1 and self.open[node + 1]:
                node += 1
                while node < self.size:
                    node = 2 * node if self.open[2 * node] else 2 * node + 1
                return node - self.size
            node >>= 1
        return None


def plan_packing(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Rows (length, first piece, first sequence, pieces per sequence, offset) by length and first piece.

    ``counts`` has the number of pieces of each length. From its first piece on, a row's pieces fill the
    sequences from its first one, so many in each, beginning at the offset.
    """
    tree, plan, used = RoomTree(capacity), [], 0
    for length in sorted(counts, reverse=True):
        placed, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            first, n = tree.pop(room) if room is not None else (used, -(-left // (capacity // length)))
            if room is None:
                room, used = capacity, used + n
            # A sequence stays the tightest until another piece of this length no longer fits.
            each = room // length
            full = min(n, left // each)
            if full:
                plan.append((length, placed, first, each, capacity - room))
                tree.push(room - each * length, (first, full))
                placed, left = placed + full * each, left - full * each
            if full < n and left:
                plan.append((length, placed, first + full, left, capacity - room))
                tree.push(room - left * length, (first + full, 1))
                full, placed, left = full + 1, placed + left, 0
            if full < n:
                tree.push(room, (first + full, n - full))
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


class WordIds:
    """Token ids of words seen lately, in arrays sorted by the words' hashes."""

    def __init__(self, limit: int):
        self.limit, self.now = limit, 0
        self.hashes, self.used = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.begins, self.sizes, self.pool = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def unknown(self, hashes: np.ndarray) -> np.ndarray:
        """Places of the hashes that aren't here."""
        at = np.searchsorted(self.hashes, hashes)
        known = at < len(self.hashes)
        known[known] = self.hashes[at[known]] == hashes[known]
        return np.flatnonzero(~known)

    def add(self, hashes: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> None:
        """Add words, sorted by hash. The words used longest ago go when there are too many."""
        if len(self.hashes) + len(hashes) > self.limit:
            kept = np.flatnonzero(self.used > np.median(self.used)) if len(self.used) else self.used
            self.pool = self.ids_of(kept)
            self.hashes, self.used, self.sizes = self.hashes[kept], self.used[kept], self.sizes[kept]
            self.begins = np.cumsum(self.sizes) - self.sizes
        at = np.searchsorted(self.hashes, hashes)
        self.begins = np.insert(self.begins, at, len(self.pool) + np.cumsum(sizes) - sizes)
        self.hashes, self.sizes, self.used = np.insert(self.hashes, at, hashes), np.insert(self.sizes, at, sizes), np.insert(self.used, at, self.now)
        self.pool = np.concatenate([self.pool, ids.astype(np.uint32)])

    def ids_of(self, words: np.ndarray) -> np.ndarray:
        """Ids of the words at these places, one after the other."""
        return gathered(self.pool, self.begins, self.sizes, words)[1]


class Encoder:
    """Token ids of texts, put together from the remembered ids of their words between blanks."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer_json, self.split = tokenizer_json, Pretokenizer(tokenizer_json)
        self.merge = PieceMerger(self.split.model)
        self.split.model = None  # tens of megabytes that the merger doesn't need
        self.letters = dict(enumerate(byte_letters()))
        self.words = WordIds(REMEMBERED)

    @cached_property
    def model(self):
        """The library's merge model, loaded when a long piece needs it."""
        from tokenizers import Tokenizer

        return Tokenizer.from_str(self.tokenizer_json).model

    def _long_piece(self, piece: bytes) -> list[int]:
        return [t.id for t in self.model.tokenize(piece.decode("latin-1").translate(self.letters))]

    def _odd_word(self, text: str) -> list[int]:
        return [i for part in self.split.parts(text) for i in ([self.split.special[part]] if isinstance(part, str) else self._ids(part)[1].tolist())]

    def _ids(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(number of ids of each piece, all ids, pieces that are a zero character); each different piece is merged once."""
        values = np.frombuffer("\n".join([*pieces, ""]).encode(), np.uint8)
        ends = np.flatnonzero(values == 0x0A)
        starts = np.concatenate([[0], ends[:-1] + 1])
        _, one, place = np.unique(span_hashes(values, starts, ends), return_index=True, return_inverse=True)
        first, width = starts[one], (ends - starts)[one]
        long = np.flatnonzero(width > LONG)
        sizes, ids = self.merge(values, first, np.where(width > LONG, 1, width))
        begins = np.cumsum(sizes) - sizes
        for i in long.tolist():
            found = self._long_piece(values[first[i] : first[i] + width[i]].tobytes())
            begins[i], sizes[i], ids = len(ids), len(found), np.append(ids, found)
        return *gathered(ids, begins, sizes, place), (ends - starts == 1) & (values[starts] == 0)

    def _learn(self, w: Words, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(number of ids of each word, all ids). Words are split in one pass, with zero characters between them."""
        # Each word is copied with the three bytes after it, which then become the mark.
        starts, sizes = w.starts[which], w.ends[which] - w.starts[which]
        _, text = gathered(np.append(w.values, np.zeros(3, np.uint8)), starts, sizes + 3, np.arange(len(which)))
        after = np.cumsum(sizes + 3) - 3
        for i, letter in enumerate(b" \0 "):
            text[after + i] = letter
        joined = text.tobytes()
        if joined.count(b"\0") > len(which) or b"<|" in joined:
            found = [self._odd_word(w.text(i)) for i in which.tolist()]
            return np.array([len(f) for f in found]), np.array([i for f in found for i in f], np.int64)
        sizes, ids, mark = self._ids([p for part in self.split.parts(joined.decode()) for p in part])
        word = np.cumsum(mark) - mark
        return np.bincount(word[~mark], sizes[~mark], len(which)).astype(np.int64), ids[np.repeat(~mark, sizes)]

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts one after the other, offsets of the texts)."""
        w = Words(column, SPACED_WORDS, lower=False)
        hashes, index, place = w.distinct()
        known = self.words
        known.now += 1
        known.used[np.searchsorted(known.hashes, np.delete(hashes, known.unknown(hashes)))] = known.now
        new = known.unknown(hashes)
        if len(new):
            known.add(hashes[new], *self._learn(w, np.array(index)[new]))
        words = np.searchsorted(known.hashes, hashes)[place]
        return known.ids_of(words), np.concatenate([[0], np.cumsum(known.sizes[words])])[w.first]


_encoders: dict[int, Encoder] = {}  # one per tokenizer and worker process, kept between tasks


def tokenized_pieces(df: DataFrame, text: str = "text", capacity: int = SEQUENCE_TOKENS, end_id: int = 0, tokenizer: str | None = None, keep_ids: bool = False) -> DataFrame:
    """Rows of ``df`` without ``text``, once per piece: piece, start, length, ids_crc32 and, if wanted, ids.

    A document is its token ids and ``end_id``; a null or empty text has the end mark alone. Documents
    of more than ``capacity`` tokens are cut into pieces of that many, the last one may be shorter.
    ``ids`` holds little-endian 32-bit numbers. Existing columns of these names are replaced.
    """
    spec = df.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))
    end = np.array([end_id], "<u4").tobytes()
    fields = [("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())] + [("ids", pa.binary())] * keep_ids
    kind = pa.list_(pa.struct(fields))

    def cut(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        key = hash(spec.value)
        encoder = _encoders.get(key) or _encoders.setdefault(key, Encoder(spec.value))
        for column in texts:
            rows = []
            for part in slices(pa.record_batch([column], ["text"]), "text"):
                found, offsets = encoder(part.column(0))
                data = found.astype("<u4", copy=False).tobytes()
                for first, last in zip((4 * offsets[:-1]).tolist(), (4 * offsets[1:]).tolist()):
                    ids = data[first:last] + end
                    cuts = [(at // 4, ids[at : at + 4 * capacity]) for at in range(0, len(ids), 4 * capacity)]
                    rows.append([{"start": at, "length": len(x) // 4, "ids_crc32": zlib.crc32(x)} | ({"ids": x} if keep_ids else {}) for at, x in cuts])
            yield pa.array(rows, kind)

    names = ["start", "length", "ids_crc32"] + ["ids"] * keep_ids
    udf = F.arrow_udf(cut, f"array<struct<start:bigint,length:bigint,ids_crc32:bigint{',ids:binary' * keep_ids}>>")
    others = [c for c in df.columns if c not in {text, "piece", *names}]
    pieces = df.select(*others, udf(F.col(text).cast("string")).alias("_pieces"))
    return pieces.select(*others, F.posexplode("_pieces").alias("piece", "_piece")).select(*others, "piece", *(F.col("_piece")[n].alias(n) for n in names))


def pack(pieces: DataFrame, order: list[str], length: str = "length", capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    ``order`` names columns that tell pieces apart. Offsets in a sequence are gapless from 0. ``pieces``
    is read three times, so pass a checkpointed or written table. No rows give no sequences.
    """
    counts = {r[0]: r[1] for r in pieces.groupBy(length).count().collect()}
    if counts and not 1 <= min(counts) <= max(counts) <= capacity:
        raise ValueError(f"piece lengths must be 1 to {capacity}")
    plan = pieces.sparkSession.sparkContext.broadcast(plan_packing(counts, capacity))

    def place(columns: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        rows = plan.value
        scale = int(rows[:, 1].max(initial=0)) + max(counts.values(), default=0) + 1
        begins = rows[:, 0] * scale + rows[:, 1]
        for lengths, numbers in columns:
            lengths, numbers = lengths.to_numpy(zero_copy_only=False), numbers.to_numpy(zero_copy_only=False)
            at = np.searchsorted(begins, lengths * scale + numbers, "right") - 1
            _, first, sequence, each, offset = rows[at].T
            past = numbers - first
            yield pa.StructArray.from_arrays([pa.array(sequence + past // each), pa.array(offset + past % each * lengths)], ["sequence_id", "offset"])

    udf = F.arrow_udf(place, "sequence_id long, offset long")
    numbered = number_rows(pieces, length, order, "_number")
    return numbered.withColumn("_place", udf(F.col(length).cast("long"), F.col("_number").cast("long"))).select(*pieces.columns, "_place.*")


def pack_documents(documents: DataFrame, capacity: int = SEQUENCE_TOKENS, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document stands in the packed sequences: one row per piece.

    Rows with equal doc_id are told apart by their tokens; exact repeats get places of their own.
    """
    pieces = tokenized_pieces(documents.select("doc_id", "text"), capacity=capacity, tokenizer=tokenizer).checkpoint()
    return pack(pieces, ["doc_id", "piece", "ids_crc32"], capacity=capacity)


def packed_sequences(documents: DataFrame, capacity: int = SEQUENCE_TOKENS, tokenizer: str | None = None) -> DataFrame:
    """The sequences themselves: sequence_id, doc_ids in their order, and ids (little-endian 32-bit)."""
    pieces = tokenized_pieces(documents.select("doc_id", "text"), capacity=capacity, tokenizer=tokenizer, keep_ids=True).checkpoint()
    placed = pack(pieces, ["doc_id", "piece", "ids_crc32"], capacity=capacity)
    whole = placed.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias("parts"))
    joined = F.aggregate("parts", F.lit(b""), lambda a, p: F.concat(a, p["ids"]))
    return whole.select("sequence_id", F.col("parts")["doc_id"].alias("doc_ids"), joined.alias("ids"))
