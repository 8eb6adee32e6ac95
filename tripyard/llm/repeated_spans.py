"""Remove long passages that stand more than once in a corpus, byte for byte.

A byte goes if some string of ``LENGTH`` bytes that covers it also starts elsewhere.

1. Anchors: the ``GRAM``-byte string with the smallest hash among those inside each
   ``LENGTH``-byte string. Equal strings have equal anchors at equal places, so
   strings only have to be compared around equal anchors.
2. The bytes around an anchor are its context. Contexts that stand twice or more
   are repeated as a whole. Where an anchor has different contexts, one text of
   each goes to the anchor's task.
3. There, contexts become strings of ``BLOCK``-byte symbols, counted from the anchor.
   Intervals of the sorted suffixes are extended breadth-first to the left on the
   Burrows-Wheeler transform. Each extension gives the common prefixes of its length, so
   they come by increasing value and the search ends at the number of whole blocks
   that a repeated string must share. What is left undivided is alike up to there.
4. Inside these groups the strings themselves are compared, one for every byte.
5. An anchor with more than ``CONTEXTS`` different contexts, such as a licence in many
   documents, is too much for one task. Its strings are counted by their hashes instead,
   spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripyard.llm.near_duplicates import whole_groups
from tripyard.llm.prefilter import possible_matches
from tripyard.llm.textbytes import mix, slices, span_hashes, text_buffer

LENGTH = 400
GRAM = 200
BLOCK = 16
#: Whole blocks in any LENGTH bytes, however they lie.
SHARED_BLOCKS = (LENGTH - BLOCK + 1) // BLOCK

#: Different contexts of one anchor that a single task compares.
CONTEXTS = 2000
#: Contexts of several anchors that are compared at once. Each takes up to 100 KB of memory.
TOGETHER = 500
#: Bytes of text searched for anchors at once; hashes take some forty times as much memory.
PART_BYTES = 1 << 19


def _sliding(x: np.ndarray, k: int, least: bool) -> np.ndarray:
    """Minimum (or maximum) of every ``k`` neighbours."""
    n = len(x) - k + 1
    if n <= 0:
        return x[:0]
    rim = np.iinfo(np.uint64).max if least else 0
    rows = np.full(-(-len(x) // k) * k, rim, np.uint64)
    rows[: len(x)] = x
    rows = rows.reshape(-1, k)
    best = np.minimum if least else np.maximum
    to_right = best.accumulate(rows, 1).ravel()
    to_left = best.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    return best(to_left[:n], to_right[k - 1 : k - 1 + n])


def anchors(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(anchor hash, context hash, row, place in the row) of all anchors, equal smallest ones included."""
    n, k = len(values), LENGTH - GRAM + 1
    at = np.arange(max(0, n - GRAM + 1))
    h = span_hashes(values, at, at + GRAM)
    row = np.searchsorted(offsets, at, "right") - 1
    inside = at + GRAM <= offsets[row + 1]
    h[~inside] = np.iinfo(np.uint64).max
    smallest = _sliding(h, k, True)
    padded = np.zeros(len(smallest) + 2 * (k - 1), np.uint64)
    padded[k - 1 : k - 1 + len(smallest)] = smallest
    chosen = np.flatnonzero((h == _sliding(padded, k, False)[: len(h)]) & inside) if len(smallest) else at[:0]
    row = row[chosen]
    low, high = context_bounds(chosen, offsets[row], offsets[row + 1])
    whole = high - low >= LENGTH
    chosen, row, low, high = chosen[whole], row[whole], low[whole], high[whole]
    context = span_hashes(values, low, high) + (chosen - low).astype(np.uint64)
    return h[chosen], context, row, chosen - offsets[row]


def context_bounds(place: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of all LENGTH-byte strings of a text that hold the anchor at ``place``."""
    return np.maximum(begin, place - (LENGTH - GRAM)), np.minimum(end, place + LENGTH)


def shared_prefixes(symbols: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """(suffix order, boundary): boundary[i] is False if suffixes i - 1 and i agree in ``depth`` symbols or more.

    ``symbols`` are numbers from 0 without gaps; the last is unique.
    """
    n = len(symbols)
    rank, width = symbols.astype(np.int64), 1
    while width < depth:  # sort by twice as many symbols each time
        after = np.zeros(n, np.int64)
        after[:-width] = rank[width:] + 1
        _, rank = np.unique(rank * (n + 1) + after, return_inverse=True)
        width *= 2
    order = np.argsort(rank, kind="stable")
    transform = symbols[order - 1]
    # Where the suffix one symbol longer stands in the order.
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    back = place[order - 1]
    boundary = np.zeros(n + 1, bool)
    boundary[[0, n]] = True
    lows, highs = np.array([0]), np.array([n])
    for _ in range(depth):
        sizes = highs - lows
        interval = np.repeat(np.arange(len(lows)), sizes)
        inside = np.arange(sizes.sum()) + np.repeat(lows - np.cumsum(sizes) + sizes, sizes)
        longer = back[inside]
        by_place = np.argsort(longer, kind="stable")
        longer, interval, first = longer[by_place], interval[by_place], transform[inside][by_place]
        new = np.flatnonzero(np.concatenate([[True], (interval[1:] != interval[:-1]) | (first[1:] != first[:-1])]))
        lows, highs = longer[new], longer[np.concatenate([new[1:], [len(longer)]]) - 1] + 1
        fresh = ~boundary[highs]
        lows, highs = lows[fresh], highs[fresh]
        boundary[highs] = True
        if not len(lows):
            break
    return order, boundary[:-1]


def text_anchors(values: np.ndarray, offsets: np.ndarray, part: int = PART_BYTES) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchors of a slice of texts. A single text of more than ``part`` bytes is searched part by part.

    Each part is read with the LENGTH bytes on both sides, which hold all strings and contexts of its anchors.
    """
    if len(offsets) != 2 or len(values) <= part:
        yield anchors(values, offsets)
        return
    for at in range(0, len(values), part):
        low, high = max(0, at - LENGTH), min(len(values), at + part + LENGTH)
        anchor, context, row, place = anchors(values[low:high], np.array([0, high - low]))
        own = (place + low >= at) & (place + low < at + part)
        yield anchor[own], context[own], row[own], place[own] + low


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", PART_BYTES):
            ids = part.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            for anchor, context, row, place in text_anchors(*text_buffer(part.column(1))):
                yield pa.record_batch([pa.array(x) for x in (anchor.view(np.int64), context.view(np.int64), ids[row], place)], ["anchor", "context", "id", "place"])


def _context_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for batch in batches:
            for text, wanted in zip(batch.column(0), batch.column(1)):
                data = text.as_buffer()
                for x in wanted.as_py():
                    low, high = context_bounds(np.int64(x["place"]), np.int64(0), np.int64(len(data)))
                    yield x["anchor"], x["context"], x["place"] - int(low), data[int(low) : int(high)].to_pybytes()

    found = rows()
    while some := list(islice(found, CONTEXTS)):
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*some), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))], ["node", "context", "place", "bytes"])


def _string_keys(values: np.ndarray, start: np.ndarray, node: np.ndarray, distance: np.ndarray) -> np.ndarray:
    """Hashes of strings. The distance to the anchor tells two strings from one string in the contexts of two equal anchors."""
    return span_hashes(values, start, start + LENGTH) ^ node ^ mix(distance.astype(np.uint64))


def _context_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All strings of each context: their key and their distance to the anchor."""
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            node, context, place = (part.column(i).to_numpy() for i in range(3))
            texts = part.column(3).to_pylist()
            sizes = np.array([len(t) for t in texts])
            counts = sizes - LENGTH + 1
            owner = np.repeat(np.arange(len(texts)), counts)
            inside = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
            start, distance = (np.cumsum(sizes) - sizes)[owner] + inside, inside - place[owner]
            key = _string_keys(np.frombuffer(b"".join(texts), np.uint8), start, node.view(np.uint64)[owner], distance)
            yield pa.record_batch([pa.array(x) for x in (key.view(np.int64), node[owner], context[owner], distance)], ["key", "anchor", "context", "distance"])


def _strings_in_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _context_strings(_context_texts(batches))


def _counted_ranges(asked: DataFrame) -> DataFrame:
    """What ``_compare_contexts`` finds, by counts of all strings. All of a context's strings hold its anchor, so they cover one range."""
    strings = asked.mapInArrow(_strings_in_texts, "key long, anchor long, context long, distance long")
    again = strings.groupBy("key").count().filter("count > 1").select("key").checkpoint()
    found = possible_matches(strings, again, "key").join(again, "key")
    return found.groupBy("anchor", "context").agg(F.min("distance").alias("first"), (F.max("distance") + LENGTH).alias("end"))


def repeated_in_contexts(nodes: np.ndarray, places: np.ndarray, texts: list[bytes]) -> list[list[tuple[int, int]]]:
    """Per context the byte ranges, counted from its anchor, of strings that another context of its node has too."""
    values = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    begins = np.cumsum(sizes) - sizes
    ends = begins + sizes
    first = begins + places % BLOCK
    counts = (ends - first) // BLOCK
    owner = np.repeat(np.arange(len(texts)), counts + 1)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(counts + 1) - counts - 1, counts + 1)
    starts = first[owner] + BLOCK * number
    last = number == counts[owner]
    # A context's blocks carry their node's name; a symbol of its own ends each context.
    symbols = span_hashes(values, np.where(last, 0, starts), np.where(last, 0, starts + BLOCK)) ^ nodes[owner]
    names = np.unique(symbols[~last], return_inverse=True)[1]
    all_names = np.empty(len(owner), np.int64)
    all_names[~last] = names + len(texts)
    all_names[last] = np.arange(len(texts))
    order, boundary = shared_prefixes(np.unique(all_names, return_inverse=True)[1], SHARED_BLOCKS)
    shared = ~boundary
    shared[:-1] |= shared[1:]
    found = order[shared]
    found = found[~last[found]]

    # Every byte at which a string can start whose first whole block is one of these.
    start = (starts[found][:, None] - np.arange(BLOCK)).ravel()
    context = np.repeat(owner[found], BLOCK)
    fits = (start >= begins[context]) & (start + LENGTH <= ends[context])
    start, context = start[fits], context[fits]
    key = _string_keys(values, start, nodes[context], start - begins[context] - places[context])
    _, place, count = np.unique(key, return_inverse=True, return_counts=True)
    again = count[place] > 1
    start, context = start[again], context[again]
    by_start = np.argsort(start, kind="stable")
    start, context = start[by_start], context[by_start]
    cut = np.flatnonzero(np.concatenate([[True], (context[1:] != context[:-1]) | (start[1:] > start[:-1] + LENGTH)])) if len(start) else np.zeros(0, np.int64)
    ranges: list[list[tuple[int, int]]] = [[] for _ in texts]
    anchor = begins + places
    for a, b in zip(cut.tolist(), [*cut[1:].tolist(), len(start)]):
        x = context[a]
        ranges[x].append((int(start[a] - anchor[x]), int(start[b - 1] + LENGTH - anchor[x])))
    return ranges


def _some_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Contexts sorted by node in tables of whole nodes, each with at most TOGETHER rows or a single node."""
    for table in whole_groups(batches, "node"):
        node = table["node"].to_numpy()
        borders = np.append(np.flatnonzero(node[1:] != node[:-1]) + 1, len(node))
        at = 0
        while at < len(node):
            fits = int(np.searchsorted(borders, at + TOGETHER, "right")) - 1
            end = int(borders[fits]) if fits >= 0 and borders[fits] > at else int(borders[fits + 1])
            yield table.slice(at, end - at)
            at = end


def _compare_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _some_anchors(batches):
        node, context = table["node"].to_numpy(), table["context"].to_numpy()
        ranges = repeated_in_contexts(node.view(np.uint64), table["place"].to_numpy(), table["bytes"].to_pylist())
        rows = [(node[i], context[i], a, b) for i, found in enumerate(ranges) for a, b in found]
        columns = zip(*rows) if rows else ([], [], [], [])
        yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["anchor", "context", "first", "end"])


def repeated_ranges(df: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, ranges): byte ranges (first, end) to remove from each text that has any; they may overlap."""
    spark = df.sparkSession
    texts = df.select(F.col(id).cast("long").alias("id"), F.col(text).cast("string").alias("text")).filter(F.octet_length("text") >= LENGTH)
    found = texts.mapInArrow(_anchor_rows, "anchor long, context long, id long, place long").checkpoint()
    contexts = (
        found.groupBy("anchor", "context")
        .agg(F.count("*").alias("copies"), F.min(F.struct("id", "place")).alias("one"))
        .withColumn("kinds", F.count("*").over(Window.partitionBy("anchor")))
        .filter("copies > 1 or kinds > 1")
        .checkpoint()
    )
    whole = contexts.filter("copies > 1").select("anchor", "context", F.lit(None).cast("long").alias("first"), F.lit(None).cast("long").alias("end"))

    def asked(some: DataFrame) -> DataFrame:
        wanted = some.select("one.id", F.struct("anchor", "context", "one.place").alias("x")).groupBy("id").agg(F.collect_list("x").alias("wanted"))
        return possible_matches(texts, wanted, "id").join(wanted, "id").select("text", "wanted")

    sent = asked(contexts.filter(F.col("kinds").between(2, CONTEXTS))).mapInArrow(_context_texts, "node long, context long, place long, bytes binary")
    partly = sent.repartition("node").sortWithinPartitions("node").mapInArrow(_compare_contexts, "anchor long, context long, first long, end long")
    common = contexts.filter(F.col("kinds") > CONTEXTS)
    if not common.isEmpty():
        partly = partly.unionByName(_counted_ranges(asked(common)))
    ranges = found.join(whole.unionByName(partly), ["anchor", "context"])
    first = F.coalesce(F.col("place") + F.col("first"), F.greatest(F.lit(0), F.col("place") - (LENGTH - GRAM)))
    end = F.coalesce(F.col("place") + F.col("end"), F.col("place") + LENGTH)
    return ranges.select("id", F.struct(first.alias("first"), end.alias("end")).alias("r")).groupBy("id").agg(F.collect_set("r").alias("ranges")).withColumnRenamed("id", id)


def _cut(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    kind = pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())])
    # A batch may hold thousands of long texts, so the answer goes back slice by slice.
    for part in (x for both in columns for x in slices(pa.record_batch(list(both), ["text", "ranges"]), "text")):
        rows = []
        for text, found in zip(part.column(0), part.column(1)):
            data = (text.as_py() or "").encode()
            kept, at, spans = [], 0, 0
            end_of_last = -1
            for r in sorted((r["first"], min(r["end"], len(data))) for r in found.as_py() or []):
                if r[0] > end_of_last:
                    spans += 1
                    kept.append(data[at : r[0]])
                end_of_last = at = max(at, r[1])
            kept.append(data[at:])
            rest = b"".join(kept)
            rows.append({"kept": rest, "n_removed": len(data) - len(rest), "n_spans": spans})
        yield pa.array(rows, kind)


def without_repeats(df: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``kept`` (the remaining bytes), ``n_removed`` and ``n_spans`` (removed runs).

    Strings are judged on the texts as they come, and never across two texts. A null text is empty;
    a text shorter than LENGTH loses nothing. ``id`` must tell rows apart. A cut may fall inside a
    character, so ``kept`` is binary. Existing columns of these three names are replaced.
    """
    cut = F.arrow_udf(_cut, "kept binary, n_removed long, n_spans long")
    ranges = repeated_ranges(df, id, text).select(F.col(id).alias("_id"), F.col("ranges").alias("_ranges"))
    joined = df.join(ranges, F.col(id) == F.col("_id"), "left")
    names = ["kept", "n_removed", "n_spans"]
    return joined.withColumn("_cut", cut(F.col(text).cast("string"), "_ranges")).select(*[c for c in df.columns if c not in names], *[F.col("_cut")[n].alias(n) for n in names])


def repeat_report(documents: DataFrame) -> DataFrame:
    """Per document: its bytes, those removed, in how many runs, and a digest of the rest."""
    done = without_repeats(documents.select("doc_id", "text"))
    return done.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
