"""Near-duplicate documents by a chosen-path similarity join on word shingles.

1. Each text becomes the set of its distinct shingles (hashes of a few
   consecutive words). Texts with equal sets are one class from here on.
2. A class is described by ``TOKENS`` minwise tokens: for each of as many hash
   functions, the shingle with the smallest value. Two sets agree in a token with
   a probability equal to their similarity.
3. Several independent trees branch the classes: a node chooses one or more
   token positions at random, and classes with equal tokens there go down
   together. Nodes of up to ``NODE_ROWS`` classes are compared exhaustively;
   larger ones branch again.
4. In each node, classes whose tokens agree often enough form candidate groups.
   Groups that several trees find are kept once. Their full sets are then compared
   exactly, and links that connect each group are returned, never all pairs.
5. A node that stays large is crowded: its texts are near copies or share a template.
   It is dealt into parts, which links near copies. Texts of crowded nodes that aren't
   linked yet are then compared in two more ways, which find near pairs among texts with a
   common template: those that share a shingle with at most ``NODE_ROWS`` of each other, and
   those that stay together in one of ``DEEP_TREES`` further trees. These branch on until a
   node is small or all its texts are linked.

A pair at similarity ``s`` is missed by one tree with probability of at most about
``1 - s`` per branching, so ``TREES`` trees miss a pair at 0.8 about once in 100,000.
In a crowded node of a million texts that share no rare shingle and are a third alike, the
further trees branch some six times. They miss a pair at 0.8 about 7 times in 10,000 and one at 0.85
about 3 times in 100,000, and more if strangers are more alike, so that a node takes longer to shrink.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.components import connected_components
from tripyard.llm.prefilter import possible_matches
from tripyard.llm.textbytes import SPACED_WORDS, Words, mix, slices
from tripyard.session import new_work_dir

TOKENS = 64
TREES = 8
NODE_ROWS = 2000
#: Branchings of a node that stays large. After them it is crowded and is dealt into parts.
DEPTH = 3
#: Members that all parts of such a node have in common, on average. They link the parts.
PIVOTS = 64

#: Further trees for the texts of crowded nodes, and how often these branch at most.
DEEP_TREES = 48
DEEP_LEVELS = 24

#: Token positions of each tree in the order in which its levels use them.
_POSITIONS = [np.random.default_rng(tree).permutation(TOKENS).tolist() for tree in range(TREES)]
#: Positions by which one level branches: 1 / 0.8 on average, which keeps a similar pair together in one node on average.
_WIDTHS = [2 if tree % 4 == 0 else 1 for tree in range(TREES)]
_DEEP_POSITIONS = [np.random.default_rng(1000 + tree).permutation(TOKENS)[:DEEP_LEVELS].tolist() for tree in range(DEEP_TREES)]

_SEEDS = np.random.default_rng(8).integers(1, 1 << 62, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(column: pa.Array, words: int) -> list[np.ndarray]:
    """Per text, the sorted hashes of its distinct runs of ``words`` words; a shorter text is one run."""
    w = Words(column, SPACED_WORDS)
    at, h = w.window_hashes(words)
    bounds = np.searchsorted(w.rows[at], np.arange(len(column) + 1))
    sets = []
    for row, n in enumerate(w.counts.tolist()):
        if n >= words:
            sets.append(np.unique(h[bounds[row] : bounds[row + 1]]))
        elif n:
            whole = b" ".join(w.values[w.starts[i] : w.ends[i]].tobytes() for i in range(w.first[row], w.first[row + 1]))
            sets.append(np.frombuffer(hashlib.blake2b(whole, digest_size=8).digest(), np.uint64))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def _signatures(words: int) -> Callable:
    """Set size, 128-bit digest of the set, one byte of each minwise token, and the first nodes of all trees."""
    kind = pa.struct([("size", pa.int64()), ("digest", pa.binary()), ("tokens", pa.binary()), ("nodes", pa.list_(pa.int64()))])
    roots = [p for positions, width in zip(_POSITIONS, _WIDTHS) for p in positions[:width]]
    names = np.arange(len(roots), dtype=np.uint64)

    def sign(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            rows = []
            for part in slices(pa.record_batch([column], ["text"]), "text"):
                sets = shingle_sets(part.column(0), words)
                filled = [s for s in sets if len(s)]
                if filled:
                    together, starts = np.concatenate(filled), np.cumsum([0, *map(len, filled[:-1])])
                    least = mix(np.stack([np.minimum.reduceat(together * seed, starts) for seed in _SEEDS], 1))
                    nodes = iter(mix(least[:, roots] + names).view(np.int64).tolist())
                    tokens = iter(least.astype(np.uint8))
                for s in sets:
                    digest = hashlib.blake2b(s.tobytes(), digest_size=16).digest()
                    rows.append({"size": len(s), "digest": digest, "tokens": next(tokens).tobytes() if len(s) else b"", "nodes": next(nodes) if len(s) else []})
            yield pa.array(rows, kind)

    return F.arrow_udf(sign, "size long, digest binary, tokens binary, nodes array<long>")


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Join sorted batches so that rows with equal keys come in one table."""
    rest: pa.Table | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        keys = table[key].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            yield table.slice(0, cut)
        rest = table.slice(cut)
    if rest is not None:
        yield rest


def _bounds(keys: np.ndarray) -> list[tuple[int, int]]:
    """Ranges of two or more equal neighbours."""
    cuts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
    wide = np.diff(cuts) > 1
    return list(zip(cuts[:-1][wide].tolist(), cuts[1:][wide].tolist()))


def _reached(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links of a spanning forest: each member is compared only with those that nothing has reached yet."""
    left = np.arange(n)
    while len(left):
        todo, left = [int(left[0])], left[1:]
        while todo and len(left):
            x = todo.pop()
            hit = near(x, left)
            found = left[hit].tolist()
            left = left[~hit]
            todo += found
            yield from ((x, y) for y in found)


def _candidate_groups(threshold: float, deviations: float) -> Callable:
    # So many standard deviations below the expected number of equal tokens.
    least = TOKENS * threshold - deviations * (TOKENS * threshold * (1 - threshold)) ** 0.5

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "node"):
            ids, keys = table["id"].to_numpy(), table["node"].to_numpy()
            groups, members = [], []
            for a, b in _bounds(keys):
                part = table.slice(a, b - a)
                tokens = np.frombuffer(b"".join(part["tokens"].to_pylist()), np.uint8).reshape(b - a, TOKENS)
                label = np.arange(b - a)
                for x, y in _reached(b - a, lambda x, left: (tokens[left] == tokens[x]).sum(1) >= least):
                    label[y] = label[x]
                order = np.lexsort((ids[a:b], label))
                for i, j in _bounds(label[order]):
                    group = ids[a:b][order[i:j]]
                    name = int.from_bytes(hashlib.blake2b(group.tobytes(), digest_size=8).digest(), "little", signed=True)
                    groups += [name] * (j - i)
                    members += group.tolist()
            yield pa.record_batch([pa.array(groups, pa.int64()), pa.array(members, pa.int64())], ["node", "id"])

    return compare


def _exact_links(threshold: float) -> Callable:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "node"):
            ids, links = table["id"].to_numpy(), []
            for a, b in _bounds(table["node"].to_numpy()):
                sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].slice(a, b - a).to_pylist()]
                sizes = np.array([len(s) for s in sets])
                starts = np.cumsum(sizes) - sizes
                _, names = np.unique(np.concatenate(sets), return_inverse=True)
                inside = np.zeros(names.max() + 1, np.int32)

                def near(x: int, left: np.ndarray) -> np.ndarray:
                    own = names[starts[x] : starts[x] + sizes[x]]
                    inside[own] = 1
                    if len(left) * 4 < len(sets):
                        both = np.array([inside[names[starts[y] : starts[y] + sizes[y]]].sum() for y in left.tolist()])
                    else:
                        both = np.add.reduceat(inside[names], starts)[left]
                    inside[own] = 0
                    # Integer comparison with the threshold in hundredths: no rounding at the border.
                    return 100 * both >= round(100 * threshold) * (sizes[x] + sizes[left] - both)

                links += [(ids[a + x], ids[a + y]) for x, y in _reached(b - a, near)]
            yield pa.record_batch([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    return compare


def _written(df: DataFrame, name: str) -> DataFrame:
    """Write a table and read it again. Unlike after a checkpoint, Spark then knows its size and can broadcast a small one."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _branched(classes: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """(node, id, tokens): the nodes of all trees, none with many more than NODE_ROWS classes; and the ids in crowded nodes, if any."""
    crowded = None
    trees = [tree for tree, width in enumerate(_WIDTHS) for _ in range(width)]
    level = classes.select("id", "tokens", F.posexplode("nodes").alias("_at", "node")).withColumn("tree", F.element_at(F.array(*map(F.lit, trees)), F.col("_at") + 1))
    small = []
    for depth in range(1, DEPTH + 1):
        large = _written(level.groupBy("node").count().filter(F.col("count") > NODE_ROWS), "large-nodes")
        if large.isEmpty():
            break
        small.append(level.join(large, "node", "left_anti").select("node", "id", "tokens"))
        level = level.join(large, "node")
        if depth < DEPTH:
            nodes = F.lit(None)
            for tree, (positions, width) in enumerate(zip(_POSITIONS, _WIDTHS)):
                at = positions[2 * depth : 2 * depth + width]
                nodes = F.when(F.col("tree") == tree, F.array(*(F.xxhash64("node", F.lit(p), F.substring("tokens", p + 1, 1)) for p in at))).otherwise(nodes)
            level = level.select("id", "tokens", "tree", F.explode(nodes).alias("node")).checkpoint()
        else:
            crowded = _written(level.select("id").distinct(), "crowded-ids")
            parts = F.sequence(F.lit(0).cast("long"), F.floor(F.col("count") / NODE_ROWS))
            draw = F.xxhash64("node", "id")
            common = F.pmod(draw, F.ceil(F.col("count") / PIVOTS)) == 0
            own = F.array(F.pmod(F.shiftright(draw, 20), F.size(parts)).cast("long"))
            level = level.select("id", "tokens", "node", F.explode(F.when(common, parts).otherwise(own)).alias("part"))
            level = level.select("id", "tokens", F.xxhash64("node", "part").alias("node"))
    out = level.select("node", "id", "tokens")
    for part in small:
        out = out.unionByName(part)
    return out, crowded


def _by_node(df: DataFrame) -> DataFrame:
    return df.repartition("node").sortWithinPartitions("node")


def _single_shingles(words: int) -> Callable:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(part.column(2), words)
                sizes = [len(s) for s in sets]
                ids, components = (np.repeat(part.column(i).to_numpy(), sizes) for i in (0, 1))
                node = np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64)
                yield pa.record_batch([pa.array(x) for x in (node, ids, components)], ["node", "id", "component"])

    return read


def _sharing_rare_shingles(texts: DataFrame, crowded: DataFrame, words: int) -> DataFrame:
    """(node, id, tokens): a node for each shingle of at most NODE_ROWS ``crowded`` texts of several components."""
    members = possible_matches(texts, crowded, "id").join(crowded.select("id", "component"), "id")
    shingles = members.select("id", "component", "text").mapInArrow(_single_shingles(words), "node long, id long, component long")
    nodes = shingles.groupBy("node").agg(
        F.count("*").alias("count"),
        F.min("component").alias("low"),
        F.max("component").alias("high"),
        *(F.bit_xor(F.xxhash64("id", F.lit(i))).alias(f"ids{i}") for i in (0, 1)),
    )
    # Shingles of the same texts make one node.
    nodes = nodes.filter((F.col("count") <= NODE_ROWS) & (F.col("low") < F.col("high"))).groupBy("count", "ids0", "ids1").agg(F.min("node").alias("node"))
    nodes = _written(nodes.select("node"), "rare-shingles")
    found = possible_matches(shingles, nodes, "node").join(nodes, "node").select("node", "id")
    return found.join(crowded.select("id", "tokens"), "id").select("node", "id", "tokens")


def _deep_trees(crowded: DataFrame) -> DataFrame:
    """(node, id, tokens): nodes of up to NODE_ROWS ``crowded`` texts of several components, each branched as often as it needs."""

    def branch(level: DataFrame, depth: int) -> DataFrame:
        position = F.element_at(F.array(*(F.lit(p[depth] + 1) for p in _DEEP_POSITIONS)), F.col("tree") + 1)
        return level.withColumn("node", F.xxhash64("node", F.substring("tokens", position, F.lit(1))))

    level = crowded.withColumn("tree", F.explode(F.array(*map(F.lit, range(DEEP_TREES))))).withColumn("node", F.col("tree").cast("long"))
    found = crowded.select(F.lit(0).cast("long").alias("node"), "id", "tokens").limit(0)
    for depth in range(DEEP_LEVELS):
        level = branch(level, depth)
        if depth < DEPTH - 1:
            continue
        mixed = level.groupBy("node").agg(F.count("*").alias("count"), F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
        mixed = _written(mixed.select("node", "count"), "deep-nodes")
        found = found.unionByName(level.join(mixed.filter(F.col("count") <= NODE_ROWS), "node").select("node", "id", "tokens"))
        large = mixed.filter(F.col("count") > NODE_ROWS).select("node")
        if large.isEmpty():
            break
        level = level.join(large, "node").checkpoint()
    return found


def near_duplicate_classes(df: DataFrame, id: str = "doc_id", text: str = "text", words: int = 5, threshold: float = 0.8) -> DataFrame:
    """One row per document: id, n_shingles, component_id (the smallest id reachable by links) and kept.

    Documents are linked if their sets of distinct ``words``-word shingles have a Jaccard similarity of
    ``threshold`` or more. Words are separated by ASCII blanks, A-Z count as a-z. A text with fewer
    words is one shingle. A null text or one without words has none and is linked with nothing. ``id``
    must tell rows apart.
    """
    texts = df.select(F.col(id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    signed = texts.select("id", _signatures(words)("text").alias("s")).select("id", "s.*").checkpoint()

    filled = signed.filter("size > 0")
    classes = filled.groupBy("digest").agg(F.min(F.struct("id", "tokens", "nodes")).alias("c"), F.count("*").alias("copies")).select("digest", "copies", "c.*").checkpoint()

    def candidates(nodes: DataFrame, deviations: float = 5) -> DataFrame:
        return _by_node(nodes).mapInArrow(_candidate_groups(threshold, deviations), "node long, id long")

    def linked(groups: DataFrame) -> DataFrame:
        groups = _written(groups.distinct(), "near-duplicate-groups")
        ids = groups.select("id").distinct()
        # An inner join: Spark would move a semi join below the filter and shuffle every text.
        members = possible_matches(texts, ids, "id").join(ids, "id")
        sets = members.select("id", F.arrow_udf(_shingles(words), "binary")("text").alias("shingles"))
        return _by_node(groups.join(sets, "id")).mapInArrow(_exact_links(threshold), "a long, b long")

    nodes, crowded = _branched(classes)
    links = linked(candidates(nodes))
    if crowded is not None:
        links = links.checkpoint()
        crowded = classes.select("id", "tokens").join(crowded, "id").join(connected_components(links), "id", "left")
        crowded = _written(crowded.select("id", "tokens", F.coalesce("component", "id").alias("component")), "crowded-texts")
        # Texts of deep nodes agree in some tokens by choice, so strangers come closer to the limit there.
        groups = candidates(_sharing_rare_shingles(texts, crowded, words)).unionByName(candidates(_deep_trees(crowded), 4))
        links = links.unionByName(linked(groups))

    reached = connected_components(links)
    merged = classes.join(reached, "id", "left").filter("copies > 1 or component is not null").select("digest", F.coalesce("component", "id").alias("component"))
    return (
        signed.select("id", "size", "digest")
        .join(merged, "digest", "left")
        .select(F.col("id").alias(id), F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
        .withColumn("kept", F.col(id) == F.col("component_id"))
    )


def _shingles(words: int) -> Callable:
    def read(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            parts = slices(pa.record_batch([column], ["text"]), "text")
            yield pa.array([s.tobytes() for p in parts for s in shingle_sets(p.column(0), words)], pa.binary())

    return read


def drop_near_duplicates(df: DataFrame, id: str = "doc_id", text: str = "text", words: int = 5, threshold: float = 0.8) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates, and all that have none."""
    dropped = near_duplicate_classes(df, id, text, words, threshold).filter(~F.col("kept")).select(id)
    return df.join(dropped, id, "left_anti")
