"""Deal documents into shards of equal bytes that hold similar documents.

A k-d tree over the documents' metadata: the node is cut along the dimension in
which its documents spread widest, at the weighted median of their sizes, until
each leaf has the bytes of one shard. Medians are found by counting bytes in ever
finer ranges, for all nodes of a level at once. Only the counts of these ranges
reach the driver, a fixed number per node.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.numbering import number_rows

SHARDS = 40
#: A cut may be off by this share of a shard.
TOLERANCE = 0.002

_KEY_BITS, _BIN_BITS = 60, 10


def _per_node(values: dict[int, int]) -> Column:
    """The value of each row's node; nodes without one get 0."""
    return F.element_at(F.array(*(F.lit(values.get(n, 0)).cast("long") for n in range(max(values) + 1))), F.col("node") + 1)


def _weighted_medians(points: DataFrame, dimension: dict[int, int], below: dict[int, float], slack: float) -> dict[int, int]:
    """For each node the key in its dimension that has the wanted bytes below it, give or take ``slack``."""
    low = dict.fromkeys(dimension, 0)
    missing, left = dict(below), set(dimension)
    for shift in range(_KEY_BITS - _BIN_BITS, -1, -_BIN_BITS):
        past = F.element_at("keys", _per_node({n: d + 1 for n, d in dimension.items()}).cast("int")) - _per_node(low)
        bins = (
            points.filter(F.col("node").isin(sorted(left)))
            .select("node", "size", F.shiftright(past, shift).alias("bin"))
            .filter(F.col("bin").between(0, (1 << _BIN_BITS) - 1))
            .groupBy("node", "bin")
            .agg(F.sum("size"))
            .collect()
        )
        for n in sorted(left):
            for place, size in sorted((r[1], r[2]) for r in bins if r[0] == n):
                if size > missing[n]:
                    low[n] += place << shift
                    break
                missing[n] -= size
            if size <= slack or not shift:
                low[n] += (missing[n] > size / 2) << shift  # the nearer side of the last range
                left.discard(n)
        if not left:
            break
    return low


def kd_shards(points: DataFrame, dimensions: list[str], size: str, id: str, text_hash: str, shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) so that all shards have about the same sum of ``size``.

    ``dimensions`` are numbers from 0 to 1; null counts as 0. Rows with equal values are cut by
    ``text_hash``, which keeps copies together, then by ``id``, so no group is too large to cut.
    """
    near = F.shiftright(F.xxhash64(text_hash), 44).bitwiseAND((1 << 20) - 1) * (1 << 20) + F.shiftright(F.xxhash64(id), 44).bitwiseAND((1 << 20) - 1)
    key = lambda d: F.floor(F.coalesce(F.col(d), F.lit(0.0)) * ((1 << 20) - 1)) * (1 << 40) + near
    rows = points.select("*", F.array(*map(key, dimensions)).alias("keys"), F.lit(0).alias("node")).checkpoint()
    nodes = {0: shards}  # first shard of a node and how many it will become
    while any(k > 1 for k in nodes.values()):
        spread = lambda d: (F.max(d) - F.min(d)).alias(d)
        found = {r["node"]: r for r in rows.groupBy("node").agg(F.sum(size).alias("_bytes"), *map(spread, dimensions)).collect()}
        open_ = {n: k for n, k in nodes.items() if k > 1 and n in found}
        if not open_:
            break
        widest = {n: max(range(len(dimensions)), key=lambda d: found[n][dimensions[d]] or 0) for n in open_}
        wanted = {n: found[n]["_bytes"] * (k // 2) / k for n, k in open_.items()}
        total = sum(r["_bytes"] for r in found.values())
        cuts = _weighted_medians(rows, widest, wanted, TOLERANCE * total / shards)
        own = F.element_at("keys", F.greatest(_per_node({n: d + 1 for n, d in widest.items()}), F.lit(1)).cast("int"))
        right = F.col("node").isin(sorted(open_)) & (own >= _per_node(cuts))
        rows = rows.withColumn("node", F.when(right, F.col("node") + _per_node({n: k // 2 for n, k in open_.items()}).cast("int")).otherwise(F.col("node"))).checkpoint()
        nodes = {m: x for n, k in nodes.items() for m, x in (((n, k // 2), (n + k // 2, k - k // 2)) if k > 1 else ((n, k),))}
    return rows.drop("keys").withColumnRenamed("node", "shard")


def shard_report(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Per document: its bytes, its shard and its place there.

    The metadata are source, language and length. All documents with equal texts count as having the metadata
    of the one with the smallest id, so they share a shard unless a border of shards falls among them. A null
    text counts as empty; each text has 16 bytes of overhead. Equal documents get places of their own.
    """
    text = F.col("text").cast("string")
    part = lambda c: (F.pmod(F.xxhash64(c), F.lit(1 << 20)) / float(1 << 20)).alias(f"_{c}")
    points = documents.select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        part("source"),
        part("lang"),
        (F.log2(F.coalesce(F.octet_length(text), F.lit(0)) + 16) / 40).alias("_length"),
        F.xxhash64(F.coalesce(text, F.lit(""))).alias("_text"),
    ).checkpoint()
    first = points.groupBy("_text").agg(F.count("*").alias("_copies"), F.min(F.struct("doc_id", "_source", "_lang")).alias("_first")).filter("_copies > 1")
    # Texts without copies have no row in the other table, so most rows keep their own metadata.
    shared = points.join(first.select("_text", "_first"), "_text", "left")
    shared = shared.withColumns({c: F.when(F.col("_first").isNull(), F.col(c)).otherwise(F.col(f"_first.{c}")) for c in ("_source", "_lang")}).drop("_first")
    dealt = kd_shards(shared, ["_source", "_lang", "_length"], "size", "doc_id", "_text", shards).checkpoint()
    placed = number_rows(dealt, "shard", ["doc_id", "text_crc32"], "slot")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))
