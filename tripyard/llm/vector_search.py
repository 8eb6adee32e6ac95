"""Nearest vectors by cosine, looked for only in the partitions where a small classifier expects them.

Fit, on a bounded sample: link every sampled vector to its nearest ones, cut this graph into parts of
equal size with few cut links, and train a classifier to tell from a vector in which parts its
neighbours lie. Then every row of the table goes to its most probable part, and a query is compared
with all rows of its most probable parts.

How many parts a query needs depends on the data: few if vectors form groups, most if they point in
random directions. So the true neighbours of some queries are found by comparing these with every row,
and queries visit as many parts as it takes to find the wanted share of them.

Parts are cut into blocks of rows. A task holds one block and streams the queries past it, so its
memory doesn't grow with the table, whatever share of the rows lies in one part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.llm.vectors import matrix, usable_vectors
from tripyard.session import new_work_dir

#: Rows that the parts and the classifier are learned from, at most, and links of each in the graph.
SAMPLE, LINKS = 8192, 10
#: Parts at most, and the sampled rows that each needs at least.
PARTS, ROWS_A_PART = 64, 64
#: Queries whose true neighbours set the number of parts to visit, and the share to be found of these.
TRIALS, RECALL = 400, 0.95
#: Components in a block of rows (32 MB as doubles), and scores computed at once.
BLOCK_VALUES, SCORES = 1 << 22, 1 << 21

_STEPS, _RATE = 200, 0.05


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def neighbour_graph(units: np.ndarray, links: int = LINKS) -> np.ndarray:
    """For each row the places of its ``links`` nearest other rows."""
    links = min(links, len(units) - 1)
    found = []
    for at in range(0, len(units), 256):
        near = units[at : at + 256] @ units.T
        near[np.arange(len(near)), at + np.arange(len(near))] = -np.inf
        found.append(np.argpartition(-near, links - 1, axis=1)[:, :links])
    return np.concatenate(found)


def balanced_parts(graph: np.ndarray, parts: int, seed: int = 0) -> np.ndarray:
    """A part for each node: as equal in size as halving allows, with few links between parts.

    Every half is cut again until there are ``parts``, a power of two. A cut follows the slowest way in
    which values spread over the links: start with random ones, let each node take its neighbours' mean
    again and again, and split at the median.
    """
    part = np.zeros(len(graph), np.int64)
    draw = np.random.default_rng(seed)
    count = 1
    while count < parts:
        inside = part[graph] == part[:, None]
        degree = inside.sum(axis=1) + 1
        value = draw.standard_normal(len(graph))
        for _ in range(60):
            value = (value + (value[graph] * inside).sum(axis=1)) / degree
            value -= (np.bincount(part, value, count) / np.bincount(part, minlength=count))[part]
            value /= np.sqrt(np.bincount(part, value**2, count) + 1e-300)[part]
        order = np.lexsort((value, part))
        sizes = np.bincount(part, minlength=count)
        place = np.empty(len(graph), np.int64)
        place[order] = np.arange(len(graph)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        part = 2 * part + (place >= sizes[part] // 2)
        count *= 2
    return part


def train_router(units: np.ndarray, graph: np.ndarray, part: np.ndarray, parts: int) -> np.ndarray:
    """Weights (components and a constant, by part) of a logistic model for the part of a vector's neighbours."""
    target = np.zeros((len(units), parts), np.float32)
    np.add.at(target, (np.arange(len(units))[:, None], part[graph]), 1)
    np.add.at(target, (np.arange(len(units)), part), 1)
    target /= target.sum(axis=1, keepdims=True)
    x = np.c_[units * np.sqrt(units.shape[1]), np.ones(len(units))].astype(np.float32)
    weights = np.zeros((x.shape[1], parts), np.float32)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, _STEPS + 1):
        scores = x @ weights
        likely = np.exp(scores - scores.max(axis=1, keepdims=True))
        slope = x.T @ (likely / likely.sum(axis=1, keepdims=True) - target) / len(x) + 1e-4 * weights
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope**2 - square)
        weights -= _RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights[:-1] *= np.sqrt(units.shape[1])
    return weights.astype(float)


def _parts_by_chance(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """All parts for each vector, the most probable first."""
    return np.argsort(-(_unit(vectors) @ weights[:-1] + weights[-1]), axis=1, kind="stable")


class _Block:
    """Rows to compare queries with. Of equal vectors only the ``k`` + 1 smallest ids are kept; no query needs more."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        # Equal vectors have equal sums of weighted components, so sorting by these brings them together.
        order = np.lexsort((ids, (vectors * np.sqrt(np.arange(2, vectors.shape[1] + 2))).sum(axis=1)))
        ids, vectors = ids[order], vectors[order]
        new = np.ones(len(ids), bool)
        new[1:] = (vectors[1:] != vectors[:-1]).any(axis=1)
        starts = np.flatnonzero(new)
        kept = np.arange(len(ids)) - starts[np.cumsum(new) - 1] <= k
        self.k, self.ids, self.vectors = k, ids[kept], vectors[kept]
        self.norms = np.linalg.norm(self.vectors, axis=1)
        self.units = self.vectors / self.norms[:, None]

    def nearest(self, ids: np.ndarray, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(query, id, score) of the ``k`` nearest rows of each query, other than itself."""
        step = max(1, SCORES // max(1, len(self.ids)))
        norms = np.linalg.norm(vectors, axis=1)
        for at in range(0, len(ids), step):
            part, own, own_norms = vectors[at : at + step], ids[at : at + step], norms[at : at + step]
            scores = (part / own_norms[:, None]) @ self.units.T
            scores[own[:, None] == self.ids[None, :]] = -np.inf
            if scores.shape[1] > self.k:
                least = np.partition(scores, -self.k, axis=1)[:, -self.k]
            else:
                least = np.full(len(own), -2.0)
            # Sums in a matrix product depend on their place; a row's own product doesn't, so equal vectors tie.
            query, row = np.nonzero(scores >= np.maximum(least, -2)[:, None] - 1e-9)
            exact = np.concatenate(
                [(part[q] * self.vectors[r]).sum(axis=1) / (own_norms[q] * self.norms[r]) for q, r in _pieces(query, row, part.shape[1])]
                or [np.zeros(0)]
            )
            order = np.lexsort((self.ids[row], -exact, query))
            query, row, exact = query[order], row[order], exact[order]
            first = np.searchsorted(query, query)
            best = np.arange(len(query)) - first < self.k
            yield own[query[best]], self.ids[row[best]], exact[best]


def _pieces(query: np.ndarray, row: np.ndarray, dims: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    size = max(1, BLOCK_VALUES // dims)
    for at in range(0, len(query), size):
        yield query[at : at + size], row[at : at + size]


_FOUND = "query_id long, vec_id long, score double"


def _batch(query: np.ndarray, row: np.ndarray, score: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(query, pa.int64()), pa.array(row, pa.int64()), pa.array(score, pa.float64())], ["query_id", "vec_id", "score"])


def _compare_blocks(batches: Iterator[pa.RecordBatch], dims: int, k: int) -> Iterator[pa.RecordBatch]:
    """Results of each query with its block. Rows come sorted by block, those to compare with before the queries."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    at, block = None, None
    for batch in batches:
        places = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("part", "block", "is_query")], axis=1).astype(np.int64)
        borders = np.flatnonzero(np.r_[True, (places[1:] != places[:-1]).any(axis=1), True])
        for start, end in zip(borders[:-1], borders[1:]):
            part, number, is_query = places[start]
            rows = batch.slice(start, end - start)
            ids, vectors = rows.column("id").to_numpy(), matrix(rows.column("vector"), dims)
            if (part, number) != at:
                at, held, block = (part, number), [], None
            if not is_query:
                held.append((ids, vectors))
                continue
            if block is None and held:
                block = _Block(np.concatenate([i for i, _ in held]), np.concatenate([v for _, v in held]), k)
                held = []
            if block is not None:
                yield from (_batch(*found) for found in block.nearest(ids, vectors))


def _best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each query with their rank."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


@dataclass
class VectorIndex:
    """Every row with its part, the router's weights, rows per part and the number of parts a query visits."""

    rows: DataFrame
    dims: int
    weights: np.ndarray
    sizes: list[int]
    visits: int

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """query_id, rank (from 1), vec_id and score (cosine) of the ``k`` nearest rows found for each of ``queries`` (id, vector).

        A query visits its most probable parts, and more of them where these hold fewer than ``k`` other rows.
        A row with the query's own id isn't compared. Equally near rows rank by id.
        """
        dims, weights, sizes, visits = self.dims, self.weights, np.array(self.sizes), self.visits

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                chosen = []
                for order in _parts_by_chance(matrix(batch.column("vector"), dims), weights) if batch.num_rows else []:
                    enough = int(np.searchsorted(np.cumsum(sizes[order]), k + 1)) + 1
                    chosen.append(order[: max(visits, enough)].tolist())
                yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("vector"), pa.array(chosen, pa.list_(pa.int32()))], ["id", "vector", "parts"])

        size = max(1, BLOCK_VALUES // max(1, dims))
        blocks = F.element_at(F.array(*[F.lit(max(1, -(-n // size))) for n in self.sizes]), F.col("part") + 1)
        routed = (
            queries.mapInArrow(route, "id long, vector array<double>, parts array<int>")
            .select("id", "vector", F.explode("parts").alias("part"))
            .select("part", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"), F.lit(1).alias("is_query"), "id", "vector")
        )
        rows = self.rows.select("part", F.pmod(F.xxhash64("id"), blocks).cast("int").alias("block"), F.lit(0).alias("is_query"), "id", "vector")
        found = (
            rows.unionByName(routed)
            .repartition("part", "block")
            .sortWithinPartitions("part", "block", "is_query")
            .mapInArrow(lambda batches: _compare_blocks(batches, dims, k), _FOUND)
        )
        return _best(found, k).select("query_id", "rank", "vec_id", "score")


def _share(n: int, of: int) -> Column:
    """True for about ``n`` rows out of ``of``, chosen by their ids."""
    return F.pmod(F.xxhash64("id"), F.lit(1 << 40)) < int((1 << 40) * min(1.0, n / max(1, of)))


def _bounded(rows: DataFrame, n: int, of: int) -> tuple[np.ndarray, np.ndarray]:
    found = rows.filter(_share(n, of)).orderBy(F.xxhash64("id"), "id").limit(n).collect()
    return np.array([r["id"] for r in found], np.int64), np.array([r["vector"] for r in found], float)


def build_index(rows: DataFrame, dims: int, queries: DataFrame, k: int, recall: float = RECALL) -> VectorIndex:
    """Index all ``rows`` (id, vector), so that like ``queries`` find ``recall`` of their ``k`` nearest."""
    spark = rows.sparkSession
    n = rows.count()
    _, sample = _bounded(rows, SAMPLE, n)
    parts = 1 << max(0, min(PARTS, len(sample) // ROWS_A_PART).bit_length() - 1)
    if parts > 1:
        units = _unit(sample)
        graph = neighbour_graph(units)
        weights = train_router(units, graph, balanced_parts(graph, parts), parts)
    else:
        weights = np.zeros((dims + 1, 1))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = _parts_by_chance(matrix(batch.column("vector"), dims), weights)[:, 0] if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("vector"), pa.array(part, pa.int32())], ["id", "vector", "part"])

    schema = "id long, vector array<double>, part int"
    path = new_work_dir(spark, "vector-index")
    rows.mapInArrow(place, schema).write.parquet(path)
    placed = spark.read.schema(schema).parquet(path)
    sizes = [0] * parts
    for r in placed.groupBy("part").count().collect():
        sizes[r["part"]] = r["count"]
    visits = _parts_to_visit(placed, dims, weights, *_bounded(queries, TRIALS, queries.count()), k, recall) if parts > 1 else 1
    return VectorIndex(placed, dims, weights, sizes, visits)


def _parts_to_visit(placed: DataFrame, dims: int, weights: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int, recall: float) -> int:
    """How many parts, most probable first, hold the share ``recall`` of the given queries' true neighbours."""
    if not len(ids):
        return 1

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                block = _Block(batch.column("id").to_numpy(), matrix(batch.column("vector"), dims), k)
                yield from (_batch(*found) for found in block.nearest(ids, vectors))

    nearest = _best(placed.select("id", "vector").mapInArrow(compare, _FOUND), k)
    true = nearest.join(placed.select(F.col("id").alias("vec_id"), "part"), "vec_id").select("query_id", "part").collect()
    ranks = np.argsort(_parts_by_chance(vectors, weights), axis=1)
    row = {i: at for at, i in enumerate(ids.tolist())}
    needed = np.sort([ranks[row[r["query_id"]], r["part"]] for r in true])
    return int(needed[int(np.ceil(recall * len(needed))) - 1]) + 1 if len(needed) else 1


def nearest_vectors(vectors: DataFrame, k: int = 5, every: int = 50, id: str = "vec_id", vector: str = "embedding", recall: float = RECALL) -> DataFrame:
    """The ``k`` nearest rows found for each row whose id is divisible by ``every``: query_id, rank, vec_id, score.

    Every other row is a candidate. About ``recall`` of the true nearest rows are found; scores are exact
    cosines. Rows that :func:`~tripyard.llm.vectors.usable_vectors` leaves out take no part, nor do
    zero vectors and null ids. Ids are whole numbers and tell rows apart. A table with fewer other rows
    than ``k`` gives them all; an empty table gives no rows. Other columns are ignored.
    """
    rows, dims = usable_vectors(vectors, vector, id=F.col(id).cast("long"))
    rows = rows.filter(F.col("id").isNotNull() & F.exists("vector", lambda x: x != 0))
    queries = rows.filter(F.col("id") % every == 0)
    return build_index(rows, dims, queries, k, recall).search(queries, k)
