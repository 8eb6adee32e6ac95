"""Vectors in a few bytes each: parts of every vector are replaced by the nearest entry of a codebook.

Components are scaled to whole numbers, so only so many different values stand in a dimension. Rows
are taken in blocks, each with a dictionary per dimension: its distinct values and every row's place
among them. To compare a block with a codebook, the squared differences of the distinct values to all
entries are tabulated; a part's distance is then a sum of looked-up numbers.

Each round of the fit is one pass over the table that returns counts and sums per entry. Nothing is
shuffled but these, and the codebooks are all that the Spark driver holds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.llm.vectors import matrix, usable_vectors
from tripyard.session import new_work_dir

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096

#: Components in one block, which bounds a task's memory.
BLOCK_VALUES = 1 << 20
#: Whole numbers up to here have squared distances that 64 bits hold; Python's integers serve beyond.
PLAIN = 1 << 26


@dataclass
class VectorCodes:
    """``codes`` has id, label, code (one byte per part) and error; ``codebooks`` is indexed by part, entry, position."""

    codes: DataFrame
    codebooks: np.ndarray


def _whole(values: np.ndarray) -> np.ndarray:
    """Doubles without fraction as 64-bit integers, or as Python's where these could overflow later."""
    if np.abs(values).max(initial=0) <= PLAIN:
        return values.astype(np.int64)
    return np.array([int(v) for v in values.ravel()], object).reshape(values.shape)


class _Block:
    """Some rows with a dictionary per dimension."""

    def __init__(self, rows: pa.RecordBatch, dims: int, scale: int):
        self.rows = rows
        scaled = np.floor(matrix(rows.column("vector"), dims) * scale)
        found = [np.unique(column, return_inverse=True) for column in scaled.T]
        self.distinct = [_whole(values) for values, _ in found]
        self.places = [places for _, places in found]

    def nearest(self, codebooks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Per part: every row's nearest entry, the first of equally near ones, and the squared distance to it."""
        width = codebooks.shape[2]
        for p, entries in enumerate(codebooks):
            distance = 0
            for i in range(width):
                table = (self.distinct[p * width + i][:, None] - entries[None, :, i]) ** 2
                distance = distance + table[self.places[p * width + i]]
            entry = distance.argmin(axis=1)
            yield entry, distance[np.arange(len(entry)), entry]

    def numbers(self, dimension: int) -> np.ndarray:
        return self.distinct[dimension][self.places[dimension]]


def _blocks(batches: Iterator[pa.RecordBatch], dims: int, scale: int) -> Iterator[_Block]:
    rows = max(1, BLOCK_VALUES // dims)
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield _Block(batch.slice(at, rows), dims, scale)


def _entry_sums(blocks: Iterator[_Block], codebooks: np.ndarray) -> pa.RecordBatch:
    """One row per part, entry and position: how many parts chose the entry, and the sum of their numbers there."""
    parts, entries, width = codebooks.shape
    counts, sums = np.zeros((parts, entries), np.int64), np.zeros(codebooks.shape, object)
    for block in blocks:
        for p, (entry, _) in enumerate(block.nearest(codebooks)):
            counts[p] += np.bincount(entry, minlength=entries)
            numbers = np.stack([block.numbers(p * width + i) for i in range(width)], axis=1)
            for e in np.unique(entry):
                sums[p, e] += numbers[entry == e].sum(axis=0)
    columns = [pa.array(c, pa.int32()) for c in np.indices(codebooks.shape).reshape(3, -1)]
    columns.append(pa.array(np.repeat(counts, width), pa.int64()))
    columns.append(pa.array([Decimal(int(s)) for s in sums.ravel()], pa.decimal128(38, 0)))
    return pa.RecordBatch.from_arrays(columns, ["part", "entry", "position", "n", "total"])


def _codes(block: _Block, codebooks: np.ndarray) -> pa.RecordBatch:
    found = list(block.nearest(codebooks))
    codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
    errors = [int(e) if e < 1 << 63 else None for e in sum(distance for _, distance in found)]
    columns = [block.rows.column("id"), block.rows.column("label"), pa.array([c.tobytes() for c in codes]), pa.array(errors, pa.int64())]
    return pa.RecordBatch.from_arrays(columns, ["id", "label", "code", "error"])


def compress_vectors(
    vectors: DataFrame,
    id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
    scale: int = SCALE,
) -> VectorCodes:
    """Learn a codebook of ``entries`` (256 at most) for each part of the vectors and encode every vector.

    A component becomes the whole number at or below ``scale`` times its value. A codebook starts with
    the parts of the smallest ids. Each round assigns every part to its nearest entry, the first of equally
    near ones, and moves the entry to the mean of its parts, rounded down. Entries without parts stay.

    Rows that :func:`~tripyard.llm.vectors.usable_vectors` leaves out get no code. Fewer rows than
    ``entries`` give shorter codebooks; no rows give none and an empty table. Repeated rows each get
    their code. A null id comes last. An error beyond 64 bits is null. Other columns are ignored.
    A length that doesn't divide into ``parts`` raises ``ValueError``.
    """
    if not 0 < entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    spark = vectors.sparkSession
    rows, dims = usable_vectors(vectors, vector, id=id, label=label)
    if dims % parts:
        raise ValueError(f"vectors of {dims} components don't divide into {parts} equal parts")
    schema = T.StructType([rows.schema["id"], rows.schema["label"]]).add("code", T.BinaryType()).add("error", T.LongType())
    if not dims:
        return VectorCodes(spark.createDataFrame([], schema), np.zeros((parts, 0, 0), np.int64))

    first = [r["vector"] for r in rows.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).collect()]
    codebooks = _whole(np.floor(np.array(first) * scale)).reshape(len(first), parts, -1).swapaxes(0, 1)
    for _ in range(rounds):
        codebooks = _moved(rows, dims, scale, codebooks)

    path = new_work_dir(spark, "vector-codes")
    final = codebooks
    rows.mapInArrow(lambda batches: (_codes(b, final) for b in _blocks(batches, dims, scale)), schema).write.parquet(path)
    return VectorCodes(spark.read.schema(schema).parquet(path), final)


def _moved(rows: DataFrame, dims: int, scale: int, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks after one round."""
    sums = (
        rows.mapInArrow(
            lambda batches: iter([_entry_sums(_blocks(batches, dims, scale), codebooks)]),
            "part int, entry int, position int, n long, total decimal(38, 0)",
        )
        .groupBy("part", "entry", "position")
        .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        .filter("n > 0")
    )
    moved = codebooks.copy()
    for r in sums.collect():
        moved[r["part"], r["entry"], r["position"]] = int(r["total"]) // r["n"]
    return moved


def code_report(vectors: DataFrame) -> DataFrame:
    """vec_id, code (two hex digits per part), error, label_error (over all rows of the label) and a digest of the codebooks."""
    result = compress_vectors(vectors)
    digest = hashlib.sha256(",".join(str(v) for v in result.codebooks.ravel()).encode()).hexdigest()
    sums = result.codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return result.codes.join(sums, F.col("label").eqNullSafe(F.col("_label"))).select(
        F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
