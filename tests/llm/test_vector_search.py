"""Vector search: exact where the table is one part, measured against every row where it isn't."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tripyard.llm import vector_search

SCHEMA = "vec_id long, embedding array<double>, score int"


def table(spark, vectors, ids=None):
    rows = [(i, None if v is None else [float(x) for x in v], 1) for i, v in zip(ids or range(len(vectors)), vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def true_nearest(vectors, every, k):
    """{query: [(id, score)]} over all rows, equal scores by id."""
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    out = {}
    for q in range(0, len(vectors), every):
        scores = (units * units[q]).sum(axis=1)
        scores[q] = -2
        out[q] = [(int(i), scores[i]) for i in np.lexsort((np.arange(len(vectors)), -scores.round(12)))[:k]]
    return out


def found(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        assert r["rank"] == len(out.setdefault(r["query_id"], [])) + 1
        out[r["query_id"]].append((r["vec_id"], r["score"]))
    return out


def test_one_part_is_exact_with_copies(spark):
    draw = np.random.default_rng(1)
    vectors = draw.standard_normal((110, 6))
    vectors[30:70] = vectors[3]
    vectors[80] = vectors[3] * 4
    got = found(vector_search.nearest_vectors(table(spark, vectors), k=5, every=10))
    for q, want in true_nearest(vectors, 10, 5).items():
        assert [i for i, _ in got[q]] == [i for i, _ in want]
        assert [s for _, s in got[q]] == pytest.approx([s for _, s in want], abs=1e-14)


@pytest.mark.parametrize("grouped", [False, True])
def test_recall_over_many_parts(spark, grouped):
    draw = np.random.default_rng(2)
    vectors = draw.standard_normal((3000, 24))
    if grouped:
        vectors += 4 * draw.standard_normal((40, 24))[draw.integers(0, 40, 3000)]
        vectors[:1000] = vectors[0] + 0.05 * draw.standard_normal((1000, 24))
    df = table(spark, vectors)
    rows = df.selectExpr("vec_id id", "embedding vector")
    queries = rows.filter("id % 20 = 0")
    index = vector_search.build_index(rows, 24, queries, 5)
    assert len(index.sizes) > 8 and sum(index.sizes) == 3000
    if grouped:
        assert index.visits <= len(index.sizes) // 2
    got = found(index.search(queries, 5))
    want = true_nearest(vectors, 20, 5)
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in near}) for q, near in want.items())
    assert hits >= 0.9 * 5 * len(want)


def test_parts_are_balanced():
    draw = np.random.default_rng(3)
    units = draw.standard_normal((1000, 8))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    graph = vector_search.neighbour_graph(units)
    part = vector_search.balanced_parts(graph, 8)
    assert np.bincount(part, minlength=8).tolist() == [125] * 8
    cut = (part[graph] != part[:, None]).mean()
    assert cut < 0.7  # a random cut parts seven links of eight


def test_rows_without_direction_take_no_part(spark):
    vectors = [[1, 0], None, [], [0, 0], [1, None], [math.nan, 1], [math.inf, 1], [1, 1, 1], [0, 1], [1, 1]]
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], 1) for i, v in enumerate(vectors)]
    got = found(vector_search.nearest_vectors(spark.createDataFrame(rows, SCHEMA), every=1))
    assert {q: [i for i, _ in near] for q, near in got.items()} == {0: [9, 8], 8: [9, 0], 9: [0, 8]}
    assert vector_search.nearest_vectors(spark.createDataFrame(rows[:0], SCHEMA)).count() == 0
    assert vector_search.nearest_vectors(spark.createDataFrame(rows[:1], SCHEMA)).count() == 0
