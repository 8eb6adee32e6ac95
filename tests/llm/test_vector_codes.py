"""Codes of vectors against a plain version in Python's own integers."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from tripyard.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, n int"


def plain_codes(rows, parts=8, entries=16, rounds=6, scale=4096):
    """{id: (code, error)} and the flat codebooks."""
    kept = sorted((i, [math.floor(x * scale) for x in v]) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = {i: [tuple(v[p * width : (p + 1) * width]) for p in range(parts)] for i, v in kept}
    books = [[cut[i][p] for i, _ in kept[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), e) for e, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for c in cut.values():
                members.setdefault(nearest(c[p], book)[1], []).append(c[p])
            for e, found in members.items():
                book[e] = tuple(sum(column) // len(found) for column in zip(*found))
    codes = {}
    for i, c in cut.items():
        best = [nearest(part, book) for part, book in zip(c, books)]
        codes[i] = "".join(f"{e:02x}" for _, e in best), sum(d for d, _ in best)
    return codes, [x for book in books for entry in book for x in entry]


def made_vectors(n, dims, seed=3):
    draw = random.Random(seed)
    return [[draw.randrange(-512, 512) / 512 for _ in range(dims)] for _ in range(n)]


@pytest.mark.parametrize("dims", [8, 24])
def test_equals_plain_version(spark, dims):
    vectors = made_vectors(300, dims)
    vectors[7:12] = [None, [None] * dims, [math.nan] * dims, [math.inf] * dims, []]
    vectors[20:30] = [vectors[1]] * 10
    vectors[40] = [0.0] * dims
    # Clashing columns "code" and "n" must not matter.
    rows = [(i, v, None if i % 7 == 0 else i % 3, "x", 1) for i, v in enumerate(vectors)]
    got = vector_codes.code_report(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    codes, books = plain_codes(list(enumerate(vectors)))
    assert {r["vec_id"]: (r["code"], r["error"]) for r in got} == codes
    labels = {i: label for i, _, label, _, _ in rows}
    for r in got:
        assert r["label_error"] == sum(e for i, (_, e) in codes.items() if labels[i] == labels[r["vec_id"]])
    assert {r["codebooks_sha256"] for r in got} == {hashlib.sha256(",".join(map(str, books)).encode()).hexdigest()}


def test_very_large_components_stay_exact(spark):
    vectors = [[x * 2.0**40 for x in v] for v in made_vectors(40, 8)]
    got = vector_codes.compress_vectors(spark.createDataFrame([(i, v, 0, "", 0) for i, v in enumerate(vectors)], SCHEMA))
    codes, books = plain_codes(list(enumerate(vectors)))
    assert {r["id"]: r["code"].hex() for r in got.codes.collect()} == {i: c for i, (c, _) in codes.items()}
    assert got.codebooks.ravel().tolist() == books


def test_few_and_no_rows(spark):
    few = spark.createDataFrame([(i, v, None, "", 0) for i, v in enumerate(made_vectors(3, 16))], SCHEMA)
    assert [r["error"] for r in vector_codes.code_report(few).collect()] == [0, 0, 0]
    assert vector_codes.code_report(few.limit(0)).count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.compress_vectors(few, parts=5)
