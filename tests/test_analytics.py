"""Approximate, random and iterative analytics checked against brute force on the test tables."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripyard.functions.parsing import blank_to_null, parsed_landing
from tripyard.plans import landing_reports as lr
from tripyard.plans import products, yellow
from tripyard.schemas import LANDING_COLUMNS


@pytest.fixture(scope="module")
def landing(spark, sf_mid):
    return spark.read.parquet(f"{sf_mid}/landing_trips.parquet").cache()


@pytest.fixture(scope="module")
def parsed(landing):
    return parsed_landing(landing).collect()


def test_components_match_union_find(spark, parsed):
    # Made-up extra edges: an isolated pair and a self loop, so there is more than one component.
    extra = [(900, 901), (905, 905)]
    pairs = [
        (r["pickup_zone_id"], r["dropoff_zone_id"])
        for r in parsed
        if r["pickup_zone_id"] is not None and r["dropoff_zone_id"] is not None
    ] + extra
    parent: dict[int, int] = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for z in list(parent):
        members[find(z)].append(z)
    want = {z: min(g) for g in members.values() for z in g}
    from tripyard.operators.graph import connected_components, weighted_edges

    df = spark.createDataFrame(pairs, "src int, dst int")
    got = {r["node"]: r["comp"] for r in connected_components(weighted_edges(df, "src", "dst")).collect()}
    assert got == want


def test_sample_is_repeatable_and_sized(spark, landing):
    rows = landing.select(*LANDING_COLUMNS)
    n = rows.count()
    a = lr.sample_rows(rows, 0.01, 7)
    b = lr.sample_rows(rows.repartition(13), 0.01, 7)
    ka = sorted(map(tuple, a.select("file_name", "pickup_time", "fare").collect()), key=str)
    kb = sorted(map(tuple, b.select("file_name", "pickup_time", "fare").collect()), key=str)
    assert ka == kb
    size = len(ka)
    assert abs(size - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)
    other = lr.sample_rows(rows, 0.01, 8).count()
    assert other != size or sorted(map(tuple, lr.sample_rows(rows, 0.01, 8).select("fare").collect()), key=str) != ka


def test_uniform_split_deciles(spark, landing):
    rows = lr.uniform_split(landing.select(*LANDING_COLUMNS), -1.0, 1.0, 42)
    us = [r["u"] for r in rows.select("u").collect()]
    n = len(us)
    assert all(-1.0 <= u < 1.0 for u in us)
    counts = Counter(min(9, int((u + 1.0) / 0.2)) for u in us)
    for k in range(10):
        assert abs(counts[k] / n - 0.1) <= 4 * math.sqrt(0.09 / n)


def test_category_products_are_real_pairs(spark, sf_mid):
    cats = spark.read.parquet(f"{sf_mid}/product_categories.parquet")
    prods = spark.read.parquet(f"{sf_mid}/catalog_products.parquet")
    pairs = Counter(tuple(r) for r in products.category_product_pairs(cats, prods).collect())
    got = Counter(tuple(r) for r in products.category_products(cats, prods).collect())
    assert sum(got.values()) == min(20, sum(pairs.values()))
    assert all(pairs[k] >= v for k, v in got.items())


def test_models_meet_quality_bars(spark, sf_mid):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    tips = yellow.run_tip_probability_model(spark, sf_mid).cache()
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_tip", labelCol="tipped").evaluate(tips)
    means = tips.agg(F.avg("p_tip"), F.avg("tipped")).first()
    assert auc >= 0.8 and abs(means[0] - means[1]) <= 0.05
    assert tips.filter((F.col("p_tip") < 0) | (F.col("p_tip") > 1)).count() == 0
    fares = yellow.run_fare_regression_model(spark, sf_mid).select("fare_amount", "predicted_fare").collect()
    y = np.array([r[0] for r in fares])
    yhat = np.array([r[1] for r in fares])
    assert 1 - ((y - yhat) ** 2).sum() / ((y - y.mean()) ** 2).sum() >= 0.8


def test_table_sample_keeps_repeats_independently_and_ignores_split(spark, sf_mid):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256k")
    try:
        small_splits = sorted(map(str, lr.run_sample_landing_trips(spark, sf_mid).collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    big_splits = lr.run_sample_landing_trips(spark, sf_mid)
    assert big_splits.columns == list(LANDING_COLUMNS)
    assert sorted(map(str, big_splits.collect())) == small_splits


def test_category_paths_of_deep_chains_and_cycles(spark):
    from tripyard.plans.products import category_paths

    deep = [(i, i - 1 if i > 1 else None, f"c{i}") for i in range(1, 131)]
    cycle = [(200, 201, "a"), (201, 202, "b"), (202, 201, "c"), (203, 999, "lost")]
    rows = spark.createDataFrame(deep + cycle, "productcategoryid int, parentproductcategoryid int, name string")
    got = {r["productcategoryid"]: (r["root_id"], r["depth"], r["path"]) for r in category_paths(rows).collect()}
    assert got[130] == (1, 129, " > ".join(f"c{i}" for i in range(1, 131)))
    assert got[200] == (202, 2, "c > b > a") and got[202] == (201, 1, "b > c") and got[203] == (203, 0, "lost")


def test_sample_is_the_same_however_rows_are_stored(spark):
    from tripyard.plans.landing_reports import sample_rows

    rows = spark.range(3000).selectExpr("id % 700 as a", "'x' as b")
    first = sorted(map(tuple, sample_rows(rows, 0.1).collect()))
    assert first == sorted(map(tuple, sample_rows(rows.orderBy("a").repartition(7), 0.1).collect()))
    assert 200 < len(first) < 400


def test_unfinished_graph_loops_fail(spark):
    from tripyard.operators.graph import connected_components

    chain = spark.range(60).selectExpr("id * 7 % 61 as src", "(id + 1) * 7 % 61 as dst")
    with pytest.raises(RuntimeError):
        connected_components(chain, max_iter=1)
