"""Fastest routes against a plain shortest-path run, deliveries against a plain walk over the arrivals."""

from __future__ import annotations

import datetime as dt
import os
import random
import shutil
import statistics
import tempfile

import pytest
from pyspark.sql import functions as F
from tripyard.operators.graph import shortest_paths
from tripyard.operators.intervals import after_quiet_spells
from tripyard.schemas import LANDING_CSV_COLUMNS
from tripyard.streaming.landing import read_deliveries, run_until_caught_up, start_arrival_stream


def plain_paths(edges):
    cost = dict(edges)
    nodes = {n for pair in edges for n in pair}
    for k in nodes:
        for a in nodes:
            for b in nodes:
                if a != b and (a, k) in cost and (k, b) in cost and cost[a, k] + cost[k, b] < cost.get((a, b), float("inf")):
                    cost[a, b] = cost[a, k] + cost[k, b]
    return cost


def check_routes(rows, edges):
    assert {(a, b): c for a, b, c, _ in rows} == plain_paths(edges)
    for a, b, c, path in rows:
        assert (path[0], path[-1]) == (a, b) and sum(edges[step] for step in zip(path, path[1:])) == c


def test_paths_of_a_made_graph(spark):
    draw = random.Random(4)
    edges = {(a, b): draw.randrange(1, 100) / 2 for a in range(25) for b in range(25) if a != b and draw.random() < 0.12}
    edges |= {(100 + i, 101 + i): 1.0 for i in range(8)}
    df = spark.createDataFrame([(a, b, c) for (a, b), c in edges.items()], "src int, dst int, cost double")
    check_routes([tuple(r) for r in shortest_paths(df).collect()], edges)
    with pytest.raises(RuntimeError, match="improve"):
        shortest_paths(df.filter("src >= 100"), max_rounds=3)
    assert shortest_paths(df.limit(0)).count() == 0


def plain_runs(instants, gap):
    out, first, last = {}, None, None
    for at in sorted(instants):
        if last is None or at - last >= gap:
            first = at
        out[at], last = first, at
    return out


def test_runs_of_instants(spark):
    draw = random.Random(5)
    instants = {dt.datetime(2020, 1, 1) + dt.timedelta(minutes=30 * draw.randrange(48 * 30)) for _ in range(250)} | {dt.datetime(2020, 3, 1), dt.datetime(2020, 3, 1, 6), dt.datetime(2020, 3, 1, 11, 59, 59)}
    df = spark.createDataFrame([(t,) for t in instants] * 2, "t timestamp_ntz")
    got = after_quiet_spells(df, "t", F.expr("INTERVAL 6 HOURS")).collect()
    assert {r["t"]: r["first_at"] for r in got} == plain_runs(instants, dt.timedelta(hours=6)) and len(got) == len(instants)


@pytest.mark.parametrize("files_per_batch", [1, 50])
def test_deliveries_survive_restarts(spark, files_per_batch):
    """Made-up landing files; some arrive while the job is down, one closes a gap later."""
    work = tempfile.mkdtemp(prefix="run-deliveries-", dir="/tmp")
    os.mkdir(f"{work}/in")
    start = dt.datetime(2020, 5, 1, tzinfo=dt.timezone.utc)
    hours = [0, 1, 6.5, 20, 26, 31.9, 80, 13]
    for n, h in enumerate(hours):
        with open(f"{work}/new.csv", "w", encoding="utf-8") as f:
            f.write(",".join(LANDING_CSV_COLUMNS) + "\n" + "V,1,2,3,2020-01-01,2020-01-01,1,1,1,x\n" * (n + 1))
        at = (start + dt.timedelta(hours=h)).timestamp()
        os.utime(f"{work}/new.csv", (at, at))
        shutil.move(f"{work}/new.csv", f"{work}/in/{n}.csv")
        if n % 3 == 2 or n == len(hours) - 1:
            run_until_caught_up(start_arrival_stream(spark, f"{work}/in", f"{work}/out", f"{work}/checkpoint", files_per_batch))
    rows = read_deliveries(spark, f"{work}/out").orderBy("first_landed").collect()
    hour = lambda t: (t - start.replace(tzinfo=None)).total_seconds() / 3600
    assert [(hour(r["first_landed"]), hour(r["last_landed"]), r["files"], r["landed_rows"]) for r in rows] == [(0, 6.5, 3, 6), (13, 13, 1, 8), (20, 20, 1, 4), (26, 31.9, 2, 11), (80, 80, 1, 7)]
