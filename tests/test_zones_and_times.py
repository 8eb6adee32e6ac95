"""Zone backfill, peaks, recent fares and the demand forecast against plain versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from rowcheck import assert_same_rows, duck_for
from tripyard.operators.intervals import daily_peaks
from tripyard.operators.spatial import locate_points
from tripyard.plans import landing_times, yellow, yellow_zones

POLYGONS = "polygon_id long, location_id long, boundary array<struct<longitude double, latitude double>>"


def holds(boundary, x, y):
    """Even-odd rule in exact fractions of the numbers' decimal texts, the boundary included."""
    if len(boundary) < 3 or any(p is None or None in p for p in boundary):
        return False
    exact = lambda v: Fraction(repr(v))
    points = [(exact(a), exact(b)) for a, b in boundary]
    x, y, odd = exact(x), exact(y), False
    for (x1, y1), (x2, y2) in zip(points, points[1:] + points[:1]):
        if (x - x1) * (y2 - y1) == (y - y1) * (x2 - x1) and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
            return True
        if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
            odd = not odd
    return odd


def test_points_in_made_polygons(spark):
    """Made-up zones: shared edges, slanted edges through the tested points, a hole-like star, bad and second polygons."""
    square = [(-74.0, 40.7), (-73.9, 40.7), (-73.9, 40.8), (-74.0, 40.8)]
    shapes = [
        (1, 7, square + square[:1]),
        (2, 5, [(-73.9, 40.7), (-73.8, 40.7), (-73.8, 40.8), (-73.9, 40.8)][::-1]),
        (3, 9, [(-73.8, 40.7), (-73.7, 40.8), (-73.8, 40.9), (-73.8, 40.7)]),
        (4, 3, [(-73.95, 40.9), (-73.92, 41.0), (-73.89, 40.9), (-73.97, 40.96), (-73.87, 40.96)]),
        (5, 7, [(-73.6, 40.7), (-73.5, 40.7), (-73.55, 40.8)]),
        (6, 1, [(-74.0, 40.7), (-73.9, 40.8)]),
        (7, 2, [*square, (None, 40.7)]),
        (8, 8, [(-73.9333333, 40.71), (-73.9111111, 40.7234567), (-73.9222222, 40.79)]),
    ]
    draw = random.Random(1)
    points = [(round(draw.uniform(-74.05, -73.45), n), round(draw.uniform(40.65, 41.05), n)) for n in (1, 2, 3, 6) for _ in range(400)]
    points += [p for _, _, b in shapes for p in b if None not in p]
    points += [(-73.75, 40.75), (-73.75, 40.85), (-73.7500001, 40.75), (-73.93, 40.93), (None, 40.7), (-73.95, None), (1e300, 1.0), (-500.0, 40.7)]
    table = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(points)], "i int, x double, y double")
    got = locate_points(table, F.col("x"), F.col("y"), spark.createDataFrame(shapes, POLYGONS), "zone").collect()
    assert len(got) == len(points)
    for r in got:
        want = None if None in (r["x"], r["y"]) else min((zone for _, zone, b in shapes if holds(b, r["x"], r["y"])), default=None)
        assert r["zone"] == want, r
    assert {r["zone"] for r in got} == {None, 3, 5, 7, 9}
    none = locate_points(table, F.col("x"), F.col("y"), spark.createDataFrame([], POLYGONS), "zone")
    assert none.filter("zone is null").count() == len(points)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_backfilled_zones(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = yellow_zones.run_yellow_zone_backfill(spark, root)
    plain = yellow.canonical_rows(yellow.yellow_lines(spark, root), with_period=False)
    polygons = [(r["location_id"], [tuple(p) for p in r["boundary"]]) for r in spark.read.parquet(f"{root}/taxi_zone_polygons.parquet").collect()]
    boxes = [(min(x for x, _ in b), max(x for x, _ in b), min(y for _, y in b), max(y for _, y in b)) for _, b in polygons]

    def zone(r):
        if r["pickup_longitude"] and r["pickup_latitude"]:
            x, y = float(r["pickup_longitude"]), float(r["pickup_latitude"])
            near = [p for p, (x1, x2, y1, y2) in zip(polygons, boxes) if x1 <= x <= x2 and y1 <= y <= y2]
            return min((z for z, b in near if holds(b, x, y)), default=r["pickup_location_id"])
        return r["pickup_location_id"]

    want = Counter(tuple({**r.asDict(), "pickup_location_id": zone(r)}.values()) for r in plain.collect())
    assert got.schema == plain.schema and Counter(map(tuple, got.collect())) == want
    assert got.filter("pickup_longitude <> '' and pickup_location_id > 0").count() > 100


def plain_peaks(intervals):
    """For each date: the level at midnight and after every start, by counting."""
    days = {}
    first, last = min(a for a, _ in intervals).date(), max(b for _, b in intervals).date()
    for n in range((last - first).days + 1):
        midnight = dt.datetime.combine(first + dt.timedelta(n), dt.time())
        instants = {midnight} | {a for a, _ in intervals if a.date() == midnight.date()}
        level, at = min((-sum(a <= t < b for a, b in intervals), t) for t in instants)
        if level:
            days[midnight.date()] = (-level, at)
    return days


def test_peaks_over_midnight_and_idle_days(spark):
    draw = random.Random(3)
    start = dt.datetime(1969, 12, 30)
    made = []
    for _ in range(300):
        a = start + dt.timedelta(seconds=draw.randrange(0, 6 * 86400, 600))
        made.append((a, a + dt.timedelta(seconds=draw.choice([600, 1200, 7200, 90_000]))))
    made += [(dt.datetime(1970, 2, 1, 23), dt.datetime(1970, 2, 5)), (dt.datetime(1970, 3, 1), dt.datetime(1970, 3, 1, 0, 0, 0, 1)), (dt.datetime(1970, 2, 2), dt.datetime(1970, 2, 2, 1))]
    df = spark.createDataFrame(made, "start timestamp_ntz, end timestamp_ntz")
    assert {r["day"]: (r["peak"], r["at"]) for r in daily_peaks(df).collect()} == plain_peaks(made)
    assert daily_peaks(df.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_landing_peaks_and_recent_fares_match_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    con = duck_for(root)
    assert_same_rows(landing_times.run_peak_active_trips(spark, root), con, landing_times.PEAK_ACTIVE_TRIPS_SQL)
    assert_same_rows(landing_times.run_trip_fare_vs_recent(spark, root), con, landing_times.TRIP_FARE_VS_RECENT_SQL)
    assert_same_rows(yellow.run_revenue_subtotals(spark, root), con, yellow.REVENUE_SUBTOTALS_SQL)


def test_forecast(spark, data_root):
    lines = yellow.yellow_lines(spark, f"{data_root}/sf0.1")
    daily = yellow_zones.daily_zone_trips(lines)
    rows = yellow_zones.zone_demand_forecast(daily).collect()
    counts = {(r["pickup_zone"], r["pickup_date"]): r["trips"] for r in daily.collect()}
    mean = defaultdict(float)
    for (zone, day), n in counts.items():
        if day.year in (2017, 2018):
            mean[zone] += n / 730
    assert Counter(r["pickup_zone"] for r in rows) == {zone: 365 for zone in mean}
    assert all(r["trips"] == counts.get((r["pickup_zone"], r["pickup_date"]), 0) and r["forecast"] >= 0 for r in rows)
    ours = sum((r["forecast"] - r["trips"]) ** 2 for r in rows)
    assert ours <= 1.02 * sum((mean[r["pickup_zone"]] - r["trips"]) ** 2 for r in rows)
    without = yellow_zones.zone_demand_forecast(daily.filter("year(pickup_date) < 2019")).collect()
    assert {(r["pickup_zone"], r["pickup_date"]): r["forecast"] for r in without} == pytest.approx({(r["pickup_zone"], r["pickup_date"]): r["forecast"] for r in rows})


def test_forecast_follows_the_calendar(spark):
    """Made-up demand of one busy zone that triples at weekends and grows by half a year."""
    days = [dt.date(2017, 1, 1) + dt.timedelta(n) for n in range(3 * 365)]
    level = lambda d: int(100 * 1.5 ** (d.year - 2017) * (3 if d.weekday() >= 5 else 1))
    daily = spark.createDataFrame([(1, d, level(d)) for d in days], "pickup_zone int, pickup_date date, trips long")
    rows = yellow_zones.zone_demand_forecast(daily).collect()
    error = sum((r["forecast"] - r["trips"]) ** 2 for r in rows)
    mean = sum(level(d) for d in days[:730]) / 730
    assert error < 0.3 * sum((mean - r["trips"]) ** 2 for r in rows)
