"""The nightly refresh, revenue as it became known, rides to share and the history of zones, against plain versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rowcheck import assert_same_rows, duck_for
from tripyard.plans import landing_times, nightly, yellow, yellow_zones
from tripyard.schemas import TRIP_IDENTITY_COLUMNS
from tripyard.session import new_work_dir


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_match_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    con = duck_for(root)
    assert_same_rows(landing_times.run_revenue_restatements(spark, root), con, landing_times.REVENUE_RESTATEMENTS_SQL)
    assert_same_rows(landing_times.run_shared_ride_savings(spark, root), con, landing_times.SHARED_RIDE_SAVINGS_SQL)
    assert_same_rows(nightly.run_nightly_trip_refresh(spark, root), con, nightly.DAILY_VENDOR_FIGURES_SQL)


def made_trip(**values):
    """A made-up landing row."""
    row = dict.fromkeys((*TRIP_IDENTITY_COLUMNS, "verbose"), "1") | {"file_name": "a.csv", "pickup_time": "2020-03-01 10:00:00"}
    return row | values


def landing_table(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} {'timestamp_ntz' if c == 'landed_at' else 'string'}" for c in rows[0]))


def test_nights_one_by_one_and_again(spark):
    night = lambda n: dt.datetime(2020, 3, n, 23, 59)
    rows = [
        made_trip(vendor="A", fare="2", total="3", landed_at=night(1)),
        made_trip(vendor="A", fare="2", total="3", landed_at=night(1), verbose="sent twice"),
        made_trip(vendor="B", fare="x", landed_at=night(1)),
        made_trip(vendor=None, tips="", landed_at=night(1)),
        made_trip(vendor="A", fare="2", total="3", landed_at=night(2)),
        made_trip(vendor="", tips=None, landed_at=night(2)),
        made_trip(vendor="B", fare="1e1", total="-1", landed_at=night(2)),
        made_trip(vendor="A", fare="4", total="5", landed_at=night(3)),
    ]
    table, root = landing_table(spark, rows), new_work_dir(spark, "nights")
    figures = lambda: {tuple(r) for r in nightly.daily_vendor_figures(spark, root).collect()}
    day = dt.date(2020, 3, 1)
    seen = []
    for n in (1, 2, 2, 3, 1):
        nightly.refresh_trips(spark, root, table.filter(F.dayofmonth("landed_at") == n))
        seen.append(figures())
    first = {(day, "A", 1, 2.0, 3.0, day), (day, None, 1, 1.0, 1.0, day)}
    second = first | {(day, "B", 1, 10.0, -1.0, dt.date(2020, 3, 2))}
    third = second - {(day, "A", 1, 2.0, 3.0, day)} | {(day, "A", 2, 6.0, 8.0, dt.date(2020, 3, 3))}
    assert seen == [first, second, second, third, third]
    assert nightly.stored_trips(spark, root).count() == 4
    assert [(r["vendor"], r["reason"]) for r in nightly.rejected_rows(spark, root).collect()] == [("B", "bad_fare")]
    assert nightly.refresh_due_nights(spark, root, table) == 0
    together = new_work_dir(spark, "nights")
    assert nightly.refresh_due_nights(spark, together, table) == 3
    assert {tuple(r) for r in nightly.daily_vendor_figures(spark, together).collect()} == third


def most_pairs(times, wait):
    """The largest matching, by trying for each first trip to leave it out or to pair it with any other."""
    if len(times) < 2:
        return 0
    first, *rest = times
    return max([most_pairs(rest, wait)] + [1 + most_pairs(rest[:i] + rest[i + 1 :], wait) for i, t in enumerate(rest) if abs(t - first) <= wait])


def test_shared_rides_around_midnight(spark):
    draw = random.Random(4)
    start, rows, times = dt.datetime(2020, 2, 29, 23, 50), [], defaultdict(list)
    for zone in range(1, 40):
        for i in range(draw.randint(1, 7)):
            at = start + dt.timedelta(seconds=draw.choice([0, 300, 600, 601, 900, 1200, draw.randrange(2000), 90_000]))
            times[zone].append(at)
            rows.append(made_trip(pickup_zone=f" {zone}", fare=str(i), pickup_time=at.isoformat(sep=" "), landed_at=start))
    rows.append(made_trip(pickup_zone="NA", landed_at=start))
    got = landing_times.shared_ride_savings(landing_table(spark, rows + rows[:20])).collect()
    want = {zone: (len(t), most_pairs(t, dt.timedelta(minutes=5))) for zone, t in times.items()}
    assert {r["pickup_zone"]: (r["trips"], r["saved_rides"]) for r in got} == want


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_zone_history(spark, request, folder):
    """Zones come from the tested backfill; years, names and sums are added up row by row."""
    root = request.getfixturevalue(folder)
    polygons = spark.read.parquet(f"{root}/taxi_zone_polygons.parquet")
    names = {r["location_id"]: r["zone_name"] for r in polygons.orderBy(F.desc("polygon_id")).collect()}
    want = defaultdict(lambda: [0, None])
    for r in yellow_zones.backfill_pickup_zones(yellow.canonical_rows(yellow.yellow_lines(spark, root)), polygons).collect():
        group = want[int(r["period"][:4]), r["pickup_location_id"] or 0]
        group[0] += 1
        if r["total_amount"] is not None:
            group[1] = (group[1] or 0) + r["total_amount"]
    got = yellow_zones.run_yearly_zone_history(spark, root).collect()
    assert {(r["year"], r["location_id"]): (r["zone_name"], r["trips"]) for r in got} == {k: (names.get(k[1]), n) for k, (n, _) in want.items()}
    assert all(r["revenue"] == pytest.approx(want[r["year"], r["location_id"]][1]) for r in got) and len(got) == len(want)


def test_each_run_reads_its_own_nights(spark, monkeypatch):
    """Made-up trips of ten nights, three to a run."""
    rows = [made_trip(fare=str(n), landed_at=dt.datetime(2020, 3, n, 5)) for n in range(1, 11)]
    read = []
    monkeypatch.setattr(nightly, "refresh_trips", lambda spark, root, due: read.append((due.count(), "night=" in due.inputFiles()[0])))
    table = new_work_dir(spark, "landing")
    landing_table(spark, rows).coalesce(1).write.parquet(table)
    assert nightly.refresh_due_nights(spark, new_work_dir(spark, "nights"), spark.read.parquet(table), per_run=3) == 10
    assert read == [(3, True), (3, True), (3, True), (1, True)]
