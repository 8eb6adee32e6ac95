"""Maintenance jobs and streams on landing and monthly files the tests write themselves.

Landing rows are taken from the small test table and written out as CSV files
here, one file per landing file name; the monthly files are written from the
lines table. Nothing here depends on how other code stages files.
"""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rowcheck import same_multiset
from tripyard.plans.landing_reports import as_read
from tripyard.schemas import LANDING_CSV_COLUMNS, era_for_period, yellow_file_name
from tripyard.sources.csv import read_landing_files
from tripyard.streaming import landing as landing_stream
from tripyard.streaming import yellow as yellow_stream

EPOCH = dt.datetime(1970, 1, 1)


def _csv_field(v):
    if v is None or v == "":
        return ""
    if any(ch in v for ch in ',"\n\r'):
        return '"' + v.replace('"', '""') + '"'
    return v


@pytest.fixture(scope="module")
def landing_files(spark, odd_dir):
    """Landing files written from the odd table: (folder, [names in arrival order], rows)."""
    rows = spark.read.parquet(f"{odd_dir}/landing_trips.parquet").collect()
    by_file: dict[str, list] = {}
    for r in rows:
        by_file.setdefault(r["file_name"], []).append(r)
    d = tempfile.mkdtemp(prefix="run-landing-", dir="/tmp")
    order = sorted(by_file, key=lambda n: (by_file[n][0]["landed_at"], n))
    for name in order:
        lines = [",".join(LANDING_CSV_COLUMNS)] + [",".join(_csv_field(r[c]) for c in LANDING_CSV_COLUMNS) for r in by_file[name]]
        path = os.path.join(d, name)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
        secs = (by_file[name][0]["landed_at"] - EPOCH).total_seconds()
        os.utime(path, (secs, secs))
    return d, order, rows


def _copy(src_dir, names, dest):
    os.makedirs(dest, exist_ok=True)
    for n in names:
        shutil.copy2(os.path.join(src_dir, n), os.path.join(dest, n))


def _new(prefix):
    return tempfile.mkdtemp(prefix=f"run-{prefix}-", dir="/tmp")


def test_written_files_read_back_as_the_table(spark, landing_files):
    d, order, rows = landing_files
    back = read_landing_files(spark, d).collect()
    want = as_read(spark.createDataFrame(rows)).collect()
    assert not same_multiset([tuple(r) for r in back], [tuple(r) for r in want])


@pytest.fixture(scope="module")
def month_files(spark, sf_small):
    lines = spark.read.parquet(f"{sf_small}/yellow_trip_lines.parquet").collect()
    by_period: dict[str, list[str]] = {}
    for r in lines:
        by_period.setdefault(r["period"], []).append(r["line"])
    d = tempfile.mkdtemp(prefix="run-months-", dir="/tmp")
    periods = sorted(by_period)
    for i, p in enumerate(periods):
        header = ",".join(era_for_period(p).fields)
        path = os.path.join(d, yellow_file_name(p))
        with open(path, "w", encoding="utf-16-le", newline="") as fh:
            fh.write(header + "\n" + "\n".join(by_period[p]) + "\n")
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    return d, periods, lines


# ---------------------------------------------------------------------------
# Streams


def _waves(items, n=3):
    k = max(1, len(items) // n)
    return [items[i : i + k] for i in range(0, len(items), k)]


def _brute_force_watermark(rows, order, spark):
    """Replay files one by one in Python: late rows and hourly counts per the per-row rule."""
    from tripyard.functions.parsing import parse_timestamp

    parsed = (
        spark.createDataFrame(rows)
        .select("file_name", parse_timestamp("pickup_time").alias("ts"), F.col("pickup_zone"))
        .collect()
    )
    by_file: dict[str, list] = {}
    for r in parsed:
        by_file.setdefault(r["file_name"], []).append(r)
    latest = None
    late, counts = 0, Counter()
    for name in order:
        wm = None if latest is None else latest - dt.timedelta(hours=48)
        for r in by_file[name]:
            if r["ts"] is None:
                continue
            if wm is not None and r["ts"] < wm:
                late += 1
                continue
            zone = r["pickup_zone"] if r["pickup_zone"] != "" else None
            counts[(zone, r["ts"].replace(minute=0, second=0, microsecond=0))] += 1
        stamps = [r["ts"] for r in by_file[name] if r["ts"] is not None]
        if stamps:
            latest = max([latest, *stamps]) if latest else max(stamps)
    return late, counts


@pytest.mark.parametrize("files_per_batch", [1, 4, 64])
def test_watermark_stream_matches_per_file_replay(spark, landing_files, files_per_batch):
    d, order, rows = landing_files
    inbox, out, ckpt = _new("inbox"), _new("wm"), _new("ckpt")
    for wave in _waves(order):
        _copy(d, wave, inbox)
        landing_stream.run_until_caught_up(landing_stream.start_watermark_stream(spark, inbox, out, ckpt, files_per_batch=files_per_batch))
    landing_stream.run_until_caught_up(landing_stream.start_watermark_stream(spark, inbox, out, ckpt, files_per_batch=files_per_batch))
    late, counts = _brute_force_watermark(rows, order, spark)
    assert landing_stream.read_late_rows(spark, out).count() == late
    got = {(r["pickup_zone"], r["window_start"]): r["trips"] for r in landing_stream.read_hourly_counts(spark, out).collect()}
    assert got == dict(counts)


def test_vendor_totals_stream(spark, landing_files):
    d, order, rows = landing_files
    inbox, out, ckpt = _new("inbox"), _new("vendors"), _new("ckpt")
    for wave in _waves(order):
        _copy(d, wave, inbox)
        landing_stream.run_until_caught_up(landing_stream.start_vendor_totals_stream(spark, inbox, out, ckpt))
    got = {r["vendor"]: r["trips"] for r in landing_stream.read_vendor_totals(spark, out).collect()}
    want = Counter(r["vendor"] if r["vendor"] != "" else None for r in rows)
    assert got == dict(want)


@pytest.mark.parametrize("files_per_batch", [1, 3, 64])
def test_dedupe_stream_keeps_first_arrival_whatever_the_batch_size(spark, landing_files, files_per_batch):
    d, order, rows = landing_files
    inbox, dest, ckpt = _new("inbox"), _new("dedupe"), _new("ckpt")
    for wave in _waves(order):
        _copy(d, wave, inbox)
        q = landing_stream.start_dedupe_stream(spark, inbox, dest, ckpt, files_per_batch=files_per_batch)
        landing_stream.run_until_caught_up(q)
    landing_stream.run_until_caught_up(landing_stream.start_dedupe_stream(spark, inbox, dest, ckpt, files_per_batch))
    got = landing_stream.read_deduped(spark, dest).collect()
    first: dict[tuple, tuple] = {}
    for r in rows:
        key = tuple(None if r[c] == "" else r[c] for c in LANDING_CSV_COLUMNS)
        seen = (r["landed_at"], r["file_name"])
        if key not in first or seen < first[key]:
            first[key] = seen
    want = [(f, t, *k) for k, (t, f) in first.items()]
    assert not same_multiset([tuple(r) for r in got], want)


@pytest.mark.parametrize("start", [landing_stream.start_watermark_stream, landing_stream.start_dedupe_stream])
def test_backlog_of_small_files_is_one_batch(spark, start):
    """Made-up landing files of one trip each."""
    inbox, out, ckpt = _new("inbox"), _new("backlog"), _new("ckpt")
    for n in range(70):
        with open(f"{inbox}/{n}.csv", "w", encoding="utf-8") as fh:
            fh.write(",".join(LANDING_CSV_COLUMNS) + f"\nV,1,2,3,2020-01-01,2020-01-01,{n},1,1,x\n")
    landing_stream.run_until_caught_up(start(spark, inbox, out, ckpt))
    assert [os.path.basename(f) for f in glob.glob(f"{ckpt}/commits/[0-9]*")] == ["0"]
    assert spark.read.parquet(f"{out}/{'trips' if start is landing_stream.start_dedupe_stream else 'on_time'}").count() == 70


def test_yellow_stream_loads_each_file_once(spark, month_files):
    d, periods, lines = month_files
    inbox, dest, ckpt = _new("inbox"), _new("ystream") + "/t", _new("ckpt")
    for wave in _waves(periods):
        _copy(d, [yellow_file_name(p) for p in wave], inbox)
        landing_stream.run_until_caught_up(yellow_stream.start_yellow_stream(spark, inbox, dest, ckpt))
    landing_stream.run_until_caught_up(yellow_stream.start_yellow_stream(spark, inbox, dest, ckpt))
    got = yellow_stream.read_yellow_stream_table(spark, dest).count()
    assert got == sum(1 for r in lines if r["line"].strip() != "")


def test_dedupe_stream_passes_trips_of_late_files(spark, landing_files):
    """The newest files come first, so all later ones are older than what the stream has seen."""
    d, order, rows = landing_files
    inbox, dest, ckpt = _new("inbox"), _new("dedupe"), _new("ckpt")
    for wave in _waves(list(reversed(order))):
        _copy(d, wave, inbox)
        landing_stream.run_until_caught_up(landing_stream.start_dedupe_stream(spark, inbox, dest, ckpt))
    passed = Counter(tuple(r[c] for c in LANDING_CSV_COLUMNS) for r in landing_stream.read_deduped(spark, dest).collect())
    assert set(passed) == {tuple(r[c] or None for c in LANDING_CSV_COLUMNS) for r in rows}
    assert set(passed.values()) == {1}


def test_reconciliation_finds_repeated_and_missing_rows(spark):
    """Made-up trips: one appended twice, one left out, one only in the table, and '' equal to NULL."""
    from tripyard.plans.unified import reconcile_cleansed

    columns = "vendor string, pickup_zone string, dropoff_zone string, trip_time_by_sec string, pickup_time string, dropoff_time string, fare string, tips string, total string"
    row = lambda vendor, fare, day="2020-01-02": (vendor, "1", "", "60", day, None, fare, "0", fare)
    landing = [row("A", "1"), row("A", "1"), row("A", "2"), row("A", "3"), row("", "4"), row(None, "4")]
    table = [row("A", "1")] * 3 + [row("A", "3")] + [row(None, "4")] * 2 + [row("B", "9", "")]
    got = reconcile_cleansed(spark.createDataFrame(landing, columns), spark.createDataFrame(table, columns)).collect()
    assert {tuple(r) for r in got} == {("2020", "01", "02", "A", 4, 4, 1, 1), ("2020", "01", "02", None, 2, 2, 0, 0), (None, None, None, "B", 0, 1, 0, 1)}


def test_long_lists_of_landing_files_are_looked_up_in_few_tasks(spark):
    tracker, work = spark.sparkContext.statusTracker(), _new("long-list")
    os.makedirs(f"{work}/inbox")
    names = [f"{work}/inbox/f{i:03d}.csv" for i in range(120)]
    for name in names:
        with open(name, "w", encoding="utf-8") as fh:
            fh.write(",".join(LANDING_CSV_COLUMNS) + "\n" + ",".join("1" for _ in LANDING_CSV_COLUMNS) + "\n")

    def most_tasks(jobs) -> int:
        stages = [tracker.getStageInfo(s) for j in jobs for s in tracker.getJobInfo(j).stageIds]
        return max(s.numTasks for s in stages if s)

    before = set(tracker.getJobIdsForGroup(None))
    assert read_landing_files(spark, names).count() == len(names)
    assert most_tasks(set(tracker.getJobIdsForGroup(None)) - before) < len(names)
    query = landing_stream.run_until_caught_up(landing_stream.start_arrival_stream(spark, f"{work}/inbox", f"{work}/out", f"{work}/checkpoint"))
    assert most_tasks(tracker.getJobIdsForGroup(str(query.runId))) < len(names)
