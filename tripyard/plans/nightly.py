"""The nightly refresh: new landing rows become stored trips, and the daily vendor figures follow.

A run takes the landing rows of one night, or of several if runs were missed, and writes three tables:

* ``rejected``: rows without a usable pickup time, fare or total, with the reason;
* ``trips``: each trip not stored before, in one folder per pickup date;
* ``figures``: new versions of the daily vendor figures that these trips change, and of no others.

All three go to folders of the run's own and become visible together by one ledger commit, so a run that
stops halfway leaves nothing behind. A night run again finds all its trips stored and changes no figure;
its rejected rows take the place of those of the run before. Runs must not overlap.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions import sql_text
from tripyard.functions.parsing import blank_to_null, parse_number, parse_timestamp
from tripyard.plans.cleansing import with_reject_reason
from tripyard.schemas import LANDING_CSV_COLUMNS, TRIP_IDENTITY_COLUMNS
from tripyard.session import new_work_dir, path_exists
from tripyard.sinks import ledger
from tripyard.sinks.files import write_table
from tripyard.sources.tables import read_table

#: Nights that one run takes in when several are due.
NIGHTS_PER_RUN = 7

_TEXTS = ", ".join(f"{c} string" for c in TRIP_IDENTITY_COLUMNS)
_TABLES = {
    "rejected": ", ".join(f"{c} string" for c in LANDING_CSV_COLUMNS) + ", file_name string, landed_at timestamp_ntz, night date, reason string",
    "trips": f"{_TEXTS}, night date, pickup_date date",
    "figures": "pickup_date date, vendor string, trips bigint, fare_sum double, total_sum double, last_refresh date",
}


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Rows of all committed runs, with their ``load_id``."""
    schema = f"{_TABLES[table]}, load_id string"
    if not path_exists(spark, ledger.ledger_path(root)):
        return spark.createDataFrame([], schema)
    committed = ledger.ledger(spark, root).select(F.col("version").alias("load_id")).distinct()
    return spark.read.schema(schema).parquet(f"{root}/{table}").join(committed, "load_id", "left_semi")


def rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    """The unusable rows of each night, as its latest run found them."""
    latest = ledger.current_versions(spark, root).select(F.col("key").cast("date").alias("night"), F.col("version").alias("load_id"))
    return _read(spark, root, "rejected").join(latest, ["night", "load_id"], "left_semi").drop("load_id")


def stored_trips(spark: SparkSession, root: str) -> DataFrame:
    """Every usable trip once, with the night that brought it."""
    return _read(spark, root, "trips").drop("load_id")


def daily_vendor_figures(spark: SparkSession, root: str) -> DataFrame:
    """Trips, fares and totals per pickup date and vendor, and the last night that changed them."""
    values = F.struct("trips", "fare_sum", "total_sum", "last_refresh")
    figures = _read(spark, root, "figures").groupBy("pickup_date", "vendor").agg(F.max_by(values, F.col("load_id")).alias("f"))
    return figures.select("pickup_date", "vendor", "f.*")


def refresh_trips(spark: SparkSession, root: str, landing: DataFrame) -> None:
    """Take in landing rows (``file_name``, ``landed_at`` and the text columns) of one or more whole nights.

    A trip is all its text columns but ``verbose``, NULL equal to NULL and '' to NULL. Several nights at once
    give what they give one after the other. Only stored trips with the pickup dates of the new rows are read.
    """
    load = ledger.new_version()
    rows = landing.withColumns({c: blank_to_null(c) for c in LANDING_CSV_COLUMNS} | {"night": F.to_date("landed_at")})
    nights = [str(r[0]) for r in rows.select("night").distinct().collect()]
    if not nights:
        return
    checked = with_reject_reason(rows)
    stored = [c.split()[0] for c in _TABLES["rejected"].split(", ")]
    checked.filter(F.col("reason").isNotNull()).select(*stored).write.parquet(f"{root}/rejected/load_id={load}")

    usable = checked.filter(F.col("reason").isNull()).groupBy(*TRIP_IDENTITY_COLUMNS).agg(F.min("night").alias("night"))
    usable = usable.withColumn("pickup_date", F.to_date(parse_timestamp("pickup_time")))
    # A small table of dates: joined first, it limits the folders that Spark reads.
    dates = rows.select(F.to_date(parse_timestamp("pickup_time")).alias("pickup_date")).filter("pickup_date >= date'0001-01-01'").distinct()
    known = stored_trips(spark, root).join(dates, "pickup_date", "left_semi").alias("known")
    same = F.col("new.pickup_date") == F.col("known.pickup_date")
    for c in TRIP_IDENTITY_COLUMNS:
        same = same & F.col(f"new.{c}").eqNullSafe(F.col(f"known.{c}"))
    fresh = usable.alias("new").join(known, same, "left_anti")
    trips = f"{root}/trips/load_id={load}"
    write_table(fresh, trips, ["pickup_date"])

    added = (
        spark.read.schema(_TABLES["trips"])
        .parquet(trips)
        .groupBy("pickup_date", "vendor")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum(parse_number("fare")).alias("fare_sum"), F.sum(parse_number("total")).alias("total_sum"), F.max("night").alias("last_refresh"))
    ).alias("added")
    before = daily_vendor_figures(spark, root).alias("before")
    group = (F.col("added.pickup_date") == F.col("before.pickup_date")) & F.col("added.vendor").eqNullSafe(F.col("before.vendor"))
    both = lambda c: (F.col(f"added.{c}") + F.coalesce(F.col(f"before.{c}"), F.lit(0))).alias(c)
    latest = F.greatest("added.last_refresh", "before.last_refresh").alias("last_refresh")
    figures = added.join(before, group, "left").select("added.pickup_date", "added.vendor", both("trips"), both("fare_sum"), both("total_sum"), latest)
    figures.write.parquet(f"{root}/figures/load_id={load}")
    ledger.commit(spark, root, [(night, load) for night in nights])


def refresh_due_nights(spark: SparkSession, root: str, landing: DataFrame, per_run: int = NIGHTS_PER_RUN) -> int:
    """Run all nights of ``landing`` that have no run yet, in order of date; returns how many.

    If they take several runs, the rows are first stored by night, so that each run reads its own nights only.
    """
    done = ledger.committed_keys(spark, root)
    nights: list[dt.date] = sorted(r[0] for r in landing.select(F.to_date("landed_at")).distinct().collect() if str(r[0]) not in done)
    due = landing.withColumn("night", F.to_date("landed_at")).filter(F.col("night").isin(nights))
    if len(nights) > per_run:
        by_night = new_work_dir(spark, "due-nights")
        write_table(due, by_night, ["night"])
        due = spark.read.schema(due.schema).parquet(by_night)
    for i in range(0, len(nights), per_run):
        refresh_trips(spark, root, due.filter(F.col("night").isin(nights[i : i + per_run])))
    return len(nights)


def run_nightly_trip_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Run every night of the landing table into a new trip store and return its daily vendor figures."""
    store = new_work_dir(spark, "nightly-trips")
    refresh_due_nights(spark, store, read_table(spark, root, "landing_trips"))
    return daily_vendor_figures(spark, store)


# ---------------------------------------------------------------------------
# Check SQL (DuckDB)

_TRIP = ", ".join(f"NULLIF({c}, '') AS {c}" for c in TRIP_IDENTITY_COLUMNS)

DAILY_VENDOR_FIGURES_SQL = f"""
WITH trips AS (
  SELECT {', '.join(TRIP_IDENTITY_COLUMNS)}, CAST(min(landed_at) AS DATE) AS night FROM (SELECT landed_at, {_TRIP} FROM landing_trips) r GROUP BY ALL),
typed AS (SELECT CAST({sql_text.timestamp('pickup_time')} AS DATE) AS pickup_date, vendor, {sql_text.number('fare')} AS fare, {sql_text.number('total')} AS total, night FROM trips)
SELECT pickup_date, vendor, count(*) AS trips, sum(fare) AS fare_sum, sum(total) AS total_sum, max(night) AS last_refresh
FROM typed WHERE pickup_date IS NOT NULL AND fare IS NOT NULL AND total IS NOT NULL GROUP BY 1, 2"""
