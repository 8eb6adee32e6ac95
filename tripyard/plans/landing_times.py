"""Landing trips in time: trips under way at once, fares beside recent ones, rides to share, revenue as it became known."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.functions import sql_text
from tripyard.functions.clock import hour_number, hour_start
from tripyard.functions.parsing import blank_to_null, parse_moment, parse_number, parse_whole
from tripyard.operators.intervals import after_quiet_spells, daily_peaks
from tripyard.schemas import TRIP_IDENTITY_COLUMNS
from tripyard.sources.tables import read_table

#: Keys over which rows without a zone or time are spread in a join that they can't match.
SPREAD = 4096

#: How long a passenger waits for another one, in minutes.
LONGEST_WAIT = 5


def _first_arrivals(df: DataFrame) -> DataFrame:
    """Each trip once, told apart by all text columns but ``verbose``, with its first arrival."""
    return df.groupBy(*[blank_to_null(c).alias(c) for c in TRIP_IDENTITY_COLUMNS]).agg(F.min("landed_at").alias("landed_at"))


def peak_active_trips(df: DataFrame) -> DataFrame:
    """Per date the most trips under way at one instant, and the first such instant.

    Trips are told apart by all columns but ``verbose``; repeated and re-sent ones count once. Trips
    without both times, or that don't end after they start, are left out.
    """
    trips = df.select(*[blank_to_null(c).alias(c) for c in TRIP_IDENTITY_COLUMNS]).distinct()
    timed = trips.select(parse_moment("pickup_time").alias("start"), parse_moment("dropoff_time").alias("end")).filter("end > start")
    return daily_peaks(timed).select(F.col("day").alias("trip_date"), F.col("peak").alias("peak_trips"), F.col("at").alias("peak_time"))


def trip_fare_vs_recent(df: DataFrame) -> DataFrame:
    """Each trip beside the number and mean fare of its pickup zone's last hour with fares before the pickup's own.

    Fares are averaged per zone and hour first. The look back runs over these averages, at most one row
    for each hour of a zone, and each trip then finds its zone and hour by an equality join.
    """
    trips = df.select(
        "file_name",
        parse_whole("pickup_zone").alias("pickup_zone"),
        parse_moment("pickup_time").alias("pickup_time"),
        parse_number("fare").alias("fare"),
    ).withColumn("_hour", hour_number("pickup_time"))
    placed = F.col("pickup_zone").isNotNull() & F.col("_hour").isNotNull()
    earlier = Window.partitionBy("pickup_zone").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (
        trips.filter(placed)
        .groupBy("pickup_zone", "_hour")
        .agg(F.count("fare").alias("n"), F.avg("fare").alias("mean"))
        .withColumn("recent", F.last(F.when(F.col("n") > 0, F.struct("_hour", "n", "mean")), ignorenulls=True).over(earlier))
        .select("pickup_zone", "_hour", F.lit(0).alias("_spread"), "recent")
    )
    # Rows without a zone or time match nothing; keys of their own keep them from crowding one task.
    spread = F.when(placed, 0).otherwise(1 + F.pmod(F.xxhash64("file_name", "pickup_time", "fare"), F.lit(SPREAD)).cast("int"))
    return (
        trips.withColumn("_spread", spread)
        .join(hours, ["pickup_zone", "_hour", "_spread"], "left")
        .select(
            "file_name", "pickup_zone", "pickup_time", "fare",
            hour_start("recent._hour").alias("recent_hour"),
            F.col("recent.n").alias("recent_trips"),
            F.col("recent.mean").alias("recent_fare"),
        )
    )


def shared_ride_savings(df: DataFrame, longest_wait: int = LONGEST_WAIT) -> DataFrame:
    """Per pickup and drop-off zone the trips, and the most pairs of them that could each have shared one cab.

    Two trips can share if they start at most ``longest_wait`` minutes apart. In a run of trips, each at most that
    long after the one before, neighbours pair up: a run of n saves n / 2 rides, rounded down, and no pairing
    saves more. Trips are counted per start time first, so a busy pair of zones has at most one row for
    each instant of a day in a window.
    """
    trips = _first_arrivals(df).select(
        parse_whole("pickup_zone").alias("pickup_zone"), parse_whole("dropoff_zone").alias("dropoff_zone"), parse_moment("pickup_time").alias("start")
    )
    route = ["pickup_zone", "dropoff_zone"]
    starts = trips.dropna().groupBy(*route, "start").agg(F.count(F.lit(1)).alias("trips"))
    too_late = F.make_dt_interval(mins=F.lit(longest_wait), secs=F.lit(0.000001).cast("decimal(18,6)"))
    runs = starts.join(after_quiet_spells(starts, "start", too_late, by=route), [*route, "start"])
    runs = runs.groupBy(*route, "first_at").agg(F.sum("trips").alias("trips"))
    return runs.groupBy(*route).agg(F.sum("trips").alias("trips"), F.sum(F.floor(F.col("trips") / 2)).alias("saved_rides"))


def revenue_restatements(df: DataFrame) -> DataFrame:
    """The revenue of each pickup date as known on every date on which trips of it first arrived.

    Trips are added up per pickup and arrival date before the running totals, whose windows therefore hold
    one row per arrival date.
    """
    trips = _first_arrivals(df).select(
        F.to_date(parse_moment("pickup_time")).alias("pickup_date"),
        F.to_date("landed_at").alias("report_date"),
        F.coalesce(parse_number("total"), F.lit(0.0)).alias("total"),
    )
    dates = trips.filter("pickup_date is not null").groupBy("pickup_date", "report_date").agg(F.count(F.lit(1)).alias("new_trips"), F.sum("total").alias("new_revenue"))
    so_far = Window.partitionBy("pickup_date").orderBy("report_date").rowsBetween(Window.unboundedPreceding, 0)
    return dates.select("*", F.sum("new_trips").over(so_far).alias("known_trips"), F.sum("new_revenue").over(so_far).alias("known_revenue"))


def run_shared_ride_savings(spark: SparkSession, root: str) -> DataFrame:
    return shared_ride_savings(read_table(spark, root, "landing_trips"))


def run_revenue_restatements(spark: SparkSession, root: str) -> DataFrame:
    return revenue_restatements(read_table(spark, root, "landing_trips"))


def run_peak_active_trips(spark: SparkSession, root: str) -> DataFrame:
    return peak_active_trips(read_table(spark, root, "landing_trips"))


def run_trip_fare_vs_recent(spark: SparkSession, root: str) -> DataFrame:
    return trip_fare_vs_recent(read_table(spark, root, "landing_trips"))


# ---------------------------------------------------------------------------
# Check SQL (DuckDB)

_TRIP = ", ".join(f"NULLIF({c}, '') AS {c}" for c in TRIP_IDENTITY_COLUMNS)


def _moment(column: str) -> str:
    return f"CASE WHEN contains({column}, ':') THEN {sql_text.timestamp(column)} END"


PEAK_ACTIVE_TRIPS_SQL = f"""
WITH trips AS (
  SELECT s, e FROM (SELECT {_moment('pickup_time')} AS s, {_moment('dropoff_time')} AS e FROM (SELECT DISTINCT {_TRIP} FROM landing_trips) d) t
  WHERE e > s),
changes AS (SELECT s AS moment, 1 AS c FROM trips UNION ALL SELECT e, -1 FROM trips),
levels AS (SELECT moment, sum(sum(c)) OVER (ORDER BY moment) AS level, lead(moment) OVER (ORDER BY moment) AS until FROM changes GROUP BY moment),
by_day AS (
  SELECT greatest(moment, day) AS moment, level, day FROM (
    SELECT *, unnest(generate_series(date_trunc('day', moment), until - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS day FROM levels WHERE level > 0) x)
SELECT CAST(day AS DATE) AS trip_date, CAST(max(level) AS BIGINT) AS peak_trips, arg_min(moment, (-level, moment)) AS peak_time FROM by_day GROUP BY day"""

TRIP_FARE_VS_RECENT_SQL = f"""
WITH trips AS (
  SELECT file_name, {sql_text.whole('pickup_zone')} AS pickup_zone, {_moment('pickup_time')} AS pickup_time, {sql_text.number('fare')} AS fare FROM landing_trips),
hours AS (
  SELECT pickup_zone, date_trunc('hour', pickup_time) AS h, count(*) AS n, avg(fare) AS mean FROM trips
  WHERE pickup_zone IS NOT NULL AND pickup_time IS NOT NULL AND fare IS NOT NULL GROUP BY 1, 2)
SELECT t.file_name, t.pickup_zone, t.pickup_time, t.fare, h.h AS recent_hour, h.n AS recent_trips, h.mean AS recent_fare
FROM trips t ASOF LEFT JOIN hours h ON t.pickup_zone = h.pickup_zone AND date_trunc('hour', t.pickup_time) > h.h"""


_FIRST_ARRIVALS = f"(SELECT {', '.join(TRIP_IDENTITY_COLUMNS)}, min(landed_at) AS landed_at FROM (SELECT landed_at, {_TRIP} FROM landing_trips) r GROUP BY ALL)"

SHARED_RIDE_SAVINGS_SQL = f"""
WITH trips AS (
  SELECT * FROM (SELECT {sql_text.whole('pickup_zone')} AS pickup_zone, {sql_text.whole('dropoff_zone')} AS dropoff_zone, {_moment('pickup_time')} AS s FROM {_FIRST_ARRIVALS} t) p
  WHERE pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL AND s IS NOT NULL),
breaks AS (SELECT *, CASE WHEN s - lag(s) OVER route <= INTERVAL {LONGEST_WAIT} MINUTE THEN 0 ELSE 1 END AS b FROM trips WINDOW route AS (PARTITION BY pickup_zone, dropoff_zone ORDER BY s)),
runs AS (SELECT *, sum(b) OVER (PARTITION BY pickup_zone, dropoff_zone ORDER BY s) AS run FROM breaks),
sizes AS (SELECT pickup_zone, dropoff_zone, count(*) AS n FROM runs GROUP BY pickup_zone, dropoff_zone, run)
SELECT pickup_zone, dropoff_zone, CAST(sum(n) AS BIGINT) AS trips, CAST(sum(n // 2) AS BIGINT) AS saved_rides FROM sizes GROUP BY 1, 2"""

REVENUE_RESTATEMENTS_SQL = f"""
WITH dates AS (
  SELECT CAST({_moment('pickup_time')} AS DATE) AS pickup_date, CAST(landed_at AS DATE) AS report_date, count(*) AS new_trips, sum(coalesce({sql_text.number('total')}, 0)) AS new_revenue
  FROM {_FIRST_ARRIVALS} t GROUP BY 1, 2)
SELECT d.*, CAST(sum(e.new_trips) AS BIGINT) AS known_trips, sum(e.new_revenue) AS known_revenue
FROM dates d JOIN dates e ON e.pickup_date = d.pickup_date AND e.report_date <= d.report_date GROUP BY ALL"""
