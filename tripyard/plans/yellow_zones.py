"""Yellow-cab trips by pickup zone: zones for trips that carry only coordinates, their history, and a demand forecast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.operators.harmonize import line_field
from tripyard.operators.spatial import locate_points
from tripyard.plans.yellow import canonical_rows, yellow_lines
from tripyard.schemas import CANONICAL_YELLOW_COLUMNS, era_by_letter
from tripyard.session import ensure_checkpoint_dir
from tripyard.sources.tables import read_table

# Years that the demand forecast learns from, and the year it is for.
LEARN_YEARS = (2017, 2018)
FORECAST_YEAR = 2019

#: Trips that a weekday, month or year must have before its own level counts as much as the overall one.
STEADY_TRIPS = 2000.0


def backfill_pickup_zones(rows: DataFrame, polygons: DataFrame) -> DataFrame:
    """Canonical rows with the pickup zone of their pickup coordinates, where these lie in a zone.

    Rows without coordinates, or with some outside all zones, keep their ``pickup_location_id``.
    """
    longitude, latitude = (F.col(f"pickup_{c}").try_cast("double") for c in ("longitude", "latitude"))
    located = locate_points(rows, longitude, latitude, polygons, "_zone")
    zone = F.coalesce("_zone", "pickup_location_id").alias("pickup_location_id")
    return located.select(*[zone if c == "pickup_location_id" else c for c in rows.columns])


def yearly_zone_history(rows: DataFrame, polygons: DataFrame) -> DataFrame:
    """Trips and revenue per year of the monthly files and pickup zone, with the zone's name; zone 0 has the trips without one.

    ``rows`` are canonical rows with ``period``. A zone with several polygons has the name of the one with the least
    ``polygon_id``. Trips are added up before the names are joined.
    """
    years = (
        backfill_pickup_zones(rows.select("period", "pickup_longitude", "pickup_latitude", "pickup_location_id", "total_amount"), polygons)
        .groupBy(F.substring("period", 1, 4).cast("int").alias("year"), F.coalesce("pickup_location_id", F.lit(0)).alias("location_id"))
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"))
    )
    names = polygons.groupBy(F.col("location_id").cast("int").alias("location_id")).agg(F.min_by("zone_name", "polygon_id").alias("zone_name"))
    return years.join(names, "location_id", "left").select("year", "location_id", "zone_name", "trips", "revenue")


def daily_zone_trips(lines: DataFrame) -> DataFrame:
    """Trips per pickup zone and date, from the lines of files that name the zone."""
    era = era_by_letter("D")
    fields = lines.filter(F.col("period") >= era.first_period).select(F.split("line", ",", -1).alias("_fields"))
    trips = fields.select(
        line_field("_fields", era, "pickup_location_id").alias("pickup_zone"),
        F.to_date(line_field("_fields", era, "pickup_datetime")).alias("pickup_date"),
    )
    return trips.dropna().groupBy("pickup_zone", "pickup_date").agg(F.count(F.lit(1)).alias("trips"))


def _factors(learned: DataFrame, days: DataFrame, total: float, part: Column, name: str) -> DataFrame:
    """How much busier each part of the calendar is than the average day, held near 1 where trips are few."""
    n_days = days.count()
    seen = learned.groupBy(part.alias(name)).agg(F.sum("trips").alias("seen"))
    expected = days.groupBy(part.alias(name)).agg((F.count(F.lit(1)) * (total / n_days)).alias("expected"))
    ratio = (F.coalesce("seen", F.lit(0)) + STEADY_TRIPS) / (F.col("expected") + STEADY_TRIPS)
    return expected.join(seen, name, "left").select(name, ratio.alias(f"{name}_factor"))


def zone_demand_forecast(daily: DataFrame, learn: tuple[int, int] = LEARN_YEARS, year: int = FORECAST_YEAR) -> DataFrame:
    """Expected and actual trips of every zone on every day of ``year``.

    A zone's level is its mean per day over the years to learn from; days without trips count. It is
    adjusted for the weekday and the month, and for the growth from the first of these years to the last.
    All zones share these factors: single zones have too few trips a day to show their own. ``daily``
    has pickup_zone, pickup_date and trips.
    """
    spark = daily.sparkSession
    ensure_checkpoint_dir(spark)
    daily = daily.checkpoint()
    date = F.col("pickup_date")

    def calendar(first: int, last: int) -> DataFrame:
        return spark.range(1).select(F.explode(F.sequence(F.make_date(F.lit(first), F.lit(1), F.lit(1)), F.make_date(F.lit(last), F.lit(12), F.lit(31)))).alias("pickup_date"))

    days = calendar(*learn)
    learned = daily.filter(F.year(date).between(*learn))
    total = learned.agg(F.sum("trips")).first()[0] or 0
    levels = learned.groupBy("pickup_zone").agg((F.sum("trips") / days.count()).alias("level"))
    years = {r["y"]: r["y_factor"] for r in _factors(learned, days, total, F.year(date), "y").collect()}
    growth = years[learn[1]] / years[learn[0]]
    zone_days = levels.withColumn("pickup_date", F.explode(F.sequence(F.make_date(F.lit(year), F.lit(1), F.lit(1)), F.make_date(F.lit(year), F.lit(12), F.lit(31)))))
    forecast = (
        zone_days.withColumns({"weekday": F.weekday(date), "month": F.month(date)})
        .join(_factors(learned, days, total, F.weekday(date), "weekday"), "weekday")
        .join(_factors(learned, days, total, F.month(date), "month"), "month")
    )
    expected = F.col("level") * F.col("weekday_factor") * F.col("month_factor") * F.lit(growth)
    return forecast.join(daily, ["pickup_zone", "pickup_date"], "left").select(
        "pickup_zone", "pickup_date", F.coalesce("trips", F.lit(0)).cast("long").alias("trips"), expected.alias("forecast")
    )


def run_yellow_zone_backfill(spark: SparkSession, root: str) -> DataFrame:
    rows = canonical_rows(yellow_lines(spark, root), with_period=False)
    return backfill_pickup_zones(rows, read_table(spark, root, "taxi_zone_polygons")).select(*CANONICAL_YELLOW_COLUMNS)


def run_yearly_zone_history(spark: SparkSession, root: str) -> DataFrame:
    return yearly_zone_history(canonical_rows(yellow_lines(spark, root)), read_table(spark, root, "taxi_zone_polygons"))


def run_zone_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    return zone_demand_forecast(daily_zone_trips(yellow_lines(spark, root)))
