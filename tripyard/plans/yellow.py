"""Yellow-cab trips: four historical layouts, one canonical table, and reports on it.

Two entry points give the same canonical rows:

* files: :func:`load_yellow_trips` reads ``yellow_tripdata_<period>.csv`` files
  (UTF-16, header, fields by position) with each period's layout;
* lines: :func:`canonical_rows` parses the raw lines of a lines table with the
  same CSV parser, one pass, choosing each row's layout by its period.

Reports aggregate the canonical rows; each is one ``groupBy`` (plus a window
over already-aggregated counts where a share of a total is needed).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.functions import sql_text as _sql
from tripyard.functions.trips import seconds_between
from tripyard.operators import models
from tripyard.operators.harmonize import era_of_period, line_field, parse_lines
from tripyard.schemas import CANONICAL_YELLOW_COLUMNS, YELLOW_ERAS, era_by_letter, yellow_source_type
from tripyard.session import new_work_dir
from tripyard.sources.months import DEFAULT_ENCODING, Encoding, read_months
from tripyard.sources.tables import read_table

# Periods loaded by default when only some months are wanted: both sides of every era boundary.
DEFAULT_PERIODS = ("2014-12", "2015-01", "2016-06", "2016-07", "2016-12", "2017-01")

# Money columns that add up to total_amount.
FARE_COMPONENTS = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge")

# Tolerance when reconciling a total with its components.
AMOUNT_TOLERANCE = 0.005

# Distance bands: (label, lower bound inclusive); 'negative' below 0, NULL for unknown.
DISTANCE_BANDS = (("0-1", 0.0), ("1-2", 1.0), ("2-5", 2.0), ("5-10", 5.0), ("10+", 10.0))


def yellow_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "yellow_trip_lines")


def canonical_rows(lines: DataFrame, with_period: bool = True) -> DataFrame:
    """Canonical rows of raw monthly-file lines, plus ``period`` (the file's month) when asked."""
    return parse_lines(lines, keep=("period",) if with_period else ())


def harmonize_era(lines: DataFrame, letter: str) -> DataFrame:
    """Canonical rows of the lines of one era's month files only."""
    era = era_by_letter(letter)
    cond = F.col("period") >= era.first_period
    if era.last_period is not None:
        cond = cond & (F.col("period") <= era.last_period)
    return parse_lines(lines.filter(cond), keep=(), eras=(era,))


def load_yellow_trips(
    spark: SparkSession, files_root: str, periods: Iterable[str] | None = None, with_source: bool = False, encoding: Encoding = DEFAULT_ENCODING
) -> DataFrame:
    """Monthly yellow-cab files → canonical 24-column table (all months present, or ``periods``).

    ``encoding`` is one for all files or a mapping from the beginning of a period ('2010', '2016-07') to the encoding of its files.
    """
    return read_months(spark, files_root, periods, encoding=encoding, with_source=with_source)


# ---------------------------------------------------------------------------
# Line checks


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Per period: lines, blank lines, lines short or long for the era, and lines with a bad value.

    A value is bad when its field is non-empty but doesn't parse as declared (not an int, a double or a real YYYY-MM-DD HH:MM:SS time).
    """
    era = era_of_period(F.col("period"))
    blank = F.col("line") == ""
    fields = F.split(F.col("line"), ",", -1)
    parsed = lines.select("period", era.alias("era"), blank.alias("blank"), fields.alias("fields"))
    expected = F.lit(None).cast("int")
    bad = F.lit(False)
    for e in YELLOW_ERAS:
        expected = F.when(F.col("era") == e.letter, F.lit(e.width)).otherwise(expected)
        checks = [
            (F.coalesce(F.try_element_at(F.col("fields"), F.lit(i + 1)), F.lit("")) != "") & line_field("fields", e, name).isNull()
            for i, name in enumerate(e.fields)
            if yellow_source_type(name) != "string"
        ]
        any_bad = checks[0]
        for c in checks[1:]:
            any_bad = any_bad | c
        bad = F.when(F.col("era") == e.letter, any_bad).otherwise(bad)
    base = parsed.withColumn("n", F.size("fields"))
    rows = base.select("period", "era", "blank", (F.col("n") - expected).alias("excess"), bad.alias("bad"))
    return rows.groupBy("period", "era").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("blank").alias("blank"),
        F.count_if(~F.col("blank") & (F.col("excess") < 0)).alias("short"),
        F.count_if(~F.col("blank") & (F.col("excess") > 0)).alias("long"),
        F.count_if(~F.col("blank") & F.col("bad")).alias("bad_value"),
    ).select("period", "era", "lines", "blank", "short", "long", "bad_value")


def stray_rows(rows: DataFrame) -> DataFrame:
    """Per (file period, trip year, trip month): rows whose pickup month is not the file's month."""
    ym = F.concat_ws("-", F.col("trip_year"), F.col("trip_month"))
    stray = rows.filter(F.col("trip_year").isNull() | F.col("trip_month").isNull() | (ym != F.col("period")))
    return stray.groupBy("period", "trip_year", "trip_month").agg(F.count(F.lit(1)).alias("rows"))


def amount_reconciliation(rows: DataFrame, tolerance: float = AMOUNT_TOLERANCE) -> DataFrame:
    """Per period: rows, rows with every amount present, and those whose total differs from its parts."""
    amounts = [*FARE_COMPONENTS, "total_amount"]
    checked = F.lit(True)
    for c in amounts:
        checked = checked & F.col(c).isNotNull()
    parts = F.col(FARE_COMPONENTS[0])
    for c in FARE_COMPONENTS[1:]:
        parts = parts + F.col(c)
    off = F.abs(F.col("total_amount") - parts) > F.lit(tolerance)
    return rows.groupBy("period").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(checked).alias("checked"),
        F.count_if(checked & off).alias("mismatched"),
    )


def null_profile(rows: DataFrame) -> DataFrame:
    """Per period and canonical column: NULL count (sentinels are not NULL) and the period's rows."""
    counts = rows.groupBy("period").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"n_{c}") for c in CANONICAL_YELLOW_COLUMNS],
    )
    long = counts.unpivot(
        ["period", "rows"], [f"n_{c}" for c in CANONICAL_YELLOW_COLUMNS], "column_key", "nulls"
    )
    return long.select("period", F.substring(F.col("column_key"), 3, 64).alias("column_name"), "nulls", "rows")


# ---------------------------------------------------------------------------
# Reports


def monthly_revenue(rows: DataFrame) -> DataFrame:
    """Per pickup year and month: trips and the sums of fare, tip and total."""
    return rows.groupBy("trip_year", "trip_month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("fare_amount").alias("fare_sum"),
        F.sum("tip_amount").alias("tip_sum"),
        F.sum("total_amount").alias("total_sum"),
    )


def _share_within(counts: DataFrame, group: list[str]) -> DataFrame:
    # The window runs over aggregated counts: one partition per group of already-small rows.
    w = Window.partitionBy(*group)
    return counts.withColumn("share", F.col("trips") / F.sum("trips").over(w))


def payment_mix_by_year(rows: DataFrame) -> DataFrame:
    """Share of trips by payment type text within each pickup year."""
    counts = rows.groupBy("trip_year", "payment_type").agg(F.count(F.lit(1)).alias("trips"))
    return _share_within(counts, ["trip_year"])


def vendor_share_monthly(rows: DataFrame) -> DataFrame:
    """Share of trips by vendor text within each pickup year and month."""
    counts = rows.groupBy("trip_year", "trip_month", "vendor_id").agg(F.count(F.lit(1)).alias("trips"))
    return _share_within(counts, ["trip_year", "trip_month"])


def tipped_share_by_month(rows: DataFrame) -> DataFrame:
    """Per pickup year and month: trips, trips with a positive tip, and their share."""
    agg = rows.groupBy("trip_year", "trip_month").agg(
        F.count(F.lit(1)).alias("trips"), F.count_if(F.col("tip_amount") > 0).alias("tipped")
    )
    return agg.withColumn("share", F.col("tipped") / F.col("trips"))


def distance_band(distance) -> "F.Column":
    """Band label of a trip distance; 'negative' below 0, NULL when unknown."""
    expr = F.when(distance < 0, F.lit("negative"))
    for label, low in reversed(DISTANCE_BANDS):
        expr = expr.when(distance >= low, F.lit(label))
    return expr


def trip_distance_bands(rows: DataFrame) -> DataFrame:
    """Trips and mean fare per distance band."""
    return rows.groupBy(distance_band(F.col("trip_distance")).alias("band")).agg(
        F.count(F.lit(1)).alias("trips"), F.avg("fare_amount").alias("mean_fare")
    )


def passenger_count_distribution(rows: DataFrame) -> DataFrame:
    """Trips per passenger count within each era of the source file."""
    return rows.groupBy(era_of_period(F.col("period")).alias("era"), "passenger_count").agg(
        F.count(F.lit(1)).alias("trips")
    )


def fare_per_mile_by_year(rows: DataFrame) -> DataFrame:
    """Per pickup year, over trips with positive distance and fare: trips, miles, fare per mile."""
    kept = rows.filter((F.col("trip_distance") > 0) & (F.col("fare_amount") > 0))
    agg = kept.groupBy("trip_year").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("trip_distance").alias("miles"), F.sum("fare_amount").alias("fare")
    )
    return agg.select("trip_year", "trips", "miles", (F.col("fare") / F.col("miles")).alias("fare_per_mile"))


# Payment codes of the later layouts and the category each means (public trip-record data dictionary).
PAYMENT_CODES = {"1": "card", "2": "cash", "3": "no_charge", "4": "dispute", "5": "unknown", "6": "voided"}

# First letters of the spelled-out payment texts of the oldest layout and their category.
PAYMENT_TEXT_PREFIXES = (("cr", "card"), ("ca", "cash"), ("cs", "cash"), ("no", "no_charge"), ("di", "dispute"), ("un", "unknown"), ("vo", "voided"))

# Fastest plausible average speed of a taxi trip, in miles per hour.
MAX_PLAUSIBLE_MPH = 100.0


def payment_category(c) -> Column:
    """One payment category across layouts: numeric codes and spelled-out texts ('CSH', 'Cash', 'CRD')."""
    text = F.lower(F.trim(F.col(c) if isinstance(c, str) else c))
    expr = None
    for code, cat in PAYMENT_CODES.items():
        cond = text == code
        expr = F.when(cond, F.lit(cat)) if expr is None else expr.when(cond, F.lit(cat))
    for prefix, cat in PAYMENT_TEXT_PREFIXES:
        expr = expr.when(text.startswith(prefix), F.lit(cat))
    return expr.when(text.isNotNull() & (text != ""), F.lit("other"))


def payment_category_mix(rows: DataFrame) -> DataFrame:
    """Share of trips by harmonised payment category within each pickup year."""
    counts = rows.groupBy("trip_year", payment_category("payment_type").alias("payment_category")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    return _share_within(counts, ["trip_year"])


def tip_rate_by_payment(rows: DataFrame) -> DataFrame:
    """Per pickup year and harmonised payment category: trips, tipped trips, their share and the mean tip rate.

    The tip rate is tip over fare, averaged over trips with a positive fare
    and a known tip; it is NULL for a group without such trips. Cash tips are
    not recorded in the trip data, so the category explains most of the gap.
    """
    fare, tip = F.col("fare_amount"), F.col("tip_amount")
    rated = F.when((fare > 0) & tip.isNotNull(), tip / fare)
    agg = rows.groupBy("trip_year", payment_category("payment_type").alias("payment_category")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(tip > 0).alias("tipped"),
        F.avg(rated).alias("mean_tip_rate"),
    )
    return agg.select(
        "trip_year", "payment_category", "trips", "tipped",
        (F.col("tipped") / F.col("trips")).alias("tipped_share"), "mean_tip_rate",
    )


# Payment texts and codes that revenue is reported by; every other text is 'other'.
REVENUE_PAYMENTS = {"card": ("crd", "credit", "1"), "cash": ("csh", "cash", "2"), "no charge": ("no charge", "3"), "dispute": ("dispute", "4")}


def revenue_subtotals(rows: DataFrame) -> DataFrame:
    """Trips and revenue by pickup year, vendor and payment, with every subtotal and the grand total.

    A column that a row sums over is NULL and flagged (``all_years`` and so on), which tells totals from
    trips whose value is NULL. Trips are summed to one row per combination before the totals are built.
    """
    text = F.lower(F.trim("payment_type"))
    payment = F.when(text.isNotNull(), F.lit("other"))
    for name, texts in REVENUE_PAYMENTS.items():
        payment = F.when(text.isin(*texts), F.lit(name)).otherwise(payment)
    keys = {"trip_year": "all_years", "vendor_id": "all_vendors", "payment": "all_payments"}
    sums = rows.groupBy("trip_year", "vendor_id", payment.alias("payment")).agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("amount"))
    return (
        sums.cube(*keys)
        .agg(*[(F.grouping(k) == 1).alias(flag) for k, flag in keys.items()], F.sum("n").alias("trips"), F.sum("amount").alias("revenue"))
    )


def speed_outliers(rows: DataFrame, max_mph: float = MAX_PLAUSIBLE_MPH) -> DataFrame:
    """Per month file: trips with distance and both times, those ending before they start, and impossibly fast ones."""
    secs = seconds_between("pickup_datetime", "dropoff_datetime")
    checked = F.col("trip_distance").isNotNull() & secs.isNotNull()
    mph = F.col("trip_distance") / (secs / F.lit(3600.0))
    return rows.groupBy("period").agg(
        F.count_if(checked).alias("checked"),
        F.count_if(checked & (secs < 0)).alias("negative_duration"),
        F.count_if(checked & (secs > 0) & (mph > F.lit(max_mph))).alias("too_fast"),
    )


def weekday_hour_demand(rows: DataFrame) -> DataFrame:
    """Per ISO weekday (1 Monday .. 7 Sunday) and hour of pickup: trips, mean fare and mean distance.

    Rows without a pickup time are left out. The grouping has at most 168
    keys, so the partial aggregate before the shuffle leaves one row per key
    and task whatever the size of the table.
    """
    pickup = F.col("pickup_datetime")
    return (
        rows.filter(pickup.isNotNull())
        .groupBy(
            (F.weekday(pickup) + 1).cast("int").alias("iso_weekday"),
            F.hour(pickup).cast("int").alias("pickup_hour"),
        )
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg("fare_amount").alias("mean_fare"),
            F.avg("trip_distance").alias("mean_distance"),
        )
    )


def usable_coordinate(c: str, bound: float) -> Column:
    """A canonical coordinate text that reads as a number other than 0 within [-bound, bound]."""
    v = F.col(c).try_cast("double")
    return v.isNotNull() & (v != 0) & v.between(-bound, bound)


def zone_backfill_need(rows: DataFrame) -> DataFrame:
    """Per month file: trips, trips without a pickup zone (NULL or 0), and those of them with usable pickup coordinates.

    The older layouts carry coordinates instead of zone ids; the last count is
    how many trips a point-in-zone lookup could place.
    """
    zone = F.col("pickup_location_id")
    without_zone = zone.isNull() | (zone == 0)
    located = usable_coordinate("pickup_longitude", 180.0) & usable_coordinate("pickup_latitude", 90.0)
    return rows.groupBy("period").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(without_zone).alias("without_zone"),
        F.count_if(without_zone & located).alias("with_coordinates"),
    )


# ---------------------------------------------------------------------------
# Runners over a folder of tables


def _rows(spark: SparkSession, root: str) -> DataFrame:
    return canonical_rows(yellow_lines(spark, root))


def run_harmonize_era_a(spark: SparkSession, root: str) -> DataFrame:
    return harmonize_era(yellow_lines(spark, root), "A")


def run_harmonize_era_b(spark: SparkSession, root: str) -> DataFrame:
    return harmonize_era(yellow_lines(spark, root), "B")


def run_harmonize_era_c(spark: SparkSession, root: str) -> DataFrame:
    return harmonize_era(yellow_lines(spark, root), "C")


def run_harmonize_era_d(spark: SparkSession, root: str) -> DataFrame:
    return harmonize_era(yellow_lines(spark, root), "D")


def run_yellow_malformed_lines(spark: SparkSession, root: str) -> DataFrame:
    return malformed_lines(yellow_lines(spark, root))


def run_yellow_stray_rows(spark: SparkSession, root: str) -> DataFrame:
    return stray_rows(_rows(spark, root))


def run_yellow_amount_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return amount_reconciliation(_rows(spark, root))


def run_yellow_null_profile(spark: SparkSession, root: str) -> DataFrame:
    return null_profile(_rows(spark, root))


def run_monthly_yellow_revenue(spark: SparkSession, root: str) -> DataFrame:
    return monthly_revenue(_rows(spark, root))


def run_payment_mix_by_year(spark: SparkSession, root: str) -> DataFrame:
    return payment_mix_by_year(_rows(spark, root))


def run_tipped_share_by_month(spark: SparkSession, root: str) -> DataFrame:
    return tipped_share_by_month(_rows(spark, root))


def run_trip_distance_bands(spark: SparkSession, root: str) -> DataFrame:
    return trip_distance_bands(_rows(spark, root))


def run_vendor_share_monthly(spark: SparkSession, root: str) -> DataFrame:
    return vendor_share_monthly(_rows(spark, root))


def run_passenger_count_distribution(spark: SparkSession, root: str) -> DataFrame:
    return passenger_count_distribution(_rows(spark, root))


def run_payment_category_mix(spark: SparkSession, root: str) -> DataFrame:
    return payment_category_mix(_rows(spark, root))


def run_yellow_tip_rate_by_payment(spark: SparkSession, root: str) -> DataFrame:
    return tip_rate_by_payment(_rows(spark, root))


def run_yellow_zone_backfill_need(spark: SparkSession, root: str) -> DataFrame:
    return zone_backfill_need(_rows(spark, root))


def run_revenue_subtotals(spark: SparkSession, root: str) -> DataFrame:
    return revenue_subtotals(_rows(spark, root))


def run_yellow_speed_outliers(spark: SparkSession, root: str) -> DataFrame:
    return speed_outliers(_rows(spark, root))


def run_yellow_weekday_hour_demand(spark: SparkSession, root: str) -> DataFrame:
    return weekday_hour_demand(_rows(spark, root))


def run_fare_per_mile_by_year(spark: SparkSession, root: str) -> DataFrame:
    return fare_per_mile_by_year(_rows(spark, root))


# ---------------------------------------------------------------------------
# Models: learn on earlier years, score 2019

# Last file period used for training; later periods are scored.
TRAIN_UNTIL = "2018-12"
SCORE_YEAR = "2019"


def tip_probability(spark: SparkSession, rows: DataFrame, model_dir: str) -> DataFrame:
    """Train the tip model on files up to 2018-12, keep it in ``model_dir``, score the 2019 files."""
    labelled = models.tip_features(rows)
    model = models.fit_tip_model(labelled.filter(F.col("period") <= TRAIN_UNTIL))
    model = models.save_model(model, model_dir)
    scored = models.score_tips(model, labelled.filter(F.substring("period", 1, 4) == SCORE_YEAR))
    return scored.select("period", "tipped", "p_tip")


def fare_prediction(spark: SparkSession, rows: DataFrame, model_dir: str) -> DataFrame:
    """Train the fare model on files up to 2018-12, keep it in ``model_dir``, predict 2019 fares."""
    kept = models.fare_features(rows)
    model = models.fit_fare_model(kept.filter(F.col("period") <= TRAIN_UNTIL))
    model = models.save_model(model, model_dir)
    scored = models.score_fares(model, kept.filter(F.substring("period", 1, 4) == SCORE_YEAR))
    return scored.select("period", "fare_amount", "predicted_fare")


def run_tip_probability_model(spark: SparkSession, root: str) -> DataFrame:
    return tip_probability(spark, _rows(spark, root), new_work_dir(spark, "tip-model"))


def run_fare_regression_model(spark: SparkSession, root: str) -> DataFrame:
    return fare_prediction(spark, _rows(spark, root), new_work_dir(spark, "fare-model"))


# ---------------------------------------------------------------------------
# Check SQL (DuckDB, over the tables registered as views under their names)

_C = _sql.canonical_yellow()
_CANON = ", ".join(CANONICAL_YELLOW_COLUMNS)


def _era_lines_sql(letter: str) -> str:
    era = era_by_letter(letter)
    cond = f"period >= '{era.first_period}'" + (f" AND period <= '{era.last_period}'" if era.last_period else "")
    return f"SELECT {_CANON} FROM {_C} c WHERE {cond}"


HARMONIZE_ERA_A_SQL = _era_lines_sql("A")
HARMONIZE_ERA_B_SQL = _era_lines_sql("B")
HARMONIZE_ERA_C_SQL = _era_lines_sql("C")
HARMONIZE_ERA_D_SQL = _era_lines_sql("D")

LOAD_YELLOW_TRIPS_SQL = f"SELECT {_CANON} FROM {_C} c"

LOAD_YELLOW_PERIODS_SQL = (
    f"SELECT {_CANON} FROM {_C} c WHERE period IN ({', '.join(repr(p) for p in DEFAULT_PERIODS)})"
)

YELLOW_BY_SOURCE_SQL = f"SELECT {_CANON}, period AS source_period FROM {_C} c"

YELLOW_STRAY_ROWS_SQL = f"""
SELECT period, trip_year, trip_month, count(*) AS "rows" FROM {_C} c
WHERE trip_year IS NULL OR trip_month IS NULL OR trip_year || '-' || trip_month <> period
GROUP BY 1, 2, 3"""

YELLOW_AMOUNT_RECONCILIATION_SQL = f"""
SELECT period, count(*) AS "rows",
       count(*) FILTER (WHERE {" AND ".join(f"{c} IS NOT NULL" for c in (*FARE_COMPONENTS, "total_amount"))}) AS checked,
       count(*) FILTER (WHERE {" AND ".join(f"{c} IS NOT NULL" for c in (*FARE_COMPONENTS, "total_amount"))}
                        AND abs(total_amount - ({" + ".join(FARE_COMPONENTS)})) > {AMOUNT_TOLERANCE}) AS mismatched
FROM {_C} c GROUP BY 1"""

YELLOW_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT period, '{col}' AS column_name, count(*) FILTER (WHERE {col} IS NULL) AS nulls, count(*) AS \"rows\" "
    f"FROM {_C} c GROUP BY period"
    for col in CANONICAL_YELLOW_COLUMNS
)

MONTHLY_YELLOW_REVENUE_SQL = f"""
SELECT trip_year, trip_month, count(*) AS trips, sum(fare_amount) AS fare_sum, sum(tip_amount) AS tip_sum,
       sum(total_amount) AS total_sum
FROM {_C} c GROUP BY 1, 2"""

PAYMENT_MIX_BY_YEAR_SQL = f"""
SELECT trip_year, payment_type, trips, trips / sum(trips) OVER (PARTITION BY trip_year) AS share
FROM (SELECT trip_year, payment_type, count(*) AS trips FROM {_C} c GROUP BY 1, 2) t"""

TIPPED_SHARE_BY_MONTH_SQL = f"""
SELECT trip_year, trip_month, count(*) AS trips, count(*) FILTER (WHERE tip_amount > 0) AS tipped,
       count(*) FILTER (WHERE tip_amount > 0) / count(*) AS share
FROM {_C} c GROUP BY 1, 2"""

TRIP_DISTANCE_BANDS_SQL = f"""
SELECT CASE WHEN trip_distance < 0 THEN 'negative' WHEN trip_distance < 1 THEN '0-1'
            WHEN trip_distance < 2 THEN '1-2' WHEN trip_distance < 5 THEN '2-5'
            WHEN trip_distance < 10 THEN '5-10' WHEN trip_distance >= 10 THEN '10+' END AS band,
       count(*) AS trips, avg(fare_amount) AS mean_fare
FROM {_C} c GROUP BY 1"""

VENDOR_SHARE_MONTHLY_SQL = f"""
SELECT trip_year, trip_month, vendor_id, trips,
       trips / sum(trips) OVER (PARTITION BY trip_year, trip_month) AS share
FROM (SELECT trip_year, trip_month, vendor_id, count(*) AS trips FROM {_C} c GROUP BY 1, 2, 3) t"""

PASSENGER_COUNT_DISTRIBUTION_SQL = f"""
SELECT {_sql.era_case()} AS era, passenger_count, count(*) AS trips FROM {_C} c GROUP BY 1, 2"""

FARE_PER_MILE_BY_YEAR_SQL = f"""
SELECT trip_year, count(*) AS trips, sum(trip_distance) AS miles, sum(fare_amount) / sum(trip_distance) AS fare_per_mile
FROM {_C} c WHERE trip_distance > 0 AND fare_amount > 0 GROUP BY 1"""


def _malformed_sql() -> str:
    blank = "line = ''"
    n = "len(string_split(line, ','))"
    width = " ".join(f"WHEN era = '{e.letter}' THEN {e.width}" for e in YELLOW_ERAS)
    bad_parts = []
    for e in YELLOW_ERAS:
        checks = []
        for i, name in enumerate(e.fields):
            t = yellow_source_type(name)
            if t == "string":
                continue
            raw = f"coalesce(list_extract(string_split(line, ','), {i + 1}), '')"
            checks.append(f"({raw} <> '' AND {_sql._typed_field(i, t if t != 'timestamp_ntz' else 'timestamp_ntz')} IS NULL)")
        bad_parts.append(f"WHEN era = '{e.letter}' THEN ({' OR '.join(checks)})")
    bad = "CASE " + " ".join(bad_parts) + " END"
    return f"""
SELECT period, era, count(*) AS lines, count(*) FILTER (WHERE {blank}) AS blank,
       count(*) FILTER (WHERE NOT ({blank}) AND {n} < (CASE {width} END)) AS short,
       count(*) FILTER (WHERE NOT ({blank}) AND {n} > (CASE {width} END)) AS long,
       count(*) FILTER (WHERE NOT ({blank}) AND {bad}) AS bad_value
FROM (SELECT *, {_sql.era_case()} AS era FROM yellow_trip_lines) l GROUP BY 1, 2"""


YELLOW_MALFORMED_LINES_SQL = _malformed_sql()


def _payment_category_sql(col: str) -> str:
    t = f"lower(trim({col}))"
    parts = [f"WHEN {t} = '{code}' THEN '{cat}'" for code, cat in PAYMENT_CODES.items()]
    parts += [f"WHEN starts_with({t}, '{p}') THEN '{cat}'" for p, cat in PAYMENT_TEXT_PREFIXES]
    parts.append(f"WHEN {t} IS NOT NULL AND {t} <> '' THEN 'other'")
    return "CASE " + " ".join(parts) + " END"


PAYMENT_CATEGORY_MIX_SQL = f"""
SELECT trip_year, payment_category, trips, trips / sum(trips) OVER (PARTITION BY trip_year) AS share
FROM (SELECT trip_year, {_payment_category_sql('payment_type')} AS payment_category, count(*) AS trips
      FROM {_C} c GROUP BY 1, 2) t"""

YELLOW_SPEED_OUTLIERS_SQL = f"""
SELECT period,
       count(*) FILTER (WHERE trip_distance IS NOT NULL AND s IS NOT NULL) AS checked,
       count(*) FILTER (WHERE trip_distance IS NOT NULL AND s IS NOT NULL AND s < 0) AS negative_duration,
       count(*) FILTER (WHERE trip_distance IS NOT NULL AND s > 0 AND trip_distance / (s / 3600.0) > {MAX_PLAUSIBLE_MPH}) AS too_fast
FROM (SELECT *, date_diff('microsecond', pickup_datetime, dropoff_datetime) / 1e6 AS s FROM {_C} c) x
GROUP BY period"""

YELLOW_WEEKDAY_HOUR_DEMAND_SQL = f"""
SELECT CAST(isodow(pickup_datetime) AS INTEGER) AS iso_weekday, CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
       count(*) AS trips, avg(fare_amount) AS mean_fare, avg(trip_distance) AS mean_distance
FROM {_C} c WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2"""

YELLOW_TIP_RATE_BY_PAYMENT_SQL = f"""
SELECT trip_year, payment_category, count(*) AS trips, count(*) FILTER (WHERE tip_amount > 0) AS tipped,
       count(*) FILTER (WHERE tip_amount > 0) / count(*) AS tipped_share,
       avg(CASE WHEN fare_amount > 0 AND tip_amount IS NOT NULL THEN tip_amount / fare_amount END) AS mean_tip_rate
FROM (SELECT *, {_payment_category_sql('payment_type')} AS payment_category FROM {_C} c) x
GROUP BY 1, 2"""

YELLOW_ZONE_BACKFILL_NEED_SQL = f"""
SELECT period, count(*) AS trips,
       count(*) FILTER (WHERE pickup_location_id IS NULL OR pickup_location_id = 0) AS without_zone,
       count(*) FILTER (WHERE (pickup_location_id IS NULL OR pickup_location_id = 0)
                          AND lon <> 0 AND lon BETWEEN -180 AND 180 AND lat <> 0 AND lat BETWEEN -90 AND 90) AS with_coordinates
FROM (SELECT *, TRY_CAST(pickup_longitude AS DOUBLE) AS lon, TRY_CAST(pickup_latitude AS DOUBLE) AS lat FROM {_C} c) x
GROUP BY period"""

REVENUE_SUBTOTALS_SQL = f"""
SELECT trip_year, vendor_id, payment, grouping(trip_year) = 1 AS all_years, grouping(vendor_id) = 1 AS all_vendors,
       grouping(payment) = 1 AS all_payments, CAST(count(*) AS BIGINT) AS trips, sum(total_amount) AS revenue
FROM (SELECT *, CASE lower(trim(payment_type))
        {" ".join(f"WHEN '{t}' THEN '{name}'" for name, texts in REVENUE_PAYMENTS.items() for t in texts)}
        ELSE CASE WHEN payment_type IS NOT NULL THEN 'other' END END AS payment FROM {_C} c) x
GROUP BY CUBE (trip_year, vendor_id, payment)"""
