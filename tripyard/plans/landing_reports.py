"""Reports over landing-zone trips.

Every report reads the landing rows as text and parses what it needs with the
strict parsers, so one bad cell never fails a job. Aggregations are plain
``groupBy`` aggregates: Spark combines map-side before the shuffle, so a hot
pickup zone (one zone carries about a tenth of all trips) costs one partial
row per task, not a skewed reducer. Per-group winners use ``max`` over a
struct instead of a window, so no group is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.functions import sql_text as _sql
from tripyard.functions.parsing import blank_to_null, parse_number, parse_timestamp, parsed_landing
from tripyard.functions.trips import indicator, seconds_between, tips_rate, uniform_value, unit_hash
from tripyard.operators.listing import first_rows
from tripyard.schemas import LANDING_COLUMNS, LANDING_CSV_COLUMNS
from tripyard.sources.tables import read_table


def landing(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landing_trips")


def as_read(df: DataFrame, columns=LANDING_CSV_COLUMNS) -> DataFrame:
    """The CSV columns as a CSV reader returns them: '' is NULL, other text exact."""
    return df.withColumns({c: blank_to_null(c) for c in columns})


# ---------------------------------------------------------------------------
# Daily and zone summaries


def daily_vendor_summary(df: DataFrame) -> DataFrame:
    """Per pickup date and vendor text: trips, fare and tip sums, mean tip rate."""
    rows = df.select(
        F.to_date(parse_timestamp("pickup_time")).alias("pickup_date"),
        blank_to_null("vendor").alias("vendor"),
        parse_number("fare").alias("fare_v"),
        parse_number("tips").alias("tips_v"),
        tips_rate("tips", "total").alias("rate"),
    )
    return rows.groupBy("pickup_date", "vendor").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("fare_v").alias("fare_sum"),
        F.sum("tips_v").alias("tips_sum"),
        F.avg("rate").alias("mean_tips_rate"),
    )


def hourly_tip_profile(df: DataFrame) -> DataFrame:
    """Per hour of pickup: trips, trips with a positive tip, and the mean tip rate (tips over total).

    Rows whose pickup time does not parse are left out; the rate is the one
    the cleansed table carries, so NULL rates do not count in the mean.
    """
    rows = df.select(
        F.hour(parse_timestamp("pickup_time")).alias("pickup_hour"),
        parse_number("tips").alias("tips_v"),
        tips_rate("tips", "total").alias("rate"),
    )
    return (
        rows.filter(F.col("pickup_hour").isNotNull())
        .groupBy("pickup_hour")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_if(F.col("tips_v") > 0).alias("tipped"),
            F.avg("rate").alias("mean_tips_rate"),
        )
    )

def zone_flow_matrix(df: DataFrame) -> DataFrame:
    """Origin-destination trip counts with mean stated duration; NULL zones are their own value."""
    p = parsed_landing(df)
    return p.groupBy(
        F.col("pickup_zone_id").alias("pickup_zone"), F.col("dropoff_zone_id").alias("dropoff_zone")
    ).agg(F.count(F.lit(1)).alias("trips"), F.avg("duration_sec").alias("mean_seconds"))


def zone_net_flow(df: DataFrame) -> DataFrame:
    """Per zone: trips starting there, trips ending there, and the net outflow (starts minus ends).

    One scan: every row becomes its pickup side and its drop-off side before
    the partial aggregate, so the shuffle carries one row per zone and task.
    A NULL zone on one side leaves that side out.
    """
    p = parsed_landing(df)
    sides = F.explode(
        F.array(
            F.struct(F.col("pickup_zone_id").alias("zone"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
            F.struct(F.col("dropoff_zone_id").alias("zone"), F.lit(0).alias("starts"), F.lit(1).alias("ends")),
        )
    )
    counts = (
        p.select(sides.alias("side"))
        .select("side.*")
        .filter(F.col("zone").isNotNull())
        .groupBy("zone")
        .agg(F.sum("starts").alias("pickups"), F.sum("ends").alias("dropoffs"))
    )
    return counts.withColumn("net_outflow", F.col("pickups") - F.col("dropoffs"))

def _zone_hour_counts(df: DataFrame) -> DataFrame:
    p = parsed_landing(df).filter(F.col("pickup_ts").isNotNull() & F.col("pickup_zone_id").isNotNull())
    return p.groupBy(F.col("pickup_zone_id").alias("pickup_zone"), F.hour("pickup_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips")
    )


def hourly_zone_demand(df: DataFrame) -> DataFrame:
    """Trips per parsed pickup zone and hour of day."""
    return _zone_hour_counts(df)


def busiest_hour_per_zone(df: DataFrame) -> DataFrame:
    """Each zone's busiest hour of day (earliest on ties), its trips and the zone's total."""
    counts = _zone_hour_counts(df)
    best = counts.groupBy("pickup_zone").agg(
        F.max(F.struct(F.col("trips"), (-F.col("hour")).alias("neg_hour"))).alias("best"),
        F.sum("trips").alias("zone_trips"),
    )
    return best.select(
        "pickup_zone",
        (-F.col("best.neg_hour")).cast("int").alias("hour"),
        F.col("best.trips").alias("trips"),
        "zone_trips",
    )


def top_pickup_zones(df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` pickup zones with most trips (ties by zone number), ranked 1..n."""
    counts = (
        parsed_landing(df)
        .filter(F.col("pickup_zone_id").isNotNull())
        .groupBy(F.col("pickup_zone_id").alias("pickup_zone"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    top = counts.orderBy(F.desc("trips"), F.asc("pickup_zone")).limit(n)
    # The window sees at most n rows.
    w = Window.orderBy(F.desc("trips"), F.asc("pickup_zone"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "pickup_zone", "trips")


def running_daily_revenue(df: DataFrame) -> DataFrame:
    """Per pickup date: trips, revenue (sum of totals, 0 if none) and the running revenue."""
    p = parsed_landing(df).filter(F.col("pickup_ts").isNotNull())
    daily = p.groupBy(F.to_date("pickup_ts").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.coalesce(F.sum("total_value"), F.lit(0.0)).alias("revenue"),
    )
    # One row per date reaches the window: its size is the number of days, not trips.
    w = Window.orderBy("pickup_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("pickup_date", "trips", "revenue", F.sum("revenue").over(w).alias("running_revenue"))


def top_zones_per_day(df: DataFrame, k: int = 3) -> DataFrame:
    """Per pickup date, zones whose dense rank by trips is at most ``k``."""
    p = parsed_landing(df).filter(F.col("pickup_ts").isNotNull() & F.col("pickup_zone_id").isNotNull())
    counts = p.groupBy(F.to_date("pickup_ts").alias("pickup_date"), F.col("pickup_zone_id").alias("pickup_zone")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    # Each window partition holds one day's zone counts, already aggregated.
    w = Window.partitionBy("pickup_date").orderBy(F.desc("trips"))
    ranked = counts.withColumn("rank", F.dense_rank().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= k)


# ---------------------------------------------------------------------------
# Row flags, totals and listings


def no_tip_indicator(df: DataFrame) -> DataFrame:
    """Every landing row plus ``no_tip``: 1 when tips is a number equal to 0, else 0."""
    return df.withColumn("no_tip", indicator(parse_number("tips") == 0))


def column_totals(df: DataFrame, columns=("fare", "tips", "total")) -> DataFrame:
    """Row count and the sums of the parsed money columns (NULLs skipped, NULL if none)."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.sum(parse_number(c)).alias(f"{c}_sum") for c in columns],
    )


def predicate_share(df: DataFrame, predicate, scale: float = 1.0) -> DataFrame:
    """hits, rows and scale * hits / rows (NULL for no rows) of any predicate."""
    agg = df.agg(F.count_if(predicate).alias("hits"), F.count(F.lit(1)).alias("rows"))
    return agg.select(
        "hits", "rows", (F.lit(float(scale)) * F.try_divide(F.col("hits"), F.col("rows"))).alias("share")
    )


def no_tip_share(df: DataFrame, scale: float = 1.0) -> DataFrame:
    """Share of rows whose tip rate cannot be computed."""
    return predicate_share(df, tips_rate("tips", "total").isNull(), scale)


def first_rows_ordered(df: DataFrame, n: int = 20) -> DataFrame:
    """First ``n`` landing rows by arrival, file and then every CSV column (NULL first)."""
    order = [F.col(c).asc_nulls_first() for c in ("landed_at", "file_name", *LANDING_CSV_COLUMNS)]
    return first_rows(df.select(*LANDING_COLUMNS), n, order)


def uniform_split(df: DataFrame, low: float = -1.0, high: float = 1.0, seed: int = 42, name: str = "u") -> DataFrame:
    """Every row plus a repeatable uniform value in [low, high) keyed by all its values."""
    return df.withColumn(name, uniform_value([F.col(c) for c in df.columns], seed, low, high))


def sample_rows(df: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Repeatable Bernoulli sample: keep a row when its seeded hash falls below ``fraction``.

    Equal rows are counted and numbered, and the hash covers a row's values and its number. So repeats
    are drawn independently, and the same rows give the same sample however they are stored.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must be within [0, 1]")
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    numbered = copies.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
    keys = [F.col(c) for c in [*df.columns, "_copy"]]
    return numbered.filter(unit_hash(keys, seed) < F.lit(float(fraction))).select(df.columns)


# ---------------------------------------------------------------------------
# Arrival checks


def late_landing_rows(df: DataFrame) -> DataFrame:
    """Per landing date: rows, rows picked up more than a day before landing, unparsed pickups."""
    rows = df.select(
        F.to_date("landed_at").alias("landing_date"),
        F.col("landed_at"),
        parse_timestamp("pickup_time").alias("pickup_ts"),
    )
    return rows.groupBy("landing_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("pickup_ts") < F.col("landed_at") - F.expr("INTERVAL 24 HOURS")).alias("late_rows"),
        F.count_if(F.col("pickup_ts").isNull()).alias("unparsed_pickup"),
    )


def landing_duration_mismatch(df: DataFrame, tolerance_sec: int = 60) -> DataFrame:
    """Per vendor text: rows, rows whose duration and times are all parsed, and those disagreeing."""
    p = parsed_landing(df, keep=("vendor",))
    elapsed = seconds_between("pickup_ts", "dropoff_ts")
    checked = F.col("duration_sec").isNotNull() & F.col("pickup_ts").isNotNull() & F.col("dropoff_ts").isNotNull()
    gap = F.abs(elapsed - F.col("duration_sec").cast("double"))
    return p.groupBy(blank_to_null("vendor").alias("vendor")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(checked).alias("checked"),
        F.count_if(checked & (gap > F.lit(float(tolerance_sec)))).alias("mismatched"),
    )


def landing_file_profile(df: DataFrame) -> DataFrame:
    """Per landing file: rows, distinct rows, empty cells, unparsable pickups and pickup range.

    One scan, two aggregations: repeats of a row within a file collapse first
    (with their multiplicity), then each file sums over its distinct rows, so
    distinct counts are exact without a second pass or a join.
    """
    rows = as_read(df)
    nulls = sum((F.col(c).isNull().cast("long") for c in LANDING_CSV_COLUMNS[1:]), F.col(LANDING_CSV_COLUMNS[0]).isNull().cast("long"))
    pickup = parse_timestamp("pickup_time")
    distinct = rows.groupBy("file_name", *LANDING_CSV_COLUMNS).agg(
        F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("_m")
    )
    per_row = distinct.select(
        "file_name",
        "landed_at",
        "_m",
        (nulls * F.col("_m")).alias("_nulls"),
        (F.col("pickup_time").isNotNull() & pickup.isNull()).cast("long").alias("_bad"),
        pickup.alias("_pickup"),
    )
    return per_row.groupBy("file_name").agg(
        F.min("landed_at").alias("landed_at"),
        F.sum("_m").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum("_nulls").alias("null_cells"),
        F.sum(F.col("_bad") * F.col("_m")).alias("bad_pickup"),
        F.min("_pickup").alias("min_pickup"),
        F.max("_pickup").alias("max_pickup"),
    )


# Full-width Latin capitals and digits, and their ASCII forms, for vendor codes typed on other keyboards.
FULL_WIDTH = "ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺ０１２３４５６７８９"
ASCII_FORMS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"


def vendor_code(c: Column | str) -> Column:
    """Canonical vendor code of a raw vendor text: full-width letters to ASCII, blanks trimmed, upper case."""
    return F.upper(F.btrim(F.translate(F.upper(F.col(c) if isinstance(c, str) else c), FULL_WIDTH, ASCII_FORMS)))


def vendor_code_variants(df: DataFrame) -> DataFrame:
    """Per raw vendor text as read: its canonical code (NULL for blank) and its row count."""
    counts = df.groupBy(blank_to_null("vendor").alias("vendor")).agg(F.count(F.lit(1)).alias("rows"))
    code = vendor_code("vendor")
    return counts.select("vendor", F.when(code != "", code).alias("vendor_code"), "rows")


# ---------------------------------------------------------------------------
# Runners over a folder of tables


def run_daily_vendor_summary(spark: SparkSession, root: str) -> DataFrame:
    return daily_vendor_summary(landing(spark, root))


def run_hourly_tip_profile(spark: SparkSession, root: str) -> DataFrame:
    return hourly_tip_profile(landing(spark, root))


def run_zone_flow_matrix(spark: SparkSession, root: str) -> DataFrame:
    return zone_flow_matrix(landing(spark, root))


def run_zone_net_flow(spark: SparkSession, root: str) -> DataFrame:
    return zone_net_flow(landing(spark, root))


def run_hourly_zone_demand(spark: SparkSession, root: str) -> DataFrame:
    return hourly_zone_demand(landing(spark, root))


def run_busiest_hour_per_zone(spark: SparkSession, root: str) -> DataFrame:
    return busiest_hour_per_zone(landing(spark, root))


def run_top_pickup_zones(spark: SparkSession, root: str) -> DataFrame:
    return top_pickup_zones(landing(spark, root))


def run_running_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    return running_daily_revenue(landing(spark, root))


def run_top_zones_per_day(spark: SparkSession, root: str) -> DataFrame:
    return top_zones_per_day(landing(spark, root))


def run_no_tip_indicator(spark: SparkSession, root: str) -> DataFrame:
    return no_tip_indicator(landing(spark, root).select(*LANDING_COLUMNS))


def run_landing_column_totals(spark: SparkSession, root: str) -> DataFrame:
    return column_totals(landing(spark, root))


def run_no_tip_share(spark: SparkSession, root: str) -> DataFrame:
    return no_tip_share(landing(spark, root))


def run_first_rows_ordered(spark: SparkSession, root: str) -> DataFrame:
    return first_rows_ordered(landing(spark, root))


def run_uniform_split_landing(spark: SparkSession, root: str) -> DataFrame:
    return uniform_split(landing(spark, root).select(*LANDING_COLUMNS), -1.0, 1.0, 42)


def run_sample_landing_trips(spark: SparkSession, root: str) -> DataFrame:
    return sample_rows(landing(spark, root).select(*LANDING_COLUMNS), 0.01, 7)


def run_late_landing_rows(spark: SparkSession, root: str) -> DataFrame:
    return late_landing_rows(landing(spark, root))


def run_landing_duration_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return landing_duration_mismatch(landing(spark, root))


def run_vendor_code_variants(spark: SparkSession, root: str) -> DataFrame:
    return vendor_code_variants(landing(spark, root))


def run_landing_file_profile(spark: SparkSession, root: str) -> DataFrame:
    return landing_file_profile(landing(spark, root))


# ---------------------------------------------------------------------------
# Check SQL (DuckDB, over the tables registered as views under their names)

_P = _sql.PARSED_LANDING
_CSV = ", ".join(f'"{c}"' for c in LANDING_CSV_COLUMNS)
_AS_READ = ", ".join(f"NULLIF(\"{c}\", '') AS \"{c}\"" for c in LANDING_CSV_COLUMNS)

DAILY_VENDOR_SUMMARY_SQL = f"""
SELECT CAST(pickup_ts AS DATE) AS pickup_date, NULLIF(vendor, '') AS vendor, count(*) AS trips,
       sum(fare_value) AS fare_sum, sum(tips_value) AS tips_sum, avg(tips_rate) AS mean_tips_rate
FROM {_P} p GROUP BY 1, 2"""

HOURLY_TIP_PROFILE_SQL = f"""
SELECT CAST(hour(pickup_ts) AS INTEGER) AS pickup_hour, count(*) AS trips,
       count(*) FILTER (WHERE tips_value > 0) AS tipped, avg(tips_rate) AS mean_tips_rate
FROM {_P} p WHERE pickup_ts IS NOT NULL GROUP BY 1"""

ZONE_FLOW_MATRIX_SQL = f"""
SELECT pickup_zone_id AS pickup_zone, dropoff_zone_id AS dropoff_zone, count(*) AS trips,
       avg(duration_sec) AS mean_seconds
FROM {_P} p GROUP BY 1, 2"""

ZONE_NET_FLOW_SQL = f"""
SELECT zone, count(*) FILTER (WHERE side = 'start') AS pickups, count(*) FILTER (WHERE side = 'end') AS dropoffs,
       count(*) FILTER (WHERE side = 'start') - count(*) FILTER (WHERE side = 'end') AS net_outflow
FROM (SELECT pickup_zone_id AS zone, 'start' AS side FROM {_P} p
      UNION ALL SELECT dropoff_zone_id AS zone, 'end' AS side FROM {_P} p) x
WHERE zone IS NOT NULL GROUP BY zone"""

_ZONE_HOURS = f"""
SELECT pickup_zone_id AS pickup_zone, CAST(hour(pickup_ts) AS INTEGER) AS hour, count(*) AS trips
FROM {_P} p WHERE pickup_ts IS NOT NULL AND pickup_zone_id IS NOT NULL GROUP BY 1, 2"""

HOURLY_ZONE_DEMAND_SQL = _ZONE_HOURS

BUSIEST_HOUR_PER_ZONE_SQL = f"""
SELECT pickup_zone, hour, trips, zone_trips FROM (
  SELECT *, row_number() OVER (PARTITION BY pickup_zone ORDER BY trips DESC, hour) AS rn,
         CAST(sum(trips) OVER (PARTITION BY pickup_zone) AS BIGINT) AS zone_trips
  FROM ({_ZONE_HOURS}) c) WHERE rn = 1"""

TOP_PICKUP_ZONES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY trips DESC, pickup_zone) AS INTEGER) AS rank, pickup_zone, trips
FROM (SELECT pickup_zone_id AS pickup_zone, count(*) AS trips FROM {_P} p
      WHERE pickup_zone_id IS NOT NULL GROUP BY 1) z
ORDER BY trips DESC, pickup_zone LIMIT 10"""

RUNNING_DAILY_REVENUE_SQL = f"""
SELECT pickup_date, trips, revenue,
       sum(revenue) OVER (ORDER BY pickup_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_revenue
FROM (SELECT CAST(pickup_ts AS DATE) AS pickup_date, count(*) AS trips, coalesce(sum(total_value), 0.0) AS revenue
      FROM {_P} p WHERE pickup_ts IS NOT NULL GROUP BY 1) d"""

TOP_ZONES_PER_DAY_SQL = f"""
SELECT pickup_date, pickup_zone, trips, rank FROM (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY pickup_date ORDER BY trips DESC) AS INTEGER) AS rank
  FROM (SELECT CAST(pickup_ts AS DATE) AS pickup_date, pickup_zone_id AS pickup_zone, count(*) AS trips
        FROM {_P} p WHERE pickup_ts IS NOT NULL AND pickup_zone_id IS NOT NULL GROUP BY 1, 2) c) r
WHERE rank <= 3"""

NO_TIP_INDICATOR_SQL = f"""
SELECT file_name, landed_at, {_CSV}, CASE WHEN tips_value = 0 THEN 1 ELSE 0 END AS no_tip FROM {_P} p"""

LANDING_COLUMN_TOTALS_SQL = f"""
SELECT count(*) AS "rows", sum(fare_value) AS fare_sum, sum(tips_value) AS tips_sum, sum(total_value) AS total_sum
FROM {_P} p"""

NO_TIP_SHARE_SQL = f"""
SELECT count(*) FILTER (WHERE tips_rate IS NULL) AS hits, count(*) AS "rows",
       1.0 * count(*) FILTER (WHERE tips_rate IS NULL) / NULLIF(count(*), 0) AS share
FROM {_P} p"""

FIRST_ROWS_ORDERED_SQL = f"""
SELECT file_name, landed_at, {_CSV} FROM landing_trips
ORDER BY landed_at, file_name, {", ".join(f'"{c}" NULLS FIRST' for c in LANDING_CSV_COLUMNS)} LIMIT 20"""

LATE_LANDING_ROWS_SQL = f"""
SELECT CAST(landed_at AS DATE) AS landing_date, count(*) AS "rows",
       count(*) FILTER (WHERE pickup_ts < landed_at - INTERVAL 24 HOUR) AS late_rows,
       count(*) FILTER (WHERE pickup_ts IS NULL) AS unparsed_pickup
FROM {_P} p GROUP BY 1"""

LANDING_DURATION_MISMATCH_SQL = f"""
SELECT NULLIF(vendor, '') AS vendor, count(*) AS "rows",
       count(*) FILTER (WHERE duration_sec IS NOT NULL AND pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL) AS checked,
       count(*) FILTER (WHERE duration_sec IS NOT NULL AND pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL
                        AND abs(date_diff('microsecond', pickup_ts, dropoff_ts) / 1e6 - duration_sec) > 60) AS mismatched
FROM {_P} p GROUP BY 1"""

LANDING_FILE_PROFILE_SQL = f"""
WITH r AS (SELECT file_name, landed_at, {_AS_READ} FROM landing_trips),
s AS (
  SELECT file_name, min(landed_at) AS landed_at, count(*) AS "rows",
         CAST(sum({" + ".join(f'CAST("{c}" IS NULL AS INTEGER)' for c in LANDING_CSV_COLUMNS)}) AS BIGINT) AS null_cells,
         count(*) FILTER (WHERE pickup_time IS NOT NULL AND {_sql.timestamp('pickup_time')} IS NULL) AS bad_pickup,
         min({_sql.timestamp('pickup_time')}) AS min_pickup, max({_sql.timestamp('pickup_time')}) AS max_pickup
  FROM r GROUP BY 1),
d AS (SELECT file_name, count(*) AS distinct_rows FROM (SELECT DISTINCT file_name, {_CSV} FROM r) x GROUP BY 1)
SELECT s.file_name, landed_at, "rows", distinct_rows, null_cells, bad_pickup, min_pickup, max_pickup
FROM s JOIN d USING (file_name)"""

VENDOR_CODE_VARIANTS_SQL = f"""
SELECT vendor, NULLIF(upper(trim(translate(upper(vendor), '{FULL_WIDTH}', '{ASCII_FORMS}'))), '') AS vendor_code,
       count(*) AS "rows"
FROM (SELECT NULLIF(vendor, '') AS vendor FROM landing_trips) v GROUP BY vendor"""
