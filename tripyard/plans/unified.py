"""Both trip feeds in one typed table, and the cleansed table held against the landing rows it came from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions import sql_text
from tripyard.functions.parsing import blank_to_null, parse_number, parse_timestamp, parse_whole
from tripyard.functions.trips import text_date_parts
from tripyard.plans.yellow import canonical_rows, yellow_lines
from tripyard.schemas import LANDING_CSV_COLUMNS
from tripyard.session import new_work_dir
from tripyard.sinks.files import write_table
from tripyard.sources.tables import read_table

#: Columns of the shared table after ``source``, with their type and the yellow-cab column each comes from.
UNIFIED_FIELDS = (
    ("vendor", "string", "vendor_id"),
    ("pickup_time", "timestamp_ntz", "pickup_datetime"),
    ("dropoff_time", "timestamp_ntz", "dropoff_datetime"),
    ("pickup_zone", "int", "pickup_location_id"),
    ("dropoff_zone", "int", "dropoff_location_id"),
    ("fare", "double", "fare_amount"),
    ("tips", "double", "tip_amount"),
    ("total", "double", "total_amount"),
)

_PARSERS = {"string": blank_to_null, "timestamp_ntz": parse_timestamp, "int": parse_whole, "double": parse_number}


def unified_landing(df: DataFrame) -> DataFrame:
    """Landing rows as rows of the shared table."""
    return df.select(F.lit("landing").alias("source"), *[_PARSERS[kind](name).alias(name) for name, kind, _ in UNIFIED_FIELDS])


def unified_yellow(rows: DataFrame) -> DataFrame:
    """Canonical yellow-cab rows as rows of the shared table. Layouts without zones have 0 there."""
    return rows.select(F.lit("yellow").alias("source"), *[F.col(column).alias(name) for name, _, column in UNIFIED_FIELDS])


def append_unified(df: DataFrame, path: str) -> None:
    """Append rows of one feed to the shared table, a folder for each feed."""
    write_table(df, path, ["source"])


def read_unified(spark: SparkSession, path: str) -> DataFrame:
    schema = ", ".join(f"{name} {kind}" for name, kind, _ in UNIFIED_FIELDS)
    return spark.read.schema(f"{schema}, source string").parquet(path).select("source", *[name for name, _, _ in UNIFIED_FIELDS])


def reconcile_cleansed(landing: DataFrame, table: DataFrame) -> DataFrame:
    """Per day and vendor: rows of the landing files and of the cleansed table, rows missing there and surplus ones.

    Rows are equal if all landing columns but ``verbose`` are. Each side counts its copies of a row, so a row
    that a rerun appended again is surplus even if its other copies are right. Both sides are summed
    together in one shuffle.
    """
    columns = [c for c in LANDING_CSV_COLUMNS if c != "verbose"]

    def side(df: DataFrame, in_landing: int) -> DataFrame:
        return df.select(*[blank_to_null(c).alias(c) for c in columns], F.lit(in_landing).alias("a"), F.lit(1 - in_landing).alias("b"))

    rows = side(landing, 1).unionByName(side(table, 0)).groupBy(*columns).agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    year, month, day = text_date_parts("pickup_time")
    return rows.groupBy(year.alias("year"), month.alias("month"), day.alias("day"), "vendor").agg(
        F.sum("a").alias("landing_rows"),
        F.sum("b").alias("table_rows"),
        F.sum(F.greatest(F.col("a") - F.col("b"), F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(F.col("b") - F.col("a"), F.lit(0))).alias("surplus_rows"),
    )


def run_unified_trip_table(spark: SparkSession, root: str) -> DataFrame:
    path = new_work_dir(spark, "unified-trips")
    append_unified(unified_landing(read_table(spark, root, "landing_trips")), path)
    append_unified(unified_yellow(canonical_rows(yellow_lines(spark, root))), path)
    return read_unified(spark, path)


# ---------------------------------------------------------------------------
# Check SQL (DuckDB)

_SQL_PARSERS = {"string": sql_text.blank_to_null, "timestamp_ntz": sql_text.timestamp, "int": sql_text.whole, "double": sql_text.number}

UNIFIED_TRIP_TABLE_SQL = f"""
SELECT 'landing' AS source, {", ".join(f"{_SQL_PARSERS[kind](name)} AS {name}" for name, kind, _ in UNIFIED_FIELDS)} FROM landing_trips
UNION ALL
SELECT 'yellow', {", ".join(column for _, _, column in UNIFIED_FIELDS)} FROM {sql_text.canonical_yellow()} c"""

_ROW = [c for c in LANDING_CSV_COLUMNS if c != "verbose"]

# The table under check has the first landing file twice, the last one (if there are several) not at all.
RECONCILE_CLEANSED_TRIPS_SQL = f"""
WITH files AS (
  SELECT file_name, row_number() OVER (ORDER BY min(landed_at), file_name) AS n, count(*) OVER () AS files FROM landing_trips GROUP BY file_name),
loads AS (SELECT file_name, CASE WHEN n = 1 THEN 2 WHEN n = files THEN 0 ELSE 1 END AS times FROM files),
distinct_rows AS (
  SELECT {", ".join(f"NULLIF({c}, '') AS {c}" for c in _ROW)}, count(*) AS a, sum(times) AS b
  FROM landing_trips JOIN loads USING (file_name) GROUP BY ALL)
SELECT NULLIF(substr(pickup_time, 1, 4), '') AS year, NULLIF(substr(pickup_time, 6, 2), '') AS month, NULLIF(substr(pickup_time, 9, 2), '') AS day,
       vendor, CAST(sum(a) AS BIGINT) AS landing_rows, CAST(sum(b) AS BIGINT) AS table_rows,
       CAST(sum(greatest(a - b, 0)) AS BIGINT) AS missing_rows, CAST(sum(greatest(b - a, 0)) AS BIGINT) AS surplus_rows
FROM distinct_rows GROUP BY 1, 2, 3, 4"""
