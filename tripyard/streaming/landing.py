"""Structured Streaming over the landing zone.

Landing files are read as a file stream with the declared all-text schema
(the header is checked against it), oldest first by modification time, which
is the arrival time, with a cap on the bytes or files of one micro-batch. Progress
lives in the query's checkpoint folder; a restart resumes after the last
committed batch.

Jobs:

* :func:`start_cleansing_stream` - cleanse every new file once into the
  partitioned trip table (a file sink: exactly-once through its commit log);
* :func:`start_watermark_stream` - per-row 48-hour event-time watermark that
  advances file by file (many files may share a micro-batch): late rows go to
  a side folder with the watermark that rejected them, on-time rows to the
  main folder, and hourly zone counts of on-time rows to a count folder;
* :func:`start_vendor_totals_stream` - running trip counts and fare totals per
  vendor kept in Spark's state store;
* :func:`start_dedupe_stream` - pass each distinct trip once, from its first
  arrival, with the earliest arrival per trip kept in the state store.

Outputs written from ``foreachBatch`` are keyed by batch id and overwritten
when a batch is replayed after a failure, so every job is exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripyard.functions.parsing import blank_to_null, parse_number, parse_timestamp
from tripyard.plans.cleansing import cleanse_trips
from tripyard.operators.intervals import after_quiet_spells
from tripyard.schemas import CLEANSED_PARTITION_COLUMNS, CLEANSED_SCHEMA, DEFAULT_CITY, LANDING_COLUMNS, LANDING_CSV_COLUMNS
from tripyard.sinks.files import read_partitioned, session_setting, spread_for_write
from tripyard.sources.csv import LANDING_STREAM_SCHEMA, arrival_time, landing_stream_options, many_paths_a_task
from tripyard.session import path_exists

# Files that one micro-batch of the cleansing stream may add to a partition folder.
BATCH_MAX_FILES = 2

# Landing text that one micro-batch takes in unless its files are capped. Each batch starts jobs, opens state
# and writes folders, so a backlog of many small files needs few batches.
BATCH_BYTES = 1 << 30

# State on local disk, in memory only as far as it fits a cache: for streams that keep a row per trip.
DISK_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Event-time delay after which a landing row counts as late.
LATE_AFTER_HOURS = 48


def landing_stream(spark: SparkSession, src: str, files_per_batch: int | None = None) -> DataFrame:
    """Streaming landing rows: file name, arrival time and the ten text columns ('' read as NULL).

    A large backlog is worked off in bounded batches, oldest files first: of ``BATCH_BYTES``, or
    of ``files_per_batch`` files if that is given.
    """
    reader = spark.readStream.schema(LANDING_STREAM_SCHEMA).options(**landing_stream_options())
    if files_per_batch is None:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    df = reader.csv(src)
    return df.select(
        F.col("_metadata.file_name").alias("file_name"),
        arrival_time().alias("landed_at"),
        *LANDING_CSV_COLUMNS,
    )


def run_until_caught_up(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to process every file present at its start."""
    with many_paths_a_task(SparkSession.active()):
        query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


# ---------------------------------------------------------------------------
# Cleansing stream


def start_cleansing_stream(
    spark: SparkSession, src: str, dest: str, checkpoint: str, city: str = DEFAULT_CITY, files_per_batch: int | None = None
) -> StreamingQuery:
    """Cleanse each new landing file once and append it to the partitioned trip table at ``dest``.

    Stateless: a late row lands in the partition of its own pickup text. Files
    already present are processed, then the query stops.
    """
    rows = cleanse_trips(landing_stream(spark, src, files_per_batch), city)
    rows = spread_for_write(rows, CLEANSED_PARTITION_COLUMNS, BATCH_MAX_FILES)
    return (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy(*CLEANSED_PARTITION_COLUMNS)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(dest)
    )


def read_stream_table(spark: SparkSession, dest: str) -> DataFrame:
    """The cleansed trip table written by the stream (only committed files)."""
    return read_partitioned(spark, dest, CLEANSED_SCHEMA)


# ---------------------------------------------------------------------------
# Watermark stream: late rows aside, on-time rows and hourly counts onward


def _path(out: str, part: str) -> str:
    return f"{out.rstrip('/')}/{part}"



def latest_pickup_before(spark: SparkSession, out: str, batch_id: int):
    """Latest parsed pickup over all batches before ``batch_id`` (a literal), or None at first."""
    marks = _path(out, "marks")
    if not path_exists(spark, marks):
        return None
    row = (
        spark.read.schema("max_pickup timestamp_ntz, batch_id long")
        .parquet(marks)
        .filter(F.col("batch_id") < batch_id)
        .agg(F.max("max_pickup").cast("string").alias("m"))
        .first()
    )
    if row is None or row["m"] is None:
        return None
    return F.lit(row["m"]).cast("timestamp_ntz")


def file_watermarks(rows: DataFrame, carried, delay_hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """One row per file of a batch: its latest pickup, and its watermark from every file that arrived before it.

    ``rows`` have their parsed pickup as ``pickup``. Files are ordered by (landed_at, file_name); a file's
    watermark is the latest pickup among earlier files of this batch and all earlier batches
    (``carried``), minus the delay. The window runs over one row per file, so
    its size is the batch's file count, not its rows.
    """
    per_file = rows.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"), F.max("pickup").alias("max_pickup"))
    earlier = Window.orderBy("landed_at", "file_name").rowsBetween(Window.unboundedPreceding, -1)
    latest = F.max("max_pickup").over(earlier)
    if carried is not None:
        latest = F.greatest(latest, carried)
    return per_file.select("file_name", "max_pickup", (latest - F.expr(f"INTERVAL {int(delay_hours)} HOURS")).alias("watermark"))


def split_by_watermark(rows: DataFrame, watermarks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(on-time rows, late rows with their file's watermark); rows without a parsed ``pickup`` are on time."""
    tagged = rows.join(F.broadcast(watermarks.select("file_name", "watermark")), "file_name", "left")
    is_late = F.coalesce(F.col("pickup") < F.col("watermark"), F.lit(False))
    return tagged.filter(~is_late).drop("watermark"), tagged.filter(is_late)


def hourly_zone_counts(rows: DataFrame) -> DataFrame:
    """Trips per pickup zone text and pickup hour window of rows with a parsed ``pickup``."""
    with_hour = rows.select(blank_to_null("pickup_zone").alias("pickup_zone"), F.date_trunc("hour", "pickup").alias("window_start"))
    return with_hour.filter(F.col("window_start").isNotNull()).groupBy("pickup_zone", "window_start").agg(
        F.count(F.lit(1)).alias("trips")
    )


def _overwrite(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def watermark_batch(out: str, delay_hours: int = LATE_AFTER_HOURS):
    """The ``foreachBatch`` function of the watermark stream, writing under ``out``."""

    def process(batch: DataFrame, batch_id: int) -> None:
        # Each time text is parsed once, and each file's watermark is worked out once, for all that is written.
        rows = batch.select(*LANDING_COLUMNS, parse_timestamp("pickup_time").alias("pickup")).persist()
        files = file_watermarks(rows, latest_pickup_before(batch.sparkSession, out, batch_id), delay_hours).persist()
        try:
            on_time, late = split_by_watermark(rows, files)
            _overwrite(late.drop("pickup"), _path(out, f"late/batch_id={batch_id}"))
            _overwrite(on_time.drop("pickup"), _path(out, f"on_time/batch_id={batch_id}"))
            _overwrite(hourly_zone_counts(on_time), _path(out, f"hourly/batch_id={batch_id}"))
            # Written last: the batch's contribution to later watermarks.
            _overwrite(files.agg(F.max("max_pickup").alias("max_pickup")), _path(out, f"marks/batch_id={batch_id}"))
        finally:
            files.unpersist()
            rows.unpersist()

    return process


def start_watermark_stream(
    spark: SparkSession,
    src: str,
    out: str,
    checkpoint: str,
    delay_hours: int = LATE_AFTER_HOURS,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Route landing rows by a per-row event-time watermark that advances file by file.

    Many files share a micro-batch; each file still gets the watermark of the
    files that arrived before it, so the result does not depend on how files
    are grouped into batches.
    """
    return (
        landing_stream(spark, src, files_per_batch)
        .writeStream.foreachBatch(watermark_batch(out, delay_hours))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_late_rows(spark: SparkSession, out: str) -> DataFrame:
    """Every row diverted as late, with the watermark of its file."""
    path = _path(out, "late")
    schema = ", ".join(
        ["file_name string", "landed_at timestamp_ntz", *[f"{c} string" for c in LANDING_CSV_COLUMNS], "watermark timestamp_ntz"]
    )
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema + ", batch_id long").parquet(path).drop("batch_id")


def read_hourly_counts(spark: SparkSession, out: str) -> DataFrame:
    """Final trips per pickup zone and hour window over all processed files."""
    path = _path(out, "hourly")
    schema = "pickup_zone string, window_start timestamp_ntz, trips long, batch_id long"
    counts = spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
    total = counts.groupBy("pickup_zone", "window_start").agg(F.sum("trips").alias("trips"))
    return total.select(
        "pickup_zone",
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "trips",
    )


# ---------------------------------------------------------------------------
# Running totals per vendor


def vendor_totals(rows: DataFrame) -> DataFrame:
    """Trips and parsed fare total per vendor text ('' and NULL one group)."""
    return rows.groupBy(blank_to_null("vendor").alias("vendor")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum(parse_number("fare")).alias("fare_total")
    )


def start_vendor_totals_stream(
    spark: SparkSession, src: str, out: str, checkpoint: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Keep running totals per vendor in the state store; each batch publishes the full totals."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        _overwrite(batch, _path(out, f"totals/batch_id={batch_id}"))

    return (
        vendor_totals(landing_stream(spark, src, files_per_batch))
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_vendor_totals(spark: SparkSession, out: str) -> DataFrame:
    """The totals published by the latest batch."""
    path = _path(out, "totals")
    schema = "vendor string, trips long, fare_total double, batch_id long"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema).drop("batch_id")
    totals = spark.read.schema(schema).parquet(path)
    latest = totals.agg(F.max("batch_id")).scalar()
    return totals.filter(F.col("batch_id") == latest).drop("batch_id")


# ---------------------------------------------------------------------------
# Duplicate-free trip stream


def first_arrivals_batch(dest: str):
    """Writer of one micro-batch: trips whose first arrival lies in this batch, in the batch's own folder.

    A replayed batch has the same time and overwrites its folder with the same trips.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        first = F.col("first")
        new = batch.filter(first.getField("batch_time") == F.col("last_batch_time"))
        out = new.select(
            first.getField("file_name").alias("file_name"), first.getField("landed_at").alias("landed_at"), *LANDING_CSV_COLUMNS
        )
        _overwrite(out, _path(dest, f"trips/batch_id={batch_id}"))

    return process


def start_dedupe_stream(
    spark: SparkSession, src: str, dest: str, checkpoint: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Pass each distinct trip (all ten CSV columns, '' as NULL) once, from its first arrival.

    The state store keeps each trip's first batch, with its earliest
    (landed_at, file_name) there, and its latest batch. A trip passes in the
    batch where both are the same, so files may arrive in any order. The state is kept on disk, since it
    grows with the distinct trips; a checkpoint begun with another kind of state store goes on with that one.
    """
    rows = landing_stream(spark, src, files_per_batch)
    firsts = rows.withColumn("batch_time", F.current_timestamp()).groupBy(*LANDING_CSV_COLUMNS).agg(
        F.min(F.struct("batch_time", "landed_at", "file_name")).alias("first"),
        F.max("batch_time").alias("last_batch_time"),
    )
    with session_setting(spark, "spark.sql.streaming.stateStore.providerClass", DISK_STATE_STORE):
        return (
            firsts.writeStream.outputMode("update")
            .foreachBatch(first_arrivals_batch(dest))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )


def read_deduped(spark: SparkSession, dest: str) -> DataFrame:
    """Every trip the dedupe stream passed, once, with the file and time of its first arrival."""
    schema = ", ".join(["file_name string", "landed_at timestamp_ntz", *[f"{c} string" for c in LANDING_CSV_COLUMNS]])
    path = _path(dest, "trips")
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema + ", batch_id long").parquet(path).drop("batch_id")


# ---------------------------------------------------------------------------
# Deliveries: arrivals between quiet spells

_ARRIVALS = "file_name string, landed_at timestamp_ntz, landed_rows long"

# Hours without an arrival after which the next one starts a new delivery.
QUIET_HOURS = 6


def start_arrival_stream(spark: SparkSession, src: str, out: str, checkpoint: str, files_per_batch: int | None = None) -> StreamingQuery:
    """Note the arrival and rows of each new landing file below ``out``. A repeated batch replaces its own notes."""

    def note(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.groupBy("file_name", "landed_at").agg(F.count(F.lit(1)).alias("landed_rows"))
        _overwrite(arrived, _path(out, f"arrivals/batch_id={batch_id}"))

    return (
        landing_stream(spark, src, files_per_batch)
        .writeStream.foreachBatch(note)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_deliveries(spark: SparkSession, out: str, quiet_hours: float = QUIET_HOURS) -> DataFrame:
    """Deliveries among the files noted so far: first and last arrival, files and rows.

    They are worked out from one row per file, so neither the size of batches nor a restart changes them,
    and a file that arrives late joins the deliveries on both sides of it if it closes the gap.
    """
    path = _path(out, "arrivals")
    if not path_exists(spark, path):
        return spark.createDataFrame([], "first_landed timestamp_ntz, last_landed timestamp_ntz, files long, landed_rows long")
    arrivals = spark.read.schema(_ARRIVALS + ", batch_id long").parquet(path)
    gap = F.make_dt_interval(secs=F.lit(quiet_hours * 3600).cast("decimal(18,6)"))
    return (
        arrivals.join(after_quiet_spells(arrivals, "landed_at", gap), "landed_at")
        .groupBy(F.col("first_at").alias("first_landed"))
        .agg(F.max("landed_at").alias("last_landed"), F.countDistinct("file_name").alias("files"), F.sum("landed_rows").alias("landed_rows"))
    )
