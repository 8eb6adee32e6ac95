"""Partitioned table writes.

Each write task creates one file per partition folder it meets, so the
number of files follows from how rows are spread over tasks:

* by default a ``rebalance`` hint on the partition columns lets adaptive
  execution pack each folder's rows into few, evenly sized tasks and split a
  hot folder into several files instead of one huge one;
* ``max_files`` caps the files one write adds to any folder: rows are
  hash-spread over ``max_files`` salt buckets per folder, so the scan above
  stays fully parallel (unlike ``coalesce``) and a hot folder still gets up to
  ``max_files`` writers.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.functions.clock import utc_instant, utc_wall_clock

# What older Hive readers expect of Parquet: old decimals and lists, 96-bit timestamps, the old calendar.
LEGACY_PARQUET = {
    "spark.sql.parquet.writeLegacyFormat": "true",
    "spark.sql.parquet.outputTimestampType": "INT96",
    "spark.sql.parquet.int96RebaseModeInWrite": "LEGACY",
}

# Write options for many small files on a local file system, which other storage ignores. Without Hadoop's native
# library such a file system starts a process for each file, checksum file and folder that it makes. These options
# leave out the checksum files; pages of Parquet files have checksums of their own.
NO_CHECKSUM_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str):
    """Set a session configuration for the duration of a block, then restore it."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def spread_for_write(df: DataFrame, partition_by: Sequence[str], max_files: int | None = None) -> DataFrame:
    """Arrange rows over write tasks (see module notes)."""
    cols = list(partition_by)
    if max_files is not None:
        if max_files < 1:
            raise ValueError("max_files must be at least 1")
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(max_files))
        keys = [F.col(c) for c in cols] + [salt]
        return df.repartition(*keys)
    if cols:
        return df.hint("rebalance", *cols)
    return df.hint("rebalance")


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "append",
    fmt: str = "parquet",
    max_files: int | None = None,
    legacy_format: bool = False,
    written: Observation | None = None,
) -> None:
    """Write ``df`` under ``path`` as a Hive-style partitioned table.

    ``mode='append'`` adds files, so a second run of the same rows duplicates
    them. ``legacy_format`` writes the Parquet layout older Hive readers expect;
    they know no zone-free timestamps, so these become instants with the same
    time in UTC. ``written`` receives the number of rows as ``rows``.
    """
    spark = df.sparkSession
    legacy_format = legacy_format and fmt == "parquet"
    if legacy_format:
        df = df.withColumns({f.name: utc_instant(f.name) for f in df.schema if isinstance(f.dataType, T.TimestampNTZType)})
    rows = spread_for_write(df, partition_by, max_files)
    if written is not None:
        # Counted after the shuffle: a repeated task of the last stage counts once.
        rows = rows.observe(written, F.count(F.lit(1)).alias("rows"))
    writer = rows.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
        if fmt == "parquet":
            writer = writer.options(**NO_CHECKSUM_FILES)
    with ExitStack() as settings:
        for key, value in LEGACY_PARQUET.items() if legacy_format else ():
            settings.enter_context(session_setting(spark, key, value))
        writer.save(path)


def write_by_source_file(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Append rows that come straight from a file scan, with data files of their own for each source file.

    A scan packs small files into one task until their bytes, and a cost for opening each, fill it. With a
    cost as high as the limit, every file fills a task.
    """
    spark = df.sparkSession
    limit = spark.conf.get("spark.sql.files.maxPartitionBytes")
    with session_setting(spark, "spark.sql.files.openCostInBytes", limit):
        df.write.options(**NO_CHECKSUM_FILES).mode("append").partitionBy(*partition_by).parquet(path)


def read_partitioned(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet", legacy_format: bool = False
) -> DataFrame:
    """Read a partitioned table back with its declared schema and column order.

    The declared schema keeps partition values as text ('03' stays '03'), an
    empty value comes back as NULL, and the columns return in table order
    rather than with the partition columns last. ``legacy_format`` turns the
    instants that such a write stores back into zone-free timestamps.
    """
    zone_free = [f.name for f in schema if legacy_format and isinstance(f.dataType, T.TimestampNTZType)]
    stored = T.StructType([T.StructField(f.name, T.TimestampType()) if f.name in zone_free else f for f in schema])
    rows = spark.read.format(fmt).schema(stored).load(path)
    return rows.select(*[utc_wall_clock(n).alias(n) if n in zone_free else n for n in schema.fieldNames()])
