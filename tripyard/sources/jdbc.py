"""Relational tables over JDBC.

A table is read in parallel ranges of a numeric column: Spark issues one
query per range, and the first and last ranges are open-ended, so rows
outside ``lower``..``upper`` still come back, each exactly once. A query can
be pushed to the database instead of a table (``query``), which lets the
database apply its own joins and limits. Connection properties (user,
password, driver) come from the caller or the deployment, never from code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str | None = None,
    query: str | None = None,
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    num_partitions: int | None = None,
    properties: dict[str, str] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read ``table`` (optionally in parallel ranges of ``partition_column``) or the result of ``query``."""
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", fetch_size)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if query is not None:
        if partition_column is not None:
            raise ValueError("a pushed query is read as one partition; partition a table instead")
        return reader.option("query", query).load()
    reader = reader.option("dbtable", table)
    if partition_column is not None:
        if None in (lower, upper, num_partitions):
            raise ValueError("partitioned reads need lower, upper and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower)
            .option("upperBound", upper)
            .option("numPartitions", num_partitions)
        )
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", properties: dict[str, str] | None = None) -> None:
    """Write a DataFrame to a database table (one connection per task, batched inserts)."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode(mode)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
