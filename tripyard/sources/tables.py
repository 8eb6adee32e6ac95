"""Named tables in a folder: read one, or expose all of them to SQL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tripyard.session import filesystem


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """The table ``name`` stored as ``<root>/<name>.<fmt>``."""
    return spark.read.format(fmt).load(table_path(root, name, fmt))


def register_tables(
    spark: SparkSession, root: str, names: Sequence[str], fmt: str = "parquet", csv_options: dict | None = None
) -> list[str]:
    """Register each table of the folder as a temporary view under its own name (lower case).

    Views are lazy: registering reads only file metadata, and each SQL query
    scans just the columns and files it needs.
    """
    registered = []
    for name in names:
        reader = spark.read.format(fmt)
        if fmt == "csv":
            reader = reader.options(**({"header": "true"} | (csv_options or {})))
        reader.load(table_path(root, name, fmt)).createOrReplaceTempView(name.lower())
        registered.append(name.lower())
    return registered


def table_names(spark: SparkSession, root: str, fmt: str = "parquet") -> list[str]:
    """Names of the tables stored in ``root`` as ``<name>.<fmt>`` (a listing; no data is read)."""
    fs, jvm = filesystem(spark, root)
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/*.{fmt}")) or []
    return sorted(st.getPath().getName()[: -len(fmt) - 1] for st in found)


def register_folder(spark: SparkSession, root: str, fmt: str = "parquet") -> list[str]:
    """Register every table of the folder as a temporary view under its own name."""
    return register_tables(spark, root, table_names(spark, root, fmt), fmt)
