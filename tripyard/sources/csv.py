"""Delimited-text scans: header-named text, typed by position, UTF-16, any Hadoop URI.

One reader covers the ways trip files are read:

* by header name, every column as text and an empty field as NULL;
* bound by position to a declared schema, the header skipped;
* in UTF-16, either splittable (byte order and line separator known) or one
  task per file (``multiLine``) when they are not;
* malformed rows kept (``PERMISSIVE``): a bad or missing field is NULL and
  extra fields are ignored.

Paths may be local, ``hdfs://``, ``abfs://`` or any other Hadoop URI; storage
credentials belong in the session configuration, never in code.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.functions.clock import utc_wall_clock
from tripyard.schemas import LANDING_CSV_COLUMNS, LANDING_CSV_SCHEMA
from tripyard.sinks.files import session_setting

# Timestamp text accepted in typed scans.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Streams skip files this much older than the newest one seen. Far beyond any backlog, so late files
# count; in return the stream's checkpoint keeps the name of every file.
ANY_FILE_AGE = "36500d"

# Files whose headers are read at the same time.
HEADER_READERS = 32

# Tasks for each core of the cluster when Spark looks up a long list of files.
LISTING_TASKS_PER_CORE = 4

# Charset spellings accepted for UTF-16 input.
_UTF16_ALIASES = {"UTF16": "UTF-16", "UTF-16": "UTF-16"}


def csv_options(
    sep: str = ",",
    header: bool = True,
    encoding: str | None = None,
    line_sep: str | None = None,
    mode: str = "PERMISSIVE",
    multi_line: bool | None = None,
    enforce_schema: bool = True,
    quote: str = '"',
) -> dict[str, str]:
    """Reader options shared by batch and streaming CSV scans. An empty ``quote`` turns quoting off."""
    opts = {
        "sep": sep,
        "header": str(header).lower(),
        "mode": mode,
        "quote": quote,
        "escape": quote,
        "timestampNTZFormat": TIMESTAMP_FORMAT,
        "enforceSchema": str(enforce_schema).lower(),
    }
    if encoding is not None:
        enc = _UTF16_ALIASES.get(encoding.upper(), encoding)
        opts["encoding"] = enc
        if enc == "UTF-16" and multi_line is None:
            # Byte order unknown until the mark is read: one task per file.
            multi_line = True
        if enc.upper() in ("UTF-16LE", "UTF-16BE") and line_sep is None:
            line_sep = "\n"
    if line_sep is not None:
        opts["lineSep"] = line_sep
    if multi_line is not None:
        opts["multiLine"] = str(multi_line).lower()
    return opts


def read_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    sep: str = ",",
    header: bool = True,
    schema: T.StructType | str | None = None,
    encoding: str | None = None,
    line_sep: str | None = None,
    mode: str = "PERMISSIVE",
    multi_line: bool | None = None,
    enforce_schema: bool = True,
    cache: bool = False,
    storage_options: dict[str, str] | None = None,
    quote: str = '"',
) -> DataFrame:
    """Scan delimited text.

    Without ``schema`` the header names the columns and every column is text.
    With ``schema`` fields bind by position and the header line is skipped.
    ``storage_options`` are Hadoop file-system settings for this read only
    (for example ``fs.azure.account.key.<account>.dfs.core.windows.net``);
    they never change the session's configuration.
    """
    for key in storage_options or {}:
        if not key.startswith("fs."):
            raise ValueError(f"storage option {key!r} is not a file-system setting (fs.*)")
    reader = spark.read.options(
        **csv_options(sep, header, encoding, line_sep, mode, multi_line, enforce_schema, quote), **(storage_options or {})
    )
    if schema is not None:
        reader = reader.schema(schema)
    paths = [path] if isinstance(path, str) else list(path)
    df = reader.csv(paths)
    return df.cache() if cache else df


@contextmanager
def many_paths_a_task(spark: SparkSession):
    """While Spark looks up a long list of files, each task takes many of them. By default it takes one."""
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    tasks = min(int(spark.conf.get(key)), LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
    with session_setting(spark, key, str(tasks)):
        yield


def header_reader(spark: SparkSession) -> Callable[[str], tuple[str, tuple[str, ...]]]:
    """A function from a CSV file's URI to its (path, column names). It reads the beginning only; an empty file has no names.

    What all files share is looked up once, since a landing zone has many of them.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    Path, URI = jvm.org.apache.hadoop.fs.Path, jvm.java.net.URI
    BufferedReader, InputStreamReader = jvm.java.io.BufferedReader, jvm.java.io.InputStreamReader
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)

    def read_header(uri: str) -> tuple[str, tuple[str, ...]]:
        path = Path(URI(uri))
        codec = codecs.getCodec(path)
        stream = path.getFileSystem(conf).open(path)
        reader = BufferedReader(InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8"))
        try:
            line = reader.readLine()
            while line is not None and not line.strip("\ufeff \t"):
                line = reader.readLine()
        finally:
            reader.close()
        return path.toString(), tuple(next(csv.reader([line.lstrip("\ufeff")]))) if line else ()

    return read_header


def _bound_by_header(spark: SparkSession, path: str | Sequence[str], *extra: Column) -> DataFrame:
    with many_paths_a_task(spark):
        return _scans_by_header(spark, path, *extra)


def _scans_by_header(spark: SparkSession, path: str | Sequence[str], *extra: Column) -> DataFrame:
    """``extra`` and the ten landing columns of CSV files whose headers may differ in order.

    Spark binds all files of one scan by position, so files are grouped by header and each group is a
    scan of its own. Columns with other names are ignored. A header without one of the ten names, or
    with one of them twice, raises ``ValueError`` naming the file.
    """
    paths = [path] if isinstance(path, str) else list(path)
    with ThreadPoolExecutor(HEADER_READERS) as pool:
        headers = list(pool.map(header_reader(spark), spark.read.text(paths).inputFiles()))
    groups: dict[tuple[str, ...], list[str]] = {}
    for file, names in headers:
        if names:
            wrong = [c for c in LANDING_CSV_COLUMNS if names.count(c) != 1]
            if wrong:
                raise ValueError(f"{file}: the header must name each landing column once, see {', '.join(wrong)}")
            groups.setdefault(names, []).append(file)
    if len(groups) > 1:
        # A listed path is a pattern to Spark, so special characters in file names are escaped.
        scans = {names: [re.sub(r"([\\*?\[\]{}])", r"\\\1", f) for f in files] for names, files in groups.items()}
    else:
        scans = {names: paths for names in groups or [LANDING_CSV_COLUMNS]}
    frames = []
    for names, files in scans.items():
        fields = [n if n in LANDING_CSV_COLUMNS else f"_other_{i}" for i, n in enumerate(names)]
        schema = T.StructType([T.StructField(f, T.StringType()) for f in fields])
        frames.append(read_csv(spark, files, schema=schema).select(*extra, *LANDING_CSV_COLUMNS))
    return reduce(DataFrame.unionByName, frames)


def read_landing_csv(spark: SparkSession, path: str | Sequence[str], with_file_name: bool = False) -> DataFrame:
    """Landing-zone CSV files read by header name: the ten landing columns, all text.

    With ``with_file_name`` the source file's name is added as ``file_name``.
    """
    return _bound_by_header(spark, path, *[F.col("_metadata.file_name").alias("file_name")] * with_file_name)


def landing_stream_options() -> dict[str, str]:
    """Options for a landing file stream: declared all-text schema, header checked against it."""
    return csv_options(enforce_schema=False) | {"maxFileAge": ANY_FILE_AGE}


LANDING_STREAM_SCHEMA = LANDING_CSV_SCHEMA


def arrival_time() -> Column:
    """A file's arrival (modification) time as a zone-free UTC wall-clock timestamp."""
    return utc_wall_clock("_metadata.file_modification_time")


def read_landing_files(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Landing CSV files as landing rows: file name, arrival time, then the ten text columns."""
    return _bound_by_header(spark, path, F.col("_metadata.file_name").alias("file_name"), arrival_time().alias("landed_at"))
