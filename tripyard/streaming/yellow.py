"""Monthly yellow-cab files as a stream: each file loaded once, with its own era's layout.

A file stream has one schema, while the layout changes with the period. The
stream therefore reads each UTF-16 file as whole lines (one text column; the
header line skipped) and takes the period from the file name; the same
line parser used for line tables then applies each period's layout. Files
are taken in arrival order and the checkpoint records which were loaded, so a
restart neither skips nor repeats a file.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripyard.operators.harmonize import parse_lines
from tripyard.schemas import CANONICAL_YELLOW_FIELDS, YELLOW_ERAS, YELLOW_FILE_PREFIX
from tripyard.sources.csv import ANY_FILE_AGE
from tripyard.sources.months import DEFAULT_ENCODING, Encoding, by_encoding

# Whole-line reading: a separator and quote that never occur in the files.
_LINE_OPTIONS = {
    "header": "true",
    "sep": "\u0001",
    "quote": "\u0000",
    "mode": "PERMISSIVE",
    "lineSep": "\n",
    "enforceSchema": "true",
    "maxFileAge": ANY_FILE_AGE,
}


# Last year for which files are expected, where each encoding has a stream of its own.
LAST_YEAR = 2099


def monthly_line_stream(spark: SparkSession, src: str, files_per_batch: int | None = None, encoding: Encoding = DEFAULT_ENCODING) -> DataFrame:
    """Streaming (period, line) rows of the monthly files arriving under ``src``.

    The layout is chosen per row from its file's period, so one micro-batch may
    hold any number of files (``files_per_batch`` caps it; default: all new files).
    With a mapping of encodings, the files of each encoding are read by a source of their own.
    """
    if isinstance(encoding, str):
        return _line_source(spark, src, "*", files_per_batch, encoding)
    years = range(int(YELLOW_ERAS[0].first_period[:4]), LAST_YEAR + 1)
    covered = [p for y in years for m in range(1, 13) for p in [f"{y}-{m:02d}"] if any(p.startswith(start) for start in encoding)]
    sources = [_line_source(spark, src, "{" + ",".join(some) + "}", files_per_batch, name) for name, some in by_encoding(covered, encoding).items()]
    return reduce(DataFrame.unionByName, sources)


def _line_source(spark: SparkSession, src: str, periods: str, files_per_batch: int | None, encoding: str) -> DataFrame:
    reader = spark.readStream.schema("line string").options(**_LINE_OPTIONS).option("encoding", encoding)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    df = reader.option("pathGlobFilter", f"{YELLOW_FILE_PREFIX}{periods}.csv").csv(src)
    period = F.regexp_extract(F.col("_metadata.file_name"), r"(\d{4}-\d{2})\.csv$", 1)
    return df.select(period.alias("period"), F.coalesce(F.col("line"), F.lit("")).alias("line"))


def start_yellow_stream(spark: SparkSession, src: str, dest: str, checkpoint: str, encoding: Encoding = DEFAULT_ENCODING) -> StreamingQuery:
    """Append the canonical rows of every new monthly file to the Parquet folder ``dest``."""
    rows = parse_lines(monthly_line_stream(spark, src, encoding=encoding), keep=())
    return (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(dest)
    )


def read_yellow_stream_table(spark: SparkSession, dest: str) -> DataFrame:
    schema = ", ".join(f"{n} {t}" for n, t in CANONICAL_YELLOW_FIELDS)
    return spark.read.schema(schema).parquet(dest)
