"""File sources and sinks on files the tests write themselves.

All trip values below are made up for the test; a few are deliberately dirty
(blanks, padding, placeholders, broken dates) to exercise the strict parsers.
"""

from __future__ import annotations

import glob
import os
import tempfile
from urllib.parse import unquote

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tripyard.schemas import era_for_period, yellow_file_name
from tripyard.sinks.files import write_table
from tripyard.sources.csv import read_csv, read_landing_csv, read_landing_files
from tripyard.sources.tables import register_tables

LANDING_HEADER = "vendor,pickup_zone,dropoff_zone,trip_time_by_sec,pickup_time,dropoff_time,fare,tips,total,verbose"

# Made-up landing lines: clean, padded, placeholder, slash date, year only, repeated line, quoted chatter.
LANDING_LINES = [
    "VTS,132,48,600,2020-03-04 05:06:07,2020-03-04 05:16:07,10.00,1.45,11.45,hello",
    " CMT, 48,NA,-390,2020/3/4 5:06,2020-03-04 05:16:07, 5.25 ,n/a,0.00,",
    ",,,,,,,,,",
    "vts,264,1,60,2020,2020-01-01 00:01:00,1e2,0,-,\"json {\"\"k\"\": 1, \"\"v\"\": [2,3]}\"",
    "VTS,132,48,600,2020-03-04 05:06:07,2020-03-04 05:16:07,10.00,1.45,11.45,hello",
    "DDS,7,8,100,2020-03-05T01:02:03.5,2020-03-05 01:03:43,-7.5,-1.5,-9.0,\ttabbed\t",
]


def _write(path: str, text: str, encoding: str = "utf-8") -> str:
    with open(path, "w", encoding=encoding, newline="") as fh:
        fh.write(text)
    return path


@pytest.fixture()
def landing_dir():
    d = tempfile.mkdtemp(prefix="run-landing-", dir="/tmp")
    _write(os.path.join(d, "a1.csv"), LANDING_HEADER + "\n" + "\n".join(LANDING_LINES[:3]) + "\n")
    _write(os.path.join(d, "b2.csv"), LANDING_HEADER + "\n" + "\n".join(LANDING_LINES[3:]) + "\n")
    return d


def test_header_named_scan_keeps_text_and_blanks(spark, landing_dir):
    rows = read_landing_csv(spark, landing_dir).collect()
    assert len(rows) == len(LANDING_LINES)
    padded = [r for r in rows if r["vendor"] == " CMT"][0]
    assert padded["pickup_zone"] == " 48" and padded["fare"] == " 5.25 " and padded["verbose"] is None
    quoted = [r for r in rows if r["vendor"] == "vts"][0]
    assert quoted["verbose"] == 'json {"k": 1, "v": [2,3]}'
    assert all(v is None for v in [r for r in rows if r["vendor"] is None][0])


def test_landing_files_carry_name_and_arrival(spark, landing_dir):
    os.utime(os.path.join(landing_dir, "a1.csv"), (1_600_000_000, 1_600_000_000))
    rows = read_landing_files(spark, landing_dir).filter(F.col("file_name") == "a1.csv").collect()
    assert len(rows) == 3
    assert str(rows[0]["landed_at"]) == "2020-09-13 12:26:40"


def test_header_check_rejects_changed_layout_in_stream_options(spark):
    d = tempfile.mkdtemp(prefix="run-bad-", dir="/tmp")
    _write(os.path.join(d, "x.csv"), "a,b\n1,2\n")
    from tripyard.sources.csv import LANDING_STREAM_SCHEMA, landing_stream_options

    df = spark.read.schema(LANDING_STREAM_SCHEMA).options(**landing_stream_options()).csv(d)
    with pytest.raises(Exception):
        df.collect()


# ---------------------------------------------------------------------------
# Monthly yellow-cab files

# Made-up lines, one per era, in each era's field order; plus a short, a long and a blank line.
ERA_LINES = {
    "2014-12": [
        "CMT,2014-12-09 21:33:48,2014-12-09 21:42:07,1,11.86,0,40.805852,1,N,-73.894607,40.767630,Dispute,36.31,1.00,0.50,0.00,0.00,37.81",
        "VTS,2014-12-01 00:00:00",
        "",
    ],
    "2015-01": [
        "2,2015-01-11 19:49:00,2015-01-11 20:02:51,1,1.55,-73.923306,40.763684,1,N,-73.999964,40.7,2,9.5,0.5,0.5,0,0,0.3,10.8",
    ],
    "2016-06": [
        "1,2016-06-30 23:59:00,2016-07-01 00:10:00,1,2.0,-73.98,40.71,1,N,-73.99,40.72,1,10,0.5,0.5,2,0,0.3,13.3,extra",
    ],
    "2016-07": [
        "2,2016-07-16 03:32:41,2016-07-16 04:02:57,5,0.48,1,N,113,41,1,18.83,0.50,0.50,3.22,0.00,0.30,23.35,x,",
    ],
    "2017-01": [
        "1,2017-02-30 15:06:18,2017-01-19 15:11:18,2,0.51,99,N,225,105,1,N/A,0.00,0.50,1.25,0.00,0.30,8.33",
    ],
}


@pytest.fixture()
def month_dir():
    d = tempfile.mkdtemp(prefix="run-months-", dir="/tmp")
    for period, lines in ERA_LINES.items():
        header = ",".join(era_for_period(period).fields)
        _write(os.path.join(d, yellow_file_name(period)), header + "\n" + "\n".join(lines) + "\n", "utf-16-le")
    return d


def test_bom_utf16_needs_whole_file_parse(spark):
    d = tempfile.mkdtemp(prefix="run-bom-", dir="/tmp")
    text = "a,b\n1,Ünï\n2,x\n"
    _write(os.path.join(d, "f.csv"), text, "utf-16")
    rows = read_csv(spark, d, encoding="UTF16").collect()
    assert [tuple(r) for r in rows] == [("1", "Ünï"), ("2", "x")]


def test_legacy_flag_changes_decimal_encoding_only_for_the_write(spark):
    base = tempfile.mkdtemp(prefix="run-legacy-", dir="/tmp")
    df = spark.range(3).select(F.col("id").cast("decimal(10,2)").alias("d"), F.lit("x").alias("p"))
    write_table(df, f"{base}/legacy", ("p",), legacy_format=True)
    write_table(df, f"{base}/modern", ("p",))
    legacy = pq.ParquetFile(glob.glob(f"{base}/legacy/p=x/*.parquet")[0]).schema.column(0).physical_type
    modern = pq.ParquetFile(glob.glob(f"{base}/modern/p=x/*.parquet")[0]).schema.column(0).physical_type
    assert legacy == "FIXED_LEN_BYTE_ARRAY" and modern == "INT64"
    assert spark.conf.get("spark.sql.parquet.writeLegacyFormat", "false") == "false"


def test_register_tables_for_sql(spark, sf_small):
    names = register_tables(spark, sf_small, ["catalog_products", "product_categories"])
    assert names == ["catalog_products", "product_categories"]
    n = spark.sql("SELECT count(*) FROM catalog_products c JOIN product_categories p USING (productcategoryid)")
    assert n.first()[0] >= 0


def test_line_parser_fails_naming_a_period_without_layout(spark):
    from tripyard.plans.yellow import canonical_rows

    # Made-up lines: one valid era-D line and one from a month before the first layout.
    lines = spark.createDataFrame(
        [("2017-01", "1,2017-01-19 15:06:18,2017-01-19 15:11:18,2,0.51,1,N,225,105,1,6.28,0,0.5,1.25,0,0.3,8.33"), ("2008-12", "x,y")],
        "period string, line string",
    )
    with pytest.raises(Exception, match="2008-12"):
        canonical_rows(lines).collect()
    assert canonical_rows(lines.filter("period = '2017-01'")).count() == 1


def test_storage_options_apply_to_one_read_only(spark, landing_dir):
    # A made-up file-system setting: accepted for this read, absent from the session afterwards.
    opts = {"fs.example.account.key": "not-a-real-key"}
    uri = "file://" + landing_dir
    rows = read_csv(spark, uri, storage_options=opts).count()
    assert rows == len(LANDING_LINES)
    assert spark.conf.get("fs.example.account.key", None) is None
    assert spark.sparkContext._jsc.hadoopConfiguration().get("fs.example.account.key") is None
    with pytest.raises(ValueError):
        read_csv(spark, uri, storage_options={"spark.sql.shuffle.partitions": "1"})


def test_register_folder_finds_every_table(spark, sf_small):
    from tripyard.sources.tables import register_folder

    names = register_folder(spark, sf_small)
    assert {"landing_trips", "yellow_trip_lines", "catalog_products", "product_categories"} <= set(names)
    assert spark.sql("SELECT count(*) FROM product_categories").first()[0] > 0


def test_landing_files_bind_by_header_name(spark):
    # Made-up trips: the same line in two column orders, one file with a column of its own, and an empty file.
    d = tempfile.mkdtemp(prefix="run-headers-", dir="/tmp")
    names, values = LANDING_HEADER.split(","), LANDING_LINES[0].split(",")
    _write(f"{d}/a.csv", f"{LANDING_HEADER}\n{LANDING_LINES[0]}\n")
    _write(f"{d}/b {{1}}.csv", ",".join(names[::-1]) + "\n" + ",".join(values[::-1]) + "\n")
    _write(f"{d}/c.csv", ",".join(["extra", *names]) + "\n" + ",".join(["x", *values]) + "\n")
    _write(f"{d}/d.csv", "")
    rows = read_landing_files(spark, d).drop("landed_at").collect()
    assert sorted(unquote(r["file_name"]) for r in rows) == ["a.csv", "b {1}.csv", "c.csv"]
    assert {tuple(r)[1:] for r in rows} == {tuple(values)}
    _write(f"{d}/e.csv", LANDING_HEADER.replace("fare", "price") + "\n")
    with pytest.raises(ValueError, match="e.csv.*fare"):
        read_landing_csv(spark, d)
