"""Strict parsers and trip scalar functions on small rows built here (values made up for the test)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripyard.functions import (
    parse_number,
    parse_timestamp,
    parse_whole,
    rounded_ratio,
    row_text,
    seconds_between,
    text_date_parts,
    tips_rate,
    uniform_value,
)


def _one(spark, values, expr_fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr_fn(F.col("v"))).collect()]


def test_parse_number_accepts_padded_signed_exponent(spark):
    values = ["12.50", " 5.25 ", "-3", "+.5", "1e2", "3.", "n/a", "-", "", None, "NaN", "Infinity", "1,5", "0x10"]
    got = _one(spark, values, parse_number)
    assert got == [12.5, 5.25, -3.0, 0.5, 100.0, 3.0, None, None, None, None, None, None, None, None]


def test_parse_whole(spark):
    values = [" 48", "-390", "263", "NA", "", None, "1.0", "99999999999", "+7"]
    assert _one(spark, values, parse_whole) == [48, -390, 263, None, None, None, None, None, 7]


def test_parse_timestamp_forms_and_calendar(spark):
    values = [
        "2020-03-04 05:06:07",
        "2020-03-04T05:06:07.123456",
        " 2020-03-04 05:06 ",
        "2020-03-04",
        "2020-03",
        "2020",
        "2020/3/4 5:06",
        "2015-02-30 01:02:03",
        "2020-03-04 24:00:00",
        "2020-03-04 05:06:60",
        "2020-3-4",
        "",
        None,
    ]
    got = _one(spark, values, parse_timestamp)
    assert got[:6] == [
        dt.datetime(2020, 3, 4, 5, 6, 7),
        dt.datetime(2020, 3, 4, 5, 6, 7, 123456),
        dt.datetime(2020, 3, 4, 5, 6),
        dt.datetime(2020, 3, 4),
        dt.datetime(2020, 3, 1),
        dt.datetime(2020, 1, 1),
    ]
    assert got[6:] == [None] * 7


def test_tips_rate_rounds_half_away_on_shortest_decimal(spark):
    df = spark.createDataFrame(
        [("29", "200"), ("-1", "8"), ("1", "0"), ("1", "0.00"), ("n/a", "10"), ("1", None), (" 2 ", " 4 ")],
        "tips string, total string",
    )
    got = [r[0] for r in df.select(tips_rate("tips", "total")).collect()]
    assert got == [0.15, -0.13, None, None, None, None, 0.5]


def test_ratio_is_the_same_with_ansi_off(spark):
    df = spark.createDataFrame([("29", "200"), ("1", "0"), ("x", "1")], "a string, b string")
    on = [r[0] for r in df.select(rounded_ratio("a", "b")).collect()]
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        off = [r[0] for r in df.select(rounded_ratio("a", "b")).collect()]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert on == off == [0.15, None, None]


def test_text_date_parts_slice_raw_text(spark):
    df = spark.createDataFrame([("2020/3/4 5:06",), ("2020-03-04 05:06:07",), ("2020",), (None,)], "p string")
    y, m, d = text_date_parts("p")
    got = [tuple(r) for r in df.select(y, m, d).collect()]
    assert got == [("2020", "3/", " 5"), ("2020", "03", "04"), ("2020", None, None), (None, None, None)]


def test_seconds_between_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("SELECT timestamp_ntz'2016-03-13 01:30:00' a, timestamp_ntz'2016-03-13 03:30:00' b")
        assert df.select(seconds_between("a", "b")).first()[0] == 7200.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_row_text_prints_null_as_none(spark):
    df = spark.createDataFrame([(" Bells", None), ("Ünïcode", "x")], "a string, b string")
    assert [r[0] for r in df.select(row_text(["a", "b"])).collect()] == [" Bells None", "Ünïcode x"]


def test_uniform_value_is_split_independent(spark):
    df = spark.range(2000).select(F.col("id").cast("string").alias("k"))
    a = {r[0]: r[1] for r in df.select("k", uniform_value(["k"], 42, -1.0, 1.0)).collect()}
    b = {r[0]: r[1] for r in df.repartition(7).select("k", uniform_value(["k"], 42, -1.0, 1.0)).collect()}
    c = {r[0]: r[1] for r in df.select("k", uniform_value(["k"], 43, -1.0, 1.0)).collect()}
    assert a == b
    assert a != c
    assert all(-1.0 <= v < 1.0 for v in a.values())


def test_no_python_udf_in_report_plans(spark, sf_small):
    from tripyard.plans import landing_reports

    df = landing_reports.run_daily_vendor_summary(spark, sf_small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


@pytest.mark.parametrize("bad", ["2008-12", "1999-01", "2020-13", "2020-1"])
def test_no_layout_for_period_raises(bad):
    from tripyard.schemas import era_for_period

    with pytest.raises(ValueError, match=bad):
        era_for_period(bad)


def test_coordinate_text_has_no_exponent(spark):
    from tripyard.functions.trips import coordinate_text

    values = {0.0001: "0.0001", -0.00012345: "-0.00012345", 0.0: "0.0", -73.9912: "-73.9912", 1e7: "10000000.0", None: None, 0.001: "0.001", 1e-18: "0.000000000000000001"}
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert {r["v"]: r["t"] for r in df.select("v", coordinate_text("v").alias("t")).collect()} == values
