"""Column operators, listings, totals and unions on small rows built here (values made up for the test)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.operators.columns import (
    cast_columns,
    conform,
    drop_columns,
    rename_columns,
    with_constants,
    with_indicator,
    with_uniform,
)
from tripyard.operators.harmonize import union_conformed
from tripyard.operators.listing import first_rows, preview
from tripyard.plans.landing_reports import column_totals, predicate_share
from tripyard.sources.jdbc import read_jdbc


@pytest.fixture()
def small(spark):
    return spark.createDataFrame(
        [("a", "1", "x" * 25), ("b", "n/a", None), ("c", " 3 ", "short")], "k string, n string, v string"
    )


def test_constants_replace_and_tag(small):
    out = with_constants(small, {"city": "shanghai", "k": "z"})
    assert {r["k"] for r in out.collect()} == {"z"} and {r["city"] for r in out.collect()} == {"shanghai"}


def test_conform_orders_fills_and_is_idempotent(small):
    schema = T.StructType([T.StructField("v", T.StringType()), T.StructField("k", T.StringType()), T.StructField("z", T.IntegerType())])
    once = conform(small, schema, {"z": 0})
    assert once.columns == ["v", "k", "z"] and once.schema["z"].dataType == T.IntegerType()
    twice = conform(once, schema, {"z": 0})
    assert [tuple(r) for r in once.collect()] == [tuple(r) for r in twice.collect()]
    with pytest.raises(ValueError, match="missing"):
        conform(small, ["k", "nope"])


def test_cast_rename_drop(small):
    out = drop_columns(rename_columns(cast_columns(small, {"n": "int"}), {"n": "num"}), ["v", "absent"])
    assert out.columns == ["k", "num"]
    # A cast trims surrounding spaces; text that is not a number becomes NULL.
    assert [r["num"] for r in out.collect()] == [1, None, 3]


def test_indicator_treats_null_as_zero(small):
    out = with_indicator(small, "has_v", F.col("v").startswith("x"))
    assert [r["has_v"] for r in out.collect()] == [1, 0, 0]


def test_uniform_depends_only_on_keys(spark, small):
    a = {r["k"]: r["u"] for r in with_uniform(small, "u", ["k"], -1, 1, seed=5).collect()}
    b = {r["k"]: r["u"] for r in with_uniform(small.repartition(3), "u", ["k"], -1, 1, seed=5).collect()}
    assert a == b and all(-1 <= v < 1 for v in a.values())


def test_totals_and_share_do_not_depend_on_split(spark):
    df = spark.createDataFrame([(str(i % 7), f"{i}.5", None) for i in range(200)], "fare string, tips string, total string")
    one = column_totals(df).first()
    many = column_totals(df.repartition(9)).first()
    assert tuple(one) == tuple(many)
    assert one["rows"] == 200 and one["total_sum"] is None
    share = predicate_share(df, F.col("fare") == "0", scale=4.0).first()
    assert share["hits"] == 29 and share["rows"] == 200 and share["share"] == pytest.approx(4.0 * 29 / 200)
    empty = predicate_share(df.limit(0), F.lit(True)).first()
    assert (empty["hits"], empty["rows"], empty["share"]) == (0, 0, None)


def test_preview_truncates_and_prints_null(small):
    rows = preview(small, n=2, width=20, order_by=["k"]).collect()
    assert len(rows) == 2
    assert rows[0]["v"] == "x" * 17 + "..." and rows[1]["v"] == "null"


def test_first_rows_uses_top_n_sort(small):
    df = first_rows(small, 2, [F.col("k").desc()])
    assert [r["k"] for r in df.collect()] == ["c", "b"]
    assert "TakeOrderedAndProject" in df._jdf.queryExecution().executedPlan().toString()


def test_union_keeps_duplicates_by_name(spark):
    a = spark.createDataFrame([(1, "x")], "i int, s string")
    b = spark.createDataFrame([("x", 1)], "s string, i int")
    assert union_conformed([a, b, a]).count() == 3
    with pytest.raises(ValueError):
        union_conformed([])


def test_jdbc_arguments_are_checked(spark):
    with pytest.raises(ValueError):
        read_jdbc(spark, "jdbc:none", table="t", query="select 1")
    with pytest.raises(ValueError):
        read_jdbc(spark, "jdbc:none", table="t", partition_column="id")


def test_join_lookup_qualifies_equal_names(spark):
    from tripyard.operators.columns import join_lookup

    products = spark.createDataFrame([(1, "Bell"), (1, "Horn"), (None, "Orphan"), (9, "Lost")], "cid int, name string")
    cats = spark.createDataFrame([(1, "Bells"), (1, "Bells again"), (2, "Empty")], "cid int, Name string")
    out = join_lookup(products, cats, "cid", {"category": "right.Name", "product": "left.name"})
    assert sorted(map(tuple, out.collect())) == sorted(
        [("Bells", "Bell"), ("Bells", "Horn"), ("Bells again", "Bell"), ("Bells again", "Horn")]
    )


def test_date_parts_and_coordinate_text(spark):
    from tripyard.functions import coordinate_text, date_parts

    df = spark.sql("SELECT timestamp_ntz'2016-03-01 00:00:00' t, -73.99120 a, 0D b, 40.7D c")
    y, m = date_parts("t")
    row = df.select(y, m, coordinate_text(F.col("a").cast("double")), coordinate_text("b"), coordinate_text("c")).first()
    assert tuple(row) == ("2016", "03", "-73.9912", "0.0", "40.7")


def test_cached_scan_keeps_values(spark, tmp_path):
    from tripyard.sources.csv import read_csv

    path = tmp_path / "c.csv"
    path.write_text("a,b\n1, x \n2,\n")
    plain = [tuple(r) for r in read_csv(spark, str(path)).collect()]
    cached = read_csv(spark, str(path), cache=True)
    assert [tuple(r) for r in cached.collect()] == plain == [("1", " x "), ("2", None)]
    cached.unpersist()


def test_command_line_runs_a_report(spark, sf_small, tmp_path):
    from tripyard.__main__ import main, reports

    assert {"daily_vendor_summary", "category_paths", "harmonize_era_d"} <= set(reports())
    out = str(tmp_path / "report")
    main(["report", "category_paths", sf_small, out])
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{sf_small}/product_categories.parquet").count()
