from __future__ import annotations

from tripyard.llm.prefilter import possible_matches


def test_keeps_all_matches_and_few_others(spark):
    df = spark.range(20000).withColumnRenamed("id", "k").selectExpr("k", "k * 2 as other")
    keys = df.filter("k % 50 = 7").select("k")
    kept = {r["k"] for r in possible_matches(df, keys, "k").collect()}
    wanted = {k for k in range(20000) if k % 50 == 7}
    assert wanted <= kept and len(kept) < len(wanted) + 20
    assert possible_matches(df, keys.limit(0), "k").count() == 0
