"""The corpus pipeline from end to end on a small made-up table whose extra columns bear the stages' own names."""

from __future__ import annotations

import random

import corpus_pipeline

EXTRA = "1 score, 2 overlap, 3 ranges, 'x' lang_pred, 4 component_id, 5 kept"


def test_each_stage_does_its_part(spark, docs, tmp_path):
    draw = random.Random(2)
    words = [a + b for a in ("the", "an", "of", "win", "ther", "st") for b in ("ing", "ed", "er", "ly", "th", "on")]
    prose = lambda n: " ".join(draw.choices(words, k=n))
    clean, copied, item = prose(200), prose(200), prose(30)
    secret = "made up for this test: password = Tr0ub4dor-and-3"
    texts = [clean, copied, copied + " again", item + " " + prose(100), prose(120) + " " + secret, "12 34 !!", None, prose(5000)]
    documents = docs(texts).selectExpr("*", *EXTRA.split(", "))
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    left, at = {}, spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        at = stage(spark, at, str(tmp_path))
        assert at.columns == documents.columns
        left[name] = {r["doc_id"]: r for r in at.collect()}
    assert sorted(left["language"]) == [1, 2, 3, 4, 5, 8]
    assert sorted(left["near_duplicates"]) == [1, 2, 4, 5, 8]
    assert sorted(left["decontamination"]) == sorted(left["secrets"]) == [1, 2, 5, 8]
    for r in left["secrets"].values():
        assert (r["score"], r["overlap"], r["ranges"], r["lang_pred"], r["component_id"], r["kept"]) == (1, 2, 3, "x", 4, 5)
        assert r["n_chars"] == len(r["text"]) and "Tr0ub4dor" not in r["text"]
    assert left["secrets"][1]["text"] == clean

    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} == {1, 2, 5, 8}
    assert sum(r["length"] for r in packed if r["doc_id"] == 8) > 5000
