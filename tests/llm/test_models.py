"""Language, toxicity and sharding: held-out accuracy and the promises of their results."""

from __future__ import annotations

import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from llm.conftest import by_id
from tripyard.llm.language import keep_identified, language_report
from tripyard.llm.sharding import shard_report
from tripyard.llm.toxicity import drawn_documents, toxicity_report, train, with_toxicity


def test_language(spark, docs, sf_mid):
    documents = spark.read.parquet(f"{sf_mid}/documents.parquet")
    truth = {r["doc_id"]: r["lang"] for r in documents.collect()}
    unseen = [r for r in language_report(documents).collect() if r["held_out"]]
    assert sum(r["lang_pred"] == truth[r["doc_id"]] for r in unseen) >= 0.98 * len(unseen) > 100


def test_language_of_odd_rows(docs):
    df = docs([None, "", "12 !?", "the cat and the dog", "le chat et la souris", "the house", "la maison", "é"], ["en", "fr", None, "en", "fr", "en", "fr", None])
    got = by_id(language_report(df))
    assert [got[i]["lang_pred"] for i in (1, 2, 3)] == ["und"] * 3
    assert all(0 <= r["score"] <= 1 for r in got.values()) and got[8]["lang_pred"] != "und"
    assert {r["doc_id"] for r in keep_identified(df).collect()} >= {4, 5, 6, 7}
    assert language_report(df.limit(0)).count() == 0


def test_toxicity(spark, docs, sf_mid):
    tables = [spark.read.parquet(f"{sf_mid}/{t}.parquet") for t in ("documents", "labels")]
    truth = {r["doc_id"]: r["toxic"] for r in tables[1].collect()}
    # Half of the labels are hidden from training.
    got = by_id(toxicity_report(tables[0], tables[1].filter("doc_id % 2 = 0")))
    unseen = [(truth[i], r["toxic"]) for i, r in got.items() if i % 2 and i in truth]
    clean = [p for t, p in unseen if not t]
    assert sum(clean) <= 0.03 * len(clean)
    odd = docs([None, "", "fine words"])
    assert [r["toxic"] for r in toxicity_report(odd, tables[1].limit(0)).collect()] == [False] * 3
    assert toxicity_report(odd.limit(0), tables[1]).count() == 0


def test_toxicity_of_a_sample_keeps_the_share(docs):
    """A tenth of the made-up texts are toxic and a common word hints at it; a small sample must not make that half of them."""
    texts = docs([f"{'hint' if i % 10 == 0 or i % 4 == 0 else 'plain'} word{i % 7}" for i in range(4000)])
    labelled = texts.withColumn("toxic", F.when(F.col("doc_id") % 10 == 1, 1).otherwise(0))
    means = [with_toxicity(texts, train(texts, labelled, ["toxic"], sample=n)).agg(F.avg("p_toxic")).first()[0] for n in (200, 4000)]
    assert abs(means[0] - 0.1) < 0.03 and abs(means[1] - 0.1) < 0.01


def test_texts_are_not_shuffled_for_training(docs):
    """Only the drawn labels move: the plan that reads the training texts has no exchange of these."""
    texts = docs([f"word{i % 7}" for i in range(50)])
    labels = texts.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))
    plan = drawn_documents(texts, labels, ["toxic"])._jdf.queryExecution().executedPlan().toString()
    texts_side = plan.split("BroadcastHashJoin")[1].split("BroadcastExchange")[0]
    assert "text" in texts_side and "Exchange" not in texts_side and "SortMergeJoin" not in plan


def test_toxic_documents_are_found(spark, data_root):
    documents, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    # Half of the labels are hidden from training.
    got = toxicity_report(documents, labels.filter("doc_id % 2 = 0")).select("doc_id", F.col("toxic").alias("found"))
    unseen = labels.filter("doc_id % 2 = 1").join(got, "doc_id").select("toxic", "found").collect()
    toxic, clean = ([r["found"] for r in unseen if r["toxic"] == t] for t in (1, 0))
    assert len(toxic) > 150 and sum(toxic) >= 0.8 * len(toxic)
    assert sum(clean) <= 0.03 * len(clean)


def test_shards(spark, docs, odd_documents):
    rows = shard_report(odd_documents, 8).collect()
    size, slots = [0] * 8, [[] for _ in range(8)]
    for r in rows:
        size[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert len(rows) == odd_documents.count()
    assert max(size) - min(size) < 2 * max(r["size"] for r in rows)
    assert all(sorted(s) == list(range(len(s))) for s in slots)
    same = shard_report(docs(["same text"] * 400 + [None]), 4).groupBy("shard").count().collect()
    assert len(same) == 4 and max(r["count"] for r in same) < 130
    assert shard_report(docs(["a"]).limit(0)).count() == 0


def test_copies_share_a_shard(spark, sf_mid):
    documents = spark.read.parquet(f"{sf_mid}/documents.parquet")
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in documents.collect()}
    groups = defaultdict(list)
    for r in shard_report(documents, 10).collect():
        text = texts[r["doc_id"]]
        assert (r["size"], r["text_crc32"]) == (len(text) + 16, zlib.crc32(text))
        groups[text].append(r["shard"])
    copied = [shards for shards in groups.values() if len(shards) > 1]
    # Each of the nine borders between shards may fall into one group.
    assert sum(len(set(shards)) > 1 for shards in copied) <= 9 < len(copied)
