"""The corpus jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripyard.llm import (
    decontaminate,
    language,
    lexical_search,
    near_duplicates,
    packing,
    quality,
    repeated_spans,
    secrets,
    sharding,
    token_counts,
    toxicity,
    vector_codes,
    vector_search,
)


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def run_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of 2048, as few as best-fit decreasing needs."""
    return packing.pack_documents(_table(spark, sf_dir, "documents"))


def run_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens per document, to plan training budgets and find documents longer than a sequence."""
    return token_counts.token_report(_table(spark, sf_dir, "documents"))


def run_secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials per document, to mask them before training."""
    return secrets.secret_report(_table(spark, sf_dir, "documents"))


def run_decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Overlap of each document with the evaluation items, to keep these out of training."""
    return decontaminate.contamination_report(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def run_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-identical documents on four-word shingles, and which one of each to keep."""
    return near_duplicates.near_duplicate_classes(_table(spark, sf_dir, "documents"), words=4)


def run_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text figures per document and whether it is worth keeping once failing lines are gone."""
    return quality.quality_report(_table(spark, sf_dir, "documents"))


def run_language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of each document, learned from three quarters of the labelled ones."""
    return language.language_report(_table(spark, sf_dir, "documents"))


def run_sharding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deal the documents into 40 shards of equal bytes, similar ones together."""
    return sharding.shard_report(_table(spark, sf_dir, "documents"))


def run_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxic documents, learned from the labelled ones."""
    return toxicity.toxicity_report(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))


def run_repeated_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What remains of each document without passages of 400 bytes that the corpus repeats."""
    return repeated_spans.repeat_report(_table(spark, sf_dir, "documents"))


def run_vector_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each embedding in eight bytes, with what that costs in precision."""
    return vector_codes.code_report(_table(spark, sf_dir, "embeddings"))


def run_lexical_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 50 documents closest in words to each evaluation item, to review what training could give away."""
    return lexical_search.rank_documents(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def run_vector_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, to look into how the corpus hangs together."""
    return vector_search.nearest_vectors(_table(spark, sf_dir, "embeddings"))
