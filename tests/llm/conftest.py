from __future__ import annotations

import pytest
from pyspark.sql import Row

TEXT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def docs(spark):
    """Make a documents table from texts; ids count from 1."""

    def make(texts, lang="en"):
        langs = lang if isinstance(lang, list) else [lang] * len(texts)
        rows = [(i, t, g, "made", len(t or "")) for i, (t, g) in enumerate(zip(texts, langs), 1)]
        return spark.createDataFrame(rows, TEXT_SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_documents(spark, odd_dir):
    return spark.read.parquet(f"{odd_dir}/documents.parquet")


def by_id(df) -> dict[int, Row]:
    return {r["doc_id"]: r for r in df.collect()}
