"""Steps that return documents: columns that users bring, rows that repeat, ids beyond doubles."""

import pytest
from pyspark.sql import functions as F

from quarry.llm.mixing import mix_sources
from quarry.llm.quality import quality_verdicts

#: Names that the steps use for columns of their own.
NAMES = ["removed_lines", "of_host", "of_text", "cut_id", "CUTS", "taken_id", "times", "kept", "n_words", "size", "copies"]


@pytest.fixture(scope="module")
def docs(spark, data_dir):
    stored = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    return stored.withColumns({name: F.col("doc_id").cast("string") for name in NAMES})


def test_verdicts_of_documents_with_such_columns(docs):
    assert quality_verdicts(docs).count() == docs.count()


def test_mix_keeps_large_ids_beside_missing_ones(spark):
    ids = [None, 1152921504606846977, 2**63 - 1, -(2**63), 0]
    docs = spark.createDataFrame([(i, "s", "some words here") for i in ids], "doc_id long, source string, text string")
    assert {r["doc_id"] for r in mix_sources(docs).collect()} == set(ids)
