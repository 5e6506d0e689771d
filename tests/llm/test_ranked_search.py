"""Ranked search against scores of every document, computed plainly."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.llm import ranked_search
from quarry.llm.ranked_search import search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items, k):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    counts = [(doc_id, c, sum(c.values())) for doc_id, c in counts if c]
    total, holding = sum(n for *_, n in counts), Counter(t for _, c, _ in counts for t in c)
    for item_id in {i for i, _ in items}:
        query = {t for i, text in items if i == item_id for t in terms(text)}
        scores = []
        for doc_id, c, n in counts:
            m = 50 + 50 * n * len(counts) // total
            weight = {t: math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * holding[t] + 1))) for t in query & c.keys()}
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t, w in weight.items())
            if score:
                scores.append((-score, doc_id is None, doc_id))
        for rank, (score, _, doc_id) in enumerate(sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:k], 1):
            yield item_id, rank, doc_id, -score


@pytest.fixture(scope="module")
def docs(spark, data_dir):
    stored = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text")
    # Made-up odd rows: no id, no text, no term, ties, repeated rows, a long text.
    odd = [(None, "Zebra one"), (9000, None), (9001, " .,-"), (9003, "zebra ONE"), (9002, "ZEBRA one"), (9002, "ZEBRA one")]
    odd += [(9004, "É漢字 zebra_1"), (9005, "zebra the of " * 200_000)]
    return stored.union(spark.createDataFrame(odd, "doc_id long, text string")).withColumn("score", F.lit("clash"))


@pytest.mark.parametrize("k, block, query_terms", [(50, 2_000_000, 1_000_000), (3, 2_000_000, 1_000_000), (3, 500, 60)])
def test_finds_the_best_documents(spark, data_dir, docs, monkeypatch, k, block, query_terms):
    monkeypatch.setattr(ranked_search, "BLOCK_POSTINGS", block)
    monkeypatch.setattr(ranked_search, "QUERY_TERMS", query_terms)
    items = [tuple(r) for r in spark.read.parquet(f"{data_dir}/sf0.001/benchmark.parquet").limit(12).collect()]
    items += [(None, "zebra"), (-1, "Zebra, one!"), (-1, "É漢字"), (-2, ""), (-3, None), (-4, "word that none has: qqqqqqqq")]
    got = search_documents(docs, spark.createDataFrame(items, "item_id long, text string"), k)
    expected = plain_search([(r.doc_id, r.text) for r in docs.collect()], items, k)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)


def test_without_documents_or_queries(spark, docs):
    items = spark.createDataFrame([(1, "zebra")], "item_id long, text string")
    assert search_documents(docs.limit(0), items).isEmpty() and search_documents(docs, items.limit(0)).isEmpty()
