"""Fill-in-the-middle documents against a plain version on small, odd texts."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm.infilling import WaveletMatrix, fill_in_middle, restored_text


def plain_version(doc_id, text):
    text = text or ""
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    a, b = sorted([h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)])
    prefix, middle, suffix = ("".join(x) for x in (tokens[:a], tokens[a:b], tokens[b:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return doc_id, len(tokens), "plain", None, None, text
    if h[3] % 100 < 20:
        return doc_id, len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def rows():
    # Made-up odd texts; the last is longer than what a task works on at once.
    odd = [None, "", "a", "é", "ab\r\n  é漢字🙂x9Z", "<P", "x<P>y", "<<S>>", "S>a<P", "\x00\x0b", "A1b2" * 999, "né é " * 400_000]
    return [(k, t) for k, t in enumerate(odd * 9)] + [(None, "no id"), (7, "same id"), (7, "same id"), (-5, "minus five")]


def test_matches_plain_version(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"output": F.lit(1), "h1": F.lit("clash")})
    got = fill_in_middle(docs)
    assert sorted(map(tuple, got.collect()), key=str) == sorted((plain_version(*r) for r in rows), key=str)
    rebuilt = got.select("doc_id", restored_text(F.col("output"), F.col("form")))
    assert sorted(map(tuple, rebuilt.collect()), key=str) == sorted(((k, t or "") for k, t in rows), key=str)
    assert fill_in_middle(docs.limit(0)).isEmpty()


def test_ranks_of_classes():
    classes = np.random.default_rng(0).integers(0, 8, 1000).astype(np.uint8)
    matrix, places = WaveletMatrix(classes, bits=3), np.arange(1001)
    for value in range(8):
        assert (matrix.rank(value, places) == np.concatenate([[0], np.cumsum(classes == value)])).all()
