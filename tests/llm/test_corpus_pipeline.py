"""Stages of the corpus pipeline on rows that repeat."""

from corpus_pipeline import drop_near_duplicates


def test_one_row_of_each_repeated_document_stays(spark):
    # Made-up rows: a repeated row, a copy under another id, and two equal texts without an id.
    text, other = (" ".join(f"{c}{k}" for k in range(50)) for c in "ab")
    rows = [(1, text, "x"), (1, text, "x"), (2, text, "x"), (3, other, "x"), (None, other, "x"), (None, other, "x"), (None, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    got = [tuple(r) for r in drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(got, key=str) == sorted([(1, text, "x"), (3, other, "x"), (None, other, "x"), (None, None, "x")], key=str)
