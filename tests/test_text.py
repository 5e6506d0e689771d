from pyspark.sql import functions as F

from quarry.functions.text import is_blank, strip_line_end, tokens
from quarry.operators import words as W


def test_tokens_split_on_every_whitespace_kind(spark):
    text = "The the the,\tthe é\u001cé"
    df = spark.createDataFrame([(text,)], "line string")
    counts = {r["word"]: r["count"] for r in W.count_words(W.words(df)).collect()}
    assert counts == {"the": 2, "é": 2, "The": 1, "the,": 1}
    assert W.checksum(W.count_words(W.words(df))).first()["checksum"] == 15


def test_zero_width_and_bom_are_not_whitespace(spark):
    df = spark.createDataFrame([("a​b ﻿c　d e\u0085f\u000bg",)], "s string")
    assert df.select(tokens("s")).first()[0] == ["a​b", "﻿c", "d", "e", "f", "g"]


def test_blank_lines_give_no_tokens(spark):
    df = spark.createDataFrame([("",), ("  \t　",), ("x",)], "s string")
    rows = df.select(is_blank("s"), F.size(tokens("s"))).collect()
    assert [tuple(r) for r in rows] == [(True, 0), (True, 0), (False, 1)]


def test_strip_line_end_removes_only_cr_and_lf(spark):
    df = spark.createDataFrame([("k\r\n",), ("k\r",), (" k \t",), ("\r\n",), ("k\r\u0085",)], "s string")
    got = [r[0] for r in df.select(strip_line_end("s")).collect()]
    assert got == ["k", "k", " k \t", "", "k\r\u0085"]


def test_positions_are_one_based(spark):
    df = spark.createDataFrame([("p.txt", 1, " a  b ")], "path string, line_no bigint, line string")
    rows = W.tokenize(df).collect()
    assert [(r["pos"], r["word"]) for r in rows] == [(1, "a"), (2, "b")]


def test_top_words_by_group_is_exact(spark):
    rows = [("d1", f"w{i}", 100 - i) for i in range(30)] + [("d2", "x", 5), ("d2", "y", 5), ("d2", "z", 1)]
    counts = spark.createDataFrame(rows, "dataset string, word string, count bigint")
    got = W.top_words_by(counts, "dataset", 2).collect()
    assert sorted((r["dataset"], r["word"]) for r in got) == [("d1", "w0"), ("d1", "w1"), ("d2", "x"), ("d2", "y")]


def test_merge_equals_whole_count(spark):
    a = spark.createDataFrame([("x", 2), ("y", 1)], "word string, count bigint")
    b = spark.createDataFrame([("x", 3), ("z", 4)], "word string, count bigint")
    got = {r["word"]: r["count"] for r in W.merge_word_counts(a, b).collect()}
    assert got == {"x": 5, "y": 1, "z": 4}
