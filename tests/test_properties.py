"""Property tests: the column parsers against plain-Python versions on generated input."""

import csv
import io
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from quarry.functions.text import tokens
from quarry.sources.follows import follow_quarantine, parse_follow_lines

WHITESPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0        　"
OTHER = "aZé,.;:\"'-0123456789​﻿Ж漢🌿"
TEXT = st.text(alphabet=st.sampled_from(WHITESPACE + OTHER), max_size=40)


@settings(max_examples=30, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=20))
def test_tokens_equal_python_split(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = {r["i"]: list(r["t"]) for r in df.select("i", tokens("line").alias("t")).collect()}
    assert [got[i] for i in range(len(lines))] == [s.split() for s in lines]


FIELD = st.text(alphabet=st.sampled_from('ab ,"x\t'), max_size=8)


INT_RE = re.compile(r"[+-]?[0-9]+")


def parse_plain(line):
    """Plain-Python reading of an adjacency line: None for blank, 'bad' for invalid, else (user, ids)."""
    if not line.split():
        return None
    if ":" not in line:
        return "bad"
    head, tail = line.split(":", 1)
    user = head.split()
    ids = tail.replace(",", " ").split()
    if len(user) != 1 or not all(INT_RE.fullmatch(t) for t in user + ids):
        return "bad"
    values = [int(t) for t in user + ids]
    if any(v < -(2 ** 63) or v >= 2 ** 63 for v in values):
        return "bad"
    return values[0], values[1:]


PIECE = st.one_of(
    st.integers(-(2 ** 70), 2 ** 70).map(str), st.sampled_from([" ", ",", ", ", "\t", ":", "#", "x", "+", "\r", ""])
)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.lists(PIECE, max_size=8).map("".join), min_size=1, max_size=20))
def test_adjacency_parsing_equals_plain_python(spark, lines):
    df = spark.createDataFrame([("f", i, s) for i, s in enumerate(lines)], "file_name string, line_no bigint, line string")
    parsed = {r["line_no"]: (r["user_id"], list(r["follows"])) for r in parse_follow_lines(df).collect()}
    bad = {r["line_no"] for r in follow_quarantine(df).collect()}
    for i, s in enumerate(lines):
        expected = parse_plain(s)
        if expected is None:
            assert i not in parsed and i not in bad
        elif expected == "bad":
            assert i in bad and i not in parsed
        else:
            assert parsed[i] == expected and i not in bad


@settings(max_examples=10, deadline=None)
@given(st.integers(1, 9))
def test_word_counts_do_not_depend_on_partitioning(spark, parts):
    from quarry.operators import words as W

    df = spark.createDataFrame([(f"a b c{i % 7} a",) for i in range(200)], "line string")
    one = {r["word"]: r["count"] for r in W.count_words(W.words(df.coalesce(1))).collect()}
    many = {r["word"]: r["count"] for r in W.count_words(W.words(df.repartition(parts))).collect()}
    assert one == many


def plain_date(text):
    import datetime as dt

    if text is None:
        return None
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        y, m, d = int(text[:4]), int(text[5:7]), int(text[8:])
    elif re.fullmatch(r"[0-9]{8}", text):
        y, m, d = int(text[:4]), int(text[4:6]), int(text[6:])
    else:
        return None
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


DATE_TEXT = st.one_of(
    st.dates().map(lambda d: d.isoformat()),
    st.dates().map(lambda d: d.strftime("%Y%m%d") if d.year >= 1000 else f"{d.year:04d}{d.month:02d}{d.day:02d}"),
    st.text(alphabet="0123456789-/", min_size=6, max_size=11),
    st.sampled_from(["2012-02-30", "20120230", "1999-13-01", "31/12/1999", "", "N/A", "0000-01-01", "2012011"]),
)


@settings(max_examples=30, deadline=None)
@given(st.lists(DATE_TEXT, min_size=1, max_size=25))
def test_dates_equal_python_calendar(spark, texts):
    from quarry.functions.parsing import parse_date

    df = spark.createDataFrame([(i, s) for i, s in enumerate(texts)], "i int, s string")
    got = {r["i"]: r["d"] for r in df.select("i", parse_date("s").alias("d")).collect()}
    assert [got[i] for i in range(len(texts))] == [plain_date(s) for s in texts]


def plain_estimate(regs, m):
    import math

    alpha = {16: 0.673, 32: 0.697, 64: 0.709}.get(m, 0.7213 / (1 + 1.079 / m))
    full = [regs.get(j, 0) for j in range(m)]
    raw = alpha * m * m / sum(2.0 ** -r for r in full)
    zeros = full.count(0)
    if raw <= 2.5 * m and zeros > 0:
        return m * math.log(m / zeros)
    if raw > 2.0 ** 32 / 30:
        return None if raw >= 2.0 ** 32 else -(2.0 ** 32) * math.log(1 - raw / 2.0 ** 32)
    return raw


@settings(max_examples=30, deadline=None)
@given(st.sampled_from([1, 2, 16, 32, 64, 128]).flatmap(
    lambda m: st.tuples(st.just(m), st.dictionaries(st.integers(0, m - 1), st.integers(0, 33 - m.bit_length() + 1)))
))
def test_estimator_equals_plain_python(spark, case):
    from quarry.operators import hll as L

    m, regs = case
    df = spark.createDataFrame(list(regs.items()), "j bigint, r int")
    got = L.estimate(df, m).first()["estimate"]
    want = plain_estimate(regs, m)
    assert (got is None and want is None) or abs(got - want) <= 1e-9 * max(1.0, abs(want))
