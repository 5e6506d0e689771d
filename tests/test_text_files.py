"""Numbered lines of files that are split at many places, against Python's own line ends."""

import os
import re

import pytest
from pyspark.sql import functions as F

from quarry.sources.text_files import number_lines, read_numbered_lines, read_text_lines, text_records


def plain_lines(text):
    return re.split("\r\n|\r|\n", re.sub("(\r\n|\r|\n)\\Z", "", text)) if text else []


@pytest.fixture(scope="module")
def tree(tmp_path_factory):
    # Made-up files: all line ends, control characters that end no line, byte order marks.
    texts = {
        "a/long.txt": "".join(f"line {k}" + ("\n", "\r\n", "\r", "\n\n", "\r\r\n")[k % 5] for k in range(30_000)),
        "a/b c/ö%20+.txt": "\ufeffone\x0b\x0c\x1c\x1d\x1e\x85\u2028\u2029\n  two \n\n",
        "marked.txt": "\ufeffno end",
        "mark_lf.txt": "\ufeff\nx",
        "one.txt": "\n",
        "cr.txt": "a\r",
        "empty.txt": "",
        "x.TXT": "no",
        "x.md": "no",
    }
    root = tmp_path_factory.mktemp("tree")
    for name, text in texts.items():
        os.makedirs((root / name).parent, exist_ok=True)
        (root / name).write_bytes(text.encode())
    return str(root), {k: v for k, v in texts.items() if k.endswith(".txt")}


@pytest.mark.parametrize("split_bytes", ["40000", "128m"])
def test_numbers_do_not_depend_on_splits(spark, tree, split_bytes):
    root, texts = tree
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    rows = read_numbered_lines(session, root).collect()
    assert len({r.path for r in rows}) == 6 and len(rows) == len({(r.path, r.line_no) for r in rows})
    for name, text in texts.items():
        assert [r.line for r in sorted(rows, key=lambda r: r.line_no) if r.path == name] == plain_lines(text), name
    assert sorted(map(tuple, read_text_lines(session, root).select("path", "line").collect())) == sorted((r.path, r.line) for r in rows)


def test_only_kept_lines_are_stored(spark, tree):
    root, texts = tree
    got = number_lines(text_records(spark.read, f"{root}/a/long.txt"), keep=lambda line: line.endswith("7777")).collect()
    lines = plain_lines(texts["a/long.txt"])
    assert {(r.path, r.line_no, r.line) for r in got} == {("long.txt", k, x) for k, x in enumerate(lines, 1) if x.endswith("7777")}
    assert number_lines(text_records(spark.read, root, "*.none").where(F.lit(False))).isEmpty()


@pytest.mark.parametrize(("read", "small_side"), [(read_numbered_lines, "10m"), (read_text_lines, "-1")])
def test_no_task_gets_most_lines(spark, tmp_path, read, small_side):
    # Made-up files: a long one, which is read in many stretches, and many short ones with a byte order mark.
    (tmp_path / "long.txt").write_text("".join(f"line {k}\n" for k in range(100_000)))
    for k in range(300):
        (tmp_path / f"{k}.txt").write_text("\ufeffshort\n")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "40000")
    # As for large files: Spark finds only while it runs whether one side of a join is small.
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", small_side)
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    sizes = [r["count"] for r in read(session, str(tmp_path)).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 100_300 and max(sizes) < 40_000
