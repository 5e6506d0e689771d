import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from quarry.operators import words as W
from quarry.sources.corpus import corpus_lines
from quarry.streaming import streams
from quarry.streaming.ingest import ingest_lines, ingest_text_tree
from quarry.streaming.upserts import batch_id_of, word_count_store


def split_into_files(spark, data_dir, folder, parts):
    lines = spark.read.parquet(f"{data_dir}/sf0.001/corpus_lines.parquet")
    for i in range(parts):
        lines.filter(F.abs(F.hash("path", "line_no")) % parts == i).write.parquet(f"{folder}/part{i}")
    return lines


def test_word_count_stream_restarts_without_loss_or_double_count(spark, data_dir, workdir):
    src = f"{workdir}/src"
    lines = split_into_files(spark, data_dir, f"{workdir}/staging", 4)
    # First run sees two files; the second run, with the same state folder, sees all four.
    for i in range(2):
        spark.read.parquet(f"{workdir}/staging/part{i}").write.parquet(f"{src}/batch{i}")
    state = f"{workdir}/state"
    streams.word_count_stream_job(spark, src, state_dir=state, files_per_batch=1).count()
    for i in range(2, 4):
        spark.read.parquet(f"{workdir}/staging/part{i}").write.parquet(f"{src}/batch{i}")
    got = streams.word_count_stream_job(spark, src, state_dir=state, files_per_batch=1)
    expected = W.count_words(W.words(corpus_lines(lines)))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_rental_profile_stream_counts_late_rows(spark, data_dir, workdir):
    rentals = spark.read.parquet(f"{data_dir}/sf0.001/rental_hours.parquet")
    src = f"{workdir}/rentals"
    rentals.orderBy(F.desc("dteday")).write.parquet(f"{src}/late")
    got = {r["hr"]: (r["n_rows"], r["avg_cnt"]) for r in streams.rental_profile_stream_job(spark, src).collect()}
    exp = {r["hr"]: (r["n"], r["a"]) for r in rentals.groupBy("hr").agg(F.count("*").alias("n"), F.avg("cnt").alias("a")).collect()}
    assert got.keys() == exp.keys()
    for hr, (n, a) in exp.items():
        assert got[hr][0] == n and (a is None or abs(got[hr][1] - a) < 1e-9)


def counts_of(table):
    return {r["word"]: r["count"] for r in table.collect()}


def test_batches_are_added_once(spark, workdir):
    store = word_count_store(spark, f"{workdir}/store")
    assert counts_of(store.table()) == {}
    a = spark.createDataFrame([("x", 1), ("y", 2), ("x", 3)], "word string, count bigint")
    b = spark.createDataFrame([("x", 5)], "word string, count bigint")
    store.apply(a, "a")
    store.apply(b, "b")
    assert counts_of(store.apply(b, "b")) == {"x": 9, "y": 2}
    assert counts_of(store.apply(b.limit(0), "empty")) == {"x": 9, "y": 2}


@pytest.mark.parametrize("n_writes", [0, 1])
@pytest.mark.parametrize("written", [False, True])
def test_upsert_after_a_stop_at_each_write(spark, workdir, monkeypatch, n_writes, written):
    store = word_count_store(spark, f"{workdir}/store")
    store.apply(spark.createDataFrame([("x", 1)], "word string, count bigint"), "a")
    batch, write, left = spark.createDataFrame([("x", 2)], "word string, count bigint"), DataFrameWriter.parquet, [n_writes]

    def stopping(writer, path, *args):
        if left[0] or written:
            write(writer, path, *args)
        if not left[0]:
            raise InterruptedError
        left[0] -= 1

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DataFrameWriter, "parquet", stopping)
        store.apply(batch, "b")
    assert counts_of(store.table()) == {"x": 3 if n_writes and written else 1}
    assert counts_of(store.apply(batch, "b")) == {"x": 3}


def test_sketch_stream_restarts_and_keeps_datasets_without_words(spark, workdir):
    lines = [("a/x.txt", 1, "one two"), ("b/x.txt", 1, " "), ("c/x.md", 1, "one")]
    schema = "path string, line_no bigint, line string"
    spark.createDataFrame(lines, schema).write.parquet(f"{workdir}/src/1")
    state = f"{workdir}/state"
    first = streams.hll_sketch_stream_job(spark, f"{workdir}/src", state_dir=state)
    assert {r["dataset"]: round(r["estimate"]) for r in first.collect()} == {"a": 2, "b": 0}
    spark.createDataFrame([("b/y.txt", 1, "three")], schema).write.parquet(f"{workdir}/src/2")
    second = streams.hll_sketch_stream_job(spark, f"{workdir}/src", state_dir=state)
    assert {r["dataset"]: round(r["estimate"]) for r in second.collect()} == {"a": 2, "b": 1}


def test_batch_id_ignores_order(spark):
    p1 = spark.createDataFrame([("a",), ("b",), ("b",)], "path string")
    p2 = spark.createDataFrame([("b",), ("a",)], "path string")
    assert batch_id_of(p1) == batch_id_of(p2)


def test_ingest_lines_loads_each_file_once(spark, workdir):
    rows = [("d/a.txt", 1, "x"), ("d/a.txt", 2, "y"), ("d/b.TXT", 1, "z")]
    first = spark.createDataFrame(rows, "path string, line_no bigint, line string")
    table = f"{workdir}/table"
    assert ingest_lines(spark, first, table).count() == 2
    more = spark.createDataFrame(rows + [("d/c.txt", 1, "w")], "path string, line_no bigint, line string")
    assert sorted(r["path"] for r in ingest_lines(spark, more, table).collect()) == ["d/a.txt", "d/a.txt", "d/c.txt"]


def test_ingest_text_tree(spark, workdir):
    import os

    root = f"{workdir}/tree"
    os.makedirs(f"{root}/small/sub")
    with open(f"{root}/small/x.txt", "w") as f:
        f.write("one two\n\nthree\n")
    with open(f"{root}/small/sub/y.txt", "w") as f:
        f.write("four")
    with open(f"{root}/small/n.TXT", "w") as f:
        f.write("skip")
    with open(f"{root}/small/z.md", "w") as f:
        f.write("skip")
    table = f"{workdir}/lines"
    got = sorted(tuple(r) for r in ingest_text_tree(spark, root, table).collect())
    assert got == [("small/sub/y.txt", 1, "four"), ("small/x.txt", 1, "one two"), ("small/x.txt", 2, ""), ("small/x.txt", 3, "three")]
    with open(f"{root}/small/w.txt", "w") as f:
        f.write("five")
    assert ingest_text_tree(spark, root, table).count() == 5


def test_top_words_stream_over_several_batches(spark, data_dir, workdir):
    src = f"{workdir}/src"
    lines = split_into_files(spark, data_dir, src, 5)
    got = {r["word"]: r["count"] for r in streams.top_words_stream_job(spark, src, 10, files_per_batch=1).collect()}
    expected = {r["word"]: r["count"] for r in W.top_words(W.count_words(W.words(corpus_lines(lines))), 10).collect()}
    assert got == expected
