import os

from quarry.sources.corpus import count_text_files, whole_files
from quarry.sources.text_files import read_numbered_lines, read_text_lines
from quarry.sources.csv_sink import read_result_csv, write_result_csv


def test_csv_round_trip_keeps_nulls_empties_and_quotes(spark, workdir):
    # Made-up values for the test: quotes, separators, line breaks and padding.
    rows = [("", 1), (None, 2), ("a,b", 3), ('q"x', 4), ("line\nbreak", 5), (" pad ", 6)]
    df = spark.createDataFrame(rows, "k string, v bigint")
    path = write_result_csv(df, f"{workdir}/out")
    back = read_result_csv(spark, path, "k string, v bigint")
    assert sorted(back.collect(), key=lambda r: r["v"]) == sorted(df.collect(), key=lambda r: r["v"])


def test_text_files_selected_by_suffix_at_any_depth(spark, workdir):
    root = f"{workdir}/corpus"
    os.makedirs(f"{root}/sub")
    for name, text in [("x.txt", "a b\nc"), ("sub/y.txt", "d\n"), ("n.TXT", "no"), ("z.md", "no"), ("w.txt.bak", "no")]:
        with open(f"{root}/{name}", "w") as f:
            f.write(text)
    lines = read_numbered_lines(spark, root)
    assert sorted(tuple(r) for r in lines.collect()) == [("sub/y.txt", 1, "d"), ("x.txt", 1, "a b"), ("x.txt", 2, "c")]
    files = {r["path"]: (r["text"], r["n_lines"]) for r in whole_files(lines).collect()}
    assert files == {"x.txt": ("a b\nc", 2), "sub/y.txt": ("d", 1)}


def test_file_count_without_reading(spark, workdir):
    root = f"{workdir}/tree"
    os.makedirs(f"{root}/tiny/a")
    os.makedirs(f"{root}/big")
    for name in ["tiny/x.txt", "tiny/a/y.txt", "tiny/empty.txt", "big/z.txt", "big/n.TXT", "big/w.md"]:
        with open(f"{root}/{name}", "w") as f:
            f.write("" if "empty" in name else "text")
    got = {r["dataset"]: r["n_files"] for r in count_text_files(spark, root).collect()}
    # The empty file gives no row in Spark's file sources and is not counted.
    assert got == {"tiny": 2, "big": 1}


def test_rentals_csv_with_inferred_types(spark, data_dir, workdir):
    from quarry.sources.rentals import read_csv_rentals, typed_rentals

    table = spark.read.parquet(f"{data_dir}/sf0.001/rental_hours.parquet")
    table.write.option("header", True).csv(f"{workdir}/rentals_csv")
    back = read_csv_rentals(spark, f"{workdir}/rentals_csv", view_name="rentals_from_csv")
    expected = typed_rentals(table)
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0
    assert spark.sql("SELECT count(*) FROM rentals_from_csv").first()[0] == table.count()


def test_weather_csv_read_as_text(spark, data_dir, workdir):
    from quarry.sources.weather import RAW_TEXT_COLUMNS, read_csv_weather

    table = spark.read.parquet(f"{data_dir}/sf0.001/weather_daily.parquet").select(*RAW_TEXT_COLUMNS)
    table.write.option("header", True).option("emptyValue", '""').csv(f"{workdir}/weather_csv")
    back = read_csv_weather(spark, f"{workdir}/weather_csv").select(*RAW_TEXT_COLUMNS)
    assert dict(back.dtypes) == {c: "string" for c in RAW_TEXT_COLUMNS}
    assert back.exceptAll(table).count() == 0 and table.exceptAll(back).count() == 0


def test_key_file(spark, data_dir, workdir):
    from quarry.sources.keys import read_key_file, read_keys

    keys = read_keys(spark, f"{data_dir}/sf0.001")
    with open(f"{workdir}/keys.txt", "w", encoding="utf-8", newline="") as f:
        for r in keys.orderBy("line_no").collect():
            f.write(r["key"] + "\n")
    back = read_key_file(spark, f"{workdir}/keys.txt").select("key")
    assert back.exceptAll(keys.select("key")).count() == 0 and keys.select("key").exceptAll(back).count() == 0


def test_report_from_a_text_tree_equals_report_from_the_table(spark, data_dir, workdir):
    from quarry.plans import corpus

    tables = f"{data_dir}/sf0.001"
    root = f"{workdir}/tree"
    # Write each corpus file of the table as a real file under the tree.
    rows = spark.read.parquet(f"{tables}/corpus_lines.parquet").orderBy("path", "line_no").collect()
    texts = {}
    for r in rows:
        texts.setdefault(r["path"], []).append(r["line"])
    for path, lines in texts.items():
        full = f"{root}/{path}"
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(lines) + "\n")
    from_tree = sorted(tuple(r) for r in corpus.text_tree_report(spark, root).collect())
    from_table = sorted(tuple(r) for r in corpus.word_count_report(spark, tables).collect())
    assert from_tree == from_table


def test_paths_with_spaces_percent_and_plus(spark, workdir):
    root = f"{workdir}/odd names"
    os.makedirs(f"{root}/sub dir")
    name = "sub dir/x y%z+w é.txt"
    with open(f"{root}/{name}", "w", encoding="utf-8") as f:
        f.write("a b\n")
    assert [r["path"] for r in read_text_lines(spark, root).collect()] == [name]
    assert [r["path"] for r in read_numbered_lines(spark, root).collect()] == [name]
    assert {r["dataset"]: r["n_files"] for r in count_text_files(spark, root).collect()} == {"sub dir": 1}
