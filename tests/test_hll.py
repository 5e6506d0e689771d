import math

from pyspark.sql import functions as F

from quarry.functions.murmur import murmur3_blocks, murmur3_from_blocks, register_index, sketch_rank
from quarry.operators import hll as L
from quarry.plans import sketches as S


def registers(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "j bigint, r int")


def test_small_middle_and_large_range(spark):
    small = L.estimate(registers(spark, [1, 1]), 16).first()
    assert abs(small["estimate"] - 16 * math.log(16 / 14)) < 1e-9 and small["n_zero"] == 14
    middle = L.estimate(registers(spark, [3] * 16), 16).first()
    assert abs(middle["estimate"] - 0.673 * 256 / (16 / 8)) < 1e-9
    large = L.estimate(registers(spark, [24] * 16), 16).first()
    raw = 0.673 * 256 / (16 * 2.0 ** -24)
    assert abs(large["estimate"] - (-(2.0 ** 32) * math.log(1 - raw / 2.0 ** 32))) < 1e-3


def test_empty_sketch_estimates_zero(spark):
    empty = spark.createDataFrame([], "j bigint, r int")
    assert L.estimate(empty, 1024).first()["estimate"] == 0.0


def test_alpha_for_other_sizes(spark):
    row = L.estimate(registers(spark, [0]), 8).first()
    assert row["n_zero"] == 8


def test_merge_equals_whole(spark):
    words = spark.createDataFrame([(f"d{i % 3}", f"w{i}") for i in range(3000)], "dataset string, word string")
    per = L.sketch_registers(words, 7, 256, by=("dataset",))
    merged = {r["j"]: r["r"] for r in L.merge_registers(per).collect()}
    whole = {r["j"]: r["r"] for r in L.sketch_registers(words, 7, 256).collect()}
    assert merged == whole


def test_repeats_and_order_do_not_matter(spark):
    words = spark.createDataFrame([(f"w{i % 50}",) for i in range(500)], "word string")
    once = spark.createDataFrame([(f"w{i}",) for i in reversed(range(50))], "word string")
    a = {r["j"]: r["r"] for r in L.sketch_registers(words, 1, 64, dedupe=False).collect()}
    b = {r["j"]: r["r"] for r in L.sketch_registers(once, 1, 64).collect()}
    assert a == b


def test_vectorised_sweep_equals_expression_sweep(spark):
    # Made-up words for the test, with multi-byte and long entries.
    words = spark.createDataFrame([(f"wörd{i}" + "x" * (i % 37),) for i in range(700)] + [("",), ("🌿",)], "word string")
    fast = L.seed_sweep_registers(words, 0xFFFFFFF0, 40, 128)
    seeds = spark.range(40).select(F.col("id").cast("int").alias("idx"))
    h = murmur3_from_blocks(murmur3_blocks("word"), (F.lit(0xFFFFFFF0) + F.col("idx")).bitwiseAND(F.lit(0xFFFFFFFF)))
    slow = (
        words.crossJoin(seeds)
        .select("idx", register_index(h, 128).alias("j"), sketch_rank(h, 128).alias("r"))
        .groupBy("idx", "j")
        .agg(F.max("r").alias("r"))
    )
    a = {(r["idx"], r["j"]): r["r"] for r in fast.collect()}
    b = {(r["idx"], r["j"]): r["r"] for r in slow.filter(F.col("r") > 0).collect()}
    assert a == b


def test_sweep_single_seed_matches_single_sketch(spark):
    words = spark.createDataFrame([(f"k{i}",) for i in range(2000)], "word string")
    sweep = L.estimate(L.seed_sweep_registers(words, 12345, 3, 1024), 1024, by=("idx",))
    first = sweep.filter(F.col("idx") == 0).first()["estimate"]
    single = L.estimate(L.sketch_registers(words, 12345, 1024), 1024).first()["estimate"]
    assert abs(first - single) < 1e-9


def test_histogram_bins_cover_all_values(spark):
    values = spark.createDataFrame([(float(v),) for v in [1, 2, 2, 3, 10]], "estimate double")
    hist = S.histogram(spark, values, bins=4).orderBy("bin").collect()
    assert [r["n"] for r in hist] == [4, 0, 0, 1]
    assert hist[0]["bin_lo"] == 1.0 and hist[-1]["bin_hi"] == 10.0
    const = spark.createDataFrame([(5.0,), (5.0,)], "estimate double")
    chist = S.histogram(spark, const, bins=40).collect()
    assert sum(r["n"] for r in chist) == 2 and min(r["bin_lo"] for r in chist) == 4.5


def test_error_summary_bands(spark):
    sweep = spark.createDataFrame([(100.0,), (103.0,), (96.0,), (120.0,)], "estimate double")
    row = S.error_summary(sweep, F.lit(100), 1024).first()
    sigma = 1.04 / 32
    assert row["n_estimates"] == 4 and row["true_n"] == 100 and abs(row["sigma"] - sigma) < 1e-12
    assert row["share_1"] == 0.5 and row["share_2"] == 0.75 and row["share_3"] == 0.75


def test_estimates_close_to_exact_on_corpus(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    exact = {r["dataset"]: r["true_n"] for r in S._true_counts(S._words(spark, tables, keep=("dataset",))).collect()}
    fast = {r["dataset"]: r["estimate"] for r in S.approx_distinct_words_fast(spark, tables).collect()}
    for ds, n in exact.items():
        assert abs(fast[ds] - n) <= 0.15 * n
    sketches = S.dataset_sketches(spark, tables)
    union = sketches.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("e")).first()["e"]
    corpus_n = S._words(spark, tables).select("word").distinct().count()
    assert abs(union - corpus_n) <= 0.15 * corpus_n
    by_ds = {r["dataset"]: r["estimate"] for r in S.hll_sketch_by_dataset(spark, tables).collect()}
    total = S.approx_distinct_words(spark, tables, 0x9747B28C, 1024).first()["estimate"]
    assert by_ds[None] == total


def test_error_summary_without_estimates(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    vocab = S.dataset_words(spark, tables, "small")
    sweep = S.sweep_of(spark, vocab, 0x9747B28C, 0, 1024)
    assert sweep.count() == 0
    row = S.error_summary(sweep, vocab.agg(F.count(F.lit(1))).scalar(), 1024).first()
    assert row["n_estimates"] == 0 and row["mean_estimate"] is None and row["std_estimate"] is None
    assert row["share_1"] is None and row["true_n"] == vocab.count()
