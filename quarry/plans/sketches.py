"""Distinct-word sketches of a corpus: HyperLogLog registers, estimates, grids and seed studies.

Every sketch family here is one Spark query: sketches for many datasets, seeds
or register counts are told apart by grouping keys, never by looping jobs on
the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.murmur import (
    hex32,
    murmur3_32,
    murmur3_blocks,
    murmur3_from_blocks,
    parse_hex_seed,
    register_index,
    sketch_rank,
)
from quarry.operators import hll as L
from quarry.operators import words as W
from quarry.operators.hashing import check_power_of_two
from quarry.plans.corpus import corpus_datasets
from quarry.sources.corpus import read_corpus_lines
from quarry.sources.csv_sink import read_result_csv, write_result_csv
from quarry.sources.tables import checkpointed, fresh_dir, read_table

DEFAULT_SEED = 0
DEFAULT_M = 1024
STUDY_SEED = 0x9747B28C
STUDY_DATASET = "small"
STUDY_SEEDS = 1000
HISTOGRAM_BINS = 40


def _words(spark: SparkSession, tables_dir: str, keep=()) -> DataFrame:
    return W.words(read_corpus_lines(spark, tables_dir), keep=keep)


def _rounded(col) -> Column:
    return F.round(col, 1)


def hll_registers(
    spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED, m: int = DEFAULT_M, dedupe: bool = True
) -> DataFrame:
    """The sketch of all corpus words: largest rank per register.

    ``dedupe`` hashes each distinct word once (a combined shuffle of the
    vocabulary); without it every occurrence is hashed and only registers are
    shuffled. Both give the same sketch.
    """
    return L.sketch_registers(_words(spark, tables_dir), seed, m, dedupe=dedupe)


def hll_merge(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED, m: int = DEFAULT_M) -> DataFrame:
    """One sketch per dataset, merged by register-wise maximum."""
    per_dataset = L.sketch_registers(_words(spark, tables_dir, keep=("dataset",)), seed, m, by=("dataset",))
    return L.merge_registers(per_dataset)


def hll_estimate(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED, m: int = DEFAULT_M) -> DataFrame:
    """``m``, zero registers, raw estimate and corrected estimate of the corpus sketch."""
    return L.estimate(hll_registers(spark, tables_dir, seed, m), m)


def approx_distinct_words(
    spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED, m: int = DEFAULT_M, dedupe: bool = True
) -> DataFrame:
    """Estimated distinct words of the corpus for ``seed`` and ``m`` (one decimal)."""
    check_power_of_two(m)
    est = L.estimate(hll_registers(spark, tables_dir, seed, m, dedupe), m)
    return est.select(
        F.lit(int(seed)).cast("bigint").alias("seed"),
        "m",
        _rounded(F.col("estimate")).alias("estimate"),
    )


def hll_sketch_by_dataset(
    spark: SparkSession, tables_dir: str, seed: int = STUDY_SEED, m: int = DEFAULT_M
) -> DataFrame:
    """Per dataset and for the whole corpus (dataset null): set registers and estimate."""
    per_dataset = L.sketch_registers(_words(spark, tables_dir, keep=("dataset",)), seed, m, by=("dataset",))
    merged = L.merge_registers(per_dataset).withColumn("dataset", F.lit(None).cast("string"))
    both = per_dataset.unionByName(merged.select("dataset", "j", "r"))
    est = L.estimate(both, m, by=("dataset",)).withColumnRenamed("dataset", "of")
    whole = spark.range(1).select(F.lit(None).cast("string").alias("dataset"))
    datasets = corpus_datasets(spark, tables_dir).union(whole)
    return datasets.join(est, F.col("dataset").eqNullSafe(F.col("of")), "left").select(
        "dataset",
        F.coalesce(F.col("m") - F.col("n_zero"), F.lit(0)).cast("bigint").alias("n_registers"),
        _rounded(F.coalesce("estimate", F.lit(0.0))).alias("estimate"),
    )


def vocabulary_overlap(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED, m: int = DEFAULT_M) -> DataFrame:
    """Words that each two datasets share, exactly and by their sketches.

    Each distinct word is grouped once into the set of datasets that have it, and hashed
    once. One row per such set and register then gives all counts and sketches, so no
    word is joined with itself.
    """
    check_power_of_two(m)
    h = F.col("h")
    sets = checkpointed(
        _words(spark, tables_dir, keep=("dataset",))
        .groupBy("word")
        .agg(F.array_sort(F.collect_set("dataset")).alias("datasets"))
        .select("datasets", murmur3_32("word", seed).alias("h"))
        .groupBy("datasets", register_index(h, m).alias("j"))
        .agg(F.max(sketch_rank(h, m)).alias("r"), F.count(F.lit(1)).alias("n"))
    )

    def pairs_in(rows: DataFrame, *keep: str) -> DataFrame:
        """Each two different datasets of the column ``datasets``."""
        first = rows.select("datasets", *keep, F.explode("datasets").alias("dataset_a"))
        return first.select("dataset_a", F.explode("datasets").alias("dataset_b"), *keep).where("dataset_a < dataset_b")

    by = ["dataset_a", "dataset_b"]
    registers = sets.select(F.explode("datasets").alias("dataset"), "j", "r", "n").groupBy("dataset", "j").agg(
        F.max("r").alias("r"), F.sum("n").alias("n")
    )
    sizes = registers.groupBy("dataset").agg(F.sum("n").alias("n"))
    # A struct tells the null estimate of a sketch beyond all bounds from a sketch without words.
    estimates = L.estimate(registers, m, by=("dataset",)).join(sizes, "dataset").select("dataset", "n", F.struct("estimate").alias("e"))
    pairs = pairs_in(corpus_datasets(spark, tables_dir).agg(F.collect_set("dataset").alias("datasets")))
    both = [pairs.join(registers.withColumnRenamed("dataset", c), c).select(*by, "j", "r") for c in by]
    merged = L.merge_registers(*both, by=by)
    result = pairs.join(pairs_in(sets, "n").groupBy(*by).agg(F.sum("n").alias("n_shared")), by, "left")
    result = result.join(L.estimate(merged, m, by=by).select(*by, F.struct("estimate").alias("e")), by, "left")
    for column, name in zip(by, "ab"):
        own = estimates.select(F.col("dataset").alias(column), F.col("n").alias(f"n_{name}"), F.col("e").alias(f"e_{name}"))
        result = result.join(own, column, "left")
    result = result.fillna(0, ["n_a", "n_b", "n_shared"])
    e, e_a, e_b = (F.when(F.col(c).isNull(), F.lit(0.0)).otherwise(F.col(c)["estimate"]) for c in ("e", "e_a", "e_b"))
    jaccard = F.try_divide(F.col("n_shared"), F.col("n_a") + F.col("n_b") - F.col("n_shared"))
    return result.select(
        *by, "n_a", "n_b", "n_shared", F.coalesce(jaccard, F.lit(0.0)).alias("jaccard"), (e_a + e_b - e).alias("shared_estimate")
    )


# log2 of the register count of Spark's built-in HLL sketches: 4096 registers, about 1.6% error.
FAST_SKETCH_LG_K = 12


def dataset_sketches(spark: SparkSession, tables_dir: str, lg_k: int = FAST_SKETCH_LG_K) -> DataFrame:
    """One mergeable HLL sketch (binary) per dataset, built in one pass by Spark's ``hll_sketch_agg``.

    The sketches can be stored and later combined with ``hll_union_agg``.
    """
    return (
        _words(spark, tables_dir, keep=("dataset",))
        .groupBy("dataset")
        .agg(F.hll_sketch_agg("word", lg_k).alias("sketch"))
    )


def approx_distinct_words_fast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct words of each dataset that has a corpus file, from one-pass mergeable sketches."""
    estimates = dataset_sketches(spark, tables_dir).select(
        "dataset", F.hll_sketch_estimate("sketch").cast("double").alias("estimate")
    )
    return corpus_datasets(spark, tables_dir).join(estimates, "dataset", "left").fillna(0.0, ["estimate"])


def _true_counts(words: DataFrame) -> DataFrame:
    return words.dropDuplicates(["dataset", "word"]).groupBy("dataset").agg(F.count(F.lit(1)).alias("true_n"))


def hll_accuracy_grid(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Estimate and exact count for every (dataset, seed, m) row of the sketch parameter grid.

    Distinct words per dataset are paired with their grid rows by an equi-join on
    the dataset, so every grid row's sketch is built by one grouped aggregate. Only
    the grid's datasets are tokenized. Writes the grid as CSV.
    """
    grid = read_table(spark, tables_dir, "sketch_params").select("dataset", "seed", "m")
    keys = grid.dropDuplicates(["dataset", "seed", "m"])
    m_ok = (
        (F.col("m") >= 1)
        & (F.col("m") <= F.lit(1 << 32))
        & (F.col("m").bitwiseAND(F.col("m") - 1) == 0)
        & parse_hex_seed("seed").isNotNull()
    )
    lines = read_corpus_lines(spark, tables_dir).join(grid.select("dataset").distinct(), "dataset", "left_semi")
    # Each distinct word's blocks are mixed once; the grid join only adds the seed fold.
    words = (
        W.words(lines, keep=("dataset",))
        .dropDuplicates(["dataset", "word"])
        .select("dataset", murmur3_blocks("word").alias("_b"))
    )
    paired = words.join(keys.filter(m_ok), "dataset")
    by = ("dataset", "seed", "m")
    h = F.col("_h")
    regs = (
        paired.withColumn("_h", murmur3_from_blocks(F.col("_b"), parse_hex_seed("seed")))
        .select(*by, register_index(h, F.col("m")).alias("j"), sketch_rank(h, F.col("m")).alias("r"))
        .groupBy(*by, "j")
        .agg(F.max("r").alias("r"))
    )
    est = L.estimate(regs, F.col("m"), by=by).select(*by, "estimate")
    truth = _true_counts(W.words(lines, keep=("dataset",)))
    result = (
        grid.join(est, list(by), "left")
        .join(truth, "dataset", "left")
        .select(
            "dataset",
            "seed",
            "m",
            F.coalesce("true_n", F.lit(0)).cast("bigint").alias("true_n"),
            F.when(m_ok, _rounded(F.coalesce("estimate", F.lit(0.0)))).alias("estimate"),
        )
    )
    out = output_dir or fresh_dir(spark, "hll-accuracy-grid")
    path = write_result_csv(result, f"{out}/grid")
    return read_result_csv(spark, path, "dataset string, seed string, m bigint, true_n bigint, estimate double")


def seed_sweep(
    spark: SparkSession,
    tables_dir: str,
    dataset: str = STUDY_DATASET,
    base: int = STUDY_SEED,
    n_seeds: int = STUDY_SEEDS,
    m: int = DEFAULT_M,
) -> DataFrame:
    """One rounded estimate per seed index: ``idx, seed (hex), estimate``; all seeds in one query."""
    return sweep_of(spark, dataset_words(spark, tables_dir, dataset), base, n_seeds, m)


def dataset_words(spark: SparkSession, tables_dir: str, dataset: str) -> DataFrame:
    """Distinct words of one dataset (``word``)."""
    words = _words(spark, tables_dir, keep=("dataset",)).filter(F.col("dataset") == dataset)
    return words.select("word").dropDuplicates(["word"])


def sweep_of(spark: SparkSession, vocab: DataFrame, base: int, n_seeds: int, m: int) -> DataFrame:
    """Seed sweep over a table of words (duplicates allowed)."""
    regs = L.seed_sweep_registers(vocab, base, n_seeds, m)
    est = L.estimate(regs, m, by=("idx",))
    # Seeds whose sketch is empty (no words) still get a row, with estimate 0.0.
    idx = spark.range(n_seeds).select(F.col("id").cast("int").alias("idx"))
    seed = (F.lit(int(base)).cast("bigint") + F.col("idx")).bitwiseAND(F.lit(0xFFFFFFFF))
    return idx.join(est, "idx", "left").select(
        "idx",
        hex32(seed).alias("seed"),
        _rounded(F.coalesce("estimate", F.lit(0.0))).alias("estimate"),
    )


def hll_seed_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimates of the 'small' dataset under 1000 consecutive seeds."""
    return seed_sweep(spark, tables_dir)


def error_summary(sweep: DataFrame, true_n: Column, m: int) -> DataFrame:
    """Count, mean and deviation of the estimates and their share inside 1, 2, 3 sigma bands."""
    sig = L.sigma(m)
    e = F.col("estimate")
    tn = F.col("_true").cast("double")

    def share(k: int):
        inside = (e >= tn * (1 - k * sig)) & (e <= tn * (1 + k * sig))
        return F.avg(inside.cast("double")).alias(f"share_{k}")

    return sweep.withColumn("_true", true_n).agg(
        F.count(e).alias("n_estimates"),
        F.first("_true").cast("bigint").alias("true_n"),
        F.avg(e).alias("mean_estimate"),
        F.stddev_pop(e).alias("std_estimate"),
        F.lit(sig).alias("sigma"),
        share(1),
        share(2),
        share(3),
    ).withColumn("true_n", F.coalesce("true_n", true_n.cast("bigint")))


def hll_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread of the 1000 seed estimates against the exact count."""
    vocab = checkpointed(dataset_words(spark, tables_dir, STUDY_DATASET))
    sweep = checkpointed(sweep_of(spark, vocab, STUDY_SEED, STUDY_SEEDS, DEFAULT_M))
    return error_summary(sweep, vocab.agg(F.count(F.lit(1))).scalar(), DEFAULT_M)


def histogram(spark: SparkSession, values: DataFrame, col: str = "estimate", bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Counts in ``bins`` equal-width bins from min to max, the last bin closed; empty bins included.

    A constant column gets the range value ± 0.5.
    """
    if bins < 1:
        raise ValueError(f"bins must be positive, got {bins}")
    stats = values.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).select(
        F.struct(
            F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
            F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"),
        )
    ).scalar()
    lo, hi = stats.getField("lo"), stats.getField("hi")
    width = (hi - lo) / F.lit(float(bins))
    x = F.col(col)
    guess = F.floor((x - lo) / width).cast("int") + 1
    # Correct the float guess against the exact edges lo + (b-1)w <= x < lo + b w.
    b = F.when(x < lo + (guess - 1) * width, guess - 1).when(x >= lo + guess * width, guess + 1).otherwise(guess)
    counts = values.filter(x.isNotNull()).select(F.least(F.greatest(b, F.lit(1)), F.lit(bins)).alias("bin")).groupBy(
        "bin"
    ).agg(F.count(F.lit(1)).alias("n"))
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return all_bins.join(counts, "bin", "left").select(
        "bin",
        (lo + (F.col("bin") - 1) * width).alias("bin_lo"),
        (lo + F.col("bin") * width).alias("bin_hi"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
    )


def estimate_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """40-bin histogram of the 1000 seed estimates."""
    sweep = checkpointed(seed_sweep(spark, tables_dir))
    return histogram(spark, sweep)


@dataclass
class SeedStudy:
    rows: DataFrame
    summary: DataFrame
    histogram: DataFrame
    output_dir: str


def seed_study_job(
    spark: SparkSession,
    tables_dir: str,
    dataset: str = STUDY_DATASET,
    base: int = STUDY_SEED,
    n_seeds: int = STUDY_SEEDS,
    m: int = DEFAULT_M,
    output_dir: str | None = None,
) -> SeedStudy:
    """Sweep, summary and histogram of one dataset; each written as CSV into ``output_dir``.

    The dataset's distinct words and the sweep are each computed once and
    checkpointed in the shared folder: the words feed both the sweep and the exact
    count, and the summary, histogram and per-seed rows all read the sweep.
    """
    vocab = checkpointed(dataset_words(spark, tables_dir, dataset))
    sweep = checkpointed(sweep_of(spark, vocab, base, n_seeds, m))
    summary = error_summary(sweep, vocab.agg(F.count(F.lit(1))).scalar(), m)
    hist = histogram(spark, sweep)
    s = summary.select(F.struct(*summary.columns)).scalar()
    rows = sweep.select(
        "idx",
        "seed",
        "estimate",
        *[s.getField(c).alias(c) for c in ("true_n", "mean_estimate", "std_estimate", "share_1", "share_2", "share_3")],
    )
    out = output_dir or fresh_dir(spark, "hll-seed-study")
    write_result_csv(sweep.select(F.col("idx").alias("index"), "seed", "estimate"), f"{out}/estimates")
    write_result_csv(summary, f"{out}/summary")
    write_result_csv(hist, f"{out}/histogram")
    return SeedStudy(rows=rows, summary=summary, histogram=hist, output_dir=out)


def hll_seed_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-seed estimates of the 'small' dataset with the summary values on every row."""
    return seed_study_job(spark, tables_dir).rows
