"""Hash jobs: seeded MurmurHash3 of key lists, bucket uniformity and collision reports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.murmur import hex32, murmur3_32, register_index, sketch_rank, whole_rank
from quarry.operators import hashing as H
from quarry.operators import words as W
from quarry.sources.corpus import read_corpus_lines
from quarry.sources.csv_sink import read_result_csv, write_result_csv
from quarry.sources.keys import read_keys
from quarry.sources.tables import fresh_dir, read_table

# DuckDB statement that states the key list, used to check the reader.
SCAN_KEY_LINES_SQL = "SELECT line_no, regexp_replace(key, '[\\r\\n]+$', '') AS key FROM key_lines"

UNIFORMITY_SEED = 0xEE418B6C
UNIFORMITY_M = 128
RANK_SEED = 0x9747B28C
RANK_M = 1024
VECTOR_M = 128


def scan_key_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys, one per line, with only the line ending removed."""
    return read_keys(spark, tables_dir)


def hash_keys(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """Each key with its seeded hash and hex form."""
    return H.hash_keys(read_keys(spark, tables_dir), seed).select("line_no", "key", "hash", "hex")


def hll_index_rank(spark: SparkSession, tables_dir: str, seed: int = RANK_SEED, m: int = RANK_M) -> DataFrame:
    """Register index and both ranks of each key."""
    return H.index_rank(read_keys(spark, tables_dir), seed, m).select("line_no", "j", "r_sketch", "r_whole")


def _counts(spark: SparkSession, tables_dir: str, seed: int, m: int) -> DataFrame:
    return H.bucket_counts(H.bucket_numbers(read_keys(spark, tables_dir), seed, m))


def hash_bucket_histogram(
    spark: SparkSession, tables_dir: str, seed: int = UNIFORMITY_SEED, m: int = UNIFORMITY_M
) -> DataFrame:
    """Keys per bucket, empty buckets included."""
    return H.bucket_histogram(spark, _counts(spark, tables_dir, seed, m), m)


def hash_bucket_stats(
    spark: SparkSession, tables_dir: str, seed: int = UNIFORMITY_SEED, m: int = UNIFORMITY_M
) -> DataFrame:
    """Key count, bucket-number mean and deviation, mean keys per bucket."""
    return H.bucket_stats(_counts(spark, tables_dir, seed, m), m)


def hash_bucket_chi_square(
    spark: SparkSession, tables_dir: str, seed: int = UNIFORMITY_SEED, m: int = UNIFORMITY_M
) -> DataFrame:
    """Chi-square test statistic of the bucket histogram against a uniform spread."""
    return H.chi_square(hash_bucket_histogram(spark, tables_dir, seed, m), m)


def hash_collision_stats(
    spark: SparkSession, tables_dir: str, seed: int = UNIFORMITY_SEED, m: int = UNIFORMITY_M
) -> DataFrame:
    """Colliding pairs against all pairs and the ideal rate."""
    return H.collision_stats(_counts(spark, tables_dir, seed, m), m)


@dataclass
class UniformityReport:
    rows: DataFrame
    histogram_csv: str


def hash_uniformity_job(
    spark: SparkSession,
    tables_dir: str,
    seed: int = UNIFORMITY_SEED,
    m: int = UNIFORMITY_M,
    output_dir: str | None = None,
) -> UniformityReport:
    """Histogram, bucket statistics and collision rate; writes the histogram as CSV.

    Keys are hashed once: the histogram (``m`` rows) is written and read back,
    and the statistics and collision counts are computed from it, then repeated
    on every row.
    """
    histogram = H.bucket_histogram(spark, _counts(spark, tables_dir, seed, m), m)
    out = output_dir or fresh_dir(spark, "hash-uniformity")
    path = write_result_csv(histogram, f"{out}/histogram")
    written = read_result_csv(spark, path, "hash_value bigint, frequency bigint")
    counts = written.select(F.col("hash_value").alias("bucket"), "frequency")
    stats = H.bucket_stats(counts, m)
    collisions = H.collision_stats(written, m)
    s = stats.select(F.struct(*stats.columns)).scalar()
    c = collisions.select(F.struct(*collisions.columns)).scalar()
    rows = written.select(
        "hash_value",
        "frequency",
        *[s.getField(n).alias(n) for n in ("n_keys", "bucket_mean", "bucket_std", "mean_frequency")],
        *[c.getField(n).alias(n) for n in ("colliding_pairs", "all_pairs", "collision_prob", "ideal_prob")],
    )
    return UniformityReport(rows=rows, histogram_csv=path)


def hash_uniformity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bucket: frequency, with the key statistics and collision rate on every row."""
    return hash_uniformity_job(spark, tables_dir).rows


def hash_vector_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Hash, hex, register index and both ranks (m = 128) of each listed case; written as CSV."""
    cases = read_table(spark, tables_dir, "hash_cases")
    h = F.col("hash")
    rows = cases.withColumn("hash", murmur3_32("key", F.col("seed"))).select(
        "label",
        "key",
        "seed",
        "hash",
        hex32(h).alias("hex"),
        register_index(h, VECTOR_M).alias("j"),
        whole_rank(h).alias("rank_whole"),
        sketch_rank(h, VECTOR_M).alias("rank_sketch"),
    )
    out = output_dir or fresh_dir(spark, "hash-vectors")
    path = write_result_csv(rows, f"{out}/vectors")
    return read_result_csv(
        spark,
        path,
        "label string, key string, seed bigint, hash bigint, hex string, j bigint, rank_whole int, rank_sketch int",
    )


def hash_vector_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hash report of every test case, read back from its CSV output."""
    return hash_vector_job(spark, tables_dir)


def write_result_csv_roundtrip(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the bucket histogram as CSV into a fresh folder and return the rows read back."""
    histogram = hash_bucket_histogram(spark, tables_dir)
    out = output_dir or fresh_dir(spark, "result-csv")
    path = write_result_csv(histogram, f"{out}/histogram")
    return read_result_csv(spark, path, "hash_value bigint, frequency bigint")


def distinct_word_hash_sum(spark: SparkSession, tables_dir: str, seed: int = RANK_SEED) -> DataFrame:
    """Distinct corpus words and the exact sum of their seeded hashes."""
    vocab = W.words(read_corpus_lines(spark, tables_dir)).dropDuplicates(["word"])
    return vocab.agg(
        F.count(F.lit(1)).alias("n_words"),
        F.coalesce(F.sum(murmur3_32("word", seed).cast("decimal(38,0)")), F.lit(0))
        .cast("decimal(38,0)")
        .alias("hash_sum"),
    )
