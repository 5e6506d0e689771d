"""Hash quality of a seeded MurmurHash3 over key lists: buckets, spread and collisions.

Keys are bucketed by the low bits of the hash (``h mod m`` for a power-of-two
``m``). Bucket counts are a grouped count with map-side combining; collision
counts are computed from the bucket counts, never from key pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.murmur import hex32, murmur3_32, register_index, sketch_rank, whole_rank


def check_power_of_two(m: int, upper: int = 1 << 32) -> int:
    """Return ``m`` if it is a power of two in [1, upper], else raise ValueError."""
    m = int(m)
    if m < 1 or m > upper or m & (m - 1):
        raise ValueError(f"m must be a power of two between 1 and {upper}, got {m}")
    return m


def hash_keys(keys: DataFrame, seed: int = 0, key_col: str = "key") -> DataFrame:
    """Add ``hash`` (unsigned MurmurHash3 x86 32-bit of the UTF-8 bytes) and its ``hex`` form."""
    return keys.withColumn("hash", murmur3_32(key_col, seed)).withColumn("hex", hex32(F.col("hash")))


def index_rank(keys: DataFrame, seed: int, m: int, key_col: str = "key") -> DataFrame:
    """Add register index ``j``, sketch rank ``r_sketch`` and whole-hash rank ``r_whole``."""
    check_power_of_two(m)
    h = F.col("_h")
    return (
        keys.withColumn("_h", murmur3_32(key_col, seed))
        .withColumns({"j": register_index(h, m), "r_sketch": sketch_rank(h, m), "r_whole": whole_rank(h)})
        .drop("_h")
    )


def bucket_numbers(keys: DataFrame, seed: int, m: int, key_col: str = "key") -> DataFrame:
    """One row per key: its ``bucket`` = h mod m."""
    check_power_of_two(m)
    return keys.select(register_index(murmur3_32(key_col, seed), m).alias("bucket"))


def bucket_counts(buckets: DataFrame) -> DataFrame:
    """Non-empty buckets and their key counts: ``bucket, frequency`` (at most min(n, m) rows)."""
    return buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("frequency"))


def bucket_histogram(spark: SparkSession, counts: DataFrame, m: int) -> DataFrame:
    """``hash_value, frequency`` for every bucket 0..m-1, empty buckets as 0.

    The zero rows come from a range of exactly m buckets added to the counts and
    summed, so no join (and no filter inferred from one) touches the key scan.
    """
    zeros = spark.range(m).select(F.col("id").alias("bucket"), F.lit(0).cast("bigint").alias("frequency"))
    return (
        counts.select("bucket", "frequency")
        .unionByName(zeros)
        .groupBy(F.col("bucket").alias("hash_value"))
        .agg(F.sum("frequency").cast("bigint").alias("frequency"))
    )


def bucket_stats(counts: DataFrame, m: int) -> DataFrame:
    """One row from bucket counts: ``n_keys``, mean and population deviation of the bucket numbers
    of all keys (null without keys), ``mean_frequency`` = n_keys / m.

    Computed in two passes over the (small) counts: the mean, then the squared
    deviations weighted by frequency.
    """
    b = F.col("bucket").cast("double")
    f = F.col("frequency")
    totals = counts.agg(
        F.coalesce(F.sum(f), F.lit(0)).cast("bigint").alias("n"),
        (F.sum(b * f) / F.sum(f)).alias("mean"),
    ).select(F.struct("n", "mean")).scalar()
    n, mean = totals.getField("n"), totals.getField("mean")
    return counts.agg(
        n.alias("n_keys"),
        mean.alias("bucket_mean"),
        F.sqrt(F.sum(f * (b - mean) * (b - mean)) / n).alias("bucket_std"),
    ).withColumn("mean_frequency", F.col("n_keys") / F.lit(float(m)))


def collision_stats(histogram: DataFrame, m: int) -> DataFrame:
    """One row: colliding pairs Σf(f-1)/2, all pairs n(n-1)/2 (exact decimals), their ratio, and 1/m.

    Works on the full histogram or on the non-empty bucket counts alike.
    """
    f = F.col("frequency").cast("decimal(38,0)")
    agg = histogram.agg(
        F.coalesce(F.sum(f * (f - 1) / 2), F.lit(0)).cast("decimal(38,0)").alias("colliding_pairs"),
        F.coalesce(F.sum(f), F.lit(0)).cast("decimal(38,0)").alias("_n"),
    )
    n = F.col("_n")
    return agg.select(
        "colliding_pairs",
        (n * (n - 1) / 2).cast("decimal(38,0)").alias("all_pairs"),
    ).select(
        "colliding_pairs",
        "all_pairs",
        F.when(F.col("all_pairs") > 0, F.col("colliding_pairs").cast("double") / F.col("all_pairs").cast("double"))
        .otherwise(F.lit(0.0))
        .alias("collision_prob"),
        F.lit(1.0 / m).alias("ideal_prob"),
    )


def chi_square(histogram: DataFrame, m: int) -> DataFrame:
    """One row: ``n_keys``, ``m``, Pearson's chi-square of the m-bucket histogram against a
    uniform spread (null without keys) and its degrees of freedom m - 1."""
    f = F.col("frequency").cast("double")
    n = histogram.agg(F.coalesce(F.sum("frequency"), F.lit(0)).cast("bigint")).scalar()
    expected = n.cast("double") / F.lit(float(m))
    return histogram.agg(
        n.alias("n_keys"),
        F.lit(int(m)).cast("bigint").alias("m"),
        F.when(n > 0, F.sum((f - expected) * (f - expected) / expected)).alias("chi_square"),
        F.lit(int(m) - 1).cast("bigint").alias("dof"),
    )
