"""HyperLogLog sketches with a seeded MurmurHash3, kept as sparse register rows.

A sketch is a table ``(*group, j, r)``: register ``j`` holds the largest rank
``r`` seen; absent registers are 0. Building and merging a sketch are grouped
``max`` aggregates, so every task pre-combines to at most ``m`` rows per group
before the shuffle, however skewed the input. Many sketches (one per seed,
dataset or grid row) are built in one query by adding their keys to the
grouping instead of running one job per sketch.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions import murmur_batch
from quarry.functions.murmur import (
    murmur3_32,
    register_index,
    sketch_rank,
)
from quarry.operators.hashing import check_power_of_two

# The kernel travels with the task, so workers need not have this package.
cloudpickle.register_pickle_by_value(murmur_batch)

# Relative standard error of the estimator for m registers: 1.04 / sqrt(m).
SIGMA_FACTOR = 1.04
TWO_32 = float(1 << 32)


def sketch_registers(
    words: DataFrame,
    seed: int | Column = 0,
    m: int | Column = 1024,
    by: Sequence[str] = (),
    word_col: str = "word",
    dedupe: bool = True,
) -> DataFrame:
    """Registers ``(*by, j, r)`` of the words, one sketch per ``by`` group.

    ``seed`` and ``m`` are numbers, or columns computed from the ``by`` columns
    (for grids of sketches, where each group has its own seed and ``m``). With
    ``dedupe`` each distinct word is hashed once per group: a map-side-combined
    shuffle of the vocabulary instead of hashing every occurrence.
    """
    if isinstance(m, int):
        check_power_of_two(m)
    src = words.select(*by, word_col)
    if dedupe:
        src = src.dropDuplicates([*by, word_col])
    h = F.col("_h")
    return (
        src.withColumn("_h", murmur3_32(word_col, seed))
        .select(*by, register_index(h, m).alias("j"), sketch_rank(h, m).alias("r"))
        .groupBy(*by, "j")
        .agg(F.max("r").alias("r"))
    )


def merge_registers(*sketches: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Register-wise maximum of sketches with equal seed and ``m``."""
    if not sketches:
        raise ValueError("merge_registers needs at least one sketch")
    merged = sketches[0].select(*by, "j", "r")
    for s in sketches[1:]:
        merged = merged.unionByName(s.select(*by, "j", "r"))
    return merged.groupBy(*by, "j").agg(F.max("r").alias("r"))


def alpha(m: Column) -> Column:
    """Bias constant: 0.673, 0.697, 0.709 for m = 16, 32, 64, else 0.7213 / (1 + 1.079 / m)."""
    md = m.cast("double")
    return (
        F.when(m == 16, F.lit(0.673))
        .when(m == 32, F.lit(0.697))
        .when(m == 64, F.lit(0.709))
        .otherwise(F.lit(0.7213) / (F.lit(1.0) + F.lit(1.079) / md))
    )


def estimate_from_parts(m: Column, inv_sum_present: Column, n_present: Column, n_zero_present: Column) -> dict:
    """Estimator columns from register aggregates; absent registers count as rank 0."""
    md = m.cast("double")
    missing = md - n_present.cast("double")
    total = inv_sum_present + missing
    zeros = n_zero_present.cast("double") + missing
    raw = alpha(m) * md * md / total
    est = (
        F.when((raw <= F.lit(2.5) * md) & (zeros > 0), md * F.log(md / zeros))
        .when(raw > F.lit(TWO_32 / 30.0), F.when(raw < F.lit(TWO_32), -F.lit(TWO_32) * F.log(F.lit(1.0) - raw / F.lit(TWO_32))))
        .otherwise(raw)
    )
    return {"n_zero": zeros.cast("bigint"), "raw": raw, "estimate": est}


def estimate(registers: DataFrame, m: int | Column, by: Sequence[str] = ()) -> DataFrame:
    """Cardinality estimate per ``by`` group: ``(*by, m, n_zero, raw, estimate)``.

    ``m`` is a number, or a column of the registers table (constant within a group).
    """
    agg_m = [] if isinstance(m, int) else [F.first(m).alias("_m")]
    parts = registers.groupBy(*by).agg(
        F.coalesce(F.sum(F.pow(F.lit(2.0), -F.col("r").cast("double"))), F.lit(0.0)).alias("_inv"),
        F.count(F.lit(1)).alias("_present"),
        F.count_if(F.col("r") == 0).alias("_zero"),
        *agg_m,
    )
    m_c = F.lit(int(m)).cast("bigint") if isinstance(m, int) else F.col("_m").cast("bigint")
    cols = estimate_from_parts(m_c, F.col("_inv"), F.col("_present"), F.col("_zero"))
    m_out = [] if "m" in by else [m_c.alias("m")]
    return parts.select(*by, *m_out, cols["n_zero"].alias("n_zero"), cols["raw"].alias("raw"),
                        cols["estimate"].alias("estimate"))


def seed_sweep_registers(
    words: DataFrame, base: int, n_seeds: int, m: int, word_col: str = "word"
) -> DataFrame:
    """Registers ``(idx, j, r)`` for seeds (base + idx) mod 2^32, idx in 0..n_seeds-1, in one query.

    The distinct words are hashed under every seed inside each task by a NumPy
    kernel over Arrow batches, which folds a whole (seeds × words) block per
    step; each task reduces its registers to one maximum per (seed, register)
    before Spark shuffles and merges them. Registers with r = 0 are omitted,
    which the estimator treats the same as present zeros. A task keeps
    ``n_seeds * m`` bytes of registers.
    """
    check_power_of_two(m)
    if n_seeds < 0:
        raise ValueError(f"n_seeds must be non-negative, got {n_seeds}")
    vocab = words.select(F.col(word_col).alias("word")).dropDuplicates(["word"])
    base_, n_, m_ = int(base), int(n_seeds), int(m)

    def sweep(batches):
        return murmur_batch.seed_sweep_partition(batches, base_, n_, m_)

    partial = vocab.mapInArrow(sweep, "idx int, j bigint, r int")
    return partial.groupBy("idx", "j").agg(F.max("r").alias("r"))


def sigma(m: int) -> float:
    return SIGMA_FACTOR / math.sqrt(m)
