"""Mixing sources to target weights by balanced sampling with the cube method."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.columns import free_name
from quarry.llm.text_arrays import find_words, text_slices
from quarry.sources.tables import checkpointed, table_path

WEIGHTS = (1.0, 2.0, 3.0)
MAX_REPEATS = 3
BLOCK_ROWS = 20_000
#: Undecided documents that the last step of a source chooses among.
LANDING_UNITS = 24


def flight(chances: np.ndarray, sizes: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Move chances to 0 or 1 while their sum and their sum weighted by size stay as they are.

    Three undecided units have one direction that changes neither sum: the null-space of
    the two constraints. A random step along it, with mean zero, decides at least one of
    them, and the next unit takes its place. At most two units stay undecided (with
    chances strictly between 0 and 1); each unit's expected value is its chance.
    """
    out = chances.astype(float)
    draws = iter(rng.random(len(out) + 1).tolist())
    open_units: list[tuple[int, float, float]] = []
    for unit, (chance, size) in enumerate(zip(out.tolist(), sizes.tolist())):
        if not 0 < chance < 1:
            continue
        open_units.append((unit, chance, size))
        if len(open_units) < 3:
            continue
        (_, _, a), (_, _, b), (_, _, c) = open_units
        way = (c - b, a - c, b - a) if a != b or b != c else (1.0, -1.0, 0.0)
        up = min(((1 - p) if w > 0 else p) / abs(w) for (_, p, _), w in zip(open_units, way) if w)
        down = min((p if w > 0 else (1 - p)) / abs(w) for (_, p, _), w in zip(open_units, way) if w)
        step = up if next(draws) * (up + down) < down else -down
        left = []
        for (i, p, x), w in zip(open_units, way):
            p += step * w
            if p < 1e-9 or p > 1 - 1e-9:
                out[i] = round(p)
            else:
                left.append((i, p, x))
        open_units = left
    for i, p, _ in open_units:
        out[i] = p
    return out


def land(chances: np.ndarray, sizes: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Decide the last units so that the words taken come nearest to those still due.

    A flight first decides all but ``LANDING_UNITS`` units. Of the rest, larger ones are
    taken first while they fit, then one more if that brings the sum nearer.
    """
    order = rng.permutation(len(chances))
    out = chances.astype(float)
    early = order[LANDING_UNITS:]
    out[early] = flight(chances[early], sizes[early], rng)
    last = np.flatnonzero((out > 0) & (out < 1))
    last = last[np.argsort(-sizes[last], kind="stable")]
    due = float((out * sizes)[last].sum())
    out[last] = 0
    for unit in last:
        if sizes[unit] <= due:
            out[unit] = 1
            due -= sizes[unit]
    spare = last[out[last] == 0]
    if len(spare) and sizes[spare[-1]] < 2 * due:
        out[spare[np.abs(sizes[spare] - due).argmin()]] = 1
    return out


def first_flight(chances: np.ndarray, sizes: np.ndarray, rng: np.random.Generator, block: int) -> np.ndarray:
    """The flight of a block; a source's first block leaves some units for the landing."""
    order = rng.permutation(len(chances))[LANDING_UNITS if block == 0 else 0 :]
    out = chances.astype(float)
    out[order] = flight(chances[order], sizes[order], rng)
    return out


def _settle(seed: int, last: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def settle(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["size", "doc_id"], kind="stable")
        key, number = abs(int(block["source_key"].iloc[0])), int(block["block"].iloc[0])
        chances, sizes, rng = block["chance"].to_numpy(), block["size"].to_numpy(), np.random.default_rng([seed, key, number])
        return block.assign(chance=land(chances, sizes, rng) if last else first_flight(chances, sizes, rng, number))

    return settle


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [np.diff(find_words(text).bounds) for text in text_slices(batch.column(2))]
        sizes = pa.array(np.concatenate([np.empty(0, np.int64), *counts]))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), sizes], names=["doc_id", "source", "size"])


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Words wanted from each source, from its ``source_size``.

    Sources in code point order, null last, take the weights in turn. The targets share
    the total size by weight; none exceeds ``max_repeats`` times its source's size, and
    the excess goes to the others by weight, until none is above.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = checkpointed(
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")))
    )
    most = max_repeats * F.col("source_size")
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    level, n_full = 0.0, -1
    while True:
        full = most <= level * F.col("weight")
        row = ranked.agg(
            F.count_if(full).alias("n_full"),
            F.sum(F.when(full, most)).alias("given"),
            F.sum(F.when(~full, F.col("weight"))).alias("weight"),
        ).first()
        if row.n_full == n_full or not row.weight:
            break
        n_full, level = row.n_full, (total - (row.given or 0)) / row.weight
    return ranked.withColumn("target", F.least(most.cast("double"), F.lit(float(level)) * F.col("weight"))).drop("weight")


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    max_repeats: float = MAX_REPEATS,
    seed: int = 0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """How often to take each document so that every source comes near its target.

    Returns, for each row of ``docs``, ``doc_id``, ``source``, ``size`` (words),
    ``source_size``, ``target`` and ``copies``. A source's documents are all taken the
    whole number of times that fits its target, and the rest is a fractional chance per
    document, decided by the cube method: balanced on words and on documents, first in
    blocks of about ``block_rows`` documents, then among the few that these leave
    undecided. The same input and seed give the same result.

    A null text has size 0, null sources form one source, and repeated rows are separate
    documents. A source without words has target 0 and is not taken.
    """
    sized = checkpointed(
        docs.select("doc_id", F.col("source").cast("string").alias("source"), "text").mapInArrow(
            _word_counts, "doc_id long, source string, size long"
        )
    )
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    targets = checkpointed(source_targets(sources, weights, max_repeats)).withColumnRenamed("source", "of_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    blocks = F.ceil(F.col("n_docs") / block_rows)
    # pandas would turn a column of ids with nulls into doubles.
    units = sized.join(targets, F.col("source").eqNullSafe(F.col("of_source"))).select(
        F.coalesce("doc_id", F.lit(0)).alias("doc_id"),
        F.col("doc_id").isNull().alias("nameless"),
        "source",
        "size",
        "source_size",
        "target",
        F.floor(rate).alias("whole"),
        (rate - F.floor(rate)).alias("chance"),
        F.xxhash64("source").alias("source_key"),
        F.pmod(F.xxhash64("doc_id", "size"), blocks).alias("block"),
    )
    flown = checkpointed(units.groupBy("source_key", "block").applyInPandas(_settle(seed, last=False), units.schema))
    undecided = (F.col("chance") > 0) & (F.col("chance") < 1)
    landed = (
        flown.where(undecided)
        .withColumn("block", F.lit(0).cast("long"))
        .groupBy("source_key")
        .applyInPandas(_settle(seed + 1, last=True), units.schema)
    )
    return (
        flown.where(~undecided)
        .union(landed)
        .select(
            F.when(~F.col("nameless"), F.col("doc_id")).alias("doc_id"),
            "source",
            "size",
            "source_size",
            "target",
            (F.col("whole") + F.round("chance")).cast("long").alias("copies"),
        )
    )


def take_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as often as ``mix`` takes it.

    Rows that repeat a doc_id are taken as often as the one of them that is taken most.
    """
    taken_id, times = free_name(docs, "taken_id"), free_name(docs, "times")
    copies = mix.where("copies > 0").groupBy(F.col("doc_id").alias(taken_id)).agg(F.max("copies").cast("int").alias(times))
    return (
        docs.join(copies, F.col("doc_id").eqNullSafe(F.col(taken_id)))
        .withColumn(times, F.explode(F.sequence(F.lit(1), F.col(times))))
        .select(*docs.columns)
    )


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of the sources of ``documents``, weighted 1, 2, 3 in turn, takes from each document."""
    mix = mix_sources(spark.read.parquet(table_path(tables_dir, "documents")))
    return mix.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )
