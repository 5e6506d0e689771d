"""Uniform shuffle of documents into shards of exact sizes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.tables import table_path

CELL_ROWS = 100_000
#: NumPy draws hypergeometric numbers only for populations below this.
DRAW_LIMIT = 10**9


def hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` items, taken without replacement, are among the ``good``."""
    if good + bad < DRAW_LIMIT:
        return int(rng.hypergeometric(good, bad, drawn))
    mean = drawn * good / (good + bad)
    reach = int(12 * np.sqrt(mean * bad / (good + bad)) + 50)
    k = np.arange(max(0, drawn - bad, int(mean) - reach), min(good, drawn, int(mean) + reach) + 1, dtype=float)
    steps = np.log((good - k[:-1]) * (drawn - k[:-1])) - np.log((k[:-1] + 1) * (bad - drawn + k[:-1] + 1))
    log_weights = np.concatenate([[0.0], np.cumsum(steps)])
    weights = np.cumsum(np.exp(log_weights - log_weights.max()))
    return int(k[np.searchsorted(weights, rng.random() * weights[-1], "right")])


def deal(rng: np.random.Generator, room: np.ndarray, drawn: int) -> np.ndarray:
    """How many of ``drawn`` uniform rows fall into each cell, given the cells' free room."""
    total = int(room.sum())
    if total < DRAW_LIMIT:
        return rng.multivariate_hypergeometric(room, drawn, method="marginals")
    half = len(room) // 2
    if not half:
        return np.array([drawn])
    left = int(room[:half].sum())
    n = hypergeometric(rng, left, total - left, drawn)
    return np.concatenate([deal(rng, room[:half], n), deal(rng, room[half:], drawn - n)])


def partition_row(sizes: np.ndarray, cells: np.ndarray, partition: int, seed: int) -> np.ndarray:
    """One row of the communication matrix: rows that ``partition`` sends to each cell.

    The partitions are halved again and again, and at each halving the cells' room is
    dealt between the halves. All tasks draw the same numbers for the same halving, so
    the rows fit together, though no task or driver holds the matrix.
    """
    before = np.concatenate([[0], np.cumsum(sizes)])
    low, high, room = 0, len(sizes), cells
    while high - low > 1:
        middle = (low + high) // 2
        left = deal(np.random.default_rng([seed, low, high]), room, int(before[middle] - before[low]))
        low, high, room = (low, middle, left) if partition < middle else (middle, high, room - left)
    return room


def _even(total: int, parts: int) -> np.ndarray:
    return total // parts + (np.arange(parts) < total % parts)


def _sender(sizes: np.ndarray, cells: np.ndarray, seed: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition = TaskContext.get().partitionId()
        expected = int(sizes[partition]) if partition < len(sizes) else 0
        rng = np.random.default_rng([seed, partition])
        if expected:
            targets = rng.permutation(np.repeat(np.arange(len(cells)), partition_row(sizes, cells, partition, seed)))
        done = 0
        for batch in batches:
            if done + batch.num_rows > expected:
                break
            own = targets[done : done + batch.num_rows]
            done += batch.num_rows
            order = rng.integers(0, 1 << 62, batch.num_rows)
            yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(order), *batch.columns], names=["cell", "order", *batch.schema.names])
        else:
            if done == expected:
                return
        raise RuntimeError("the input's partitions changed between two reads; write it to a table first")

    return send


def shuffle_to_shards(docs: DataFrame, shards: int = 16, seed: int = 0, cell_rows: int = CELL_ROWS) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, its place there from 0.

    Every arrangement of the rows is equally likely, and the shards' row counts differ by
    one at most. The rows of each input partition are counted; exact numbers to send from
    each partition to each cell (a part of a shard that one task can sort) are drawn; each
    partition deals its rows in random order; each cell then orders its own at random.

    ``docs`` must have the same rows in the same partitions whenever it is read, which
    holds for a stored table; the job stops if it does not. Null and repeated rows are
    rows like any other. Columns named ``shard`` or ``slot`` are replaced.
    """
    docs = docs.drop("shard", "slot")
    counted = docs.groupBy(F.spark_partition_id().alias("p")).count().toPandas()
    sizes = np.zeros(int(counted["p"].max()) + 1 if len(counted) else 1, np.int64)
    sizes[counted["p"]] = counted["count"]
    total = int(sizes.sum())
    parts = max(1, -(-total // (shards * cell_rows)))
    cells = np.concatenate([_even(n, parts) for n in _even(total, shards)])

    inner = [f"c{i}" for i in range(len(docs.columns))]
    given = docs.toDF(*inner)
    schema = "cell long, order long, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in given.schema)
    sent = given.mapInArrow(_sender(sizes, cells, seed), schema)
    shard = F.col("cell").cast("int") / parts
    rows_of_shard = F.lit(total // shards) + F.when(F.floor(shard) < total % shards, 1).otherwise(0)
    part = F.col("cell") % parts
    before = part * F.floor(rows_of_shard / parts) + F.least(part, rows_of_shard % parts)
    place = F.row_number().over(Window.partitionBy("cell").orderBy("order", *([inner[0]] if inner else []))) - 1
    return sent.select(
        *[F.col(i).alias(name) for i, name in zip(inner, docs.columns)],
        F.floor(shard).cast("int").alias("shard"),
        (before + place).cast("long").alias("slot"),
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each of ``documents`` goes in a uniform shuffle into 16 shards of equal row counts.

    The whole rows are moved; sizes and checksums are taken from the text that arrives.
    """
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    text = F.coalesce("text", F.lit("")).cast("binary")
    return shuffle_to_shards(docs).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
