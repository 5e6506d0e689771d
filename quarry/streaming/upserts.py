"""Incremental updates of stored aggregate tables: word counts and HyperLogLog registers.

Each batch is aggregated by itself and written into a folder of its own. It counts once a
row in ``finished`` names that folder, so an update is all or nothing: a run that stops
before leaves files that nobody reads, and the batch can be applied again. A batch that
has finished is not applied again, so retries never double-count. The current table is
all finished batches combined.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class StoredAggregate:
    """A stored aggregate ``(*keys, value)`` whose batches are combined by ``sum`` or ``max``.

    ``keys`` maps each key column to its SQL type.
    """

    def __init__(self, spark: SparkSession, root: str, keys: dict[str, str], value: str, value_type: str, combine: str) -> None:
        if combine not in ("sum", "max"):
            raise ValueError(f"combine must be 'sum' or 'max', got {combine!r}")
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.schema = ", ".join(f"{k} {t}" for k, t in {**keys, value: value_type}.items())
        total = (F.sum if combine == "sum" else F.max)(value)
        self.total = total.cast(value_type).alias(value)

    def finished(self) -> DataFrame:
        """``batch_id`` and ``run`` (the folder) of each applied batch."""
        schema = "batch_id string, run string"
        try:
            rows = self.spark.read.schema(schema).parquet(f"{self.root}/finished")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)
        # Two writers can finish the same batch; one of them counts.
        return rows.groupBy("batch_id").agg(F.min("run").alias("run"))

    def table(self) -> DataFrame:
        """Current aggregate rows."""
        finished = self.finished()
        if finished.isEmpty():
            return self.spark.createDataFrame([], self.schema)
        batches = self.spark.read.schema(f"{self.schema}, run string").parquet(f"{self.root}/batches")
        return batches.join(finished, "run", "left_semi").groupBy(*self.keys).agg(self.total)

    def apply(self, batch: DataFrame, batch_id: str) -> DataFrame:
        """Add ``batch`` (rows ``*keys, value``) unless ``batch_id`` has finished; returns the table."""
        if self.finished().where(F.col("batch_id") == batch_id).isEmpty():
            run = uuid.uuid4().hex
            batch.groupBy(*self.keys).agg(self.total).write.parquet(f"{self.root}/batches/run={run}")
            row = self.spark.createDataFrame([(batch_id, run)], "batch_id string, run string")
            row.coalesce(1).write.mode("append").parquet(f"{self.root}/finished")
        return self.table()


def word_count_store(spark: SparkSession, root: str) -> StoredAggregate:
    """A stored word-frequency table ``(word, count)`` updated by adding counts."""
    return StoredAggregate(spark, root, {"word": "string"}, "count", "bigint", "sum")


def register_store(spark: SparkSession, root: str) -> StoredAggregate:
    """A stored HyperLogLog sketch ``(j, r)`` updated by register-wise maximum."""
    return StoredAggregate(spark, root, {"j": "bigint"}, "r", "int", "max")


def batch_id_of(paths: DataFrame) -> str:
    """A stable id for a batch of files from its distinct paths, independent of their order.

    Computed as an aggregate (count and sum of 64-bit path hashes), so no list of
    paths is ever gathered in one place.
    """
    row = (
        paths.select("path")
        .distinct()
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("path").cast("decimal(38,0)")).alias("h"))
        .first()
    )
    return f"{row['n']}-{row['h'] or 0}"
