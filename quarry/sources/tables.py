"""Locating and reading the Parquet tables the jobs run on, and the shared output folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` (one Parquet file or folder) inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name``; a missing location fails here, before any work is planned."""
    return spark.read.parquet(table_path(tables_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Checkpoints, stream progress and job outputs go under it, so they survive the
    loss of any executor and are visible to every node.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their state")
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder, named after its purpose."""
    return f"{shared_dir(spark)}/quarry/{purpose}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a small, expensive result is read several times, so it is computed
    once and a lost executor does not force the whole plan to rerun. The shuffle files
    it was made from are deleted at once, so they take no disk beside those of later steps.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/quarry/rdd-checkpoints")
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        # The setting holds for frames made under it.
        return df.select("*").checkpoint(eager=True)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)


def split_valid(classified: DataFrame, purpose: str) -> tuple[DataFrame, DataFrame]:
    """Valid and invalid rows of parsed lines with a ``valid`` flag.

    The invalid ones, normally few, are written to the job's folder under the shared
    folder, as its quarantine. The valid ones are parsed again when they are read.
    """
    path = fresh_dir(classified.sparkSession, purpose)
    invalid = classified.where("not valid").drop("valid")
    invalid.write.parquet(path)
    return classified.where("valid").drop("valid"), classified.sparkSession.read.schema(invalid.schema).parquet(path)
