"""Key lists: one key per line, with only the line ending removed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import strip_line_end
from quarry.sources.tables import read_table


def key_list(lines: DataFrame) -> DataFrame:
    """``line_no, key`` with trailing CR/LF removed; blank keys, spaces and repeats stay."""
    return lines.select("line_no", strip_line_end("key").alias("key"))


def read_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The key list table of ``tables_dir``."""
    return key_list(read_table(spark, tables_dir, "key_lines"))


def read_key_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a plain text key file (one key per line); lines split at LF, CR removed afterwards.

    Line numbers are not kept by Spark's line reader, so ``line_no`` is null.
    """
    return spark.read.text(path).select(
        F.lit(None).cast("bigint").alias("line_no"), strip_line_end("value").alias("key")
    )
