"""Loading corpus files into the line table ``(path, line_no, line)`` that the corpus jobs read.

Two entry points:

* :func:`ingest_text_tree` reads a folder tree of '.txt' files with Structured
  Streaming. The file source's checkpoint records every file it has read, so a
  file is loaded once, files added later are appended on the next run, and a run
  stopped half-way resumes from the recorded progress.
* :func:`ingest_lines` appends the lines of files given as a line table,
  skipping files already recorded in the target's file log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.sources.corpus import corpus_lines
from quarry.sources.tables import fresh_dir, read_table
from quarry.sources.text_files import number_lines, text_records

LINE_SCHEMA = "path string, line_no bigint, line string"


def ingest_text_tree(spark: SparkSession, root: str, table_dir: str) -> DataFrame:
    """Append the lines of every new '.txt' file under ``root`` to the line table in ``table_dir``.

    Large files are split across tasks. A batch that is repeated after a stop replaces
    its own lines.
    """

    def on_batch(records: DataFrame, batch_id: int) -> None:
        number_lines(records).write.mode("overwrite").parquet(f"{table_dir}/lines/batch={batch_id}")

    query = (
        text_records(spark.readStream, root)
        .writeStream.option("checkpointLocation", f"{table_dir}/_checkpoint")
        .foreachBatch(on_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(LINE_SCHEMA).parquet(f"{table_dir}/lines").select("path", "line_no", "line")


def loaded_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """Paths already loaded into the line table."""
    try:
        return spark.read.schema("path string").parquet(f"{table_dir}/files")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], "path string")
        raise


def ingest_lines(spark: SparkSession, lines: DataFrame, table_dir: str) -> DataFrame:
    """Append lines of corpus files not loaded before, then record their paths; returns the table.

    Each run writes its lines and then its file log into folders named after the
    run. The table shows only lines whose (path, run) is in the log, so a run
    stopped before its log is written leaves nothing visible, and its files are
    simply loaded again by the next run.
    """
    done = loaded_files(spark, table_dir)
    new = corpus_lines(lines).select("path", "line_no", "line").join(done, "path", "left_anti")
    run = fresh_dir(spark, "ingest-run").rsplit("/", 1)[-1]
    new.write.mode("errorifexists").parquet(f"{table_dir}/lines/run={run}")
    new.select("path").distinct().write.mode("errorifexists").parquet(f"{table_dir}/files/run={run}")
    return read_lines(spark, table_dir)


def read_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """The line table, restricted to files whose load completed (their path is logged)."""
    lines = spark.read.schema(f"{LINE_SCHEMA}, run string").parquet(f"{table_dir}/lines")
    files = spark.read.schema("path string, run string").parquet(f"{table_dir}/files")
    return lines.join(files, ["path", "run"], "left_semi").select("path", "line_no", "line")


def corpus_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the corpus files of the line table of ``tables_dir`` into a fresh line table."""
    target = fresh_dir(spark, "corpus-table")
    return ingest_lines(spark, read_table(spark, tables_dir, "corpus_lines"), target)
