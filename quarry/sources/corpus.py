"""Text corpora as line tables ``(path, line_no, line)`` of trees of '.txt' files.

Lines keep every task's memory bounded, whatever the size of a file; whole-file text
is only assembled where a caller asks for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import first_path_segment
from quarry.sources.tables import read_table

CORPUS_SUFFIX = ".txt"


def relative_path(file_uri: Column | str, root: str, encoded: bool = True) -> Column:
    """Path of a file below ``root``, from the location that Spark reports for it.

    ``_metadata.file_path`` is a URI with percent-encoding (a space is %20); it
    is decoded, keeping a literal '+' as '+'. The binary-file source's ``path``
    is already plain (``encoded=False``). The root is then cut off.
    """
    col = F.col(file_uri) if isinstance(file_uri, str) else file_uri
    local = F.regexp_replace(col, "^file:", "")
    decoded = F.url_decode(F.replace(local, F.lit("+"), F.lit("%2B"))) if encoded else local
    base = root.rstrip("/").removeprefix("file:")
    while base.startswith("//"):
        base = base[1:]
    return F.substr(decoded, F.lit(len(base) + 2))


def corpus_lines(lines: DataFrame) -> DataFrame:
    """Keep the lines of corpus files (case-sensitive '.txt' suffix) and add their dataset.

    The dataset is the first segment of the path, such as ``tiny`` or ``huge``.
    """
    return lines.filter(F.col("path").endswith(CORPUS_SUFFIX)).withColumn(
        "dataset", first_path_segment("path")
    )


def read_corpus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus line table of ``tables_dir``, restricted to corpus files."""
    return corpus_lines(read_table(spark, tables_dir, "corpus_lines"))


def count_text_files(spark: SparkSession, root: str) -> DataFrame:
    """Number of '.txt' files under ``root`` per top-level folder (dataset), without reading them.

    The binary-file source lists the files; only their paths are selected, so
    file contents are never read. Like Spark's other file sources it gives no row
    for an empty file, so empty files are not counted.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*" + CORPUS_SUFFIX)
        .load(root)
        .select("path")
    )
    rel = relative_path("path", root, encoded=False)
    return files.select(first_path_segment(rel).alias("dataset")).groupBy("dataset").agg(
        F.count(F.lit(1)).alias("n_files")
    )


def whole_files(lines: DataFrame) -> DataFrame:
    """One row per corpus file: its lines in ``line_no`` order joined with LF, and the line count.

    Each file's text is built inside one task, so a single file must fit in a
    task's memory, as it would for a whole-text file read.
    """
    return lines.groupBy("path").agg(
        F.array_join(
            F.transform(
                F.sort_array(F.collect_list(F.struct("line_no", "line"))),
                lambda s: s.getField("line"),
            ),
            "\n",
        ).alias("text"),
        F.count(F.lit(1)).alias("n_lines"),
    )
