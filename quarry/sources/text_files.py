"""Lines of text files of any size, numbered exactly although files are split across tasks.

A line ends at LF, CR LF or a lone CR, and nowhere else. All other characters stay.

A task sees a stretch of a file: it can count lines from the start of the stretch, but
not those before it. So each task numbers its own lines and reports how many there were.
These counts, one per stretch, are summed per file and added.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import first_path_segment
from quarry.sources.corpus import CORPUS_SUFFIX, relative_path
from quarry.sources.tables import checkpointed

# The line counter travels with the task, so workers need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BYTE_ORDER_MARK = "\ufeff"
#: Lines of a long file that go to one task together.
PART_LINES = 10_000


def text_records(reader, root: str, pattern: str = "*" + CORPUS_SUFFIX) -> DataFrame:
    """What lies between the line feeds of the files under ``root`` that match ``pattern``.

    ``reader`` is ``spark.read`` or ``spark.readStream``. Each record carries the ``path``
    of its file below ``root`` (the file's name, if ``root`` is a file), the file's size,
    and the start of the stretch of the file that was read with it.
    """
    file_path = F.col("_metadata.file_path")
    below = relative_path(file_path, root)
    return (
        reader.format("text")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", pattern)
        .option("lineSep", "\n")
        .load(root)
        .select(
            F.when(below != "", below).otherwise(relative_path(file_path, root.rstrip("/").rpartition("/")[0])).alias("path"),
            F.col("_metadata.file_size").alias("file_bytes"),
            F.col("_metadata.file_block_start").alias("stretch"),
            F.col("value").cast("binary").alias("record"),
        )
    )


def _with_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines of each record, numbered from 0 within their stretch of a file.

    After a stretch comes a row without a line; its place is the number of lines before
    it, and ``n_bytes`` the length of all records, each with a line feed.
    """

    def rows(source: pa.RecordBatch, places: np.ndarray, lines: pa.Array, n_bytes: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [*source.columns[:3], pa.array(places), lines, n_bytes],
            names=["path", "file_bytes", "stretch", "place", "line", "n_bytes"],
        )

    def end() -> pa.RecordBatch:
        return rows(last, np.array([place]), pa.nulls(1, pa.binary()), pa.array([n_bytes], pa.int64()))

    last, place, n_bytes = None, 0, 0
    for batch in batches:
        if not len(batch):
            continue
        starts = batch.column("stretch").to_numpy()
        files = batch.column("path").dictionary_encode().indices.to_numpy()
        changes = np.flatnonzero((starts[1:] != starts[:-1]) | (files[1:] != files[:-1])) + 1
        for first, after in zip([0, *changes], [*changes, len(batch)]):
            part = batch.slice(first, after - first)
            if last is not None and last.select(["path", "stretch"]) != part.slice(0, 1).select(["path", "stretch"]):
                yield end()
                place, n_bytes = 0, 0
            last = part.slice(0, 1)
            records = part.column("record")
            n_bytes += pc.sum(pc.binary_length(records)).as_py() + len(part)
            # CR LF is one line end; any other CR is one too.
            lines = pc.split_pattern(pc.replace_substring_regex(records, r"\r\z", ""), b"\r")
            flat = pc.list_flatten(lines)
            source = part.take(pc.list_parent_indices(lines))
            yield rows(source, place + np.arange(len(flat)), flat, pa.nulls(len(flat), pa.int64()))
            place += len(flat)
    if last is not None:
        yield end()


def _placed(records: DataFrame) -> DataFrame:
    schema = "path string, file_bytes long, stretch long, place long, line binary, n_bytes long"
    return records.mapInArrow(_with_places, schema).withColumn("line", F.col("line").cast("string"))


def _marked(file_bytes: Column, record_bytes: Column) -> Column:
    """Whether a file starts with a byte order mark: three bytes that Spark's reader gives to no record."""
    return file_bytes - record_bytes >= 2


def _with_mark(marked: Column, is_first: Column) -> Column:
    return F.when(marked & is_first, F.concat(F.lit(BYTE_ORDER_MARK), "line")).otherwise(F.col("line"))


def number_lines(records: DataFrame, keep: Callable[[Column], Column] | None = None) -> DataFrame:
    """``path, line_no, line`` of the lines in ``records``, or only of those for which ``keep`` is true.

    Lines are numbered from 1 in file order, without gaps, however the file was split.
    A file that is empty, or has a byte order mark alone, has no lines.

    The kept lines are stored in the checkpoint folder until the result is no longer
    used, because a second reading could split the files elsewhere.
    """
    placed = _placed(records)
    stored = checkpointed(placed.where(F.col("line").isNull() | keep(F.col("line"))) if keep else placed)
    of_file = Window.partitionBy("path")
    before = of_file.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = stored.where("line is null").select(
        "path",
        "stretch",
        F.coalesce(F.sum("place").over(before), F.lit(0)).alias("lines_before"),
        _marked(F.col("file_bytes"), F.sum("n_bytes").over(of_file)).alias("marked"),
    )
    line_no = F.col("lines_before") + F.col("place") + 1
    # With the hint, a task gets the lines of few stretches. A broadcast picked while the job
    # runs would give it the shuffled lines of many files, more of them the more there are.
    return (
        stored.where("line is not null")
        .join(stretches.hint("shuffle_hash"), ["path", "stretch"])
        .select("path", line_no.alias("line_no"), _with_mark(F.col("marked"), line_no == 1).alias("line"))
    )


def read_numbered_lines(spark: SparkSession, root: str, pattern: str = "*" + CORPUS_SUFFIX) -> DataFrame:
    """``path, line_no, line`` of every file under ``root``, at any depth, that matches ``pattern``."""
    return number_lines(text_records(spark.read, root, pattern))


def read_text_lines(spark: SparkSession, root: str, pattern: str = "*" + CORPUS_SUFFIX) -> DataFrame:
    """``path, dataset, line`` of the same lines, for jobs that need no numbers.

    Nothing is stored. The files are read twice: once to find those with a byte order mark.
    """
    records = text_records(spark.read, root, pattern)
    record_bytes = F.sum(F.octet_length("record") + 1)
    marked = (
        records.groupBy("path")
        .agg(_marked(F.first("file_bytes"), record_bytes).alias("marked"))
        .where("marked")
        .select(F.col("path").alias("marked_path"), F.lit(0).cast("long").alias("marked_part"))
    )
    is_first = (F.col("stretch") == 0) & (F.col("place") == 0)
    # Only part 0, the first line, can have a mark; the others deal out the lines of a long file.
    part = F.when(is_first, 0).otherwise(1 + F.col("stretch") + F.floor(F.col("place") / PART_LINES))
    return (
        _placed(records)
        .where("line is not null")
        .join(marked.hint("shuffle_hash"), (F.col("path") == F.col("marked_path")) & (part == F.col("marked_part")), "left")
        .select(
            "path",
            first_path_segment("path").alias("dataset"),
            _with_mark(F.col("marked_path").isNotNull(), is_first).alias("line"),
        )
    )
