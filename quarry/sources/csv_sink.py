"""Writing result tables as UTF-8 CSV with a header, and reading them back with their types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "nullValue": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# On reading, an unquoted empty field becomes this marker and then null, while a
# quoted empty field stays the empty string; the marker never occurs in data.
READ_NULL_MARKER = "\u0000null\u0000"


def write_result_csv(df: DataFrame, path: str, single_file: bool = True) -> str:
    """Write ``df`` as CSV into the new folder ``path`` and return the path.

    Fields holding a comma, quote or newline are quoted with doubled quotes; nulls
    are empty fields and empty strings are written as a quoted empty field. Result tables are small
    summaries, so by default they are written as one file; pass ``single_file=False``
    for large outputs, which then keep their partitioning.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    return path


def read_result_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a folder written by :func:`write_result_csv` with the given schema."""
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("nullValue", READ_NULL_MARKER)
        .option("emptyValue", "")
        .option("multiLine", "true")
        .csv(path)
    )
