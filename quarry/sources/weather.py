"""Daily station observations read as text and cast explicitly.

The raw table is read with every field as text, the way a CSV file arrives;
temperatures and dates are then parsed strictly, so a bad field becomes null
(and later a rejected row) instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.functions.parsing import parse_double
from quarry.sources.csv_sink import READ_NULL_MARKER
from quarry.sources.tables import table_path

RAW_TEXT_COLUMNS = ("station", "station_name", "obs_date", "tmax", "tmin")
RAW_TEXT_SCHEMA = ", ".join(f"{c} string" for c in RAW_TEXT_COLUMNS)


def read_weather_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five fields the climate job uses, read with an explicit all-text schema."""
    return spark.read.schema(RAW_TEXT_SCHEMA).parquet(table_path(tables_dir, "weather_daily"))


def typed_weather(raw: DataFrame) -> DataFrame:
    """Station, name and date text unchanged; tmax and tmin cast to double ('NaN' is NaN)."""
    return raw.select(
        "station",
        "station_name",
        "obs_date",
        parse_double("tmax").alias("tmax"),
        parse_double("tmin").alias("tmin"),
    )


def read_csv_weather(spark: SparkSession, path: str) -> DataFrame:
    """Read weather CSV files with a header, every column as text (no type inference).

    A quoted empty field stays the empty string and an unquoted empty field is
    null, so the text reaches the parsers exactly as written.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("nullValue", READ_NULL_MARKER)
        .option("emptyValue", "")
        .csv(path)
    )
