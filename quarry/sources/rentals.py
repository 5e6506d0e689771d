"""Hourly bike rental records as a typed table, usable from SQL by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

RENTAL_TYPES = (("instant", "bigint"), ("dteday", "date"), ("hr", "int"), ("cnt", "bigint"), ("system_id", "bigint"))


def typed_rentals(raw: DataFrame) -> DataFrame:
    """``instant, dteday, hr, cnt, system_id`` with their types; every row kept as given."""
    return raw.select(*[F.col(c).cast(t).alias(c) for c, t in RENTAL_TYPES])


def read_rentals(spark: SparkSession, tables_dir: str, view_name: str | None = None) -> DataFrame:
    """Read the rentals table, optionally registering it as a temporary view for SQL."""
    df = typed_rentals(read_table(spark, tables_dir, "rental_hours"))
    if view_name:
        df.createOrReplaceTempView(view_name)
    return df


def read_csv_rentals(spark: SparkSession, path: str, view_name: str | None = None) -> DataFrame:
    """Read rentals CSV files with a header as a typed table; text that does not fit its type is null."""
    raw = spark.read.option("header", True).csv(path)
    df = raw.select(*[F.col(c).try_cast(t).alias(c) for c, t in RENTAL_TYPES])
    if view_name:
        df.createOrReplaceTempView(view_name)
    return df
