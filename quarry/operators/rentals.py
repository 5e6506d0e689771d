"""Hourly rental aggregates: counts, means, hourly profiles and month filters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def month_bounds(month: str) -> tuple[dt.date, dt.date]:
    """First day of ``month`` ('YYYY-MM') and first day of the next month."""
    try:
        year, mon = (int(x) for x in month.split("-"))
        first = dt.date(year, mon, 1)
    except ValueError as exc:
        raise ValueError(f"month must be 'YYYY-MM', got {month!r}") from exc
    nxt = dt.date(year + 1, 1, 1) if mon == 12 else dt.date(year, mon + 1, 1)
    return first, nxt


def filter_month(rentals: DataFrame, month: str = "2012-01", date_col: str = "dteday") -> DataFrame:
    """Rows whose date lies in ``month``; a date range, so Parquet can skip row groups."""
    first, nxt = month_bounds(month)
    d = F.col(date_col)
    return rentals.filter((d >= F.lit(first)) & (d < F.lit(nxt)))


def row_count(rentals: DataFrame) -> DataFrame:
    """One row: ``n_rows``, nulls and repeats included."""
    return rentals.agg(F.count(F.lit(1)).alias("n_rows"))


def column_mean(rentals: DataFrame, col: str = "cnt") -> DataFrame:
    """One row: ``avg_cnt`` over non-null values and ``n_used``, their number."""
    return rentals.agg(F.avg(col).alias("avg_cnt"), F.count(col).alias("n_used"))


def hourly_profile(rentals: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per hour (and ``by`` keys): mean of non-null cnt and the number of rows."""
    return rentals.groupBy(*by, "hr").agg(
        F.avg("cnt").alias("avg_cnt"), F.count(F.lit(1)).alias("n_rows")
    )


def weather_profile(rentals: DataFrame) -> DataFrame:
    """Per season and weather situation: rows, mean and total of non-null cnt (null if none)."""
    keys = [F.col(c).cast("int").alias(c) for c in ("season", "weathersit")]
    return rentals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("cnt").alias("avg_cnt"),
        F.sum("cnt").cast("bigint").alias("total_cnt"),
    )


def daily_totals(rentals: DataFrame) -> DataFrame:
    """Per day: total of non-null cnt (null if none) and the number of rows."""
    return rentals.groupBy("dteday").agg(
        F.sum("cnt").cast("bigint").alias("total"), F.count(F.lit(1)).alias("n_hours")
    )


def mean_daily_total(rentals: DataFrame, month: str = "2012-01") -> DataFrame:
    """Mean over the month's days of each day's total; days without a non-null cnt are left out."""
    days = filter_month(rentals, month).filter(F.col("cnt").isNotNull())
    totals = days.groupBy("dteday").agg(F.sum("cnt").alias("total"))
    return totals.agg(
        F.lit(month).alias("month"),
        F.count(F.lit(1)).alias("n_days"),
        F.avg("total").alias("avg_daily_total"),
    )


def busiest_hours(profile: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` hours with the highest mean, ties to the smaller hour, null means last; ranked 1..k."""
    if int(k) < 0:
        raise ValueError(f"k must be non-negative, got {k}")
    ordered = profile.orderBy(F.desc_nulls_last("avg_cnt"), F.asc("hr")).limit(k)
    # At most k rows remain, so numbering them in one window is cheap.
    w = Window.orderBy(F.desc_nulls_last("avg_cnt"), F.asc("hr"))
    return ordered.select(F.row_number().over(w).cast("int").alias("rank"), "hr", "avg_cnt")
