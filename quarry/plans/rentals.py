"""Rentals jobs: counts, means, hourly profiles and the monthly daily-total report.

All jobs keep every input row as given (repeats count each time) and use only
grouped aggregates over at most one row per hour or day.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import forecast
from quarry.operators import rentals as R
from quarry.sources.rentals import read_rentals
from quarry.sources.tables import read_table

RENTALS_VIEW = "rental_hours"

# Report of the rentals job in SQL, over the view registered by scan_csv_inferred.
RENTALS_REPORT_SQL = """
WITH hours AS (
  SELECT hr, avg(cnt) AS hr_avg FROM {view} GROUP BY hr
),
days AS (
  SELECT dteday, sum(cnt) AS total FROM {view}
  WHERE cnt IS NOT NULL AND dteday >= DATE '{first}' AND dteday < DATE '{next}'
  GROUP BY dteday
)
SELECT CAST(row_number() OVER (ORDER BY hr_avg DESC NULLS LAST, hr) AS INT) AS rank,
       hr, hr_avg,
       (SELECT count(*) FROM {view}) AS n_rows,
       (SELECT avg(cnt) FROM {view}) AS avg_hourly,
       (SELECT avg(total) FROM days) AS avg_daily_month
FROM hours
ORDER BY hr_avg DESC NULLS LAST, hr
LIMIT 5
"""


# DuckDB statements that state the same results over the raw tables, used to check the jobs.
RENTAL_COLUMNS_SQL = "SELECT instant, dteday, hr, cnt, system_id FROM rental_hours"
FILTER_MONTH_SQL = (
    "SELECT instant, dteday, hr, cnt, system_id FROM rental_hours "
    "WHERE dteday >= DATE '2012-01-01' AND dteday < DATE '2012-02-01'"
)
ROW_COUNT_SQL = "SELECT count(*)::BIGINT AS n_rows FROM rental_hours"
COLUMN_MEAN_SQL = "SELECT avg(cnt) AS avg_cnt, count(cnt)::BIGINT AS n_used FROM rental_hours"
HOURLY_PROFILE_SQL = "SELECT hr, avg(cnt) AS avg_cnt, count(*)::BIGINT AS n_rows FROM rental_hours GROUP BY hr"
RENTAL_PROFILE_BY_SYSTEM_SQL = (
    "SELECT system_id, hr, avg(cnt) AS avg_cnt, count(*)::BIGINT AS n_rows FROM rental_hours GROUP BY system_id, hr"
)
MEAN_DAILY_TOTAL_SQL = (
    "SELECT '2012-01' AS month, count(*)::BIGINT AS n_days, avg(total) AS avg_daily_total FROM ("
    "SELECT dteday, sum(cnt) AS total FROM rental_hours WHERE cnt IS NOT NULL "
    "AND dteday >= DATE '2012-01-01' AND dteday < DATE '2012-02-01' GROUP BY dteday)"
)
BUSIEST_HOURS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY avg_cnt DESC NULLS LAST, hr) AS INT) AS rank, hr, avg_cnt "
    f"FROM ({HOURLY_PROFILE_SQL}) ORDER BY avg_cnt DESC NULLS LAST, hr LIMIT 5"
)
RENTAL_WEATHER_PROFILE_SQL = (
    "SELECT CAST(season AS INT) AS season, CAST(weathersit AS INT) AS weathersit, count(*)::BIGINT AS n_rows, "
    "avg(cnt) AS avg_cnt, sum(cnt)::BIGINT AS total_cnt FROM rental_hours GROUP BY season, weathersit"
)
RENTALS_REPORT_CHECK_SQL = RENTALS_REPORT_SQL.format(view="rental_hours", first="2012-01-01", next="2012-02-01")
DAILY_TOTALS_SQL = (
    "SELECT dteday, sum(cnt)::BIGINT AS total, count(*)::BIGINT AS n_hours FROM rental_hours GROUP BY dteday"
)


def scan_csv_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rentals table typed and registered as the SQL view ``rental_hours``."""
    return read_rentals(spark, tables_dir, view_name=RENTALS_VIEW)


def filter_month(spark: SparkSession, tables_dir: str, month: str = "2012-01") -> DataFrame:
    """Rows of one calendar month."""
    return R.filter_month(read_rentals(spark, tables_dir), month)


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of rows."""
    return R.row_count(read_rentals(spark, tables_dir))


def column_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean hourly rentals over non-null counts."""
    return R.column_mean(read_rentals(spark, tables_dir))


def hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rentals per hour of day."""
    return R.hourly_profile(read_rentals(spark, tables_dir))


def rental_profile_by_system(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rentals per hour of day for each rental system."""
    return R.hourly_profile(read_rentals(spark, tables_dir), by=("system_id",))


def mean_daily_total(spark: SparkSession, tables_dir: str, month: str = "2012-01") -> DataFrame:
    """Mean of the month's daily totals."""
    return R.mean_daily_total(read_rentals(spark, tables_dir), month)


def busiest_hours(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` hours with the highest mean rentals, ranked."""
    return R.busiest_hours(R.hourly_profile(read_rentals(spark, tables_dir)), k)


def daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total rentals per day over all systems."""
    return R.daily_totals(read_rentals(spark, tables_dir))


def rental_weather_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rentals per season and weather situation: rows, mean and total of non-null cnt."""
    raw = read_table(spark, tables_dir, "rental_hours")
    return R.weather_profile(raw)


def rentals_report(spark: SparkSession, tables_dir: str, month: str = "2012-01") -> DataFrame:
    """The four answers of the rentals job as one result, one row per busiest hour.

    The table is exposed as a SQL view and the report is one SQL statement, so
    the row count, the means and the month's daily totals are scalar subqueries
    that Spark plans together with the hourly ranking.
    """
    first, nxt = R.month_bounds(month)
    view = f"{RENTALS_VIEW}_report_{uuid.uuid4().hex}"
    read_rentals(spark, tables_dir, view_name=view)
    return spark.sql(RENTALS_REPORT_SQL.format(view=view, first=first.isoformat(), next=nxt.isoformat()))


FORECAST_START = "2012-10-01"


def rental_demand_forecast(spark: SparkSession, tables_dir: str, start: str = FORECAST_START) -> DataFrame:
    """Forecast of every hour's rentals from the day ``start`` on, learned from the time before."""
    return forecast.demand_forecast(read_table(spark, tables_dir, "rental_hours"), dt.date.fromisoformat(start))


def rental_forecast_errors(spark: SparkSession, tables_dir: str, start: str = FORECAST_START) -> DataFrame:
    """Mean absolute error of the forecast, and of the mean count of the system and hour."""
    hours, day = read_table(spark, tables_dir, "rental_hours"), dt.date.fromisoformat(start)
    forecasts = {"regression": forecast.demand_forecast(hours, day), "usual hour": forecast.plain_forecast(hours, day)}
    rows = [forecast.mean_error(f).select(F.lit(name).alias("forecast"), "n_hours", "error") for name, f in forecasts.items()]
    return rows[0].union(rows[1])
