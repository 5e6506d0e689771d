"""Climate jobs: clean station observations, fit trends, compare decades and summarise.

Raw rows are read as text and cast explicitly. Cleaning happens once per job in
one projection; trends and decade means are grouped aggregates per series.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.parsing import julian_day, parse_date
from quarry.operators import climate as C
from quarry.sources.csv_sink import read_result_csv, write_result_csv
from quarry.sources.tables import checkpointed, fresh_dir
from quarry.sources.weather import read_weather_text, typed_weather


# DuckDB statements that state the same results over the raw tables, used to check the jobs.
_DECIMAL = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'"


def _temp_sql(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, {_DECIMAL}) THEN CAST({col} AS DOUBLE) "
        f"WHEN {col} = 'NaN' THEN 'NaN'::DOUBLE END"
    )


PARSED_DATE_SQL = (
    "CASE WHEN regexp_full_match(obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(obs_date, '%Y-%m-%d')::DATE "
    "WHEN regexp_full_match(obs_date, '[0-9]{8}') THEN try_strptime(obs_date, '%Y%m%d')::DATE END"
)
OBSERVATIONS_SQL = (
    f"SELECT station, station_name, obs_date, CASE WHEN year(d) >= 1 THEN d END AS obs, tavg, high, low FROM ("
    f"SELECT station, station_name, obs_date, {PARSED_DATE_SQL} AS d, "
    f"{_temp_sql('tmax')} AS high, {_temp_sql('tmin')} AS low, (low + high) / 2 AS tavg FROM weather_daily)"
)
CLEAN_OBSERVATIONS_SQL = (
    "SELECT station, station_name, obs, CAST((obs - DATE '1970-01-01') + 2440588 AS INT) AS jdn, tavg, "
    f"CAST(year(obs) AS INT) AS year FROM ({OBSERVATIONS_SQL}) "
    "WHERE station IS NOT NULL AND station_name IS NOT NULL AND obs IS NOT NULL "
    "AND tavg IS NOT NULL AND NOT isnan(tavg)"
)
WEATHER_REJECT_COUNTS_SQL = (
    "SELECT reason, count(*)::BIGINT AS n_rows FROM (SELECT CASE WHEN station IS NULL THEN 'station' "
    "WHEN station_name IS NULL THEN 'name' WHEN obs IS NULL THEN 'date' "
    "WHEN tavg IS NULL OR isnan(tavg) THEN 'temperature' END AS reason "
    f"FROM ({OBSERVATIONS_SQL})) WHERE reason IS NOT NULL GROUP BY reason"
)
NORMALIZE_DATES_SQL = (
    f"SELECT obs_date, CASE WHEN year(d) >= 1 THEN d END AS parsed FROM (SELECT DISTINCT obs_date, {PARSED_DATE_SQL} AS d "
    "FROM weather_daily WHERE obs_date IS NOT NULL)"
)
WITH_JULIAN_DAY_SQL = (
    "SELECT obs_date, parsed, CAST((parsed - DATE '1970-01-01') + 2440588 AS INT) AS jdn "
    f"FROM ({NORMALIZE_DATES_SQL}) WHERE parsed IS NOT NULL"
)
SCAN_CSV_TYPED_SQL = (
    f"SELECT station, station_name, obs_date, {_temp_sql('tmax')} AS tmax, {_temp_sql('tmin')} AS tmin FROM weather_daily"
)
LABEL_PERIODS_SQL = (
    "SELECT station, station_name, obs, tavg, CASE WHEN year BETWEEN 1910 AND 1919 THEN '1910s' ELSE '2010s' END AS period "
    f"FROM ({CLEAN_OBSERVATIONS_SQL}) WHERE year BETWEEN 1910 AND 1919 OR year BETWEEN 2010 AND 2019"
)
PERIOD_MEANS_SQL = (
    "SELECT station, station_name, period, avg(tavg) AS tavg_mean, count(*)::BIGINT AS n_rows "
    f"FROM ({LABEL_PERIODS_SQL}) GROUP BY station, station_name, period"
)
PERIOD_DIFFERENCE_SQL = (
    "SELECT a.station, a.station_name, a.tavg_mean AS tavg_1910s, b.tavg_mean AS tavg_2010s, "
    "(b.tavg_mean - a.tavg_mean) * 5.0 / 9.0 AS tavgdiff "
    f"FROM ({PERIOD_MEANS_SQL}) a JOIN ({PERIOD_MEANS_SQL}) b "
    "ON a.station = b.station AND a.station_name = b.station_name AND a.period = '1910s' AND b.period = '2010s'"
)
STATION_TREND_SQL = (
    "SELECT station, station_name, regr_slope(tavg, jdn) AS beta "
    f"FROM ({CLEAN_OBSERVATIONS_SQL}) GROUP BY station, station_name "
    "HAVING count(*) >= 2 AND count(DISTINCT jdn) >= 2"
)
STATION_TREND_BY_PERIOD_SQL = (
    "SELECT station, station_name, period, regr_slope(tavg, jdn) AS beta FROM ("
    "SELECT *, CASE WHEN year BETWEEN 1910 AND 1919 THEN '1910s' ELSE '2010s' END AS period "
    f"FROM ({CLEAN_OBSERVATIONS_SQL}) WHERE year BETWEEN 1910 AND 1919 OR year BETWEEN 2010 AND 2019) "
    "GROUP BY station, station_name, period HAVING count(*) >= 2 AND count(DISTINCT jdn) >= 2"
)
STATION_MONTHLY_CLIMATOLOGY_SQL = (
    "SELECT station, station_name, CAST(month(obs) AS INT) AS month, count(*)::BIGINT AS n_rows, avg(tavg) AS tavg_mean "
    f"FROM ({CLEAN_OBSERVATIONS_SQL}) GROUP BY station, station_name, month(obs)"
)
YEARLY_TEMPERATURE_ANOMALY_SQL = f"""
WITH clean AS ({CLEAN_OBSERVATIONS_SQL}),
normal AS (
  SELECT station, station_name, month(obs) AS month, avg(tavg) AS usual
  FROM clean WHERE year BETWEEN 1910 AND 1919 GROUP BY ALL
),
series AS (
  SELECT station, station_name, year, count(*) AS n, avg((tavg - usual) * 5 / 9) AS deviation
  FROM clean JOIN normal USING (station, station_name) WHERE month(obs) = month GROUP BY ALL
)
SELECT year, count(*) AS n_series, sum(n)::BIGINT AS n_rows, round(avg(deviation), 6) AS anomaly FROM series GROUP BY year
"""
TEMPERATURE_RECORDS_SQL = f"""
WITH days AS (
  SELECT station, station_name, obs, max(high) AS high, min(low) AS low FROM ({OBSERVATIONS_SQL})
  WHERE station IS NOT NULL AND station_name IS NOT NULL AND obs IS NOT NULL AND tavg IS NOT NULL AND NOT isnan(tavg)
  GROUP BY ALL
),
compared AS (
  SELECT a.obs, any_value(a.high) > max(b.high) AS is_high, any_value(a.low) < min(b.low) AS is_low, count(*) AS n
  FROM days a JOIN days b USING (station, station_name)
  WHERE month(a.obs) = month(b.obs) AND day(a.obs) = day(b.obs) AND b.obs < a.obs
  GROUP BY station, station_name, a.obs
)
SELECT year(obs)::INT AS year, count(*) AS n_days, count_if(is_high)::BIGINT AS n_high, count_if(is_low)::BIGINT AS n_low,
  round(sum(1 / (1 + n)), 6) AS n_expected
FROM compared GROUP BY year(obs)
"""
STATION_SERIES_STATS_SQL = (
    "SELECT station, station_name, count(*)::BIGINT AS n_rows, count(DISTINCT obs)::BIGINT AS n_days, "
    "min(obs) AS first_obs, max(obs) AS last_obs, avg(tavg) AS tavg_mean "
    f"FROM ({CLEAN_OBSERVATIONS_SQL}) GROUP BY station, station_name"
)
TOP_STATION_TRENDS_SQL = (
    f"SELECT station, station_name, beta FROM ({STATION_TREND_SQL}) ORDER BY beta DESC, station, station_name LIMIT 5"
)
TOP_PERIOD_DIFFERENCES_SQL = (
    f"SELECT station, station_name, tavgdiff FROM ({PERIOD_DIFFERENCE_SQL}) "
    "ORDER BY tavgdiff DESC, station, station_name LIMIT 5"
)
RANKED_TOP_K_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY tavgdiff DESC, station, station_name) AS INT) AS rank, "
    f"station, station_name, tavgdiff FROM ({PERIOD_DIFFERENCE_SQL}) ORDER BY tavgdiff DESC, station, station_name LIMIT 5"
)


def _values_summary_sql(values: str, col: str) -> str:
    """Count, positive share, min, exact rank quartiles (rank max(1, ceil(p n))) and max, zeros when empty."""
    ranked = f"SELECT {col} AS v, row_number() OVER (ORDER BY {col}) AS rn, count(*) OVER () AS n FROM ({values})"
    q = "coalesce(max(v) FILTER (WHERE rn = greatest(1, ceil({p} * n))), 0.0)"
    return (
        "SELECT count(*)::BIGINT AS n, coalesce(count(*) FILTER (WHERE v > 0) / nullif(count(*), 0), 0.0) AS frac_pos, "
        "coalesce(min(v), 0.0) AS vmin, "
        f"{q.format(p=0.25)} AS q1, {q.format(p=0.5)} AS q2, {q.format(p=0.75)} AS q3, "
        f"coalesce(max(v), 0.0) AS vmax FROM ({ranked})"
    )


SLOPE_SUMMARY_SQL = _values_summary_sql(STATION_TREND_SQL, "beta")
DIFFERENCE_SUMMARY_SQL = _values_summary_sql(PERIOD_DIFFERENCE_SQL, "tavgdiff")
POSITIVE_FRACTION_SQL = (
    f"SELECT 'slope' AS measure, n, frac_pos FROM ({SLOPE_SUMMARY_SQL}) "
    f"UNION ALL SELECT 'difference', n, frac_pos FROM ({DIFFERENCE_SUMMARY_SQL})"
)
FIVE_NUMBER_SUMMARY_SQL = (
    f"SELECT 'slope' AS measure, n, vmin, q1, q2, q3, vmax FROM ({SLOPE_SUMMARY_SQL}) "
    f"UNION ALL SELECT 'difference', n, vmin, q1, q2, q3, vmax FROM ({DIFFERENCE_SUMMARY_SQL})"
)
CLIMATE_REPORT_SQL = (
    f"SELECT (SELECT count(*) FROM ({CLEAN_OBSERVATIONS_SQL}))::BIGINT AS n_clean, "
    "s.n AS s_count, s.frac_pos AS s_pos, s.vmin AS s_min, s.q1 AS s_q1, s.q2 AS s_q2, s.q3 AS s_q3, s.vmax AS s_max, "
    "d.n AS d_count, d.frac_pos AS d_pos, d.vmin AS d_min, d.q1 AS d_q1, d.q2 AS d_q2, d.q3 AS d_q3, d.vmax AS d_max "
    f"FROM ({SLOPE_SUMMARY_SQL}) s, ({DIFFERENCE_SUMMARY_SQL}) d"
)


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.clean_observations(read_weather_text(spark, tables_dir))


def scan_csv_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station, name and date text with temperatures cast to double."""
    return typed_weather(read_weather_text(spark, tables_dir))


def normalize_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct date text with its parsed date (null when invalid)."""
    dates = read_weather_text(spark, tables_dir).select("obs_date").filter(F.col("obs_date").isNotNull()).distinct()
    return dates.select("obs_date", parse_date("obs_date").alias("parsed"))


def with_julian_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct parseable date text with its date and Julian day number."""
    parsed = normalize_dates(spark, tables_dir).filter(F.col("parsed").isNotNull())
    return parsed.withColumn("jdn", julian_day("parsed"))


def clean_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept observations with tavg, Julian day and year."""
    return _clean(spark, tables_dir)


def weather_reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dropped rows per first applying reason."""
    return C.reject_counts(read_weather_text(spark, tables_dir))


def label_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows of the 1910s and the 2010s with their period label."""
    return C.label_periods(_clean(spark, tables_dir))


def period_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean tavg per series and period."""
    return C.period_means(C.label_periods(_clean(spark, tables_dir)))


def period_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of mean temperature between the two decades per series, in °C."""
    return C.period_difference(C.label_periods(_clean(spark, tables_dir)))


def station_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares temperature slope per series."""
    return C.station_trend(_clean(spark, tables_dir))


def station_trend_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature slope of each station series within the 1910s and within the 2010s."""
    clean = _clean(spark, tables_dir)
    labelled = clean.filter(F.col("year").between(1910, 2019)).withColumn(
        "period",
        F.when(F.col("year").between(1910, 1919), "1910s").when(F.col("year").between(2010, 2019), "2010s"),
    ).filter(F.col("period").isNotNull())
    return C.period_trend(labelled)


def station_monthly_climatology(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean daily average temperature per station series and calendar month."""
    return C.monthly_climatology(_clean(spark, tables_dir))


def yearly_temperature_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each year's temperatures lie above or below the 1910s, over all station series."""
    return C.yearly_anomaly(_clean(spark, tables_dir))


def temperature_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each year's record highs and lows over all stations, beside the number to expect in a steady climate."""
    return C.record_days(read_weather_text(spark, tables_dir))


def station_series_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage of each clean series."""
    return C.series_stats(_clean(spark, tables_dir))


def top_station_trends(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` series with the largest slopes."""
    return C.top_by(station_trend(spark, tables_dir), "beta", k)


def top_period_differences(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` series with the largest decade change."""
    return C.top_by(period_difference(spark, tables_dir), "tavgdiff", k)


def ranked_top_k(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` largest decade changes numbered 1..k."""
    return C.ranked_top_k(period_difference(spark, tables_dir), "tavgdiff", k)


def _both_summaries(slopes: DataFrame, diffs: DataFrame, fn) -> DataFrame:
    return fn(slopes, "beta", "slope").unionByName(fn(diffs, "tavgdiff", "difference"))


def _slopes_and_differences(spark: SparkSession, tables_dir: str):
    summary = C.series_summary(_clean(spark, tables_dir))
    return C.slopes_of(summary), C.differences_of(summary)


def positive_fraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of positive slopes and of positive differences."""

    def one(values: DataFrame, col: str, measure: str) -> DataFrame:
        return C.value_summary(values, col).select(F.lit(measure).alias("measure"), "n", "frac_pos")

    return _both_summaries(*_slopes_and_differences(spark, tables_dir), one)


def five_number_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum, quartiles and maximum of the slopes and of the differences."""

    def one(values: DataFrame, col: str, measure: str) -> DataFrame:
        return C.value_summary(values, col).select(
            F.lit(measure).alias("measure"), "n", "vmin", "q1", "q2", "q3", "vmax"
        )

    return _both_summaries(*_slopes_and_differences(spark, tables_dir), one)


SUMMARY_SCHEMA = ", ".join(
    ["n_clean bigint"]
    + [f"{p}_{c} {'bigint' if c == 'count' else 'double'}" for p in ("s", "d")
       for c in ("count", "pos", "min", "q1", "q2", "q3", "max")]
)


@dataclass
class ClimateReport:
    """Outputs of the climate job."""

    summary: DataFrame
    top_slopes: DataFrame
    top_differences: DataFrame
    output_dir: str | None


def climate_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None, k: int = 5) -> ClimateReport:
    """Run the climate job and write its top-k lists and summary as CSV into ``output_dir``.

    Without ``output_dir`` a fresh folder under the shared folder is used. The
    clean rows are scanned once into a per-series summary (count, slope, decade
    means); that small table is checkpointed in the shared folder and the slopes,
    differences and clean row count are all read from it.
    """
    summary_rows = checkpointed(C.series_summary(_clean(spark, tables_dir)))
    slopes = C.slopes_of(summary_rows)
    diffs = C.differences_of(summary_rows)
    n_clean = summary_rows.agg(F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint")).scalar()
    summary = _summary_row(n_clean, slopes, diffs)
    top_slopes = C.ranked_top_k(slopes, "beta", k)
    top_diffs = C.ranked_top_k(diffs, "tavgdiff", k)
    out = output_dir or fresh_dir(spark, "climate-report")
    write_result_csv(top_slopes, f"{out}/top_slopes")
    write_result_csv(top_diffs, f"{out}/top_differences")
    path = write_result_csv(summary, f"{out}/summary")
    written = read_result_csv(spark, path, SUMMARY_SCHEMA)
    return ClimateReport(summary=written, top_slopes=top_slopes, top_differences=top_diffs, output_dir=out)


def _summary_row(n_clean, slopes: DataFrame, diffs: DataFrame) -> DataFrame:
    s = C.value_summary(slopes, "beta", "s_")
    d = C.value_summary(diffs, "tavgdiff", "d_")
    # Both summaries are single rows; the second joins the first as one scalar subquery.
    d_row = d.select(F.struct(*d.columns).alias("d")).scalar()
    return s.select(n_clean.alias("n_clean"), *s.columns, *[d_row.getField(c).alias(c) for c in d.columns])


@dataclass
class WeatherLoad:
    """Outputs of a weather load: the clean table, the quarantine table and their row counts."""

    clean: DataFrame
    rejected: DataFrame
    n_clean: int
    n_rejected: int
    output_dir: str


def weather_load_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> WeatherLoad:
    """Load raw rows (all-text schema) into a clean Parquet table and a quarantine table.

    Each raw row is classified once; kept rows go to ``clean`` and dropped rows,
    with their first applying reason, to ``rejected``. Both are written tables,
    so later jobs read them instead of re-parsing the raw text.
    """
    out = output_dir or fresh_dir(spark, "weather-load")
    classified = C.classify_observations(read_weather_text(spark, tables_dir))
    classified.filter(F.col("reason").isNull()).select(
        "station", "station_name", "obs", "jdn", "tavg", "year"
    ).write.mode("errorifexists").parquet(f"{out}/clean")
    classified.filter(F.col("reason").isNotNull()).select(
        "station", "station_name", "obs_date", "reason"
    ).write.mode("errorifexists").parquet(f"{out}/rejected")
    clean = spark.read.parquet(f"{out}/clean")
    rejected = spark.read.parquet(f"{out}/rejected")
    return WeatherLoad(clean=clean, rejected=rejected, n_clean=clean.count(), n_rejected=rejected.count(), output_dir=out)


def weather_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean observation table written by a weather load."""
    return weather_load_job(spark, tables_dir).clean


def climate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: clean row count and the slope and difference summaries."""
    return climate_job(spark, tables_dir).summary
