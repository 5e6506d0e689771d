"""Station temperature series: cleaning, per-series trends, decade comparisons and summaries.

Trends are fitted with the ``regr_slope`` aggregate, whose state is a few numbers
per series, so no series is ever held in memory whole. The decade comparison is
one grouped aggregate with conditional means instead of a self-join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.parsing import julian_day, parse_date, parse_double

SERIES = ("station", "station_name")
# Decade periods compared by the climate job: label, first year, last year (inclusive).
DEFAULT_PERIODS = (("1910s", 1910, 1919), ("2010s", 2010, 2019))


def _with_parsed(raw: DataFrame) -> DataFrame:
    tmax = parse_double("tmax") if dict(raw.dtypes)["tmax"] == "string" else F.col("tmax").cast("double")
    tmin = parse_double("tmin") if dict(raw.dtypes)["tmin"] == "string" else F.col("tmin").cast("double")
    return raw.select(
        "station",
        "station_name",
        "obs_date",
        parse_date("obs_date").alias("obs"),
        tmax.alias("tmax"),
        tmin.alias("tmin"),
        ((tmin + tmax) / 2).alias("tavg"),
    )


def _reject_reason():
    return (
        F.when(F.col("station").isNull(), "station")
        .when(F.col("station_name").isNull(), "name")
        .when(F.col("obs").isNull(), "date")
        .when(F.col("tavg").isNull() | F.isnan("tavg"), "temperature")
    )


def classify_observations(raw: DataFrame) -> DataFrame:
    """Raw rows with ``obs``, ``tavg``, ``jdn``, ``year`` and ``reason`` (null for rows that are kept)."""
    parsed = _with_parsed(raw)
    return parsed.withColumn("reason", _reject_reason()).withColumns(
        {"jdn": julian_day("obs"), "year": F.year("obs")}
    )


def clean_observations(raw: DataFrame) -> DataFrame:
    """Kept rows: ``station, station_name, obs, jdn, tavg, year``; repeats kept."""
    return (
        classify_observations(raw)
        .filter(F.col("reason").isNull())
        .select("station", "station_name", "obs", "jdn", "tavg", "year")
    )


def reject_counts(raw: DataFrame) -> DataFrame:
    """Rows dropped by cleaning, counted by the first reason that applies."""
    return (
        classify_observations(raw)
        .filter(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def _period_label(periods: Sequence[tuple[str, int, int]]):
    label = None
    for name, lo, hi in periods:
        cond = F.col("year").between(lo, hi)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    return label


def label_periods(clean: DataFrame, periods: Sequence[tuple[str, int, int]] = DEFAULT_PERIODS) -> DataFrame:
    """Clean rows inside one of the ``periods`` with its label; all other rows dropped."""
    years = [y for _, lo, hi in periods for y in (lo, hi)]
    return (
        clean.filter(F.col("year").between(min(years), max(years)))
        .withColumn("period", _period_label(periods))
        .filter(F.col("period").isNotNull())
        .select("station", "station_name", "obs", "tavg", "period")
    )


def period_means(labelled: DataFrame) -> DataFrame:
    """Mean tavg and row count per series and period."""
    return labelled.groupBy(*SERIES, "period").agg(
        F.avg("tavg").alias("tavg_mean"), F.count(F.lit(1)).alias("n_rows")
    )


def period_difference(
    labelled: DataFrame, early: str = "1910s", late: str = "2010s"
) -> DataFrame:
    """Per series having both periods: the two means (°F) and their difference in °C (×5/9)."""
    col_early, col_late = f"tavg_{early}", f"tavg_{late}"
    means = labelled.groupBy(*SERIES).agg(
        F.avg(F.when(F.col("period") == early, F.col("tavg"))).alias(col_early),
        F.avg(F.when(F.col("period") == late, F.col("tavg"))).alias(col_late),
    )
    return means.filter(F.col(col_early).isNotNull() & F.col(col_late).isNotNull()).withColumn(
        "tavgdiff", (F.col(col_late) - F.col(col_early)) * F.lit(5.0) / F.lit(9.0)
    )


def station_trend(clean: DataFrame) -> DataFrame:
    """Least-squares slope of tavg on Julian day per series (°F/day); needs two distinct days."""
    slopes = clean.groupBy(*SERIES).agg(
        F.regr_slope(F.col("tavg"), F.col("jdn").cast("double")).alias("beta"),
        F.count(F.lit(1)).alias("_n"),
    )
    return slopes.filter((F.col("_n") >= 2) & F.col("beta").isNotNull()).select(*SERIES, "beta")


def period_trend(labelled_with_jdn: DataFrame) -> DataFrame:
    """Least-squares slope per series and period; needs two rows and two distinct days."""
    slopes = labelled_with_jdn.groupBy(*SERIES, "period").agg(
        F.regr_slope(F.col("tavg"), F.col("jdn").cast("double")).alias("beta"),
        F.count(F.lit(1)).alias("_n"),
    )
    return slopes.filter((F.col("_n") >= 2) & F.col("beta").isNotNull()).select(*SERIES, "period", "beta")


def series_summary(
    clean: DataFrame, early: tuple[str, int, int] = DEFAULT_PERIODS[0], late: tuple[str, int, int] = DEFAULT_PERIODS[1]
) -> DataFrame:
    """One grouped pass per series: row count, trend slope and the mean of each decade.

    Slopes, decade differences and the clean row count all derive from this table,
    which has one row per series, so the clean rows are scanned and shuffled once.
    """
    (e_name, e_lo, e_hi), (l_name, l_lo, l_hi) = early, late
    year = F.col("year")
    return clean.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.regr_slope(F.col("tavg"), F.col("jdn").cast("double")).alias("beta"),
        F.avg(F.when(year.between(e_lo, e_hi), F.col("tavg"))).alias(f"tavg_{e_name}"),
        F.avg(F.when(year.between(l_lo, l_hi), F.col("tavg"))).alias(f"tavg_{l_name}"),
    )


def slopes_of(summary: DataFrame) -> DataFrame:
    """Series slopes from :func:`series_summary` (two rows and two distinct days needed)."""
    return summary.filter((F.col("n_rows") >= 2) & F.col("beta").isNotNull()).select(*SERIES, "beta")


def differences_of(summary: DataFrame, early: str = "1910s", late: str = "2010s") -> DataFrame:
    """Decade differences in °C from :func:`series_summary` for series having both decades."""
    a, b = F.col(f"tavg_{early}"), F.col(f"tavg_{late}")
    return summary.filter(a.isNotNull() & b.isNotNull()).select(
        *SERIES, a.alias(f"tavg_{early}"), b.alias(f"tavg_{late}"), ((b - a) * F.lit(5.0) / F.lit(9.0)).alias("tavgdiff")
    )


def monthly_climatology(clean: DataFrame) -> DataFrame:
    """Per series and calendar month (1-12): rows and mean tavg over all years."""
    return clean.groupBy(*SERIES, F.month("obs").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("tavg").alias("tavg_mean")
    )


def yearly_anomaly(clean: DataFrame, first: int = 1910, last: int = 1919) -> DataFrame:
    """``year, n_series, n_rows, anomaly``: mean deviation from the years ``first`` to ``last``, in °C.

    Each row is compared with the mean of its series and calendar month in those years;
    rows without one are left out. Series are averaged first, so each weighs the same in a
    year. Rows are summed once per series and month; all else is computed from the sums.
    """
    months = clean.groupBy(*SERIES, "year", F.month("obs").alias("month")).agg(
        F.sum("tavg").alias("total"), F.count(F.lit(1)).alias("n")
    )
    of_month = Window.partitionBy(*SERIES, "month")

    def in_period(col: str):
        return F.sum(F.when(F.col("year").between(first, last), F.col(col))).over(of_month)

    deviation = (F.col("total") - F.col("n") * in_period("total") / in_period("n")) * F.lit(5.0) / F.lit(9.0)
    return (
        months.withColumn("deviation", deviation)
        .where("deviation is not null")
        .groupBy(*SERIES, "year")
        .agg((F.sum("deviation") / F.sum("n")).alias("mean"), F.sum("n").alias("n"))
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("n_series"), F.sum("n").alias("n_rows"), F.round(F.avg("mean"), 6).alias("anomaly"))
    )


def series_stats(clean: DataFrame) -> DataFrame:
    """Coverage per series: rows, distinct days, first and last date, mean tavg."""
    return clean.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("obs").alias("n_days"),
        F.min("obs").alias("first_obs"),
        F.max("obs").alias("last_obs"),
        F.avg("tavg").alias("tavg_mean"),
    )


QUANTILE_ACCURACY = 10_000


def value_summary(values: DataFrame, col: str, prefix: str = "", exact: bool = False) -> DataFrame:
    """One row: count, share strictly above 0, min, quartiles and max of ``col``.

    Quartiles are observed values within 0.001·n ranks of ceil(p·n), from a bounded
    quantile sketch; with ``exact`` they are the values at rank ceil(p·n)
    (``percentile_disc``, which keeps all values of the column in one buffer, so
    use it only for columns of bounded size). An empty input gives count 0 and
    0.0 everywhere else.
    """
    c = F.col(col)
    if exact:
        qs = F.array(*[F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY `{col}`)") for p in (0.25, 0.5, 0.75)])
    else:
        qs = F.percentile_approx(c, [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    zero = F.lit(0.0)
    agg = values.agg(
        F.count(c).alias("n"),
        F.count_if(c > 0).alias("_pos"),
        F.min(c).alias("vmin"),
        qs.alias("_q"),
        F.max(c).alias("vmax"),
    )
    return agg.select(
        F.col("n").alias(f"{prefix}count" if prefix else "n"),
        F.coalesce(F.try_divide(F.col("_pos").cast("double"), F.col("n").cast("double")), zero).alias(
            f"{prefix}pos" if prefix else "frac_pos"
        ),
        F.coalesce(F.col("vmin"), zero).alias(f"{prefix}min" if prefix else "vmin"),
        F.coalesce(F.get(F.col("_q"), 0), zero).alias(f"{prefix}q1" if prefix else "q1"),
        F.coalesce(F.get(F.col("_q"), 1), zero).alias(f"{prefix}q2" if prefix else "q2"),
        F.coalesce(F.get(F.col("_q"), 2), zero).alias(f"{prefix}q3" if prefix else "q3"),
        F.coalesce(F.col("vmax"), zero).alias(f"{prefix}max" if prefix else "vmax"),
    )


def record_days(raw: DataFrame) -> DataFrame:
    """Record highs and lows of each year: ``year, n_days, n_high, n_low, n_expected``.

    A day of a series is compared with the same day of the month in all earlier years
    that the series has; it is a record if it goes beyond all of them. Days without
    earlier ones do not count. In a steady climate the (n+1)th value is the highest with
    a chance of 1 in n+1, which ``n_expected`` adds up.

    Rows are dealt once, by series and calendar day, for the grouping and the windows.
    """
    calendar_day = [*SERIES, "month", "day"]
    days = (
        classify_observations(raw)
        .where("reason is null")
        .withColumns({"month": F.month("obs"), "day": F.dayofmonth("obs")})
        .repartition(*calendar_day)
        .groupBy(*calendar_day, "year")
        .agg(F.max("tmax").alias("high"), F.min("tmin").alias("low"))
    )
    before = Window.partitionBy(*calendar_day).orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    return (
        days.withColumns(
            {
                "n_before": F.count(F.lit(1)).over(before),
                "is_high": F.col("high") > F.max("high").over(before),
                "is_low": F.col("low") < F.min("low").over(before),
            }
        )
        .where("n_before > 0")
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("n_days"),
            F.count_if("is_high").alias("n_high"),
            F.count_if("is_low").alias("n_low"),
            F.round(F.sum(1 / (1 + F.col("n_before"))), 6).alias("n_expected"),
        )
    )


def top_by(values: DataFrame, col: str, k: int = 5, keys: Sequence[str] = SERIES) -> DataFrame:
    """The ``k`` rows with the largest ``col``; ties broken by the keys."""
    if int(k) < 0:
        raise ValueError(f"k must be non-negative, got {k}")
    return values.orderBy(F.desc(col), *[F.asc(c) for c in keys]).limit(k).select(*keys, col)


def ranked_top_k(values: DataFrame, col: str, k: int = 5, keys: Sequence[str] = SERIES) -> DataFrame:
    """The ``k`` largest rows by ``col``, numbered 1..k without shared ranks."""
    if int(k) < 0:
        raise ValueError(f"k must be non-negative, got {k}")
    order = [F.desc(col), *[F.asc(c) for c in keys]]
    top = values.orderBy(*order).limit(k)
    # At most k rows remain; numbering them in one window is cheap.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *keys, col)
