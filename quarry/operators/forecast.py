"""Forecast of hourly rentals from calendar and weather, by a regression of counts."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Weight against large coefficients, which matters where little is known.
RIDGE = 0.0003
#: No forecast is above this many times the largest known count.
MAX_GROWTH = 4

NUMBERS = ["year", "year_sin", "year_cos", "temp", "hum", "windspeed"]


def _features(hours: DataFrame, usual: dict[str, float], start: dt.date) -> DataFrame:
    """Calendar and weather of each hour as numbers; a missing or invalid one is the usual value."""

    def weather(name: str) -> Column:
        value = F.col(name).cast("double")
        return F.when(value.isNotNull() & ~F.isnan(value), value).otherwise(F.lit(usual[name]))

    season = 2 * F.pi() * F.dayofyear("dteday") / 365.25
    return hours.withColumns(
        {
            # Working days and others have different hours of demand.
            "hour": F.pmod(F.coalesce("hr", F.lit(0)), F.lit(24)) + 24 * F.coalesce((F.col("workingday") == 1).cast("int"), F.lit(0)),
            "sky": F.least(F.greatest(F.coalesce("weathersit", F.lit(1)), F.lit(1)), F.lit(4)) - 1,
            "year": F.year("dteday") - start.year,
            "year_sin": F.sin(season),
            "year_cos": F.cos(season),
            "temp": weather("temp"),
            "hum": weather("hum"),
            "windspeed": weather("windspeed"),
        }
    )


def _split(hours: DataFrame, start: dt.date) -> tuple[DataFrame, DataFrame]:
    """Hours known on the day ``start`` and hours to forecast, without their counts; copies count once."""
    once = hours.dropDuplicates(["instant"])
    known = once.where((F.col("dteday") < F.lit(start)) & F.col("cnt").isNotNull())
    return known.withColumn("cnt", F.greatest("cnt", F.lit(0))), once.where(F.col("dteday") >= F.lit(start))


def demand_forecast(hours: DataFrame, start: dt.date) -> DataFrame:
    """``instant, system_id, dteday, hr, cnt, predicted`` for every hour from the day ``start`` on.

    A Poisson regression with a logarithmic link is fitted to the hours before ``start``
    that have a count: hour of the day by kind of day, season, growth and weather each
    multiply a system's mean. It is fitted from sums over all rows, a pass for each
    step. A system without known hours has the overall mean.

    Forecasts are at least 0, and 0 if nothing is known. Counts of the hours to forecast
    are returned, but never used.
    """
    known, target = _split(hours, start)
    weather = ["temp", "hum", "windspeed"]
    means = known.agg(F.avg("cnt"), F.max("cnt"), *(F.avg(F.nanvl(F.col(c).cast("double"), F.lit(None))) for c in weather)).first()
    columns = ["instant", "system_id", "dteday", "hr", "cnt"]
    if not means[1]:
        return target.select(*columns, F.lit(0.0).alias("predicted"))

    usual = {name: value or 0.0 for name, value in zip(weather, means[2:])}
    sizes = known.groupBy("system_id").agg(F.log(F.avg("cnt") + 1).alias("size")).withColumnRenamed("system_id", "of_system")

    def prepared(rows: DataFrame) -> DataFrame:
        joined = rows.join(sizes, F.col("system_id") == F.col("of_system"), "left")
        return _features(joined, usual, start).withColumn("size", F.coalesce("size", F.log(F.lit(means[0] + 1))))

    regression = GeneralizedLinearRegression(
        family="poisson", link="log", labelCol="cnt", offsetCol="size", regParam=RIDGE, featuresCol="features"
    )
    steps = [
        OneHotEncoder(inputCols=["hour", "sky"], outputCols=["hours", "skies"], handleInvalid="keep"),
        VectorAssembler(inputCols=["hours", "skies", *NUMBERS], outputCol="features"),
        regression,
    ]
    model = Pipeline(stages=steps).fit(prepared(known))
    predicted = F.least(F.nanvl("prediction", F.lit(0.0)), F.lit(float(MAX_GROWTH * means[1])))
    return model.transform(prepared(target)).select(*columns, predicted.alias("predicted"))


def plain_forecast(hours: DataFrame, start: dt.date) -> DataFrame:
    """The same rows, with the mean known count of the system and hour, or of all known hours."""
    known, target = _split(hours, start)
    means = known.groupBy(F.col("system_id").alias("of_system"), F.col("hr").alias("of_hour")).agg(F.avg("cnt").alias("usual"))
    overall = known.agg(F.coalesce(F.avg("cnt"), F.lit(0.0))).scalar()
    return target.join(means, (F.col("system_id") == F.col("of_system")) & (F.col("hr") == F.col("of_hour")), "left").select(
        "instant", "system_id", "dteday", "hr", "cnt", F.coalesce("usual", overall).alias("predicted")
    )


def mean_error(forecast: DataFrame) -> DataFrame:
    """One row: ``n_hours`` with a count and the mean absolute ``error`` of their forecasts."""
    return forecast.agg(F.count("cnt").alias("n_hours"), F.avg(F.abs(F.col("cnt") - F.col("predicted"))).alias("error"))
