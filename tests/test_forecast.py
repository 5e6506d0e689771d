"""The rentals forecast: its error, what it may use, and little or odd data."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.operators.forecast import demand_forecast, mean_error, plain_forecast
from quarry.plans.rentals import rental_forecast_errors

START = dt.date(2012, 10, 1)


@pytest.fixture(scope="module")
def hours(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.01/rental_hours.parquet")


def test_error_is_at_most_half_of_the_plain_one(spark, data_dir):
    errors = {r["forecast"]: r["error"] for r in rental_forecast_errors(spark, f"{data_dir}/sf0.01").collect()}
    assert errors["regression"] <= errors["usual hour"] / 2


def test_later_counts_change_no_forecast(hours):
    # Made-up counts for the hours to forecast, and a copy of every row.
    later = F.col("dteday") >= F.lit(START)
    changed = hours.withColumns({c: F.when(later, F.lit(9_999_999)).otherwise(F.col(c)) for c in ("cnt", "casual", "registered")})
    got, other = ({r["instant"]: r["predicted"] for r in demand_forecast(h, START).collect()} for h in (hours, changed.union(changed)))
    assert got == pytest.approx(other) and len(got) == hours.where(later).select("instant").distinct().count()


@pytest.mark.parametrize("n_known", [0, 1, 3, 40])
def test_little_and_odd_data(hours, n_known):
    known = hours.where(F.col("dteday") < F.lit(START)).limit(n_known)
    # Made-up: a new system, and weather that is missing or no number.
    odd = hours.where(F.col("dteday") >= F.lit(START)).withColumns(
        {"system_id": F.col("instant") % 5, "hum": F.lit(None).cast("double"), "temp": F.lit(float("nan")), "cnt": F.lit(None).cast("long")}
    )
    for forecast in (demand_forecast(known.union(odd), START), plain_forecast(known.union(odd), START)):
        rows = forecast.collect()
        assert rows and all(r["cnt"] is None and 0 <= r["predicted"] < 1e7 for r in rows)
        assert n_known or {r["predicted"] for r in rows} == {0}
    assert mean_error(demand_forecast(known, START)).first()["n_hours"] == 0
