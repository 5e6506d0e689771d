import datetime as dt
from quarry.operators import rentals as R

D = dt.date


def rentals(spark, rows):
    return spark.createDataFrame(rows, "instant bigint, dteday date, hr int, cnt bigint, system_id bigint")


def test_mean_daily_total_skips_absent_days(spark):
    df = rentals(spark, [(1, D(2012, 1, 1), 1, 10, 1), (2, D(2012, 1, 1), 2, 20, 1), (3, D(2012, 1, 3), 1, 30, 1),
                         (4, D(2012, 2, 1), 1, 99, 1), (5, D(2012, 1, 5), 1, None, 1)])
    row = R.mean_daily_total(df, "2012-01").first()
    assert (row["n_days"], row["avg_daily_total"]) == (2, 30.0)


def test_mean_daily_total_without_days_is_null(spark):
    df = rentals(spark, [(1, D(2012, 2, 1), 1, 5, 1)])
    row = R.mean_daily_total(df, "2012-01").first()
    assert (row["n_days"], row["avg_daily_total"]) == (0, None)


def test_month_filter_handles_december():
    assert R.month_bounds("2012-12") == (D(2012, 12, 1), D(2013, 1, 1))


def test_busiest_hours_ties_to_earlier_hour_and_nulls_last(spark):
    rows = [(i, D(2012, 1, 1), hr, cnt, 1) for i, (hr, cnt) in enumerate(
        [(5, 10), (3, 10), (7, 20), (1, None), (2, 1), (9, 2), (4, 10)])]
    got = R.busiest_hours(R.hourly_profile(rentals(spark, rows)), 5).collect()
    assert [(r["rank"], r["hr"]) for r in got] == [(1, 7), (2, 3), (3, 4), (4, 5), (5, 9)]
    six = R.busiest_hours(R.hourly_profile(rentals(spark, rows)), 7).collect()
    assert six[-1]["hr"] == 1 and six[-1]["avg_cnt"] is None


def planet_lines(spark, lines):
    return spark.createDataFrame(
        [("p.csv", i + 1, line) for i, line in enumerate(lines)], "file_name string, line_no bigint, line string"
    )


HEADER = "Constellation,Star,Planet,Distance_ly,Mass_earth,MineralValue,Discovered"
